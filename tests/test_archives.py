"""Tests for reading ZIP archives from both a binary column and a folder. The corrupt archives are synthetic."""

import io
import tracemalloc
import zipfile

import pytest
from pyspark.sql import functions as F

from almoner.filings.documents import ArchiveStore
from almoner.operators.bounded import create_local_df
from almoner.sources import archives as zip_files
from almoner.sources.archives import (
    DECOMPRESSORS,
    summarize_archives,
    list_members,
    read_archive_folder,
    unpack,
)
from tests.support import write_files, build_zip


@pytest.fixture(params=["table", "folder"])
def deliver(request, spark, tmp_path):
    def as_table(files):
        rows = ((name, 2021, content) for name, content in files.items())
        return create_local_df(
            spark, rows, "archive_name string, filing_year int, file_bytes binary"
        )

    def as_folder(files):
        return read_archive_folder(
            spark, write_files(tmp_path / "100% held" / "2021", files)
        )

    return as_table if request.param == "table" else as_folder


def unpack_all(archives, decompressors=DECOMPRESSORS):
    return unpack(
        list_members(archives).withColumn("wanted", F.col("member_name").isNotNull()),
        decompressors,
    )


def test_only_requested_top_level_documents_are_unpacked(spark, deliver):
    xml_with_bom = "\N{BYTE ORDER MARK}<é/>"
    members = [
        ("1_public.xml", "old"),
        ("1_public.xml", xml_with_bom),
        ("2_public.xml", ""),
        ("4_public.xml", "unwanted"),
    ]
    non_matching_members = [
        ("resent/3_public.xml", "x"),
        ("3_public.xml.bak", "x"),
        ("3_PUBLIC.xml", "x"),
    ]
    requested_ids = create_local_df(
        spark, [["1"], ["1"], ["2"], ["3"], ["resent/3"], [None]], "object_id string"
    )
    rows = (
        ArchiveStore(deliver({"a.zip": build_zip(members + non_matching_members)}))
        .members(requested_ids, [2021])
        .collect()
    )
    assert {
        row.member_name: (row.size_bytes, row.text)
        for row in rows
        if row.text is not None
    } == {
        "1_public.xml": (8, xml_with_bom),
        "2_public.xml": (0, ""),
    }
    assert len(rows) == 6


def test_corruption_is_reported_without_affecting_other_members_or_archives(
    spark, deliver
):
    uncompressed_zip = build_zip(
        [("bad", "intact content"), ("good", "other content")], zipfile.ZIP_STORED
    )
    files = {
        "checksum.zip": uncompressed_zip.replace(b"intact", b"broken"),
        "header.zip": b"XX" + uncompressed_zip[2:],
        "method.zip": build_zip([("bad", "x")], zipfile.ZIP_LZMA),
        "bzip.zip": build_zip([("good", "x")], zipfile.ZIP_BZIP2),
        "prefixed.zip": b"self-extractor" + uncompressed_zip,
        "cut.zip": uncompressed_zip[:-30],
        "page.zip": b"<html>Service unavailable</html>",
        "empty.zip": build_zip([]),
    }
    summaries = summarize_archives(unpack_all(deliver(files))).collect()
    assert {
        row.archive_name: (
            row.readable,
            row.members,
            row.unreadable_members,
            row.documents,
        )
        for row in summaries
    } == {
        "checksum.zip": (True, 2, 1, 1),
        "header.zip": (True, 2, 1, 1),
        "method.zip": (True, 1, 1, 0),
        "bzip.zip": (True, 1, 0, 1),
        "prefixed.zip": (True, 2, 0, 2),
        "cut.zip": (False, 0, 0, 0),
        "page.zip": (False, 0, 0, 0),
        "empty.zip": (True, 0, 0, 0),
    }


def test_supports_custom_decompressors(spark, deliver):
    archives = deliver({"a.zip": build_zip([("member", "content")], zipfile.ZIP_LZMA)})
    assert (
        unpack_all(
            archives, {zipfile.ZIP_LZMA: lambda: lambda data, max_length: b"content"}
        )
        .first()
        .text
        == "content"
    )


def build_zip_with_understated_size(method):
    """Build a ZIP whose central directory declares 10 bytes for a member that decompresses to 30 MB."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        archive.writestr("bomb", bytes(30_000_000))
        archive.writestr("good", "content")
        archive.getinfo("bomb").file_size = 10
    return buffer.getvalue()


@pytest.mark.parametrize("method", DECOMPRESSORS)
def test_decompression_stops_at_declared_size(method):
    content = build_zip_with_understated_size(method)
    member = next(zip_files._list_members({"file_bytes": content}))
    chunks = zip_files._read_compressed_chunks(
        io.BytesIO(content), member["offset"], member["packed_bytes"]
    )
    tracemalloc.start()
    result = zip_files._decompress_member(member, chunks, DECOMPRESSORS, with_text=True)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert "larger than the 10 bytes" in result["error"] and peak < 6_000_000


def test_understated_and_oversized_members_produce_error_rows(spark, deliver):
    multi_chunk_text = "".join(map(str, range(700_000)))
    members = [("long", multi_chunk_text), ("too long", multi_chunk_text + "!")]
    members_df = list_members(
        deliver(
            {
                "a.zip": build_zip_with_understated_size(zipfile.ZIP_DEFLATED),
                "b.zip": build_zip(members),
            }
        )
    )
    rows = unpack(
        members_df.withColumn("wanted", F.lit(True)),
        max_member_bytes=len(multi_chunk_text),
    ).collect()
    assert {row.member_name: row.text or row.error for row in rows} == {
        "bomb": "unreadable member: larger than the 10 bytes that it declares",
        "good": "content",
        "long": multi_chunk_text,
        "too long": f"unreadable member: declares more than {len(multi_chunk_text)} bytes",
    }


def test_large_archive_is_unpacked_across_many_partitions(spark, deliver):
    members = unpack_all(
        deliver({"a.zip": build_zip((f"{n}_public.xml", "x") for n in range(800))})
    )
    partition_sizes = [
        row["count"]
        for row in members.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 800 and max(partition_sizes) < 200


def test_year_in_file_name_takes_precedence_over_folder_year(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {
            "2019/filings_2020_002019.zip": b"x",
            "2019/other.zip": b"x",
            "notes.txt": b"x",
        },
    )
    archives = read_archive_folder(spark, folder).select("archive_name", "filing_year")
    assert dict(archives.collect()) == {
        "filings_2020_002019.zip": 2020,
        "other.zip": 2019,
    }
