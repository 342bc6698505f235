"""WARC round-trip tests. All pages and records are synthetic, including deliberately corrupt and misleading ones."""

import base64
import gzip
import hashlib
import io
import re
from datetime import UTC, datetime
from pathlib import Path

import pytest

from almoner.llm import plans, warc
from almoner.llm.warc_format import PLAIN_MAGIC, encode_record, read_record_at
from almoner.operators.bounded import create_local_df
from tests.llm.support import (
    generate_text,
    sorted_tuples,
    with_clashing_columns,
    disable_broadcast_joins,
)
from tests.support import write_files, read_table_records


def pages(spark, rows):
    return create_local_df(spark, rows, "page_id long, url string, html string")


def payload_length_and_digest(html):
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_resource_record(payload, gzip_level):
    return encode_record({"WARC-Type": "resource"}, payload, gzip_level)


def read_warc_files(spark, tmp_path, files, range_bytes):
    return warc.read_warc(
        warc.list_archives(spark, write_files(tmp_path, files)), range_bytes=range_bytes
    ).collect()


@pytest.mark.parametrize("range_bytes", [61, 1000, 1 << 20])
def test_archives_embedded_in_payloads_are_not_parsed_as_records(
    spark, tmp_path, range_bytes
):
    files, expected = {}, []
    # Level 0 stores the payload uncompressed, so an embedded member's magic bytes appear in the outer file.
    for name, level in (("with space.warc", None), ("nested/b.warc.gz", 0)):
        embedded = b"".join(
            encode_resource_record(b"decoy %d" % i, level) for i in range(12)
        )
        # In a plain file, the second payload's last embedded record ends with its outer record, so it chains to a real one.
        payloads = [
            embedded,
            embedded[:-4],
            b"",
            b"WARC/1.1\r\nContent-Length: 99999\r\n\r\n",
            b"\x1f\x8b\x08" * 9,
            embedded,
        ]
        files[name] = b"".join(
            encode_resource_record(payload, level) for payload in payloads
        )
        expected += payloads
    rows = read_warc_files(spark, tmp_path, files, range_bytes)
    assert sorted(row.payload for row in rows) == sorted(expected) and not any(
        row.error for row in rows
    )


@pytest.mark.parametrize("records", [2, 3, 4, 6])
def test_record_chain_is_followed_across_all_byte_ranges(spark, tmp_path, records):
    record = encode_resource_record(b"same size", None)
    rows = read_warc_files(spark, tmp_path, {"a.warc": record * records}, len(record))
    assert sorted(row.offset for row in rows) == [
        i * len(record) for i in range(records)
    ]


def test_corruption_is_reported_and_records_after_a_broken_chain_are_dropped(
    spark, tmp_path
):
    plain_record = encode_resource_record(b"good", None)
    gzip_record = encode_resource_record(b"good", 6)
    files = {
        "gap.warc": plain_record + b"junk" + plain_record * 3,
        "cut.warc.gz": gzip_record + gzip_record[:-5],
        "other.warc": b"no archive at all",
        "one_member.warc.gz": gzip.compress(plain_record * 2),
        "altered.warc": encode_record(
            {"WARC-Payload-Digest": "sha1:" + "A" * 32}, b"altered", None
        ),
        "empty.warc": b"",
    }
    rows = read_warc_files(spark, tmp_path, files, range_bytes=len(plain_record))
    assert sorted_tuples(
        (Path(row.path).name, row.offset, row.error) for row in rows
    ) == sorted_tuples(
        [
            ("gap.warc", 0, None),
            ("gap.warc", len(plain_record), "broken chain"),
            ("cut.warc.gz", 0, None),
            ("cut.warc.gz", len(gzip_record), "broken chain"),
            ("other.warc", 0, "broken chain"),
            ("one_member.warc.gz", 0, "broken chain"),
            ("altered.warc", 0, "wrong payload digest"),
        ]
    )


@pytest.mark.parametrize("gzip_level", [None, 3])
def test_round_trip_of_edge_case_pages(spark, tmp_path, gzip_level):
    warc_text = encode_resource_record(b"decoy", None).decode() + "é😀"
    long_text = generate_text(0, 150_000)
    rows = [
        (1, "http://a.example/x y\r\nWARC-Type: forged", warc_text),
        (2, None, warc_text),
        (None, "http://a.example/é", warc_text),
        (-3, "", None),
        (4, "http://b.example/", ""),
        (5, "http://b.example/", long_text),
        (5, "http://b.example/", long_text),
    ]
    pages_df = with_clashing_columns(
        pages(spark, rows), "payload", "content", "original_id"
    )
    with disable_broadcast_joins(spark):
        archives = warc.write_warc(
            pages_df, str(tmp_path), gzip_level=gzip_level, file_bytes=600
        )
    records = warc.read_warc(archives.union(archives), range_bytes=300_000)
    responses = records.filter("record_type = 'response'").select(
        "page_id", "url", "payload"
    )
    assert sorted_tuples(responses.collect()) == sorted_tuples(
        (*rows[n][:2], rows[n][2].encode()) for n in (1, 4, 5, 6)
    )
    assert (
        records.filter("page_id = 1").first().url
        == "http://a.example/x%20y%0D%0AWARC-Type:%20forged"
    )
    resolved = warc.resolve_revisits(records).select(
        "page_id", "refers_to", "payload_bytes", "payload_digest"
    )
    expected = (
        (row[0], refers_to, *payload_length_and_digest(row[2]))
        for row, refers_to in zip(rows, [2, None, 2, 4, *[None] * 3])
    )
    assert sorted_tuples(resolved.collect()) == sorted_tuples(expected)


def test_output_is_standard_warc_and_small_payloads_can_skip_deduplication(
    spark, tmp_path
):
    pages_df = pages(
        spark, [(page_id, "http://a.example/", "<p>é</p>") for page_id in (1, 2)]
    ).coalesce(1)
    warc.write_warc(
        pages_df,
        tmp_path.as_uri(),
        datetime(2024, 9, 30, tzinfo=UTC),
        min_revisit_bytes=10,
    )
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    block = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 9\r\n\r\n<p>é</p>".encode()
    assert (
        content.count(b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:")
        == 2
    )
    assert (
        content.count(
            b"\r\nWARC-Date: 2024-09-30T00:00:00Z\r\nWARC-Target-URI: http://a.example/\r\n"
        )
        == 2
    )
    assert (
        content.count(b"\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(block), block))
        == 2
    )


def test_empty_table(spark, tmp_path):
    assert (
        warc.resolve_revisits(
            warc.read_warc(warc.write_warc(pages(spark, []), str(tmp_path)))
        ).count()
        == 0
    )


def test_round_trip_of_full_pages_table(spark, data_dir):
    rows = sorted(
        (row["page_id"], row["html"] or "")
        for row in read_table_records(data_dir, "pages")
    )
    max_id_by_html = {html: page_id for page_id, html in rows}
    expected = [
        (
            page_id,
            *payload_length_and_digest(html),
            *(
                ("response", None)
                if max_id_by_html[html] == page_id
                else ("revisit", max_id_by_html[html])
            ),
        )
        for page_id, html in rows
    ]
    assert (
        sorted(row[:5] for row in plans.archive_round_trip(spark, data_dir).collect())
        == expected
    )


@pytest.mark.parametrize("line", [b"WARC/1.1\r\n", b"X: WARC/1.1\r\n"])
def test_payload_with_repeated_magic_bytes_is_scanned_in_linear_time(line):
    fields = {"WARC-Target-URI": "http://a.example/WARC/1.1"}
    file = io.BytesIO(content := encode_record(fields, line * 100_000, None))
    assert read_record_at(file, 0, len(content), False, False).successor == len(content)
    for match in list(re.finditer(PLAIN_MAGIC, content))[2::997]:
        assert read_record_at(file, match.start(), len(content), False, False) is None
        assert file.tell() - match.start() <= 4096
