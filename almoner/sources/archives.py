"""Read ZIP archives as one row per member.

A ZIP file is not splittable, but its members can be processed in parallel. One task reads an archive's
central directory; the members are then matched against the wanted names, distributed across the cluster,
and only then decompressed. Unwanted members are therefore never decompressed, and a huge archive does not
create a straggler task. Decompression stops as soon as a member exceeds its declared size.
"""

import bz2
import io
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from almoner.functions.text import base_name, extract_token
from almoner.operators.joins import fits_broadcast, with_join_hint, mark_bloom_matches
from almoner.operators.partitions import expand_rows, rebalance, spread
from almoner.session import materialize
from almoner.sources.cells import expand_files, open_file
from almoner.sources.tables import open_seekable, read_folder

# Each factory creates a per-member function that decompresses the next chunk into at most ``max_length`` bytes.
Decompressors = Mapping[int, Callable[[], Callable[[bytes, int], bytes]]]

# Keyed by ZIP compression method. Pass an extended mapping to support others, such as Deflate64 (method 9).
DECOMPRESSORS: Decompressors = {
    zipfile.ZIP_STORED: lambda: lambda data, max_length: data[:max_length],
    zipfile.ZIP_DEFLATED: lambda: zlib.decompressobj(wbits=-zlib.MAX_WBITS).decompress,
    zipfile.ZIP_BZIP2: lambda: bz2.BZ2Decompressor().decompress,
}
# Each member becomes a single column value, and a task holds several copies of it while sending it to the JVM.
MAX_MEMBER_BYTES = 512 << 20

# Local file header: the signature, fields duplicated in the central directory, and the lengths of two fields to skip.
_LOCAL_HEADER_FORMAT = "<4s22xHH"
_LOCAL_HEADER_BYTES = struct.calcsize(_LOCAL_HEADER_FORMAT)
_LOCAL_SIGNATURE = b"PK\x03\x04"
_ENCRYPTED_FLAG = 0x1
_CHUNK_BYTES = 1 << 20
# Members are distributed in consecutive groups so that a task does not reopen the archive for each one.
_MEMBERS_PER_GROUP = 16

_MEMBER_SCHEMA = (
    "archive_name string, filing_year int, member_name string, error string, size_bytes bigint, "
    "method int, checksum bigint, packed binary, file_path string, offset bigint, packed_bytes bigint, run int"
)
_UNPACKED_SCHEMA = (
    "archive_name string, filing_year int, member_name string, wanted boolean, size_bytes bigint, "
    "text string, error string"
)


def read_archive_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List the ZIP files under a folder by path, so ``unpack`` reads only central directories and wanted members.

    ``filing_year`` is the first year in the file name, falling back to the name of the parent folder.
    """
    path = F.col("file_path")
    year_pattern = r"(?<![0-9])((?:19|20)[0-9]{2})(?![0-9])"
    filing_year = F.coalesce(
        extract_token(base_name(path), year_pattern),
        extract_token(path, rf"/{year_pattern}/[^/]*\z"),
    )
    return read_folder(spark, folder, "*.zip").select(
        base_name(path).alias("archive_name"),
        filing_year.cast("int").alias("filing_year"),
        "landed_at",
        "file_path",
    )


def _read_compressed_chunks(
    archive: BinaryIO, offset: int, size: int
) -> Iterator[bytes] | None:
    """Return a member's compressed bytes in chunks, or None if the offset does not point to a valid member."""
    archive_size = archive.seek(0, io.SEEK_END)
    if not 0 <= offset <= archive_size - _LOCAL_HEADER_BYTES - size:
        return None
    archive.seek(offset)
    signature, name_length, extra_length = struct.unpack(
        _LOCAL_HEADER_FORMAT, archive.read(_LOCAL_HEADER_BYTES)
    )
    archive.read(name_length + extra_length)
    chunks = (
        archive.read(min(_CHUNK_BYTES, size - bytes_read))
        for bytes_read in range(0, size, _CHUNK_BYTES)
    )
    return chunks if signature == _LOCAL_SIGNATURE else None


def _list_members(file: dict) -> Iterator[dict]:
    row = {name: value for name, value in file.items() if name != "file_bytes"}
    with open_file(file) as archive:
        try:
            members = {
                member.filename: member
                for member in zipfile.ZipFile(archive).infolist()
            }
        except (
            zipfile.BadZipFile,
            NotImplementedError,
            ValueError,
            OverflowError,
        ) as error:
            yield row | {"error": f"unreadable archive: {error}"}
            return
        if not members:
            yield row
        for index, (name, member) in enumerate(members.items()):
            offset, size = member.header_offset, member.compress_size
            chunks = (
                _read_compressed_chunks(archive, offset, size)
                if "file_bytes" in file
                else None
            )
            yield row | {
                "member_name": name,
                "error": (
                    "unreadable member: encrypted"
                    if member.flag_bits & _ENCRYPTED_FLAG
                    else None
                ),
                "size_bytes": member.file_size,
                "method": member.compress_type,
                "checksum": member.CRC,
                "packed": chunks and b"".join(chunks),
                "offset": offset,
                "packed_bytes": size,
                "run": index // _MEMBERS_PER_GROUP,
            }


def _decompress_member(
    member: dict,
    chunks: Iterable[bytes] | None,
    decompressors: Decompressors,
    with_text: bool,
) -> dict:
    """Return the member's decompressed ``text`` and size, or an ``error`` describing the failure."""
    if chunks is None:
        return {"error": "unreadable member: not where the directory says"}
    if member["method"] not in decompressors:
        return {"error": f"unreadable member: compression method {member['method']}"}
    decompress = decompressors[member["method"]]()
    declared_size = member["size_bytes"]
    content = bytearray()
    for chunk in chunks:
        try:
            content += decompress(chunk, declared_size + 1 - len(content))
        except (zlib.error, OSError, ValueError, EOFError) as error:
            return {"error": f"unreadable member: {error}"}
        if len(content) > declared_size:
            return {
                "error": f"unreadable member: larger than the {declared_size} bytes that it declares"
            }
    if zlib.crc32(content) != member["checksum"]:
        return {"error": "unreadable member: wrong checksum"}
    return {
        "text": content.decode("utf-8", "replace") if with_text else None,
        "size_bytes": len(content),
    }


def list_members(archives_df: DataFrame) -> DataFrame:
    """Return one row per member without decompressing it, keeping the last of any duplicate names in an archive.

    ``archives_df`` must have ``archive_name``, ``filing_year`` and either ``file_bytes`` or ``file_path``. An
    empty or unreadable archive produces one row with a null ``member_name``; the latter also has an ``error``.
    """
    if "file_bytes" in archives_df.columns:
        files_df = archives_df.select("archive_name", "filing_year", "file_bytes")
    else:
        # Repartition, since a list of paths is tiny regardless of archive size and would otherwise run as one task.
        files_df = spread(
            archives_df.select("archive_name", "filing_year", "file_path")
        )
    return expand_files(files_df, _list_members, StructType.fromDDL(_MEMBER_SCHEMA))


def flag_wanted_members(members_df: DataFrame, names_df: DataFrame) -> DataFrame:
    """Set ``wanted`` on members whose ``member_name`` is in ``names_df``, shuffling few unwanted members' bytes."""
    wanted_df = materialize(
        names_df.select("member_name").distinct().withColumn("wanted", F.lit(True))
    )
    can_broadcast = fits_broadcast(wanted_df)
    if not can_broadcast:
        bloom_flagged_df = mark_bloom_matches(
            members_df, wanted_df, ["member_name"], "likely"
        )
        members_df = bloom_flagged_df.withColumn(
            "packed", F.when(F.col("likely"), F.col("packed"))
        ).drop("likely")
    return members_df.join(
        with_join_hint(wanted_df, can_broadcast), "member_name", "left"
    )


def unpack(
    members_df: DataFrame,
    decompressors: Decompressors = DECOMPRESSORS,
    with_text: bool = True,
    max_member_bytes: int = MAX_MEMBER_BYTES,
) -> DataFrame:
    """Decompress each ``wanted`` member into ``text``, decoded as UTF-8, or record an ``error``.

    All other rows are kept without content, so the same pass can feed the reports. If only the reports
    are needed, ``with_text=False`` runs the same validation but returns no text. A member that exceeds
    its declared size, or declares more than ``max_member_bytes``, is recorded as an error.
    """
    schema = StructType.fromDDL(_UNPACKED_SCHEMA)
    is_wanted = F.col("wanted").eqNullSafe(True)
    pruned_df = members_df.withColumns(
        {"wanted": is_wanted, "packed": F.when(is_wanted, F.col("packed"))}
    )
    open_archives: dict[str, BinaryIO] = {}

    def get_archive(path: str) -> BinaryIO:
        if path not in open_archives:
            while open_archives:
                open_archives.popitem()[1].close()
            open_archives[path] = open_seekable(path)
        return open_archives[path]

    def extract_member(member: dict) -> list[dict]:
        if not member["wanted"] or member["error"] is not None:
            return [member]
        if member["size_bytes"] > max_member_bytes:
            return [
                member
                | {
                    "error": f"unreadable member: declares more than {max_member_bytes} bytes"
                }
            ]
        chunks = None if member["packed"] is None else [member["packed"]]
        if (path := member["file_path"]) is not None:
            chunks = _read_compressed_chunks(
                get_archive(path), member["offset"], member["packed_bytes"]
            )
        return [member | _decompress_member(member, chunks, decompressors, with_text)]

    return expand_rows(
        rebalance(pruned_df, "archive_name", "run"), extract_member, schema
    )


def summarize_archives(unpacked_df: DataFrame) -> DataFrame:
    """Return one row per archive with a readable flag and counts of total, wanted, read and failed members."""
    is_member = F.col("member_name").isNotNull()
    has_error = F.col("error").isNotNull()
    was_read = F.col("wanted") & ~has_error
    return unpacked_df.groupBy("archive_name", "filing_year").agg(
        F.bool_and(is_member | ~has_error).alias("readable"),
        F.count("member_name").alias("members"),
        F.count_if("wanted").alias("wanted_members"),
        F.count_if(is_member & has_error).alias("unreadable_members"),
        F.count_if(was_read).alias("documents"),
        F.sum(F.when(was_read, F.col("size_bytes")).otherwise(0)).alias("xml_bytes"),
    )
