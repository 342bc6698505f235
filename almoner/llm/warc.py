"""Write web pages to WARC archives, and read archives of any size in parallel.

A WARC file has no index, and a payload may contain bytes that look like a record, so a task cannot
tell where the first real record in its byte range starts. Each task therefore lists every candidate
record with the offset of its successor, and only candidates reachable from offset 0 are read.
"""

import base64
import hashlib
import io
import math
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, count
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from almoner.llm.expressions import null_to_empty
from almoner.llm.frames import with_group_aggregates
from almoner.llm.warc_format import (
    BLANK_LINE,
    GZIP_MAGIC,
    PLAIN_MAGIC,
    encode_record,
    encode_header,
    parse_header_fields,
    read_record_at,
)
from almoner.operators.joins import prepare_lookup
from almoner.operators.partitions import expand_rows
from almoner.session import store
from almoner.sources.tables import resolve_file_system, qualify_path

FILE_BYTES = 1 << 30
RANGE_BYTES = 4 << 20
GZIP_LEVEL = 3

_TASK_BYTES = 64 << 20
_BUFFER_BYTES = 1 << 20
_ROW_BATCH_SIZE = 256
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CANDIDATE_SCHEMA = "path string, offset long, successor long, exit long"
_RECORD_SCHEMA = (
    "path string, offset long, record_id string, record_type string, date string, url string, page_id long, "
    "refers_to_record string, payload_digest string, payload_bytes long, payload binary, error string"
)


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in upper-case base32, the encoding used in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def _encode_page(page: dict, date: str, gzip_level: int | None) -> bytes:
    payload = page["payload"]
    is_revisit = page["original_id"] is not None
    digest = payload_digest(payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"]
        and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(page["original_id"], digest) if is_revisit else None
        ),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = encode_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    return encode_record(
        fields, http_header if is_revisit else http_header + payload, gzip_level
    )


def _with_original_ids(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return ``page_id``, ``url``, ``payload`` and, for duplicates, the payload's largest page id as ``original_id``."""
    pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        null_to_empty(F.col("html")).cast("binary").alias("payload"),
    )
    content_hash = F.unhex(F.sha2("payload", 256))
    hashes_df = pages.filter(F.length("payload") >= min_revisit_bytes).select(
        "page_id", content_hash.alias("content")
    )
    hashes_df = store(hashes_df, "payload-digests")
    grouped_df = with_group_aggregates(
        hashes_df, ["content"], ["page_id"], original_id=F.max("page_id")
    )
    revisits_df = grouped_df.filter(
        ~F.col("page_id").eqNullSafe(F.col("original_id"))
    ).distinct()
    join_condition = F.col("page_id").eqNullSafe(F.col("revisit_id")) & (
        content_hash == F.col("content")
    )
    lookup_df = prepare_lookup(revisits_df.withColumnRenamed("page_id", "revisit_id"))
    return pages.join(lookup_df, join_condition, "left").drop("revisit_id", "content")


def _write_archive(
    directory: str, file_name: str, records: Iterable[bytes], file_bytes: int
) -> int:
    """Write records up to the target size via a temp file and rename, so a failed task leaves no partial archive."""
    file_system, dir_path = resolve_file_system(directory)
    file_system.create_dir(dir_path)
    temp_path = f"{dir_path}/.{file_name}.{uuid.uuid4().hex}.open"
    size = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        for record in records:
            size += file.write(record)
            if size >= file_bytes:
                break
    file_system.move(temp_path, f"{dir_path}/{file_name}")
    return size


def write_warc(
    pages: DataFrame,
    directory: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    gzip_level: int | None = GZIP_LEVEL,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one record per row (``page_id``, ``url``, ``html``) to new files and return their ``path`` and ``length``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written
    as a response and the others as revisits of it. Null HTML is treated as empty, a null URL or id is
    omitted from the record, and a null id sorts lowest. Duplicate rows are all written, with the same
    record id. Spaces and control characters in URLs are percent-encoded. Pages are never split across
    records. Other columns are ignored, and empty input writes no files.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    directory = qualify_path(pages.sparkSession, directory)
    run_id = uuid.uuid4().hex[:12]
    extension = ".warc" if gzip_level is None else ".warc.gz"

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROW_BATCH_SIZE):
                for page in batch.slice(start, _ROW_BATCH_SIZE).to_pylist():
                    yield _encode_page(page, date, gzip_level)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = encode_batches(batches)
        for file_index, first_record in zip(count(), records):
            file_name = f"pages-{run_id}-{TaskContext.get().partitionId():05d}-{file_index:03d}{extension}"
            size = _write_archive(
                directory, file_name, chain([first_record], records), file_bytes
            )
            yield pa.record_batch(
                {"path": [f"{directory}/{file_name}"], "length": [size]}
            )

    return store(
        _with_original_ids(pages, min_revisit_bytes).mapInArrow(
            write_partition, "path string, length long"
        ),
        "archives",
    )


def list_archives(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of the ``.warc`` and ``.warc.gz`` files in a directory."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(directory).select("path", "length")


def _open(path: str) -> BinaryIO:
    file_system, file_path = resolve_file_system(path)
    return io.BufferedReader(file_system.open_input_file(file_path), _BUFFER_BYTES)


def _scan_range(part: dict) -> Iterator[dict]:
    """Yield each candidate record starting in a byte range, with its successor and its chain's ``exit`` offset."""
    path = part["path"]
    start = part["offset"]
    end = part["end"]
    gzipped = path.endswith(".gz")
    magic = GZIP_MAGIC if gzipped else PLAIN_MAGIC
    successors = {}
    exits = {}
    with _open(path) as file:
        file.seek(start)
        for match in re.finditer(
            re.escape(magic), file.read(end - start + len(magic) - 1)
        ):
            if record := read_record_at(
                file, start + match.start(), part["length"], gzipped, with_block=False
            ):
                successors[start + match.start()] = record.successor
    for offset, successor in reversed(successors.items()):
        exits[offset] = successor if successor >= end else exits.get(successor)
        yield {
            "path": path,
            "offset": offset,
            "successor": successor,
            "exit": exits[offset],
        }


def _describe(header: bytes, block: bytes) -> dict:
    fields = parse_header_fields(header)
    record_type = fields.get("warc-type")
    page_id = fields.get("page-id", "")
    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    metadata = {
        "record_id": fields.get("warc-record-id"),
        "record_type": record_type,
        "date": fields.get("warc-date"),
        "url": fields.get("warc-target-uri"),
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "refers_to_record": fields.get("warc-refers-to"),
    }
    if record_type == "revisit":
        return metadata | {
            "payload_digest": declared_digest if algorithm == "sha1" else None
        }
    payload = (
        block.partition(BLANK_LINE)[2]
        if fields.get("content-type", "").startswith("application/http")
        else block
    )
    digest = payload_digest(payload)
    error = (
        "wrong payload digest"
        if algorithm == "sha1"
        and len(declared_digest) == len(digest)
        and declared_digest != digest
        else None
    )
    return metadata | {
        "payload_digest": digest,
        "payload_bytes": len(payload),
        "payload": payload,
        "error": error,
    }


def _read_range(part: dict) -> Iterator[dict]:
    """Yield consecutive records from a verified offset to the end of its byte range."""
    path, offset = part["path"], part["offset"]
    with _open(path) as file:
        while offset < part["end"]:
            record = read_record_at(
                file, offset, part["length"], path.endswith(".gz"), with_block=True
            )
            if record is None:
                yield {"path": path, "offset": offset, "error": "broken chain"}
                return
            yield {"path": path, "offset": offset} | _describe(
                record.header, record.block
            )
            offset = record.successor


def _find_reachable_offsets(
    candidates_df: DataFrame, starts_df: DataFrame, max_ranges: int
) -> DataFrame:
    """Return the offsets at which the record chain from the start of each file enters a new byte range.

    Chains are already compressed to one hop per range. Uses pointer jumping: each iteration marks the targets
    of reached hops and doubles every pointer, so the iteration count is logarithmic in the ranges per file.
    """
    join_keys = ["path", "offset"]
    entry_points_df = (
        candidates_df.select("path", F.col("exit").alias("offset"))
        .dropna()
        .union(starts_df)
        .distinct()
    )
    hops_df = candidates_df.dropna(subset="exit").join(
        entry_points_df, join_keys, "left_semi"
    )
    hops_df = hops_df.select(
        *join_keys,
        "exit",
        F.col("exit").alias("jump"),
        (F.col("offset") == 0).alias("reached"),
    )
    for _ in range(max(max_ranges - 2, 0).bit_length()):
        hops_df = store(hops_df, "hops")
        targets_df = hops_df.filter("reached").select(
            "path", F.col("jump").alias("offset"), F.lit(True).alias("landed")
        )
        next_hops_df = hops_df.select(
            "path", F.col("offset").alias("jump"), F.col("jump").alias("further")
        )
        reached = F.coalesce("landed", "reached").alias("reached")
        hops_df = hops_df.join(targets_df, join_keys, "left").join(
            next_hops_df, ["path", "jump"], "left"
        )
        hops_df = hops_df.select(
            *join_keys, "exit", F.col("further").alias("jump"), reached
        )
    return hops_df.filter("reached").select("path", F.col("exit").alias("offset"))


def read_warc(
    archives: DataFrame, with_payloads: bool = True, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read ``archives`` (``path``, ``length``) into one row per record, even if payloads contain record-like bytes.

    ``payload``, ``payload_bytes`` and ``payload_digest`` describe the HTTP body, or the whole block for
    non-HTTP records; a revisit has only its declared digest. A corrupt record yields a row with an ``error``,
    and nothing after a break in a file's record chain is returned. Empty files yield no rows, and a file
    listed twice is read once.
    """
    length, offset = F.col("length"), F.col("offset")
    files_df = store(
        archives.select("path", "length").dropna().filter(length > 0).distinct(),
        "archives",
    )
    total_bytes, max_file_bytes = (
        size or 0 for size in files_df.agg(F.sum(length), F.max(length)).first()
    )
    num_partitions = max(
        math.ceil(total_bytes / _TASK_BYTES),
        archives.sparkSession.sparkContext.defaultParallelism,
    )

    def flat_map_ranges(
        offsets_df: DataFrame,
        func: Callable[[dict], Iterator[dict]],
        schema: StructType,
    ) -> DataFrame:
        splits_df = offsets_df.withColumn(
            "end", F.least(offset - offset % range_bytes + range_bytes, length)
        )
        return expand_rows(
            splits_df.repartition(num_partitions, "path", "offset"), func, schema
        )

    starts_df = files_df.select("path", F.lit(0).cast("long").alias("offset"))
    ranges_df = files_df.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), length - 1, F.lit(range_bytes)))
    )
    candidates_df = flat_map_ranges(
        ranges_df, _scan_range, StructType.fromDDL(_CANDIDATE_SCHEMA)
    )
    exits_df = _find_reachable_offsets(
        store(candidates_df, "candidates"),
        starts_df,
        math.ceil(max_file_bytes / range_bytes),
    )
    fields = [
        field
        for field in StructType.fromDDL(_RECORD_SCHEMA)
        if with_payloads or field.name != "payload"
    ]
    return flat_map_ranges(
        starts_df.union(exits_df).join(files_df, "path").filter(offset < length),
        _read_range,
        StructType(fields),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Drop ``payload`` and give each revisit the ``payload_bytes`` and page id (``refers_to``) of its response.

    Both stay null if the referenced response is not in ``records``.
    """

    def response_value(col_name: str) -> Column:
        return F.max(F.when(F.col("refers_to_record").isNull(), F.col(col_name)))

    metadata_df = store(records.drop("payload"), "records")
    metadata_df = metadata_df.withColumn(
        "held_by", F.coalesce("refers_to_record", "record_id")
    )
    aggregates = {
        "held_bytes": response_value("payload_bytes"),
        "held_page": response_value("page_id"),
    }
    resolved_df = with_group_aggregates(
        metadata_df, ["held_by"], ["path", "offset"], **aggregates
    )
    refers_to = F.when(F.col("record_type") == "revisit", F.col("held_page"))
    columns = {
        "payload_bytes": F.coalesce("payload_bytes", "held_bytes"),
        "refers_to": refers_to,
    }
    return resolved_df.withColumns(columns).drop("held_by", *aggregates)
