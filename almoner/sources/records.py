"""Split CSV files into records, using input splits that tasks read in parallel.

A split contains the lines that start in its byte range. When quoted fields may contain line breaks,
a task cannot tell on its own whether its first line starts a record. A first pass therefore computes
two bits per split: whether it ends inside quotes when starting outside, and when starting inside. A
prefix scan over these transitions gives each split its actual initial quote state. A task then skips
any record started by an earlier split, and reads past its end offset to complete its last record.
Only split metadata is shuffled, never the lines themselves.

A quote opens a quoted field only at the start of a field, so quotes within unquoted text are literal.
"""

import codecs
import io
import math
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from almoner.operators.partitions import expand_rows
from almoner.sources.tables import Files, resolve_file_system

# Without this limit, an unclosed quote would load the rest of the file into one task's memory.
MAX_RECORD_BYTES = 512 << 20

_BLOCK_BYTES = 2 << 20
_READ_ON_BYTES = 16 << 10
_MIN_SPLIT_BYTES = 1 << 20
_OPEN_COST_BYTES = 64 << 10
# Compressed files can only be read from the start, so each is a single split.
_COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2|zst)\z"
_QUOTE, _COMMA, _LINE_FEED = b'",\n'
_SPLIT_COLUMNS = ("file_bytes", "start", "end", "in_quotes")


def find_line_ends(
    lines: bytes, in_quotes: bool, multi_line: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Return the end offset of each complete line, and whether that offset is inside a quoted field.

    An even-length run of quotes leaves the state unchanged. An odd-length run closes an open field;
    otherwise it opens a quoted field at the start of a field, and is literal text anywhere else.
    """
    data = np.frombuffer(lines, np.uint8)
    line_ends = np.flatnonzero(data == _LINE_FEED) + 1
    if not multi_line:
        return line_ends, np.zeros(len(line_ends), bool)
    quote_offsets = np.flatnonzero(data == _QUOTE)
    run_starts = np.flatnonzero(np.diff(quote_offsets, prepend=-2) > 1)
    odd_run_offsets = quote_offsets[
        run_starts[np.diff(run_starts, append=len(quote_offsets)) % 2 == 1]
    ]
    starts_field = (odd_run_offsets == 0) | np.isin(
        data[odd_run_offsets - 1], (_COMMA, _LINE_FEED)
    )
    flips = np.cumsum(starts_field) + in_quotes
    is_open = (flips - np.maximum.accumulate(np.where(starts_field, 0, flips))) % 2 == 1
    return (
        line_ends,
        np.append(in_quotes, is_open)[np.searchsorted(odd_run_offsets, line_ends)],
    )


def _open_at_line(split: dict, start: int) -> BinaryIO:
    """Open the split's file and seek to the first line that begins at or after ``start``."""
    if "file_bytes" in split:
        file = io.BufferedReader(io.BytesIO(split["file_bytes"] or b""))
    else:
        file_system, path = resolve_file_system(split["file_path"])
        file = io.BufferedReader(
            file_system.open_input_file(path)
            if start
            else file_system.open_input_stream(path)
        )
    if start:
        file.seek(start - 1)
        file.readline(-1 if split["end"] is None else split["end"] - start + 1)
    return file


def _read_line_blocks(file: BinaryIO, size: float, block_bytes: int) -> Iterator[bytes]:
    """Yield the lines that begin within the next ``size`` bytes in bounded blocks, each line ending in a line feed."""
    while size > 0 and (block := file.read(min(block_bytes, size))):
        block += b"" if block.endswith(b"\n") else file.readline()
        size -= len(block)
        yield block if block.endswith(b"\n") else block + b"\n"


def _read_split_blocks(file: BinaryIO, start: int, end: int | None) -> Iterator[bytes]:
    """Yield blocks from a file opened at ``start``, up to ``end``, or to EOF if ``end`` is None."""
    size = (math.inf if end is None else end) - (file.tell() if start else 0)
    for index, block in enumerate(_read_line_blocks(file, size, _BLOCK_BYTES)):
        yield block if start or index else block.removeprefix(codecs.BOM_UTF8)


def _compute_quote_transitions(split: dict) -> list[dict]:
    states = [False, True]
    if split["end"] is not None:
        with _open_at_line(split, split["start"]) as file:
            for block in _read_split_blocks(file, split["start"], split["end"]):
                transitions = {
                    state: bool(find_line_ends(block, state)[1][-1])
                    for state in set(states)
                }
                states = [transitions[state] for state in states]
    return [split | {"from_outside": states[0], "from_inside": states[1]}]


def _with_quote_state(splits: DataFrame) -> DataFrame:
    """Add ``in_quotes``: the parity of state flips since the last split whose end state is independent of its start."""
    schema = StructType(
        [
            *splits.schema,
            *StructType.fromDDL("from_outside boolean, from_inside boolean"),
        ]
    )
    preceding_window = (
        Window.partitionBy("file_path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    flips_df = expand_rows(splits, _compute_quote_transitions, schema).withColumn(
        "flips", F.count_if("from_outside").over(preceding_window)
    )
    flips_at_reset = F.max(
        F.when(F.col("from_outside") == F.col("from_inside"), F.col("flips"))
    ).over(preceding_window)
    in_quotes = (F.col("flips") - F.coalesce(flips_at_reset, F.lit(0))) % 2 == 1
    return flips_df.select(*splits.columns, in_quotes.alias("in_quotes"))


def split_files(spark: SparkSession, files: Files, multi_line: bool) -> DataFrame:
    """One row per split, sized like Spark's own by ``spark.sql.files.maxPartitionBytes``. A table cell is one split."""
    if isinstance(files, DataFrame):
        return files.selectExpr(
            "file_path",
            "file_bytes",
            "0L AS start",
            "BIGINT(NULL) AS end",
            "false AS in_quotes",
        )
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(files)
    )
    total_bytes, max_file_bytes = (
        files_df.agg(F.sum(F.col("length") + _OPEN_COST_BYTES), F.max("length"))
        .fillna(0)
        .first()
    )
    max_partition_conf = spark.conf.get("spark.sql.files.maxPartitionBytes")
    max_partition_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            max_partition_conf
        )
    )
    task_bytes = max(
        min(total_bytes // spark.sparkContext.defaultParallelism, max_partition_bytes),
        _MIN_SPLIT_BYTES,
    )
    split_bytes = min(task_bytes, max_partition_bytes)
    num_partitions = total_bytes // task_bytes + 1

    last_byte = F.when(F.col("path").rlike(_COMPRESSED_SUFFIX_PATTERN), 0).otherwise(
        F.greatest(F.col("length") - 1, F.lit(0))
    )
    end = F.when(
        F.col("start") + split_bytes <= last_byte, F.col("start") + split_bytes
    ).alias("end")
    offsets_df = files_df.withColumn(
        "start", F.explode(F.sequence(F.lit(0), last_byte, F.lit(split_bytes)))
    )
    splits = offsets_df.select(F.col("path").alias("file_path"), "start", end)
    if multi_line and max_file_bytes > split_bytes:
        return _with_quote_state(splits.repartition(num_partitions)).repartition(
            num_partitions
        )
    return splits.withColumn("in_quotes", F.lit(False)).repartition(num_partitions)


def _read_records(
    split: dict, start: int, end: int | None, skip_first: bool, multi_line: bool
) -> Iterator[pa.Array]:
    """Yield batches of records that end after ``start`` and begin before ``end``, without the trailing line feed."""
    in_quotes = start > 0 and split["in_quotes"]
    pending = bytearray()
    unclosed_quote_error = ValueError(
        f"a quoted field in {split['file_path']} is not closed"
    )
    with _open_at_line(split, start) as file:
        for block in _read_split_blocks(file, start, end):
            line_ends, is_quoted = find_line_ends(block, in_quotes, multi_line)
            in_quotes, offsets = bool(is_quoted[-1]), np.append(
                0, len(pending) + line_ends[~is_quoted]
            )
            pending += block
            if len(offsets) > 1:
                buffers = [None, pa.py_buffer(offsets), pa.py_buffer(pending)]
                records = pa.Array.from_buffers(
                    pa.large_binary(), len(offsets) - 1, buffers
                )
                yield pc.binary_slice(records[int(skip_first) :], 0, -1).cast(
                    pa.binary()
                )
                skip_first, pending = False, pending[offsets[-1] :]
            if len(pending) > MAX_RECORD_BYTES:
                raise unclosed_quote_error
        if in_quotes and not (skip_first and start):
            for block in _read_line_blocks(
                file, MAX_RECORD_BYTES - len(pending), _READ_ON_BYTES
            ):
                line_ends, is_quoted = find_line_ends(block, in_quotes=True)
                if not is_quoted.all():
                    yield pa.array(
                        [pending + block[: line_ends[~is_quoted][0] - 1]], pa.binary()
                    )[int(skip_first) :]
                    return
                pending += block
            raise unclosed_quote_error


def with_header(splits: DataFrame, multi_line: bool) -> DataFrame:
    """Add ``header``, the bytes of the first record of each split's file. Only the start of the file is read."""

    def add_header(split: dict) -> list[dict]:
        records = [
            record
            for batch in _read_records(split, 0, 1, False, multi_line)
            for record in batch.to_pylist()
        ]
        return [split | {"header": records[0] if records else None}]

    return expand_rows(
        splits,
        add_header,
        StructType([*splits.schema, *StructType.fromDDL("header binary")]),
    )


def split_into_records(splits: DataFrame, multi_line: bool) -> DataFrame:
    """Return the bytes of each non-header ``record``, with ``file_path`` and any columns added to the splits.

    Only a line feed terminates a record. With ``multi_line`` it must be outside quotes, and the job
    fails if a quoted field is not closed before EOF or within ``MAX_RECORD_BYTES``.
    """
    passthrough_schema = splits.drop(*_SPLIT_COLUMNS).schema

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(batch.num_rows):
                [split] = batch.slice(index, 1).to_pylist()
                skip_first = split["start"] == 0 or split["in_quotes"]
                for records in _read_records(
                    split, split["start"], split["end"], skip_first, multi_line
                ):
                    yield batch.select(passthrough_schema.names).take(
                        np.full(len(records), index)
                    ).append_column("record", records)

    return splits.mapInArrow(
        read_partition,
        StructType([*passthrough_schema, *StructType.fromDDL("record binary")]),
    )
