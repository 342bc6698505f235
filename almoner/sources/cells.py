"""Stream files stored in a binary column to Python workers without holding a large file in memory.

Arrow batches are limited by row count, so Spark splits each value into small chunks. The chunks stay in
order within their task and are reassembled in memory or, for large files, spilled to a temporary file.
"""

import io
import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from almoner.functions.arrays import evaluate_once
from almoner.operators.partitions import expand_rows
from almoner.sources.tables import open_seekable

CHUNK_BYTES = 1024
MAX_IN_MEMORY_FILE_BYTES = 4 << 20


def _split_into_chunks(content: Column) -> Column:
    starts = F.sequence(
        F.lit(1), F.greatest(F.length(content), F.lit(1)), F.lit(CHUNK_BYTES)
    )
    return F.transform(starts, lambda start: F.substring(content, start, CHUNK_BYTES))


def _iter_file_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, dict, bytes]]:
    """Yield ``(file number, other columns, bytes)`` for each file's segment of each batch."""
    file_number = 0
    for batch in batches:
        is_first_chunk = batch["_piece_no"].to_numpy() == 0
        boundaries = np.union1d(
            np.flatnonzero(is_first_chunk), [0, batch.num_rows]
        ).tolist()
        rows = (
            batch.drop_columns(["_piece_no", "_piece"])
            .take(pa.array(boundaries[:-1], pa.int64()))
            .to_pylist()
        )
        for row, (start, end) in zip(rows, pairwise(boundaries)):
            file_number += bool(is_first_chunk[start])
            yield file_number, row, b"".join(
                batch["_piece"][start:end].to_numpy(zero_copy_only=False)
            )


@contextmanager
def _assemble_file(segments: Iterator[bytes]) -> Iterator[bytes | str]:
    """Yield the file's bytes or, if they exceed the in-memory limit, the path of a temporary file."""
    buffer = b""
    for segment in segments:
        if len(buffer) + len(segment) > MAX_IN_MEMORY_FILE_BYTES:
            with tempfile.NamedTemporaryFile(prefix="almoner-") as spill_file:
                spill_file.writelines(chain([buffer, segment], segments))
                spill_file.flush()
                yield spill_file.name
            return
        buffer += segment
    yield buffer


def _iter_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for _, segments in groupby(_iter_file_segments(batches), itemgetter(0)):
        _, row, first_segment = next(segments)
        with _assemble_file(
            chain([first_segment], map(itemgetter(2), segments))
        ) as content:
            yield row | {"file_bytes": content}


def open_file(row: dict) -> BinaryIO:
    """Open the file for an ``expand_files`` row, using ``file_bytes`` if present and ``file_path`` otherwise."""
    content = row["file_bytes"] if "file_bytes" in row else row["file_path"]
    return io.BytesIO(content) if isinstance(content, bytes) else open_seekable(content)


def expand_files(
    files_df: DataFrame, expand_fn: Callable[[dict], Iterable[dict]], schema: StructType
) -> DataFrame:
    """Apply ``expand_rows`` to files, which ``expand_fn`` reads via ``open_file``. Null ``file_bytes`` is read as empty."""
    if "file_bytes" not in files_df.columns:
        return expand_rows(files_df, expand_fn, schema)
    chunks = F.posexplode(
        evaluate_once(F.coalesce("file_bytes", F.lit(b"")), _split_into_chunks)
    ).alias("_piece_no", "_piece")
    return expand_rows(
        files_df.select("*", chunks).drop("file_bytes"), expand_fn, schema, _iter_files
    )
