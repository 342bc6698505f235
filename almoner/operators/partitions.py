"""Helpers for repartitioning, per-partition processing and aggregating partial results."""

import gc
import io
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import SparkContext, TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 16 << 20
BATCH_ROWS = 10_000
FAN_IN = 32
# Maximum combined size of partial sums collected to the driver; larger ones are merged on executors first.
DRIVER_BYTES = 256 << 10

_CONVERSION_CHUNK_BYTES = 256 << 10


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan to the default parallelism if it has fewer partitions; larger scans are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, *keys)


def rebalance(chunks_df: DataFrame, *keys: str) -> DataFrame:
    """Rebalance chunks of unevenly sized files so that no single task processes an entire large file.

    Adaptive execution chooses the number of partitions from the actual shuffle size.
    """
    return chunks_df.hint("rebalance", *keys)


def _each_row(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting in small chunks to avoid holding a second copy of a batch in memory."""
    for batch in batches:
        chunk_rows = max(
            batch.num_rows * _CONVERSION_CHUNK_BYTES // max(batch.nbytes, 1), 1
        )
        for start in range(0, batch.num_rows, chunk_rows):
            yield from batch.slice(start, chunk_rows).to_pylist()


def expand_rows(
    df: DataFrame,
    expand: Callable[[dict], Iterable[dict]],
    schema: StructType,
    read: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]] = _each_row,
) -> DataFrame:
    """Flat-map ``expand`` over file-sized rows, using ``read`` to decode each partition's batches into rows.

    Output rows are emitted in Arrow batches of bounded size.
    """
    arrow_schema = to_arrow_schema(schema)

    def expand_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for row in read(batches):
            for output_row in expand(row):
                buffer.append(output_row)
                buffer_size += sum(
                    len(value)
                    for value in output_row.values()
                    if isinstance(value, (bytes, str))
                )
                if buffer_size >= BATCH_BYTES or len(buffer) >= BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(expand_partition, schema)


def arrays_to_matrix(arrays: pa.ListArray, width: int) -> np.ndarray:
    """Convert equal-length Arrow lists of doubles to a NumPy matrix, with NaN for null."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), width)


def matrix_to_arrays(matrix: np.ndarray) -> pa.ListArray:
    """Convert a NumPy matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def freeze_gc() -> None:
    """Exclude the worker's loaded modules from post-task garbage collection, which can take longer than a short task."""
    if not gc.get_freeze_count():
        gc.freeze()


class BroadcastCode:
    """Broadcasts functions and classes once so that they are not pickled into each of thousands of short jobs."""

    def __init__(self, context: SparkContext, definitions: Sequence[Callable]):
        definitions_by_name = {
            (definition.__module__, definition.__qualname__): definition
            for definition in definitions
        }
        self._shared = context.broadcast(
            {"pickled": cloudpickle.dumps(definitions_by_name)}
        )

    def task(self, func: Callable) -> Callable:
        """Return a lightweight proxy for a one-argument function built from the broadcast definitions and plain data."""
        broadcast = self._shared
        pickled_func = pickle.dumps(func)

        def proxy(arg: object) -> object:
            if "definitions" not in (cache := broadcast.value):
                cache["definitions"] = pickle.loads(cache["pickled"])
                freeze_gc()

            class BroadcastUnpickler(pickle.Unpickler):
                def find_class(self, module: str, name: str) -> object:
                    return cache["definitions"].get(
                        (module, name)
                    ) or super().find_class(module, name)

            return BroadcastUnpickler(io.BytesIO(pickled_func)).load()(arg)

        return proxy


def sum_over_partitions(
    df: DataFrame,
    aggregate_partition: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Compute one fixed-size array per partition and return their element-wise sum.

    Uses tree aggregation, so no process receives many more than ``FAN_IN`` arrays. Unless the arrays are
    small, the final merge runs on an executor and the driver receives one array regardless of partition count.
    """
    schema = "task int, total binary"

    def serialize(total: np.ndarray) -> list[pa.RecordBatch]:
        freeze_gc()
        task_id = pa.array([TaskContext.get().partitionId()], pa.int32())
        return [
            pa.record_batch(
                {
                    "task": task_id,
                    "total": [
                        np.broadcast_to(total, shape).astype(np.float64).tobytes()
                    ],
                }
            )
        ]

    def merge(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        # Sum in partition order to keep the floating-point result deterministic.
        rows = sorted(
            (row for batch in batches for row in batch.to_pylist()),
            key=lambda row: row["task"],
        )
        return sum(
            (np.frombuffer(row["total"]).reshape(shape) for row in rows),
            np.zeros(shape),
        )

    sums_df = df.mapInArrow(
        lambda batches: iter(serialize(aggregate_partition(batches))), schema
    )
    num_partitions = df.rdd.getNumPartitions()
    while (
        num_partitions > FAN_IN
        or num_partitions > 1
        and num_partitions * 8 * math.prod(shape) > DRIVER_BYTES
    ):
        num_partitions = math.ceil(num_partitions / FAN_IN)
        sums_df = sums_df.repartition(num_partitions, "task").mapInArrow(
            lambda batches: iter(serialize(merge(batches))), schema
        )
    return merge(sums_df.toArrow().to_batches())
