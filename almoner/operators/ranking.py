"""Order-dependent operators that avoid sorting an entire table or group in a single task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almoner.functions.lookups import collection_literal
from almoner.session import materialize

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_PARTITION_ROW_MASK = (1 << 33) - 1


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Deduplicate to the highest-ranking row per key, with optional aggregates over all rows for that key.

    ``order_by`` columns are compared in order, with nulls lowest; the remaining columns break ties. Using
    an aggregation instead of a window shuffles only one row per key and task, even for hot keys.
    """
    aggregates = aggregates or {}
    other_columns = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_columns)).alias("_winner"),
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return latest_df.select(*keys, "_winner.*", *aggregates).select(
        *df.columns, *aggregates
    )


def first_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows overall or per group, with a 1-based row number in ``place``.

    Each task keeps only its local top ``n`` before the shuffle.
    """
    candidates_df = df if per else df.orderBy(*order_by).limit(n)
    row_number = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return candidates_df.select(row_number.alias("place"), "*").filter(
        F.col("place") <= n
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> tuple[DataFrame, int]:
    """Add a consecutive 0-based row index in the given order; also return the row count.

    Range partitions are indexed in parallel, then offset by the sizes of the preceding partitions.
    Range boundaries come from sampling, so the partitions are materialized before they are counted.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_row": F.monotonically_increasing_id().bitwiseAND(_PARTITION_ROW_MASK),
            }
        )
    )
    partition_sizes = dict(partitioned_df.groupBy("_range").count().collect())
    offsets = [
        0,
        *accumulate(
            partition_sizes.get(i, 0)
            for i in range(max(partition_sizes, default=0) + 1)
        ),
    ]
    row_index = collection_literal(offsets, "array<bigint>")[F.col("_range")] + F.col(
        "_row"
    )
    return (
        partitioned_df.withColumn(output_col, row_index).drop("_range", "_row"),
        offsets[-1],
    )


def running_total(
    df: DataFrame, group_col: str, order_by: str, weight_col: str
) -> DataFrame:
    """Add the per-group inclusive cumulative sum (``running``) and overall sum (``total``) of ``weight_col``.

    A large group spans many range partitions. One window runs within each partition and another over
    the partition subtotals, so neither grows with the group size. ``group_col`` must not contain nulls.
    """
    partitioned_df = materialize(
        df.repartitionByRange(group_col, order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(group_col)
    offsets_df = (
        partitioned_df.groupBy(group_col, "_range")
        .agg(F.sum(weight_col).alias("subtotal"))
        .select(
            group_col,
            "_range",
            (
                F.sum("subtotal").over(group_window.orderBy("_range"))
                - F.col("subtotal")
            ).alias("_earlier"),
            F.sum("subtotal").over(group_window).alias("total"),
        )
    )
    partition_window = (
        Window.partitionBy(group_col, "_range")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.join(offsets_df, [group_col, "_range"])
        .withColumn(
            "running", F.col("_earlier") + F.sum(weight_col).over(partition_window)
        )
        .drop("_range", "_earlier")
    )
