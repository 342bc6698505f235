"""Pairwise Pearson correlations for columns with missing values."""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almoner.functions.lookups import quoted_col
from almoner.operators.partitions import arrays_to_matrix
from almoner.operators.ranking import first_n
from almoner.operators.rows import unpivot_cells, column_name

# Below this ratio of centered to uncentered sum of squares, cancellation has cost too much precision.
_PRECISION_THRESHOLD = 1e-4
_MOMENTS = (
    "pairs",
    "origin_a",
    "origin_b",
    "mean_a",
    "mean_b",
    "spread_aa",
    "spread_bb",
    "spread_ab",
)


def _clamp_correlation(r: Column) -> Column:
    return F.when(F.abs(r) > 1, F.signum(r)).otherwise(r)


def _batch_moments(matrix: np.ndarray) -> np.ndarray:
    """Compute the moments of each column pair (a, b) over the rows where both are non-null.

    Returns the count, the origin, mean and sum of squared deviations (M2) of a, and the co-moment.
    Each mean is relative to a nearby origin to preserve precision. Matrix products on median-centered
    columns cover nearly all pairs; pairs whose mean is far from the median are recomputed individually.
    """
    not_null = ~np.isnan(matrix)
    medians = np.array(
        [
            np.median(column[valid]) if valid.any() else 0.0
            for column, valid in zip(matrix.T, not_null.T)
        ]
    )
    values = np.where(not_null, matrix - medians, 0.0)
    mask = not_null.astype(np.float64)
    counts = mask.T @ mask
    sums = values.T @ mask
    sum_squares = np.square(values).T @ mask
    origins = np.repeat(medians[:, None], len(medians), axis=1)
    means = sums / np.maximum(counts, 1)
    m2 = sum_squares - sums * means
    comoments = values.T @ values - sums * means.T
    for a, b in zip(*np.nonzero(m2 < _PRECISION_THRESHOLD * sum_squares)):
        pair = matrix[not_null[:, a] & not_null[:, b]][:, [a, b]]
        # Shift by an observed value so that a constant column has an M2 of exactly 0.
        shifted = pair - pair[0]
        centered = shifted - shifted.mean(axis=0)
        origins[a, b], means[a, b] = pair[0, 0], shifted[:, 0].mean()
        m2[a, b], comoments[a, b] = centered[:, 0] @ centered
        comoments[b, a] = comoments[a, b]
    return np.array([counts, origins, means, m2, comoments])


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    counts = left[0] + right[0]
    origins = np.where(left[0] > 0, left[1], right[1])
    delta = right[1] - origins + right[2] - left[2]
    right_weight = right[0] / np.maximum(counts, 1)
    second_moments = (
        left[3:] + right[3:] + left[0] * right_weight * delta * [delta, delta.T]
    )
    return np.array([counts, origins, left[2] + delta * right_weight, *second_moments])


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the correlation ``r`` of each ordered column pair over the ``pairs`` rows where both are non-null.

    ``r`` is null if either column is constant on those rows. Each task aggregates its rows into a few
    moments per pair, centered on the pair's own means, so values in other rows cannot degrade precision.
    """
    num_columns = len(columns)

    def compute_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partials = (
            _batch_moments(arrays_to_matrix(batch["values"], num_columns))
            for batch in batches
        )
        counts, origins, means, m2, comoments = reduce(
            _merge_moments, partials, np.zeros((5, num_columns, num_columns))
        )
        moments = zip(
            _MOMENTS, (counts, origins, origins.T, means, means.T, m2, m2.T, comoments)
        )
        pair_keys = {
            "column_a": np.repeat(columns, num_columns),
            "column_b": np.tile(columns, num_columns),
        }
        yield pa.record_batch(
            pair_keys | {name: moment.ravel() for name, moment in moments}
        )

    schema = "column_a string, column_b string, " + ", ".join(
        f"{name} double" for name in _MOMENTS
    )
    values_df = df.select(
        F.array(*(quoted_col(name).cast("double") for name in columns)).alias("values")
    )
    window = Window.partitionBy("column_a", "column_b")
    count = F.col("pairs")
    global_means = {
        x: F.try_divide(
            F.sum(count * F.col(f"mean_{x}")).over(window), F.sum(count).over(window)
        )
        for x in "ab"
    }
    moments_df = values_df.mapInArrow(compute_partition_moments, schema)
    for x in "ab":
        origin, mean = F.col(f"origin_{x}"), F.col(f"mean_{x}")
        moments_df = moments_df.withColumn(
            f"mean_{x}", origin - F.max_by(origin, count).over(window) + mean
        )
        moments_df = moments_df.withColumn(x, mean - global_means[x])

    def comoment(x: str, y: str) -> Column:
        return F.sum(F.col(f"spread_{x}{y}") + count * F.col(x) * F.col(y))

    def has_variance(x: str) -> Column:
        mean = F.when(count > 0, F.col(f"mean_{x}"))
        return (F.max(f"spread_{x}{x}") > 0) | (F.min(mean) < F.max(mean))

    r = F.when(F.col("column_a") == F.col("column_b"), 1.0).otherwise(
        _clamp_correlation(
            F.try_divide(
                comoment("a", "b"), F.sqrt(comoment("a", "a") * comoment("b", "b"))
            )
        )
    )
    agg_exprs = F.sum(count).cast("bigint").alias("pairs"), F.when(
        has_variance("a") & has_variance("b"), r
    ).alias("r")
    return moments_df.groupBy("column_a", "column_b").agg(*agg_exprs)


def top_correlated(
    df: DataFrame, target: str, columns: Sequence[str], n: int
) -> DataFrame:
    """Return the ``n`` columns with the highest signed correlation ``r`` with ``target``, ranking ``target`` first."""
    long_df = unpivot_cells(
        df.withColumn("_target", quoted_col(target).cast("double")),
        columns,
        "double",
        keep=["_target"],
    )
    denominator = F.sqrt(
        F.regr_sxx("_target", "value") * F.regr_syy("_target", "value")
    )
    r = _clamp_correlation(F.try_divide(F.regr_sxy("_target", "value"), denominator))
    is_target = F.col("column_name") == target
    correlations_df = (
        long_df.groupBy("column_no")
        .agg(r.alias("r"))
        .select(column_name(columns), "r")
        .dropna()
    )
    correlations_df = correlations_df.withColumn(
        "r", F.when(is_target, 1.0).otherwise(F.col("r"))
    )
    return first_n(correlations_df, [is_target.desc(), F.desc("r"), "column_name"], n)
