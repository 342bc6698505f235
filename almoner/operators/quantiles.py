"""Exact and approximate quantiles for groups of any size.

Spark's built-in ``median`` and ``percentile`` collect all distinct values of a group in one buffer.
The exact operators here count equal values map-side and rank the counts in parallel instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions.lookups import collection_literal, quoted_col
from almoner.operators.bounded import create_local_df
from almoner.operators.ranking import running_total
from almoner.operators.rows import unpivot_cells, column_name


def exact_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``non_null`` count and exact ``quantile`` per group and ``probability``.

    Quantile p is linearly interpolated at position p(n-1) of the sorted values. Groups with only
    null values are omitted.
    """
    counts_df = (
        df.filter(quoted_col(column).isNotNull())
        .groupBy(*by, quoted_col(column).cast("double").alias("value"))
        .count()
    )
    # Wrap the key in a struct so that null key fields and an empty ``by`` behave like any other group.
    group_key = F.struct(*by, F.lit(0).alias("_all")).alias("group")
    cumulative_df = running_total(
        counts_df.select(group_key, "value", "count"), "group", "value", "count"
    )

    position = F.col("probability") * (F.col("total") - 1)
    first_rank = F.col("running") - F.col("count")
    last_rank = F.col("running") - 1
    bounds_df = (
        cumulative_df.withColumn(
            "probability", F.explode(collection_literal(probabilities, "array<double>"))
        )
        .filter((first_rank <= F.ceil(position)) & (last_rank >= F.floor(position)))
        .groupBy("group", "total", "probability")
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
    )
    low = F.col("low")
    high = F.col("high")
    fraction = position - F.floor(position)
    quantile = F.when(low == high, low).otherwise(
        low * (1 - fraction) + high * fraction
    )
    return bounds_df.select(
        *(F.col("group")[key].alias(key) for key in by),
        "probability",
        F.col("total").alias("non_null"),
        quantile.alias("quantile"),
    )


def medians(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Return the ``non_null`` count and exact ``median`` per group and ``column_name`` with any non-null value."""
    quantiles_df = exact_quantiles(
        unpivot_cells(df, columns, "double", keep=by),
        "value",
        [0.5],
        by=[*by, "column_no"],
    )
    return quantiles_df.select(
        *by, column_name(columns), "non_null", F.col("quantile").alias("median")
    )


def column_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's ``non_null`` count and exact ``median``, which is null if the column has no values."""
    columns_df = create_local_df(
        df.sparkSession, ([name] for name in columns), "column_name string"
    )
    return columns_df.join(medians(df, columns), "column_name", "left").fillna(
        {"non_null": 0}
    )


def group_medians(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each group's ``row_count`` and a ``median_<column>`` per column, excluding null keys."""
    valid_df = df.dropna(subset=list(by))
    pivoted_df = (
        medians(valid_df, columns, by)
        .groupBy(*by)
        .agg(
            *(
                F.max(F.when(F.col("column_name") == c, F.col("median"))).alias(
                    f"median_{c}"
                )
                for c in columns
            )
        )
    )
    return (
        valid_df.groupBy(*by)
        .agg(F.count("*").alias("row_count"))
        .join(pivoted_df, list(by), "left")
    )


def approximate_medians(
    df: DataFrame, columns: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Approximate ``column_medians`` in one pass with bounded memory; the rank error is at most n / ``accuracy``."""
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(quoted_col(name)).alias("non_null"),
            F.percentile_approx(quoted_col(name).cast("double"), 0.5, accuracy).alias(
                "median"
            ),
        )
        for name in columns
    )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def approximate_integer_quantiles(
    column: str, probabilities: Sequence[float], sketch_size: int = 4096
) -> Column:
    """Return an aggregate that estimates quantiles of an integer column with a rank error of about 0.1%.

    Unlike ``percentile_approx``, a KLL sketch does not convert to double, which would round large bigint values.
    """
    return F.kll_sketch_get_quantile_bigint(
        F.kll_sketch_agg_bigint(column, sketch_size), F.lit(list(probabilities))
    )
