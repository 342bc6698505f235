"""Data profiling before model training: missing values, categorical levels and distinct counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions.lookups import quoted_col
from almoner.operators.bounded import create_local_df
from almoner.operators.columns import (
    numeric_columns,
    project,
    transform_columns,
    text_columns,
)
from almoner.operators.rows import unpivot_cells, column_name

# A HyperLogLog sketch with 2^16 registers has a standard error of about 0.4%.
_SKETCH_BITS = 16


def missing_counts(df: DataFrame) -> DataFrame:
    """Return one row per column with its null count (``missing``) and null fraction (``share``)."""
    stats = (
        F.struct(
            F.lit(name).alias("column_name"), F.count(quoted_col(name)).alias("filled")
        )
        for name in df.columns
    )
    counts_df = df.agg(
        F.count("*").alias("rows"), F.array(*stats).alias("columns")
    ).select("rows", F.inline("columns"))
    null_count = F.col("rows") - F.col("filled")
    return counts_df.select(
        "column_name",
        null_count.alias("missing"),
        F.try_divide(null_count, "rows").alias("share"),
    )


def drop_sparse_columns(
    df: DataFrame, max_missing: int, protected: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Drop unprotected columns with more than ``max_missing`` nulls; also return a report on each column checked."""
    null_counts = missing_counts(df.drop(*protected)).collect()
    report = [
        (row.column_name, row.missing, row.missing <= max_missing)
        for row in null_counts
    ]
    dense_df = project(df, drop=[name for name, _, is_kept in report if not is_kept])
    return dense_df, create_local_df(
        df.sparkSession, report, "column_name string, missing bigint, kept boolean"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its kind, the row count, and exact non-null and distinct counts."""
    string_columns = set(text_columns(df))
    column_kinds = (
        (name, "categorical" if name in string_columns else "numeric")
        for name in df.columns
    )
    # Adding zero normalizes -0.0 to 0.0; otherwise they would cast to different strings and count as distinct.
    normalized_df = transform_columns(
        df, numeric_columns(df), lambda column: column + 0
    )
    counts_df = (
        unpivot_cells(normalized_df, df.columns, "string")
        .groupBy("column_no", "value")
        .count()
        .groupBy(column_name(df.columns))
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.col("value").isNotNull(), F.col("count"))).alias("non_null"),
            F.count("value").alias("distinct_values"),
        )
    )
    columns_df = create_local_df(
        df.sparkSession, column_kinds, "column_name string, kind string"
    )
    return columns_df.join(counts_df, "column_name", "left").fillna(0)


def level_counts(
    df: DataFrame, columns: Sequence[str], subsets: Mapping[str, Column]
) -> DataFrame:
    """Count the rows in each named subset per column and distinct ``level``, including null."""
    flagged_df = df.withColumns(dict(subsets))
    return (
        unpivot_cells(flagged_df, columns, "string", keep=list(subsets))
        .groupBy("column_no", "value")
        .agg(*(F.count_if(name).alias(name) for name in subsets))
        .select(column_name(columns), F.col("value").alias("level"), *subsets)
    )


def group_counts(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Return each group's ``row_count`` and a non-null ``<column>_count`` per column, excluding null keys."""
    non_null_counts = (
        F.count(quoted_col(name)).alias(f"{name}_count") for name in columns
    )
    return (
        df.dropna(subset=list(by))
        .groupBy(*by)
        .agg(F.count("*").alias("row_count"), *non_null_counts)
    )


def value_ranges(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count``, ``missing`` count, minimum and maximum per group and numeric column."""
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(quoted_col(name).isNull()).alias("missing"),
            F.min(quoted_col(name)).alias("min_value"),
            F.max(quoted_col(name)).alias("max_value"),
        )
        for name in columns
    )
    stats_df = df.groupBy(*by).agg(
        F.count("*").alias("row_count"), F.array(*column_stats).alias("columns")
    )
    return stats_df.select(*by, "row_count", F.inline("columns"))


def approximate_distinct(column: Column) -> Column:
    """Return an aggregate that estimates the distinct non-null count with a fixed-size HyperLogLog sketch."""
    # Hash the values first because the sketch ignores empty strings.
    hashed = F.when(column.isNotNull(), F.xxhash64(column))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _SKETCH_BITS))
