"""Operators to filter, split, union and unpivot rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions.lookups import collection_literal, quoted_col
from almoner.functions.text import has_text
from almoner.operators.columns import numeric_columns, text_columns


def split_by(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Split into the rows where the condition is true and the rows where it is false or null."""
    return df.filter(condition), df.filter(~condition.eqNullSafe(True))


def exclude_rows(
    df: DataFrame, key: str, excluded: Sequence = (), required: Sequence[str] = ()
) -> DataFrame:
    """Drop rows whose key is in ``excluded`` or that have a null in a required column."""
    _, remaining_df = split_by(df, quoted_col(key).isin(list(excluded)))
    return remaining_df.dropna(subset=list(required))


def drop_blank_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows in which all the given string or string array columns are null, empty or whitespace."""
    # The first column is rarely blank, so checking it first usually short-circuits the full concatenation.
    return df.filter(
        has_text(F.concat_ws("", columns[0])) | has_text(F.concat_ws("", *columns))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def stack_tables(dfs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, recording each row's source name in ``origin``."""
    return union_all(
        df.withColumn("origin", F.lit(origin)) for origin, df in dfs_by_name.items()
    )


def split_by_origin(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``stack_tables`` into training rows and all other rows."""
    return split_by(df, F.col("origin") == "train")


def unpivot_cells(
    df: DataFrame,
    columns: Sequence[str],
    data_type: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot columns into ``column_no`` and ``value`` rows, including nulls, so one shuffle covers all columns.

    Columns are identified by index because grouping by an integer is much cheaper; ``column_name`` restores the names.
    """
    values = [
        quoted_col(name).cast(data_type) if data_type else quoted_col(name)
        for name in columns
    ]
    return df.select(*keep, F.posexplode(F.array(*values)).alias("column_no", "value"))


def column_name(columns: Sequence[str]) -> Column:
    """Map the ``column_no`` index from ``unpivot_cells`` back to its column name."""
    return collection_literal(columns, "array<string>")[F.col("column_no")].alias(
        "column_name"
    )


def to_long(
    df: DataFrame,
    keys: Sequence[str],
    exclude: Sequence[str] = (),
    keep_nulls: bool = False,
) -> DataFrame:
    """Unpivot numeric columns into ``number_value`` and string columns into ``text_value``, dropping nulls by default."""
    column_groups = {
        "number_value": numeric_columns(df, [*keys, *exclude]),
        "text_value": text_columns(df, [*keys, *exclude]),
    }
    return union_all(
        unpivot_cells(df, columns, keep=keys)
        .select(*keys, column_name(columns), F.col("value").alias(value_col))
        .filter(F.col(value_col).isNotNull() | F.lit(keep_nulls))
        for value_col, columns in column_groups.items()
    )
