"""Column selection, renaming and transformation operators."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from almoner.functions.lookups import quoted_col, switch


def project(
    df: DataFrame,
    keep: Sequence[str | int] | None = None,
    drop: Sequence[str | int] = (),
) -> DataFrame:
    """Select the columns in ``keep`` (default: all) except those in ``drop``, each given by name or position."""
    names = df.columns

    def resolve_names(columns: Iterable[str | int]) -> list[str]:
        return [
            names[column] if isinstance(column, int) else column for column in columns
        ]

    dropped = set(resolve_names(drop))
    return df.select(
        *(
            quoted_col(name)
            for name in resolve_names(names if keep is None else keep)
            if name not in dropped
        )
    )


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]


def text_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, StringType) and field.name not in exclude
    ]


def drop_duplicate_columns(df: DataFrame) -> DataFrame:
    """Deduplicate columns by name, keeping the first occurrence."""
    names = df.columns
    positional_df = df.toDF(*(f"_{position}" for position in range(len(names))))
    return positional_df.select(
        *(F.col(f"_{names.index(name)}").alias(name) for name in dict.fromkeys(names))
    )


def apply_layout(df: DataFrame, layout: Mapping[str, str]) -> DataFrame:
    """Select, reorder and rename columns; ``layout`` maps each target name to its source column."""
    return df.select(
        *(quoted_col(source).alias(target) for target, source in layout.items())
    )


def harmonize_schemas(
    df: DataFrame,
    record_type: Column,
    layouts: Mapping[object, Mapping[str, Column]],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Map rows of several record types to a common schema in a single pass.

    ``layouts`` maps each record type to one expression per target column. Target columns missing
    from a layout are null, and rows whose record type has no layout are dropped.
    """
    targets = dict.fromkeys(target for layout in layouts.values() for target in layout)
    columns = (
        switch(
            record_type,
            {
                value: layout[target]
                for value, layout in layouts.items()
                if target in layout
            },
        ).alias(target)
        for target in targets
    )
    return df.filter(record_type.isin(*layouts)).select(*keep, *columns)


def transform_columns(
    df: DataFrame, columns: Iterable[str], func: Callable[[Column], Column]
) -> DataFrame:
    """Replace each of the given columns with the result of applying ``func`` to it."""
    return df.withColumns({name: func(quoted_col(name)) for name in columns})


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in floating-point columns, since Spark orders NaN above every number."""
    float_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]
    return transform_columns(
        df, float_columns, lambda column: F.when(~F.isnan(column), column)
    )


def overwrite_where(
    df: DataFrame, name: str, condition: Column, value: object
) -> DataFrame:
    """Set a column to ``value`` in the rows that match the condition."""
    return df.withColumn(name, F.when(condition, value).otherwise(quoted_col(name)))


def fill_constants(
    df: DataFrame, defaults: Mapping[str, object], where: Column | None = None
) -> DataFrame:
    """Fill nulls with per-column defaults, optionally only in the rows that match ``where``."""
    schema = df.schema

    def fill_nulls(name: str, default: object) -> Column:
        value = F.lit(default).cast(schema[name].dataType)
        return F.coalesce(
            quoted_col(name), value if where is None else F.when(where, value)
        )

    return df.withColumns(
        {name: fill_nulls(name, default) for name, default in defaults.items()}
    )
