"""Encoders for categorical columns of any cardinality, and binning for numeric columns."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.features.lookup import LookupModel
from almoner.features.stage import NamedParam, ParamsMixin
from almoner.functions.lookups import collection_literal, quoted_col
from almoner.functions.numbers import band
from almoner.functions.text import has_text
from almoner.operators.columns import numeric_columns, transform_columns
from almoner.operators.quantiles import exact_quantiles
from almoner.operators.ranking import number_rows
from almoner.operators.rows import unpivot_cells, column_name
from almoner.session import materialize

LEVEL_ORDER = ("column_no", "number", "level")


def distinct_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ``column_name`` and distinct non-null value, cast to string as ``level``.

    Sorting by ``LEVEL_ORDER`` preserves the column order and sorts numbers by value and strings by code point.
    """
    levels_df = unpivot_cells(df, columns, "string").dropna().distinct()
    numeric_value = F.when(
        F.col("column_name").isin(numeric_columns(df)),
        F.col("level").try_cast("double"),
    )
    return levels_df.select(
        "column_no", column_name(columns), F.col("value").alias("level")
    ).withColumn("number", numeric_value)


def _fill_null_levels(
    df: DataFrame, columns: Sequence[str], fill_value: str | None
) -> DataFrame:
    return (
        df
        if fill_value is None
        else transform_columns(
            df,
            columns,
            lambda column: F.coalesce(column.cast("string"), F.lit(fill_value)),
        )
    )


class LabelModel(LookupModel):
    """Replaces each column's values with their integer codes. Unseen levels map to null."""

    columns = NamedParam("the columns to encode")
    nullAs = NamedParam("the text that null counts as; by default null stays null")

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.look_up(
            _fill_null_levels(df, self["columns"], self["nullAs"]),
            {name: name for name in self["columns"]},
        )


class LabelEncoder(ParamsMixin, Estimator):
    """Assigns zero-based integer codes to each column's distinct values in sorted order."""

    columns = NamedParam("the columns to encode")
    nullAs = NamedParam("the text that null counts as; by default null stays null")

    def _fit(self, df: DataFrame) -> LabelModel:
        levels_df = distinct_levels(
            _fill_null_levels(df, self["columns"], self["nullAs"]), self["columns"]
        )
        indexed_df, _ = number_rows(levels_df, LEVEL_ORDER, "position")
        column_offsets = dict(
            indexed_df.groupBy("column_name").agg(F.min("position")).collect()
        )
        code = (
            F.col("position")
            - collection_literal(column_offsets, "map<string,bigint>")[
                F.col("column_name")
            ]
        )
        lookup_df = indexed_df.select(
            "column_name", "level", code.cast("int").alias("value")
        )
        return LabelModel.of(lookup_df, columns=self["columns"], nullAs=self["nullAs"])


def assign_indicator_indices(
    levels_df: DataFrame, drop_first: bool = False
) -> tuple[DataFrame, int]:
    """Return a lookup table with each level's indicator index as ``value``, and the number of indicators.

    Indices are assigned by column and then by level.
    """
    indexed_df, num_levels = number_rows(levels_df, LEVEL_ORDER, "position")
    dropped_positions = (
        [
            first
            for _, first in indexed_df.groupBy("column_no").min("position").collect()
        ]
        if drop_first
        else []
    )
    position = F.col("position")
    index = position - F.size(
        F.filter(
            collection_literal(dropped_positions, "array<bigint>"),
            lambda dropped: dropped < position,
        )
    )
    lookup_df = indexed_df.filter(~position.isin(dropped_positions)).select(
        "column_name", "level", index.cast("int").alias("value")
    )
    return lookup_df, num_levels - len(dropped_positions)


class SparseIndicatorModel(LookupModel):
    """Adds ``active``, the sorted indices of a row's indicators that are 1. Null and unseen levels are omitted."""

    columns = NamedParam("the columns to encode")
    width = NamedParam("the number of indicators")

    def names(self) -> DataFrame:
        """Return each ``indicator`` index with its ``name``, formatted as ``<column>_<level>``."""
        return self.table.select(
            F.col("value").alias("indicator"),
            F.concat_ws("_", "column_name", "level").alias("name"),
        )

    def with_active(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's active indicator indices as ``output_col``."""
        index_cols = {f"_indicator_{i}": name for i, name in enumerate(self["columns"])}
        active = F.array_compact(F.array(*index_cols).cast("array<int>"))
        return (
            self.look_up(df, index_cols)
            .withColumn(output_col, active)
            .drop(*index_cols)
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.with_active(df, "active")


class SparseIndicatorEncoder(ParamsMixin, Estimator):
    """Fits a sparse one-hot encoding with one indicator per level, indexed by column and then by level."""

    columns = NamedParam("the columns to encode")
    skipBlank = NamedParam(
        "whether empty and white-space text goes without an indicator", False
    )

    def _fit(self, df: DataFrame) -> SparseIndicatorModel:
        levels_df = distinct_levels(df, self["columns"])
        if self["skipBlank"]:
            # Materialize first to block predicate pushdown, which would evaluate the filter on every input value.
            levels_df = materialize(levels_df).filter(has_text(F.col("level")))
        lookup_df, num_indicators = assign_indicator_indices(levels_df)
        return SparseIndicatorModel.of(
            lookup_df, columns=self["columns"], width=num_indicators
        )


def explode_nonzero_features(
    df: DataFrame,
    keys: Sequence[str],
    numeric_cols: Sequence[str],
    text_cols: Sequence[str],
) -> DataFrame:
    """Return one row per key and non-zero ``feature``, one-hot encoding text columns with the first level dropped.

    Only each text column's first level is collected, so cardinality is unbounded.
    """
    first_levels = df.agg(
        F.array(*(F.min(quoted_col(name)) for name in text_cols))
    ).first()[0]
    value = F.col("value")
    numeric_df = (
        unpivot_cells(df, numeric_cols, "double", keep=keys)
        .filter(value != 0)
        .select(*keys, column_name(numeric_cols), value)
    )
    indicators_df = (
        unpivot_cells(df, text_cols, keep=keys)
        .filter(
            value
            != collection_literal(first_levels, "array<string>")[F.col("column_no")]
        )
        .select(*keys, F.concat_ws("_", column_name(text_cols), value), F.lit(1.0))
    )
    return numeric_df.union(indicators_df).toDF(*keys, "feature", "value")


class Binner(ParamsMixin, Model):
    """Adds the label of each value's bin. Bins are right-closed, unlike those of ``Bucketizer``."""

    column = NamedParam("the numeric column to band")
    output = NamedParam("the column for the labels")
    edges = NamedParam("the ascending edges; with none, every label is null", [])
    labels = NamedParam("one label per band")
    includeLowest = NamedParam(
        "whether the first band also holds its lower edge", False
    )

    def band(self, labels: Sequence) -> Column:
        """Return the element of ``labels`` for the value's bin, or null if the value is out of range."""
        if not self["edges"]:
            return F.lit(None)
        return band(
            quoted_col(self["column"]), self["edges"], labels, self["includeLowest"]
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self["output"], self.band(self["labels"]).cast("string"))


class QuantileBinner(ParamsMixin, Estimator):
    """Fits approximately equal-frequency bins, using exact quantiles as edges."""

    column = NamedParam("the numeric column to band")
    output = NamedParam("the column for the labels")
    labels = NamedParam("one label per band")

    def _fit(self, df: DataFrame) -> Binner:
        num_bins = len(self["labels"])
        quantiles_df = exact_quantiles(
            df, self["column"], [i / num_bins for i in range(num_bins + 1)]
        )
        edges = sorted(row.quantile for row in quantiles_df.collect())
        return Binner(
            column=self["column"],
            output=self["output"],
            edges=edges,
            labels=self["labels"],
            includeLowest=True,
        )
