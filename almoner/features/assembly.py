"""Assemble and access the ``features`` column, whose metadata stores the feature names.

Dense features are an array of nullable doubles. Sparse features are a struct of ``numbers``, the same array
for the numeric features only, and ``active``, the sorted indices of the indicators that are 1. Sparse
indicator names are kept in a lookup table, so their number is unbounded.

Categorical levels become feature names rather than column names, so they may differ only in case or contain
any character.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.features.encoders import (
    SparseIndicatorModel,
    distinct_levels,
    assign_indicator_indices,
)
from almoner.features.stage import NamedParam, ParamsMixin
from almoner.functions.arrays import one_hot
from almoner.functions.lookups import collection_literal, quoted_col
from almoner.operators.bounded import create_local_df
from almoner.operators.rows import union_all

FEATURES_COL = "features"

# A dense row with this many indicators takes 400 KB, so anything wider always uses the sparse encoding.
MAX_DENSE_INDICATORS = 50_000


def with_features(df: DataFrame, values: Column, names: Sequence[str]) -> DataFrame:
    """Set a dense ``features`` column and store the feature names in its metadata."""
    return df.withColumn(FEATURES_COL, values).withMetadata(
        FEATURES_COL, {"names": list(names)}
    )


def is_sparse(df: DataFrame) -> bool:
    """Return whether ``features`` uses the sparse encoding."""
    return "indicators" in df.schema[FEATURES_COL].metadata


def numeric_feature_names(df: DataFrame) -> list[str]:
    """Return the names of the densely stored features, excluding any sparse indicators."""
    return df.schema[FEATURES_COL].metadata["names"]


def feature_names(df: DataFrame) -> list[str]:
    """The names of all entries, for whatever needs dense features."""
    if is_sparse(df):
        raise ValueError(
            "this step needs dense features; the learners and the standardizer take sparse ones too"
        )
    return numeric_feature_names(df)


def sparse_indicator_count(df: DataFrame) -> int:
    """Return the number of sparse indicators."""
    return df.schema[FEATURES_COL].metadata.get("indicators", 0)


def most_active(df: DataFrame) -> int:
    """Return the maximum number of active sparse indicators per row."""
    return df.schema[FEATURES_COL].metadata.get("most_active", 0)


def max_stored_features(df: DataFrame) -> int:
    """Return the maximum number of feature values stored per row."""
    return len(numeric_feature_names(df)) + most_active(df)


def numeric_features(df: DataFrame) -> Column:
    """Return the array of densely stored features, excluding any sparse indicators."""
    return F.col(FEATURES_COL)["numbers"] if is_sparse(df) else F.col(FEATURES_COL)


def active_indicators(df: DataFrame) -> Column:
    """Return the indices of the active sparse indicators, or an empty array for dense features."""
    return (
        F.col(FEATURES_COL)["active"] if is_sparse(df) else F.array().cast("array<int>")
    )


def replace_numeric_features(df: DataFrame, values: Column) -> DataFrame:
    """Replace the densely stored features, preserving their names and any sparse indicators."""
    features = (
        F.struct(values.alias("numbers"), active_indicators(df).alias("active"))
        if is_sparse(df)
        else values
    )
    return df.withColumn(FEATURES_COL, features).withMetadata(
        FEATURES_COL, df.schema[FEATURES_COL].metadata
    )


def is_complete(df: DataFrame) -> Column:
    """Return a predicate that is true for rows with no null features."""
    return F.forall(numeric_features(df), lambda value: value.isNotNull())


def expand_features_to_columns(df: DataFrame) -> DataFrame:
    """Replace ``features`` with one column per feature."""
    feature_cols = (
        F.col(FEATURES_COL)[index].alias(name)
        for index, name in enumerate(feature_names(df))
    )
    return df.select("*", *feature_cols).drop(FEATURES_COL)


def explode_features(
    df: DataFrame, keys: Sequence[str], array_cols: Sequence[str]
) -> DataFrame:
    """Explode ``array_cols``, which must align with ``features``, into one row per key and ``feature``."""
    named_df = df.withColumn(
        "feature", collection_literal(feature_names(df), "array<string>")
    )
    return named_df.select(*keys, F.inline(F.arrays_zip("feature", *array_cols)))


class FeatureModel(ParamsMixin, Model):
    """Adds dense ``features``: numeric columns, then one-hot indicators. Null and unseen levels encode as all zeros."""

    numeric = NamedParam("the columns that are features as they are")
    indicators = NamedParam(
        "for each categorical column, the levels that have an indicator", {}
    )

    def _transform(self, df: DataFrame) -> DataFrame:
        numeric_values = F.array(
            *(quoted_col(name).cast("double") for name in self["numeric"])
        )
        indicators = (
            one_hot(quoted_col(name).cast("string"), levels)
            for name, levels in self["indicators"].items()
        )
        indicator_names = [
            f"{name}_{level}"
            for name, levels in self["indicators"].items()
            for level in levels
        ]
        return with_features(
            df,
            F.concat(numeric_values, *indicators),
            [*self["numeric"], *indicator_names],
        )


class SparseFeatureModel(SparseIndicatorModel):
    """Adds sparse ``features``, with indicators indexed in the same order as in the dense encoding."""

    numeric = NamedParam("the columns that are features as they are")

    def _transform(self, df: DataFrame) -> DataFrame:
        numeric_values = F.array(
            *(quoted_col(name).cast("double") for name in self["numeric"])
        ).cast("array<double>")
        features = F.struct(
            numeric_values.alias("numbers"), F.col(FEATURES_COL).alias("active")
        )
        metadata = {
            "names": list(self["numeric"]),
            "indicators": self["width"],
            "most_active": len(self["columns"]),
        }
        return (
            self.with_active(df, FEATURES_COL)
            .withColumn(FEATURES_COL, features)
            .withMetadata(FEATURES_COL, metadata)
        )


class FeatureAssembler(ParamsMixin, Estimator):
    """Fits a dense or sparse feature model, learning the levels of all categorical columns in a single pass."""

    numeric = NamedParam("the columns that are features as they are", [])
    categorical = NamedParam("the columns that become one 0/1 indicator per level", [])
    levels = NamedParam(
        "the ordered levels of categorical columns that need no learning", {}
    )
    dropFirst = NamedParam(
        "whether each column's first level goes without an indicator", True
    )
    sparse = NamedParam(
        "whether the features are sparse even if there are few levels", False
    )

    def _levels(self, df: DataFrame) -> DataFrame:
        """Return the union of the preset and learned levels, with the same schema as ``distinct_levels``."""
        columns = list(self["categorical"])
        preset_levels = self["levels"]
        preset_rows = (
            (name, level, float(i))
            for name in columns
            for i, level in enumerate(preset_levels.get(name, ()))
        )
        level_dfs = [
            create_local_df(
                df.sparkSession,
                preset_rows,
                "column_name string, level string, number double",
            )
        ]
        if columns_to_fit := [name for name in columns if name not in preset_levels]:
            level_dfs.append(distinct_levels(df, columns_to_fit))
        column_no = F.array_position(
            collection_literal(columns, "array<string>"), F.col("column_name")
        )
        return union_all(level_dfs).withColumn("column_no", column_no)

    def _fit(self, df: DataFrame) -> FeatureModel | SparseFeatureModel:
        levels_df = self._levels(df)
        numeric = self["numeric"]
        columns = self["categorical"]
        if (
            self["sparse"]
            or len(level_rows := levels_df.take(MAX_DENSE_INDICATORS + 1))
            > MAX_DENSE_INDICATORS
        ):
            lookup_df, num_indicators = assign_indicator_indices(
                levels_df, self["dropFirst"]
            )
            return SparseFeatureModel.of(
                lookup_df, numeric=numeric, columns=columns, width=num_indicators
            )
        levels_by_column = {name: [] for name in columns}
        for row in sorted(level_rows, key=lambda row: (row.number or 0.0, row.level)):
            levels_by_column[row.column_name].append(row.level)
        indicators = {
            name: levels[1:] if self["dropFirst"] else levels
            for name, levels in levels_by_column.items()
        }
        return FeatureModel(numeric=numeric, indicators=indicators)
