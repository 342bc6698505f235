"""Impute missing values with statistics computed from the training data."""

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.features.lookup import LookupModel
from almoner.features.stage import NamedParam, ParamsMixin
from almoner.functions.lookups import quoted_col
from almoner.operators.quantiles import medians
from almoner.session import materialize


class FillModel(ParamsMixin, Model):
    """Fills nulls with one value per column. An integer column is widened to double if its fill value is a double."""

    values = NamedParam("the fill value of each column")

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: F.coalesce(quoted_col(name), F.lit(value))
                for name, value in self["values"].items()
            }
        )


class MedianImputer(ParamsMixin, Estimator):
    """Imputes with exact medians. Spark's ``Imputer`` approximates them and never averages the two middle values."""

    columns = NamedParam("the numeric columns to fill")
    fallback = NamedParam(
        "the value for a column without any; by default its nulls stay"
    )

    def _fit(self, df: DataFrame) -> FillModel:
        median_by_column = dict(
            medians(df, self["columns"]).select("column_name", "median").collect()
        )
        return FillModel(
            values={
                name: median_by_column.get(name, self["fallback"])
                for name in self["columns"]
            }
        )


class ModeImputer(ParamsMixin, Estimator):
    """Imputes with each column's most frequent value, breaking ties by the smallest value."""

    columns = NamedParam("the columns to fill")

    def _fit(self, df: DataFrame) -> FillModel:
        def compute_mode(name: str) -> object:
            counts_df = (
                df.select(quoted_col(name).alias("level"))
                .dropna()
                .groupBy("level")
                .count()
            )
            mode_row = counts_df.orderBy(F.desc("count"), "level").first()
            return mode_row and mode_row.level

        return FillModel(values={name: compute_mode(name) for name in self["columns"]})


class GroupMedianModel(LookupModel):
    """Fills nulls with their group's median. Rows with a null or unseen group key are not imputed."""

    column = NamedParam("the numeric column to fill")
    by = NamedParam("the column that forms the groups")

    def _transform(self, df: DataFrame) -> DataFrame:
        imputed = F.coalesce(quoted_col(self["column"]), "_median")
        return (
            self.look_up(df, {"_median": self["by"]})
            .withColumn(self["column"], imputed)
            .drop("_median")
        )


class GroupMedianImputer(ParamsMixin, Estimator):
    """Imputes a column with its exact median per group."""

    column = NamedParam("the numeric column to fill")
    by = NamedParam("the column that forms the groups")

    def _fit(self, df: DataFrame) -> GroupMedianModel:
        column, group_col = self["column"], self["by"]
        lookup_df = medians(
            df.dropna(subset=[group_col]), [column], [group_col]
        ).select(
            F.lit(group_col).alias("column_name"),
            quoted_col(group_col).cast("string").alias("level"),
            F.col("median").alias("value"),
        )
        return GroupMedianModel.of(materialize(lookup_df), column=column, by=group_col)
