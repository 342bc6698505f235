"""Base classes for models whose fitted state is a table of unbounded size, such as one row per level."""

from collections.abc import Mapping
from typing import Self

from pyspark.ml import Model
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.features.stage import NamedParam, ParamsMixin
from almoner.functions.lookups import collection_literal, quoted_col
from almoner.operators.joins import join_evenly

# Map literal lookups are linear scans, so a join is faster above this many levels.
INLINE_LEVELS = 200


class _TableWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.table.write.parquet(f"{path}/table")


class _TableReader(DefaultParamsReader):
    def load(self, path: str) -> "TableModel":
        model = super().load(path)
        model.table = self.sparkSession.read.parquet(f"{path}/table")
        return model


class TableModel(ParamsMixin, Model):
    """A model that keeps part of its state in a ``table`` DataFrame, which is saved and loaded with it."""

    table: DataFrame | None = None

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the table as Parquet alongside the params."""
        return _TableWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader that loads the params and the table."""
        return _TableReader(cls)


class LookupModel(TableModel):
    """A model whose ``table`` maps each ``column_name`` and string ``level`` to a ``value``.

    Low-cardinality columns are looked up in a map literal to avoid a join. High-cardinality columns are
    joined to the table, so their levels are never collected to the driver.
    """

    inline = NamedParam("the entries of the columns that have few levels")
    joined = NamedParam("the columns that have many levels")

    @classmethod
    def of(cls, table: DataFrame, **params: object) -> Self:
        """Create a model from an already materialized lookup table."""
        level_counts_df = table.groupBy("column_name").count()
        high_cardinality_cols = [
            row.column_name
            for row in level_counts_df.filter(F.col("count") > INLINE_LEVELS).collect()
        ]
        inline_maps: dict[str, dict] = {}
        for row in table.filter(
            ~F.col("column_name").isin(high_cardinality_cols)
        ).collect():
            inline_maps.setdefault(row.column_name, {})[row.level] = row.value
        model = cls(inline=inline_maps, joined=high_cardinality_cols, **params)
        model.table = table
        return model

    def look_up(self, df: DataFrame, output_to_input: Mapping[str, str]) -> DataFrame:
        """Set each output column to the lookup value for its input column. Null and unseen levels map to null."""
        map_type = f"map<string,{self.table.schema['value'].dataType.simpleString()}>"
        output_exprs, temp_cols = {}, []
        for i, (output_col, input_col) in enumerate(output_to_input.items()):
            level = quoted_col(input_col).cast("string")
            if input_col in self["joined"]:
                join_key, value_col = f"_level_{i}", f"_value_{i}"
                lookup_df = (
                    self.table.filter(F.col("column_name") == input_col)
                    .select("level", "value")
                    .toDF(join_key, value_col)
                )
                df = join_evenly(
                    df.withColumn(join_key, level), lookup_df, [join_key], "left"
                )
                output_exprs[output_col] = F.col(value_col)
                temp_cols += [join_key, value_col]
            else:
                output_exprs[output_col] = F.try_element_at(
                    collection_literal(self["inline"].get(input_col, {}), map_type),
                    level,
                )
        return df.withColumns(output_exprs).drop(*temp_cols)
