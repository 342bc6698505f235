"""Queries that export fitted models for auditing."""

from pyspark.sql import DataFrame, SparkSession

from almoner.jobs.model_audit import export_builtin_models
from almoner.sinks.warehouse import Warehouse
from almoner.sources.tables import read_table


def export_boosted_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the boosted survival and risk models and return the persisted table of their tree nodes."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("passengers", "risk_answers", "config_sheets")
    )
    return export_builtin_models(Warehouse.scratch(spark), *tables)
