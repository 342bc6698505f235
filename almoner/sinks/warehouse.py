"""Per-environment storage for the tables, downloads, exports and reports that jobs produce."""

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from almoner.functions.dates import format_minute_timestamp
from almoner.session import new_work_dir
from almoner.sinks.database import Database, DatabaseTable
from almoner.sinks.exports import VersionedExport
from almoner.sinks.stored import SNAPSHOT, StoredTable
from almoner.sources.tables import qualify_path

ENVIRONMENTS = ("test", "prod")
_LOG_SAMPLE_ROWS = 3

Table = StoredTable | DatabaseTable

log = logging.getLogger(__name__)


class Warehouse:
    """Storage rooted at ``<root>/<environment>``, which isolates test runs from production tables.

    Tables listed in ``database_tables`` are stored in ``database`` instead, under their mapped names.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        environment: str,
        database: Database | None = None,
        database_tables: Mapping[str, str] | None = None,
    ):
        if database_tables and database is None:
            raise ValueError("tables in a database need its connection settings")
        if environment.lower() not in ENVIRONMENTS:
            raise ValueError(
                f"the environment must be one of {ENVIRONMENTS}, not {environment!r}"
            )
        self.spark = spark
        self.database = database
        self.database_tables = database_tables or {}
        self.path = f"{root}/{environment.lower()}"

    @classmethod
    def scratch(
        cls,
        spark: SparkSession,
        database: Database | None = None,
        database_tables: Mapping[str, str] | None = None,
    ) -> "Warehouse":
        """Create an empty test warehouse in the cluster's shared directory."""
        return cls(
            spark, new_work_dir(spark, "warehouse"), "test", database, database_tables
        )

    def table(self, name: str) -> Table:
        """Return the database table mapped to this name, or else a Parquet table that is created on first write."""
        stored_table = StoredTable(self.spark, f"{self.path}/tables/{name}")
        if name not in self.database_tables:
            return stored_table
        reports_table = StoredTable(self.spark, f"{stored_table.path}_reports")
        return DatabaseTable(self.database, self.database_tables[name], reports_table)

    def files(self, name: str) -> str:
        """Return the directory for the named category of downloads."""
        return qualify_path(self.spark, f"{self.path}/files/{name}")

    def exported(self, name: str, run_time: datetime | None = None) -> VersionedExport:
        """Return a CSV export. For audit copies, pass ``run_time`` to add a minute-precision timestamp to the name."""
        export_name = (
            name if run_time is None else f"{name}_{format_minute_timestamp(run_time)}"
        )
        return VersionedExport(
            self.spark,
            f"{self.path}/exports/{export_name}",
            f"{self.path}/export_history/{export_name}",
        )

    def export(
        self,
        df: DataFrame,
        name: str,
        run_time: datetime | None = None,
        partition_by: Sequence[str] = (),
    ) -> VersionedExport:
        """Write ``df`` as CSV, replacing any earlier export with the same name and minute."""
        export = self.exported(name, run_time)
        export.write(df, partition_by)
        log.info("exported %s to %s", name, export.path)
        return export

    def report(self, df: DataFrame, name: str, label: str = SNAPSHOT) -> None:
        """Write all rows that need review to a table, and log the row count and a sample."""
        part_dir = self.table(name).put(df, label)
        log_sample_rows(
            lambda: self.spark.read.parquet(part_dir), f"{name} in {part_dir}"
        )


def log_sample_rows(load_df: Callable[[], DataFrame], title: str) -> None:
    """Log the row count and a few sample rows. The data is read only if INFO logging is enabled."""
    if log.isEnabledFor(logging.INFO):
        df = load_df()
        log.info("%s has %d rows", title, df.count())
        for row in df.take(_LOG_SAMPLE_ROWS):
            log.info("for example: %s", row.asDict())
