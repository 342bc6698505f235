"""Reading from and loading into a relational database over JDBC."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, VarcharType

from almoner.sinks.quarantine import ColumnLimits
from almoner.sinks.stored import StoredTable

# Records each load's label in the same transaction that inserts its rows.
LOAD_LOG_TABLE = "almoner_loads"
_JDBC_TEXT_TYPES = ("CHAR", "VARCHAR", "NCHAR", "NVARCHAR")
_JDBC_DECIMAL_TYPES = ("DECIMAL", "NUMERIC")


def _quote_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


@dataclass(frozen=True)
class Database:
    """A JDBC client configured with a URL, connection properties and a limit on concurrent connections.

    If column lengths are declared in bytes or UTF-16 code units, ``units_per_character`` is the allowance per character.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_rows: int = 10_000
    units_per_character: int = 1

    def _options(self, table: str) -> dict[str, object]:
        tuning_options = {
            "numPartitions": self.connections,
            "fetchsize": self.batch_rows,
            "batchsize": self.batch_rows,
        }
        return {
            **tuning_options,
            "preferTimestampNTZ": True,
            **self.properties,
            "url": self.url,
            "dbtable": table,
        }

    def _read(self, query: str, **options: object) -> DataFrame:
        return (
            self.spark.read.format("jdbc")
            .options(**self._options(f"({query}) answer"), **options)
            .load()
        )

    def read_query(
        self, query: str, column_names: Sequence[str], split_on: str | None = None
    ) -> DataFrame:
        """Push a query down to the database and rename the result columns by position to ``column_names``.

        If ``split_on`` names an integer result column, it is used as the partition column for a parallel read.
        """
        partition_options = {}
        if split_on is not None:
            low, high = self._read(
                f'SELECT MIN("{split_on}") lo, MAX("{split_on}") hi FROM ({query}) whole'
            ).first()
            if low is not None:
                partition_options = {
                    "partitionColumn": split_on,
                    "lowerBound": int(low),
                    "upperBound": int(high),
                }
        return self._read(query, **partition_options).toDF(*column_names)

    def read_table(self, table: str) -> DataFrame:
        """Read a table with lowercase column names, partitioning the read on its first integer column, if any."""
        dtypes = self._read(f"SELECT * FROM {table}").dtypes
        split_on = next(
            (name for name, dtype in dtypes if dtype in ("bigint", "int")), None
        )
        return self.read_query(
            f"SELECT * FROM {table}", [name.lower() for name, _ in dtypes], split_on
        )

    def _connect(self) -> closing:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        return closing(jvm.java.sql.DriverManager.getConnection(self.url, properties))

    def execute(self, *statements: str) -> int:
        """Execute statements in a single transaction and return the number of rows affected by the first."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                update_counts = [
                    connection.createStatement().executeLargeUpdate(statement)
                    for statement in statements
                ]
                connection.commit()
            finally:
                connection.rollback()
        return update_counts[0]

    def limits(self, table: str) -> ColumnLimits:
        """Return the declared size limits of a table's text and decimal columns, keyed by lowercase column name."""
        limits = {}
        with self._connect() as connection:
            metadata = (
                connection.createStatement()
                .executeQuery(f"SELECT * FROM {table} WHERE 1 = 0")
                .getMetaData()
            )
            for index in range(1, metadata.getColumnCount() + 1):
                name, precision = metadata.getColumnName(
                    index
                ).lower(), metadata.getPrecision(index)
                jdbc_type = self.spark._jvm.java.sql.JDBCType.valueOf(
                    metadata.getColumnType(index)
                ).getName()
                if jdbc_type in _JDBC_TEXT_TYPES and precision > 0:
                    limits[name] = VarcharType(precision // self.units_per_character)
                elif jdbc_type in _JDBC_DECIMAL_TYPES and 0 < precision <= 38:
                    limits[name] = DecimalType(precision, metadata.getScale(index))
        return limits

    def _ledger(self) -> str:
        with self._connect() as connection:
            try:
                connection.createStatement().executeQuery(
                    f"SELECT * FROM {LOAD_LOG_TABLE} WHERE 1 = 0"
                )
            except Py4JJavaError:
                columns = "target_table VARCHAR(200) NOT NULL, load_label VARCHAR(200) NOT NULL"
                self.execute(
                    f"CREATE TABLE {LOAD_LOG_TABLE} ({columns}, PRIMARY KEY (target_table, load_label))"
                )
        return LOAD_LOG_TABLE

    def has_loaded(self, table: str, label: str) -> bool:
        """Return whether a load with this label has been committed to the table."""
        predicate = f"target_table = {_quote_literal(table)} AND load_label = {_quote_literal(label)}"
        query = f"SELECT * FROM {self._ledger()} WHERE {predicate}"
        with self._connect() as connection:
            return connection.createStatement().executeQuery(query).next()

    def create_table(self, table: str, like: DataFrame) -> None:
        """Create an empty table with the schema of ``like``. Fails if the table already exists."""
        like.limit(0).write.format("jdbc").options(**self._options(table)).save()

    @contextmanager
    def _staged(self, rows: DataFrame) -> Iterator[tuple[str, int]]:
        """Write rows to a new staging table in parallel, yield its name and row count, and drop it on exit."""
        staging_table = f"staging_{uuid.uuid4().hex[:20]}"
        self.create_table(staging_table, rows)
        try:
            rows.write.format("jdbc").options(**self._options(staging_table)).mode(
                "append"
            ).save()
            yield staging_table, self._read(
                f"SELECT COUNT(*) n FROM {staging_table}"
            ).first()[0]
        finally:
            self.execute(f"DROP TABLE {staging_table}")

    def append(
        self,
        rows: DataFrame,
        table: str,
        label: str | None = None,
        max_attempts: int = 3,
    ) -> int:
        """Atomically insert rows, matching columns by name, and return the number inserted.

        Spark tasks commit independently, so they write to a staging table that a single INSERT copies to
        the target. A task that fails just after committing is retried and duplicates its rows; a row count
        check detects this and restarts staging. If ``label`` is set, a second load with that label is rejected.
        """
        target_names = {
            name.lower(): name for name in self._read(f"SELECT * FROM {table}").columns
        }
        source_columns = ", ".join(f'"{name}"' for name in rows.columns)
        target_columns = ", ".join(
            f'"{target_names.get(name.lower(), name)}"' for name in rows.columns
        )
        expected_count = rows.count()
        log_statements = (
            [
                f"INSERT INTO {self._ledger()} VALUES ({_quote_literal(table)}, {_quote_literal(label)})"
            ]
            if label
            else []
        )
        for _ in range(max_attempts):
            with self._staged(rows) as (staging_table, staged_count):
                if staged_count == expected_count:
                    return self.execute(
                        f"INSERT INTO {table} ({target_columns}) SELECT {source_columns} FROM {staging_table}",
                        *log_statements,
                    )
        raise RuntimeError(
            f"no attempt staged exactly the {expected_count} offered rows; {table} is unchanged"
        )


@dataclass(frozen=True)
class DatabaseTable:
    """A database table with a ``StoredTable``-style interface. Load attachments are written to ``reports``."""

    database: Database
    path: str
    reports: StoredTable

    def read(self) -> DataFrame:
        """Read all rows, with lowercase column names."""
        return self.database.read_table(self.path)

    def has(self, label: str) -> bool:
        """Return whether a load with this label has been committed."""
        return self.database.has_loaded(self.path, label)

    def limits(self) -> ColumnLimits:
        """Return the column size limits declared in the table schema."""
        return self.database.limits(self.path)

    def conform(self, rows: DataFrame) -> DataFrame:
        """Return the rows unchanged, since the database matches columns by name and casts values on insert."""
        return rows

    def attached(
        self, name: str, label_filter: Callable[[str], bool] = bool
    ) -> DataFrame:
        """Like ``StoredTable.attached``, but skip attachments from uncommitted loads."""
        return self.reports.attached(
            name, lambda label: label_filter(label) and self.has(label)
        )

    def put(
        self,
        rows: DataFrame,
        label: str,
        attachments: Mapping[str, DataFrame] | None = None,
    ) -> str:
        """Append rows in one transaction. A label cannot be reused because database rows are not tagged by load."""
        if self.has(label):
            raise ValueError(
                f"{self.path} already has the load {label}, and a database table is only appended to"
            )
        if attachments:
            self.reports.put(rows.limit(0), label, attachments)
        self.database.append(rows, self.path, label)
        return self.path


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a temporary in-memory Derby database that needs no server or port.

    It is visible only to this process, so it works only in local mode; a cluster needs a networked ``Database``.
    """
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:almoner_{uuid.uuid4().hex}"
    connect = spark._jvm.java.sql.DriverManager.getConnection
    connect(f"{url};create=true").close()
    try:
        yield Database(spark, url, units_per_character=2)
    finally:
        # Derby signals a successful drop by throwing an exception.
        with suppress(Py4JJavaError):
            connect(f"{url};drop=true")
