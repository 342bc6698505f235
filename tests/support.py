"""Test helpers for building small inputs and comparing results."""

import io
import math
import uuid
import warnings
import zipfile
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow.parquet as pq
import pytest

from almoner.features.assembly import with_features
from almoner.operators.bounded import create_local_df
from almoner.sinks.stored import StoredTable


def collect_records(df):
    """Collect a DataFrame's rows as dicts."""
    return df.toArrow().to_pylist()


def read_table_records(data_dir, name):
    """Read a Parquet table's rows as dicts, without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, query):
    """Run a DuckDB query over the Parquet tables in a directory and return an Arrow table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection.sql(query).to_arrow_table()


def _sort_key(value):
    if isinstance(value, dict):
        return [
            _sort_key(value[name])
            for name in sorted(
                value, key=lambda name: (isinstance(value[name], float), name)
            )
        ]
    return repr(
        round(value, 6) + 0.0
        if isinstance(value, float)
        else None if isinstance(value, list) else value
    )


def _is_close(left, right):
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that both inputs hold the same rows, including duplicates, in any order and within float tolerance."""
    actual = actual if isinstance(actual, list) else collect_records(actual)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        if actual_row.keys() != expected_row.keys() or not all(
            _is_close(actual_row[name], expected_row[name]) for name in actual_row
        ):
            assert actual_row == expected_row


def select_fields(rows, *names):
    """Project each dict onto the given keys."""
    return [{name: row[name] for name in names} for row in rows]


def apply_column_function(spark, function, values, data_type="string"):
    """Apply a column function to each value and return the results in input order."""
    df = create_local_df(spark, enumerate(values), f"position int, value {data_type}")
    return [
        row["result"]
        for row in collect_records(
            df.orderBy("position").select(function(df["value"]).alias("result"))
        )
    ]


def build_zip(members, method=zipfile.ZIP_DEFLATED):
    """Return the bytes of a ZIP archive built from (name, content) pairs. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", method
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def files_df(spark, files):
    """Create a DataFrame of input files from a path-to-bytes mapping."""
    return create_local_df(spark, files.items(), "file_path string, file_bytes binary")


def write_files(folder, files):
    """Write a path-to-bytes mapping as files under ``folder`` and return the folder's path."""
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def features_df(spark, matrix, labels=None):
    """Create a DataFrame of ``id``, ``label`` and ``features``, with the features named x0, x1 and so on."""
    rows = (
        (
            n,
            None if labels is None else float(labels[n]),
            [None if value is None else float(value) for value in values],
        )
        for n, values in enumerate(matrix)
    )
    df = create_local_df(spark, rows, "id int, label double, features array<double>")
    return with_features(df, df["features"], [f"x{n}" for n in range(len(matrix[0]))])


def collect_ordered_by_id(df, column):
    """Collect one column's values, ordered by ``id``."""
    return [value for _, value in sorted(df.select("id", column).collect())]


@contextmanager
def crash_before_write(table_name):
    """Inject a failure just before the named table is written, and assert that the enclosed job raises it."""
    original_put = StoredTable.put

    def failing_put(table, *args, **kwargs):
        if table.path.endswith(f"/{table_name}"):
            raise RuntimeError("stopped")
        return original_put(table, *args, **kwargs)

    with mock.patch.object(StoredTable, "put", failing_put), pytest.raises(
        RuntimeError, match="stopped"
    ):
        yield


def get_physical_plan(df):
    """Return the physical plan as a string, without truncating expressions."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.debug.maxToStringFields", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffled_columns(df):
    """Return the names of all columns that pass through a shuffle exchange in the DataFrame's physical plan."""
    plan = df._jdf.queryExecution().executedPlan()
    stack = [plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan]
    names = set()
    while stack:
        node = stack.pop()
        stack += [node.children().apply(n) for n in range(node.children().size())]
        names |= (
            set(node.schema().fieldNames()) if node.nodeName() == "Exchange" else set()
        )
    return names


@contextmanager
def capture_spark_jobs(spark):
    """Yield a list that is populated on exit with the ids of the Spark jobs run inside the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)
