"""Test table, export, quarantine and database sinks, focusing on atomicity when a write fails partway."""

import csv
from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType, VarcharType

from almoner.operators.bounded import create_local_df
from almoner.sinks.database import embedded_database
from almoner.sinks.exports import VersionedExport
from almoner.sinks.keyed import UpsertTable
from almoner.sinks.quarantine import append_with_quarantine
from almoner.sinks.stored import CompactingTable
from almoner.sinks.warehouse import Warehouse
from tests.support import get_shuffled_columns


def ids(df):
    return sorted(row[0] for row in df.collect())


def df_with_failing_partition(spark):
    """Return a DataFrame whose last partition raises an error when evaluated, to simulate a partial write."""
    return spark.range(100, 108, numPartitions=4).select(
        F.when(F.col("id") < 107, F.col("id"))
        .otherwise(F.raise_error("lost"))
        .alias("id")
    )


def test_append_is_idempotent_per_label_and_put_overwrites(spark, warehouse):
    table = warehouse.table("numbers")
    appended = [
        table.append(spark.range(n, n + 1), label)
        for n, label in enumerate(["a", "a-1", "a"])
    ]
    assert appended == [True, True, False]
    snapshot_df = table.read()
    table.put(spark.range(7, 8), "a")
    assert (ids(snapshot_df), ids(table.read())) == ([0, 1], [1, 7])


def test_replace_can_read_from_same_table(spark, warehouse):
    table = warehouse.table("numbers")
    table.append(spark.range(2), "first")
    table.replace(table.read().select((F.col("id") + 10).alias("id")))
    assert not table.append(spark.range(2), "first")
    assert ids(table.read()) == [10, 11]


@pytest.mark.parametrize(
    "write",
    [lambda table, df: table.append(df, "second"), lambda table, df: table.replace(df)],
)
def test_failed_write_leaves_table_unchanged_and_writable(spark, warehouse, write):
    table = warehouse.table("numbers")
    table.append(spark.range(1), "first")
    with pytest.raises(Exception, match="lost"):
        write(table, df_with_failing_partition(spark))
    assert ids(table.read()) == [0]
    assert table.append(spark.range(5, 6), "second") and ids(table.read()) == [0, 5]


def test_append_resolves_columns_by_name(spark, warehouse):
    table = warehouse.table("pairs")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create(StructType.fromDDL("a bigint, b string"))
    table.append(create_local_df(spark, [("x", 1)], "b string, a int"), "swapped")
    assert [tuple(row) for row in table.read().collect()] == [(1, "x")]
    with pytest.raises(ValueError, match="columns"):
        table.append(spark.range(1), "other")
    with pytest.raises(ValueError, match="label"):
        table.put(table.read(), "../escape")


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 2, 1, 0, 1)])
def test_upserts_are_commutative_and_idempotent(spark, warehouse, order):
    batches = [
        [("a", 1, "old"), ("b", None, "unranked")],
        [("a", 3, None)],
        [("a", 2, "late"), ("b", 1, "new"), ("c", 1, "only")],
    ]
    table = UpsertTable(warehouse.table("current"), ["key"], ["rank"])
    for batch_index in order:
        table.merge(
            create_local_df(
                spark, batches[batch_index], "key string, rank int, value string"
            )
        )
    assert sorted(map(tuple, table.read().collect())) == [
        ("a", 3, None),
        ("b", 1, "new"),
        ("c", 1, "only"),
    ]
    assert len(table.folders()) <= 3


def versioned_rows_df(spark, key_range, rank):
    return spark.range(*key_range).withColumn("rank", F.lit(rank))


def test_single_key_upsert_rewrites_one_bucket_and_read_does_not_shuffle(
    spark, warehouse
):
    table = UpsertTable(warehouse.table("current"), ["id"], ["rank"])
    table.merge(versioned_rows_df(spark, [0], 0))
    assert (table.read().columns, table.read().count()) == (["id", "rank"], 0)
    table.merge(versioned_rows_df(spark, [400], 1))
    snapshot_df = table.read()
    files_before = set(table.read().inputFiles())
    table.merge(versioned_rows_df(spark, [7, 8], 2).selectExpr("rank", "int(id)"))
    files_after = set(table.read().inputFiles())
    assert (len(files_before), len(files_after), len(files_after - files_before)) == (
        8,
        8,
        1,
    )
    assert sorted(table.read().collect()) == [
        (key, 1 + (key == 7)) for key in range(400)
    ]
    assert snapshot_df.filter("rank = 1").count() == 400 and not get_shuffled_columns(
        table.read()
    )


def test_upsert_table_increases_bucket_count_and_ignores_uncommitted_merge(
    spark, warehouse
):
    table = UpsertTable(
        warehouse.table("current"),
        ["id"],
        ["rank"],
        first_buckets=2,
        bucket_bytes=15_000,
    )
    table.merge(versioned_rows_df(spark, [150], 1))
    assert len(table.folders()) == 2
    table.merge(versioned_rows_df(spark, [100, 30_000], 2))
    assert len(table.folders()) > 8
    reopened_table = UpsertTable(warehouse.table("current"), ["id"], ["rank"])
    reopened_table.merge(versioned_rows_df(spark, [5], 3))
    with pytest.raises(Exception, match="lost"):
        table.table.put(
            df_with_failing_partition(spark), "merge-lost", note={"buckets": []}
        )
    assert sorted(reopened_table.read().collect()) == [
        (key, 3 if key < 5 else 1 + (key >= 100)) for key in range(30_000)
    ]


def test_tiered_compaction_does_not_lose_or_duplicate_batches(spark, warehouse):
    compacting_table = CompactingTable(warehouse.table("batches"), fan_in=2)
    part_counts = []
    for batch_id in range(9):
        if batch_id == 4:
            with pytest.raises(Exception, match="lost"):
                compacting_table.append(df_with_failing_partition(spark), "batch-4")
            assert ids(compacting_table.table.read()) == [0, 1, 2, 3]
        assert compacting_table.append(
            spark.range(batch_id, batch_id + 1), f"batch-{batch_id}"
        )
        assert not any(
            compacting_table.append(spark.range(5), f"batch-{replayed_id}")
            for replayed_id in (0, batch_id)
        )
        part_counts.append(len(compacting_table.table.parts()))
    assert part_counts == [batch_id.bit_count() + 1 for batch_id in range(9)]
    assert ids(compacting_table.table.read()) == list(range(9))


def test_environments_are_isolated(spark, tmp_path):
    Warehouse(spark, str(tmp_path), "Test").table("numbers").replace(spark.range(1))
    assert Warehouse(spark, str(tmp_path), "prod").table("numbers").parts() == []
    with pytest.raises(ValueError, match="environment"):
        Warehouse(spark, str(tmp_path), "staging")


def test_csv_export_preserves_special_characters_and_archives_export_with_same_timestamp(
    spark, warehouse
):
    texts = [
        'say "hi", then',
        "back\\slash\\",
        '\\"',
        "two\nlines",
        "dos\r\nline",
        "mac\rline",
        " outer ",
        "\t",
        "NA",
        "Ünï 😀",
        "#1",
        '"',
        '""',
    ]
    run_time = datetime(2024, 9, 30, 8, 5)
    warehouse.export(
        create_local_df(spark, [("stale", 0)], "text string, id int"), "rules", run_time
    )
    export = warehouse.export(
        create_local_df(spark, zip(texts, range(99)), "text string, id int"),
        "rules",
        run_time,
    )
    assert export.path.endswith("rules_09_30_2024_08_05")
    assert ids(export.read()) == sorted(texts)

    [archived_path] = Path(export.history).iterdir()
    assert ids(spark.read.csv(str(archived_path), header=True)) == ["stale"]
    exported_texts = []
    for path in Path(export.path).rglob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            exported_texts += [row["text"] for row in csv.DictReader(file)]
    assert sorted(exported_texts) == sorted(texts)


def test_failed_export_preserves_previous_version(spark, warehouse):
    export = warehouse.export(spark.range(1), "numbers")
    with pytest.raises(Exception, match="lost"):
        warehouse.export(df_with_failing_partition(spark), "numbers")
    assert ids(spark.read.csv(export.path, header=True, recursiveFileLookup=True)) == [
        "0"
    ]


@pytest.mark.parametrize(("renames", "current"), [(0, "0"), (1, "1"), (2, "1")])
def test_export_interrupted_at_any_rename_stays_readable_and_recovers_on_next_write(
    spark, warehouse, renames, current
):
    export = warehouse.export(spark.range(1), "numbers")
    original_move = VersionedExport._move
    call_counter = count()

    def move_or_fail(*args):
        if next(call_counter) == renames:
            raise RuntimeError("stopped")
        original_move(*args)

    with mock.patch.object(VersionedExport, "_move", move_or_fail), pytest.raises(
        RuntimeError, match="stopped"
    ):
        export.write(spark.range(1, 2))
    assert ids(export.read()) == [current]
    export.write(spark.range(2, 3))
    assert ids(spark.read.csv(export.path, header=True)) == ["2"]
    assert ids(spark.read.csv(f"{export.history}/superseded-*", header=True)) == sorted(
        {"0", current}
    )


def test_attachments_are_committed_atomically_with_rows(spark, warehouse):
    table = warehouse.table("numbers")
    table.put(spark.range(1), "year", {"aside": spark.range(10, 11)})
    with pytest.raises(Exception, match="lost"):
        table.put(
            df_with_failing_partition(spark), "year", {"aside": spark.range(20, 21)}
        )
    assert (ids(table.read()), ids(table.attached("aside"))) == ([0], [10])
    table.put(spark.range(3, 4), "year", {"aside": spark.range(30, 31)})
    assert (ids(table.read()), ids(table.attached("aside"))) == ([3], [30])


def test_parts_are_listed_in_constant_py4j_calls_and_can_be_compacted(spark, warehouse):
    table = warehouse.table("numbers")
    gateway_client = spark.sparkContext._gateway._gateway_client
    call_counts = []
    for batch_id in range(12):
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), f"batch-{batch_id}"
        )
        with mock.patch.object(
            gateway_client, "send_command", wraps=gateway_client.send_command
        ) as send_command_spy:
            table.parts()
        call_counts.append(
            sum(
                call.args[0].startswith("c\n")
                for call in send_command_spy.call_args_list
            )
        )
    assert call_counts[-1] == call_counts[0] > 0
    table.compact()
    assert (
        len(table.parts()) == 1
        and ids(table.read()) == list(range(12))
        and table.has("batch-3")
    )


def test_every_row_is_written_to_target_or_quarantine(spark, warehouse):
    values = [
        ("😀😀😀", "999.994"),
        ("abc", "999.995"),
        ("abc ", "-999.995"),
        (None, None),
        ("", "-0.005"),
    ]
    rows = (
        (n, text, amount and Decimal(amount)) for n, (text, amount) in enumerate(values)
    )
    target = warehouse.table("target")
    quarantine = warehouse.table("quarantine")
    target.create(StructType.fromDDL("id int, amount decimal(5,2), text string"))
    limits = {"amount": DecimalType(5, 2), "text": VarcharType(3)}
    source_df = create_local_df(spark, rows, "id int, text string, amount decimal(9,3)")
    for _ in range(2):
        assert append_with_quarantine(
            source_df, limits, target, quarantine, "load"
        ) == (3, 5)
    assert dict(target.read().select("id", "amount").collect()) == {
        0: Decimal("999.99"),
        3: None,
        4: Decimal("-0.01"),
    }
    assert sorted(
        map(
            tuple, quarantine.read().select("id", "reason", "oversize_column").collect()
        )
    ) == [
        (1, "number_too_large", "amount"),
        (2, "text_too_long", "text"),
    ]


def test_database_append_is_atomic(spark):
    with embedded_database(spark) as database:
        database.execute("CREATE TABLE rules (note CLOB, id BIGINT PRIMARY KEY)")
        notes_df = create_local_df(
            spark, [(1, ""), (2, None), (9, "é" * 40_000)], "id bigint, note string"
        )
        assert database.append(notes_df, "rules") == 3
        with pytest.raises(Exception, match="duplicate key"):
            database.append(spark.range(3, 10), "rules")
        with pytest.raises(Exception, match="lost"):
            database.append(df_with_failing_partition(spark), "rules")

        stored_df = database.read_query(
            "SELECT id, note FROM rules", ["key", "text"], split_on="ID"
        )
        assert (
            stored_df.columns == ["key", "text"]
            and stored_df.rdd.getNumPartitions() > 1
        )
        assert dict(stored_df.collect()) == {1: "", 2: None, 9: "é" * 40_000}
        assert database.read_query(
            "SELECT id FROM rules WHERE id < 0", ["key"], split_on="ID"
        ).isEmpty()
        list_tables_sql = "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
        assert ids(database.read_query(list_tables_sql, ["name"])) == ["RULES"]


def test_database_table_reports_column_limits_and_commits_label_atomically_with_rows(
    spark, tmp_path
):
    with embedded_database(spark) as database:
        database.execute(
            "CREATE TABLE own (id BIGINT PRIMARY KEY, note VARCHAR(6), amount DECIMAL(5, 2), essay CLOB)"
        )
        table = Warehouse(
            spark, str(tmp_path), "test", database, {"numbers": "own"}
        ).table("numbers")
        assert table.limits() == {"note": VarcharType(3), "amount": DecimalType(5, 2)}
        table.put(spark.range(2), "first", {"aside": spark.range(10, 11)})
        with pytest.raises(Exception, match="duplicate key"):
            table.put(spark.range(1, 5), "second", {"aside": spark.range(20, 21)})
        with pytest.raises(ValueError, match="already"):
            table.put(spark.range(7, 8), "first")
        assert (
            ids(table.read()),
            ids(table.attached("aside")),
            table.has("second"),
        ) == ([0, 1], [10], False)


def test_database_append_deduplicates_rows_staged_twice_by_task_retry(
    spark, monkeypatch
):
    original_save = DataFrameWriter.save
    call_counter = count()

    def save_with_simulated_retry(writer):
        # The first save creates the staging table and the second populates it.
        for _ in range(2 if next(call_counter) == 1 else 1):
            original_save(writer)

    with embedded_database(spark) as database:
        database.create_table("numbers", like=spark.range(0))
        monkeypatch.setattr(DataFrameWriter, "save", save_with_simulated_retry)
        assert database.append(spark.range(3), "numbers") == 3
        assert next(call_counter) == 4
        assert ids(database.read_query("SELECT * FROM numbers", ["id"])) == [0, 1, 2]
