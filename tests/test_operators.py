"""Test generic operators against numpy and pandas, covering nulls, ties, skewed keys and empty tables."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from almoner.operators import (
    columns,
    correlation,
    joins,
    partitions,
    profile,
    quantiles,
    ranking,
    rows,
    splits,
)
from almoner.operators.bounded import (
    RowLimitExceededError,
    collect_bounded,
    create_local_df,
)
from almoner.plans import loads, loads_sql
from almoner.session import temporary_conf
from almoner.sources.workbooks import column_numbers
from tests.support import assert_same_rows, get_physical_plan, collect_records, run_sql


def collect_sorted_tuples(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_select_and_rename_columns(spark):
    df = create_local_df(spark, [(1, "x", 2.0)], "a int, `b.c` string, d double")
    assert columns.project(df, keep=[2, "b.c", 0], drop=["a"]).columns == ["d", "b.c"]
    assert (columns.numeric_columns(df, exclude=["a"]), columns.text_columns(df)) == (
        ["d"],
        ["b.c"],
    )
    assert collect_records(columns.apply_layout(df, {"Name": "b.c", "Id": "a"})) == [
        {"Name": "x", "Id": 1}
    ]
    assert collect_records(columns.drop_duplicate_columns(df.toDF("a", "b", "a"))) == [
        {"a": 1, "b": "x"}
    ]


def test_harmonize_schemas_fills_unmapped_columns_with_null_and_drops_unknown_kinds(
    spark,
):
    df = create_local_df(
        spark, [(0, 1, 2), (1, 3, 4), (2, 5, 6), (None, 7, 8)], "kind int, a int, b int"
    )
    layouts = {0: {"x": F.col("a"), "y": F.col("b")}, 1: {"x": F.col("b")}}
    assert collect_sorted_tuples(
        columns.harmonize_schemas(df, F.col("kind"), layouts, keep=["kind"])
    ) == [(0, 1, 2), (1, 4, None)]


def test_conditional_fill_and_overwrite(spark):
    df = create_local_df(
        spark,
        [(1, None, None), (0, None, ""), (None, float("nan"), None), (1, 0.5, "x")],
        "kid int, age double, port string",
    )
    filled_df = columns.fill_constants(
        columns.nan_to_null(df), {"age": 9, "port": 9}, where=F.col("kid") == 1
    )
    overwritten_df = columns.overwrite_where(filled_df, "age", F.col("age") < 1, 3.0)
    assert collect_sorted_tuples(overwritten_df) == [
        (0, None, ""),
        (1, 3.0, "x"),
        (1, 9.0, "9"),
        (None, None, None),
    ]


def test_split_by_treats_null_condition_as_false(spark):
    df = create_local_df(spark, [["AWARDED"], ["OPEN"], [None]], "status string")
    assert [
        collect_sorted_tuples(split_df)
        for split_df in rows.split_by(df, F.col("status") == "AWARDED")
    ] == [
        [("AWARDED",)],
        [("OPEN",), (None,)],
    ]


def test_exclude_rows_and_drop_blank_rows(spark):
    df = create_local_df(
        spark, [(1, "a"), (2, ""), (3, None), (None, "b")], "id int, needed string"
    )
    assert collect_sorted_tuples(rows.exclude_rows(df, "id", [1, 99], ["needed"])) == [
        (2, ""),
        (None, "b"),
    ]
    assert rows.exclude_rows(df, "id").count() == 4
    assert collect_sorted_tuples(rows.drop_blank_rows(df, ["needed"])) == [
        (1, "a"),
        (None, "b"),
    ]


def test_stack_tables_unions_by_name_and_can_be_split_by_origin(spark):
    train_df = create_local_df(spark, [(9.0, 1)], "price double, id int")
    test_df = create_local_df(spark, [[2]], "id int")
    stacked_df = rows.stack_tables({"train": train_df, "test": test_df})
    assert [
        collect_sorted_tuples(split_df) for split_df in rows.split_by_origin(stacked_df)
    ] == [[(9.0, 1, "train")], [(None, 2, "test")]]


def test_to_long_preserves_zeros_and_empty_strings(spark):
    df = create_local_df(
        spark, [(1, 0, ""), (2, None, None)], "id int, area int, alley string"
    )
    assert collect_sorted_tuples(rows.to_long(df, ["id"])) == [
        (1, "alley", None, ""),
        (1, "area", 0, None),
    ]


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(RowLimitExceededError):
        collect_bounded(spark.range(4), 3, "rows")


@pytest.mark.parametrize(
    ("limit", "strategy"), [(1 << 20, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_joins_broadcast_only_below_size_threshold(spark, monkeypatch, limit, strategy):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    df = create_local_df(spark, [["a"], ["a"], ["b"], [None]], "key string")
    lookup_df = create_local_df(
        spark, [("a", [1]), (None, [2]), ("z", [3])], "key string, extra array<int>"
    )
    assert strategy in get_physical_plan(joins.semi_join(df, lookup_df, ["key"]))
    assert collect_sorted_tuples(
        joins.semi_join(df, lookup_df.union(lookup_df), ["key"])
    ) == [("a",), ("a",)]
    assert collect_sorted_tuples(joins.anti_join(df, lookup_df, ["key"])) == [
        ("b",),
        (None,),
    ]
    assert collect_sorted_tuples(joins.attach_columns(df, lookup_df, ["key"])) == [
        ("a", [1]),
        ("a", [1]),
        ("b", None),
        (None, [2]),
    ]


def test_skew_join_applies_when_lookup_is_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    skewed_key = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000).alias("key")
    )
    df = spark.range(300_000, numPartitions=8).select(
        skewed_key, F.xxhash64("id").alias("payload")
    )
    with (
        temporary_conf(spark, "spark.sql.shuffle.partitions", "32"),
        temporary_conf(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
        ),
        temporary_conf(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k"),
    ):
        joined_df = df.join(
            joins.prepare_lookup(df.groupBy("key").count()), "key", "left"
        ).agg(F.max("payload"), F.sum("count"))
        joined_df.collect()
    assert "SortMergeJoin(skew=true)" in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    "how, matched", [("inner", 20_000), ("left", 30_000), ("left_semi", 20_000)]
)
def test_hot_and_null_keys_are_salted_without_aqe(spark, monkeypatch, how, matched):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    with temporary_conf(spark, "spark.sql.adaptive.enabled", "false"):
        joined_df = joins.join_evenly(df, spark.range(30_000).toDF("key"), ["key"], how)
        partition_sizes = [
            row[1]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert (
        joined_df.columns == ["key", "id"]
        and sum(partition_sizes) == matched
        and max(partition_sizes) < 7000
    )


@pytest.mark.parametrize(
    "join, rows", [(joins.anti_join, 29_999), (joins.attach_columns, 30_000)]
)
def test_anti_and_null_safe_joins_salt_hot_and_null_keys(
    spark, monkeypatch, join, rows
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    with temporary_conf(spark, "spark.sql.adaptive.enabled", "false"):
        joined_df = join(
            df, create_local_df(spark, [(1, "x")], "key int, note string"), ["key"]
        )
        partition_sizes = [
            row[1]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == rows and max(partition_sizes) < 7000


def test_roster_join_distributes_skewed_ein_without_skew_join_settings(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    with (
        temporary_conf(spark, "spark.sql.shuffle.partitions", "32"),
        temporary_conf(spark, "spark.sql.adaptive.forceOptimizeSkewedJoin", "false"),
        # AQE would otherwise coalesce these small partitions.
        temporary_conf(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        matched_rows = collect_records(
            loads.match_index_to_roster(spark, data_dir).withColumn(
                "task", F.spark_partition_id()
            )
        )
    [(hot_ein, hot_row_count)] = Counter(
        row["ein"] for row in matched_rows
    ).most_common(1)
    counts_by_ein_and_task = Counter(
        (row["ein"], row.pop("task")) for row in matched_rows
    )
    assert (
        max(
            count
            for (ein, _), count in counts_by_ein_and_task.items()
            if ein == hot_ein
        )
        < hot_row_count / 4
    )
    assert_same_rows(
        matched_rows, run_sql(data_dir, loads_sql.MATCHED_INDEX).to_pylist()
    )


def test_semi_join_applies_bloom_filter_before_shuffle_for_large_key_set(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "FILTER_WORDS", 32)
    files_df = spark.read.parquet(f"{data_dir}/filing_files.parquet")
    keys_df = create_local_df(
        spark, files_df.select("file_path").take(100), "file_path string"
    )
    matched_df = joins.semi_join(files_df, keys_df, ["file_path"])
    plan = get_physical_plan(matched_df)
    assert (
        plan.index("Exchange hashpartitioning(file_path")
        < plan.index("_bits")
        < plan.index("FileScan")
    )
    assert (
        matched_df.count()
        == 100
        <= joins.mark_bloom_matches(files_df, keys_df, ["file_path"], "hit")
        .where("hit")
        .count()
        < 120
    )


def test_outliers_in_incomplete_pairs_do_not_reduce_correlation_precision(spark):
    pairs = np.random.default_rng(0).multivariate_normal(
        [0, 0], [[1, 0.9], [0.9, 1]], 1000
    )
    data = [
        *((a, b, 0.1) for a, b in pairs.tolist()),
        *[(2147483647.0, None, 1e12)] * 2000,
    ]
    df = create_local_df(spark, data, "a double, b double, c double").repartition(3)
    with temporary_conf(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "70"):
        actual = {
            row[:2]: row[2:]
            for row in correlation.correlation_matrix(df, df.columns).collect()
        }
    assert actual["a", "b"] == pytest.approx(
        (1000, np.corrcoef(pairs.T)[0, 1]), rel=1e-12
    )
    assert actual["b", "c"] == actual["c", "b"] == (1000, None)


def test_latest_per_key_ranks_null_lowest_and_keeps_null_keys(spark):
    data = [
        ("a", None, "z"),
        ("a", 1, "x"),
        ("a", 1, "y"),
        (None, None, None),
        (None, None, None),
    ]
    df = create_local_df(spark, data, "key string, rank int, tie string")
    latest_df = ranking.latest_per_key(df, ["key"], ["rank"], {"rows": F.count("*")})
    assert collect_sorted_tuples(latest_df) == [("a", 1, "y", 3), (None, None, None, 2)]
    assert "Window" not in get_physical_plan(latest_df)
    assert collect_sorted_tuples(ranking.latest_per_key(df, [], ["tie"])) == [
        ("a", None, "z")
    ]


def test_first_n_applies_limit_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).withColumn("parity", F.col("id") % 2)
    overall_df = ranking.first_n(df, [F.desc("id")], 2)
    per_group_df = ranking.first_n(df, ["id"], 1, per=["parity"])
    assert collect_sorted_tuples(overall_df) == [
        (1, 99, 1),
        (2, 98, 0),
    ] and "TakeOrderedAndProject" in get_physical_plan(overall_df)
    assert collect_sorted_tuples(per_group_df) == [
        (1, 0, 0),
        (1, 1, 1),
    ] and "row_number(), 1, Partial" in get_physical_plan(per_group_df)


def test_row_numbers_are_contiguous_across_range_partitions(spark):
    numbered_df, row_count = ranking.number_rows(
        spark.range(5000, numPartitions=3).select(F.xxhash64("id").alias("key")),
        ["key"],
        "n",
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert [n for _, n in sorted(numbered_df.collect())] == list(
        range(row_count)
    ) and row_count == 5000
    assert ranking.number_rows(spark.range(0), ["id"], "n")[1] == 0


def test_running_total_accumulates_across_partitions_of_skewed_group(spark):
    df = spark.range(4000).select(
        (F.col("id") < 10).alias("group"), "id", (F.col("id") % 7).alias("weight")
    )
    actual = sorted(
        ranking.running_total(df, "group", "id", "weight").collect(),
        key=lambda row: row.id,
    )
    for group in (actual[:10], actual[10:]):
        assert [row.running for row in group] == list(
            accumulate(row.weight for row in group)
        )
        assert {row.total for row in group} == {group[-1].running}


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(0)
    probabilities = [0.0, 0.1, 0.25, 0.5, 0.999, 1.0]
    groups = {
        "hot": [rng.gauss(1e9, 1) for _ in range(6000)],
        "tied": [float(rng.randrange(3)) for _ in range(1000)],
        "single": [-7.0],
        None: [1.0, 2.0, 3.0, 4.0],
    }
    data = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ] + [("void", None)]
    quantiles_df = quantiles.exact_quantiles(
        create_local_df(spark, data, "key string, x double"),
        "x",
        probabilities,
        by=["key"],
    )
    assert "percentile" not in get_physical_plan(quantiles_df)
    assert {
        (row.key, row.probability): (row.non_null, row.quantile)
        for row in quantiles_df.collect()
    } == {
        (group, probability): (
            len(values),
            pytest.approx(np.quantile(values, probability), rel=1e-15),
        )
        for group, values in groups.items()
        for probability in probabilities
    }


def test_medians_include_all_null_columns_and_groups(spark):
    data = [(1, 1, None), (1, 2, None), (1, 3, None), (None, 4, None), (2, None, None)]
    df = create_local_df(spark, data, "class int, age int, void double")
    assert collect_sorted_tuples(quantiles.column_medians(df, ["age", "void"])) == [
        ("age", 4, 2.5),
        ("void", 0, None),
    ]
    assert collect_sorted_tuples(
        quantiles.approximate_medians(df, ["age", "void"])
    ) == [("age", 4, 2.0), ("void", 0, None)]
    assert collect_sorted_tuples(
        quantiles.group_medians(df, ["class"], ["age", "void"])
    ) == [(1, 3, 2.0, None), (2, 1, None, None)]
    assert collect_sorted_tuples(quantiles.column_medians(df.limit(0), ["age"])) == [
        ("age", 0, None)
    ]


def test_profiling_does_not_normalize_strings(spark):
    df = create_local_df(
        spark,
        [("a", 0.0), ("A", -0.0), ("", None), (None, None)],
        "word string, number double",
    )
    assert collect_sorted_tuples(profile.profile_columns(df)) == [
        ("number", "numeric", 4, 2, 1),
        ("word", "categorical", 4, 3, 3),
    ]
    assert collect_sorted_tuples(profile.profile_columns(df.limit(0))) == [
        ("number", "numeric", 0, 0, 0),
        ("word", "categorical", 0, 0, 0),
    ]
    assert collect_sorted_tuples(profile.missing_counts(df)) == [
        ("number", 2, 0.5),
        ("word", 1, 0.25),
    ]
    assert df.agg(profile.approximate_distinct(F.col("word"))).first()[0] == 3
    dense_df, report_df = profile.drop_sparse_columns(df, max_missing=1)
    assert dense_df.columns == ["word"] and collect_sorted_tuples(report_df) == [
        ("number", 2, False),
        ("word", 1, True),
    ]


def test_correlations_match_pandas(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "far": 1e9 + rng.integers(0, 5, 300),
            "constant": 0.1,
            "void": np.nan,
            "noise": rng.normal(size=300),
        }
    )
    pdf["falling"] = np.where(
        rng.random(300) < 0.3, np.nan, 1e9 - pdf["far"] + pdf["noise"]
    )
    pdf["only_at_one_level"] = pdf["noise"].where(pdf["far"] == 1e9 + 3)
    pdf["single"] = pdf["noise"].where(pdf.index == 0)
    df = spark.createDataFrame(pdf).transform(columns.nan_to_null).repartition(3)
    names = list(pdf.columns)
    corr = (pdf - pdf.min()).corr().replace(np.nan, None)
    pair_counts = pdf.notna().T.astype(int) @ pdf.notna()
    expected = [
        {"column_a": a, "column_b": b, "pairs": int(pair_counts[a][b]), "r": corr[a][b]}
        for a in names
        for b in names
    ]
    assert_same_rows(correlation.correlation_matrix(df, names), expected)
    expected_top = [
        {"place": rank, "column_name": name, "r": corr["far"][name]}
        for rank, name in enumerate(["far", "noise", "falling"], 1)
    ]
    assert [
        row | {"r": pytest.approx(row["r"], abs=1e-6)} for row in expected_top
    ] == collect_records(correlation.top_correlated(df, "far", names, 9))


def test_sum_over_partitions_with_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(partitions, "FAN_IN", 2)

    def count_and_sum(batches):
        return sum(
            np.array([len(batch), batch["id"].to_numpy().sum()]) for batch in batches
        )

    assert list(
        partitions.sum_over_partitions(
            spark.range(5, numPartitions=7), count_and_sum, (2,)
        )
    ) == [5, 10]


def test_spread_repartitions_only_below_default_parallelism(spark):
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.range(100, numPartitions=parallelism)
    assert partitions.spread(df, "id") is df
    assert partitions.spread(df.coalesce(1), "id").rdd.getNumPartitions() == parallelism


@pytest.mark.parametrize(
    ("count", "fraction", "held_out"),
    [(30, 0.1, 3), (31, 0.1, 4), (100, 0.07, 7), (0, 0.5, 0)],
)
def test_holdout_split_has_exact_size(spark, count, fraction, held_out):
    role_counts = Counter(
        row.role
        for row in splits.holdout_split(spark.range(count), ["id"], fraction).collect()
    )
    assert (role_counts["holdout"], role_counts["fit"]) == (held_out, count - held_out)


def test_holdout_split_depends_on_seed_but_not_on_partitioning(spark):
    def get_holdout_ids(df, seed):
        return {
            row.id
            for row in splits.filter_by_role(
                splits.holdout_split(df, ["id"], 0.1, seed), "holdout"
            ).collect()
        }

    df = spark.range(2000)
    holdout_ids = get_holdout_ids(df, 0)
    assert holdout_ids == get_holdout_ids(
        df.repartition(5).sortWithinPartitions(F.desc("id")), 0
    )
    assert len(holdout_ids & get_holdout_ids(df, 1)) < 50
    assert 0.4 < sum(key < 1000 for key in holdout_ids) / len(holdout_ids) < 0.6


def test_folds_are_balanced_and_stratified(spark):
    df = spark.range(1003).withColumn("rare", F.col("id") < 53)
    assignments = splits.assign_folds(df, ["id"], 10, stratify="rare").collect()
    assert Counter(row.fold for row in assignments) == {
        fold: 101 if fold < 3 else 100 for fold in range(10)
    }
    assert set(Counter(row.fold for row in assignments if row.rare).values()) == {5, 6}


def test_splits_reject_invalid_parameters(spark):
    with pytest.raises(ValueError, match="fraction"):
        splits.holdout_split(spark.range(3), ["id"], 1.5)
    with pytest.raises(ValueError, match="2 folds"):
        splits.assign_folds(spark.range(3), ["id"], 1)


def test_broadcast_code_runs_without_being_serialized_into_task_closure(spark):
    task = partitions.BroadcastCode(spark.sparkContext, [column_numbers]).task(
        column_numbers
    )
    assert spark.sparkContext.parallelize(["A:C", "AA"], 2).map(task).collect() == [
        [1, 2, 3],
        [27],
    ]
    assert column_numbers.__doc__.encode() not in cloudpickle.dumps(task)


def test_large_partial_sums_are_reduced_to_one_array_before_collect(spark, monkeypatch):
    df = spark.range(5, numPartitions=7)
    size = 50_000
    collected_tables = []
    original_to_arrow = type(df).toArrow

    def spy_to_arrow(totals_df):
        collected_tables.append(original_to_arrow(totals_df))
        return collected_tables[-1]

    monkeypatch.setattr(type(df), "toArrow", spy_to_arrow)
    total = partitions.sum_over_partitions(
        df, lambda batches: np.arange(size) * sum(map(len, batches)), (size,)
    )
    assert (total == 5 * np.arange(size)).all() and list(
        map(len, collected_tables)
    ) == [1]
