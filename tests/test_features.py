"""Tests for feature stages: fitted values, handling of unseen data, and save/load round trips."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from almoner.features import assembly, kernel, lookup
from almoner.features.assembly import FeatureAssembler, feature_names
from almoner.features.encoders import (
    LabelEncoder,
    QuantileBinner,
    SparseIndicatorEncoder,
)
from almoner.features.imputers import GroupMedianImputer, MedianImputer, ModeImputer
from almoner.features.kernel import KernelPCA, KernelProjection
from almoner.features.projection import LinearDiscriminant, WhitenedPCA
from almoner.operators.bounded import create_local_df
from almoner.plans import houses, passengers, passengers_sql
from almoner.sources.tables import read_table
from tests.support import (
    features_df,
    collect_ordered_by_id,
    get_physical_plan,
    collect_records,
    run_sql,
    read_table_records,
)


@pytest.fixture(params=["literal", "join"])
def lookup_style(request, monkeypatch):
    if request.param == "join":
        monkeypatch.setattr(lookup, "INLINE_LEVELS", 1)
    return request.param


def df_with_ids(spark, rows, schema):
    return create_local_df(
        spark, ((n, *row) for n, row in enumerate(rows)), f"id int, {schema}"
    )


def test_median_averages_middle_values_and_mode_breaks_ties_by_smallest(spark):
    rows = [
        (1, "b", None),
        (2, "a", None),
        (3, "b", None),
        (4, "a", None),
        *[(None, None, None)] * 3,
    ]
    df = df_with_ids(spark, rows, "age int, port string, void double")
    imputed_df = (
        Pipeline(
            stages=[
                MedianImputer(columns=["age", "void"]),
                ModeImputer(columns=["port", "void"]),
            ]
        )
        .fit(df)
        .transform(df)
    )
    assert imputed_df.where("id = 4").first() == (4, 2.5, "a", None)
    assert MedianImputer(columns=["void"], fallback=0.0).fit(df)["values"] == {
        "void": 0.0
    }


def test_lookups_fit_on_train_only_and_round_trip_through_save(
    spark, tmp_path, lookup_style
):
    schema = "pclass int, age double, word string"
    train_df = df_with_ids(
        spark,
        [(10, 1.0, "b"), (10, 2.0, "B"), (9, 7.0, "é"), (None, 50.0, None)],
        schema,
    )
    test_df = df_with_ids(
        spark,
        [(10, None, "é"), (9, 3.0, "B"), (8, None, "unseen"), (None, None, None)],
        schema,
    )
    stages = [
        GroupMedianImputer(column="age", by="pclass"),
        LabelEncoder(columns=["pclass"]),
        LabelEncoder(columns=["word"], nullAs="nan"),
    ]
    Pipeline(stages=stages).fit(train_df).save(str(tmp_path / "model"))
    encoded_df = PipelineModel.load(str(tmp_path / "model")).transform(test_df)
    assert ("Join" in get_physical_plan(encoded_df)) == (lookup_style == "join")
    assert sorted(encoded_df.collect()) == [
        (0, 1, 1.5, 3),
        (1, 0, 3.0, 0),
        (2, None, None, None),
        (3, None, None, 2),
    ]


def test_sparse_indicators_are_indexed_by_column_then_level(spark, lookup_style):
    model = SparseIndicatorEncoder(columns=["z", "a"]).fit(
        df_with_ids(spark, [("Yes", "x"), ("No", None)], "z string, a string")
    )
    assert (
        sorted(model.names().collect()) == [(0, "z_No"), (1, "z_Yes"), (2, "a_x")]
        and model["width"] == 3
    )
    encoded_df = model.transform(
        df_with_ids(spark, [("Yes", "x"), ("yes", None)], "z string, a string")
    )
    assert collect_ordered_by_id(encoded_df, "active") == [[1, 2], []]


def test_label_encoder_does_not_collect_high_cardinality_column(spark):
    df = spark.range(5000).withColumn("word", F.format_string("%05d", "id"))
    model = LabelEncoder(columns=["word"]).fit(df)
    assert model["inline"] == {}
    assert collect_ordered_by_id(model.transform(df), "word") == list(range(5000))


def test_dense_indicators_drop_first_level_and_ignore_unseen_levels(spark, monkeypatch):
    schema = "age double, pclass int, port string, band string"
    train_df = df_with_ids(
        spark, [(1.0, 10, "C", "x"), (2.0, 9, "c.", "x"), (3.0, 9, "c", "x")], schema
    )
    assembler = FeatureAssembler(
        numeric=["age"],
        categorical=["pclass", "port", "band"],
        levels={"band": ["Low", "High"]},
    )
    encoded_df = assembler.fit(train_df).transform(
        df_with_ids(spark, [(None, 10, "c", "High"), (5.0, None, "X", "Low")], schema)
    )
    assert feature_names(encoded_df) == [
        "age",
        "pclass_10",
        "port_c",
        "port_c.",
        "band_High",
    ]
    assert collect_ordered_by_id(encoded_df, "features") == [
        [None, 1, 1, 0, 1],
        [5, 0, 0, 0, 0],
    ]
    assert FeatureAssembler(categorical=["pclass"], dropFirst=False).fit(train_df)[
        "indicators"
    ] == {"pclass": ["9", "10"]}

    monkeypatch.setattr(assembly, "MAX_DENSE_INDICATORS", 4)
    sparse_model = assembler.fit(train_df)
    sparse_df = sparse_model.transform(encoded_df.drop("features"))
    assert [
        name for _, name in sorted(sparse_model.names().collect())
    ] == feature_names(encoded_df)[1:]
    assert collect_ordered_by_id(sparse_df, "features") == [
        ([None], [0, 1, 3]),
        ([5], []),
    ]
    with pytest.raises(ValueError, match="needs dense features"):
        feature_names(sparse_df)


def test_assembler_encodes_over_a_million_levels_without_collecting(spark):
    codes_df = spark.range(1_100_000).withColumn("code", F.col("id"))
    model = FeatureAssembler(categorical=["code"], sparse=True).fit(codes_df)
    assert (model["width"], model["inline"]) == (1_099_999, {})
    assert collect_ordered_by_id(
        model.transform(codes_df.where("id IN (0, 1099999)")), "features"
    ) == [([], []), ([], [1_099_998])]


def test_assembler_encodes_tens_of_thousands_of_levels(spark):
    titles_df = spark.range(20_001).selectExpr(
        "id", "format_string('%05d', id) AS title"
    )
    encoded_df = (
        FeatureAssembler(categorical=["title"])
        .fit(titles_df)
        .transform(titles_df.where("id = 20000"))
    )
    assert encoded_df.first().features == [0] * 19_999 + [1]


def test_duplicate_quartile_edges_leave_a_bin_empty(spark):
    binner = QuantileBinner(column="fare", output="band", labels=list("abcd"))
    train_df = df_with_ids(spark, zip([1.0, 1.0, 1.0, 3.0, 9.0, None]), "fare double")
    test_df = df_with_ids(
        spark, zip([0.5, 1.0, 1.5, 3.0, 9.0, 9.5, None]), "fare double"
    )
    assert collect_ordered_by_id(binner.fit(train_df).transform(test_df), "band") == [
        None,
        "a",
        "c",
        "c",
        "d",
        None,
        None,
    ]
    assert (
        collect_ordered_by_id(binner.fit(train_df.limit(0)).transform(test_df), "band")
        == [None] * 7
    )


@pytest.fixture(scope="module")
def train_matrix(data_dir):
    """Return the DuckDB feature matrix and labels for train rows with no null features, indexed by passenger id."""
    labels = {
        row["passengerid"]: row["survived"]
        for row in read_table_records(data_dir, "passengers")
        if row["origin"] == "train"
    }
    features = run_sql(data_dir, passengers_sql.BOOSTING_FEATURES).to_pandas()
    matrix = (
        features.pivot(index="passengerid", columns="feature", values="value")
        .loc[sorted(labels)]
        .dropna()
    )
    return matrix, matrix.index.map(labels)


def test_whitened_pca_matches_svd(spark, data_dir, train_matrix):
    matrix, _ = train_matrix
    u, singular_values, vt = np.linalg.svd(matrix - matrix.mean(), full_matrices=False)
    variance_ratios = singular_values**2 / np.sum(singular_values**2)
    num_components = np.argmax(np.cumsum(variance_ratios) > 0.99) + 1
    signs = np.sign(vt[range(len(vt)), np.abs(vt).argmax(axis=1)])
    actual = passengers.pca_whiten(spark, data_dir).toPandas()
    scores = actual.pivot(index="passengerid", columns="component", values="score")
    np.testing.assert_allclose(
        scores, (u * signs)[:, :num_components] * np.sqrt(len(matrix) - 1), atol=1e-9
    )
    np.testing.assert_allclose(
        actual.groupby("component")["variance_share"].first(),
        variance_ratios[:num_components],
    )


def test_lda_matches_least_squares_regression_on_label(spark, data_dir, train_matrix):
    matrix = train_matrix[0][train_matrix[1].notna()]
    labels = train_matrix[1].dropna().to_numpy(int)
    centred = matrix - matrix.mean()
    fitted = centred @ np.linalg.lstsq(centred, labels - labels.mean())[0]
    pooled_variance = (
        (fitted - fitted.groupby(labels).transform("mean")) ** 2
    ).sum() / (len(labels) - 2)
    actual = (
        passengers.lda_project(spark, data_dir).toPandas().sort_values("passengerid")
    )
    np.testing.assert_allclose(
        actual["score"], fitted / np.sqrt(pooled_variance), atol=1e-8
    )


def test_constant_and_collinear_features_do_not_change_lda_scores(spark):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 60)
    base = rng.normal(size=(60, 2)) + labels[:, None]
    augmented = np.column_stack([base, np.full(60, 0.1), base @ [1e3, -2] + 1e6])
    dfs = (features_df(spark, matrix, labels) for matrix in (base, augmented))
    np.testing.assert_allclose(
        *(
            collect_ordered_by_id(LinearDiscriminant().fit(df).transform(df), "scores")
            for df in dfs
        ),
        atol=1e-7,
    )


@pytest.mark.parametrize("learner", [WhitenedPCA, LinearDiscriminant, KernelPCA])
def test_projections_return_no_scores_for_constant_or_empty_input(spark, learner):
    df = features_df(spark, [[0.1, 2.0]] * 3, [1, 1, 1])
    assert collect_ordered_by_id(learner().fit(df).transform(df), "scores") == [[]] * 3
    assert learner().fit(df.limit(0)).transform(df.limit(0)).isEmpty()


def exact_kernel_scores(matrix, gamma):
    gram = np.exp(
        -gamma * sum(np.subtract.outer(column, column) ** 2 for column in matrix.T)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        gram - gram.mean(axis=0) - gram.mean(axis=1)[:, None] + gram.mean()
    )
    scores = eigenvectors[:, -1] * np.sqrt(eigenvalues[-1])
    return scores * np.sign(scores[np.abs(scores).argmax()])


@pytest.mark.parametrize("seed", [0, 1])
def test_kernel_pca_is_exact_across_cells_and_blocks_after_reload(
    spark, tmp_path, monkeypatch, seed
):
    monkeypatch.setattr(kernel, "BLOCK_ROWS", 16)
    matrix = np.repeat(
        np.random.default_rng(0).normal(size=(200, 3)) * [4, 1, 2],
        [20, *[2] * 199],
        axis=0,
    )
    df = features_df(spark, matrix)
    KernelPCA(gamma=0.5, tolerance=1e-7, seed=seed).fit(df).save(
        str(tmp_path / "model")
    )
    model = KernelProjection.load(str(tmp_path / "model"))
    actual = collect_ordered_by_id(model.transform(df), "scores")
    np.testing.assert_allclose(
        np.ravel(actual), exact_kernel_scores(matrix, 0.5), atol=1e-7
    )
    assert collect_ordered_by_id(
        model.transform(features_df(spark, [[1e6, 0, 0]])), "scores"
    ) == [[-model["offset"]]]


def test_block_is_replicated_once_per_partition_regardless_of_neighbour_count(
    spark, monkeypatch
):
    monkeypatch.setattr(kernel, "BLOCK_ROWS", 4)
    cores = spark.sparkContext.defaultParallelism
    blocks = kernel._build_blocks(
        features_df(spark, np.random.default_rng(0).random((100 * cores, 2))),
        [0, 1],
        1.0,
    )
    partitioned = kernel._partition_blocks(blocks, 2)
    assert (
        partitioned.blocks.count() > 20 * cores
        and cores <= partitioned.routes.where("cell = array(0, 0)").count() <= cores + 1
    )

    monkeypatch.setattr(kernel, "LANE_ROWS", 40)
    partition_sizes = (
        kernel._partition_blocks(blocks, 2)
        .blocks.groupBy("lane")
        .agg(F.sum(F.size("rows")))
        .collect()
    )
    assert (
        sum(size for _, size in partition_sizes) == 100 * cores
        and max(size for _, size in partition_sizes) <= 40
    )


def test_passengers_kernel_pca_matches_exact_solution(spark, data_dir, train_matrix):
    actual = (
        passengers.kernel_pca(spark, data_dir).toPandas().sort_values("passengerid")
    )
    expected = exact_kernel_scores(train_matrix[0].to_numpy(), 5.0)
    np.testing.assert_allclose(actual["score"], expected, atol=1e-4)


def test_approximate_medians_are_observed_values_within_rank_tolerance(spark, data_dir):
    records = read_table_records(data_dir, "houses")
    estimates = collect_records(houses.approximate_column_medians(spark, data_dir))
    assert len(estimates) == 30
    for estimate in estimates:
        values = np.array(
            [
                value
                for row in records
                if (value := row[estimate["column_name"]]) is not None
            ]
        )
        assert estimate["non_null"] == len(values) and estimate["median"] in values
        num_below = (values < estimate["median"]).sum()
        num_above = (values > estimate["median"]).sum()
        assert max(num_below, num_above) <= np.ceil(0.501 * len(values))
