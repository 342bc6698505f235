"""End-to-end tests for the model queries, evaluated on holdout accuracy.

Each tree query runs with a small ensemble by default and with its production hyperparameters
under ``-m full_size``. Both modes use the same thresholds.
"""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from almoner.plans import houses, passengers
from almoner.recipes import houses as house_recipe
from almoner.recipes import passengers as passenger_recipe
from almoner.sinks.warehouse import Warehouse
from almoner.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    select_fields,
    collect_records,
    read_table_records,
)


@pytest.fixture
def scratch(warehouse, monkeypatch):
    """Patch ``Warehouse.scratch`` so the query under test uses the test warehouse, and return it."""
    monkeypatch.setattr(Warehouse, "scratch", lambda spark: warehouse)
    return warehouse


def majority_class_share(labels):
    return max(Counter(labels).values()) / len(labels)


def accuracy_gain_over_baseline(rows, label_col, prediction_col):
    labelled_rows = [row for row in rows if row[label_col] is not None]
    accuracy = np.mean([row[label_col] == row[prediction_col] for row in labelled_rows])
    return accuracy - majority_class_share([row[label_col] for row in labelled_rows])


def survival_labels(data_dir):
    records = read_table_records(data_dir, "passengers")
    return [
        row["survived"]
        for row in records
        if row["origin"] == "train" and row["survived"] in (0, 1)
    ]


def log_prices(data_dir):
    records = read_table_records(data_dir, "houses")
    return np.log(
        [
            row["saleprice"]
            for row in records
            if row["origin"] == "train" and (row["saleprice"] or 0) > 0
        ]
    )


def assert_ten_balanced_folds(folds, num_rows):
    expected_sizes = {
        fold: num_rows // 10 + (fold < num_rows % 10) for fold in range(10)
    }
    assert {row["fold"]: row["test_rows"] for row in folds} == expected_sizes


def assert_accurate_folds(folds, num_rows, labels):
    assert_ten_balanced_folds(folds, num_rows)
    assert [row["accuracy"] for row in folds] == pytest.approx(
        [row["correct"] / row["test_rows"] for row in folds]
    )
    [mean_accuracy] = {row["mean_accuracy"] for row in folds}
    assert mean_accuracy == pytest.approx(np.mean([row["accuracy"] for row in folds]))
    assert mean_accuracy >= majority_class_share(labels) + 0.1


def test_holdout_and_folds_cover_the_labelled_passengers(spark, data_dir):
    num_labelled = len(survival_labels(data_dir))
    role_counts = Counter(
        row.role for row in passengers.holdout_split(spark, data_dir).collect()
    )
    assert role_counts == {
        "holdout": num_labelled - num_labelled * 9 // 10,
        "fit": num_labelled * 9 // 10,
    }
    fold_sizes_df = (
        passengers.assign_folds(spark, data_dir)
        .groupBy("fold")
        .agg(F.count_distinct("passengerid").alias("test_rows"))
    )
    assert_ten_balanced_folds(collect_records(fold_sizes_df), num_labelled)


def test_network_cross_validation(spark, data_dir):
    labels = survival_labels(data_dir)
    assert_accurate_folds(
        collect_records(passengers.cross_validate_survival_network(spark, data_dir)),
        len(labels) * 9 // 10,
        labels,
    )


def test_network_confusion_matrix_on_holdout(spark, data_dir):
    cells = passengers.survival_network_confusion(spark, data_dir).collect()
    labels = survival_labels(data_dir)
    holdout_size = len(labels) - len(labels) * 9 // 10
    assert len(cells) == 4 and sum(cell.passengers for cell in cells) == holdout_size
    num_correct = sum(
        cell.passengers for cell in cells if cell.survived == cell.predicted
    )
    assert num_correct / holdout_size >= majority_class_share(labels) + 0.1


def test_network_hyperparameter_tuning(spark, data_dir):
    trials = collect_records(passengers.tune_survival_network(spark, data_dir))
    labels = survival_labels(data_dir)
    assert (
        len({(row["optimizer"], row["epochs"], row["batch_size"]) for row in trials})
        == len(trials)
        == 12
    )
    assert {(row["folds"], row["scored_rows"]) for row in trials} == {
        (5, len(labels) * 9 // 10)
    }
    [best_accuracy] = [row["mean_accuracy"] for row in trials if row["is_best"]]
    assert (
        best_accuracy
        == max(row["mean_accuracy"] for row in trials)
        >= majority_class_share(labels) + 0.1
    )


def test_adaboost(spark, data_dir):
    predictions = collect_records(passengers.survival_adaboost(spark, data_dir))
    assert_same_rows(
        passengers.holdout_split(spark, data_dir),
        select_fields(predictions, "passengerid", "survived", "role"),
    )
    assert all(
        -1 <= row["margin"] <= 1 and row["predicted"] == (row["margin"] > 0)
        for row in predictions
    )
    accuracy = np.mean(
        [
            row["predicted"] == row["survived"]
            for row in predictions
            if row["role"] == "holdout"
        ]
    )
    assert accuracy >= majority_class_share(survival_labels(data_dir)) + 0.05


@pytest.mark.parametrize(
    "query",
    [
        passengers.survival_by_travel_party,
        passengers.survival_network_by_travel_party,
        passengers.survival_adaboost_by_travel_party,
    ],
)
def test_survival_from_sparse_features(spark, data_dir, query):
    predictions = collect_records(query(spark, data_dir))
    assert_same_rows(
        passengers.holdout_split(spark, data_dir),
        select_fields(predictions, "passengerid", "survived", "role"),
    )
    assert (
        accuracy_gain_over_baseline(
            [row for row in predictions if row["role"] == "holdout"],
            "survived",
            "predicted",
        )
        >= 0.1
    )


@pytest.mark.parametrize(
    "build, settings",
    [
        (
            house_recipe.build_price_model,
            "rounds=1250 learningRate=0.05 maxDepth=3 minRows=9 rowShare=0.8",
        ),
        (house_recipe.build_price_model, "loss=squared featuresPerNode=sqrt"),
        (
            house_recipe.build_light_price_model,
            "loss=squared rounds=360 learningRate=0.1 maxDepth=2",
        ),
        (
            passenger_recipe.boosted_model,
            "rounds=100 maxDepth=5 learningRate=0.1 featuresPerTree=0.3 seed=0",
        ),
        (
            passenger_recipe.boosted_model,
            "loss=logistic minGain=0.4 minCover=1.0 l2=1.0",
        ),
        (
            passenger_recipe.build_forest_model,
            "numTrees=500 impurity=entropy maxDepth=30 seed=0",
        ),
        (
            passenger_recipe.build_network_model,
            "hidden=[6,6] optimizer=adam epochs=10 batchSize=5",
        ),
    ],
)
def test_production_models_use_documented_hyperparameters(spark, build, settings):
    estimator = build()
    expected = dict(setting.split("=") for setting in settings.split())
    assert {
        name: str(estimator.getOrDefault(name)).replace(" ", "") for name in expected
    } == expected
