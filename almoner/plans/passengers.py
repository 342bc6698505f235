"""Queries for preprocessing the passenger data and modeling survival."""

from operator import itemgetter

from pyspark.ml import Estimator, Pipeline
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.features.assembly import (
    FEATURES_COL,
    expand_features_to_columns,
    explode_features,
    sparse_indicator_count,
    is_complete,
)
from almoner.features.encoders import QuantileBinner
from almoner.features.kernel import KernelPCA
from almoner.features.projection import LinearDiscriminant, WhitenedPCA
from almoner.features.scaling import RowNormalizer, Standardizer
from almoner.functions.lookups import collection_literal
from almoner.jobs import survival
from almoner.models.adaboost import AdaBoost
from almoner.models.metrics import confusion_matrix
from almoner.operators import quantiles, splits
from almoner.operators.bounded import create_local_df
from almoner.operators.columns import drop_duplicate_columns, numeric_columns
from almoner.operators.correlation import correlation_matrix
from almoner.operators.partitions import spread
from almoner.operators.profile import group_counts
from almoner.operators.rows import split_by_origin, stack_tables
from almoner.recipes import passengers as recipe
from almoner.session import materialize, new_work_dir
from almoner.sinks.warehouse import Warehouse
from almoner.sources.delimited import read_by_header
from almoner.sources.tables import read_inbox, read_table

KERNEL_GAMMA = 5.0


def _read_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers")


def _read_train_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_by_origin(_read_passengers(spark, data_dir))[0]


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _read_passengers(spark, data_dir)
        .filter(recipe.is_labelled())
        .select("passengerid", "survived")
    )


def _build_network_features(spark: SparkSession, data_dir: str) -> DataFrame:
    train_df = _read_train_passengers(spark, data_dir)
    features_df = survival.fit_on_train(
        train_df, recipe.network_feature_stages()
    ).transform(train_df)
    return features_df.select("passengerid", FEATURES_COL)


def _build_complete_tree_features(spark: SparkSession, data_dir: str) -> DataFrame:
    train_df = _read_train_passengers(spark, data_dir)
    features_df = survival.fit_on_train(
        train_df, recipe.tree_feature_stages()
    ).transform(spread(train_df, *recipe.KEY_COLUMNS))
    return materialize(
        features_df.select("passengerid", "survived", FEATURES_COL)
    ).filter(is_complete(features_df))


def read_passenger_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the passenger files from the inbox with an explicit schema, treating ``NA`` and empty fields as null."""
    return read_by_header(
        spark, read_inbox(spark, data_dir, "passengers"), recipe.FILE_SCHEMA
    )


def infer_passenger_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the passenger files from the inbox with schema inference."""
    return read_by_header(spark, read_inbox(spark, data_dir, "passengers"))


def stack_passenger_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the train, test and newly delivered passengers, tagging each row with its ``origin``."""
    train_df, test_df = split_by_origin(_read_passengers(spark, data_dir))
    return stack_tables(
        {
            "train": train_df,
            "test": test_df,
            "delivered": read_passenger_csv(spark, data_dir),
        }
    )


def survival_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between survival, the numeric columns and the candidate indicators on the training set."""
    flagged_df = _read_train_passengers(spark, data_dir).withColumns(
        recipe.candidate_flags()
    )
    return correlation_matrix(
        flagged_df, numeric_columns(flagged_df, recipe.KEY_COLUMNS)
    )


def group_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median age and fare per passenger class on the training set."""
    medians = quantiles.group_medians(
        _read_train_passengers(spark, data_dir), ["pclass"], ["age", "fare"]
    )
    return medians.withColumnRenamed("row_count", "passengers")


def title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training rows and non-null values per title to help decide which rare titles to group."""
    with_title_df = _read_train_passengers(spark, data_dir).withColumn(
        "title", recipe.title()
    )
    counts = group_counts(
        with_title_df, ["title"], ["pclass", "sex", "age", "fare", "embarked"]
    )
    grouped_title = recipe.group_rare_title(F.col("title")).alias("folded_title")
    return counts.select(
        "title",
        grouped_title,
        F.col("row_count").alias("passengers"),
        *counts.columns[2:],
    )


def passenger_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate binary indicators for every passenger."""
    flags = recipe.candidate_flags()
    return (
        _read_passengers(spark, data_dir)
        .withColumns(flags)
        .select("passengerid", *flags)
    )


def bin_fare_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin fares into quartiles, with bin edges fitted on the training set."""
    binner = QuantileBinner(
        column="fare", output="fare_bin", labels=recipe.FARE_BIN_LABELS
    ).fit(_read_train_passengers(spark, data_dir))
    upper_edge = binner.band(binner["edges"][1:]).cast("double").alias("upper_edge")
    return binner.transform(_read_passengers(spark, data_dir)).select(
        "passengerid", "fare", "fare_bin", upper_edge
    )


def prepare_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all passengers using training set statistics: derive name flags and titles, impute nulls, and bin ages."""
    passengers = _read_passengers(spark, data_dir)
    cleaned_df = survival.fit_on_train(passengers, recipe.cleaning_stages()).transform(
        passengers
    )
    base_cols = ("passengerid", "origin", "pclass", "sex", "age", "fare", "embarked")
    return cleaned_df.select(
        *base_cols, "is_married_fem", "is_kid", "has_family", "age_range", "title"
    )


def passenger_review_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each passenger's cleaned, indicator and raw columns, keeping the cleaned column when names collide."""
    cleaned_df = prepare_passengers(spark, data_dir).join(
        passenger_flags(spark, data_dir), "passengerid"
    )
    return drop_duplicate_columns(
        cleaned_df.join(_read_passengers(spark, data_dir), "passengerid")
    )


def survival_boosting_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boosted model's features before and after standardization, with one row per passenger and feature."""
    passengers = _read_passengers(spark, data_dir)
    features_df = survival.fit_on_train(
        passengers, recipe.tree_feature_stages()
    ).transform(passengers)
    scaled_df = survival.fit_on_train(features_df, [Standardizer()]).transform(
        features_df.withColumn("value", F.col(FEATURES_COL))
    )
    return explode_features(
        scaled_df.withColumn("scaled", F.col(FEATURES_COL)),
        recipe.KEY_COLUMNS,
        ["value", "scaled"],
    )


def sparse_passenger_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's ``numbers`` and ``active`` indicators, including those for surname, ticket and cabin."""
    passengers = _read_passengers(spark, data_dir)
    features_df = survival.fit_on_train(
        passengers, recipe.party_feature_stages()
    ).transform(passengers)
    indicator_count = F.lit(sparse_indicator_count(features_df)).cast("long")
    return features_df.select(
        "passengerid", f"{FEATURES_COL}.*", indicator_count.alias("indicators")
    )


def survival_network_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 13 unscaled neural network features for the training set."""
    return expand_features_to_columns(_build_network_features(spark, data_dir))


def normalize_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neural network features with each row scaled to unit norm."""
    return expand_features_to_columns(
        RowNormalizer().transform(_build_network_features(spark, data_dir))
    )


def pca_whiten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the training set onto the whitened principal components that explain 99% of the variance."""
    features_df = _build_complete_tree_features(spark, data_dir)
    pca_model = WhitenedPCA(variance=0.99).fit(features_df)
    scores = pca_model.transform(features_df).select(
        "passengerid", F.posexplode("scores").alias("position", "score")
    )
    variance_ratio = collection_literal(pca_model["varianceShares"], "array<double>")[
        F.col("position")
    ]
    return scores.select(
        "passengerid",
        (F.col("position") + 1).alias("component"),
        "score",
        variance_ratio.alias("variance_share"),
    )


def lda_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the labeled passengers onto the linear discriminant that best separates survivors from non-survivors."""
    features_df = _build_complete_tree_features(spark, data_dir).filter(
        F.col("survived").isin(0, 1)
    )
    projected_df = (
        LinearDiscriminant(label="survived").fit(features_df).transform(features_df)
    )
    return projected_df.select(
        "passengerid", "survived", F.explode("scores").alias("score")
    )


def kernel_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the training set onto the first kernel PCA component, using a Gaussian (RBF) kernel."""
    features_df = _build_complete_tree_features(spark, data_dir)
    projected_df = KernelPCA(gamma=KERNEL_GAMMA).fit(features_df).transform(features_df)
    return projected_df.select("passengerid", F.explode("scores").alias("score"))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a reproducible random 10% of the labeled passengers to the holdout set."""
    return splits.holdout_split(
        _read_labels(spark, data_dir),
        recipe.KEY_COLUMNS,
        survival.HOLDOUT_FRACTION,
        seed=0,
    )


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign the labeled passengers to ten folds of equal size."""
    return splits.assign_folds(
        _read_labels(spark, data_dir),
        recipe.KEY_COLUMNS,
        survival.VALIDATION_FOLDS,
        seed=1,
    )


def predict_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict survival with boosted trees and export the test set predictions as CSV."""
    passengers = _read_passengers(spark, data_dir)
    model = survival.fit_survival(passengers, recipe.boosted_model())
    return survival.predict_test_passengers(Warehouse.scratch(spark), model, passengers)


def score_passenger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the boosted model with its preprocessing stages, then reload it to score the inbox files."""
    model_path = new_work_dir(spark, "survival-model")
    survival.fit_survival(
        _read_passengers(spark, data_dir), recipe.boosted_model()
    ).save(model_path)
    return survival.score_with_saved_model(
        Warehouse.scratch(spark), model_path, read_passenger_csv(spark, data_dir)
    )


def survival_adaboost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all labeled passengers with AdaBoost (up to 50 decision stumps), holding out 10% from training."""
    features_df = survival.prepare_labeled_inputs(
        _read_passengers(spark, data_dir), recipe.tree_feature_stages()
    )
    scored_df = survival.score_with_holdout(
        features_df, AdaBoost(maxTrees=50, learningRate=1.0)
    )
    return scored_df.select(
        "passengerid",
        "survived",
        "role",
        "margin",
        F.col("prediction").alias("predicted"),
    )


def _score_with_party_features(
    passengers: DataFrame, estimator: Estimator, score_col: Column
) -> DataFrame:
    features_df = survival.prepare_labeled_inputs(
        passengers, recipe.party_feature_stages()
    )
    scored_df = survival.score_with_holdout(features_df, estimator)
    return scored_df.select(
        "passengerid",
        "survived",
        "role",
        score_col,
        F.col("prediction").alias("predicted"),
    )


def survival_by_travel_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict survival with boosted trees on the sparse features, holding out 10% of the labeled passengers."""
    probability = F.col("probabilities")[1].alias("probability")
    return _score_with_party_features(
        _read_passengers(spark, data_dir), recipe.build_party_model(), probability
    )


def survival_network_by_travel_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict survival with a neural network with weights per surname, ticket and cabin, using the same 10% holdout."""
    pipeline = Pipeline(stages=[Standardizer(), recipe.build_party_network()])
    return _score_with_party_features(
        _read_passengers(spark, data_dir),
        pipeline,
        F.col("probabilities")[1].alias("probability"),
    )


def survival_adaboost_by_travel_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict survival with AdaBoost (up to 20 decision stumps) on all sparse features, using the same 10% holdout."""
    return _score_with_party_features(
        _read_passengers(spark, data_dir), AdaBoost(maxTrees=20), F.col("margin")
    )


def cross_validate_survival_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boosted model's per-fold accuracy from 10-fold cross-validation."""
    return survival.cross_validate_trees(
        _read_passengers(spark, data_dir), recipe.boosted_model()
    )


def cross_validate_survival_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random forest's per-fold accuracy on the same ten folds as the boosted model."""
    return survival.cross_validate_trees(
        _read_passengers(spark, data_dir), recipe.build_forest_model()
    )


def cross_validate_survival_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the small neural network's per-fold accuracy from 10-fold cross-validation, excluding the holdout set."""
    return survival.cross_validate_network(
        _read_passengers(spark, data_dir), recipe.build_network_model()
    )


def survival_network_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix on the 10% holdout set for the neural network trained on the remaining rows."""
    scored_df = survival.score_network_holdout(
        _read_passengers(spark, data_dir), recipe.build_network_model()
    )
    return confusion_matrix(scored_df, classes=2).toDF(
        "survived", "predicted", "passengers"
    )


def tune_survival_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neural network's cross-validated accuracy for 12 hyperparameter combinations, flagging the best."""
    search_result = survival.tune_network(_read_passengers(spark, data_dir))
    get_params = itemgetter("optimizer", "epochs", "batch_size")
    rows = (
        (
            *get_params(candidate),
            survival.SEARCH_FOLDS,
            search_result.rows,
            mean_accuracy,
            i == search_result.best,
        )
        for i, (candidate, mean_accuracy) in enumerate(
            zip(search_result.candidates, search_result.means)
        )
    )
    params_schema = "optimizer string, epochs int, batch_size int"
    return create_local_df(
        spark,
        rows,
        f"{params_schema}, folds int, scored_rows bigint, mean_accuracy double, is_best boolean",
    )
