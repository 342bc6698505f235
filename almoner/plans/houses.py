"""Queries for profiling and preprocessing the housing data and modeling sale prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.features.encoders import LabelEncoder, explode_nonzero_features
from almoner.jobs.house_prices import predict_prices, validate_prices
from almoner.models.metrics import MAE, MSE, RMSE, evaluate, group_mean_baseline
from almoner.operators import correlation, profile, quantiles
from almoner.operators.columns import numeric_columns, text_columns
from almoner.operators.ranking import first_n
from almoner.operators.rows import exclude_rows, split_by_origin, to_long, union_all
from almoner.recipes import houses as recipe
from almoner.sinks.warehouse import Warehouse
from almoner.sources.tables import read_table

LEARNING_TABLES = ("houses", "passengers", "risk_answers")
OUTLIER_IDS = (524, 1299)


def _read_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "houses")


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 columns with the most nulls across the train and test sets."""
    features_df = _read_houses(spark, data_dir).drop(*recipe.NON_FEATURE_COLUMNS)
    null_counts = profile.missing_counts(features_df).toDF(
        "column_name", "total", "percent"
    )
    return first_n(null_counts, [F.desc("total"), "column_name"], 20)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the kind, non-null count and distinct count of every column in the three ML tables."""
    return union_all(
        profile.profile_columns(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in LEARNING_TABLES
    )


def column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of every numeric column."""
    houses = _read_houses(spark, data_dir)
    return quantiles.column_medians(houses, numeric_columns(houses, recipe.KEY_COLUMNS))


def approximate_column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the median of every numeric column in a single pass with bounded memory."""
    houses = _read_houses(spark, data_dir)
    return quantiles.approximate_medians(
        houses, numeric_columns(houses, recipe.KEY_COLUMNS)
    )


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the levels of every string column to expose misspellings and levels unseen in training."""
    houses = _read_houses(spark, data_dir)
    is_train = F.col("origin") == "train"
    subsets = {"train_rows": is_train, "test_rows": ~is_train}
    return profile.level_counts(
        houses, text_columns(houses, recipe.NON_FEATURE_COLUMNS), subsets
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric columns of the training set."""
    train_df, _ = split_by_origin(_read_houses(spark, data_dir))
    return correlation.correlation_matrix(
        train_df, numeric_columns(train_df, recipe.KEY_COLUMNS)
    )


def top_correlated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten columns most positively correlated with the sale price."""
    train_df, _ = split_by_origin(_read_houses(spark, data_dir))
    return correlation.top_correlated(
        train_df, "saleprice", numeric_columns(train_df, recipe.KEY_COLUMNS), 10
    )


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop feature columns with more than one null, write the result, and return a per-column report."""
    dense_df, report = profile.drop_sparse_columns(
        _read_houses(spark, data_dir),
        max_missing=1,
        protected=recipe.NON_FEATURE_COLUMNS,
    )
    Warehouse.scratch(spark).table("dense_houses").replace(dense_df)
    return report


def exclude_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out known outliers and rows where ``electrical`` is null."""
    filtered_df = exclude_rows(
        _read_houses(spark, data_dir), "id", OUTLIER_IDS, required=["electrical"]
    )
    return filtered_df.select("id", "electrical", "saleprice", "origin")


def houses_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the houses to long format, with one row per non-null feature value."""
    return to_long(
        _read_houses(spark, data_dir),
        recipe.KEY_COLUMNS,
        exclude=recipe.NON_FEATURE_COLUMNS,
    )


def fill_house_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns where null has a known meaning, with nulls replaced by their defaults."""
    filled_df = recipe.fill_defaults(_read_houses(spark, data_dir))
    return filled_df.select(
        "id", *(name for name in filled_df.columns if name in recipe.FILL_VALUES)
    )


def encode_house_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode the quality scales and map categorical codes to labels."""
    encoded_df = recipe.encode_ordinals(
        recipe.fill_defaults(_read_houses(spark, data_dir))
    )
    return encoded_df.select("id", *recipe.CODE_LABELS, *recipe.SCALES_BY_COLUMN)


def coarsen_house_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 simplified grade columns."""
    encoded_df = recipe.encode_ordinals(
        recipe.fill_defaults(_read_houses(spark, data_dir))
    )
    return recipe.add_simple_grades(encoded_df).select("id", *recipe.SIMPLE_GRADES)


def house_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price model's features, with one row per house and nonzero feature."""
    preprocessed_df = recipe.preprocess_houses(_read_houses(spark, data_dir))
    numeric_cols = numeric_columns(preprocessed_df, recipe.NON_FEATURE_COLUMNS)
    text_cols = text_columns(preprocessed_df, recipe.NON_FEATURE_COLUMNS)
    return explode_nonzero_features(
        preprocessed_df, recipe.KEY_COLUMNS, numeric_cols, text_cols
    )


def label_encode_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode every string column in sorted order, treating null as the string ``nan``."""
    houses = _read_houses(spark, data_dir)
    text_cols = text_columns(houses, recipe.NON_FEATURE_COLUMNS)
    return (
        LabelEncoder(columns=text_cols, nullAs="nan")
        .fit(houses)
        .transform(houses)
        .select("id", *text_cols)
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per sale year for a baseline that predicts the neighborhood's mean log price."""
    labeled_df = (
        _read_houses(spark, data_dir)
        .filter(recipe.is_labelled())
        .withColumn("label", recipe.log_price())
    )
    scored_df = group_mean_baseline(labeled_df, labeled_df, by="neighborhood")
    return evaluate(
        scored_df, [MSE, RMSE, MAE, MSE.as_score()], by=["yrsold"]
    ).withColumnRenamed("scored_rows", "houses")


def predict_house_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict prices with boosted trees and export the test set predictions as CSV."""
    return predict_prices(
        Warehouse.scratch(spark),
        _read_houses(spark, data_dir),
        recipe.build_price_model(),
    )


def cross_validate_house_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lightweight price model's per-fold errors from 10-fold cross-validation."""
    return validate_prices(
        _read_houses(spark, data_dir), recipe.build_light_price_model(), [RMSE, MAE]
    )
