"""Training, scoring, cross-validation and tuning of passenger survival models."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.features.assembly import FEATURES_COL
from almoner.features.scaling import Standardizer
from almoner.functions.numbers import to_flag
from almoner.models.examples import build_training_set
from almoner.models.metrics import ACCURACY, CORRECT
from almoner.models.validation import Search, cross_validate, grid_search
from almoner.operators.columns import apply_layout
from almoner.operators.partitions import spread
from almoner.operators.rows import split_by_origin
from almoner.operators.splits import (
    FIT,
    HOLDOUT,
    assign_folds,
    holdout_split,
    filter_by_role,
)
from almoner.recipes.passengers import (
    KEY_COLUMNS,
    NETWORK_FEATURES,
    NETWORK_PARAM_GRID,
    is_labelled,
    network_feature_stages,
    build_network_model,
    tree_feature_stages,
)
from almoner.session import materialize
from almoner.sinks.warehouse import Warehouse

HOLDOUT_FRACTION = 0.1
VALIDATION_FOLDS, SEARCH_FOLDS = 10, 5
PREDICTIONS_NAME = "survival"

_EXPORT_COLUMNS = {"PassengerId": "passengerid", "Survived": "predicted"}

log = logging.getLogger(__name__)


def fit_on_train(
    passengers_df: DataFrame, stages: Sequence[Estimator | Transformer]
) -> PipelineModel:
    """Fit the pipeline stages on the training rows only."""
    train_df, _ = split_by_origin(passengers_df)
    return Pipeline(stages=list(stages)).fit(train_df)


def prepare_labeled_inputs(
    passengers_df: DataFrame, stages: Sequence[Estimator | Transformer]
) -> DataFrame:
    """Return the key columns, ``survived`` and ``features`` for labelled passengers."""
    features_df = fit_on_train(passengers_df, stages).transform(
        passengers_df.filter(is_labelled())
    )
    return features_df.select(*KEY_COLUMNS, "survived", FEATURES_COL)


def fit_survival(passengers_df: DataFrame, estimator: Estimator) -> PipelineModel:
    """Fit a pipeline that scores raw passenger rows and can be saved and used without the training table."""
    preprocessor = fit_on_train(passengers_df, [*tree_feature_stages(), Standardizer()])
    train_df = build_training_set(
        preprocessor.transform(passengers_df.filter(is_labelled())),
        KEY_COLUMNS,
        F.col("survived"),
    )
    return PipelineModel([*preprocessor.stages, estimator.fit(train_df)])


def score(
    model: Transformer, passengers_df: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns, the survival ``probability``, and ``predicted`` (1 if it exceeds 0.5)."""
    scored_df = model.transform(passengers_df).select(
        *keep, F.col("probabilities")[1].alias("probability")
    )
    return materialize(
        scored_df.withColumn("predicted", to_flag(F.col("probability") > 0.5))
    )


def predict_test_passengers(
    warehouse: Warehouse, model: Transformer, passengers_df: DataFrame
) -> DataFrame:
    """Score all passengers, so the training fit can also be evaluated, and export the test set predictions."""
    scored_df = score(
        model,
        spread(passengers_df, *KEY_COLUMNS),
        keep=[*KEY_COLUMNS, "origin", "survived"],
    )
    _, test_df = split_by_origin(scored_df)
    warehouse.export(apply_layout(test_df, _EXPORT_COLUMNS), PREDICTIONS_NAME)
    return scored_df


def score_with_saved_model(
    warehouse: Warehouse, model_path: str, delivered_df: DataFrame
) -> DataFrame:
    """Score rows from delivered files with a saved model, without refitting, and export the predictions."""
    scored_df = score(
        PipelineModel.load(model_path),
        delivered_df,
        keep=["file_path", *KEY_COLUMNS, "survived"],
    )
    warehouse.export(
        apply_layout(scored_df, _EXPORT_COLUMNS), f"delivered_{PREDICTIONS_NAME}"
    )
    return scored_df


def score_with_holdout(inputs_df: DataFrame, estimator: Estimator) -> DataFrame:
    """Fit the estimator without the 10% holdout, and return all labelled inputs with their ``role`` and predictions."""
    split_df = holdout_split(inputs_df, KEY_COLUMNS, HOLDOUT_FRACTION)
    return estimator.fit(
        build_training_set(
            filter_by_role(split_df, FIT), KEY_COLUMNS, F.col("survived")
        )
    ).transform(split_df)


def score_network_holdout(passengers_df: DataFrame, estimator: Estimator) -> DataFrame:
    """Return the 10% holdout with its ``label`` and predictions, fitting the scaler and network on the other rows."""
    inputs_df = prepare_labeled_inputs(passengers_df, network_feature_stages())
    scored_df = score_with_holdout(
        inputs_df, Pipeline(stages=[Standardizer(), estimator])
    )
    return filter_by_role(scored_df, HOLDOUT).withColumn("label", F.col("survived"))


def _build_cv_dataset(
    inputs_df: DataFrame, num_folds: int, stratify: str | None = None
) -> DataFrame:
    return build_training_set(
        assign_folds(inputs_df, KEY_COLUMNS, num_folds, stratify=stratify),
        KEY_COLUMNS,
        F.col("survived"),
        keep=["fold"],
    )


def _prepare_scaled_training_data(
    passengers_df: DataFrame, feature_cols: list[str]
) -> DataFrame:
    """Return standardized network inputs, excluding the 10% holdout from both the output and the scaler fit."""
    inputs_df = prepare_labeled_inputs(
        passengers_df, network_feature_stages(feature_cols)
    )
    train_df = filter_by_role(
        holdout_split(inputs_df, KEY_COLUMNS, HOLDOUT_FRACTION), FIT
    )
    return Standardizer().fit(train_df).transform(train_df)


def cross_validate_trees(
    passengers_df: DataFrame, estimator: Estimator, num_folds: int = VALIDATION_FOLDS
) -> DataFrame:
    """Return accuracy per fold. Trees tolerate nulls and any scale, so fares aren't imputed and flags stay unscaled."""
    stages = [
        *tree_feature_stages(impute_fare=False),
        Standardizer(only=["age", "fare", "has_family"]),
    ]
    inputs_df = prepare_labeled_inputs(passengers_df, stages)
    return cross_validate(
        estimator,
        _build_cv_dataset(inputs_df, num_folds),
        num_folds,
        [CORRECT, ACCURACY],
        ACCURACY,
    )


def cross_validate_network(
    passengers_df: DataFrame, estimator: Estimator, num_folds: int = VALIDATION_FOLDS
) -> DataFrame:
    """Return a network's accuracy per fold, using indicator features instead of the ``sibsp`` and ``parch`` counts."""
    inputs_df = _prepare_scaled_training_data(
        passengers_df,
        [name for name in NETWORK_FEATURES if name not in ("sibsp", "parch")],
    )
    return cross_validate(
        estimator,
        _build_cv_dataset(inputs_df, num_folds),
        num_folds,
        [CORRECT, ACCURACY],
        ACCURACY,
    )


def tune_network(
    passengers_df: DataFrame,
    param_grid: Mapping[str, Sequence] = NETWORK_PARAM_GRID,
    num_folds: int = SEARCH_FOLDS,
) -> Search:
    """Grid search the network's hyperparameters on stratified folds, and refit the most accurate candidate."""
    cv_df = _build_cv_dataset(
        _prepare_scaled_training_data(passengers_df, NETWORK_FEATURES),
        num_folds,
        stratify="survived",
    )
    search = grid_search(build_network_model, param_grid, cv_df, num_folds, ACCURACY)
    log.info(
        "best settings: %s, with accuracy %.4f",
        search.candidates[search.best],
        search.means[search.best],
    )
    return search
