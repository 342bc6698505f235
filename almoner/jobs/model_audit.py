"""Export boosted-tree models to a table that auditors can query and score with, independently of this library."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.jobs.grant_risk import risk_examples
from almoner.jobs.survival import prepare_labeled_inputs
from almoner.models.boosting import BoostedTrees
from almoner.models.examples import build_training_set
from almoner.models.metrics import ACCURACY, evaluate
from almoner.operators.bounded import create_local_df
from almoner.operators.rows import union_all
from almoner.recipes import grants, passengers
from almoner.session import map_concurrently
from almoner.sinks.stored import SNAPSHOT
from almoner.sinks.warehouse import Warehouse

MODEL_NODES_TABLE = "model_nodes"

log = logging.getLogger(__name__)


def export_models(
    warehouse: Warehouse, model_specs: Mapping[str, tuple[BoostedTrees, DataFrame]]
) -> DataFrame:
    """Fit each named classifier on its training set, then write and return all tree nodes, tagged by ``model``.

    Each model's training accuracy is attached to the table as ``accuracy``.
    """

    def fit_and_evaluate(name: str) -> tuple[DataFrame, tuple]:
        estimator, train_df = model_specs[name]
        model = estimator.fit(train_df)
        num_rows, accuracy = evaluate(model.transform(train_df), [ACCURACY]).first()
        log.info(
            "model %s is right on %.4f of its %d training rows",
            name,
            accuracy,
            num_rows,
        )
        return model.node_table(warehouse.spark).select(
            F.lit(name).alias("model"), "*"
        ), (name, num_rows, accuracy)

    node_dfs, accuracy_rows = zip(
        *map_concurrently(warehouse.spark, fit_and_evaluate, list(model_specs))
    )
    accuracy_df = create_local_df(
        warehouse.spark,
        accuracy_rows,
        "model string, train_rows bigint, accuracy double",
    )
    target = warehouse.table(MODEL_NODES_TABLE)
    target.put(union_all(node_dfs), SNAPSHOT, {"accuracy": accuracy_df})
    return target.read()


def export_builtin_models(
    warehouse: Warehouse,
    passengers_df: DataFrame,
    answers_df: DataFrame,
    config_df: DataFrame,
) -> DataFrame:
    """Export the ``survival`` and ``risk`` models. Features are unscaled, so split thresholds use the input units."""
    unscaled_df = prepare_labeled_inputs(
        passengers_df, passengers.tree_feature_stages()
    )
    weighted_df = grants.model_inputs(
        grants.table_reviews(answers_df), grants.read_weights(config_df)
    )
    model_specs = {
        "survival": (
            passengers.boosted_model(),
            build_training_set(unscaled_df, passengers.KEY_COLUMNS, F.col("survived")),
        ),
        "risk": (grants.boosted_model(), risk_examples(weighted_df)),
    }
    return export_models(warehouse, model_specs)
