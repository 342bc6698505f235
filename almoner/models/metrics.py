"""Evaluation metrics, each a single aggregate comparing ``prediction`` with ``label``, and baseline predictors."""

from collections.abc import Callable, Sequence
from itertools import product

from pyspark.ml.evaluation import Evaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions.arrays import argmax
from almoner.operators.bounded import create_local_df
from almoner.operators.joins import attach_columns

_MIN_PROBABILITY = 1e-15


class Measure(Evaluator):
    """A named metric aggregated from label and prediction. As an ``Evaluator``, it also works with Spark ML tuning."""

    def __init__(
        self,
        name: str,
        aggregate: Callable[[Column, Column], Column],
        larger_is_better: bool,
    ):
        super().__init__()
        self.name = name
        self.aggregate = aggregate
        self.larger_is_better = larger_is_better

    def column(self) -> Column:
        """Return the aggregate expression, aliased to the metric's name."""
        return self.aggregate(F.col("label"), F.col("prediction")).alias(self.name)

    def as_score(self) -> "Measure":
        """Return this metric renamed to ``score``, negated if necessary so that larger is better."""
        sign = 1 if self.larger_is_better else -1
        return Measure(
            "score",
            lambda label, prediction: 0 + sign * self.aggregate(label, prediction),
            True,
        )

    def isLargerBetter(self) -> bool:
        """Return whether hyperparameter tuning should maximize the metric."""
        return self.larger_is_better

    def _evaluate(self, predictions_df: DataFrame) -> float:
        return predictions_df.agg(self.column()).first()[0]


def _cross_entropy(label: Column, _: Column) -> Column:
    return F.avg(
        -F.log(
            F.greatest(
                F.col("probabilities")[label.cast("int")], F.lit(_MIN_PROBABILITY)
            )
        )
    )


CORRECT = Measure(
    "correct", lambda label, prediction: F.count_if(label == prediction), True
)
ACCURACY = Measure(
    "accuracy", lambda label, prediction: F.avg((label == prediction).cast("int")), True
)
CROSS_ENTROPY = Measure("cross_entropy", _cross_entropy, False)
MSE = Measure("mse", lambda label, prediction: F.avg((prediction - label) ** 2), False)
RMSE = Measure(
    "rmse", lambda label, prediction: F.sqrt(MSE.aggregate(label, prediction)), False
)
MAE = Measure("mae", lambda label, prediction: F.avg(F.abs(prediction - label)), False)


def evaluate(
    predictions_df: DataFrame, metrics: Sequence[Measure], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the metrics and the row count (``scored_rows``) over the labelled rows of each group."""
    labelled_df = predictions_df.filter(F.col("label").isNotNull())
    return labelled_df.groupBy(*by).agg(
        F.count("*").alias("scored_rows"), *(metric.column() for metric in metrics)
    )


def confusion_matrix(predictions_df: DataFrame, classes: int) -> DataFrame:
    """Return the ``row_count`` of every ``label`` and ``prediction`` pair, with zero for pairs that never occur."""
    grid_df = create_local_df(
        predictions_df.sparkSession,
        product(range(classes), repeat=2),
        "label int, prediction int",
    )
    counts_df = predictions_df.groupBy("label", "prediction").agg(
        F.count("*").alias("row_count")
    )
    return grid_df.join(counts_df, ["label", "prediction"], "left").fillna(
        {"row_count": 0}
    )


def group_share_baseline(
    df: DataFrame, train_df: DataFrame, by: str, classes: int
) -> DataFrame:
    """Predict from the class frequencies of the training rows in the same group, with Laplace (add-one) smoothing."""
    counts_df = train_df.groupBy(by).agg(
        *(F.count_if(F.col("label") == n).alias(f"_class_{n}") for n in range(classes))
    )
    smoothed = [F.coalesce(f"_class_{n}", F.lit(0)) + 1 for n in range(classes)]
    return (
        attach_columns(df, counts_df, [by])
        .select(
            *df.columns,
            F.array(*(count / sum(smoothed) for count in smoothed)).alias(
                "probabilities"
            ),
        )
        .withColumn("prediction", argmax(F.col("probabilities")))
    )


def group_mean_baseline(df: DataFrame, train_df: DataFrame, by: str) -> DataFrame:
    """Predict the mean label of the training rows in the same group, treating null as its own group."""
    return attach_columns(
        df, train_df.groupBy(by).agg(F.avg("label").alias("prediction")), [by]
    )
