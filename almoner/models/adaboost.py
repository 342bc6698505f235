"""Discrete AdaBoost (Freund and Schapire, 1997) over decision stumps, with an exact search over all split thresholds.

Feature values are binned only to parallelize the search: cumulative weights are computed within each
bin and offset by the totals of the preceding bins, and only the best split is collected. Sample weights
are recomputed as an expression of the stumps fitted so far, so lineage does not grow across iterations.

A sparse indicator has a single split. Only rows where it is active are summed; the other side is found by subtraction.
"""

import math
import sys

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from almoner.features.assembly import (
    active_indicators,
    is_sparse,
    numeric_feature_names,
    numeric_features,
)
from almoner.features.stage import NamedParam, ParamsMixin
from almoner.functions.arrays import array_sum, evaluate_once
from almoner.functions.lookups import collection_literal
from almoner.functions.numbers import to_flag
from almoner.operators.quantiles import exact_quantiles
from almoner.session import materialize

# Missing values sort below all others, so a stump can split on missingness.
_MISSING_SENTINEL = -sys.float_info.max
_MIN_BINS = 16
_LABELS = (0, 1)
# Fractions of the total weight below this are treated as floating-point error.
_EPSILON = 1e-12


def _weighted_vote(
    stumps: list[dict], numeric_values: Column, indicators: Column
) -> Column:
    """Sum the stumps' weighted votes, positive for class 1. Indicators are indexed after the numeric features."""
    stump_array = collection_literal(
        stumps, "array<struct<feature:int,threshold:double,low:double,high:double>>"
    )

    def vote(row: Column, stump: Column) -> Column:
        is_above = F.get(row["numbers"], stump["feature"]) > stump["threshold"]
        is_active = F.array_contains(
            row["active"], stump["feature"] - F.array_size(row["numbers"])
        )
        return F.when(is_above | is_active, stump["high"]).otherwise(stump["low"])

    features = F.struct(numeric_values.alias("numbers"), indicators.alias("active"))
    return array_sum(
        evaluate_once(
            features,
            lambda row: F.transform(stump_array, lambda stump: vote(row, stump)),
        )
    )


class AdaBoostModel(ParamsMixin, Model):
    """Adds ``margin``, the weighted vote for class 1 scaled to [-1, 1], and ``prediction``, 1 if it is positive."""

    stumps = NamedParam(
        "each tree's feature, threshold, and weighted votes for low and high values", []
    )

    def _transform(self, df: DataFrame) -> DataFrame:
        total_weight = sum(abs(stump["low"]) for stump in self["stumps"]) or 1.0
        margin = (
            _weighted_vote(self["stumps"], numeric_features(df), active_indicators(df))
            / total_weight
        )
        clamped = F.least(F.greatest(margin, F.lit(-1.0)), F.lit(1.0))
        return df.withColumn("margin", clamped).withColumn(
            "prediction", to_flag(F.col("margin") > 0)
        )


def _bin_distinct_rows(df: DataFrame, num_bins: int) -> DataFrame:
    """Return the distinct rows with their ``count`` and, in ``ranges``, the quantile bin of each numeric feature."""
    values_df = df.select(F.posexplode(numeric_features(df)).alias("feature", "value"))
    bin_edges: list[list[float]] = [[] for _ in numeric_feature_names(df)]
    for row in exact_quantiles(
        values_df, "value", [n / num_bins for n in range(1, num_bins)], ["feature"]
    ).collect():
        bin_edges[row.feature].append(row.quantile)
    bin_indices = F.zip_with(
        "numbers",
        collection_literal(bin_edges, "array<array<double>>"),
        lambda value, feature_edges: F.array_size(
            F.filter(feature_edges, lambda edge: value > edge)
        ),
    )
    distinct_df = df.groupBy(
        numeric_features(df).alias("numbers"),
        active_indicators(df).alias("active"),
        "label",
    ).count()
    return materialize(distinct_df.withColumn("ranges", bin_indices))


def _find_best_split(
    binned_df: DataFrame,
    stumps: list[dict],
    shape: tuple[int, int],
    has_indicators: bool,
) -> Row | None:
    """Return the ``feature`` and ``threshold`` minimizing Gini impurity, with per-label ``low`` and ``high`` weights."""
    weight = F.col("count") * F.exp(
        (0.5 - F.col("label"))
        * _weighted_vote(stumps, F.col("numbers"), F.col("active"))
    )
    weighted_df = binned_df.withColumn("weight", weight)
    exploded_df = weighted_df.select(
        "*", F.posexplode("ranges").alias("feature", "range")
    )
    weight_sums = [
        F.sum(F.when(F.col("label") == n, F.col("weight")).otherwise(0.0)).alias(
            f"weight_{n}"
        )
        for n in _LABELS
    ]
    histogram = np.zeros((*shape, len(_LABELS)))
    for feature, bin_index, *weights in (
        exploded_df.groupBy("feature", "range").agg(*weight_sums).collect()
    ):
        histogram[feature, bin_index] = weights

    feature = F.col("feature")
    bin_index = F.col("range")
    prefix_sums = collection_literal(
        (histogram.cumsum(axis=1) - histogram).tolist(), "array<array<array<double>>>"
    )[feature][bin_index]
    label_totals = (
        histogram[0].sum(axis=0).tolist()
        if len(histogram)
        else list(weighted_df.agg(*weight_sums).first())
    )
    totals = collection_literal(label_totals, "array<double>")

    def complement(side: str) -> Column:
        return F.array(
            *(F.greatest(totals[n] - F.col(side)[n], F.lit(0.0)) for n in _LABELS)
        )

    threshold = F.coalesce(F.col("numbers")[feature], F.lit(_MISSING_SENTINEL)).alias(
        "threshold"
    )
    bin_window = Window.partitionBy(feature, bin_index).orderBy("threshold")
    splits_df = exploded_df.groupBy(feature, bin_index, threshold).agg(*weight_sums)
    splits_df = splits_df.withColumn(
        "low",
        F.array(
            *(prefix_sums[n] + F.sum(f"weight_{n}").over(bin_window) for n in _LABELS)
        ),
    )
    splits_df = splits_df.select(
        feature, "threshold", "low", complement("low").alias("high")
    )
    if has_indicators:
        indicators_df = (
            weighted_df.select("*", F.explode("active").alias("indicator"))
            .groupBy("indicator")
            .agg(*weight_sums)
        )
        indicators_df = indicators_df.withColumn(
            "high", F.array(*(f"weight_{n}" for n in _LABELS))
        )
        splits_df = splits_df.union(
            indicators_df.select(
                F.col("indicator") + len(histogram),
                F.lit(0.0),
                complement("high"),
                "high",
            )
        )

    def impurity(side: Column) -> Column:
        return F.coalesce(
            F.try_divide(
                side[0] * side[1], (side[0] + side[1]) * (totals[0] + totals[1])
            ),
            F.lit(0.0),
        )

    # Round so that ties are broken by feature and threshold rather than by floating-point summation order.
    rounded_impurity = F.rint(
        (impurity(F.col("low")) + impurity(F.col("high"))) / _EPSILON
    )
    return splits_df.orderBy(rounded_impurity, feature, "threshold").first()


class AdaBoost(ParamsMixin, Estimator):
    """A binary classifier for labels 0 and 1 that fits the same model on dense and sparse features.

    Training stops early when a stump has zero error or is no better than chance.
    """

    maxTrees = NamedParam("the largest number of trees", 50)
    learningRate = NamedParam("the factor on each tree's vote", 1.0)

    def _fit(self, df: DataFrame) -> AdaBoostModel:
        num_bins = max(
            _MIN_BINS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        binned_df = _bin_distinct_rows(df, num_bins)
        stumps = []
        shape = (len(numeric_feature_names(df)), num_bins)
        while len(stumps) < self["maxTrees"] and (
            split := _find_best_split(binned_df, stumps, shape, is_sparse(df))
        ):
            error = (min(split.low) + min(split.high)) / (
                sum(split.low) + sum(split.high)
            )
            if error >= 0.5 - _EPSILON:
                break
            is_perfect = error < _EPSILON
            stump_weight = (
                1.0
                if is_perfect
                else self["learningRate"] * math.log((1 - error) / error)
            )
            votes = {
                side: stump_weight if split[side][1] > split[side][0] else -stump_weight
                for side in ("low", "high")
            }
            stumps.append(
                {"feature": split.feature, "threshold": split.threshold, **votes}
            )
            if is_perfect:
                break
        return AdaBoostModel(stumps=stumps)
