"""Linear dimensionality reduction from non-null features to a ``scores`` array.

Each task aggregates its rows into a matrix whose size is independent of the row count. Only the small
eigenproblem on the sum of those matrices is solved on the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.features.assembly import FEATURES_COL, feature_names
from almoner.features.stage import NamedParam, ParamsMixin
from almoner.functions.arrays import dot
from almoner.functions.lookups import collection_literal
from almoner.operators.partitions import arrays_to_matrix, sum_over_partitions

# Relative eigenvalue threshold below which a direction is treated as rounding noise.
_TOLERANCE = 1e-10


def _compute_moments(df: DataFrame) -> tuple[int, np.ndarray | None, np.ndarray | None]:
    """Compute the row count, mean and scatter matrix of the features in a single pass."""
    features_df = df.select(FEATURES_COL)
    num_features = len(feature_names(df))
    first_row = features_df.first()
    if first_row is None:
        return 0, None, None
    # Shift by an actual row to keep the sums small, and exactly zero for constant features.
    origin = np.array(first_row[FEATURES_COL])

    def compute_gram_matrix(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        shifted = (
            arrays_to_matrix(batch[FEATURES_COL], num_features) - origin
            for batch in batches
        )
        augmented = (np.column_stack([np.ones(len(block)), block]) for block in shifted)
        return sum(block.T @ block for block in augmented)

    gram = sum_over_partitions(features_df, compute_gram_matrix, (len(origin) + 1,) * 2)
    count = gram[0, 0]
    shifted_mean = gram[0, 1:] / gram[0, 0]
    return (
        int(count),
        origin + shifted_mean,
        gram[1:, 1:] - count * np.outer(shifted_mean, shifted_mean),
    )


def _dominant_sign(values: np.ndarray) -> float:
    return np.sign(values[np.argmax(np.abs(values))])


class LinearProjection(ParamsMixin, Model):
    """Adds ``scores``, the centred features projected onto each direction, or an empty array if there are none."""

    centre = NamedParam("the point that scores zero", [])
    directions = NamedParam("one list of weights per score", [])
    varianceShares = NamedParam(
        "for principal components, each one's share of the total variance", []
    )

    def _transform(self, df: DataFrame) -> DataFrame:
        centred = F.zip_with(
            FEATURES_COL,
            collection_literal(self["centre"], "array<double>"),
            lambda value, mean: value - mean,
        )
        scores = F.array(
            *(dot(F.col("_centred"), direction) for direction in self["directions"])
        )
        return (
            df.withColumn("_centred", centred)
            .withColumn("scores", scores.cast("array<double>"))
            .drop("_centred")
        )


class WhitenedPCA(ParamsMixin, Estimator):
    """Fits the fewest principal components that exceed an explained variance ratio, each scaled to unit variance."""

    variance = NamedParam("the share of the total variance to exceed", 0.99)

    def _fit(self, df: DataFrame) -> LinearProjection:
        count, mean, scatter = _compute_moments(df)
        if count < 2 or np.trace(scatter) <= 0:
            return LinearProjection()
        variances, components = np.linalg.eigh(scatter / (count - 1))
        variances, components = variances[::-1], components.T[::-1]
        variance_ratios = variances / variances.sum()
        num_required = (
            np.searchsorted(np.cumsum(variance_ratios), self["variance"], side="right")
            + 1
        )
        num_components = min(
            num_required, np.count_nonzero(variance_ratios > _TOLERANCE)
        )
        whitened = [
            (
                components[i] * _dominant_sign(components[i]) / np.sqrt(variances[i])
            ).tolist()
            for i in range(num_components)
        ]
        return LinearProjection(
            centre=mean.tolist(),
            directions=whitened,
            varianceShares=variance_ratios[:num_components].tolist(),
        )


class LinearDiscriminant(ParamsMixin, Estimator):
    """Fits Fisher's linear discriminant for two classes.

    Scores have zero mean and unit pooled within-class variance, and class 1 scores higher.
    """

    label = NamedParam("the column that holds 0 or 1", "label")

    def _fit(self, df: DataFrame) -> LinearProjection:
        counts, means, scatters = zip(
            *(
                _compute_moments(df.filter(F.col(self["label"]) == label))
                for label in (0, 1)
            )
        )
        if not all(counts) or sum(counts) <= 2:
            return LinearProjection()
        pooled_cov = sum(scatters) / (sum(counts) - 2)
        # Standardize first so that the pseudo-inverse drops only constant and linearly dependent features.
        scale = np.sqrt(np.where(np.diag(pooled_cov) > 0, np.diag(pooled_cov), 1.0))
        inverse = np.linalg.pinv(
            pooled_cov / np.outer(scale, scale), rcond=_TOLERANCE, hermitian=True
        )
        direction = inverse @ ((means[1] - means[0]) / scale) / scale
        direction /= np.sqrt(direction @ pooled_cov @ direction) or 1.0
        return LinearProjection(
            centre=np.average(means, axis=0, weights=counts).tolist(),
            directions=[direction.tolist()],
        )
