"""Distributed Gaussian (RBF) kernel PCA that computes the first component without sampling.

Beyond a cutoff distance the kernel is below rounding error. Distinct rows are therefore bucketed into grid
cells of that width, and large cells are split into blocks of bounded size. A product with the kernel matrix
is then a sum of products between blocks in neighbouring cells, so row pairs are never shuffled.
Compute cost is quadratic in the number of distinct rows per cell, but shuffle size is not: each task holds
one partition (``lane``) of adjacent target blocks and receives each neighbouring source block once.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.features.assembly import FEATURES_COL
from almoner.features.lookup import TableModel
from almoner.features.stage import NamedParam, ParamsMixin
from almoner.functions.arrays import dot
from almoner.functions.lookups import collection_literal
from almoner.operators.joins import fits_broadcast, join_evenly, with_join_hint
from almoner.operators.partitions import (
    matrix_to_arrays,
    arrays_to_matrix,
    sum_over_partitions,
)
from almoner.operators.ranking import running_total
from almoner.session import materialize, store

BLOCK_ROWS = 1024
# Approximate limit on the target rows a task keeps in memory while it streams the neighbouring source blocks.
LANE_ROWS = 1 << 17
_TOLERANCE = 1e-12
_GRID_DIMS = 2
# Iterating on several vectors at once converges in few passes, even if the top two eigenvalues are close.
_SUBSPACE_DIM = 24
_MAX_ITERATIONS = 200
_BLOCK_KEY = ["cell", "chunk"]


def _build_blocks(df: DataFrame, axes: Sequence[int], gamma: float) -> DataFrame:
    """Group the distinct feature ``rows`` and their ``counts`` into blocks keyed by grid ``cell`` and ``chunk``."""
    cell_width = math.sqrt(-math.log(_TOLERANCE) / gamma)
    cell = F.array(*(F.floor(F.col(FEATURES_COL)[axis] / cell_width) for axis in axes))
    distinct_df = materialize(df.groupBy(FEATURES_COL).count().withColumn("cell", cell))
    chunk_counts_df = materialize(
        distinct_df.groupBy("cell").agg(
            F.ceil(F.count("*") / BLOCK_ROWS).alias("chunks")
        )
    )
    chunked_df = join_evenly(distinct_df, chunk_counts_df, ["cell"]).withColumn(
        "chunk", F.pmod(F.xxhash64(FEATURES_COL), F.col("chunks"))
    )
    block_rows = F.sort_array(F.collect_list(F.struct(FEATURES_COL, "count")))
    return chunked_df.groupBy(*_BLOCK_KEY).agg(
        block_rows[FEATURES_COL].alias("rows"), block_rows["count"].alias("counts")
    )


class _BlockPartitioning(NamedTuple):
    """An assignment of blocks to partitions.

    ``blocks`` has each block's partition ID in ``lane``, ``routes`` maps each ``cell`` to the partitions that
    need it as a source, and ``count`` is the number of partitions.
    """

    blocks: DataFrame
    routes: DataFrame
    count: int


def _neighbor_offsets(axes: int) -> list[tuple[int, ...]]:
    return list(product((-1, 0, 1), repeat=axes))


def _partition_blocks(
    blocks: DataFrame, axes: int, sources: DataFrame | None = None
) -> _BlockPartitioning:
    """Range-partition the blocks in grid order, bounding partition size and balancing the number of row pairs."""
    blocks = materialize(blocks)
    offsets = collection_literal(_neighbor_offsets(axes), "array<array<long>>")
    block_size = F.size("counts")
    neighbor_cell = F.explode(
        F.transform(
            offsets,
            lambda offset: F.zip_with(
                "cell", offset, lambda coord, delta: coord + delta
            ),
        )
    ).alias("cell")
    source_sizes_df = (blocks if sources is None else sources).select(
        neighbor_cell, block_size.alias("size")
    )
    neighbor_counts_df = source_sizes_df.groupBy("cell").agg(
        F.sum("size").alias("near")
    )
    block_stats_df = blocks.select(*_BLOCK_KEY, block_size.alias("size")).join(
        neighbor_counts_df, "cell", "left"
    )
    block_stats_df = materialize(
        block_stats_df.withColumn(
            "pairs", F.col("size") * F.coalesce("near", F.lit(1)).cast("double")
        )
    )
    pairs_per_partition = (
        block_stats_df.agg(F.sum("pairs")).first()[0] or 1
    ) / blocks.sparkSession.sparkContext.defaultParallelism
    load = F.col("pairs") / pairs_per_partition + F.col("size") / LANE_ROWS
    loads_df = block_stats_df.select(
        F.lit(0).alias("all"), F.struct(*_BLOCK_KEY).alias("block"), load.alias("load")
    )
    partition_id = (
        F.floor(F.col("running") - F.col("load") / 2).cast("int").alias("lane")
    )
    assignments_df = materialize(
        running_total(loads_df, "all", "block", "load").select("block.*", partition_id)
    )
    routes_df, max_partition_id = (
        materialize(assignments_df.select(neighbor_cell, "lane").distinct()),
        assignments_df.agg(F.max("lane")).first()[0],
    )
    assignments_df, routes_df = (
        with_join_hint(side, fits_broadcast(side))
        for side in (assignments_df, routes_df)
    )
    return _BlockPartitioning(
        blocks.join(assignments_df, _BLOCK_KEY), routes_df, (max_partition_id or 0) + 1
    )


def _kernel_product(
    targets: _BlockPartitioning,
    sources: DataFrame,
    mix: np.ndarray,
    gamma: float,
    axes: int,
) -> DataFrame:
    """Add ``images`` to the target blocks: the kernel matrix times the sources' count-weighted ``vectors @ mix``."""
    offsets = np.array(_neighbor_offsets(axes))

    def to_matrix(rows: pa.ListScalar) -> np.ndarray:
        return arrays_to_matrix(rows.values, len(rows[0]))

    def rbf_kernel(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        x, y = x - x[0], y - x[0]
        exponents = x @ (2 * gamma * y.T)
        exponents -= gamma * np.square(x).sum(axis=1)[:, None]
        exponents -= gamma * np.square(y).sum(axis=1)
        # Clip far below rounding error to avoid slow subnormal arithmetic in later products.
        return np.exp(np.clip(exponents, -100.0, 0.0, out=exponents), out=exponents)

    def multiply_blocks(
        partition: Iterable[pa.StructScalar],
    ) -> Iterator[pa.RecordBatch]:
        targets_by_cell = defaultdict(list)
        for block in partition:
            cell = tuple(block["cell"].as_py())
            rows = to_matrix(block["rows"])
            if block["chunk"].is_valid:
                targets_by_cell[cell].append(
                    (
                        block["chunk"].as_py(),
                        rows.copy(),
                        np.zeros((len(rows), mix.shape[1])),
                    )
                )
                continue
            weighted_vectors = (
                to_matrix(block["vectors"])
                @ mix
                * block["counts"].values.to_numpy()[:, None]
            )
            for neighbor_cell in (offsets + cell).tolist():
                for _, target_rows, images in targets_by_cell.get(
                    tuple(neighbor_cell), ()
                ):
                    images += rbf_kernel(target_rows, rows) @ weighted_vectors
        for cell, target_blocks in targets_by_cell.items():
            for chunk, _, images in target_blocks:
                images_array = pa.ListArray.from_arrays(
                    [0, len(images)], matrix_to_arrays(images)
                )
                yield pa.record_batch(
                    {"cell": [cell], "chunk": [chunk], "images": images_array}
                )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_iter = chain.from_iterable(batch.to_struct_array() for batch in batches)
        for _, partition in groupby(block_iter, lambda block: block["lane"].as_py()):
            yield from multiply_blocks(partition)

    # Source blocks get a null chunk in the union, so they sort after the target blocks in each partition.
    routed_sources_df = sources.select("cell", "rows", "counts", "vectors").join(
        targets.routes, "cell"
    )
    combined_df = targets.blocks.select("lane", *_BLOCK_KEY, "rows").unionByName(
        routed_sources_df, allowMissingColumns=True
    )
    partitioned_df = combined_df.repartitionById(
        targets.count, "lane"
    ).sortWithinPartitions("lane", F.asc_nulls_last("chunk"))
    images_df = partitioned_df.mapInArrow(
        process_batches, "cell array<long>, chunk long, images array<array<double>>"
    )
    return targets.blocks.join(images_df, _BLOCK_KEY)


def _second_moments(blocks: DataFrame, size: int) -> np.ndarray:
    """Return the second-moment matrix of the concatenated ``vectors`` and ``images`` over all rows."""

    def compute_gram_matrix(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        gram = np.zeros((size, size))
        for batch in batches:
            counts = batch["counts"].flatten().to_numpy()
            flat_arrays = (
                batch[name].flatten().flatten().to_numpy()
                for name in ("vectors", "images")
            )
            stacked = np.hstack(
                [array.reshape(len(counts), -1) for array in flat_arrays]
            )
            gram += stacked.T @ (stacked * counts[:, None])
        return gram

    gram = sum_over_partitions(
        blocks.select("counts", "vectors", "images"), compute_gram_matrix, (size, size)
    )
    return gram / gram[0, 0]


def _whitening_matrix(mean: np.ndarray, second_moments: np.ndarray) -> np.ndarray:
    """Return the affine matrix that centres and whitens vectors with these moments, once prefixed with a 1."""
    variances, eigenvectors = np.linalg.eigh(second_moments - np.outer(mean, mean))
    above_tolerance = variances > _TOLERANCE * np.trace(second_moments)
    whitening = eigenvectors[:, above_tolerance] / np.sqrt(variances[above_tolerance])
    return np.vstack([-mean @ whitening, whitening])


class KernelProjection(TableModel):
    """Adds a single-element ``scores`` array: a weighted sum of kernel similarities to nearby training rows."""

    gamma = NamedParam("the kernel is exp(-gamma * squared distance)")
    axes = NamedParam(
        "the features along which the grid is laid; none if there is no component", []
    )
    mix = NamedParam("what makes a training row's weight of its stored vectors")
    offset = NamedParam("what to subtract so that the training rows average zero")

    def _transform(self, df: DataFrame) -> DataFrame:
        gamma, axes = self["gamma"], self["axes"]
        if not axes:
            return df.withColumn("scores", collection_literal([], "array<double>"))
        partitioning = _partition_blocks(
            _build_blocks(df, axes, gamma), len(axes), self.table
        )
        blocks = _kernel_product(
            partitioning, self.table, np.array(self["mix"])[:, None], gamma, len(axes)
        )
        score = F.col("images")[F.col("place")][0] - self["offset"]
        exploded_df = blocks.select(
            "images", F.posexplode("rows").alias("place", FEATURES_COL)
        )
        scores_df = materialize(
            exploded_df.select(FEATURES_COL, F.array(score).alias("scores"))
        )
        return join_evenly(df, scores_df, [FEATURES_COL]).select(*df.columns, "scores")


class KernelPCA(ParamsMixin, Estimator):
    """Fits the first kernel principal component by subspace iteration. Features must not contain nulls."""

    gamma = NamedParam("the kernel is exp(-gamma * squared distance)", 1.0)
    tolerance = NamedParam(
        "the share by which the component may miss being an eigenvector", 1e-4
    )
    seed = NamedParam("decides where the iteration starts, and not where it ends", 0)

    def _fit(self, df: DataFrame) -> KernelProjection:
        exploded_df = df.select(F.posexplode(FEATURES_COL).alias("axis", "value"))
        stddev_df = (
            exploded_df.groupBy("axis")
            .agg(F.stddev_pop("value").alias("spread"))
            .filter("spread > 0")
        )
        axes = [
            row.axis
            for row in stddev_df.orderBy(F.desc("spread"), "axis").take(_GRID_DIMS)
        ]
        if not axes:
            model = KernelProjection()
            model.table = df.select(FEATURES_COL).limit(0)
            return model

        def random_vector(row: Column) -> Column:
            return F.array(
                *(
                    F.xxhash64(F.lit(self["seed"]), F.lit(i), row) / 2.0**63
                    for i in range(_SUBSPACE_DIM)
                )
            )

        partitioning = _partition_blocks(
            _build_blocks(df, axes, self["gamma"]), len(axes)
        )
        blocks = materialize(
            partitioning.blocks.withColumn("images", F.transform("rows", random_vector))
        )
        mix = np.eye(_SUBSPACE_DIM + 1)[:, 1:]
        for iteration in range(_MAX_ITERATIONS):
            vectors = F.transform("images", lambda images: F.array_prepend(images, 1.0))
            blocks = blocks.withColumn("vectors", vectors).drop("images")
            vector_dim = len(mix)
            targets = partitioning._replace(blocks=blocks)
            blocks = store(
                _kernel_product(targets, blocks, mix, self["gamma"], len(axes)),
                "kernel-blocks",
            )
            moments = _second_moments(blocks, sum(mix.shape))
            mean = moments[0, vector_dim:]
            image_moments = moments[vector_dim:, vector_dim:]
            eigenvalues, eigenvectors = np.linalg.eigh(
                mix.T @ moments[:vector_dim, vector_dim:]
            )
            eigenvalue = eigenvalues[-1]
            eigenvector = eigenvectors[:, -1]
            residual = (
                eigenvector @ image_moments @ eigenvector - (mean @ eigenvector) ** 2
            ) / eigenvalue**2 - 1
            # Skip the convergence check on the first iteration, whose input vectors are not yet centred.
            if iteration and residual < self["tolerance"] ** 2:
                return self._model(
                    blocks,
                    axes,
                    mix,
                    eigenvector / math.sqrt(eigenvalue * df.count()),
                    mean,
                )
            mix = _whitening_matrix(mean, image_moments)
        raise RuntimeError(
            f"no component stands out after {_MAX_ITERATIONS} passes; raise the tolerance or lower gamma"
        )

    def _model(
        self,
        blocks: DataFrame,
        axes: list[int],
        mix: np.ndarray,
        weights: np.ndarray,
        mean: np.ndarray,
    ) -> KernelProjection:
        """Build the model whose scores are the centred ``images`` times ``weights``.

        The sign is chosen so that the score with the largest magnitude is positive.
        """
        scores_df = blocks.select(F.explode("images").alias("image")).select(
            dot(F.col("image"), weights.tolist())
        )
        min_score, max_score = (
            scores_df.toDF("score").agg(F.min("score"), F.max("score")).first()
        )
        weights = weights * math.copysign(1, min_score + max_score - 2 * mean @ weights)
        params = {"mix": (mix @ weights).tolist(), "offset": float(mean @ weights)}
        model = KernelProjection(gamma=self["gamma"], axes=axes, **params)
        model.table = blocks.drop("images")
        return model
