"""Hamming-distance search over 64-bit fingerprints using the general pigeonhole principle (Qin et al., 2018).

The bits are split into m partitions, each with a threshold of -1 (skipped) or higher. If the thresholds
sum to ``max_distance - m + 1``, any two fingerprints within ``max_distance`` are within the threshold on
at least one partition. Every such allocation finds all neighbours, so each query uses its cheapest one.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almoner.functions.lookups import collection_literal
from almoner.llm.frames import with_group_aggregates
from almoner.operators.partitions import sum_over_partitions
from almoner.session import store

BITS = 64
# Candidate counts are estimated from exact histograms over chunks of at most this many bits.
HISTOGRAM_BITS = 11
# Comparing two fingerprints inside a join is about this many times cheaper than shuffling a row.
COMPARISONS_PER_ROW = 4
_PROBES_PER_BATCH = 1 << 20

Bits = Sequence[int]


def _bit_mask(bits: Bits) -> int:
    """Return the signed 64-bit mask with only the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def _flip_masks(bits: Bits, radius: int) -> list[int]:
    """Return all masks with at most ``radius`` of the given bits set, starting with the zero mask."""
    return [
        _bit_mask(subset)
        for size in range(radius + 1)
        for subset in combinations(bits, size)
    ]


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, size) for size in range(radius + 1))


def _extract_bits(fingerprints: np.ndarray, bits: Bits) -> np.ndarray:
    """Extract the given bits from each fingerprint and pack them into the low bits of an integer."""
    return sum(
        ((fingerprints >> bit) & 1) << position for position, bit in enumerate(bits)
    )


def _split_bits(bits: Bits) -> list[Bits]:
    return [
        chunk.tolist()
        for chunk in np.array_split(bits, math.ceil(len(bits) / HISTOGRAM_BITS))
    ]


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's minimum-cost valid thresholds and their total cost, using dynamic programming.

    ``costs[query, partition, threshold + 1]`` covers the thresholds -1 to ``max_distance``.
    """
    n_queries, n_partitions, n_choices = costs.shape
    # Each partition uses threshold + 1 units of a total budget of max_distance + 1.
    min_costs = costs[:, 0]
    backpointers = [np.broadcast_to(np.arange(n_choices), (n_queries, n_choices))]
    for partition in range(1, n_partitions):
        option_costs = np.full((n_queries, n_choices, n_choices), np.inf)
        for units in range(n_choices):
            option_costs[:, units:, units] = (
                min_costs[:, : n_choices - units] + costs[:, partition, units, None]
            )
        min_costs = option_costs.min(axis=2)
        backpointers.append(option_costs.argmin(axis=2))
    thresholds = np.empty((n_queries, n_partitions), np.int64)
    remaining = np.full(n_queries, n_choices - 1)
    for partition in reversed(range(n_partitions)):
        units = backpointers[partition][np.arange(n_queries), remaining]
        thresholds[:, partition], remaining = units - 1, remaining - units
    return thresholds, min_costs[:, -1]


def choose_partition_count(n_fingerprints: int, max_distance: int) -> int:
    """Return the cheapest bit-partition count for uniform fingerprints. Larger corpora get wider partitions."""

    def estimate_cost(n_partitions: int) -> float:
        width = BITS // n_partitions
        cost_per_probe = 1 + n_fingerprints / 2**width / COMPARISONS_PER_ROW
        threshold_costs = [
            _hamming_ball_size(width, threshold) * cost_per_probe
            for threshold in range(-1, max_distance + 1)
        ]
        return (
            n_partitions
            + allocate_thresholds(np.tile(threshold_costs, (1, n_partitions, 1)))[1][0]
        )

    return min(range(1, max_distance + 2), key=estimate_cost)


def bit_correlations(fingerprints_df: DataFrame) -> tuple[int, np.ndarray]:
    """Return the fingerprint count and the matrix of absolute pairwise bit correlations."""

    def count_co_occurrences(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            bits = np.ones((batch.num_rows, BITS + 1))
            bits[:, :BITS] = (
                batch["fingerprint"].to_numpy()[:, None] >> np.arange(BITS)
            ) & 1
            counts += bits.T @ bits
        return counts

    counts = sum_over_partitions(
        fingerprints_df, count_co_occurrences, (BITS + 1, BITS + 1)
    )
    frequencies = counts / max(counts[BITS, BITS], 1)
    covariance = frequencies[:BITS, :BITS] - np.outer(
        frequencies[BITS, :BITS], frequencies[BITS, :BITS]
    )
    stddev = np.sqrt(np.diag(covariance).clip(1e-12))
    return int(counts[BITS, BITS]), np.abs(covariance / np.outer(stddev, stddev))


def group_bits(correlations: np.ndarray, n_partitions: int) -> list[Bits]:
    """Greedily group the most correlated bits into partitions of near-equal width.

    This confines skew to a few partitions that a query can skip, rather than spreading it across all of them.
    """
    unassigned, groups = list(range(BITS)), []
    for remaining in range(n_partitions, 0, -1):
        group: list[int] = []
        for _ in range(len(unassigned) // remaining):
            affinity = correlations[np.ix_(unassigned, group or unassigned)].sum(axis=1)
            group.append(unassigned.pop(int(affinity.argmax())))
        groups.append(group)
    return groups


@dataclass(frozen=True)
class CandidateEstimator:
    """Estimate how many indexed fingerprints are near a query on each partition, assuming independent bit chunks."""

    groups: Sequence[Bits]
    max_distance: int
    n_indexed: float
    # Indexed by partition and chunk: the fraction of fingerprints at each exact distance from each value.
    shares: Sequence[Sequence[np.ndarray]]

    @classmethod
    def fit(
        cls, indexed_df: DataFrame, groups: Sequence[Bits], max_distance: int
    ) -> "CandidateEstimator":
        chunks = [chunk for bits in groups for chunk in _split_bits(bits)]
        shape = (len(chunks), 1 << HISTOGRAM_BITS)

        def build_histograms(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            counts = np.zeros(shape)
            for batch in batches:
                fingerprints = batch["fingerprint"].to_numpy()
                counts += [
                    np.bincount(_extract_bits(fingerprints, chunk), minlength=shape[1])
                    for chunk in chunks
                ]
            return counts

        def build_distance_table(histogram: np.ndarray, width: int) -> np.ndarray:
            values = np.arange(1 << width)
            table = np.zeros((1 << width, max_distance + 1))
            for mask in _flip_masks(range(width), max_distance):
                table[:, mask.bit_count()] += histogram[values ^ mask]
            return table / max(histogram.sum(), 1)

        histograms = sum_over_partitions(indexed_df, build_histograms, shape)
        histogram_iter = iter(histograms)
        distance_tables = [
            [
                build_distance_table(next(histogram_iter), len(chunk))
                for chunk in _split_bits(bits)
            ]
            for bits in groups
        ]
        return cls(groups, max_distance, histograms[0].sum(), distance_tables)

    def costs(self, fingerprints: np.ndarray, bucket_sizes: np.ndarray) -> np.ndarray:
        """Estimate the probe plus candidate cost, in shuffled rows, per query, partition and threshold (from -1).

        ``bucket_sizes`` holds the exact counts at distance 0, so those are not estimated.
        """
        radii = range(self.max_distance + 1)
        costs = np.zeros((len(fingerprints), len(self.groups), self.max_distance + 2))
        for partition, (bits, tables) in enumerate(zip(self.groups, self.shares)):
            candidate_counts = np.tile(
                self.n_indexed * np.eye(1, len(radii)), (len(fingerprints), 1)
            )
            for chunk, table in zip(_split_bits(bits), tables):
                distance_probs = table[_extract_bits(fingerprints, chunk)]
                candidate_counts = np.stack(
                    [
                        (candidate_counts[:, : r + 1] * distance_probs[:, r::-1]).sum(
                            axis=1
                        )
                        for r in radii
                    ],
                    axis=1,
                )
            candidate_counts[:, 0] = bucket_sizes[:, partition]
            costs[:, partition, 1:] = candidate_counts.cumsum(
                axis=1
            ) / COMPARISONS_PER_ROW + [_hamming_ball_size(len(bits), r) for r in radii]
        return costs


def _explode_bucket_keys(
    fingerprints_df: DataFrame, groups: Sequence[Bits]
) -> DataFrame:
    keys = F.array(
        *(F.col("fingerprint").bitwiseAND(_bit_mask(bits)) for bits in groups)
    )
    return fingerprints_df.select(
        "fingerprint", F.posexplode(keys).alias("partition", "key")
    )


def _with_bucket_sizes(fingerprints_df: DataFrame, groups: Sequence[Bits]) -> DataFrame:
    buckets_df = with_group_aggregates(
        _explode_bucket_keys(fingerprints_df, groups),
        ["partition", "key"],
        ["fingerprint"],
        size=F.count("*"),
    )
    sizes = (
        F.max(F.when(F.col("partition") == partition, F.col("size")))
        for partition in range(len(groups))
    )
    return buckets_df.groupBy("fingerprint").agg(F.array(*sizes).alias("sizes"))


def _build_probes(
    bucket_sizes_df: DataFrame, estimator: CandidateEstimator, crowd: int
) -> DataFrame:
    """Return the bucket keys that each fingerprint must probe under its allocated thresholds."""
    groups = estimator.groups
    max_distance = estimator.max_distance

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            sizes = batch["sizes"].flatten().to_numpy().reshape(-1, len(groups))
            # Treat oversized buckets as empty, since none of their fingerprints are indexed.
            sizes = np.where(sizes > crowd, 0, sizes)
            thresholds, _ = allocate_thresholds(estimator.costs(fingerprints, sizes))
            thresholds[(thresholds == 0) & (sizes == 0)] = -1
            for partition, bits in enumerate(groups):
                for radius in np.intersect1d(
                    thresholds[:, partition], range(max_distance + 1)
                ).tolist():
                    queries = fingerprints[thresholds[:, partition] == radius]
                    masks = np.array(_flip_masks(bits, radius))
                    for query_batch in np.array_split(
                        queries,
                        math.ceil(len(queries) * len(masks) / _PROBES_PER_BATCH),
                    ):
                        keys = (
                            (query_batch & _bit_mask(bits))[:, None] ^ masks
                        ).ravel()
                        columns = [
                            query_batch.repeat(len(masks)),
                            np.full(len(keys), partition, np.int32),
                            keys,
                        ]
                        yield pa.record_batch(
                            columns, names=["query", "partition", "key"]
                        )

    return bucket_sizes_df.mapInArrow(
        generate_probes, "query long, partition int, key long"
    )


def _hamming_distance(left: str, right: str) -> Column:
    return F.bit_count(F.col(left).bitwiseXOR(F.col(right)))


def _midpoint_links(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return edges that connect nearby fingerprints at a fixed cost per fingerprint, regardless of density.

    Any two fingerprints within ``max_distance`` share a midpoint. Every fingerprint that expands to a
    point is within ``max_distance`` of those at most ``max_distance // 2`` from that point, so it only
    needs an edge to the smallest of them.
    """
    masks = collection_literal(
        _flip_masks(range(BITS), math.ceil(max_distance / 2)), "array<long>"
    )
    expanded_df = fingerprints_df.select("fingerprint", F.explode(masks).alias("flip"))
    expanded_df = expanded_df.select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point")
    )
    hub_candidate = F.when(
        _hamming_distance("fingerprint", "point") <= max_distance // 2,
        F.col("fingerprint"),
    )
    hub = F.min(hub_candidate).over(Window.partitionBy("point"))
    return expanded_df.select(
        F.col("fingerprint").alias("left"), hub.alias("right")
    ).filter(F.col("left") != F.col("right"))


def find_hamming_links(
    fingerprints_df: DataFrame,
    max_distance: int,
    n_partitions: int | None = None,
    crowd: int | None = None,
) -> DataFrame:
    """Return edges (``left``, ``right``) with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints_df`` must be a materialized table of distinct, non-null ``fingerprint`` values. Every
    edge is verified, but duplicates are possible. Fingerprints in a bucket larger than ``crowd`` are
    excluded from the index, which caps the candidates per probe. They still probe the index, and are
    matched to each other through midpoints. ``n_partitions`` and ``crowd`` affect only performance.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    fingerprints_df = fingerprints_df.select("fingerprint")
    crowd = crowd or COMPARISONS_PER_ROW * _hamming_ball_size(
        BITS, math.ceil(max_distance / 2)
    )
    n_fingerprints, correlations = bit_correlations(fingerprints_df)
    groups = group_bits(
        correlations,
        n_partitions or choose_partition_count(n_fingerprints, max_distance),
    )

    bucket_sizes_df = store(_with_bucket_sizes(fingerprints_df, groups), "bucket-sizes")
    in_oversized_bucket = F.array_max("sizes") > crowd
    indexed_df = bucket_sizes_df.filter(~in_oversized_bucket).select("fingerprint")
    probes_df = _build_probes(
        bucket_sizes_df, CandidateEstimator.fit(indexed_df, groups, max_distance), crowd
    )
    verified_df = probes_df.join(
        _explode_bucket_keys(indexed_df, groups), ["partition", "key"]
    ).filter(_hamming_distance("query", "fingerprint").between(1, max_distance))
    edges_df = verified_df.select(
        F.col("query").alias("left"), F.col("fingerprint").alias("right")
    )
    return edges_df.unionByName(
        _midpoint_links(bucket_sizes_df.filter(in_oversized_bucket), max_distance)
    )
