"""Bin packing of document pieces into as few training sequences as possible.

Pieces of each length are assigned round-robin to pools of bounded size, so every pool has the same
length distribution as the corpus. Each pool is optimized with an island-model genetic algorithm, one
Spark stage per epoch; the shuffle between epochs migrates each island's best packing to the next
island in a ring. The search uses only piece lengths. The least-filled bins of all pools are then
repacked recursively in fewer pools, so that unused capacity does not grow with the corpus size.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.functions.lookups import collection_literal
from almoner.llm.frames import get_shuffle_partitions
from almoner.llm.genetic import Island
from almoner.llm.tokens import SEQUENCE_TOKENS, tokenize_pieces
from almoner.operators.ranking import number_rows
from almoner.session import store, store_with_metrics

_POPULATION_SCHEMA = (
    "pool long, island int, lengths array<int>, packing array<int>, n_bins int"
)
_PLACEMENT_SCHEMA = (
    "serial long, sequence_id long, offset long, length long, is_loose boolean"
)
# At most 1 / _POOLS_PER_REPACK of a pool's pieces are selected for repacking.
_POOLS_PER_REPACK = 4


@dataclass(frozen=True)
class SearchConfig:
    """Genetic search settings. Each task holds one pool in memory at a time."""

    pool_pieces: int = 16_384
    islands: int = 3
    epochs: int = 3
    generations: int = 40
    seed: int = 0


def _assign_pools(
    short_df: DataFrame, max_tokens: int, pool_pieces: int
) -> tuple[DataFrame, int]:
    """Add a ``pool`` column to the (``serial``, ``length``) rows and return them with the pool count.

    Lengths that sum to ``max_tokens`` start at the same pool, so their leftover pieces are co-located too.
    """
    ranked_df, n_pieces = number_rows(short_df, ["length", "serial"], "rank")
    n_pools = max(math.ceil(n_pieces / pool_pieces), 1)
    length = F.col("length")
    min_ranks = dict(ranked_df.groupBy("length").min("rank").collect())
    first_rank = collection_literal(
        [min_ranks.get(size, 0) for size in range(max_tokens)], "array<long>"
    )[length]
    first_pool = F.hash(F.least(length, max_tokens - length))
    return (
        ranked_df.withColumn(
            "pool", F.pmod(F.col("rank") - first_rank + first_pool, F.lit(n_pools))
        ).drop("rank"),
        n_pools,
    )


def _run_epoch(
    population_df: DataFrame,
    epoch: int,
    n_tasks: int,
    max_tokens: int,
    search: SearchConfig,
) -> DataFrame:
    """Evolve each island and migrate a copy of its fittest individual to the next island."""

    def evolve_island(rows: pa.Table) -> pa.Table:
        pool = rows["pool"][0].as_py()
        island_id = rows["island"][0].as_py()
        lengths = rows["lengths"][0].values.to_numpy()
        island = Island(
            lengths.astype(np.int64),
            max_tokens,
            np.random.default_rng([search.seed, pool, island_id, epoch]),
        )
        # Sort so that task retries are deterministic regardless of input row order.
        incoming = sorted(
            (
                cell.values.to_numpy().astype(np.int64)
                for cell in rows["packing"].drop_null()
            ),
            key=bytes,
        )
        population = island.evolve(incoming or island.founders(), search.generations)
        packings = [*population, population[0]]
        return pa.table(
            {
                "pool": [pool] * len(packings),
                "island": pa.array(
                    [island_id] * len(population) + [(island_id + 1) % search.islands],
                    pa.int32(),
                ),
                "lengths": [lengths] * len(packings),
                "packing": [packing.astype(np.int32) for packing in packings],
                "n_bins": pa.array(
                    [packing.max() + 1 for packing in packings], pa.int32()
                ),
            }
        )

    return (
        population_df.repartition(n_tasks, "pool", "island")
        .groupBy("pool", "island")
        .applyInArrow(evolve_island, _POPULATION_SCHEMA)
    )


def _best_packings(
    pooled_df: DataFrame, n_tasks: int, max_tokens: int, search: SearchConfig
) -> DataFrame:
    """Return the best ``packing`` found for each ``pool``: the bin index of each piece, ordered by piece length."""
    population_df = (
        pooled_df.groupBy("pool")
        .agg(F.sort_array(F.collect_list(F.col("length").cast("int"))).alias("lengths"))
        .withColumn(
            "island", F.explode(F.sequence(F.lit(0), F.lit(search.islands - 1)))
        )
        .withColumn("packing", F.lit(None).cast("array<int>"))
    )
    for epoch in range(search.epochs):
        population_df = _run_epoch(population_df, epoch, n_tasks, max_tokens, search)
    return population_df.groupBy("pool").agg(
        F.min(F.struct("n_bins", "packing"))["packing"].alias("packing")
    )


def _select_underfilled_bins(
    packing: np.ndarray, lengths: np.ndarray, max_tokens: int
) -> np.ndarray:
    """Return the least-filled bins, up to the pool's repacking limit. Full bins are never selected."""
    loads = np.bincount(packing, lengths)
    bins_by_load = np.argsort(loads, kind="stable")
    is_within_limit = np.cumsum(
        np.bincount(packing)[bins_by_load]
    ) * _POOLS_PER_REPACK <= len(packing)
    return bins_by_load[is_within_limit & (loads[bins_by_load] < max_tokens)]


def _place_pieces(
    pieces: pa.Table, best_packing: pa.Table, max_tokens: int
) -> pa.Table:
    """Assign a pool's pieces to sequences and offsets. A sequence's ID is the ``serial`` of its first piece."""
    packing = best_packing["packing"][0].values.to_numpy()
    bin_order = np.argsort(packing, kind="stable")
    pieces = pieces.take(
        pc.sort_indices(
            pieces, [("length", "ascending"), ("serial", "ascending")]
        ).take(bin_order)
    )
    bin_starts = np.searchsorted(packing[bin_order], packing[bin_order])
    lengths = pieces["length"].to_numpy()
    pool_offsets = np.cumsum(lengths) - lengths
    return pa.table(
        {
            "serial": pieces["serial"],
            "sequence_id": pieces["serial"].take(bin_starts),
            "offset": pool_offsets - pool_offsets[bin_starts],
            "length": lengths,
            "is_loose": np.isin(
                packing[bin_order],
                _select_underfilled_bins(packing[bin_order], lengths, max_tokens),
            ),
        }
    )


def _pack_short_pieces(
    short_df: DataFrame, max_tokens: int, search: SearchConfig
) -> DataFrame:
    """Return each piece's placement. Underfilled bins are replaced only if repacking reduces the sequence count."""
    pooled_df, n_pools = _assign_pools(short_df, max_tokens, search.pool_pieces)
    n_tasks = min(
        n_pools * search.islands, get_shuffle_partitions(short_df.sparkSession)
    )
    best_df = _best_packings(pooled_df, n_tasks, max_tokens, search)
    by_pool = pooled_df.groupBy("pool").cogroup(best_df.groupBy("pool"))
    placements_df = by_pool.applyInArrow(
        lambda pieces, packing: _place_pieces(pieces, packing, max_tokens),
        _PLACEMENT_SCHEMA,
    )
    if n_pools == 1:
        return placements_df
    is_underfilled = F.col("is_loose")
    is_bin_start = F.col("offset") == 0
    metric_exprs = {
        "bins": F.count_if(is_underfilled & is_bin_start),
        "tokens": F.sum(F.when(is_underfilled, F.col("length")).otherwise(0)),
    }
    placements_df, underfilled_metrics = store_with_metrics(
        placements_df, "places", **metric_exprs
    )
    if (underfilled_metrics["bins"] - 1) * max_tokens < underfilled_metrics["tokens"]:
        return placements_df
    repacked_df = _pack_short_pieces(
        placements_df.filter(is_underfilled).select("serial", "length"),
        max_tokens,
        search,
    )
    repacked_df, repacked_metrics = store_with_metrics(
        repacked_df, "repacked", bins=F.count_if(is_bin_start)
    )
    return (
        placements_df.filter(~is_underfilled).union(repacked_df)
        if repacked_metrics["bins"] < underfilled_metrics["bins"]
        else placements_df
    )


def pack_pieces(
    pieces: DataFrame,
    max_tokens: int = SEQUENCE_TOKENS,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length``, replacing any columns of those names.

    Every row, including duplicates, is placed exactly once and keeps its other columns. Pieces in a
    sequence are contiguous from offset 0. Empty input gives empty output; both new columns are null
    if the length is null or outside the range 1 to ``max_tokens``.
    """
    if min(search.pool_pieces, search.islands, search.epochs) < 1:
        raise ValueError(
            "the search needs at least one piece per pool, one island and one epoch"
        )
    length, serial = F.col("length"), F.col("serial")
    # Materialize the nondeterministic row IDs before anything depends on them.
    numbered_df = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"),
        length.cast("long"),
        F.monotonically_increasing_id().alias("serial"),
    )
    stored_df = store(numbered_df, "pieces")
    short_df = stored_df.filter(length.between(1, max_tokens - 1)).select(
        "serial", "length"
    )
    placements_df = _pack_short_pieces(short_df, max_tokens, search).select(
        serial, "sequence_id", "offset"
    )
    full_length_df = stored_df.filter(length == max_tokens).select(
        serial, serial, F.lit(0)
    )
    return stored_df.join(
        placements_df.union(full_length_df).hint("merge"), "serial", "left"
    ).select("row.*", "sequence_id", "offset")


def packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's ``ids`` with ``ids_crc32`` to avoid storing tokens."""
    return pack_pieces(
        tokenize_pieces(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, concatenated ``ids``, and ordered ``pieces`` for attention masks."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    by_sequence = packed_df.dropna(subset="sequence_id").groupBy("sequence_id")
    return by_sequence.agg(
        F.sum("length").alias("n_tokens"), pieces.alias("pieces")
    ).select(
        "sequence_id",
        "n_tokens",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )
