"""Test token IDs against the reference tokenizer and sequence packing against its lower bound."""

import math
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from almoner.llm import packing, plans
from almoner.llm.genetic import UNASSIGNED, Island
from almoner.llm.packing import (
    SearchConfig,
    assemble_sequences,
    pack_pieces,
    packing_plan,
)
from almoner.llm.tokens import tokenize_pieces
from almoner.operators.bounded import create_local_df
from tests.llm import plain
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sorted_tuples,
    with_clashing_columns,
)
from tests.support import collect_records, read_table_records


def generate_triplet_lengths(num_bins, seed=0):
    """Generate triplets of lengths that each fill a bin of 1000 exactly, a hard case for best-fit decreasing."""
    rng, lengths = random.Random(seed), []
    for _ in range(num_bins):
        first = rng.randint(380, 490)
        second = rng.randint(250, (1000 - first) // 2)
        lengths += [first, second, 1000 - first - second]
    return lengths


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=40), st.integers(0, 99))
def test_genetic_operators_produce_valid_packings(lengths, seed):
    island = Island(np.array(lengths), 20, np.random.default_rng(seed))
    initial_population = island.founders()
    shuffled = island.best_fit(
        np.full(len(lengths), UNASSIGNED), island.random.permutation(len(lengths))
    )
    child = island.crossover(shuffled, initial_population[0])
    for individual in (*initial_population, child, island.mutate(child)):
        loads = island.loads(individual)
        assert (
            individual.min() == 0
            and loads.sum() == sum(lengths)
            and 0 < loads.min() <= loads.max() <= 20
        )
    assert (
        island.fewest_bins()
        <= island.rank(island.evolve(initial_population, 5)[0])[0]
        <= island.rank(initial_population[0])[0]
    )


def test_evolution_improves_on_initial_population():
    island = Island(
        np.random.default_rng(0).integers(300, 900, 8000),
        2048,
        np.random.default_rng(0),
    )
    initial_population = island.founders()
    initial_rank = min(map(island.rank, initial_population))
    evolved_rank = island.rank(island.evolve(initial_population, 120)[0])
    assert evolved_rank[0] <= island.fewest_bins() + 1 < initial_rank[0]


def test_genetic_search_outperforms_best_fit_decreasing(spark):
    lengths = generate_triplet_lengths(40)
    baseline_bins = (
        Island(np.array(lengths), 1000, np.random.default_rng(0)).founders()[0].max()
        + 1
    )
    packed_df = pack_pieces(
        create_local_df(spark, enumerate(lengths), "doc_id long, length long"), 1000
    )
    assert (
        plain.count_sequences(collect_records(packed_df), 1000)
        <= 41
        < baseline_bins - 3
    )


def fewest_bins(lengths, capacity, loads=()):
    """Return the minimum number of bins, found by brute-force search over all assignments."""
    if not lengths:
        return len(loads)
    feasible_bins = (
        index for index, load in enumerate((*loads, 0)) if load + lengths[0] <= capacity
    )
    candidates = {
        tuple(sorted([*loads[:n], sum(loads[n : n + 1]) + lengths[0], *loads[n + 1 :]]))
        for n in feasible_bins
    }
    return min(
        fewest_bins(lengths[1:], capacity, candidate) for candidate in candidates
    )


def test_small_packings_match_brute_force_optimum():
    config = SearchConfig()
    for seed in range(150):
        rng = np.random.default_rng(seed)
        island = Island(rng.integers(15, 60, 9), 100, rng)
        solutions = (
            island.evolve(island.founders(), config.epochs * config.generations)[0]
            for _ in range(config.islands)
        )
        assert fewest_bins(island.lengths.tolist(), 100) in (
            best.max() + 1 for best in solutions
        )


def test_best_packing_migrates_along_island_ring(spark):
    lengths = generate_triplet_lengths(8)
    optimal = [index // 3 for index in range(24)]
    one_per_bin = list(range(24))
    rows = [
        (0, island, lengths, one_per_bin if island else optimal, None)
        for island in range(3)
    ]
    population_df, optimal_islands_by_epoch = (
        create_local_df(spark, rows, packing._POPULATION_SCHEMA),
        [],
    )
    for epoch in range(2):
        population_df = packing._run_epoch(
            population_df, epoch, 2, 1000, SearchConfig(generations=0)
        )
        optimal_islands_by_epoch.append(
            {row.island for row in population_df.filter("n_bins = 8").collect()}
        )
    assert optimal_islands_by_epoch == [{0, 1}, {0, 1, 2}]


def test_complementary_lengths_are_paired_with_multiple_pools(spark):
    lengths = np.random.default_rng(0).integers(1, 2048, 32_768)
    packed_df = pack_pieces(
        create_local_df(
            spark, zip(np.append(lengths, 2048 - lengths).tolist()), "length long"
        )
    )
    assert plain.count_sequences(collect_records(packed_df), 2048) == 32_768


def test_leftover_capacity_is_reused_across_pools(spark):
    lengths = np.random.default_rng(0).integers(1, 400, 6000).tolist()
    packed = collect_records(
        pack_pieces(
            create_local_df(spark, zip(lengths), "length long"),
            1000,
            SearchConfig(300, 1, 1),
        )
    )
    assert sorted(row["length"] for row in packed) == sorted(lengths)
    assert plain.count_sequences(packed, 1000) <= math.ceil(sum(lengths) / 1000) + 1


def test_duplicate_rows_are_distributed_across_pools_and_invalid_lengths_are_unassigned(
    spark,
):
    rows = (
        [(None, 3)] * 300
        + [(1, 7)] * 300
        + [(2, 10), (2, 10), (3, 0), (4, 11), (5, None)]
    )
    pieces_df = with_clashing_columns(
        create_local_df(spark, rows, "doc_id long, length int"), "pool", "row", "offset"
    )
    packed = collect_records(
        pack_pieces(pieces_df, 10, SearchConfig(pool_pieces=200, islands=2, epochs=2))
    )
    assert sorted_tuples(
        (row["doc_id"], row["length"]) for row in packed
    ) == sorted_tuples(rows)
    assert {(row["pool"], row["row"], row["a.b"]) for row in packed} == {("mine",) * 3}
    assert {row["doc_id"] for row in packed if row["sequence_id"] is None} == {3, 4, 5}
    assert (
        plain.count_sequences(
            [row for row in packed if row["sequence_id"] is not None], 10
        )
        == 302
    )


def test_assembled_sequences_preserve_all_pieces(spark):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, " a" * 15, " a" * 16, " a" * 31, generate_text(0, 3000)]
        ),
        (3, "one"),
        (None, "no id"),
    ]
    pieces_df = tokenize_pieces(
        with_clashing_columns(documents(spark, rows), "ids", "length"), max_tokens=16
    )
    expected = [piece for row in rows for piece in plain.pieces(*row, 16)]
    assert sorted_tuples(pieces_df.collect()) == sorted_tuples(expected)
    sequences = assemble_sequences(pack_pieces(pieces_df, 16)).collect()
    assert all(
        len(sequence.ids) == 4 * sequence.n_tokens <= 64 for sequence in sequences
    )
    recovered = (
        (
            piece.doc_id,
            piece.piece,
            sequence.ids[4 * piece.offset : 4 * (piece.offset + piece.length)],
        )
        for sequence in sequences
        for piece in sequence.pieces
    )
    assert sorted_tuples(recovered) == sorted_tuples(
        (doc_id, piece, ids) for doc_id, piece, _, _, ids in expected
    )


def test_empty_table(spark):
    assert packing_plan(documents(spark, [])).count() == 0


def test_full_table_packing_reaches_lower_bound(spark, data_dir):
    expected = plain.checksummed_pieces(
        {
            row["doc_id"]: row["text"]
            for row in read_table_records(data_dir, "documents")
        }
    )
    packed = plans.packed_documents(spark, data_dir).collect()
    assert sorted(row[:5] for row in packed) == sorted(expected)
    assert plain.count_sequences(packed, 2048) == math.ceil(
        sum(piece[3] for piece in expected) / 2048
    )
