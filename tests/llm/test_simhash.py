"""Test SimHash fingerprints, Hamming search and connected components against brute-force references."""

import random
from itertools import combinations, product

import numpy as np
import pytest

from almoner.llm import pigeonhole, plans, simhash
from almoner.llm.components import find_connected_components
from almoner.operators.bounded import create_local_df
from tests.llm import plain
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sorted_tuples,
    with_clashing_columns,
    disable_broadcast_joins,
)
from tests.support import read_table_records


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def fingerprints_df(spark, values):
    return create_local_df(spark, ([value] for value in values), "fingerprint long")


def generate_fingerprints(seed):
    """Generate fingerprints by random walks of 1-4 bit flips per step; a third start with the upper 32 bits zeroed."""
    rng, values = random.Random(seed), set()
    for walk in range(120):
        value = rng.getrandbits(32 if walk % 3 == 0 else 64)
        for _ in range(8):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            values.add(to_signed_int64(value))
    return sorted(values | {0, -1, -(2**63), 2**63 - 1})


def test_fingerprints_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "A b c d",
        "a B c d",
        generate_text(1, 100),
        generate_text(2, 70_000, vocabulary=2),
    ]
    actual_df = simhash.fingerprint_documents(
        documents(spark, enumerate(texts))
    ).select("doc_id", "fingerprint")
    assert dict(actual_df.collect()) == {
        doc_id: to_signed_int64(plain.simhash(text))
        for doc_id, text in enumerate(texts)
    }


@pytest.mark.parametrize("partitions, max_distance", [(1, 2), (2, 2), (3, 2), (3, 5)])
def test_threshold_allocation_is_valid_and_minimizes_cost(partitions, max_distance):
    costs = (
        np.random.default_rng(0)
        .exponential(size=(50, partitions, max_distance + 2))
        .cumsum(axis=2)
    )
    thresholds, min_costs = pigeonhole.allocate_thresholds(costs)
    allocations = product(range(-1, max_distance + 1), repeat=partitions)
    valid_allocations = [
        allocation
        for allocation in allocations
        if sum(allocation) == max_distance - partitions + 1
    ]
    for cost_table, selected, min_cost in zip(costs, thresholds, min_costs):
        cost_by_allocation = {
            allocation: cost_table[range(partitions), np.add(allocation, 1)].sum()
            for allocation in valid_allocations
        }
        assert (
            cost_by_allocation[tuple(selected)]
            == pytest.approx(min(cost_by_allocation.values()))
            == min_cost
        )


def test_correlated_bits_share_a_partition_that_queries_skip(spark):
    rng = random.Random(0)
    correlated_bits = set(range(0, 63, 3))
    mask = sum(1 << bit for bit in correlated_bits)
    values = np.array(
        [
            to_signed_int64(rng.getrandbits(64) & ~mask | mask * (n % 2))
            for n in range(4000)
        ]
    )
    df = fingerprints_df(spark, values.tolist())
    count, correlations = pigeonhole.bit_correlations(df)
    groups = pigeonhole.group_bits(correlations, 3)
    assert (
        count == 4000
        and set(groups[0]) == correlated_bits
        and sorted(sum(groups, [])) == list(range(64))
    )
    costs = pigeonhole.CandidateEstimator.fit(df, groups, 2).costs(
        values, np.tile([2000, 1, 1], (4000, 1))
    )
    assert {
        tuple(row) for row in pigeonhole.allocate_thresholds(costs)[0].tolist()
    } == {(-1, 1, 0)}


def test_partition_count_decreases_with_corpus_size():
    assert [
        pigeonhole.choose_partition_count(10**power, 2) for power in (3, 7, 10, 13)
    ] == [3, 3, 2, 1]


@pytest.mark.parametrize(
    "partitions, max_distance", [(1, 2), (2, 2), (3, 2), (2, 3), (5, 2), (1, 0)]
)
def test_hamming_search_matches_brute_force_pairs(spark, partitions, max_distance):
    values = generate_fingerprints(partitions)
    edges_df = pigeonhole.find_hamming_links(
        fingerprints_df(spark, values), max_distance, partitions, crowd=len(values)
    )
    expected = plain.find_similar_pairs(
        {value: value for value in values}, max_distance
    )
    assert {tuple(sorted(edge)) for edge in edges_df.collect()} == set(expected)


@pytest.mark.parametrize("partitions, max_distance", [(3, 2), (2, 2), (2, 1), (4, 3)])
def test_oversized_buckets_preserve_connected_components(
    spark, partitions, max_distance
):
    values = generate_fingerprints(7)
    edges = pigeonhole.find_hamming_links(
        fingerprints_df(spark, values), max_distance, partitions, crowd=2
    ).collect()
    expected = plain.find_similar_pairs(
        {value: value for value in values}, max_distance
    )
    assert {tuple(sorted(edge)) for edge in edges} <= set(expected)
    assert plain.connected_components(values, edges) == plain.connected_components(
        values, expected
    )


def test_dense_cluster_produces_fewer_edges_than_similar_pairs(spark):
    values = [
        sum(1 << bit for bit in bits)
        for size in range(3)
        for bits in combinations(range(40), size)
    ]
    edges = pigeonhole.find_hamming_links(
        fingerprints_df(spark, values), 2, crowd=8
    ).collect()
    assert set(plain.connected_components(values, edges).values()) == {0}
    assert len(edges) < len(
        plain.find_similar_pairs({value: value for value in values}, 2)
    )


def test_connected_components_handle_long_path_star_and_degenerate_edges(spark):
    path = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((900, spoke) for spoke in range(500, 1000)),
        (2000, 2001),
        (2001, 2000),
    ]
    edges_df = create_local_df(
        spark, [*edges, (None, 5), (3000, 3000)], "left long, right long"
    )
    expected = plain.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(find_connected_components(edges_df).collect()) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_deduplicates_edge_case_rows_to_one_per_group(spark):
    first, second, third = (generate_text(seed, 60) for seed in range(3))
    rows = [
        (5, first),
        (5, first),
        (6, first.upper()),
        (None, first),
        (None, second),
        (7, None),
        (8, ""),
        (6, third),
    ]
    docs_df = with_clashing_columns(
        documents(spark, rows),
        "fingerprint",
        "text_hash",
        "listed_id",
        "document",
        "count",
    )
    with disable_broadcast_joins(spark):
        groups = (
            simhash.near_duplicate_groups(docs_df)
            .select("doc_id", "component_id")
            .collect()
        )
        deduplicated_df = simhash.drop_near_duplicates(docs_df)
        assert deduplicated_df.dtypes == docs_df.dtypes
        assert sorted_tuples(
            deduplicated_df.select("doc_id", "text").collect()
        ) == sorted_tuples(rows[n] for n in (0, 4, 5, 7))
    assert sorted_tuples(groups) == sorted_tuples(
        [(5, 5), (5, 5), (6, 5), (None, 5), (None, None), (7, 7), (8, 7), (6, 6)]
    )


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).count() == 0


def test_full_table_matches_reference(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_records(data_dir, "documents")
    }
    roots = plain.near_duplicate_roots(texts)
    expected = [
        (doc_id, f"{plain.simhash(text):016x}", roots[doc_id])
        for doc_id, text in texts.items()
    ]
    assert sorted(plans.near_duplicates(spark, data_dir).collect()) == sorted(expected)
    assert len(set(roots.values())) < len(texts)


def test_near_duplicate_grouping_is_transitive(spark):
    words = generate_text(0, 3150).split()
    texts = {start: " ".join(words[start : start + 3000]) for start in range(150)}
    roots = dict(
        simhash.near_duplicate_groups(documents(spark, texts.items()))
        .drop("fingerprint")
        .collect()
    )
    assert roots == plain.near_duplicate_roots(texts)
    assert any(
        (plain.simhash(texts[doc_id]) ^ plain.simhash(texts[root])).bit_count() > 2
        for doc_id, root in roots.items()
    )
