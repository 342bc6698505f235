"""Test shard table balance, stability under resharding, and shard assignment."""

from collections import Counter
from itertools import cycle

import pytest
import xxhash

from almoner.llm import plans
from almoner.llm.sharding import ShardTable, assign_shards, planned_moves, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sorted_tuples,
    with_clashing_columns,
)
from tests.support import get_physical_plan, read_table_records


def test_table_matches_round_robin_over_full_preference_lists():
    table = ShardTable.even(7, slots=101)
    expected = {}
    preferences = enumerate(map(table.preference, range(7)))
    preference_lists = {
        shard: [(offset + n * step) % 101 for n in range(101)]
        for shard, (offset, step) in preferences
    }
    assert all(sorted(slots) == list(range(101)) for slots in preference_lists.values())
    for shard, _ in zip(cycle(preference_lists), range(101)):
        expected[
            next(slot for slot in preference_lists[shard] if slot not in expected)
        ] = shard
    assert table.owners() == [expected[slot] for slot in range(101)]


def test_slots_are_distributed_evenly_or_by_weight():
    assert set(Counter(ShardTable.even(64).owners()).values()) == {1024, 1025}
    slot_counts = Counter(ShardTable({3: 1, 8: 2, 9: 0.5}).owners())
    assert [slot_counts[shard] for shard in (3, 8, 9)] == pytest.approx(
        [65537 * weight / 7 for weight in (2, 4, 1)], abs=1
    )


@pytest.mark.parametrize(
    "weights, slots",
    [({}, 7), ({0: 0}, 7), ({0: 1}, 9), (dict.fromkeys(range(9), 1), 7)],
)
def test_rejects_invalid_weights_or_slot_counts(weights, slots):
    with pytest.raises(ValueError):
        ShardTable(weights, slots)


def test_adding_shard_causes_near_minimal_data_movement(spark):
    moves = planned_moves(
        spark.range(42_000), ShardTable.even(20), ShardTable.even(21), "id"
    ).collect()
    assert sum(move.n_rows for move in moves if move.new_shard == 20) == pytest.approx(
        2000, rel=0.1
    )
    assert sum(move.n_rows for move in moves if move.new_shard != 20) < 420


def test_shard_assignment_avoids_shuffle_and_ignores_key_type(spark):
    table = ShardTable.even(5, slots=101)
    ids_df = spark.range(500)
    assigned_df = assign_shards(ids_df, table, "id")
    assert "BroadcastHashJoin" in get_physical_plan(
        assigned_df
    ) and "Exchange hashpartitioning" not in get_physical_plan(assigned_df)
    assert {(row.slot, row.shard) for row in assigned_df.collect()} <= set(
        enumerate(table.owners())
    )
    assert (
        assign_shards(ids_df.selectExpr("int(id)"), table, "id").collect()
        == assigned_df.collect()
    )


def test_round_trip_preserves_edge_case_rows(spark, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 100_000)]),
        (None, "a"),
        (None, "b"),
        (3, "one"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows), "shard", "slot")
    table = ShardTable.even(3)
    written = write_shards(docs_df, str(tmp_path / "shards"), table).collect()
    assert sorted_tuples((row.doc_id, row.text) for row in written) == sorted_tuples(
        rows
    )
    assert len({(row.doc_id, row.shard) for row in written}) == len(
        {doc_id for doc_id, _ in rows}
    )
    assert sorted(path.name for path in (tmp_path / "shards").glob("shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    assert write_shards(docs_df.limit(0), str(tmp_path / "none"), table).count() == 0


def reference_slot(table, key):
    """Compute a key's slot as Spark does: chain XXH64 from seed 42 over the 4-byte table seed, then the key string."""
    seed_hash = xxhash.xxh64_intdigest(table.seed.to_bytes(4, "little"), 42)
    return (
        int.from_bytes(xxhash.xxh64_digest(str(key).encode(), seed_hash), signed=True)
        % table.slots
    )


def test_full_table_matches_reference(spark, data_dir):
    rows = plans.sharded_documents(spark, data_dir).collect()
    shard_by_slot = ShardTable.even(plans.SHARDS).owners()
    assert sorted(row.doc_id for row in rows) == sorted(
        row["doc_id"] for row in read_table_records(data_dir, "documents")
    )
    assert all(
        row.slot == reference_slot(ShardTable.even(plans.SHARDS), row.doc_id)
        for row in rows
    )
    assert (
        all(shard_by_slot[row.slot] == row.shard for row in rows)
        and len({row.shard for row in rows}) == plans.SHARDS
    )
