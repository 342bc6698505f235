"""Lossless round-trip tests for grammar-compressed token files. All texts are synthetic."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from almoner.llm import plans, token_store
from almoner.llm.grammar import compress
from almoner.llm.token_store import TokenStore, open_shard, write_token_store
from almoner.operators.bounded import create_local_df
from tests.llm import plain
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sorted_tuples,
    with_clashing_columns,
)
from tests.support import read_table_records

ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *((100 - seed, generate_text(seed, 150)) for seed in range(60)),
    *[(7, "a repeated row <|endoftext|>")] * 2,
    (None, "no id"),
    (-(2**63), "the smallest id"),
    (20, generate_text(99, 60_000)),
]


def reference_token_ids(text):
    return [
        *plain.load_tokenizer("word_bpe_49k.json")
        .encode(text or "", add_special_tokens=False)
        .ids,
        2,
    ]


def unpack_token_ids(ids):
    return np.frombuffer(ids, "<u4").tolist()


def reference_expansion(grammar, symbol):
    if symbol < len(grammar.terminals):
        return [grammar.terminals[symbol]]
    left, right = grammar.rules[symbol - len(grammar.terminals)].tolist()
    return reference_expansion(grammar, left) + reference_expansion(grammar, right)


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    docs_df = with_clashing_columns(documents(spark, ROWS), "start", "ids").coalesce(2)
    return write_token_store(
        docs_df, str(tmp_path_factory.mktemp("with space")), shard_tokens=2000
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.sampled_from([[0], [0] * 7, [5], [70_000, 5], [1, 2, 3, 4]]),
        min_size=1,
        max_size=80,
    ),
    st.data(),
)
def test_any_slice_round_trips_and_every_rule_meets_min_count(phrases, data):
    ids = np.concatenate(phrases).astype("<u4")
    grammar, symbols = compress(ids, min_count=2)
    expansions = [
        reference_expansion(grammar, symbol) for symbol in range(len(grammar.lengths))
    ]
    assert [token for symbol in symbols for token in expansions[symbol]] == ids.tolist()
    assert list(map(len, expansions)) == grammar.lengths.tolist()

    usage_counts = np.bincount(symbols, minlength=len(expansions))
    for symbol in reversed(range(len(grammar.terminals), len(expansions))):
        assert usage_counts[symbol] >= 2
        np.add.at(
            usage_counts,
            grammar.rules[symbol - len(grammar.terminals)],
            usage_counts[symbol],
        )
    start, end = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert grammar.expand(symbols, start, end).tolist() == ids[start:end].tolist()


def test_more_frequent_overlapping_pair_is_replaced_first():
    grammar, _ = compress(
        np.array(
            [[0, 1, 2, 10 + n] if n < 5 else [1, 2, 10 + n, 30 + n] for n in range(9)]
        ).ravel()
    )
    assert [
        reference_expansion(grammar, len(grammar.terminals) + rule) for rule in range(2)
    ] == [[1, 2], [0, 1, 2]]


@pytest.mark.parametrize(
    "passage",
    [1, 1000, 40_000],
    ids=["a run", "a passage", "too many ids for short symbols"],
)
def test_repetitive_input_compresses_to_few_symbols(passage):
    ids = np.tile(np.arange(passage, dtype="<u4"), 400_000 // passage)
    grammar, symbols = compress(ids)
    assert len(symbols) < 40 and symbols.itemsize == (4 if passage > 2**15 else 2)
    assert np.array_equal(grammar.expand(symbols, 0, len(ids)), ids)


def test_documents_round_trip_in_doc_id_order(stored):
    actual = sorted(stored.documents().collect(), key=lambda row: row.start)
    assert sorted_tuples(
        (row.doc_id, unpack_token_ids(row.ids)) for row in actual
    ) == sorted_tuples((doc_id, reference_token_ids(text)) for doc_id, text in ROWS)
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(doc_id for doc_id, _ in ROWS if doc_id is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]


def test_shards_are_size_bounded_and_compress_below_two_bytes_per_token(stored):
    shards = sorted(stored.shards().collect(), key=lambda shard: shard.n_tokens)
    assert len(shards) > len({shard.file for shard in shards}) > 1
    assert shards[-2].n_tokens < 3000 and shards[-1].n_bytes < 1.2 * shards[-1].n_tokens


def test_reads_spans_across_document_shard_and_file_boundaries(
    spark, stored, monkeypatch
):
    monkeypatch.setattr(token_store, "_TOKENS_PER_BUCKET", 1500)
    stream = unpack_token_ids(
        b"".join(row.ids for row in stored.documents().orderBy("start").collect())
    )
    rng, total_tokens = random.Random(0), len(stream)
    valid_spans = [
        (rng.randrange(total_tokens), rng.choice([1, 50, 5000])) for _ in range(60)
    ]
    valid_spans += [
        (-3, 10),
        (total_tokens - 2, 10),
        (0, total_tokens),
        (0, total_tokens),
    ]
    invalid_spans = [(total_tokens, 5), (5, 0), (5, -1), (-9, 3), (None, 1), (1, None)]
    actual = stored.spans(
        create_local_df(spark, valid_spans + invalid_spans, "start long, length int")
    ).collect()
    assert sorted(
        (row.start, row.length, unpack_token_ids(row.ids)) for row in actual
    ) == [
        (start, length, stream[max(start, 0) : start + length])
        for start, length in sorted(set(valid_spans))
    ]


def test_reads_only_requested_symbols_and_ignores_orphan_files(spark, tmp_path):
    text = generate_text(5, 20_000)
    [entry] = (
        write_token_store(documents(spark, [(1, text)]), str(tmp_path))
        .shards()
        .collect()
    )
    (tmp_path / "part-000000-lost.tokens").write_bytes(
        (tmp_path / entry.file).read_bytes()[:-1000]
    )
    assert TokenStore(spark, str(tmp_path)).documents().count() == 1
    with open_shard(str(tmp_path), "part-000000-lost.tokens", 0) as shard:
        assert shard.read(9000, 9100).tolist() == reference_token_ids(text)[9000:9100]
        with pytest.raises(ValueError, match="cut short"):
            shard.read(0, entry.n_tokens)
    with pytest.raises(ValueError, match="no token shard"), open_shard(
        str(tmp_path), entry.file, 1
    ):
        pass


def test_empty_input_produces_empty_store(spark, tmp_path):
    empty_store = write_token_store(documents(spark, []), str(tmp_path))
    assert (
        empty_store.documents().count()
        == empty_store.spans(
            create_local_df(spark, [(0, 1)], "start long, length int")
        ).count()
        == 0
    )


def test_round_trip_query_matches_reference_tokenizer(spark, small_data_dir):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in read_table_records(small_data_dir, "documents")
    }
    encoded = [
        np.array(reference_token_ids(texts[doc_id]), "<u4") for doc_id in sorted(texts)
    ]
    offsets = [0, *accumulate(map(len, encoded))]
    assert sorted(plans.token_store_round_trip(spark, small_data_dir).collect()) == [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for doc_id, start, ids in zip(sorted(texts), offsets, encoded)
    ]
