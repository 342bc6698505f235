"""Test winnowing-based decontamination against a brute-force lookup of every window."""

import pytest
from pyspark.sql import functions as F

from almoner.llm import decontamination, plans
from almoner.llm.decontamination import drop_contaminated, find_contamination, winnow
from almoner.llm.expressions import bind
from almoner.operators.bounded import create_local_df
from almoner.session import store
from tests.llm import plain
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sorted_tuples,
    with_clashing_columns,
    disable_broadcast_joins,
)
from tests.support import apply_column_function, read_table_records


def benchmark_df(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


def assert_finds_every_window(spark, texts, items, width=10, gram_words=5):
    find_overlap = plain.make_overlap_finder(items, width)
    rows = find_contamination(
        documents(spark, enumerate(texts)),
        benchmark_df(spark, items),
        width,
        gram_words,
    ).collect()
    assert (
        len(rows) == len(texts)
        and any(row.spans for row in rows)
        and not all(row.spans for row in rows)
    )
    for row in rows:
        expected_positions, expected_ids = find_overlap(texts[row.doc_id])
        assert row.n_words == len(plain.tokenize_for_overlap(texts[row.doc_id]))
        assert [
            position for span in row.spans for position in range(span.start, span.end)
        ] == sorted(expected_positions)
        assert all(
            prev_span.end < next_span.start
            for prev_span, next_span in zip(row.spans, row.spans[1:])
        )
        assert row.item_ids == sorted(expected_ids)


def test_fingerprints_cover_every_window_once_and_are_sparse(spark):
    [runs] = apply_column_function(
        spark,
        lambda text: bind(F.split(text, " "), lambda words: winnow(words, 10)),
        [generate_text(0, 2009)],
    )
    assert [
        start for run in runs for start in range(run["first"], run["last"] + 1)
    ] == list(range(2000))
    assert len(runs) == pytest.approx(2000 * 2 / 7, rel=0.15)


@pytest.mark.parametrize("width, gram_words", [(10, 5), (10, 1), (8, 20)])
def test_handles_hash_ties_in_repetitive_texts(spark, width, gram_words):
    items = [
        (item_id, generate_text(-item_id, 10 + item_id, vocabulary=2))
        for item_id in range(1, 6)
    ]
    texts = [generate_text(seed, seed, vocabulary=2) for seed in range(100)]
    assert_finds_every_window(
        spark, [*texts, "ba " * 40], [*items, (9, "ba " * 12)], width, gram_words
    )


def test_handles_short_items_and_edge_cases_without_broadcast_joins(spark):
    item = generate_text(1, 30)
    words = item.split()
    items = [
        (1, item),
        (1, item),
        (10, item),
        (2, "ONE"),
        (3, "same, line"),
        (4, None),
        (5, "?!"),
        (None, "nul byte"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(words[:9]),
        " ".join(words[-10:]),
        "; ".join(words[3:20]).upper(),
        f"{item} {generate_text(2, 100_000)} {item}",
    ]
    with disable_broadcast_joins(spark):
        assert_finds_every_window(spark, texts, items)


def test_shared_instruction_does_not_cause_join_explosion(spark, monkeypatch):
    instruction = generate_text(1, 10)
    joined_dfs = []
    original_join = decontamination.join_evenly
    monkeypatch.setattr(
        decontamination,
        "join_evenly",
        lambda *args: joined_dfs.append(original_join(*args)) or joined_dfs[-1],
    )
    items = [(item_id, f"{instruction} item{item_id}") for item_id in range(500)]
    assert_finds_every_window(spark, [f"{instruction} and " * 400, "clean"], items)
    assert max(df.count() for df in joined_dfs) < 5000


def test_prefilters_fingerprints_before_shuffle_for_large_benchmark(spark, monkeypatch):
    stored_dfs = {}
    monkeypatch.setattr(
        decontamination,
        "store",
        lambda df, purpose: stored_dfs.setdefault(purpose, store(df, purpose)),
    )
    with disable_broadcast_joins(spark):
        assert_finds_every_window(
            spark,
            [
                generate_text(2, 20_000),
                f"{generate_text(3, 5000)} {generate_text(1, 12)}",
            ],
            [(1, generate_text(1, 12))],
        )
    assert stored_dfs["likely-runs"].count() < 10


def test_drop_contaminated_matches_on_both_id_and_text(spark):
    contaminated_text = generate_text(1, 12)
    clean_text = generate_text(2, 12)
    rows = [
        (1, clean_text),
        (1, clean_text),
        (None, clean_text),
        (2, None),
        (1, contaminated_text),
        (None, contaminated_text),
        (None, contaminated_text),
    ]
    docs_df = with_clashing_columns(
        documents(spark, rows), "hits", "spans", "text_hash", "listed_hash"
    )
    clean_df = drop_contaminated(
        docs_df,
        with_clashing_columns(
            benchmark_df(spark, [(1, contaminated_text)]), "passage", "doc_id"
        ),
    )
    assert clean_df.dtypes == docs_df.dtypes and sorted_tuples(
        clean_df.collect()
    ) == sorted_tuples(docs_df.collect()[:4])


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark_df(spark, [(1, "a b")])
        ).count()
        == 0
    )
    [row] = find_contamination(
        documents(spark, [(1, "a b")]), benchmark_df(spark, [])
    ).collect()
    assert (row.n_words, row.spans, row.item_ids) == (2, [], [])


def test_benchmark_overlap_query_matches_reference(spark, data_dir):
    find_overlap = plain.make_overlap_finder(
        (row["item_id"], row["text"])
        for row in read_table_records(data_dir, "benchmark")
    )
    expected = []
    for row in read_table_records(data_dir, "documents"):
        (positions, item_ids), words = find_overlap(
            row["text"]
        ), plain.tokenize_for_overlap(row["text"])
        expected.append(
            (
                row["doc_id"],
                len(words),
                len(positions),
                len(item_ids),
                plain.hash_item_ids(item_ids),
                bool(positions),
            )
        )
    assert sorted(plans.benchmark_overlap(spark, data_dir).collect()) == sorted(
        expected
    )
    assert any(row[-1] for row in expected)
