"""Test token alignment against a brute-force comparison of all A/B token pairs. All texts are synthetic."""

import hashlib
import struct
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from almoner.llm import plans
from almoner.llm.alignment import (
    align_tokens,
    coalesce,
    count_links,
    explode_groups,
    score_links,
)
from tests.llm import plain
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sorted_tuples,
    with_clashing_columns,
)
from tests.support import get_physical_plan, read_table_records

PRINTABLE_BYTES = [
    code for code in range(256) if chr(code).isprintable() and code != ord(" ")
]
CHAR_TO_BYTE = {chr(code): code for code in PRINTABLE_BYTES}
CHAR_TO_BYTE |= {
    chr(256 + i): code
    for i, code in enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)))
}

TEXTS = [
    *EDGE_CASE_TEXTS,
    "a <|endoftext|> <s> b",
    "a real \u2581 mark",
    "   indented\n\n  code();\r\n",
    "12345 語語 <0x41>",
]
ROWS = [*enumerate(TEXTS), (3, "one"), (3, "another"), (None, generate_text(1, 40))]


def spans(ids, token_bytes):
    return [
        (token, *span)
        for token, span in zip(ids, pairwise([0, *accumulate(map(len, token_bytes))]))
    ]


def reference_tokens(text):
    """Return the ``(id, start, end)`` token spans for tokenizers A and B."""
    model = plain.load_sentencepiece_model()
    a = plain.load_tokenizer(specials_as_text=True).encode(
        f" {text}", add_special_tokens=False
    )
    a_bytes = [bytes(map(CHAR_TO_BYTE.get, token)) for token in a.tokens]
    b_ids = model.encode(text or "")
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if model.is_byte(token)
            else piece.replace("\u2581", " ").encode()
        )
        for token, piece in zip(b_ids, model.id_to_piece(b_ids))
    ]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return [], []
    return spans(a.ids, a_bytes), spans(b_ids, b_bytes)


def reference_groups(a, b):
    shared_boundaries = {end for *_, end in a} & {end for *_, end in b}
    groups = defaultdict(lambda: ([], []))
    for side, tokens in enumerate((a, b)):
        group_index = 0
        for token, _, end in tokens:
            groups[group_index][side].append(token)
            group_index += end in shared_boundaries
    return list(groups.values())


def serialize_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def reference_scores(links_per_row):
    counts = Counter(link for links in links_per_row for link in links)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return [
        (
            sum(counts[link] == max_counts[link[1]] for link in links),
            sum(counts[link] for link in links),
        )
        for links in links_per_row
    ]


@given(st.sets(st.integers(1, 19)), st.sets(st.integers(1, 19)))
def test_coalesce_finds_shared_boundaries_and_all_overlaps(a_boundaries, b_boundaries):
    a_ends = sorted({*a_boundaries, 20})
    b_ends = sorted({*b_boundaries, 20})
    group_ids, overlap_a, overlap_b = coalesce(np.array(a_ends), np.array(b_ends))
    assert group_ids.tolist() == [
        sum(boundary < end for boundary in a_boundaries & b_boundaries)
        for end in a_ends + b_ends
    ]
    assert list(zip(overlap_a, overlap_b)) == [
        (i, j)
        for i, (a_start, a_end) in enumerate(pairwise([0, *a_ends]))
        for j, (b_start, b_end) in enumerate(pairwise([0, *b_ends]))
        if a_start < b_end and b_start < a_end
    ]


@pytest.mark.parametrize(
    "link, linked, pairs_per_pass",
    [
        ("end", lambda a, b: a[2] == b[2], 10**6),
        ("overlap", lambda a, b: a[1] < b[2] and b[1] < a[2], 90),
    ],
    ids=["ending together", "overlapping, in several passes"],
)
def test_alignment_and_scores_match_brute_force_on_edge_cases(
    spark, link, linked, pairs_per_pass
):
    tokens = [reference_tokens(text) for _, text in ROWS]
    links = [[(x[0], y[0]) for x in a for y in b if linked(x, y)] for a, b in tokens]
    expected = [
        (
            doc_id,
            len(a),
            len(b),
            len(reference_groups(a, b)),
            len(doc_links),
            serialize_groups(reference_groups(a, b)),
        )
        for (doc_id, _), (a, b), doc_links in zip(ROWS, tokens, links)
    ]
    aligned_df = align_tokens(
        with_clashing_columns(documents(spark, ROWS), "links", "n_a").coalesce(2),
        link=link,
    )
    assert "Exchange" not in get_physical_plan(aligned_df)
    aligned_df = aligned_df.cache()
    actual = [
        (*row[:-1], list(struct.iter_unpack("<2I", row.links)))
        for row in aligned_df.collect()
    ]
    assert sorted_tuples(actual) == sorted_tuples(
        (*row, doc_links) for row, doc_links in zip(expected, links)
    )
    scored_rows = score_links(
        with_clashing_columns(aligned_df, "n_best", "count"), pairs_per_pass
    ).collect()
    scores = reference_scores(links)
    assert sorted_tuples(scored_rows) == sorted_tuples(
        (*row, "mine", "mine", *doc_scores) for row, doc_scores in zip(expected, scores)
    )


def test_aligns_long_text_without_truncation_and_explodes_groups(spark):
    text = generate_text(2, 40_000)
    groups = reference_groups(*reference_tokens(text))
    actual = (
        explode_groups(
            align_tokens(documents(spark, [(1, text), (2, None)]).coalesce(1))
        )
        .toArrow()
        .sort_by("group_no")
    )
    assert actual["group_no"].to_pylist() == list(range(len(groups)))
    assert list(zip(actual["a_ids"].to_pylist(), actual["b_ids"].to_pylist())) == groups


def test_count_links_marks_all_tied_pairs_as_best(spark):
    links = struct.pack("<10I", 1, 9, 2, 9, 1, 9, 2, 9, 3, 9)
    counts_df = count_links(spark.createDataFrame([(links,)], "links binary"))
    assert sorted(counts_df.collect()) == [
        (1, 9, 2, True),
        (2, 9, 2, True),
        (3, 9, 1, False),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no tokens"]
)
def test_corpus_without_links_has_zero_scores(spark, rows):
    scored_df = score_links(align_tokens(documents(spark, rows).coalesce(1)))
    assert sorted(scored_df.collect()) == [
        (doc_id, 0, 0, 0, 0, "", 0, 0) for doc_id, _ in rows
    ]


def test_rejects_unknown_link_rule(spark):
    with pytest.raises(ValueError, match="linked by"):
        align_tokens(documents(spark, []), link="start")


def test_token_alignments_query_matches_reference(spark, small_data_dir):
    docs = read_table_records(small_data_dir, "documents")
    tokens = [reference_tokens(doc["text"]) for doc in docs]
    groups = [reference_groups(*sides) for sides in tokens]
    scores = reference_scores(
        [[(a[-1], b[-1]) for a, b in doc_groups] for doc_groups in groups]
    )
    digests = [
        (
            hashlib.sha256(serialize_groups(doc_groups).encode()).hexdigest()
            if doc_groups
            else ""
        )
        for doc_groups in groups
    ]
    assert sorted_tuples(
        plans.token_alignments(spark, small_data_dir).collect()
    ) == sorted_tuples(
        (
            doc["doc_id"],
            len(a),
            len(b),
            len(doc_groups),
            len(doc_groups),
            *score,
            digest,
        )
        for doc, (a, b), doc_groups, score, digest in zip(
            docs, tokens, groups, scores, digests
        )
    )
