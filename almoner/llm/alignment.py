"""Align the tokens that two tokenizers produce for the same texts, for cross-tokenizer distillation.

Each token is a byte interval of its text. The tokens of both tokenizers are sorted by start offset and
merged into groups: a group ends where the next start offset reaches the running maximum end offset.
Within a group, each token overlaps the most recent token from the other tokenizer. Texts and tokens
are never shuffled; only each task's partial counts of id pairs are.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from almoner.functions.lookups import quoted_col
from almoner.llm.encoders import (
    BroadcastEncoder,
    CachedWordEncoder,
    to_binary_array,
    get_data_and_offsets,
    chunk_batches,
    resolve_tokenizer_path,
)
from almoner.llm.expressions import null_to_empty
from almoner.session import store

TOKENIZER_A = "byte_bpe_50k.json"
TOKENIZER_B = "piece_bpe_32k.model"
ENDING_TOGETHER, OVERLAPPING = "end", "overlap"
# At 17 bytes per id pair, this gives a 51 MB broadcast.
PAIRS_PER_PASS = 3_000_000

# Packs the A id in the low 32 bits and the B id in the high 32 bits: two little-endian uint32 values, A first.
_LINK_DTYPE = np.dtype("<u8")
_CHUNK_BYTES = 1 << 18
_LINKS_PER_BATCH = 1 << 20
# Separator after an id: before another id on the same side, before the B side, before the next group, or at the end.
_SEPARATORS = (",", "|", ";", "")
# Maps each score column to the column it sums over a document's links.
_SCORE_COLUMNS = {"n_best": "is_best", "count_sum": "count"}
_ALIGNMENT_SCHEMA = (
    "n_a long, n_b long, n_groups long, n_links long, groups string, links binary"
)


class _TokenBatch(NamedTuple):
    """The concatenated tokens of a batch of texts: token ids, end byte offsets, and each text's token range."""

    ids: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class TokenAlignment(NamedTuple):
    """The ``group`` of each A token followed by each B token, and the token indices of each overlapping pair."""

    group: np.ndarray
    overlap_a: np.ndarray
    overlap_b: np.ndarray


def coalesce(a_ends: np.ndarray, b_ends: np.ndarray) -> TokenAlignment:
    """Merge the overlapping intervals of two tokenizations of the same bytes, each given by its token end offsets."""
    ends = np.concatenate([a_ends, b_ends])
    starts = np.concatenate([np.append(0, side)[:-1] for side in (a_ends, b_ends)])
    is_b = np.arange(len(ends)) >= len(a_ends)
    order = np.lexsort((is_b, starts))
    running_max_end = np.maximum.accumulate(ends[order])
    is_group_start = starts[order] >= np.append(0, running_max_end)[:-1]
    group_ids = np.empty(len(ends), np.int64)
    group_ids[order] = np.cumsum(is_group_start) - 1
    overlap_positions = np.flatnonzero(~is_group_start)
    latest_b = np.cumsum(is_b[order])[overlap_positions] - 1
    return TokenAlignment(group_ids, overlap_positions - latest_b - 1, latest_b)


def _tokenize_lossless(
    encoders: list[CachedWordEncoder], texts: pa.Array
) -> Iterator[_TokenBatch]:
    """Yield each encoder's tokens, omitting those of texts that do not round-trip byte for byte in every encoder."""
    encodings = []
    is_lossless = np.ones(len(texts), bool)
    for encoder in encoders:
        ids, bounds = encoder.encode(texts)
        decoded_bytes, offsets = get_data_and_offsets(encoder.token_bytes.take(ids))
        round_trips = pc.equal(
            to_binary_array(decoded_bytes, offsets[bounds]),
            texts.cast(pa.large_binary()),
        )
        is_lossless &= round_trips.to_numpy(zero_copy_only=False)
        encodings.append((ids, np.diff(offsets), np.diff(bounds)))
    for ids, lengths, counts in encodings:
        token_mask = np.repeat(is_lossless, counts)
        yield _TokenBatch(
            ids[token_mask],
            np.cumsum(lengths[token_mask]),
            np.append(0, np.cumsum(counts * is_lossless)),
        )


def _format_groups(
    a: _TokenBatch, b: _TokenBatch, group_ids: np.ndarray, id_strings: pa.Array
) -> pa.Array:
    """Serialize each text's groups in the format ``a1,a2|b1;a3|b2,b3``."""
    is_last_a, is_last_b = (
        np.diff(side, append=-1) != 0 for side in np.split(group_ids, [len(a.ids)])
    )
    separators = np.concatenate(
        [is_last_a * _SEPARATORS.index("|"), is_last_b * _SEPARATORS.index(";")]
    )
    separators[len(a.ids) + b.bounds[b.bounds > 0] - 1] = _SEPARATORS.index("")
    lookup_indices = np.concatenate([a.ids, b.ids]) * len(_SEPARATORS) + separators
    serialized, offsets = get_data_and_offsets(
        id_strings.take(lookup_indices[np.argsort(group_ids, kind="stable")])
    )
    return (
        to_binary_array(serialized, offsets[a.bounds + b.bounds])
        .cast(pa.binary())
        .view(pa.string())
    )


def _align_batch(
    a: _TokenBatch, b: _TokenBatch, link: str, id_strings: pa.Array
) -> dict[str, pa.Array | np.ndarray]:
    group_ids, linked_a, linked_b = coalesce(a.ends, b.ends)
    if link == ENDING_TOGETHER:
        same_end_indices = np.flatnonzero(a.ends[linked_a] == b.ends[linked_b])
        linked_a = linked_a[same_end_indices]
        linked_b = linked_b[same_end_indices]
    links = a.ids[linked_a] | b.ids[linked_b].astype(_LINK_DTYPE) << 32
    link_bounds = np.searchsorted(linked_a, a.bounds)
    return {
        "n_a": np.diff(a.bounds),
        "n_b": np.diff(b.bounds),
        "n_groups": np.diff(np.append(0, group_ids[: len(a.ids)] + 1)[a.bounds]),
        "n_links": np.diff(link_bounds),
        "groups": _format_groups(a, b, group_ids, id_strings),
        "links": to_binary_array(links, link_bounds).cast(pa.binary()),
    }


def align_tokens(
    docs_df: DataFrame,
    tokenizer_a_file: str | None = None,
    tokenizer_b_file: str | None = None,
    link: str = ENDING_TOGETHER,
) -> DataFrame:
    """Encode each ``text``, prefixed with a space, with two byte-level or SentencePiece tokenizers and align them.

    Returns ``doc_id``, the counts ``n_a``, ``n_b``, ``n_groups`` and ``n_links``, the ``groups`` formatted
    as ``a1,a2|b1;a3|b2,b3``, and the ``links`` as little-endian 32-bit (A id, B id) pairs.
    Tokens are linked if they end at the same offset or, with ``link="overlap"``, if they share any byte.

    Special token strings are treated as plain text. A text that is null, empty or does not round-trip
    in either tokenizer has no tokens. Texts are never split, so memory use grows with text length.
    Duplicate rows and null ids each produce an output row, other columns are ignored, and empty
    input produces empty output.
    """
    if link not in (ENDING_TOGETHER, OVERLAPPING):
        raise ValueError(
            f"tokens are linked by {ENDING_TOGETHER!r} or {OVERLAPPING!r}, not {link!r}"
        )
    paths = resolve_tokenizer_path(
        tokenizer_a_file, TOKENIZER_A
    ), resolve_tokenizer_path(tokenizer_b_file, TOKENIZER_B)
    broadcast_encoders = [
        BroadcastEncoder(docs_df.sparkSession, path, specials_as_text=True)
        for path in paths
    ]

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_strings = None
        for chunk in chunk_batches(batches, _CHUNK_BYTES):
            encoders = [
                broadcast_encoder.get() for broadcast_encoder in broadcast_encoders
            ]
            id_strings = id_strings or _build_id_strings(
                max(len(encoder.token_bytes) for encoder in encoders)
            )
            a, b = _tokenize_lossless(encoders, chunk["text"])
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"]} | _align_batch(a, b, link, id_strings)
            )

    prefixed_text = null_to_empty(
        F.when(F.col("text") != "", F.concat(F.lit(" "), "text"))
    )
    texts_df = docs_df.select("doc_id", prefixed_text.alias("text"))
    return texts_df.mapInArrow(
        align_partition,
        StructType([texts_df.schema[0], *StructType.fromDDL(_ALIGNMENT_SCHEMA)]),
    )


def _build_id_strings(vocab_size: int) -> pa.Array:
    """Build a lookup table of every token id as a decimal string, once with each separator appended."""
    token_ids, separator_indices = np.divmod(
        np.arange(vocab_size * len(_SEPARATORS)), len(_SEPARATORS)
    )
    id_strings = pc.binary_join_element_wise(
        pa.array(token_ids).cast(pa.string()),
        pa.array(_SEPARATORS).take(separator_indices),
        "",
    )
    return id_strings.cast(pa.large_binary())


def explode_groups(aligned_df: DataFrame) -> DataFrame:
    """Return one row per alignment group, with ``doc_id``, a zero-based ``group_no``, ``a_ids`` and ``b_ids``."""
    exploded_groups = F.posexplode(F.split("groups", ";")).alias("group_no", "written")

    def parse_ids(part_number: int) -> Column:
        return F.split(
            F.split_part("written", F.lit("|"), F.lit(part_number)), ","
        ).cast("array<long>")

    groups_df = aligned_df.filter(F.col("groups") != "").select(
        "doc_id", exploded_groups
    )
    return groups_df.select(
        "doc_id", "group_no", parse_ids(1).alias("a_ids"), parse_ids(2).alias("b_ids")
    )


def _iter_link_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield size-limited chunks of rows, each with its flattened links and every row's offsets into them."""
    for chunk in chunk_batches(
        batches, _LINKS_PER_BATCH * _LINK_DTYPE.itemsize, "links"
    ):
        packed, bounds = get_data_and_offsets(chunk["links"])
        yield chunk, packed.view(_LINK_DTYPE).astype(
            np.int64
        ), bounds // _LINK_DTYPE.itemsize


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Return each linked ``a_id`` and ``b_id`` with its corpus-wide ``count`` and an ``is_best`` flag.

    ``is_best`` marks the most frequent pair for each B id, including ties. Each task pre-aggregates
    its links before the shuffle, so a very common pair does not become a hot key.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, links, _ in _iter_link_batches(batches):
            pairs, counts = np.unique(links, return_counts=True)
            yield pa.record_batch(
                {"a_id": pairs & 0xFFFFFFFF, "b_id": pairs >> 32, "count": counts}
            )

    partial_counts_df = aligned_df.select("links").mapInArrow(
        count_partition, "a_id long, b_id long, count long"
    )
    counts_df = store(
        partial_counts_df.groupBy("a_id", "b_id").agg(F.sum("count").alias("count")),
        "link-counts",
    )
    max_counts_df = counts_df.groupBy("b_id").agg(F.max("count").alias("highest"))
    is_best = F.col("count") == F.col("highest")
    return counts_df.join(max_counts_df, "b_id").select(
        "a_id", "b_id", "count", is_best.alias("is_best")
    )


def _add_scores(df: DataFrame, counts_df: DataFrame, keep_links: bool) -> DataFrame:
    """Add the contribution of the id pairs in ``counts_df``, which must be small enough to broadcast, to both scores."""
    counts_table = counts_df.select(
        (F.col("a_id") + F.shiftleft("b_id", 32)).alias("pair"), "count", "is_best"
    ).toArrow()
    broadcast_counts = df.sparkSession.sparkContext.broadcast(
        counts_table.combine_chunks()
    )
    schema = df.schema if keep_links else df.drop("links").schema

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = broadcast_counts.value
        for chunk, links, bounds in _iter_link_batches(batches):
            lookup_indices = pc.index_in(links, value_set=lookup["pair"])
            for score_col, source_col in _SCORE_COLUMNS.items():
                values = (
                    lookup[source_col]
                    .cast(pa.int64())
                    .take(lookup_indices)
                    .fill_null(0)
                    .to_numpy()
                )
                total = chunk[score_col].to_numpy() + np.diff(
                    np.append(0, np.cumsum(values))[bounds]
                )
                chunk = chunk.set_column(
                    chunk.schema.get_field_index(score_col), score_col, pa.array(total)
                )
            yield chunk.select(schema.names)

    return df.mapInArrow(score_partition, schema)


def score_links(
    aligned_df: DataFrame, pairs_per_pass: int = PAIRS_PER_PASS
) -> DataFrame:
    """Replace ``links`` with the frequency scores ``n_best`` and ``count_sum``.

    ``n_best`` is the number of a row's links that are the most frequent for their B id, and ``count_sum``
    is the sum of its links' corpus-wide counts. All rows are counted, including duplicates. Existing
    score columns are overwritten and other columns are preserved. Rows without links score zero.

    The counts are broadcast in hash buckets of about ``pairs_per_pass`` pairs, each costing one pass
    over the stored links. When two tokens end at the same offset, one is a suffix of the other, so the
    number of such pairs is roughly bounded by the vocabularies' size in bytes and a single pass is
    enough for a corpus of any size.
    """
    stored_df = store(aligned_df.drop(*_SCORE_COLUMNS), "links")
    zero = F.lit(0).cast("long")
    passthrough_struct = F.struct(
        *map(quoted_col, stored_df.drop("links").columns)
    ).alias("row")
    scored_df = stored_df.select(
        passthrough_struct, "links", *(zero.alias(name) for name in _SCORE_COLUMNS)
    )
    counts_df = store(count_links(stored_df), "ranked-links")
    num_passes = max(math.ceil(counts_df.count() / pairs_per_pass), 1)
    bucket = F.pmod(F.xxhash64("a_id", "b_id"), F.lit(num_passes))
    for bucket_id in range(1, num_passes):
        scored_df = store(
            _add_scores(
                scored_df, counts_df.filter(bucket == bucket_id), keep_links=True
            ),
            "scored-links",
        )
    return _add_scores(
        scored_df, counts_df.filter(bucket == 0), keep_links=False
    ).select("row.*", *_SCORE_COLUMNS)
