"""Near-duplicate document detection and removal using SimHash."""

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh64_digest

from almoner.llm.components import find_connected_components
from almoner.llm.expressions import null_to_empty
from almoner.llm.frames import (
    join_documents,
    salted_left_join,
    unique_column_name,
    text_hash,
    with_group_aggregates,
)
from almoner.llm.pigeonhole import BITS, find_hamming_links
from almoner.session import store

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Matches a chunk of whole words, short enough that its per-bit counts fit in a uint16.
_TEXT_CHUNK = re.compile(rb"(?s).{1,100000}\S*")


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed SimHash of UTF-8 text. A bit is set if it is set in more than half of the shingle hashes."""
    bit_counts, num_shingles, words = np.zeros(BITS, np.int64), 0, []
    for chunk in _TEXT_CHUNK.finditer(text):
        words = (
            words[max(len(words) - shingle_words + 1, 0) :] + chunk[0].lower().split()
        )
        shingles = map(
            b" ".join, zip(*(words[start:] for start in range(shingle_words)))
        )
        hashes = np.frombuffer(
            b"".join(map(xxh64_digest, shingles, repeat(HASH_SEED))), np.uint8
        )
        bits = np.unpackbits(hashes).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    if words and not num_shingles:
        return int.from_bytes(xxh64_digest(b" ".join(words), HASH_SEED), signed=True)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def fingerprint_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and a signed 64-bit ``fingerprint`` for every row, without a shuffle.

    Every shingle of the full text is hashed with XXH64 and weighted by its frequency, ignoring ASCII case.
    Text shorter than ``shingle_words`` is treated as one shingle, and null or blank text has fingerprint 0.
    """
    texts = docs.select(
        "doc_id", text_hash(), null_to_empty(F.col("text")).cast("binary").alias("text")
    )

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = pa.array(
                (simhash(text.as_py(), shingle_words) for text in batch["text"]),
                pa.int64(),
            )
            yield batch.drop_columns("text").append_column("fingerprint", fingerprints)

    return texts.mapInArrow(
        fingerprint_batches,
        StructType([*texts.schema.fields[:-1], StructField("fingerprint", LongType())]),
    )


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's fingerprint, plus the id and text hash of its group's canonical document as ``first``."""
    fingerprints = store(fingerprint_documents(docs, shingle_words), "fingerprints")
    distinct_fingerprints = store(
        fingerprints.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    components = find_connected_components(
        find_hamming_links(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    doc_key_cols = ["doc_id", "text_hash"]
    with_roots = salted_left_join(
        fingerprints, components, ["fingerprint"], doc_key_cols
    )
    with_roots = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    canonical_doc = F.min(
        F.struct(F.col("doc_id").isNull().alias("unnamed"), *doc_key_cols)
    )
    return with_group_aggregates(
        with_roots, ["root"], doc_key_cols, first=canonical_doc
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked when the Hamming distance between their fingerprints is at most ``max_distance``.
    ``component_id`` is the smallest id in the connected component, and is null only if all its ids are null.
    Null and empty texts are linked like any other, duplicate rows are all returned, and other columns are
    ignored. Fingerprints are deduplicated before the search, so exact duplicates add no candidate pairs.
    Long text is never truncated, and empty input returns an empty DataFrame.
    """
    grouped = _group_by_fingerprint(docs, shingle_words, max_distance)
    return grouped.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Exactly one row of each group, with all its columns: that with the smallest id, null ids last.

    Equal ids are ordered by the hash of their text. Of rows equal in id and text, any one stays.
    """
    is_canonical = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (
        F.col("text_hash") == F.col("first.text_hash")
    )
    grouped = _group_by_fingerprint(docs, shingle_words, max_distance)
    key_counts = grouped.groupBy(
        "doc_id", "text_hash", is_canonical.alias("stays")
    ).count()
    duplicate_keys = store(
        key_counts.filter(~F.col("stays") | (F.col("count") > 1)).drop("count"),
        "duplicates",
    )
    unique_docs = join_documents(docs, duplicate_keys.drop("stays"), "left_anti")
    repeated_canonical_keys = duplicate_keys.filter("stays").drop("stays")
    if repeated_canonical_keys.isEmpty():
        return unique_docs
    row_col = unique_column_name(docs, "document")
    deduplicated = (
        join_documents(docs, repeated_canonical_keys, "left_semi")
        .groupBy("doc_id", "text")
        .agg(F.first(F.struct("*")).alias(row_col))
    )
    return unique_docs.union(deduplicated.select(f"{row_col}.*"))
