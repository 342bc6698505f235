"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from almoner.llm.encoders import (
    TOKEN_ID_DTYPE,
    BroadcastEncoder,
    chunk_batches,
    resolve_tokenizer_path,
)
from almoner.llm.expressions import null_to_empty

SEQUENCE_TOKENS = 2048
DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_offsets: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    """Split each document starting from its end, so that only its first piece can be shorter than ``max_tokens``."""
    lengths = np.diff(doc_offsets)
    piece_counts = -(-lengths // max_tokens)
    doc_index = np.repeat(np.arange(len(lengths)), piece_counts)
    piece_index = (
        np.arange(len(doc_index)) - (np.cumsum(piece_counts) - piece_counts)[doc_index]
    )
    end = lengths[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * max_tokens
    start = np.maximum(end - max_tokens, 0)
    byte_offsets = (
        np.append(doc_offsets[doc_index] + start, len(token_ids))
        * TOKEN_ID_DTYPE.itemsize
    )
    packed_ids = pa.Array.from_buffers(
        pa.large_binary(),
        len(doc_index),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)],
    )
    columns = [
        doc_ids.take(doc_index),
        piece_index.astype(np.int32),
        start,
        end - start,
        packed_ids.cast(pa.binary()),
    ]
    return pa.record_batch(columns, names=["doc_id", "piece", "start", "length", "ids"])


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    max_tokens: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of ``max_tokens``; only the first can be shorter.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (packed little-endian uint32). Null or empty text produces one piece containing only ``end_id``.
    Duplicate rows and rows with null ids are all encoded, and other columns are ignored. The
    tokenizer file, loaded from ``TOKENIZER_DIR`` by default, is broadcast to the executors.
    """
    if max_tokens < 1:
        raise ValueError("a piece must hold at least one token")
    broadcast_encoder = BroadcastEncoder(
        docs.sparkSession, resolve_tokenizer_path(tokenizer_file, DEFAULT_TOKENIZER)
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            yield _split_into_pieces(
                chunk["doc_id"],
                *broadcast_encoder.get().encode_ended(chunk["text"], end_id),
                max_tokens
            )

    texts = docs.select("doc_id", null_to_empty(F.col("text")).alias("text"))
    piece_schema = StructType.fromDDL("piece int, start long, length long, ids binary")
    return texts.mapInArrow(
        tokenize_batches, StructType([texts.schema[0], *piece_schema])
    )
