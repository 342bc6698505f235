"""Random-access storage for a corpus as a single stream of token ids in grammar-compressed binary files.

Each task tokenizes one ``doc_id`` range and writes one file of consecutive, independently compressed
*shards*. A Parquet manifest, written last, records each shard's position in its file and in the stream,
so orphan files from failed or retried tasks are never read. The shard format is (little-endian):

=========  ===========================================================================
header     ``REPAIR01``, then the bytes per symbol and four section counts, 8 bytes each
terminals  the distinct token ids, 4 bytes each
rules      two symbols per rule
lengths    the number of tokens each rule expands to, 4 bytes each
documents  per document: ``doc_id``, a not-null flag and the end token offset
index      the token offset of every 1,024th symbol, 8 bytes each
symbols    the compressed sequence
=========  ===========================================================================
"""

import struct
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.llm.encoders import (
    TOKEN_ID_DTYPE,
    BroadcastEncoder,
    to_binary_array,
    get_data_and_offsets,
    chunk_batches,
    resolve_tokenizer_path,
)
from almoner.llm.expressions import null_to_empty
from almoner.llm.frames import estimate_sort_partitions
from almoner.llm.grammar import MIN_COUNT, Grammar, compress
from almoner.operators.joins import join_evenly
from almoner.operators.ranking import running_total
from almoner.session import materialize, store
from almoner.sources.tables import resolve_file_system, qualify_path

DEFAULT_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SHARD_TOKENS = 1 << 21

_MAGIC = b"REPAIR01"
_HEADER_FORMAT = "<8s5Q"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("end", "<u4")])
_INDEX_ENTRY_DTYPE = np.dtype("<i8")
_SYMBOLS_PER_INDEX_ENTRY = 1024
_TOKENS_PER_TASK = 1 << 24
_TOKENS_PER_BUCKET = 1 << 21

_SHARD_STATS_SCHEMA = (
    "n_bytes long, n_docs long, n_tokens long, n_rules long, n_symbols long"
)
_WRITE_RESULT_SCHEMA = f"place long, file string, offset long, {_SHARD_STATS_SCHEMA}"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def _encode_shard(docs: pa.Table, min_count: int) -> tuple[bytes, dict[str, int]]:
    """Serialize a table of ``doc_id`` and ``ids`` as a shard, returning its bytes and its stats for the manifest."""
    data, byte_offsets = get_data_and_offsets(docs["ids"].combine_chunks())
    ids = data.view(TOKEN_ID_DTYPE)
    documents = np.empty(docs.num_rows, _DOCUMENT_DTYPE)
    documents["doc_id"], documents["has_id"] = (
        docs["doc_id"].fill_null(0),
        docs["doc_id"].is_valid(),
    )
    documents["end"] = byte_offsets[1:] // TOKEN_ID_DTYPE.itemsize
    (terminals, rules, lengths), symbols = compress(ids, min_count)
    seek_index = np.append(
        0, np.cumsum(lengths.take(symbols[:-1]), dtype=_INDEX_ENTRY_DTYPE)
    )[::_SYMBOLS_PER_INDEX_ENTRY]
    header = struct.pack(
        _HEADER_FORMAT,
        _MAGIC,
        symbols.itemsize,
        *map(len, (terminals, rules, documents, symbols)),
    )
    sections = (
        terminals,
        rules,
        lengths[len(terminals) :],
        documents,
        seek_index,
        symbols,
    )
    stats = {
        "n_docs": len(documents),
        "n_tokens": len(ids),
        "n_rules": len(rules),
        "n_symbols": len(symbols),
    }
    return header + b"".join(section.tobytes() for section in sections), stats


class Shard:
    """Reader for one shard of an open file. Rules and indexes are loaded eagerly; symbols are read on demand."""

    def __init__(self, file: pa.NativeFile, offset: int):
        file.seek(offset)
        self._file = file
        header = self._next(np.dtype(np.uint8), struct.calcsize(_HEADER_FORMAT))
        magic, symbol_bytes, num_terminals, num_rules, num_docs, self._symbols = (
            struct.unpack(_HEADER_FORMAT, header)
        )
        if magic != _MAGIC:
            raise ValueError(f"no token shard begins at byte {offset}")
        self._symbol_type = np.dtype(f"<u{symbol_bytes}")
        terminals = self._next(TOKEN_ID_DTYPE, num_terminals)
        rules = self._next(self._symbol_type, 2 * num_rules).reshape(-1, 2)
        self.grammar = Grammar(
            terminals,
            rules,
            np.append(np.ones_like(terminals), self._next(TOKEN_ID_DTYPE, num_rules)),
        )
        self.documents = self._next(_DOCUMENT_DTYPE, num_docs)
        self._marks = self._next(
            _INDEX_ENTRY_DTYPE, -(-self._symbols // _SYMBOLS_PER_INDEX_ENTRY)
        )
        self._symbols_at = file.tell()

    def _next(self, dtype: np.dtype, count: int) -> np.ndarray:
        content = self._file.read(count * dtype.itemsize)
        if len(content) < count * dtype.itemsize:
            raise ValueError("a token shard is cut short")
        return np.frombuffer(content, dtype)

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in the range ``[start, end)`` of this shard."""
        start_entry = int(np.searchsorted(self._marks, start, "right")) - 1
        end_entry = np.searchsorted(self._marks, end)
        start_symbol = start_entry * _SYMBOLS_PER_INDEX_ENTRY
        end_symbol = min(int(end_entry) * _SYMBOLS_PER_INDEX_ENTRY, self._symbols)
        self._file.seek(self._symbols_at + start_symbol * self._symbol_type.itemsize)
        token_offset = int(self._marks[start_entry])
        return self.grammar.expand(
            self._next(self._symbol_type, end_symbol - start_symbol),
            start - token_offset,
            end - token_offset,
        )


@contextmanager
def open_shard(store_dir: str, file_name: str, offset: int) -> Iterator[Shard]:
    """Open the shard referenced by a manifest row. Does not need Spark, so training data loaders can use it too."""
    file_system, path = resolve_file_system(f"{store_dir}/{file_name}")
    with file_system.open_input_file(path) as file:
        yield Shard(file, offset)


@dataclass(frozen=True)
class TokenStore:
    """Reader for a directory written by ``write_token_store``."""

    spark: SparkSession
    folder: str

    def shards(self) -> DataFrame:
        """Read the manifest: each shard's ``file``, byte ``offset``, ``start`` in the token stream, and size stats."""
        return self.spark.read.parquet(f"{self.folder}/manifest")

    def documents(self) -> DataFrame:
        """Decode every document, returning ``doc_id``, ``start``, ``n_tokens`` and its 32-bit token ``ids``."""
        store_dir = qualify_path(self.spark, self.folder)
        shards = self.shards()

        def decode_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
                with open_shard(store_dir, entry["file"], entry["offset"]) as shard:
                    ids, doc_index = shard.read(0, entry["n_tokens"]), shard.documents
                doc_ids = pa.array(
                    doc_index["doc_id"].copy(), mask=~doc_index["has_id"]
                )
                doc_offsets = np.append(0, doc_index["end"])
                columns = {
                    "doc_id": doc_ids,
                    "start": entry["start"] + doc_offsets[:-1],
                    "n_tokens": np.diff(doc_offsets),
                }
                yield pa.record_batch(
                    columns
                    | {"ids": to_binary_array(ids, doc_offsets).cast(pa.binary())}
                )

        total_tokens = shards.agg(F.sum("n_tokens")).first()[0] or 0
        num_partitions = max(
            total_tokens // _TOKENS_PER_TASK, self.spark.sparkContext.defaultParallelism
        )
        return shards.repartitionByRange(num_partitions, "start").mapInArrow(
            decode_documents, _DOCUMENTS_SCHEMA
        )

    def spans(self, wanted: DataFrame) -> DataFrame:
        """Return the token ``ids`` for each distinct ``start`` and ``length`` in ``wanted``.

        Spans may cross documents, shards and files, and only the symbols covering them are read. They are
        clipped to the bounds of the stream; empty, null or entirely out-of-range spans produce no row.
        """
        store_dir = qualify_path(self.spark, self.folder)

        def explode_buckets(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
            buckets = F.sequence(
                *(
                    F.floor(position / _TOKENS_PER_BUCKET)
                    for position in (F.col(start_col), F.col(end_col) - 1)
                )
            )
            return df.filter(F.col(start_col) < F.col(end_col)).withColumn(
                "bucket", F.explode(buckets)
            )

        def decode_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = chain.from_iterable(batch.to_pylist() for batch in batches)
            for location, shard_segments in groupby(rows, itemgetter("file", "offset")):
                with open_shard(store_dir, *location) as shard:
                    for segment in shard_segments:
                        ids = shard.read(
                            segment["first"] - segment["shard_start"],
                            segment["end"] - segment["shard_start"],
                        )
                        columns = {
                            name: [segment[name]]
                            for name in ("start", "length", "first")
                        }
                        yield pa.record_batch(columns | {"ids": [ids.tobytes()]})

        shards = self.shards().selectExpr(
            "file", "offset", "start AS shard_start", "start + n_tokens AS shard_end"
        )
        total_tokens = shards.agg(F.max("shard_end")).first()[0] or 0
        requested_spans = (
            wanted.select(F.col("start").cast("long"), F.col("length").cast("long"))
            .dropna()
            .distinct()
        )
        requested_spans = requested_spans.selectExpr(
            "*",
            "greatest(start, 0) AS first",
            f"least(start + length, {total_tokens}) AS end",
        )
        bucketed_shards = materialize(
            explode_buckets(shards, "shard_start", "shard_end")
        )
        segments = (
            join_evenly(
                explode_buckets(requested_spans, "first", "end"),
                bucketed_shards,
                ["bucket"],
            )
            .withColumns(
                {
                    "first": F.greatest("first", "shard_start"),
                    "end": F.least("end", "shard_end"),
                }
            )
            .filter(
                (F.col("first") < F.col("end"))
                & (F.floor(F.col("first") / _TOKENS_PER_BUCKET) == F.col("bucket"))
            )
            .repartitionByRange("first", "end")
            .sortWithinPartitions("first")
            .mapInArrow(
                decode_segments, "start long, length long, first long, ids binary"
            )
        )
        ordered_ids = F.sort_array(F.collect_list(F.struct("first", "ids")))["ids"]
        return segments.groupBy("start", "length").agg(
            F.aggregate(
                ordered_ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids")
        )


def _batch_into_shards(
    batches: Iterable[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.Table]:
    """Group consecutive documents into shards, ending each with the document that brings it to ``shard_tokens``."""
    pending, remaining_bytes = [], shard_tokens * TOKEN_ID_DTYPE.itemsize
    for batch in batches:
        while (byte_offsets := get_data_and_offsets(batch["ids"])[1])[
            -1
        ] >= remaining_bytes:
            split_index = int(np.searchsorted(byte_offsets, remaining_bytes))
            yield pa.Table.from_batches([*pending, batch.slice(0, split_index)])
            batch, pending, remaining_bytes = (
                batch.slice(split_index),
                [],
                shard_tokens * TOKEN_ID_DTYPE.itemsize,
            )
        pending, remaining_bytes = [*pending, batch], remaining_bytes - byte_offsets[-1]
    if any(batch.num_rows for batch in pending):
        yield pa.Table.from_batches(pending)


def write_token_store(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str | None = None,
    end_id: int = END_ID,
    shard_tokens: int = SHARD_TOKENS,
    min_count: int = MIN_COUNT,
) -> TokenStore:
    """Tokenize each ``text``, append ``end_id``, and write the tokens to a new directory in ascending ``doc_id`` order.

    Null or empty text is encoded as just ``end_id``. Documents are never split, so a very long one produces
    a larger shard. Null ids sort first, ties are broken by text hash, and duplicate rows are all
    written. Other columns are ignored, and empty input produces an empty store.
    """
    if shard_tokens < 1 or min_count < 2:
        raise ValueError(
            "a shard holds at least one token, and a rule replaces at least two pairs"
        )
    spark = docs.sparkSession
    output_dir, broadcast_encoder = qualify_path(spark, output_dir), BroadcastEncoder(
        spark, resolve_tokenizer_path(tokenizer_file, DEFAULT_TOKENIZER)
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            ids = to_binary_array(
                *broadcast_encoder.get().encode_ended(chunk["text"], end_id)
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids})

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = _batch_into_shards(tokenize_batches(batches), shard_tokens)
        if (first_shard := next(shards, None)) is None:
            return
        partition_id, (file_system, dir_path) = (
            TaskContext.get().partitionId(),
            resolve_file_system(output_dir),
        )
        file_name = f"part-{partition_id:06d}-{uuid.uuid4().hex[:12]}.tokens"
        file_system.create_dir(dir_path)
        with file_system.open_output_stream(f"{dir_path}/{file_name}") as file:
            for sort_key, shard in enumerate(
                chain([first_shard], shards), partition_id << 32
            ):
                content, stats = _encode_shard(shard, min_count)
                entry = {
                    "place": sort_key,
                    "file": file_name,
                    "offset": file.tell(),
                    "n_bytes": file.write(content),
                }
                yield pa.RecordBatch.from_pylist([entry | stats])

    texts = docs.select(
        F.col("doc_id").cast("long"), null_to_empty(F.col("text")).alias("text")
    )
    sort_cols = ["doc_id", F.xxhash64("text")]
    sorted_texts = texts.repartitionByRange(
        estimate_sort_partitions(texts), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    shard_entries = store(
        sorted_texts.mapInArrow(write_partition, _WRITE_RESULT_SCHEMA), "token-shards"
    )
    with_running_total = running_total(
        shard_entries.withColumn("stream", F.lit(0)), "stream", "place", "n_tokens"
    )
    start = (F.col("running") - F.col("n_tokens")).alias("start")
    with_running_total.select(
        start, *shard_entries.drop("place").columns
    ).write.parquet(f"{output_dir}/manifest")
    return TokenStore(spark, output_dir)
