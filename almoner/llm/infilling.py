"""Fill-in-the-middle (FIM) training data: split each document into three parts and move the middle to the end.

The parts are emitted as short chunks keyed by document and output position. A secondary sort, the
DataFrame equivalent of ``repartitionAndSortWithinPartitions``, then streams each document's chunks
in order through an incremental digest. The same pass parses the sentinels in the output to recover
each chunk's original order, and a second sort restores the text to verify the round trip. The
second sort needs no shuffle.
"""

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from almoner.llm.encoders import chunk_batches
from almoner.llm.expressions import null_to_empty
from almoner.llm.frames import estimate_sort_partitions

PLAIN, PSM, SPM = "plain", "psm", "spm"
# Patterns for splitting into units other than code points; the matches of each cover the whole text.
WORDS, LINES = r"\S+\s*|\s+", r"[^\n]*\n|[^\n]+"

_PREFIX, _MIDDLE, _SUFFIX, _SUMMARY = range(4)
_OUTPUT_ORDER = {PSM: (_PREFIX, _SUFFIX, _MIDDLE), SPM: (_SUFFIX, _PREFIX, _MIDDLE)}
_BATCH_CHARACTERS, _BATCH_ROWS = 2 << 20, 10_000

_METADATA_SCHEMA = "n long, form string, prefix_chars long, middle_chars long"

# (document key, sort position, text, document metadata); only one chunk per document carries the metadata.
OutputChunk = tuple[bytes, int, str, dict | None]


@dataclass(frozen=True)
class InfillingConfig:
    """Settings for the FIM transform. All choices derive from ``seed`` and ``doc_id``, so reruns are deterministic.

    ``rate`` percent of documents are transformed, and ``spm_rate`` percent of those put the suffix first.
    Splits fall on unit boundaries; a unit is a code point, or a match of the ``unit`` pattern if set.
    """

    seed: int = 1
    rate: int = 90
    spm_rate: int = 20
    unit: str | None = None
    prefix_sentinel: str = "<P>"
    middle_sentinel: str = "<M>"
    suffix_sentinel: str = "<S>"
    piece_chars: int = 16_384

    def __post_init__(self):
        if self.piece_chars < 1:
            raise ValueError("a piece must hold at least one character")
        if sum(
            sentinel.startswith(other)
            for sentinel in self.sentinels
            for other in self.sentinels
        ) > len(self.sentinels):
            raise ValueError("no sentinel may begin with another")

    @property
    def sentinels(self) -> tuple[str, str, str]:
        """The prefix, middle and suffix sentinels."""
        return self.prefix_sentinel, self.middle_sentinel, self.suffix_sentinel

    def decide(self, doc_id: object, text: str) -> dict:
        """Return a text's split metadata: unit count ``n``, ``form``, and prefix and middle lengths in code points."""
        boundaries = range(len(text) + 1)
        if self.unit is not None:
            boundaries = [0, *(match.end() for match in re.finditer(self.unit, text))]
        digest = hashlib.sha256(
            f"{self.seed}:{'' if doc_id is None else doc_id}".encode()
        ).digest()
        first_draw, second_draw, rate_draw, spm_draw = (
            int.from_bytes(digest[start : start + 4]) for start in range(0, 16, 4)
        )
        metadata = {"doc_id": doc_id, "n": len(boundaries) - 1, "form": PLAIN}
        if (
            not text
            or rate_draw % 100 >= self.rate
            or any(sentinel in text for sentinel in self.sentinels)
        ):
            return metadata
        start, end = sorted(
            boundaries[draw % len(boundaries)] for draw in (first_draw, second_draw)
        )
        form = SPM if spm_draw % 100 < self.spm_rate else PSM
        return metadata | {
            "form": form,
            "prefix_chars": start,
            "middle_chars": end - start,
        }

    def pieces(self, text: str, metadata: dict) -> Iterator[tuple[int, str]]:
        """Yield ``(output position, chunk)`` pairs in source order; each part starts with its sentinel."""
        parts, order = {_PREFIX: ("", 0, len(text))}, (_PREFIX,)
        if metadata["form"] != PLAIN:
            split_points = (
                0,
                metadata["prefix_chars"],
                metadata["prefix_chars"] + metadata["middle_chars"],
                len(text),
            )
            parts, order = (
                dict(enumerate(zip(self.sentinels, split_points, split_points[1:]))),
                _OUTPUT_ORDER[metadata["form"]],
            )
        sizes = {
            part: len(sentinel) + end - start
            for part, (sentinel, start, end) in parts.items()
        }
        for part, (sentinel, start, end) in parts.items():
            position = sum(sizes[preceding] for preceding in order[: order.index(part)])
            yield position, sentinel + text[start : min(start + self.piece_chars, end)]
            for offset in range(start + self.piece_chars, end, self.piece_chars):
                yield position + len(sentinel) + offset - start, text[
                    offset : min(offset + self.piece_chars, end)
                ]


def _map_partitions_batched(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterator[OutputChunk]],
    metadata_schema: StructType,
) -> DataFrame:
    """Map each partition's rows to chunks with ``func``, buffering both input and output in bounded batches."""
    schema = StructType.fromDDL("document binary, place long, text string").add(
        "facts", metadata_schema
    )
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_batches = (
            zip(*(column.to_pylist() for column in batch))
            for batch in chunk_batches(batches, _BATCH_CHARACTERS)
        )
        buffer, buffered_chars = [], 0
        for chunk in func(chain.from_iterable(row_batches)):
            buffer.append(chunk)
            buffered_chars += len(chunk[2])
            if buffered_chars >= _BATCH_CHARACTERS or len(buffer) >= _BATCH_ROWS:
                yield pa.record_batch(list(zip(*buffer)), arrow_schema)
                buffer, buffered_chars = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def fill_in_middle(
    docs: DataFrame,
    config: InfillingConfig = InfillingConfig(),
    with_output: bool = True,
) -> DataFrame:
    """Apply the FIM transform to every ``text``, then restore it from the output to verify that it is lossless.

    Returns ``doc_id``, the unit count ``n``, ``form``, ``prefix_chars`` and ``middle_chars`` (null if
    plain), ``output_sha256``, ``restored_sha256`` and, if ``with_output`` is set, ``output``. Without
    it, tasks after the first stage hold at most one batch of chunks, even for very long texts.

    Null text is treated as empty. Empty texts and texts containing a sentinel stay plain, and equal split
    points give an empty middle. A null id is hashed as an empty string. Rows that share an id are processed
    separately, and duplicate rows are preserved. Other columns are ignored, and empty input gives empty output.
    """

    def split_documents(rows: Iterator[tuple]) -> Iterator[OutputChunk]:
        # Salt the key with the partition id so that heavily duplicated rows do not skew the shuffle.
        partition_id = TaskContext.get().partitionId()
        for doc_id, text in rows:
            doc_key = xxhash.xxh3_128_digest(
                f"{partition_id} {doc_id!r} {text}".encode()
            )
            metadata = config.decide(doc_id, text)
            for position, chunk in config.pieces(text, metadata):
                yield doc_key, position, chunk, None if position else metadata

    def assemble_outputs(chunks: Iterator[OutputChunk]) -> Iterator[OutputChunk]:
        for doc_key, doc_chunks in groupby(chunks, itemgetter(0)):
            digest = hashlib.sha256()
            output = []
            part = _PREFIX
            summary = None
            for position, duplicates in groupby(doc_chunks, itemgetter(1)):
                _, _, text, metadata = next(duplicates)
                summary = summary or metadata | {
                    "copies": 1 + sum(1 for _ in duplicates)
                }
                digest.update(text.encode())
                output += [text] if with_output else []
                if summary["form"] != PLAIN and text.startswith(config.sentinels):
                    part = list(map(text.startswith, config.sentinels)).index(True)
                    text = text.removeprefix(config.sentinels[part])
                yield doc_key, part << 32 | position, text, None
            yield doc_key, _SUMMARY << 32, "".join(output), summary | {
                "output_sha256": digest.hexdigest()
            }

    def hash_restored_texts(chunks: Iterator[OutputChunk]) -> Iterator[OutputChunk]:
        digest = hashlib.sha256()
        for doc_key, position, text, summary in chunks:
            if summary is None:
                digest.update(text.encode())
                continue
            for _ in range(summary["copies"]):
                yield doc_key, position, text, summary | {
                    "restored_sha256": digest.hexdigest()
                }
            digest = hashlib.sha256()

    texts = docs.select("doc_id", null_to_empty(F.col("text")).alias("text"))

    def build_metadata_schema(*extra_fields: str) -> StructType:
        return StructType(
            [
                texts.schema[0],
                *StructType.fromDDL(", ".join([_METADATA_SCHEMA, *extra_fields])),
            ]
        ).toNullable()

    chunks = _map_partitions_batched(
        texts, split_documents, build_metadata_schema()
    ).repartition(estimate_sort_partitions(texts), "document")
    in_output_order = chunks.sortWithinPartitions("document", "place")
    assembled = _map_partitions_batched(
        in_output_order,
        assemble_outputs,
        build_metadata_schema("output_sha256 string", "copies long"),
    )
    in_original_order = assembled.sortWithinPartitions("document", "place")
    restored = _map_partitions_batched(
        in_original_order,
        hash_restored_texts,
        build_metadata_schema("output_sha256 string", "restored_sha256 string"),
    )
    return restored.select(
        "facts.*", *([F.col("text").alias("output")] if with_output else [])
    )
