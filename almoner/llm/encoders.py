"""Executor-side tokenizer wrappers that encode texts in batches and cache token ids per word."""

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import accumulate, batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

TOKEN_ID_DTYPE = np.dtype("<u4")
CHUNK_BYTES = 1 << 20

_CACHE_BYTES = 48 << 20
_SLOT_BITS = 22
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_WORDS_PER_CALL = 500

# Excludes control characters, the space, and the UTF-8 lead bytes of other Unicode whitespace.
_NON_SPACE_BYTE_PATTERN = rb"[^\x00-\x20\xc2\xe1\xe2\xe3]"
_WORD_BOUNDARY_RE = re.compile(b" " + _NON_SPACE_BYTE_PATTERN)

# Pre-tokenizer and normalisers of vocabularies with an end-of-word suffix. Only pattern matches are kept.
_WORD_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORD_LEVEL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
)

# Round-trips unchanged only through a SentencePiece model that neither normalises nor trims.
_PROBE_TEXT = "\n  \ufb01\t "
_SENTENCEPIECE_SPACE = "\u2581"


def _build_byte_mask(pattern: bytes) -> bytes:
    return bytes(bool(re.match(pattern, bytes([code]))) for code in range(256))


def _match_byte_mask(byte_mask: bytes, content: bytes) -> np.ndarray:
    return np.frombuffer(content.translate(byte_mask), bool)


_VISIBLE, _ALPHANUMERIC, _PUNCTUATION = map(
    _build_byte_mask, (_NON_SPACE_BYTE_PATTERN, rb"[0-9A-Za-z]", rb"[!-/:-@\[-`{-~]")
)


def get_data_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes of a string or binary array and its ``len(values) + 1`` offsets into them."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``values`` as an Arrow binary array split at ``offsets``, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def chunk_batches(
    batches: Iterable[pa.RecordBatch],
    chunk_bytes: int = CHUNK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``chunk_bytes`` bytes in ``column``. A long final value can make a slice larger."""
    for batch in batches:
        _, offsets = get_data_and_offsets(batch[column])
        chunk_starts = np.flatnonzero(
            np.diff(offsets[:-1] // chunk_bytes, prepend=-1)
        ).tolist()
        for start, end in pairwise([*chunk_starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def _hash_to_slots(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute each word's cache slot by hashing its first and last eight bytes."""
    padded = np.pad(data, 8)
    uint64_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    excess_bits = (8 * (8 - np.minimum(np.diff(offsets), 8))).astype(np.uint8)
    hashes = (
        uint64_windows[8:][offsets[:-1]] << excess_bits >> excess_bits
    ) * _GOLDEN_RATIO
    hashes ^= hashes >> 32 ^ uint64_windows[offsets[1:]] >> excess_bits
    return (hashes * _GOLDEN_RATIO >> (64 - _SLOT_BITS)).view(np.int64)


class _ByteStringBuffer:
    """Append-only, contiguous storage for byte strings. Entry 0 is the empty string."""

    def __init__(self):
        self._content = bytearray()
        self._bounds = array("q", [0, 0])

    def __len__(self) -> int:
        return len(self._bounds) - 1

    @property
    def nbytes(self) -> int:
        return len(self._content) + len(self._bounds) * self._bounds.itemsize

    def extend(self, values: Sequence[bytes]) -> None:
        self._bounds.extend(accumulate(map(len, values), initial=self._bounds.pop()))
        self._content += b"".join(values)

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._content)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).take(
            indices
        )


class CachedWordEncoder:
    """Base encoder that splits texts into words and caches each word's token ids.

    Texts are split only where doing so cannot change their ids. Lookups are vectorised to avoid a Python
    object per word. The cache is cleared when it exceeds ``cache_bytes``.
    """

    # The decoded bytes of each token, indexed by token id.
    token_bytes: pa.Array

    def __init__(self, cache_bytes: int):
        self._cache_bytes = cache_bytes
        self._forget()

    def _forget(self) -> None:
        self._entry_of_slot = np.zeros(1 << _SLOT_BITS, np.int32)
        self._words, self._word_ids = _ByteStringBuffer(), _ByteStringBuffer()

    def _word_starts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the byte offsets, including the end offset, at which it is safe to split."""
        raise NotImplementedError

    def _encode_words(self, words: Sequence[bytes]) -> list[bytes]:
        """Return the packed token ids of each word."""
        raise NotImplementedError

    def _look_up(self, words: pa.Array, slots: np.ndarray) -> pa.Array:
        if self._words.nbytes + self._word_ids.nbytes > self._cache_bytes:
            self._forget()
        entries = self._entry_of_slot[slots]
        misses = pc.indices_nonzero(
            pc.not_equal(self._words.take(entries), words)
        ).to_numpy()
        new_words = words.take(misses).dictionary_encode()
        self._entry_of_slot[slots[misses]] = entries[misses] = (
            len(self._words) + new_words.indices.to_numpy()
        )
        for batch in batched(
            new_words.dictionary.to_numpy(zero_copy_only=False), _WORDS_PER_CALL
        ):
            self._word_ids.extend(self._encode_words(batch))
            self._words.extend(batch)
        return self._word_ids.take(entries)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the ``len(texts) + 1`` offsets into them."""
        data, text_offsets = get_data_and_offsets(texts)
        is_word_start = self._word_starts(data, text_offsets)
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        ids, id_offsets = get_data_and_offsets(
            self._look_up(
                to_binary_array(data, word_offsets), _hash_to_slots(data, word_offsets)
            )
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            id_offsets[np.searchsorted(word_offsets, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def encode_ended(
        self, texts: pa.Array, eos_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like ``encode``, but append ``eos_id`` to every text."""
        ids, offsets = self.encode(texts)
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))


def _is_byte_level(spec: dict) -> bool:
    """Return whether the tokenizer is a lossless byte-level BPE that encodes each pre-token independently."""
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model = spec["model"]
    if pre_tokenizer.get("type") != "ByteLevel" or model.get("type") != "BPE":
        return False
    affixes = model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
    alters_text = (
        pre_tokenizer["add_prefix_space"]
        or spec["normalizer"]
        or affixes
        or model.get("dropout")
    )
    return (
        pre_tokenizer.get("use_regex", True)
        and not alters_text
        and set(ByteLevel.alphabet()) <= set(model["vocab"])
    )


def _ignores_whitespace(spec: dict) -> bool:
    """Return whether the tokenizer drops whitespace and encodes each word, digit and punctuation run independently."""
    first_step, *other_steps = (spec["pre_tokenizer"] or {}).get("pretokenizers") or [
        None
    ]
    normalizers = (
        spec["normalizer"].get("normalizers", [spec["normalizer"]])
        if spec["normalizer"]
        else []
    )
    is_word_level = all(
        step in _WORD_LEVEL_NORMALIZERS for step in normalizers
    ) and not spec["model"].get("dropout")
    return (
        first_step == _WORD_PRE_TOKENIZER
        and all(step["type"] == "ByteLevel" for step in other_steps)
        and is_word_level
    )


def _map_words_to_ids(
    words: Sequence[bytes], ids: np.ndarray, end_offsets: np.ndarray
) -> dict[bytes, bytes]:
    """Map each word to its packed ids, split at ``end_offsets``. Empty unless there is one offset per word."""
    if len(end_offsets) != len(words):
        return {}
    return dict(
        zip(
            words,
            to_binary_array(ids, np.append(0, end_offsets)).to_numpy(
                zero_copy_only=False
            ),
        )
    )


class HuggingFaceEncoder(CachedWordEncoder):
    """Encoder backed by ``tokenizers``. With ``specials_as_text``, special tokens are encoded as plain text."""

    def __init__(
        self,
        definition: str | bytes,
        specials_as_text: bool = False,
        cache_bytes: int = _CACHE_BYTES,
    ):
        super().__init__(cache_bytes)
        spec = json.loads(definition)
        self._tokenizer = Tokenizer.from_str(
            json.dumps(spec | {"truncation": None, "padding": None})
        )
        self._tokenizer.encode_special_tokens = specials_as_text
        active_tokens = (
            token
            for token in spec["added_tokens"]
            if not (specials_as_text and token["special"])
        )
        self._added_tokens = {
            token["content"].encode(): token["id"] for token in active_tokens
        }
        self._is_byte_level = _is_byte_level(spec)
        self._is_wordwise = self._is_byte_level or _ignores_whitespace(spec)

    @cached_property
    def token_bytes(self) -> pa.Array:
        """Each token's decoded bytes. Byte-level vocabularies keep visible bytes as is and map the rest to U+0100 onwards."""
        if not self._is_byte_level:
            raise ValueError(
                "only a byte-level vocabulary tells which bytes of a text each token stands for"
            )
        alphabet = set(map(ord, ByteLevel.alphabet()))
        unicode_to_byte = dict(
            enumerate((code for code in range(256) if code not in alphabet), 256)
        )
        id_to_bytes = {
            token_id: content for content, token_id in self._added_tokens.items()
        }
        for token, token_id in self._tokenizer.get_vocab(
            with_added_tokens=False
        ).items():
            id_to_bytes.setdefault(
                token_id, token.translate(unicode_to_byte).encode("latin-1", "ignore")
            )
        return pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.large_binary(),
        )

    @cached_property
    def _token_lengths(self) -> np.ndarray:
        return np.diff(get_data_and_offsets(self.token_bytes)[1])

    @cached_property
    def _ends_word(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        return (
            np.bincount(
                list(vocabulary.values()),
                [token.endswith(suffix or ()) for token in vocabulary],
            )
            > 0
        )

    def _word_starts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_word_start = np.zeros(len(data) + 1, bool)
        if not self._is_wordwise:
            return is_word_start
        content, prev_bytes = data.tobytes(), data[:-1]
        is_word_start[1:-1] = (
            _match_byte_mask(_ALPHANUMERIC, content)[:-1]
            & _match_byte_mask(_PUNCTUATION, content)[1:]
        )
        # Mask text boundaries so trailing whitespace is not treated as preceding the next text's first word.
        is_interior = np.ones(len(is_word_start), bool)
        is_interior[text_offsets] = False
        is_visible = _match_byte_mask(_VISIBLE, content)[1:] & is_interior[1:-1]
        is_line_break = (prev_bytes == ord("\n")) & is_visible
        is_word_start[:-2] |= is_line_break | (prev_bytes == ord(" ")) & is_visible
        is_word_start[1:-1] |= is_line_break
        for start, end in pairwise(text_offsets.tolist()):
            if any(
                content.find(token, start, end) >= 0 for token in self._added_tokens
            ):
                is_word_start[start:end] = False
        return is_word_start

    def _ids(self, text: bytes) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE)

    def _encode_spaced(self, words: Sequence[bytes]) -> dict[bytes, bytes]:
        """Encode the words with a single leading space in one call, then split the ids by word byte length."""
        spaced_words = list(filter(_WORD_BOUNDARY_RE.match, words))
        joined = b"".join(spaced_words)
        if any(token in joined for token in self._added_tokens):
            return {}
        ids = self._ids(joined)
        end_offsets = np.searchsorted(
            self._token_lengths[ids].cumsum(),
            np.cumsum(list(map(len, spaced_words))),
            side="right",
        )
        return _map_words_to_ids(spaced_words, ids, end_offsets)

    def _encode_letters(self, words: Sequence[bytes]) -> dict[bytes, bytes]:
        """Encode the alphabetic words in one call, then split the ids after each end-of-word token."""
        alpha_words = [
            word
            for word in words
            if word.decode(errors="replace").lstrip(" ").isalpha()
        ]
        ids = self._ids(b" ".join(alpha_words))
        return _map_words_to_ids(
            alpha_words, ids, np.flatnonzero(self._ends_word[ids]) + 1
        )

    def _encode_words(self, words: Sequence[bytes]) -> list[bytes]:
        ids_by_word = {}
        if self._is_wordwise:
            ids_by_word = (
                self._encode_spaced(words)
                if self._is_byte_level
                else self._encode_letters(words)
            )
        return [
            ids_by_word[word] if word in ids_by_word else self._ids(word).tobytes()
            for word in words
        ]


class SentencePieceEncoder(CachedWordEncoder):
    """Encoder backed by SentencePiece. Every text must start with the dummy prefix space the model would add."""

    def __init__(self, definition: bytes, cache_bytes: int = _CACHE_BYTES):
        super().__init__(cache_bytes)
        self._model = SentencePieceProcessor(model_proto=definition)
        piece_bytes = list(map(self._spell, range(self._model.get_piece_size())))
        self.token_bytes = pa.array(piece_bytes, pa.large_binary())
        # It is safe to split between two bytes that are never adjacent within a piece.
        self._is_seam = np.tile(np.arange(256) < 0x80, (256, 1))
        for byte_pair in {pair for piece in piece_bytes for pair in pairwise(piece)}:
            self._is_seam[byte_pair] = False
        self._is_seam[_SENTENCEPIECE_SPACE.encode()[-1]] &= self._is_seam[ord(" ")]
        decoded_probe = b"".join(
            piece_bytes[token_id] for token_id in self._model.encode(_PROBE_TEXT)
        )
        merges_newlines = any(
            b"\n" in piece and len(piece) > 1 for piece in piece_bytes
        )
        self._is_wordwise = (
            decoded_probe == f" {_PROBE_TEXT}".encode() and not merges_newlines
        )

    def _spell(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if self._model.is_byte(token_id)
            else piece.replace(_SENTENCEPIECE_SPACE, " ").encode()
        )

    def _word_starts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_word_start = np.zeros(len(data) + 1, bool)
        if self._is_wordwise:
            is_word_start[1:-1] = self._is_seam.take(
                data[:-1].astype(np.uint16) << 8 | data[1:]
            )
        return is_word_start

    def _encode_words(self, words: Sequence[bytes]) -> list[bytes]:
        texts = (word.decode(errors="replace") for word in words)
        # Prepend a newline so the dummy prefix space cannot merge with the word, then drop those two tokens.
        texts = [f"\n{text}" if self._is_wordwise else text[1:] for text in texts]
        n_prefix_tokens = 2 if self._is_wordwise else 0
        return [
            np.array(ids[n_prefix_tokens:], TOKEN_ID_DTYPE).tobytes()
            for ids in self._model.encode(texts, num_threads=1)
        ]


def resolve_tokenizer_path(file: str | None, default_name: str) -> Path:
    """Return the path of ``file``, falling back to ``default_name`` under ``$TOKENIZER_DIR``."""
    return Path(file or Path(os.environ["TOKENIZER_DIR"], default_name))


class BroadcastEncoder:
    """Broadcasts a tokenizer file and builds its encoder lazily on executors. ``.model`` files use SentencePiece."""

    def __init__(self, spark: SparkSession, path: Path, specials_as_text: bool = False):
        self._shared = spark.sparkContext.broadcast({"definition": path.read_bytes()})
        self._is_pieces = path.suffix == ".model"
        self._specials_as_text = specials_as_text

    def get(self) -> CachedWordEncoder:
        """Return this worker's encoder. Workers reuse broadcast values across tasks, so the word cache persists."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            # Spark already runs one task per core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            definition = worker_state["definition"]
            worker_state["encoder"] = (
                SentencePieceEncoder(definition)
                if self._is_pieces
                else HuggingFaceEncoder(definition, self._specials_as_text)
            )
        return worker_state["encoder"]
