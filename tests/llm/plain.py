"""Naive reference implementations of the corpus operators, used to compute expected test results."""

import hashlib
import os
import re
import string
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import xxhash
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_base_metrics(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + n
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for n in range(5)
            }
        ),
    }


def simhash(text, shingle_size=3):
    words = split_on_whitespace((text or "").translate(_LOWER))
    shingles = [
        " ".join(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
        if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int(((hashes >> bit) & 1).sum()) > len(hashes)
    )


def connected_components(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def find_similar_pairs(fingerprints, max_distance):
    """Return key pairs whose fingerprints are within Hamming distance ``max_distance``, by brute force."""
    keys = list(fingerprints)
    values = np.array([value % 2**64 for value in fingerprints.values()], np.uint64)
    is_similar = np.triu(np.bitwise_count(values[:, None] ^ values) <= max_distance, 1)
    return [(keys[left], keys[right]) for left, right in zip(*np.nonzero(is_similar))]


def near_duplicate_roots(texts):
    fingerprints = {doc_id: simhash(text) for doc_id, text in texts.items()}
    return connected_components(fingerprints, find_similar_pairs(fingerprints, 2))


def tokenize_for_overlap(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def make_overlap_finder(items, window_size=10):
    """Build a function that returns a text's word positions covered by a benchmark window, and the matched item IDs."""
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = tokenize_for_overlap(text)
        for i in range(max(len(words) - window_size + 1, 1) if words else 0):
            item_ids_by_window[tuple(words[i : i + window_size])].add(item_id)
    lengths = set(map(len, item_ids_by_window))

    def find_overlap(text):
        words = tokenize_for_overlap(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for i in range(len(words) - length + 1):
                if (window := tuple(words[i : i + length])) in item_ids_by_window:
                    matched_positions.update(range(i, i + length))
                    matched_ids |= item_ids_by_window[window]
        return matched_positions, matched_ids - {None}

    return find_overlap


def hash_item_ids(item_ids):
    return hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def load_tokenizer(name="byte_bpe_50k.json", specials_as_text=False):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = specials_as_text
    return tokenizer


@cache
def load_sentencepiece_model():
    return SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))


def pieces(doc_id, text, max_tokens=2048):
    """Tokenize a text and return ``(doc_id, piece, start, length, ids)`` for each chunk."""
    ids = [*load_tokenizer().encode(text or "", add_special_tokens=False).ids, 0]
    ends = range((len(ids) - 1) % max_tokens + 1, len(ids) + 1, max_tokens)
    return [
        (
            doc_id,
            index,
            start,
            end - start,
            struct.pack(f"<{end - start}I", *ids[start:end]),
        )
        for index, (start, end) in enumerate(zip([0, *ends], ends))
    ]


def checksummed_pieces(texts):
    return [
        (*piece[:4], zlib.crc32(piece[4]))
        for doc_id, text in texts.items()
        for piece in pieces(doc_id, text)
    ]


def count_sequences(placements, max_tokens):
    """Return the number of sequences, asserting that each is contiguous and within ``max_tokens``."""
    sequence_lengths = Counter()
    for row in sorted(placements, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert all(total <= max_tokens for total in sequence_lengths.values())
    return len(sequence_lengths)
