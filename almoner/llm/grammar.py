"""Re-Pair compression of a shard of token ids, with random-access decoding.

Each round replaces frequent pairs of adjacent symbols with new symbols. A round handles many pairs
at once, and the limit grows every round; where two pairs overlap, the more frequent is replaced. Every
rule stores its expanded length, so any range can be decoded without decoding the ids before it.
"""

from typing import NamedTuple

import numpy as np

from almoner.llm.encoders import TOKEN_ID_DTYPE

# A rule costs as much storage as four 16-bit symbols, so a pair must be replaced more than four times.
MIN_COUNT = 5

_FIRST_ROUND_RULES, _GROWTH = 2048, 8
# Stop once a round shortens the sequence by no more than this fraction.
_MIN_GAIN_RATIO = 0.03
_LOOKUP_BITS = 20
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


class Grammar(NamedTuple):
    """A grammar whose symbols index ``terminals`` and then ``rules``; ``lengths`` holds their expanded lengths."""

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray

    def expand(self, symbols: np.ndarray, start: int, end: int) -> np.ndarray:
        """Decode the token ids in ``[start, end)`` from ``symbols``, skipping branches outside that range."""
        ids = np.empty(end - start, TOKEN_ID_DTYPE)
        first_rule = len(self.terminals)
        sizes = self.lengths.take(symbols)
        offsets = np.cumsum(sizes, dtype=np.int64) - sizes - start
        while len(symbols):
            in_range = (offsets < len(ids)) & (offsets + self.lengths.take(symbols) > 0)
            is_terminal = symbols < first_rule
            leaves = np.flatnonzero(in_range & is_terminal)
            branches = np.flatnonzero(in_range & ~is_terminal)
            ids[offsets.take(leaves)] = self.terminals.take(symbols.take(leaves))
            left, right = self.rules.take(
                symbols.take(branches).astype(np.intp) - first_rule, axis=0
            ).T
            offsets = offsets.take(branches)
            symbols = np.concatenate([left, right])
            offsets = np.concatenate([offsets, offsets + self.lengths.take(left)])
        return ids


def _hash_pairs(pairs: np.ndarray) -> np.ndarray:
    bits = 8 * pairs.itemsize
    return pairs * pairs.dtype.type(_GOLDEN_RATIO >> (64 - bits)) >> (
        bits - _LOOKUP_BITS
    )


def _most_frequent_pairs(
    pairs: np.ndarray, max_pairs: int, min_count: int
) -> np.ndarray:
    """Return up to ``max_pairs`` of the most frequent pairs in ascending order of frequency, breaking ties by hash."""
    sorted_pairs = np.sort(pairs)
    window_ends = sorted_pairs[min_count - 1 :]
    window_starts = sorted_pairs[: max(len(sorted_pairs) - min_count + 1, 0)]
    frequent_pairs, counts = np.unique(
        window_ends[window_ends == window_starts], return_counts=True
    )
    return frequent_pairs[
        np.lexsort((_hash_pairs(frequent_pairs), counts))[-max_pairs:]
    ]


def _rank_pairs(pairs: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return each pair's 1-based rank in ``candidates``, or 0. A hash collision defers the rarer pair to a later round."""
    hash_table = np.zeros(1 << _LOOKUP_BITS, np.min_scalar_type(len(candidates)))
    hash_table[_hash_pairs(candidates)] = np.arange(1, len(candidates) + 1)
    ranks = hash_table.take(_hash_pairs(pairs))
    return ranks * (np.append(candidates[:1], candidates).take(ranks) == pairs)


def _select_replacements(ranks: np.ndarray) -> np.ndarray:
    """Select non-adjacent positions to replace, highest rank first. Runs of one symbol prefer even positions."""
    priorities = np.pad(ranks.astype(np.uint32) << 1, 1)
    priorities[1:-1:2] |= ranks[::2] > 0
    unpadded = priorities[1:-1]
    is_selected = np.zeros(len(priorities), bool)
    while unpadded.any():
        is_selected[1:-1] |= (unpadded > priorities[:-2]) & (unpadded > priorities[2:])
        unpadded *= ~(is_selected[:-2] | is_selected[1:-1] | is_selected[2:])
    return np.flatnonzero(is_selected[1:-1])


def _replace_pairs(
    symbols: np.ndarray, next_symbol: int, max_rules: int, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one round and return the shortened sequence and the new rules, numbered from ``next_symbol``."""
    bits = 8 * symbols.itemsize
    pairs = symbols[:-1] | symbols[1:].astype(f"<u{2 * symbols.itemsize}") << bits
    candidates = _most_frequent_pairs(pairs, max_rules, min_count)
    if len(candidates) == 0:
        return symbols, np.empty((0, 2), symbols.dtype)
    ranks = _rank_pairs(pairs, candidates)
    positions = _select_replacements(ranks)
    selected_ranks = ranks.take(positions)
    meets_min_count = (
        np.bincount(selected_ranks, minlength=len(candidates) + 1) >= min_count
    )
    accepted = np.flatnonzero(meets_min_count.take(selected_ranks))
    positions = positions.take(accepted)
    keep_mask = np.ones(len(symbols), bool)
    symbols[positions] = (
        (next_symbol - 1 + np.cumsum(meets_min_count))
        .astype(symbols.dtype)
        .take(selected_ranks.take(accepted))
    )
    keep_mask[positions + 1] = False
    return symbols.compress(keep_mask), candidates[meets_min_count[1:]].view(
        symbols.dtype
    ).reshape(-1, 2)


def compress(ids: np.ndarray, min_count: int = MIN_COUNT) -> tuple[Grammar, np.ndarray]:
    """Compress token ids into a grammar and a symbol sequence. Every rule replaces at least ``min_count`` pairs.

    Symbols are 16-bit unless the distinct ids alone would use more than half of that range.
    """
    terminals = np.flatnonzero(np.bincount(ids)).astype(TOKEN_ID_DTYPE)
    symbol_type = np.dtype("<u2" if len(terminals) <= 1 << 15 else "<u4")
    id_to_symbol = np.zeros(int(ids.max(initial=0)) + 1, symbol_type)
    id_to_symbol[terminals] = np.arange(len(terminals))
    symbols = id_to_symbol.take(ids)
    rules = np.empty((0, 2), symbol_type)
    lengths = np.ones(len(terminals), TOKEN_ID_DTYPE)
    max_rules = _FIRST_ROUND_RULES
    while n_free_symbols := np.iinfo(symbol_type).max + 1 - len(lengths):
        previous_length = len(symbols)
        symbols, new_rules = _replace_pairs(
            symbols, len(lengths), min(max_rules, n_free_symbols), min_count
        )
        rules = np.vstack([rules, new_rules])
        lengths = np.append(
            lengths, lengths[new_rules].sum(axis=1, dtype=TOKEN_ID_DTYPE)
        )
        if previous_length - len(symbols) <= _MIN_GAIN_RATIO * previous_length:
            break
        max_rules *= _GROWTH
    return Grammar(terminals, rules, lengths), symbols
