"""Re-Pair grammar compression of token ids (Larsson and Moffat, 1999), with random-access decoding."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from mailstrata.llm.arrays import lengths_to_offsets, find_run_offsets

# Storing a rule costs three integers, and each use saves one.
MIN_PAIR_COUNT = 4
MARK_INTERVAL = 64

_GOLDEN_RATIO_32 = 0x9E3779B1


class Grammar(NamedTuple):
    """A compressed ``sequence`` of symbols. The lowest symbols index the ids in ``alphabet``; the rest are rules.

    Rule ``r`` expands to ``lefts[r]`` and ``rights[r]``. ``lengths`` holds the expanded length of each symbol, and
    ``marks`` holds the decoded offset of every ``MARK_INTERVAL``-th symbol in the sequence.
    """

    alphabet: np.ndarray
    lefts: np.ndarray
    rights: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray
    marks: np.ndarray

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, expanding only the rules that overlap this range."""
        ids = np.empty(stop - start, np.uint32)
        if not len(ids):
            return ids
        first_mark, last_mark = (
            np.searchsorted(self.marks, [start, stop - 1], side="right") - 1
        )
        symbols = self.sequence[
            first_mark * MARK_INTERVAL : (last_mark + 1) * MARK_INTERVAL
        ].astype(np.intp)
        offsets = lengths_to_offsets(self.lengths[symbols]) + (
            int(self.marks[first_mark]) - start
        )
        if start < 0 or offsets[-1] < len(ids):
            raise IndexError(f"The grammar has no ids {start} to {stop}.")
        needs_pruning = offsets[-1] - offsets[0] > len(ids)
        offsets = offsets[:-1]
        while len(symbols):
            if needs_pruning:
                in_range = (offsets < len(ids)) & (offsets + self.lengths[symbols] > 0)
                symbols = symbols[in_range]
                offsets = offsets[in_range]
            is_rule = symbols >= len(self.alphabet)
            terminal_indices = np.flatnonzero(~is_rule)
            rule_indices = np.flatnonzero(is_rule)
            ids[offsets[terminal_indices]] = self.alphabet[symbols[terminal_indices]]
            rules = symbols[rule_indices] - len(self.alphabet)
            offsets = offsets[rule_indices]
            symbols = np.concatenate(
                [self.lefts[rules], self.rights[rules]], dtype=np.intp
            )
            offsets = np.concatenate(
                [offsets, offsets + self.lengths[symbols[: len(rules)]]]
            )
        return ids


def compress(ids: np.ndarray, min_count: int = MIN_PAIR_COUNT) -> Grammar:
    """Replace frequent adjacent pairs with new symbols until no pair occurs ``min_count`` times.

    Each pass replaces many pairs: an occurrence is selected if its pair is more frequent than the pairs that
    overlap it, which matches the order of sequential Re-Pair. A pair can become frequent only next to a new
    symbol, so later passes recount only a few positions.
    """
    if min_count < 2:
        raise ValueError("A rule must be used at least twice.")
    terminals = pa.array(ids).dictionary_encode()
    symbols = terminals.indices.to_numpy().copy()
    lengths = np.ones(len(terminals.dictionary), np.int64)
    rules = [np.empty((2, 0), np.int64)]
    is_candidate = np.ones(len(symbols), bool)

    while True:
        overlapping = _find_overlapping_pairs(symbols)
        is_candidate[overlapping] = False
        pairs, ranks = _rank_pairs(
            symbols, np.flatnonzero(is_candidate[:-1]), len(lengths), min_count
        )
        if not len(pairs):
            break
        is_local_max = ranks[:-1] > ranks[1:]
        is_local_max[1:] &= ranks[1:-1] > ranks[:-2]
        positions = np.flatnonzero(is_local_max)
        pair_indices = ranks[positions].astype(np.intp) - 1
        is_frequent = np.bincount(pair_indices, minlength=len(pairs)) >= min_count
        to_replace = np.flatnonzero(is_frequent[pair_indices])
        positions = positions[to_replace]
        symbols[positions] = (
            len(lengths) - 1 + np.cumsum(is_frequent, dtype=np.int32)
        )[pair_indices[to_replace]]
        rules.append(np.array(np.divmod(pairs[is_frequent], len(lengths))))
        lengths = np.concatenate([lengths, lengths[rules[-1]].sum(axis=0)])

        is_candidate = ranks > 0
        is_candidate[overlapping] = is_candidate[positions - 1] = True
        keep_mask = np.ones(len(symbols), bool)
        keep_mask[1:][positions] = False
        symbols = symbols[keep_mask]
        is_candidate = is_candidate[keep_mask]

    lefts, rights = np.concatenate(rules, axis=1)
    marks = lengths_to_offsets(lengths[symbols])[:-1:MARK_INTERVAL]
    return Grammar(
        *map(
            _downcast,
            (terminals.dictionary.to_numpy(), lefts, rights, lengths, symbols, marks),
        )
    )


def _find_overlapping_pairs(symbols: np.ndarray) -> np.ndarray:
    """Return the position of every second pair in a run of one symbol, so ``aa`` is counted only once in ``aaa``."""
    equals_next = symbols[1:] == symbols[:-1]
    repeats = np.flatnonzero(equals_next[1:] & equals_next[:-1]) + 1
    run_starts = np.maximum.accumulate(
        np.where(np.diff(repeats, prepend=-1) > 1, repeats, 0)
    )
    return repeats[(repeats - run_starts) % 2 == 0]


def _rank_pairs(
    symbols: np.ndarray, positions: np.ndarray, n_symbols: int, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the frequent pairs at ``positions`` by ascending count, and each position's 1-based rank (0 if none).

    Ties are broken by a hash, so a long repeat, whose pairs all tie, shrinks by a constant factor in every pass.
    """
    pairs = np.multiply(symbols[positions], n_symbols, dtype=np.int64)
    pairs += symbols[1:][positions]
    position_bits = len(symbols).bit_length()
    if n_symbols**2 << position_bits < 2**63:
        # Sorting the pair and position packed into one integer is several times faster than argsort.
        pairs <<= position_bits
        pairs |= positions
        pairs.sort()
        np.bitwise_and(pairs, (1 << position_bits) - 1, out=positions)
        pairs >>= position_bits
    else:
        order = np.argsort(pairs)
        pairs, positions = pairs[order], positions[order]

    offsets = find_run_offsets(pairs)
    counts = np.diff(offsets)
    frequent = np.flatnonzero(counts >= min_count)
    frequent = frequent[
        np.argsort(counts[frequent] << 32 | frequent * _GOLDEN_RATIO_32 & 0xFFFFFFFF)
    ]
    pair_ranks = np.zeros(len(counts), np.int32)
    ranks = np.zeros(len(symbols), np.int32)
    pair_ranks[frequent] = np.arange(1, len(frequent) + 1)
    ranks[positions] = np.repeat(pair_ranks, counts)
    return pairs[offsets[frequent]], ranks


def _downcast(numbers: np.ndarray) -> np.ndarray:
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0)))
