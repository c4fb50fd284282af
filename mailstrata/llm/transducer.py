"""A lexicon mapping words to token ids, as a minimal acyclic subsequential transducer (Mihov and Maurel, 2001).

Each arc consumes one byte and emits the common prefix of the remaining token ids of all words that use it.
Emitting ids this early lets words with the same suffix and suffix output share states, so both prefixes and
suffixes are stored once. The file consists of a few flat arrays, which workers memory-map and share.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import groupby
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from mailstrata.llm.arrays import (
    strings_to_buffers,
    ids_to_list_array,
    lengths_to_offsets,
    pack_arrays,
    concat_ranges,
    unpack_arrays,
)

_MAGIC = b"LEXFST01"
_NOT_FINAL = -1


class Lexicon(NamedTuple):
    """A transducer stored as flat arrays. The last state is the initial state.

    ``arc_keys`` holds ``256 * state + byte`` in ascending order. ``arc_outputs`` and ``final_outputs`` index the
    lists in ``output_ids``, which are delimited by ``output_offsets``; list 0 is empty.
    """

    arc_keys: np.ndarray
    arc_targets: np.ndarray
    arc_outputs: np.ndarray
    final_outputs: np.ndarray
    output_offsets: np.ndarray
    output_ids: np.ndarray

    @classmethod
    def mapped(cls, path: str) -> Lexicon:
        """Memory-map a file containing the output of :func:`compile_lexicon`."""
        return cls(*unpack_arrays(_MAGIC, np.memmap(path, mode="r")))

    def translate(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return the indices and token ids of the words found in the lexicon. Traversal is vectorized over words."""
        data, offsets = strings_to_buffers(words)
        lengths = np.diff(offsets)
        # Each word has one output per byte, plus a final output.
        outputs = np.zeros(len(data) + len(words), np.int32)
        first_output = offsets[:-1] + np.arange(len(words))
        accepted = np.zeros(len(words), bool)
        active = np.arange(len(words))
        states = np.full(len(words), len(self.final_outputs) - 1)
        depth = 0
        while len(active):
            at_end = lengths[active] == depth
            final_outputs = self.final_outputs[states[at_end]]
            accepted[active[at_end]] = final_outputs != _NOT_FINAL
            outputs[first_output[active[at_end]] + depth] = final_outputs
            active = active[~at_end]
            keys = states[~at_end].astype(np.int64) << 8 | data[offsets[active] + depth]
            arcs = np.searchsorted(self.arc_keys, keys)
            has_arc = self.arc_keys[arcs] == keys
            active, arcs = active[has_arc], arcs[has_arc]
            outputs[first_output[active] + depth] = self.arc_outputs[arcs]
            states, depth = self.arc_targets[arcs], depth + 1

        match_indices = np.flatnonzero(accepted)
        emitted = outputs[
            concat_ranges(first_output[match_indices], lengths[match_indices] + 1)
        ]
        starts = self.output_offsets[emitted]
        sizes = self.output_offsets[emitted + 1] - starts
        word_offsets = lengths_to_offsets(sizes)[
            lengths_to_offsets(lengths[match_indices] + 1)
        ]
        return match_indices, ids_to_list_array(
            self.output_ids[concat_ranges(starts, sizes)], word_offsets
        )


def compile_lexicon(entries: Mapping[bytes, tuple[int, ...]]) -> bytes:
    """Build and serialize the minimal transducer that maps each word to its token ids and rejects other input."""
    states: dict[tuple[int, tuple[tuple[int, int, int], ...]], int] = {}
    outputs: dict[tuple[int, ...], int] = {(): 0}

    def build_state(words: list[bytes], depth: int, n_emitted: int) -> int:
        """Get or create the state for sorted words that share their first ``depth`` bytes and ``n_emitted`` ids."""
        final_output, arcs = _NOT_FINAL, []
        if words and len(words[0]) == depth:
            final_output = outputs.setdefault(
                entries[words[0]][n_emitted:], len(outputs)
            )
            words = words[1:]
        for byte, group in groupby(words, lambda word: word[depth]):
            arc_words = list(group)
            prefix_ids = (
                entries[arc_words[0]]
                if len(arc_words) == 1
                else commonprefix([entries[word] for word in arc_words])
            )
            output = outputs.setdefault(prefix_ids[n_emitted:], len(outputs))
            arcs.append(
                (byte, build_state(arc_words, depth + 1, len(prefix_ids)), output)
            )
        return states.setdefault((final_output, tuple(arcs)), len(states))

    build_state(sorted(entries), 0, 0)
    arcs = [
        (state << 8 | byte, *arc)
        for (_, state_arcs), state in states.items()
        for byte, *arc in state_arcs
    ]
    # Append a sentinel arc to keep binary search results in bounds.
    keys, targets, arc_outputs = np.array([*arcs, (len(states) << 8, 0, 0)], np.int64).T
    final_outputs = [final_output for final_output, _ in states]
    sizes = [len(ids) for ids in outputs]
    int32_fields = [
        targets,
        arc_outputs,
        final_outputs,
        lengths_to_offsets(sizes),
        [token for ids in outputs for token in ids],
    ]
    return pack_arrays(
        _MAGIC, [keys, *(np.array(values, np.int32) for values in int32_fields)]
    )
