"""Vectorized byte-level BPE: pre-tokenization, merging and decoding over whole batches."""

from __future__ import annotations

import heapq
import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from mailstrata.llm.arrays import (
    strings_to_buffers,
    ids_to_list_array,
    lengths_to_offsets,
    buffers_to_strings,
)

_UNASKED, _LETTER, _NUMBER, _OTHER, _WHITE = range(5)
# Suffixes that the pre-tokenizer splits off as a separate word, together with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Bytes that map to their own code point in the vocabulary. The rest map to U+0100, U+0101 and so on.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_MAX_VECTORIZED_LENGTH = 32


class ByteLevelBpe:
    """A plain byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file. Other configurations are rejected."""

    def __init__(self, content: bytes) -> None:
        spec = json.loads(content)
        _check_supported(spec)
        vocabulary = spec["model"]["vocab"]
        self._added = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        self._added_pattern = re.compile(
            b"|".join(map(re.escape, sorted(self._added, key=len)[::-1])) or b"(?!)"
        )
        self._kinds = np.full(0x110000, _UNASKED, np.int8)

        unprintable = sorted(set(range(256)) - set(_PRINTABLE))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE} | {
            chr(256 + n): byte for n, byte in enumerate(unprintable)
        }
        self._byte_ids = np.array(
            [vocabulary[char] for char in sorted(char_to_byte, key=char_to_byte.get)]
        )
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {token_id: token for token, token_id in self._added.items()}
        # The last entry is an empty placeholder for out-of-vocabulary ids.
        self._spelling = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        )

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        self._ranks = {
            vocabulary[left] << 32 | vocabulary[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged_ids = np.array(
            [vocabulary[left + right] for left, right in merges], np.int64
        )
        rank_table = sorted([*self._ranks.items(), (2**63 - 1, len(merges))])
        self._sorted_pairs, self._sorted_ranks = np.array(rank_table).T.copy()

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize ``texts`` into a flat array of words and the offsets that delimit each text.

        A word is an added token, a contraction, a run of whitespace, or a run of letters, of numbers or of other
        symbols with an optional leading space.
        """
        data, text_offsets = strings_to_buffers(texts)
        raw = data.tobytes()
        added_byte_spans = [
            m.span()
            for bounds in zip(text_offsets, text_offsets[1:])
            for m in self._added_pattern.finditer(raw, *bounds)
        ]
        char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        added_char_spans = char_offsets.searchsorted(
            np.array(added_byte_spans, np.int64).reshape(-1, 2)
        )
        is_boundary = np.zeros(len(char_offsets), bool)
        is_boundary[char_offsets.searchsorted(text_offsets)] = is_boundary[
            added_char_spans
        ] = True

        is_word_start = self._word_starts(
            np.frombuffer(raw.decode().encode("utf-32-le"), "<u4"), is_boundary
        )
        for start, stop in added_char_spans:
            is_word_start[start + 1 : stop] = False
        word_offsets = char_offsets[np.flatnonzero(is_word_start)]
        return buffers_to_strings(data, word_offsets), word_offsets.searchsorted(
            text_offsets
        )

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Encode each word's bytes as token ids by merging the leftmost lowest-rank pair until no merge applies.

        Words of equal length are processed as one matrix. Each merge shortens a row by one symbol and moves it to
        the next narrower matrix.
        """
        data, offsets = strings_to_buffers(words)
        symbols = self._byte_ids[data]
        lengths = np.diff(offsets)
        added_indices = np.flatnonzero(
            pc.is_in(words.cast(pa.binary()), pa.array(list(self._added), pa.binary()))
        )
        lengths[added_indices] = 0
        long_indices = np.flatnonzero(lengths > _MAX_VECTORIZED_LENGTH)
        merged = [
            [self._added[data[offsets[i] : offsets[i + 1]].tobytes()]]
            for i in added_indices
        ]
        merged += [
            self._merge_long(symbols[offsets[i] : offsets[i + 1]].tolist())
            for i in long_indices
        ]
        results = [pa.array(merged, pa.list_(pa.int32()))]
        result_indices = [added_indices, long_indices]

        rows = np.empty((0, _MAX_VECTORIZED_LENGTH), np.int64)
        word_indices = np.empty(0, np.int64)
        for width in range(_MAX_VECTORIZED_LENGTH, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            rows = np.concatenate(
                [rows, symbols[offsets[new_indices, None] + np.arange(width)]]
            )
            word_indices = np.concatenate([word_indices, new_indices])
            pairs = rows[:, :-1] << 32 | rows[:, 1:]
            pair_indices = self._sorted_pairs.searchsorted(pairs)
            ranks = np.full(rows.shape, len(self._merged_ids))
            np.copyto(
                ranks[:, :-1],
                self._sorted_ranks[pair_indices],
                where=self._sorted_pairs[pair_indices] == pairs,
            )
            merge_positions = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(rows)), merge_positions]
            can_merge = min_ranks < len(self._merged_ids)
            result_indices.append(word_indices[~can_merge])
            results.append(
                ids_to_list_array(
                    rows[~can_merge].ravel(),
                    width * np.arange(len(result_indices[-1]) + 1),
                )
            )
            rows = rows[can_merge]
            word_indices = word_indices[can_merge]
            merge_positions = merge_positions[can_merge]
            rows[np.arange(len(rows)), merge_positions] = self._merged_ids[
                min_ranks[can_merge]
            ]
            rows = rows[np.arange(width) != merge_positions[:, None] + 1].reshape(
                len(rows), width - 1
            )
        return pa.concat_arrays(results).take(
            np.argsort(np.concatenate(result_indices), kind="stable")
        )

    def spell(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        unknown_id = len(self._spelling) - 1
        lookup_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(
            np.int32
        )
        data, byte_offsets = strings_to_buffers(self._spelling.take(lookup_ids))
        raw_texts = buffers_to_strings(data, byte_offsets[offsets]).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts], pa.string()
        )

    def _word_starts(
        self, code_points: np.ndarray, is_boundary: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the characters that start a word. Words never cross a position set in ``is_boundary``."""
        char_classes = self._kinds_of(code_points)
        is_word_start = is_boundary.copy()
        is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]
        is_last_whitespace = (
            (char_classes[:-1] == _WHITE)
            & (char_classes[1:] != _WHITE)
            & ~is_boundary[1:-1]
        )
        is_word_start[:-2] |= is_last_whitespace
        is_word_start[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))
        apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, char in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(char)]
            is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        return is_word_start

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify each code point. Classes vary by Unicode version, so probe ``tokenizers`` and cache the result."""
        char_classes = self._kinds.take(code_points)
        if char_classes.all():
            return char_classes
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        probes = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
        for code_point in np.unique(code_points[char_classes == _UNASKED]):
            matches = (
                char_class
                for char_class, probe in probes.items()
                if len(pre_tokenize(probe + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matches, _WHITE)
        return self._kinds.take(code_points)

    def _merge_long(self, symbols: list[int | None]) -> list[int]:
        """Apply BPE merges to one word using a heap of pairs, in O(n log n) rather than O(n^2)."""
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 2))
        # The end sentinel also serves as the first symbol's left neighbour (index -1).
        symbols.append(None)

        def rank_at(pos: int) -> int | None:
            if symbols[pos] is None or symbols[next_pos[pos]] is None:
                return None
            return self._ranks.get(symbols[pos] << 32 | symbols[next_pos[pos]])

        heap = sorted(
            (rank, pos)
            for pos in range(len(symbols))
            if (rank := rank_at(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank_at(pos) == rank:
                symbols[pos], symbols[next_pos[pos]] = int(self._merged_ids[rank]), None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    if (rank := rank_at(changed_pos)) is not None:
                        heapq.heappush(heap, (rank, changed_pos))
        return [symbol for symbol in symbols if symbol is not None]


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model["type"] != "BPE"
        or spec["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")
