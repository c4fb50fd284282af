"""Tokenization with the ``tokenizers`` library, with caching to avoid re-encoding repeated words.

Texts are split at existing pre-token boundaries, so concatenating the token ids of the chunks gives the token ids
of the full text. Each worker caches encoded chunks and calls the library only on cache misses.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from mailstrata.llm.arrays import strings_to_buffers, buffers_to_strings
from mailstrata.llm.tasks import distribute_file

# About 30 MB per worker, stored as flat arrays rather than Python objects.
MAX_CACHED_CHUNKS = 650_000

_CACHE_SCHEMA = pa.schema([("chunk", pa.large_binary()), ("ids", pa.large_binary())])
_MAX_CACHED_CHUNK_BYTES = 64
_MAX_FRAGMENTS = 256
_END_OF_LATIN = 0x100
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_PROBE_TEXT = "It's 3.14, so;  they'll say:\n\n CaféAu lait!\nÉté.\nSo (Ἀθῆναι?) 日本語 e\u0301 \u0301x   a.b..  Z. "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of tokenizer file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return Path(folder, name)


def distribute_tokenizer(spark: SparkSession, path: str | Path) -> str:
    """Distribute a local tokenizer file to the executors and return its ``SparkFiles`` name."""
    return distribute_file(spark, Path(path).read_bytes(), ".json")


@lru_cache(maxsize=1)
def shared_tokenizer(name: str) -> CachingTokenizer:
    """Return the worker's cached tokenizer for a name from :func:`distribute_tokenizer`. Call within a task."""
    # Disable tokenizer parallelism because Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingTokenizer(Tokenizer.from_file(SparkFiles.get(name)))


def append_end_id(
    token_ids: np.ndarray, offsets: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to every text and return the updated token ids and offsets."""
    return np.insert(token_ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class CachingTokenizer:
    """Cached equivalent of ``tokenizer.encode(text, add_special_tokens=False).ids``, without truncation or padding.

    A chunk that is a single Latin-alphabet word goes directly to the tokenizer's model, using a per-character
    translation table built from the normalizer and pre-tokenizer. Falls back to encoding whole texts if a probe
    shows that the tokenizer does not process chunks and characters independently.
    """

    def __init__(self, tokenizer: Tokenizer, capacity: int = MAX_CACHED_CHUNKS) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._capacity = capacity
        self._remembered = _CACHE_SCHEMA.empty_table()
        self._spelling = [
            self._spelled(chr(code_point)) for code_point in range(_END_OF_LATIN)
        ]
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probe_text = _PROBE_TEXT + "".join(
            f"a {token} b{token}. c" for token in added_tokens
        )
        self.cuts_texts = True
        self.cuts_texts = self.encode(pa.array([probe_text]))[
            0
        ].tobytes() == self._encode_text(probe_text)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets that delimit each text."""
        if self.cuts_texts:
            data, text_offsets = strings_to_buffers(texts)
            split_mask = _find_safe_split_points(data)
            split_mask[text_offsets] = True
            chunk_offsets = np.flatnonzero(split_mask)
            chunks = buffers_to_strings(data, chunk_offsets).dictionary_encode()
            encoded = self._encode_chunks(chunks.dictionary).take(chunks.indices)
            text_starts = chunk_offsets.searchsorted(text_offsets)
        else:
            encoded = pa.array(
                map(self._encode_text, texts.to_pylist()), pa.large_binary()
            )
            text_starts = slice(None)
        token_bytes, offsets = strings_to_buffers(encoded)
        return token_bytes.view(np.uint32), offsets[text_starts] // 4

    def _encode_chunks(self, distinct_chunks: pa.Array) -> pa.Array:
        match_indices = pc.index_in(self._remembered["chunk"], distinct_chunks)
        hit_indices = match_indices.drop_null().to_numpy()
        cached_ids = self._remembered["ids"].filter(match_indices.is_valid())
        miss_indices = np.delete(np.arange(len(distinct_chunks)), hit_indices)
        new_chunks = distinct_chunks.take(miss_indices)
        new_ids = pa.array(
            map(self._encode_chunk, new_chunks.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        self._remember(pa.table([new_chunks, new_ids], schema=_CACHE_SCHEMA))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )

    def _remember(self, entries: pa.Table) -> None:
        cacheable = entries.filter(
            pc.less_equal(pc.binary_length(entries["chunk"]), _MAX_CACHED_CHUNK_BYTES)
        )
        cache = pa.concat_tables([self._remembered, cacheable])
        # Frequent chunks tend to be cached early, so keep the older half on eviction.
        cache = cache[: self._capacity // 2] if len(cache) > self._capacity else cache
        self._remembered = (
            cache.combine_chunks()
            if cache["chunk"].num_chunks > _MAX_FRAGMENTS
            else cache
        )

    def _encode_chunk(self, chunk: bytes) -> bytes:
        text = chunk.decode()
        if not _LATIN_WORD.fullmatch(text):
            return self._encode_text(text)
        return array(
            "I",
            [
                token.id
                for token in self._model.tokenize(text.translate(self._spelling))
            ],
        ).tobytes()

    def _encode_text(self, text: str) -> bytes:
        return array(
            "I",
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
        ).tobytes()

    def _spelled(self, character: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = (
            character if normalizer is None else normalizer.normalize_str(character)
        )
        return (
            normalized
            if pre_tokenizer is None
            else "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(normalized))
        )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where text can be split safely.

    These are a space or newline after a known non-whitespace character, a period or comma after an ASCII letter,
    and an ASCII letter directly after such a newline.
    """
    after_non_space = np.zeros(len(data), bool)
    after_non_space[1:] = _in_range(data[:-1], 0x21, 0x7E)
    # In UTF-8, non-ASCII whitespace starts with one of the bytes C2, E1, E2 and E3.
    after_non_space[2:] |= _in_range(data[:-2], 0xC3, 0xDF)
    after_non_space[3:] |= (data[:-3] == 0xE0) | _in_range(data[:-3], 0xE4, 0xEF)
    is_letter = _in_range(data | 0x20, ord("a"), ord("z"))
    is_newline = data == ord("\n")
    split_mask = np.append(after_non_space & ((data == ord(" ")) | is_newline), False)
    split_mask[1:-1] |= is_letter[:-1] & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    split_mask[1:-1] |= (after_non_space & is_newline)[:-1] & is_letter[1:]
    return split_mask


def _in_range(data: np.ndarray, low: int, high: int) -> np.ndarray:
    return data - np.uint8(low) <= high - low
