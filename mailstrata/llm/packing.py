"""Pack examples into training sequences using the dot-product heuristic for vector bin packing.

A sequence has three capacities: tokens, segments and loss tokens. It is filled greedily: of the examples that fit,
pick the one whose demand has the largest dot product with the remaining capacity, both normalized by the total
capacity (Panigrahy et al., 2011). A sequence with little loss capacity left therefore favours examples with long
prompts, and vice versa. Each task packs the batches it reads, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    raise_error,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from mailstrata.llm.arrays import ids_to_binary_array, lengths_to_offsets
from mailstrata.llm.corpus import select_documents, sanitize_text
from mailstrata.llm.tasks import (
    Batches,
    map_batches,
    iter_text_batches,
    with_task_offset,
)
from mailstrata.llm.tokenizing import (
    distribute_tokenizer,
    shared_tokenizer,
    append_end_id,
)
from mailstrata.scratch import materialize

# Bytes of text in each pool of examples that are packed together.
_POOL_BYTES = 2 << 20
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "loss_tokens bigint, token_ids binary"
)


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for one sequence.

    An example that exceeds a limit on its own is always split. Others are split only to fill a sequence that would
    have more than ``padding`` unused tokens. With ``padding=None``, which suits instruction data, they stay whole.
    """

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048
    padding: int | None = None

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError(
                "A sequence needs room for at least one token, segment and loss-bearing token."
            )


class Piece(NamedTuple):
    """A slice of an example: ``length`` tokens from ``start``. The last ``loss_tokens`` contribute to the loss."""

    example: int
    start: int
    length: int
    loss_tokens: int
    sequence: int
    offset: int


class Packer:
    """Packs successive pools of examples. The last sequence of a pool stays open for the next pool."""

    def __init__(self, limits: SequenceLimits) -> None:
        self._limits = limits
        self._capacity = np.array(
            [limits.tokens, limits.segments, limits.loss_tokens], float
        )
        self._room = self._capacity.copy()
        self._sequence = 0

    def pack(
        self, n_tokens: np.ndarray, n_prompt_tokens: np.ndarray
    ) -> Iterator[Piece]:
        """Yield pieces covering all ``n_tokens`` of each example. The first ``n_prompt_tokens`` are loss-masked."""
        remaining = n_tokens.astype(float)
        remaining_prompt = n_prompt_tokens.astype(float)
        full_demands = _fit_longest_prefixes(
            remaining, remaining_prompt, self._capacity
        )
        n_unplaced = remaining.sum()
        while n_unplaced:
            demands = full_demands
            example = self._best_fit(demands)
            if (
                example is None
                and self._limits.padding is not None
                and self._room[0] > self._limits.padding
            ):
                demands = _fit_longest_prefixes(remaining, remaining_prompt, self._room)
                example = self._best_fit(demands)
            if example is None:
                self._room, self._sequence = self._capacity.copy(), self._sequence + 1
                continue
            length, _, loss_tokens = demands[:, example]
            start = n_tokens[example] - remaining[example]
            offset = self._capacity[0] - self._room[0]
            yield Piece(
                *map(int, (example, start, length, loss_tokens, self._sequence, offset))
            )
            self._room -= demands[:, example]
            n_unplaced -= length
            remaining[example] -= length
            remaining_prompt[example] -= length - loss_tokens
            full_demands[:, example] = _fit_longest_prefixes(
                remaining[example], remaining_prompt[example], self._capacity
            )

    def _best_fit(self, demands: np.ndarray) -> int | None:
        free_tokens, free_segments, free_loss_tokens = self._room
        if not (free_tokens and free_segments):
            return None
        scores = self._room / self._capacity**2 @ demands
        scores *= (demands[0] <= free_tokens) & (demands[2] <= free_loss_tokens)
        best = int(scores.argmax())
        return best if scores[best] else None


def pack_examples(
    docs: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
) -> DataFrame:
    """Tokenize and pack examples, each an optional loss-masked prompt followed by the text and ``end_id``.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the example's ``doc_tokens``, its
    0-based ``sequence_id`` and ``offset`` in that sequence, the number of trailing ``loss_tokens``, and ``token_ids``
    as little-endian unsigned 32-bit integers. Pieces are materialized before global sequence ids are assigned, so
    every reader sees the same packing even if tasks are retried.

    A null or empty text becomes just ``end_id``, and a long one is split into as many pieces as needed. Ties go to
    the earlier example. Duplicate rows are each packed. Rows with a null id are dropped, other columns are ignored,
    and empty input returns no rows.
    """
    extra_cols = {"prompt": sanitize_text(prompt_col)} if prompt_col else {}
    tokenizer = distribute_tokenizer(docs.sparkSession, tokenizer_path)
    pack_fn = partial(_pack_batches, tokenizer=tokenizer, end_id=end_id, limits=limits)
    packed_df = map_batches(
        select_documents(docs, id_col, text_col, **extra_cols), pack_fn, _PIECE_SCHEMA
    )
    pieces = materialize(packed_df.withColumn("task", spark_partition_id()), "pieces")
    offset_df = with_task_offset(pieces, F.max("sequence_id") + 1)
    return offset_df.withColumn("sequence_id", col("base") + col("sequence_id")).drop(
        "task", "base"
    )


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Assemble the pieces from :func:`pack_examples` into padded training sequences, one row per ``sequence_id``.

    ``token_ids`` holds the sequence's ``n_tokens`` ids, right-padded with ``pad_id`` to ``limits.tokens``.
    ``segments`` lists each piece's ``doc_id``, ``start``, ``loss_start`` and ``end``, from which attention and loss
    masks can be derived. Each aggregation group is one sequence, so the limits bound its size. Empty input returns
    no rows, and the job fails on sequences that are too long because they were packed with a higher token limit.
    """
    end = col("offset") + col("length")
    bounds = {
        "start": col("offset"),
        "loss_start": end - col("loss_tokens"),
        "end": end,
    }
    segment = struct(
        "doc_id", *(bound.alias(name) for name, bound in bounds.items())
    ).alias("segment")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", segment, "token_ids"))).alias(
            "pieces"
        ),
    )

    def pad_sequence(ids: Column) -> Column:
        padded_ids = rpad(ids, 4 * limits.tokens, lit(pad_id.to_bytes(4, "little")))
        overflow_error = raise_error(
            f"A sequence holds more than {limits.tokens} tokens."
        )
        return when(col("n_tokens") <= limits.tokens, padded_ids).otherwise(
            overflow_error
        )

    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids), pad_sequence
    )
    return sequences.withColumns(
        {"token_ids": token_ids, "segments": col("pieces.segment")}
    ).drop("pieces")


def _fit_longest_prefixes(
    remaining: np.ndarray, remaining_prompt: np.ndarray, capacity: np.ndarray
) -> np.ndarray:
    """Return the token, segment and loss-token demand of each example's longest prefix that fits in ``capacity``."""
    tokens = np.minimum(
        np.minimum(remaining, capacity[0]), remaining_prompt + capacity[2]
    )
    return np.array([tokens, tokens > 0, np.maximum(tokens - remaining_prompt, 0)])


def _pack_batches(
    batches: Batches, tokenizer: str, end_id: int, limits: SequenceLimits
) -> Batches:
    packer = Packer(limits)
    for batch in iter_text_batches(batches, _POOL_BYTES):
        ids, offsets = append_end_id(
            *shared_tokenizer(tokenizer).encode(batch["text"]), end_id
        )
        n_prompt_tokens = np.zeros(len(batch), np.int64)
        if "prompt" in batch.schema.names:
            prompt_ids, prompt_offsets = shared_tokenizer(tokenizer).encode(
                batch["prompt"]
            )
            n_prompt_tokens = np.diff(prompt_offsets)
            ids = np.insert(ids, np.repeat(offsets[:-1], n_prompt_tokens), prompt_ids)
            offsets = offsets + prompt_offsets
        n_tokens = np.diff(offsets)
        pieces = Piece(
            *np.array(list(packer.pack(n_tokens, n_prompt_tokens)), np.int64).T
        )
        starts = offsets[pieces.example] + pieces.start
        piece_ids = np.concatenate(
            [
                ids[start : start + length]
                for start, length in zip(starts, pieces.length)
            ]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(pieces.example),
                "start": pieces.start,
                "length": pieces.length,
                "doc_tokens": n_tokens[pieces.example],
                "sequence_id": pieces.sequence,
                "offset": pieces.offset,
                "loss_tokens": pieces.loss_tokens,
                "token_ids": ids_to_binary_array(
                    piece_ids, lengths_to_offsets(pieces.length)
                ),
            }
        )
