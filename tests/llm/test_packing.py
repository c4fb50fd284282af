"""Tests for sequence packing: token coverage, padding overhead, and token, segment and loss token limits."""

from __future__ import annotations

import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from mailstrata.llm import queries
from mailstrata.llm.packing import (
    SequenceLimits,
    Packer,
    pack_examples,
    build_padded_sequences,
)
from mailstrata.llm.queries import WORD_TOKENIZER
from mailstrata.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import (
    documents,
    reference_token_ids,
    get_valid_documents,
    edge_case_documents,
)


def group_pieces(pieces, group_key, sort_key):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: getattr(piece, sort_key)):
        groups[getattr(piece, group_key)].append(piece)
    return groups


def assert_within_limits(sequences, limits):
    assert sorted(sequences) == list(range(len(sequences)))
    for pieces in sequences.values():
        *offsets, n_tokens = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets
        assert n_tokens <= limits.tokens and len(pieces) <= limits.segments
        assert sum(piece.loss_tokens for piece in pieces) <= limits.loss_tokens


def unpack_token_ids(pieces):
    return np.frombuffer(b"".join(piece.token_ids for piece in pieces), "<u4").tolist()


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(
            st.tuples(st.integers(0, 30), st.integers(1, 30)), min_size=1, max_size=12
        ),
        max_size=3,
    ),
    st.builds(
        SequenceLimits,
        st.integers(1, 40),
        st.integers(1, 5),
        st.integers(1, 40),
        st.none() | st.integers(0, 5),
    ),
)
def test_every_token_is_packed_once_within_limits(batches, limits):
    packer, all_pieces = Packer(limits), []
    for batch in batches:
        prompt_lengths, reply_lengths = np.array(batch).T
        pieces = list(packer.pack(prompt_lengths + reply_lengths, prompt_lengths))
        by_example = group_pieces(pieces, "example", "start")
        for example, (prompt_length, reply_length) in enumerate(batch):
            example_pieces = by_example[example]
            *starts, n_tokens = accumulate(
                (piece.length for piece in example_pieces), initial=0
            )
            assert [
                piece.start for piece in example_pieces
            ] == starts and n_tokens == prompt_length + reply_length
            assert sum(piece.loss_tokens for piece in example_pieces) == reply_length
            if (
                limits.padding is None
                and n_tokens <= limits.tokens
                and reply_length <= limits.loss_tokens
            ):
                assert len(example_pieces) == 1
        all_pieces += pieces
    assert_within_limits(group_pieces(all_pieces, "sequence", "offset"), limits)


def test_dot_product_heuristic_pairs_long_replies_with_long_prompts():
    prompt_lengths = np.array([45] * 20 + [5] * 20)
    pieces = Packer(SequenceLimits(tokens=100, segments=4, loss_tokens=50)).pack(
        np.full(40, 50), prompt_lengths
    )
    sequences = group_pieces(pieces, "sequence", "offset")
    assert [
        [piece.loss_tokens for piece in pieces] for pieces in sequences.values()
    ] == [[45, 5]] * 20


def test_examples_just_over_half_capacity_are_split_only_with_padding_limit():
    def count_sequences(padding):
        return (
            list(
                Packer(SequenceLimits(padding=padding)).pack(
                    np.full(200, 1100), np.zeros(200)
                )
            )[-1].sequence
            + 1
        )

    assert (count_sequences(None), count_sequences(8)) == (200, 108)


def test_edge_case_documents_round_trip(spark):
    rows = edge_case_documents()
    limits = SequenceLimits(tokens=512, segments=4, loss_tokens=500)
    pieces = pack_examples(
        documents(spark, rows), resolve_tokenizer_path(WORD_TOKENIZER), 1, limits
    ).collect()
    assert_within_limits(group_pieces(pieces, "sequence_id", "offset"), limits)
    expected = defaultdict(list)
    for doc_id, text in get_valid_documents(rows):
        expected[doc_id] += [*reference_token_ids(WORD_TOKENIZER, text), 1]
    assert {
        doc_id: unpack_token_ids(doc_pieces)
        for doc_id, doc_pieces in group_pieces(pieces, "doc_id", "start").items()
    } == expected


def test_prompts_precede_replies_and_are_excluded_from_loss(spark):
    # Synthetic instruction examples.
    rows = [
        (1, "Name a colour.", "Green."),
        (2, None, "No prompt"),
        (3, "No reply", None),
    ]
    examples_df = spark.createDataFrame(
        rows, "doc_id long, question string, text string"
    ).coalesce(1)
    pieces = pack_examples(
        examples_df, resolve_tokenizer_path(WORD_TOKENIZER), 1, prompt_col="question"
    ).collect()
    for piece, (_, *texts) in zip(sorted(pieces), rows, strict=True):
        prompt_ids, reply_ids = (
            reference_token_ids(WORD_TOKENIZER, text) for text in texts
        )
        assert (unpack_token_ids([piece]), piece.loss_tokens) == (
            [*prompt_ids, *reply_ids, 1],
            len(reply_ids) + 1,
        )


def test_segment_offsets_locate_prompts_and_replies_in_padded_sequences(spark):
    # Synthetic instruction examples.
    rows = [
        (i, "Count the sheep. " * (i % 4), "One more. " * (i % 7)) for i in range(30)
    ]
    limits = SequenceLimits(tokens=48, segments=3, loss_tokens=32)
    pad_id = 49407
    examples_df = spark.createDataFrame(
        rows, "doc_id long, question string, text string"
    ).coalesce(2)
    pieces_df = pack_examples(
        examples_df,
        resolve_tokenizer_path(WORD_TOKENIZER),
        1,
        limits,
        prompt_col="question",
    )
    actual = []
    for sequence in build_padded_sequences(pieces_df, pad_id, limits).collect():
        token_ids = unpack_token_ids([sequence])
        assert len(token_ids) == 48 and token_ids[sequence.n_tokens :] == [pad_id] * (
            48 - sequence.n_tokens
        )
        _, starts, _, ends = zip(*sequence.segments)
        assert (*starts, sequence.n_tokens) == (0, *ends)
        actual += [
            (doc_id, token_ids[start:loss_start], token_ids[loss_start:end])
            for doc_id, start, loss_start, end in sequence.segments
        ]
    assert sorted(actual) == [
        (
            doc_id,
            reference_token_ids(WORD_TOKENIZER, prompt),
            [*reference_token_ids(WORD_TOKENIZER, reply), 1],
        )
        for doc_id, prompt, reply in rows
    ]
    with pytest.raises(SparkRuntimeException, match="more than 8 tokens"):
        build_padded_sequences(pieces_df, pad_id, SequenceLimits(tokens=8)).collect()


def test_empty_input_returns_no_rows_and_zero_capacity_is_rejected(spark):
    pieces_df = pack_examples(
        documents(spark, []), resolve_tokenizer_path(WORD_TOKENIZER), 1
    )
    assert (
        pieces_df.collect()
        == build_padded_sequences(pieces_df, pad_id=0).collect()
        == []
    )
    with pytest.raises(ValueError, match="room"):
        SequenceLimits(segments=0)


def test_job_keeps_padding_under_one_percent(spark, samples):
    data_dir = str(samples / "sf0.01")
    pieces = queries.packed_sequences(spark, data_dir).collect()
    sequences = group_pieces(pieces, "sequence_id", "offset")
    assert_within_limits(sequences, queries.DOCUMENT_LIMITS)
    rows = spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    token_ids = {
        row.doc_id: np.array([*reference_token_ids(WORD_TOKENIZER, row.text), 1], "<u4")
        for row in rows
    }
    assert (
        sum(map(len, token_ids.values()))
        == sum(piece.length for piece in pieces)
        > 0.99 * 2048 * len(sequences)
    )
    for piece in pieces:
        assert piece.doc_tokens == len(token_ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
