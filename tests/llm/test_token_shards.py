"""Tests that Re-Pair shards store the reference token IDs losslessly and support random access."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from mailstrata.llm import queries
from mailstrata.llm.grammar import compress
from mailstrata.llm.queries import BYTE_TOKENIZER
from mailstrata.llm.token_shards import (
    Shard,
    read_manifest,
    read_token_shards,
    write_token_shards,
)
from mailstrata.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import (
    documents,
    reference_token_ids,
    get_valid_documents,
    edge_case_documents,
    has_same_rows,
)


def expected_stored_rows(rows):
    expected, start = [], 0
    for doc_id, text in sorted(get_valid_documents(rows)):
        ids = np.array([*reference_token_ids(BYTE_TOKENIZER, text), 0], "<u4")
        expected.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)
    return expected


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from([0, 1, 7, 2**32 - 1]), max_size=6), max_size=40),
    st.integers(2, 4),
    st.data(),
)
def test_grammar_decodes_any_range_and_replaces_frequent_pairs(
    phrases, min_count, data
):
    ids = np.array(
        [token for phrase in phrases for token in phrase * len(phrase)], np.uint32
    )
    grammar = compress(ids, min_count)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert grammar.decode(0, len(ids)).tolist() == ids.tolist()
    assert grammar.decode(start, stop).tolist() == ids[start:stop].tolist()
    pair_counts = Counter(zip(grammar.sequence.tolist(), grammar.sequence[1:].tolist()))
    assert all(
        count < min_count
        for (left, right), count in pair_counts.items()
        if left != right
    )


def test_most_frequent_pair_is_replaced_first():
    grammar = compress(np.array([1, 2, 3, 8, 1, 2, 3, 9, 2, 3], np.uint32), min_count=2)
    assert grammar.alphabet[[grammar.lefts[0], grammar.rights[0]]].tolist() == [2, 3]
    assert grammar.lengths[grammar.sequence].tolist() == [3, 1, 3, 1, 2]


def test_long_repeat_is_compressed_and_supports_random_access():
    random_ids = np.random.default_rng(0).integers(0, 50_000, 5000).astype(np.uint32)
    ids = np.concatenate([np.tile(random_ids[:500], 400), random_ids[500:]])
    grammar = compress(ids)
    assert len(grammar.sequence) < 4500 + 30
    for start in (0, 123_456, 199_990, 203_333):
        assert (grammar.decode(start, start + 700) == ids[start : start + 700]).all()
    with pytest.raises(IndexError):
        grammar.decode(len(ids) - 1, len(ids) + 1)


def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, tmp_path, many_partitions
):
    rows = edge_case_documents()
    shard_dir = str(tmp_path)
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    manifest = write_token_shards(
        documents(spark, rows), shard_dir, tokenizer_path, 0, shard_tokens=1500
    ).collect()
    assert len(manifest) > 5
    assert sum(shard.n_bytes for shard in manifest) < 1.5 * sum(
        shard.n_tokens for shard in manifest
    )
    assert has_same_rows(
        read_token_shards(spark, shard_dir), expected_stored_rows(rows)
    )
    expected_in_range = [
        row for row in expected_stored_rows(rows) if 3 <= row[0] <= 101
    ]
    assert has_same_rows(
        read_token_shards(spark, shard_dir, (3, 101)), expected_in_range
    )

    first_entry = min(manifest, key=lambda shard: shard.start)
    shard = Shard.from_bytes(np.memmap(tmp_path / first_entry.file_path, mode="r"))
    assert (
        shard.grammar.decode(*shard.offsets[:2]).tobytes()
        == expected_stored_rows(rows)[0][3]
    )

    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, rows), shard_dir, tokenizer_path, 0)
    # Deliberately corrupt the shard file.
    with (tmp_path / first_entry.file_path).open("ab") as file:
        file.write(bytes(8))
    with pytest.raises(PythonException, match="not the shard"):
        read_token_shards(spark, shard_dir).collect()


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_token_shards(
        documents(spark, []), str(tmp_path), resolve_tokenizer_path(BYTE_TOKENIZER), 0
    )
    assert read_manifest(spark, str(tmp_path)).isEmpty()
    assert read_token_shards(spark, str(tmp_path)).collect() == []


def test_round_trip_job_returns_offsets_and_checksums(spark, samples):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(samples / "sf0.001/documents.parquet").to_pylist()
    ]
    expected = [(*row[:3], zlib.crc32(row[3])) for row in expected_stored_rows(rows)]
    assert has_same_rows(
        queries.token_shard_round_trip(spark, str(samples / "sf0.001")), expected
    )
