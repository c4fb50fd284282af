"""Test that BPE encoding and decoding with the transducer lexicon match the reference ``tokenizers`` library."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mailstrata.llm import bpe, queries
from mailstrata.llm.byte_level import ByteLevelBpe
from mailstrata.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from mailstrata.llm.tokenizing import resolve_tokenizer_path
from mailstrata.llm.transducer import Lexicon, compile_lexicon
from tests.llm.support import (
    documents,
    reference_token_ids,
    library_tokenizer,
    get_valid_documents,
    edge_case_documents,
    generate_text,
    has_same_rows,
)
from tests.llm.support import tricky_texts

short_words = st.lists(st.sampled_from([b"a", b"b", b"\x00", b"\xff"]), max_size=5).map(
    b"".join
)


@pytest.fixture(scope="module")
def rules():
    return ByteLevelBpe(resolve_tokenizer_path(BYTE_TOKENIZER).read_bytes())


@pytest.fixture(scope="module")
def mapped(tmp_path_factory):
    def compile_and_mmap(entries):
        path = tmp_path_factory.mktemp("lexicon") / "words.fst"
        path.write_bytes(compile_lexicon(entries))
        return Lexicon.mapped(str(path))

    return compile_and_mmap


@settings(max_examples=400, deadline=None)
@given(st.lists(tricky_texts, max_size=6))
def test_split_and_merge_match_reference(rules, batch):
    words, offsets = rules.split(pa.array(batch, pa.string()))
    ids = rules.merge(words).to_pylist()
    actual = [sum(ids[start:stop], []) for start, stop in zip(offsets, offsets[1:])]
    assert actual == [reference_token_ids(BYTE_TOKENIZER, text) for text in batch]


@pytest.mark.parametrize(
    "word",
    [
        "a" * 33,
        "=" * 1001,
        "".join(filter(str.isalpha, generate_text(1, 3000))),
        "日本語" * 50,
    ],
)
def test_merge_matches_reference_for_long_words(rules, word):
    assert rules.merge(pa.array([word])).to_pylist() == [
        reference_token_ids(BYTE_TOKENIZER, word)
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 50_300), max_size=12))
def test_decoding_arbitrary_ids_matches_reference(rules, ids):
    expected = library_tokenizer(BYTE_TOKENIZER).decode(ids, skip_special_tokens=False)
    assert rules.spell(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [expected]


@settings(max_examples=60, deadline=None)
@given(
    st.dictionaries(short_words, st.lists(st.integers(0, 2), max_size=4).map(tuple)),
    st.lists(short_words),
)
def test_lexicon_translates_only_known_words(mapped, entries, extra_words):
    words = [*extra_words, *entries]
    matched_indices, ids = mapped(entries).translate(pa.array(words, pa.binary()))
    expected = {
        index: list(entries[word])
        for index, word in enumerate(words)
        if word in entries
    }
    assert dict(zip(matched_indices.tolist(), ids.to_pylist())) == expected


def test_lexicon_shares_suffixes_and_is_memory_mapped(mapped):
    stems = {b"w": 1, b"t": 2, b"b": 3}
    suffixes = {b"": (), b"ed": (7,), b"ing": (8,)}
    lexicon = mapped(
        {
            stem + b"alk" + suffix: (n, *ids)
            for stem, n in stems.items()
            for suffix, ids in suffixes.items()
        }
    )
    assert len(lexicon.final_outputs) == len(
        ["", "w", "wa", "wal", "walk", "walke", "walki", "walkin", "walked"]
    )
    assert isinstance(lexicon.arc_keys.base, np.memmap)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelBpe(resolve_tokenizer_path(WORD_TOKENIZER).read_bytes())


@pytest.mark.parametrize("max_words", [0, 40, bpe.MAX_LEXICON_WORDS])
def test_edge_case_encoding_is_independent_of_lexicon_size(spark, max_words):
    docs_df = documents(spark, edge_case_documents())
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    encoded_df = bpe.encode(
        docs_df,
        path,
        lexicon=bpe.build_lexicon(bpe.count_words(docs_df, path), path, max_words),
    )
    assert has_same_rows(
        encoded_df,
        [
            (doc_id, reference_token_ids(BYTE_TOKENIZER, text))
            for doc_id, text in get_valid_documents(edge_case_documents())
        ],
    )


def test_decode_skips_nulls_and_overwrites_conflicting_column(spark):
    rows = [(1, None, "old"), (2, [], "old"), (3, [64, None, -1, 99_999, 65], None)]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<int>, text string")
    assert has_same_rows(
        bpe.decode(encoded_df, resolve_tokenizer_path(BYTE_TOKENIZER)),
        [(1, ""), (2, ""), (3, "ab")],
    )


def test_empty_input_returns_no_rows(spark):
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    assert bpe.decode(bpe.encode(documents(spark, []), path), path).collect() == []


def test_round_trip_digests_match_reference(spark, samples):
    expected = []
    for row in pq.read_table(samples / "sf0.001/documents.parquet").to_pylist():
        ids = reference_token_ids(BYTE_TOKENIZER, row["text"])
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"])
        ]
        expected.append((row["doc_id"], len(ids), *digests))
    assert has_same_rows(
        queries.bpe_round_trip(spark, str(samples / "sf0.001")), expected
    )
