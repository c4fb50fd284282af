"""Tests that chunk caching produces the same token IDs as the reference tokenizer."""

from __future__ import annotations

from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from mailstrata.llm.tasks import iter_text_batches, iter_group_batches
from mailstrata.llm.tokenizing import CachingTokenizer, resolve_tokenizer_path
from tests.llm.support import (
    TOKENIZERS,
    reference_token_ids,
    library_tokenizer,
    tricky_texts,
)


@cache
def forgetful_tokenizer(name):
    return CachingTokenizer(library_tokenizer(name), capacity=50)


def encode_texts(tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=400, deadline=None)
@given(st.lists(tricky_texts, max_size=6))
def test_chunked_encoding_matches_reference(name, batch):
    assert forgetful_tokenizer(name).cuts_texts
    assert encode_texts(forgetful_tokenizer(name), batch) == [
        reference_token_ids(name, text) for text in batch
    ]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_latin_character_encoding_matches_reference(name):
    batch = [
        f"{chr(codepoint)}a b{chr(codepoint)}c {chr(codepoint)} \n{chr(codepoint)}\nd"
        for codepoint in range(0x250)
    ]
    assert encode_texts(forgetful_tokenizer(name), batch) == [
        reference_token_ids(name, text) for text in batch
    ]


def test_falls_back_to_full_texts_when_chunking_is_unsupported():
    base_tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZERS[0])))
    base_tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=True)
    tokenizer = CachingTokenizer(base_tokenizer)
    batch = ["One, two.\nThree", ""]
    assert not tokenizer.cuts_texts
    assert encode_texts(tokenizer, batch) == [
        base_tokenizer.encode(text).ids for text in batch
    ]


def test_text_batches_are_size_bounded_and_preserve_all_rows():
    batch = pa.record_batch({"text": ["ab", "", "cd", "x" * 9, "e"]})
    sub_batches = [
        sub_batch["text"].to_pylist()
        for sub_batch in iter_text_batches(iter([batch]), max_bytes=4)
    ]
    assert sub_batches == [["ab", "", "cd"], ["x" * 9], ["e"]]


def test_groups_are_not_split_across_batches():
    batches = [
        pa.record_batch({"key": keys})
        for keys in ([1, 1], [1, 1], [1, 2], [2, 3], [3, 3])
    ]
    batch_keys = [
        table["key"].to_pylist()
        for table in iter_group_batches(iter(batches), "key", min_rows=1)
    ]
    assert batch_keys == [[1] * 5, [2] * 2, [3] * 3]
