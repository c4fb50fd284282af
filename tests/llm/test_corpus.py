"""Tests that excluding documents by ID is exact, even when the ID filter is saturated."""

from __future__ import annotations

import pytest

from mailstrata.llm import corpus
from tests.llm.support import as_tuples


@pytest.mark.parametrize(
    "filter_words, most_suspects", [(corpus.FILTER_WORDS, 510), (1, 5000)]
)
def test_excludes_only_listed_ids_and_bounds_false_positives(
    spark, monkeypatch, filter_words, most_suspects
):
    monkeypatch.setattr(corpus, "FILTER_WORDS", filter_words)
    docs_df = spark.range(-2500, 2500).selectExpr(
        "int(id) AS n", "map(1, id) AS filter_word", "0 AS `doc_id`"
    )
    ids_df = spark.range(-2500, 2500, 10).toDF("doc_id")
    candidates_df, unmatched_df = corpus.split_by_id(docs_df, "n", ids_df)
    assert 500 <= candidates_df.count() == 5000 - unmatched_df.count() <= most_suspects
    assert sorted(as_tuples(corpus.exclude_ids(docs_df, "n", ids_df), "n")) == [
        (n,) for n in range(-2500, 2500) if n % 10
    ]
