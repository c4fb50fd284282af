"""Tests for grouping exact duplicates with a tree merge."""

from __future__ import annotations

import re
from collections import defaultdict
from hashlib import sha256

import duckdb
import pytest
from pyspark.sql.functions import length, md5

from mailstrata.llm import queries
from mailstrata.llm.exact_dedup import group_exact_duplicates, merge_level
from tests.llm.support import (
    documents,
    get_valid_documents,
    edge_case_documents,
    get_executed_plan,
    has_same_rows,
)

ROWS = edge_case_documents() + [
    (20, "a b"),
    (21, "a \x0b\x0c\r\nb"),
    (22, "a\xa0b"),
    (23, " a b"),
    (24, "A b"),
    (25, " "),
]


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in get_valid_documents(rows):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text)].append(doc_id)
    return [
        (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    ]


@pytest.mark.parametrize("fan_in", [2, 16])
def test_edge_cases_and_skewed_input_match_brute_force(spark, fan_in):
    rows = ROWS + [(1000 + i, "copied") for i in range(300)]
    assert has_same_rows(
        group_exact_duplicates(documents(spark, rows).repartition(7), fan_in=fan_in),
        brute_force(rows),
    )


def test_secondary_hash_resolves_digest_collisions(spark):
    groups_df = group_exact_duplicates(
        documents(spark, ROWS),
        compare_texts=False,
        signer=lambda text: (length(text) % 2, md5(text)),
    )
    assert has_same_rows(groups_df, brute_force(ROWS))


def test_text_comparison_resolves_collisions_in_both_hashes(spark):
    groups_df = group_exact_duplicates(
        documents(spark, ROWS), signer=lambda text: (length(text) % 2, length(text))
    )
    assert has_same_rows(groups_df, brute_force(ROWS))


def test_merge_level_merges_only_adjacent_runs_using_sort_aggregate(spark):
    entries = [
        (0, 5, "w", 9, 2),
        (1, 5, "w", 3, 1),
        (1, 5, "other", 1, 1),
        (2, 5, "w", 0, 4),
    ]
    runs_df = spark.createDataFrame(
        entries, "run long, digest long, witness string, keep_id long, group_size long"
    )
    merged_df = merge_level(runs_df, fan_in=2)
    assert has_same_rows(
        merged_df, [(0, 5, "w", 3, 3), (0, 5, "other", 1, 1), (1, 5, "w", 0, 4)]
    )
    assert "SortAggregate" in get_executed_plan(
        merged_df
    ) and "HashAggregate" not in get_executed_plan(merged_df)


def test_empty_input_returns_no_rows(spark):
    assert group_exact_duplicates(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, samples):
    connection = duckdb.connect()
    connection.read_parquet(str(samples / "sf0.01/documents.parquet")).create_view(
        "documents"
    )
    expected = connection.sql(queries.EXACT_DUPLICATE_GROUPS_SQL).fetchall()
    assert not all(is_canonical for *_, is_canonical, _ in expected)
    assert has_same_rows(
        queries.exact_duplicate_groups(spark, str(samples / "sf0.01")), expected
    )
