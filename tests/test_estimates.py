"""Tests that compare sketch-based estimates with exact results."""

from __future__ import annotations

import math
import random
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from mailstrata.analytics.audiences import estimate_reach
from mailstrata.analytics.overlap import (
    generate_candidate_pairs,
    find_overlapping_audiences,
)
from mailstrata.queries import reports
from tests.support import row_multiset, create_dataframe, query_rows

EXACT_REACH_SQL = """
    SELECT ['list_month', 'list', 'month', 'all'][grouping(list_id, event_month) + 1], list_id, event_month,
           count(DISTINCT email_id)
    FROM (SELECT *, date_trunc('month', email_timestamp)::DATE AS event_month FROM activity)
    WHERE action IN ('open', 'click') AND email_id IS NOT NULL AND list_id IS NOT NULL AND event_month IS NOT NULL
    GROUP BY CUBE (list_id, event_month)
"""
EXACT_DELAYS_SQL = """
    SELECT list_id, list(delay ORDER BY delay) FROM open_delays JOIN current_campaigns USING (campaign_id) GROUP BY 1
"""
EXACT_OVERLAP_SQL = """
    WITH members AS (
        SELECT *, count(*) OVER (PARTITION BY list_id) AS size
        FROM (SELECT DISTINCT list_id, email_id FROM activity WHERE email_id IS NOT NULL)
    )
    SELECT a.list_id, b.list_id, count(*) / (a.size + b.size - count(*))
    FROM members a JOIN members b ON a.email_id = b.email_id AND a.list_id < b.list_id
    GROUP BY a.list_id, b.list_id, a.size, b.size
"""


@pytest.mark.parametrize("export", ["large", "odd"])
def test_reach_has_exact_groups_and_counts_within_tolerance(spark, exports, export):
    estimated = {
        row[:3]: row[3]
        for row in reports.approx_audience_reach(spark, exports[export]).collect()
    }
    exact = {row[:3]: row[3] for row in query_rows(exports[export], EXACT_REACH_SQL)}
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_reach_is_accurate_when_cardinality_exceeds_sketch_size(spark):
    activity_df = spark.range(200_000).selectExpr(
        "'open' AS action",
        "'l' AS list_id",
        "string(id) AS email_id",
        "TIMESTAMP_NTZ '2025-01-01' AS email_timestamp",
    )
    assert [
        row.n_recipients for row in estimate_reach(activity_df).collect()
    ] == pytest.approx([200_000] * 4, rel=0.04)


@pytest.mark.parametrize("export", ["large", "odd"])
def test_delay_quantile_rank_error_is_within_one_percent(spark, exports, export):
    estimated = {
        row.list_id: row
        for row in reports.approx_open_delay_quantiles(spark, exports[export]).collect()
    }
    exact = dict(query_rows(exports[export], EXACT_DELAYS_SQL))
    assert {list_id: row.n_delays for list_id, row in estimated.items()} == {
        k: len(v) for k, v in exact.items()
    }
    for list_id, delays in exact.items():
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            min_rank = max(1, math.floor((quantile - 0.01) * len(delays)))
            max_rank = min(len(delays), math.ceil((quantile + 0.01) * len(delays)))
            assert (
                delays[min_rank - 1] <= estimated[list_id][name] <= delays[max_rank - 1]
            )


@pytest.mark.parametrize("export", ["sample", "large", "odd"])
def test_overlap_includes_similar_pairs_and_excludes_dissimilar_pairs(
    spark, exports, export
):
    estimated = {
        row[:2]: row[2]
        for row in reports.approx_audience_overlap(spark, exports[export]).collect()
    }
    exact = {row[:2]: row[2] for row in query_rows(exports[export], EXACT_OVERLAP_SQL)}
    assert {
        pair for pair, overlap in exact.items() if overlap >= 0.2
    } <= estimated.keys()
    assert estimated == pytest.approx(
        {pair: exact[pair] for pair in estimated}, abs=0.05
    )
    assert all(exact[pair] >= 0.05 for pair in estimated)


def test_overlap_is_accurate_when_audiences_exceed_sketch_size(spark):
    def make_audience(list_id: str, start: int, stop: int):
        return spark.range(start, stop).selectExpr(
            f"'{list_id}' AS list_id", "string(id) AS email_id"
        )

    activity_df = (
        make_audience("a", 0, 60_000)
        .union(make_audience("b", 40_000, 100_000))
        .union(make_audience("c", 99_000, 150_000))
    )
    (pair,) = find_overlapping_audiences(activity_df).collect()
    assert pair[:2] == ("a", "b") and pair.overlap == pytest.approx(0.2, abs=0.03)


@pytest.mark.parametrize(("n_own", "n_common"), [(20, 1), (16, 2), (13, 5)])
def test_recipients_shared_by_all_lists_add_no_candidate_pairs(spark, n_own, n_common):
    exclusive_df = spark.range(300 * n_own).selectExpr(
        "string(id % 300) AS list_id", "string(id) AS email_id"
    )
    shared_df = spark.range(300 * n_common).selectExpr(
        "string(id % 300)", "concat('monitor', id DIV 300)"
    )
    duplicate_list_df = exclusive_df.filter("list_id = '7'").withColumn(
        "list_id", lit("twin")
    )
    assert row_multiset(
        generate_candidate_pairs(
            exclusive_df.union(shared_df).union(duplicate_list_df), 0.2
        )
    ) == row_multiset([("7", "twin")])


def test_candidates_include_all_pairs_meeting_jaccard_threshold(spark):
    rng = random.Random(0)
    audiences = {
        f"l{n:03}": {
            int(rng.paretovariate(0.4)) % 300 for _ in range(rng.randint(1, 30))
        }
        for n in range(150)
    }
    pairs = combinations(audiences, 2)
    similar_pairs = {
        (a, b)
        for a, b in pairs
        if 5 * len(audiences[a] & audiences[b]) >= len(audiences[a] | audiences[b])
    }
    rows = [
        (list_id, str(member))
        for list_id, members in audiences.items()
        for member in members
    ]
    assert (
        set()
        < similar_pairs
        <= set(
            row_multiset(
                generate_candidate_pairs(
                    create_dataframe(spark, rows, "list_id string, email_id string"),
                    0.2,
                )
            )
        )
    )
