"""Tests for model quality on held-out data and for data leakage from after the training cutoff."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from mailstrata.functions.clock import clock_time
from mailstrata.learning import predictions
from mailstrata.learning.recommendations import recommend_links
from mailstrata.learning.segments import segment_by_engagement
from mailstrata.model.campaigns import get_current_campaigns, get_sent_campaigns
from mailstrata.queries import models
from mailstrata.queries.dates import CUTOFF
from mailstrata.sources.export import ExportReader
from tests.support import EVENT_COLUMNS, row_multiset, create_dataframe, query_rows


def area_under_roc(labels: list[bool], scores: list[float]) -> float:
    is_positive = np.array(labels)
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    rank_sum = pd.Series(scores).rank().to_numpy()[is_positive].sum()
    return (rank_sum - n_positive * (n_positive + 1) / 2) / (n_positive * n_negative)


def best_k_means_cost(points: np.ndarray, k: int, n_init: int = 30) -> float:
    rng = np.random.default_rng(0)
    unique_points = np.unique(points, axis=0)
    costs = []
    for _ in range(n_init):
        centroids = rng.choice(unique_points, k, replace=False)
        for _ in range(50):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = squared_distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == segment].mean(axis=0)
                    for segment in np.unique(assignments)
                ]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("export", ["sample", "large"])
def test_click_propensity_meets_holdout_auc_threshold(spark, exports, export):
    scored_rows = models.click_propensity_model(spark, exports[export]).collect()
    expected_sql = """
        SELECT campaign_id, email_id, bool_or(action = 'click') FROM email_events GROUP BY campaign_id, email_id
        HAVING min(email_timestamp) FILTER (action = 'open') >= '2025-04-01'
    """
    assert row_multiset(row[:3] for row in scored_rows) == row_multiset(
        query_rows(exports[export], expected_sql)
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert (
        area_under_roc(
            [row.clicked for row in scored_rows], [row.score for row in scored_rows]
        )
        >= 0.63
    )


@pytest.mark.parametrize("export", ["sample", "large"])
def test_lapse_risk_meets_holdout_auc_threshold(spark, exports, export):
    scored_rows = models.recipient_lapse_model(spark, exports[export]).collect()
    expected_sql = """
        SELECT email_id, NOT bool_or(email_timestamp >= '2025-04-01' AND email_timestamp < '2025-06-30')
        FROM email_events WHERE action IN ('open', 'click') GROUP BY email_id
        HAVING bool_or(email_timestamp >= '2024-10-03' AND email_timestamp < '2025-04-01')
    """
    assert row_multiset(row[:2] for row in scored_rows) == row_multiset(
        query_rows(exports[export], expected_sql)
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert (
        area_under_roc(
            [row.lapsed for row in scored_rows], [row.score for row in scored_rows]
        )
        >= 0.63
    )


@pytest.mark.parametrize("export", ["sample", "large"])
def test_open_rate_model_outperforms_mean_baseline(spark, exports, export):
    scored_rows = models.open_rate_model(spark, exports[export]).collect()
    examples = query_rows(
        exports[export],
        """SELECT campaign_id, open_rate, send_time < '2025-04-01' FROM current_campaigns
           WHERE campaign_status = 'sent' AND send_time IS NOT NULL AND open_rate BETWEEN 0 AND 1""",
    )
    training_mean = np.mean([rate for _, rate, is_training in examples if is_training])
    assert row_multiset(row[:2] for row in scored_rows) == row_multiset(
        row[:2] for row in examples if not row[2]
    )
    assert all(0 <= row.predicted_rate <= 1 for row in scored_rows)
    model_mae = np.mean(
        [abs(row.open_rate - row.predicted_rate) for row in scored_rows]
    )
    assert model_mae < np.mean(
        [abs(row.open_rate - training_mean) for row in scored_rows]
    )


def test_post_cutoff_outcomes_do_not_leak_into_scores(spark, exports):
    reader = ExportReader(spark, exports["sample"])
    cutoff = clock_time(CUTOFF)
    activity_df = reader.activity()
    is_before_cutoff = col("email_timestamp") < cutoff
    audiences_df = get_current_campaigns(reader.campaigns(), "list_id")
    sent_df = get_sent_campaigns(
        reader.campaigns(), "list_id", "subject_line", "send_time", "open_rate"
    )
    perturbed_rates_df = sent_df.withColumn(
        "open_rate", when(col("send_time") < cutoff, col("open_rate")).otherwise(1.0)
    )
    no_holdout_clicks_df = activity_df.where(
        is_before_cutoff | (col("action") == "open")
    )

    for baseline_df, perturbed_df in [
        (
            predictions.predict_lapse_risk(activity_df, CUTOFF),
            predictions.predict_lapse_risk(activity_df.where(is_before_cutoff), CUTOFF),
        ),
        (
            predictions.predict_open_rates(sent_df, CUTOFF),
            predictions.predict_open_rates(perturbed_rates_df, CUTOFF),
        ),
        (
            predictions.predict_click_propensity(audiences_df, activity_df, CUTOFF),
            predictions.predict_click_propensity(
                audiences_df, no_holdout_clicks_df, CUTOFF
            ),
        ),
    ]:
        scores, perturbed_scores = (
            {row[:-2]: row[-1] for row in df.collect()}
            for df in (baseline_df, perturbed_df)
        )
        assert scores == pytest.approx(
            {key: perturbed_scores[key] for key in scores}, abs=1e-9
        )


@pytest.mark.parametrize("export", ["sample", "large", "odd"])
def test_segments_meet_k_means_quality_thresholds(spark, exports, export):
    rows = models.recipient_segments(spark, exports[export]).collect()
    expected_sql = """
        SELECT email_id, count(*) FILTER (action = 'open'), count(*) FILTER (action = 'click'),
               count(DISTINCT campaign_id)
        FROM email_events WHERE action IN ('open', 'click') GROUP BY email_id
    """
    assert row_multiset(row[:4] for row in rows) == row_multiset(
        query_rows(exports[export], expected_sql)
    )

    points = np.log1p([row[1:4] for row in rows])
    segments = np.array([row.segment for row in rows])
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    squared_errors = squared_distances[np.arange(len(rows)), segments]
    assert np.mean(squared_errors <= squared_distances.min(axis=1)) >= 0.98
    assert len(rows) < 500 or squared_errors.sum() <= 1.1 * best_k_means_cost(points, 4)


@pytest.mark.parametrize("n_points", [1, 3, 4, 5])
def test_segment_count_is_capped_by_distinct_points(spark, n_points):
    rows = [
        ("c", f"{prefix}{point}", "open", datetime(2025, 1, 1, hour), None)
        for point in range(n_points)
        for prefix in "ab"
        for hour in range(point + 1)
    ]
    segment_by_id = {
        row.email_id: row.segment
        for row in segment_by_engagement(
            create_dataframe(spark, rows, EVENT_COLUMNS)
        ).collect()
    }
    assert set(segment_by_id.values()) == set(range(min(n_points, 4)))
    assert all(
        segment_by_id[f"a{point}"] == segment_by_id[f"b{point}"]
        for point in range(n_points)
    )


@pytest.mark.parametrize("export", ["large", "odd"])
def test_recommendations_fill_top_k_with_unclicked_links_and_outperform_popularity(
    spark, exports, export
):
    training_links = defaultdict(set)
    holdout_links = defaultdict(set)
    recommendations = defaultdict(dict)
    for email_id, link, is_training in query_rows(
        exports[export],
        """SELECT email_id, regexp_extract(email_url, '^[^?#]*'), email_timestamp < '2025-04-01'
           FROM email_events WHERE action = 'click' AND email_url IS NOT NULL""",
    ):
        (training_links if is_training else holdout_links)[email_id].add(link)
    for email_id, rank, link in models.link_recommendations(
        spark, exports[export]
    ).collect():
        recommendations[email_id][rank] = link

    clicker_counts = Counter(
        link for links in training_links.values() for link in links
    )
    links_by_popularity = sorted(
        clicker_counts, key=lambda link: (-clicker_counts[link], link.encode())
    )
    model_hits = baseline_hits = 0
    assert recommendations.keys() <= training_links.keys()
    for email_id, clicked_links in training_links.items():
        candidates, links = [
            link for link in links_by_popularity if link not in clicked_links
        ], set(recommendations[email_id].values())
        assert sorted(recommendations[email_id]) == list(
            range(1, min(5, len(candidates)) + 1)
        )
        assert len(links) == len(recommendations[email_id]) and links <= set(candidates)
        model_hits += bool(links & holdout_links[email_id])
        baseline_hits += bool(set(candidates[:5]) & holdout_links[email_id])
    assert export == "odd" or model_hits > baseline_hits


def test_recommends_all_unclicked_links_when_fewer_than_k_remain(
    spark, many_partitions
):
    def make_click(email_id: str, link_index: int, list_id: str | None) -> tuple:
        return (
            "c",
            email_id,
            "click",
            datetime(2025, 1, 1),
            f"u{link_index:03}?to={email_id}",
            list_id,
        )

    rows = [make_click("keen", link_index, "l1") for link_index in range(100)] + [
        make_click("other", 100, "l1"),
        make_click("stray", 101, None),
    ]
    recommendations_df = recommend_links(
        create_dataframe(spark, rows, f"{EVENT_COLUMNS}, list_id string"),
        date(2025, 2, 1),
    )
    assert row_multiset(recommendations_df.where("email_id = 'keen'")) == row_multiset(
        [("keen", 1, "u100"), ("keen", 2, "u101")]
    )
    assert recommendations_df.count() == 12
