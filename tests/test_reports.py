"""Tests for report edge cases, checked against brute-force or hand-calculated results."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from mailstrata.analytics.machines import detect_click_bursts, find_heavy_hitter_ips
from mailstrata.analytics.recipients import compute_cohort_retention, cluster_households
from tests.support import EVENT_COLUMNS, row_multiset, create_dataframe


def test_click_bursts_match_brute_force_pairwise_comparison(spark):
    rng = random.Random(5)
    start = datetime(2025, 1, 1)
    max_time_gap = timedelta(seconds=10)

    def make_click(n_urls: int) -> tuple[datetime, str]:
        time = start + timedelta(
            seconds=rng.randrange(120), microseconds=rng.choice([0, 0, 1])
        )
        return time, f"u{rng.randrange(n_urls)}"

    clicks_by_email = {
        f"e{n}": {make_click(2 + n % 6) for _ in range(3 + n % 40)} for n in range(200)
    }
    expected = []
    for email_id, clicks in clicks_by_email.items():
        burst_times = [
            time
            for time, _ in clicks
            if len(
                {
                    url
                    for other_time, url in clicks
                    if abs(other_time - time) <= max_time_gap
                }
            )
            >= 3
        ]
        if burst_times:
            expected.append(
                ("c", email_id, len(clicks), len(burst_times), min(burst_times))
            )

    rows = [
        ("c", email_id, "click", *click)
        for email_id, clicks in clicks_by_email.items()
        for click in clicks
    ]
    assert (
        sum(n_burst_clicks < n_clicks for _, _, n_clicks, n_burst_clicks, _ in expected)
        > 50
    )
    assert row_multiset(
        detect_click_bursts(create_dataframe(spark, rows * 2, EVENT_COLUMNS))
    ) == row_multiset(expected)


def test_household_clustering_ignores_ips_with_more_than_twenty_recipients(spark):
    office_rows = [(f"office{n:02}", "192.0.2.1") for n in range(20)]
    proxy_rows = [(f"proxied{n:02}", "192.0.2.2") for n in range(21)]
    other_rows = [
        ("office19", "192.0.2.3"),
        ("at home", "192.0.2.3"),
        (None, "192.0.2.1"),
    ]
    other_rows += [("x", ""), ("y", ""), ("z", None)]
    clusters_df = cluster_households(
        create_dataframe(
            spark,
            office_rows * 2 + proxy_rows + other_rows,
            "email_id string, email_ip string",
        )
    )

    expected_clustered = [
        (email_id, "at home", 21) for email_id in ["at home", *dict(office_rows)]
    ]
    expected_singletons = [
        (email_id, email_id, 1) for email_id in ["x", "y", "z", *dict(proxy_rows)]
    ]
    assert row_multiset(clusters_df) == row_multiset(
        expected_clustered + expected_singletons
    )


def test_heavy_hitters_include_all_ips_exactly_at_threshold(spark):
    activity_df = spark.range(600).selectExpr("string(id % 200) AS email_ip")
    assert row_multiset(find_heavy_hitter_ips(activity_df)) == row_multiset(
        (str(n), 3, 600) for n in range(200)
    )


def test_cohort_retention_includes_months_without_activity(spark):
    opens = [
        ("a", datetime(2024, 11, 30)),
        ("b", datetime(2024, 11, 1)),
        ("a", datetime(2025, 1, 31)),
    ]
    activity_df = create_dataframe(
        spark,
        [("c", email_id, "open", time, None) for email_id, time in opens],
        EVENT_COLUMNS,
    )
    retention_rows = (
        compute_cohort_retention(activity_df, as_of=date(2025, 3, 10))
        .orderBy("months_since")
        .collect()
    )
    assert [row.retention for row in retention_rows] == [1.0, 0.0, 0.5, 0.0, 0.0]
