"""Tests that streaming results match batch results regardless of batching, input order, restarts or replays."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from mailstrata.audits.integrity import count_rows_and_keys
from mailstrata.model.campaigns import get_current_campaigns
from mailstrata.model.silver import ACTIVITY_MODEL, CAMPAIGN_MODEL, EMAIL_ACTIVITY
from mailstrata.operators.monthly_view import MonthlyView
from mailstrata.plans.silver_store import SilverStore
from mailstrata.queries.expected import get_expected_sql
from mailstrata.sources.export import ExportReader
from mailstrata.sources.files import stream_files
from mailstrata.streaming import changes, triggers, views
from mailstrata.streaming.changes import ChangeFeed, DocumentIngest, refresh_on_change
from mailstrata.streaming.overwrites import CurrentDocuments
from mailstrata.streaming.triggers import await_queries
from tests.support import (
    EVENT_COLUMNS,
    assert_matches_statement,
    row_multiset,
    create_dataframe,
    put,
    count_rows_written,
)

N_ARRIVALS = 3


@pytest.fixture
def deliver(spark, exports, tmp_path, monkeypatch):
    """Return a runner that feeds the "odd" export to ``start_queries(export)`` in shuffled parts, restarting for each.

    The second part's run fails after writing but before committing its checkpoint, so that batch is replayed.
    """

    def failing_for_each_batch(
        stream_df, process_batch, checkpoint_path, trigger_interval
    ):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InterruptedError

        return triggers.for_each_batch(
            stream_df, process_then_fail, checkpoint_path, trigger_interval
        )

    def run(start_queries) -> None:
        stream_reader = ExportReader(spark, str(tmp_path / "export"), streaming=True)
        for part in range(N_ARRIVALS):
            for name in ("stage_campaigns", "stage_email_activity"):
                table = pq.read_table(f"{exports['odd']}/{name}.parquet")
                shuffled_indices = random.Random(0).sample(
                    range(len(table)), len(table)
                )
                Path(stream_reader.path(name)).mkdir(parents=True, exist_ok=True)
                pq.write_table(
                    table.take(shuffled_indices[part::N_ARRIVALS]),
                    f"{stream_reader.path(name)}/{part}.parquet",
                )
            if part == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(views, "for_each_batch", failing_for_each_batch)
                    patch.setattr(changes, "for_each_batch", failing_for_each_batch)
                    await_queries(start_queries(stream_reader))
            assert await_queries(start_queries(stream_reader)) > 0
        assert await_queries(start_queries(stream_reader)) == 0

    return run


@pytest.mark.parametrize(
    ("job", "view"),
    [
        ("stream_hourly_activity", views.HOURLY_COUNTS),
        ("stream_click_attribution", views.ATTRIBUTED_CLICKS),
        ("stream_recipient_sessions", views.SESSIONS),
        ("activity_merge_resyncs", views.EVENTS),
        ("stream_audience_daily_reach", None),
    ],
)
def test_streaming_views_match_batch_results(
    spark, exports, tmp_path, deliver, job, view
):
    view = view or views.daily_reach_view(
        get_current_campaigns(
            ExportReader(spark, exports["odd"]).campaigns(), "list_id"
        )
    )
    materialized_view = MonthlyView(spark, str(tmp_path / "view"), view)
    deliver(
        lambda export: [views.start_view_refresh(materialized_view, export.activity())]
    )
    assert_matches_statement(
        materialized_view.read(), exports["odd"], get_expected_sql(job)
    )


def test_campaign_refresh_on_change(spark, exports, tmp_path, deliver):
    silver = SilverStore(spark, str(tmp_path / "silver"))
    checkpoint_path = str(tmp_path / "position")
    deliver(
        lambda export: [
            refresh_on_change(
                export.campaigns(), silver, CAMPAIGN_MODEL, checkpoint_path
            )
        ]
    )
    report_df = count_rows_and_keys(silver, CAMPAIGN_MODEL.tables)
    assert_matches_statement(
        report_df, exports["odd"], get_expected_sql("refresh_campaigns_on_change")
    )


def test_change_feed(spark, exports, tmp_path, deliver):
    feed = ChangeFeed(spark, str(tmp_path / "feed"))
    deliver(
        lambda export: [
            feed.follow(entity, export.raw(entity))
            for entity in ("campaigns", "email_activity")
        ]
    )
    assert_matches_statement(
        feed.daily(), exports["odd"], get_expected_sql("raw_change_feed")
    )


def test_landed_files_are_ingested_once_across_restarts(spark, tmp_path):
    def ingest(files: dict[str, str]) -> int:
        stream_df = stream_files(spark, put(tmp_path / "landing", files), ".json")
        return await_queries(
            [DocumentIngest(spark, str(tmp_path / "raw")).follow(stream_df)]
        )

    # The truncated document is synthetic test data.
    assert (
        ingest(
            {
                "data/email/a.json": "[1, [2]]",
                "data/email/cut.json": "[3, ",
                "data/email/old/b.json": "4",
            }
        )
        == 1
    )
    assert ingest({"data/campaign/a.json": "[1, [2]]"}) == 1
    assert ingest({}) == 0
    stored_df = (
        DocumentIngest(spark, str(tmp_path / "raw"))
        .read()
        .selectExpr("file_path", "position", "to_json(raw)")
    )
    paths = ["data/email/a.json", "data/campaign/a.json"]
    assert row_multiset(stored_df) == row_multiset(
        (path, *value) for path in paths for value in enumerate(["1", "[2]"])
    )
    assert row_multiset(
        DocumentIngest(spark, str(tmp_path / "raw")).rejected()
    ) == row_multiset([("data/email/cut.json", "invalid")])


def test_overwritten_document_replaces_all_its_rows_unless_malformed(spark, tmp_path):
    def ingest(files: dict[str, str]) -> int:
        return documents.catch_up(
            put(
                tmp_path / "landing",
                {f"data/email/{name}": files[name] for name in files},
            )
        )

    documents = CurrentDocuments(spark, str(tmp_path / "raw"))
    assert (
        ingest({"a.json": "[1, 2, 3]", "_b.json": "4", "c.json": "5", "d.json": "6"})
        == 4
    )
    # The truncated version is synthetic test data.
    assert ingest({"a.json": "[[7, 8] ]", "_b.json": '{"cut', "c.json": "[]"}) == 3
    assert count_rows_written(tmp_path, lambda: ingest({})) == 0
    stored_df = documents.read().selectExpr(
        "substr(file_path, 12)", "position", "write_id", "to_json(raw)"
    )
    assert row_multiset(stored_df) == row_multiset(
        [("a.json", 0, 2, "[7,8]"), ("_b.json", 0, 1, "4"), ("d.json", 0, 1, "6")]
    )
    assert row_multiset(documents.rejected().drop("modified_at")) == row_multiset(
        [("data/email/_b.json", 2, "invalid")]
    )


def test_late_event_merges_sessions_across_month_boundary_without_rewriting_old_partitions(
    spark, tmp_path
):
    def merge_opens(*timestamps: datetime) -> None:
        sessions.merge(
            create_dataframe(
                spark,
                [("c", "e", "open", timestamp, None) for timestamp in timestamps],
                EVENT_COLUMNS,
            )
        )

    sessions = MonthlyView(spark, str(tmp_path), views.SESSIONS)
    old_timestamp = datetime(2024, 6, 1)
    midnight = datetime(2025, 1, 1)
    gap = timedelta(minutes=30)
    merge_opens(old_timestamp, midnight - gap, midnight + gap)
    old_partition_files = set((tmp_path / "result/month=202406").iterdir())
    assert sessions.read().count() == 3

    merge_opens(midnight)
    merge_opens()
    merged_session = ("e", midnight - gap, midnight + gap, 3, 0, 1)
    assert row_multiset(sessions.read()) == row_multiset(
        [("e", old_timestamp, old_timestamp, 1, 0, 1), merged_session]
    )
    assert set((tmp_path / "result/month=202406").iterdir()) == old_partition_files


def test_small_batch_recomputes_only_affected_keys_even_when_replayed(spark, tmp_path):
    computed_keys = []

    def spy_compute_sessions(activity_df):
        computed_keys.append({row.email_id for row in activity_df.collect()})
        return views.SESSIONS.compute(activity_df)

    opened_at = datetime(2025, 1, 1, 12)
    clicked_at = datetime(2025, 1, 1, 12, 10)
    sessions = MonthlyView(
        spark, str(tmp_path), replace(views.SESSIONS, compute=spy_compute_sessions)
    )
    sessions.merge(
        create_dataframe(
            spark,
            [("c", "a", "open", opened_at, None), ("c", "b", "open", opened_at, None)],
            EVENT_COLUMNS,
        )
    )
    for _ in range(2):
        sessions.merge(
            create_dataframe(
                spark, [("d", "b", "click", clicked_at, "u")], EVENT_COLUMNS
            )
        )
        assert row_multiset(sessions.read()) == row_multiset(
            [
                ("a", opened_at, opened_at, 1, 0, 1),
                ("b", opened_at, clicked_at, 1, 1, 2),
            ]
        )
    assert computed_keys == [{"a", "b"}, {"b"}, {"b"}]


def test_extending_multi_month_session_preserves_start_time(
    spark, tmp_path, many_partitions
):
    start = datetime(2025, 1, 31)
    gap = timedelta(minutes=30)
    opens = [
        ("c", "robot", "open", start + step * gap, None) for step in range(48 * 32)
    ]
    sessions = MonthlyView(spark, str(tmp_path), views.SESSIONS)
    sessions.merge(create_dataframe(spark, opens[:-1], EVENT_COLUMNS))
    sessions.merge(create_dataframe(spark, opens[-1:], EVENT_COLUMNS))
    assert row_multiset(sessions.read()) == row_multiset(
        [("robot", start, opens[-1][3], len(opens), 0, 1)]
    )


def test_click_is_attributed_to_late_arriving_open_across_year_boundary(
    spark, tmp_path
):
    opened_at = datetime(2024, 12, 31, 12)
    clicked_at = datetime(2025, 1, 1, 12)
    clicks = MonthlyView(spark, str(tmp_path), views.ATTRIBUTED_CLICKS)
    for event in [
        ("click", clicked_at, "first"),
        ("open", opened_at, None),
        ("click", clicked_at, "second"),
    ]:
        clicks.merge(create_dataframe(spark, [("c", "e", *event)], EVENT_COLUMNS))
    assert row_multiset(clicks.read()) == row_multiset(
        ("c", "e", clicked_at, url, opened_at, 86_400) for url in ("first", "second")
    )


@pytest.mark.parametrize("n_recipients", [600, 60_000])
@pytest.mark.parametrize(
    "view", [views.SESSIONS, views.HOURLY_COUNTS, views.ATTRIBUTED_CLICKS]
)
def test_single_late_event_writes_three_rows_regardless_of_history_size(
    spark, tmp_path, view, n_recipients
):
    materialized_view = MonthlyView(spark, str(tmp_path), view)
    timestamp_expr = "timestampadd(DAY, id % 90, TIMESTAMP_NTZ '2025-01-01 12:10')"
    history_df = spark.range(n_recipients).selectExpr(
        "string(id)", "string(id)", "'click'", timestamp_expr, "'u'"
    )
    materialized_view.merge(history_df.toDF(*materialized_view.input_names))
    late_event_df = create_dataframe(
        spark, [("0", "0", "open", datetime(2025, 1, 1, 12), None)], EVENT_COLUMNS
    )
    # Expect the input event, the updated result row, and a tombstone for the previous result row.
    assert (
        count_rows_written(tmp_path, lambda: materialized_view.merge(late_event_df))
        == 3
    )
    assert materialized_view.read().count() == n_recipients


def test_month_partition_over_file_limit_is_compacted_to_live_rows(spark, tmp_path):
    counts = MonthlyView(spark, str(tmp_path), views.HOURLY_COUNTS, spare_files=1)
    for minute in (0, 1, 1, 2):
        counts.merge(
            create_dataframe(
                spark,
                [("c", "e", "open", datetime(2025, 1, 1, 12, minute), None)],
                EVENT_COLUMNS,
            )
        )
    assert row_multiset(counts.read()) == row_multiset(
        [("c", datetime(2025, 1, 1, 12), 3, 0, 0)]
    )
    assert [
        spark.read.parquet(str(tmp_path / name)).count() for name in ("input", "result")
    ] == [3, 1]
