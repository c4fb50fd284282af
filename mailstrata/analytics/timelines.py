"""Event-time reports: hourly counts, click attribution, sessionization and duplicates from re-syncs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, max_by, struct, when

from mailstrata.functions.clock import truncate_to_hour, seconds_between
from mailstrata.model.activity import (
    ACTIONS,
    EMAIL_KEY,
    ENGAGEMENT_ACTIONS,
    EVENT_KEY,
    action_counts,
    deduplicate_events,
    filter_valid_events,
)
from mailstrata.operators.asof import as_of_join
from mailstrata.operators.ordered import number_runs

ATTRIBUTION_WINDOW = timedelta(hours=24)
SESSION_GAP = timedelta(minutes=30)


def hourly_counts(activity: DataFrame) -> DataFrame:
    """Count opens, clicks and bounces per campaign and hour."""
    by_hour = deduplicate_events(activity, *ACTIONS).groupBy(
        "campaign_id", truncate_to_hour("email_timestamp").alias("hour_start")
    )
    return by_hour.agg(*action_counts(*ACTIONS))


def attributed_clicks(
    activity: DataFrame, window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Attribute each click to the same email's latest open within the inclusive lookback ``window``, if any."""
    clicks = deduplicate_events(activity, "click").select(
        *EMAIL_KEY, col("email_timestamp").alias("click_time"), "email_url"
    )
    opens = (
        filter_valid_events(activity, "open")
        .select(*EMAIL_KEY, col("email_timestamp").alias("open_time"))
        .distinct()
    )
    click_time = col("click_time")
    open_time = col("open_time")
    return (
        as_of_join(
            clicks, opens, EMAIL_KEY, "click_time", "open_time", spread_by=["email_url"]
        )
        .withColumn("open_time", when(open_time >= click_time - lit(window), open_time))
        .withColumn("seconds_to_click", seconds_between(open_time, click_time))
    )


def sessions(activity: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize each recipient's opens and clicks across campaigns, splitting on inactivity longer than ``gap``."""
    sessionized_events = number_runs(
        deduplicate_events(activity, *ENGAGEMENT_ACTIONS),
        keys=["email_id"],
        order=["email_timestamp", "campaign_id", "action", "email_url"],
        value=col("email_timestamp"),
        breaks=lambda previous_time, event_time: event_time > previous_time + lit(gap),
        name="session_no",
    )
    return (
        sessionized_events.groupBy("email_id", "session_no")
        .agg(
            F.min("email_timestamp").alias("session_start"),
            F.max("email_timestamp").alias("session_end"),
            *action_counts(*ENGAGEMENT_ACTIONS),
            count_distinct("campaign_id").alias("n_campaigns"),
        )
        .drop("session_no")
    )


def events_with_copies(activity: DataFrame) -> DataFrame:
    """Return one row per event with its source line count, first and last arrival times and the latest line's IP."""
    return (
        filter_valid_events(activity)
        .groupBy(*EVENT_KEY)
        .agg(
            count_distinct("line_id").alias("n_copies"),
            F.min("arrived_at").alias("first_arrived"),
            F.max("arrived_at").alias("last_arrived"),
            max_by("email_ip", struct("arrived_at", "line_id")).alias("email_ip"),
        )
    )
