"""Recipient activity. *Activity* has one typed row per synced record; an *event* is a deduplicated occurrence.

Reports take activity as input, either from :func:`parse_raw_activity` or from the stored ``email_activity`` table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from mailstrata.functions.clock import seconds_between
from mailstrata.functions.values import with_columns_no_pushdown
from mailstrata.functions.variant import Json
from mailstrata.model.envelope import PAYLOAD
from mailstrata.model.records import LINE_PAYLOAD, validate_lines, is_record
from mailstrata.model.silver import EMAIL_ACTIVITY
from mailstrata.operators.joins import lookup

EMAIL_KEY = ("campaign_id", "email_id")
_REQUIRED_COLUMNS = (*EMAIL_KEY, "action", "email_timestamp")
EVENT_KEY = (*_REQUIRED_COLUMNS, "email_url")

ENGAGEMENT_ACTIONS = ("open", "click")
ACTIONS = (*ENGAGEMENT_ACTIONS, "bounce")


def parse_raw_activity(raw_df: DataFrame, payload: Json = PAYLOAD) -> DataFrame:
    """Extract the activity fact columns from each raw record, along with ``line_id`` and ``arrived_at``."""
    return raw_df.select(
        "line_id",
        "arrived_at",
        *(field.read(payload) for field in EMAIL_ACTIVITY.fields),
    )


def parse_stage_activity(lines_df: DataFrame) -> DataFrame:
    """Parse activity directly from stage lines, which is cheaper than building raw records first."""
    return parse_raw_activity(
        validate_lines(lines_df).filter(is_record()), LINE_PAYLOAD
    )


def is_action(*actions: str) -> Column:
    """Return a predicate for rows whose action exactly matches one of ``actions``."""
    return col("action").isin(*actions)


def action_counts(*actions: str) -> list[Column]:
    """Return one count aggregate per action, aliased as ``opens``, ``clicks`` or ``bounces``."""
    return [count_if(is_action(action)).alias(f"{action}s") for action in actions]


def filter_valid_events(activity_df: DataFrame, *actions: str) -> DataFrame:
    """Drop rows with a null in a required event column, optionally filtering by ``actions``. Duplicates are kept.

    Use this for a min, max or distinct count to avoid the deduplication shuffle.
    """
    filtered_df = activity_df.filter(is_action(*actions)) if actions else activity_df
    return with_columns_no_pushdown(
        filtered_df, {name: col(name) for name in _REQUIRED_COLUMNS}
    ).dropna(subset=_REQUIRED_COLUMNS)


def deduplicate_events(activity_df: DataFrame, *actions: str) -> DataFrame:
    """Return one row per event, deduplicated across syncs and optionally filtered by ``actions``."""
    return filter_valid_events(activity_df, *actions).select(*EVENT_KEY).distinct()


def compute_open_delays(activity_df: DataFrame, campaigns_df: DataFrame) -> DataFrame:
    """Compute each email's ``delay``: whole seconds from the campaign's ``send_time`` to the first open at or after it.

    The result keeps every column of ``campaigns_df``, which must have one row per ``campaign_id``.
    """
    opens_df = (
        filter_valid_events(activity_df, "open")
        .select(*EMAIL_KEY, "email_timestamp")
        .distinct()
    )
    return (
        lookup(
            opens_df,
            campaigns_df,
            ["campaign_id"],
            spread_by=["email_id", "email_timestamp"],
        )
        .filter(col("email_timestamp") >= col("send_time"))
        .groupBy("email_id", *campaigns_df.columns)
        .agg(
            F.min(seconds_between(col("send_time"), col("email_timestamp"))).alias(
                "delay"
            )
        )
    )
