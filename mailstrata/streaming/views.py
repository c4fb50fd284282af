"""Incrementally maintained activity views that handle out-of-order and arbitrarily late records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from mailstrata.analytics import audiences, timelines
from mailstrata.model.activity import EMAIL_KEY, filter_valid_events
from mailstrata.operators.monthly_view import (
    ViewState,
    MonthlyView,
    RecomputeScope,
    ViewSpec,
)
from mailstrata.operators.months import month_before, month_number, get_distinct_months
from mailstrata.streaming.triggers import for_each_batch

_EVENT_TIME_COLUMN = "email_timestamp"
_EVENT_SCHEMA = "campaign_id string, email_id string, action string, email_timestamp timestamp_ntz, email_url string"


def start_view_refresh(
    view: MonthlyView, activity: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start merging a stream of typed activity into a materialized view, resuming from its checkpoint."""
    events_df = filter_valid_events(activity).select(
        [name for name in view.input_names if name in activity.columns]
    )
    return for_each_batch(
        events_df,
        lambda batch_df, _: view.merge(batch_df),
        f"{view.root}/position",
        every,
    )


def _get_click_recompute_scope(
    arrived: DataFrame, history: ViewState
) -> RecomputeScope:
    """Return the months of attributed clicks to recompute and the input months they require.

    A late open can affect the next month's clicks, and a month's first clicks depend on the previous month's opens.
    """
    months = get_distinct_months(
        arrived,
        _EVENT_TIME_COLUMN,
        col(_EVENT_TIME_COLUMN) + lit(timelines.ATTRIBUTION_WINDOW),
    )
    return RecomputeScope(months, months | set(map(month_before, months)))


def _get_session_recompute_scope(
    arrived: DataFrame, history: ViewState
) -> RecomputeScope:
    """Return the months of sessions to recompute and the input months they require.

    A batch can only affect sessions that end at most one session gap before its earliest event. Sessions are
    partitioned by end time, so these fall in that month or later. Regardless of session length, the events
    since their earliest start are enough to recompute them.
    """
    min_month = min(
        get_distinct_months(
            arrived, col(_EVENT_TIME_COLUMN) - lit(timelines.SESSION_GAP)
        )
    )
    stale_months = {month for month in history.months if month >= min_month}
    earliest_start = (
        history.results(stale_months)
        .agg(F.min(month_number("session_start")))
        .first()[0]
    )
    return RecomputeScope(
        stale_months,
        {
            month
            for month in history.months
            if month >= min(min_month, earliest_start or min_month)
        },
    )


HOURLY_COUNTS = ViewSpec(
    input_columns=_EVENT_SCHEMA,
    input_time=_EVENT_TIME_COLUMN,
    result_columns="campaign_id string, hour_start timestamp_ntz, opens bigint, clicks bigint, bounces bigint",
    result_time="hour_start",
    keys=["campaign_id"],
    compute=timelines.hourly_counts,
)

ATTRIBUTED_CLICKS = ViewSpec(
    input_columns=_EVENT_SCHEMA,
    input_time=_EVENT_TIME_COLUMN,
    result_columns=(
        "campaign_id string, email_id string, click_time timestamp_ntz, email_url string, "
        "open_time timestamp_ntz, seconds_to_click bigint"
    ),
    result_time="click_time",
    keys=EMAIL_KEY,
    compute=timelines.attributed_clicks,
    find_stale=_get_click_recompute_scope,
)

SESSIONS = ViewSpec(
    input_columns=_EVENT_SCHEMA,
    input_time=_EVENT_TIME_COLUMN,
    result_columns=(
        "email_id string, session_start timestamp_ntz, session_end timestamp_ntz, "
        "opens bigint, clicks bigint, n_campaigns bigint"
    ),
    result_time="session_end",
    keys=["email_id"],
    compute=timelines.sessions,
    find_stale=_get_session_recompute_scope,
)

EVENTS = ViewSpec(
    input_columns=f"{_EVENT_SCHEMA}, email_ip string, line_id bigint, arrived_at timestamp_ntz",
    input_time=_EVENT_TIME_COLUMN,
    result_columns=(
        f"{_EVENT_SCHEMA}, n_copies bigint, first_arrived timestamp_ntz, last_arrived timestamp_ntz, email_ip string"
    ),
    result_time=_EVENT_TIME_COLUMN,
    keys=EMAIL_KEY,
    compute=timelines.events_with_copies,
)


def daily_reach_view(campaigns: DataFrame) -> ViewSpec:
    """Build the view spec for daily reach per audience, using a static ``campaign_id`` to ``list_id`` lookup."""
    return ViewSpec(
        input_columns=f"{_EVENT_SCHEMA}, list_id string",
        input_time=_EVENT_TIME_COLUMN,
        result_columns="list_id string, event_date date, n_events bigint, n_recipients bigint, n_campaigns bigint",
        result_time="event_date",
        keys=["list_id"],
        compute=audiences.daily_reach,
        enrich=partial(audiences.engagements_by_audience, campaigns),
    )
