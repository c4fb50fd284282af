"""Reconcile campaigns, synced activity and landed documents to find missing data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    exists,
    explode,
    lit,
    regexp_extract,
    when,
)

from mailstrata.functions.clock import from_epoch_millis
from mailstrata.functions.paths import file_name
from mailstrata.functions.variant import is_too_large, parse_json_column
from mailstrata.model.activity import (
    ENGAGEMENT_ACTIONS,
    EVENT_KEY,
    deduplicate_events,
    is_action,
    filter_valid_events,
)
from mailstrata.model.campaigns import get_current_campaigns, get_sent_campaigns
from mailstrata.model.envelope import EXTRACTED_AT
from mailstrata.model.records import LINE_PAYLOAD, validate_lines
from mailstrata.operators.joins import lookup
from mailstrata.scratch import materialize
from mailstrata.sources import landing


def find_campaigns_to_refetch(
    raw_campaigns: DataFrame, activity_lines: DataFrame
) -> DataFrame:
    """Return the campaigns to refetch, each with a ``reason`` and the number of affected lines.

    ``activity_lines`` are stage lines with ``fetched_for``, the campaign each line was requested for.
    """
    is_malformed = col("is_broken")
    campaign_id = when(is_malformed, col("fetched_for")).otherwise(
        LINE_PAYLOAD["campaign_id"].string()
    )
    line_counts = (
        validate_lines(activity_lines)
        .groupBy(campaign_id.alias("campaign_id"))
        .agg(
            count_if(is_malformed).alias("n_broken"),
            count_if(~is_malformed).alias("n_named"),
        )
    )
    was_sent = (col("campaign_status") == "sent") & (col("emails_sent") > 0)
    known_campaigns = get_current_campaigns(
        raw_campaigns, "campaign_status", "emails_sent"
    ).withColumn("is_known", lit(True))

    n_malformed = col("n_broken")
    n_valid = coalesce("n_named", lit(0))
    lines_by_reason = create_map(
        *(lit("broken_lines"), when(n_malformed > 0, n_malformed)),
        *(
            lit("unknown_campaign"),
            when(col("is_known").isNull() & (n_valid > 0), n_valid),
        ),
        *(lit("no_activity"), when(was_sent & (n_valid == 0), n_valid)),
    )
    reasons = explode(lines_by_reason).alias("reason", "n_lines")
    return (
        line_counts.join(known_campaigns, "campaign_id", "full")
        .select("campaign_id", reasons)
        .dropna()
    )


def reconcile_reports_with_activity(
    raw_campaigns: DataFrame, activity: DataFrame
) -> DataFrame:
    """Compare each sent campaign's reported metrics with the events observed up to the report's extraction time."""
    metrics = ("opens", "unique_opens", "clicks")
    reported_at = from_epoch_millis(EXTRACTED_AT.integer()).alias("reported_at")
    reports = materialize(
        get_sent_campaigns(raw_campaigns, *metrics, reported_at), "reports"
    )
    observed_counts = (
        lookup(
            deduplicate_events(activity, *ENGAGEMENT_ACTIONS),
            reports,
            ["campaign_id"],
            spread_by=EVENT_KEY,
        )
        .filter(
            col("reported_at").isNull() | (col("email_timestamp") <= col("reported_at"))
        )
        .groupBy("campaign_id")
        .agg(
            count_if(is_action("open")).alias("seen_opens"),
            count_distinct(when(is_action("open"), col("email_id"))).alias(
                "seen_unique_opens"
            ),
            count_if(is_action("click")).alias("seen_clicks"),
        )
    )
    observed_metrics = [f"seen_{name}" for name in metrics]
    match_status = (
        when(exists(array(*metrics), lambda value: value.isNull()), "no_report")
        .when(array(*metrics) == array(*observed_metrics), "match")
        .otherwise("differs")
    )
    reported_metrics = [col(name).alias(f"reported_{name}") for name in metrics]
    comparison = reports.join(observed_counts, "campaign_id", "left").fillna(
        0, observed_metrics
    )
    return comparison.select(
        "campaign_id",
        *reported_metrics,
        *observed_metrics,
        match_status.alias("verdict"),
    )


def check_landing_completeness(files: DataFrame) -> DataFrame:
    """Check whether each campaign listed in a landed response has a usable activity document."""
    window_id = regexp_extract(
        file_name("file_path"), rf"\Acampaigns({landing.WINDOW_ID_PATTERN})", 1
    )
    expected_files = (
        landing.extract_campaign_ids(files.filter(window_id != ""))
        .filter(col("campaign_id").isNotNull())
        .groupBy(window_id.alias("window_id"), "campaign_id")
        .agg(count("*").alias("n_listings"))
        .withColumn(
            "expected_path", landing.email_document_path("campaign_id", "window_id")
        )
    )
    email_files = files.filter(col("file_path").startswith(f"{landing.EMAIL_FOLDER}/"))
    parse_failure_reason = when(is_too_large("file_text"), "too_large").otherwise(
        "invalid"
    )
    file_state = (
        when(col("file_text") == "", "empty")
        .when(col("is_json"), "ok")
        .otherwise(parse_failure_reason)
    )
    actual_files = parse_json_column(email_files, "file_text").select(
        col("file_path").alias("expected_path"), file_state.alias("file_state")
    )
    return expected_files.join(actual_files, "expected_path", "left").select(
        *expected_files.columns,
        coalesce("file_state", lit("missing")).alias("file_state"),
    )


def reconcile_landed_with_synced(
    landed_activity: DataFrame, synced_activity: DataFrame
) -> DataFrame:
    """Count each campaign's events found in both sources, only in landed activity and only in synced activity."""
    is_landed = col("landed")
    is_synced = col("synced")
    combined_events = (
        filter_valid_events(landed_activity)
        .select(*EVENT_KEY, lit(True).alias("landed"))
        .unionByName(
            filter_valid_events(synced_activity).select(
                *EVENT_KEY, lit(False).alias("landed")
            )
        )
    )
    return (
        combined_events.groupBy(*EVENT_KEY)
        .agg(bool_or(is_landed).alias("landed"), bool_or(~is_landed).alias("synced"))
        .groupBy("campaign_id")
        .agg(
            count_if(is_landed & is_synced).alias("n_both"),
            count_if(~is_synced).alias("n_only_landed"),
            count_if(~is_landed).alias("n_only_synced"),
        )
    )
