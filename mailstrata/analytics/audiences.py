"""Reports per audience (``list_id``). ``campaigns`` arguments must have one row per ``campaign_id``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    to_date,
    xxhash64,
)

from mailstrata.functions.clock import truncate_to_month
from mailstrata.functions.values import link_of, safe_ratio
from mailstrata.model.activity import (
    ENGAGEMENT_ACTIONS,
    EVENT_KEY,
    deduplicate_events,
    is_action,
    compute_open_delays,
    filter_valid_events,
)
from mailstrata.operators.joins import lookup
from mailstrata.operators.ranking import get_top_n_per_group

ROLLUP_MEASURES = ("emails_sent", "unique_opens", "total_orders", "total_revenue")

# Indexed by the grouping id of a cube over (audience, month).
_LEVELS = ["list_month", "list", "month", "all"]


def _rollup_level() -> Column:
    return get(lit(_LEVELS), grouping_id().cast("int")).alias("level")


def summarize_actions(
    email_activity: DataFrame, campaigns: DataFrame, recipients: DataFrame
) -> DataFrame:
    """Count events per audience and action by joining the silver activity, campaign and recipients tables.

    Pre-aggregates on each join key to avoid skew from very large campaigns or audiences.
    """
    per_campaign = (
        deduplicate_events(email_activity)
        .groupBy("campaign_id", "action")
        .agg(count("*").alias("n_events"), F.max("email_timestamp").alias("last_event"))
        .withColumn("n_campaigns", lit(1))
    )
    agg_exprs = [
        F.sum("n_events").alias("n_events"),
        F.sum("n_campaigns").alias("n_campaigns"),
        F.max("last_event").alias("last_event"),
    ]
    per_recipients = (
        per_campaign.join(campaigns, "campaign_id")
        .groupBy("recipients_id", "action")
        .agg(*agg_exprs)
    )
    return (
        per_recipients.join(recipients, "recipients_id")
        .groupBy("list_id", "list_name", "action")
        .agg(*agg_exprs)
    )


def compute_monthly_rollup(campaigns: DataFrame) -> DataFrame:
    """Sum reported sends, opens, orders and revenue by audience and month of ``send_time``, with all subtotals."""
    agg_exprs = [
        coalesce(F.sum(measure), lit(0)).alias(measure) for measure in ROLLUP_MEASURES
    ]
    return (
        campaigns.filter(col("send_time").isNotNull())
        .withColumn("send_month", truncate_to_month("send_time"))
        .cube("list_id", "send_month")
        .agg(_rollup_level(), count("*").alias("n_campaigns"), *agg_exprs)
        .withColumn("open_rate", safe_ratio("unique_opens", "emails_sent"))
        .select(
            "level",
            "list_id",
            "send_month",
            "n_campaigns",
            *ROLLUP_MEASURES,
            "open_rate",
        )
    )


def get_top_links(campaigns: DataFrame, activity: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` links per audience, ranked by unique clickers."""
    clicks = (
        deduplicate_events(activity, "click")
        .select("campaign_id", "email_id", link_of("email_url").alias("link"))
        .dropna()
    )
    audiences = campaigns.select("campaign_id", "list_id").dropna()
    link_counts = (
        lookup(clicks, audiences, ["campaign_id"], spread_by=["email_id", "link"])
        .groupBy("list_id", "link")
        .agg(
            count_distinct("email_id").alias("n_clickers"), count("*").alias("n_clicks")
        )
    )
    top_links = get_top_n_per_group(
        link_counts,
        ["list_id"],
        [desc("n_clickers"), desc("n_clicks"), "link"],
        n,
        "link_rank",
    )
    return top_links.select("list_id", "link_rank", "link", "n_clickers", "n_clicks")


def engagements_by_audience(campaigns: DataFrame, activity: DataFrame) -> DataFrame:
    """Return each open and click with its campaign's ``list_id``, which is null if the campaign is unknown."""
    audiences = campaigns.select("campaign_id", "list_id")
    return lookup(
        deduplicate_events(activity, *ENGAGEMENT_ACTIONS),
        audiences,
        ["campaign_id"],
        spread_by=EVENT_KEY,
        how="left",
    )


def daily_reach(activity: DataFrame) -> DataFrame:
    """Count open and click events and their distinct recipients and campaigns per ``list_id`` and day."""
    return (
        filter_valid_events(activity, *ENGAGEMENT_ACTIONS)
        .select("list_id", *EVENT_KEY)
        .distinct()
        .groupBy("list_id", to_date("email_timestamp").alias("event_date"))
        .agg(
            count("*").alias("n_events"),
            count_distinct("email_id").alias("n_recipients"),
            count_distinct("campaign_id").alias("n_campaigns"),
        )
    )


def estimate_reach(activity: DataFrame, precision: int = 13) -> DataFrame:
    """Estimate distinct engaged recipients by audience and month, with all subtotals.

    Builds one HyperLogLog sketch of ``2 ** precision`` registers per audience and month and unions them for the
    subtotals, so recipient rows are never shuffled. The error is about 1% at the default precision.
    """
    return (
        activity.filter(is_action(*ENGAGEMENT_ACTIONS))
        .select(
            "list_id",
            truncate_to_month("email_timestamp").alias("event_month"),
            "email_id",
        )
        .dropna()
        .groupBy("list_id", "event_month")
        .agg(hll_sketch_agg(xxhash64("email_id"), precision).alias("sketch"))
        .cube("list_id", "event_month")
        .agg(
            _rollup_level(),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_recipients"),
        )
        .select("level", "list_id", "event_month", "n_recipients")
    )


def estimate_open_delay_percentiles(
    campaigns: DataFrame, activity: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the p50, p90 and p99 delay from send to first open, in seconds, per audience."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        "delay", list(quantiles.values()), int(1 / rank_error)
    )
    return (
        compute_open_delays(
            activity, campaigns.select("campaign_id", "send_time", "list_id")
        )
        .groupBy("list_id")
        .agg(
            count("*").alias("n_delays"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )
