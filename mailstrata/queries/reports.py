"""Reports on campaigns, audiences and recipients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailstrata.analytics import (
    audiences,
    campaigns,
    machines,
    overlap,
    recipients,
    unsubscribes,
)
from mailstrata.model.campaigns import get_current_campaigns, get_sent_campaigns
from mailstrata.model.silver import (
    ACTIVITY_MODEL,
    CAMPAIGN,
    CAMPAIGN_MODEL,
    EMAIL_ACTIVITY,
    RECIPIENTS,
)
from mailstrata.plans.silver_store import SilverStore
from mailstrata.queries.dates import AS_OF
from mailstrata.scratch import new_scratch_path
from mailstrata.sources.export import ExportReader


def audience_action_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize opens, clicks and bounces by audience from the normalized activity, campaign and recipients tables.

    Returns one row per audience, name and action. Each event is attributed to the audience on its current campaign
    record, and is excluded if that is unknown.
    """
    export = ExportReader(spark, folder)
    silver = SilverStore(spark, new_scratch_path(spark, "silver"))
    silver.build(
        CAMPAIGN_MODEL, export.campaigns(), [CAMPAIGN, CAMPAIGN_MODEL.syncs, RECIPIENTS]
    )
    return audiences.summarize_actions(
        ACTIVITY_MODEL.rows(EMAIL_ACTIVITY, export.raw("email_activity")),
        silver.current(CAMPAIGN_MODEL, "campaign_id", "recipients_id"),
        silver.read(RECIPIENTS),
    )


def campaign_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the engagement funnel for each sent campaign: sent, bounced, opened and clicked.

    Counts distinct events rather than using the campaign's reported totals. ``click_to_open`` is the share of
    openers who clicked at or after their first open.
    """
    export = ExportReader(spark, folder)
    return campaigns.compute_funnel(
        get_sent_campaigns(export.campaigns(), "emails_sent"), export.activity()
    )


def campaign_unsubscribes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each campaign's unsubscribe rate and count the unsubscribed recipients who were emailed again.

    Returns one row per campaign that was sent or has unsubscribes. A recipient counts as emailed again if they have
    activity on another campaign sent to the same audience after their unsubscribe record arrived.
    """
    export = ExportReader(spark, folder)
    current_campaigns = get_current_campaigns(
        export.campaigns(), "campaign_status", "list_id", "emails_sent", "send_time"
    )
    return unsubscribes.summarize_unsubscribes_by_campaign(
        export.raw("unsubscribes"), current_campaigns, export.activity()
    )


def campaign_response_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cumulative openers for each sent campaign over its first two weeks.

    Returns 14 rows per campaign, one per 24-hour period after the send time. Use it to decide when a campaign's
    results can be considered final.
    """
    export = ExportReader(spark, folder)
    return campaigns.compute_response_curves(
        get_sent_campaigns(export.campaigns(), "send_time"), export.activity()
    )


def send_time_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute first-day open rates by send weekday and hour.

    Returns one row per weekday (Monday is 1) and hour, with its ``lift`` over the rate across all campaigns.
    """
    export = ExportReader(spark, folder)
    sent_campaigns = get_sent_campaigns(export.campaigns(), "send_time", "emails_sent")
    return campaigns.compute_open_rates_by_send_time(sent_campaigns, export.activity())


def audience_monthly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate reported sends, opens, orders and revenue by audience and month, with subtotals.

    Sums the latest report for each sent campaign. ``level`` identifies the grouping level: audience and month,
    audience only, month only, or grand total.
    """
    sent_campaigns = get_sent_campaigns(
        ExportReader(spark, folder).campaigns(),
        "list_id",
        "send_time",
        *audiences.ROLLUP_MEASURES,
    )
    return audiences.compute_monthly_rollup(sent_campaigns)


def top_links_per_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten links per audience, ranked by the number of recipients who clicked.

    URLs are compared without their query string and fragment. Ties are broken by highest click count, then by URL
    in byte order.
    """
    export = ExportReader(spark, folder)
    return audiences.get_top_links(
        get_current_campaigns(export.campaigns(), "list_id"), export.activity()
    )


def recipient_engagement_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Build an engagement profile for each recipient, for list cleaning and targeting.

    Includes counts per action, first and last engagement, days inactive and best send hour, based on events before
    ``AS_OF``.
    """
    return recipients.build_engagement_profiles(
        ExportReader(spark, folder).activity(), AS_OF
    )


def recipient_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly recipient retention, with cohorts defined by first open or click.

    Returns one row per cohort and month through the month of ``AS_OF``, including months with no active recipients.
    """
    return recipients.compute_cohort_retention(
        ExportReader(spark, folder).activity(), AS_OF
    )


def domain_bounce_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Count bounces and opens by recipient email domain.

    Returns one row per domain, counting each campaign-recipient pair once. A high bounce rate indicates a
    deliverability problem.
    """
    return recipients.count_bounces_by_domain(ExportReader(spark, folder).activity())


def shared_ip_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster recipients into households and offices using connected components over shared IP addresses.

    Returns one row per recipient. An IP used by more than 20 recipients is treated as a proxy and creates no edges.
    """
    return recipients.cluster_households(ExportReader(spark, folder).activity())


def scanner_click_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Find emails with click bursts that appear to be automated.

    A click is part of a burst if three distinct URLs are clicked within ten seconds of it. This pattern is typical
    of link scanners, which inflate click counts.
    """
    return machines.detect_click_bursts(ExportReader(spark, folder).activity())


def approx_heavy_ips(spark: SparkSession, folder: str) -> DataFrame:
    """Find the IP addresses that each account for at least 0.5% of all activity.

    These heavy hitters are mail proxies and link scanners. Counts are exact and computed in a single scan.
    """
    return machines.find_heavy_hitter_ips(ExportReader(spark, folder).activity())


def approx_audience_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct engaged recipients by audience and month, with subtotals.

    ``level`` identifies the grouping level: audience and month, audience only, month only, or grand total. The error
    is about 1%.
    """
    return audiences.estimate_reach(ExportReader(spark, folder).activity())


def approx_open_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile open delay for each audience.

    Delays are measured in seconds from send time to a recipient's first open. ``n_delays`` is exact, and each
    quantile has a rank error of at most 0.1%.
    """
    export = ExportReader(spark, folder)
    current_campaigns = get_current_campaigns(
        export.campaigns(), "send_time", "list_id"
    )
    return audiences.estimate_open_delay_percentiles(
        current_campaigns, export.activity()
    )


def approx_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of audiences with high recipient overlap.

    ``overlap`` is the estimated Jaccard similarity of their recipient sets. Pairs with a similarity of at least 0.2
    are returned, and pairs between 0.15 and 0.2 may also be included.
    """
    return overlap.find_overlapping_audiences(ExportReader(spark, folder).activity())
