"""Reports per recipient (``email_id``) and on groups of recipients."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_diff,
    explode,
    first,
    hour,
    lead,
    lit,
    mode,
    months_between,
    sequence,
    to_date,
    when,
)

from mailstrata.functions.clock import clock_time, truncate_to_month
from mailstrata.functions.values import mail_domain, safe_ratio
from mailstrata.model.activity import (
    ACTIONS,
    EMAIL_KEY,
    ENGAGEMENT_ACTIONS,
    action_counts,
    deduplicate_events,
    is_action,
    filter_valid_events,
)
from mailstrata.operators.components import connected_components
from mailstrata.operators.joins import lookup
from mailstrata.scratch import materialize


def build_engagement_profiles(activity: DataFrame, as_of: date) -> DataFrame:
    """Summarize activity before ``as_of`` per recipient: counts, first and last engagement, inactive days, peak hour."""

    def when_engaged(column: str) -> Column:
        return when(is_action(*ENGAGEMENT_ACTIONS), col(column))

    engaged_at = when_engaged("email_timestamp")
    return (
        deduplicate_events(activity.filter(col("email_timestamp") < clock_time(as_of)))
        .groupBy("email_id")
        .agg(
            *action_counts(*ACTIONS),
            count_distinct(when_engaged("campaign_id")).alias("n_campaigns"),
            F.min(engaged_at).alias("first_engaged"),
            F.max(engaged_at).alias("last_engaged"),
            date_diff(lit(as_of), to_date(F.max(engaged_at))).alias("days_inactive"),
            mode(hour(engaged_at), deterministic=True).alias("best_hour"),
        )
    )


def compute_cohort_retention(activity: DataFrame, as_of: date) -> DataFrame:
    """Compute monthly retention up to ``as_of``, with cohorts defined by the month of first engagement."""

    def months_since_cohort(month: Column) -> Column:
        return months_between(month, "cohort_month").cast("int")

    # Each recipient's collected set and each cohort's window are bounded by the number of calendar months.
    active_counts = (
        filter_valid_events(activity, *ENGAGEMENT_ACTIONS)
        .filter(col("email_timestamp") < clock_time(as_of))
        .groupBy("email_id")
        .agg(collect_set(truncate_to_month("email_timestamp")).alias("months"))
        .select(
            array_min("months").alias("cohort_month"), explode("months").alias("month")
        )
        .groupBy(
            "cohort_month", months_since_cohort(col("month")).alias("months_since")
        )
        .agg(count("*").alias("n_active"))
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    gap_fill_end = coalesce(
        lead("months_since").over(cohort_window) - 1,
        months_since_cohort(truncate_to_month(lit(as_of))),
    )
    return (
        active_counts.withColumns(
            {
                "cohort_size": first("n_active").over(cohort_window),
                "through": gap_fill_end,
            }
        )
        .withColumn("filled", explode(sequence("months_since", "through")))
        .select(
            "cohort_month",
            col("filled").alias("months_since"),
            "cohort_size",
            when(col("filled") == col("months_since"), col("n_active"))
            .otherwise(0)
            .alias("n_active"),
        )
        .withColumn("retention", safe_ratio("n_active", "cohort_size"))
    )


def count_bounces_by_domain(activity: DataFrame) -> DataFrame:
    """Count observed, bounced and opened emails per mail domain."""
    per_email = (
        activity.filter(is_action(*ACTIONS))
        .dropna(subset=EMAIL_KEY)
        .groupBy(mail_domain("email_address").alias("domain"), *EMAIL_KEY)
        .agg(
            bool_or(is_action("bounce")).alias("bounced"),
            bool_or(is_action("open")).alias("opened"),
        )
    )
    return (
        per_email.groupBy("domain")
        .agg(
            count("*").alias("n_emails"),
            count_if("bounced").alias("n_bounced"),
            count_if("opened").alias("n_opened"),
        )
        .withColumn("bounce_share", safe_ratio("n_bounced", "n_emails"))
    )


def cluster_households(
    activity: DataFrame, max_recipients_per_ip: int = 20
) -> DataFrame:
    """Cluster recipients into connected components by shared IP. Each cluster's id is its lowest ``email_id``.

    IPs with more than ``max_recipients_per_ip`` recipients are treated as proxies and add no edges. Every other IP
    links its recipients to the one with the lowest id, which connects them without generating all pairs.
    """
    identified_activity = activity.filter(col("email_id").isNotNull())
    recipient_ips = materialize(
        identified_activity.select("email_id", "email_ip").distinct(), "address-uses"
    )
    household_ips = (
        recipient_ips.filter(col("email_ip") != "")
        .groupBy("email_ip")
        .agg(count("*").alias("n_sharers"), F.min("email_id").alias("first_sharer"))
        .filter(col("n_sharers").between(2, max_recipients_per_ip))
    )
    edges = lookup(
        recipient_ips, household_ips, ["email_ip"], spread_by=["email_id"], salts=2
    )
    components = connected_components(
        edges.select(col("email_id").alias("a"), col("first_sharer").alias("b"))
    )
    members = components.withColumnRenamed("vertex", "email_id")

    clusters = members.groupBy("component").agg(
        F.min("email_id").alias("cluster_id"), count("*").alias("size")
    )
    return (
        recipient_ips.select("email_id")
        .distinct()
        .join(
            lookup(members, clusters, ["component"], spread_by=["email_id"], salts=2),
            "email_id",
            "left",
        )
        .select(
            "email_id",
            coalesce("cluster_id", "email_id").alias("cluster_id"),
            coalesce("size", lit(1)).alias("cluster_size"),
        )
    )
