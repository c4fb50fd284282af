"""Detect automated activity from link scanners and mail proxies."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    lit,
    struct,
    when,
)

from mailstrata.functions.clock import clock_time, seconds_between
from mailstrata.model.activity import EMAIL_KEY, deduplicate_events
from mailstrata.operators.joins import large_lookup
from mailstrata.operators.ranking import get_top_n_per_group
from mailstrata.scratch import materialize


def detect_click_bursts(
    activity: DataFrame, seconds: int = 10, min_urls: int = 3
) -> DataFrame:
    """Find emails with at least ``min_urls`` distinct URLs clicked within ``seconds`` before or after any one click.

    Clicks are bucketed into time slots of length ``seconds``. A click's window covers its own slot, the end of the
    previous slot and the start of the next. Keeping only the ``min_urls`` nearest URLs from each of the three gives
    exact results with constant work per click, regardless of how many clicks an email has.
    """
    click_time = col("email_timestamp")
    tolerance = lit(timedelta(seconds=seconds))
    slot = floor(seconds_between(clock_time(date.min), click_time) / seconds)
    clicks = materialize(
        deduplicate_events(activity, "click").dropna().withColumn("slot", slot),
        "clicks",
    )

    # Replicate each URL to its own slot (side 0), the previous slot (-1) and the next slot (1).
    slot_offset = col("side")
    nearest_time = when(slot_offset == 1, col("last")).otherwise(col("first"))
    candidate_urls = (
        clicks.groupBy(*EMAIL_KEY, "slot", "email_url")
        .agg(F.min(click_time).alias("first"), F.max(click_time).alias("last"))
        .withColumn("side", explode(lit([-1, 0, 1])))
        .select(
            *EMAIL_KEY,
            (col("slot") + slot_offset).alias("slot"),
            "side",
            "email_url",
            nearest_time.alias("at"),
        )
    )
    proximity_order = [when(slot_offset == 1, col("at")).desc(), "at"]
    nearby_clicks = (
        get_top_n_per_group(
            candidate_urls,
            [*EMAIL_KEY, "slot", "side"],
            proximity_order,
            min_urls,
            "nearness",
        )
        .groupBy(*EMAIL_KEY, "slot")
        .agg(collect_list(struct("email_url", "at")).alias("near"))
        .filter(_count_distinct_urls(col("near")) >= min_urls)
    )

    is_burst = (
        _count_distinct_urls(
            F.filter(
                "near",
                lambda click: click["at"].between(
                    click_time - tolerance, click_time + tolerance
                ),
            )
        )
        >= min_urls
    )
    return (
        large_lookup(
            clicks,
            nearby_clicks,
            [*EMAIL_KEY, "slot"],
            ["email_timestamp", "email_url"],
            "left",
        )
        .withColumn("burst_at", when(is_burst, click_time))
        .groupBy(*EMAIL_KEY)
        .agg(
            count("*").alias("n_clicks"),
            count("burst_at").alias("n_burst_clicks"),
            F.min("burst_at").alias("first_burst_at"),
        )
        .filter(col("n_burst_clicks") > 0)
    )


def _count_distinct_urls(clicks: Column) -> Column:
    return array_size(array_distinct(clicks["email_url"]))


def find_heavy_hitter_ips(activity: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find IPs that account for at least ``min_share`` of rows with a non-null IP, with exact counts, in one scan.

    At most ``1 / min_share`` IPs can qualify, so only that many top counts and the grand total are needed.
    """
    ip_counts = (
        activity.filter(col("email_ip").isNotNull())
        .rollup("email_ip")
        .agg(count("*").alias("n_lines"))
    )
    return (
        ip_counts.orderBy(desc("n_lines"))
        .limit(math.ceil(1 / min_share) + 1)
        .withColumn("n_total", F.max("n_lines").over(Window.partitionBy()))
        .filter(
            col("email_ip").isNotNull() & (col("n_lines") / col("n_total") >= min_share)
        )
    )
