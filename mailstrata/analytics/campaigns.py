"""Campaign performance reports. ``campaigns`` arguments must have one row per ``campaign_id``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    hour,
    lit,
    struct,
    try_divide,
    weekday,
    when,
)

from mailstrata.functions.clock import SECONDS_PER_DAY
from mailstrata.functions.values import safe_ratio
from mailstrata.model.activity import (
    ACTIONS,
    EMAIL_KEY,
    action_counts,
    deduplicate_events,
    is_action,
    compute_open_delays,
)


def compute_funnel(campaigns: DataFrame, activity: DataFrame) -> DataFrame:
    """Count each campaign's opens, clicks and bounces, with open and click rates relative to ``emails_sent``.

    Events are aggregated per email and then per campaign before the join, so large campaigns do not skew it.
    """
    per_email = (
        deduplicate_events(activity, *ACTIONS)
        .groupBy(*EMAIL_KEY)
        .agg(
            *action_counts(*ACTIONS),
            F.min(when(is_action("open"), col("email_timestamp"))).alias("first_open"),
            F.max(when(is_action("click"), col("email_timestamp"))).alias("last_click"),
        )
    )
    count_exprs = {
        "opens": F.sum("opens"),
        "clicks": F.sum("clicks"),
        "bounces": F.sum("bounces"),
        "unique_opens": count("first_open"),
        "unique_clicks": count("last_click"),
    }
    per_campaign = per_email.groupBy("campaign_id").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        count_if(col("last_click") >= col("first_open")).alias("clicked_after_opening"),
    )
    return (
        campaigns.join(per_campaign, "campaign_id", "left")
        .fillna(0, list(count_exprs))
        .select(
            "campaign_id",
            "emails_sent",
            *count_exprs,
            safe_ratio("unique_opens", "emails_sent").alias("open_rate"),
            safe_ratio("unique_clicks", "emails_sent").alias("click_rate"),
            safe_ratio("clicked_after_opening", "unique_opens").alias("click_to_open"),
        )
    )


def compute_response_curves(
    campaigns: DataFrame, activity: DataFrame, days: int = 14
) -> DataFrame:
    """Count daily new and cumulative openers over the first ``days`` days of each campaign with a ``send_time``."""
    send_times = campaigns.select("campaign_id", "send_time").dropna()
    day_no = floor(col("delay") / SECONDS_PER_DAY)

    def count_openers(day: int) -> Column:
        return struct(
            count_if(day_no == day).alias("new"), count_if(day_no <= day).alias("total")
        )

    curve = array(*map(count_openers, range(days)))
    openers = (
        compute_open_delays(activity, send_times)
        .groupBy("campaign_id")
        .agg(curve.alias("curve"), count("*").alias("final"))
    )
    day_counts = get("curve", "day_no")
    return (
        send_times.join(openers, "campaign_id", "left")
        .withColumn("day_no", explode(lit(list(range(days)))))
        .withColumns(
            {
                f"{kind}_openers": coalesce(day_counts[kind], lit(0))
                for kind in ("new", "total")
            }
        )
        .withColumn("share_of_final", safe_ratio("total_openers", "final"))
        .select(
            "campaign_id", "day_no", "new_openers", "total_openers", "share_of_final"
        )
    )


def compute_open_rates_by_send_time(
    campaigns: DataFrame, activity: DataFrame
) -> DataFrame:
    """Compute the first-day open rate by weekday and hour of ``send_time``, and its lift over the overall rate."""
    sent_campaigns = (
        campaigns.select("campaign_id", "send_time", "emails_sent")
        .filter(col("emails_sent") > 0)
        .dropna()
    )
    openers = (
        compute_open_delays(activity, sent_campaigns)
        .filter(col("delay") < SECONDS_PER_DAY)
        .groupBy("campaign_id")
        .agg(count("*").alias("n_openers"))
    )
    hourly_rates = (
        sent_campaigns.join(openers, "campaign_id", "left")
        .groupBy(
            (weekday("send_time") + 1).alias("send_weekday"),
            hour("send_time").alias("send_hour"),
        )
        .agg(
            count("*").alias("n_campaigns"),
            F.sum("emails_sent").alias("emails_sent"),
            coalesce(F.sum("n_openers"), lit(0)).alias("n_openers"),
        )
        .withColumn("open_rate", safe_ratio("n_openers", "emails_sent"))
    )
    # An unpartitioned window is safe here: at most 168 rows, one per hour of the week.
    global_window = Window.partitionBy()
    overall_rate = F.sum("n_openers").over(global_window) / F.sum("emails_sent").over(
        global_window
    )
    return hourly_rates.withColumn("lift", try_divide("open_rate", overall_rate))
