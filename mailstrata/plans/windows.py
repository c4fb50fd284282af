"""Build calendar-month extraction windows and filter campaigns and activity by them."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    concat,
    concat_ws,
    date_format,
    explode,
    expr,
    lit,
    to_date,
)

from mailstrata.functions.clock import truncate_to_month
from mailstrata.functions.paths import file_name
from mailstrata.operators.joins import lookup
from mailstrata.sources.landing import campaign_document_path
from mailstrata.sources.tables import create_single_row_df

MONTHS_BACK = (1, 2)


def build_windows(
    run_dates: DataFrame, months_back: Iterable[int] = MONTHS_BACK
) -> DataFrame:
    """Return the window bounds, request timestamps, ID and file name for each ``as_of`` date and month offset."""
    first_day = add_months(truncate_to_month("as_of"), -col("month_diff"))
    last_day = F.last_day(first_day)

    def format_bound(day: Column, day_format: str, time_suffix: str) -> Column:
        return concat(date_format(day, day_format), lit(time_suffix))

    window_id = concat_ws(
        "-",
        format_bound(first_day, "yyyyMMdd", "T000000"),
        format_bound(last_day, "yyyyMMdd", "T235959"),
    )
    return run_dates.select(
        "as_of", explode(lit(sorted(set(months_back)))).alias("month_diff")
    ).select(
        "as_of",
        "month_diff",
        first_day.cast("timestamp_ntz").alias("window_start"),
        (
            last_day.cast("timestamp_ntz") + expr("INTERVAL '23:59:59' HOUR TO SECOND")
        ).alias("window_end"),
        format_bound(first_day, "yyyy-MM-dd", "T00:00:00+00:00").alias("since_time"),
        format_bound(last_day, "yyyy-MM-dd", "T23:59:59+00:00").alias("before_time"),
        window_id.alias("window_id"),
        file_name(campaign_document_path(window_id)).alias("file_name"),
    )


def build_windows_as_of(
    spark: SparkSession, as_of: date, months_back: Iterable[int] = MONTHS_BACK
) -> DataFrame:
    """Return the extraction windows for a single run date, one row per month offset."""
    return build_windows(
        create_single_row_df(spark).select(lit(as_of).alias("as_of")), months_back
    )


def filter_campaigns_by_window(
    campaigns: DataFrame, as_of: date, months_back: Iterable[int] = MONTHS_BACK
) -> DataFrame:
    """Return campaigns whose ``send_time`` is in one of the run's windows, adding ``month_diff`` and ``window_id``.

    Using the month as the join key allows an equi-join and avoids a gap in the last second of a window.
    """
    windows = build_windows_as_of(campaigns.sparkSession, as_of, months_back)
    window_lookup = windows.select(
        to_date("window_start").alias("_month"), "month_diff", "window_id"
    )
    campaigns_with_month = campaigns.withColumn(
        "_month", truncate_to_month("send_time")
    )
    return campaigns_with_month.join(broadcast(window_lookup), "_month").drop("_month")


def get_campaign_activity(activity: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return all activity for the given campaigns, regardless of event time, with each campaign's ``window_id``."""
    return lookup(
        activity,
        campaigns.select("campaign_id", "window_id"),
        ["campaign_id"],
        spread_by=["line_id"],
    )
