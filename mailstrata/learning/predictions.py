"""Predict clicks, open rates and lapses. Each model trains on data before a cutoff date and scores the rest."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    date_diff,
    explode,
    hour,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    to_date,
    try_divide,
    weekday,
    when,
)

from mailstrata.functions.clock import clock_time
from mailstrata.learning.training import (
    LabelStats,
    predict_probabilities,
    predict_rates,
    category_token,
    with_target_encoding,
)
from mailstrata.model.activity import (
    EMAIL_KEY,
    ENGAGEMENT_ACTIONS,
    deduplicate_events,
    is_action,
    filter_valid_events,
)
from mailstrata.operators.joins import lookup
from mailstrata.scratch import materialize


def _log_odds(rate_col: str) -> Column:
    return log(try_divide(col(rate_col), 1 - col(rate_col)))


def predict_click_propensity(
    campaigns_df: DataFrame, activity_df: DataFrame, cutoff: date
) -> DataFrame:
    """Return the ``clicked`` outcome and predicted ``score`` for each email first opened on or after ``cutoff``.

    The features are the historical click-to-open rates of the recipient and of the campaign's audience.
    """
    event_time = col("email_timestamp")
    cutoff_time = clock_time(cutoff)
    opened_df = (
        filter_valid_events(activity_df, *ENGAGEMENT_ACTIONS)
        .groupBy(*EMAIL_KEY)
        .agg(
            *(
                F.min(when(is_action(action), event_time)).alias(f"first_{action}")
                for action in ENGAGEMENT_ACTIONS
            )
        )
        .filter(col("first_open").isNotNull())
        .select(
            *EMAIL_KEY,
            col("first_click").isNotNull().alias("clicked"),
            (col("first_open") < cutoff_time).alias("is_training"),
            when(col("first_click") < cutoff_time, 1.0).otherwise(0.0).alias("label"),
        )
    )
    audiences_df = campaigns_df.select("campaign_id", "list_id")
    examples_df = materialize(
        lookup(opened_df, audiences_df, ["campaign_id"], ["email_id"], "left"),
        "opened-emails",
    )
    label_stats = LabelStats.of(examples_df)
    examples_df = with_target_encoding(
        examples_df, "email_id", label_stats, prior_weight=3, spread_by=["campaign_id"]
    )
    examples_df = with_target_encoding(
        examples_df, "list_id", label_stats, prior_weight=200, spread_by=["email_id"]
    )
    features = {
        "recipient_odds": _log_odds("email_id_rate"),
        "audience_odds": _log_odds("list_id_rate"),
    }
    scored_df = predict_probabilities(
        examples_df.withColumns(features), label_stats, list(features)
    )
    return scored_df.select(*EMAIL_KEY, "clicked", col("prediction").alias("score"))


def predict_open_rates(campaigns_df: DataFrame, cutoff: date) -> DataFrame:
    """Return the reported ``open_rate`` and the ``predicted_rate`` for each campaign sent on or after ``cutoff``.

    The features are the audience's historical open rate, ``subject_line`` tokens, and the send weekday and hour.
    """
    subject_tokens = regexp_extract_all(
        lower("subject_line"), lit(r"(?U)\w+|[^\w\s]"), 0
    )
    time_tokens = array(
        category_token("weekday", weekday("send_time")),
        category_token("hour", hour("send_time")),
    )
    examples_df = materialize(
        campaigns_df.filter(
            col("send_time").isNotNull() & col("open_rate").between(0, 1)
        ).select(
            "campaign_id",
            "list_id",
            concat(time_tokens, coalesce(subject_tokens, array())).alias("tokens"),
            (col("send_time") < clock_time(cutoff)).alias("is_training"),
            col("open_rate").alias("label"),
        ),
        "sent-campaigns",
    )
    label_stats = LabelStats.of(examples_df)
    examples_df = with_target_encoding(
        examples_df, "list_id", label_stats, prior_weight=1, spread_by=["campaign_id"]
    )
    scored_df = predict_rates(examples_df, label_stats, ["list_id_rate"], "tokens")
    return scored_df.select(
        "campaign_id",
        col("label").alias("open_rate"),
        col("prediction").alias("predicted_rate"),
    )


def predict_lapse_risk(
    activity_df: DataFrame,
    cutoff: date,
    history_days: int = 180,
    horizon_days: int = 90,
) -> DataFrame:
    """Return ``lapsed`` and a predicted ``score`` for each recipient engaged in the ``history_days`` before ``cutoff``.

    A recipient lapses (churns) if they do not engage in the next ``horizon_days``. The model is trained on a
    snapshot from one horizon earlier, whose labels are known by the cutoff.
    """
    training_cutoff = cutoff - timedelta(days=horizon_days)
    age_days = col("age")

    def in_last_days(days: int) -> Column:
        return age_days.between(1, days)

    features = {
        "idle_days": F.min(when(in_last_days(history_days), age_days)),
        "known_days": F.max(age_days),
        "last_month": count_if(in_last_days(30)),
        "last_horizon": count_if(in_last_days(horizon_days)),
        "engagements": count_if(in_last_days(history_days)),
        "clicks": count_if(in_last_days(history_days) & is_action("click")),
        "campaigns": count_distinct(
            when(in_last_days(history_days), col("campaign_id"))
        ),
    }
    examples_df = materialize(
        deduplicate_events(activity_df, *ENGAGEMENT_ACTIONS)
        .withColumn("asked_on", explode(array(lit(training_cutoff), lit(cutoff))))
        .withColumn("age", date_diff("asked_on", to_date("email_timestamp")))
        .filter(age_days.between(1 - horizon_days, history_days))
        .groupBy(
            "email_id", (col("asked_on") == lit(training_cutoff)).alias("is_training")
        )
        .agg(
            bool_and(age_days > 0).cast("double").alias("label"),
            *(log1p(expr).alias(name) for name, expr in features.items()),
        )
        .filter(col("engagements") > 0),
        "recipient-histories",
    )
    scored_df = predict_probabilities(
        examples_df, LabelStats.of(examples_df), list(features)
    )
    return scored_df.select(
        "email_id",
        col("label").cast("boolean").alias("lapsed"),
        col("prediction").alias("score"),
    )
