"""Machine learning jobs. Predictive models train on data before ``CUTOFF`` and score later data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailstrata.learning import predictions, recommendations, segments
from mailstrata.model.campaigns import get_current_campaigns, get_sent_campaigns
from mailstrata.queries.dates import CUTOFF
from mailstrata.sources.export import ExportReader


def click_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the click probability of each opened email.

    Returns one row per email first opened on or after ``CUTOFF``, with the score and the actual outcome.
    """
    export = ExportReader(spark, folder)
    return predictions.predict_click_propensity(
        get_current_campaigns(export.campaigns(), "list_id"), export.activity(), CUTOFF
    )


def open_rate_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each campaign's open rate from its audience, subject line and send time.

    Returns one row per campaign sent on or after ``CUTOFF``, with the predicted and reported rates.
    """
    sent_campaigns = get_sent_campaigns(
        ExportReader(spark, folder).campaigns(),
        "list_id",
        "subject_line",
        "send_time",
        "open_rate",
    )
    return predictions.predict_open_rates(sent_campaigns, CUTOFF)


def recipient_lapse_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each recently engaged recipient is inactive for the next 90 days.

    Returns one row per recipient who engaged in the 180 days before ``CUTOFF``, with the score and the actual outcome.
    """
    return predictions.predict_lapse_risk(
        ExportReader(spark, folder).activity(), CUTOFF
    )


def recipient_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster recipients into four engagement segments using k-means.

    Returns one row per recipient who opened or clicked. Segment numbers are cluster labels and do not imply a
    ranking.
    """
    return segments.segment_by_engagement(ExportReader(spark, folder).activity())


def link_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend five links for each recipient with click history.

    Trains on clicks before ``CUTOFF`` and suggests links that similar recipients clicked but this recipient has not.
    """
    return recommendations.recommend_links(
        ExportReader(spark, folder).activity(), CUTOFF
    )
