"""Segment recipients by engagement using k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_distinct,
    lit,
    log1p,
    when,
)

from mailstrata.model.activity import (
    ENGAGEMENT_ACTIONS,
    action_counts,
    deduplicate_events,
)
from mailstrata.scratch import materialize
from mailstrata.session import run_concurrently

_FEATURE_COLUMNS = ("opens", "clicks", "n_campaigns")
_RESTARTS = 4


def segment_by_engagement(activity_df: DataFrame, n_segments: int = 4) -> DataFrame:
    """Count each engaged recipient's opens, clicks and campaigns, and assign a ``segment`` from the log-scaled counts.

    Most recipients share a few feature vectors, so the model is fitted on the distinct points, weighted by
    recipient count. This optimizes the same objective at a fraction of the cost, making several restarts affordable.
    """
    recipients_df = materialize(
        deduplicate_events(activity_df, *ENGAGEMENT_ACTIONS)
        .groupBy("email_id")
        .agg(
            *action_counts(*ENGAGEMENT_ACTIONS),
            count_distinct("campaign_id").alias("n_campaigns"),
        ),
        "recipient-counts",
    )
    points_df = materialize(
        recipients_df.groupBy(*_FEATURE_COLUMNS).agg(count("*").alias("weight")),
        "points",
    )

    sample_points = sorted(points_df.select(*_FEATURE_COLUMNS).take(n_segments + 1))
    if len(sample_points) <= n_segments:
        segment_cases = [
            when(array(*_FEATURE_COLUMNS) == lit(list(point)), index)
            for index, point in enumerate(sample_points)
        ]
        return recipients_df.withColumn("segment", coalesce(*segment_cases, lit(0)))

    features = array_to_vector(array(*map(log1p, _FEATURE_COLUMNS)))

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=n_segments,
            seed=seed,
            maxIter=100,
            tol=1e-3,
            weightCol="weight",
            predictionCol="segment",
        )
        return kmeans.fit(points_df.withColumn("features", features))

    models = run_concurrently(activity_df.sparkSession, fit, range(_RESTARTS))
    best_model = min(
        models,
        key=lambda model: (
            -sum(map(bool, model.summary.clusterSizes)),
            model.summary.trainingCost,
        ),
    )
    return best_model.transform(recipients_df.withColumn("features", features)).drop(
        "features"
    )
