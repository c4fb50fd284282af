"""Feature engineering and model fitting shared by the predictive models.

*Examples* are rows with a numeric ``label`` and an ``is_training`` flag. Only the labels of training rows are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    greatest,
    least,
    lit,
    when,
)

from mailstrata.operators.joins import large_lookup
from mailstrata.scratch import materialize

_TOKEN_FEATURES = 1 << 10
_MAX_ITERATIONS = 30
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class LabelStats:
    """Summary statistics of the training labels."""

    count: int
    mean: float
    vary: bool

    @classmethod
    def of(cls, examples: DataFrame) -> LabelStats:
        agg_exprs = [
            F.count("*"),
            coalesce(avg("label"), lit(0.5)),
            F.min("label") < F.max("label"),
        ]
        count, mean, has_variance = (
            examples.filter("is_training").agg(*agg_exprs).first()
        )
        return cls(count, mean, bool(has_variance))


def with_target_encoding(
    examples: DataFrame,
    key_col: str,
    label_stats: LabelStats,
    prior_weight: float,
    spread_by: Sequence[str],
) -> DataFrame:
    """Add ``<key_col>_rate``, a leave-one-out target encoding smoothed towards the global training mean.

    Excluding each example's own label avoids target leakage, so the feature is as noisy in training as at inference.
    """
    train_df = examples.filter("is_training")
    key_stats = train_df.groupBy(key_col).agg(
        F.sum("label").alias("_sum"), F.count("*").alias("_count")
    )
    own_count = col("is_training").cast("int")
    total = (
        coalesce("_sum", lit(0.0))
        - own_count * col("label")
        + prior_weight * label_stats.mean
    )
    rate = when(col("_count").isNull(), label_stats.mean).otherwise(
        total / (col("_count") - own_count + prior_weight)
    )
    joined = large_lookup(examples, key_stats, [key_col], spread_by, "left")
    return joined.withColumn(f"{key_col}_rate", rate).drop("_sum", "_count")


def category_token(name: str, value: Column | str) -> Column:
    """Build a ``name=value`` token for a categorical feature. Null is treated as its own category."""
    return concat_ws("=", lit(name), value)


def predict_probabilities(
    examples: DataFrame, label_stats: LabelStats, numeric_cols: Sequence[str]
) -> DataFrame:
    """Fit a logistic regression on the training examples and return the remaining rows with a ``prediction``."""
    model = LogisticRegression(
        regParam=1 / max(label_stats.count, 1), maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
    )
    return _fit_and_predict(
        model,
        vector_to_array(col("probability"))[1],
        examples,
        label_stats,
        numeric_cols,
        tokens=None,
    )


def predict_rates(
    examples: DataFrame,
    label_stats: LabelStats,
    numeric_cols: Sequence[str],
    tokens: str,
) -> DataFrame:
    """Fit a lasso regression on the training examples and return the remaining rows with a ``prediction`` in [0, 1].

    The L1 penalty is scaled to the training set size, so only tokens whose effect exceeds sampling noise are kept.
    """
    penalty = 0.1 / max(label_stats.count, 1) ** 0.5
    model = LinearRegression(
        regParam=penalty, elasticNetParam=1.0, solver="normal", tol=_TOLERANCE
    )
    clipped_prediction = greatest(lit(0.0), least(lit(1.0), "prediction"))
    return _fit_and_predict(
        model, clipped_prediction, examples, label_stats, numeric_cols, tokens
    )


def _fit_and_predict(
    model: Estimator,
    output: Column,
    examples: DataFrame,
    label_stats: LabelStats,
    numeric_cols: Sequence[str],
    tokens: str | None,
) -> DataFrame:
    if not label_stats.vary:
        return examples.filter(~col("is_training")).withColumn(
            "prediction", lit(label_stats.mean)
        )
    df = materialize(examples, "examples")
    feature_cols = list(numeric_cols)
    if tokens:
        df = HashingTF(
            inputCol=tokens,
            outputCol="_tokens",
            numFeatures=_TOKEN_FEATURES,
            binary=True,
        ).transform(df)
        feature_cols.append("_tokens")
    df = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(df)
    scored = model.fit(df.filter("is_training")).transform(
        df.filter(~col("is_training"))
    )
    return scored.select(*examples.columns, output.alias("prediction"))
