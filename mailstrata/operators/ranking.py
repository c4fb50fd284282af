"""Select the top-ranked rows per group. Each task prunes its rows locally before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to the ``order`` columns, with nulls ranked lowest."""
    value_cols = [column for column in df.columns if column not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order)).alias("_winner")
    )
    return latest_df.select(*keys, "_winner.*")


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order``, numbered from 1 in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)
