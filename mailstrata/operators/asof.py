"""As-of join: match each row to the latest version of its key at or before the row's timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct

from mailstrata.operators.ordered import RangePartitionedGroups
from mailstrata.scratch import materialize
from mailstrata.sources.tables import union_all


def as_of_join(
    df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    row_time_col: str,
    version_time_col: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Add the non-key columns of the matching version to each row, or nulls if there is no match.

    ``versions_df`` must have one row per key and ``version_time_col``. Null keys and timestamps never match. The
    ``spread_by`` columns distinguish rows with the same key and timestamp so they can go to different partitions.

    Both sides are unioned and sorted into equal-sized range partitions, so key skew does not affect the cost.
    """
    value_cols = [
        column
        for column in versions_df.columns
        if column not in (*keys, version_time_col)
    ]
    version_struct = struct(version_time_col, *value_cols).alias("_version")
    changes_df = versions_df.dropna(subset=[*keys, version_time_col]).select(
        *keys, col(version_time_col).alias("_time"), version_struct
    )
    combined_df = union_all(
        [changes_df, df.withColumn("_time", col(row_time_col))]
    ).withColumn("_is_row", isnull("_version"))
    timeline = RangePartitionedGroups.of(
        materialize(combined_df, "timeline"), keys, ["_time", "_is_row", *spread_by]
    )
    joined_df = timeline.with_previous("_version", col("_version")).rows.filter(
        "_is_row"
    )
    return joined_df.select(*df.columns, "_version.*")
