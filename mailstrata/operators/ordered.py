"""Ordered window computations over groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from mailstrata.scratch import materialize


@dataclass(frozen=True)
class RangePartitionedGroups:
    """Rows split into similarly sized range partitions by ``(keys, order)``, so a large group spans many tasks.

    A window is evaluated within each partition and combined with a carry-over value from the group's earlier ones.
    Only a partition's first group can start in an earlier one, so there is at most one carry-over per partition.
    """

    ranged: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> RangePartitionedGroups:
        """Range-partition ``df``, which is scanned twice. ``order`` must have no ties within a group."""
        partitioned_df = df.repartitionByRange(*keys, *order).withColumn(
            "_range", spark_partition_id()
        )
        return cls(materialize(partitioned_df, "ranges"), keys, order)

    @property
    def rows(self) -> DataFrame:
        return self.ranged.drop("_range")

    def with_previous(self, name: str, value: Column) -> RangePartitionedGroups:
        """Add the last non-null ``value`` among the group's preceding rows."""
        last_value = max_by(value, when(value.isNotNull(), struct(*self.order)))
        with_carry_df = self._with_carry(
            last_value, lambda column: last(column, ignorenulls=True)
        )
        local_previous = last(value, ignorenulls=True).over(self._up_to(-1))
        return replace(
            self,
            ranged=with_carry_df.withColumn(
                name, coalesce(local_previous, "_carry")
            ).drop("_carry"),
        )

    def with_running_total(self, name: str, value: Column) -> RangePartitionedGroups:
        """Add the cumulative sum of the non-null ``value`` within each group, including the current row."""
        total = F.sum(value).over(self._up_to(Window.currentRow)) + coalesce(
            "_carry", lit(0)
        )
        return replace(
            self,
            ranged=self._with_carry(F.sum(value), F.sum)
            .withColumn(name, total)
            .drop("_carry"),
        )

    def _up_to(self, frame_end: int) -> WindowSpec:
        window = Window.partitionBy(*self.keys, "_range").orderBy(*self.order)
        return window.rowsBetween(Window.unboundedPreceding, frame_end)

    def _with_carry(
        self, partial_agg: Column, combine: Callable[[Column], Column]
    ) -> DataFrame:
        # Joining on a struct is null-safe, so null keys form a group like any other.
        join_key = struct(*self.keys, "_range")
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy("_range")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_df = (
            self.ranged.groupBy(*self.keys, "_range")
            .agg(partial_agg.alias("_summary"))
            .select(
                join_key.alias("_place"),
                combine(col("_summary")).over(preceding_window).alias("_carry"),
            )
            .filter(col("_carry").isNotNull())
        )
        return (
            self.ranged.withColumn("_place", join_key)
            .join(broadcast(carry_df), "_place", "left")
            .drop("_place")
        )


def number_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    breaks: Callable[[Column, Column], Column],
    name: str,
) -> DataFrame:
    """Number each group's runs of consecutive rows from 1 in column ``name``.

    A run starts at the group's first row and wherever ``breaks(previous_value, value)`` is true. ``value``
    must not be null; wrap it in a struct if it is nullable.
    """
    previous_value = col("_previous")
    is_run_start = (previous_value.isNull() | breaks(previous_value, value)).cast("int")
    groups = RangePartitionedGroups.of(df, keys, order).with_previous(
        "_previous", value
    )
    return groups.with_running_total(name, is_run_start).rows.drop("_previous")
