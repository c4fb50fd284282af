"""An incrementally maintained materialized view over all rows merged so far.

Rows may arrive months late and must still be included, so no watermark can bound a state store. The input is stored
in a table partitioned by month instead. A merge recomputes the result only for the batch's keys and months, and
appends just the delta: new rows with ``sign`` 1, and retractions of replaced rows with ``sign`` -1. Once a month
has accumulated enough files, compaction removes the pairs that cancel out.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, to_date
from pyspark.sql.types import StructType

from mailstrata.operators.compaction import APPENDS_BETWEEN_COMPACTIONS, compact
from mailstrata.operators.merge import prefilter_by_batch_keys
from mailstrata.operators.months import month_number, get_distinct_months
from mailstrata.scratch import materialize, scratch_scope
from mailstrata.sources.tables import Table


@dataclass(frozen=True)
class RecomputeScope:
    """The result months that a batch can change, and the input months needed to recompute them."""

    result_months: set[int]
    input_months: set[int]


@dataclass(frozen=True)
class ViewState:
    """Stored state: the ``months`` with input, and ``results(months)`` to read signed rows for the batch's keys."""

    months: set[int]
    results: Callable[[set[int]], DataFrame]


@dataclass(frozen=True)
class ViewSpec:
    """The definition of a :class:`MonthlyView`.

    ``enrich`` transforms incoming rows before they are stored as input. ``compute`` derives distinct result rows from
    the input and must be unaffected by duplicates. A result row depends only on input rows with the same ``keys``,
    and is partitioned by the month of its ``result_time``. By default, their ``input_time`` must fall on that same
    day; otherwise, provide ``find_stale(batch_df, state)`` to determine which months to recompute.
    """

    input_columns: str
    input_time: str
    result_columns: str
    result_time: str
    keys: Sequence[str]
    compute: Callable[[DataFrame], DataFrame]
    enrich: Callable[[DataFrame], DataFrame] | None = None
    find_stale: Callable[[DataFrame, ViewState], RecomputeScope] | None = None


class MonthlyView:
    """A materialized view that stores its input in ``<root>/input`` and its signed result rows in ``<root>/result``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        view: ViewSpec,
        spare_files: int = APPENDS_BETWEEN_COMPACTIONS,
    ):
        self.spark = spark
        self.root = root
        self.view = view
        self.input_names = StructType.fromDDL(view.input_columns).names
        input_schema = StructType.fromDDL(f"{view.input_columns}, month int")
        result_schema = StructType.fromDDL(
            f"{view.result_columns}, sign int, month int"
        )
        self._input = Table(spark, f"{root}/input", input_schema, ("month",))
        self._result = Table(spark, f"{root}/result", result_schema, ("month",))
        self._spare_files = spare_files

    def read(self) -> DataFrame:
        """Return the result as of the last merge. Only months with retractions require a shuffle."""
        result_df = self._result.read()
        has_retractions = col("month").isin(
            result_df.filter("sign < 0").agg(collect_set("month")).first()[0]
        )
        current_df = _sum_signed_rows(result_df.filter(has_retractions)).unionByName(
            result_df.filter(~has_retractions)
        )
        return current_df.drop("sign", "month")

    def merge(self, rows: DataFrame) -> None:
        """Append a batch of timestamped rows and incrementally refresh the result.

        The merge is idempotent, so an interrupted one can safely be retried.
        """
        view = self.view
        self._result.finish_rewrite()
        with scratch_scope(self.spark):
            batch_df = materialize(
                (view.enrich(rows) if view.enrich else rows).select(self.input_names),
                "arrived",
            )
            if n_rows := batch_df.count():
                self._input.append(
                    _rebalance(
                        batch_df.withColumn("month", month_number(view.input_time))
                    )
                )
                scope = self._append_changes(batch_df, n_rows)
                compact(
                    self._input,
                    scope.input_months,
                    spare_files=self._spare_files,
                    settle=lambda df: df.distinct(),
                )
                compact(
                    self._result,
                    scope.result_months,
                    spare_files=self._spare_files,
                    settle=_sum_signed_rows,
                )

    def _append_changes(self, batch_df: DataFrame, n_rows: int) -> RecomputeScope:
        view = self.view

        def with_day(rows: DataFrame, time_col: str) -> DataFrame:
            return rows.withColumn(
                "_day", lit(0) if view.find_stale else to_date(time_col)
            )

        def read_affected_rows(
            table: Table, time_col: str, months: set[int]
        ) -> DataFrame:
            stored_df = with_day(table.read_partitions(months), time_col)
            key_cols = map(col, [*view.keys, "_day"])
            return prefilter_by_batch_keys(
                with_day(batch_df, view.input_time), n_rows, stored_df, *key_cols
            ).drop("_day")

        def read_results(months: set[int]) -> DataFrame:
            return read_affected_rows(self._result, view.result_time, months)

        if view.find_stale:
            scope = view.find_stale(
                batch_df,
                ViewState(set(map(int, self._input.partition_values())), read_results),
            )
        else:
            months = get_distinct_months(batch_df, view.input_time)
            scope = RecomputeScope(months, months)
        recomputed_df = view.compute(
            read_affected_rows(self._input, view.input_time, scope.input_months).select(
                self.input_names
            )
        )
        signed_df = recomputed_df.withColumns(
            {"sign": lit(1), "month": month_number(view.result_time)}
        )
        changes_df = signed_df.filter(col("month").isin(*scope.result_months))
        if self._result.exists():
            changes_df = _sum_signed_rows(
                changes_df.unionByName(
                    read_results(scope.result_months).withColumn("sign", -col("sign"))
                )
            )
        self._result.append(_rebalance(changes_df))
        return scope


def _sum_signed_rows(rows: DataFrame) -> DataFrame:
    """Sum ``sign`` for each distinct row and drop the rows that net to zero."""
    net_df = rows.groupBy(rows.drop("sign").columns).agg(
        F.sum("sign").cast("int").alias("sign")
    )
    return net_df.filter(col("sign") != 0)


def _rebalance(rows: DataFrame) -> DataFrame:
    """Rebalance by month to avoid small files while still splitting a large month across tasks."""
    return rows.hint("rebalance", "month")
