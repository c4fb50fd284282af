"""The silver layer: build a model's tables from raw records and refresh them incrementally."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta
from enum import Enum
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    first,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from mailstrata.functions.clock import truncate_to_month
from mailstrata.model.campaigns import SYNC_ORDER
from mailstrata.model.records import is_after_high_water_mark, is_at_or_after
from mailstrata.model.silver import EntityModel
from mailstrata.operators.merge import find_new_rows, find_new_wide_rows
from mailstrata.operators.months import month_number, get_distinct_months
from mailstrata.operators.normalize import FieldType, TableSpec
from mailstrata.operators.ranking import get_latest_per_key
from mailstrata.scratch import materialize, scratch_scope
from mailstrata.session import run_concurrently
from mailstrata.sources.tables import Table, replace_table, row_counts


class RefreshMode(Enum):
    """Strategy for identifying new raw records during a refresh."""

    HIGH_WATER = "high_water"
    BY_KEY = "by_key"


class ValidationFailure(NamedTuple):
    """The invalid line count and first invalid value for a table skipped by a strict build."""

    n_lines: int
    line_id: int
    field: str
    value: str


class SilverStore:
    """Silver tables stored as ``<root>/<table name>/``.

    Parquet has no multi-table transactions, so every job writes the dimensions first and the fact table last.
    A refresh therefore never exposes orphaned fact rows, and an interrupted job can be rerun.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``. Monthly tables are partitioned by a ``month`` column."""
        if spec.monthly_by:
            return Table(
                self.spark,
                f"{self.root}/{spec.name}",
                spec.schema.add("month", "integer"),
                ("month",),
            )
        return Table(self.spark, f"{self.root}/{spec.name}", spec.schema)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a snapshot of a table."""
        return self.table(spec).read().select(spec.schema.names)

    def current(self, model: EntityModel, id_column: str, *columns: str) -> DataFrame:
        """Return ``columns`` from the last extracted fact row per ``id_column``, breaking ties by the later line."""
        key = model.fact.key
        latest_syncs = get_latest_per_key(self.read(model.syncs), [key], SYNC_ORDER)
        facts = (
            self.read(model.fact)
            .select(key, id_column, *columns)
            .dropna(subset=id_column)
            .distinct()
        )
        return get_latest_per_key(
            facts.join(latest_syncs, key, "left"), [id_column], SYNC_ORDER
        ).select(id_column, *columns)

    def added_since(self, spec: TableSpec, snapshot: DataFrame) -> DataFrame:
        """Return the rows that refreshes have appended to a table since ``snapshot`` was read."""
        return self.table(spec).added_since(snapshot).select(spec.schema.names)

    def row_counts(self, specs: Iterable[TableSpec]) -> dict[str, int]:
        """Return the current row count of each given table, keyed by table name."""
        return row_counts({spec.name: self.table(spec) for spec in specs})

    def mark(self, model: EntityModel) -> datetime | None:
        """Return the high-water mark: the maximum record time in the fact table."""
        fact = self.table(model.fact)
        fact.finish_rewrite()
        if model.fact.monthly_by == model.time.name:
            fact = fact.partition(max(fact.partition_values(), key=int, default=0))
        return fact.read().agg(F.max(model.time.name)).first()[0]

    def replace(self, spec: TableSpec, df: DataFrame) -> None:
        """Overwrite a table with ``df``. The table is created even if ``df`` is empty."""
        table = self.table(spec)
        table.replace(_to_storage_layout(spec, df))
        if spec.monthly_by and not table.exists():
            table.partition(0).clear()

    def append(self, spec: TableSpec, df: DataFrame) -> None:
        """Append ``df`` to a table."""
        self.table(spec).append(_to_storage_layout(spec, df))

    def build_table(
        self, model: EntityModel, spec: TableSpec, raw: DataFrame
    ) -> DataFrame:
        """Rebuild one table from ``raw`` and return the stored result."""
        self.replace(spec, model.rows(spec, raw))
        return self.read(spec)

    def build(
        self,
        model: EntityModel,
        raw: DataFrame,
        tables: Sequence[TableSpec] | None = None,
    ) -> None:
        """Rebuild the given ``tables`` (default: all) from a single scan of ``raw``. Invalid values become null."""
        tables = model.stored_tables if tables is None else tables
        if len(tables) == 1:
            self.build_table(model, tables[0], raw)
        elif tables:
            with scratch_scope(self.spark):
                batch = _normalize(model, raw, tables)
                self._write_in_order(
                    model,
                    lambda spec: self.replace(
                        spec, _select_table_rows(model, spec, batch)
                    ),
                    tables,
                )

    def build_strictly(
        self, model: EntityModel, raw: DataFrame
    ) -> dict[str, ValidationFailure]:
        """Like :meth:`build`, but leave a table unchanged if its input has an invalid number, boolean or timestamp.

        All values are validated before anything is written. Returns the validation failures, keyed by table name.
        """
        errors_df = raw.select(
            "line_id",
            *(
                _first_invalid_value(model, spec).alias(spec.name)
                for spec in model.tables
            ),
        )

        def summarize_errors(name: str) -> Column:
            first_error = F.min(
                when(
                    col(name).isNotNull(),
                    struct("line_id", f"{name}.field", f"{name}.value"),
                )
            )
            return struct(count(name), first_error).alias(name)

        summary = (
            errors_df.agg(*(summarize_errors(spec.name) for spec in model.tables))
            .first()
            .asDict()
        )
        failures = {
            name: ValidationFailure(n_lines, *error)
            for name, (n_lines, error) in summary.items()
            if n_lines
        }
        # The auxiliary table holds metadata about the fact table, so it is only rebuilt together with it.
        candidates = (
            model.tables if model.fact.name in failures else model.stored_tables
        )
        self.build(
            model, raw, [spec for spec in candidates if spec.name not in failures]
        )
        return failures

    def refresh(self, model: EntityModel, raw: DataFrame, mode: RefreshMode) -> None:
        """Load new records from ``raw`` using :meth:`append_above_mark` or :meth:`merge`, depending on ``mode``."""
        if mode is RefreshMode.HIGH_WATER:
            self.append_above_mark(model, raw)
        else:
            self.merge(model, raw)

    def append_above_mark(self, model: EntityModel, raw: DataFrame) -> DataFrame:
        """Append records strictly after the high-water mark and return the stored table of their keys.

        Only the high-water mark is read from silver, and raw files entirely below it are skipped. The trade-off
        is that late records, records at the mark and records without a timestamp are dropped, nothing is added
        to an empty fact table, and dimension rows are appended even if they exist, e.g. after an interrupted run.
        """
        with scratch_scope(self.spark):
            batch = _normalize(
                model, raw.filter(is_after_high_water_mark(self.mark(model)))
            )
            keys = batch.select(
                [col(spec.name)[spec.key].alias(spec.key) for spec in model.tables]
            )
            stored_keys = replace_table(keys, f"{self.root}/new_{model.fact.name}_keys")
            if not batch.isEmpty():
                self._write_in_order(
                    model,
                    lambda spec: self.append(
                        spec, _select_table_rows(model, spec, batch)
                    ),
                )
        return stored_keys

    def merge(
        self,
        model: EntityModel,
        raw: DataFrame,
        before_write: Callable[[TableSpec], None] | None = None,
    ) -> None:
        """Insert missing rows into every table, regardless of record time. The merge is idempotent.

        Only the keys of existing rows are read, and monthly tables are pruned to the batch's partitions.
        For a fact table without dimensions, only the new records are cast to typed columns.
        ``before_write`` is called for each table and can report progress or abort the merge by raising.
        """

        def read_existing(spec: TableSpec, incoming: DataFrame) -> DataFrame:
            table = self.table(spec)
            table.finish_rewrite()
            return (
                table.read_partitions(get_distinct_months(incoming, spec.monthly_by))
                if spec.monthly_by
                else table.read()
            )

        def insert_missing(spec: TableSpec) -> None:
            if before_write:
                before_write(spec)
            time_col = model.time.name if model.time and spec == model.fact else None
            if batch is None:
                # Use the raw record's stored key and timestamp in place of the typed ones to avoid reading its JSON.
                records = raw.withColumns(
                    {spec.key: col("content_key"), time_col: col("record_time")}
                )
                new_df = find_new_wide_rows(
                    records,
                    model.columns(spec),
                    partial(read_existing, spec),
                    spec.key,
                    time_col,
                )
            else:
                incoming = batch.select(f"{spec.name}.*")
                new_df = find_new_rows(
                    incoming, n_rows, read_existing(spec, incoming), spec.key, time_col
                )
            # The rows were just shuffled by key. Rebalance so that each task does not write a file to every month.
            self.table(spec).append(
                _to_storage_layout(spec, new_df).hint("rebalance", "month")
                if spec.monthly_by
                else new_df
            )

        with scratch_scope(self.spark):
            batch = (
                None
                if model.time and model.stored_tables == [model.fact]
                else _normalize(model, raw)
            )
            n_rows = batch and batch.count()
            self._write_in_order(model, insert_missing)

    def merge_recent(self, model: EntityModel, raw: DataFrame, days: int) -> None:
        """:meth:`merge` records from ``days`` before the high-water mark onward, or all timestamped ones if it is unset.

        The lookback window captures most late-arriving records while skipping raw files entirely before the cutoff.
        """
        mark = self.mark(model)
        lookback = timedelta(days=days)
        has_cutoff = mark is not None and mark - datetime.min > lookback
        self.merge(
            model,
            raw.filter(
                is_at_or_after(mark - lookback)
                if has_cutoff
                else col("record_time").isNotNull()
            ),
        )

    def replay_months(self, model: EntityModel, raw: DataFrame) -> DataFrame:
        """Rebuild the fact table as if built in the first month and refreshed by high-water mark in each later month.

        A refresh always keeps the latest record in its input, so the mark before a month is the maximum time of
        all earlier arrivals, and all months can be computed in one pass. Returns one summary row per month.
        """
        record_time = col(model.time.name)
        month = truncate_to_month("arrived_at").alias("arrival_month")
        arrivals = materialize(
            raw.select(*model.columns(model.fact), month), "monthly-arrivals"
        )

        # There is only one row per calendar month, which keeps the unpartitioned window and the broadcast small.
        window = Window.orderBy("arrival_month")
        has_mark = first("newest").over(window).isNotNull()
        high_water_marks = (
            arrivals.groupBy("arrival_month")
            .agg(F.max(record_time).alias("newest"))
            .withColumn("mark_after", when(has_mark, F.max("newest").over(window)))
            .withColumns(
                {
                    "mark": lag("mark_after").over(window),
                    "is_build": row_number().over(window) == 1,
                }
            )
        )
        arrivals_with_marks = arrivals.join(
            broadcast(high_water_marks), "arrival_month"
        )
        is_appended = col("is_build") | (record_time > col("mark"))
        self.replace(model.fact, arrivals_with_marks.filter(is_appended))
        return arrivals_with_marks.groupBy("arrival_month").agg(
            count("*").alias("n_arrived"),
            count_if(is_appended).alias("n_appended"),
            (count("*") - count_if(is_appended)).alias("n_left_out"),
            F.max("mark_after").alias("mark_after"),
        )

    def _write_in_order(
        self,
        model: EntityModel,
        write: Callable[[TableSpec], None],
        tables: Sequence[TableSpec] | None = None,
    ) -> None:
        tables = tables or model.stored_tables
        run_concurrently(
            self.spark, write, [spec for spec in tables if spec != model.fact]
        )
        if model.fact in tables:
            write(model.fact)


def _normalize(
    model: EntityModel, raw: DataFrame, tables: Sequence[TableSpec] | None = None
) -> DataFrame:
    """Cast and hash each record once, materializing one struct column per table for reuse across table writes."""
    structs = [
        struct(model.columns(spec)).alias(spec.name)
        for spec in tables or model.stored_tables
    ]
    return materialize(raw.select(structs), "batch")


def _select_table_rows(
    model: EntityModel, spec: TableSpec, batch: DataFrame
) -> DataFrame:
    df = batch.select(f"{spec.name}.*")
    return df.distinct() if spec in model.dimensions else df


def _first_invalid_value(model: EntityModel, spec: TableSpec) -> Column:
    """Return the first ``field`` of a table that fails type conversion in a raw record, along with its ``value``."""
    checks = []
    for field in (field for field in spec.fields if field.kind is not FieldType.STRING):
        value = model.source(spec)[field.json_name]
        error = struct(lit(field.name).alias("field"), value.text().alias("value"))
        checks.append(
            when(field.kind.read(value).isNull() & value.string().isNotNull(), error)
        )
    return coalesce(*checks, lit(None).cast("struct<field: string, value: string>"))


def _to_storage_layout(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Add the ``month`` partition column for monthly tables.

    Records arrive roughly in time order, so each task covers few months and no shuffle is needed before writing.
    """
    return (
        df.withColumn("month", month_number(spec.monthly_by)) if spec.monthly_by else df
    )
