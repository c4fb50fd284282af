"""The raw layer: one table of parsed records per entity, and a quarantine table for lines that are not valid JSON."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, count_if, lit, when
from pyspark.sql.types import StructType

from mailstrata.functions.clock import clock_time, utc_now
from mailstrata.functions.variant import is_too_large
from mailstrata.model.envelope import ENVELOPE
from mailstrata.model.records import (
    ENTITIES,
    MODELLED_ENTITIES,
    validate_lines,
    parse_lines,
)
from mailstrata.operators.joins import lookup
from mailstrata.session import run_concurrently
from mailstrata.sources.files import file_stream_reader
from mailstrata.sources.stage import assign_line_ids
from mailstrata.sources.tables import (
    Table,
    hadoop_path,
    read_progress_marker,
    row_counts,
    create_summary_df,
    write_progress_marker,
)

QUARANTINE = "quarantine"
_BLANK_LINES = "blank_lines"

# Incremental loads are numbered from 0.
_BULK_LOAD = -1
MANUAL_LOAD = -2

_COLUMNS = (
    "entity string, line_id bigint, file_path string, arrived_at timestamp_ntz, content_key bigint, "
    "record_time timestamp_ntz, record_date date, json_data variant, text string, table string, load bigint"
)
_FILE_REPORT_SCHEMA = (
    "entity string, file_path string, n_lines bigint, n_loaded bigint, n_blank bigint, n_rejected bigint, "
    "last_line_id bigint, load bigint"
)


class RawStore:
    """Raw tables stored as ``<root>/table=<name>/load=<number>/``.

    Because the tables are partitions of one dataset, a load parses each line once and routes it to its
    entity's table or to the quarantine in a single job with no shuffle. ``<root>/_loads`` tracks each load's
    file manifest and progress.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._all = Table(spark, root, StructType.fromDDL(_COLUMNS), ("table", "load"))
        self._files = Table(
            spark,
            f"{root}/_loads/files",
            StructType.fromDDL(_FILE_REPORT_SCHEMA),
            ("load",),
        )

    def table(self, name: str) -> Table:
        """Return the raw table for an entity, or for ``QUARANTINE``, whose rows keep their original ``text``."""
        return self._all.partition(name)

    def records(self, entity: str) -> DataFrame:
        """Read the entity's raw records."""
        return self.table(entity).read().drop("text")

    def quarantined(self) -> DataFrame:
        """Return rejected lines with their source and ``reason``: ``invalid``, or ``too_large`` for the parser."""
        reason = (
            when(is_too_large("text"), "too_large").otherwise("invalid").alias("reason")
        )
        return (
            self.table(QUARANTINE)
            .read()
            .select("entity", "file_path", "line_id", "text", reason)
        )

    def loaded_files(self) -> DataFrame:
        """Return the ``file_path`` of every staged file that has been loaded."""
        return (
            self._files.read()
            .filter(col("load") != MANUAL_LOAD)
            .select("file_path")
            .distinct()
        )

    def row_counts(self) -> dict[str, int]:
        """Return the current number of raw records for each entity."""
        return row_counts({entity: self.table(entity) for entity in ENTITIES})

    def changes(self, entity: str) -> DataFrame:
        """Stream the entity's raw records, delivering each new row exactly once, even if its load is retried."""
        table = self.table(entity)
        reader = file_stream_reader(self.spark).schema(
            table.partition(_BULK_LOAD).schema
        )
        return reader.parquet(f"{table.path}/load=*", recursiveFileLookup=True).drop(
            "text"
        )

    def replace(self, lines: DataFrame) -> None:
        """Overwrite all raw tables and the quarantine with the contents of ``lines``."""
        self._all.replace(_route_lines(lines, _BULK_LOAD))
        missing_tables = [
            table for table in map(self.table, ENTITIES) if not table.exists()
        ]
        run_concurrently(
            self.spark,
            lambda table: table.partition(_BULK_LOAD).clear(),
            missing_tables,
        )
        self._record_files(self._all, _BULK_LOAD)

    def replace_strictly(self, lines: DataFrame) -> DataFrame:
        """Overwrite all raw tables, leaving an entity's table empty if any of its lines is malformed.

        All lines are validated before anything is written, so readers never see rows from a failed entity.
        Returns each entity's ``status``, ``n_bad_lines`` and ``rows_loaded``.
        """
        malformed_df = validate_lines(lines).filter("is_broken")
        error_counts = malformed_df.agg(
            *(count_if(col("entity") == entity).alias(entity) for entity in ENTITIES)
        ).first()
        self.replace(
            lines.filter(
                col("entity").isin(
                    [entity for entity in ENTITIES if not error_counts[entity]]
                )
            )
        )

        report = [
            (
                entity,
                "failed" if error_counts[entity] else "loaded",
                error_counts[entity],
                n_rows,
            )
            for entity, n_rows in self.row_counts().items()
        ]
        return create_summary_df(
            self.spark,
            report,
            "entity string, status string, n_bad_lines bigint, rows_loaded bigint",
        )

    def put_load(self, unnumbered_lines: DataFrame, load: int) -> None:
        """Idempotently write a batch of new lines as load number ``load``.

        The load is written to a temporary directory, marked as complete and only then moved into the tables. Files
        already seen by a change stream are never rewritten. Files already ingested by a bulk load are skipped.
        """
        stored_loads = {
            int(load_id)
            for entity in ENTITIES
            for load_id in self.table(entity).partition_values()
        }
        if any(stored_load > load for stored_load in stored_loads):
            raise RuntimeError(
                f"Load {load} is older than a stored one. Was the stream's position lost? Rebuild raw."
            )
        temp_table = replace(self._all, path=f"{self._all.path}/_loads/draft")
        marker_path = f"{self._all.path}/_loads/completed"
        if read_progress_marker(self.spark, marker_path) != str(load):
            if (
                _BULK_LOAD in stored_loads
                and not self._files.partition(_BULK_LOAD).exists()
            ):
                self._record_files(self._all, _BULK_LOAD)
            lines = assign_line_ids(unnumbered_lines, self._next_line_id(load))
            temp_table.replace(
                _route_lines(
                    (
                        self._not_in(lines, _BULK_LOAD)
                        if _BULK_LOAD in stored_loads
                        else lines
                    ),
                    load,
                )
            )
            self._record_files(temp_table, load)
            write_progress_marker(self.spark, marker_path, str(load))
        elif not self._not_in(
            assign_line_ids(unnumbered_lines), _BULK_LOAD, load
        ).isEmpty():
            raise RuntimeError(
                f"Load {load} was stored from other files. Was the stream's position lost? Rebuild raw."
            )
        for name in temp_table.partition_values():
            _move_in(
                temp_table.partition(name).partition(load),
                self.table(name).partition(load),
            )

    def append_records(
        self, records: DataFrame, entities: Sequence[str] = MODELLED_ENTITIES
    ) -> None:
        """Append manually entered rows (``record_id``, ``entity``, ``json_text``) for the given ``entities``.

        Their line ids are negative, so they never collide with those of staged lines. Invalid JSON is quarantined.
        """
        lines = records.filter(col("entity").isin(*entities)).select(
            "entity",
            bitwise_not("record_id").alias("line_id"),
            lit("manual").alias("file_path"),
            clock_time(utc_now()).alias("arrived_at"),
            col("json_text").alias("text"),
        )
        for entity in entities:
            self.table(entity).finish_rewrite()
        self._all.append(_route_lines(lines, MANUAL_LOAD, blank_lines_to=QUARANTINE))
        self._record_files(self._all, MANUAL_LOAD)

    def load_report(self, load: int | None = None) -> DataFrame:
        """Return per-file line counts and status for one load or all loads, as counted from the stored tables."""
        manifest_df = (
            self._files.read() if load is None else self._files.read_partitions([load])
        )
        count_aggs = [
            F.sum(name).alias(name)
            for name in ("n_lines", "n_loaded", "n_blank", "n_rejected")
        ]
        status = (
            when(col("n_rejected") == 0, "loaded")
            .when(col("n_loaded") == 0, "failed")
            .otherwise("partial")
        )
        return (
            manifest_df.groupBy("entity", "file_path")
            .agg(*count_aggs)
            .withColumn("status", status)
        )

    def _not_in(self, lines: DataFrame, *loads: int) -> DataFrame:
        """Exclude lines from files already ingested by any of the given loads."""
        loaded_files_df = (
            self._files.read_partitions(loads).select("file_path", "load").distinct()
        )
        return lookup(
            lines, loaded_files_df, ["file_path"], ["line_id"], "left"
        ).filter(col("load").isNull())

    def _record_files(self, tables: Table, load: int) -> None:
        """Write a load's per-file row counts to the manifest, so checking what was loaded needs no rescan."""
        partitions = [
            tables.partition(name).partition(load) for name in tables.partition_values()
        ]
        if paths := [partition.path for partition in partitions if partition.exists()]:
            stored_df = (
                self.spark.read.schema(tables.schema)
                .option("basePath", tables.path)
                .parquet(*paths)
            )
            self._files.partition(load).replace(
                stored_df.groupBy("entity", "file_path").agg(
                    count("*").alias("n_lines"),
                    count_if(col("table") == col("entity")).alias("n_loaded"),
                    count_if(col("table") == _BLANK_LINES).alias("n_blank"),
                    count_if(col("table") == QUARANTINE).alias("n_rejected"),
                    F.max("line_id").alias("last_line_id"),
                )
            )

    def _next_line_id(self, load: int) -> int:
        """Return the next line id. Ids increase across loads, so only the latest non-empty prior load is needed."""
        previous_loads = sorted(
            load_id
            for load_id in map(int, self._files.partition_values())
            if _BULK_LOAD <= load_id < load
        )
        for load_id in reversed(previous_loads):
            if (
                max_line_id := self._files.partition(load_id)
                .read()
                .agg(F.max("last_line_id"))
                .first()[0]
            ) is not None:
                return max_line_id + 1
        return 0


def _move_in(temp_table: Table, target: Table) -> None:
    """Move a temporary table's files to ``target``. Files left by a non-atomic directory rename move one by one."""
    filesystem, source_path = hadoop_path(temp_table.spark, temp_table.path)
    _, target_path = hadoop_path(temp_table.spark, target.path)
    if temp_table.exists():
        filesystem.mkdirs(target_path.getParent())
        paths_to_move = (
            [file.getPath() for file in filesystem.listStatus(source_path)]
            if filesystem.exists(target_path)
            else [source_path]
        )
        if not all(filesystem.rename(path, target_path) for path in paths_to_move):
            raise OSError(f"{temp_table.path} could not be moved to {target.path}.")


def _route_lines(
    lines: DataFrame, load: int, blank_lines_to: str = _BLANK_LINES
) -> DataFrame:
    is_json = col("is_json")
    return parse_lines(lines).withColumns(
        {
            "table": when(is_json, col("entity"))
            .when(col("is_broken"), QUARANTINE)
            .otherwise(blank_lines_to),
            "text": when(~is_json, col("text")),
            "load": lit(load).cast("bigint"),
        }
    )


def preview(raw: DataFrame, n: int = 100) -> DataFrame:
    """Return up to ``n`` arbitrary raw records with their JSON as text. Each task stops reading after ``n`` rows."""
    return raw.limit(n).select("entity", "line_id", ENVELOPE.text().alias("json_data"))
