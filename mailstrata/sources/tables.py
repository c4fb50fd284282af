"""Path-based Parquet tables. Concurrent writes to the same table are not supported."""

from __future__ import annotations

import json
import secrets
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``, using the cluster's Hadoop configuration."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def write_progress_marker(spark: SparkSession, location: str, text: str = "") -> None:
    """Write a small marker file that records a job's progress."""
    filesystem, path = hadoop_path(spark, location)
    stream = filesystem.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_progress_marker(spark: SparkSession, location: str) -> str | None:
    """Return the text written by :func:`write_progress_marker`, or None if the marker does not exist."""
    filesystem, path = hadoop_path(spark, location)
    if not filesystem.exists(path):
        return None
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_single_row_df(spark: SparkSession) -> DataFrame:
    """Create a single-row DataFrame for selecting literals."""
    return spark.range(1, numPartitions=1)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        create_single_row_df(spark)
        .select([lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


def create_summary_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema_ddl: str
) -> DataFrame:
    """Create a local relation from a few rows, such as one per table. Reading it launches no tasks."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def configure_append(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure a writer to append and to commit only its own files.

    Without a unique attempt ID, Hadoop's committer would also commit completed task output that a killed job
    left in the same directory, and rerunning that job would duplicate those rows.
    """
    return writer.mode("append").option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**30)
    )


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files with an explicit schema. A table that was never written reads as empty."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        """Return whether a write has been committed. Hidden files left by a failed write are ignored."""
        return self._first_entry() is not None

    def read(self) -> DataFrame:
        """Return a snapshot of the table, which excludes rows appended later.

        Do not combine old and new snapshots in one query; Spark treats scans of the same path as identical.
        """
        if not self.exists():
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def read_partitions(self, values: Iterable[object]) -> DataFrame:
        """Like :meth:`read`, for the given values of the first partition column. Other partitions' files are not listed."""
        existing_values = sorted(set(map(str, values)) & set(self.partition_values()))
        if not existing_values:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(
            *(self.partition(value).path for value in existing_values)
        )

    def added_since(self, snapshot_df: DataFrame) -> DataFrame:
        """Return the rows appended since :meth:`read` returned ``snapshot_df``, opening only the new files.

        The file listings are diffed in the JVM, which already holds them, so only new paths are sent to Python.
        """
        to_scala_seq = (
            self.spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray
        )
        current_files, snapshot_files = (
            to_scala_seq(df._jdf.inputFiles()) for df in (self.read(), snapshot_df)
        )
        # The paths are URIs, so they contain no whitespace.
        new_files = sorted(current_files.diff(snapshot_files).mkString(" ").split())
        if not new_files:
            return create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*map(unquote, new_files))
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, which must not read from this table.

        Raises ``FileExistsError`` if the directory contains unrelated files, to prevent data loss from a wrong path.
        """
        filesystem, path = hadoop_path(self.spark, self.path)
        if filesystem.exists(path):
            data_glob = (
                f"{self.partition_by[0]}=*" if self.partition_by else "part-*.parquet"
            )
            data_or_hidden_filter = self.spark._jvm.org.apache.hadoop.fs.GlobFilter(
                f"{{{data_glob},_*,.*}}"
            )
            if len(filesystem.listStatus(path, data_or_hidden_filter)) < len(
                filesystem.listStatus(path)
            ):
                raise FileExistsError(
                    f"{self.path} holds files that are not part of this table."
                )
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(self.path)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Old files are deleted only after all new files are written, so ``df`` may read from this table.
        """
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)

    def replace_listed_partitions(
        self, df: DataFrame, values: Iterable[object]
    ) -> None:
        """Like :meth:`replace_partitions`, but also truncate partitions in ``values`` that receive no rows."""
        old_files = {value: self.partition(value)._first_entry() for value in values}
        self.replace_partitions(df)
        for value, old_file in old_files.items():
            # File names are unique per write job, so an unchanged name means the partition was not overwritten.
            if old_file and old_file == self.partition(value)._first_entry():
                self.partition(value).clear()

    def rewrite_partitions(self, df: DataFrame, values: Iterable[object]) -> None:
        """Like :meth:`replace_listed_partitions`, but without data loss if the job is killed mid-write.

        The new rows are staged first, and a marker tracks the pending rewrite until it completes. Later
        writers must call :meth:`finish_rewrite` first. Each staged file produces at most one table file.
        """
        self.finish_rewrite()
        self._staged.replace(df)
        write_progress_marker(
            self.spark, self._rewrite_note, json.dumps(list(map(str, values)))
        )
        self.finish_rewrite()

    def finish_rewrite(self) -> None:
        """Complete a pending or interrupted :meth:`rewrite_partitions`, if any."""
        if marker := read_progress_marker(self.spark, self._rewrite_note):
            staged_df = self._staged.read()
            if n_files := sum(
                self._staged.partition(value).size()[0] for value in json.loads(marker)
            ):
                staged_df = staged_df.withColumn(
                    "_file", col("_metadata.file_path")
                ).repartition(n_files, "_file")
            self.replace_listed_partitions(staged_df, json.loads(marker))
            write_progress_marker(self.spark, self._rewrite_note)
            self._staged.clear()

    def append(self, df: DataFrame) -> None:
        """Finish any pending rewrite, then append ``df`` without reading or modifying existing rows."""
        self.finish_rewrite()
        configure_append(self._writer(df)).parquet(self.path)

    def clear(self) -> None:
        """Truncate the table, creating it if it does not exist."""
        self.replace(create_empty_df(self.spark, self.schema))

    def partition(self, value: object) -> Table:
        """Return the sub-table for one value of the first partition column."""
        column, *remaining_columns = self.partition_by
        schema = StructType([field for field in self.schema if field.name != column])
        return Table(
            self.spark,
            f"{self.path}/{column}={value}",
            schema,
            tuple(remaining_columns),
        )

    def partition_values(self) -> list[str]:
        """List the existing values of the first partition column."""
        filesystem, pattern = hadoop_path(self.spark, self.partition("*").path)
        return [
            entry.getPath().getName().partition("=")[2]
            for entry in filesystem.globStatus(pattern)
        ]

    def size(self) -> tuple[int, int]:
        """Return the number of data files directly in the table directory and the total size in bytes."""
        filesystem, pattern = hadoop_path(self.spark, f"{self.path}/part-*")
        n_files = len(filesystem.globStatus(pattern) or ())
        return (
            n_files,
            n_files and filesystem.getContentSummary(pattern.getParent()).getLength(),
        )

    @property
    def _staged(self) -> Table:
        return replace(self, path=f"{self.path}/_rewrite/rows")

    @property
    def _rewrite_note(self) -> str:
        return f"{self.path}/_rewrite/partitions"

    def _first_entry(self) -> str | None:
        filesystem, path = hadoop_path(self.spark, self.path)
        if not filesystem.exists(path):
            return None
        entries = filesystem.listStatusIterator(path)
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return name
        return None

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.select(self.schema.names).write.partitionBy(*self.partition_by)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    table = Table(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()


def row_counts(tables: Mapping[str, Table]) -> dict[str, int]:
    """Return each table's current row count, using a single job that reads only Parquet footers."""
    combined_df = union_all(
        table.read().select(lit(name).alias("name")) for name, table in tables.items()
    )
    return dict.fromkeys(tables, 0) | dict(
        combined_df.groupBy("name").count().collect()
    )
