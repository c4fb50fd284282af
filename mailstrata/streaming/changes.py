"""Streaming jobs that consume incoming files and raw records: ingestion, change feeds and refreshes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, posexplode_outer, to_date
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from mailstrata.model.silver import EntityModel
from mailstrata.plans.silver_store import RefreshMode, SilverStore
from mailstrata.sources.landing import is_document, parse_documents
from mailstrata.sources.tables import Table
from mailstrata.streaming.triggers import for_each_batch, start


def refresh_on_change(
    changes: DataFrame,
    silver_store: SilverStore,
    model: EntityModel,
    checkpoint_path: str,
    mode: RefreshMode = RefreshMode.BY_KEY,
    every: str | None = None,
) -> StreamingQuery:
    """Refresh a model's tables on each micro-batch of raw records, using only that batch as input."""
    return for_each_batch(
        changes,
        lambda batch_df, _: silver_store.refresh(model, batch_df, mode),
        checkpoint_path,
        every,
    )


class DocumentIngest:
    """Exactly-once ingestion of landed documents' values into a raw table under ``<root>/documents``."""

    _COLUMNS = "file_path string, status string, position int, raw variant"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._position = f"{root}/position"
        self._table = Table(
            spark, f"{root}/documents", StructType.fromDDL(self._COLUMNS)
        )

    def follow(self, files_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start ingesting a file stream. Top-level arrays are exploded, and bad files do not fail the query."""
        documents_df = parse_documents(files_df.filter(is_document()))
        values_df = documents_df.select(
            "file_path", "status", posexplode_outer("values").alias("position", "raw")
        )
        return start(
            values_df.writeStream.format("parquet").option("path", self._table.path),
            self._position,
            every,
        )

    def read(self) -> DataFrame:
        """Return ``file_path``, ``position`` and ``raw`` from all committed batches."""
        return self._table.read().filter(col("position").isNotNull()).drop("status")

    def rejected(self) -> DataFrame:
        """Return the rejected files with their ``status``: ``empty``, ``invalid`` or ``too_large``."""
        return (
            self._table.read()
            .filter(col("status") != "loaded")
            .select("file_path", "status")
        )


class ChangeFeed:
    """Delivery statistics for each raw table's change stream, stored under ``<root>``."""

    _COLUMNS = (
        "arrival_date date, file_path string, n_rows bigint, oldest_time timestamp_ntz, newest_time timestamp_ntz, "
        "entity string, batch bigint"
    )

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._root = root
        self._deliveries = Table(
            spark,
            f"{root}/deliveries",
            StructType.fromDDL(self._COLUMNS),
            ("entity", "batch"),
        )

    def follow(
        self, entity: str, changes: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start consuming an entity's stream of raw records, resuming from its checkpoint."""

        def write_batch_stats(batch_df: DataFrame, batch_id: int) -> None:
            stats_df = batch_df.groupBy("arrival_date", "file_path").agg(
                count("*").alias("n_rows"),
                F.min("record_time").alias("oldest_time"),
                F.max("record_time").alias("newest_time"),
            )
            # Idempotent write: a replayed batch overwrites its own partition, so nothing is counted twice.
            self._deliveries.partition(entity).partition(batch_id).replace(stats_df)

        arrivals_df = changes.select(
            to_date("arrived_at").alias("arrival_date"), "file_path", "record_time"
        )
        return for_each_batch(
            arrivals_df, write_batch_stats, f"{self._root}/positions/{entity}", every
        )

    def daily(self) -> DataFrame:
        """Return the row count, file count and record time range per entity and arrival date."""
        return (
            self._deliveries.read()
            .groupBy("entity", "arrival_date")
            .agg(
                F.sum("n_rows").alias("n_rows"),
                count_distinct("file_path").alias("n_files"),
                F.min("oldest_time").alias("oldest_time"),
                F.max("newest_time").alias("newest_time"),
            )
        )
