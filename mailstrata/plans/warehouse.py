"""The warehouse job: load stage files into the raw layer, then build or refresh the silver layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from mailstrata.model.records import ENTITIES
from mailstrata.model.silver import MODELS, EntityModel
from mailstrata.plans.raw_store import RawStore
from mailstrata.plans.silver_store import RefreshMode, SilverStore
from mailstrata.session import run_concurrently
from mailstrata.sources.stage import check_stage, list_stage, stream_stage
from mailstrata.sources.tables import row_counts, union_all
from mailstrata.streaming.changes import refresh_on_change
from mailstrata.streaming.triggers import for_each_batch


class Warehouse:
    """Manages raw tables in ``<root>/raw``, silver tables in ``<root>/silver`` and their streaming checkpoints.

    All state is stored under ``root``, so any process can resume where another one stopped.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.raw = RawStore(spark, f"{root}/raw")
        self.silver = SilverStore(spark, f"{root}/silver")

    def run(self, stage: str, mode: RefreshMode = RefreshMode.HIGH_WATER) -> None:
        """Load new stage files, then build the silver layer on the first run or refresh it on later runs."""
        self.load(stage).awaitTermination()

        def build_or_refresh(model: EntityModel) -> None:
            if not self.silver.table(model.fact).exists():
                self.silver.build(model, self.raw.records(model.entity))
            elif mode is RefreshMode.HIGH_WATER:
                self.silver.append_above_mark(model, self.raw.records(model.entity))
            else:
                # A merge has no high-water mark for skipping old raw files, so read new ones from the change stream.
                self._follow(model, mode).awaitTermination()

        run_concurrently(self.spark, build_or_refresh, MODELS)

    def load(self, stage: str, interval: str | None = None) -> StreamingQuery:
        """Start a query that loads each stage file exactly once: those available now, or new ones every ``interval``."""

        def write_batch(lines: DataFrame, batch_id: int) -> None:
            if interval:
                check_stage(self.spark, stage)
            self.raw.put_load(lines, batch_id)

        return for_each_batch(
            stream_stage(self.spark, stage),
            write_batch,
            f"{self.root}/positions/stage",
            interval,
        )

    def stage_status(self, stage: str) -> DataFrame:
        """List the stage files with an ``is_pending`` flag for non-empty files that have not been loaded yet."""
        files = list_stage(self.spark, stage)
        loaded_files = self.raw.loaded_files().withColumn("is_loaded", lit(True))
        is_pending = (col("is_loaded").isNull() & (col("n_bytes") > 0)).alias(
            "is_pending"
        )
        return files.join(loaded_files, "file_path", "left").select(
            *files.columns, is_pending
        )

    def build(self) -> None:
        """Rebuild all silver tables from the raw layer."""
        run_concurrently(
            self.spark,
            lambda model: self.silver.build(model, self.raw.records(model.entity)),
            MODELS,
        )

    def refresh(self, mode: RefreshMode) -> None:
        """Refresh the silver tables once, using the entire raw layer as input."""
        run_concurrently(
            self.spark,
            lambda model: self.silver.refresh(
                model, self.raw.records(model.entity), mode
            ),
            MODELS,
        )

    def follow(
        self, mode: RefreshMode = RefreshMode.BY_KEY, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start one streaming refresh per model that reads only the raw rows appended since its last run."""
        return [self._follow(model, mode, interval) for model in MODELS]

    def row_counts(self) -> dict[str, int]:
        """Return the current row count of each raw and silver table, keyed by table name."""
        raw_tables = {f"raw_{entity}": self.raw.table(entity) for entity in ENTITIES}
        silver_tables = {
            spec.name: self.silver.table(spec)
            for model in MODELS
            for spec in model.tables
        }
        return row_counts(raw_tables | silver_tables)

    def fact_status(self) -> dict[str, Row]:
        """Return the current ``n_rows`` and high-water ``mark`` of each modelled entity's fact table."""
        status_df = union_all(
            self.silver.read(model.fact).agg(
                lit(model.entity).alias("entity"),
                count("*").alias("n_rows"),
                F.max(model.time.name).alias("mark"),
            )
            for model in MODELS
        )
        return {row.entity: row for row in status_df.collect()}

    def _follow(
        self, model: EntityModel, mode: RefreshMode, interval: str | None = None
    ) -> StreamingQuery:
        checkpoint_path = f"{self.root}/positions/{model.entity}"
        return refresh_on_change(
            self.raw.changes(model.entity),
            self.silver,
            model,
            checkpoint_path,
            mode,
            interval,
        )
