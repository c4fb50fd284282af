"""Keep a raw table of landed documents up to date when the extraction overwrites files in place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from mailstrata.operators.upsert import UpsertTable
from mailstrata.scratch import materialize, scratch_scope
from mailstrata.sources.files import list_files, read_listed_files
from mailstrata.sources.landing import (
    CAMPAIGN_FOLDER,
    EMAIL_FOLDER,
    is_document,
    parse_documents,
)
from mailstrata.sources.tables import Table
from mailstrata.streaming.triggers import for_each_batch

_VERSION_SCHEMA = "file_path string, write_id bigint, modified_at timestamp_ntz"
_LISTING_COLUMN_NAMES = ["file_path", "n_bytes", "modified_at"]


class CurrentDocuments:
    """The latest valid version of each landed document, ordered by ``modified_at`` and then ``write_id``.

    Each version is stored under ``<root>/documents`` as one row with all its values in ``raw``, so an upsert
    replaces all values of an older version at once. Empty or invalid versions never replace existing data.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        def build_schema(extra_columns: str) -> StructType:
            return StructType.fromDDL(f"{_VERSION_SCHEMA}, {extra_columns}")

        self.spark = spark
        self._position = f"{root}/position"
        order_by = ["modified_at", "write_id"]
        self._versions = UpsertTable(
            spark,
            f"{root}/documents",
            build_schema("raw array<variant>"),
            "file_path",
            order_by,
        )
        self._rejected = Table(spark, f"{root}/rejected", build_schema("status string"))
        self._noticed = UpsertTable(
            spark,
            f"{root}/noticed",
            build_schema("n_bytes bigint"),
            "file_path",
            ["write_id"],
        )

    def read(self) -> DataFrame:
        """Return ``file_path``, ``position``, ``write_id``, ``modified_at`` and ``raw``, exploding top-level arrays."""
        values_df = self._versions.read().select(
            "*", posexplode("raw").alias("position", "value")
        )
        return values_df.select(
            "file_path",
            "position",
            "write_id",
            "modified_at",
            col("value").alias("raw"),
        )

    def rejected(self) -> DataFrame:
        """Return the rejected versions with their ``status``: ``empty``, ``invalid`` or ``too_large``."""
        return self._rejected.read().distinct()

    def apply(self, versions_df: DataFrame) -> None:
        """Upsert valid versions and record rejected ones. Out-of-order and replayed input is safe.

        ``versions_df`` has ``file_path``, ``write_id``, ``modified_at`` and ``file_text``.
        """
        with scratch_scope(self.spark):
            parsed_df = parse_documents(
                versions_df.filter(is_document())
            ).withColumnRenamed("values", "raw")
            batch_df = materialize(parsed_df.drop("file_text"), "versions")
            self._rejected.append(
                batch_df.filter(col("status") != "loaded").drop("raw").hint("rebalance")
            )
            self._versions.upsert(batch_df.filter(col("status") == "loaded"))

    def follow(
        self, versions_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start applying a stream of versions, resuming from the checkpoint."""
        return for_each_batch(
            versions_df, lambda batch_df, _: self.apply(batch_df), self._position, every
        )

    def catch_up(self, landing_root: str) -> int:
        """Apply landed documents that are new or whose size or modification time changed, and return their count.

        Use this for directories that have no change stream. Hidden files are included.
        """
        with scratch_scope(self.spark):
            files_df = list_files(
                self.spark, landing_root, [CAMPAIGN_FOLDER, EMAIL_FOLDER]
            ).filter(is_document())
            processed_df = self._noticed.read()
            write_id = lit(
                (processed_df.agg(F.max("write_id")).first()[0] or 0) + 1
            ).cast("bigint")
            changed_df = materialize(
                files_df.join(processed_df, _LISTING_COLUMN_NAMES, "left_anti"),
                "changed",
            )
            self.apply(
                read_listed_files(changed_df, landing_root).withColumn(
                    "write_id", write_id
                )
            )
            self._noticed.upsert(changed_df.withColumn("write_id", write_id))
            return changed_df.count()
