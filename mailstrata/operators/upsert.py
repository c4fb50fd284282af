"""A merge-on-read table that keeps the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, when, xxhash64
from pyspark.sql.types import IntegerType, StructField, StructType

from mailstrata.operators.compaction import APPENDS_BETWEEN_COMPACTIONS, compact
from mailstrata.operators.merge import prefilter_by_batch_keys
from mailstrata.operators.ranking import get_latest_per_key
from mailstrata.scratch import materialize, scratch_scope
from mailstrata.sources.tables import Table


@dataclass(frozen=True)
class UpsertTable:
    """A table of the latest row by ``order`` for each non-null ``key``.

    An upsert appends only inserted or updated rows, and a read returns the latest per key. Rows are partitioned by a
    hash of the key, and compaction drops a bucket's superseded rows once it has ``spare_files`` extra files.
    ``n_buckets`` must not change for the lifetime of the table; a large bucket is written by many tasks.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: str
    order: Sequence[str]
    n_buckets: int = 16
    spare_files: int = APPENDS_BETWEEN_COMPACTIONS

    @property
    def _table(self) -> Table:
        schema = StructType([*self.schema, StructField("bucket", IntegerType())])
        return Table(self.spark, self.path, schema, ("bucket",))

    def read(self) -> DataFrame:
        return self._latest(self._table.read()).select(self.schema.names)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with the latest row per key from ``df``."""
        self._table.replace(self._in_buckets(self._latest(df)))

    def upsert(self, df: DataFrame) -> DataFrame:
        """Insert new keys, and update a stored row only if the incoming row is newer by ``order``.

        Returns the key and ``change_type`` (``inserted`` or ``updated``) of the changed rows. Upserts are
        idempotent, and the final table does not depend on the order in which they are applied.
        """
        self._table.finish_rewrite()
        version = struct(*self.order)
        stored_version = col("_held")
        with scratch_scope(self.spark):
            incoming_df = materialize(
                self._latest(df.select(self.schema.names)), "offered"
            )
            stored_df = prefilter_by_batch_keys(
                incoming_df, incoming_df.count(), self._table.read(), col(self.key)
            )
            upserts_df = (
                incoming_df.join(
                    stored_df.groupBy(self.key).agg(F.max(version).alias("_held")),
                    self.key,
                    "left",
                )
                .filter(stored_version.isNull() | (version > stored_version))
                .select(
                    *self.schema.names,
                    when(stored_version.isNull(), "inserted")
                    .otherwise("updated")
                    .alias("change_type"),
                )
            )
            changes_df = materialize(upserts_df, "changes", keep=True)
        self._table.append(self._in_buckets(changes_df))
        compact(self._table, spare_files=self.spare_files, settle=self._latest)
        return changes_df.select(self.key, "change_type")

    def _latest(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, [self.key], self.order)

    def _in_buckets(self, df: DataFrame) -> DataFrame:
        bucket = pmod(xxhash64(self.key), lit(self.n_buckets)).cast("int")
        return df.withColumn("bucket", bucket).hint("rebalance", "bucket")
