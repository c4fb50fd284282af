"""Jobs that load and inspect the raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mailstrata.audits.operations import build_landing_inventory, build_stage_inventory
from mailstrata.functions.variant import Json
from mailstrata.model.envelope import unwrap_envelope
from mailstrata.model.records import ENTITIES
from mailstrata.plans.file_loads import load_documents, load_parquet
from mailstrata.plans.raw_store import RawStore, preview
from mailstrata.scratch import new_scratch_path
from mailstrata.sources.export import STAGE_TABLES, ExportReader
from mailstrata.sources.tables import union_all


def bulk_load_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the six raw tables, quarantine malformed lines, and report the load status of each stage file.

    The status is ``loaded`` if no lines were rejected, ``failed`` if some were rejected and none loaded, and
    ``partial`` otherwise. Blank lines are counted but neither loaded nor rejected.
    """
    raw_store = RawStore(spark, new_scratch_path(spark, "raw"))
    raw_store.replace(ExportReader(spark, folder).lines(*ENTITIES))
    return raw_store.load_report()


def load_json_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landing folder's whole-file JSON documents into a raw table and report each file's load status.

    A top-level array produces one row per element. A file is either ``loaded`` in full or skipped as ``empty`` or
    ``invalid``.
    """
    return load_documents(
        ExportReader(spark, folder).landing_files(),
        new_scratch_path(spark, "raw-documents"),
    )


def load_parquet_to_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Load the run log's Parquet files as semi-structured rows and read them back as typed columns.

    Returns each source row unchanged, plus ``n_fields``, the number of non-null columns in its stored object.
    """
    loaded_df = load_parquet(
        spark,
        ExportReader(spark, folder).path("run_log"),
        new_scratch_path(spark, "raw-parquet"),
    )
    return loaded_df.withColumn("n_fields", Json("json_data").n_fields()).drop(
        "json_data"
    )


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List every file in the stage and the landing folder, with its size and timestamp.

    Returns one row per source table and path, including empty files, to show what a load would read.
    """
    export = ExportReader(spark, folder)
    inventories = {
        name: build_stage_inventory(export.table(name)) for name in STAGE_TABLES
    }
    inventories["landing_files"] = build_landing_inventory(
        export.table("landing_files")
    )
    return union_all(
        inventory.select(lit(name).alias("source_table"), "*")
        for name, inventory in inventories.items()
    )


def preview_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return up to 100 arbitrary raw records per entity.

    Intended for quick inspection of the JSON. Lines that are not valid JSON are excluded.
    """
    export = ExportReader(spark, folder)
    return union_all(preview(export.raw(entity)) for entity in ENTITIES)


def unwrap_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Split each raw record into its payload, typed sync metadata and content key.

    Returns one row per JSON line across the six entities. The payload is a JSON string, or null if absent.
    """
    return unwrap_envelope(ExportReader(spark, folder).raw(*ENTITIES))
