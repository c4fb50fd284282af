"""Reader for export folders, which hold Parquet snapshots of the stage, the landing folder and the logs."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from mailstrata.model.activity import parse_stage_activity
from mailstrata.model.records import MODELLED_ENTITIES, parse_raw_records
from mailstrata.sources.files import file_stream_reader
from mailstrata.sources.tables import union_all

STAGE_TABLES = ("stage_campaigns", "stage_email_activity", "stage_others")
_STAGE_SCHEMA = (
    "line_id bigint, file_path string, arrived_at timestamp_ntz, json_data string"
)

SCHEMAS = {
    "stage_campaigns": _STAGE_SCHEMA,
    "stage_email_activity": f"{_STAGE_SCHEMA}, fetched_for string",
    "stage_others": f"{_STAGE_SCHEMA}, entity string",
    "landing_files": "file_path string, modified_at timestamp_ntz, file_text string",
    "landing_writes": "write_id bigint, file_path string, modified_at timestamp_ntz, file_text string",
    "run_log": "log_time timestamp_ntz, log_item string, log_description string",
    "extract_actions": (
        "action_time timestamp_ntz, action_code string, target_path string, error_text string, waited_seconds bigint"
    ),
    "manual_records": "record_id bigint, entity string, json_text string",
}


@dataclass(frozen=True)
class ExportReader:
    """Reads the tables in ``SCHEMAS`` from ``<folder>/<name>.parquet``, in batch or streaming mode."""

    spark: SparkSession
    folder: str
    streaming: bool = False

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read an export table without transforming it."""
        if not self.streaming:
            return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        # A streaming source requires a folder or a glob. This glob matches the table as a folder or a single file.
        path_glob = (
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path(name)).removesuffix("parquet")
            + "{parquet}"
        )
        return file_stream_reader(self.spark).schema(SCHEMAS[name]).parquet(path_glob)

    def lines(self, *entities: str) -> DataFrame:
        """Read the stage lines for the given entities."""
        dfs = [
            self.table(f"stage_{entity}").withColumn("entity", lit(entity))
            for entity in entities
            if entity in MODELLED_ENTITIES
        ]
        if unmodelled_entities := [
            entity for entity in entities if entity not in MODELLED_ENTITIES
        ]:
            dfs.append(
                self.table("stage_others").filter(
                    col("entity").isin(unmodelled_entities)
                )
            )
        return union_all(dfs).withColumnRenamed("json_data", "text")

    def raw(self, *entities: str, arrived: Column | None = None) -> DataFrame:
        """Read the raw records for the given entities; ``arrived`` is an optional filter applied before parsing."""
        lines = self.lines(*entities)
        return parse_raw_records(lines if arrived is None else lines.filter(arrived))

    def campaigns(self) -> DataFrame:
        """Read the raw campaign records."""
        return self.raw("campaigns")

    def activity(self) -> DataFrame:
        """Read email activity as typed rows."""
        return parse_stage_activity(self.lines("email_activity"))

    def landing_files(self) -> DataFrame:
        """Read the landed files as ``file_path``, ``modified_at`` and ``file_text``."""
        return self.table("landing_files")
