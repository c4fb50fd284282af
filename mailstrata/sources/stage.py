"""The staging area: JSON Lines files that the sync tool writes under ``<stage>/<entity>/``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, substring_index

from mailstrata.functions.clock import to_utc_ntz
from mailstrata.model.records import ENTITIES
from mailstrata.sources.files import (
    file_stream_reader,
    list_files,
    check_no_hidden_files,
    scanned_file_path,
)

_OPTIONS = {"recursiveFileLookup": True, "lineSep": "\n"}

# Distinguishes data files from marker, checksum and temporary files among those Spark treats as hidden.
_DATA_FILE_PATTERN = r"\.(jsonl?|ndjson)(\.(gz|bz2|zst))?\z"


def _with_file_metadata(df: DataFrame, stage: str) -> DataFrame:
    file_path = scanned_file_path(df.sparkSession, stage)
    return df.select(
        substring_index(file_path, "/", 1).alias("entity"),
        file_path.alias("file_path"),
        to_utc_ntz(col("_metadata.file_modification_time")).alias("arrived_at"),
        col("value").alias("text"),
    ).filter(col("entity").isin(*ENTITIES))


def assign_line_ids(lines_df: DataFrame, first_line_id: int = 0) -> DataFrame:
    """Assign each newly read line a unique ``line_id`` of at least ``first_line_id``, without a shuffle."""
    return lines_df.withColumn("line_id", monotonically_increasing_id() + first_line_id)


def check_stage(spark: SparkSession, stage: str) -> None:
    """Raise an error listing any JSON Lines files that Spark would skip as hidden."""
    check_no_hidden_files(spark, stage, ENTITIES, _DATA_FILE_PATTERN)


def list_stage(spark: SparkSession, stage: str) -> DataFrame:
    """List the known entities' data files as ``entity``, ``file_path``, ``n_bytes`` and ``modified_at``."""
    path = col("file_path")
    files_df = list_files(spark, stage, ENTITIES, recursive=True).filter(
        ~path.rlike("/[_.]") | path.rlike(_DATA_FILE_PATTERN)
    )
    return files_df.select(substring_index(path, "/", 1).alias("entity"), "*")


def read_stage(spark: SparkSession, stage: str) -> DataFrame:
    """Read the lines of all known entities. Large files are split across tasks; other entities' files are not opened."""
    check_stage(spark, stage)
    return assign_line_ids(
        _with_file_metadata(spark.read.options(**_OPTIONS).text(stage), stage)
    )


def stream_stage(spark: SparkSession, stage: str) -> DataFrame:
    """Stream the lines of each staged file once, as it arrives. Call :func:`assign_line_ids` on each micro-batch."""
    check_stage(spark, stage)
    return _with_file_metadata(
        file_stream_reader(spark).options(**_OPTIONS).text(stage), stage
    )
