"""Operational audits: file inventories and extraction health."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    min_by,
    octet_length,
    struct,
    to_date,
    when,
)

from mailstrata.functions.paths import file_name, folder_of
from mailstrata.functions.values import safe_ratio
from mailstrata.sources.run_log import COLUMNS, FILE_ACTIONS


def _build_inventory(files: DataFrame) -> DataFrame:
    path_columns = [
        folder_of("file_path").alias("folder"),
        file_name("file_path").alias("file_name"),
    ]
    return files.select("file_path", *path_columns, "n_bytes", "modified_at")


def build_stage_inventory(stage_table: DataFrame) -> DataFrame:
    """List a stage table's source files, computing each size as its line bytes plus one newline per line."""
    return _build_inventory(
        stage_table.groupBy("file_path").agg(
            F.sum(octet_length("json_data") + 1).alias("n_bytes"),
            F.max("arrived_at").alias("modified_at"),
        )
    )


def build_landing_inventory(files: DataFrame) -> DataFrame:
    """List the landed files and their sizes, including empty files."""
    return _build_inventory(
        files.withColumn("n_bytes", octet_length("file_text").cast("bigint"))
    )


def summarize_daily_health(run_log: DataFrame) -> DataFrame:
    """Summarize the run log by day: API calls, errors, waits, timeouts, writes and the most frequent error.

    Rows are deduplicated first because overlapping runs log the same row more than once.
    """
    item = col("log_item")
    description = col("log_description")
    metric_conditions = {
        "n_api_calls": item == "API call",
        "n_errors": item == "Error",
        "n_waits": item == "Wait",
        "n_timeouts": item == "Timeout",
        "n_created": description == FILE_ACTIONS["create"],
        "n_overwritten": description == FILE_ACTIONS["overwrite"],
    }
    message_counts = (
        run_log.filter(col("log_time").isNotNull())
        .select(*COLUMNS)
        .distinct()
        .groupBy(to_date("log_time").alias("log_date"), description)
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in metric_conditions.items()
            )
        )
    )
    n_errors = col("n_errors")
    error_sort_key = when(
        (n_errors > 0) & description.isNotNull(), struct(-n_errors, description)
    )
    return (
        message_counts.groupBy("log_date")
        .agg(
            *(F.sum(name).alias(name) for name in metric_conditions),
            min_by(description, error_sort_key).alias("top_error"),
        )
        .select(
            "log_date",
            *metric_conditions,
            safe_ratio("n_errors", "n_api_calls").alias("errors_per_call"),
            "top_error",
        )
    )


def reconcile_logged_writes(run_log: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return the write count, last write time and current ``file_state`` of each path logged as written.

    ``inventory`` has the ``file_path`` and ``n_bytes`` of the files that exist.
    """
    is_write = col("log_description").isin(
        FILE_ACTIONS["create"], FILE_ACTIONS["overwrite"]
    )
    writes = (
        run_log.filter(is_write & col("log_item").isNotNull())
        .select(*COLUMNS)
        .distinct()
        .groupBy(col("log_item").alias("file_path"))
        .agg(count("*").alias("n_writes"), F.max("log_time").alias("last_written"))
    )
    file_state = (
        when(col("n_bytes").isNull(), "missing")
        .when(col("n_bytes") == 0, "empty")
        .otherwise("present")
    )
    return writes.join(inventory, "file_path", "left").select(
        *writes.columns, file_state.alias("file_state")
    )
