"""The extraction run log: CSV files with ``log_time``, ``log_item`` and ``log_description`` columns.

The active log is a directory to which each run adds new files, so appending never rewrites existing entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    nullif,
    regexp_extract,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from mailstrata.functions.clock import clock_time, utc_now
from mailstrata.sources.csv_files import parse_csv_fields
from mailstrata.sources.files import list_files
from mailstrata.sources.landing import ARCHIVED_LOG_ENDING, DATA_FOLDER
from mailstrata.sources.tables import (
    configure_append,
    hadoop_path,
    create_empty_df,
    create_single_row_df,
)

COLUMNS = ("log_time", "log_item", "log_description")

RETRY_WAIT_SECONDS = 5

# Log description for each file action code.
FILE_ACTIONS = {
    "create": "File created",
    "overwrite": "File overwritten",
    "delete": "File deleted",
    "copy": "File copied",
    "extract": "Zip extracted",
}

# RFC 4180 quoting. An explicit line separator stops the parser from normalizing line breaks in quoted fields.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?\z"

# Multiline CSV files are not splittable, so keep each file small enough for a single task.
_ROWS_PER_FILE = 1_000_000


def format_log_entries(
    actions_df: DataFrame, wait_seconds: int = RETRY_WAIT_SECONDS
) -> DataFrame:
    """Format a run's actions as log entries. Actions with unmapped codes, such as skips, are dropped.

    ``actions_df`` has ``action_time``, ``action_code``, ``target_path``, ``error_text`` and ``waited_seconds``.
    """
    wait_suffix = format_string(
        f"(%ds out of {wait_seconds}s)", coalesce("waited_seconds", lit(0))
    )
    # Map each action code to its (log_item, log_description) expressions.
    templates = {
        **{
            code: (col("target_path"), lit(text)) for code, text in FILE_ACTIONS.items()
        },
        "get": (lit("API call"), lit("API get")),
        "error": (
            lit("Error"),
            coalesce(nullif("error_text", lit("")), lit("No error message")),
        ),
        "wait": (
            lit("Wait"),
            concat(
                lit(f"Waiting before trying again in {wait_seconds}s "), wait_suffix
            ),
        ),
        "timeout": (
            lit("Timeout"),
            concat(lit("Timeout - total wait time exceeded "), wait_suffix),
        ),
    }
    entry = coalesce(
        *(
            when(
                col("action_code") == code,
                struct(item.alias("log_item"), text.alias("log_description")),
            )
            for code, (item, text) in templates.items()
        )
    )
    loggable_df = actions_df.filter(col("action_code").isin(*templates))
    return loggable_df.select(
        col("action_time").alias("log_time"), entry.alias("entry")
    ).select("log_time", "entry.*")


def append_to_log(entries_df: DataFrame, folder: str) -> None:
    """Append entries to the log in ``folder``, creating it if it does not exist."""
    writer = configure_append(entries_df.select(*COLUMNS).write).options(**CSV_OPTIONS)
    writer.options(
        timestampNTZFormat=_TIME_FORMAT, maxRecordsPerFile=_ROWS_PER_FILE
    ).csv(folder)


def log_actions(df: DataFrame, folder: str, **fields: Column) -> None:
    """Log one action per row at the current UTC time. ``fields`` sets ``action_code`` and other action columns."""
    null_string = lit(None).cast("string")
    defaults = {
        "target_path": null_string,
        "error_text": null_string,
        "waited_seconds": lit(0),
    }
    actions_df = df.withColumns(
        {"action_time": clock_time(utc_now()), **defaults, **fields}
    )
    append_to_log(format_log_entries(actions_df).hint("rebalance"), folder)


@contextmanager
def logging_failure(spark: SparkSession, folder: str) -> Iterator[None]:
    """Log any exception raised in the block, then re-raise it so the caller can schedule a retry."""
    try:
        yield
    except Exception as error:
        log_actions(
            create_single_row_df(spark),
            folder,
            action_code=lit("error"),
            error_text=lit(str(error)),
        )
        raise


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the log in ``folder``, or return an empty DataFrame if it is missing. Empty strings are read as null."""
    string_schema = StructType([StructField(name, StringType()) for name in COLUMNS])
    filesystem, path = hadoop_path(spark, folder)
    reader = spark.read.schema(string_schema).options(**CSV_OPTIONS, multiLine=True)
    return _with_log_time(
        reader.csv(folder)
        if filesystem.exists(path)
        else create_empty_df(spark, string_schema)
    )


def read_archived_logs(spark: SparkSession, landing_root: str) -> DataFrame:
    """Read the archived single-file logs in a landing directory, including each row's ``file_path``.

    The logs come from many machines, so LF and CRLF line endings may be mixed, even within one file. Rows
    with an unparseable timestamp are kept with a null ``log_time``.
    """
    files_df = list_files(spark, landing_root, [DATA_FOLDER]).filter(
        col("file_path").endswith(ARCHIVED_LOG_ENDING)
    )
    return _with_log_time(parse_csv_fields(files_df, landing_root, COLUMNS))


def _with_log_time(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "log_time",
        regexp_extract("log_time", _TIME_PATTERN, 0).try_cast("timestamp_ntz"),
    )
