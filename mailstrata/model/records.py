"""Parse stage lines into raw records.

A *line* has ``entity``, ``line_id``, ``file_path``, ``arrived_at`` and ``text``. A *raw record* is a line that is
valid JSON, with the text replaced by the variant ``json_data``, its ``content_key``, and the payload's event time
as ``record_time`` and ``record_date``. The date is included because Spark can skip Parquet row groups on a date
column but not on a wall-clock timestamp.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, to_date, when

from mailstrata.functions.clock import clock_time
from mailstrata.functions.values import is_blank
from mailstrata.functions.variant import (
    PARSED,
    build_canonical_pattern,
    extract_parsed_variant,
    is_too_large,
    parse_json_column,
    too_large_error,
)
from mailstrata.model.envelope import ENVELOPE, METADATA, PAYLOAD, PAYLOAD_FIELD
from mailstrata.model.silver import EMAIL_ACTIVITY, MODELS

MODELLED_ENTITIES = tuple(model.entity for model in MODELS)
UNMODELLED_ENTITIES = ("list_members", "lists", "reports", "unsubscribes")
ENTITIES = MODELLED_ENTITIES + UNMODELLED_ENTITIES

LINE_PAYLOAD = PARSED[PAYLOAD_FIELD]

# Airbyte writes compact JSON with sorted keys, so most activity lines can be hashed without canonicalization.
_CANONICAL_LINE = build_canonical_pattern(
    [*METADATA, *(PAYLOAD[field.json_name] for field in EMAIL_ACTIVITY.fields)]
)


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``is_json`` and ``is_broken`` (neither JSON nor blank), and expose the payload as ``LINE_PAYLOAD``."""
    return parse_json_column(lines_df, "text").withColumn(
        "is_broken", ~col("is_json") & ~is_blank("text")
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``is_json``, ``is_broken`` and the raw record columns."""
    event_times = [
        when(col("entity") == model.entity, model.time.read(PAYLOAD))
        for model in MODELS
    ]
    canonical_text = when(col("text").rlike(_CANONICAL_LINE), col("text"))
    return (
        extract_parsed_variant(validate_lines(lines_df), "json_data")
        .withColumns(
            {
                "content_key": ENVELOPE.content_key(canonical_text),
                "record_time": coalesce(*event_times),
            }
        )
        .withColumn("record_date", to_date("record_time"))
    )


def is_record() -> Column:
    """Return a predicate for validated lines that are JSON. Lines too large to parse fail the job, not the filter."""
    return when(col("is_json"), True).when(
        is_too_large("text"), too_large_error("file_path")
    )


def parse_raw_records(lines_df: DataFrame) -> DataFrame:
    """Return one raw record per valid JSON line. Duplicates are kept and top-level arrays are not exploded."""
    return (
        parse_lines(lines_df).filter(is_record()).drop("text", "is_json", "is_broken")
    )


def is_at_or_after(start_time: datetime) -> Column:
    """Return a predicate for raw records whose event time is at or after ``start_time``."""
    return (col("record_date") >= to_date(clock_time(start_time))) & (
        col("record_time") >= clock_time(start_time)
    )


def is_after_high_water_mark(high_water_mark: datetime | None) -> Column:
    """Return a predicate for ``record_time`` strictly after ``high_water_mark``; never true if either is null."""
    return (col("record_date") >= to_date(clock_time(high_water_mark))) & (
        col("record_time") > clock_time(high_water_mark)
    )
