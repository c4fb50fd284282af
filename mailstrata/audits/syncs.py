"""Sync audits: duplicates, arrival delays, schema drift, cast failures and records a watermark refresh skips."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    get,
    lit,
    posexplode,
    struct,
    to_date,
    when,
)

from mailstrata.functions.clock import clock_time
from mailstrata.functions.variant import Json
from mailstrata.model.envelope import CHANGES, PAYLOAD, PAYLOAD_FIELD, SYNC_ID
from mailstrata.model.records import validate_lines, is_record
from mailstrata.model.silver import EMAIL_ACTIVITY, EntityModel
from mailstrata.operators.joins import large_lookup
from mailstrata.operators.json_walk import count_json_paths
from mailstrata.operators.normalize import FieldType
from mailstrata.scratch import materialize
from mailstrata.sources.tables import replace_table, union_all

# Fields that silver stores as integers but that have a different type in the source.
_SOURCE_KINDS = {
    "resendable": FieldType.BOOLEAN,
    "report_summary.ecommerce.total_revenue": FieldType.MONEY,
    "report_summary.ecommerce.total_spent": FieldType.MONEY,
}
_FIELD_STATES = ("missing", "null", "readable", "unreadable")


def summarize_sync_quality(raw_df: DataFrame) -> DataFrame:
    """Count records, distinct envelopes, distinct payloads and first-seen payloads per entity and ``sync_id``."""
    sync_keys = ["entity", "sync_id"]
    payloads_df = materialize(
        raw_df.groupBy(
            "entity",
            SYNC_ID.integer().alias("sync_id"),
            PAYLOAD.digest().alias("payload"),
        ).agg(
            count("*").alias("n_records"),
            count_distinct("content_key").alias("n_envelopes"),
            count_if(array_size(CHANGES.elements()) > 0).alias("n_with_changes"),
            F.max("arrived_at").alias("last_arrived"),
        ),
        "sync-payloads",
    )
    totals_df = payloads_df.groupBy(*sync_keys).agg(
        F.sum("n_records").alias("n_records"),
        F.sum("n_envelopes").alias("n_envelopes"),
        count("payload").alias("n_payloads"),
        F.sum("n_with_changes").alias("n_with_changes"),
        F.max("last_arrived").alias("last_arrived"),
    )
    by_payload = payloads_df.filter(col("payload").isNotNull()).groupBy(
        "entity", "payload"
    )
    first_syncs_df = by_payload.agg(F.min("sync_id").alias("sync_id"))
    n_new = when(col("sync_id").isNotNull(), coalesce("count", lit(0))).alias(
        "n_new_payloads"
    )
    return totals_df.join(
        first_syncs_df.groupBy(*sync_keys).count(), sync_keys, "left"
    ).select(
        *sync_keys,
        "n_records",
        "n_envelopes",
        "n_payloads",
        n_new,
        "n_with_changes",
        "last_arrived",
    )


def compute_arrival_delays(raw_df: DataFrame) -> DataFrame:
    """Count timestamped records per entity and arrival delay (``days_late``), with their cumulative share.

    This shows the lookback window a refresh needs to be complete. Future-dated records have a negative delay.
    """
    days_late = date_diff(to_date("arrived_at"), to_date("record_time")).alias(
        "days_late"
    )
    delays_df = (
        raw_df.groupBy("entity", days_late).agg(count("*").alias("n_records")).dropna()
    )
    # Window partitions stay small: each has at most one row per day of delay.
    entity_window = Window.partitionBy("entity")
    running_total = F.sum("n_records").over(entity_window.orderBy("days_late"))
    return delays_df.withColumn(
        "share_arrived", running_total / F.sum("n_records").over(entity_window)
    )


def profile_payload_paths(lines_df: DataFrame) -> DataFrame:
    """List each entity's payload paths and types with their first and last arrival times, to detect schema drift."""
    valid_df = validate_lines(lines_df).filter(is_record())
    return count_json_paths(
        valid_df, "entity", "text", "arrived_at", PAYLOAD_FIELD
    ).withColumnsRenamed(
        {
            "n_documents": "n_lines",
            "first_seen": "first_arrived",
            "last_seen": "last_arrived",
        }
    )


def _iter_typed_fields(model: EntityModel) -> Iterator[tuple[str, Json, FieldType]]:
    for table, parents in model.fact.walk():
        for field in table.fields:
            if field.kind is not FieldType.STRING:
                path: Sequence[str] = (*parents, field.json_name)
                name = ".".join(path)
                yield name, reduce(getitem, path, PAYLOAD), _SOURCE_KINDS.get(
                    name, field.kind
                )


def audit_cast_failures(
    model: EntityModel, raw_df: DataFrame, failures_path: str
) -> DataFrame:
    """Count the missing, null, castable and uncastable raw values for each non-string field of a model.

    Every value that fails to cast is written, with its ``line_id`` and ``field``, to the table at ``failures_path``.
    """
    missing, null, readable, unreadable = range(len(_FIELD_STATES))

    def check_cast(value: Json, field_type: FieldType) -> Column:
        def build_result(state: int, text: Column | None = None) -> Column:
            return struct(
                lit(state).alias("state"), lit(text).cast("string").alias("text")
            )

        return (
            when(field_type.read(value).isNotNull(), build_result(readable))
            .when(value.value().isNull(), build_result(missing))
            .when(value.string().isNull(), build_result(null))
            .otherwise(build_result(unreadable, value.text()))
        )

    names, checks = zip(
        *(
            (name, check_cast(value, field_type))
            for name, value, field_type in _iter_typed_fields(model)
        )
    )
    results_df = materialize(
        raw_df.select("line_id", array(*checks).alias("verdicts")), "verdicts"
    ).select("line_id", posexplode("verdicts").alias("field_no", "verdict"))
    state = col("verdict.state")
    field = get(lit(list(names)), "field_no").alias("field")
    failures_df = results_df.filter(state == unreadable).select(
        "line_id", field, col("verdict.text").alias("value")
    )
    replace_table(failures_df, failures_path)

    # Add a placeholder row per field so that every field is reported even when there are no records.
    fields_df = raw_df.sparkSession.range(len(names), numPartitions=1).select(
        col("id").cast("int").alias("field_no")
    )
    return (
        results_df.unionByName(fields_df, allowMissingColumns=True)
        .groupBy("field_no")
        .agg(
            *(
                count_if(state == index).alias(f"n_{name}")
                for index, name in enumerate(_FIELD_STATES)
            ),
            F.min(when(state == unreadable, col("line_id"))).alias("first_bad_line_id"),
        )
        .select(
            lit(model.entity).alias("entity"),
            field,
            *(f"n_{name}" for name in _FIELD_STATES),
            "first_bad_line_id",
        )
    )


def audit_refresh_by_day(
    raw_df: DataFrame,
    before_df: DataFrame,
    after_df: DataFrame,
    watermark: datetime | None,
) -> DataFrame:
    """Reconcile a refresh of the activity fact table per ``activity_date``.

    Reports row counts before and after, rows appended (in total and at or before ``watermark``), and raw
    envelopes still missing from the table.
    """
    event_time = col("email_timestamp")
    side = col("side")
    dfs_by_side = {
        "raw": raw_df.select(
            col("record_time").alias("email_timestamp"), col("content_key").alias("key")
        ),
        "before": before_df.select(event_time),
        "after": after_df.select(event_time, col(EMAIL_ACTIVITY.key).alias("key")),
    }
    combined_df = union_all(
        df.withColumn("side", lit(name)) for name, df in dfs_by_side.items()
    )
    counts_df = combined_df.groupBy(event_time, "key").agg(
        *(count_if(side == name).alias(name) for name in dfs_by_side)
    )
    n_appended = col("after") - col("before")
    return counts_df.groupBy(to_date(event_time).alias("activity_date")).agg(
        F.sum("before").alias("rows_before"),
        F.sum("after").alias("rows_after"),
        F.sum(n_appended).alias("n_appended"),
        F.sum(when(event_time <= clock_time(watermark), n_appended).otherwise(0)).alias(
            "n_recovered"
        ),
        count_if((col("raw") > 0) & (col("after") == 0)).alias("n_left_out"),
    )


def find_records_skipped_by_watermark(
    raw_df: DataFrame, is_stored: Column
) -> DataFrame:
    """Return the records a watermark refresh would skip, given a predicate for those already in silver.

    ``reason`` says why each is skipped. ``already_stored`` is ``envelope`` or ``payload`` if silver has a duplicate
    at that level, and ``no`` if data would be lost.
    """
    columns = [
        "entity",
        "line_id",
        "record_time",
        "content_key",
        is_stored.alias("is_stored"),
    ]
    records_df = materialize(
        raw_df.select(*columns, PAYLOAD.digest().alias("payload")), "digests"
    )
    records_df = records_df.withColumn("envelope", struct("content_key", "payload"))
    in_silver = col("is_stored")
    record_time = col("record_time")
    watermark = col("mark")
    watermarks_df = (
        records_df.filter(in_silver)
        .groupBy("entity")
        .agg(F.max(record_time).alias("mark"))
    )
    reason = (
        when(record_time.isNull(), "no_time")
        .when(watermark.isNull(), "no_mark")
        .when(record_time == watermark, "tie")
        .when(record_time < watermark, "late")
    )
    skipped_df = (
        records_df.filter(~in_silver)
        .join(broadcast(watermarks_df), "entity", "left")
        .withColumn("reason", reason)
    )
    skipped_df = skipped_df.filter(col("reason").isNotNull())

    for hash_col in ("envelope", "payload"):
        duplicates_df = (
            records_df.groupBy("entity", hash_col)
            .agg((bool_or(in_silver) & bool_or(~in_silver)).alias(f"has_{hash_col}"))
            .filter(f"has_{hash_col}")
        )
        skipped_df = large_lookup(
            skipped_df,
            duplicates_df,
            ["entity", hash_col],
            ["line_id"],
            "left",
            counted_in=records_df,
        )
    already_stored = (
        when(col("has_envelope"), "envelope")
        .when(col("has_payload"), "payload")
        .otherwise("no")
    )
    return skipped_df.select(
        "entity",
        "line_id",
        "record_time",
        "reason",
        already_stored.alias("already_stored"),
    )
