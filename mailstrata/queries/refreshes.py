"""Incremental maintenance jobs that build tables from the initial load and then refresh them."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from mailstrata.analytics.flat_campaigns import denormalize_campaigns
from mailstrata.audits.integrity import count_rows_and_keys
from mailstrata.audits.syncs import audit_refresh_by_day
from mailstrata.functions.clock import clock_time, truncate_to_month
from mailstrata.model.activity import parse_stage_activity, filter_valid_events
from mailstrata.model.campaigns import SYNC_ORDER, parse_campaign_syncs
from mailstrata.model.records import MODELLED_ENTITIES
from mailstrata.model.silver import (
    ACTIVITY_MODEL,
    CAMPAIGN,
    CAMPAIGN_MODEL,
    ECOMMERCE,
    EMAIL_ACTIVITY,
    MODELS,
    SETTINGS,
    TRACKING,
    EntityModel,
)
from mailstrata.operators.compaction import compact
from mailstrata.operators.monthly_view import MonthlyView
from mailstrata.operators.months import month_number, get_distinct_months
from mailstrata.operators.normalize import TableSpec
from mailstrata.operators.upsert import UpsertTable
from mailstrata.plans.raw_store import MANUAL_LOAD
from mailstrata.plans.repair import repair_dimensions
from mailstrata.plans.silver_store import RefreshMode, SilverStore
from mailstrata.plans.warehouse import Warehouse
from mailstrata.queries.dates import LOOKBACK_DAYS, in_initial_load
from mailstrata.scratch import materialize, new_scratch_path
from mailstrata.session import run_concurrently
from mailstrata.sources.export import ExportReader
from mailstrata.sources.tables import create_summary_df, union_all
from mailstrata.streaming.views import EVENTS

_TABLE_REPORT_SCHEMA = "table_name string, rows_before bigint, rows_appended bigint"


def _build_initial_silver(
    spark: SparkSession, folder: str, model: EntityModel
) -> tuple[SilverStore, DataFrame]:
    """Build silver from the initial load and return the store along with all raw records for refreshing it."""
    export = ExportReader(spark, folder)
    silver = SilverStore(spark, new_scratch_path(spark, "silver"))
    silver.build(model, export.raw(model.entity, arrived=in_initial_load()))
    return silver, export.raw(model.entity)


def refresh_campaigns_high_water(spark: SparkSession, folder: str) -> DataFrame:
    """Append campaigns created after the high-water mark, with their dimension rows, and report counts per table.

    Dimension rows are appended even if they already exist, so ``n_keys_after`` can be lower than the row count.
    """
    silver, raw = _build_initial_silver(spark, folder, CAMPAIGN_MODEL)
    counts_before = silver.row_counts(CAMPAIGN_MODEL.tables)
    silver.append_above_mark(CAMPAIGN_MODEL, raw)
    counts_after = count_rows_and_keys(silver, CAMPAIGN_MODEL.tables).collect()
    report = [
        (name, counts_before[name], n_rows - counts_before[name], n_keys)
        for name, n_rows, n_keys in counts_after
    ]
    return create_summary_df(
        spark, report, f"{_TABLE_REPORT_SCHEMA}, n_keys_after bigint"
    )


def refresh_activity_high_water(spark: SparkSession, folder: str) -> DataFrame:
    """Append activity with an event time after the high-water mark and return the appended rows.

    Records at or before the mark, or with no timestamp, are skipped; ``high_water_loss_audit`` lists them.
    """
    silver, raw = _build_initial_silver(spark, folder, ACTIVITY_MODEL)
    previous_watermark = silver.mark(ACTIVITY_MODEL)
    silver.append_above_mark(ACTIVITY_MODEL, raw)
    return silver.read(EMAIL_ACTIVITY).filter(
        col("email_timestamp") > clock_time(previous_watermark)
    )


def new_campaign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the seven content keys persisted for consumers per campaign appended by a high-water mark refresh."""
    silver, raw = _build_initial_silver(spark, folder, CAMPAIGN_MODEL)
    return silver.append_above_mark(CAMPAIGN_MODEL, raw)


def new_activity_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the content key persisted for consumers per activity record appended by a high-water mark refresh."""
    silver, raw = _build_initial_silver(spark, folder, ACTIVITY_MODEL)
    return silver.append_above_mark(ACTIVITY_MODEL, raw)


def refresh_campaigns_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all campaigns into silver by content key and report row counts per table.

    Includes late-arriving records and those with no timestamp, so every dimension matches a full rebuild.
    """
    silver, raw = _build_initial_silver(spark, folder, CAMPAIGN_MODEL)
    counts_before = silver.row_counts(CAMPAIGN_MODEL.tables)
    silver.merge(CAMPAIGN_MODEL, raw)
    counts_after = silver.row_counts(CAMPAIGN_MODEL.tables)
    report = [
        (
            name,
            counts_before[name],
            counts_after[name] - counts_before[name],
            counts_after[name],
        )
        for name in counts_after
    ]
    return create_summary_df(
        spark, report, f"{_TABLE_REPORT_SCHEMA}, rows_after bigint"
    )


def refresh_activity_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all activity into silver by content key and return the appended rows.

    Returns one row per new envelope, regardless of event time. An existing event in a new envelope adds a new row.
    """
    silver, raw = _build_initial_silver(spark, folder, ACTIVITY_MODEL)
    activity_before = silver.read(EMAIL_ACTIVITY)
    silver.merge(ACTIVITY_MODEL, raw)
    return silver.added_since(EMAIL_ACTIVITY, activity_before)


def refresh_activity_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Merge activity with a 14-day lookback from the high-water mark and report added and skipped rows per day.

    Returns one row per event date. ``n_recovered`` counts the added rows that a high-water mark refresh would have
    skipped.
    """
    silver, raw = _build_initial_silver(spark, folder, ACTIVITY_MODEL)
    raw = materialize(raw, "raw")
    watermark = silver.mark(ACTIVITY_MODEL)
    timestamps_before = materialize(
        silver.read(EMAIL_ACTIVITY).select("email_timestamp"), "times"
    )
    silver.merge_recent(ACTIVITY_MODEL, raw, LOOKBACK_DAYS)
    return audit_refresh_by_day(
        raw, timestamps_before, silver.read(EMAIL_ACTIVITY), watermark
    )


def compact_activity_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load the activity fact table with one append per arrival month, then compact its small files.

    Returns one row per month partition, with its row count, distinct key count and timestamp range after
    compaction, and its file counts before and after.
    """
    silver = SilverStore(spark, new_scratch_path(spark, "silver"))
    raw = ExportReader(spark, folder).raw("email_activity")
    typed_activity = materialize(
        raw.select(*ACTIVITY_MODEL.columns(EMAIL_ACTIVITY), "arrived_at"), "typed"
    )
    for month in sorted(get_distinct_months(typed_activity, "arrived_at")):
        silver.append(
            EMAIL_ACTIVITY, typed_activity.filter(month_number("arrived_at") == month)
        )

    table = silver.table(EMAIL_ACTIVITY)
    timestamp_col = "email_timestamp"
    file_counts_before = {
        month: table.partition(month).size()[0] for month in table.partition_values()
    }
    compact(table)
    file_counts = [
        (int(month), n_files, table.partition(month).size()[0])
        for month, n_files in file_counts_before.items()
    ]
    return (
        table.read()
        .groupBy("month", truncate_to_month(timestamp_col).alias("activity_month"))
        .agg(
            count("*").alias("n_rows"),
            count_distinct(EMAIL_ACTIVITY.key).alias("n_keys"),
            F.min(timestamp_col).alias("first_time"),
            F.max(timestamp_col).alias("last_time"),
        )
        .join(
            create_summary_df(
                spark, file_counts, "month int, files_before bigint, files_after bigint"
            ),
            "month",
        )
        .drop("month")
    )


def refresh_campaigns_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a merge failure between table writes, retry the merge and return the added campaigns.

    The result is joined to all six dimensions, so a missing dimension row would drop a campaign row and a duplicate
    dimension row would duplicate it.
    """
    silver, raw = _build_initial_silver(spark, folder, CAMPAIGN_MODEL)
    campaigns_before = silver.read(CAMPAIGN)

    def inject_failure(table: TableSpec) -> None:
        if table in (ECOMMERCE, SETTINGS, TRACKING):
            raise InterruptedError(f"Stopped before writing {table.name}.")

    with suppress(InterruptedError):
        silver.merge(CAMPAIGN_MODEL, raw, before_write=inject_failure)
    reopened_silver = SilverStore(spark, silver.root)
    reopened_silver.merge(CAMPAIGN_MODEL, raw)

    columns = (
        *("campaign_id", "create_time", "campaign_status"),
        *(
            "delivery_enabled",
            "list_name",
            "opens",
            "total_orders",
            "title",
            "html_clicks",
        ),
    )
    return denormalize_campaigns(
        reopened_silver,
        columns,
        reopened_silver.added_since(CAMPAIGN, campaigns_before),
    )


def high_water_monthly_refreshes(spark: SparkSession, folder: str) -> DataFrame:
    """Replay monthly high-water mark refreshes of both fact tables and report appended and skipped rows.

    Returns one row per entity and arrival month. Shows how a single future-dated record advances the high-water
    mark and causes records in later months to be skipped.
    """
    export = ExportReader(spark, folder)
    silver = SilverStore(spark, new_scratch_path(spark, "silver"))

    def replay_entity(model: EntityModel) -> DataFrame:
        return silver.replay_months(model, export.raw(model.entity)).select(
            lit(model.entity).alias("entity"), "*"
        )

    return union_all(run_concurrently(spark, replay_entity, MODELS))


def dimension_duplicate_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the dimension tables after a high-water mark refresh and report the results per dimension.

    ``n_campaign_rows_affected`` counts the campaign rows that fanned out when joined to the dimension.
    """
    silver, raw = _build_initial_silver(spark, folder, CAMPAIGN_MODEL)
    silver.append_above_mark(CAMPAIGN_MODEL, raw)
    report = repair_dimensions(silver, CAMPAIGN_MODEL)
    return report.withColumnRenamed("n_fact_rows_affected", "n_campaign_rows_affected")


def append_records_and_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Append manually entered records to the raw tables, refresh, and compare the fact tables before and after.

    Returns one row per entity. Invalid JSON is rejected, and only records after the high-water mark are loaded into
    the fact table.
    """
    export = ExportReader(spark, folder)
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.raw.replace(export.lines(*MODELLED_ENTITIES).filter(in_initial_load()))
    warehouse.build()
    status_before = warehouse.fact_status()

    warehouse.raw.append_records(export.table("manual_records"))
    warehouse.refresh(RefreshMode.HIGH_WATER)
    status_after = warehouse.fact_status()

    fact_summary = create_summary_df(
        spark,
        [
            (
                name,
                status_before[name].n_rows,
                status_after[name].n_rows,
                status_before[name].mark,
                status_after[name].mark,
            )
            for name in status_after
        ],
        "entity string, fact_rows_before bigint, fact_rows_after bigint, "
        "mark_before timestamp_ntz, mark_after timestamp_ntz",
    )
    report = fact_summary.join(
        warehouse.raw.load_report(MANUAL_LOAD), "entity", "left"
    ).fillna(0)
    return report.select(
        "entity",
        col("n_loaded").alias("n_appended"),
        "n_rejected",
        *fact_summary.columns[1:],
    )


def campaign_current_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert incremental syncs into a current-state campaign table and return each row with its change type.

    Returns one row per campaign: ``inserted``, ``updated`` if superseded by another line, or ``unchanged``.
    """
    export = ExportReader(spark, folder)
    attributes = ("campaign_status", "send_time", "emails_sent", "opens", "clicks")
    initial_syncs = parse_campaign_syncs(
        export.raw("campaigns", arrived=in_initial_load()), *attributes
    )
    incremental_syncs = parse_campaign_syncs(
        export.raw("campaigns", arrived=~in_initial_load()), *attributes
    )

    table = UpsertTable(
        spark,
        new_scratch_path(spark, "campaign-current"),
        initial_syncs.schema,
        "campaign_id",
        SYNC_ORDER,
    )
    table.replace(initial_syncs)
    changes = table.upsert(incremental_syncs)
    current_campaigns = (
        table.read()
        .join(changes, "campaign_id", "left")
        .fillna({"change_type": "unchanged"})
    )
    return current_campaigns.select(
        "campaign_id", "line_id", *attributes, "change_type"
    )


def activity_merge_resyncs(spark: SparkSession, folder: str) -> DataFrame:
    """Merge incremental syncs into a deduplicated event table and return it.

    Returns one row per event, with its source line count, first and last arrival times, and the IP address from the
    latest line.
    """
    export = ExportReader(spark, folder)
    events = MonthlyView(spark, new_scratch_path(spark, "events"), EVENTS)
    for arrival_filter in (in_initial_load(), ~in_initial_load()):
        events.merge(
            filter_valid_events(
                parse_stage_activity(
                    export.lines("email_activity").filter(arrival_filter)
                )
            )
        )
    return events.read()
