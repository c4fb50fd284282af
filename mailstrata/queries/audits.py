"""Data-quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailstrata.audits import operations, reconciliation, syncs
from mailstrata.model.records import ENTITIES, MODELLED_ENTITIES
from mailstrata.model.silver import MODELS, EntityModel
from mailstrata.queries.dates import in_initial_load
from mailstrata.scratch import new_scratch_path
from mailstrata.session import run_concurrently
from mailstrata.sources.export import ExportReader
from mailstrata.sources.landing import parse_landed_activity
from mailstrata.sources.tables import union_all


def sync_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the total, duplicate and new records in each sync.

    Returns one row per entity and sync ID. A payload is new if it appears in no sync with a lower ID.
    """
    return syncs.summarize_sync_quality(
        ExportReader(spark, folder).raw(*MODELLED_ENTITIES)
    )


def sync_arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the delay in days from event date to arrival in the stage for campaigns and activity.

    Returns one row per entity and delay, with the cumulative share of records that had arrived. Use it to size the
    lookback window for a refresh.
    """
    return syncs.compute_arrival_delays(
        ExportReader(spark, folder).raw(*MODELLED_ENTITIES)
    )


def cast_failure_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every typed field in the raw records and persist the values that fail to cast.

    Returns one row per field, with counts of missing, null, castable and uncastable values. All but the castable
    values become null in silver.
    """
    export = ExportReader(spark, folder)
    failures_path = new_scratch_path(spark, "unreadable-values")

    def audit_entity(model: EntityModel) -> DataFrame:
        return syncs.audit_cast_failures(
            model, export.raw(model.entity), f"{failures_path}/entity={model.entity}"
        )

    return union_all(run_concurrently(spark, audit_entity, MODELS))


def json_path_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the JSON paths and types in the payloads of all six entities, with first and last arrival times.

    Returns one row per entity, path and type, at any nesting depth. A late first arrival indicates a new field, and
    a second type for the same path indicates a type change.
    """
    return syncs.profile_payload_paths(ExportReader(spark, folder).lines(*ENTITIES))


def high_water_loss_audit(spark: SparkSession, folder: str) -> DataFrame:
    """List the raw records skipped by a high-water mark refresh after the initial load.

    Returns one row per record, with the skip ``reason`` and whether silver already has an identical envelope or
    payload. Records with neither represent actual data loss.
    """
    return syncs.find_records_skipped_by_watermark(
        ExportReader(spark, folder).raw(*MODELLED_ENTITIES), in_initial_load()
    )


def campaigns_to_refetch(spark: SparkSession, folder: str) -> DataFrame:
    """List campaigns that have malformed activity lines, lack a campaign record, or were sent but have no activity.

    Returns one row per campaign and reason, for the sync tool to refetch.
    """
    export = ExportReader(spark, folder)
    return reconciliation.find_campaigns_to_refetch(
        export.campaigns(), export.lines("email_activity")
    )


def report_activity_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each sent campaign's reported opens and clicks with its synced activity.

    Only counts events up to the report's extraction time. The result is ``match``, ``differs`` or ``no_report``.
    """
    export = ExportReader(spark, folder)
    return reconciliation.reconcile_reports_with_activity(
        export.campaigns(), export.activity()
    )


def landing_completeness_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check that every campaign in a landed response has a usable activity document.

    Returns one row per window and campaign, with a document status of ``ok``, ``missing``, ``empty`` or ``invalid``.
    """
    return reconciliation.check_landing_completeness(
        ExportReader(spark, folder).landing_files()
    )


def landing_sync_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile activity from the monthly extraction with synced activity, per campaign.

    Counts the distinct events found in both sources or in only one, to detect truncated responses and sync gaps.
    """
    export = ExportReader(spark, folder)
    return reconciliation.reconcile_landed_with_synced(
        parse_landed_activity(export.landing_files()), export.activity()
    )


def run_log_daily_health(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the extraction's calls, writes, errors and timeouts by day.

    Returns one row per day, with errors per call and the most frequent error. Duplicate log rows are counted once.
    """
    return operations.summarize_daily_health(
        ExportReader(spark, folder).table("run_log")
    )


def run_log_landing_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each file logged as written is present, empty or missing in the landing folder."""
    export = ExportReader(spark, folder)
    inventory = operations.build_landing_inventory(export.table("landing_files"))
    return operations.reconcile_logged_writes(export.table("run_log"), inventory)
