"""Full builds of the silver tables and of the tables derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from mailstrata.analytics.flat_campaigns import denormalize_campaigns
from mailstrata.audits.integrity import build_integrity_report
from mailstrata.model import campaigns
from mailstrata.model import silver as specs
from mailstrata.model.inference import infer_models
from mailstrata.model.records import UNMODELLED_ENTITIES
from mailstrata.operators.normalize import TableSpec
from mailstrata.plans.backfill import backfill_activity, backfill_campaigns
from mailstrata.plans.silver_store import SilverStore
from mailstrata.queries.dates import in_initial_load
from mailstrata.scratch import materialize, new_scratch_path
from mailstrata.session import run_concurrently
from mailstrata.sources.export import ExportReader
from mailstrata.sources.tables import replace_table, create_summary_df


def _build_table(
    spark: SparkSession, folder: str, model: specs.EntityModel, table: TableSpec
) -> DataFrame:
    silver = SilverStore(spark, new_scratch_path(spark, "silver"))
    return silver.build_table(
        model, table, ExportReader(spark, folder).raw(model.entity)
    )


def _build_silver(export: ExportReader, *models: specs.EntityModel) -> SilverStore:
    silver = SilverStore(export.spark, new_scratch_path(export.spark, "silver"))
    run_concurrently(
        export.spark,
        lambda model: silver.build(model, export.raw(model.entity)),
        models,
    )
    return silver


def silver_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Build the campaign fact table: one typed row per raw record, with content keys referencing five dimensions.

    Each sync of a campaign produces a separate row, so ``campaign_id`` is not unique.
    """
    return _build_table(spark, folder, specs.CAMPAIGN_MODEL, specs.CAMPAIGN)


def silver_delivery_status(spark: SparkSession, folder: str) -> DataFrame:
    """Build the delivery status dimension.

    One row per distinct ``delivery_status`` object. A missing object also gets a row, so joins drop no campaigns.
    """
    return _build_table(spark, folder, specs.CAMPAIGN_MODEL, specs.DELIVERY_STATUS)


def silver_recipients(spark: SparkSession, folder: str) -> DataFrame:
    """Build the campaign audience dimension.

    One row per distinct ``recipients`` object. An audience has a row for each historical name and size.
    """
    return _build_table(spark, folder, specs.CAMPAIGN_MODEL, specs.RECIPIENTS)


def silver_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Build the report summary dimension.

    One row per distinct ``report_summary`` object, with a foreign key to its order totals. Rates are not recomputed.
    """
    return _build_table(spark, folder, specs.CAMPAIGN_MODEL, specs.REPORTS)


def silver_ecommerce(spark: SparkSession, folder: str) -> DataFrame:
    """Build the order totals dimension.

    One row per distinct ``report_summary.ecommerce`` object. Amounts are stored in whole currency units;
    ``audience_monthly_rollup`` preserves cents.
    """
    return _build_table(spark, folder, specs.CAMPAIGN_MODEL, specs.ECOMMERCE)


def silver_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Build the campaign settings dimension.

    One row per distinct ``settings`` object: sender, subject, template and flags.
    """
    return _build_table(spark, folder, specs.CAMPAIGN_MODEL, specs.SETTINGS)


def silver_tracking(spark: SparkSession, folder: str) -> DataFrame:
    """Build the tracking options dimension.

    One row per distinct ``tracking`` object: which opens, clicks and purchases a campaign tracks.
    """
    return _build_table(spark, folder, specs.CAMPAIGN_MODEL, specs.TRACKING)


def silver_email_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Build the activity fact table: one typed row per raw record.

    Duplicate lines and re-synced events are retained; ``activity_merge_resyncs`` deduplicates them.
    """
    return _build_table(spark, folder, specs.ACTIVITY_MODEL, specs.EMAIL_ACTIVITY)


def silver_full_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build all eight silver tables and check referential integrity.

    Returns one row per stored table, with counts of rows, distinct keys and rows with an unresolved foreign key.
    """
    return build_integrity_report(
        _build_silver(ExportReader(spark, folder), *specs.MODELS), specs.TABLES
    )


def silver_strict_build(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the eight silver tables in strict mode: a table with any unparseable value fails and is left unchanged.

    Returns one row per table, with its bad line count, first bad line ID and row counts before and after.
    """
    export = ExportReader(spark, folder)
    silver = SilverStore(spark, new_scratch_path(spark, "silver"))

    def rebuild(model: specs.EntityModel) -> list[tuple]:
        raw_df = materialize(export.raw(model.entity), "raw")
        silver.build(model, raw_df.filter(in_initial_load()))
        before = silver.row_counts(model.tables)
        failures = {
            name: ("failed", *error[:2])
            for name, error in silver.build_strictly(model, raw_df).items()
        }
        after = silver.row_counts(model.tables)
        return [
            (name, *failures.get(name, ("built", 0, None)), before[name], after[name])
            for name in after
        ]

    columns_ddl = "status string, n_bad_lines bigint, first_bad_line_id bigint, rows_before bigint, rows_after bigint"
    report_rows = [
        row for rows in run_concurrently(spark, rebuild, specs.MODELS) for row in rows
    ]
    return create_summary_df(spark, report_rows, f"table_name string, {columns_ddl}")


def backfill_silver_from_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill silver with landed campaigns and events that were never synced; return one row per affected campaign.

    ``title`` and ``list_name`` are populated only for added campaigns, by joining the stored dimensions.
    """
    export = ExportReader(spark, folder)
    silver = _build_silver(export, *specs.MODELS)
    backfills = [backfill_campaigns, backfill_activity]
    new_ids, new_events = run_concurrently(
        spark, lambda backfill: backfill(silver, export.landing_files()), backfills
    )

    new_rows = materialize(
        silver.read(specs.CAMPAIGN).join(new_ids, "campaign_id", "left_semi"),
        "added-campaigns",
    )
    added_campaigns = denormalize_campaigns(
        silver, ["campaign_id", "title", "list_name"], new_rows
    )
    new_event_counts = new_events.groupBy("campaign_id").agg(
        count("*").alias("n_events_added")
    )
    activity_counts = (
        silver.read(specs.EMAIL_ACTIVITY)
        .groupBy("campaign_id")
        .agg(count("*").alias("activity_rows_after"))
    )
    return (
        added_campaigns.select(
            "campaign_id", lit(True).alias("campaign_added"), "title", "list_name"
        )
        .join(new_event_counts, "campaign_id", "full")
        .join(activity_counts, "campaign_id", "left")
        .fillna(
            {"campaign_added": False, "n_events_added": 0, "activity_rows_after": 0}
        )
    )


def normalize_unmodelled_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Infer, build and validate typed fact and dimension tables for list members, lists, reports and unsubscribes.

    Returns one row per table, with its inferred schema and counts of rows, distinct keys and unresolved foreign
    keys. The ``other_values`` table holds every value that has no inferred column or could not be cast to its type.
    """
    raw_df = materialize(ExportReader(spark, folder).raw(*UNMODELLED_ENTITIES), "raw")
    models, other_values = infer_models(raw_df, UNMODELLED_ENTITIES)
    silver = SilverStore(spark, new_scratch_path(spark, "silver"))
    run_concurrently(
        spark,
        lambda model: silver.build(model, raw_df.filter(col("entity") == model.entity)),
        models,
    )
    agg_exprs = [
        count("*"),
        count_distinct("created_id"),
        lit(0),
        lit(other_values.schema.toDDL()),
    ]
    other_summary = replace_table(other_values, f"{silver.root}/other_values").agg(
        lit("other_values"), *agg_exprs
    )
    tables = [table for model in models for table in model.tables]
    table_ddl = coalesce(
        *(
            when(col("table_name") == table.name, table.schema.toDDL())
            for table in tables
        )
    )
    return (
        build_integrity_report(silver, tables)
        .withColumn("table_columns", table_ddl)
        .union(other_summary)
    )


def campaign_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Build the campaign fact and dimension tables, and write them as one denormalized reporting table.

    One row per raw campaign record, with nulls where an object was missing.
    """
    silver = _build_silver(ExportReader(spark, folder), specs.CAMPAIGN_MODEL)
    return replace_table(denormalize_campaigns(silver), f"{silver.root}/campaign_wide")


def campaign_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write an SCD Type 2 history of each campaign's status and counters.

    One row per campaign and version. A new version starts whenever a sync differs from the previous one; the
    current version has a null ``valid_to``.
    """
    versions = campaigns.build_campaign_history(ExportReader(spark, folder).campaigns())
    return replace_table(versions, new_scratch_path(spark, "campaign-history"))


def variate_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Write the A/B test combinations of the current campaigns as a child table.

    One row per combination, with its subject, content, sender and winner flag.
    """
    combinations = campaigns.explode_ab_test_combinations(
        ExportReader(spark, folder).campaigns()
    )
    return replace_table(combinations, new_scratch_path(spark, "variate-combinations"))


def activity_with_campaign_version(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join each activity record to its campaign's latest synced state at event time.

    One row per record. The state is null if the campaign had not yet been extracted at that time.
    """
    export = ExportReader(spark, folder)
    activity = export.activity().select(
        "line_id", "campaign_id", "action", "email_timestamp"
    )
    return campaigns.with_campaign_state(activity, export.campaigns())
