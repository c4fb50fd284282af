"""Monthly extraction jobs: build windows, select records and parse landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from mailstrata.audits.reconciliation import reconcile_landed_with_synced
from mailstrata.model.activity import EVENT_KEY
from mailstrata.model.campaigns import get_current_campaigns
from mailstrata.plans.extraction import extract_months
from mailstrata.plans.windows import (
    get_campaign_activity,
    filter_campaigns_by_window,
    build_windows,
)
from mailstrata.queries.dates import AS_OF
from mailstrata.scratch import new_scratch_path
from mailstrata.sources import landing
from mailstrata.sources.export import ExportReader
from mailstrata.sources.files import stream_files
from mailstrata.sources.tables import replace_table
from mailstrata.streaming.changes import DocumentIngest
from mailstrata.streaming.triggers import await_queries


def month_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Build the two extraction windows for each run date in the run log.

    Returns one row per date and month offset, with the month's first and last second as both timestamps and request
    strings, the window ID and the campaign document's file name.
    """
    run_dates = (
        ExportReader(spark, folder)
        .table("run_log")
        .select(to_date("log_time").alias("as_of"))
        .dropna()
        .distinct()
    )
    return build_windows(run_dates)


def campaigns_in_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the campaigns sent in the previous two calendar months.

    Returns one row per current campaign with a send time in a window, regardless of status. An extraction writes
    these campaigns to the landing folder.
    """
    attributes = ("send_time", "campaign_status", "emails_sent")
    selected_campaigns = filter_campaigns_by_window(
        get_current_campaigns(ExportReader(spark, folder).campaigns(), *attributes),
        AS_OF,
    )
    return selected_campaigns.select(
        "campaign_id", "month_diff", "window_id", *attributes
    )


def activity_for_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Return all activity for campaigns sent in the previous two calendar months, with the campaign's window ID.

    Returns one row per activity record, including duplicates and regardless of event time. An extraction writes
    these records to the landing folder.
    """
    export = ExportReader(spark, folder)
    selected_campaigns = filter_campaigns_by_window(
        get_current_campaigns(export.campaigns(), "send_time"), AS_OF
    )
    return get_campaign_activity(export.activity(), selected_campaigns).select(
        "window_id", "line_id", *EVENT_KEY
    )


def explode_campaign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the campaign IDs from every landed campaign response.

    Returns one row per entry, with its position and the response's position in the file. Duplicate and null IDs are
    preserved; empty and malformed files produce no rows.
    """
    return landing.extract_campaign_ids(ExportReader(spark, folder).landing_files())


def landing_activity_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the landed activity documents and write them to a typed activity table.

    Returns one row per action for each recipient in each document, so extracted activity can be queried like synced
    activity.
    """
    activity = landing.parse_landed_activity(
        ExportReader(spark, folder).landing_files()
    )
    return replace_table(activity, new_scratch_path(spark, "landed-activity"))


def extract_and_reingest(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the previous two months, ingest the landed files, and reconcile with synced events per campaign.

    An event found on only one side was dropped or introduced during the round trip through the files.
    """
    export = ExportReader(spark, folder)
    landing_path = new_scratch_path(spark, "landing")
    store_path = new_scratch_path(spark, "store")
    ingest = DocumentIngest(spark, new_scratch_path(spark, "ingest"))
    documents = extract_months(
        export.campaigns(),
        export.raw("email_activity"),
        landing_path,
        store_path,
        AS_OF,
    )
    await_queries(
        [ingest.follow(stream_files(spark, landing_path, landing.DOCUMENT_ENDING))]
    )
    return reconcile_landed_with_synced(
        landing.flatten_email_responses(ingest.read()),
        get_campaign_activity(export.activity(), documents),
    )
