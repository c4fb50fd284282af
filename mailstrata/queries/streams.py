"""Streaming jobs that run until all available data in the export has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailstrata.audits.integrity import count_rows_and_keys
from mailstrata.model.campaigns import get_current_campaigns
from mailstrata.model.records import MODELLED_ENTITIES
from mailstrata.model.silver import (
    ACTIVITY_MODEL,
    CAMPAIGN_MODEL,
    EMAIL_ACTIVITY,
    EntityModel,
)
from mailstrata.operators.monthly_view import MonthlyView, ViewSpec
from mailstrata.plans.raw_store import RawStore
from mailstrata.plans.silver_store import SilverStore
from mailstrata.scratch import materialize, new_scratch_path
from mailstrata.sources.export import ExportReader
from mailstrata.sources.landing import RESPONSE
from mailstrata.streaming import views
from mailstrata.streaming.changes import ChangeFeed, DocumentIngest, refresh_on_change
from mailstrata.streaming.overwrites import CurrentDocuments
from mailstrata.streaming.triggers import for_each_batch, await_queries


def _stream_into_silver(
    spark: SparkSession, folder: str, model: EntityModel
) -> SilverStore:
    silver = SilverStore(spark, new_scratch_path(spark, "silver"))
    changes = ExportReader(spark, folder, streaming=True).raw(model.entity)
    await_queries(
        [refresh_on_change(changes, silver, model, new_scratch_path(spark, "position"))]
    )
    return silver


def _stream_into_view(spark: SparkSession, folder: str, view: ViewSpec) -> DataFrame:
    monthly_view = MonthlyView(spark, new_scratch_path(spark, "view"), view)
    await_queries(
        [
            views.start_view_refresh(
                monthly_view, ExportReader(spark, folder, streaming=True).activity()
            )
        ]
    )
    return monthly_view.read()


def auto_ingest_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Append each landed JSON document to a raw table exactly once, and return that table.

    One row per document, or per element of a top-level array. Empty and malformed files are skipped without
    failing the stream.
    """
    ingest = DocumentIngest(spark, new_scratch_path(spark, "ingest"))
    await_queries(
        [ingest.follow(ExportReader(spark, folder, streaming=True).landing_files())]
    )
    total_items = RESPONSE["total_items"].integer().alias("total_items")
    return ingest.read().select(
        "file_path", "position", RESPONSE.text().alias("raw"), total_items
    )


def reingest_overwritten_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Update a raw table of landed documents as files are overwritten, and return that table.

    One row per JSON value in each path's latest valid version. Empty and malformed versions are ignored.
    """
    documents = CurrentDocuments(spark, new_scratch_path(spark, "current-documents"))
    await_queries(
        [
            documents.follow(
                ExportReader(spark, folder, streaming=True).table("landing_writes")
            )
        ]
    )
    return documents.read().withColumns(
        {"raw": RESPONSE.text(), "total_items": RESPONSE["total_items"].integer()}
    )


def raw_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Consume raw campaigns and raw activity as two change streams, and return a daily summary.

    One row per entity and arrival date, with its row count, file count and range of record timestamps.
    """
    raw_store = RawStore(spark, new_scratch_path(spark, "raw"))
    feed = ChangeFeed(spark, new_scratch_path(spark, "change-feed"))
    lines = ExportReader(spark, folder, streaming=True).lines(*MODELLED_ENTITIES)
    await_queries(
        [for_each_batch(lines, raw_store.put_load, new_scratch_path(spark, "position"))]
    )
    await_queries(
        feed.follow(entity, raw_store.changes(entity)) for entity in MODELLED_ENTITIES
    )
    return feed.daily()


def refresh_campaigns_on_change(spark: SparkSession, folder: str) -> DataFrame:
    """Merge incoming campaigns into the fact table and its six dimensions; return row and key counts per table.

    The two counts are always equal, since merging on the content key never inserts duplicates.
    """
    return count_rows_and_keys(
        _stream_into_silver(spark, folder, CAMPAIGN_MODEL), CAMPAIGN_MODEL.tables
    )


def refresh_activity_on_change(spark: SparkSession, folder: str) -> DataFrame:
    """Merge incoming activity into the activity fact table, and return that table.

    One row per distinct envelope, regardless of how far apart duplicates arrive.
    """
    return _stream_into_silver(spark, folder, ACTIVITY_MODEL).read(EMAIL_ACTIVITY)


def stream_hourly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain hourly counts of opens, clicks and bounces per campaign.

    One row per campaign and clock hour. Each event is counted once, even if it arrives late or is duplicated.
    """
    return _stream_into_view(spark, folder, views.HOURLY_COUNTS)


def stream_audience_daily_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the daily reach of each audience.

    One row per audience and day, with its opens and clicks and their distinct recipients and campaigns. Unknown
    campaigns are grouped under a null audience.
    """
    audiences = materialize(
        get_current_campaigns(ExportReader(spark, folder).campaigns(), "list_id"),
        "audiences",
    )
    return _stream_into_view(spark, folder, views.daily_reach_view(audiences))


def stream_click_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each click to its preceding open, including late-arriving opens.

    One row per click, with the latest open of the same email in the 24 hours up to the click, or nulls if none.
    """
    return _stream_into_view(spark, folder, views.ATTRIBUTED_CLICKS)


def stream_recipient_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each recipient's activity, merging two sessions when a late event closes the gap between them.

    One row per session: opens and clicks, across campaigns, with no gap of more than 30 minutes.
    """
    return _stream_into_view(spark, folder, views.SESSIONS)
