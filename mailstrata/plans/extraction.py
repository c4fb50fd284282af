"""Monthly extraction: write each window's campaigns and their activity to the landing zone, then log and publish."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, struct, to_json, when, xxhash64

from mailstrata.functions.variant import Json
from mailstrata.model.campaigns import get_current_campaigns
from mailstrata.model.envelope import PAYLOAD
from mailstrata.operators.joins import lookup
from mailstrata.plans.pages import (
    PAGE_BYTES,
    plan_pages,
    list_stored_pages,
    with_page_counts,
    write_documents,
)
from mailstrata.plans.publishing import publish
from mailstrata.plans.windows import (
    MONTHS_BACK,
    filter_campaigns_by_window,
    build_windows_as_of,
)
from mailstrata.scratch import materialize, scratch_scope
from mailstrata.sources import landing
from mailstrata.sources.files import list_files
from mailstrata.sources.run_log import log_actions, logging_failure
from mailstrata.sources.tables import union_all


def extract_months(
    raw_campaigns: DataFrame,
    raw_activity: DataFrame,
    landing_root: str,
    store_root: str,
    as_of: date,
    months_back: Sequence[int] = MONTHS_BACK,
    overwrite: bool = True,
    page_bytes: int = PAGE_BYTES,
) -> DataFrame:
    """Write, log and publish the documents for the monthly windows ``months_back`` months before ``as_of``.

    Missing or empty documents are created. Existing documents are replaced if ``overwrite`` is set and skipped
    otherwise, which allows an interrupted run to resume. All documents, including skipped ones, are published
    along with the logs. Documents in other windows are never listed. Failures are logged and re-raised.

    Returns each document's ``file_path``, ``window_id``, ``campaign_id``, ``n_records`` written and ``action``.
    """
    spark = raw_campaigns.sparkSession
    log_path = f"{landing_root}/{landing.RUN_LOG_FOLDER}"
    with logging_failure(spark, log_path), scratch_scope(spark):
        required_docs = materialize(
            _get_required_documents(raw_campaigns, as_of, months_back), "documents"
        )
        stored_pages = list_stored_pages(required_docs, landing_root)
        documents = _assign_write_actions(
            required_docs, stored_pages.filter("page = 1 AND n_bytes > 0"), overwrite
        )
        records = materialize(_get_records_to_write(documents, raw_activity), "records")
        manifest = materialize(
            with_page_counts(documents.drop("campaign"), records, page_bytes),
            "manifest",
            keep=True,
        )

        pending = manifest.filter(_needs_write())
        if not pending.isEmpty():
            write_documents(pending, records, stored_pages, landing_root)
            log_actions(
                pending,
                log_path,
                action_code=col("action"),
                target_path=col("file_path"),
            )
        pages = union_all(
            df.select(col("page_path").alias("file_path"))
            for df in (plan_pages(pending), stored_pages)
        )
        logs = list_files(
            spark, landing_root, [landing.DATA_FOLDER, landing.RUN_LOG_FOLDER]
        )
        publish(union_all([pages.distinct(), logs]), landing_root, store_root)
    return manifest.select(
        "file_path", "window_id", "campaign_id", "n_records", "action"
    )


def _needs_write() -> Column:
    return col("action") != "skip"


def _get_required_documents(
    raw_campaigns: DataFrame, as_of: date, months_back: Sequence[int]
) -> DataFrame:
    """Return one row per window, including empty windows, and one per campaign with its ``campaign`` payload."""
    campaigns = get_current_campaigns(
        raw_campaigns, "send_time", PAYLOAD.value().alias("payload")
    )
    campaign_docs = filter_campaigns_by_window(campaigns, as_of, months_back).select(
        landing.email_document_path("campaign_id", "window_id").alias("file_path"),
        "window_id",
        "campaign_id",
        Json("payload").text().alias("campaign"),
    )
    window_docs = build_windows_as_of(
        raw_campaigns.sparkSession, as_of, months_back
    ).select(
        landing.campaign_document_path("window_id").alias("file_path"), "window_id"
    )
    return union_all([campaign_docs, window_docs])


def _assign_write_actions(
    documents: DataFrame, existing: DataFrame, overwrite: bool
) -> DataFrame:
    action = when(col("n_bytes").isNull(), "create").otherwise(
        "overwrite" if overwrite else "skip"
    )
    return documents.join(existing, "file_path", "left").select(
        *documents.columns, action.alias("action")
    )


def _get_records_to_write(documents: DataFrame, raw_activity: DataFrame) -> DataFrame:
    """Return ``file_path``, the JSON string ``record``, and ``record_no`` for sorting and page assignment."""
    is_campaign = col("campaign_id").isNotNull()
    window_docs = documents.filter(~is_campaign & _needs_write()).select(
        "window_id", "file_path"
    )
    campaigns = (
        documents.filter(is_campaign)
        .select(
            "window_id",
            xxhash64("campaign_id").alias("record_no"),
            col("campaign").alias("record"),
        )
        .join(broadcast(window_docs), "window_id")
        .drop("window_id")
    )

    # Nest the full payload under its recipient, as downstream readers of landing documents expect.
    payload = Json("payload")
    entry = struct(
        *(field.read(payload) for field in landing.RECIPIENT_FIELDS),
        array("payload").alias("activity"),
    )
    activity = lookup(
        raw_activity.select(
            PAYLOAD["campaign_id"].string().alias("campaign_id"),
            col("line_id").alias("record_no"),
            PAYLOAD.value().alias("payload"),
        ),
        documents.filter(is_campaign & _needs_write()).select(
            "campaign_id", "file_path"
        ),
        ["campaign_id"],
        spread_by=["record_no"],
    )
    return campaigns.unionByName(
        activity.select("file_path", "record_no", to_json(entry).alias("record"))
    )
