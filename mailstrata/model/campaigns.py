"""Campaign state and history from sync records. A campaign is re-synced whenever its status or counters change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, get, lit, posexplode, struct

from mailstrata.functions.clock import from_epoch_millis
from mailstrata.functions.variant import Json
from mailstrata.model.envelope import EXTRACTED_AT, PAYLOAD
from mailstrata.operators.asof import as_of_join
from mailstrata.operators.ordered import number_runs
from mailstrata.operators.ranking import get_latest_per_key
from mailstrata.scratch import materialize

SYNC_ORDER = ("extracted_millis", "line_id")

_REPORT = PAYLOAD["report_summary"]

# Attributes that jobs can request by name, mapped to their payload accessors.
_ATTRIBUTES = {
    "campaign_status": PAYLOAD["status"].string,
    "campaign_type": PAYLOAD["type"].string,
    "send_time": PAYLOAD["send_time"].timestamp,
    "emails_sent": PAYLOAD["emails_sent"].integer,
    "recipients_id": PAYLOAD["recipients"].content_key,
    "list_id": PAYLOAD["recipients"]["list_id"].string,
    "subject_line": PAYLOAD["settings"]["subject_line"].string,
    "opens": _REPORT["opens"].integer,
    "unique_opens": _REPORT["unique_opens"].integer,
    "clicks": _REPORT["clicks"].integer,
    "open_rate": _REPORT["open_rate"].double,
    "total_orders": _REPORT["ecommerce"]["total_orders"].integer,
    "total_revenue": _REPORT["ecommerce"]["total_revenue"].money,
}

_TRACKED_ATTRIBUTES = ("campaign_status", "emails_sent", "opens", "clicks")


def parse_campaign_syncs(raw_df: DataFrame, *attributes: str | Column) -> DataFrame:
    """Extract ``campaign_id``, the ``SYNC_ORDER`` columns and ``attributes`` from each raw record that has an id.

    Each attribute is either a name such as ``send_time`` or a column expression on the raw record.
    """
    return raw_df.select(
        PAYLOAD["id"].string().alias("campaign_id"),
        EXTRACTED_AT.integer().alias("extracted_millis"),
        "line_id",
        *(
            _ATTRIBUTES[attr]().alias(attr) if isinstance(attr, str) else attr
            for attr in attributes
        ),
    ).filter(col("campaign_id").isNotNull())


def get_current_campaigns(raw_df: DataFrame, *attributes: str | Column) -> DataFrame:
    """Return ``campaign_id`` and ``attributes`` from each campaign's latest sync, breaking ties by highest ``line_id``."""
    return get_latest_per_key(
        parse_campaign_syncs(raw_df, *attributes), ["campaign_id"], SYNC_ORDER
    ).drop(*SYNC_ORDER)


def get_sent_campaigns(raw_df: DataFrame, *attributes: str | Column) -> DataFrame:
    """Return the campaigns whose current status is ``sent``."""
    current_df = get_current_campaigns(raw_df, "campaign_status", *attributes)
    return current_df.filter(col("campaign_status") == "sent").drop("campaign_status")


def _get_timestamped_syncs(raw_df: DataFrame, *attributes: str) -> DataFrame:
    syncs_df = parse_campaign_syncs(raw_df, *attributes).withColumn(
        "extracted_at", from_epoch_millis(col("extracted_millis"))
    )
    return syncs_df.filter(col("extracted_at").isNotNull()).drop("extracted_millis")


def build_campaign_history(raw_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of campaign status and counters: one row per change, valid until the next."""
    versioned_syncs_df = number_runs(
        materialize(
            _get_timestamped_syncs(raw_df, *_TRACKED_ATTRIBUTES), "campaign-syncs"
        ),
        keys=["campaign_id"],
        order=["extracted_at", "line_id"],
        value=struct(*_TRACKED_ATTRIBUTES),
        breaks=lambda previous, current: ~previous.eqNullSafe(current),
        name="version_no",
    )
    versions_df = materialize(
        versioned_syncs_df.groupBy(
            "campaign_id",
            col("version_no").cast("int").alias("version_no"),
            *_TRACKED_ATTRIBUTES,
        ).agg(F.min("extracted_at").alias("valid_from"), count("*").alias("n_lines")),
        "campaign-versions",
    )
    valid_to_df = versions_df.select(
        "campaign_id",
        (col("version_no") - 1).alias("version_no"),
        col("valid_from").alias("valid_to"),
    )
    return versions_df.join(valid_to_df, ["campaign_id", "version_no"], "left").select(
        "campaign_id",
        "version_no",
        *_TRACKED_ATTRIBUTES,
        "valid_from",
        "valid_to",
        "n_lines",
    )


def with_campaign_state(activity_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Enrich each activity row with its campaign's last extracted status and opens as of the row's timestamp."""
    syncs_df = _get_timestamped_syncs(raw_df, "campaign_status", "opens")
    states_df = get_latest_per_key(
        syncs_df, ["campaign_id", "extracted_at"], ["line_id"]
    ).withColumnsRenamed({"line_id": "campaign_line_id", "opens": "reported_opens"})
    joined_df = as_of_join(
        activity_df,
        states_df,
        ["campaign_id"],
        "email_timestamp",
        "extracted_at",
        spread_by=["line_id"],
    )
    return joined_df.drop("extracted_at")


def explode_ab_test_combinations(raw_df: DataFrame) -> DataFrame:
    """Return one row per A/B test combination of each current campaign, with option indices resolved to text."""
    ab_test = Json("test")
    combination = Json("combination")

    def resolve_option(index_field: str, options_field: str) -> Column:
        index = combination[index_field].integer().try_cast("int")
        return (
            Json(get(ab_test[options_field].elements(), index))
            .string()
            .alias(index_field)
        )

    combination_id = combination["id"].string()
    return (
        get_current_campaigns(raw_df, PAYLOAD["variate_settings"].value().alias("test"))
        .select(
            "campaign_id",
            "test",
            posexplode(ab_test["combinations"].elements()).alias(
                "position", "combination"
            ),
        )
        .select(
            "campaign_id",
            "position",
            combination_id.alias("combination_id"),
            combination["recipients"].integer().alias("recipients"),
            resolve_option("subject_line", "subject_lines"),
            resolve_option("content_description", "contents"),
            resolve_option("from_name", "from_names"),
            coalesce(
                combination_id == ab_test["winning_combination_id"].string(), lit(False)
            ).alias("is_winner"),
        )
    )
