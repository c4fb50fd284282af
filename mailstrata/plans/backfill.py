"""Backfill silver with records that the monthly extraction landed but the sync never delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, to_variant_object, xxhash64

from mailstrata.model.activity import EVENT_KEY, filter_valid_events
from mailstrata.model.envelope import ENVELOPE, PAYLOAD_FIELD
from mailstrata.model.silver import CAMPAIGN, CAMPAIGN_MODEL, EMAIL_ACTIVITY
from mailstrata.operators.months import month_number, get_distinct_months
from mailstrata.operators.ranking import get_latest_per_key
from mailstrata.plans.silver_store import SilverStore
from mailstrata.scratch import materialize
from mailstrata.sources.landing import explode_campaign_entries, parse_landed_activity

_LANDING_ORDER = ("modified_at", "file_path", "response_index", "position")


def backfill_campaigns(silver: SilverStore, files: DataFrame) -> DataFrame:
    """Insert the latest landed version of each campaign missing from the fact table, with its dimension rows.

    Backfilled rows have no extraction time, so any later sync of the campaign supersedes them. Returns the added IDs.
    """
    entries_df = explode_campaign_entries(files, "modified_at").dropna(
        subset="campaign_id"
    )
    stored_ids_df = silver.read(CAMPAIGN).select("campaign_id").distinct()
    missing_df = get_latest_per_key(entries_df, ["campaign_id"], _LANDING_ORDER).join(
        stored_ids_df, "campaign_id", "left_anti"
    )
    envelope = to_variant_object(struct(col("campaign").alias(PAYLOAD_FIELD)))
    backfill_df = materialize(
        missing_df.select("campaign_id", envelope.alias("json_data")),
        "landed-campaigns",
    )
    # These records have no staged line. Use negative IDs, which cannot collide with staged line IDs.
    line_id = ENVELOPE.content_key().bitwiseOR(lit(-(2**63)))
    silver.merge(
        CAMPAIGN_MODEL,
        backfill_df.withColumns(
            {"content_key": ENVELOPE.content_key(), "line_id": line_id}
        ),
    )
    return backfill_df.select("campaign_id")


def backfill_activity(silver: SilverStore, files: DataFrame) -> DataFrame:
    """Insert and return one row, keyed by event hash, for each landed event missing from the activity fact table."""
    table = silver.table(EMAIL_ACTIVITY)
    table.finish_rewrite()
    landed_df = materialize(
        filter_valid_events(parse_landed_activity(files)).dropDuplicates(
            list(EVENT_KEY)
        ),
        "landed-events",
    )
    stored_df = table.read_partitions(
        get_distinct_months(landed_df, EMAIL_ACTIVITY.monthly_by)
    )
    # Joining on a struct is null-safe, so events with a null URL still match.
    stored_keys_df = stored_df.select(struct(*EVENT_KEY).alias("event")).distinct()
    missing_df = landed_df.withColumn("event", struct(*EVENT_KEY)).join(
        stored_keys_df, "event", "left_anti"
    )
    backfill_df = materialize(
        missing_df.withColumn(EMAIL_ACTIVITY.key, xxhash64("event")), "missing-events"
    )
    table.append(
        backfill_df.withColumn("month", month_number(EMAIL_ACTIVITY.monthly_by)).hint(
            "rebalance", "month"
        )
    )
    return backfill_df.select(EMAIL_ACTIVITY.schema.names)
