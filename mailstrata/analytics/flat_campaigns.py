"""Denormalize the campaign fact table and its dimensions for tools that need a single wide table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from mailstrata.model.silver import CAMPAIGN, DELIVERY_STATUS, TRACKING
from mailstrata.operators.joins import large_lookup
from mailstrata.operators.normalize import TableSpec
from mailstrata.plans.silver_store import SilverStore

# Aliases for dimension columns whose names would be ambiguous in a flat table.
_COLUMN_ALIASES = {
    DELIVERY_STATUS: {
        "status": "delivery_state",
        "enabled": "delivery_enabled",
        "emails_sent": "emails_delivered",
    },
    TRACKING: {"opens": "tracks_opens"},
}

REPORTING_COLUMNS = (
    *("campaign_id", "campaign_status", "campaign_type", "send_time", "emails_sent"),
    *("delivery_state", "emails_canceled"),
    *("list_id", "list_name", "recipient_count"),
    *("open_rate", "click_rate", "unique_opens", "total_orders", "total_revenue"),
    *("title", "subject_line", "template_id"),
    *("tracks_opens", "html_clicks"),
)


def denormalize_campaigns(
    silver: SilverStore,
    columns: Sequence[str] = REPORTING_COLUMNS,
    fact_df: DataFrame | None = None,
) -> DataFrame:
    """Join the stored campaign table, or the scan ``fact_df`` if given, to its dimensions.

    Returns one row per fact row, provided dimension keys are unique. Hot keys are salted in each join because some,
    such as the key for a missing report, cover most fact rows, and any dimension may be too large to broadcast.
    """

    def join_dimensions(spec: TableSpec, df: DataFrame) -> DataFrame:
        # The row's position in the scan distinguishes exact duplicates and is stable across task retries.
        wide_df = df.withColumnsRenamed(_COLUMN_ALIASES.get(spec, {})).withColumn(
            "_row", monotonically_increasing_id()
        )
        for link in spec.links:
            dimension_df = join_dimensions(link.dimension, silver.read(link.dimension))
            wide_df = large_lookup(
                wide_df, dimension_df, [link.name], ["_row"], counted_in=df
            )
        return wide_df.drop("_row")

    return join_dimensions(
        CAMPAIGN, silver.read(CAMPAIGN) if fact_df is None else fact_df
    ).select(*columns)
