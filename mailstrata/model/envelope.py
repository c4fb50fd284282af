"""The Airbyte envelope that wraps every synced record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from mailstrata.functions.clock import from_epoch_millis
from mailstrata.functions.variant import Json

ENVELOPE = Json("json_data")

# Envelope fields, as named by Airbyte.
PAYLOAD_FIELD = "_airbyte_data"
PAYLOAD = ENVELOPE[PAYLOAD_FIELD]
RAW_ID = ENVELOPE["_airbyte_raw_id"]
EXTRACTED_AT = ENVELOPE["_airbyte_extracted_at"]
GENERATION_ID = ENVELOPE["_airbyte_generation_id"]
SYNC_ID = ENVELOPE["_airbyte_meta"]["sync_id"]
CHANGES = ENVELOPE["_airbyte_meta"]["changes"]
METADATA = (RAW_ID, EXTRACTED_AT, GENERATION_ID, SYNC_ID, CHANGES)


def unwrap_envelope(raw_df: DataFrame) -> DataFrame:
    """Split raw records into a content key, the payload as JSON text and typed sync metadata."""
    return raw_df.select(
        "entity",
        "line_id",
        col("content_key").alias("created_id"),
        PAYLOAD.text().alias("payload"),
        PAYLOAD.n_fields().alias("n_fields"),
        RAW_ID.string().alias("raw_id"),
        GENERATION_ID.integer().alias("generation_id"),
        from_epoch_millis(EXTRACTED_AT.integer()).alias("extracted_at"),
        SYNC_ID.integer().alias("sync_id"),
    )
