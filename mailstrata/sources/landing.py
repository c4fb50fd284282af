"""Layout of the monthly extraction's landing folder, and parsers for its JSON documents.

The ``files`` argument is a DataFrame with ``file_path`` and ``file_text`` columns, from an export or from
:func:`mailstrata.sources.files.read_files`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    octet_length,
    posexplode,
    sha2,
    when,
)

from mailstrata.functions.paths import is_direct_child
from mailstrata.functions.values import is_blank, with_columns_no_pushdown
from mailstrata.functions.variant import (
    PARSED,
    Json,
    is_too_large,
    parse_json_column,
    too_large_error,
)
from mailstrata.model.silver import EMAIL_ACTIVITY

DATA_FOLDER = "data"
CAMPAIGN_FOLDER = "data/campaign"
EMAIL_FOLDER = "data/email"
RUN_LOG_FOLDER = "data/run_log"
DOCUMENT_ENDING = ".json"
ARCHIVED_LOG_ENDING = "logs.csv"

WINDOW_ID_PATTERN = r"\d{8}T\d{6}-\d{8}T\d{6}"
MAX_NAME_BYTES = 255

# A slash would escape the folder, and Hadoop paths cannot contain a colon.
_VALID_FILE_NAME_PATTERN = r"\A[^/:\p{Cntrl}]*\z"

_FIELDS = {field.name: field for field in EMAIL_ACTIVITY.fields}
RECIPIENT_FIELDS = [
    _FIELDS[name]
    for name in (
        "campaign_id",
        "list_id",
        "list_is_active",
        "email_id",
        "email_address",
    )
]
_ACTION_FIELDS = [
    _FIELDS[name] for name in ("action", "email_timestamp", "email_ip", "email_url")
]

RESPONSE = Json("raw")


def campaign_document_path(window_id: Column | str) -> Column:
    """Return the landing path for an extraction window's campaigns."""
    return concat(lit(f"{CAMPAIGN_FOLDER}/campaigns"), window_id, lit(DOCUMENT_ENDING))


def email_document_path(campaign_id: str, window_id: str) -> Column:
    """Return the landing path for a campaign's activity. IDs invalid in a file name are replaced by their SHA-256."""

    def build_file_name(file_id: Column | str) -> Column:
        return concat(
            lit("emailcampaign"), file_id, lit("_"), window_id, lit(DOCUMENT_ENDING)
        )

    is_valid = col(campaign_id).rlike(_VALID_FILE_NAME_PATTERN) & (
        octet_length(build_file_name(campaign_id)) <= MAX_NAME_BYTES
    )
    safe_id = when(is_valid, col(campaign_id)).otherwise(sha2(campaign_id, 256))
    return concat(lit(f"{EMAIL_FOLDER}/"), build_file_name(safe_id))


def is_document() -> Column:
    """Return a predicate matching JSON files directly in the campaign or email folder."""
    return is_direct_child(CAMPAIGN_FOLDER, DOCUMENT_ENDING) | is_direct_child(
        EMAIL_FOLDER, DOCUMENT_ENDING
    )


def parse_documents(files: DataFrame) -> DataFrame:
    """Add ``status``, ``outer_array`` and ``values`` (a top-level array's elements, or any other value in an array).

    The status is ``loaded``, ``empty``, ``invalid`` or ``too_large`` to parse; ``values`` is null unless ``loaded``.
    """
    elements = col("_elements")
    is_json = col("is_json")
    status = (
        when(is_json, "loaded")
        .when(is_blank("file_text"), "empty")
        .when(is_too_large("file_text"), "too_large")
    )
    new_cols = {
        "status": status.otherwise("invalid"),
        "outer_array": elements.isNotNull(),
        "values": coalesce(elements, when(is_json, array(PARSED.value()))),
    }
    parsed_df = parse_json_column(files, "file_text").withColumn(
        "_elements", PARSED.elements()
    )
    return with_columns_no_pushdown(parsed_df, new_cols).select(
        *files.columns, *new_cols
    )


def explode_responses(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per JSON value, with ``file_path``, ``passthrough_cols``, ``position`` and the variant ``raw``.

    Top-level arrays are exploded, and empty and invalid files are skipped. A file too large to parse fails the job.
    """
    values = when(col("status") == "too_large", too_large_error("file_path")).otherwise(
        col("values")
    )
    return parse_documents(files).select(
        "file_path", *passthrough_cols, posexplode(values).alias("position", "raw")
    )


def explode_campaign_entries(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode the ``campaigns`` array of each landed campaign response into a ``campaign`` column."""
    return (
        explode_responses(
            files.filter(is_direct_child(CAMPAIGN_FOLDER, DOCUMENT_ENDING)),
            *passthrough_cols,
        )
        .select(
            "file_path",
            *passthrough_cols,
            col("position").alias("response_index"),
            posexplode(RESPONSE["campaigns"].elements()).alias("position", "campaign"),
        )
        .withColumn("campaign_id", Json("campaign")["id"].string())
    )


def extract_campaign_ids(files: DataFrame) -> DataFrame:
    """Return the source location and ``campaign_id`` of each entry from :func:`explode_campaign_entries`."""
    return explode_campaign_entries(files).drop("campaign")


def parse_landed_activity(files: DataFrame) -> DataFrame:
    """Parse landed email responses into one typed activity row per recipient action."""
    return flatten_email_responses(
        explode_responses(files.filter(is_direct_child(EMAIL_FOLDER, DOCUMENT_ENDING)))
    )


def flatten_email_responses(email_responses: DataFrame) -> DataFrame:
    """Flatten rows of ``file_path`` and ``raw``, such as an ingested raw table, into one row per recipient action."""
    recipient = Json("recipient")
    entry = Json("entry")
    recipients = email_responses.select(
        "file_path", explode(RESPONSE["emails"].elements()).alias("recipient")
    )
    return (
        recipients.withColumns(
            {field.name: field.read(recipient) for field in RECIPIENT_FIELDS}
        )
        .withColumn("entry", explode(recipient["activity"].elements()))
        .withColumns({field.name: field.read(entry) for field in _ACTION_FIELDS})
        .drop("recipient", "entry")
    )
