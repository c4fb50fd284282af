"""The silver model: two fact tables and the six dimensions of the campaign fact.

::

    email_activity -> campaign -> campaign_delivery_status
                               -> campaign_recipients
                               -> campaign_reports -> campaign_reports_ecommerce
                               -> campaign_settings
                               -> campaign_tracking

A fact row is keyed by a hash of its entire envelope, so every campaign sync produces a separate row and
``campaign_id`` is not unique; the auxiliary table ``campaign_sync`` orders those rows. A dimension row is keyed
by a hash of its entire object, including fields not in the schema.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from mailstrata.functions.variant import Json
from mailstrata.model.envelope import EXTRACTED_AT, PAYLOAD
from mailstrata.operators.normalize import Field, FieldType, ForeignKey, TableSpec


@dataclass(frozen=True)
class EntityModel:
    """Mapping from an entity's raw records to tables. ``time`` is the fact table's event time column.

    An entity that is re-synced when it changes defines a ``sync_table``, which identifies the latest fact row.
    """

    entity: str
    fact: TableSpec
    time: Field | None = None
    sync_table: str | None = None

    @property
    def tables(self) -> list[TableSpec]:
        """The fact table followed by its dimensions, each listed after the table that references it."""
        return [table for table, _ in self.fact.walk()]

    @property
    def dimensions(self) -> list[TableSpec]:
        return self.tables[1:]

    @property
    def syncs(self) -> TableSpec | None:
        """The sync table spec, if any: one row per line with its fact key and extraction time."""
        columns = (
            Field(self.fact.key, FieldType.INTEGER),
            Field("extracted_millis", FieldType.INTEGER),
        )
        return (
            TableSpec(self.sync_table, "line_id", columns) if self.sync_table else None
        )

    @property
    def stored_tables(self) -> list[TableSpec]:
        return [*self.tables, self.syncs] if self.syncs else self.tables

    def source(self, table: TableSpec) -> Json:
        """Return the JSON object in a raw record that a fact or dimension table is read from."""
        return reduce(getitem, dict(self.fact.walk())[table], PAYLOAD)

    def columns(self, table: TableSpec) -> list[Column]:
        """Return the columns of ``table`` as expressions on a raw record."""
        if table == self.syncs:
            values = [col("line_id"), col("content_key"), EXTRACTED_AT.integer()]
            return [
                value.alias(name) for value, name in zip(values, table.schema.names)
            ]
        source = self.source(table)
        return table.read(
            source, col("content_key") if table == self.fact else source.content_key()
        )

    def rows(self, table: TableSpec, raw_df: DataFrame) -> DataFrame:
        """Build the rows of ``table``: one per raw record for the fact, one per distinct object for a dimension."""
        table_df = raw_df.select(self.columns(table))
        return table_df if table == self.fact else table_df.distinct()


# Silver table schemas: columns in storage order, each with its source JSON field.

DELIVERY_STATUS = TableSpec(
    "campaign_delivery_status",
    "delivery_status_id",
    (
        Field("can_cancel", FieldType.BOOLEAN),
        Field("emails_canceled", FieldType.INTEGER),
        Field("emails_sent", FieldType.INTEGER),
        Field("enabled", FieldType.BOOLEAN),
        Field("status", FieldType.STRING),
    ),
)

RECIPIENTS = TableSpec(
    "campaign_recipients",
    "recipients_id",
    (
        Field("list_id", FieldType.STRING),
        Field("list_is_active", FieldType.BOOLEAN),
        Field("list_name", FieldType.STRING),
        Field("recipient_count", FieldType.INTEGER),
    ),
)

ECOMMERCE = TableSpec(
    "campaign_reports_ecommerce",
    "ecommerce_id",
    (
        Field("total_orders", FieldType.INTEGER),
        Field("total_revenue", FieldType.INTEGER),
        Field("total_spent", FieldType.INTEGER),
    ),
)

REPORTS = TableSpec(
    "campaign_reports",
    "report_summary_id",
    (
        Field("click_rate", FieldType.DOUBLE),
        Field("clicks", FieldType.INTEGER),
        ForeignKey("ecommerce", ECOMMERCE),
        Field("open_rate", FieldType.DOUBLE),
        Field("opens", FieldType.INTEGER),
        Field("subscriber_clicks", FieldType.INTEGER),
        Field("unique_opens", FieldType.INTEGER),
    ),
)

SETTINGS = TableSpec(
    "campaign_settings",
    "settings_id",
    (
        Field("authenticate", FieldType.BOOLEAN),
        Field("auto_footer", FieldType.BOOLEAN),
        Field("auto_tweet", FieldType.BOOLEAN),
        Field("drag_and_drop", FieldType.BOOLEAN),
        Field("fb_comments", FieldType.BOOLEAN),
        Field("from_name", FieldType.STRING),
        Field("inline_css", FieldType.BOOLEAN),
        Field("preview_text", FieldType.STRING),
        Field("reply_to", FieldType.STRING),
        Field("subject_line", FieldType.STRING),
        Field("template_id", FieldType.INTEGER),
        Field("timewarp", FieldType.BOOLEAN),
        Field("title", FieldType.STRING),
        Field("use_conversation", FieldType.BOOLEAN),
    ),
)

TRACKING = TableSpec(
    "campaign_tracking",
    "tracking_id",
    (
        Field("ecomm360", FieldType.BOOLEAN),
        Field("goal_tracking", FieldType.BOOLEAN),
        Field("html_clicks", FieldType.BOOLEAN),
        Field("opens", FieldType.BOOLEAN),
        Field("text_clicks", FieldType.BOOLEAN),
    ),
)

_CREATE_TIME = Field("create_time", FieldType.TIMESTAMP)

CAMPAIGN = TableSpec(
    "campaign",
    "created_campaign_id",
    (
        Field("campaign_archive_url", FieldType.STRING, "archive_url"),
        Field("content_type", FieldType.STRING),
        _CREATE_TIME,
        ForeignKey("delivery_status", DELIVERY_STATUS),
        Field("emails_sent", FieldType.INTEGER),
        Field("campaign_id", FieldType.STRING, "id"),
        Field("campaign_long_archive_url", FieldType.STRING, "long_archive_url"),
        Field("needs_block_refresh", FieldType.BOOLEAN),
        ForeignKey("recipients", RECIPIENTS),
        ForeignKey("report_summary", REPORTS),
        Field("resendable", FieldType.INTEGER),
        Field("send_time", FieldType.TIMESTAMP),
        ForeignKey("settings", SETTINGS),
        Field("campaign_status", FieldType.STRING, "status"),
        ForeignKey("tracking", TRACKING),
        Field("campaign_type", FieldType.STRING, "type"),
        Field("web_id", FieldType.INTEGER),
    ),
)

_EMAIL_TIMESTAMP = Field("email_timestamp", FieldType.TIMESTAMP, "timestamp")

EMAIL_ACTIVITY = TableSpec(
    "email_activity",
    "created_email_id",
    (
        Field("action", FieldType.STRING),
        Field("campaign_id", FieldType.STRING),
        Field("email_address", FieldType.STRING),
        Field("email_id", FieldType.STRING),
        Field("email_ip", FieldType.STRING, "ip"),
        Field("list_id", FieldType.STRING),
        Field("list_is_active", FieldType.BOOLEAN),
        _EMAIL_TIMESTAMP,
        Field("email_url", FieldType.STRING, "url"),
    ),
    monthly_by=_EMAIL_TIMESTAMP.name,
)

CAMPAIGN_MODEL = EntityModel(
    "campaigns", CAMPAIGN, _CREATE_TIME, sync_table="campaign_sync"
)
ACTIVITY_MODEL = EntityModel("email_activity", EMAIL_ACTIVITY, _EMAIL_TIMESTAMP)
MODELS = (CAMPAIGN_MODEL, ACTIVITY_MODEL)
TABLES = tuple(table for model in MODELS for table in model.tables)
