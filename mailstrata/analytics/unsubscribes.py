"""Report unsubscribes per campaign and whether unsubscribed members were emailed again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    exists,
    struct,
)

from mailstrata.functions.values import safe_ratio
from mailstrata.model.activity import EMAIL_KEY
from mailstrata.model.envelope import PAYLOAD
from mailstrata.operators.joins import large_lookup, lookup
from mailstrata.operators.ranking import get_top_n_per_group
from mailstrata.scratch import materialize

_MEMBER_KEY = ["list_id", "email_id"]


def summarize_unsubscribes_by_campaign(
    raw_unsubscribes: DataFrame, campaigns: DataFrame, activity: DataFrame
) -> DataFrame:
    """Return the unsubscribe count, rate and ``n_mailed_again`` for each campaign that was sent or has unsubscribes.

    ``campaigns`` must have one row per campaign with its status, ``list_id``, ``emails_sent`` and ``send_time``.
    """
    campaigns = materialize(campaigns, "campaigns")
    parsed_unsubscribes = raw_unsubscribes.select(
        *(PAYLOAD[name].string().alias(name) for name in EMAIL_KEY), "arrived_at"
    ).dropna()
    first_arrivals = parsed_unsubscribes.groupBy(*EMAIL_KEY).agg(
        F.min("arrived_at").alias("known_at")
    )
    audiences = campaigns.select("campaign_id", "list_id")
    unsubscribes = materialize(
        lookup(first_arrivals, audiences, ["campaign_id"], ["email_id"], "left"),
        "leavers",
    )

    # Two emails per member are enough: after excluding any one campaign, the latest remaining email is among them.
    sends = campaigns.select("campaign_id", "list_id", "send_time").dropna()
    emails = lookup(
        activity.select(*EMAIL_KEY).dropna().distinct(),
        sends,
        ["campaign_id"],
        ["email_id"],
    )
    latest_emails = get_top_n_per_group(
        emails, _MEMBER_KEY, [desc("send_time"), "campaign_id"], 2, "recency"
    )
    latest_per_member = latest_emails.groupBy(*_MEMBER_KEY).agg(
        collect_list(struct("campaign_id", "send_time")).alias("last_two")
    )
    is_mailed_again = exists(
        "last_two",
        lambda email: (email.campaign_id != col("campaign_id"))
        & (email.send_time > col("known_at")),
    )
    unsubscribe_counts = (
        large_lookup(
            unsubscribes, latest_per_member, _MEMBER_KEY, ["campaign_id"], "left"
        )
        .groupBy("campaign_id")
        .agg(
            count("*").alias("n_unsubscribed"),
            count_if(is_mailed_again).alias("n_mailed_again"),
        )
    )
    rate = safe_ratio("n_unsubscribed", "emails_sent").alias("unsubscribe_rate")
    return (
        campaigns.join(unsubscribe_counts, "campaign_id", "full")
        .filter((col("campaign_status") == "sent") | col("n_unsubscribed").isNotNull())
        .fillna(0, ["n_unsubscribed", "n_mailed_again"])
        .select(
            "campaign_id",
            "list_id",
            "emails_sent",
            "n_unsubscribed",
            rate,
            "n_mailed_again",
        )
    )
