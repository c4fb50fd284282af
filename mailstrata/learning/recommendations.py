"""Recommend links a recipient has not clicked, based on the clicks of similar recipients.

A recipient belongs to a few *peer groups*: recipients who share one of their top links, recipients in the same
audience, and all recipients. A link's score is the highest smoothed share of any of these groups that clicked it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    inline,
    lit,
    min_by,
    sequence,
    struct,
    transform,
    xxhash64,
)

from mailstrata.functions.clock import clock_time
from mailstrata.functions.values import link_of
from mailstrata.model.activity import filter_valid_events
from mailstrata.operators.joins import lookup
from mailstrata.operators.ordered import RangePartitionedGroups
from mailstrata.operators.ranking import get_top_n_per_group
from mailstrata.scratch import materialize

_FAVOURITES = 3
_LINKS_PER_PAGE = 16

# Smoothing term added to each group's size to down-weight scores from very small groups.
_SILENT_PEERS = 5


def recommend_links(activity_df: DataFrame, cutoff: date, n: int = 5) -> DataFrame:
    """Return the top ``n`` unclicked links per recipient with a click before ``cutoff``; fewer only if links run out.

    For a recipient who clicked ``m`` links, a group's top ``n`` unclicked links are within its top ``m + n``.
    Reading only those is exact, and the cost scales with clicks rather than with recipients times links.
    """
    clicks_df = materialize(
        _aggregate_link_clicks(activity_df, cutoff), "clicked-links"
    )
    recipients_df = materialize(_assign_peer_groups(clicks_df), "peer-groups")
    required_pages_df = recipients_df.withColumn("group", explode("groups")).select(
        "email_id",
        "group",
        explode(sequence(lit(0), _page_for_rank(col("n_clicked") + n))).alias("page"),
    )
    candidates_df = (
        lookup(
            required_pages_df,
            _build_ranking_pages(clicks_df, recipients_df),
            ["group", "page"],
            spread_by=["email_id"],
        )
        .select("email_id", inline("entries"))
        .groupBy("email_id", "link")
        .agg(F.max("score").alias("score"))
        .join(clicks_df, ["email_id", "link"], "left_anti")
    )
    top_links_df = get_top_n_per_group(
        candidates_df, ["email_id"], [desc("score"), "link"], n, "link_rank"
    )
    return top_links_df.select("email_id", "link_rank", "link")


def _aggregate_link_clicks(activity_df: DataFrame, cutoff: date) -> DataFrame:
    """Return the distinct campaign count and the last click's time and audience per recipient and link."""
    return (
        filter_valid_events(activity_df, "click")
        .filter(
            (col("email_timestamp") < clock_time(cutoff)) & col("email_url").isNotNull()
        )
        .groupBy("email_id", link_of("email_url").alias("link"))
        .agg(
            count_distinct("campaign_id").alias("n_campaigns"),
            F.max(struct("email_timestamp", "list_id")).alias("last_click"),
        )
    )


def _assign_peer_groups(clicks_df: DataFrame) -> DataFrame:
    """Return each recipient's peer group IDs (``groups``) and number of clicked links (``n_clicked``)."""
    preference_order = [desc("n_campaigns"), desc("last_click"), "link"]
    link_group_ids = collect_list(xxhash64(lit("link"), "link"))
    audience_group_id = xxhash64(
        lit("audience"), min_by("last_click.list_id", "favourite_no")
    )
    groups_df = (
        get_top_n_per_group(
            clicks_df, ["email_id"], preference_order, _FAVOURITES, "favourite_no"
        )
        .groupBy("email_id")
        .agg(
            concat(
                link_group_ids, array(audience_group_id, xxhash64(lit("everyone")))
            ).alias("groups")
        )
    )
    return groups_df.join(
        clicks_df.groupBy("email_id").agg(count("*").alias("n_clicked")), "email_id"
    )


def _build_ranking_pages(clicks_df: DataFrame, recipients_df: DataFrame) -> DataFrame:
    """Rank all links per group by descending clicker count and paginate them as ``entries`` of link and ``score``."""
    clicker_counts_df = (
        lookup(clicks_df, recipients_df, ["email_id"], spread_by=["link"], salts=2)
        .select(explode("groups").alias("group"), "link")
        .groupBy("group", "link")
        .agg(count("*").alias("n_clickers"), (-count("*")).alias("most_first"))
    )
    pages_df = (
        RangePartitionedGroups.of(clicker_counts_df, ["group"], ["most_first", "link"])
        .with_running_total("place", lit(1))
        .rows.groupBy("group", _page_for_rank(col("place")).alias("page"))
        .agg(collect_list(struct("link", "n_clickers")).alias("entries"))
    )
    group_sizes_df = (
        recipients_df.select(explode("groups").alias("group"))
        .groupBy("group")
        .agg(count("*").alias("n_peers"))
    )

    def score_entry(entry: Column) -> Column:
        score = entry["n_clickers"] / (col("n_peers") + _SILENT_PEERS)
        return struct(entry["link"].alias("link"), score.alias("score"))

    pages_with_sizes_df = lookup(
        pages_df, group_sizes_df, ["group"], spread_by=["page"], salts=2
    )
    return pages_with_sizes_df.select(
        "group", "page", transform("entries", score_entry).alias("entries")
    )


def _page_for_rank(rank: Column) -> Column:
    return floor((rank - 1) / _LINKS_PER_PAGE)
