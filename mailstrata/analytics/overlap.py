"""Find audiences that share many recipients without an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from mailstrata.operators.joins import large_lookup, lookup
from mailstrata.scratch import materialize

_SKETCH_BITS = 11
_AUDIENCES_PER_SALT = 64
# Prevents floating-point error from excluding pairs that are exactly at the threshold.
_EPSILON = 1e-9


def find_overlapping_audiences(
    activity: DataFrame, threshold: float = 0.2
) -> DataFrame:
    """Return audience pairs (``list_a``, ``list_b``) with the estimated Jaccard ``overlap`` of their recipients.

    Every pair whose true similarity reaches ``threshold`` is a candidate. To allow for an estimation error of about
    0.01, candidates are reported if their estimate is at least 75% of the threshold.
    """
    members = materialize(
        activity.select("list_id", "email_id").dropna().distinct(), "members"
    )
    sketch = theta_sketch_agg(xxhash64("email_id"), _SKETCH_BITS)
    sketches = materialize(
        members.groupBy("list_id").agg(sketch.alias("sketch")), "sketches"
    )

    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    union_size = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", _SKETCH_BITS + 1)
    )
    pairs = candidates = materialize(
        generate_candidate_pairs(members, threshold), "candidates"
    )
    for side, other_side in ("ab", "ba"):
        side_sketches = sketches.toDF(f"list_{side}", f"sketch_{side}")
        pairs = large_lookup(
            pairs,
            side_sketches,
            [f"list_{side}"],
            [f"list_{other_side}"],
            counted_in=candidates,
        )
    overlap = least(intersection_size / union_size, lit(1.0)).alias("overlap")
    return pairs.select("list_a", "list_b", overlap).filter(
        col("overlap") >= 0.75 * threshold
    )


def generate_candidate_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Generate the audience pairs that could reach the threshold, using prefix filtering (Xiao et al., WWW 2008).

    A qualifying pair shares at least ``threshold / (1 + threshold)`` of its combined size. Each audience can therefore
    prune its most frequent members, staying below that count, and the pair still matches on a rarer member. Test
    addresses and scanners that are on every list generate no pairs unless they alone could meet the threshold.
    """
    min_shared_fraction = threshold / (1 + threshold) - _EPSILON

    # Group sizes are bounded: a recipient has at most one row per audience, and an audience has one row per
    # distinct member frequency (``spread``).
    frequencies = members.groupBy("email_id").agg(count("*").alias("spread"))
    members_with_frequency = materialize(
        large_lookup(members, frequencies, ["email_id"], ["list_id"]), "spread"
    )
    audience_window = Window.partitionBy("list_id")
    frequency = col("spread")
    cumulative_share = F.sum("count").over(
        audience_window.orderBy(frequency.desc())
    ) / F.sum("count").over(audience_window)
    # The fraction of members an audience may prune as the smaller or the larger side of a pair.
    prune_limits = {"small": 2 * min_shared_fraction, "large": threshold - _EPSILON}
    agg_exprs = [F.sum("count").alias("size")]
    for side, prune_limit in prune_limits.items():
        is_prunable = col("as_widespread") < prune_limit
        agg_exprs.append(
            F.max(when(~is_prunable, frequency)).alias(f"max_spread_{side}")
        )
        agg_exprs.append(
            F.sum(when(is_prunable & (frequency > 1), col("count")).otherwise(0)).alias(
                f"aside_{side}"
            )
        )
    histogram = (
        members_with_frequency.groupBy("list_id", "spread")
        .count()
        .withColumn("as_widespread", cumulative_share)
    )
    shared_members = lookup(
        members_with_frequency.filter(frequency > 1),
        histogram.groupBy("list_id").agg(*agg_exprs),
        ["list_id"],
        ["email_id"],
    )

    def select_prefixes(side: str, salt: Column) -> DataFrame:
        side_columns = [
            col("list_id").alias(side),
            col("size").alias(f"size_{side}"),
            f"aside_{side}",
        ]
        return shared_members.filter(frequency <= col(f"max_spread_{side}")).select(
            "email_id", salt.alias("salt"), *side_columns
        )

    # Salt the join so that the pairs for a member of many lists are generated across multiple tasks.
    n_salts = ceil(frequency / _AUDIENCES_PER_SALT)
    small_prefixes = select_prefixes("small", explode(sequence(lit(0), n_salts - 1)))
    large_prefixes = select_prefixes("large", pmod(xxhash64("list_id"), n_salts))
    is_ordered_pair = expr(
        "size_small < size_large OR size_small = size_large AND small < large"
    )
    intersection_upper_bound = least(
        col("count") + greatest("aside_small", "aside_large"), "size_small"
    )
    prefix_matches = (
        small_prefixes.join(large_prefixes, ["email_id", "salt"])
        .filter(is_ordered_pair)
        .drop("email_id", "salt")
    )
    return (
        prefix_matches.groupBy(prefix_matches.columns)
        .count()
        .filter(
            intersection_upper_bound
            >= min_shared_fraction * (col("size_small") + col("size_large"))
        )
        .select(
            least("small", "large").alias("list_a"),
            greatest("small", "large").alias("list_b"),
        )
    )
