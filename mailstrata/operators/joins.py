"""Salted many-to-one joins for data with skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

NUM_SALT_BUCKETS = 8
MAX_HOT_KEYS = 1024


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    salts: int = NUM_SALT_BUCKETS,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has one row per key; ``how`` is ``inner`` or ``left``.

    Each key's rows are distributed over ``salts`` salt buckets by a hash of ``spread_by``, and ``table`` is
    replicated once per bucket. Salting also keeps the join from sharing a shuffle with an adjacent aggregation,
    which adaptive query execution (AQE) requires to split a partition that is still skewed. If ``table`` is not
    much smaller than ``rows``, pass ``salts=1`` and rely on AQE alone.

    Exact duplicates get the same salt, so deduplicate or pre-aggregate them unless ``spread_by`` is unique.
    No join hint is applied: Spark broadcasts ``table`` only if it is small enough.
    """
    _validate_join_type(how)
    salted_df = rows.withColumn("_salt", pmod(F.hash(*spread_by), lit(salts)))
    replicated_df = table.withColumn("_salt", explode(sequence(lit(0), lit(salts - 1))))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def large_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Join like :func:`lookup`, but salt only the hot keys, for a ``table`` that grows with ``rows``.

    Each of the ``MAX_HOT_KEYS`` most frequent keys gets salt buckets in proportion to its row count. No salted key
    then holds more than about ``1 / MAX_HOT_KEYS`` of the rows, and ``table`` grows by at most ``MAX_HOT_KEYS`` rows.
    Only a hash and a salt count per hot key are broadcast. Counting the keys takes an extra scan of ``rows``; pass
    a cheaper DataFrame with the same keys as ``counted_in`` if one is available.
    """
    _validate_join_type(how)
    key_hash = xxhash64(*keys)
    key_counts_df = (
        (counted_in or rows).groupBy(key_hash.alias("_key")).agg(count("*").alias("n"))
    )
    hot_keys_df = key_counts_df.orderBy(desc("n"), "_key").limit(MAX_HOT_KEYS)
    stats_df = hot_keys_df.agg(
        collect_list(struct("_key", "n")).alias("hot"), avg("n").alias("mean")
    )
    salt_counts_df = stats_df.select(inline("hot"), "mean").select(
        "_key", ceil(col("n") / col("mean")).alias("_salts")
    )
    n_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.withColumn("_key", key_hash).join(
            broadcast(salt_counts_df), "_key", "left"
        )
        return joined_df.withColumn("_salt", salt).drop("_key", "_salts")

    salted_df = add_salt(rows, pmod(xxhash64(*spread_by), n_salts))
    replicated_df = add_salt(table, explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _validate_join_type(how: str) -> None:
    if how not in ("inner", "left"):
        raise ValueError(f"A lookup is an inner or a left join, not {how!r}.")
