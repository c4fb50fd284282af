"""Deduplicate an incoming batch against a table keyed by content hash."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from mailstrata.functions.clock import clock_time
from mailstrata.operators.joins import large_lookup
from mailstrata.scratch import materialize

# Keys are 8 bytes each, so this limits a broadcast to a few tens of megabytes.
MAX_BROADCAST_KEYS = 2_000_000


def prefilter_by_batch_keys(
    batch_df: DataFrame, n_rows: int, stored_df: DataFrame, *key: Column
) -> DataFrame:
    """Return a superset of the rows in ``stored_df`` whose ``key`` appears in ``batch_df``, which has ``n_rows`` rows.

    For a small batch, the key hashes are broadcast so the stored table is scanned but not shuffled. For a
    large batch, all stored rows are returned.
    """
    if n_rows > MAX_BROADCAST_KEYS:
        return stored_df
    key_hashes_df = broadcast(batch_df.select(xxhash64(*key).alias("_wanted")))
    return stored_df.join(key_hashes_df, xxhash64(*key) == col("_wanted"), "left_semi")


def find_new_rows(
    incoming_df: DataFrame,
    n_incoming: int,
    stored_df: DataFrame,
    key: str,
    time_col: str | None,
) -> DataFrame:
    """Deduplicate the ``n_incoming`` incoming rows and return those whose 64-bit ``key`` is not in ``stored_df``.

    If given, ``time_col`` is also part of the join key. Hash collisions are expected among billions of records,
    and this prevents a new record from being mistaken for one already stored.
    """
    join_keys = [key, "_time"] if time_col else [key]
    stored_keys_df = (
        _with_time_join_key(
            prefilter_by_batch_keys(incoming_df, n_incoming, stored_df, col(key)),
            time_col,
        )
        .select(join_keys)
        .distinct()
    )
    return (
        _with_time_join_key(incoming_df, time_col)
        .dropDuplicates(join_keys)
        .join(stored_keys_df, join_keys, "left_anti")
        .select(incoming_df.columns)
    )


def find_new_wide_rows(
    incoming_df: DataFrame,
    columns: Sequence[Column],
    read_stored: Callable[[DataFrame], DataFrame],
    key: str,
    time_col: str,
) -> DataFrame:
    """Find new rows like :func:`find_new_rows`, returning ``columns`` that are expensive to compute and shuffle.

    New rows are first identified from ``key`` and ``time_col`` alone; ``read_stored`` receives those two columns
    and returns the stored rows that could match. Only the new rows are then fully computed and shuffled,
    unless both the new and the existing keys exceed the broadcast limit.
    """
    batch_keys_df = materialize(
        _with_time_join_key(incoming_df.select(key, time_col), time_col), "offered-keys"
    )
    join_keys = [key, "_time"]
    stored_keys_df = _with_time_join_key(
        prefilter_by_batch_keys(
            batch_keys_df, batch_keys_df.count(), read_stored(batch_keys_df), col(key)
        ),
        time_col,
    ).select(join_keys)
    joined_df = (
        batch_keys_df.select(join_keys)
        .distinct()
        .join(stored_keys_df.distinct().withColumn("_held", lit(1)), join_keys, "left")
    )
    key_status_df = materialize(
        joined_df.select(*join_keys, col("_held").isNull().alias("_new")),
        "key-verdicts",
    )
    n_new, n_existing = key_status_df.agg(
        count_if("_new"), count_if(~col("_new"))
    ).first()

    rows = _with_time_join_key(incoming_df, time_col)
    new_keys_df = key_status_df.filter("_new").drop("_new")
    existing_keys_df = key_status_df.filter("NOT _new")
    if min(n_new, n_existing) > MAX_BROADCAST_KEYS:
        indexed_df = rows.withColumn("_row", monotonically_increasing_id())
        rows = large_lookup(
            indexed_df, new_keys_df, join_keys, ["_row"], counted_in=batch_keys_df
        )
    elif n_new < n_existing:
        rows = rows.join(broadcast(new_keys_df), join_keys, "left_semi")
    elif n_existing:
        rows = rows.join(broadcast(existing_keys_df), join_keys, "left_anti")
    return rows.select(*columns, "_time").dropDuplicates(join_keys).drop("_time")


def _with_time_join_key(rows: DataFrame, time_col: str | None) -> DataFrame:
    """Add ``_time``, a non-null join key derived from ``time_col``, if one is given."""
    return (
        rows.withColumn("_time", coalesce(time_col, clock_time(date.min)))
        if time_col
        else rows
    )
