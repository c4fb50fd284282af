"""Compact the small files that appends leave in a table's partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from mailstrata.sources.tables import Table

TARGET_FILE_BYTES = 128 << 20

# Number of extra files a partition may accumulate before an appending job compacts it.
APPENDS_BETWEEN_COMPACTIONS = 32


def compact(
    table: Table,
    partition_values: Iterable[object] | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
    spare_files: int = 0,
    settle: Callable[[DataFrame], DataFrame] | None = None,
) -> list[str]:
    """Compact the fragmented partitions of a table with one partition column, optionally only ``partition_values``.

    A partition is fragmented if its file count is at least twice its target plus ``spare_files``, so larger
    partitions are rewritten less often. Rows are unchanged unless ``settle`` is given to drop superseded ones.
    An interrupted compaction is completed by the next run. Returns the rewritten partition values.
    """
    table.finish_rewrite()
    (partition_col,) = table.partition_by
    candidates = (
        table.partition_values()
        if partition_values is None
        else map(str, partition_values)
    )
    rewritten = set()
    # Compaction reduces the total size, so a partition may still be fragmented after one pass.
    while target_counts := _get_target_file_counts(
        table, candidates, target_bytes, spare_files
    ):
        stored_df = table.read_partitions(target_counts)
        df = settle(stored_df) if settle else stored_df
        # Row IDs spread exact duplicates across files. Deduplicated rows have no stable order, so hash them instead.
        salt = (
            xxhash64(*_get_hashable_columns(df))
            if settle
            else monotonically_increasing_id()
        )
        n_files = map_from_arrays(
            lit(list(target_counts)), lit(list(target_counts.values()))
        )[col(partition_col).cast("string")]
        repartitioned_df = df.withColumn("_file", pmod(salt, n_files)).repartition(
            sum(target_counts.values()), partition_col, "_file"
        )
        table.rewrite_partitions(repartitioned_df, target_counts)
        candidates = target_counts
        rewritten.update(target_counts)
    return sorted(rewritten)


def _get_target_file_counts(
    table: Table, partition_values: Iterable[str], target_bytes: int, spare_files: int
) -> dict[str, int]:
    sizes = {value: table.partition(value).size() for value in partition_values}
    targets = {
        value: max(1, -(-n_bytes // target_bytes))
        for value, (_, n_bytes) in sizes.items()
    }
    return {
        value: targets[value]
        for value, (n_files, _) in sizes.items()
        if n_files >= 2 * targets[value] + spare_files
    }


def _get_hashable_columns(df: DataFrame) -> list[str]:
    return [
        name
        for name, dtype in df.dtypes
        if "variant" not in dtype and "map<" not in dtype
    ]
