"""Check row counts, key uniqueness and referential integrity of the stored silver tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    struct,
)

from mailstrata.operators.joins import lookup
from mailstrata.operators.normalize import TableSpec
from mailstrata.plans.silver_store import SilverStore
from mailstrata.sources.tables import create_single_row_df, union_all


def count_rows_and_keys(silver: SilverStore, specs: Sequence[TableSpec]) -> DataFrame:
    """Count rows (``n_rows``) and distinct content keys (``n_keys``) per table."""

    def read_keys(spec: TableSpec) -> DataFrame:
        return silver.read(spec).select(
            lit(spec.name).alias("table_name"), col(spec.key).alias("key")
        )

    table_names = create_single_row_df(silver.spark).select(
        explode(lit([spec.name for spec in specs])).alias("table_name")
    )
    by_table = union_all([*map(read_keys, specs), table_names]).groupBy("table_name")
    return by_table.agg(
        count("key").alias("n_rows"), count_distinct("key").alias("n_keys")
    )


def build_integrity_report(
    silver: SilverStore, specs: Sequence[TableSpec]
) -> DataFrame:
    """Return :func:`count_rows_and_keys` with an added ``n_unresolved`` row count.

    A row is unresolved if any of its foreign keys does not match exactly one dimension row. Unresolved keys are
    found by aggregation alone, and the join back to the referencing rows runs only if there are any.
    """
    counts = count_rows_and_keys(silver, specs)
    referencing_specs = [spec for spec in specs if spec.links]
    if referencing_specs:
        refs = union_all(
            _get_foreign_key_refs(silver, spec) for spec in referencing_specs
        )
        unresolved_keys = _find_unresolved_keys(
            silver,
            refs,
            [link.dimension for spec in referencing_specs for link in spec.links],
        )
        if not unresolved_keys.isEmpty():
            return counts.join(
                _count_unresolved_rows(unresolved_keys, refs), "table_name", "left"
            ).fillna(0, "n_unresolved")
    return counts.withColumn("n_unresolved", lit(0).cast("bigint"))


def _dimension_key_columns(dimension: TableSpec) -> list[Column]:
    return [lit(dimension.name).alias("dimension"), col(dimension.key).alias("key")]


def _get_foreign_key_refs(silver: SilverStore, spec: TableSpec) -> DataFrame:
    """Unpivot a table's foreign keys into one row per source row and foreign key."""
    foreign_keys = inline(
        array(*(struct(_dimension_key_columns(link.dimension)) for link in spec.links))
    )
    return silver.read(spec).select(
        lit(spec.name).alias("table_name"), col(spec.key).alias("row_key"), foreign_keys
    )


def _find_unresolved_keys(
    silver: SilverStore, refs: DataFrame, dimensions: Sequence[TableSpec]
) -> DataFrame:
    is_reference = col("table_name").isNotNull()
    return (
        union_all(
            [
                refs,
                *(
                    silver.read(spec).select(_dimension_key_columns(spec))
                    for spec in dimensions
                ),
            ]
        )
        .groupBy("dimension", "key")
        .agg((bool_or(is_reference) & (count_if(~is_reference) != 1)).alias("is_bad"))
        .filter("is_bad")
    )


def _count_unresolved_rows(unresolved_keys: DataFrame, refs: DataFrame) -> DataFrame:
    """Count unresolved rows per table, including duplicates. A row with several unresolved keys counts once."""
    return (
        lookup(
            refs.groupBy(refs.columns).count(),
            unresolved_keys,
            ["dimension", "key"],
            spread_by=["row_key"],
        )
        .groupBy("table_name", "row_key")
        .agg(F.max("count").alias("copies"))
        .groupBy("table_name")
        .agg(F.sum("copies").alias("n_unresolved"))
    )
