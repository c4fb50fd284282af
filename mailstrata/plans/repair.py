"""Remove duplicate dimension rows left by high-water mark refreshes to prevent join fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from mailstrata.model.silver import EntityModel
from mailstrata.operators.normalize import TableSpec
from mailstrata.plans.silver_store import SilverStore
from mailstrata.scratch import materialize, scratch_scope
from mailstrata.session import run_concurrently
from mailstrata.sources.tables import create_summary_df


def repair_dimensions(silver: SilverStore, model: EntityModel) -> DataFrame:
    """Deduplicate each dimension that has duplicate keys. The fact table and all key values are unchanged.

    Returns each dimension's row counts before and after, and the number of fact rows affected by fan-out. If a
    rewrite is interrupted, :meth:`SilverStore.merge` restores the dimension from the raw layer.
    """

    def compute_stats(spec: TableSpec) -> tuple[int, int, int]:
        key_counts = silver.read(spec).groupBy(spec.key).agg(count("*").alias("copies"))
        affected_facts = when(col("copies") > 1, col("n_facts"))
        key_stats = key_counts.join(
            _count_facts_per_key(silver, model, spec), spec.key, "left"
        )
        n_rows, n_keys, n_affected = key_stats.agg(
            F.sum("copies"), count("*"), F.sum(affected_facts)
        ).first()
        return n_rows or 0, n_keys, n_affected or 0

    def deduplicate(spec: TableSpec) -> None:
        silver.table(spec).replace(
            materialize(silver.read(spec).dropDuplicates([spec.key]), spec.name)
        )

    stats = dict(
        zip(
            model.dimensions,
            run_concurrently(silver.spark, compute_stats, model.dimensions),
        )
    )
    with scratch_scope(silver.spark):
        run_concurrently(
            silver.spark,
            deduplicate,
            [spec for spec, (n_rows, n_keys, _) in stats.items() if n_rows > n_keys],
        )

    rows_after = silver.row_counts(model.dimensions)
    report = [
        (spec.name, n_rows, rows_after[spec.name], n_affected)
        for spec, (n_rows, _, n_affected) in stats.items()
    ]
    schema = "table_name string, rows_before bigint, rows_after bigint, n_fact_rows_affected bigint"
    return create_summary_df(silver.spark, report, schema)


def _count_facts_per_key(
    silver: SilverStore, model: EntityModel, spec: TableSpec
) -> DataFrame:
    """Count the fact rows (``n_facts``) that reference each dimension key, directly or through a parent dimension."""
    parent = next(
        table
        for table in model.tables
        if any(link.dimension == spec for link in table.links)
    )
    if parent == model.fact:
        return silver.read(parent).groupBy(spec.key).agg(count("*").alias("n_facts"))
    key_pairs = silver.read(parent).select(parent.key, spec.key).distinct()
    parent_fact_counts = key_pairs.join(
        _count_facts_per_key(silver, model, parent), parent.key
    )
    return parent_fact_counts.groupBy(spec.key).agg(F.sum("n_facts").alias("n_facts"))
