"""Erase recipients from the raw tables, the activity fact table and the landed documents.

Only partitions and files that contain those recipients are rewritten, and an interrupted erasure is completed by
rerunning it. Stop the warehouse's streams during an erasure: a change stream redelivers the remaining rows of a
rewritten raw partition, which a refresh by key ignores.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    flatten,
    lit,
    monotonically_increasing_id,
    to_json,
    to_variant_object,
    transform,
    transform_values,
    when,
    xxhash64,
)

from mailstrata.functions.variant import Json
from mailstrata.model.envelope import PAYLOAD
from mailstrata.model.silver import EMAIL_ACTIVITY
from mailstrata.operators import merge
from mailstrata.operators.joins import large_lookup
from mailstrata.plans.warehouse import Warehouse
from mailstrata.scratch import materialize, scratch_scope
from mailstrata.session import run_concurrently
from mailstrata.sources.files import read_files, read_listed_files, write_files
from mailstrata.sources.landing import EMAIL_FOLDER, parse_documents
from mailstrata.sources.tables import Table, create_summary_df


class ErasureResult(NamedTuple):
    """A ``report`` with a row per store, and the ``file_path`` and ``status`` of the ``unchecked`` landed files."""

    report: DataFrame
    unchecked: DataFrame


def get_unsubscribed_ids(raw_unsubscribes_df: DataFrame) -> DataFrame:
    """Return the ``email_id`` of each unsubscribe record."""
    return raw_unsubscribes_df.select(PAYLOAD["email_id"].string().alias("email_id"))


def erase(
    recipients: DataFrame, warehouse: Warehouse, landing_root: str
) -> ErasureResult:
    """Delete every record whose ``email_id`` is in ``recipients``. Unsubscribe records are retained.

    The report lists each store's stored row counts ``n_before`` and ``n_after``, ``n_erased``, and the
    ``n_recipients`` matched. A landed file that is not valid JSON cannot be checked and is left unchanged.
    """
    spark = warehouse.spark
    payload_email_id = PAYLOAD["email_id"].string()
    tables = {
        "raw_email_activity": (warehouse.raw.table("email_activity"), payload_email_id),
        "raw_list_members": (warehouse.raw.table("list_members"), payload_email_id),
        "email_activity": (warehouse.silver.table(EMAIL_ACTIVITY), col("email_id")),
    }
    with scratch_scope(spark):
        ids = materialize(
            recipients.select(col("email_id").alias("_id")).dropna().distinct(),
            "recipients",
        )
        counts = dict(
            zip(
                tables,
                run_concurrently(
                    spark, lambda store: _erase_rows(*store, ids), tables.values()
                ),
            )
        )
        counts["landed_emails"], unchecked_df = _erase_from_landing(landing_root, ids)
    report_rows = [
        (name, n_before, n_after, n_before - n_after, n_ids)
        for name, (n_before, n_after, n_ids) in counts.items()
    ]
    schema = "store string, n_before bigint, n_after bigint, n_erased bigint, n_recipients bigint"
    return ErasureResult(create_summary_df(spark, report_rows, schema), unchecked_df)


def _erase_rows(table: Table, email_id: Column, ids: DataFrame) -> tuple[int, int, int]:
    table.finish_rewrite()
    (partition_col,) = table.partition_by
    id_counts_df = table.read().groupBy(partition_col, email_id.alias("_id")).count()
    delete_flags_df = ids.withColumn("_goes", lit(1))
    stored_ids_df = materialize(
        id_counts_df.join(delete_flags_df.hint("merge"), "_id", "left"), "present"
    )
    n_before = stored_ids_df.agg(F.sum("count")).first()[0] or 0
    matched_df = stored_ids_df.filter(col("_goes").isNotNull())
    affected_partitions, n_ids = matched_df.agg(
        collect_set(partition_col), count_distinct("_id")
    ).first()
    if affected_partitions:
        df = table.read_partitions(affected_partitions).withColumn("_id", email_id)
        if n_ids <= merge.MAX_BROADCAST_KEYS and _short_keys_are_collision_free(
            stored_ids_df
        ):
            delete_keys_df = matched_df.select(_short_key().alias("_key")).distinct()
            retained_df = df.join(
                broadcast(delete_keys_df), _short_key() == col("_key"), "left_anti"
            )
        else:
            indexed_df = df.withColumn("_row", monotonically_increasing_id())
            flagged_df = large_lookup(
                indexed_df, delete_flags_df, ["_id"], ["_row"], "left", counted_in=df
            )
            retained_df = flagged_df.filter(col("_goes").isNull()).hint(
                "rebalance", partition_col
            )
        table.rewrite_partitions(retained_df, affected_partitions)
    return n_before, table.read().count(), n_ids


def _short_key() -> Column:
    """Hash an ``_id`` of any length to 8 bytes, the key size that the broadcast limit assumes."""
    return xxhash64("_id")


def _short_keys_are_collision_free(stored_ids_df: DataFrame) -> bool:
    """Return True if no retained ID has the same :func:`_short_key` as an ID being erased."""
    key_counts_df = stored_ids_df.groupBy(_short_key()).agg(
        count("_goes").alias("n_going"), count("*").alias("n")
    )
    return key_counts_df.filter("n_going > 0 AND n_going < n").count() == 0


def _erase_from_landing(
    root: str, ids: DataFrame
) -> tuple[tuple[int, int, int], DataFrame]:
    files_df = parse_documents(read_files(ids.sparkSession, root, folder=EMAIL_FOLDER))
    file_index_df = materialize(
        files_df.select(
            "file_path", "modified_at", "status", _extract_recipient_ids().alias("ids")
        ),
        "contents",
    )
    entries_df = file_index_df.select(
        "file_path", "modified_at", explode(array_distinct("ids")).alias("_id")
    )
    matched_df = materialize(
        large_lookup(entries_df, ids, ["_id"], ["file_path"]), "found"
    )

    # Each collected list holds IDs from a single file, so it is bounded by that file's size.
    affected_files_df = matched_df.groupBy("file_path", "modified_at").agg(
        collect_list("_id").alias("erased")
    )
    documents_df = parse_documents(read_listed_files(affected_files_df, root, "erased"))
    write_files(
        documents_df.select(
            "file_path", _remove_erased_entries(col("erased")).alias("file_text")
        ),
        root,
    )

    rewritten_ids_df = parse_documents(
        read_listed_files(affected_files_df, root)
    ).select(_extract_recipient_ids().alias("ids"))
    remaining_ids_df = (
        file_index_df.join(affected_files_df, "file_path", "left_anti")
        .select("ids")
        .union(rewritten_ids_df)
    )
    n_before, n_after = (
        df.agg(F.sum(array_size("ids"))).first()[0] or 0
        for df in (file_index_df, remaining_ids_df)
    )
    unchecked_df = file_index_df.filter(
        col("status").isin("invalid", "too_large")
    ).select("file_path", "status")
    return (
        n_before,
        n_after,
        matched_df.select("_id").distinct().count(),
    ), materialize(unchecked_df, "unchecked", keep=True)


def _extract_email_id(entry: Column) -> Column:
    return Json(entry)["email_id"].string()


def _extract_recipient_ids() -> Column:
    """Return the ``email_id``, or null, of every entry across all responses in a parsed document."""
    emails = transform("values", lambda response: Json(response)["emails"].elements())
    return transform(flatten(array_compact(emails)), _extract_email_id)


def _remove_erased_entries(erased_ids: Column) -> Column:
    """Serialize a parsed document back to JSON text, omitting the entries for ``erased_ids``."""

    def filter_emails_field(name: Column, value: Column) -> Column:
        entries = when(name == "emails", Json(value).elements())
        retained_entries = F.filter(
            entries,
            lambda entry: ~array_contains(
                erased_ids, _extract_email_id(entry)
            ).eqNullSafe(True),
        )
        return coalesce(to_variant_object(retained_entries), value)

    def rewrite_response(value: Column) -> Column:
        return to_json(
            coalesce(
                to_variant_object(
                    transform_values(Json(value).fields(), filter_emails_field)
                ),
                value,
            )
        )

    json_text = array_join(transform("values", rewrite_response), ",\n")
    return when(col("outer_array"), concat(lit("["), json_text, lit("]"))).otherwise(
        json_text
    )
