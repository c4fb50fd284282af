"""The document schema shared by all text operators, and helpers for filtering a table by their results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    pmod,
    shiftright,
    xxhash64,
)

from mailstrata.scratch import materialize

# Size of the id bitmap filter in 64-bit words, which also caps the number of rows broadcast.
FILTER_WORDS = 1 << 21


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def sanitize_text(column: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def select_documents(
    docs: DataFrame, id_col: str, text_col: Column | str, **more: Column
) -> DataFrame:
    """Select ``doc_id``, ``text`` and the extra columns in ``more`` from rows with a non-null id.

    Rows with a null id are dropped because results cannot reference them. All other columns are dropped too,
    so their names cannot collide with an operator's internal columns.
    """
    valid_docs = docs.filter(col(id_col).isNotNull())
    extra_cols = [column.alias(name) for name, column in more.items()]
    return valid_docs.select(
        col(id_col).cast("long").alias("doc_id"),
        sanitize_text(text_col).alias("text"),
        *extra_cols,
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def split_by_id(
    docs: DataFrame, id_col: str, ids_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into candidates that may match a ``doc_id`` in ``ids_df`` and definite non-matches.

    The ids are hashed into a fixed-size bitmap (a single-hash Bloom filter), so only the candidates need shuffling
    for an exact join. False positives grow with the number of ids; in the worst case every document is a candidate.
    """
    word_col = unique_column_name(docs, "filter_word")
    bits_col = unique_column_name(docs, "filter_bits")

    def get_bit_position(col_name: str) -> tuple[Column, Column]:
        id_hash = xxhash64(col(col_name).cast("long"))
        return pmod(shiftright(id_hash, 6), lit(FILTER_WORDS)), id_hash.bitwiseAND(
            63
        ).cast("int")

    build_word, build_bit = get_bit_position("doc_id")
    mask = call_function("shiftleft", lit(1).cast("long"), build_bit)
    bitmap = broadcast(
        ids_df.groupBy(build_word.alias(word_col)).agg(bit_or(mask).alias(bits_col))
    )
    probe_word, probe_bit = get_bit_position(id_col)
    is_set = (probe_word == col(word_col)) & (bit_get(bits_col, probe_bit) == 1)
    valid_docs = docs.filter(col(id_col).isNotNull())
    return valid_docs.join(bitmap, is_set, "semi"), valid_docs.join(
        bitmap, is_set, "anti"
    )


def exclude_ids(docs: DataFrame, id_col: str, ids_df: DataFrame) -> DataFrame:
    """Return the documents whose id does not match any ``doc_id`` in ``ids_df``."""
    ids_df = materialize(ids_df.select("doc_id"), "dropped")
    candidates, unmatched = split_by_id(docs, id_col, ids_df)
    return unmatched.union(_anti_join_ids(candidates, id_col, ids_df))


def select_representatives(
    docs: DataFrame, id_col: str, text_col: str, keep_flags: DataFrame
) -> DataFrame:
    """Return the documents whose ``doc_id`` has a ``kept`` row in ``keep_flags``, deduplicated by id and text."""
    by_id = keep_flags.groupBy("doc_id").agg(
        bool_or("kept").alias("kept"), count("*").alias("n_rows")
    )
    affected = materialize(by_id.filter("NOT kept OR n_rows > 1"), "affected")
    candidates, unmatched = split_by_id(docs, id_col, affected)
    return unmatched.union(
        _anti_join_ids(candidates, id_col, affected.filter("NOT kept")).dropDuplicates(
            [id_col, text_col]
        )
    )


def _anti_join_ids(docs: DataFrame, id_col: str, ids_df: DataFrame) -> DataFrame:
    join_key = unique_column_name(docs, "listed_id")
    return docs.join(
        ids_df.select(col("doc_id").alias(join_key)).hint("merge"),
        col(id_col) == col(join_key),
        "anti",
    )
