"""Exact deduplication using a tree merge of sorted digest runs. Runs entirely in the JVM.

Each input partition is a run of ``(digest, witness, minimum id, count)`` entries sorted by digest. At each
level of a binomial tree, the ``fan_in`` runs whose numbers differ only in their last digit are shuffled and
merged into one. Entries with the same digest are combined only if their witnesses (the SHA-256 of the text)
also match. Each run is partitioned across all tasks by digest, so the root has the same parallelism as the
leaves, and a text with billions of duplicates contributes at most ``fan_in`` entries to any merge.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    lower,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
)

from mailstrata.llm.corpus import select_representatives, split_by_id, select_documents
from mailstrata.operators.joins import large_lookup
from mailstrata.scratch import materialize

SignatureFn = Callable[[Column], tuple[Column, Column]]

FAN_IN = 16
_SIGNATURE_COLUMNS = ["digest", "witness"]


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to one space. The pattern skips single spaces, which need no change."""
    return regexp_replace(
        text, r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
    )


def sign(text: Column) -> tuple[Column, Column]:
    """Return the short digest used as the sort key and the SHA-256 witness used to verify digest matches."""
    return xxhash64(text), unhex(sha2(text, 256))


def group_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    fan_in: int = FAN_IN,
    compare_texts: bool = True,
    signer: SignatureFn = sign,
) -> DataFrame:
    """Assign each document to a group of exact duplicates.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalized text's ``text_sha256``.

    Texts are duplicates if they are identical after :func:`normalize_whitespace`, and the smallest id in each
    group is kept. With ``compare_texts``, the texts in each group are also compared byte for byte. If any differ,
    the merge is rerun with the full texts as witnesses, so hash collisions cannot affect the result. This is the
    only step that shuffles text; disable it to rely on SHA-256.

    Null and empty texts match each other, but not whitespace-only texts. Texts are never truncated. Duplicate
    rows are each counted and returned. Rows with a null id and extra columns are ignored, and empty input
    returns no rows.
    """
    if fan_in < 2:
        raise ValueError("A merge takes at least two runs.")
    rows = select_documents(docs, id_col, text_col)
    signatures, groups = _merge_tree(rows, signer, fan_in)
    if compare_texts and not _verify_group_texts(rows, signatures, groups, signer):
        signatures, groups = _merge_tree(
            rows, lambda text: (signer(text)[0], text), fan_in
        )
    keep_id = coalesce("keep_id", "doc_id")
    return large_lookup(
        signatures, groups, _SIGNATURE_COLUMNS, ["doc_id"], "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        lower(F.hex("sha256")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Deduplicate ``docs`` with :func:`group_exact_duplicates`, keeping all columns. Repeated rows appear once."""
    return select_representatives(
        docs, id_col, text_col, group_exact_duplicates(docs, id_col, text_col)
    )


def merge_level(runs: DataFrame, fan_in: int) -> DataFrame:
    """Merge each group of ``fan_in`` adjacent runs into one.

    Taking the minimum of a struct forces a sort aggregate instead of a hash aggregate: each side of the
    shuffle sorts its entries by digest and combines adjacent equal keys in one pass.
    """
    grouped = runs.groupBy(floor(col("run") / fan_in).alias("run"), *_SIGNATURE_COLUMNS)
    min_id = F.min(struct("keep_id"))["keep_id"]
    return grouped.agg(min_id.alias("keep_id"), F.sum("group_size").alias("group_size"))


def _with_signature(rows: DataFrame, signer: SignatureFn) -> DataFrame:
    digest, witness = signer(col("text"))
    return rows.withColumn("text", normalize_whitespace("text")).withColumns(
        {"digest": digest, "witness": witness}
    )


def _merge_tree(
    rows: DataFrame, signer: SignatureFn, fan_in: int
) -> tuple[DataFrame, DataFrame]:
    """Run the tree merge and return the per-document signatures and the groups with more than one row."""
    sha256 = unhex(sha2("text", 256)).alias("sha256")
    entries = _with_signature(rows, signer).select(
        spark_partition_id().alias("run"), "doc_id", *_SIGNATURE_COLUMNS, sha256
    )
    signatures = materialize(entries, "digests")
    runs = merge_level(
        signatures.withColumns({"keep_id": col("doc_id"), "group_size": lit(1)}), fan_in
    )
    max_run_id = (signatures.agg(F.max("run")).first()[0] or 0) // fan_in
    while max_run_id:
        runs = merge_level(runs, fan_in)
        max_run_id = max_run_id // fan_in
    return signatures, materialize(
        runs.filter(col("group_size") > 1).drop("run"), "copies"
    )


def _verify_group_texts(
    rows: DataFrame, signatures: DataFrame, groups: DataFrame, signer: SignatureFn
) -> bool:
    """Check that all texts in each group are equal. Using min and max allows partial aggregation before the shuffle."""
    candidates, _ = split_by_id(
        rows, "doc_id", large_lookup(signatures, groups, _SIGNATURE_COLUMNS, ["doc_id"])
    )
    hashed = _with_signature(candidates, signer)
    return (
        hashed.groupBy(*_SIGNATURE_COLUMNS)
        .agg((F.min("text") != F.max("text")).alias("differ"))
        .filter("differ")
        .isEmpty()
    )
