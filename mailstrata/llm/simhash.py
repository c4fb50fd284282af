"""SimHash near-duplicate detection: fingerprint word shingles, match at anchor points and find connected components."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from mailstrata.llm.corpus import select_representatives, select_documents
from mailstrata.llm.covering import MAX_ANCHOR_ROWS, find_spanning_edges
from mailstrata.llm.stars import find_connected_components
from mailstrata.llm.tasks import Batches, map_batches, iter_text_batches
from mailstrata.operators.joins import large_lookup
from mailstrata.scratch import materialize, scratch_scope

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash of a UTF-8 text: the bits set in over half of its shingles' XXH64 hashes.

    Only A to Z are lower-cased, and words are split on ASCII whitespace only. Repeated shingles count each time.
    A text with fewer than ``shingle_words`` words is a single shingle, and a text with no words hashes to zero.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, HASH_SEED) for shingle in shingles], "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def compute_fingerprints(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for each document; see :func:`compute_simhash`."""
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")
    fingerprint_fn = partial(_fingerprint_batches, shingle_words=shingle_words)
    return map_batches(
        select_documents(docs, id_col, text_col),
        fingerprint_fn,
        "doc_id bigint, fingerprint bigint",
    )


def group_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Text is read once and never
    shuffled.

    Null, empty and blank texts have fingerprint zero, which is matched like any other. Long texts are read in full.
    Duplicate rows are preserved. Rows with a null id are dropped, other columns are ignored, and empty input
    returns no rows.
    """
    fingerprints = materialize(
        compute_fingerprints(docs, id_col, text_col, shingle_words), "fingerprints"
    )
    return group_fingerprints(fingerprints, max_distance)


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_anchor_rows: int = MAX_ANCHOR_ROWS,
) -> DataFrame:
    """Add ``component_id`` to materialized :func:`compute_fingerprints` output, searching distinct fingerprints only."""
    with scratch_scope(fingerprints.sparkSession):
        distinct_df = materialize(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")),
            "distinct-prints",
        )
        star_edges = find_connected_components(
            find_spanning_edges(distinct_df, max_distance, max_anchor_rows)
        )
        component_id = coalesce("parent", "id").alias("component_id")
        labelled_df = distinct_df.join(
            star_edges, col("id") == col("child"), "left"
        ).select("fingerprint", component_id)
        components = materialize(labelled_df, "components", keep=True)
    return large_lookup(fingerprints, components, ["fingerprint"], ["doc_id"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with the smallest id and all its columns, per :func:`group_near_duplicates` group."""
    groups = group_near_duplicates(docs, id_col, text_col, shingle_words, max_distance)
    return select_representatives(
        docs,
        id_col,
        text_col,
        groups.withColumn("kept", col("doc_id") == col("component_id")),
    )


def _fingerprint_batches(batches: Batches, shingle_words: int) -> Batches:
    for batch in iter_text_batches(batches):
        fingerprints = [
            compute_simhash(text, shingle_words)
            for text in batch["text"].cast(pa.large_binary()).to_pylist()
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "fingerprint": pa.array(fingerprints, pa.int64()),
            }
        )
