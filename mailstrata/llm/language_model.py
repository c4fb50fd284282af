"""Naive Bayes language classifier over hashed byte trigrams, trained on labelled documents."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    map_from_arrays,
    pmod,
    regexp_extract,
    trim,
    when,
    xxhash64,
)

from mailstrata.llm.arrays import strings_to_buffers
from mailstrata.llm.corpus import select_documents
from mailstrata.llm.tasks import Batches, map_batches, iter_text_batches

UNDETERMINED = "und"
ROWS_PER_LANGUAGE = 5_000
# A model takes 256 kB per language and is sent to every task.
MAX_LANGUAGES = 400
BATCH_BYTES = 1 << 19

_BUCKET_BITS = 16
_N_BUCKETS = 1 << _BUCKET_BITS
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)
# The fraction of a text's trigrams that may come from names, quotations or noise rather than its language.
_NOISE = 0.05
# Lowercases ASCII letters, preserves non-ASCII bytes and maps everything else to a space.
_CASE_FOLD_TABLE = bytes(
    byte | 0x20 if bytes([byte]).isalpha() else byte if byte > 0x7F else 0x20
    for byte in range(256)
)


@dataclass(frozen=True, eq=False)
class TextModel:
    """Per-language log-likelihood ratios of each trigram bucket against a uniform distribution.

    The uniform distribution models an extra hypothesis, ``und``: an unseen language or non-linguistic text.
    """

    languages: tuple[str, ...]
    weights: np.ndarray

    @property
    def hypotheses(self) -> tuple[str, ...]:
        return (*self.languages, UNDETERMINED)

    def likelihoods(self, batch: pa.Array) -> np.ndarray:
        """Return a (texts, hypotheses) likelihood matrix. Each row sums to 1, or is all 0 for text with no letters."""
        buckets, offsets = _hash_trigrams(batch)
        scores = np.zeros((len(batch), len(self.hypotheses)))
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        for language, weights in enumerate(self.weights):
            # Each byte appears in three trigrams, so divide by 3 to count its evidence once.
            scores[nonempty_rows, language] = (
                np.add.reduceat(weights.take(buckets), offsets[nonempty_rows]) / 3
            )
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        has_letter = pc.match_substring_regex(batch, r"\pL").to_numpy(
            zero_copy_only=False
        )
        return odds / odds.sum(axis=1, keepdims=True) * has_letter[:, None]


def parse_language_code(tag: Column | str) -> Column:
    """Return the lowercase primary subtag of a language tag, such as ``en`` for ``en-GB``, or null if there is none."""
    code = regexp_extract(lower(trim(tag)), "^([a-z]{2,3})(?:[-_]|$)", 1)
    return when(~code.isin("", UNDETERMINED), code)


def fit_text_model(
    docs: DataFrame,
    label_col: str = "lang",
    id_col: str = "doc_id",
    text_col: str = "text",
    rows_per_language: int = ROWS_PER_LANGUAGE,
) -> TextModel:
    """Train a model on about ``rows_per_language`` rows per language in ``label_col``, sampled by a hash of the id.

    Rows without a valid label are skipped. If no labelled rows remain, the model has no languages.
    """
    labelled = select_documents(
        docs, id_col, text_col, language=parse_language_code(label_col)
    ).filter(col("language").isNotNull())
    row_counts = dict(labelled.groupBy("language").count().collect())
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"{label_col} names {len(row_counts)} languages; a model holds at most {MAX_LANGUAGES}."
        )
    row_count = map_from_arrays(lit(["", *row_counts]), lit([1, *row_counts.values()]))[
        col("language")
    ]
    sample = labelled.filter(
        pmod(xxhash64("doc_id"), row_count) < rows_per_language
    ).select("language", "text")
    partial_counts = map_batches(
        sample, _count_trigrams, "language string, bucket bigint, n bigint"
    )
    totals = (
        partial_counts.groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )

    languages, language_indices = np.unique(
        totals["language"].to_numpy(), return_inverse=True
    )
    counts = np.zeros((len(languages), _N_BUCKETS))
    counts[language_indices, totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    # Witten-Bell smoothing: languages with less training text reserve more probability for unseen trigrams.
    n_seen = counts.sum(axis=1, keepdims=True)
    n_distinct = np.count_nonzero(counts, axis=1, keepdims=True)
    unseen_prob = np.maximum(n_distinct / (n_seen + n_distinct), _NOISE)
    weights = np.log((1 - unseen_prob) * counts / n_seen * _N_BUCKETS + unseen_prob)
    return TextModel(tuple(languages), weights.astype(np.float32))


def _hash_trigrams(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each word byte, and each text's offset into that array."""
    data, offsets = strings_to_buffers(batch)
    normalized = data.tobytes().translate(_CASE_FOLD_TABLE)
    bounds = offsets.tolist()
    padded = b" ".join(
        [
            b"",
            *(normalized[start:stop] for start, stop in zip(bounds, bounds[1:])),
            b"  ",
        ]
    )
    starts = np.flatnonzero(np.frombuffer(padded, np.uint8)[1:] != 0x20)
    trigrams = np.ndarray(len(padded) - 3, "<u4", padded, strides=1) & 0xFFFFFF
    buckets = trigrams.take(starts) * _GOLDEN_RATIO_32 >> 32 - _BUCKET_BITS
    return buckets.astype(np.intp), starts.searchsorted(
        offsets + np.arange(len(offsets))
    )


def _count_trigrams(batches: Batches) -> Batches:
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(_N_BUCKETS, np.int64))
    for batch in iter_text_batches(batches, BATCH_BYTES):
        for language in batch["language"].unique().to_pylist():
            buckets, _ = _hash_trigrams(
                batch["text"].filter(pc.equal(batch["language"], language))
            )
            counts[language] += np.bincount(buckets, minlength=_N_BUCKETS)
    for language, bucket_counts in counts.items():
        seen = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {
                "language": pa.repeat(language, len(seen)),
                "bucket": seen,
                "n": bucket_counts[seen],
            }
        )
