"""Corpus-wide deduplication of repeated runs of lines using winnowing (Schleimer et al., 2003).

A window is a minimal run of lines that is long enough to count as a duplicate. The line with the minimum hash in
each window is selected as a fingerprint. The selection depends only on the window, so two copies of a long enough
run are guaranteed to share a fingerprint. Positions are joined on their fingerprints, and each match is extended
in both directions by comparing the digests of the windows that selected it. Together, the overlapping extensions
cover the whole run.

Matches are compared with the earliest position, found by aggregation, so very common lines cause no join explosion.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from functools import partial
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    flatten,
    forall,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from mailstrata.llm.corpus import split_by_id, select_documents
from mailstrata.llm.tasks import Batches, map_batches, iter_text_batches
from mailstrata.operators.joins import large_lookup
from mailstrata.scratch import materialize, scratch_scope
from mailstrata.sources.tables import union_all

MIN_LINES = 3
MIN_WORDS = 30

# The text hash distinguishes rows that share an id.
_ROW_KEY = ["doc_id", "text_hash"]
_EXTENSION_TYPE = pa.struct(
    [("digest", pa.int64()), ("first", pa.int32()), ("last", pa.int32())]
)
_POSITION_TYPE = pa.struct(
    [(name, pa.int64()) for name in (*_ROW_KEY, "fingerprint")]
    + [("extensions", pa.list_(_EXTENSION_TYPE))]
)


def winnow(
    text: bytes, min_lines: int, min_words: int
) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Return each selected line's hash with the ``(digest, first line, last line)`` of every window that selected it.

    Windows are built forwards and backwards from every line, so they cover each qualifying run end to end.
    """
    stripped = [line.strip() for line in text.split(b"\n")]
    line_numbers = [number for number, line in enumerate(stripped) if line]
    lines = [stripped[number] for number in line_numbers]
    hashes = [xxhash.xxh64_intdigest(line) - 2**63 for line in lines]
    word_offsets = [0, *accumulate(len(line.split()) for line in lines)]

    windows = set()
    for boundary, n_words in enumerate(word_offsets):
        windows.add(
            (
                boundary,
                min(
                    boundary + min_lines, bisect_left(word_offsets, n_words + min_words)
                ),
            )
        )
        windows.add(
            (
                max(
                    boundary - min_lines,
                    bisect_right(word_offsets, n_words - min_words) - 1,
                ),
                boundary,
            )
        )
    extensions_by_line = defaultdict(list)
    for start, stop in sorted(windows):
        if start >= 0 and stop <= len(lines):
            rightmost_min = min(reversed(range(start, stop)), key=hashes.__getitem__)
            digest = xxhash.xxh3_64_intdigest(b"\n".join(lines[start:stop])) - 2**63
            extensions_by_line[rightmost_min].append(
                (digest, line_numbers[start], line_numbers[stop - 1])
            )
    return [
        (hashes[line], extensions) for line, extensions in extensions_by_line.items()
    ]


def remove_repeated_runs(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_lines: int = MIN_LINES,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Remove runs of lines that already occurred earlier in the corpus.

    Returns ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed`` and ``removed_runs`` per document.

    A line is removed if it is in a run of at least ``min_lines`` lines, or at least ``min_words`` words, that also
    starts earlier in the corpus, ordered by id and then line number. Lines are compared after trimming ASCII
    whitespace. Blank lines are skipped, and removed only if they fall between two removed lines. Runs are
    reported as zero-based ``(first, last)`` line numbers.

    Null and empty texts are returned as empty strings, and long texts are read in full. Rows that share an id are
    each returned, and a run at the same line in both does not count as earlier in either. Rows with a null id and
    extra columns are ignored, and empty input returns no rows.
    """
    if min(min_lines, min_words) < 1:
        raise ValueError("A run has at least one line and one word.")
    rows = select_documents(docs, id_col, text_col).withColumn(
        "text_hash", xxhash64("text")
    )
    with scratch_scope(docs.sparkSession):
        winnow_fn = partial(_winnow_batches, min_lines=min_lines, min_words=min_words)
        positions = materialize(
            map_batches(rows, winnow_fn, from_arrow_schema(pa.schema(_POSITION_TYPE))),
            "positions",
        )
        windows = (
            _find_duplicate_windows(positions)
            .groupBy(*_ROW_KEY)
            .agg(collect_set(struct("first", "last")).alias("found"))
        )
        covered_lines = flatten(
            transform("found", lambda window: sequence(window["first"], window["last"]))
        )
        removed_lines = sort_array(array_distinct(covered_lines)).alias("removed")
        removals = materialize(
            windows.select(*_ROW_KEY, removed_lines), "removals", keep=True
        )

    affected, unaffected = split_by_id(rows, "doc_id", removals)
    annotated = union_all(
        [affected.join(removals.hint("merge"), _ROW_KEY, "left"), unaffected]
    ).withColumns(
        {
            "lines": split("text", "\n"),
            "removed": coalesce("removed", array().cast("array<int>")),
        }
    )
    lines = col("lines")
    removed_lines = col("removed")
    retained_lines = array_except(sequence(lit(0), size(lines) - 1), removed_lines)
    return annotated.withColumn(
        "removed", _fill_blank_gaps(removed_lines, lines)
    ).select(
        "doc_id",
        concat_ws("\n", transform(retained_lines, lambda number: lines[number])).alias(
            "text"
        ),
        size(lines).cast("long").alias("n_lines"),
        size(removed_lines).cast("long").alias("n_removed"),
        _group_consecutive(removed_lines).alias("removed_runs"),
    )


def _find_duplicate_windows(positions: DataFrame) -> DataFrame:
    """Return the windows whose fingerprint and digest both match those at an earlier position."""
    shared_fingerprints = (
        positions.groupBy("fingerprint")
        .count()
        .where(col("count") > 1)
        .select("fingerprint")
    )
    salt_cols = [*_ROW_KEY, "extensions"]
    joined = large_lookup(
        positions,
        materialize(shared_fingerprints, "shared-fingerprints"),
        ["fingerprint"],
        salt_cols,
    )
    matches = materialize(
        joined.select(*_ROW_KEY, "fingerprint", inline("extensions")), "matches"
    )

    join_keys = ["fingerprint", "digest"]
    position = struct("doc_id", "first")
    duplicates = (
        matches.groupBy(*join_keys)
        .agg(F.min(position).alias("earliest"), count("*").alias("n"))
        .where(col("n") > 1)
    )
    return large_lookup(matches, duplicates, join_keys, ["doc_id", "first"]).where(
        position > col("earliest")
    )


def _fill_blank_gaps(line_numbers: Column, lines: Column) -> Column:
    """Fill the gaps in ascending ``line_numbers`` that contain only blank lines."""

    def fill_gap(number: Column, index: Column) -> Column:
        next_number = coalesce(get(line_numbers, index + 1), number + 1)
        is_blank = forall(
            F.slice(lines, number + 2, next_number - number - 1),
            lambda line: ~line.rlike(r"\S"),
        )
        return sequence(number, when(is_blank, next_number - 1).otherwise(number))

    return flatten(transform(line_numbers, fill_gap))


def _group_consecutive(numbers: Column) -> Column:
    """Group ascending numbers into ``(first, last)`` ranges of consecutive values."""
    run_starts = array_except(numbers, transform(numbers, lambda number: number + 1))
    run_ends = array_except(numbers, transform(numbers, lambda number: number - 1))
    return zip_with(
        run_starts,
        run_ends,
        lambda first, last: struct(first.alias("first"), last.alias("last")),
    )


def _winnow_batches(batches: Batches, min_lines: int, min_words: int) -> Batches:
    for batch in iter_text_batches(batches):
        columns = (
            batch["doc_id"],
            batch["text_hash"],
            batch["text"].cast(pa.large_binary()),
        )
        positions = [
            (doc_id, text_hash, *position)
            for doc_id, text_hash, text in zip(
                *(column.to_pylist() for column in columns)
            )
            for position in winnow(text, min_lines, min_words)
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(positions, _POSITION_TYPE))
