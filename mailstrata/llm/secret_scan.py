"""Detect and redact secrets: known patterns and high-entropy strings.

A candidate is a long run of characters commonly used in keys. For each character class, a window slides over the
candidate's runs of that class, and its Shannon entropy is updated incrementally from the two counts that change at
each step. Runs with a window that reaches the class's threshold are reported, unless the candidate is allow-listed.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, length
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from mailstrata.llm.corpus import select_documents, unique_column_name, sanitize_text
from mailstrata.llm.tasks import prepare_workers

PLACEHOLDER = "[REDACTED]"

# Patterns reported regardless of entropy: a value assigned to a credential-like name, a cloud access key
# and a long hexadecimal string.
_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_VALUE_LENGTH = 6
_KEY_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{16,}"),
    "hex": re.compile("[0-9a-f]{24,}"),
}

_CANDIDATE_CHARACTERS = "[A-Za-z0-9+/_=-]"


class CharacterClass(NamedTuple):
    """Flags a run of ``characters`` as ``kind`` if any ``window``-length substring reaches ``min_bits`` of entropy."""

    kind: str
    characters: str
    window: int
    min_bits: float


# Narrower classes come first and take precedence. About 98% of random windows reach each threshold.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "[0-9A-Fa-f]", 24, 3.0),
    CharacterClass("entropy_base32", "[0-9A-Z]", 24, 3.6),
    CharacterClass("entropy_base64", "[A-Za-z0-9+/_-]", 24, 3.85),
)

# Known high-entropy false positives. A pattern must match the whole candidate.
ALLOW_LIST = (
    # Words, dates and short numbers joined as in identifiers, file paths and URLs.
    r"(?:[A-Z]?[a-z]{2,}(?![a-z])|[A-Z]{2,}(?![A-Za-z0-9])|[A-Za-z]?[0-9]{1,8}(?![A-Za-z0-9])|[A-Za-z]?[+/_=-])+",
    # UUIDs, documentation examples, and alphabet or digit sequences.
    r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"(?i).*(?:example|placeholder|abcdefgh|01234567).*",
    # Subresource Integrity hashes, and Base64-encoded PNG, JPEG and GIF headers.
    r"(?:sha256-|sha384-|sha512-|iVBORw0KGgo|/9j/|R0lGOD).*",
)


class Span(NamedTuple):
    """A finding as code point offsets, with ``end`` exclusive. The secret itself begins at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int


def iter_window_entropies(text: str, window: int) -> Iterator[float]:
    """Yield the entropy in bits of each sliding window of ``window`` characters, in constant time per step."""
    entropy_terms = [
        count * math.log2(count) if count else 0.0 for count in range(window + 1)
    ]
    counts, total = Counter(), 0.0
    for i, char_in in enumerate(text):
        total += entropy_terms[counts[char_in] + 1] - entropy_terms[counts[char_in]]
        counts[char_in] += 1
        if i >= window - 1:
            yield math.log2(window) - total / window
            char_out = text[i - window + 1]
            total += (
                entropy_terms[counts[char_out] - 1] - entropy_terms[counts[char_out]]
            )
            counts[char_out] -= 1


@dataclass(frozen=True)
class Scanner:
    """A secret scanner with configurable character classes and allow-list. Known patterns bypass the allow-list."""

    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allow_list: tuple[str, ...] = ALLOW_LIST

    @property
    def candidate(self) -> str:
        return f"{_CANDIDATE_CHARACTERS}{{{min((char_class.window for char_class in self.classes), default=1000)},}}"

    def spans(self, text: str) -> list[Span]:
        """Return findings ordered by start, then kind. Entropy spans contained in a single earlier span are skipped."""
        pattern_spans = [
            Span("assign", *match.span(), match.start(2))
            for match in _ASSIGNMENT.finditer(text)
            if len(match[2]) >= _MIN_VALUE_LENGTH
        ]
        for kind, pattern in _KEY_PATTERNS.items():
            pattern_spans += [
                Span(kind, *match.span(), match.start())
                for match in pattern.finditer(text)
            ]
        pattern_span_set = set(pattern_spans)
        spans = []
        max_end = 0
        for span in sorted(
            [*pattern_spans, *self._random_runs(text)], key=lambda span: span.start
        ):
            if span in pattern_span_set or span.end > max_end:
                spans.append(span)
                max_end = max(max_end, span.end)
        return spans

    def redacted(self, text: str, placeholder: str = PLACEHOLDER) -> str:
        """Replace each secret in ``text`` with ``placeholder``, merging overlaps. Assignments keep their key name."""
        parts, cursor = [], 0
        for start, end in sorted(
            (span.value_start, span.end) for span in self.spans(text)
        ):
            if start > cursor or not parts:
                parts += [text[cursor:start], placeholder]
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]

    def _random_runs(self, text: str) -> Iterator[Span]:
        for candidate in re.finditer(self.candidate, text):
            if any(re.fullmatch(pattern, candidate[0]) for pattern in self.allow_list):
                continue
            for kind, characters, window, min_bits in self.classes:
                for run in re.compile(f"{characters}{{{window},}}").finditer(
                    text, *candidate.span()
                ):
                    if (
                        any(
                            bits >= min_bits
                            for bits in iter_window_entropies(run[0], window)
                        )
                        and not run[0].isdigit()
                    ):
                        yield Span(kind, *run.span(), run.start())


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    scanner: Scanner = Scanner(),
) -> DataFrame:
    """Return ``doc_id`` and ``spans``, a list of :class:`Span` findings, for each document, without a shuffle.

    Null and empty texts have no spans, and long texts are scanned in full. Spans with the same start are ordered
    assign, access, hex, then by character class. Duplicate rows are preserved. Rows with a null id are dropped,
    other columns are ignored, and empty input returns no rows.
    """
    prepare_workers(docs.sparkSession)
    spans_type = "array<struct<kind: string, start: int, end: int, value_start: int>>"
    spans = _scan_candidates(col("text"), scanner, scanner.spans, spans_type)
    return select_documents(docs, id_col, text_col).select(
        "doc_id", coalesce(spans, array().cast(spans_type)).alias("spans")
    )


def redact_secrets(
    docs: DataFrame,
    text_col: str = "text",
    length_col: str | None = None,
    scanner: Scanner = Scanner(),
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace the secrets in ``text_col`` with ``placeholder``, keeping all rows and columns of ``docs``.

    Where a text changes, ``length_col`` is set to its new length. Other rows, including null texts, are unchanged.
    """
    prepare_workers(docs.sparkSession)

    def redact_or_none(text: str) -> str | None:
        redacted = scanner.redacted(text, placeholder)
        return None if redacted == text else redacted

    redacted_col = unique_column_name(docs, "redacted")
    updates = {text_col: coalesce(redacted_col, text_col)}
    if length_col:
        updates[length_col] = coalesce(length(redacted_col), length_col)
    scanned_df = docs.withColumn(
        redacted_col,
        _scan_candidates(sanitize_text(text_col), scanner, redact_or_none, "string"),
    )
    return scanned_df.withColumns(updates).drop(redacted_col)


def _scan_candidates(
    text: Column, scanner: Scanner, scan_fn: Callable[[str], object], return_type: str
) -> Column:
    """Apply ``scan_fn`` to texts that match a single-pass regex prefilter, and return null for the rest."""
    prefilter = "|".join(
        [
            f"(?i:{_ASSIGNMENT.pattern})",
            *(regex.pattern for regex in _KEY_PATTERNS.values()),
            scanner.candidate,
        ]
    )
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def scan_batch(batch: pa.Array) -> pa.Array:
        results = [None] * len(batch)
        for i in pc.indices_nonzero(
            pc.match_substring_regex(batch, prefilter)
        ).to_pylist():
            results[i] = scan_fn(batch[i].as_py())
        return pa.array(results, arrow_type)

    return arrow_udf(scan_batch, return_type)(text)
