"""Tests for pattern-based and entropy-based secret detection. All keys and passwords are fake."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from mailstrata.llm import queries
from mailstrata.llm.secret_scan import (
    Scanner,
    find_secrets,
    redact_secrets,
    iter_window_entropies,
)
from tests.llm.support import (
    documents,
    get_valid_documents,
    edge_case_documents,
    get_executed_plan,
    generate_text,
    has_same_rows,
)

# These credentials are fake test values.
RANDOM_KEY = "q7Zp0Kx+T2vLw9Rb/4NcYe1HsUa8MfJd"
FRAGMENTS = [
    *"= :\"'\né😀ſK",
    "token",
    "API_key",
    "paSSwd",
    "secret",
    "AKIA",
    "0123abcd4567",
    "QZ19XW28",
    "x",
]
LEAKS = [
    (40, f'😀 PASSWORD = "hunter22" {RANDOM_KEY}'),
    (41, "AKIA" + "QZ19XW28" * 2),
    (42, "x" + "0a" * 12),
]


def find_known_patterns(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@given(st.text("abcdeXY12", max_size=40), st.integers(1, 12))
def test_sliding_window_entropy_matches_direct_computation(text, window_size):
    window_counts = (
        Counter(text[start : start + window_size]).values()
        for start in range(len(text) - window_size + 1)
    )
    expected = [
        -sum(count / window_size * math.log2(count / window_size) for count in counts)
        for counts in window_counts
    ]
    assert list(iter_window_entropies(text, window_size)) == pytest.approx(
        expected, abs=1e-9
    )


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_known_patterns_are_always_reported(text):
    spans = Scanner().spans(text)
    assert [
        span[:3] for span in spans if not span.kind.startswith("entropy")
    ] == find_known_patterns(text)


@pytest.mark.parametrize(
    "alphabet",
    ["0123456789ABCDEF", string.ascii_uppercase + "234567", string.printable[:62]],
)
def test_detects_random_keys_for_each_alphabet(alphabet):
    rng = random.Random(0)
    keys = ["".join(rng.choices(alphabet, k=40)) for _ in range(300)]
    assert sum(
        Scanner().redacted(f"use {key}.") == "use [REDACTED]." for key in keys
    ) >= 0.97 * len(keys)


@pytest.mark.parametrize(
    "text",
    [
        generate_text(3, 2000),
        "Donaudampfschifffahrtsgesellschaftskapitaenswitwe",
        "AbstractSingletonProxyFactoryBeanWithQuickJump",
        "https://example.org/blog/2024/05/why-quick-brown-foxes-jump-over-lazy-dogs",
        "3f2b8c1e-9d47-4a65-b0c3-7e1f5a9d2c48",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ abcdefghijklmnopqrstuvwxyz0123456789",
        "A" * 50_000 + "1a" + "ab-" * 20_000 + "X",
    ],
    ids=lambda text: text[:12],
)
def test_clean_text_has_no_false_positives(text):
    assert Scanner().spans(text) == []


def test_allow_list_suppresses_entropy_findings_but_not_known_patterns():
    text = f"{RANDOM_KEY} token={RANDOM_KEY}"
    assert [span.kind for span in Scanner().spans(text)] == ["entropy_base64", "assign"]
    assert [span.kind for span in Scanner(allow_list=(".*q7Zp.*",)).spans(text)] == [
        "assign"
    ]


def test_edge_case_documents_are_fully_scanned_without_shuffle(spark, tmp_path):
    rows = [
        *edge_case_documents(),
        *LEAKS,
        (43, f"{generate_text(9, 30_000)} {RANDOM_KEY}"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "docs"))
    findings_df = find_secrets(spark.read.parquet(str(tmp_path / "docs")))
    spans = sorted(
        (row.doc_id, [tuple(span) for span in row.spans])
        for row in findings_df.collect()
    )
    assert spans == sorted(
        (doc_id, Scanner().spans(text)) for doc_id, text in get_valid_documents(rows)
    )
    assert [doc_id for doc_id, doc_spans in spans if doc_spans] == [40, 41, 42, 43]
    assert dict(spans)[40][0] == ("assign", 2, 22, 14)
    assert "Exchange" not in get_executed_plan(findings_df)


def test_redaction_changes_only_secrets_and_length_column(spark):
    rows = [
        (doc_id, text, -1, "extra")
        for doc_id, text in [*LEAKS, (1, None), (None, "clean"), (2, "")]
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, n_chars long, redacted string"
    )
    expected_texts = {
        40: '😀 PASSWORD = "[REDACTED]" [REDACTED]',
        41: "[REDACTED]",
        42: "x[REDACTED]",
    }
    redacted_df = redact_secrets(docs_df, length_col="n_chars")
    assert redacted_df.dtypes == docs_df.dtypes
    assert has_same_rows(
        redacted_df,
        [(doc_id, text, len(text), "extra") for doc_id, text in expected_texts.items()]
        + rows[3:],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(documents(spark, [])).collect() == []


def test_job_reports_counts_and_digest_of_known_patterns(spark, samples):
    expected = []
    for row in pq.read_table(samples / "sf0.01/documents.parquet").to_pylist():
        spans = find_known_patterns(row["text"])
        counts = Counter(kind for kind, *_ in spans)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        digest = sha256(serialized_spans.encode()).hexdigest()
        expected.append(
            (row["doc_id"], counts["assign"], counts["access"], counts["hex"], digest)
        )
    findings_df = queries.secret_findings(spark, str(samples / "sf0.01"))
    assert any(row[1] for row in expected) and has_same_rows(
        findings_df.drop("spans"), expected
    )
