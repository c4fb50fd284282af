"""Tests that winnowing-based deduplication removes exactly the runs of lines that occurred earlier."""

from __future__ import annotations

import random

import pytest

from mailstrata.llm import queries
from mailstrata.llm.line_dedup import remove_repeated_runs, winnow
from tests.llm.support import (
    documents,
    get_valid_documents,
    edge_case_documents,
    generate_text,
    has_same_rows,
)


def brute_force(rows, min_lines, min_words):
    """Deduplicate by checking every run of up to ``2 * min_lines`` lines; these also cover any longer repeat."""

    def iter_runs(text):
        lines = [
            (line_no, line.strip())
            for line_no, line in enumerate(text.encode().split(b"\n"))
            if line.strip()
        ]
        for start in range(len(lines)):
            for stop in range(start + 1, min(start + 2 * min_lines, len(lines)) + 1):
                line_numbers, run = zip(*lines[start:stop])
                if len(run) >= min_lines or len(b" ".join(run).split()) >= min_words:
                    yield run, line_numbers[0], line_numbers[-1]

    first_seen, result = {}, []
    for doc_id, text in sorted(get_valid_documents(rows)):
        removed = set()
        for run, first, last in iter_runs(text):
            if first_seen.setdefault(run, (doc_id, first)) < (doc_id, first):
                removed.update(range(first, last + 1))
        lines = text.split("\n")
        non_blank = [
            line_no for line_no, line in enumerate(lines) if line.encode().strip()
        ]
        for prev_line_no, next_line_no in zip(non_blank, non_blank[1:]):
            removed.update(
                range(prev_line_no, next_line_no)
                if {prev_line_no, next_line_no} <= removed
                else ()
            )
        deduplicated_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        result.append((doc_id, deduplicated_text, len(lines), len(removed)))
    return result


@pytest.mark.parametrize("min_lines, min_words", [(3, 30), (5, 9), (1, 1)])
def test_repetitive_documents_match_brute_force(spark, min_lines, min_words):
    rng = random.Random(min_lines)
    line_pool = [
        "Home",
        "Home",
        " Home\r",
        "",
        "a b",
        "c d e f",
        "g h i j k l",
        generate_text(1, 35).replace("\n", " "),
        "z",
    ]
    rows = [
        (200 + i, "\n".join(rng.choices(line_pool, k=rng.randint(1, 14))))
        for i in range(150)
    ]
    rows += edge_case_documents()
    deduplicated_df = remove_repeated_runs(
        documents(spark, rows), min_lines=min_lines, min_words=min_words
    )
    assert has_same_rows(
        deduplicated_df.drop("removed_runs"), brute_force(rows, min_lines, min_words)
    )


def test_removes_entire_repeated_run_and_keeps_first_occurrence(spark):
    passage = "\n".join(f"line {i}" for i in range(9))
    rows = [
        (1, "line 4"),
        (2, f"first\n{passage}"),
        (3, f"own\n{passage}\nend\nline 0\nline 1\n\nline 2"),
    ]
    deduplicated = {
        row.doc_id: row
        for row in remove_repeated_runs(documents(spark, rows)).collect()
    }
    assert [deduplicated[doc_id].text for doc_id in (1, 2, 3)] == [
        rows[0][1],
        rows[1][1],
        "own\nend",
    ]
    assert list(map(tuple, deduplicated[3].removed_runs)) == [(1, 9), (11, 14)]


def test_winnowing_has_expected_fingerprint_density():
    text = "\n".join(map(str, range(4000))).encode()
    assert len(winnow(text, min_lines=9, min_words=100)) == pytest.approx(
        4000 * 2 / 10, rel=0.1
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_runs(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, samples):
    data_dir = str(samples / "sf0.01")
    rows = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert has_same_rows(
        queries.deduplicated_lines(spark, data_dir).drop("removed_runs"),
        brute_force(rows, 3, 30),
    )
