"""Tests that each pipeline stage handles known dirty documents and preserves clean ones."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, length, lit, when

import corpus_pipeline
from mailstrata.llm.queries import WORD_TOKENIZER
from tests.llm.support import documents, reference_token_ids, generate_text

STAGES = dict(corpus_pipeline.STAGES)
CLEAN_DOCUMENTS = {doc_id: generate_text(doc_id, 300) for doc_id in range(10)} | {
    10: generate_text(10, 30_000)
}
# The password is a fake test value.
DIRTY_DOCUMENTS = {
    20: "4815 1623 42 !!!",
    21: CLEAN_DOCUMENTS[1].replace(" ", "  "),
    22: CLEAN_DOCUMENTS[10] + " and one more line",
    23: f'{generate_text(23, 100)} password: "hunter22" {generate_text(24, 100)}',
    24: None,
    25: "",
}
ROWS = [
    *CLEAN_DOCUMENTS.items(),
    *DIRTY_DOCUMENTS.items(),
    (0, CLEAN_DOCUMENTS[0]),
    (None, generate_text(30, 50)),
]
ALL_IDS = [*CLEAN_DOCUMENTS, *DIRTY_DOCUMENTS]


def create_corpus_df(spark, rows):
    has_metadata = col("doc_id") != 2
    columns = {
        "lang": when(has_metadata, "en"),
        "source": when(has_metadata, "web"),
        "n_chars": length("text").cast("long"),
    }
    return documents(spark, rows).withColumns(columns)


@pytest.mark.parametrize(
    "stage, gone, more",
    [
        ("language_id", {20, 24, 25}, [0]),
        ("exact_dedup", {21, 25}, []),
        ("near_dedup", {21, 22, 25}, []),
        ("secret_scan", set(), [0, None]),
    ],
)
def test_cleaning_stage_drops_expected_rows_and_preserves_schema(
    spark, stage, gone, more
):
    docs_df = create_corpus_df(spark, ROWS)
    cleaned_df = STAGES[stage](spark, docs_df, "")
    assert cleaned_df.dtypes == docs_df.dtypes
    expected = [doc_id for doc_id in ALL_IDS if doc_id not in gone] + more
    assert sorted((row.doc_id for row in cleaned_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_language_id_keeps_all_rows_of_unlabelled_corpus(spark):
    docs_df = create_corpus_df(spark, ROWS).withColumn("lang", lit(None).cast("string"))
    assert STAGES["language_id"](spark, docs_df, "").count() == len(ROWS)


def test_packing_handles_edge_case_documents(spark):
    pieces = STAGES["packing"](spark, create_corpus_df(spark, ROWS), "").collect()
    assert sorted(piece.doc_id for piece in pieces if piece.start == 0) == [0, *ALL_IDS]
    assert [piece.length for piece in pieces if piece.doc_id in (24, 25)] == [1, 1]


@pytest.mark.parametrize("rows", [ROWS, []], ids=["planted", "empty"])
def test_end_to_end_run_packs_cleaned_documents(spark, tmp_path, rows):
    create_corpus_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    packed = {}
    for piece in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()):
        packed.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.token_ids, "<u4").tolist()
        )
    expected_docs = (
        CLEAN_DOCUMENTS | {23: DIRTY_DOCUMENTS[23].replace("hunter22", "[REDACTED]")}
        if rows
        else {}
    )
    assert packed == {
        doc_id: [*reference_token_ids(WORD_TOKENIZER, text), 1]
        for doc_id, text in expected_docs.items()
    }
