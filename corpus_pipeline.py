"""Five-stage pipeline that turns raw documents into packed training sequences; part of ``mailstrata.llm``.

    spark-submit corpus_pipeline.py <folder with documents.parquet> <output folder>

``documents`` has the columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``. Each stage is a function
``(spark, docs, sf_dir)`` applied to the previous stage's output, and all but the last preserve the input columns,
including any extra ones. Each result is materialized in shared storage, so losing an executor does not recompute a
stage. Texts are never truncated, and every stage accepts an empty table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from mailstrata.llm.corpus import read_table
from mailstrata.llm.exact_dedup import drop_exact_duplicates
from mailstrata.llm.language import drop_rejected, identify_languages
from mailstrata.llm.language_model import fit_text_model
from mailstrata.llm.queries import pack_documents
from mailstrata.llm.secret_scan import redact_secrets
from mailstrata.llm.simhash import drop_near_duplicates
from mailstrata.scratch import materialize, scratch_scope
from mailstrata.session import get_session


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a model on the corpus's language labels and keep the documents identified as one of those languages.

    Drops rows without an id and rows whose text is null, empty or has no letters. A null label or source only
    provides less evidence, and duplicate rows share a prediction. If no text is labeled, the model has no
    languages and all rows are kept.
    """
    model = fit_text_model(docs)
    if not model.languages:
        return docs
    return drop_rejected(
        docs, identify_languages(docs, model, declared="lang", address="source")
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping one row with the lowest id. Null counts as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per SimHash cluster. Null and blank texts form a single cluster."""
    return drop_near_duplicates(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. No rows are dropped, and rows without secrets are unchanged."""
    return redact_secrets(docs, length_col="n_chars")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows with an id, returning one row per segment. Null or empty text yields only EOS."""
    return pack_documents(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``. Only the last stage's table is left behind."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (final_name, final_stage) = STAGES
    with scratch_scope(spark):
        for name, stage in cleaning_stages:
            with scratch_scope(spark):
                docs = materialize(stage(spark, docs, sf_dir), name, keep=True)
        return materialize(final_stage(spark, docs, sf_dir), final_name, keep=True)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate, redact and pack a corpus."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(get_session(), arguments.tables).write.parquet(arguments.output)
