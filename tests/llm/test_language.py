"""Tests for language identification from text, declared language and URL. All text is synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from mailstrata.llm import queries
from mailstrata.llm.language import (
    drop_rejected,
    identify_languages,
    extract_declared_language,
    extract_visible_text,
)
from mailstrata.llm.language_model import fit_text_model
from tests.llm.support import as_tuples, documents, edge_case_documents, generate_text

SYLLABLES = {
    "en": "th er ing ou wh ly mo",
    "de": "sch ung keit zu ä ich mo",
    "fr": "eau que é oi aux ç mo",
}
# A word shared by all three languages.
AMBIGUOUS = "mo"


@pytest.fixture(scope="module")
def model(spark):
    labels = ["en-GB", "DE", "fr_FR", None, "not a tag"] * 20
    rows = [
        (n, generate_text(n, 200, SYLLABLES.get((tag or "")[:2].lower(), "kx qz")), tag)
        for n, tag in enumerate(labels)
    ]
    return fit_text_model(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")
    )


@pytest.fixture(scope="module")
def verdicts(spark, model):
    urls = {
        "en": "https://news.example.com/",
        "de": "http://zeitung.example.de",
        "fr": "//user@fr.blogs.co.uk:80/a",
    }
    rows = [
        (None, generate_text(n, 50, SYLLABLES[lang]), lang, url)
        for lang, url in urls.items()
        for n in range(30)
    ]
    rows += [
        ("declared", AMBIGUOUS, "de-AT", None),
        ("host", AMBIGUOUS, None, "HTTPS://FR.blogs.co.uk./b"),
        ("domain", AMBIGUOUS, None, "https://other.blogs.co.uk"),
        ("suffix", AMBIGUOUS, None, "https://unknown.de"),
        ("alone", AMBIGUOUS, None, "https://unknown.org"),
        ("misdeclared", generate_text(99, 50, SYLLABLES["en"]), "de", urls["de"]),
        ("unknown script", "совсем другой язык и другие буквы", "en", urls["en"]),
        ("no letters", "12345 !!! 😀", "en", urls["en"]),
    ]
    rows_with_ids = [(doc_id, *row[1:]) for doc_id, row in enumerate(rows)]
    docs_df = spark.createDataFrame(
        rows_with_ids, "doc_id long, text string, claim string, url string"
    )
    predictions = identify_languages(
        docs_df, model, declared="claim", address="url"
    ).collect()
    return {rows[row.doc_id][0]: row for row in predictions}


def test_labels_are_normalized_to_language_codes(model):
    assert model.hypotheses == ("de", "en", "fr", "und")


def test_declared_language_or_url_disambiguates_short_text(verdicts):
    cases = {"declared": "de", "host": "fr", "domain": "fr", "suffix": "de"}
    assert {case: verdicts[case].lang for case in cases} == cases
    assert all(
        verdicts[case].confidence > 0.8 and verdicts[case].accepted for case in cases
    )
    assert verdicts["alone"].confidence < 0.5 and not verdicts["alone"].accepted


def test_long_text_overrides_declared_language_and_url(verdicts):
    assert (verdicts["misdeclared"].lang, verdicts["misdeclared"].accepted) == (
        "en",
        True,
    )


@pytest.mark.parametrize("case", ["unknown script", "no letters"])
def test_unknown_language_is_rejected(verdicts, case):
    assert (verdicts[case].lang, verdicts[case].accepted) == ("und", False)


def test_identifies_and_filters_edge_case_documents(spark, model):
    rows = [row for row in edge_case_documents() if row[0] in (1, 2, 3, 7, None)]
    rows += [
        (50, generate_text(1, 200_000, SYLLABLES["fr"])),
        *[(51, generate_text(2, 30, SYLLABLES["de"]))] * 2,
    ]
    docs_df = documents(spark, rows)
    predictions_df = identify_languages(docs_df, model)
    expected = [
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (7, "und"),
        (50, "fr"),
        (51, "de"),
        (51, "de"),
    ]
    assert sorted(as_tuples(predictions_df, "doc_id", "lang")) == expected
    accepted_df = drop_rejected(docs_df, predictions_df, languages={"de"})
    assert accepted_df.columns == docs_df.columns and as_tuples(
        accepted_df, "doc_id"
    ) == [(51,), (51,)]


def test_empty_input_fits_no_languages_and_returns_no_rows(spark):
    docs_df = documents(spark, []).withColumn("lang", lit("en"))
    model = fit_text_model(docs_df)
    assert model.languages == () and identify_languages(docs_df, model).collect() == []


def test_extracts_declared_language_and_visible_text_from_html(spark):
    pages = {
        '<HTML class=x LANG="pt-BR"><script>a="</p>"</script><p>um &amp; dois<!-- x -->': (
            "pt-BR",
            "um dois",
        ),
        "<html><meta content='nl' http-equiv=Content-Language><nav>menu</nav>een<style>p{}": (
            "nl",
            "een",
        ),
        '<html data-lang="xx"><p lang="fr">1 < 2</p>': (None, "1 < 2"),
    }
    pages_df = spark.createDataFrame([(html,) for html in pages], "html string")
    extracted = pages_df.select(
        "html", extract_declared_language("html"), extract_visible_text("html")
    ).collect()
    assert {
        html: (language, " ".join(text.split())) for html, language, text in extracted
    } == pages


def test_identifies_held_out_documents_from_text_only(spark, samples):
    docs_df = spark.read.parquet(str(samples / "sf0.01/documents.parquet"))
    held_out_df = docs_df.filter("doc_id % 2 = 1")
    predictions_df = identify_languages(
        held_out_df,
        fit_text_model(docs_df.filter("doc_id % 2 = 0"), rows_per_language=40),
    )
    labels = dict(as_tuples(held_out_df, "doc_id", "lang"))
    assert sum(
        row.accepted and row.lang == labels[row.doc_id]
        for row in predictions_df.collect()
    ) >= 0.97 * len(labels)


def test_job_classifies_every_document_and_page(spark, samples):
    data_dir = str(samples / "sf0.001")
    predictions = queries.identified_languages(spark, data_dir).collect()
    declared = dict(
        spark.read.parquet(f"{data_dir}/pages.parquet")
        .select("page_id", extract_declared_language("html"))
        .collect()
    )
    page_languages = {
        row.page_id: row.lang for row in predictions if row.doc_id is None
    }
    assert (
        len(predictions)
        == len(declared) + spark.read.parquet(f"{data_dir}/documents.parquet").count()
    )
    assert len(page_languages.items() & declared.items()) >= 0.95 * len(declared)
