"""Language identification by Bayesian fusion of the text, the declared language and the source address.

The posterior of a language is the product of three terms:

- the likelihood of the text, from a :class:`TextModel`;
- the likelihood of the declared language, estimated from how texts in that language are tagged across the corpus;
- a hierarchical prior, smoothed over the address levels: corpus, suffix, domain, host. Each level adds its soft
  counts minus those of the child level, and the host excludes the current row, to avoid double counting.

The text likelihood therefore dominates for long texts, while short texts rely on the prior from related hosts. All
counts are grouped sums over the full dataset. The text column is read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    greatest,
    lit,
    lower,
    map_from_arrays,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    rtrim,
    transform,
    trim,
    try_divide,
    try_element_at,
    when,
    zip_with,
)

from mailstrata.llm.corpus import select_documents, exclude_ids
from mailstrata.llm.language_model import (
    BATCH_BYTES,
    UNDETERMINED,
    TextModel,
    parse_language_code,
)
from mailstrata.llm.tasks import Batches, map_batches, iter_text_batches
from mailstrata.operators.joins import large_lookup
from mailstrata.scratch import materialize

MIN_CONFIDENCE = 0.5
# Weight of a parent level's prior in its child level, as a pseudo-count of rows.
SMOOTHING = 5.0

# Assumed accuracy of a declared language, before it is updated with corpus counts.
_DECLARED_RELIABILITY = 0.9
# Second-level labels that are part of a country-code public suffix, as in co.uk.
_SECOND_LEVELS = "ac|co|com|edu|gov|net|org"
_SUFFIX = rf"(?:(?:{_SECOND_LEVELS})\.[a-z]{{2}}|[a-z][a-z0-9-]*)$"
_HOST_LEVELS = ["suffix", "domain", "host"]


def extract_declared_language(html: Column | str) -> Column:
    """Extract the language tag from a page's ``html`` element or its ``content-language`` meta element."""
    value_pattern = r"""\s*=\s*["']?([\w-]+)"""
    root_lang = regexp_extract(
        html, rf"(?i)<html\b[^<>]*?\s(?:xml:)?lang{value_pattern}", 1
    )
    meta_lang = regexp_extract(
        html,
        rf"(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent{value_pattern}",
        1,
    )
    return coalesce(nullif(root_lang, lit("")), nullif(meta_lang, lit("")))


def extract_visible_text(html: Column | str) -> Column:
    """Strip comments, scripts, styles, navigation, tags and character references from a page."""
    boilerplate_pattern = (
        r"<!--.*?(?:-->|\z)|<(script|style|nav|footer|aside)\b.*?(?:</\1\s*>|\z)"
    )
    return regexp_replace(
        html, rf"(?is)(?=[<&])(?:{boilerplate_pattern}|<[^<>]*>|&#?\w+;)", " "
    )


def identify_languages(
    docs: DataFrame,
    model: TextModel,
    id_col: str = "doc_id",
    text: Column | str = "text",
    declared: Column | str | None = None,
    address: Column | str | None = None,
    min_confidence: float = MIN_CONFIDENCE,
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, its posterior ``confidence``, ``accepted`` and ``text_lang`` for each document.

    ``text_lang`` is the prediction from the text alone. ``declared`` is a language tag, and ``address`` is a URL,
    hostname or source name. A prediction is accepted if it is a model language and meets ``min_confidence``.

    Text that is null, empty or has no letters is ``und`` regardless of its declared language. Texts are never
    truncated. A null declared language adds no evidence, and null addresses are grouped as one host. Ties are
    broken alphabetically. Duplicate rows are each counted and returned. Rows without an id and any extra columns
    are ignored, and empty input returns no rows.
    """
    hypotheses = model.hypotheses
    null_string = lit(None).cast("string")
    declared_index = _hypothesis_index(
        parse_language_code(null_string if declared is None else declared), hypotheses
    )
    input_df = select_documents(
        docs,
        id_col,
        text,
        declared=declared_index,
        host=_extract_host(null_string if address is None else address),
    )
    schema = "doc_id bigint, declared int, host string, likelihood array<double>"
    scored_df = materialize(
        map_batches(input_df, partial(_score_batches, model=model), schema),
        "likelihoods",
    )

    declaration_likelihoods, corpus_prior = _compute_corpus_statistics(
        scored_df, len(hypotheses)
    )
    host_priors_df = _compute_host_priors(scored_df, corpus_prior, smoothing)
    prior = _smooth_leave_one_out("counts", "likelihood", col("prior"), smoothing)
    joint = _elementwise_product(
        _elementwise_product(prior, col("likelihood")),
        lit(declaration_likelihoods)[col("declared")],
    )
    joint_df = large_lookup(scored_df, host_priors_df, ["host"], ["doc_id"]).select(
        "doc_id", "likelihood", joint.alias("joint")
    )

    def argmax_language(scores_col: str) -> Column:
        top_language = element_at(
            lit(list(hypotheses)),
            array_position(scores_col, array_max(scores_col)).cast("int"),
        )
        return when(array_max(scores_col) > 0, top_language).otherwise(UNDETERMINED)

    confidence = coalesce(try_divide(array_max("joint"), _array_sum("joint")), lit(1.0))
    return joint_df.select(
        "doc_id",
        argmax_language("joint").alias("lang"),
        confidence.alias("confidence"),
        (
            (argmax_language("joint") != UNDETERMINED) & (confidence >= min_confidence)
        ).alias("accepted"),
        argmax_language("likelihood").alias("text_lang"),
    )


def drop_rejected(
    docs: DataFrame,
    predictions: DataFrame,
    id_col: str = "doc_id",
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Drop documents whose prediction is not accepted or, if ``languages`` is given, is not one of them."""
    is_allowed = (
        col("accepted")
        if languages is None
        else col("accepted") & col("lang").isin(list(languages))
    )
    return exclude_ids(docs, id_col, predictions.filter(~is_allowed))


def _extract_host(address: Column | str) -> Column:
    host = regexp_extract(
        lower(trim(address)),
        "^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)",
        1,
    )
    return coalesce(rtrim(host, lit(".")), lit(""))


def _hypothesis_index(language_code: Column, hypotheses: tuple[str, ...]) -> Column:
    """Map a language code to its hypothesis index. Unknown codes map to ``und``, missing ones to an extra index."""
    index_by_code = map_from_arrays(
        lit(["", *hypotheses]), lit([len(hypotheses), *range(len(hypotheses))])
    )
    return coalesce(
        try_element_at(index_by_code, coalesce(language_code, lit(""))),
        lit(len(hypotheses) - 1),
    )


def _compute_corpus_statistics(
    scored_df: DataFrame, width: int
) -> tuple[list[list[float]], list[float]]:
    """Estimate the likelihood of each declared language under each hypothesis, and the corpus-level prior."""
    counts = np.zeros((width + 1, width))
    for declared_index, likelihood_sums in (
        scored_df.groupBy("declared")
        .agg(_elementwise_sum("likelihood", width))
        .collect()
    ):
        counts[declared_index] = likelihood_sums
    confusion_prior = (
        _DECLARED_RELIABILITY * np.eye(width) + (1 - _DECLARED_RELIABILITY) / width
    )
    confusion_counts = counts[:width] + SMOOTHING * confusion_prior
    class_counts = counts.sum(axis=0) + 1
    return [
        *(confusion_counts / confusion_counts.sum(axis=0)).tolist(),
        [1.0] * width,
    ], (class_counts / class_counts.sum()).tolist()


def _compute_host_priors(
    scored_df: DataFrame, corpus_prior: list[float], smoothing: float
) -> DataFrame:
    """Return each ``host`` with its soft ``counts`` and a ``prior`` from the rest of its domain and suffix."""
    counts_agg = _elementwise_sum("counts", len(corpus_prior)).alias("counts")
    hosts_df = (
        scored_df.withColumnRenamed("likelihood", "counts")
        .groupBy("host")
        .agg(counts_agg)
    )
    suffix = regexp_extract("host", rf"\.({_SUFFIX})", 1)
    domain = coalesce(regexp_substr("host", lit(rf"(?<![^.])[^.]+\.{_SUFFIX}")), "host")
    hosts_df = materialize(
        hosts_df.withColumns({"suffix": suffix, "domain": domain}), "hosts"
    )
    domains_df = materialize(
        hosts_df.groupBy("suffix", "domain").agg(counts_agg), "domains"
    )

    priors_df = (
        domains_df.groupBy("suffix")
        .agg(counts_agg)
        .withColumn("prior", lit(corpus_prior))
    )
    for parent_key, child_key, child_df in zip(
        _HOST_LEVELS, _HOST_LEVELS[1:], (domains_df, hosts_df)
    ):
        parent_df = priors_df.select(
            parent_key, col("counts").alias("parent_counts"), "prior"
        )
        prior = _smooth_leave_one_out(
            "parent_counts", "counts", col("prior"), smoothing
        )
        priors_df = large_lookup(child_df, parent_df, [parent_key], [child_key]).select(
            child_key, "counts", prior.alias("prior")
        )
    return materialize(priors_df, "host-priors")


def _smooth_leave_one_out(
    group_counts_col: str, member_counts_col: str, prior: Column, smoothing: float
) -> Column:
    """Subtract a member's counts from its group's counts, smooth towards ``prior`` and normalize."""
    remaining_counts = zip_with(
        group_counts_col,
        member_counts_col,
        lambda group, member: greatest(group - member, lit(0.0)),
    )
    weights = zip_with(
        remaining_counts,
        prior,
        lambda count, probability: count + smoothing * probability,
    )
    return aggregate(
        weights,
        lit(0.0),
        lambda acc, x: acc + x,
        lambda total: transform(weights, lambda w: w / total),
    )


def _elementwise_sum(array_col: str, width: int) -> Column:
    return array(*(F.sum(col(array_col)[index]) for index in range(width)))


def _array_sum(array_col: str) -> Column:
    return aggregate(array_col, lit(0.0), lambda acc, x: acc + x)


def _elementwise_product(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: a * b)


def _score_batches(batches: Batches, model: TextModel) -> Batches:
    for batch in iter_text_batches(batches, BATCH_BYTES):
        likelihoods = pa.FixedSizeListArray.from_arrays(
            model.likelihoods(batch["text"]).ravel(), len(model.hypotheses)
        )
        yield batch.drop_columns("text").append_column(
            "likelihood", likelihoods.cast(pa.list_(pa.float64()))
        )
