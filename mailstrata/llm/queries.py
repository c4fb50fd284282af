"""Predefined corpus jobs, ``job(spark, data_dir)``, over the ``documents``, ``pages`` and ``embeddings`` tables.

Each job applies one operator to a whole table. Large outputs are returned as digests, which can be used to compare
two runs. Tokenizer files are loaded from the directory given by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from mailstrata.llm import bpe, neighbours
from mailstrata.llm.corpus import read_table
from mailstrata.llm.exact_dedup import group_exact_duplicates
from mailstrata.llm.language import (
    identify_languages,
    extract_declared_language,
    extract_visible_text,
)
from mailstrata.llm.language_model import fit_text_model
from mailstrata.llm.line_dedup import remove_repeated_runs
from mailstrata.llm.packing import SequenceLimits, pack_examples
from mailstrata.llm.secret_scan import find_secrets
from mailstrata.llm.simhash import group_near_duplicates
from mailstrata.llm.token_shards import read_token_shards, write_token_shards
from mailstrata.llm.tokenizing import resolve_tokenizer_path
from mailstrata.scratch import new_scratch_path
from mailstrata.session import run_concurrently
from mailstrata.sources.tables import union_all

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SHARD_END_ID = 0
PACKING_END_ID = 1
# Plain documents have no prompt, so every token contributes to the loss. They may be split to reduce padding.
DOCUMENT_LIMITS = SequenceLimits(tokens=2048, segments=64, loss_tokens=2048, padding=8)
QUERY_STRIDE = 50
N_NEIGHBOURS = 5

# DuckDB SQL equivalent of exact_duplicate_groups.
EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH normalized AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents WHERE doc_id IS NOT NULL
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM normalized WINDOW same AS (PARTITION BY text)
"""


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and the decoded text."""
    return bpe.encode(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        with_decoded=True,
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, find its five nearest neighbours in the table by cosine similarity."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_STRIDE == 0)
    return neighbours.search(neighbours.build_index(embeddings), queries, N_NEIGHBOURS)


def token_shard_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back compressed token shards, returning each document's location, length and checksum."""
    shards_path = new_scratch_path(spark, "token-shards")
    write_token_shards(
        read_table(spark, data_dir, "documents"),
        shards_path,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        SHARD_END_ID,
    )
    return (
        read_token_shards(spark, shards_path)
        .withColumn("ids_crc32", crc32("token_ids"))
        .drop("token_ids")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts and a digest of known-pattern matches, plus all spans."""
    pattern_kinds = ("assign", "access", "hex")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group after whitespace normalization, and whether it is kept."""
    return group_exact_duplicates(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus from each document, and report which were removed."""
    return remove_repeated_runs(read_table(spark, data_dir, "documents"))


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document (by ``doc_id``) and every web page (by ``page_id``).

    The text model is trained on the documents' labels. Pages use their markup and URL as additional signals,
    and documents use their label and source.
    """
    documents = read_table(spark, data_dir, "documents")
    pages = read_table(spark, data_dir, "pages")
    model = fit_text_model(documents)

    def classify_documents() -> DataFrame:
        return identify_languages(documents, model, declared="lang", address="source")

    def classify_pages() -> DataFrame:
        predictions = identify_languages(
            pages,
            model,
            "page_id",
            extract_visible_text("html"),
            extract_declared_language("html"),
            "url",
        )
        return predictions.withColumnRenamed("doc_id", "page_id")

    predictions = union_all(
        run_concurrently(
            spark, lambda classify: classify(), [classify_documents, classify_pages]
        )
    )
    return predictions.select(
        "doc_id", "page_id", "lang", "confidence", "accepted", "text_lang"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each piece's position and a checksum of its ids."""
    return pack_documents(read_table(spark, data_dir, "documents")).drop("token_ids")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Run :func:`pack_examples` with ``DOCUMENT_LIMITS`` and add ``ids_crc32``, the checksum of each piece's ids."""
    pieces = pack_examples(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), PACKING_END_ID, DOCUMENT_LIMITS
    )
    return pieces.select(
        *pieces.columns[:3], crc32("token_ids").alias("ids_crc32"), *pieces.columns[3:]
    )
