"""Write paginated JSON documents to a landing folder.

A document that exceeds the page size is split into ``<name>.json``, ``<name>_2.json`` and so on. Each page is a
complete response and is built independently, so one very large campaign costs no more than many small ones.

*Document* rows have a ``file_path`` and a ``campaign_id``, which is null for a window's campaign list.
*Record* rows have a ``file_path``, the JSON string ``record`` and a ``record_no`` that is unique per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    format_string,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    sequence,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from mailstrata.functions.paths import file_name, folder_of
from mailstrata.operators.joins import lookup
from mailstrata.scratch import materialize
from mailstrata.sources.files import flat_map_files, write_files
from mailstrata.sources.folder import Folder
from mailstrata.sources.landing import MAX_NAME_BYTES
from mailstrata.sources.tables import union_all

PAGE_BYTES = 4 << 20

_MAX_PAGE_SUFFIX_LENGTH = len("_999999999")


def list_stored_pages(documents: DataFrame, root: str) -> DataFrame:
    """Return ``file_path``, ``page``, ``page_path`` and ``n_bytes`` for the documents' existing pages under ``root``.

    To avoid directory listings, tasks check each page by name and stop at the first missing page after page 1.
    """

    def find_pages(
        folder: Folder, file_path: str, stem: str
    ) -> Iterator[tuple[str, int, str, int]]:
        for page in count(1):
            page_path = file_path if page == 1 else f"{stem}_{page}.json"
            if (n_bytes := folder.size(page_path)) is not None:
                yield file_path, page, page_path, n_bytes
            elif page > 1:
                return

    paths = documents.select("file_path", _page_stem().alias("stem"))
    pages = flat_map_files(
        paths,
        root,
        find_pages,
        "file_path string, page bigint, page_path string, n_bytes bigint",
    )
    return materialize(pages, "stored-pages")


def with_page_counts(
    documents: DataFrame, records: DataFrame, page_bytes: int = PAGE_BYTES
) -> DataFrame:
    """Add each document's ``n_records`` and ``n_pages``. A document without records has one page."""
    counts = records.groupBy("file_path").agg(
        F.count("*").alias("n_records"),
        ceil(F.sum(octet_length("record")) / page_bytes).alias("n_pages"),
    )
    return documents.join(counts, "file_path", "left").fillna(
        {"n_records": 0, "n_pages": 1}
    )


def write_documents(
    documents: DataFrame, records: DataFrame, stored_pages: DataFrame, root: str
) -> None:
    """Write documents with page counts under ``root``, overwriting the pages from :func:`list_stored_pages`.

    The first page acts as a document's commit marker, so first pages are written last.
    """
    multipage_docs = materialize(
        documents.filter(col("n_pages") > 1).select("file_path", "n_pages"),
        "long-documents",
    )
    page = pmod(xxhash64("record_no"), coalesce("n_pages", lit(1))) + 1

    def build_pages(page_filter: Column, how: str) -> DataFrame:
        paged_records = lookup(
            records, multipage_docs, ["file_path"], ["record_no"], how
        ).withColumn("page", page)
        return _render_pages(
            plan_pages(documents).filter(page_filter), paged_records.filter(page_filter)
        )

    write_files(
        build_pages(col("page") > 1, "inner").unionByName(
            _clear_stale_pages(documents, stored_pages)
        ),
        root,
    )
    write_files(build_pages(col("page") == 1, "left"), root)


def plan_pages(documents: DataFrame) -> DataFrame:
    """Explode documents with page counts into one row per ``page``, with its ``page_path``."""
    page = col("page")
    numbered_path = format_string("%s_%d.json", _page_stem(), page)
    pages = documents.withColumn("page", explode(sequence(lit(1), "n_pages")))
    return pages.withColumn(
        "page_path", when(page == 1, col("file_path")).otherwise(numbered_path)
    )


def _page_stem() -> Column:
    """Return the path prefix for numbered pages: the document's stem, or a hash if the name would be too long."""
    suffix_fits = (
        octet_length(file_name("file_path")) + _MAX_PAGE_SUFFIX_LENGTH <= MAX_NAME_BYTES
    )
    hashed_stem = concat_ws("/", folder_of("file_path"), sha2("file_path", 256))
    return when(suffix_fits, regexp_replace("file_path", r"\.json\z", "")).otherwise(
        hashed_stem
    )


def _render_pages(pages: DataFrame, records: DataFrame) -> DataFrame:
    """Return ``file_path`` and ``file_text`` for each page, even if empty. Each group collects only one page."""
    header = regexp_replace(
        to_json(struct("campaign_id", col("n_records").alias("total_items"))),
        r"\}\z",
        "",
    )
    prefix = concat(
        header,
        when(col("campaign_id").isNull(), ',"campaigns":[\n').otherwise(
            ',"emails":[\n'
        ),
    )
    page_headers = pages.select(
        "file_path", "page", "page_path", prefix.alias("opening")
    )
    body = array_join(
        sort_array(collect_list(struct("record_no", "record")))["record"], ",\n"
    )
    text = concat(F.max("opening"), body, lit("\n]}\n"))
    by_page = union_all([page_headers, records]).groupBy(
        col("file_path").alias("first_page"), "page"
    )
    return by_page.agg(
        F.max("page_path").alias("file_path"), text.alias("file_text")
    ).drop("first_page", "page")


def _clear_stale_pages(documents: DataFrame, stored_pages: DataFrame) -> DataFrame:
    """Return empty text for pages left over from a longer version of a document, to avoid duplicate records."""
    stale_pages = (
        stored_pages.filter("page > 1 AND n_bytes > 0")
        .join(documents, "file_path")
        .filter("page > n_pages")
    )
    return stale_pages.select(
        col("page_path").alias("file_path"), lit("").alias("file_text")
    )
