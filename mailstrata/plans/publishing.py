"""Publish landing documents and run logs to the shared store. Source files are always left in place."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, when

from mailstrata.functions.paths import is_direct_child, file_name
from mailstrata.sources import landing
from mailstrata.sources.files import copy_files, list_files


@dataclass(frozen=True)
class Route:
    """Maps files directly in ``folder`` with the suffix ``ending`` to ``target_folder``, preserving file names."""

    folder: str
    ending: str
    target_folder: str


ROUTES = (
    Route(landing.CAMPAIGN_FOLDER, landing.DOCUMENT_ENDING, "python-import/campaign"),
    Route(landing.EMAIL_FOLDER, landing.DOCUMENT_ENDING, "python-import/email"),
    Route(landing.DATA_FOLDER, landing.ARCHIVED_LOG_ENDING, "python-import/log"),
    Route(landing.RUN_LOG_FOLDER, ".csv", "python-import/log"),
)


def publish(
    files: DataFrame, source: str, store: str, routes: Sequence[Route] = ROUTES
) -> DataFrame:
    """Copy the files that match a route to the store without parsing them, overwriting files of the same name.

    Returns ``source_path``, ``target_path``, ``n_bytes``, ``sha256`` and ``copied``, which is false if the target
    already had identical content. A file is included only after its copy has been read back and verified, so
    the result identifies the source files that are safe to remove.
    """
    target_folder = coalesce(
        *(when(is_direct_child(r.folder, r.ending), r.target_folder) for r in routes)
    )
    target_path = concat(target_folder, lit("/"), file_name("file_path")).alias(
        "target_path"
    )
    return copy_files(
        files.select(col("file_path").alias("source_path"), target_path).dropna(),
        source,
        store,
    )


def publish_folder(
    spark: SparkSession, source: str, store: str, routes: Sequence[Route] = ROUTES
) -> DataFrame:
    """Publish all files in a landing folder that match a route. See :func:`publish`."""
    return publish(
        list_files(spark, source, sorted({route.folder for route in routes})),
        source,
        store,
        routes,
    )
