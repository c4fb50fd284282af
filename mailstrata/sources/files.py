"""List, read, write and copy whole files by exact name in Spark tasks.

Spark's built-in writers generate their own file names, and its readers skip empty files and names that start
with ``_`` or ``.``. Landing folders need exact names and access to every file, so these tasks use Arrow's file
systems (local, HDFS, S3, GCS and Azure). Every ``file_path`` is relative to a root folder.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, substr, url_decode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from mailstrata.functions.clock import to_utc_ntz
from mailstrata.scratch import materialize
from mailstrata.sources import folder as folder_module
from mailstrata.sources.folder import WRITE_RESULT_SCHEMA, Folder
from mailstrata.sources.tables import hadoop_path

# Pickle the helper module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(folder_module)

# Session settings for all file streams, with their defaults. A backlog is processed in size-limited micro-batches.
# A stream tracks every file within maxFileAge and ignores new files older than that; the default ignores none.
STREAM_SETTINGS = {
    "spark.mailstrata.maxBytesPerTrigger": str(64 << 30),
    "spark.mailstrata.maxFileAge": "36500d",
}

_MAX_BATCH_ROWS = 10_000
_MAX_BATCH_TEXT_SIZE = 8 << 20
_WRITE_BATCH_BYTES = 1 << 20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_REPORTED_NAMES = 20
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LISTING_DDL = "file_path string, n_bytes bigint, modified_at timestamp_ntz"
_WRITE_RESULT_DDL = "file_path string, n_bytes bigint, sha256 string"


def to_arrow_uri(spark: SparkSession, root: str) -> str:
    """Resolve ``root`` as Spark does and convert it to an Arrow-compatible URI or local path."""
    filesystem, path = hadoop_path(spark, root)
    uri = filesystem.makeQualified(path).toUri()
    return (
        uri.getPath()
        if uri.getScheme() == "file"
        else re.sub("^s3[an]:", "s3:", uri.toString())
    )


def scanned_file_path(spark: SparkSession, root: str) -> Column:
    """Return the path of each scanned row's source file, relative to ``root``."""
    filesystem, path = hadoop_path(spark, root)
    root_uri = (
        hadoop_path(spark, filesystem.makeQualified(path).toString())[1]
        .toUri()
        .toString()
    )
    encoded_path = substr("_metadata.file_path", lit(len(root_uri.rstrip("/")) + 2))
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader configured with ``STREAM_SETTINGS``."""
    options = {
        name.rpartition(".")[2]: spark.conf.get(name, default)
        for name, default in STREAM_SETTINGS.items()
    }
    return spark.readStream.options(**options)


def list_files(
    spark: SparkSession,
    root: str,
    folders: Sequence[str] = ("",),
    recursive: bool = False,
) -> DataFrame:
    """Snapshot ``file_path``, ``n_bytes`` and ``modified_at`` of all files in ``folders``, even if hidden or empty."""
    return materialize(_build_listing(spark, root, folders, recursive), "listing")


def check_no_hidden_files(
    spark: SparkSession, root: str, folders: Sequence[str], path_pattern: str
) -> None:
    """Raise if Spark would skip a hidden, non-empty file in ``folders`` whose path matches ``path_pattern``."""
    path = col("file_path")
    is_hidden = path.rlike("(^|/)[_.]") & ~path.rlike("(^|/)_temporary/")
    hidden_files = _build_listing(spark, root, folders, True).where(
        is_hidden & path.rlike(path_pattern) & (col("n_bytes") > 0)
    )
    if names := [
        file.file_path
        for file in hidden_files.orderBy(path).limit(_MAX_REPORTED_NAMES).collect()
    ]:
        raise ValueError(
            f"Spark cannot read paths with a part that starts with _ or . Rename, in {root}: {names}"
        )


def flat_map_files(
    files: DataFrame, root: str, func: Callable[..., Iterable[tuple]], schema_ddl: str
) -> DataFrame:
    """Apply ``func(Folder(root), *row)`` to each row of ``files`` in parallel tasks and flatten the results."""
    uri = to_arrow_uri(files.sparkSession, root)
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        folder, buffer, buffered_size = Folder(uri), [], 0
        for row in (
            row
            for batch in batches
            for file in batch.to_pylist()
            for row in func(folder, *file.values())
        ):
            buffer.append(row)
            buffered_size += sum(
                len(value) for value in row if isinstance(value, (str, bytes))
            )
            if len(buffer) >= _MAX_BATCH_ROWS or buffered_size >= _MAX_BATCH_TEXT_SIZE:
                yield pa.record_batch(list(zip(*buffer)), schema)
                buffer, buffered_size = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema)

    # Set the partition count explicitly, since the size of the paths does not reflect the size of the files.
    repartitioned_df = files.repartition(
        files.sparkSession.sparkContext.defaultParallelism, files.columns[0]
    )
    return repartitioned_df.mapInArrow(process_partition, schema_ddl)


def read_listed_files(
    listing: DataFrame, root: str, *passthrough_cols: str
) -> DataFrame:
    """Read the listed files as ``file_path``, ``modified_at``, ``file_text`` and ``passthrough_cols``.

    Pass columns through instead of joining them back: Spark estimates the size of the file contents from the
    listing, and would broadcast them all.
    """

    def read_file(
        folder: Folder, file_path: str, modified_at: object, *passthrough_values: object
    ) -> list[tuple]:
        return [
            (
                file_path,
                modified_at,
                b"".join(folder.read(file_path)),
                *passthrough_values,
            )
        ]

    schema_ddl = "file_path string, modified_at timestamp_ntz, file_text binary"
    schema_ddl += "".join(
        f", `{name}` {listing.schema[name].dataType.simpleString()}"
        for name in passthrough_cols
    )
    files = flat_map_files(
        listing.select("file_path", "modified_at", *passthrough_cols),
        root,
        read_file,
        schema_ddl,
    )
    return files.withColumn("file_text", col("file_text").cast("string"))


def read_files(
    spark: SparkSession, root: str, ending: str = "", folder: str = ""
) -> DataFrame:
    """Apply :func:`read_listed_files` to all files under ``folder`` with suffix ``ending``, even if hidden or empty."""
    listing = list_files(spark, root, [folder], recursive=True)
    return read_listed_files(listing.where(col("file_path").endswith(ending)), root)


def stream_files(spark: SparkSession, root: str, ending: str) -> DataFrame:
    """Stream the rows of :func:`read_files`, emitting each path once, when it is first non-empty.

    Later overwrites are not detected. Hidden files would be skipped, so this raises if a matching one exists.
    """
    check_no_hidden_files(spark, root, [""], rf"{re.escape(ending)}\z")
    reader = file_stream_reader(spark).format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return reader.load(
        root, recursiveFileLookup=True, pathGlobFilter=f"*{ending}"
    ).select(
        scanned_file_path(spark, root).alias("file_path"),
        to_utc_ntz(col("modificationTime")).alias("modified_at"),
        col("content").cast("string").alias("file_text"),
    )


def write_files(files: DataFrame, root: str) -> DataFrame:
    """Eagerly write each row's ``file_text`` to its ``file_path``, overwriting any existing file.

    Returns ``file_path``, ``n_bytes`` and ``sha256`` of every file as read back. Tasks receive batches of about one
    megabyte, so memory usage scales with the largest file rather than the number of files.
    """
    uri = to_arrow_uri(files.sparkSession, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = Folder(uri)
        for batch in batches:
            results = [
                target.write(path.as_py(), [content.as_buffer()])
                for path, content in zip(*batch.columns)
            ]
            yield pa.RecordBatch.from_pylist(results, WRITE_RESULT_SCHEMA)

    contents = files.select(
        "file_path", col("file_text").cast("binary").alias("content")
    )
    with _limit_arrow_batch_size(files.sparkSession):
        return materialize(
            contents.mapInArrow(write_partition, _WRITE_RESULT_DDL), "receipts"
        )


def copy_files(path_pairs: DataFrame, source_root: str, target_root: str) -> DataFrame:
    """Eagerly copy each row's ``source_path`` to its ``target_path``, skipping targets with a matching checksum.

    Returns both paths, the target's ``n_bytes`` and ``sha256`` as read back, and whether it was ``copied``.
    """
    target = Folder(to_arrow_uri(path_pairs.sparkSession, target_root))

    def copy_file(source: Folder, source_path: str, target_path: str) -> list[tuple]:
        target_info = (
            target.receipt(target_path)
            if target.size(target_path) == source.size(source_path)
            else None
        )
        if (
            needs_copy := not target_info
            or target_info["sha256"] != source.receipt(source_path)["sha256"]
        ):
            target_info = target.write(target_path, source.read(source_path))
        return [(source_path, *target_info.values(), needs_copy)]

    schema_ddl = "source_path string, target_path string, n_bytes bigint, sha256 string, copied boolean"
    results_df = flat_map_files(
        path_pairs.select("source_path", "target_path"),
        source_root,
        copy_file,
        schema_ddl,
    )
    return materialize(results_df, "receipts")


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to ``_WRITE_BATCH_BYTES`` within the block, unless the session already sets a limit.

    A Python worker holds several copies of a batch and does not release that memory, so Spark's default uses
    hundreds of megabytes per core.
    """
    if is_unset := spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _WRITE_BATCH_BYTES)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_ARROW_BATCH_BYTES_KEY)


def _build_listing(
    spark: SparkSession, root: str, folders: Sequence[str], recursive: bool
) -> DataFrame:
    uri = to_arrow_uri(spark, root)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root_folder = Folder(uri)
        for batch in batches:
            for index in batch["id"].to_pylist():
                yield from root_folder.list(folders[index], recursive)

    return spark.range(len(folders), numPartitions=len(folders)).mapInArrow(
        list_folders, _LISTING_DDL
    )
