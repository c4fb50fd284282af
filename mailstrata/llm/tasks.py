"""Helpers for running NumPy code in Spark tasks: distributing code and small files, and limiting batch sizes."""

from __future__ import annotations

import hashlib
import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit
from pyspark.sql.types import StructType

import mailstrata
from mailstrata.llm.arrays import (
    strings_to_buffers,
    iter_batch_slices,
    find_run_offsets,
)
from mailstrata.scratch import new_scratch_path
from mailstrata.sources.tables import hadoop_path

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 4 << 20
BATCH_ROWS = 4096
MIN_GROUPED_BATCH_ROWS = 1 << 18
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# The (application id, file name) of each file already distributed to executors.
_distributed_files: set[tuple[str, str]] = set()
_distribution_lock = threading.Lock()


def distribute_file(spark: SparkSession, content: bytes, ending: str) -> str:
    """Distribute ``content`` as a file to every executor and return its name for ``SparkFiles.get``.

    The file is written to shared storage, so replacement executors can fetch it too.
    """
    return _distribute_once(spark, content, ending, spark.sparkContext.addFile)


def prepare_workers(spark: SparkSession) -> None:
    """Make this library importable in tasks, and limit Arrow batches to about ``BATCH_BYTES``.

    The library then only needs to be installed where the job is submitted. Several copies of a batch are held,
    off-heap and in the Python worker, and a reused worker retains that memory, so Spark's default of tens of megabytes
    costs hundreds per core. Spark reads the limit at execution time, so it is left set on the session. An existing
    session setting is not overridden.
    """
    _distribute_once(
        spark, _build_library_archive(), ".zip", spark.sparkContext.addPyFile
    )
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, BATCH_BYTES)


def map_batches(
    df: DataFrame, batch_fn: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Prepare the workers, then apply a function from this library with ``mapInArrow``."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(batch_fn, schema)


def iter_text_batches(batches: Batches, max_bytes: int = BATCH_BYTES) -> Batches:
    """Slice batches to limit their ``text`` size. A text is never split, so peak memory depends on the longest one."""
    for batch in batches:
        for row_slice in iter_batch_slices(
            strings_to_buffers(batch["text"])[1], max_bytes, BATCH_ROWS
        ):
            yield batch[row_slice]


def iter_group_batches(
    batches: Batches, key: str, min_rows: int = MIN_GROUPED_BATCH_ROWS
) -> Iterator[pa.Table]:
    """Combine batches already sorted by ``key`` into tables of about ``min_rows`` rows, without splitting a group."""
    buffer: list[pa.RecordBatch] = []
    n_buffered_rows = 0
    for batch in filter(len, batches):
        last_group_start = int(find_run_offsets(batch[key].to_numpy())[-2])
        if last_group_start and n_buffered_rows >= min_rows:
            yield pa.Table.from_batches([*buffer, batch[:last_group_start]])
            buffer = []
            n_buffered_rows = 0
            batch = batch[last_group_start:]
        buffer.append(batch)
        n_buffered_rows += len(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def with_task_offset(df: DataFrame, task_total: Column) -> DataFrame:
    """Add ``base``, the sum of the aggregate ``task_total`` over all lower values of ``task``.

    This offset converts 0-based, task-local indices into global ones. One row per task is broadcast.
    """
    preceding_tasks = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy("task").agg(task_total.alias("total"))
    offsets = totals.select(
        "task", coalesce(F.sum("total").over(preceding_tasks), lit(0)).alias("base")
    )
    return df.join(broadcast(offsets), "task")


def _distribute_once(
    spark: SparkSession, content: bytes, ending: str, add_file: Callable[[str], None]
) -> str:
    name = f"mailstrata-{hashlib.sha256(content).hexdigest()[:32]}{ending}"
    key = (spark.sparkContext.applicationId, name)
    with _distribution_lock:
        if key not in _distributed_files:
            filesystem, path = hadoop_path(
                spark, f"{new_scratch_path(spark, 'shared')}/{name}"
            )
            stream = filesystem.create(path, False)
            try:
                stream.write(content)
            finally:
                stream.close()
            add_file(filesystem.makeQualified(path).toUri().toString())
            _distributed_files.add(key)
    return name


@cache
def _build_library_archive() -> bytes:
    package_dir = Path(mailstrata.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    return buffer.getvalue()
