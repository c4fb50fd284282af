"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from mailstrata.sources.tables import hadoop_path

# Stack of active scopes, outermost first. Each entry lists the scratch paths to delete on exit.
_scopes: ContextVar[tuple[list[str], ...]] = ContextVar("scratch_scopes", default=())


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="mailstrata-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Name a new, unused folder under ``spark.checkpoint.dir``."""
    return f"{_get_checkpoint_root(spark)}/mailstrata/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str, keep: bool = False) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a DataFrame that reads it.

    This truncates the lineage and gives downstream steps column pruning and a known table size.
    With ``keep``, the table outlives the innermost :func:`scratch_scope`, so it can be returned from that scope.
    """
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark, label)
    df.write.mode("errorifexists").parquet(scratch_path)
    if scopes := _scopes.get()[: -1 if keep else None]:
        scopes[-1].append(scratch_path)
    return spark.read.schema(df.schema).parquet(scratch_path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that :func:`materialize` wrote inside the block.

    Cleanup is skipped if the block raises, since one of them may be the only copy of a table being rewritten.
    """
    scratch_paths: list[str] = []
    token = _scopes.set((*_scopes.get(), scratch_paths))
    try:
        yield
    finally:
        _scopes.reset(token)
    for scratch_path in scratch_paths:
        filesystem, path = hadoop_path(spark, scratch_path)
        filesystem.delete(path, True)
