"""Store a tokenized corpus as binary shard files, each compressed with its own Re-Pair grammar.

A store is a folder with ``shards/*.rpr`` and a Parquet table ``manifest`` that has one row per shard. Shards are
content-addressed and written atomically, and a shard is committed only once the manifest lists it. A failed or
retried task therefore cannot corrupt the store.
"""

from __future__ import annotations

import hashlib
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from mailstrata.llm.arrays import (
    ids_to_binary_array,
    pack_arrays,
    iter_batch_slices,
    unpack_arrays,
)
from mailstrata.llm.corpus import select_documents
from mailstrata.llm.grammar import Grammar, compress
from mailstrata.llm.tasks import (
    Batches,
    map_batches,
    iter_text_batches,
    with_task_offset,
)
from mailstrata.llm.tokenizing import (
    distribute_tokenizer,
    shared_tokenizer,
    append_end_id,
)
from mailstrata.scratch import materialize, scratch_scope
from mailstrata.sources.files import to_arrow_uri
from mailstrata.sources.folder import Folder
from mailstrata.sources.tables import hadoop_path

SHARD_TOKENS = 1 << 20

_MAGIC = b"REPAIR01"
_SHARDS_PER_TASK = 16
_FULL_ID_RANGE = (-(2**63), 2**63 - 1)
_MANIFEST_SCHEMA = "file_path string, n_bytes bigint, sha256 string, first_id bigint, last_id bigint, n_tokens bigint, start bigint"


class Shard(NamedTuple):
    """Complete documents sorted by id, with their token ``offsets`` and grammar-compressed token ids."""

    doc_ids: np.ndarray
    offsets: np.ndarray
    grammar: Grammar

    @classmethod
    def from_bytes(cls, content: bytes | np.memmap) -> Shard:
        """Deserialize a shard without copying. Pass ``np.memmap(path, mode="r")`` to keep the data on disk."""
        doc_ids, offsets, *grammar_arrays = unpack_arrays(_MAGIC, content)
        return cls(doc_ids, offsets, Grammar(*grammar_arrays))

    def to_bytes(self) -> bytes:
        return pack_arrays(_MAGIC, [self.doc_ids, self.offsets, *self.grammar])


def write_token_shards(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Write each document's token ids followed by ``end_id``, sorted by document id, and return the manifest.

    Raises ``FileExistsError`` if the folder already contains a store. A shard has at most ``shard_tokens`` tokens,
    except that a longer document gets its own shard. Null or empty text is encoded as just ``end_id``. Rows with
    duplicate ids are all written, ordered by text. Rows with a null id and extra columns are ignored, and empty
    input produces an empty store.
    """
    spark = docs_df.sparkSession
    filesystem, manifest_path = hadoop_path(spark, f"{folder}/manifest")
    if filesystem.exists(manifest_path):
        raise FileExistsError(f"{folder} already holds token shards.")
    sorted_df = (
        select_documents(docs_df, id_col, text_col)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    tokenizer = distribute_tokenizer(spark, tokenizer_path)
    uri = to_arrow_uri(spark, folder)
    write_partition = partial(
        _write_shards,
        uri=uri,
        tokenizer=tokenizer,
        end_id=end_id,
        shard_tokens=shard_tokens,
    )
    with scratch_scope(spark):
        shards_df = materialize(
            map_batches(sorted_df, write_partition, f"{_MANIFEST_SCHEMA}, task bigint"),
            "shards",
        )
        manifest_df = with_task_offset(shards_df, F.sum("n_tokens")).withColumn(
            "start", col("base") + col("start")
        )
        manifest_df.drop("task", "base").write.mode("errorifexists").parquet(
            f"{folder}/manifest"
        )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read each shard's path, size, checksum, first and last document id, token count and global token offset."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_shards(
    spark: SparkSession, folder: str, id_range: tuple[int, int] = _FULL_ID_RANGE
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    ``token_ids`` holds little-endian unsigned 32-bit integers. Only shards that overlap the inclusive ``id_range``
    are opened, and only the rules for documents in that range are expanded. A corrupt shard fails the job.
    """
    shards_df = read_manifest(spark, folder).filter(
        (col("last_id") >= id_range[0]) & (col("first_id") <= id_range[1])
    )
    # The manifest is much smaller than the shards it lists, so its size is a poor basis for the partition count.
    n_tasks = max(
        spark.sparkContext.defaultParallelism, shards_df.count() // _SHARDS_PER_TASK
    )
    repartitioned_df = shards_df.select("file_path", "sha256", "start").repartition(
        n_tasks
    )
    read_partition = partial(
        _read_shards, uri=to_arrow_uri(spark, folder), id_range=id_range
    )
    return map_batches(
        repartitioned_df,
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, token_ids binary",
    )


def _write_shards(
    batches: Batches, uri: str, tokenizer: str, end_id: int, shard_tokens: int
) -> Batches:
    store = Folder(uri)
    partition_id = TaskContext.get().partitionId()
    n_tokens_written = 0
    for batch in iter_text_batches(batches):
        token_ids, offsets = append_end_id(
            *shared_tokenizer(tokenizer).encode(batch["text"]), end_id
        )
        for doc_slice in iter_batch_slices(offsets, shard_tokens):
            doc_ids = batch["doc_id"].to_numpy()[doc_slice]
            bounds = offsets[doc_slice.start : doc_slice.stop + 1]
            content = Shard(
                doc_ids, bounds - bounds[0], compress(token_ids[bounds[0] : bounds[-1]])
            ).to_bytes()
            entry = store.write(
                f"shards/{doc_ids[0]:020d}-{hashlib.sha256(content).hexdigest()[:16]}.rpr",
                [content],
            )
            entry.update(
                first_id=doc_ids[0],
                last_id=doc_ids[-1],
                n_tokens=bounds[-1] - bounds[0],
            )
            yield pa.RecordBatch.from_pylist(
                [entry | {"start": n_tokens_written + bounds[0], "task": partition_id}]
            )
        n_tokens_written += len(token_ids)


def _read_shards(batches: Batches, uri: str, id_range: tuple[int, int]) -> Batches:
    store = Folder(uri)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        content = b"".join(store.read(entry["file_path"]))
        if hashlib.sha256(content).hexdigest() != entry["sha256"]:
            raise OSError(
                f"{entry['file_path']} is not the shard that the manifest lists."
            )
        shard = Shard.from_bytes(content)
        first = shard.doc_ids.searchsorted(id_range[0])
        stop = shard.doc_ids.searchsorted(id_range[1], side="right")
        bounds = shard.offsets[first : stop + 1]
        yield pa.record_batch(
            {
                "doc_id": shard.doc_ids[first:stop],
                "start": entry["start"] + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "token_ids": ids_to_binary_array(
                    shard.grammar.decode(bounds[0], bounds[-1]), bounds - bounds[0]
                ),
            }
        )
