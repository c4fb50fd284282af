"""Cosine nearest-neighbour search using randomly rotated one-bit codes (RaBitQ; Gao and Long, SIGMOD 2024).

Each vector's residual from the centroid is randomly rotated and quantized to its sign bits. With three correction
scalars, these bits give an unbiased estimate of cosine similarity and an error bound. A search estimates every
candidate and computes exact similarities only where the upper bound reaches the current top-k threshold.

Queries and index rows are hash-partitioned into blocks by id, and each pair of blocks is searched independently.
Duplicate vectors therefore cause no skew, each block pair compares only the few duplicates that can win a tie, and
it emits at most ``k`` rows per query.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    nullifzero,
    pmod,
    sequence,
    size,
)

from mailstrata.llm.arrays import (
    strings_to_buffers,
    positions_in_runs,
    buffers_to_strings,
    lists_to_buffers,
)
from mailstrata.llm.tasks import Batches, map_batches, prepare_workers
from mailstrata.operators.ranking import get_top_n_per_group
from mailstrata.scratch import materialize

MIN_CODE_BITS = 128
# The error bound in standard deviations. A true neighbour exceeds it about once in 700 times.
CONFIDENCE = 3.0
BLOCK_VALUES = 1 << 20

_MAX_BATCH_VALUES = 1 << 20
_SEEDS_PER_NEIGHBOUR = 4
_CODE_SCHEMA = "code binary, scale float, spread float, shift float"
_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)
# Allows for rounding error in the single-precision estimates.
_ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True, eq=False)
class Quantizer:
    """The centroid of the unit vectors (``centre``) and the seed of a random rotation into ``n_bits`` dimensions."""

    centre: np.ndarray
    n_bits: int
    seed: int

    def rotation(self) -> np.ndarray:
        """Return a uniformly random matrix with orthonormal rows. Extra columns act like zero-padding the vectors."""
        q, r = np.linalg.qr(
            np.random.default_rng(self.seed).normal(
                size=(self.n_bits, len(self.centre))
            )
        )
        return (q * np.sign(np.diag(r))).T


@dataclass(frozen=True)
class BitIndex:
    """A materialized index with one row per vector: ``vec_id``, ``vector``, its packed ``code`` and three scalars.

    For a rotated query residual z and signs b, the residuals' inner product is about ``scale * <b, z>``, with a
    standard deviation of at most ``spread * |z|``. ``shift`` is the inner product of the residual and the centroid.
    """

    rows: DataFrame
    n_rows: int
    quantizer: Quantizer


def select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for rows with an id and a finite, non-zero norm, keeping the max per id."""
    squared_norm = aggregate(vector_col, lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    # Spark orders NaN above infinity.
    valid_df = df.filter(
        col(id_col).isNotNull() & (nullifzero(squared_norm) < float("inf"))
    )
    return valid_df.groupBy(col(id_col).cast("long").alias("vec_id")).agg(
        F.max(vector_col).alias("vector")
    )


def build_index(
    df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", seed: int = 0
) -> BitIndex:
    """Quantize the vectors into an index. The centroid is computed over all vectors, without sampling.

    Rows with a null id are dropped, as are vectors that are null, empty, zero or contain a null or non-finite value.
    Shorter vectors are zero-padded, rows are deduplicated by id, and other columns are ignored.
    """
    vectors = materialize(select_valid_vectors(df, id_col, vector_col), "vectors")
    n_rows, width = vectors.agg(
        count("*"), coalesce(F.max(size("vector")), lit(1))
    ).first()
    partial_sums = map_batches(
        vectors.select("vector"),
        partial(_sum_unit_vectors, width=width),
        "axis bigint, total double",
    )
    centroid = np.zeros(width)
    for axis, total in partial_sums.groupBy("axis").sum("total").collect():
        centroid[axis] = total / n_rows
    quantizer = Quantizer(centroid, max(MIN_CODE_BITS, -(-width // 64) * 64), seed)
    schema = f"vec_id bigint, vector {vectors.schema['vector'].dataType.simpleString()}, {_CODE_SCHEMA}"
    encoded_df = map_batches(
        vectors, partial(_encode_batches, quantizer=quantizer), schema
    )
    return BitIndex(materialize(encoded_df, "bit-index"), n_rows, quantizer)


def search(
    index: BitIndex,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exclude_self: bool = True,
    confidence: float = CONFIDENCE,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return the top ``k`` neighbours found per query: ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

    Ties go to the smaller id, and all candidates are returned if there are fewer than ``k``. ``exclude_self`` skips
    the candidate with the query's own id. Queries are cleaned as in :func:`build_index`, and the result is empty if
    either input is empty. Each block holds about ``block_values`` vector elements.
    """
    if k < 1:
        raise ValueError("A search asks for at least one neighbour.")
    valid_queries = materialize(
        select_valid_vectors(queries, id_col, vector_col), "queries"
    )
    quantizer = index.quantizer
    width = len(index.quantizer.centre)
    n_index_blocks, n_query_blocks = (
        n * width // block_values + 1 for n in (index.n_rows, valid_queries.count())
    )

    def group_by_block_pair(
        df: DataFrame,
        block_col: str,
        n_blocks: int,
        other_block_col: str,
        n_other_blocks: int,
    ):
        bucketed_df = df.withColumn(block_col, pmod(F.hash("vec_id"), lit(n_blocks)))
        replicated_df = bucketed_df.withColumn(
            other_block_col, explode(sequence(lit(0), lit(n_other_blocks - 1)))
        )
        return replicated_df.groupBy("index_block", "query_block")

    def search_block_pair(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
        return search_block(
            query_block, index_block, quantizer, k, exclude_self, confidence
        )[0]

    prepare_workers(queries.sparkSession)
    block_pairs = group_by_block_pair(
        valid_queries, "query_block", n_query_blocks, "index_block", n_index_blocks
    ).cogroup(
        group_by_block_pair(
            index.rows, "index_block", n_index_blocks, "query_block", n_query_blocks
        )
    )
    candidates = block_pairs.applyInArrow(
        search_block_pair, "query_id bigint, vec_id bigint, score double"
    )
    nearest = get_top_n_per_group(
        candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return nearest.select("query_id", "rank", "vec_id", "score")


def search_block(
    queries: pa.Table,
    block: pa.Table,
    quantizer: Quantizer,
    k: int,
    exclude_self: bool,
    confidence: float,
) -> tuple[pa.Table, int]:
    """Return each query's ``k`` nearest neighbours in one index block, and the number of candidates scored exactly."""
    if not len(queries) or not len(block):
        return _RESULT_SCHEMA.empty_table(), 0
    # Keep k + 1 duplicates: ties go to the smallest ids, and one of those may be the query's own.
    block = _limit_duplicate_vectors(block, k + 1)
    query_vectors = _to_matrix(
        queries["vector"].combine_chunks(), len(quantizer.centre)
    )
    index_vectors = _to_matrix(block["vector"].combine_chunks(), query_vectors.shape[1])
    query_norms = _row_norms(query_vectors)
    index_norms = _row_norms(index_vectors)
    query_ids = queries["vec_id"].to_numpy()
    index_ids = block["vec_id"].to_numpy()
    scale, spread, shift = (
        block[name].to_numpy() for name in ("scale", "spread", "shift")
    )
    bits = np.unpackbits(strings_to_buffers(block["code"].combine_chunks())[0]).reshape(
        len(block), -1
    )
    scaled_signs = np.where(bits, scale[:, None], -scale[:, None])
    unit_queries = query_vectors[:, : len(quantizer.centre)] / query_norms[:, None]
    rotated = ((unit_queries - quantizer.centre) @ quantizer.rotation()).astype(
        np.float32
    )

    def compute_cosines(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        chunks = np.array_split(
            np.arange(len(rows)),
            len(rows) * query_vectors.shape[1] // _MAX_BATCH_VALUES + 1,
        )
        dots = np.concatenate(
            [
                (query_vectors[rows[chunk]] * index_vectors[columns[chunk]]).sum(axis=1)
                for chunk in chunks
            ]
        )
        is_self = exclude_self & (query_ids[rows] == index_ids[columns])
        return np.where(
            is_self, -np.inf, dots / (query_norms[rows] * index_norms[columns])
        )

    results, n_exact = [], 0
    n_seeds = min(len(block), _SEEDS_PER_NEIGHBOUR * k)
    for batch_rows in np.array_split(
        np.arange(len(queries)), len(queries) * len(block) // _MAX_BATCH_VALUES + 1
    ):
        estimates = rotated[batch_rows] @ scaled_signs.T + shift
        seeds = np.argpartition(estimates, -n_seeds, axis=1)[:, -n_seeds:]
        seed_scores = np.sort(
            compute_cosines(np.repeat(batch_rows, n_seeds), seeds.ravel()).reshape(
                seeds.shape
            ),
            axis=1,
        )
        thresholds = (
            seed_scores[:, -min(k, n_seeds)]
            - unit_queries[batch_rows] @ quantizer.centre
            - _ROUNDING_TOLERANCE
        )
        upper_bounds = estimates + np.outer(
            confidence * _row_norms(rotated[batch_rows]), spread
        )
        candidate_mask = upper_bounds >= thresholds[:, None].astype(np.float32)
        np.put_along_axis(candidate_mask, seeds, True, axis=1)

        rows, columns = np.nonzero(candidate_mask)
        scores = compute_cosines(batch_rows[rows], columns)
        n_exact += len(scores)
        order = np.lexsort((index_ids[columns], -scores, rows))
        top_k = order[(positions_in_runs(rows) < k) & (scores[order] > -np.inf)]
        results.append(
            pa.record_batch(
                [
                    query_ids[batch_rows[rows[top_k]]],
                    index_ids[columns[top_k]],
                    scores[top_k],
                ],
                _RESULT_SCHEMA,
            )
        )
    return pa.Table.from_batches(results), n_exact


def _limit_duplicate_vectors(block: pa.Table, max_copies: int) -> pa.Table:
    """Keep the ``max_copies`` rows with the smallest ids for each distinct vector."""
    matrix = _to_matrix(block["vector"].combine_chunks(), 1)
    vector_bytes = buffers_to_strings(
        matrix.ravel(), np.arange(len(block) + 1) * matrix[0].nbytes
    )
    group_ids = vector_bytes.dictionary_encode().indices.to_numpy()
    order = np.lexsort((block["vec_id"].to_numpy(), group_ids))
    return block.take(order[positions_in_runs(group_ids[order]) < max_copies])


def _to_matrix(vectors: pa.ListArray, min_width: int) -> np.ndarray:
    values, offsets = lists_to_buffers(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix * matrix).sum(axis=1))


def _to_unit_vectors(vectors: pa.ListArray, width: int) -> np.ndarray:
    matrix = _to_matrix(vectors, width)
    return matrix / _row_norms(matrix)[:, None]


def _sum_unit_vectors(batches: Batches, width: int) -> Batches:
    totals = sum(
        (_to_unit_vectors(batch["vector"], width).sum(axis=0) for batch in batches),
        np.zeros(width),
    )
    yield pa.record_batch(
        {"axis": np.flatnonzero(totals), "total": totals[totals != 0]}
    )


def _encode_batches(batches: Batches, quantizer: Quantizer) -> Batches:
    rotation = quantizer.rotation()
    n_bits = quantizer.n_bits
    for batch in batches:
        residuals = (
            _to_unit_vectors(batch["vector"], len(quantizer.centre)) - quantizer.centre
        )
        rotated = residuals @ rotation
        squared_norms = _row_norms(residuals) ** 2
        scale = squared_norms / np.maximum(
            np.abs(rotated).sum(axis=1), np.finfo(float).tiny
        )
        spread = np.sqrt(
            np.maximum(n_bits * scale**2 - squared_norms, 0) / (n_bits - 1)
        )
        codes = buffers_to_strings(
            np.packbits(rotated > 0), np.arange(len(batch) + 1) * (n_bits // 8)
        ).cast(pa.binary())
        scalars = [
            values.astype(np.float32)
            for values in (scale, spread, residuals @ quantizer.centre)
        ]
        names = [*batch.schema.names, "code", "scale", "spread", "shift"]
        yield pa.record_batch([*batch.columns, codes, *scalars], names)
