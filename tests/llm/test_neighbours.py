"""Tests for recall and candidate pruning in nearest neighbour search with one-bit quantization."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest

from mailstrata.llm import queries
from mailstrata.llm.neighbours import CONFIDENCE, build_index, search, search_block

VECTOR_SCHEMA = (
    "vec_id long, embedding array<float>, vector string, score string, rank string"
)


def create_vectors_df(spark, rows):
    return spark.createDataFrame(
        [(*row, "extra", "extra", None) for row in rows], VECTOR_SCHEMA
    )


def brute_force(vectors_by_id: dict[int, np.ndarray], query_ids, k: int):
    unit_vectors = {
        vec_id: vector / np.linalg.norm(vector)
        for vec_id, vector in vectors_by_id.items()
    }
    for query_id in query_ids:
        ranked = sorted(
            (-(unit_vectors[query_id] * vector).sum(), vec_id)
            for vec_id, vector in unit_vectors.items()
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        )


def test_job_meets_recall_target_with_exact_scores(spark, samples):
    rows = pq.read_table(samples / "sf0.1/embeddings.parquet").to_pylist()
    vectors_by_id = {row["vec_id"]: np.array(row["embedding"]) for row in rows}
    query_ids = [vec_id for vec_id in vectors_by_id if vec_id % 50 == 0]
    expected = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in brute_force(vectors_by_id, query_ids, 5)
    }
    neighbours_df = queries.nearest_neighbours(spark, str(samples / "sf0.1"))
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    scores = {(row.query_id, row.vec_id): row.score for row in neighbours_df.collect()}
    hits = scores.keys() & expected.keys()
    assert len(scores) == len(expected) and len(hits) >= 0.98 * len(expected)
    assert all(
        scores[pair] == pytest.approx(expected[pair], abs=1e-14) for pair in hits
    )


def test_error_bounds_prune_most_exact_cosine_computations(spark):
    points = np.random.default_rng(0).normal(size=(3000, 48)) + 0.5
    index = build_index(create_vectors_df(spark, list(enumerate(points.tolist()))))
    block = index.rows.toArrow()
    approximate, n_exact = search_block(
        block[:50], block, index.quantizer, 5, True, CONFIDENCE
    )
    exhaustive, n_exhaustive = search_block(
        block[:50], block, index.quantizer, 5, True, 1000.0
    )
    assert n_exhaustive == 50 * 3000 and n_exact < 0.15 * n_exhaustive
    assert (
        np.mean(approximate["vec_id"].to_numpy() == exhaustive["vec_id"].to_numpy())
        >= 0.97
    )


def test_duplicate_vectors_avoid_all_pairs_comparison(spark):
    vector = np.random.default_rng(2).normal(size=16).tolist()
    index = build_index(
        create_vectors_df(spark, [(vec_id, vector) for vec_id in range(1000)])
    )
    block = index.rows.toArrow()
    actual, n_exact = search_block(block, block, index.quantizer, 5, True, CONFIDENCE)
    expected = {
        (query_id, vec_id)
        for query_id in range(1000)
        for vec_id in sorted(set(range(6)) - {query_id})[:5]
    }
    assert (
        set(zip(actual["query_id"].to_pylist(), actual["vec_id"].to_pylist()))
        == expected
    )
    assert n_exact == 1000 * 6


def test_edge_case_vectors_and_ties_across_blocks_match_brute_force(spark):
    points = np.random.default_rng(1).integers(-9, 10, size=(40, 6)).astype(float)
    valid_vectors = dict(enumerate(points)) | {100 + i: points[0] for i in range(20)}
    invalid_vectors = [
        None,
        [],
        [0.0] * 6,
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        (vec_id, vector.tolist()) for vec_id, vector in valid_vectors.items()
    ] + list(enumerate(invalid_vectors, 200))
    vectors_df = create_vectors_df(
        spark, [*rows, rows[3], (None, [1.0] * 6), (50, [3.0, 4.0])]
    )
    valid_vectors[50] = np.array([3.0, 4.0, 0, 0, 0, 0])
    actual = sorted(
        map(
            tuple,
            search(build_index(vectors_df), vectors_df, 5, block_values=100).collect(),
        )
    )
    expected = sorted(brute_force(valid_vectors, valid_vectors, 5))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-14
    )


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    duplicates_df = create_vectors_df(spark, [(1, [2.0, 0.0]), (2, [2.0, 0.0])])
    empty_df = create_vectors_df(spark, [])
    index = build_index(duplicates_df)
    assert sorted(map(tuple, search(index, duplicates_df, 5).collect())) == [
        (1, 1, 2, 1.0),
        (2, 1, 1, 1.0),
    ]
    assert (
        search(index, empty_df, 5).collect()
        == search(build_index(empty_df), duplicates_df, 5).collect()
        == []
    )
