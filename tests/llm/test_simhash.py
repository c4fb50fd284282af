"""Tests that anchor-based SimHash grouping matches an all-pairs fingerprint comparison."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from hypothesis import given

from mailstrata.llm import queries
from mailstrata.llm.covering import (
    build_block_codes,
    find_close_pairs,
    find_spanning_edges,
)
from mailstrata.llm.simhash import (
    compute_simhash,
    group_fingerprints,
    group_near_duplicates,
)
from mailstrata.llm.stars import find_connected_components
from tests.llm.support import (
    documents,
    reference_components,
    get_valid_documents,
    edge_case_documents,
    generate_text,
    has_same_rows,
    tricky_texts,
)


def reference_fingerprint(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(bits: int) -> int:
    return bits - 2**64 if bits >= 2**63 else bits


def all_close_pairs(fingerprints, max_distance: int) -> set[tuple[int, int]]:
    fingerprints = np.array(fingerprints, np.uint64)
    is_close = np.triu(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance, 1
    )
    return set(map(tuple, np.argwhere(is_close).tolist()))


def brute_force(rows):
    ids, fingerprints = zip(
        *(
            (doc_id, reference_fingerprint(text))
            for doc_id, text in get_valid_documents(rows)
        )
    )
    components = reference_components(
        ids, [(ids[i], ids[j]) for i, j in all_close_pairs(fingerprints, 4)]
    )
    return [
        (doc_id, bits, components[doc_id]) for doc_id, bits in zip(ids, fingerprints)
    ]


def flip_bits(rng: random.Random, bits: int, n_flips: int, positions=range(64)) -> int:
    return bits ^ sum(1 << bit for bit in rng.sample(positions, n_flips))


@given(tricky_texts)
def test_simhash_matches_reference_implementation(text):
    assert compute_simhash(text.encode()) == signed(reference_fingerprint(text))


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 4, 7, 31])
def test_block_codes_partition_all_bits_and_respect_covering_radius(max_distance):
    codes = build_block_codes(max_distance)
    assert sum(code.mask for code in codes) == 2**64 - 1
    assert sum(code.threshold + 1 for code in codes) == max_distance + 1
    assert all(
        steps[0].bit_count() <= code.radius for code in codes for steps in code.steps
    )


@pytest.mark.parametrize(
    "max_distance, max_anchor_rows", [(4, 1 << 20), (4, 20), (1, 1 << 20)]
)
def test_grouping_handles_distance_boundary_and_dense_clusters(
    spark, many_partitions, max_distance, max_anchor_rows
):
    rng = random.Random(max_distance)
    centres = [rng.getrandbits(64) for _ in range(600)]
    fingerprints = centres + [
        flip_bits(rng, bits, max_distance + i % 2) for i, bits in enumerate(centres)
    ]
    fingerprints += [
        flip_bits(rng, centres[0], 6, range(0, 64, 2)) for _ in range(300)
    ] + [centres[1]] * 200
    fingerprints_df = spark.createDataFrame(
        list(enumerate(map(signed, fingerprints))), "doc_id long, fingerprint long"
    )
    expected = reference_components(
        range(len(fingerprints)), all_close_pairs(fingerprints, max_distance)
    )
    groups_df = group_fingerprints(fingerprints_df, max_distance, max_anchor_rows)
    assert has_same_rows(groups_df, expected.items(), "doc_id", "component_id")


def test_oversized_bucket_is_split_without_losing_pairs():
    rng = random.Random(5)
    fingerprints = [rng.getrandbits(40) for _ in range(1000)]
    fingerprints += [
        flip_bits(rng, bits, 4 + i % 2, range(40))
        for i, bits in enumerate(fingerprints)
    ]
    columns = (
        np.zeros(2000),
        np.arange(2000),
        np.array(fingerprints, np.uint64),
        np.ones(2000, bool),
    )
    pair_batches = list(find_close_pairs(*columns, max_distance=4))
    assert len(pair_batches) == 5
    assert {
        tuple(sorted(pair)) for pairs in pair_batches for pair in pairs.tolist()
    } == all_close_pairs(fingerprints, 4)


def test_clique_yields_spanning_edges_instead_of_all_pairs(spark):
    fingerprints = [1 << i | 1 << j for i in range(40) for j in range(i)]
    fingerprints_df = spark.createDataFrame(
        list(enumerate(fingerprints)), "id long, fingerprint long"
    )
    assert (
        len(fingerprints) - 1
        <= find_spanning_edges(fingerprints_df, 4).count()
        < 8 * len(fingerprints)
    )


def test_long_chain_forms_one_connected_component(spark, many_partitions):
    ids = random.Random(1).sample(range(5, 5000), 60)
    edges = [(max(pair), min(pair)) for pair in zip(ids, ids[1:])] + [(2, 1)]
    components_df = find_connected_components(
        spark.createDataFrame(edges, "child long, parent long")
    )
    assert has_same_rows(
        components_df,
        [(node_id, min(ids)) for node_id in ids if node_id > min(ids)] + [(2, 1)],
    )


def test_edge_cases_match_brute_force_and_near_duplicate_is_detected(spark):
    rows = edge_case_documents() + [
        (30, generate_text(70, 3000)),
        (31, generate_text(70, 3000).upper() + " one more"),
    ]
    expected = brute_force(rows)
    assert {doc_id: component for doc_id, _, component in expected}[31] == 30
    assert has_same_rows(
        group_near_duplicates(documents(spark, rows)),
        [(row[0], signed(row[1]), row[2]) for row in expected],
    )


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_job_outputs_hexadecimal_fingerprints(spark, samples):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(samples / "sf0.001/documents.parquet").to_pylist()
    ]
    expected = [
        (doc_id, f"{bits:016x}", component)
        for doc_id, bits, component in brute_force(rows)
    ]
    assert has_same_rows(
        queries.simhash_groups(spark, str(samples / "sf0.001")), expected
    )
