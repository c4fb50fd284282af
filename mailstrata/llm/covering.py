"""Hamming-distance similarity join on 64-bit fingerprints using anchor points (Afrati et al., ICDE 2012).

The anchors are the codewords of a covering code, so every fingerprint has a *home* anchor within the covering
radius. Each fingerprint is replicated to every anchor within that radius plus the threshold, which by the
triangle inequality includes the home anchors of all its neighbours. Each anchor then compares its home
fingerprints with all fingerprints it received.

A single code over all 64 bits would have either few anchors or thousands of replicas per fingerprint. The bits
are therefore split into blocks, each with its own code. The threshold is divided among the blocks so that any
two neighbours are within the block threshold in at least one block. A distance of four bits has a replication
factor of 39, with no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    when,
    xxhash64,
)

from mailstrata.llm.arrays import (
    lengths_to_offsets,
    iter_batch_slices,
    concat_ranges,
    find_run_offsets,
)
from mailstrata.llm.stars import EDGE_SCHEMA, build_edge_batch, build_spanning_stars
from mailstrata.llm.tasks import Batches, map_batches, iter_group_batches
from mailstrata.scratch import materialize

MAX_ANCHOR_ROWS = 1 << 20

_PAIR_BATCH_SIZE = 1 << 20
# Below this many home fingerprints, brute-force comparison is cheaper than re-sorting the anchor's rows.
_HOME_ROWS_THRESHOLD = 256


@dataclass(frozen=True)
class BlockCode:
    """A linear covering code on ``width`` bits starting at bit ``shift``, for a ``threshold`` of 0 or 1.

    Threshold 1 uses the longest Hamming code that fits, with its columns repeated up to ``width``; its
    covering radius is 1. For threshold 0 every word is an anchor, and the radius is 0.
    """

    shift: int
    width: int
    threshold: int

    @property
    def radius(self) -> int:
        return self.threshold

    @property
    def n_checks(self) -> int:
        return (self.width + 1).bit_length() - 1 if self.radius else 0

    @property
    def mask(self) -> int:
        return (1 << self.width) - 1 << self.shift

    @cached_property
    def bit_syndromes(self) -> dict[int, int]:
        """The columns of the parity-check matrix, keyed by the mask of the corresponding fingerprint bit."""
        n_columns = (1 << self.n_checks) - 1
        return {
            1 << self.shift + bit: bit % n_columns + 1 if n_columns else 0
            for bit in range(self.width)
        }

    @cached_property
    def steps(self) -> list[list[int]]:
        """For each syndrome, the XOR masks that map a word to the anchors in range, home anchor first."""
        masks: list[list[int]] = [[] for _ in range(1 << self.n_checks)]
        for n_flips in range(self.radius + self.threshold + 1):
            for flips in combinations(self.bit_syndromes, n_flips):
                masks[reduce(xor, map(self.bit_syndromes.get, flips), 0)].append(
                    sum(flips)
                )
        return masks

    def steps_from(self, word: Column) -> Column:
        """Return the entry of :attr:`steps` for the syndrome of ``word``."""
        syndrome = lit(0)
        for check in range(self.n_checks):
            parity_mask = sum(
                bit for bit, column in self.bit_syndromes.items() if column >> check & 1
            )
            syndrome += (
                bit_count(word.bitwiseAND(expr(_to_long_literal(parity_mask))))
                % 2
                * (1 << check)
            )
        lookup_sql = ", ".join(
            f"array({', '.join(map(_to_long_literal, steps))})" for steps in self.steps
        )
        return expr(f"array({lookup_sql})")[syndrome]


def build_block_codes(max_distance: int) -> list[BlockCode]:
    """Split the 64 bits into block codes such that the sum of ``threshold + 1`` exceeds ``max_distance``.

    A block with threshold 1 is 1.5 times as wide as one with threshold 0, which balances the load across anchors.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("The distance must be from 0 to 31 bits.")
    thresholds = [1] * ((max_distance + 1) // 2) + [0] * ((max_distance + 1) % 2)
    cumulative_weights = lengths_to_offsets([2 + threshold for threshold in thresholds])
    bounds = (64 * cumulative_weights // cumulative_weights[-1]).tolist()
    return [
        BlockCode(low, high - low, threshold)
        for low, high, threshold in zip(bounds, bounds[1:], thresholds)
    ]


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_anchor_rows: int = MAX_ANCHOR_ROWS
) -> DataFrame:
    """Return edges with the same connected components as the graph of all pairs within ``max_distance``.

    Each input row has an ``id`` and a distinct ``fingerprint``. Tasks emit a spanning forest of the edges they
    find rather than all pairs in a group. An anchor that would receive more than about ``max_anchor_rows`` rows
    is split into chunks, and each pair of chunks is compared in its own cell.
    """
    codes = build_block_codes(max_distance)
    block_words = [
        col("fingerprint").bitwiseAND(expr(_to_long_literal(code.mask)))
        for code in codes
    ]
    words = fingerprints.select(
        "id", "fingerprint", posexplode(array(*block_words)).alias("block", "word")
    )
    skewed_anchors = materialize(
        _find_skewed_anchors(words, codes, max_anchor_rows), "crowded-anchors"
    )

    n_chunks = coalesce("n_chunks", lit(1))
    chunk = pmod(xxhash64("fingerprint"), n_chunks)
    other_chunk = col("partner")
    # Cells with colliding hashes are searched together, which cannot produce false positives.
    cell = F.hash(
        "block", "anchor", least(chunk, other_chunk), greatest(chunk, other_chunk)
    )
    replicated = (
        _explode_anchors(words, codes)
        .join(skewed_anchors, ["block", "anchor"], "left")
        .withColumn("partner", explode(sequence(lit(0), n_chunks - 1)))
        .select(cell.alias("cell"), "id", "fingerprint", "at_home")
    )
    partitioned = replicated.repartition("cell").sortWithinPartitions("cell")
    return map_batches(
        partitioned, partial(_link_cells, max_distance=max_distance), EDGE_SCHEMA
    )


def find_close_pairs(
    cells: np.ndarray,
    ids: np.ndarray,
    fingerprints: np.ndarray,
    is_home: np.ndarray,
    max_distance: int,
) -> Iterator[np.ndarray]:
    """Yield arrays of id pairs within ``max_distance`` that share a cell and include at least one home row.

    ``cells`` must be sorted.
    """
    offsets = find_run_offsets(cells)
    sizes = np.diff(offsets)
    to_compare = is_home.copy()
    for cell in np.flatnonzero(
        np.add.reduceat(is_home, offsets[:-1]) > _HOME_ROWS_THRESHOLD
    ):
        rows = slice(offsets[cell], offsets[cell + 1])
        for keys, order in _find_cell_splits(
            fingerprints[rows], is_home[rows], max_distance
        ):
            to_compare[rows] = False
            yield from find_close_pairs(
                keys,
                ids[rows][order],
                fingerprints[rows][order],
                is_home[rows][order],
                max_distance,
            )

    home_rows = np.flatnonzero(to_compare)
    home_cells = np.searchsorted(offsets, home_rows, side="right") - 1
    for batch in iter_batch_slices(
        lengths_to_offsets(sizes[home_cells]), _PAIR_BATCH_SIZE
    ):
        n_candidates = sizes[home_cells[batch]]
        left = np.repeat(home_rows[batch], n_candidates)
        right = concat_ranges(offsets[home_cells[batch]], n_candidates)
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        ) & (left != right)
        yield np.column_stack([ids[left[is_match]], ids[right[is_match]]])


def _to_long_literal(bits: int) -> str:
    """Format an unsigned 64-bit value as a signed SQL BIGINT literal."""
    return f"{bits - (bits >> 63 << 64)}L"


def _explode_anchors(words: DataFrame, codes: list[BlockCode]) -> DataFrame:
    """Explode each row into one row per ``anchor`` in range of its ``word``."""
    word = col("word")
    flip_masks = coalesce(
        *[
            when(col("block") == block, code.steps_from(word))
            for block, code in enumerate(codes)
        ]
    )
    exploded = words.select("*", posexplode_outer(flip_masks).alias("choice", "step"))
    return exploded.withColumns(
        {"anchor": word.bitwiseXOR(col("step")), "at_home": col("choice") == 0}
    )


def _find_skewed_anchors(
    words: DataFrame, codes: list[BlockCode], max_rows: int
) -> DataFrame:
    """Return the anchors that need more than one chunk, with their chunk counts.

    Rare words are not counted, since together they add at most ``max_rows`` rows to an anchor.
    """
    max_words_per_anchor = max(sum(map(len, code.steps)) for code in codes)
    frequent_words = (
        words.groupBy("block", "word")
        .count()
        .filter(col("count") * max_words_per_anchor > max_rows)
    )
    n_chunks = ceil(F.sum("count") / max_rows).alias("n_chunks")
    return (
        _explode_anchors(frequent_words, codes)
        .groupBy("block", "anchor")
        .agg(n_chunks)
        .filter(col("n_chunks") > 1)
    )


def _find_cell_splits(
    fingerprints: np.ndarray, is_home: np.ndarray, max_distance: int
) -> list[tuple[np.ndarray, ...]]:
    """Return splits of a cell such that every close pair shares a key in at least one split.

    Bits are assigned round-robin to ``max_distance + 1`` sets, so two neighbours agree on at least one whole set.
    Each split is a tuple of the sorted keys and the row indices that sort them. The list is empty if splitting
    would save too few comparisons.
    """
    bit_counts = np.array(
        [np.count_nonzero(fingerprints & np.uint64(1 << bit)) for bit in range(64)]
    )
    bits_by_balance = np.argsort(np.abs(2 * bit_counts - len(fingerprints))).tolist()
    splits, n_pairs = [], 0
    for split_index in range(max_distance + 1):
        keys = fingerprints & np.uint64(
            sum(1 << bit for bit in bits_by_balance[split_index :: max_distance + 1])
        )
        order = np.argsort(keys)
        offsets = find_run_offsets(keys[order])
        n_pairs += np.add.reduceat(is_home[order], offsets[:-1]) @ np.diff(offsets)
        splits.append((keys[order], order))
    return splits if 2 * n_pairs < is_home.sum() * len(fingerprints) else []


def _link_cells(batches: Batches, max_distance: int) -> Batches:
    for table in iter_group_batches(batches, "cell"):
        cells, ids, fingerprints, is_home = (
            column.to_numpy() for column in table.columns
        )
        edges = [np.empty((0, 2), np.int64)]
        n_new_edges = 0
        for pairs in find_close_pairs(
            cells, ids, fingerprints.view(np.uint64), is_home, max_distance
        ):
            edges.append(pairs)
            n_new_edges += len(pairs)
            if n_new_edges > _PAIR_BATCH_SIZE:
                edges = [build_spanning_stars(np.concatenate(edges))]
                n_new_edges = 0
        yield build_edge_batch(np.concatenate(edges))
