"""An LSH forest (Bawa et al., 2005) stored as sorted MinHash signatures.

Each tree reads a text's signature from a different offset, as a path of one-byte labels. Sorting
the paths makes each text adjacent to those with which it shares the longest prefix. Range
partitioning spreads even the densest part of a tree across many tasks.

Texts that share the first ``REGION_DEPTH`` labels form a region (an LSH bucket). There are enough
trees for two near duplicates to share a region in at least one with high probability. Depth is
adaptive: a prefix is extended until it matches at most ``LEAF_SIZE`` texts, which become candidate
pairs. A region that needs a longer prefix is flagged as crowded, as some of its pairs are skipped.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.hashing import GOLDEN_RATIO_64, mix64
from wardlens.llm.shingles import JaccardRule

REGION_DEPTH = 6
BRANCH_DEPTH = 7
LEAF_SIZE = 4

# Probability that two texts exactly at the similarity threshold share no region.
FALSE_NEGATIVE_PROBABILITY = 1e-6

_SHINGLE_BATCH_SIZE = 1024


class MinHasher:
    """Computes MinHash signatures with ``REGION_DEPTH`` one-byte labels per tree."""

    def __init__(self, rule: JaccardRule):
        miss_prob = 1 - (rule.percent / 100) ** REGION_DEPTH
        n_trees = (
            math.ceil(math.log(FALSE_NEGATIVE_PROBABILITY, miss_prob))
            if miss_prob
            else 1
        )
        seeds = mix64(
            np.arange(1, max(n_trees, 3) * REGION_DEPTH + 1, dtype=np.uint64)
            * GOLDEN_RATIO_64
        )
        self._multipliers = (seeds.astype(np.uint32) | 1)[:, None]

    def __call__(self, shingles: np.ndarray) -> bytes:
        values = shingles.astype(np.uint32)
        min_hashes = np.full(len(self._multipliers), 2**32 - 1, np.uint32)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = self._multipliers * values[start : start + _SHINGLE_BATCH_SIZE]
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return min_hashes.astype(np.uint8).tobytes()


def find_candidate_neighbours(signatures: DataFrame, rule: JaccardRule) -> DataFrame:
    """Find candidate pairs among distinct rows of ``node``, ``n_shingles`` and ``signature``.

    Each output row is either a candidate pair (``node``, ``other``, their common prefix ``depth``
    and a ``crowded`` flag) or, if ``other`` is null, marks ``node`` as in a crowded ``region``.
    """
    paths = signatures.mapInArrow(
        _build_tree_paths, "region long, branch long, node binary, n_shingles long"
    )
    # Break ties differently in each tree, so that identical paths get different neighbours.
    sorted_paths = paths.orderBy("region", "branch", F.xxhash64("node", "region"))
    schema = "node binary, other binary, depth long, crowded boolean, region long"
    return sorted_paths.mapInArrow(partial(_find_neighbours, rule.percent), schema)


def _build_tree_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        signatures = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint8)
        labels = signatures.reshape(len(batch), -1)
        trees = np.arange(labels.shape[1] // REGION_DEPTH)

        def pack_labels(levels: range, prefix) -> np.ndarray:
            for level in levels:
                prefix = prefix << 8 | labels.take(
                    trees * REGION_DEPTH + level, 1, mode="wrap"
                )
            return prefix.ravel()

        row_indices = np.repeat(np.arange(len(batch)), len(trees))
        yield pa.record_batch(
            {
                "region": pack_labels(range(REGION_DEPTH), trees),
                "branch": pack_labels(
                    range(REGION_DEPTH, REGION_DEPTH + BRANCH_DEPTH), 0 * trees
                ),
                "node": batch["node"].take(row_indices),
                "n_shingles": batch["n_shingles"].take(row_indices),
            }
        )


def _find_neighbours(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        regions = batch["region"].to_numpy()
        sizes = batch["n_shingles"].to_numpy()
        prefix_lengths = _common_prefix_lengths(regions, batch["branch"].to_numpy())
        leaf_depths = _leaf_depths(prefix_lengths)
        # Treat the first and last regions as crowded, as they may span a batch boundary.
        crowded = (
            (leaf_depths > REGION_DEPTH)
            | (regions == regions[0])
            | (regions == regions[-1])
        )

        depths = prefix_lengths
        for offset in range(1, LEAF_SIZE):
            min_depths = leaf_depths[: len(depths)] if offset > 1 else REGION_DEPTH
            left = np.flatnonzero(depths >= min_depths)
            pair_sizes = np.array([sizes[left], sizes[left + offset]])
            left = left[
                100 * pair_sizes.min(axis=0) >= percent * pair_sizes.max(axis=0)
            ]
            nodes = batch["node"].take(left)
            neighbours = batch["node"].take(left + offset)
            yield _to_candidate_batch(
                nodes, neighbours, depths[left], crowded[left], regions[left]
            )
            depths = np.minimum(depths[:-1], prefix_lengths[offset:])

        indices = np.flatnonzero(crowded)
        nodes = batch["node"].take(indices)
        nulls = pa.nulls(len(indices), batch["node"].type)
        yield _to_candidate_batch(
            nodes, nulls, leaf_depths[indices], crowded[indices], regions[indices]
        )


def _to_candidate_batch(*columns) -> pa.RecordBatch:
    return pa.record_batch(
        list(columns), ["node", "other", "depth", "crowded", "region"]
    )


def _common_prefix_lengths(regions: np.ndarray, branches: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each path and the next, or 0 if their regions differ."""
    diff_bits = branches[1:] ^ branches[:-1]
    branch_prefix_lengths = sum(
        diff_bits >> 8 * level == 0 for level in range(BRANCH_DEPTH)
    )
    return np.where(
        regions[1:] == regions[:-1], REGION_DEPTH + branch_prefix_lengths, 0
    )


def _leaf_depths(prefix_lengths: np.ndarray) -> np.ndarray:
    """Return the length of each path's shortest prefix that matches at most ``LEAF_SIZE`` paths."""
    depths = np.full(len(prefix_lengths) + 1, REGION_DEPTH)
    for depth in range(REGION_DEPTH, REGION_DEPTH + BRANCH_DEPTH + 1):
        subtree_ids = np.append(0, np.cumsum(prefix_lengths < depth))
        depths += np.bincount(subtree_ids)[subtree_ids] > LEAF_SIZE
    return depths
