"""Pairwise comparison of index bucket members in tiles of bounded size.

Each bucket is split into blocks, and a tile is one block or a pair of blocks. Candidate pairs exist
only as array indices in the task that processes their tile and are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.llm.batches import (
    bounded_slices,
    map_batches,
    offsets,
    run_ids,
    concat_ranges,
    run_starts,
)
from hitparade.operators.joins import join_spread
from hitparade.storage import materialize

_PAIRS_PER_BATCH = 1 << 15
_LEFT, _ALONE, _RIGHT = -1, 0, 1


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by the integer ``keys`` and ``order``.

    Unlike ``applyInArrow``, this handles thousands of small groups in one call. The caller must
    bound the group size.
    """
    grouped = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return map_batches(
        grouped, lambda batches: map(func, _rebatch_by_group(batches, keys)), schema
    )


def assign_to_tiles(
    members: DataFrame, bucket_keys: Sequence[str], block_weight: int
) -> DataFrame:
    """Replicate members to tiles, covering each differently labelled pair in a bucket exactly once.

    ``members`` has the ``bucket_keys`` columns, ``node``, ``weight`` and a ``label`` shared by
    members known to be connected. Adds ``tile``, unique within the bucket, and ``side``.

    A bucket's core is the members whose label has the highest total weight. Core blocks are paired
    with non-core blocks but not with each other, so the cost of a duplicate group is linear in its
    size.
    """
    unresolved_buckets = (
        members.groupBy(*bucket_keys, "label")
        .agg(F.sum("weight").alias("weight"), F.count("*").alias("members"))
        .groupBy(*bucket_keys)
        .agg(
            F.max(F.struct("weight", "label")).alias("core"),
            F.sum("weight").alias("total"),
            F.sum("members").alias("members"),
        )
        .filter("total > core.weight")
    )
    core_blocks = F.ceil(F.col("core.weight") / block_weight)
    non_core_blocks = F.ceil((F.col("total") - F.col("core.weight")) / block_weight)
    fits_one_block = F.col("total") <= block_weight
    in_core = F.col("label") == F.col("core.label")
    block_id = (
        F.when(fits_one_block, 0)
        .when(in_core, non_core_blocks + F.pmod(F.xxhash64("node"), core_blocks))
        .otherwise(F.pmod(F.xxhash64("node"), non_core_blocks))
    )
    num_tiles = (
        F.when(fits_one_block, 1)
        .when(in_core, non_core_blocks)
        .otherwise(non_core_blocks + core_blocks)
    )
    return (
        join_spread(
            members,
            materialize(unresolved_buckets, "open-buckets"),
            bucket_keys,
            "members",
        )
        .select(
            "*",
            block_id.alias("own"),
            F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("met"),
        )
        .select(
            *members.drop("weight").columns,
            F.expr("shiftleft(least(own, met), 32) + greatest(own, met) AS tile"),
            F.expr("tinyint(sign(own - met)) AS side"),
        )
    )


def assign_to_single_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles like ``assign_to_tiles``, for buckets known to fit in one block."""
    return members.selectExpr("*", "0L AS tile", f"tinyint({_ALONE}) AS side")


def tile_pairs(members: pa.RecordBatch, bucket_keys: Sequence[str]) -> Iterator[tuple]:
    """Yield left and right index arrays to compare. Tiles must be complete and sorted by side."""
    side = members["side"].to_numpy()
    label = members["label"].to_numpy()
    sizes = _group_sizes(members, [*bucket_keys, "tile"])
    bounds, tile_ids = offsets(sizes), run_ids(sizes)
    tile_ends = bounds[1:][tile_ids]
    right_counts = np.diff(offsets(side == _RIGHT)[bounds])[tile_ids]
    following_counts = tile_ends - np.arange(len(side)) - 1
    pair_counts = np.select(
        [side == _LEFT, side == _ALONE], [right_counts, following_counts], 0
    )
    for rows in bounded_slices(pair_counts, _PAIRS_PER_BATCH):
        counts = pair_counts[rows]
        left = rows.start + run_ids(counts)
        right = concat_ranges(tile_ends[rows] - counts, counts)
        labels_differ = label[left] != label[right]
        yield left[labels_differ], right[labels_differ]


class UnionFind:
    """Vectorized union-find over the row indices of a batch."""

    def __init__(self, size: int):
        self._parent = np.arange(size)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        ancestors = self._parent[nodes]
        while ((parents := self._parent[ancestors]) != ancestors).any():
            self._parent[ancestors] = self._parent[parents]
            ancestors = self._parent[ancestors]
        self._parent[nodes] = ancestors
        return ancestors

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left, right = self.roots(left), self.roots(right)
            roots_differ = left != right
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(
                self._parent, np.maximum(left, right), np.minimum(left, right)
            )


def _group_sizes(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    return np.diff(
        run_starts(*(batch[key].to_numpy() for key in keys)), append=len(batch)
    )


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = len(combined) - _group_sizes(combined, keys)[-1]
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending
