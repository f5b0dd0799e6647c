"""Cluster near-duplicate embeddings using a pivot-permutation index.

Similar vectors rank a set of reference points, the *pivots*, in nearly the same order by distance
(Chavez, Figueroa and Navarro, 2008). Each vector is represented by its nearest pivots and added to
one posting list for each pair among the first few. Members of a list that share enough pivots are
candidates, and only their vectors are fetched to verify cosine similarity.

Identical vectors are indexed once, and long posting lists are split into tiles. A pair is checked
only in the first list it shares, so each edge is counted once without materializing pairs as rows.
A large group of near-duplicates is handled as a *clique*: all members lie within half the threshold
angle of one vector, so one cosine computation per member proves that they are all linked.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.functions.vectors import dot
from hitparade.llm.batches import bounded_slices, map_batches, offsets, concat_ranges
from hitparade.llm.tiles import (
    UnionFind,
    assign_to_single_tiles,
    assign_to_tiles,
    map_groups,
    tile_pairs,
)
from hitparade.operators.components import connected_components
from hitparade.operators.joins import join_lookup, join_spread
from hitparade.storage import materialize

BLOCK_VECTORS = 512

_VALUES_PER_BATCH = 1 << 21
_MAX_PIVOT_VALUES = 1 << 24
_ROUNDING_TOLERANCE = 1e-9
_POSTING_LIST_KEYS = ["space", "pair"]
_TILE_KEYS = [*_POSTING_LIST_KEYS, "tile"]


@dataclass(frozen=True)
class PivotIndex:
    """Configuration for the pivot-permutation index. Increasing ``listed`` improves recall.

    The pivot count is about four times the square root of the vector count, clamped between
    ``min_pivots`` and ``max_pivots``. Pivots come from a seeded sample of at most ``max_pivots``
    vectors.
    """

    described: int = 24
    listed: int = 8
    min_shared: int = 7
    min_pivots: int = 1024
    max_pivots: int = 16_384
    seed: int = 0

    def __post_init__(self):
        has_valid_counts = (
            2 <= self.listed <= self.described and self.min_shared <= self.described
        )
        if not has_valid_counts or not 0 < self.min_pivots <= self.max_pivots < 2**15:
            raise ValueError(
                "listed and shared pivots must be among the described, under 32,768"
            )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    within: str | None = None,
    index: PivotIndex = PivotIndex(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if their vectors have the same dimension, their ``within`` values are equal
    and their double-precision cosine similarity is at least ``threshold``. ``n_links`` counts the
    other rows linked directly. ``component_id`` is the smallest integer id in the connected
    component, and the row with that id is kept.

    A row has no links and is kept if its id, ``within`` value or vector is null, or if the vector
    is empty, all zeros or has a null or non-finite element. Repeated rows are treated like any
    other duplicate, and rows with the same id share a component. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    rows = embeddings.select(
        F.col(id_column).cast("long").alias("vec_id"),
        (F.col(within) if within else F.lit(0)).alias("scope"),
        F.col(vector_column).alias("vector"),
    )
    is_valid = F.expr(
        "vec_id IS NOT NULL AND scope IS NOT NULL AND exists(vector, x -> x != 0)"
        " AND forall(vector, x -> abs(x) < double('infinity'))"
    )
    digest = F.struct(
        *(F.xxhash64(F.lit(salt), "scope", "vector").alias(salt) for salt in "ab")
    )
    rows = rows.withColumn("digest", F.when(is_valid, digest))
    distinct_vectors = (
        rows.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.any_value(F.xxhash64("scope", F.size("vector"))).alias("space"),
            F.any_value("vector").alias("vector"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    distinct_vectors = materialize(distinct_vectors, "distinct-vectors")
    matches = materialize(
        _find_matches(distinct_vectors, threshold, index), "vector-matches"
    )

    node_lookup = distinct_vectors.select("digest", "node", "first_id", "copies")
    members = join_spread(
        rows.select("vec_id", "digest"), node_lookup, ["digest"], "copies", "left"
    )
    members = materialize(members.drop("digest"), "vector-rows")
    edges = matches.select("id_a", "id_b").union(members.select("vec_id", "first_id"))
    components = connected_components(edges).withColumnRenamed("node", "vec_id")
    degrees = matches.groupBy("node").agg(
        F.sum("degree").alias("degree"), F.max("copies").alias("rows")
    )
    return (
        join_spread(members, materialize(degrees, "degrees"), ["node"], "rows", "left")
        .join(components, "vec_id", "left")
        .selectExpr(
            "vec_id",
            "coalesce(copies - 1, 0) + coalesce(degree, 0) AS n_links",
            "coalesce(component, vec_id) AS component_id",
            "coalesce(component = vec_id, true) AS kept",
        )
    )


def _find_matches(vectors: DataFrame, threshold: float, index: PivotIndex) -> DataFrame:
    """Return each vector's ``degree`` per clique or tile, with an edge to its group's first id."""
    pivots = _choose_pivots(vectors, threshold, index)
    permutations = materialize(
        _compute_pivot_permutations(vectors, pivots, index), "permutations"
    )
    postings = _build_postings(permutations.withColumn("label", F.col("node")), index)
    list_stats = postings.groupBy(*_POSTING_LIST_KEYS).agg(
        F.count("*").alias("size"), F.min("node").alias("leader")
    )
    long_lists = materialize(
        list_stats.filter(F.col("size") > BLOCK_VECTORS).drop("size"), "long-lists"
    )
    if long_lists.isEmpty():
        return _find_tile_matches(
            assign_to_single_tiles(postings), vectors, threshold, index
        )

    cliques = materialize(
        _find_cliques(postings, long_lists, vectors, threshold), "cliques"
    )
    # A leader may not belong to its own clique, so use negative labels to avoid node id collisions.
    labeled_permutations = permutations.join(cliques, "node", "left").withColumn(
        "label", F.expr("coalesce(-1 - clique, node)")
    )
    postings = join_lookup(
        _build_postings(labeled_permutations, index),
        long_lists,
        _POSTING_LIST_KEYS,
        "left",
    )
    skewed_postings = postings.filter("leader IS NOT NULL").withColumn(
        "weight", F.lit(1)
    )
    tiles = assign_to_single_tiles(postings.filter("leader IS NULL"))
    tiles = tiles.unionByName(
        assign_to_tiles(skewed_postings, _POSTING_LIST_KEYS, BLOCK_VECTORS)
    ).drop("leader")

    clique_sizes = cliques.groupBy("clique").agg(
        F.sum("copies").alias("rows"), F.min("first_id").alias("id_b")
    )
    clique_members = join_spread(
        cliques, materialize(clique_sizes, "clique-sizes"), ["clique"], "rows"
    )
    return _find_tile_matches(tiles, vectors, threshold, index).union(
        clique_members.selectExpr("node", "copies", "rows - copies", "first_id", "id_b")
    )


def _build_postings(labeled_permutations: DataFrame, index: PivotIndex) -> DataFrame:
    pair_exprs = ", ".join(
        f"shiftleft(listed[{a}], 16) | listed[{b}]"
        for a, b in combinations(range(index.listed), 2)
    )
    columns = ("node", "label", "permutation")
    return labeled_permutations.selectExpr(
        "space", f"explode(array({pair_exprs})) AS pair", *columns
    )


def _find_cliques(
    postings: DataFrame, long_lists: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Assign vectors to cliques centered on the leaders of their long posting lists.

    Each vector joins the lowest-id leader within half the threshold angle, or is omitted if there
    is none.
    """
    with_norms = vectors.withColumn("vector", F.col("vector").cast("array<double>"))
    with_norms = with_norms.withColumn("square", F.expr(dot("vector", "vector")))
    # Vectors whose products could overflow or underflow fall back to tile comparison.
    safe_vectors = with_norms.filter("square BETWEEN 1e-100 AND 1e100")
    leaders = safe_vectors.selectExpr(
        "node AS leader", "vector AS centre", "square AS centre_square"
    )
    leaders = materialize(leaders.join(long_lists, "leader", "left_semi"), "leaders")
    candidates = (
        join_lookup(postings, long_lists, _POSTING_LIST_KEYS)
        .groupBy("node")
        .agg(F.collect_set("leader").alias("leaders"))
        .join(safe_vectors, "node")
        .withColumn("leader", F.explode("leaders"))
    )
    cosine = F.expr(f"{dot('vector', 'centre')} / sqrt(square * centre_square)")
    return (
        join_lookup(candidates, leaders, ["leader"])
        .filter(cosine >= math.cos(math.acos(threshold) / 2) + _ROUNDING_TOLERANCE)
        .groupBy("node", "first_id", "copies")
        .agg(F.min("leader").alias("clique"))
    )


def _find_tile_matches(
    tiles: DataFrame, vectors: DataFrame, threshold: float, index: PivotIndex
) -> DataFrame:
    def filter_candidates(members: pa.RecordBatch) -> pa.RecordBatch:
        is_candidate = np.zeros(len(members), bool)
        for left, right in _candidate_pairs(members, index):
            is_candidate[left] = is_candidate[right] = True
        return members.filter(is_candidate)

    candidates = map_groups(
        tiles, _TILE_KEYS, filter_candidates, tiles.schema, order=["side"]
    )
    return map_groups(
        candidates.join(vectors.select("node", "first_id", "copies", "vector"), "node"),
        _TILE_KEYS,
        partial(_verify_candidates, threshold=threshold, index=index),
        "node BIGINT, copies BIGINT, degree BIGINT, id_a BIGINT, id_b BIGINT",
        order=["side"],
    )


def _choose_pivots(vectors: DataFrame, threshold: float, index: PivotIndex) -> dict:
    """Return unit pivots keyed by dimension, drawn from sampled vectors, then random directions.

    Pivots are spaced twice the threshold angle apart. Otherwise a large group of near-duplicates
    would supply many pivots, and their ranking would be unstable across the group's members.
    """
    n_vectors, max_dim = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_pivots = min(max(4 * math.isqrt(n_vectors), index.min_pivots), index.max_pivots)
    n_pivots = min(n_pivots, _MAX_PIVOT_VALUES // (max_dim or 1))
    sampled_rows = vectors.orderBy(F.xxhash64(F.lit(index.seed), "digest")).limit(
        n_pivots
    )
    sample = sampled_rows.select("vector").toArrow()["vector"]
    samples_by_dim = defaultdict(list)
    for vector in sample:
        samples_by_dim[len(vector)].append(vector.values.to_numpy())

    rng = np.random.default_rng(index.seed)
    max_similarity = max(0.5, 2 * threshold**2 - 1)
    pivots = {}
    for dim, dim_sample in sorted(samples_by_dim.items()):
        quota = n_pivots * len(dim_sample) // len(sample)
        candidates = np.vstack(
            [dim_sample, rng.normal(size=(quota - len(dim_sample), dim))]
        )
        candidates = _l2_normalize(candidates.ravel(), np.full(quota, dim)).astype(
            np.float32
        )
        selected = np.empty((quota, dim), np.float32)
        n_selected = 0
        for vector in candidates.reshape(quota, dim):
            if (selected[:n_selected] @ vector < max_similarity).all():
                selected[n_selected], n_selected = vector, n_selected + 1
        if n_selected > index.described:
            pivots[dim] = selected[:n_selected]
    return pivots


def _compute_pivot_permutations(
    vectors: DataFrame, pivots: dict, index: PivotIndex
) -> DataFrame:
    """Compute each vector's ``permutation`` (nearest pivot first) and sorted ``listed`` pivot ids.

    Vectors whose dimension has no pivots get the same permutation, so they are all compared.
    """
    broadcast_pivots = vectors.sparkSession.sparkContext.broadcast(pivots)

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        dims = batch["vector"].value_lengths().to_numpy()
        values = _l2_normalize(batch["vector"].flatten().to_numpy(), dims).astype(
            np.float32
        )
        permutations = np.tile(
            np.arange(index.described, dtype=np.int16), (len(batch), 1)
        )
        for dim in broadcast_pivots.value.keys() & set(dims.tolist()):
            mask = dims == dim
            distances = (
                -values[mask.repeat(dims)].reshape(-1, dim)
                @ broadcast_pivots.value[dim].T
            )
            nearest = np.argpartition(distances, index.described)[:, : index.described]
            sort_order = np.take_along_axis(distances, nearest, axis=1).argsort()
            permutations[mask] = np.take_along_axis(nearest, sort_order, axis=1)
        listed_pivots = np.sort(permutations[:, : index.listed]).tolist()
        return pa.record_batch(
            {
                "node": batch["node"],
                "space": batch["space"],
                "permutation": [row.tobytes() for row in permutations],
                "listed": pa.array(listed_pivots, pa.list_(pa.int32())),
            }
        )

    def encode_batches(batches):
        batch_size = _VALUES_PER_BATCH // index.max_pivots
        for batch in batches:
            yield from (
                encode_batch(batch.slice(start, batch_size))
                for start in range(0, len(batch), batch_size)
            )

    schema = "node BIGINT, space BIGINT, permutation BINARY, listed ARRAY<INT>"
    return map_batches(
        vectors.select("node", "space", "vector"), encode_batches, schema
    )


def _candidate_pairs(members: pa.RecordBatch, index: PivotIndex) -> Iterator[tuple]:
    """Yield each tile's pairs that share at least ``min_shared`` pivots and no earlier list."""
    permutations = np.frombuffer(b"".join(members["permutation"].to_pylist()), np.int16)
    permutations = permutations.reshape(len(members), index.described)
    pivot_a, pivot_b = np.divmod(members["pair"].to_numpy()[:, None], 1 << 16)
    listed_pivots = permutations[:, : index.listed]
    # A pair that also shares one of these pivots belongs to an earlier list. Padded with -1.
    earlier_pivots = -np.sort(
        np.where(
            (listed_pivots < pivot_b) & (listed_pivots != pivot_a), -listed_pivots, 1
        )
    )
    for left, right in tile_pairs(members, _POSTING_LIST_KEYS):
        for column in earlier_pivots.T[: index.listed - 2]:
            pivot = column[left]
            keep_mask = (pivot < 0) | (pivot != column[right])
            left = left[keep_mask]
            right = right[keep_mask]
            pivot = pivot[keep_mask]
            keep_mask = ~(listed_pivots[right] == pivot[:, None]).any(axis=1)
            left, right = left[keep_mask], right[keep_mask]
        merged_pivots = np.sort(
            np.hstack([permutations[left], permutations[right]]).astype(np.int32)
        )
        is_candidate = (
            np.count_nonzero(merged_pivots[:, 1:] == merged_pivots[:, :-1], axis=1)
            >= index.min_shared
        )
        yield left[is_candidate], right[is_candidate]


def _verify_candidates(
    members: pa.RecordBatch, threshold: float, index: PivotIndex
) -> pa.RecordBatch:
    dims = members["vector"].value_lengths().to_numpy()
    copies = members["copies"].to_numpy()
    values = _l2_normalize(members["vector"].flatten().to_numpy(), dims)
    starts = offsets(dims)
    union_find = UnionFind(len(members))
    degrees = np.zeros(len(members), np.int64)
    for left_indices, right_indices in _candidate_pairs(members, index):
        for batch in bounded_slices(dims[left_indices], _VALUES_PER_BATCH):
            left = left_indices[batch]
            right = right_indices[batch]
            pair_dims = dims[left_indices[batch]]
            products = (
                values[concat_ranges(starts[left], pair_dims)]
                * values[concat_ranges(starts[right], pair_dims)]
            )
            is_match = np.add.reduceat(products, offsets(pair_dims)[:-1]) >= threshold
            left, right = left[is_match], right[is_match]
            union_find.link(left, right)
            np.add.at(degrees, left, copies[right])
            np.add.at(degrees, right, copies[left])
    matched_rows = np.flatnonzero(degrees)
    matches = members.select(["node", "copies"]).take(matched_rows)
    ids = members["first_id"]
    columns = [
        *matches.columns,
        degrees[matched_rows],
        ids.take(matched_rows),
        ids.take(union_find.roots(matched_rows)),
    ]
    return pa.record_batch(columns, ["node", "copies", "degree", "id_a", "id_b"])


def _l2_normalize(values: np.ndarray, dims: np.ndarray) -> np.ndarray:
    """L2-normalize concatenated vectors, avoiding intermediate overflow and underflow."""
    starts = offsets(dims)[:-1]
    values = values.astype(np.float64)
    values /= np.maximum.reduceat(np.abs(values), starts).repeat(dims)
    return values / np.sqrt(np.add.reduceat(values**2, starts)).repeat(dims)
