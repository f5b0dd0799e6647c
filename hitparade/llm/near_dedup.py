"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

1. Link documents with identical shingle sets and keep one representative per set.
2. Split the sketches into bands. Documents that match in a band share a bucket.
3. Compare each document with the most central document in its buckets. This resolves a cluster of
   near duplicates of any size with one comparison per member.
4. In buckets that still span several components, filter the remaining pairs by sketch similarity,
   tile by tile, and verify those that could reach the threshold.

Every edge is verified on the full shingle sets, and tasks emit only edges that merge components.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.llm.batches import (
    list_array,
    map_batches,
    run_ids,
    sanitize_text,
    small_batches,
    text_slices,
)
from hitparade.llm.sketching import ShingleSets, binomial_lower_bound
from hitparade.llm.tiles import UnionFind, assign_to_tiles, map_groups, tile_pairs
from hitparade.operators.components import connected_components
from hitparade.operators.joins import join_lookup, join_spread
from hitparade.storage import materialize

# Approximate block size in shingles. Each document adds a fixed overhead of 1,000 shingles.
BLOCK_WEIGHT = 600_000
_DOCUMENT_WEIGHT = 1000

# A band is four 16-bit sketch values. The low bits of a bucket id store its band index.
_BAND_WIDTH = 4
_BAND_BITS = 6
_BAND_MASK = (1 << _BAND_BITS) - 1
_MAX_FALSE_NEGATIVE_RATE = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    A document is represented as its set of ``shingle_words``-word shingles, ASCII-lowercased.
    Shorter documents form a single shingle. Documents are linked if their Jaccard similarity is at
    least ``threshold``. With the defaults, the false negative rate at the threshold is about 1e-6.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.bands < 64
        ):
            raise ValueError(
                "need shingle_words >= 1, 0 < threshold <= 1 and 1 to 63 bands"
            )

    @property
    def bins(self) -> int:
        return self.bands * _BAND_WIDTH

    @property
    def shared_bands(self) -> int:
        """Minimum number of bands in which a similar pair matches, with high probability."""
        return max(
            1,
            binomial_lower_bound(
                self.bands, self.threshold**_BAND_WIDTH, _MAX_FALSE_NEGATIVE_RATE
            ),
        )

    @property
    def shared_bins(self) -> int:
        return binomial_lower_bound(self.bins, self.threshold, _MAX_FALSE_NEGATIVE_RATE)


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest integer id in the connected component, and that document is
    kept. Null texts and texts without words never match. Rows that share an id are treated as one
    document, which can match on any of their texts. Rows with a null id have no component and are
    kept. Other columns are ignored.
    """
    texts = documents.select(
        F.col(id_column).cast("long").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    ).withColumn("node", F.xxhash64("doc_id", "text"))
    sketches = materialize(_compute_sketches(texts, similarity), "sketches")
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    representative = F.min(F.struct("doc_id", "node", "n_shingles", "sketch")).alias(
        "first"
    )
    distinct_sets = valid_sketches.groupBy("digest").agg(
        representative, F.count("*").alias("copies")
    )
    distinct_sets = materialize(
        distinct_sets.select("digest", "copies", "first.*"), "distinct-sets"
    )

    duplicated_sets = distinct_sets.filter("copies > 1").selectExpr(
        "digest", "copies", "doc_id AS id_b"
    )
    doc_digests = valid_sketches.selectExpr("digest", "doc_id AS id_a")
    edges = join_spread(doc_digests, duplicated_sets, ["digest"], "copies").select(
        "id_a", "id_b"
    )
    edges = edges.unionByName(_link_similar_sets(distinct_sets, texts, similarity))

    components = connected_components(materialize(edges, "links")).withColumnRenamed(
        "node", "doc_id"
    )
    return sketches.join(components, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "coalesce(component = doc_id, true) AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicate_groups``, one per id, with all columns."""
    groups = find_near_duplicate_groups(documents, similarity, id_column, text_column)
    id_counts = groups.filter("doc_id IS NOT NULL").groupBy("doc_id", "kept").count()
    duplicates = materialize(
        id_counts.filter("NOT kept OR count > 1"), "surplus-documents"
    )
    join_key = F.col("doc_id").alias(id_column)
    deduplicated = join_lookup(
        documents, duplicates.select(join_key), [id_column], "left_anti"
    )
    repeated_ids = duplicates.filter("kept").select(join_key)
    if not repeated_ids.isEmpty():
        repeated_rows = join_lookup(documents, repeated_ids, [id_column], "left_semi")
        representative = F.min_by(F.struct("*"), sanitize_text(text_column)).alias(
            "row"
        )
        deduplicated = deduplicated.unionByName(
            repeated_rows.groupBy(id_column).agg(representative).select("row.*")
        )
    return deduplicated.select(*documents.columns)


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches):
        for batch in small_batches(batches):
            shingle_sets = ShingleSets.of(batch["text"], similarity.shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "node": batch["node"],
                    "n_shingles": shingle_sets.sizes(),
                    "digest": shingle_sets.digests(),
                    "sketch": [
                        row.tobytes() for row in shingle_sets.sketches(similarity.bins)
                    ],
                }
            )

    schema = (
        "doc_id BIGINT, node BIGINT, n_shingles BIGINT, digest BINARY, sketch BINARY"
    )
    return map_batches(texts, sketch_batches, schema)


def _link_similar_sets(
    distinct_sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    candidates = materialize(_find_candidates(distinct_sets, similarity), "candidates")
    texts = join_lookup(texts, candidates.select("node"), ["node"], "left_semi")
    texts = materialize(texts.dropDuplicates(["node"]), "candidate-texts")

    leader_edges = materialize(
        _verify_pairs(_pair_with_leaders(candidates), texts, similarity), "followers"
    )
    labelled = candidates.join(leader_edges, "node", "left").select(
        *candidates.columns, F.coalesce("partner", "node").alias("label")
    )
    remaining_edges = _verify_pairs(
        _pair_remaining_candidates(labelled, similarity), texts, similarity
    )
    return leader_edges.unionByName(remaining_edges).select("id_a", "id_b")


def _find_candidates(
    distinct_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the shingle sets with enough shared buckets, and the buckets to search for each.

    Similar sets collide in at least ``shared_bands`` buckets, so each set can skip its
    ``shared_bands - 1`` largest. This prunes most buckets caused by boilerplate alone.
    """
    band_bytes = 2 * _BAND_WIDTH
    bucket_exprs = ", ".join(
        f"shiftleft(xxhash64(substring(sketch, {band * band_bytes + 1}, {band_bytes})), {_BAND_BITS}) | {band}"
        for band in range(similarity.bands)
    )
    members = distinct_sets.selectExpr(
        "node", f"explode(array({bucket_exprs})) AS bucket"
    )
    shared_buckets = materialize(
        members.groupBy("bucket").count().filter("count > 1"), "shared-buckets"
    )
    n_skipped = similarity.shared_bands - 1
    return (
        join_spread(members, shared_buckets, ["bucket"], "count")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "bucket"))).alias("by_size"),
            F.sum("count").alias("centrality"),
        )
        .filter(F.size("by_size") > n_skipped)
        .join(distinct_sets, "node")
        .selectExpr(
            "node",
            "centrality",
            "sketch",
            f"n_shingles + {_DOCUMENT_WEIGHT} AS weight",
            f"slice(by_size.bucket, 1, size(by_size) - {n_skipped}) AS buckets",
        )
    )


def _pair_with_leaders(candidates: DataFrame) -> DataFrame:
    """Pair each candidate with the most central member of all its buckets."""
    members = candidates.selectExpr(
        "node", "centrality", "weight", "explode(buckets) AS bucket"
    )
    leaders = members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node")).alias("leader"),
        F.count("*").alias("members"),
        F.ceil(F.sum("weight") / BLOCK_WEIGHT).alias("blocks"),
    )
    leaders = materialize(leaders.filter("members > 1"), "bucket-leaders")
    tile = F.xxhash64("bucket", F.pmod("node", "blocks")).alias("tile")
    endpoints_expr = (
        "stack(2, node, best.leader.node, best.leader.node, NULL) AS (node, partner)"
    )
    return (
        join_spread(members, leaders, ["bucket"], "members")
        .groupBy("node")
        .agg(F.max(F.struct("leader", tile)).alias("best"))
        .filter("node != best.leader.node")
        .selectExpr("best.tile", endpoints_expr)
        .groupBy("tile", "node")
        .agg(F.collect_list("partner").alias("partners"))
        .withColumn("label", F.col("node"))
    )


def _pair_remaining_candidates(
    labelled: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair the members of a bucket that have different labels and similar sketches."""
    members = labelled.select(
        "node", "label", "weight", F.explode("buckets").alias("bucket")
    )
    tiles = assign_to_tiles(members, ["bucket"], BLOCK_WEIGHT)
    band_mask_expr = f"aggregate(buckets, 0L, (bits, b) -> bits | shiftleft(1L, int(b & {_BAND_MASK})))"
    return map_groups(
        tiles.join(
            labelled.selectExpr("node", "sketch", f"{band_mask_expr} AS bands"), "node"
        ),
        ["bucket", "tile"],
        partial(
            _filter_candidates, bins=similarity.bins, shared_bins=similarity.shared_bins
        ),
        "bucket BIGINT, tile BIGINT, node BIGINT, label BIGINT, partners ARRAY<BIGINT>",
        order=["side"],
    ).selectExpr("xxhash64(bucket, tile) AS tile", "node", "label", "partners")


def _filter_candidates(
    tiles: pa.RecordBatch, bins: int, shared_bins: int
) -> pa.RecordBatch:
    """Return the members to verify exactly. Each pair is tested only in its first matching band."""
    node = tiles["node"].to_numpy()
    band_masks = tiles["bands"].to_numpy()
    band = tiles["bucket"].to_numpy() & _BAND_MASK
    sketch = np.frombuffer(b"".join(tiles["sketch"].to_pylist()), np.uint16).reshape(
        -1, bins
    )
    band_values = sketch.view(np.uint64)
    active_bands = (band_masks[:, None] >> np.arange(band_values.shape[1]) & 1).astype(
        bool
    )
    pairs = []
    for left, right in tile_pairs(tiles, ["bucket"]):
        band_matches = (
            (band_values[left] == band_values[right])
            & active_bands[left]
            & active_bands[right]
        )
        is_first_match = band_matches.argmax(axis=1) == band[left]
        left = left[is_first_match]
        right = right[is_first_match]
        is_similar = (
            np.count_nonzero(sketch[left] == sketch[right], axis=1) >= shared_bins
        )
        pairs.append((left[is_similar], right[is_similar]))
    left, right = map(np.concatenate, zip(*pairs))
    partners = list_array(node[right], np.bincount(left, minlength=len(tiles)))
    candidates = tiles.select(["bucket", "tile", "node", "label"]).append_column(
        "partners", partners
    )
    return candidates.take(np.union1d(left, right))


def _verify_pairs(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node``-``partner`` edges that pass the exact Jaccard check, with both doc ids."""
    threshold = Fraction(similarity.threshold).limit_denominator()

    def verify_tiles(tiles: pa.RecordBatch) -> pa.RecordBatch:
        chunks = (tiles["text"][rows] for rows in text_slices(tiles["text"]))
        shingle_sets = ShingleSets.concat(
            [ShingleSets.of(chunk, similarity.shingle_words) for chunk in chunks]
        )
        node = tiles["node"].to_numpy()
        label = tiles["label"].to_numpy()
        node_order = np.argsort(node)
        partner_rows = node_order[
            np.searchsorted(node, tiles["partners"].flatten(), sorter=node_order)
        ]
        source_rows, starts = np.unique(
            run_ids(tiles["partners"].value_lengths()), return_index=True
        )
        _, group = np.unique(label, return_inverse=True)
        union_find, edges = UnionFind(len(tiles)), []
        for row, targets in zip(source_rows, np.split(partner_rows, starts[1:])):
            targets = targets[
                union_find.roots(group[targets]) != union_find.roots(group[[row]])
            ]
            intersection, union = shingle_sets.overlaps(row, targets)
            matches = targets[
                intersection * threshold.denominator >= union * threshold.numerator
            ]
            matched_roots, first_indices = np.unique(
                union_find.roots(group[matches]), return_index=True
            )
            union_find.link(matched_roots, np.full_like(matched_roots, group[row]))
            edges += [(row, target) for target in matches[first_indices]]
        left, right = np.array(edges, np.int64).reshape(-1, 2).T
        ids = tiles["doc_id"]
        columns = [node[left], node[right], ids.take(left), ids.take(right)]
        return pa.record_batch(columns, ["node", "partner", "id_a", "id_b"])

    schema = "node BIGINT, partner BIGINT, id_a BIGINT, id_b BIGINT"
    return map_groups(candidates.join(texts, "node"), ["tile"], verify_tiles, schema)
