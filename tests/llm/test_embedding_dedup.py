"""Tests for embedding near-duplicate detection against brute-force cosine similarity."""

import numpy as np
import pytest

from hitparade.llm import embedding_dedup
from hitparade.llm.embedding_dedup import find_near_duplicate_vectors
from tests.helpers import as_multiset
from tests.llm.corpus import brute_force_components, table

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    """Randomly rotate each unit vector to have the given cosine similarity to the original."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def run(spark, rows):
    return find_near_duplicate_vectors(table(spark, SCHEMA, rows), within="label")


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.normal(size=(1000, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            rotate_to_cosine(base_vectors[:500], 0.930001, rng),
            rotate_to_cosine(base_vectors[500:], 0.929999, rng),
        ]
    )
    result_df = run(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors)]
    ).orderBy("vec_id")
    link_counts = result_df.toArrow()["n_links"].to_numpy().reshape(4, 500)
    assert (
        link_counts[0].mean() >= 0.98
        and (link_counts[0] == link_counts[2]).all()
        and link_counts.max() == 1
    )
    assert not link_counts[1::2].any()


def test_dense_cluster_with_small_blocks_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 40)
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(200, 64)))
    chain = [base_vectors[1:2]]
    for _ in range(12):
        chain.append(rotate_to_cosine(chain[-1], 0.955, rng))
    loose_cluster, tight_cluster = (
        rotate_to_cosine(base_vectors[[0] * 250], cosine, rng)
        for cosine in (0.99, 0.9995)
    )
    vectors = np.vstack(
        [base_vectors, loose_cluster, tight_cluster, base_vectors[[0] * 30], *chain]
    )
    labels = [int(n % 7 == 0 and n < 730) for n in range(len(vectors))]
    adjacency = (vectors @ vectors.T >= 0.93) & np.equal.outer(labels, labels)
    component_ids = brute_force_components(
        range(len(vectors)), lambda a, b: adjacency[a, b]
    )

    result_df = run(spark, [(n, vector, labels[n]) for n, vector in enumerate(vectors)])
    assert as_multiset(result_df) == as_multiset(
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in component_ids
    )


def test_edge_case_vectors(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [nan, 1.0], [inf, 1.0]] * 2
    unlinked_rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors, 10)]
    unlinked_rows += [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (32, [1.0, 0.0], 1),
    ]
    unlinked_rows += [
        (33, [1.0, 0.0, 0.0], 0),
        (34, [-1.0, 0.0], 0),
        (None, [1.0, 0.0], 0),
    ]
    linked_rows = [(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [1e300, 3e299], 0)]
    linked_rows += [(3, [1e-300, 7e-301], 0)]
    expected = [(1, 2, 1, True), (1, 2, 1, True), (2, 3, 1, False), (3, 1, 1, False)]
    assert as_multiset(run(spark, unlinked_rows + linked_rows)) == as_multiset(
        expected + [(n, 0, n, True) for n, *_ in unlinked_rows]
    )


def test_handles_empty_table_and_rejects_invalid_threshold(spark):
    assert run(spark, []).collect() == []
    with pytest.raises(ValueError):
        find_near_duplicate_vectors(table(spark, SCHEMA, []), threshold=0)
