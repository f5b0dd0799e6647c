"""Test the array and tiling helpers against pure Python reference implementations."""

from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hitparade.llm import tiles
from hitparade.llm.batches import TokenizedTexts, bounded_slices, window_hashes
from tests.helpers import as_multiset, configured, create_df
from tests.llm.corpus import brute_force_components, tokenize


@settings(deadline=None)
@given(st.lists(st.text("ab \t\n\r\x0b\x1c\x85\u00a0é"), min_size=1))
def test_tokenizer_splits_on_ascii_whitespace_only(texts):
    tokenized = TokenizedTexts.split(pa.array(["skipped", *texts])[1:])
    assert tokenized.sizes.tolist() == [len(tokenize(text)) for text in texts]
    assert tokenized.flat.to_pylist() == [
        word for text in texts for word in tokenize(text)
    ]


@settings(deadline=None)
@given(st.lists(st.sampled_from([3**39, 7**22]), max_size=60), st.integers(1, 9))
def test_window_hashes_match_only_for_equal_windows(values, width):
    hashes = window_hashes(np.array(values, np.uint64), width).tolist()
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert len(hashes) == len(windows)
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))


def test_bounded_slices_isolates_oversized_element():
    slices = list(bounded_slices(np.array([2, 3, 9, 0, 1, 5]), 5))
    assert slices == [slice(0, 2), slice(2, 3), slice(3, 5), slice(5, 6)]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_union_find_returns_connected_components(edges):
    union_find = tiles.UnionFind(20)
    for edge_batch in (edges[:3], edges[3:]):
        union_find.link(*np.array(edge_batch, int).reshape(-1, 2).T)
    expected = brute_force_components(
        range(20), lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert union_find.roots(np.arange(20)).tolist() == list(expected.values())


def test_tiling_emits_cross_label_pairs_once_without_replicating_dominant_label(spark):
    def list_pairs(batch):
        pair_indices = np.hstack(list(tiles.tile_pairs(batch, ["bucket"])))
        return pa.record_batch(
            list(np.sort(batch["node"].to_numpy()[pair_indices], axis=0)), ["a", "b"]
        )

    rows = [(n, 0, n) for n in range(20)] + [(n, 1, min(n, 23)) for n in range(20, 100)]
    rows += [(100, 2, 0), (101, 2, 1), (102, 3, 0), (103, 3, 0)]
    members_df = create_df(spark, "node INT, bucket INT, label INT", rows).withColumn(
        "weight", F.lit(1)
    )
    tiled_df = tiles.assign_to_tiles(members_df, ["bucket"], block_weight=5)
    assert max(as_multiset(tiled_df.select("bucket", "tile")).values()) <= 15
    assert tiled_df.filter("bucket = 1 AND label = 23").count() == 77

    pairs_df = tiles.map_groups(
        tiled_df, ["bucket", "tile"], list_pairs, "a INT, b INT", ["side"]
    )
    expected = [
        (a[0], b[0]) for a, b in combinations(rows, 2) if a[1] == b[1] and a[2] != b[2]
    ]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert as_multiset(pairs_df) == as_multiset(expected)
