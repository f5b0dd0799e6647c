"""Test sketch accuracy guarantees and compare near-duplicate groups with brute-force results."""

import numpy as np
import pyarrow as pa
import pytest

from hitparade.llm import near_dedup
from hitparade.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from hitparade.llm.sketching import ShingleSets, binomial_lower_bound
from hitparade.operators import joins
from tests.helpers import as_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    create_documents_df,
    mutate_text,
    generate_text,
    tokenize,
)


def shingles(text, width):
    words = tokenize(text)
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def is_near_duplicate(left, right):
    """Return whether two shingle sets are non-empty with a Jaccard similarity of at least 0.8."""
    return 0 < 4 * (len(left) + len(right)) <= 9 * len(left & right)


def build_adversarial_corpus():
    """Build texts that stress near-duplicate detection.

    Includes a large cluster with outliers, a long transitive chain, shared boilerplate and pairs
    at the similarity threshold.
    """
    original = generate_text(1, 120)
    boilerplate = generate_text(2, 90)
    chain_words = generate_text(3, 400).split()
    unique_words = [f"w{n}" for n in range(103)]
    return [
        *EDGE_CASE_TEXTS,
        *(mutate_text(original, seed, seed % 5) for seed in range(1, 150)),
        *(" ".join(chain_words[start : start + 100]) for start in range(300, 0, -10)),
        *(
            f"{boilerplate} {generate_text(seed, 4 + seed % 30)}"
            for seed in range(10, 70)
        ),
        *(" ".join(unique_words[:size]) for size in (103, 83)),
        *(" ".join(unique_words[::-1][:size]) for size in (103, 82)),
    ]


@pytest.mark.parametrize(
    "block_weight, rows_per_salt", [(600_000, 250_000), (9000, 20)]
)
def test_groups_match_brute_force(spark, monkeypatch, block_weight, rows_per_salt):
    monkeypatch.setattr(near_dedup, "BLOCK_WEIGHT", block_weight)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", rows_per_salt)
    rows = list(enumerate(build_adversarial_corpus()))
    shingle_sets = {doc_id: shingles(text, 4) for doc_id, text in rows}
    component_ids = brute_force_components(
        shingle_sets, lambda a, b: is_near_duplicate(shingle_sets[a], shingle_sets[b])
    )
    last_id = len(rows) - 1
    assert (component_ids[last_id - 2], component_ids[last_id]) == (
        last_id - 3,
        last_id,
    )

    result = find_near_duplicate_groups(
        create_documents_df(spark, rows), SimilarityConfig(shingle_words=4)
    )
    assert as_multiset(result) == as_multiset(
        (n, len(shingle_sets[n]), component_ids[n], component_ids[n] == n)
        for n in shingle_sets
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = generate_text(4, 400_000)
    short_text = generate_text(5, 60)
    shared_prefix_text = long_text[:100_000] + generate_text(6, 300_000)
    expected_rows = [
        (1, long_text),
        (3, shared_prefix_text),
        (4, short_text),
        (6, None),
        (7, None),
        (None, short_text),
    ]
    duplicate_rows = [
        (2, mutate_text(long_text, 1, 2000)),
        (4, short_text),
        (5, short_text.upper().lower()),
        (6, None),
    ]
    documents_df = create_documents_df(spark, expected_rows + duplicate_rows)
    result = drop_near_duplicates(documents_df)
    assert result.columns == documents_df.columns
    assert as_multiset(result) == as_multiset(create_documents_df(spark, expected_rows))


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("shared, own", [(1, 1), (8, 1), (60, 30), (4000, 500)])
def test_jaccard_estimate_is_unbiased_and_within_binomial_variance(shared, own):
    texts = [
        " ".join(f"{pair}-{n}" for n in range(shift, shift + shared + own))
        for pair in range(200)
        for shift in (0, own)
    ]
    sketches = ShingleSets.of(pa.array(texts), 1).sketches(160)
    estimates = (sketches[0::2] == sketches[1::2]).mean(axis=1)
    jaccard = shared / (shared + 2 * own)
    assert estimates.mean() == pytest.approx(jaccard, abs=0.01)
    assert estimates.std() < 1.15 * np.sqrt(jaccard * (1 - jaccard) / 160)
    assert (sketches[0:-2:2] == sketches[2::2]).mean() < 0.001


def test_binomial_lower_bound_and_required_shared_bands():
    assert [
        binomial_lower_bound(4, 0.5, tail_prob) for tail_prob in (0.06, 0.07, 0.32)
    ] == [0, 1, 2]
    assert SimilarityConfig(threshold=1).shared_bands == 40
    assert SimilarityConfig(threshold=0.3).shared_bands == 1
