"""Test token budgets against hand-computed values and sampling against a sequential reference."""

from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hitparade.llm.mixing import MixLevel, allocate_token_budget, mix_sources
from tests.helpers import as_multiset
from tests.llm.corpus import table

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"
UNIFORM_WEIGHTS = [[Fraction(1)] * 3] * 2
LEVELS = [
    MixLevel("lang", {"en": 3, "de": 1}),
    MixLevel("source", {"big": 1, "small": 1}, other=1),
]


def test_shortfall_is_redistributed_to_sibling_leaves_first():
    capacities = {(0, 0): 5, (0, 1): 100, (1, 0): 100, (1, 1): 100}
    assert allocate_token_budget(100, capacities, UNIFORM_WEIGHTS) == {
        (0, 0): 5,
        (0, 1): 45,
        (1, 0): 25,
        (1, 1): 25,
    }
    capacities[0, 1] = 15
    assert allocate_token_budget(100, capacities, UNIFORM_WEIGHTS) == {
        (0, 0): 5,
        (0, 1): 15,
        (1, 0): 40,
        (1, 1): 40,
    }


@settings(deadline=None)
@given(
    st.integers(0, 500),
    st.dictionaries(
        st.tuples(st.integers(0, 2), st.integers(0, 2)), st.integers(0, 100)
    ),
    st.lists(st.fractions(0, 3), min_size=3, max_size=3),
)
def test_allocates_full_budget_up_to_capacity(budget, capacities, weights):
    allocations = allocate_token_budget(budget, capacities, [weights, weights])
    usable_capacity = sum(
        capacity for (a, b), capacity in capacities.items() if weights[a] and weights[b]
    )
    assert sum(allocations.values()) == min(budget, usable_capacity)
    assert all(
        0 <= allocation <= capacities[leaf] for leaf, allocation in allocations.items()
    )


def test_samples_each_leaf_in_seeded_epoch_order_until_budget_is_met(spark):
    sizes = {
        ("en", "big"): 3000,
        ("en", "small"): 20,
        ("de", None): 200,
        ("fr", "big"): 50,
    }
    leaves = [leaf for leaf, size in sizes.items() for _ in range(size)]
    documents_df = table(
        spark, SCHEMA, [(n, "w " * (1 + n % 4), *leaf) for n, leaf in enumerate(leaves)]
    )
    budgets = {
        ("en", "big"): 2125,
        ("en", "small"): 125,
        ("de", None): 750,
        ("fr", "big"): 0,
    }

    expected = []
    epochs_df = documents_df.select(
        "doc_id", F.explode(F.lit([0, 1, 2]).cast("array<long>")).alias("epoch")
    )
    ordered_df = epochs_df.orderBy(
        "epoch", F.xxhash64(F.xxhash64(F.lit(7), "doc_id"), "epoch")
    )
    for doc_id, epoch in ordered_df.collect():
        if budgets[leaves[doc_id]] > 0:
            budgets[leaves[doc_id]] -= 1 + doc_id % 4
            expected.append((doc_id, epoch, 1 + doc_id % 4, "extra"))

    mixed_df = mix_sources(
        documents_df.repartition(5), LEVELS, total_tokens=3000, max_epochs=2.5, seed=7
    )
    assert as_multiset(
        mixed_df.select("doc_id", "epoch", "n_tokens", "leaf")
    ) == as_multiset(expected)
    assert sorted(mixed_df.columns) == sorted(documents_df.columns)


def test_handles_edge_case_rows_and_empty_input(spark):
    selected_rows = [(1, "a b", "en", "big")] * 2 + [
        (None, "w " * 1_000_000, "de", None)
    ]
    excluded_rows = [
        (2, None, "en", "big"),
        (3, " ", "en", "big"),
        (4, "a", None, "big"),
    ]
    mixed_df = mix_sources(
        table(spark, SCHEMA, selected_rows + excluded_rows), LEVELS, total_tokens=2
    )
    assert as_multiset(mixed_df.select("doc_id", "n_tokens")) == as_multiset(
        [(1, 2), (1, 2), (None, 1_000_000)]
    )
    assert mix_sources(table(spark, SCHEMA, []), LEVELS).collect() == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixLevel("lang", {"en": -1})
