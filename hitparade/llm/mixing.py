"""Sample a corpus to target weights over a hierarchy such as domain, language and source.

The token budget is allocated top-down by weight. A node's shortfall is redistributed to its
siblings first, and to its parent's siblings only once those are exhausted. Each leaf then samples
its documents in a new seeded order per epoch until its budget is met.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitparade.storage import materialize

_BITS_PER_PASS = 8

Leaf = tuple[int, ...]


@dataclass(frozen=True)
class MixLevel:
    """One level of the hierarchy: a column and the relative weights of its values among siblings.

    Unlisted values, including null, share a single node with weight ``other``, so the size of the
    tree is bounded by the configuration rather than the cardinality of the data.
    """

    column: str | Column
    weights: Mapping[str, float]
    other: float = 0.0

    def __post_init__(self):
        if min([self.other, *self.weights.values()]) < 0:
            raise ValueError("weights must not be negative")

    def node(self) -> Column:
        """Return the 1-based index of a row's value in ``weights``, or 0 if it is not listed."""
        value = F.col(self.column) if isinstance(self.column, str) else self.column
        names = F.lit(list(self.weights)).cast("array<string>")
        return F.zeroifnull(F.array_position(names, value.cast("string")))

    def node_weights(self) -> list[Fraction]:
        return [
            Fraction(str(weight)) for weight in (self.other, *self.weights.values())
        ]


def word_count(text_column: str = "text") -> Column:
    return F.regexp_count(text_column, F.lit(r"\S+"))


def mix_sources(
    documents: DataFrame,
    levels: Sequence[MixLevel],
    total_tokens: int | None = None,
    corpus_share: float = 1.0,
    max_epochs: float = 1,
    tokens: Column | None = None,
    id_column: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Return one row per sampled document and ``epoch``, with ``n_tokens`` and a random ``draw``.

    The budget is ``total_tokens`` if set, otherwise ``corpus_share`` of all tokens. No leaf is read
    more than ``max_epochs`` times. ``tokens`` defaults to the word count of ``text``. Each leaf
    selects whole documents, ordered by epoch and draw, until its budget is met.

    Rows with a null or zero token count are never selected. Rows with the same id, including null,
    get the same draw and are selected together. Existing ``epoch``, ``n_tokens`` and ``draw``
    columns are overwritten; all others are preserved. The documents are scanned twice and never
    shuffled.
    """
    if not levels or min(total_tokens or 0, corpus_share, max_epochs) < 0:
        raise ValueError(
            "need at least one level, and a budget and epochs that are not negative"
        )
    leaf = F.concat_ws("/", *(level.node() for level in levels))
    n_tokens = (word_count() if tokens is None else tokens).cast("long")
    key = F.xxhash64(F.lit(seed), id_column)
    token_counts = documents.select(
        leaf.alias("leaf"), key.alias("key"), n_tokens.alias("n_tokens")
    )
    token_counts = materialize(token_counts, "token-counts").filter("n_tokens > 0")

    totals = token_counts.groupBy("leaf").agg(F.sum("n_tokens")).collect()
    leaf_tokens = {tuple(map(int, name.split("/"))): total for name, total in totals}
    if total_tokens is None:
        total_tokens = round(corpus_share * sum(leaf_tokens.values()))
    capacity = {path: int(total * max_epochs) for path, total in leaf_tokens.items()}
    budgets = allocate_token_budget(
        total_tokens, capacity, [level.node_weights() for level in levels]
    )
    quotas = {
        "/".join(map(str, path)): divmod(n, leaf_tokens[path])
        for path, n in budgets.items()
    }
    cutoffs = _find_sampling_cutoffs(token_counts, quotas)
    sampling_plan = {
        name: (epochs, cutoffs.get(name)) for name, (epochs, _) in quotas.items()
    }

    copies_expr = "epochs + if(xxhash64(key, epochs) <= last_draw, 1, 0) AS copies"
    keyed_documents = documents.select(
        F.struct("*").alias("row"),
        leaf.alias("leaf"),
        key.alias("key"),
        n_tokens.alias("n_tokens"),
    )
    added_columns = ("epoch", "n_tokens", "draw")
    passthrough_columns = [
        F.col("row")[c].alias(c)
        for c in documents.columns
        if c.lower() not in added_columns
    ]
    return (
        keyed_documents.join(
            _build_leaf_lookup(token_counts, sampling_plan, "epochs", "last_draw"),
            "leaf",
        )
        .selectExpr("*", copies_expr)
        .filter("copies > 0")
        .selectExpr(
            "*", "explode(if(n_tokens > 0, sequence(0L, copies - 1), NULL)) AS epoch"
        )
        .select(
            *passthrough_columns,
            "epoch",
            "n_tokens",
            F.xxhash64("key", "epoch").alias("draw"),
        )
    )


def allocate_token_budget(
    budget: int, capacity: Mapping[Leaf, int], weights: Sequence[Sequence[Fraction]]
) -> dict[Leaf, int]:
    """Allocate integer token counts per leaf that sum to ``budget``, capped by total capacity.

    A leaf is a path of node indices, and ``weights`` holds the node weights of each level. Leaves
    under a zero-weight node are excluded.
    """
    eligible_leaves = {
        path: leaf_capacity
        for path, leaf_capacity in sorted(capacity.items())
        if all(level[node] for level, node in zip(weights, path))
    }
    allocations = {(): min(budget, sum(eligible_leaves.values()))}
    for depth, level in enumerate(weights):
        capacities_by_parent = {parent: Counter() for parent in allocations}
        for path, leaf_capacity in eligible_leaves.items():
            capacities_by_parent[path[:depth]][path[depth]] += leaf_capacity
        allocations = {
            (*parent, node): share
            for parent, capacities in capacities_by_parent.items()
            for node, share in _allocate_among_siblings(
                allocations[parent], capacities, level
            ).items()
        }
    return allocations


def _allocate_among_siblings(
    budget: int, capacities: Mapping[int, int], weights: Sequence[Fraction]
) -> dict[int, int]:
    """Split a budget among siblings by weight, lowest capacity-to-weight ratio first."""
    order = sorted(capacities, key=lambda node: capacities[node] / weights[node])
    remaining_budget = Fraction(budget)
    remaining_weight = sum(weights[node] for node in order)
    shares = []
    for node in order:
        shares.append(
            min(capacities[node], remaining_budget * weights[node] / remaining_weight)
        )
        remaining_budget = remaining_budget - shares[-1]
        remaining_weight = remaining_weight - weights[node]
    integer_bounds = pairwise(map(int, accumulate(shares, initial=0)))
    return {node: stop - start for node, (start, stop) in zip(order, integer_bounds)}


def _find_sampling_cutoffs(
    token_counts: DataFrame, quotas: Mapping[str, tuple[int, int]]
) -> dict[str, int]:
    """Find each leaf's cutoff draw, given its quota of (full epochs, remaining tokens).

    Uses radix selection to avoid sorting a leaf: each pass sums tokens by the next bits of the draw
    and narrows the search to the range in which the cumulative sum reaches the quota.
    """
    cutoffs, shift = {}, 64
    pending = {
        name: (*quota, -(2**63), 2**63 - 1)
        for name, quota in quotas.items()
        if quota[1]
    }
    while pending:
        shift = max(0, shift - _BITS_PER_PASS)
        preceding_tokens = F.sum("tokens").over(
            Window.partitionBy("leaf").orderBy("low")
        ) - F.col("tokens")
        cutoff_ranges = (
            token_counts.join(
                _build_leaf_lookup(
                    token_counts, pending, "epochs", "needed", "low", "high"
                ),
                "leaf",
            )
            .withColumn("draw", F.xxhash64("key", "epochs"))
            .filter("draw BETWEEN low AND high")
            .groupBy("leaf", "epochs", "needed", F.shiftright("draw", shift))
            .agg(
                F.sum("n_tokens").alias("tokens"),
                F.min("draw").alias("low"),
                F.max("draw").alias("high"),
            )
            .withColumn("needed", F.col("needed") - preceding_tokens)
            .filter("needed BETWEEN 1 AND tokens")
            .select("leaf", "epochs", "needed", "low", "high")
            .collect()
        )
        cutoffs |= {row.leaf: row.high for row in cutoff_ranges}
        pending = {row.leaf: row[1:] for row in cutoff_ranges if row.low < row.high}
    return cutoffs


def _build_leaf_lookup(
    df: DataFrame, values_by_leaf: Mapping[str, Sequence], *column_names: str
) -> DataFrame:
    """Build a broadcast lookup table with one row of integers per leaf, in ``df``'s session."""
    columns = {
        name: pa.array([row[index] for row in values_by_leaf.values()], pa.int64())
        for index, name in enumerate(column_names)
    }
    table = pa.table({"leaf": pa.array(list(values_by_leaf), pa.string()), **columns})
    return F.broadcast(df.sparkSession.createDataFrame(table))
