"""Context-tree weighting (CTW) over bytes, computed from a table of byte n-gram counts.

See Willems, Shtarkov and Tjalkens, "The Context-Tree Weighting Method" (1995). A byte is decomposed
into eight binary decisions. Each of the 255 possible *decisions*, identified by its bit prefix, has
its own tree of byte contexts. A node mixes the Krichevsky-Trofimov estimate of its counts with its
children's estimates, weighted by their likelihood on the training text. Both depend only on the
counts, not on the order of the text, so the trees can be weighted in parallel.

An n-gram is packed into an integer, with the predicted byte lowest and the oldest context byte
highest. A node id uses the same encoding, with the decision in place of the predicted byte.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.llm.batches import list_array
from hitparade.llm.tiles import map_groups
from hitparade.operators.joins import join_null_safe
from hitparade.storage import materialize

BRANCH_DEPTH = 3
MAX_DEPTH = 6

_BITS = np.arange(8)
_TRUNK_MASK = 256**BRANCH_DEPTH - 1
_NODE_SCHEMA = "node BIGINT, zeros DOUBLE, ones DOUBLE, log_weighted DOUBLE"


class _Nodes(NamedTuple):
    node: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray | None


def compute_ngram_log_probabilities(counts: DataFrame, depth: int) -> DataFrame:
    """Return each n-gram's ``key``, ``seen`` and last-byte log probability ``log10_p``.

    ``counts`` has one row per n-gram ``key`` of ``depth + 1`` bytes, with its training count
    ``trained``, which may be zero, and a numeric ``seen`` column that is passed through unchanged.

    Levels from ``BRANCH_DEPTH`` down (the branches) are weighted independently per context subtree,
    with at most ``256 ** (depth - 2)`` n-grams per group. Shallower levels (the trunk) are weighted
    per decision, with at most 65,536 nodes per group.
    """
    branches = map_groups(
        counts.selectExpr("*", f"int(shiftright(key, 8) & {_TRUNK_MASK}) AS branch"),
        ["branch"],
        partial(_compute_branch_weights, depth=depth),
        f"key BIGINT, seen BIGINT, chances ARRAY<FLOAT>, {_NODE_SCHEMA}",
    )
    branches = materialize(branches, "context-branches")
    trunk_leaves = (
        branches.filter("node IS NOT NULL")
        .groupBy(F.expr(f"node & {_TRUNK_MASK} AS node"))
        .agg(*(F.sum(name).alias(name) for name in _Nodes._fields[1:]))
        .selectExpr("*", "node & 255 AS decision")
    )
    schema = "node BIGINT, zero DOUBLE, one DOUBLE, passed DOUBLE"
    trunk_weights = map_groups(
        trunk_leaves, ["decision"], _compute_trunk_weights, schema
    )

    ngrams = branches.filter("key IS NOT NULL").selectExpr(
        "*", f"key & {_TRUNK_MASK} AS ending"
    )
    trunk_prob = F.expr("if(getbit(ending, 7 - bit) = 1, one, zero) AS own")
    suffix_weights = (
        ngrams.select("ending")
        .distinct()
        .selectExpr("ending", "explode(sequence(0, 7)) AS bit")
        .selectExpr(
            "*", "(ending & ~255) | shiftright(256 | ending & 255, 8 - bit) AS node"
        )
        .join(trunk_weights, "node")
        .groupBy("ending")
        .agg(
            F.sort_array(F.collect_list(F.struct("bit", trunk_prob, "passed"))).alias(
                "mix"
            )
        )
    )
    prob_expr = " * ".join(
        f"(mix[{bit}].own + mix[{bit}].passed * chances[{bit}])" for bit in _BITS
    )
    weighted_ngrams = join_null_safe(ngrams, suffix_weights, ["ending"])
    return weighted_ngrams.selectExpr("key", "seen", f"log10({prob_expr}) AS log10_p")


def _compute_branch_weights(ngrams: pa.RecordBatch, depth: int) -> pa.RecordBatch:
    """Return a row of eight bit probabilities per n-gram, followed by a row per branch root."""
    keys = ngrams["key"].to_numpy()[:, None]
    counts = ngrams["trained"].to_numpy()[:, None]
    bits = keys >> 7 - _BITS & 1
    node_ids = keys & ~255 | (256 | keys & 255) >> 8 - _BITS
    leaves = _Nodes(
        node_ids.ravel(), (counts * (1 - bits)).ravel(), (counts * bits).ravel(), None
    )
    roots, (p_zero, p_one, _) = _propagate_weights(
        leaves, range(depth, BRANCH_DEPTH - 1, -1)
    )
    bit_probs = list_array(
        np.where(bits.ravel(), p_one, p_zero).astype(np.float32), np.full(len(keys), 8)
    )
    tables = [
        pa.table(ngrams.select(["key", "seen"]).append_column("chances", bit_probs))
    ]
    combined = pa.concat_tables(
        [*tables, pa.table(roots._asdict())], promote_options="default"
    )
    return pa.concat_batches(combined.to_batches())


def _compute_trunk_weights(trunk_leaves: pa.RecordBatch) -> pa.RecordBatch:
    nodes = _Nodes(*(trunk_leaves[name].to_numpy() for name in _Nodes._fields))
    _, mixture = _propagate_weights(nodes, range(BRANCH_DEPTH - 1, -1, -1))
    return pa.record_batch([nodes.node, *mixture], ["node", "zero", "one", "passed"])


def _propagate_weights(nodes: _Nodes, depths: range) -> tuple[_Nodes, np.ndarray]:
    """Compute CTW weights bottom-up for the levels at ``depths``, starting from ``nodes``.

    Returns the shallowest level and three arrays aligned with the input nodes: these levels'
    contributions to P(0) and P(1), and the residual weight assigned to deeper levels.
    """
    levels = []
    for depth in depths:
        node_ids, parents = np.unique(
            nodes.node & 256 ** (depth + 1) - 1, return_inverse=True
        )
        zeros = np.bincount(parents, nodes.zeros)
        ones = np.bincount(parents, nodes.ones)
        log_weighted = _log_kt_estimate(zeros, ones)
        weight = np.ones(len(node_ids))
        if nodes.log_weighted is not None:
            log_sum = np.logaddexp(
                log_weighted, np.bincount(parents, nodes.log_weighted)
            )
            log_weighted, weight = log_sum - np.log(2), np.exp(log_weighted - log_sum)
        weight_per_count = weight / (zeros + ones + 1)
        level_probs = np.stack(
            [(zeros + 0.5) * weight_per_count, (ones + 0.5) * weight_per_count]
        )
        levels.append((parents, level_probs, 1 - weight))
        nodes = _Nodes(node_ids, zeros, ones, log_weighted)
    probs, residual = 0.0, 1.0
    for parents, level_probs, child_weight in reversed(levels):
        probs = (probs + residual * level_probs)[:, parents]
        residual = (residual * child_weight)[parents]
    return nodes, np.vstack([probs, residual])


def _log_kt_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given bit counts."""
    numerator = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
    return numerator - _log_gamma(zeros + ones + 1) - np.log(np.pi)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Approximate log-gamma via Stirling's series at ``x + 8``, accurate to about nine decimals."""
    z, rising_factorial = x + 8, x.copy()
    for step in range(1, 8):
        rising_factorial *= x + step
    inverse_square = 1 / (z * z)
    series = (1 / 12 - (1 / 360 - inverse_square / 1260) * inverse_square) / z
    return (
        (z - 0.5) * np.log(z)
        - z
        + series
        + np.log(np.sqrt(2 * np.pi) / rising_factorial)
    )
