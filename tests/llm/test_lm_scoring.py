"""Test language model scores against a sequential context tree weighting (CTW) reference."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hitparade.llm.lm_scoring import score_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    tokenize,
)

ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            *(generate_text(seed, 25) for seed in range(12)),
            "la la la " * 20,
        ],
        1,
    ),
    (8, generate_text(0, 25)),
    (None, "no id"),
]


def bits_with_context_paths(text, depth):
    """Yield each bit with the nodes that predict it, ordered from deepest context to root."""
    data = b"\n" * depth + " ".join(tokenize(text)).encode() + b"\n"
    for end in range(depth, len(data)):
        bits = f"{data[end]:08b}"
        contexts = [data[start:end] for start in range(end - depth, end + 1)]
        for bit_index, bit in enumerate(bits):
            yield int(bit), [(bits[:bit_index], context) for context in contexts]


class ReferenceContextTree:
    def __init__(self):
        self.counts = defaultdict(lambda: [0, 0])
        self.estimated = defaultdict(float)
        self.children = defaultdict(float)
        self.weighted = defaultdict(float)

    def step(self, bit, path, learn):
        """Return the change in the root's weighted log probability caused by the bit.

        The tree is updated only if ``learn`` is true.
        """
        log_prob_delta = 0
        for node in path:
            counts = self.counts[node]
            estimated = self.estimated[node] + math.log(
                (counts[bit] + 0.5) / (sum(counts) + 1)
            )
            children = self.children[node] + log_prob_delta
            mixed = np.logaddexp(estimated, children) - math.log(2)
            weighted = estimated if node is path[0] else mixed
            log_prob_delta = weighted - self.weighted[node]
            if learn:
                counts[bit] += 1
                self.estimated[node], self.children[node] = estimated, children
                self.weighted[node] = weighted
        return log_prob_delta


@pytest.mark.parametrize("depth, broadcast_keys", [(5, 1_000_000), (3, 300), (6, 0)])
def test_scores_match_sequential_reference(spark, depth, broadcast_keys):
    train_texts = [text for doc_id, text in ROWS if doc_id is None or doc_id % 3]
    token_counts = Counter(
        token for text in train_texts for token in [*tokenize(text), None]
    )
    smoothed_total = token_counts.total() + 0.1 * (len(token_counts) + 1)
    tree = ReferenceContextTree()
    for text in train_texts:
        for bit, path in bits_with_context_paths(text, depth):
            tree.step(bit, path, learn=True)

    held_out = F.col("doc_id") % 3 == 0
    result = score_documents(
        create_documents_df(spark, ROWS), held_out, depth, broadcast_keys
    ).collect()
    assert Counter(row.doc_id for row in result) == Counter(
        doc_id for doc_id, _ in ROWS
    )
    for row in result:
        text = dict(ROWS)[row.doc_id]
        counts = [token_counts[token] for token in [*tokenize(text), None]]
        log_probs = [
            tree.step(bit, path, learn=False)
            for bit, path in bits_with_context_paths(text, depth)
        ]
        assert row.held_out == (row.doc_id is not None and row.doc_id % 3 == 0)
        assert row[2:5] == (len(counts), sum(map(bool, counts)), token_counts.total())
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.1) / smoothed_total) for c in counts)
        )
        assert row.score == pytest.approx(sum(log_probs) / math.log(10))
        assert row.bits_per_byte == pytest.approx(-8 * np.mean(log_probs) / math.log(2))


def test_untrained_model_scores_long_text_at_eight_bits_per_byte(spark):
    text = generate_text(1, 1000) + " word" * 600_000
    (row,) = score_documents(
        create_documents_df(spark, [(1, text)]), held_out=F.lit(True)
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (601_001, 0, 0)
    assert (row.n_bytes, row.bits_per_byte) == (
        len(text.encode()) + 1,
        pytest.approx(8),
    )


def test_handles_empty_input_and_rejects_invalid_depth(spark):
    assert score_documents(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        score_documents(create_documents_df(spark, []), depth=7)
