"""Test the quality classifier's gradients, held-out accuracy and attention weights."""

import numpy as np
import pyarrow as pa
import pytest

from hitparade.llm.attention import Bags, GatedAttention
from hitparade.llm.quality import (
    PASSAGE_WORDS,
    QualityClassifier,
    extract_passage_features,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text, table

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def generate_document_text(doc_id):
    """Generate eight passages, one of which is synthetic junk if ``doc_id`` is odd."""
    passages = [generate_text(doc_id * 8 + index, PASSAGE_WORDS) for index in range(8)]
    if doc_id % 2:
        passages[doc_id // 2 % 8] = passages[doc_id // 2 % 8].replace(" ", "$$ ")
    return " ".join(passages)


@pytest.fixture(scope="module")
def classifier(spark):
    train_df = create_documents_df(
        spark,
        [
            *((n, generate_document_text(n)) for n in range(200)),
            (0, generate_document_text(0)),
            (None, "a"),
        ],
    )
    labels = [
        *((n, 1 - n % 2) for n in range(200)),
        (0, 1),
        (1, None),
        (None, 1),
        (999, 0),
    ]
    return QualityClassifier.fit(
        train_df, table(spark, LABELS_SCHEMA, labels), max_passages=1200, steps=300
    )


def test_single_junk_passage_lowers_score_and_has_highest_attention(spark, classifier):
    assert classifier.training_documents == 150
    held_out_df = create_documents_df(
        spark, [(n, generate_document_text(n)) for n in range(200, 260)]
    )
    for row in classifier.score(held_out_df).collect():
        assert sum(row.attention) == pytest.approx(1)
        assert row.score < 0.3 if row.doc_id % 2 else row.score > 0.7
        assert row.doc_id % 2 == 0 or np.argmax(row.attention) == row.doc_id // 2 % 8


def test_scores_edge_case_texts_using_all_passages(spark, classifier):
    documents_df = create_documents_df(
        spark, [(None, text) for text in [*EDGE_CASE_TEXTS, generate_text(1, 384_000)]]
    )
    result = classifier.score(documents_df).drop("text").collect()
    assert [len(row.attention) for row in result] == [1] * len(EDGE_CASE_TEXTS) + [6000]
    assert all(0 <= row.score <= 1 and row.label == "extra" for row in result)
    assert result[0].score == pytest.approx(result[1].score)


def test_untrained_classifier_returns_neutral_score(spark):
    untrained = QualityClassifier.fit(
        create_documents_df(spark, []), table(spark, LABELS_SCHEMA, [])
    )
    assert untrained.score(create_documents_df(spark, [(1, "a")])).first().score == 0.5
    assert untrained.score(create_documents_df(spark, [])).collect() == []


def test_batched_features_match_per_text_features():
    texts = ["a a b", "b", "", "b c a a b c a a", generate_text(1, 200)]
    per_text_features = zip(
        *(extract_passage_features(pa.array([text])) for text in texts)
    )
    for batched, parts in zip(
        extract_passage_features(pa.array(texts)), per_text_features
    ):
        assert (batched == np.concatenate(parts)).all()


def test_learns_label_determined_by_single_word():
    texts = [
        f"{generate_text(n, 70)} lo{'pq'[n % 2]}x {generate_text(n + 999, 50)}"
        for n in range(500)
    ]
    bags = extract_passage_features(pa.array(texts))
    labels = np.arange(500) % 2
    model = GatedAttention.fit(
        bags.take(np.arange(400)), labels[:400], steps=200, seed=0
    )
    assert (model.forward(bags).score.round() == labels)[400:].all()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    bags = Bags(
        rng.normal(size=(9, 5)), rng.integers(1, 9, (9, 3)), np.array([1, 3, 5])
    )
    labels = np.array([1, 0, 1])
    model = GatedAttention.fit(bags, labels, steps=5, seed=0)

    def compute_perturbed_loss(name, perturbation):
        model.weights[name] += perturbation
        score = model.forward(bags).score
        model.weights[name] -= perturbation
        return -np.mean(np.log(np.where(labels, score, 1 - score)))

    for name, gradient in model.gradients(bags, labels).items():
        perturbation = 1e-5 * rng.normal(size=gradient.shape)
        loss_delta = (
            compute_perturbed_loss(name, perturbation)
            - compute_perturbed_loss(name, -perturbation)
        ) / 2
        assert loss_delta == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4, abs=0
        )
