"""A multiple instance learning classifier for bags of passages, trained on one label per bag.

See Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning" (2018). Each
passage is encoded, gated attention weights the passages in a bag, and a logistic unit scores their
weighted sum. The encoder input is a passage's numeric features and the sum of its word embeddings.
"""

from __future__ import annotations

from dataclasses import dataclass
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np

from hitparade.llm.batches import offsets, run_ids, concat_ranges

VOCAB_SIZE = 1 << 15

_EMBEDDING_DIM = 4
_ENCODER_DIM = 32
_ATTENTION_DIM = 16
_BATCH_SIZE = 64
_LEARNING_RATE = 0.01
_WEIGHT_PENALTY = 0.003
_EMBEDDING_PENALTY = 0.03
_ADAM_BETAS = (0.9, 0.999)
# With a smaller epsilon, Adam would update a word seen once as much as one seen in every bag.
_ADAM_EPSILON = 1e-3
_MIN_SCALE = 0.2


class Bags(NamedTuple):
    """A batch of bags, with one row of ``measures`` (features) and ``word_ids`` per passage.

    ``sizes`` holds the passage count of each bag. Bags are never empty. Word ID 0 is padding.
    """

    measures: np.ndarray
    word_ids: np.ndarray
    sizes: np.ndarray

    def take(self, bag_indices: np.ndarray) -> Bags:
        row_indices = concat_ranges(
            offsets(self.sizes)[bag_indices], self.sizes[bag_indices]
        )
        return Bags(
            self.measures[row_indices],
            self.word_ids[row_indices],
            self.sizes[bag_indices],
        )


@dataclass(frozen=True)
class GatedAttention:
    centre: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def fit(
        cls, bags: Bags, labels: np.ndarray, steps: int, seed: int
    ) -> GatedAttention:
        """Minimize cross-entropy loss with Adam. With no training data, every score is 0.5."""
        rng = np.random.default_rng(seed)
        num_features = bags.measures.shape[1]

        def init_weights(*shape):
            return rng.normal(0, 0.5 / np.sqrt(shape[0]), shape)

        weights = {
            "words": np.zeros((_EMBEDDING_DIM, VOCAB_SIZE)),
            "encoder": init_weights(_EMBEDDING_DIM + num_features, _ENCODER_DIM),
            "encoder_bias": np.zeros(_ENCODER_DIM),
            "signal": init_weights(_ENCODER_DIM, _ATTENTION_DIM),
            "gate": init_weights(_ENCODER_DIM, _ATTENTION_DIM),
            "attention": init_weights(_ATTENTION_DIM),
            "output": np.zeros(_ENCODER_DIM),
            "output_bias": np.zeros(1),
        }
        if not len(labels):
            return cls(np.zeros(num_features), np.ones(num_features), weights)
        scale = np.maximum(bags.measures.std(axis=0), _MIN_SCALE)
        model = cls(bags.measures.mean(axis=0), scale, weights)

        l2_penalties = {
            "words": _EMBEDDING_PENALTY,
            "encoder_bias": 0,
            "output_bias": 0,
        }
        moments = {
            name: np.zeros((2, *w.shape), np.float32) for name, w in weights.items()
        }
        beta1, beta2 = _ADAM_BETAS
        for step in range(1, steps + 1):
            batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
            step_size = (
                _LEARNING_RATE
                * (1 - step / steps)
                * (1 - beta2**step) ** 0.5
                / (1 - beta1**step)
            )
            for name, grad in model.gradients(
                bags.take(batch_indices), labels[batch_indices]
            ).items():
                grad = np.float32(
                    grad + l2_penalties.get(name, _WEIGHT_PENALTY) * weights[name]
                )
                first_moment, second_moment = moments[name]
                first_moment += (1 - beta1) * (grad - first_moment)
                second_moment += (1 - beta2) * (grad**2 - second_moment)
                weights[name] -= (
                    step_size * first_moment / (np.sqrt(second_moment) + _ADAM_EPSILON)
                )
        return model

    def forward(self, bags: Bags) -> SimpleNamespace:
        """Return each bag's ``score``, each passage's attention weight (``share``) and the activations."""
        w = self.weights
        bag_starts = offsets(bags.sizes)[:-1]
        bag_ids = run_ids(bags.sizes)
        embedding_sums = [
            dim_weights.take(bags.word_ids).sum(axis=1) for dim_weights in w["words"]
        ]
        inputs = np.column_stack(
            [*embedding_sums, (bags.measures - self.centre) / self.scale]
        )
        encoded = np.tanh(inputs @ w["encoder"] + w["encoder_bias"])
        signal = np.tanh(encoded @ w["signal"])
        gate = _sigmoid(encoded @ w["gate"])
        exp_logits = np.exp((signal * gate) @ w["attention"])
        attention_weights = (
            exp_logits / np.add.reduceat(exp_logits, bag_starts)[bag_ids]
        )
        pooled = np.add.reduceat(attention_weights[:, None] * encoded, bag_starts)
        score = _sigmoid(pooled @ w["output"] + w["output_bias"])
        activations = {
            "inputs": inputs,
            "encoded": encoded,
            "signal": signal,
            "gate": gate,
        }
        return SimpleNamespace(
            score=score, share=attention_weights, pooled=pooled, **activations
        )

    def gradients(self, bags: Bags, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each weight array."""
        w = self.weights
        outputs = self.forward(bags)
        bag_ids = run_ids(bags.sizes)
        d_logit = (outputs.score - labels) / len(labels)
        d_attn_logit = (
            outputs.share
            * d_logit[bag_ids]
            * ((outputs.encoded - outputs.pooled[bag_ids]) @ w["output"])
        )
        d_gated = np.outer(d_attn_logit, w["attention"])
        d_signal = d_gated * outputs.gate * (1 - outputs.signal**2)
        d_gate = d_gated * outputs.signal * outputs.gate * (1 - outputs.gate)
        d_encoded = np.outer(outputs.share * d_logit[bag_ids], w["output"])
        d_encoded += d_signal @ w["signal"].T + d_gate @ w["gate"].T
        d_encoded *= 1 - outputs.encoded**2
        d_embeddings = (w["encoder"][:_EMBEDDING_DIM] @ d_encoded.T).repeat(
            bags.word_ids.shape[1], axis=1
        )
        word_ids = bags.word_ids.ravel()
        return {
            "words": np.stack(
                [
                    np.bincount(word_ids, d * (word_ids > 0), VOCAB_SIZE)
                    for d in d_embeddings
                ]
            ),
            "encoder": outputs.inputs.T @ d_encoded,
            "encoder_bias": d_encoded.sum(axis=0),
            "signal": outputs.encoded.T @ d_signal,
            "gate": outputs.encoded.T @ d_gate,
            "attention": (outputs.signal * outputs.gate).T @ d_attn_logit,
            "output": outputs.pooled.T @ d_logit,
            "output_bias": d_logit.sum(keepdims=True),
        }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
