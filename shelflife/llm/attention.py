"""The gated attention network of Ilse et al., "Attention-based Deep Multiple Instance Learning" (2018)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shelflife.llm.passages import PassageBags

_BAGS_PER_BATCH = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-4


class Activations(NamedTuple):
    """Forward pass outputs: four arrays with a row per passage, and two with a row per bag."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


class GatedAttention(NamedTuple):
    """Weights for the encoder, the two attention branches, the attention readout and the classifier."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    readout: np.ndarray
    classifier: np.ndarray
    classifier_bias: np.ndarray

    @classmethod
    def untrained(
        cls, num_features: int, hidden_dim: int = 32, attention_dim: int = 16
    ) -> GatedAttention:
        """Initialise a network with zero classifier weights, so every bag scores 0.5."""
        rng = np.random.default_rng(0)

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        content = init_weights(hidden_dim, attention_dim)
        gate = init_weights(hidden_dim, attention_dim)
        encoder = init_weights(num_features, hidden_dim)
        return cls(
            encoder,
            np.zeros(hidden_dim),
            content,
            gate,
            init_weights(attention_dim),
            np.zeros(hidden_dim),
            np.zeros(1),
        )

    def forward(self, bags: PassageBags) -> Activations:
        encoded = np.tanh(bags.features @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = _sigmoid(encoded @ self.gate)
        attention_logits = (content * gate) @ self.readout
        exp_logits = np.exp(
            attention_logits
            - bags.spread(np.maximum.reduceat(attention_logits, bags.starts))
        )
        attention = exp_logits / bags.spread(bags.total(exp_logits))
        pooled = bags.total(attention[:, None] * encoded)
        score = _sigmoid(pooled @ self.classifier + self.classifier_bias)
        return Activations(encoded, content, gate, attention, pooled, score)

    def gradient(self, bags: PassageBags, labels: np.ndarray) -> GatedAttention:
        """Compute the gradient of the mean cross-entropy loss with respect to each weight."""
        encoded, content, gate, attention, pooled, score = self.forward(bags)
        grad_logit = (score - labels) / len(labels)
        weighted_grad = attention * bags.spread(grad_logit)
        grad_attention_logits = weighted_grad * (
            (encoded - bags.spread(pooled)) @ self.classifier
        )
        grad_product = np.outer(grad_attention_logits, self.readout)
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_encoded = (
            np.outer(weighted_grad, self.classifier)
            + grad_content @ self.content.T
            + grad_gate @ self.gate.T
        )
        grad_preactivation = grad_encoded * (1 - encoded**2)
        return GatedAttention(
            encoder=bags.features.T @ grad_preactivation,
            encoder_bias=grad_preactivation.sum(axis=0),
            content=encoded.T @ grad_content,
            gate=encoded.T @ grad_gate,
            readout=grad_attention_logits @ (content * gate),
            classifier=grad_logit @ pooled,
            classifier_bias=grad_logit.sum(keepdims=True),
        )

    def trained(
        self, bags: PassageBags, labels: np.ndarray, steps: int
    ) -> GatedAttention:
        """Return a copy trained for ``steps`` Adam updates on random mini-batches, with linear learning rate decay."""
        rng = np.random.default_rng(0)
        network = GatedAttention(*map(np.copy, self))
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in self] for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch = rng.choice(
                len(labels), min(_BAGS_PER_BATCH, len(labels)), replace=False
            )
            grads = network.gradient(bags.take(batch), labels[batch])
            step_size = (
                _LEARNING_RATE
                * (1 - (step - 1) / steps)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for weights, grad, first_moment, second_moment in zip(
                network, grads, first_moments, second_moments, strict=True
            ):
                grad += _WEIGHT_DECAY * weights
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.001 * (grad**2 - second_moment)
                weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        return network


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
