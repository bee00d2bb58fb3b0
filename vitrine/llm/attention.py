"""Multiple-instance learning with gated attention, based on Ilse, Tomczak and Welling (2018).

A bag is a contiguous segment of instances (feature rows), and only bags have labels. Each instance is embedded and
weighted by gated attention, and the bag is classified from the weighted mean. All layers are trained jointly.
"""

from typing import NamedTuple

import numpy as np

from vitrine.llm import ragged

EMBEDDING_SIZE, GATE_SIZE = 32, 16
# A mini-batch is truncated to fewer bags once it reaches the row limit.
BAGS_PER_STEP, ROWS_PER_STEP = 32, 1_024
STEPS_PER_EPOCH = 200
LEARNING_RATE, WEIGHT_DECAY = 3e-3, 1e-3


class Weights(NamedTuple):
    embed: np.ndarray
    embed_bias: np.ndarray
    value: np.ndarray
    gate: np.ndarray
    attend: np.ndarray
    classify: np.ndarray
    classify_bias: np.ndarray


class ForwardOutput(NamedTuple):
    """Forward pass outputs. The first four fields are per instance, and the rest are per bag."""

    embeddings: np.ndarray
    values: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    margins: np.ndarray


def forward(
    weights: Weights, features: np.ndarray, offsets: np.ndarray
) -> ForwardOutput:
    """Run the forward pass. Every bag must contain at least one instance."""
    bag_starts = offsets[:-1]
    bag_ids = ragged.owners(offsets)
    embeddings = np.tanh(features @ weights.embed + weights.embed_bias)
    values = np.tanh(embeddings @ weights.value)
    gates = sigmoid(embeddings @ weights.gate)
    scores = (values * gates) @ weights.attend
    attention = np.exp(scores - np.maximum.reduceat(scores, bag_starts)[bag_ids])
    attention /= np.add.reduceat(attention, bag_starts)[bag_ids]
    pooled = np.add.reduceat(attention[:, None] * embeddings, bag_starts)
    return ForwardOutput(
        embeddings,
        values,
        gates,
        attention,
        pooled,
        pooled @ weights.classify + weights.classify_bias,
    )


def loss_and_gradient(
    weights: Weights, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Compute the mean cross-entropy loss over bags, and its gradient by backpropagation."""
    output = forward(weights, features, offsets)
    bag_ids = ragged.owners(offsets)
    d_logits = (sigmoid(output.margins) - labels) / len(labels)
    d_pooled = np.outer(d_logits, weights.classify)[bag_ids]
    d_scores = output.attention * (
        (output.embeddings - output.pooled[bag_ids]) * d_pooled
    ).sum(axis=1)
    d_gated = np.outer(d_scores, weights.attend)
    d_values = d_gated * output.gates * (1 - output.values**2)
    d_gates = d_gated * output.values * output.gates * (1 - output.gates)
    d_embeddings = (
        output.attention[:, None] * d_pooled
        + d_values @ weights.value.T
        + d_gates @ weights.gate.T
    )
    d_preactivations = d_embeddings * (1 - output.embeddings**2)
    gradient = Weights(
        embed=features.T @ d_preactivations,
        embed_bias=d_preactivations.sum(axis=0),
        value=output.embeddings.T @ d_values,
        gate=output.embeddings.T @ d_gates,
        attend=d_scores @ (output.values * output.gates),
        classify=d_logits @ output.pooled,
        classify_bias=d_logits.sum(keepdims=True),
    )
    return (
        float(np.mean(np.logaddexp(0, output.margins) - labels * output.margins)),
        gradient,
    )


def initialize_weights(n_features: int, rng: np.random.Generator) -> Weights:
    """Return random weights with zero biases and a zero classifier, so every bag starts at probability 0.5."""

    def init_layer(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    value = init_layer(EMBEDDING_SIZE, GATE_SIZE)
    gate = init_layer(EMBEDDING_SIZE, GATE_SIZE)
    zeros = np.zeros(EMBEDDING_SIZE)
    return Weights(
        init_layer(n_features, EMBEDDING_SIZE),
        zeros,
        value,
        gate,
        init_layer(GATE_SIZE),
        zeros.copy(),
        np.zeros(1),
    )


def train(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    tolerance: float = 1e-3,
    seed: int = 0,
) -> Weights:
    """Train with Adam on random mini-batches of bags until an epoch lowers the mean loss by less than `tolerance`."""
    rng = np.random.default_rng(seed)
    weights = initialize_weights(features.shape[1], rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    bag_sizes = np.diff(offsets)
    step = 0
    losses = [np.inf]
    while len(losses) < 3 or losses[-1] < losses[-2] - tolerance:
        losses.append(0.0)
        for bag_ids in rng.integers(len(labels), size=(STEPS_PER_EPOCH, BAGS_PER_STEP)):
            bag_ids = bag_ids[
                ragged.lengths_to_offsets(bag_sizes[bag_ids])[:-1] < ROWS_PER_STEP
            ]
            batch, batch_offsets = ragged.take(features, offsets, bag_ids)
            loss, gradient = loss_and_gradient(
                weights, batch.astype(float), batch_offsets, labels[bag_ids]
            )
            losses[-1] += loss / STEPS_PER_EPOCH
            step += 1
            for param, grad, first_moment, second_moment in zip(
                weights, gradient, first_moments, second_moments
            ):
                grad = grad + WEIGHT_DECAY * param
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.001 * (grad**2 - second_moment)
                param -= (
                    LEARNING_RATE
                    * first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
                )
    return weights


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
