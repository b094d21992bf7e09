"""A skip-chain conditional random field (Sutton and McCallum, 2004).

In addition to adjacent tokens, edges connect distant tokens that are identical or similar. All
edges of one kind share a potential table. Skip edges create cycles, so both training and inference
estimate marginals with loopy belief propagation. Arrays have one row per label.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

ADJACENT, REPEATED, SIMILAR = EDGE_KINDS = range(3)

_INFERENCE_ITERATIONS = 5
# Rarer features, such as the names themselves, would let the model overfit the training data.
_MIN_FEATURE_COUNT = 15
_LEARNING_RATE = 0.25
_REGULARIZATION = 0.3


class Edges(NamedTuple):
    """Edges of one kind. Token indices must be unique within ``left`` and within ``right``."""

    kind: int
    left: np.ndarray
    right: np.ndarray


@dataclass(frozen=True)
class SkipChainCrf:
    """A CRF with weights per label and feature, and log-potentials per edge kind and label pair."""

    features: np.ndarray
    weights: np.ndarray
    potentials: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        edges: Sequence[Edges],
        gold_labels: np.ndarray,
        n_labels: int,
        steps: int = 60,
    ) -> "SkipChainCrf":
        """Maximise the L2-regularised likelihood with Adam. ``features`` has a row per template."""
        keys, counts = np.unique(features, return_counts=True)
        keys = keys[counts >= _MIN_FEATURE_COUNT]
        weights = np.zeros((n_labels, len(keys) + 1), np.float32)
        model = cls(
            keys, weights, np.zeros((len(EDGE_KINDS), n_labels, n_labels), np.float32)
        )
        columns = model._columns(features)
        targets = (gold_labels == np.arange(n_labels)[:, None]).astype(np.float32)
        parameters = model.weights, model.potentials
        moments = [np.zeros((2, *param.shape)) for param in parameters]
        for step in range(1, steps + 1):
            gradients = model._gradients(columns, edges, targets)
            for param, gradient, (mean, mean_square) in zip(
                parameters, gradients, moments
            ):
                gradient = gradient - _REGULARIZATION * param
                mean += 0.2 * (gradient - mean)
                mean_square += 0.1 * (gradient**2 - mean_square)
                scale = np.sqrt(mean_square / (1 - 0.9**step)) + 1
                param += (
                    _LEARNING_RATE
                    * min(1, 2 - 2 * step / steps)
                    * mean
                    / (1 - 0.8**step)
                    / scale
                )
        return model

    def marginals(self, features: np.ndarray, edges: Sequence[Edges]) -> np.ndarray:
        """Return the marginal probability of each label for each token."""
        return _softmax(self._propagate(self._columns(features), edges)[0])

    def decode(
        self, features: np.ndarray, edges: Sequence[Edges]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's most likely label, reset to 0 if unsupported, and its top marginal.

        Messages are double-counted around cycles, so repeats of a word can reinforce a label
        without evidence. A label is kept only if a path of tokens with that label leads to a token
        whose own features predict it.
        """
        columns = self._columns(features)
        marginals = _softmax(self._propagate(columns, edges)[0])
        labels = marginals.argmax(axis=0)
        adjacency = defaultdict(list)
        for _, left, right in edges:
            same_label = (labels[left] == labels[right]) & (labels[left] > 0)
            for u, v in zip(left[same_label].tolist(), right[same_label].tolist()):
                adjacency[u].append(v)
                adjacency[v].append(u)
        labelled = np.flatnonzero(labels)
        unary_labels = self._evidence(columns[:, labelled]).argmax(axis=0)
        stack = labelled[unary_labels == labels[labelled]].tolist()
        is_supported = np.zeros(len(labels), bool)
        while stack:
            token = stack.pop()
            is_supported[token] = True
            stack += adjacency.pop(token, ())
        return labels * is_supported, marginals.max(axis=0)

    def _evidence(self, columns: np.ndarray) -> np.ndarray:
        return sum(self.weights.take(template, axis=1) for template in columns)

    def _columns(self, features: np.ndarray) -> np.ndarray:
        """Map features to weight columns. Unknown features map to column 0, which stays zero."""
        return (
            pd.Index(self.features)
            .get_indexer(features.ravel())
            .reshape(features.shape)
            + 1
        )

    def _propagate(
        self, columns: np.ndarray, edges: Sequence[Edges]
    ) -> tuple[np.ndarray, list]:
        """Return token log-beliefs and the log-messages to each edge's left and right endpoints."""
        beliefs = self._evidence(columns)
        factors = np.exp(self.potentials)
        messages = [
            np.zeros((2, len(beliefs), len(left)), np.float32) for _, left, _ in edges
        ]

        def send_messages(factor, senders, incoming, receivers, outgoing) -> None:
            updated = np.log(
                factor @ _softmax(beliefs.take(senders, axis=1) - incoming)
            )
            for belief, delta in zip(beliefs, updated - outgoing):
                belief[receivers] += delta
            outgoing[:] = updated

        for _ in range(_INFERENCE_ITERATIONS):
            for (kind, left, right), (to_left, to_right) in zip(edges, messages):
                send_messages(factors[kind].T, left, to_left, right, to_right)
                send_messages(factors[kind], right, to_right, left, to_left)
        return beliefs, messages

    def _gradients(
        self, columns: np.ndarray, edges: Sequence[Edges], targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the observed minus expected counts of features and of label pairs."""
        beliefs, messages = self._propagate(columns, edges)
        weight_grads = np.array(
            [
                np.bincount(
                    columns.ravel(),
                    np.tile(errors, len(columns)),
                    self.weights.shape[1],
                )
                for errors in targets - _softmax(beliefs)
            ]
        )
        weight_grads[:, 0] = 0
        potential_grads = np.zeros(self.potentials.shape)
        for (kind, left, right), (to_left, to_right) in zip(edges, messages):
            factor = np.exp(self.potentials[kind])
            p_left = _softmax(beliefs[:, left] - to_left)
            p_right = _softmax(beliefs[:, right] - to_right)
            expected = factor * (
                (p_left / (p_left * (factor @ p_right)).sum(axis=0)) @ p_right.T
            )
            potential_grads[kind] += targets[:, left] @ targets[:, right].T - expected
        return weight_grads, potential_grads


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)
