"""A skip-chain conditional random field (Sutton and McCallum, 2004).

A chain potential couples the labels of adjacent tokens, and a skip potential couples the labels of
similar tokens at any distance. Skip edges introduce cycles, so marginals are approximated with
loopy belief propagation, batched over the graphs of many documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

from rainledger.llm.learning import Adam

CHAIN, SKIP = range(2)

_MESSAGE_PASSING_ITERATIONS = 10
_DAMPING = 0.2
_TRAINING_STEPS = 60
_PENALTY = 0.1


@dataclass
class Graph:
    """Feature names per token, and edges as (earlier token, later token, CHAIN or SKIP) tuples."""

    features: list[list[str]] = field(default_factory=list)
    edges: list[tuple[int, int, int]] = field(default_factory=list)

    @classmethod
    def union(cls, graphs: Sequence[Graph]) -> Graph:
        merged = cls()
        for graph in graphs:
            offset = len(merged.features)
            merged.features += graph.features
            merged.edges += [
                (src + offset, dst + offset, kind) for src, dst, kind in graph.edges
            ]
        return merged


@dataclass(frozen=True)
class SkipChainCrf:
    """CRF log potentials: ``unary`` by (feature, label), ``pairwise`` by (edge kind, label, label)."""

    vocabulary: dict[str, int]
    unary: np.ndarray
    pairwise: np.ndarray

    @classmethod
    def fit(cls, graph: Graph, labels: Sequence[int], n_labels: int) -> SkipChainCrf:
        """Maximise the L2-regularised log-likelihood, using beliefs to approximate the marginals."""
        feature_names = sorted(
            {name for features in graph.features for name in features}
        )
        vocabulary = {name: index for index, name in enumerate(feature_names)}
        model = cls(
            vocabulary,
            np.zeros((len(feature_names), n_labels)),
            np.zeros((2, n_labels, n_labels)),
        )
        arrays = _GraphArrays(graph, vocabulary)
        targets = np.eye(n_labels)[:, labels]
        edge_targets = targets[:, None, arrays.earlier] * targets[None, :, arrays.later]
        optimizer = Adam([model.unary, model.pairwise], rate=0.25)
        for _ in range(_TRAINING_STEPS):
            token_beliefs, edge_beliefs = model._beliefs(arrays)
            errors = (token_beliefs - targets)[:, arrays.tokens]
            unary_grad = _sum_by_group(arrays.features, errors, len(feature_names)).T
            chain_grad, skip_grad = (
                (edge_beliefs - edge_targets)[..., arrays.kinds == k].sum(-1)
                for k in (CHAIN, SKIP)
            )
            # Skip edges are undirected, so keep their potential symmetric.
            pairwise_grad = np.stack([chain_grad, (skip_grad + skip_grad.T) / 2])
            optimizer.step(
                [
                    unary_grad + _PENALTY * model.unary,
                    pairwise_grad + _PENALTY * model.pairwise,
                ]
            )
        return model

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the label probabilities for each token. Unknown features are ignored."""
        return self._beliefs(_GraphArrays(graph, self.vocabulary))[0].T

    def _beliefs(self, graph: _GraphArrays) -> tuple[np.ndarray, np.ndarray]:
        """Return token beliefs indexed by (label, token) and edge beliefs by (label, label, edge).

        The iteration count is fixed so that a document's labels do not depend on its batch.
        """
        unary_scores = _sum_by_group(
            graph.tokens, self.unary[graph.features].T, graph.size
        )
        potentials = np.exp(self.pairwise).transpose(1, 2, 0).take(graph.kinds, axis=2)
        forward = backward = np.zeros((len(unary_scores), len(graph.kinds)))
        for _ in range(_MESSAGE_PASSING_ITERATIONS):
            scores = unary_scores + _sum_by_group(graph.later, forward, graph.size)
            scores += _sum_by_group(graph.earlier, backward, graph.size)
            # Cavity distributions: each endpoint's belief, excluding the message received on that edge.
            src_cavity = _softmax(scores.take(graph.earlier, axis=1) - backward)
            dst_cavity = _softmax(scores.take(graph.later, axis=1) - forward)
            forward = _damp_message(
                forward, np.einsum("ie,ije->je", src_cavity, potentials)
            )
            backward = _damp_message(
                backward, np.einsum("je,ije->ie", dst_cavity, potentials)
            )
        edge_beliefs = src_cavity[:, None] * potentials * dst_cavity[None, :]
        return _softmax(scores), edge_beliefs / edge_beliefs.sum(axis=(0, 1))


class _GraphArrays:
    def __init__(self, graph: Graph, vocabulary: dict[str, int]):
        known_features = [
            (token, vocabulary[name])
            for token, feature_names in enumerate(graph.features)
            for name in feature_names
            if name in vocabulary
        ]
        self.size = len(graph.features)
        self.tokens, self.features = (
            np.array(known_features, np.intp).reshape(-1, 2).T.copy()
        )
        self.earlier, self.later, self.kinds = (
            np.array(graph.edges, np.intp).reshape(-1, 3).T.copy()
        )


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    return np.array([np.bincount(group_ids, row, n_groups) for row in values], float)


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)


def _damp_message(prev_log_message: np.ndarray, message: np.ndarray) -> np.ndarray:
    return _DAMPING * prev_log_message + (1 - _DAMPING) * np.log(
        message / message.sum(axis=0)
    )
