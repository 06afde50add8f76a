"""A tree-structured conditional random field with binary (on/off) nodes and exact sum-product inference.

A labelling's score sums the feature weights of every node that is on, plus an edge weight for each child of such a
node, which depends on the edge kind and the child's state. Messages are passed level by level, vectorised across all
trees in a batch.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Trees stored as per-node arrays: `parent` index (-1 for roots), `depth`, `features` ids and `edge_kind`."""

    parent: np.ndarray
    depth: np.ndarray
    features: np.ndarray
    edge_kind: np.ndarray

    @cached_property
    def distinct_features(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct rows of `features`, which has low cardinality, and each node's index into them."""
        rows = np.ascontiguousarray(self.features)
        packed_rows = rows.view(f"V{rows.itemsize * rows.shape[1]}").ravel()
        _, first_indices, inverse = np.unique(
            packed_rows, return_index=True, return_inverse=True
        )
        return rows[first_indices], inverse

    @cached_property
    def levels(self) -> list[np.ndarray]:
        return group_nodes_by_depth(self.depth)


def group_nodes_by_depth(depth: np.ndarray) -> list[np.ndarray]:
    """Return node indices grouped by ascending depth, starting at depth 1."""
    return np.split(
        np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1]
    )[1:]


@dataclass(frozen=True)
class Marginals:
    """Per-node P(node is on) and P(node and parent are both on), plus the log partition function."""

    on: np.ndarray
    on_with_parent: np.ndarray
    log_partition: float


@dataclass(frozen=True)
class TreeCrf:
    """A binary tree CRF. `edge_weights[kind, state]` applies to a child in that state whose parent is on."""

    feature_weights: np.ndarray
    edge_weights: np.ndarray

    def infer(self, forest: Forest) -> Marginals:
        """Compute exact marginals. With binary states, each message is a scalar added to the receiver's log-odds."""
        rows, inverse = forest.distinct_features
        logits = self.feature_weights.take(rows).sum(axis=1)[inverse]
        edge_off, edge_on = self.edge_weights[forest.edge_kind].T
        for nodes in reversed(forest.levels):
            messages = np.logaddexp(
                edge_off[nodes], edge_on[nodes] + logits[nodes]
            ) - np.logaddexp(0, logits[nodes])
            np.add.at(logits, forest.parent[nodes], messages)

        p_given_parent_off = _sigmoid(logits)
        p_given_parent_on = _sigmoid(logits + edge_on - edge_off)
        p_on = p_given_parent_off.copy()
        p_joint = np.zeros(len(logits))
        for nodes in forest.levels:
            p_parent_on = p_on[forest.parent[nodes]]
            p_joint[nodes] = p_parent_on * p_given_parent_on[nodes]
            p_on[nodes] = p_joint[nodes] + (1 - p_parent_on) * p_given_parent_off[nodes]
        return Marginals(p_on, p_joint, float(np.logaddexp(0, logits).sum()))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def fit_tree_crf(
    forest: Forest,
    labels: np.ndarray,
    n_features: int,
    n_edge_kinds: int,
    ridge: float = 1.0,
    max_iter: int = 100,
) -> TreeCrf:
    """Fit by L2-regularised maximum likelihood. The log-likelihood gradient is observed minus expected counts."""
    children = np.flatnonzero(forest.parent >= 0)
    parents = forest.parent[children]
    edge_kinds = forest.edge_kind[children]

    def build_model(weights: np.ndarray) -> TreeCrf:
        return TreeCrf(
            weights[:n_features], weights[n_features:].reshape(2, n_edge_kinds).T
        )

    def compute_counts(p_on: np.ndarray, p_joint: np.ndarray) -> np.ndarray:
        rows, inverse = forest.distinct_features
        feature_counts = np.bincount(
            rows.ravel(),
            np.repeat(np.bincount(inverse, p_on), rows.shape[1]),
            n_features,
        )
        p_both_on = p_joint[children]
        edge_counts = [
            np.bincount(edge_kinds, probs, n_edge_kinds)
            for probs in (p_on[parents] - p_both_on, p_both_on)
        ]
        return np.concatenate([feature_counts, *edge_counts])

    observed = compute_counts(
        labels.astype(float), (labels & labels[forest.parent]).astype(float)
    )

    # Diagonal preconditioning: the loss is far steeper for common features, so rescale to even out convergence rates.
    scale = (
        ridge + compute_counts(np.full(len(labels), 0.01), np.full(len(labels), 0.005))
    ) ** -0.5

    def loss_fn(scaled_weights: np.ndarray) -> tuple[float, np.ndarray]:
        weights = scaled_weights * scale
        marginals = build_model(weights).infer(forest)
        loss = (
            marginals.log_partition - weights @ observed + ridge * weights @ weights / 2
        )
        return loss, scale * (
            compute_counts(marginals.on, marginals.on_with_parent)
            - observed
            + ridge * weights
        )

    return build_model(
        scale * _minimize_lbfgs(loss_fn, np.zeros(len(observed)), max_iter)
    )


def _minimize_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise a strictly convex loss using L-BFGS with backtracking line search."""
    loss, gradient = loss_fn(x)
    history = []
    while len(history) < max_iter and np.abs(gradient).max() > 1e-3:
        step = -_apply_inverse_hessian(gradient, history[-20:])
        while (trial := loss_fn(x + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        if trial[0] >= loss:
            break
        history.append((step, trial[1] - gradient))
        x, (loss, gradient) = x + step, trial
    return x


def _apply_inverse_hessian(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / np.linalg.norm(gradient)
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append(step @ gradient / (step @ grad_delta))
        gradient = gradient - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    result = gradient * (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        result += step * (alpha - grad_delta @ result / (step @ grad_delta))
    return result
