"""Gradient-boosted trees trained on a bounded sample and evaluated as a Spark expression."""

import json
from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array_repeat, exp, from_json, lit

_SPLITS_PER_FEATURE = 32
_L2_PENALTY = 1.0


class Tree(NamedTuple):
    """A complete binary tree. Node `i` branches to `2i + 2` if its feature exceeds `cuts[i]`, else to `2i + 1`."""

    features: list[int]
    cuts: list[float]
    leaves: list[float]


class BoostedTrees(NamedTuple):
    """Binary classifier that predicts `sigmoid(slope * sum of leaf values + intercept)`."""

    trees: Sequence[Tree]
    depth: int
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        trees: int = 60,
        depth: int = 4,
        eta: float = 0.3,
    ) -> Self:
        """Fit the ensemble by Newton boosting on the logistic loss, with learning rate `eta`."""
        splits = [
            (feature, float(cut))
            for feature, values in enumerate(samples.T)
            for cut in np.unique(
                np.quantile(
                    np.unique(values),
                    np.linspace(0, 1, _SPLITS_PER_FEATURE),
                    method="lower",
                )
            )
        ]
        goes_right = np.stack(
            [samples[:, feature] > cut for feature, cut in splits], axis=1
        ).astype(np.float32)
        margins = np.zeros(len(samples))
        fitted_trees = []
        num_internal = 2**depth - 1
        for _ in range(trees):
            probs = _logistic(margins)
            grad_hess = np.stack((labels - probs, probs * (1 - probs))).astype(
                np.float32
            )
            nodes, best_splits = np.zeros(len(samples), int), []
            for node in range(num_internal):
                in_node = nodes == node
                right = grad_hess[:, in_node] @ goes_right[in_node]
                left = grad_hess[:, in_node].sum(axis=1, keepdims=True) - right
                best = np.argmax(
                    left[0] ** 2 / (left[1] + _L2_PENALTY)
                    + right[0] ** 2 / (right[1] + _L2_PENALTY)
                )
                nodes[in_node] = 2 * node + 1 + goes_right[in_node, best]
                best_splits.append(splits[best])
            gradient, hessian = (
                np.bincount(nodes - num_internal, weights, num_internal + 1)
                for weights in grad_hess
            )
            leaves = eta * gradient / (hessian + _L2_PENALTY)
            margins += leaves[nodes - num_internal]
            fitted_trees.append(Tree(*map(list, zip(*best_splits)), leaves.tolist()))
        return cls(fitted_trees, depth)

    def calibrated(
        self, samples: np.ndarray, labels: np.ndarray, steps: int = 50
    ) -> Self:
        """Return a copy calibrated with Platt scaling. `samples` should be held out from training."""
        positives = labels.sum()
        negatives = len(labels) - labels.sum()
        targets = np.where(
            labels, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        inputs = np.stack((self._sums(samples), np.ones(len(samples))), axis=1)
        weights = np.zeros(2)
        for _ in range(steps):
            probs = _logistic(inputs @ weights)
            hessian = inputs.T * (probs * (1 - probs)) @ inputs + 1e-6 * np.eye(2)
            weights += np.linalg.solve(hessian, inputs.T @ (targets - probs))
        return self._replace(slope=float(weights[0]), intercept=float(weights[1]))

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted probability for each sample."""
        return _logistic(self.slope * self._sums(samples) + self.intercept)

    def probability(self, features: Column) -> Column:
        """Predict the probability for a feature array column. The trees are one literal to keep the plan small."""
        trees = from_json(
            lit(json.dumps([tree._asdict() for tree in self.trees])),
            "array<struct<features:array<int>,cuts:array<double>,leaves:array<double>>>",
        )

        def get_leaf_value(tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (features[tree.features[node]] > tree.cuts[node]).cast("int")
                )

            node = aggregate(array_repeat(lit(0), self.depth), lit(0), descend)
            return tree.leaves[node - (2**self.depth - 1)]

        margin = aggregate(
            trees, lit(0.0), lambda acc, tree: acc + get_leaf_value(tree)
        )
        return 1 / (1 + exp(-(self.slope * margin + self.intercept)))

    def _sums(self, samples: np.ndarray) -> np.ndarray:
        margins = np.zeros(len(samples))
        for tree in self.trees:
            features, cuts, leaves = map(np.array, tree)
            nodes = np.zeros(len(samples), int)
            for _ in range(self.depth):
                nodes = (
                    2 * nodes
                    + 1
                    + (samples[np.arange(len(samples)), features[nodes]] > cuts[nodes])
                )
            margins += leaves[nodes - len(cuts)]
        return margins


def _logistic(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
