"""Multiclass linear support vector machines for sparse vectors."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from dockscout.llm.batches import prefix_sums

# A sparse training vector as (column indices, values).
Example = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix of ``count`` rows in coordinate (COO) format, with entries sorted by ``row``."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    count: int

    def where(self, row_mask: np.ndarray) -> SparseRows:
        entry_mask = row_mask[self.row]
        return SparseRows(
            prefix_sums(row_mask)[self.row[entry_mask]],
            self.column[entry_mask],
            self.value[entry_mask],
            row_mask.sum(),
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], self.count)


@dataclass(frozen=True)
class OneVersusOne:
    """One-vs-one classifier with a weight vector per pair of classes. Positive scores favor the first class."""

    classes: Sequence[str]
    weights: dict[tuple[int, int], np.ndarray]

    @classmethod
    def fit(
        cls, examples: Mapping[str, Sequence[Example]], dimensions: int, cost: float
    ) -> OneVersusOne:
        classes = sorted(examples)
        weights = {
            (first, second): _fit_hyperplane(
                examples[classes[first]], examples[classes[second]], dimensions, cost
            )
            for first, second in combinations(range(len(classes)), 2)
        }
        return cls(classes, weights)

    def predict(self, vectors: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each vector, the index of the class with the most votes and its minimum pairwise margin.

        That margin also breaks ties. With a single class there are no pairs, so the margin is infinite.
        """
        votes = np.zeros((vectors.count, len(self.classes)))
        min_margins = np.full_like(votes, np.inf)
        for (first, second), weights in self.weights.items():
            margin = vectors.dot(weights)
            for class_index, class_margin in ((first, margin), (second, -margin)):
                votes[:, class_index] += class_margin > 0
                min_margins[:, class_index] = np.minimum(
                    min_margins[:, class_index], class_margin
                )
        predictions = np.where(
            votes == votes.max(axis=1, keepdims=True), min_margins, -np.inf
        ).argmax(axis=1)
        return predictions, min_margins[np.arange(vectors.count), predictions]


@dataclass(frozen=True)
class OneVersusRest:
    """One-vs-rest classifier with a weight vector per class, for when one-vs-one weights would not fit in memory."""

    classes: Sequence[str]
    weights: Sequence[np.ndarray]

    @classmethod
    def fit(
        cls, examples: Mapping[str, Sequence[Example]], dimensions: int, cost: float
    ) -> OneVersusRest:
        classes = sorted(examples)

        def get_negatives(label: str) -> list[Example]:
            return [
                example
                for other in classes
                if other != label
                for example in examples[other]
            ]

        return cls(
            classes,
            [
                _fit_hyperplane(examples[label], get_negatives(label), dimensions, cost)
                for label in classes
            ],
        )

    def predict(self, vectors: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each vector, the index of the highest-scoring class and its margin.

        The margin is half the gap between the top two scores. It equals the one-vs-one margin for two classes, and is
        infinite for a single class.
        """
        scores = np.column_stack(
            [*map(vectors.dot, self.weights), np.full(vectors.count, -np.inf)]
        )
        second_best, best = np.sort(scores, axis=1)[:, -2:].T
        return scores.argmax(axis=1), (best - second_best) / 2


def _fit_hyperplane(
    positives: Sequence[Example],
    negatives: Sequence[Example],
    dimensions: int,
    cost: float,
    tolerance: float = 0.05,
) -> np.ndarray:
    """Minimize the squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    examples = [
        (sign, *example)
        for sign, class_examples in ((1, positives), (-1, negatives))
        for example in class_examples
    ]
    weights = np.zeros(dimensions)
    duals = np.zeros(len(examples))
    diagonal_term = 1 / (2 * cost)
    rng = np.random.default_rng(0)
    max_violation = np.inf
    while max_violation > tolerance:
        max_violation = 0.0
        for i in rng.permutation(len(examples)):
            sign, columns, values = examples[i]
            gradient = sign * (weights[columns] @ values) - 1 + diagonal_term * duals[i]
            if gradient < 0 or duals[i] > 0:
                step = max(-duals[i], -gradient / (values @ values + diagonal_term))
                duals[i] += step
                weights[columns] += step * sign * values
                max_violation = max(max_violation, abs(gradient))
    return weights.astype(np.float32)
