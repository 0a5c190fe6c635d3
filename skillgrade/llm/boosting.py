"""Gradient-boosted trees for binary classification, with vectorised inference and a model small enough to ship in a task."""

from dataclasses import dataclass

import numpy as np

from skillgrade.session import register_module_by_value

register_module_by_value(__name__)

_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees in heap order, one per array row. Values above the threshold go right."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        return sum(
            _predict_tree(samples, *tree)
            for tree in zip(self.features, self.thresholds, self.leaves)
        )


def _predict_tree(
    samples: np.ndarray,
    features: np.ndarray,
    thresholds: np.ndarray,
    leaves: np.ndarray,
) -> np.ndarray:
    values = samples.ravel()
    row_offsets = np.arange(len(samples)) * samples.shape[1]
    node = np.ones(len(samples), np.int64)
    for _ in range(len(leaves).bit_length() - 1):
        node = 2 * node + (values[row_offsets + features[node]] > thresholds[node])
    return leaves[node - len(leaves)]


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 100,
    depth: int = 6,
    learning_rate: float = 0.25,
    subsample: float = 0.1,
    seed: int = 0,
) -> BoostedTrees:
    """Fit an ensemble by Newton boosting on the logistic loss, with histogram-based split finding.

    Each tree is trained on roughly a ``subsample`` fraction of the rows, sampled by gradient magnitude and
    weighted by inverse sampling probability.
    """
    bin_edges = np.quantile(
        samples, np.arange(_BINS - 1) / (_BINS - 1), axis=0, method="lower"
    ).T
    bins = np.column_stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    rng = np.random.default_rng(seed)
    scores = np.zeros(len(samples))
    trees = []
    for _ in range(n_trees):
        probability = 1 / (1 + np.exp(-scores))
        gradient = labels - probability
        hessian = probability * (1 - probability)
        sample_prob = np.clip(
            subsample * np.abs(gradient) / np.abs(gradient).mean(), 0.01, 1
        )
        sampled = np.flatnonzero(rng.random(len(samples)) < sample_prob)
        features, splits, leaf_values = _grow_tree(
            bins[sampled],
            (gradient / sample_prob)[sampled],
            (hessian / sample_prob)[sampled],
            depth,
        )
        trees.append(
            (features, bin_edges[features, splits], learning_rate * leaf_values)
        )
        scores += _predict_tree(samples, *trees[-1])
    return BoostedTrees(*map(np.array, zip(*trees)))


def _grow_tree(
    bins: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n_rows, n_features = bins.shape
    features, splits = np.zeros((2, 1 << depth), np.int64)
    weights = np.repeat(gradient, n_features), np.repeat(hessian, n_features)
    node = np.zeros(n_rows, np.int64)
    for width in 1 << np.arange(depth):
        flat_bins = (
            (node[:, None] * n_features + np.arange(n_features)) * _BINS + bins
        ).ravel()
        g, h = (
            np.bincount(flat_bins, w, width * n_features * _BINS)
            .reshape(-1, _BINS)
            .cumsum(1)
            for w in weights
        )
        gain = (g**2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1))[:, :-1]
        feature, split = np.divmod(gain.reshape(width, -1).argmax(axis=1), _BINS - 1)
        features[width : 2 * width], splits[width : 2 * width] = feature, split
        node = 2 * node + (bins[np.arange(n_rows), feature[node]] > split[node])
    return (
        features,
        splits,
        np.bincount(node, gradient, 1 << depth)
        / (np.bincount(node, hessian, 1 << depth) + 1),
    )
