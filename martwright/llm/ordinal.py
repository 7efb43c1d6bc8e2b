"""Cumulative-link (proportional odds) regression on sparse features (McCullagh, 1980).

All grades share one weight vector, and increasing thresholds divide the score into grades:
``P(grade > k) = sigmoid(score - thresholds[k])``.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from martwright.llm.arrays import lengths_to_offsets

_LBFGS_HISTORY_SIZE = 10
# A weak prior keeps the calibration slope finite when the grades are perfectly separable.
_SLOPE_PRIOR_STD = 10.0


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format; row ``i`` holds the entries ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def where(self, mask: np.ndarray) -> "SparseRows":
        """Return the rows where ``mask`` is true."""
        lengths = np.diff(self.offsets)
        entry_mask = np.repeat(mask, lengths)
        return SparseRows(
            lengths_to_offsets(lengths[mask]),
            self.columns[entry_mask],
            self.values[entry_mask],
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        non_empty = np.diff(self.offsets) > 0
        products = np.zeros(len(non_empty))
        terms = weights[self.columns] * self.values
        products[non_empty] = np.add.reduceat(
            terms, self.offsets[:-1][non_empty], dtype=np.float64
        )
        return products

    def column_sums(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        """Return the column sums, weighting each row by ``row_weights``."""
        terms = np.repeat(row_weights, np.diff(self.offsets)) * self.values
        return np.bincount(self.columns, terms, n_columns)


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: ascending ``grades``, the ``thresholds`` between them and feature weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def tails(self, features: SparseRows) -> np.ndarray:
        """Return the tail probability ``P(grade >= g)`` for each row and grade ``g``."""
        return _sigmoid(
            features.times(self.weights)[:, None] - np.append(-np.inf, self.thresholds)
        )


def fit_ordinal(
    features: SparseRows, labels: np.ndarray, prior_stds: np.ndarray
) -> OrdinalModel:
    """Fit the MAP model under normal weight priors with standard deviations ``prior_stds``."""
    grades, level = np.unique(labels, return_inverse=True)
    n_thresholds = len(grades) - 1
    active_features = np.flatnonzero(prior_stds)
    weights = np.zeros(len(prior_stds), np.float32)
    if n_thresholds < 1:
        return OrdinalModel(grades, np.empty(0), weights)

    active_entries = np.flatnonzero((prior_stds > 0)[features.columns])
    columns = features.columns[active_entries]
    scaled = SparseRows(
        np.searchsorted(active_entries, features.offsets),
        np.searchsorted(active_features, columns),
        features.values[active_entries] * prior_stds[columns],
    )

    def get_threshold_deltas(params: np.ndarray) -> np.ndarray:
        # Parameterize as the first threshold plus positive gaps, so thresholds always increase.
        return np.append(params[0], np.exp(np.clip(params[1:n_thresholds], -30, 30)))

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        deltas = get_threshold_deltas(params)
        coefs = params[n_thresholds:]
        thresholds = np.concatenate([[-np.inf], np.cumsum(deltas), [np.inf]])
        score = scaled.times(coefs)
        logit_below = thresholds[level] - score
        logit_above = score - thresholds[level + 1]
        # Numerically stable form: P(grade) = sigmoid(-logit_below) * sigmoid(-logit_above) * width.
        width = -np.expm1(thresholds[level] - thresholds[level + 1])
        loss = np.sum(
            np.logaddexp(0, logit_below) + np.logaddexp(0, logit_above) - np.log(width)
        )
        p_below = _sigmoid(logit_below)
        p_above = _sigmoid(logit_above)
        log_width_grad = 1 / width - 1
        threshold_grad = np.bincount(level, p_below + log_width_grad)[1:]
        threshold_grad -= np.bincount(level, p_above + log_width_grad)[:-1]
        delta_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(1, deltas[1:])
        coef_grad = scaled.column_sums(p_above - p_below, len(active_features)) + coefs
        return loss + coefs @ coefs / 2, np.concatenate([delta_grad, coef_grad])

    best_params = minimize(
        loss_and_gradient, np.zeros(n_thresholds + len(active_features))
    )
    weights[active_features] = best_params[n_thresholds:] * prior_stds[active_features]
    return OrdinalModel(grades, np.cumsum(get_threshold_deltas(best_params)), weights)


def fit_calibrated(
    fit: Callable[[SparseRows, np.ndarray], OrdinalModel],
    features: SparseRows,
    labels: np.ndarray,
    n_folds: int = 5,
) -> OrdinalModel:
    """Train a model with ``fit`` and calibrate its thresholds by stratified cross-validation.

    A model separates its training rows better than unseen rows, so uncalibrated thresholds miss new
    examples of rare grades. Calibration therefore uses out-of-fold scores. Every fold must contain
    every grade; if there are too few labels for that, the thresholds are left unchanged.
    """
    model = fit(features, labels)
    level = np.searchsorted(model.grades, labels)
    if len(model.grades) < 2 or np.bincount(level).min() < n_folds:
        return model
    fold = np.argsort(np.argsort(level, kind="stable")) % n_folds
    margins = np.empty((len(level), len(model.thresholds)))
    for held_out in np.arange(n_folds)[:, None] == fold:
        fold_model = fit(features.where(~held_out), labels[~held_out])
        margins[held_out] = (
            features.where(held_out).times(fold_model.weights)[:, None]
            - fold_model.thresholds
        )
    shifts = [
        _find_decision_boundary(margin, level > k) for k, margin in enumerate(margins.T)
    ]
    return OrdinalModel(model.grades, np.sort(model.thresholds + shifts), model.weights)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimize ``objective`` with L-BFGS until the relative improvement is within ``tolerance``."""
    value, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    while True:
        step = -_newton_direction(gradient, history)
        while (trial := objective(params + step))[0] > value + 1e-4 * (gradient @ step):
            step /= 2
        improvement = value - trial[0]
        grad_diff = trial[1] - gradient
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
        params, (value, gradient) = params + step, trial
        if not improvement > tolerance * max(value, 1):
            return params


def _find_decision_boundary(margins: np.ndarray, is_above: np.ndarray) -> float:
    """Return the margin where ``P(is_above)`` rises past 0.5, or 0 if not in the observed range."""
    features = SparseRows(
        np.arange(len(margins) + 1), np.zeros(len(margins), np.int32), margins
    )
    calibrator = fit_ordinal(features, is_above, np.array([_SLOPE_PRIOR_STD]))
    (slope,), (threshold,) = calibrator.weights, calibrator.thresholds
    return (
        threshold / slope
        if slope * margins.min() < threshold < slope * margins.max()
        else 0.0
    )


def _newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))
    return direction


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))
