"""Hidden Markov model whose states differ in their mean monthly price and ratio moves.

The ratio move is conditioned on the price move, so a month with a missing ratio still contributes
through its price. The sufficient statistics are additive across series, so the E-step can be
distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from earnlens.errors import ConvergenceError

STATES = ("crash", "calm", "boom")
MOVES = ("price_move", "ratio_move")

# Layout of the sufficient statistics: log likelihood, expected transition counts, and per move the
# cross-product matrix of the three states and two moves over the months where it is observed.
_STATISTIC_PART_SHAPES = ((1,), (3, 3), (2, 5, 5))
STATISTICS_SHAPE = (sum(int(np.prod(shape)) for shape in _STATISTIC_PART_SHAPES),)

# The fit has converged when an iteration improves the log likelihood per month by less than this.
_TOLERANCE = 1e-3
_MAX_STEPS = 1_000
_VARIANCE_FLOOR = 1e-6


class RegimeModel(NamedTuple):
    """Emission and transition parameters of the hidden Markov model.

    In state `s`, move `m` has mean `means[s, m] + slopes[m] * price move` and variance
    `variances[m]`. `switching` is the monthly transition probability matrix.
    """

    means: np.ndarray
    slopes: np.ndarray
    variances: np.ndarray
    switching: np.ndarray


def fit(
    e_step: Callable[[RegimeModel], np.ndarray], mean_move: float, spread: float
) -> RegimeModel:
    """Fit with Baum-Welch. `e_step` returns a model's `sufficient_statistics` over all series.

    State means are initialised below, at and above `mean_move`, with offsets scaled by the standard
    deviation `spread`. States are kept sorted by their mean price move.
    """
    spread = max(spread, _VARIANCE_FLOOR**0.5)
    initial_transitions = 0.1 + 0.7 * np.eye(len(STATES))
    initial_means = np.outer(mean_move + spread * np.array([-1.5, 0, 1.5]), [1, 0])
    model = RegimeModel(
        initial_means, np.array([0, 1]), np.full(2, spread**2 / 2), initial_transitions
    )
    best_score = -np.inf
    for _ in range(_MAX_STEPS):
        flat_parts = np.split(
            e_step(model),
            np.cumsum([np.prod(shape) for shape in _STATISTIC_PART_SHAPES]),
        )
        log_likelihood, transition_counts, products = map(
            np.reshape, flat_parts, _STATISTIC_PART_SHAPES
        )
        num_months = products[0].diagonal()[: len(STATES)].sum()
        if not num_months or log_likelihood[0] / num_months - best_score < _TOLERANCE:
            return model
        best_score = log_likelihood[0] / num_months
        means, slopes, variances = map(
            np.array, zip(*map(_fit_least_squares, range(len(MOVES)), products))
        )
        # Laplace smoothing keeps every transition probability above zero.
        transitions = (transition_counts + 1) / (transition_counts + 1).sum(
            axis=1, keepdims=True
        )
        order = means[0].argsort()
        model = RegimeModel(
            means.T[order], slopes, variances, transitions[np.ix_(order, order)]
        )
    raise ConvergenceError(f"the regimes have not settled after {_MAX_STEPS} steps")


def _fit_least_squares(
    move: int, products: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Regress a move on the states and any preceding move; return the means, slope and variance."""
    num_states = len(STATES)
    target = len(STATES) + move
    weights = np.linalg.lstsq(products[:target, :target], products[:target, target])[0]
    residual_ss = products[target, target] - weights @ products[:target, target]
    num_months = max(products.diagonal()[:num_states].sum(), 1)
    return (
        weights[:num_states],
        weights[num_states:].sum(),
        residual_ss / num_months + _VARIANCE_FLOOR,
    )


def sufficient_statistics(model: RegimeModel, moves: np.ndarray) -> np.ndarray:
    """Compute the flattened sufficient statistics used by `fit`.

    `moves` has shape (series, months, `MOVES`), with NaN for missing values.
    """
    posteriors, transition_counts, log_likelihood = forward_backward(model, moves)
    parts = [log_likelihood, transition_counts]
    for observed in np.isfinite(moves).transpose(2, 0, 1):
        design_matrix = np.hstack(
            [posteriors[observed], np.nan_to_num(moves[observed])]
        )
        products = design_matrix.T @ design_matrix
        # States are mutually exclusive, so their block of the matrix is diagonal.
        products[: len(STATES), : len(STATES)] = np.diag(
            posteriors[observed].sum(axis=0)
        )
        parts.append(products)
    return np.concatenate([np.ravel(part) for part in parts])


def forward_backward(
    model: RegimeModel, moves: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the monthly state posteriors, expected transition counts and log likelihood."""
    observed = np.isfinite(moves[:, :, 0])
    residuals = (moves - model.slopes * moves[:, :, :1])[:, :, None] - model.means
    log_density = (
        -np.nansum(residuals**2 / model.variances + np.log(model.variances), axis=3) / 2
    )
    max_log_density = log_density.max(axis=2, keepdims=True)
    emissions = np.exp(log_density - max_log_density)

    num_series, num_months, num_states = emissions.shape
    posteriors = np.empty_like(emissions)
    prior = np.full(num_states, 1 / num_states)
    log_likelihood = max_log_density.sum()
    for month in range(num_months):
        scale = (prior * emissions[:, month]).sum(axis=1, keepdims=True)
        emissions[:, month] /= scale
        posteriors[:, month] = prior * emissions[:, month]
        prior = posteriors[:, month] @ model.switching
        log_likelihood = log_likelihood + np.log(scale).sum()

    beta = np.ones((num_series, num_states))
    transition_weights = np.zeros((num_states, num_states))
    for month in range(num_months - 1, 0, -1):
        weighted_beta = beta * emissions[:, month]
        both_observed = observed[:, month - 1] & observed[:, month]
        transition_weights += (
            posteriors[both_observed, month - 1].T @ weighted_beta[both_observed]
        )
        beta = weighted_beta @ model.switching.T
        posteriors[:, month - 1] *= beta
    return posteriors, transition_weights * model.switching, log_likelihood
