"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, ICML 2001).

The score of a label sequence is the sum of its positive tokens' scores, plus a coupling weight for each adjacent
positive pair. With negative labels at both ends, this is as general as a full transition matrix. Multiple texts are
concatenated into one sequence, separated by gaps: always-negative tokens that make the two sides independent.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

BLOCK = 96
SCORE_LIMIT = 40.0
# Initial bias before training: about one token in 400 is positive.
PRIOR_BIAS = -6.0


@dataclass(frozen=True)
class Posterior:
    """Per-token probabilities of a positive label, the expected number of adjacent positive pairs, and log Z."""

    marginals: np.ndarray
    marked_pairs: float
    log_partition: float


@dataclass(frozen=True)
class TrainingSequence:
    """Training tokens: `features` (ids, one row per feature type), `gaps` (separator mask) and `marked` (labels)."""

    features: np.ndarray
    gaps: np.ndarray
    marked: np.ndarray


def forward_backward(
    scores: np.ndarray, gaps: np.ndarray, coupling: float
) -> Posterior:
    odds = np.where(
        gaps, 0.0, np.exp(np.clip(scores, -SCORE_LIMIT, SCORE_LIMIT), dtype=np.float64)
    )
    pair_potential = np.exp(np.clip(coupling, -SCORE_LIMIT, SCORE_LIMIT))
    forward_odds = odds * _compute_messages(odds, pair_potential)
    posterior_odds = forward_odds * _compute_messages(odds[::-1], pair_potential)[::-1]
    marginals = posterior_odds / (1 + posterior_odds)
    prev_positive_odds = pair_potential * forward_odds[:-1]
    expected_pairs = (
        marginals[1:] * prev_positive_odds / (1 + prev_positive_odds)
    ).sum()
    return Posterior(
        marginals, float(expected_pairs), float(np.log1p(forward_odds).sum())
    )


def fit(
    sequences: list[TrainingSequence], n_features: int, penalty: float, max_iter: int
) -> tuple[np.ndarray, float, float]:
    """Fit the feature weights, bias and coupling by maximum likelihood with an L2 `penalty`.

    Feature 0 means "no feature", and its weight is fixed at 0.
    """
    prior = np.append(np.zeros(n_features), [PRIOR_BIAS, 0.0])

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss = penalty / 2 * np.square(params - prior).sum()
        gradient = penalty * (params - prior)
        for seq in sequences:
            scores = params[seq.features].sum(axis=0) + params[-2]
            posterior = forward_backward(scores, seq.gaps, params[-1])
            gold_pairs = np.count_nonzero(seq.marked[1:] & seq.marked[:-1])
            gold_score = (
                np.minimum(scores[seq.marked], SCORE_LIMIT).sum()
                + min(params[-1], SCORE_LIMIT) * gold_pairs
            )
            loss += posterior.log_partition - gold_score
            errors = posterior.marginals - seq.marked
            for feature_ids in seq.features:
                np.add.at(gradient, feature_ids, errors)
            gradient[-2:] += errors.sum(), posterior.marked_pairs - gold_pairs
        gradient[0] = 0
        return loss, gradient

    best_params = minimise(loss_and_gradient, prior, max_iter)
    return best_params[:-2], float(best_params[-2]), float(best_params[-1])


def _compute_messages(odds: np.ndarray, pair_potential: float) -> np.ndarray:
    """Compute each token's incoming message: the factor by which all earlier tokens scale its odds.

    Each step of the recursion is a linear fractional transformation, as is any composition of steps. The sequence
    is split into blocks, which are composed in one vectorized pass; the message is then propagated between blocks.
    """
    block_odds = np.pad(odds, (0, -len(odds) % BLOCK)).reshape(-1, BLOCK).T.copy()
    numerator, denominator = np.repeat(
        np.eye(2)[:, :, None], block_odds.shape[1], axis=2
    )
    for step_odds in block_odds:
        positive_term = step_odds * numerator
        numerator = pair_potential * positive_term + denominator
        denominator = positive_term + denominator
        scale = 1 / (denominator[0] + denominator[1])
        numerator = numerator * scale
        denominator = denominator * scale

    block_messages = [1.0]
    for a, b, c, d in zip(*numerator.tolist(), *denominator.tolist(), strict=True):
        block_messages.append(
            (a * block_messages[-1] + b) / (c * block_messages[-1] + d)
        )
    messages = np.empty_like(block_odds)
    message = np.array(block_messages[:-1])
    for i, step_odds in enumerate(block_odds):
        messages[i], positive_term = message, step_odds * message
        message = (pair_potential * positive_term + 1) / (positive_term + 1)
    return messages.T.ravel()[: len(odds)]


def minimise(objective: Callable, params: np.ndarray, max_iter: int) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a strictly convex objective that returns its value and gradient."""
    (value, gradient), history = objective(params), deque(maxlen=6)
    for _ in range(max_iter):
        direction = _lbfgs_direction(gradient, history)
        if (slope := _dot(direction, gradient)) > -1e-5 * max(1.0, abs(value)):
            break
        for n_backtracks in range(30):
            step = direction / 2**n_backtracks
            new_value, new_gradient = objective(params + step)
            if new_value <= value + 1e-4 * slope / 2**n_backtracks:
                break
        if _dot(step, new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        value = new_value
        gradient = new_gradient
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(1.0, _dot(gradient, gradient) ** 0.5)
    direction, alphas = -gradient, []
    for step, gradient_diff in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, gradient_diff))
        direction -= alphas[-1] * gradient_diff
    direction *= _dot(*history[-1]) / _dot(history[-1][1], history[-1][1])
    for step, gradient_diff in history:
        direction += (
            alphas.pop() - _dot(gradient_diff, direction) / _dot(step, gradient_diff)
        ) * step
    return direction


def _dot(one: np.ndarray, other: np.ndarray) -> float:
    """Compute a single-threaded dot product with a fixed summation order, so that fits are exactly reproducible."""
    return float(np.einsum("i,i", one, other))
