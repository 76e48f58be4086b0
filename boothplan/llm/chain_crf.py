"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated into flat arrays, and ``is_start`` marks the first position of each.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Log odds beyond this magnitude are effectively certain, and would underflow in a product.
_MAX_LOG_ODDS = 200.0


def _forward_pass(
    log_odds: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the log odds of label 1 at each position, given its sequence up to that position.

    The forward pass is a prefix product of 2x2 matrices, computed as a parallel scan. The number of steps is
    logarithmic in the longest sequence's length, so one long sequence is as fast as many short ones.
    """
    products = np.where(is_start, 1.0, np.exp(transitions)[:, :, None])
    products[:, 1] *= np.exp(log_odds)
    max_length = np.diff(np.flatnonzero(is_start), append=len(is_start)).max(initial=1)
    for stride in (1 << bit for bit in range(int(max_length - 1).bit_length())):
        left = products[:, :, :-stride]
        right = products[:, :, stride:]
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[:, :, stride:] = combined / combined.sum(axis=(0, 1))
    return np.log(products[0, 1] / products[0, 0])


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_params: int,
    max_steps: int,
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with a backtracking line search, starting from the origin."""
    point = np.zeros(num_params)
    history = deque(maxlen=10)
    value, gradient = objective(point)
    for _ in range(max_steps):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        direction /= max(1.0, np.linalg.norm(direction))
        if -gradient @ direction < 1e-5 * max(value, 1.0):
            break
        while (trial := objective(point + direction))[
            0
        ] > value + 1e-4 * gradient @ direction:
            direction /= 2
        history.append((direction, trial[1] - gradient))
        point, (value, gradient) = point + direction, trial
    return point


@dataclass(frozen=True)
class ChainCrf:
    """``weights`` map a position's features to the emission score of label 1. ``transitions[a, b]`` scores b after a."""

    weights: np.ndarray
    transitions: np.ndarray

    def _forward_backward(
        self, features: np.ndarray, is_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the emission, forward and backward log odds of label 1. Both passes include the position's emission."""
        emissions = np.clip(features @ self.weights, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        backward = _forward_pass(
            emissions[::-1], np.roll(is_start, -1)[::-1], self.transitions.T
        )[::-1]
        return emissions, _forward_pass(emissions, is_start, self.transitions), backward

    def marginals(self, features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 at each position, given its entire sequence."""
        emissions, forward, backward = self._forward_backward(features, is_start)
        return 1 / (1 + np.exp(emissions - forward - backward))

    def loss(
        self, features: np.ndarray, is_start: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood of ``labels`` and its gradient (weights first, then transitions)."""
        emissions, forward, backward = self._forward_backward(features, is_start)
        non_starts = np.flatnonzero(~is_start)
        observed_pairs = 2 * labels[non_starts - 1] + labels[non_starts]
        suffix_scores = (
            self.transitions[:, :, None]
            + np.array([0.0, 1.0])[:, None] * backward[non_starts]
        )
        joint = np.exp(
            suffix_scores
            + np.array([0.0, 1.0])[:, None, None] * forward[non_starts - 1]
        )
        expected_pair_counts = (joint / joint.sum(axis=(0, 1))).sum(axis=2).ravel()
        # Chain rule of probability: condition each label on the previous label and the features from its position on.
        log_odds = backward.copy()
        log_odds[non_starts] += np.diff(self.transitions)[labels[non_starts - 1], 0]
        residuals = 1 / (1 + np.exp(emissions - forward - backward)) - labels
        gradient = np.append(
            residuals @ features,
            expected_pair_counts - np.bincount(observed_pairs, minlength=4),
        )
        return np.logaddexp(0, np.where(labels, -log_odds, log_odds)).sum(), gradient

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        is_start: np.ndarray,
        labels: np.ndarray,
        l2_penalty: float = 1.0,
        max_steps: int = 80,
    ) -> "ChainCrf":
        """Maximise the likelihood under a Gaussian prior (L2 regularization). On empty input, all parameters stay 0."""

        def build_model(parameters: np.ndarray) -> "ChainCrf":
            return cls(parameters[:-4], parameters[-4:].reshape(2, 2))

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = build_model(parameters).loss(features, is_start, labels)
            return (
                loss + l2_penalty * parameters @ parameters / 2,
                gradient + l2_penalty * parameters,
            )

        return build_model(_minimise_lbfgs(objective, features.shape[1] + 4, max_steps))
