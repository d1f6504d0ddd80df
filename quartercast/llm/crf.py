"""A binary linear-chain conditional random field (CRF) with labels bad (0) and good (1), vectorised over sequences."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from quartercast.llm.arrays import TimeMajorLayout


@dataclass(frozen=True)
class ChainCRF:
    """A CRF that scores ``features @ weights`` per good element plus ``transitions[a, b]`` per a-to-b transition."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the marginal probability that each element is labelled good, given its full sequence."""
        layout = TimeMajorLayout(offsets)
        return layout.restore(
            self._forward_backward((features @ self.weights)[layout.order], layout)[0]
        )

    def _forward_backward(
        self, scores: np.ndarray, layout: TimeMajorLayout
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the marginals, the expected transition counts, and the log partition function summed over sequences.

        With two labels, each message reduces to a scalar: the log-odds of good versus bad.
        """
        (bad_bad, bad_good), (good_bad, good_good) = self.transitions
        forward = scores.copy()
        backward = np.zeros_like(scores)
        log_z = 0.0
        prev_indices = np.full(len(scores), -1)
        for prev, curr in layout.steps():
            log_bad = np.logaddexp(bad_bad, forward[prev] + good_bad)
            forward[curr] += np.logaddexp(bad_good, forward[prev] + good_good) - log_bad
            log_z += log_bad.sum()
            prev_indices[curr] = np.arange(prev.start, prev.stop)
        for prev, curr in layout.steps(backwards=True):
            right = scores[curr] + backward[curr]
            backward[prev] = np.logaddexp(good_bad, good_good + right) - np.logaddexp(
                bad_bad, bad_good + right
            )

        non_initial = slice(layout.first.stop, None)
        left = forward[prev_indices[non_initial]]
        right = (scores + backward)[non_initial]
        pairwise = np.stack(
            [np.zeros_like(right), right, left, left + right]
        ) + self.transitions.reshape(4, 1)
        pairwise = np.exp(pairwise - pairwise.max(axis=0))
        log_z += np.logaddexp(0, np.delete(forward, prev_indices[non_initial])).sum()
        marginals = np.exp(-np.logaddexp(0, -(forward + backward)))
        return marginals, (pairwise / pairwise.sum(axis=0)).sum(axis=1), log_z


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    l2_penalty: float = 1.0,
) -> ChainCRF:
    """Fit a CRF by maximising the log-likelihood minus ``l2_penalty`` times half the squared parameter norm."""
    layout = TimeMajorLayout(offsets)
    features, labels = features[layout.order], labels[layout.order].astype(np.int64)
    transition_ids = [2 * labels[prev] + labels[curr] for prev, curr in layout.steps()]
    observed = np.append(
        labels @ features,
        np.bincount(np.concatenate([labels[:0], *transition_ids]), minlength=4),
    )

    def build_crf(params: np.ndarray) -> ChainCRF:
        return ChainCRF(params[:-4], params[-4:].reshape(2, 2))

    def compute_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        marginals, transition_counts, log_z = build_crf(params)._forward_backward(
            features @ params[:-4], layout
        )
        loss = log_z - observed @ params + l2_penalty * (params @ params) / 2
        return (
            loss,
            np.append(marginals @ features, transition_counts)
            - observed
            + l2_penalty * params,
        )

    return build_crf(_minimize_lbfgs(compute_loss, np.zeros(len(observed))))


def _minimize_lbfgs(
    loss_fn: Callable, x: np.ndarray, max_iter: int = 100, tolerance: float = 1e-5
) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a strictly convex ``loss_fn`` that returns (loss, gradient)."""
    (loss, gradient), history = loss_fn(x), deque(maxlen=20)
    scale = 1 / max(1.0, float(np.linalg.norm(gradient)))
    for _ in range(max_iter):
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step = step - alphas[-1] * delta_grad
        step = step * scale
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            step = step + (alpha - delta_grad @ step / (delta_x @ delta_grad)) * delta_x
        while (trial := loss_fn(x + step))[0] > loss + 1e-4 * (
            gradient @ step
        ) and np.abs(step).max() > 1e-10:
            step = step / 2
        improvement = loss - trial[0]
        delta_grad = trial[1] - gradient
        x, (loss, gradient) = x + step, trial
        if improvement <= tolerance * abs(loss):
            break
        history.append((step, delta_grad))
        scale = (step @ delta_grad) / (delta_grad @ delta_grad)
    return x
