"""Train a span classifier from labeler votes alone, following Ratner et al. (2016).

Both steps operate on counts of distinct (kind, votes, shape) patterns. There are at most
``kinds * 3 ** labelers * 2 ** shapes`` patterns, regardless of corpus size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# The prior assumes a labeler is correct in 8 of 10 votes. Estimates are clipped so that every
# labeler is better than chance and the class prior is never so extreme that votes stop mattering.
_PRIOR_RIGHT, _PRIOR_VOTES = 8, 10
_RELIABILITY_LIMITS = (0.55, 0.99)
_PRIOR_LIMITS = (0.25, 0.75)
_TOLERANCE = 1e-5


def _logit(p: np.ndarray) -> np.ndarray:
    return np.log(p / (1 - p))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))


@dataclass(frozen=True)
class LabelModel:
    """The positive class prior (``share``) and per-labeler accuracy for one kind of span."""

    share: float
    reliability: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit by expectation-maximisation, assuming that labeler errors are independent.

        Reliability can only be estimated from agreement and conflict, so only spans with at least
        two votes are used. A single vote would just reinforce the current estimate.
        """
        counts = counts * (np.abs(votes).sum(axis=1) > 1)
        model = cls(0.5, np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES))
        while True:
            positives = counts * model.posterior(votes)
            n_correct = positives @ (votes > 0) + (counts - positives) @ (votes < 0)
            reliability = (n_correct + _PRIOR_RIGHT) / (
                counts @ np.abs(votes) + _PRIOR_VOTES
            )
            prior = (positives.sum() + _PRIOR_VOTES / 2) / (counts.sum() + _PRIOR_VOTES)
            updated = cls(
                np.clip(prior, *_PRIOR_LIMITS),
                np.clip(reliability, *_RELIABILITY_LIMITS),
            )
            if np.abs(updated.log_odds - model.log_odds).max() < _TOLERANCE:
                return updated
            model = updated

    @property
    def log_odds(self) -> np.ndarray:
        """The prior log-odds, followed by the log-odds contributed by each labeler's vote."""
        return _logit(np.append(self.share, self.reliability))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each span is a true positive, given its votes."""
        return _sigmoid(self.log_odds[0] + votes @ self.log_odds[1:])


def fit_classifier(
    label_model: LabelModel,
    votes: np.ndarray,
    shapes: np.ndarray,
    counts: np.ndarray,
    dropout: float = 0.1,
    penalty: float = 0.01,
) -> np.ndarray:
    """Fit logistic regression to the soft labels and return intercept, vote and shape weights.

    Trains on every span with at least one vote. Each labeler is masked in a ``dropout`` fraction
    of the spans, so that shape features compensate when it abstains. ``penalty`` applies L2
    regularisation toward the label model's weights, which are returned if there is no training data.
    """
    n_labelers = votes.shape[1]
    counts = counts * votes.any(axis=1)
    views = [
        votes,
        *(votes * (np.arange(n_labelers) != masked) for masked in range(n_labelers)),
    ]
    x = np.vstack(
        [np.column_stack([np.ones(len(votes)), view, shapes]) for view in views]
    )
    y = np.tile(label_model.posterior(votes), len(views))
    sample_weight = np.outer(
        [1 - n_labelers * dropout, *[dropout] * n_labelers], counts
    ).ravel()

    prior_mean = np.append(label_model.log_odds, np.zeros(shapes.shape[1]))
    l2 = _PRIOR_VOTES + penalty * counts.sum()
    # The logistic loss has curvature at most 1/4, so steps using this Hessian bound always descend.
    inv_hessian = np.linalg.inv(
        (x.T * sample_weight) @ x / 4 + l2 * np.eye(len(prior_mean))
    )
    weights = prior_mean
    while True:
        step = inv_hessian @ (
            x.T @ (sample_weight * (_sigmoid(x @ weights) - y))
            + l2 * (weights - prior_mean)
        )
        weights = weights - step
        if np.abs(step).max() < _TOLERANCE:
            return weights
