"""Learn from the votes of noisy labelers, without ground truth (Dawid and Skene, 1979; Ratner et al., 2016).

Models are fitted on count tables that Spark aggregates over the whole corpus. Table size is independent of corpus size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from terrafold.llm.networks import sigmoid

# Priors, and their strength as a pseudo-count of votes.
PRIOR_ACCURACY = 0.85
PRIOR_POSITIVE_RATE = 0.3
PRIOR_VOTES = 20.0
# Labelers are better than chance but never perfect, and a candidate without votes is more likely to be negative.
# These bounds rule out the label-flipped solution, in which every labeler is adversarial.
ACCURACY_RANGE = (0.55, 0.99)
POSITIVE_RATE_RANGE = (0.25, 0.4)
FEATURE_PROBABILITY_RANGE = (0.1, 0.9)


@dataclass(frozen=True)
class LabelModel:
    """The accuracy of each labeler when it does not abstain, and the positive rate of each candidate type."""

    accuracies: np.ndarray
    shares: np.ndarray

    def posterior(self, votes: np.ndarray, candidate_types: np.ndarray) -> np.ndarray:
        """Return the probability that a candidate is positive, given its votes (1, 0 or -1) and one-hot type."""
        return sigmoid(
            votes @ log_odds(self.accuracies) + candidate_types @ log_odds(self.shares)
        )


def log_odds(probabilities: np.ndarray) -> np.ndarray:
    """Compute the logit, the inverse of the logistic function."""
    return np.log(probabilities / (1 - probabilities))


def fit_label_model(
    votes: np.ndarray,
    candidate_types: np.ndarray,
    counts: np.ndarray,
    max_steps: int = 500,
) -> LabelModel:
    """Fit the model by expectation-maximisation, alternately estimating soft labels and labeler accuracies.

    A vote only counts towards its labeler's accuracy if another labeler also voted on the candidate.
    """
    model = LabelModel(
        np.full(votes.shape[1], PRIOR_ACCURACY),
        np.full(candidate_types.shape[1], PRIOR_POSITIVE_RATE),
    )
    overlapping_votes = votes * (np.count_nonzero(votes, axis=1) > 1)[:, None]
    for _ in range(max_steps):
        positive_counts = counts * model.posterior(votes, candidate_types)
        correct_counts = positive_counts @ (overlapping_votes > 0) + (
            counts - positive_counts
        ) @ (overlapping_votes < 0)
        accuracies = _smooth_rate(
            correct_counts, counts @ (overlapping_votes != 0), PRIOR_ACCURACY
        ).clip(*ACCURACY_RANGE)
        positive_rates = _smooth_rate(
            positive_counts @ candidate_types,
            counts @ candidate_types,
            PRIOR_POSITIVE_RATE,
        ).clip(*POSITIVE_RATE_RANGE)
        converged = np.allclose(accuracies, model.accuracies) and np.allclose(
            positive_rates, model.shares
        )
        model = LabelModel(accuracies, positive_rates)
        if converged:
            break
    return model


def compute_feature_weights(
    positive_counts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Compute Naive Bayes weights from soft labels, as each feature's log odds relative to its type's base rate.

    `counts` holds the number of candidates per type and feature, and `positive_counts` the sum of their posteriors.
    """
    base_rate = positive_counts.sum(axis=1, keepdims=True) / counts.sum(
        axis=1, keepdims=True
    ).clip(1)
    return log_odds(
        _smooth_rate(positive_counts, counts, base_rate).clip(
            *FEATURE_PROBABILITY_RANGE
        )
    ) - log_odds(base_rate.clip(*FEATURE_PROBABILITY_RANGE))


def _smooth_rate(
    successes: np.ndarray, trials: np.ndarray, prior: np.ndarray | float
) -> np.ndarray:
    return (successes + PRIOR_VOTES * prior) / (trials + PRIOR_VOTES)
