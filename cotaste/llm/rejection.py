"""Rejection thresholds for high-entropy or ambiguous texts, calibrated on each language's own texts."""

import math
from dataclasses import dataclass

import numpy as np

# Candidates for noisy_length: the length at which a text's sampling noise equals the variation between long texts.
_NOISY_LENGTHS = (25, 100, 400, 1600, 6400)
# Minimum number of texts beyond an empirical quantile. More extreme quantiles assume an exponential tail.
_TAIL_SAMPLE_SIZE = 10


@dataclass(frozen=True)
class Limit:
    """A language's maximum bits per character: the ``typical`` value plus a ``margin`` that widens for short texts.

    The spread of the cross-entropy of n characters scales with √(1 + ``noisy_length`` / n). The limit is
    floored at ``least``.
    """

    typical: float = math.inf
    margin: float = 0.0
    noisy_length: float = 0.0
    least: float = 0.0

    def at(self, lengths: np.ndarray) -> np.ndarray:
        return np.maximum(
            self.least,
            self.typical + self.margin * np.sqrt(1 + self.noisy_length / lengths),
        )

    @classmethod
    def fit(
        cls,
        entropies: np.ndarray,
        lengths: np.ndarray,
        counts: np.ndarray,
        rate: float,
        leeway: float,
    ) -> "Limit":
        """Fit the limit exceeded by a fraction ``rate`` of a histogram, floored at ``leeway`` times its median."""
        if not len(counts):
            return cls()
        median = _weighted_quantile(entropies, counts, 0.5)
        residuals = entropies - median
        weights = counts * (entropies >= median)

        def negative_log_likelihood(noisy_length: float) -> float:
            spread = np.sqrt(1 + noisy_length / lengths)
            scale = np.average(residuals / spread, weights=weights)
            return math.log(max(scale, 1e-9)) + np.average(
                np.log(spread), weights=weights
            )

        noisy_length = min(_NOISY_LENGTHS, key=negative_log_likelihood)
        margin = _upper_bound(
            residuals / np.sqrt(1 + noisy_length / lengths), counts, rate
        )
        return cls(median, margin, noisy_length, leeway * median)


def compute_score_threshold(
    scores: np.ndarray, counts: np.ndarray, rate: float
) -> float:
    """Return the score that at most a fraction ``rate`` of unseen texts fall below, or 0 if the sample is too small."""
    rank = math.floor((counts.sum() + 1) * rate)
    return (
        _weighted_quantile(scores, counts, (rank - 0.5) / counts.sum()) if rank else 0.0
    )


def _upper_bound(values: np.ndarray, counts: np.ndarray, rate: float) -> float:
    empirical_rate = max(rate, min(0.5, _TAIL_SAMPLE_SIZE / counts.sum()))
    tail_start = _weighted_quantile(values, counts, 1 - empirical_rate)
    in_tail = values > tail_start
    scale = (
        np.average(values[in_tail] - tail_start, weights=counts[in_tail])
        if in_tail.any()
        else 0.0
    )
    return float(tail_start + scale * math.log(empirical_rate / rate))


def _weighted_quantile(
    values: np.ndarray, weights: np.ndarray, quantile: float
) -> float:
    order = np.argsort(values)
    return float(
        values[order][
            np.searchsorted(np.cumsum(weights[order]), quantile * weights.sum())
        ]
    )
