"""Platt scaling: calibrate raw scores into probabilities with logistic regression (Platt, 1999)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, greatest, least, lit

# Scores are clipped to this magnitude, which bounds the size of the histogram used for fitting.
SCORE_LIMIT = 40.0
# L2 regularization strength toward the prior. Only matters with very few labels or perfectly separable classes.
PRIOR_PRECISION = 0.05
_NEWTON_STEPS = 100


@dataclass(frozen=True)
class Calibration:
    """Linear model that maps one or more scores to the log-odds of label 1."""

    intercept: float
    slopes: Sequence[float]

    def log_odds(self, *scores: Column) -> Column:
        """Return the calibrated log-odds for the given scores."""
        return sum(
            (_clip_score(score) * slope for score, slope in zip(scores, self.slopes)),
            lit(self.intercept),
        )

    def probability(self, *scores: Column) -> Column:
        """Return the calibrated probability for the given scores."""
        return 1 / (1 + exp(-self.log_odds(*scores)))


def calibrate(
    labeled_df: DataFrame, scores: Sequence[Column], prior: Calibration, step: float
) -> Calibration:
    """Fit a logistic regression of the 0/1 ``label`` on ``scores``. Return ``prior`` if either class is missing.

    All rows are aggregated in Spark into bins of width ``step``, and only that histogram is collected to the driver.
    """
    bin_cols = [
        (F.round(_clip_score(score) / step) * step).alias(f"score_{i}")
        for i, score in enumerate(scores)
    ]
    histogram_df = labeled_df.groupBy(*bin_cols).agg(
        count_if(col("label") == 1), count_if(col("label") == 0)
    )
    counts = np.array(histogram_df.collect(), float).reshape(-1, len(scores) + 2)
    positives = counts[:, -2]
    negatives = counts[:, -1]
    if not (positives.any() and negatives.any()):
        return prior
    # Platt's label smoothing: a class with n examples gets a target probability of (n + 1) / (n + 2) instead of 1.
    successes = positives * (positives.sum() + 1) / (
        positives.sum() + 2
    ) + negatives / (negatives.sum() + 2)
    design_matrix = np.column_stack([np.ones(len(counts)), counts[:, :-2]])
    intercept, *slopes = _fit_logistic_newton(
        design_matrix,
        successes,
        positives + negatives,
        np.array([prior.intercept, *prior.slopes]),
    )
    return Calibration(intercept, slopes)


def _clip_score(score: Column) -> Column:
    return least(greatest(score, lit(-SCORE_LIMIT)), lit(SCORE_LIMIT))


def _fit_logistic_newton(
    design_matrix: np.ndarray,
    successes: np.ndarray,
    trials: np.ndarray,
    prior: np.ndarray,
) -> list[float]:
    def compute_loss(weights: np.ndarray) -> float:
        log_odds = design_matrix @ weights
        return (
            trials @ np.logaddexp(0, log_odds)
            - successes @ log_odds
            + PRIOR_PRECISION * sum((weights - prior) ** 2) / 2
        )

    weights = np.zeros(len(prior))
    for _ in range(_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -design_matrix @ weights))
        gradient = design_matrix.T @ (trials * probs - successes) + PRIOR_PRECISION * (
            weights - prior
        )
        hessian = (
            design_matrix.T * trials * probs * (1 - probs)
        ) @ design_matrix + PRIOR_PRECISION * np.eye(len(prior))
        newton_step = np.linalg.solve(hessian, gradient)
        while compute_loss(weights - newton_step) > compute_loss(weights):
            newton_step /= 2
        weights -= newton_step
        if np.allclose(newton_step, 0):
            break
    return weights.tolist()
