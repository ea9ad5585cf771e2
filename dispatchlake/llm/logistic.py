"""A small logistic regression for models with few features."""

from __future__ import annotations

import numpy as np


def chance(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


def fit_logistic(
    rows: np.ndarray, successes: np.ndarray, trials: np.ndarray | float = 1.0, prior: np.ndarray | float = 0.0,
    penalty: float = 0.1, rounds: int = 50,
) -> np.ndarray:
    """Coefficients by Newton's method, drawn to the prior by a ridge penalty."""
    at = np.zeros(rows.shape[1]) + prior
    for _ in range(rounds):
        expected = chance(rows @ at)
        slope = rows.T @ (successes - trials * expected) - penalty * (at - prior)
        curve = (rows * (trials * expected * (1 - expected))[:, None]).T @ rows + penalty * np.eye(len(at))
        step = np.clip(np.linalg.solve(curve, slope), -2, 2)
        at = at + step
        if abs(step).max() < 1e-6:
            break
    return at
