"""Conversion from log odds to probabilities."""

import numpy as np


def chance(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic (sigmoid) function, using tanh to avoid overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2
