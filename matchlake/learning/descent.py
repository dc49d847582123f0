"""Minimize a smooth convex function with L-BFGS (Nocedal and Wright, algorithms 3.5, 3.6 and 7.5)."""

import math
from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

MAX_ITERATIONS = 1000
MAX_LINE_SEARCH_TRIALS = 40
HISTORY_SIZE = 10
CONVERGENCE_WINDOW = 20
# Constants for the strong Wolfe conditions: sufficient decrease (c1) and curvature (c2).
LEAST_GAIN, STEEPEST_END = 1e-4, 0.9
# Relative tolerance for floating-point rounding error in sums over many rows.
ROUNDING_TOLERANCE = 1e-13

# Returns the loss and its gradient at a point.
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


class ConvergenceError(RuntimeError):
    """Raised when the optimizer does not converge within the iteration limit."""


class _LineSearchTrial(NamedTuple):
    length: float
    value: float
    slope: float


def _interpolate_cubic(*endpoints: _LineSearchTrial) -> float:
    """Return the step size that minimizes the cubic interpolant of two trials, clipped away from both endpoints."""
    left, right = sorted(endpoints)
    width = right.length - left.length
    d1 = left.slope + right.slope - 3 * (right.value - left.value) / width
    d2 = math.sqrt(max(d1**2 - left.slope * right.slope, 0))
    return right.length - width * np.clip(
        (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2), 0.1, 0.9
    )


def _line_search(
    objective: Objective,
    point: np.ndarray,
    direction: np.ndarray,
    start: _LineSearchTrial,
    step_size: float,
) -> tuple[np.ndarray, float, np.ndarray]:
    """Return a step along `direction` that satisfies the strong Wolfe conditions, with the new loss and gradient."""
    best, bracket_end = start, None
    for _ in range(MAX_LINE_SEARCH_TRIALS):
        loss, gradient = objective(point + step_size * direction)
        trial = _LineSearchTrial(step_size, loss, gradient @ direction)
        if (
            loss
            > min(start.value + LEAST_GAIN * step_size * start.slope, best.value)
            + ROUNDING_TOLERANCE * start.value
        ):
            bracket_end = trial
        elif abs(trial.slope) <= STEEPEST_END * abs(start.slope):
            return step_size * direction, loss, gradient
        else:
            best, bracket_end = trial, (
                best if trial.slope * (step_size - best.length) >= 0 else bracket_end
            )
        step_size = (
            _interpolate_cubic(best, bracket_end) if bracket_end else 1.5 * step_size
        )
    raise ConvergenceError(
        f"None of {MAX_LINE_SEARCH_TRIALS} step lengths lowered the loss"
    )


def _compute_search_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the descent direction from recent curvature pairs, using the L-BFGS two-loop recursion."""
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction = (
            direction
            + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction


def minimize(objective: Objective, point: np.ndarray, tolerance: float) -> np.ndarray:
    """Minimize `objective` starting from `point`, and return the solution.

    Stops when the gradient norm is at most `tolerance` times the current loss, or when the improvement over the last
    CONVERGENCE_WINDOW iterations is at most `tolerance` times the initial loss.
    """
    (loss, gradient), history = objective(point), deque(maxlen=HISTORY_SIZE)
    recent_losses = deque([math.inf], CONVERGENCE_WINDOW)
    min_improvement = tolerance * loss
    for _ in range(MAX_ITERATIONS):
        if (grad_norm := np.linalg.norm(gradient)) <= tolerance * loss or max(
            recent_losses
        ) - loss <= min_improvement:
            return point
        direction = _compute_search_direction(gradient, history)
        prev_gradient = gradient
        start = _LineSearchTrial(0, loss, gradient @ direction)
        step, loss, gradient = _line_search(
            objective, point, direction, start, 1 if history else 1 / grad_norm
        )
        point = point + step
        history.append((step, gradient - prev_gradient))
        recent_losses.append(loss)
    raise ConvergenceError(f"The loss was still falling after {MAX_ITERATIONS} steps")
