"""The cube method of balanced sampling (Deville and Tillé, 2004), for two balancing variables.

Each unit has an inclusion probability and a row of `contributions` to the two totals. The probabilities
follow a random walk to 0 or 1 along directions that preserve both expected totals.
"""

from __future__ import annotations

import numpy as np

MAX_LANDING_UNITS = 12

_ROUNDING_TOLERANCE = 1e-12
# In the landing phase, one extra unit costs as much as missing the first total by this fraction of a unit.
_SECOND_TOTAL_WEIGHT = 0.03


def find_undecided(probs: np.ndarray) -> np.ndarray:
    """Return the indices of the inclusion probabilities strictly between 0 and 1."""
    return np.flatnonzero((probs > 0) & (probs < 1))


def _null_directions(contributions: np.ndarray) -> np.ndarray:
    """Return, for each triple of units, a direction for their probabilities that preserves both totals."""
    first = contributions[:, :, 0]
    second = contributions[:, :, 1]
    directions = np.cross(first, second)
    # Where the two variables are proportional, any direction that preserves the second total preserves the first.
    return np.where(
        directions.any(axis=1, keepdims=True),
        directions,
        np.cross(second, [0.0, 0.0, 1.0]),
    )


def _max_step_sizes(probs: np.ndarray, directions: np.ndarray) -> np.ndarray:
    slack = np.where(directions > 0, 1 - probs, probs)
    steps = np.divide(
        slack,
        np.abs(directions),
        out=np.full_like(slack, np.inf),
        where=directions != 0,
    )
    return steps.min(axis=1, keepdims=True)


def run_flight_phase(
    probs: np.ndarray, contributions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Decide all but at most `MAX_LANDING_UNITS` units, preserving both totals and every unit's expectation.

    As in the fast flight phase of Chauvet and Tillé (2006), a step updates only three units and decides at
    least one, so all triples can be updated at once. Each unit's second contribution must be positive.
    """
    probs = probs.astype(float)
    while len(undecided := find_undecided(probs)) > MAX_LANDING_UNITS:
        triples = undecided[
            : 3 * min(len(undecided) // 3, len(undecided) - MAX_LANDING_UNITS)
        ].reshape(-1, 3)
        directions = _null_directions(contributions[triples])
        forward, backward = (
            _max_step_sizes(probs[triples], sign * directions) for sign in (1, -1)
        )
        steps = np.where(
            rng.random(forward.shape) * (forward + backward) < backward,
            forward,
            -backward,
        )
        updated = probs[triples] + steps * directions
        probs[triples] = np.where(
            np.minimum(updated, 1 - updated) < _ROUNDING_TOLERANCE,
            updated > 0.5,
            updated,
        )
    return probs


def run_landing_phase(
    probs: np.ndarray, contributions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Decide the units left by the flight phase by enumerating all samples and choosing the best balanced.

    The first total has the most weight. Only this step biases inclusion probabilities, and only for these units.
    """
    probs, units = probs.copy(), find_undecided(probs)
    if len(units):
        samples = (
            rng.permutation(1 << len(units))[:, None] >> np.arange(len(units))
        ) & 1
        errors = (
            samples @ contributions[units] - probs[units] @ contributions[units]
        ) / np.maximum(contributions[units].mean(axis=0), 1)
        probs[units] = samples[np.argmin(np.abs(errors) @ [1, _SECOND_TOTAL_WEIGHT])]
    return probs
