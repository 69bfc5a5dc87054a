"""The cube method for balanced sampling (Deville and Tillé, 2004), balancing on unit count and total size."""

import numpy as np

_EPSILON = 1e-9


def fly(
    chances: np.ndarray, sizes: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Run the flight phase: move all but at most two inclusion probabilities to 0 or 1.

    Preserves the sum of the probabilities, their size-weighted sum and the expected value of each. Any three
    undecided units have a direction that keeps both sums constant; all triples are updated in one vectorized step.
    """
    chances = chances.copy()
    # Group units of similar size so that large units are rarely left for the landing phase.
    undecided = np.argsort(-sizes, kind="stable")
    while len(undecided := undecided[is_undecided(chances[undecided])]) >= 3:
        triples = undecided[: len(undecided) // 3 * 3].reshape(-1, 3)
        directions = np.cross(sizes[triples].astype(float), np.ones(3))
        directions[~directions.any(axis=1)] = (1, -1, 0)
        chances[triples] = _random_walk_step(chances[triples], directions, random)
    return chances


def land(
    chances: np.ndarray, sizes: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Run the landing phase: relax the unit count constraint, then round the last undecided unit.

    The total size deviates from its target by at most half of that unit's size.
    """
    chances = fly(chances, sizes, random)
    undecided = np.flatnonzero(is_undecided(chances))
    if len(undecided) == 2:
        size_a, size_b = sizes[undecided] if sizes[undecided].any() else (1, 1)
        chances[undecided] = _random_walk_step(
            chances[None, undecided], np.array([[size_b, -size_a]], float), random
        )[0]
    return np.round(chances)


def is_undecided(chances: np.ndarray) -> np.ndarray:
    return (chances > 0) & (chances < 1)


def _random_walk_step(
    chances: np.ndarray, directions: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Randomly move each row forward or backward to a face of the unit cube, preserving its expected value."""
    with np.errstate(divide="ignore"):
        max_forward = (
            np.where(directions > 0, 1 - chances, chances) / abs(directions)
        ).min(axis=1)
        max_backward = (
            np.where(directions > 0, chances, 1 - chances) / abs(directions)
        ).min(axis=1)
    steps = np.where(
        random.random(len(chances)) * (max_forward + max_backward) < max_backward,
        max_forward,
        -max_backward,
    )
    updated = chances + steps[:, None] * directions
    return np.where(
        abs(updated - np.round(updated)) < _EPSILON, np.round(updated), updated
    )
