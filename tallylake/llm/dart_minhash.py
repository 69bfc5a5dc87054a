"""DartMinHash (Christiani, 2020): signatures whose coordinates match with probability equal to weighted Jaccard.

Each element has a (weight, rank) plane, on which hashing places the same random points ("darts") for every set, one
per unit area on average. A dart hits a set if it falls within the element's weight in that set. Each dart is assigned
to one coordinate, and the signature keeps the lowest-ranked hit per coordinate. Filling k coordinates takes about
k ln k darts, so the cost is proportional to the set's total weight plus k ln k, rather than their product.

The darts in each element's first unit of weight are exactly those of the same set with its weights capped at 1, so
a single pass also produces the capped signature.
"""

from math import exp, factorial, log
from typing import NamedTuple

import numpy as np

from tallylake.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_segment_ids,
    concat_ranges,
    splitmix64,
)
from tallylake.llm.shingles import WeightedSets

# Ranks are fixed-point numbers with this many fractional bits, which also serve to identify the dart.
_RANK_BITS = 44
_NO_DART = np.iinfo(np.uint64).max
# Poisson(1) CDF scaled to the uint64 range. A region has more than n darts if its hash is at least entry n.
_POISSON_CDF_THRESHOLDS = (
    np.cumsum([exp(-1) / factorial(n) for n in range(14)]) * 2.0**64
).astype(np.uint64)


class Signatures(NamedTuple):
    """Weighted and capped signatures, one row per set. They are identical for sets with no weight above 1."""

    weighted: np.ndarray
    capped: np.ndarray


def compute_signatures(sets: WeightedSets, num_coordinates: int) -> Signatures:
    """Compute each set's signatures, searching successively higher rank layers until every coordinate has a dart."""
    # The plane is divided into unit regions. A strip spans one unit of weight; the last may be only partly covered.
    strip_counts = np.ceil(sets.weights).astype(np.int64)
    strip_indices = concat_ranges(0, strip_counts)
    strip_hashes = splitmix64(
        np.repeat(sets.elements, strip_counts)
        + strip_indices.astype(np.uint64) * GOLDEN_GAMMA
    )
    coverage = np.repeat(sets.weights, strip_counts) - strip_indices
    # Each set has two rows in min_ranks: an even row for its elements' first strips and an odd row for the rest.
    row_ids = 2 * np.repeat(lengths_to_segment_ids(sets.sizes), strip_counts) + (
        strip_indices > 0
    )

    min_ranks = np.full((2 * len(sets.sizes), num_coordinates), _NO_DART)
    capped, excess = min_ranks[::2], min_ranks[1::2]
    layers_per_pass = np.ceil(
        num_coordinates * (log(num_coordinates) + 2) / sets.capped().totals()
    ).astype(np.int64)
    num_passes = 0
    while len(row_ids):
        layer_counts = layers_per_pass[row_ids >> 1]
        layers = concat_ranges(num_passes * layer_counts, layer_counts).astype(
            np.uint64
        )
        region_hashes = splitmix64(
            np.repeat(strip_hashes, layer_counts) + layers * GOLDEN_GAMMA
        )
        _throw_darts(
            min_ranks,
            region_hashes,
            layers,
            np.repeat(coverage, layer_counts),
            np.repeat(row_ids, layer_counts),
        )
        unfilled = (capped == _NO_DART).any(axis=1)[row_ids >> 1]
        strip_hashes = strip_hashes[unfilled]
        coverage = coverage[unfilled]
        row_ids = row_ids[unfilled]
        num_passes = num_passes + 1
    return Signatures(np.minimum(capped, excess), capped)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute one LSH key per band of consecutive coordinates. Keys differ across bands because their darts do."""
    return (
        splitmix64(signatures)
        .reshape(len(signatures), num_bands, -1)
        .sum(axis=2)
        .view(np.int64)
    )


def _throw_darts(
    min_ranks: np.ndarray,
    region_hashes: np.ndarray,
    layers: np.ndarray,
    coverage: np.ndarray,
    row_ids: np.ndarray,
) -> None:
    """Update ``min_ranks`` in place with the darts in these regions, processing one dart per region at a time."""
    num_coordinates = min_ranks.shape[1]
    active = np.flatnonzero(region_hashes >= _POISSON_CDF_THRESHOLDS[0])
    for dart_index, next_threshold in enumerate(_POISSON_CDF_THRESHOLDS[1:]):
        dart_hashes = splitmix64(region_hashes[active] + np.uint64(dart_index))
        position_hashes = splitmix64(dart_hashes)
        ranks = layers[active] << _RANK_BITS | dart_hashes >> (64 - _RANK_BITS)
        ranks[position_hashes.astype(np.uint32) >= coverage[active] * 2.0**32] = (
            _NO_DART
        )
        coordinates = ((position_hashes >> 32) * np.uint64(num_coordinates) >> 32).view(
            np.int64
        )
        np.minimum.at(
            min_ranks.ravel(), row_ids[active] * num_coordinates + coordinates, ranks
        )
        active = active[region_hashes[active] >= next_threshold]
