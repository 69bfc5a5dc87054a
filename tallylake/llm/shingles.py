"""Weighted word shingle sets and their exact weighted and unweighted Jaccard similarity."""

from hashlib import blake2b
from typing import NamedTuple

import numpy as np

from tallylake.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    lengths_to_segment_ids,
    splitmix64,
)
from tallylake.llm.words import split_words

# Allow for floating-point error in weight sums so that pairs exactly at the threshold still match.
TOLERANCE = 1e-9


class WeightedSets(NamedTuple):
    """Non-empty weighted sets stored as flat arrays. Set ``i`` spans the next ``sizes[i]`` elements and weights."""

    elements: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    def totals(self) -> np.ndarray:
        return np.add.reduceat(self.weights, lengths_to_offsets(self.sizes)[:-1])

    def capped(self) -> "WeightedSets":
        """Return the sets with weights capped at 1, which ignores shingle frequency."""
        return self._replace(weights=np.minimum(self.weights, 1))


def compute_weighted_shingles(texts: list[str], shingle_size: int) -> WeightedSets:
    """Build shingle sets with sublinear term frequency weights (1 + ln n), so repeated shingles do not dominate.

    A text with fewer than ``shingle_size`` words yields a single shingle. A text with no words yields a hash of the
    raw text, so it only matches identical texts.
    """
    words = split_words(texts)
    shingles = _hash_ngrams(words.hashes, shingle_size)
    word_offsets = words.offsets.tolist()
    shingles_per_text = []
    for text, start, end in zip(texts, word_offsets, word_offsets[1:]):
        if end - start >= shingle_size:
            text_shingles = shingles[start : end - shingle_size + 1]
        elif end > start:
            text_shingles = _hash_ngrams(words.hashes[start:end], end - start)
        else:
            text_shingles = np.frombuffer(
                blake2b(text.encode(), digest_size=8).digest(), np.uint64
            )
        shingles_per_text.append(np.sort(text_shingles))

    elements = np.concatenate(shingles_per_text)
    offsets = lengths_to_offsets(
        [len(text_shingles) for text_shingles in shingles_per_text]
    )
    is_run_start = np.concatenate([[True], elements[1:] != elements[:-1], [True]])
    is_run_start[offsets] = True
    run_offsets = np.flatnonzero(is_run_start)
    return WeightedSets(
        elements[run_offsets[:-1]],
        1 + np.log(np.diff(run_offsets)),
        np.diff(np.searchsorted(run_offsets, offsets)),
    )


def find_shared_elements(
    sets: WeightedSets, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique elements, each entry's index into them, and a mask of those found in multiple clusters."""
    unique_elements, element_ids = np.unique(sets.elements, return_inverse=True)
    entry_labels = np.repeat(labels, sets.sizes)
    reference_labels = np.empty(len(unique_elements), np.int64)
    is_shared = np.zeros(len(unique_elements), bool)
    reference_labels[element_ids] = entry_labels
    is_shared[element_ids[reference_labels[element_ids] != entry_labels]] = True
    return unique_elements, element_ids, is_shared


def find_spanning_links(
    sets: WeightedSets, labels: np.ndarray, threshold: float
) -> list[tuple[int, int]]:
    """Return pairs of similar sets that form a spanning forest over the clusters given by ``labels``.

    Two sets are similar if their Jaccard similarity reaches the threshold with either original or capped weights.
    """
    labels = np.unique(labels, return_inverse=True)[1]
    edges = _merge_classes(sets, labels, threshold)
    if np.ptp(labels) and sets.weights.max() > 1:
        edges += _merge_classes(sets.capped(), labels, threshold)
    return edges


def _merge_classes(
    sets: WeightedSets, labels: np.ndarray, threshold: float
) -> list[tuple[int, int]]:
    """Merge cluster ``labels`` in place by weighted Jaccard similarity and return one edge per merge.

    Each probe set is compared with all others in one vectorized step. Sets that share too little weight with other
    clusters cannot match and are pruned. Members of the largest cluster are never used as probes, since probes from
    the other clusters already cover those pairs.
    """
    set_ids = lengths_to_segment_ids(sets.sizes)
    totals = sets.totals()
    unique_elements, element_ids, is_shared = find_shared_elements(sets, labels)
    is_pending = (
        np.bincount(set_ids, sets.weights * is_shared[element_ids])
        >= (threshold - TOLERANCE) * totals
    )

    entry_mask = is_shared[element_ids] & is_pending[set_ids]
    set_ids = set_ids[entry_mask]
    element_ids = element_ids[entry_mask]
    weights = sets.weights[entry_mask]
    probe_weights = np.zeros(len(unique_elements))
    edges = []
    while len(
        probes := np.flatnonzero(
            is_pending & (labels != np.bincount(labels, is_pending).argmax())
        )
    ):
        probe = int(probes[0])
        probe_slice = slice(*np.searchsorted(set_ids, [probe, probe + 1]))
        probe_weights[element_ids[probe_slice]] = weights[probe_slice]
        overlaps = np.bincount(
            set_ids, np.minimum(probe_weights[element_ids], weights), len(totals)
        )
        probe_weights[element_ids[probe_slice]], is_pending[probe] = 0, False
        is_similar = overlaps >= (threshold - TOLERANCE) * (
            totals[probe] + totals - overlaps
        )
        matches = np.flatnonzero(is_similar & (labels != labels[probe]))
        matched_labels, first_indices = np.unique(labels[matches], return_index=True)
        edges += [(probe, other) for other in matches[first_indices].tolist()]
        labels[np.isin(labels, matched_labels)] = labels[probe]
    return edges


def _hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every sequence of ``n`` consecutive words."""
    count = max(len(word_hashes) - n + 1, 0)
    ngram_hashes = np.full(count, n, np.uint64)
    for offset in range(n):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += word_hashes[offset : offset + count]
    return splitmix64(ngram_hashes)
