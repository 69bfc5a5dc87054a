"""CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) of word sequences, combined with sampling LSH.

A random walk over a sequence emits the current word, then advances or stays based on a random bit derived from the
step and that word. Walks over two sequences that differ by a few edits resynchronize, so their outputs have a small
Hamming distance. Outputs that match at a few sampled steps get the same LSH key.
"""

from functools import cache

import numpy as np

from tallylake.llm.arrays import GOLDEN_GAMMA, splitmix64

SAMPLED_STEPS = 4
# A walk advances every other step on average, so this many steps per word cover a sequence.
STEPS_PER_WORD = 2
MAX_REPETITIONS = 4096

_NUM_TRIALS = 400
_WALK_BATCH_SIZE = 1 << 15


def compute_lsh_keys(windows: np.ndarray, repetitions: range) -> np.ndarray:
    """Compute LSH keys for equal-length rows of word hashes, one per repetition, each with its own walk and samples."""
    batch_size = max(_WALK_BATCH_SIZE // len(repetitions), 1)
    return np.concatenate(
        [
            _compute_walk_keys(windows[i : i + batch_size], repetitions)
            for i in range(0, len(windows), batch_size)
        ]
    )


@cache
def repetitions_for(size: int, edits: int, recall: float) -> int:
    """Estimate the repetitions needed for a fraction ``recall`` of sequences to share a key with a randomly edited copy.

    The theoretical bounds on the embedding are far too loose to size an index, so this simulates random sequences.
    Actual recall is higher, because a search also tries windows that start a few words earlier or later.
    """
    rng = np.random.default_rng(size)
    originals = rng.integers(1, 2**63, (_NUM_TRIALS, 2 * size), np.uint64)
    copies = np.array(
        [_apply_random_edits(words, size, edits, rng) for words in originals.tolist()],
        np.uint64,
    )
    originals, num_tried, max_misses = (
        originals[:, :size],
        0,
        int(_NUM_TRIALS * (1 - recall)),
    )
    while num_tried < MAX_REPETITIONS:
        batch = range(num_tried, max(2 * num_tried, 16))
        matched = np.logical_or.accumulate(
            compute_lsh_keys(originals, batch) == compute_lsh_keys(copies, batch),
            axis=1,
        )
        if (meets_recall := (~matched).sum(axis=0) <= max_misses).any():
            return batch[meets_recall.argmax()] + 1
        originals, copies, num_tried = (
            originals[~matched[:, -1]],
            copies[~matched[:, -1]],
            batch.stop,
        )
    raise ValueError(
        f"{edits} edits in {size} words are too many for a recall of {recall}"
    )


def find_closest_match(pattern: list[int], words: list[int]) -> tuple[int, int, int]:
    """Return ``(distance, start, end)`` for the span of ``words`` with the minimum edit distance to ``pattern``."""
    distances = _myers_edit_distances(pattern, words)
    min_distance = min(distances)
    end = distances.index(min_distance) + 1
    length = (
        _myers_edit_distances(
            pattern[::-1], words[:end][::-1][: len(pattern) + min_distance]
        ).index(min_distance)
        + 1
    )
    return min_distance, end - length, end


def _compute_walk_keys(windows: np.ndarray, repetitions: range) -> np.ndarray:
    num_windows, size = windows.shape
    bit_multipliers, key_factors = _generate_walk_params(size, repetitions)
    # Pad with the word 0. Its bit is always 0, so a walk that reaches the end stays there.
    padded = np.pad(windows, ((0, 0), (0, 1))).ravel()
    positions = np.repeat(
        np.arange(num_windows)[:, None] * (size + 1), len(repetitions), axis=1
    )
    keys = np.full(positions.shape, size, np.uint64)
    for bit_multiplier, key_factor in zip(bit_multipliers, key_factors):
        output = padded.take(positions)
        keys += output * key_factor
        output *= bit_multiplier
        output >>= 63
        positions += output.view(np.int64)
    return keys


@cache
def _generate_walk_params(
    size: int, repetitions: range
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per step and repetition, the multiplier that hashes a word to a bit and the key factor (0 if unsampled).

    One step is sampled from each quarter of the walk, so that a key depends on words from across the sequence.
    """
    num_steps = STEPS_PER_WORD * size
    repetition_ids = np.array(repetitions)
    bit_multipliers = (
        splitmix64(np.arange(num_steps)[:, None] << 32 | repetition_ids) | 1
    )
    quarters = np.arange(SAMPLED_STEPS)[:, None]
    offsets = (
        splitmix64(splitmix64(quarters << 32 | repetition_ids) * GOLDEN_GAMMA) >> 12
    ) / 2.0**52
    is_sampled = np.zeros(bit_multipliers.shape, bool)
    is_sampled[
        ((quarters + offsets) * num_steps / SAMPLED_STEPS).astype(int),
        np.arange(len(repetition_ids)),
    ] = True
    return bit_multipliers, np.where(is_sampled, splitmix64(bit_multipliers) | 1, 0)


def _apply_random_edits(
    words: list[int], size: int, edits: int, rng: np.random.Generator
) -> list[int]:
    """Apply random substitutions, insertions or deletions to the first ``size`` words, then truncate to ``size``."""
    positions = sorted(rng.permutation(size)[:edits].tolist(), reverse=True)
    for position, new_word in zip(positions, rng.integers(1, 2**63, edits).tolist()):
        words[position : position + 1] = ([new_word], [new_word, words[position]], [])[
            new_word % 3
        ]
    return words[:size]


def _myers_edit_distances(pattern: list[int], words: list[int]) -> list[int]:
    """For each word, return the minimum edit distance from the pattern to a span ending there (Myers, 1999)."""
    match_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    distances = []
    for word in words:
        match_or_neg = match_masks.get(word, 0) | vert_neg
        diag_zero = ((match_or_neg & vert_pos) + vert_pos ^ vert_pos) | match_or_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        distances.append(distance)
    return distances
