"""In-memory index for finding approximate matches of benchmark passages in texts, within a single task."""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallylake.llm import cgk
from tallylake.llm.arrays import GOLDEN_GAMMA, concat_ranges, splitmix64
from tallylake.llm.words import WordBatch, split_words

# Longer items are split evenly into passages, so that any set of passage sizes fits in a 64-bit mask.
MAX_PASSAGE_WORDS = 64

_PAIR_SLOTS_PER_WORD = 16
_MAX_PAIR_BITS = 22
_WINDOW_BATCH_SIZE = 4096


class Match(NamedTuple):
    """A passage match. ``start`` and ``end`` are code point offsets; ``edits`` and ``passage_words`` count words."""

    item_id: int | None
    start: int
    end: int
    edits: int
    passage_words: int


class _SizeGroup:
    """Passages with the same word count, indexed by LSH key."""

    def __init__(
        self,
        item_ids: list[int | None],
        passages: np.ndarray,
        max_edits: int,
        recall: float,
    ):
        self.item_ids = item_ids
        self.passages = passages
        self.edits = max_edits
        self.size = passages.shape[1]
        self.repetitions = range(cgk.repetitions_for(self.size, max_edits, recall))
        keys = cgk.compute_lsh_keys(passages, self.repetitions).ravel()
        order = np.argsort(keys)
        self.keys, self.passage_of_key = keys[order], (
            order // len(self.repetitions)
        ).astype(np.int32)

    def window_starts(
        self, bigram_positions: np.ndarray, word_count: int
    ) -> np.ndarray:
        """Return the possible start positions of a match, given the positions of bigrams that occur in these passages.

        This is a q-gram count filter: each edit removes at most two of a passage's bigrams, so a window with fewer
        than the remaining number cannot contain a match.
        """
        min_bigrams = self.size - 1 - 2 * self.edits
        max_span = self.size + self.edits - 2
        if min_bigrams < 1:
            return np.arange(word_count)
        last_positions = bigram_positions[min_bigrams - 1 :]
        first_positions = bigram_positions[: len(last_positions)]
        is_dense = last_positions - first_positions <= max_span
        max_starts = first_positions[is_dense]
        min_starts = np.maximum(
            last_positions[is_dense] - max_span, np.r_[0, max_starts + 1][:-1]
        )
        return concat_ranges(min_starts, max_starts - min_starts + 1)

    def candidates(
        self, hashes: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (window start, passage index) pairs sharing an LSH key. Identical windows are embedded once per batch."""
        for offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch_starts = starts[offset : offset + _WINDOW_BATCH_SIZE]
            windows = hashes.take(
                batch_starts[:, None] + np.arange(self.size), mode="clip"
            )
            _, unique_idx, inverse_idx = np.unique(
                windows @ splitmix64(np.arange(self.size)), True, True
            )
            passages_by_window = self._passages_of(
                cgk.compute_lsh_keys(windows[unique_idx], self.repetitions).ravel()
            )
            for i in np.flatnonzero(np.isin(inverse_idx, list(passages_by_window))):
                yield from (
                    (int(batch_starts[i]), passage_idx)
                    for passage_idx in passages_by_window[inverse_idx[i]]
                )

    def _passages_of(self, keys: np.ndarray) -> dict[int, set[int]]:
        lower_bounds = np.searchsorted(self.keys, keys)
        hits = np.flatnonzero(self.keys.take(lower_bounds, mode="clip") == keys)
        counts = np.searchsorted(self.keys, keys[hits], "right") - lower_bounds[hits]
        window_indices = np.repeat(hits // len(self.repetitions), counts)
        passages_by_window = defaultdict(set)
        for window_idx, passage_idx in zip(
            window_indices.tolist(),
            self.passage_of_key[concat_ranges(lower_bounds[hits], counts)].tolist(),
        ):
            passages_by_window[window_idx].add(passage_idx)
        return passages_by_window


class PassageIndex:
    def __init__(
        self, items: list[tuple[int | None, str]], max_edit_rate: float, recall: float
    ):
        passages_by_size = defaultdict(list)
        for item_id, text in items:
            hashes = split_words([text]).hashes
            for passage in (
                np.array_split(hashes, -(-len(hashes) // MAX_PASSAGE_WORDS))
                if len(hashes)
                else []
            ):
                passages_by_size[len(passage)].append((item_id, passage))
        self.groups = []
        for size, entries in passages_by_size.items():
            item_ids, passages = zip(*entries)
            self.groups.append(
                _SizeGroup(
                    list(item_ids),
                    np.array(passages),
                    int(size * max_edit_rate + 1e-9),
                    recall,
                )
            )

        # Map each word bigram hash to a bitmask of the sizes of the passages that contain it.
        num_slots = _PAIR_SLOTS_PER_WORD * sum(
            group.passages.size for group in self.groups
        )
        self.pair_bits = min(max(num_slots.bit_length(), 1), _MAX_PAIR_BITS)
        self.sizes_of_pair = np.zeros(1 << self.pair_bits, np.uint64)
        for group in self.groups:
            self.sizes_of_pair[self._pair_slots(group.passages)] |= np.uint64(
                1 << group.size - 1
            )

    def search(self, texts: list[str]) -> list[list[Match]]:
        """Return the verified matches for each text, sorted by position."""
        words = split_words(texts)
        size_masks = self.sizes_of_pair.take(self._pair_slots(words.hashes))
        positions = np.flatnonzero(size_masks)
        size_masks = size_masks[positions]
        matches_by_text: list[set[Match]] = [set() for _ in texts]
        for group in self.groups:
            starts = group.window_starts(
                positions[size_masks & np.uint64(1 << group.size - 1) != 0],
                len(words.hashes),
            )
            for text_idx, match in _verify_candidates(
                group, words, group.candidates(words.hashes, starts)
            ):
                matches_by_text[text_idx].add(match)
        return [
            sorted(matches, key=lambda match: (*match[1:], str(match.item_id)))
            for matches in matches_by_text
        ]

    def _pair_slots(self, hashes: np.ndarray) -> np.ndarray:
        return (
            (hashes[..., :-1] * GOLDEN_GAMMA + hashes[..., 1:]) >> 64 - self.pair_bits
        ).view(np.int64)


def _verify_candidates(
    group: _SizeGroup, words: WordBatch, candidates: Iterator[tuple[int, int]]
) -> Iterator[tuple[int, Match]]:
    """Yield (text index, match) pairs verified by exact edit distance around each window, in every text it overlaps.

    Candidates must be sorted by window start.
    """
    last_match_end: dict[tuple[int, int], int] = {}
    for window_start, passage_idx in candidates:
        first_text_idx, last_text_idx = (
            np.searchsorted(
                words.offsets[:-1],
                [window_start, window_start + group.size - 1],
                "right",
            )
            - 1
        )
        for text_idx in range(first_text_idx, last_text_idx + 1):
            low = max(
                window_start - group.size,
                last_match_end.get((text_idx, passage_idx), words.offsets[text_idx]),
            )
            high = min(window_start + 3 * group.size, words.offsets[text_idx + 1])
            is_reported = (
                last_match_end.get((text_idx, passage_idx), 0)
                > window_start + group.size // 2
            )
            if is_reported or high - low < group.size - group.edits:
                continue
            edits, start, end = cgk.find_closest_match(
                group.passages[passage_idx].tolist(), words.hashes[low:high].tolist()
            )
            if edits <= group.edits:
                last_match_end[text_idx, passage_idx], last_word_idx = (
                    low + end,
                    low + end - 1,
                )
                span = int(words.starts[low + start]), int(
                    words.starts[last_word_idx] + words.lengths[last_word_idx]
                )
                yield text_idx, Match(
                    group.item_ids[passage_idx], *span, edits, group.size
                )
