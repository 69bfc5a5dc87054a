"""Word splitting and normalization for text comparison. A word is a lowercased run of letters, marks and digits."""

import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np

from tallylake.llm.arrays import lengths_to_offsets, concat_ranges, splitmix64

SPACE = ord(" ")
# Only the first four Unicode planes contain letters or digits.
_CASE_FOLD_TABLE_SIZE = 0x40000


class WordBatch(NamedTuple):
    """The words of a batch of texts. The words of text ``i`` span ``offsets[i]`` to ``offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    # Start position and length of each word within its text, in code points.
    starts: np.ndarray
    lengths: np.ndarray


def fold(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased code points of all texts and the offset of each text.

    Non-word characters are replaced with spaces, and a space is appended to each text.
    """
    code_points = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    return _case_fold_table().take(code_points, mode="clip"), lengths_to_offsets(
        [len(text) + 1 for text in texts]
    )


def normalize_texts(texts: list[str]) -> list[bytes]:
    """Return each text as UTF-8 encoded lowercase words, each followed by a single space."""
    code_points, offsets = fold(texts)
    keep_mask = code_points != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_indices = np.flatnonzero(keep_mask)
    normalized = code_points[keep_indices].tobytes().decode("utf-32-le")
    boundaries = np.searchsorted(keep_indices, offsets).tolist()
    return [
        normalized[start:end].encode() for start, end in zip(boundaries, boundaries[1:])
    ]


def split_words(texts: list[str]) -> WordBatch:
    code_points, text_offsets = fold(texts)
    is_word_char = code_points != SPACE
    boundaries = np.flatnonzero(np.diff(is_word_char, prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    positional_hashes = splitmix64(
        concat_ranges(0, lengths) << 21 | code_points[is_word_char]
    )
    hashes = np.add.reduceat(positional_hashes, lengths_to_offsets(lengths)[:-1])
    offsets = np.searchsorted(starts, text_offsets)
    return WordBatch(
        hashes,
        offsets,
        starts - np.repeat(text_offsets[:-1], np.diff(offsets)),
        lengths,
    )


@cache
def _case_fold_table() -> np.ndarray:
    characters = map(chr, range(_CASE_FOLD_TABLE_SIZE))
    folded = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LMN" else SPACE
        for char in characters
    )
    return np.fromiter(folded, np.uint32)
