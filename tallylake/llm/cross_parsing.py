"""Cross parsing (Ziv and Merhav, 1993): greedily split a text into the longest phrases found in a reference sample."""

from typing import NamedTuple

import numpy as np

from tallylake.llm.arrays import lengths_to_segment_ids

# Texts are split into vectorized lanes of this length, so the number of steps is independent of text length.
# Phrases end at lane boundaries, which adds at most one phrase per lane regardless of the sample.
LANE_BYTES = 512
# Two bytes that never occur in UTF-8. One pads lanes; the other marks an empty slot in the edge array.
_PADDING, _NO_EDGE = b"\xff", 0xFE


class SuffixAutomaton(NamedTuple):
    """Suffix automaton of a UTF-8 sample, with the edges of all states packed into one array.

    A state is an offset into ``edges``, and its edge for a byte is at ``offset + byte``. Each edge stores its target
    in the high bits and its byte in the low eight, which distinguishes it from other states' edges. State 0 has no
    edges. ``after_first`` maps the first byte of a phrase to the resulting state.
    """

    edges: np.ndarray
    after_first: np.ndarray


def build_automaton(sample: bytes) -> SuffixAutomaton:
    transitions = _build_transitions(sample)
    offsets, used_slots, offset = [], set(), 0
    for out_edges in transitions:
        offset += 1
        while not used_slots.isdisjoint(slots := [offset + byte for byte in out_edges]):
            offset += 1
        used_slots.update(slots)
        offsets.append(offset)

    edges = np.full(offset + 256, _NO_EDGE, np.int64)
    root_targets = np.zeros(256, np.int64)
    for offset, out_edges in zip(offsets, transitions):
        for byte, target in out_edges.items():
            edges[offset + byte] = offsets[target] << 8 | byte
    root_targets[list(transitions[0])] = [
        offsets[target] for target in transitions[0].values()
    ]
    return SuffixAutomaton(edges, root_targets)


def count_phrases(texts: list[bytes], automata: list[SuffixAutomaton]) -> np.ndarray:
    """Count the phrases in each text (row) under each automaton (column). An unseen byte counts as one phrase."""
    lengths = np.array([len(text) for text in texts], np.int64)
    pad_lengths = -lengths % LANE_BYTES
    padded = b"".join(
        text + _PADDING * pad_length
        for text, pad_length in zip(texts, pad_lengths.tolist())
    )
    bytes_by_step = np.ascontiguousarray(
        np.frombuffer(padded, np.uint8).reshape(-1, LANE_BYTES).T
    )
    lane_text_ids = lengths_to_segment_ids((lengths + pad_lengths) // LANE_BYTES)
    phrase_counts = np.zeros((len(texts), len(automata)))
    for column, (edges, root_targets) in enumerate(automata):
        states, lane_phrase_counts = np.zeros((2, len(lane_text_ids)), np.int64)
        for next_bytes in map(np.int64, bytes_by_step):
            next_edges = edges.take(states + next_bytes)
            is_new_phrase = next_edges & 0xFF != next_bytes
            states = np.where(
                is_new_phrase, root_targets.take(next_bytes), next_edges >> 8
            )
            lane_phrase_counts += is_new_phrase
        phrase_counts[:, column] = (
            np.bincount(lane_text_ids, lane_phrase_counts, len(texts)) - pad_lengths
        )
    return phrase_counts


def _build_transitions(sample: bytes) -> list[dict[int, int]]:
    """Build each state's transitions with the online algorithm of Blumer et al. (1985). State 0 is the root."""
    edges: list[dict[int, int]] = [{}]
    max_length, suffix_link, last = [0], [-1], 0
    for symbol in sample:
        state, last = last, len(edges)
        edges.append({})
        max_length.append(max_length[state] + 1)
        suffix_link.append(0)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = edges[state][symbol]
        if max_length[target] == max_length[state] + 1:
            suffix_link[last] = target
            continue
        clone = len(edges)
        edges.append(dict(edges[target]))
        max_length.append(max_length[state] + 1)
        suffix_link.append(suffix_link[target])
        suffix_link[target] = suffix_link[last] = clone
        while state >= 0 and edges[state][symbol] == target:
            edges[state][symbol] = clone
            state = suffix_link[state]
    return edges
