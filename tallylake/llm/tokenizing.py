"""Text encoding with a tokenizer file from the ``tokenizers`` library.

Most words in a corpus are repeats. For byte-level BPE, texts are therefore split into chunks at boundaries where the
pre-tokenizer would split anyway, and each distinct chunk is encoded once and cached. The result is identical to
encoding whole texts, which is the fallback for all other tokenizer types.
"""

import json
import string
from array import array
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallylake.llm.arrays import lengths_to_offsets

# Memory budget per Python worker for cached chunks and their token ids.
MEMO_BYTES = 16 << 20

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_CHUNKS_PER_CALL = 256


class Encoder:
    def __init__(self, definition: str, specials_as_text: bool = False):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = specials_as_text
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.starts_piece = _chunk_start_byte_mask(json.loads(definition))
        self.known_pieces = pa.array([], pa.string())
        self.known_ids = pa.array([], _TOKEN_IDS_TYPE)
        self.uses = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array, eos_id: int) -> pa.ListArray:
        """Return the token ids of each text followed by ``eos_id``. No other special tokens are added."""
        if self.starts_piece is None:
            ids = self._ask_library(texts)
            first_chunk_indices = np.arange(len(texts) + 1)
        else:
            chunks, first_chunk_indices = self._cut(texts)
            dict_encoded = chunks.dictionary_encode()
            ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        offsets = ids.offsets.to_numpy()[first_chunk_indices]
        ids_with_eos = np.insert(ids.values.to_numpy(), offsets[1:], eos_id)
        return pa.ListArray.from_arrays(offsets + np.arange(len(offsets)), ids_with_eos)

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into chunks. Also return the index of each text's first chunk, followed by the chunk count."""
        encoded = texts.cast(pa.binary()).to_pylist()
        data = np.frombuffer(b"".join(encoded), np.uint8)
        offsets = lengths_to_offsets([len(text) for text in encoded])
        candidates = np.flatnonzero(self.starts_piece[data])
        prev_byte, two_byte_lead, three_byte_lead = (
            data.take(candidates - lag, mode="clip") for lag in (1, 2, 3)
        )
        # In UTF-8, non-ASCII whitespace starts with C2 or E1-E3, and C3 starts a letter except for U+00D7 and U+00F7.
        after_non_space = (
            (prev_byte > 0x20)
            & (two_byte_lead != 0xC2)
            & ((three_byte_lead < 0xE1) | (three_byte_lead > 0xE3))
        )
        after_letter = ((prev_byte | 0x20) - ord("a") < 26) | (
            (two_byte_lead == 0xC3) & ((prev_byte | 0x20) != 0xB7)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[
            candidates[
                np.where(data[candidates] == 0x20, after_non_space, after_letter)
            ]
        ] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        chunks = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return chunks, np.searchsorted(boundaries, offsets)

    def _recall(self, chunks: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct chunks, encoding and caching any misses.

        When the cache is full, the least frequently used half is evicted.
        """
        if self.known_pieces.nbytes + self.known_ids.nbytes > MEMO_BYTES:
            retained_indices = np.sort(np.argsort(-self.uses)[: len(self.uses) // 2])
            self.known_pieces, self.known_ids = self.known_pieces.take(
                retained_indices
            ), self.known_ids.take(retained_indices)
            self.uses = self.uses[retained_indices] // 2
        input_indices = pc.index_in(self.known_pieces, chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.uses) + np.arange(len(misses))
        self.uses = np.concatenate(
            [self.uses + (input_indices >= 0), np.ones(len(misses), np.int32)]
        )
        self.known_pieces = pa.concat_arrays([self.known_pieces, misses])
        self.known_ids = pa.concat_arrays([self.known_ids, self._ask_library(misses)])
        return self.known_ids.take(cache_indices)

    def _ask_library(self, texts: pa.Array) -> pa.ListArray:
        ids, offsets = array("i"), array("i", [0])
        for batch in batched(texts.to_pylist(), _CHUNKS_PER_CALL):
            for encoding in self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                offsets.append(len(ids))
        return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))


@lru_cache(maxsize=1)
def encoder_of(definition: str, specials_as_text: bool) -> Encoder:
    """Return a per-process encoder so that all Spark tasks in the worker share its cache."""
    return Encoder(definition, specials_as_text)


def _chunk_start_byte_mask(definition: dict) -> np.ndarray | None:
    """Return a mask of the bytes that can start a chunk, or None if splitting is unsafe for this tokenizer."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens") or []
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    is_context_sensitive = any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in added_tokens
    )
    alters_text = (
        definition.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or definition["model"].get("dropout")
    )
    if not is_byte_level or is_context_sensitive or alters_text:
        return None
    delimiters = set(" " + string.punctuation).difference(
        *(token["content"] for token in added_tokens)
    )
    return np.isin(np.arange(256), [ord(delimiter) for delimiter in delimiters])
