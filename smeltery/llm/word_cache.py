"""Word-level tokenization cache that avoids re-encoding previously seen words."""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from smeltery.llm.arrays import pack, to_bytes_and_offsets
from smeltery.llm.words import byte_mask

CHUNK_BYTES = 4 * 2**20
CACHE_BYTES = 32 * 2**20

_OFFSET_BYTES = 8
_IS_ASCII_LETTER = byte_mask(string.ascii_letters)
# In UTF-8, non-ASCII whitespace starts with one of these four lead bytes.
_IS_NON_SPACE_START = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """Encodes texts by caching the packed token ids that ``encode_words`` returns for each word.

    Texts are split before a space that precedes a visible character, and before a period or comma
    that follows an ASCII letter. If the tokenizer always splits at these boundaries, the ids match
    those from encoding the whole text. Caching only affects performance, never the result.
    """

    def __init__(
        self,
        encode_words: Callable[[list[bytes]], Iterable[bytes]],
        capacity: int = CACHE_BYTES,
    ) -> None:
        self._encode_words = encode_words
        self._capacity = capacity
        # Arrow arrays use a fraction of the memory of an equivalent dict.
        self._words = self._ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        data, text_offsets = to_bytes_and_offsets(texts)
        word_offsets = _find_word_offsets(data, text_offsets)
        words = pack(data, word_offsets).dictionary_encode()
        ids, id_offsets = to_bytes_and_offsets(
            self._look_up(words.dictionary).take(words.indices)
        )
        self._forget_rare_words()
        return pack(ids, id_offsets[np.searchsorted(word_offsets, text_offsets)])

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, encoding and storing any cache misses."""
        positions = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))

        encoded = pa.array(self._encode_words(misses.to_pylist()), pa.binary())
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays([self._ids, encoded])
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[cache_indices] += 1
        return self._ids.take(cache_indices)

    def _forget_rare_words(self) -> None:
        """If over the byte capacity, evict the least frequently used words down to 75% of it."""
        if self._words.nbytes + self._ids.nbytes <= self._capacity:
            return
        sizes = pc.add(
            pc.binary_length(self._words), pc.binary_length(self._ids)
        ).to_numpy()
        freq_order = np.argsort(-self._uses, kind="stable")
        retained = freq_order[
            np.cumsum(sizes[freq_order] + _OFFSET_BYTES) <= 0.75 * self._capacity
        ]
        self._words, self._ids = self._words.take(retained), self._ids.take(retained)
        self._uses = self._uses[retained]


def _find_word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces] = _IS_NON_SPACE_START[data[1:][spaces]]
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_boundary[1:][before_punctuation] = _IS_ASCII_LETTER[data[before_punctuation]]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
