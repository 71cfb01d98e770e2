"""Dictionary-encoded tokenization: each distinct word in a chunk is stored and hashed once."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from smeltery.llm.arrays import (
    lengths_to_offsets,
    pack,
    segment_positions,
    reduce_segments,
    mix64,
    to_bytes_and_offsets,
)


def byte_mask(characters: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, for the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode()))


IS_SPACE = byte_mask(" \t\n\v\f\r")
IS_LETTER = byte_mask(string.ascii_letters) | (np.arange(256) >= 0x80)


@dataclass(frozen=True)
class TokenizedTexts:
    """Tokens stored as ``codes`` indexing ``vocabulary``, with per-text offsets in ``bounds``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, separators: np.ndarray = IS_SPACE
    ) -> TokenizedTexts:
        """Split texts into tokens on the separator bytes."""
        data, offsets = to_bytes_and_offsets(texts)
        in_token = ~separators.take(data)
        after_boundary = np.concatenate([[True], ~in_token])
        after_boundary[offsets] = True
        is_start = in_token & after_boundary[:-1]
        token_bytes = data[in_token]
        tokens = pack(
            token_bytes, np.append(np.flatnonzero(is_start[in_token]), len(token_bytes))
        )
        encoded = tokens.dictionary_encode()
        token_offsets = np.searchsorted(np.flatnonzero(is_start), offsets)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), token_offsets)

    def spelled_out(self) -> TokenizedTexts:
        """Expand the dictionary encoding to one vocabulary entry per token occurrence."""
        return TokenizedTexts(
            self.vocabulary.take(self.codes), np.arange(len(self.codes)), self.bounds
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry."""
        data, offsets = to_bytes_and_offsets(self.vocabulary)
        return mix64(
            reduce_segments(np.add, positional_byte_hashes(data, offsets), offsets)
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles and their per-text offsets.

        A non-empty text with fewer than ``width`` words produces a single shingle.
        """
        hashes = np.append(self.hashes()[self.codes], np.zeros(width, np.uint64))
        lengths = np.diff(self.bounds)
        counts = np.maximum(lengths - width + 1, lengths > 0)
        offsets = lengths_to_offsets(counts)
        starts = segment_positions(offsets) + np.repeat(self.bounds[:-1], counts)
        text_lengths = np.repeat(lengths, counts)
        shingle_hashes = np.zeros(len(starts), np.uint64)
        for position, factor in enumerate(mix64(np.arange(width)) | 1):
            shingle_hashes += (
                hashes[position:][starts] * factor * (position < text_lengths)
            )
        return mix64(shingle_hashes), offsets


def positional_byte_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each byte with its position. Summing the results gives a word or prefix hash."""
    return mix64(segment_positions(offsets) << 8 | data)


def normalize_letters(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace digits and common punctuation with spaces."""
    data, offsets = to_bytes_and_offsets(pc.utf8_lower(texts))
    normalized = (
        np.where(IS_LETTER, np.arange(256), ord(" ")).astype(np.uint8).take(data)
    )
    # In UTF-8, Latin-1 symbols start with C2, general punctuation with E2 80 and CJK
    # punctuation with E3 80.
    symbols = np.flatnonzero(data == 0xC2)
    punct = np.flatnonzero((data == 0xE2) | (data == 0xE3))
    punct = punct[data[punct + 1] == 0x80]
    normalized[np.concatenate([symbols, symbols + 1, punct, punct + 1, punct + 2])] = (
        ord(" ")
    )
    return pack(normalized, offsets)
