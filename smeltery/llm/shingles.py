"""Exact Jaccard similarity and compact sketches for sets of word shingles.

Texts are split on ASCII whitespace, with A to Z lowercased. A text's shingle set contains its
distinct n-grams of ``width`` words. A shorter text yields one shingle, and a text with no words
yields none.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from smeltery.llm.arrays import (
    lengths_to_offsets,
    mix64,
    count_by_key,
    to_bytes_and_offsets,
)
from smeltery.llm.words import TokenizedTexts

SKETCH_SCHEMA = (
    "struct<size: long, digest: binary, signature: array<int>, parity: binary>"
)
# Number of leading MinHash values that must match for texts to share a region of an LSH tree.
REGION_DEPTH = 4

_PARITY_BITS_PER_SHINGLE = 4
_MIN_PARITY_BITS = 256
_SHINGLES_PER_BLOCK = 2048


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    ``miss_chance`` bounds the false negative probability: the chance that a matching pair shares no
    region in any LSH tree. It determines the number of trees. The actual probability drops steeply
    for pairs above the threshold.
    """

    threshold: float = 0.8
    width: int = 5
    miss_chance: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.miss_chance < 1 and self.width >= 1
        ):
            raise ValueError(f"{self} is out of range.")

    @cached_property
    def trees(self) -> int:
        tree_miss_probability = max(1 - self.threshold**REGION_DEPTH, self.miss_chance)
        return math.ceil(math.log(self.miss_chance) / math.log(tree_miss_probability))

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def allows(self, difference_size, total_size):
        """Check whether two sets match, given their symmetric difference size and summed sizes."""
        numerator, denominator = self._ratio.as_integer_ratio()
        return difference_size * (denominator + numerator) <= total_size * (
            denominator - numerator
        )

    def shingle_set(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the set of unhashed shingles in the text."""
        words = text.lower().split()
        return set(
            zip(*(words[start:] for start in range(min(self.width, len(words)))))
        )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute each shingle set's size, content digest, MinHash signature and parity bitmap."""
        num_hashes = self.trees * REGION_DEPTH
        multipliers = (
            mix64(np.arange(num_hashes) + self.seed * num_hashes).astype(np.uint32)[
                :, None
            ]
            | 1
        )
        sets = self._hashed_sets(texts)
        signatures = np.concatenate(
            [_minhash_signature(hashes, multipliers) for hashes in sets]
        ).view(np.int32)
        columns = {
            "size": pa.array([len(hashes) for hashes in sets], pa.int64()),
            "digest": pa.array(
                [hashlib.sha256(hashes).digest()[:16] for hashes in sets]
            ),
            "signature": pa.ListArray.from_arrays(
                np.arange(len(sets) + 1) * num_hashes, signatures
            ),
            "parity": pa.array([_parity_bitmap(hashes) for hashes in sets]),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def hashed_shingles(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle set as a list of 64-bit hashes."""
        return pa.array([hashes.view(np.int64) for hashes in self._hashed_sets(texts)])

    def _hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        shingles, offsets = TokenizedTexts.split(pc.ascii_lower(texts)).shingles(
            self.width
        )
        return [
            count_by_key(shingles[start:stop])[0] for start, stop in pairwise(offsets)
        ]


class ParityBitmaps:
    """Parity sketches in which each shingle of a set toggles one bit.

    The Hamming distance between two bitmaps is a close lower bound on the size of their sets'
    symmetric difference, so it prunes most non-matching pairs with no false negatives.
    """

    def __init__(self, bitmaps: pa.Array) -> None:
        data, offsets = to_bytes_and_offsets(bitmaps)
        self._words = data.view(np.uint64)
        self._widths = np.diff(offsets) // 8
        self._folded: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def least_difference(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a lower bound on the symmetric difference size for each pair of indices."""
        min_widths = np.minimum(self._widths[left], self._widths[right])
        distances = np.zeros(len(left), np.int64)
        for width in count_by_key(min_widths)[0].tolist():
            matrix, row_indices = self._fold(width)
            mask = min_widths == width
            diff_bits = (
                matrix[row_indices[left[mask]]] ^ matrix[row_indices[right[mask]]]
            )
            distances[mask] = np.bitwise_count(diff_bits).sum(axis=1)
        return distances

    def _fold(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """XOR-fold all sufficiently wide bitmaps to ``width``; return a matrix and row indices."""
        if width not in self._folded:
            mask = self._widths >= width
            blocks = self._words[np.repeat(mask, self._widths)].reshape(-1, width)
            starts = lengths_to_offsets(self._widths[mask] // width)[:-1]
            self._folded[width] = (
                np.bitwise_xor.reduceat(blocks, starts),
                np.cumsum(mask) - 1,
            )
        return self._folded[width]


def _minhash_signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    keys = (shingles >> 32).astype(np.uint32)
    signature = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for start in range(0, len(keys), _SHINGLES_PER_BLOCK):
        permuted = multipliers * keys[start : start + _SHINGLES_PER_BLOCK]
        np.minimum(signature, permuted.min(axis=1), out=signature)
    return signature


def _parity_bitmap(shingles: np.ndarray) -> bytes:
    num_bits = max(
        _MIN_PARITY_BITS, 1 << (_PARITY_BITS_PER_SHINGLE * len(shingles)).bit_length()
    )
    counts = np.bincount(
        (shingles & (num_bits - 1)).astype(np.intp), minlength=num_bits
    )
    return np.packbits(counts.astype(np.uint8) & 1).tobytes()
