"""Quality metrics for how closely a text resembles prose, and hashed linear model features."""

from __future__ import annotations

import string
from functools import cached_property

import numpy as np
import pyarrow as pa

from smeltery.llm.arrays import (
    segment_ids,
    reduce_segments,
    mix64,
    count_by_key,
    to_bytes_and_offsets,
)
from smeltery.llm.training import SparseRows
from smeltery.llm.words import IS_LETTER, TokenizedTexts, byte_mask

FEATURE_BITS = 18

_IS_UPPERCASE = byte_mask(string.ascii_uppercase)
_IS_DIGIT = byte_mask(string.digits)
_IS_PUNCTUATION = byte_mask(".,;:?'\"()-")
_IS_SYMBOL = ~(IS_LETTER | _IS_DIGIT | _IS_PUNCTUATION)
_CHAR_CLASS = (
    IS_LETTER * 1 + _IS_UPPERCASE + _IS_DIGIT * 3 + _IS_PUNCTUATION * 4
).astype(np.int64)
_BIN_EDGES = np.array([0.01, 0.02, 0.04, 0.06, *np.arange(2, 20) / 20])


class TextSignals:
    """Quality signals for one chunk of texts. Non-ASCII bytes count as lowercase letters."""

    def __init__(self, texts: pa.Array) -> None:
        self._texts = texts
        self._words = TokenizedTexts.split(texts)
        self._text_of_word = segment_ids(self._words.bounds)
        self._spelling, self._spelling_bounds = to_bytes_and_offsets(
            self._words.vocabulary
        )
        self.words = np.diff(self._words.bounds)
        self._used = _TermCounts(self._words)

    @cached_property
    def shares(self) -> dict[str, np.ndarray]:
        """Ratios in [0, 1] keyed by metric name. They are low for prose and 0 for empty texts."""
        terms, codes = self._used, self._words.codes
        letters, uppercase, digits, symbols = (
            reduce_segments(np.add, mask.take(self._spelling), self._spelling_bounds)
            for mask in (IS_LETTER, _IS_UPPERCASE, _IS_DIGIT, _IS_SYMBOL)
        )
        num_bytes = terms.total(np.diff(self._spelling_bounds))
        has_successor = self._text_of_word[1:] == self._text_of_word[:-1]
        first = codes[:-1][has_successor]
        second = codes[1:][has_successor]
        text_ids = self._text_of_word[1:][has_successor]
        num_bigrams = np.maximum(self.words - 1, 0)
        bigram_hashes = (mix64(first.astype(np.int64) << 32 | second) >> 24).astype(
            np.int64
        )
        num_distinct_bigrams = self._count(
            count_by_key(text_ids << 40 | bigram_hashes)[0] >> 40
        )
        return {
            "symbols": _safe_ratio(terms.total(symbols), num_bytes),
            "digits": _safe_ratio(terms.total(digits), num_bytes),
            "capitals": _safe_ratio(terms.total(uppercase), terms.total(letters)),
            "marked_words": _safe_ratio(terms.total(symbols > 0), self.words),
            "letterless_words": _safe_ratio(terms.total(letters == 0), self.words),
            "shouted_words": _safe_ratio(
                terms.total((uppercase > 1) & (2 * uppercase > letters)), self.words
            ),
            "stuttered_words": _safe_ratio(
                self._count(text_ids[first == second]), self.words
            ),
            "repeated_pairs": _safe_ratio(
                num_bigrams - num_distinct_bigrams, num_bigrams
            ),
            **self._line_shares(),
        }

    def features(self) -> SparseRows:
        """Build hashed features: word and word shape frequencies, and metric threshold flags."""
        starts = self._spelling_bounds[:-1]
        ends = self._spelling_bounds[1:] - 1
        shape_positions = [
            starts,
            np.minimum(starts + 1, ends),
            np.maximum(ends - 1, starts),
            ends,
        ]
        shapes = sum(
            _CHAR_CLASS[self._spelling[pos]] << (3 * i)
            for i, pos in enumerate(shape_positions)
        )
        metrics = np.column_stack(
            [np.ones(len(self.words)), 1 / (1 + self.words), *self.shares.values()]
        )
        flag_text_ids, flags = np.nonzero(
            (metrics[:, :, None] >= _BIN_EDGES).reshape(len(metrics), -1)
        )

        terms = self._used
        frequency = terms.counts / self.words[terms.texts]
        feature_groups = [
            (terms.texts, self._words.hashes()[terms.codes], frequency),
            (terms.texts, mix64(shapes)[terms.codes], frequency),
            (flag_text_ids, mix64(~flags), np.full(len(flags), 0.2)),
        ]
        text_ids, hashes, values = map(np.concatenate, zip(*feature_groups))
        order = np.argsort(text_ids, kind="stable")
        columns = (hashes[order] >> (64 - FEATURE_BITS)).astype(np.int32)
        offsets = np.searchsorted(text_ids[order], np.arange(len(self.words) + 1))
        return SparseRows(columns, values[order].astype(np.float32), offsets)

    def _line_shares(self) -> dict[str, np.ndarray]:
        lines = TokenizedTexts.split(self._texts, byte_mask("\r\n"))
        terms = _TermCounts(lines)
        sizes = np.diff(to_bytes_and_offsets(lines.vocabulary)[1])
        repeats = terms.counts - 1
        return {
            "repeated_lines": _safe_ratio(
                self._count(terms.texts, repeats), np.diff(lines.bounds)
            ),
            "repeated_line_bytes": _safe_ratio(
                self._count(terms.texts, repeats * sizes[terms.codes]),
                terms.total(sizes),
            ),
        }

    def _count(
        self, text_ids: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_ids, weights, len(self.words))


class _TermCounts:
    """Sparse counts of how often each vocabulary term occurs in each text."""

    def __init__(self, words: TokenizedTexts) -> None:
        keys, self.counts = count_by_key(segment_ids(words.bounds) << 32 | words.codes)
        self.texts = keys >> 32
        self.codes = keys & (2**32 - 1)
        self._bounds = np.searchsorted(self.texts, np.arange(len(words.bounds)))

    def total(self, term_values: np.ndarray) -> np.ndarray:
        """Sum ``term_values`` for each text, weighted by term count."""
        return reduce_segments(
            np.add, term_values.take(self.codes) * self.counts, self._bounds
        )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
