"""Two-stage language identification: predict the family, then the language within it.

One-vs-rest linear SVMs select the family. Within that family, one-vs-one SVMs vote on the language,
so that closely related languages are separated by the features specific to each pair. All SVMs use
hashed UTF-8 byte n-grams of the letters in the full text.

Null texts and texts without letters are labelled ``und`` with score 0, as are all texts if there
was no usable training data. Voting ties are broken by the highest minimum margin, then by name.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from smeltery.llm.arrays import (
    segment_ids,
    reduce_segments,
    sigmoid,
    count_by_key,
    to_bytes_and_offsets,
)
from smeltery.llm.training import (
    SampleLimit,
    SparseRows,
    draw_stratified_sample,
    sample_snippets,
)
from smeltery.llm.words import normalize_letters
from smeltery.llm.workers import iter_chunk_slices, map_texts

UNDETERMINED = "und"

# ISO 639-1 codes by family. Unlisted languages are grouped into an "other" family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indo-iranian": ("bn", "fa", "gu", "hi", "mr", "ne", "pa", "ur"),
    "semitic": ("am", "ar", "he", "mt"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
    "austronesian": ("id", "jv", "ms", "tl"),
}

_FEATURE_BITS = 16
_MAX_NGRAM = 4
_CHUNK_BYTES = 2**18
_PENALTY = 2.0
_EPOCHS = 5
# Maps a margin of 1, the minimum that the hinge loss targets, to a score of 0.95.
_MARGIN_SLOPE = 3.0


@dataclass(frozen=True)
class FamilyClassifier:
    """A family's one-vs-rest SVM, plus a one-vs-one SVM for each index pair in ``languages``."""

    name: str
    languages: Sequence[str]
    against_rest: np.ndarray
    duels: Mapping[tuple[int, int], np.ndarray]

    def vote(self, features: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language in this family and its minimum pairwise margin."""
        shape = (len(self.languages), len(features.bounds) - 1)
        votes = np.zeros(shape)
        min_margins = np.full(shape, np.inf)
        for (first, second), weights in self.duels.items():
            margin = features.dot(weights)
            for language, signed_margin in ((first, margin), (second, -margin)):
                votes[language] += signed_margin > 0
                min_margins[language] = np.minimum(min_margins[language], signed_margin)
        winner = np.argmax(2 * votes + sigmoid(min_margins), axis=0)
        return (
            np.array(self.languages, object)[winner],
            min_margins[winner, np.arange(shape[1])],
        )


@dataclass(frozen=True)
class LanguageModel:
    families: Sequence[FamilyClassifier]

    def predict(self, text: Column | str) -> Column:
        """Return a struct of ``family``, ``lang`` and a confidence ``score`` from 0 to 1."""
        schema = "struct<family: string, lang: string, score: double>"
        return map_texts(self._predict, text, schema, _CHUNK_BYTES)

    def _predict(self, texts: pa.Array) -> pa.Array:
        family_names, languages = np.full((2, len(texts)), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            features = _extract_features(texts)
            margins = np.array(
                [features.dot(family.against_rest) for family in self.families]
            )
            family_ids = np.where(_has_letter(texts), margins.argmax(axis=0), -1)
            sorted_margins = np.sort(
                np.vstack([margins, np.full(len(texts), -np.inf)]), axis=0
            )
            family_margin = (sorted_margins[-1] - sorted_margins[-2]) / 2
            for family_id in np.unique(family_ids[family_ids >= 0]):
                family, is_member = self.families[family_id], family_ids == family_id
                language, margin = family.vote(features)
                score = sigmoid(_MARGIN_SLOPE * family_margin) * sigmoid(
                    _MARGIN_SLOPE * margin
                )
                family_names[is_member] = family.name
                languages[is_member], scores[is_member] = (
                    language[is_member],
                    score[is_member],
                )
        columns = [
            pa.array(family_names, pa.string()),
            pa.array(languages, pa.string()),
            scores,
        ]
        return pa.StructArray.from_arrays(columns, ["family", "lang", "score"])


def fit_language_model(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    families: Mapping[str, Sequence[str]] = FAMILIES,
    sample_limit: SampleLimit = SampleLimit(max_rows=4_000, max_bytes=16 * 2**20),
    seed: int = 0,
) -> LanguageModel:
    """Train on a sample of the rows that have a language label, capped by ``sample_limit``."""
    rows = docs.select(id_column, text_column, language_column).toDF(
        "id", "text", "label"
    )
    sample = draw_stratified_sample(
        rows, rows.select("id", "label"), sample_limit, seed
    )
    rng = np.random.default_rng(seed)
    # Augment the sample with a snippet of each text, so that the SVMs also handle short texts.
    texts = pa.concat_arrays([sample.texts, sample_snippets(sample.texts, rng)])
    is_usable = _has_letter(texts)
    texts, labels = texts.filter(is_usable), np.tile(sample.labels, 2)[is_usable]
    features = [
        row
        for chunk in iter_chunk_slices(texts, _CHUNK_BYTES)
        for row in _extract_features(texts[chunk]).rows()
    ]

    lang_to_family = {
        lang: name for name, languages in families.items() for lang in languages
    }
    family_to_langs = defaultdict(list)
    for lang in sorted(set(labels.tolist())):
        family_to_langs[lang_to_family.get(lang, "other")].append(lang)

    def fit_binary(is_positive: np.ndarray, is_negative: np.ndarray) -> np.ndarray:
        return _fit_svm(features, is_positive.astype(int) - is_negative, rng)

    def fit_family(name: str, languages: list[str]) -> FamilyClassifier:
        is_member = np.isin(labels, languages)
        pairwise_svms = {
            (first, second): fit_binary(
                labels == languages[first], labels == languages[second]
            )
            for first, second in combinations(range(len(languages)), 2)
        }
        return FamilyClassifier(
            name, languages, fit_binary(is_member, ~is_member), pairwise_svms
        )

    return LanguageModel(
        [
            fit_family(name, languages)
            for name, languages in sorted(family_to_langs.items())
        ]
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _extract_features(texts: pa.Array) -> SparseRows:
    """Return square roots of the hashed n-gram relative frequencies, so rows have unit L2 norm."""
    data, offsets = to_bytes_and_offsets(
        pc.binary_join_element_wise(b" ", normalize_letters(texts), b" ", b"")
    )
    text_id_bits = segment_ids(offsets).astype(np.uint32) << _FEATURE_BITS
    keys, ngrams = [], data.astype(np.uint32)
    for size in range(2, _MAX_NGRAM + 1):
        ngrams = ngrams[:-1] << 8 | data[size - 1 :]
        is_valid = text_id_bits[size - 1 :] == text_id_bits[: len(ngrams)]
        is_valid &= ngrams != int.from_bytes(b" " * size, "big")
        hashes = ngrams * np.uint32(0x9E3779B1) >> (32 - _FEATURE_BITS)
        keys.append((text_id_bits[: len(ngrams)] | hashes)[is_valid])
    keys, counts = count_by_key(np.concatenate(keys))
    offsets = np.searchsorted(
        keys, np.arange(len(offsets), dtype=np.uint32) << _FEATURE_BITS
    )
    totals = np.repeat(
        reduce_segments(np.add, counts, offsets).astype(np.float32), np.diff(offsets)
    )
    return SparseRows(
        keys.astype(np.uint16), np.sqrt(counts.astype(np.float32) / totals), offsets
    )


def _fit_svm(
    rows: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Fit a hinge-loss SVM by dual coordinate descent (Hsieh et al., 2008). Label 0 skips a row."""
    weights = np.zeros(2**_FEATURE_BITS, np.float32)
    alphas = [0.0] * len(rows)
    for _ in range(_EPOCHS):
        for row in rng.permutation(np.flatnonzero(labels)).tolist():
            (columns, values), label = rows[row], int(labels[row])
            row_weights = weights.take(columns)
            unclipped_alpha = alphas[row] + 1 - label * float(row_weights @ values)
            if delta := min(max(unclipped_alpha, 0.0), _PENALTY) - alphas[row]:
                alphas[row] += delta
                weights.put(columns, row_weights + delta * label * values)
    return weights
