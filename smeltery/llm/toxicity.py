"""Toxicity scoring using a bidirectional GRU with attention pooling.

Each text is split into overlapping windows that cover all its words, and gets the maximum window
score. Training backpropagates through that window only, so document-level labels are sufficient.

Each word has two sets of features. Word-level features are a learned embedding and the word's
lexicon score. Character-level features are the mean trigram embedding and the highest lexicon score
among its stems. Lexicon scores measure how much more often a term occurs in toxic training texts
than in clean ones, which lets the network learn from few labels.

Texts that are null, empty or contain no letters score 0, as do all texts if there are no toxic
training examples. Rows are scored independently, so identical texts get the same score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from smeltery.llm import gru
from smeltery.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    segment_positions,
    reduce_segments,
    sigmoid,
    count_by_key,
    to_bytes_and_offsets,
)
from smeltery.llm.training import (
    Sample,
    SampleLimit,
    draw_stratified_sample,
    sample_snippets,
)
from smeltery.llm.words import TokenizedTexts, normalize_letters, positional_byte_hashes
from smeltery.llm.workers import iter_chunk_slices, map_texts

WINDOW_WORDS = 128
WINDOW_STRIDE = 96

_HIDDEN_SIZE = 8
_EMBEDDING_DIM = 3
_EMBEDDING_BITS = 15
_FEATURE_DIM = 2 + 2 * _EMBEDDING_DIM
_LEXICON_BITS = 19
_STEM_BYTES = range(3, 9)
_WINDOWS_PER_BATCH = 512

_TRAINING_STEPS = 250
_TEXTS_PER_CLASS = 16
_SNIPPETS_PER_STEP = 4
_NETWORK_LEARNING_RATE = 0.02
_EMBEDDING_LEARNING_RATE = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. ``prior`` is a logit offset correcting for class-balanced training."""

    evidence: _ToxicLexicon
    word_embeddings: np.ndarray
    trigram_embeddings: np.ndarray
    network: gru.Weights
    prior: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is toxic."""
        return map_texts(self.score_texts, text, "double")

    def score_texts(self, texts: pa.Array) -> pa.Array:
        """Score one chunk of texts."""
        tokens = TokenizedTexts.split(normalize_letters(texts))
        windows = _Windows.covering(tokens)
        logits = self._logits(
            self._inputs(_VocabularyHashes.of(tokens)), tokens, windows
        )
        scores = sigmoid(logits.astype(float) + self.prior)
        return pa.array(reduce_segments(np.maximum, scores, windows.bounds))

    def _inputs(
        self, hashes: _VocabularyHashes, labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Build the input features for each vocabulary entry."""
        stem_labels = (
            None if labels is None else labels[segment_ids(hashes.stem_bounds)]
        )
        stem_scores = self.evidence.of(hashes.stems, stem_labels)
        trigrams = self.trigram_embeddings.take(hashes.trigrams, axis=0)
        features = [
            self.evidence.of(hashes.words, labels)[:, None],
            reduce_segments(np.maximum, stem_scores, hashes.stem_bounds)[:, None],
            self.word_embeddings.take(_top_bits(hashes.words, _EMBEDDING_BITS), axis=0),
            reduce_segments(np.add, trigrams, hashes.bounds)
            / np.diff(hashes.bounds)[:, None],
        ]
        return np.hstack(features, dtype=np.float32)

    def _logits(
        self, features: np.ndarray, tokens: TokenizedTexts, windows: _Windows
    ) -> np.ndarray:
        """Compute the logit of each window, batching by length to minimize padding."""
        logits = np.zeros(len(windows.lengths), np.float32)
        length_order = np.argsort(windows.lengths, kind="stable")
        for start in range(0, len(length_order), _WINDOWS_PER_BATCH):
            batch = length_order[start : start + _WINDOWS_PER_BATCH]
            sequences = features.take(windows.codes(tokens, batch), axis=0).mT
            logits[batch] = gru.logits(self.network, sequences, windows.lengths[batch])
        return logits

    def learn(
        self, texts: pa.Array, labels: np.ndarray, optimizer: gru.Adam, lr_scale: float
    ) -> None:
        """Run one training step on the cross-entropy loss of each text's highest-scoring window."""
        tokens = TokenizedTexts.split(texts).spelled_out()
        hashes = _VocabularyHashes.of(tokens)
        windows = _Windows.covering(tokens)
        features = self._inputs(hashes, labels[segment_ids(tokens.bounds)])
        logits = self._logits(features, tokens, windows)
        top_windows = np.array(
            [
                start + logits[start:stop].argmax()
                for start, stop in pairwise(windows.bounds)
            ]
        )

        codes = windows.codes(tokens, top_windows)
        logits, backward = gru.forward_with_backprop(
            self.network, features[codes].mT, windows.lengths[top_windows]
        )
        gradients, d_sequences = backward((sigmoid(logits) - labels) / len(labels))
        optimizer.step(gradients, lr_scale * _NETWORK_LEARNING_RATE)

        updates = np.zeros_like(features)
        np.add.at(updates, codes, -lr_scale * _EMBEDDING_LEARNING_RATE * d_sequences.mT)
        word_updates, trigram_updates = np.hsplit(updates[:, 2:], 2)
        trigram_updates /= np.diff(hashes.bounds)[:, None]
        np.add.at(
            self.word_embeddings, _top_bits(hashes.words, _EMBEDDING_BITS), word_updates
        )
        np.add.at(
            self.trigram_embeddings,
            hashes.trigrams,
            trigram_updates[segment_ids(hashes.bounds)],
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    limit: SampleLimit = SampleLimit(),
    seed: int = 0,
) -> ToxicityModel:
    """Fit the model on a sample, capped by ``limit``, of documents labelled 1 (toxic) or 0."""
    texts = docs.select(id_column, text_column).toDF("id", "text")
    labels = labels.select(id_column, labels[label_column].cast("int")).toDF(
        "id", "label"
    )
    return train(
        draw_stratified_sample(texts, labels.filter("label IN (0, 1)"), limit, seed),
        seed,
    )


def train(sample: Sample, seed: int = 0) -> ToxicityModel:
    """Fit the model on an already collected sample."""
    rng = np.random.default_rng(seed)
    texts = normalize_letters(sample.texts)
    is_unique = np.fromiter(_flag_unique_texts(texts), bool)
    texts = texts.filter(is_unique)
    labels = sample.labels[is_unique].astype(np.int32)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    n_clean, n_toxic = (
        sample.population.get(label, 0) * bool(len(class_indices[label]))
        for label in (0, 1)
    )
    model = ToxicityModel(
        _ToxicLexicon.count(texts, labels),
        *np.zeros((2, 2**_EMBEDDING_BITS, _EMBEDDING_DIM), np.float32),
        gru.init_weights(_FEATURE_DIM, _HIDDEN_SIZE, rng),
        prior=(
            -np.inf
            if not n_toxic
            else np.inf if not n_clean else float(np.log(n_toxic / n_clean))
        ),
    )
    optimizer = gru.Adam(model.network)
    for step in range(_TRAINING_STEPS if n_clean and n_toxic else 0):
        batch = np.concatenate(
            [rng.choice(indices, _TEXTS_PER_CLASS) for indices in class_indices]
        )
        # Augment the batch with very short examples: any snippet of a clean text is also clean.
        snippet_rows = batch[:_SNIPPETS_PER_STEP]
        examples = pa.concat_arrays(
            [texts.take(batch), sample_snippets(texts.take(snippet_rows), rng)]
        )
        model.learn(
            examples,
            labels[[*batch, *snippet_rows]],
            optimizer,
            1 - step / _TRAINING_STEPS,
        )
    return model


def _flag_unique_texts(texts: pa.Array) -> Iterator[bool]:
    """Yield whether each text has words and is not a near-duplicate of an earlier text.

    Near-duplicates would otherwise be double-counted in training.
    """
    seen: set[int] = set()
    for chunk in iter_chunk_slices(texts):
        shingles, offsets = TokenizedTexts.split(texts[chunk]).shingles(5)
        for start, stop in pairwise(offsets):
            min_hashes = set(count_by_key(shingles[start:stop])[0][:16].tolist())
            yield 2 * len(min_hashes & seen) < len(min_hashes)
            seen |= min_hashes


def _top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> (8 * hashes.itemsize - bits)).astype(np.intp)


@dataclass(frozen=True)
class _VocabularyHashes:
    """Hashes of each vocabulary word, its stems (prefixes) and the trigram ending at each byte."""

    words: np.ndarray
    stems: np.ndarray
    stem_bounds: np.ndarray
    trigrams: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, tokens: TokenizedTexts) -> _VocabularyHashes:
        data, offsets = to_bytes_and_offsets(tokens.vocabulary)
        lengths = np.diff(offsets)
        positions = segment_positions(offsets)
        sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(positional_byte_hashes(data, offsets))]
        )
        prefix_hashes = sums[1:] - np.repeat(sums[offsets[:-1]], lengths)
        is_stem = (positions >= _STEM_BYTES[0] - 1) & (positions < _STEM_BYTES[-1])
        stem_counts = np.clip(lengths - _STEM_BYTES[0] + 1, 0, len(_STEM_BYTES))

        data_u32 = data.astype(np.uint32)
        trigrams = (
            data_u32
            | (np.roll(data_u32, 1) << 8) * (positions > 0)
            | (np.roll(data_u32, 2) << 16) * (positions > 1)
        )
        trigrams = _top_bits(trigrams * np.uint32(0x9E3779B1), _EMBEDDING_BITS)
        word_hashes = ~prefix_hashes[offsets[1:] - 1]
        return cls(
            word_hashes,
            prefix_hashes[is_stem],
            lengths_to_offsets(stem_counts),
            trigrams,
            offsets,
        )


@dataclass(frozen=True)
class _ToxicLexicon:
    """Hash table of words and stems associated with toxicity, with per-class document counts."""

    keys: np.ndarray
    counts: np.ndarray
    toxic_share: float

    @classmethod
    def count(cls, texts: pa.Array, labels: np.ndarray) -> _ToxicLexicon:
        toxic_share = (labels.sum() + 1) / (len(labels) + 2)
        keys, n_toxic = count_by_key(
            np.concatenate([np.zeros(0, np.uint64), *_uses(texts.filter(labels == 1))])
        )
        keys = keys[n_toxic > 1]
        n_toxic = n_toxic[n_toxic > 1]
        n_clean = np.zeros_like(n_toxic)
        for hashes in map(np.sort, _uses(texts.filter(labels == 0))):
            n_clean += np.searchsorted(hashes, keys, "right") - np.searchsorted(
                hashes, keys
            )

        lexicon = cls(
            np.zeros(2**_LEXICON_BITS, np.uint64),
            np.zeros((2**_LEXICON_BITS, 2), np.int32),
            toxic_share,
        )
        # Resolve hash collisions by keeping the highest-scoring key.
        scores = lexicon._strength(np.maximum(n_clean - 1, 0), n_toxic)
        ranked = np.argsort(-scores, kind="stable")[: np.count_nonzero(scores)]
        slots, first_indices = np.unique(
            _top_bits(keys[ranked], _LEXICON_BITS), return_index=True
        )
        lexicon.keys[slots] = keys[ranked[first_indices]]
        lexicon.counts[slots] = np.column_stack([n_clean, n_toxic])[
            ranked[first_indices]
        ]
        return lexicon

    def of(self, keys: np.ndarray, labels: np.ndarray | None) -> np.ndarray:
        """Look up the lexicon score of each key.

        In training, ``labels`` holds the label of each key's source text. That text is excluded
        from the counts (leave-one-out), so it is scored as if unseen.
        """
        slots = _top_bits(keys, _LEXICON_BITS)
        hits = np.flatnonzero(self.keys.take(slots) == keys)
        n_clean, n_toxic = self.counts[slots[hits]].T
        if labels is not None:
            n_clean = n_clean - (1 - labels[hits])
            n_toxic = n_toxic - labels[hits]
        scores = np.zeros(len(keys), np.float32)
        scores[hits] = self._strength(n_clean, n_toxic)
        return scores

    def _strength(self, n_clean: np.ndarray, n_toxic: np.ndarray) -> np.ndarray:
        """Return the log odds ratio minus two standard errors, to discount sampling noise."""
        share = self.toxic_share
        odds_ratio = (
            (n_toxic + 2 * share) / (n_clean + 2 * (1 - share)) * (1 - share) / share
        )
        return np.maximum(
            np.log(odds_ratio) - 2 / np.sqrt(np.maximum(n_toxic, 1)), 0
        ) * (n_toxic > 1)


def _uses(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the word and stem hashes of each chunk, deduplicated within each text."""
    for chunk in iter_chunk_slices(texts, 2**19):
        tokens = TokenizedTexts.split(texts[chunk]).spelled_out()
        hashes = _VocabularyHashes.of(tokens)
        hash_groups = [
            (hashes.words, tokens.bounds),
            (hashes.stems, hashes.stem_bounds[tokens.bounds]),
        ]
        yield np.concatenate(
            [
                count_by_key(keys[start:stop])[0]
                for keys, offsets in hash_groups
                for start, stop in pairwise(offsets)
            ]
        )


@dataclass(frozen=True)
class _Windows:
    """Sliding windows over a chunk's tokens. ``bounds`` holds the window offsets of each text."""

    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def covering(cls, tokens: TokenizedTexts) -> _Windows:
        lengths = np.diff(tokens.bounds)
        n_extra = np.ceil(np.maximum(lengths - WINDOW_WORDS, 0) / WINDOW_STRIDE).astype(
            np.int64
        )
        offsets = lengths_to_offsets(n_extra + (lengths > 0))
        text_ids = segment_ids(offsets)
        starts = tokens.bounds[text_ids] + segment_positions(offsets) * WINDOW_STRIDE
        return cls(
            starts,
            np.minimum(tokens.bounds[text_ids + 1] - starts, WINDOW_WORDS),
            offsets,
        )

    def codes(self, tokens: TokenizedTexts, window_indices: np.ndarray) -> np.ndarray:
        """Return token codes, one column per window. Entries past a window's end are padding."""
        steps = np.arange(self.lengths[window_indices].max())[:, None]
        return tokens.codes.take(self.starts[window_indices] + steps, mode="clip")
