"""Weakly supervised text quality classifier that requires no manual labels.

Overlapping heuristic labelling functions vote good or junk on each text, or abstain.
Expectation-maximisation estimates each function's accuracy from vote agreement across the corpus,
along with the posterior probability that a text is good. The posteriors are used as soft labels to
train a linear model on hashed features. These include words and word shapes, so the model can also
score texts on which the labelling functions abstain or tie.

Null, empty and blank texts score 0. Rows are scored independently and regardless of id, so
identical texts get the same score. If no labelling function ever votes, all non-blank texts score
0.5, which meets the acceptance threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from smeltery.llm.arrays import sigmoid
from smeltery.llm.text_signals import FEATURE_BITS, TextSignals
from smeltery.llm.training import SampleLimit, draw_stratified_sample
from smeltery.llm.workers import iter_chunk_slices, map_texts
from smeltery.session import materialize, scratch_scope

GOOD, JUNK = 1, -1
ACCEPTED_SCORE = 0.5
# Votes are aggregated by pattern, giving at most 2**MAX_LABELLERS groups.
MAX_LABELLERS = 20

_PRIOR_ACCURACY = 0.8
_PRIOR_VOTE_COUNT = 10
_ACCURACY_RANGE = (0.55, 0.99)
_MAX_ITERATIONS = 200
_SGD_UPDATES = 30_000
_LEARNING_RATE = 0.5


@dataclass(frozen=True)
class Labeller:
    """A labelling function that emits ``vote`` where ``applies`` is true and otherwise abstains."""

    name: str
    vote: int
    applies: Callable[[TextSignals], np.ndarray]


def reject_above(metric: str, threshold: float, min_words: int = 8) -> Labeller:
    """Build a labeller that votes junk above ``threshold``, given at least ``min_words`` words."""
    return Labeller(
        metric,
        JUNK,
        lambda signals: (signals.shares[metric] > threshold)
        & (signals.words >= min_words),
    )


def accept_below(name: str, **limits: float) -> Labeller:
    """Build a labeller that votes good on non-blank texts below all the given metric limits."""

    def applies(signals: TextSignals) -> np.ndarray:
        below_limit = [
            signals.shares[metric] < limit for metric, limit in limits.items()
        ]
        return np.all([signals.words > 0, *below_limit], axis=0)

    return Labeller(name, GOOD, applies)


LABELLERS = (
    reject_above("symbols", 0.06),
    reject_above("marked_words", 0.25),
    reject_above("letterless_words", 0.3, min_words=20),
    reject_above("digits", 0.4, min_words=20),
    reject_above("capitals", 0.4),
    reject_above("shouted_words", 0.3),
    reject_above("stuttered_words", 0.2),
    reject_above("repeated_pairs", 0.5),
    reject_above("repeated_lines", 0.45),
    reject_above("repeated_line_bytes", 0.45),
    accept_below(
        "plain_words",
        marked_words=0.1,
        letterless_words=0.5,
        shouted_words=0.2,
        stuttered_words=0.15,
        repeated_lines=0.45,
    ),
    accept_below(
        "varied_wording",
        repeated_pairs=0.3,
        stuttered_words=0.15,
        symbols=0.04,
        capitals=0.3,
        digits=0.4,
    ),
    accept_below(
        "running_text",
        letterless_words=0.15,
        symbols=0.04,
        capitals=0.3,
        stuttered_words=0.15,
        repeated_line_bytes=0.3,
    ),
)


@dataclass(frozen=True)
class QualityModel:
    """Linear model weights and estimated accuracies keyed by labeller name."""

    weights: np.ndarray
    accuracies: Mapping[str, float]

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is of good quality."""
        return map_texts(self._score, text, "double")

    def _score(self, texts: pa.Array) -> pa.Array:
        signals = TextSignals(texts)
        logits = signals.features().dot(self.weights).astype(float)
        return pa.array(sigmoid(logits) * (signals.words > 0))


def fit_quality_model(
    docs: DataFrame,
    text_column: str = "text",
    labellers: Sequence[Labeller] = LABELLERS,
    sample_limit: SampleLimit = SampleLimit(),
    seed: int = 0,
) -> QualityModel:
    """Estimate labeller accuracies on all rows, then fit the scorer on a sample.

    The sample is capped by ``sample_limit`` and stratified evenly by vote pattern, so rare kinds of
    junk are represented.
    """
    if len(labellers) > MAX_LABELLERS:
        raise ValueError(f"At most {MAX_LABELLERS} labellers can be combined.")
    texts = docs.select(
        xxhash64(text_column).alias("id"), col(text_column).alias("text")
    )
    pattern = map_texts(partial(_encode_vote_patterns, labellers), "text", "long")
    with scratch_scope(docs.sparkSession):
        labels = materialize(texts.select("id", pattern.alias("label"))).filter(
            "label != 0"
        )
        counts = labels.groupBy("label").count().toArrow().sort_by("label")
        sample = draw_stratified_sample(texts, labels, sample_limit, seed)
    accuracies = estimate_accuracies(
        _decode_vote_patterns(counts[0].to_numpy(), labellers), counts[1].to_numpy()
    )
    targets = posterior(_decode_vote_patterns(sample.labels, labellers), accuracies)
    by_name = {
        labeller.name: float(accuracy)
        for labeller, accuracy in zip(labellers, accuracies)
    }
    return QualityModel(_fit_scorer(sample.texts, targets, seed), by_name)


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeller's accuracy, excluding abstentions, by expectation-maximisation.

    ``votes`` has one row of 1, -1 and 0 per pattern, and ``counts`` is the number of texts per
    pattern. Labellers are assumed to be better than chance, which excludes the label-swapped
    solution.
    """
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    total = counts @ (votes != 0) + _PRIOR_VOTE_COUNT
    for _ in range(_MAX_ITERATIONS):
        p_good = posterior(votes, accuracies)
        correct = (counts * p_good) @ (votes == GOOD) + (counts * (1 - p_good)) @ (
            votes == JUNK
        )
        previous = accuracies
        accuracies = np.clip(
            (correct + _PRIOR_VOTE_COUNT * _PRIOR_ACCURACY) / total, *_ACCURACY_RANGE
        )
        if np.allclose(accuracies, previous, rtol=0, atol=1e-7):
            break
    return accuracies


def posterior(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return P(good | votes) for each row of votes, assuming a uniform class prior."""
    return sigmoid(votes @ np.log(accuracies / (1 - accuracies)))


def _encode_vote_patterns(labellers: Sequence[Labeller], texts: pa.Array) -> pa.Array:
    """Return a bitmask per text, with one bit set for each labeller that votes."""
    signals = TextSignals(texts)
    vote_mask = np.column_stack([labeller.applies(signals) for labeller in labellers])
    return pa.array(vote_mask @ (1 << np.arange(len(labellers))))


def _decode_vote_patterns(
    patterns: np.ndarray, labellers: Sequence[Labeller]
) -> np.ndarray:
    vote_mask = patterns.astype(np.int64)[:, None] >> np.arange(len(labellers)) & 1
    return vote_mask * [labeller.vote for labeller in labellers]


def _fit_scorer(texts: pa.Array, targets: np.ndarray, seed: int) -> np.ndarray:
    """Fit a logistic regression on soft labels using stochastic gradient descent."""
    weights = np.zeros(2**FEATURE_BITS, np.float32)
    rows = [
        row
        for chunk in iter_chunk_slices(texts)
        for row in TextSignals(texts[chunk]).features().rows()
    ]
    if not rows:
        return weights
    for step, idx in enumerate(
        np.random.default_rng(seed).integers(len(rows), size=_SGD_UPDATES)
    ):
        columns, values = rows[idx]
        error = float(targets[idx] - sigmoid(weights.take(columns) @ values))
        np.add.at(
            weights,
            columns,
            _LEARNING_RATE * (1 - step / _SGD_UPDATES) * error * values,
        )
    return weights
