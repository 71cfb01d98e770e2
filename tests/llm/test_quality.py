"""Tests for the weak-supervision label model and the quality scorer trained on its labels."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from smeltery.llm.quality import estimate_accuracies, fit_quality_model, posterior
from smeltery.llm.text_signals import TextSignals
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)

# Transformations that turn synthetic prose into low-quality text.
TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " >> "),
    lambda text: text.replace(" ", "~~~ "),
    lambda text: " ".join(word for word in text.split()[:9] for _ in range(12)),
    lambda text: f"{text[:60]}\n" * 15,
    lambda text: " ".join(
        str(len(word) ** 5 + i) for i, word in enumerate(text.split())
    ),
]


def test_estimates_accuracies_from_vote_agreement_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.65, 0.6, 0.6])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    estimated = estimate_accuracies(*np.unique(votes, axis=0, return_counts=True))

    assert estimated == pytest.approx(accuracies, abs=0.015)
    is_positive = true_labels[:, 0] > 0
    model_preds = posterior(votes, estimated) > 0.5
    majority_preds = votes.sum(axis=1) > 0
    assert (
        np.mean(model_preds == is_positive)
        > np.mean(majority_preds == is_positive) + 0.03
    )


def test_signals_do_not_cross_document_boundaries():
    shares = TextSignals(pa.array(["go go", "", "go AWAY #1\ngo AWAY #1"])).shares
    assert shares["stuttered_words"].tolist() == [0.5, 0, 0]
    assert shares["repeated_lines"].tolist() == [0, 0, 0.5]
    assert shares["repeated_pairs"].tolist() == [0, 0, 0.4]
    assert shares["symbols"].tolist() == shares["digits"].tolist() == [0, 0, 0.125]


def test_classifies_unseen_clean_and_corrupted_texts(spark):
    def generate_corpus(seed):
        rng = Random(seed)
        clean_rows = [(1, generate_text(rng, rng.randint(1, 300))) for _ in range(300)]
        return [
            *clean_rows,
            *((0, corrupt(generate_text(rng, 80))) for corrupt in TEXT_CORRUPTIONS * 8),
        ]

    training_rows = [
        *generate_corpus(0),
        *((None, text) for text in EDGE_CASE_TEXTS * 2),
    ]
    model = fit_quality_model(
        add_conflicting_columns(create_documents_df(spark, training_rows))
    )
    scored_rows = (
        create_documents_df(spark, generate_corpus(1))
        .select("doc_id", model.score("text"))
        .collect()
    )
    assert all((score >= 0.5) == is_clean for is_clean, score in scored_rows)

    edge_case_scores = (
        create_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
        .select(model.score("text"))
        .collect()
    )
    assert edge_case_scores[:3] == [(0.0,)] * 3 and all(
        0 <= score <= 1 for (score,) in edge_case_scores
    )


def test_model_fit_on_empty_input_accepts_any_text_with_words(spark):
    model = fit_quality_model(create_documents_df(spark, []))
    assert create_documents_df(spark, []).select(model.score("text")).collect() == []
    assert create_documents_df(spark, [(1, "a"), (2, None)]).select(
        model.score("text")
    ).collect() == [(0.5,), (0.0,)]
