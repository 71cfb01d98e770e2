"""Tests for GRU gradients and toxicity model predictions."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from smeltery.llm import gru
from smeltery.llm.toxicity import fit_toxicity_model
from tests.helpers import create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)

LABEL_DDL = "doc_id bigint, toxic int"


def generate_insult(rng):
    """Generate a synthetic insult from one of two stems and a random suffix."""
    return rng.choice(["zorb", "grak"]) + "".join(
        rng.choices("aeioulmn", k=rng.randrange(5))
    )


def generate_corpus(seed, size):
    rng = Random(seed)
    for n in range(size):
        words = generate_text(rng, rng.randint(5, 50)).split()
        for _ in range(2 * (n % 4 == 0)):
            words.insert(rng.randrange(len(words)), generate_insult(rng))
        yield n, " ".join(words), int(n % 4 == 0)


def score_texts(spark, model, texts):
    return [
        score
        for (score,) in create_documents_df(spark, enumerate(texts))
        .select(model.score("text"))
        .collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *generate_corpus(0, 400),
        (None, "no id", 1),
        *[(500, None, 1), (501, "unsure", None), (502, "a", 7)] * 2,
    ]
    docs = create_documents_df(spark, [row[:2] for row in rows])
    labels = create_df(spark, LABEL_DDL, [*(row[::2] for row in rows), (999, 1)])
    return fit_toxicity_model(
        add_conflicting_columns(docs), add_conflicting_columns(labels)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    lengths = np.array([5, 2, 1])
    shapes = {
        name: values.shape for name, values in gru.init_weights(3, 2, rng).items()
    }
    weights = {name: rng.normal(size=shape) for name, shape in shapes.items()}
    inputs = rng.normal(size=(5, 3, 3))
    d_logits = rng.normal(size=3)
    gradients, d_inputs = gru.forward_with_backprop(weights, inputs, lengths)[1](
        d_logits
    )

    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            baseline = d_logits @ gru.logits(weights, inputs, lengths)
            values[index] += 1e-6
            numerical_gradient = (
                d_logits @ gru.logits(weights, inputs, lengths) - baseline
            ) / 1e-6
            values[index] -= 1e-6
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-4)
    assert not d_inputs[2:, :, 1].any()


def test_generalizes_to_unseen_texts_and_suffixes(spark, model):
    _, texts, labels = zip(*generate_corpus(1, 400))
    assert np.mean((np.array(score_texts(spark, model, texts)) >= 0.3) == labels) > 0.98


def test_detects_insult_at_any_position_in_long_text(spark, model):
    words = generate_text(Random(2), 3000).split()
    positions = [0, 95, 127, 1500, 3000]
    texts = [
        " ".join([*words[:i], "“ZORBLE” grakus, zorbat!", *words[i:]])
        for i in positions
    ]
    clean_score, *toxic_scores = score_texts(spark, model, [" ".join(words), *texts])
    assert clean_score < 0.3 <= min(toxic_scores)


def test_batched_scores_match_individual_scores_on_edge_cases(spark, model):
    batched_scores = score_texts(spark, model, EDGE_CASE_TEXTS)
    individual_scores = [
        model.score_texts(pa.array([text or ""]))[0].as_py() for text in EDGE_CASE_TEXTS
    ]
    assert batched_scores == pytest.approx(individual_scores, abs=1e-5)
    assert batched_scores[:3] == [0, 0, 0] and max(batched_scores) < 0.3


@pytest.mark.parametrize(
    "labels, expected", [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0)]
)
def test_handles_empty_or_single_class_training_set(spark, labels, expected):
    docs = create_documents_df(spark, [(doc_id, "some words") for doc_id, _ in labels])
    model = fit_toxicity_model(docs, create_df(spark, LABEL_DDL, labels))
    assert score_texts(spark, model, ["other words", None]) == [expected, 0.0]
    assert score_texts(spark, model, []) == []
