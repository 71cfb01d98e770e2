"""Tests for language identification on synthetic languages; related ones differ by one letter."""

from random import Random

import pytest

from smeltery.llm.language import fit_language_model
from tests.helpers import create_df
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, add_conflicting_columns

DDL = "doc_id bigint, text string, lang string"
LETTERS = {
    "da": "aeiklrstø",
    "sv": "aeiklrstö",
    "nl": "aeiklrstj",
    "es": "aoucdlmnñ",
    "pt": "aoucdlmnã",
    "invented": "абвгдеик",
}


def generate_corpus(seed):
    rng = Random(seed)
    return [
        (n, generate_text(rng, 30, LETTERS[lang]), lang)
        for n, lang in enumerate([*LETTERS] * 40)
    ]


def predict_languages(spark, model, texts):
    df = create_df(spark, "text string", [(text,) for text in texts])
    return [prediction for (prediction,) in df.select(model.predict("text")).collect()]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, "no id", "da"),
        (900, None, "sv"),
        (901, "123", "digits"),
        (902, "unnamed", None),
    ]
    return fit_language_model(
        add_conflicting_columns(
            create_df(spark, DDL, [*generate_corpus(0), *edge_cases * 2])
        )
    )


def test_pairwise_classifiers_are_trained_only_within_families(model):
    assert {family.name: len(family.duels) for family in model.families} == {
        "germanic": 3,
        "romance": 1,
        "other": 0,
    }


def test_classifies_unseen_texts_case_insensitively(spark, model):
    _, texts, languages = zip(*generate_corpus(1))
    predictions = predict_languages(spark, model, [*texts, *map(str.upper, texts)])
    assert [prediction.lang for prediction in predictions] == [*languages, *languages]
    assert min(prediction.score for prediction in predictions) > 0.5


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(Random(0), 3000, LETTERS['es'])} {generate_text(Random(0), 60_000, LETTERS['sv'])}"
    assert predict_languages(spark, model, [text])[0][:2] == ("germanic", "sv")


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "🙂 ½ —", "ª"]
    for text, prediction in zip(texts, predict_languages(spark, model, texts)):
        assert prediction.lang in (
            LETTERS if any(map(str.isalpha, text or "")) else ["und"]
        )
        assert 0 <= prediction.score <= 1


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0.0)), ([(1, "hej", "sv")], ("sv", 1.0))]
)
def test_handles_empty_or_single_language_training_set(spark, rows, expected):
    model = fit_language_model(create_df(spark, DDL, rows))
    assert predict_languages(spark, model, ["hello"])[0][1:] == expected
    assert predict_languages(spark, model, []) == []
