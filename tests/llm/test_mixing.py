"""Tests that raking converges to its targets and sampling follows the fitted probabilities."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from smeltery.llm.mixing import TemperedWeights, fit_mixture, infer_topic, word_count
from tests.helpers import as_multiset, create_df
from tests.llm.corpus import EDGE_CASE_TEXTS, add_conflicting_columns

DDL = "doc_id bigint, text string, source string, lang string"


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a corpus dominated by one source, itself skewed towards one language and topic."""
    return spark.range(60_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "if(id % 10 < 7, 'web', if(id % 10 < 9, 'books', NULL)) AS source",
        "if(pmod(hash(id), 10) < if(source = 'web', 8, 4), 'en', 'fr') AS lang",
        "if(pmod(hash(id, 1), 10) < if(lang = 'en', 7, 3), 'news', 'law') AS topic",
        "if(source = 'books', 150, 50) + id % 7 AS tokens",
    )


def test_sample_matches_all_target_marginals(skewed):
    targets = {
        "source": {"web": 0.4, "books": 0.45, None: 0.15},
        "lang": {"en": 0.5, "fr": 0.5},
        "topic": {"news": 0.3, "law": 0.7},
    }
    mixture = fit_mixture(skewed, targets, col("tokens"), budget=0.25)
    marginals = mixture.marginals().collect()
    assert len(marginals) == 7
    assert all(row.expected == pytest.approx(row.target, rel=1e-5) for row in marginals)

    token_budget = 0.25 * skewed.agg(F.sum("tokens")).first()[0]
    sample_df = mixture.draw(skewed).filter("sampled")
    for column, target_shares in targets.items():
        actual_shares = dict(
            sample_df.groupBy(column).agg(F.sum("tokens") / token_budget).collect()
        )
        assert actual_shares == pytest.approx(target_shares, abs=0.015)


def test_scarce_source_reduces_budget_and_unlisted_source_is_excluded(skewed):
    mixture = fit_mixture(
        skewed, {"source": {"web": 1, None: 1, "absent": 5}}, col("tokens"), 0.9
    )
    marginals = {row.value: row for row in mixture.marginals().collect()}
    assert marginals["web"].expected == pytest.approx(marginals[None].available)
    assert marginals[None].expected == pytest.approx(marginals[None].available)
    assert mixture.draw(skewed).filter("sampled AND source = 'books'").isEmpty()


def test_tempered_targets_preserve_budget_when_source_is_exhausted(skewed):
    mixture = fit_mixture(
        skewed, {"source": TemperedWeights(0)}, col("tokens"), budget=0.6
    )
    marginals = {row.value: row for row in mixture.marginals().collect()}
    assert marginals[None].expected == pytest.approx(marginals[None].available)
    assert marginals["web"].expected == pytest.approx(marginals["books"].expected)
    totals = [
        sum(getattr(row, name) for row in marginals.values())
        for name in ("expected", "available")
    ]
    assert totals[0] == pytest.approx(0.6 * totals[1])


def test_distributed_raking_matches_in_memory_raking(skewed):
    docs = skewed.withColumn("host", expr("if(doc_id % 3 = 0, 0, int(sqrt(doc_id)))"))
    targets = {"host": TemperedWeights(0), "source": {"web": 5, None: 1}}

    def fit_probabilities(**kwargs):
        mixture = fit_mixture(docs, targets, col("tokens"), 0.3, max_sweeps=3, **kwargs)
        return dict(mixture.cells.select("cell", "probability").collect())

    in_memory = fit_probabilities()
    assert len(in_memory) > 500 and {0.0, 1.0} < set(in_memory.values())
    assert fit_probabilities(cells_in_memory=500) == pytest.approx(in_memory, rel=1e-9)


def test_rejects_negative_weight(skewed):
    with pytest.raises(ValueError, match="negative"):
        fit_mixture(skewed, {"source": {"web": -1}}, col("tokens"))


def test_first_target_takes_precedence_on_conflict(spark):
    docs = create_df(
        spark, DDL, [(1, "a " * 90, "one", "en"), (2, "a " * 90, "other", "fr")]
    )
    targets = {"source": {"one": 1, "other": 1}, "lang": {"en": 2, "fr": 1}}
    result = fit_mixture(docs, targets, word_count("text")).draw(docs)
    assert as_multiset(result.select("probability")) == as_multiset([(0.5,), (0.5,)])


def test_sampling_edge_cases_is_deterministic_and_preserves_columns(
    spark, join_strategy
):
    rows = [
        (n % 3 or None, text, [None, "null", "a"][n % 3], None)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = add_conflicting_columns(create_df(spark, DDL, rows * 2))
    mixture = fit_mixture(
        docs,
        {"source": TemperedWeights(1), "lang": TemperedWeights(0)},
        word_count("text"),
    )
    result = mixture.draw(docs)

    assert as_multiset(result.drop("probability", "sampled")) == as_multiset(
        docs.drop("probability", "sampled")
    )
    assert set(as_multiset(result.select("probability"))) == {(0.5,)}
    assert set(as_multiset(result).values()) == {2}
    assert (
        as_multiset(result)
        == as_multiset(mixture.draw(docs.repartition(3)))
        != as_multiset(mixture.draw(docs, seed=1))
    )


@pytest.mark.parametrize("cells_in_memory", [0, 10])
@pytest.mark.parametrize("rows", [[], [(1, None, "a", "en")]])
def test_handles_corpus_without_tokens(spark, rows, cells_in_memory):
    docs = create_df(spark, DDL, rows)
    targets = {"source": {"a": 1}, "lang": TemperedWeights(0)}
    mixture = fit_mixture(
        docs, targets, word_count("text"), cells_in_memory=cells_in_memory
    )
    assert [row.probability for row in mixture.draw(docs).collect()] == [0.5] * len(
        rows
    )


def test_topics_and_word_counts(spark):
    df = create_df(
        spark, "text string", [("Copyright x = 1",), (" x = 1\n",), ("plain",), (None,)]
    )
    assert df.select(infer_topic("text"), word_count("text")).collect() == [
        ("legal", 4),
        ("technical", 3),
        ("general", 1),
        ("general", 0),
    ]
