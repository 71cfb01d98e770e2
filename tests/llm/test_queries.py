"""Tests for the high-level queries on the sample corpus, using reference SQL and held-out labels."""

import duckdb
import pytest

from smeltery.llm import queries, reference_sql
from tests.helpers import as_multiset


@pytest.fixture(scope="module")
def data_dir(sample_data):
    return str(sample_data / "sf0.01")


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.nearest_vectors, reference_sql.NEAREST_VECTORS_SQL),
        (queries.exact_copies, reference_sql.EXACT_DUPLICATES_SQL),
        (queries.near_copies, reference_sql.NEAR_DUPLICATES_SQL),
    ],
    ids=["nearest_vectors", "exact_copies", "near_copies"],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    result = query(spark, data_dir)
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        expected = conn.sql(statement)
        assert (result.columns, as_multiset(result)) == (
            list(expected.columns),
            as_multiset(expected.fetchall()),
        )


def agreement_rate(
    spark, data_dir, query, table, match_expr, filter_expr="true"
) -> float:
    joined_df = query(spark, data_dir).join(
        queries.read_table(spark, data_dir, table), "doc_id"
    )
    return (
        joined_df.filter(filter_expr).selectExpr(f"avg(int({match_expr}))").first()[0]
    )


def test_quality_accuracy_on_unseen_labels(spark, data_dir):
    assert (
        agreement_rate(
            spark, data_dir, queries.quality_scores, "labels", "int(kept) = quality"
        )
        > 0.99
    )


def test_language_accuracy_on_held_out_set(spark, data_dir):
    assert (
        agreement_rate(
            spark,
            data_dir,
            queries.document_languages,
            "documents",
            "lang_pred = lang",
            "held_out",
        )
        > 0.98
    )


def test_toxicity_accuracy_on_held_out_set(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    assert (
        agreement_rate(
            spark,
            data_dir,
            queries.toxicity_scores,
            "labels",
            "predicted = toxic",
            "held_out",
        )
        > 0.98
    )
