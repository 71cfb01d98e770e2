"""Tests for histogram-based top-k selection against a full sort of all scores."""

from random import Random

import pytest

from smeltery.llm.top_k import quantize, top_k
from tests.helpers import as_multiset
from tests.llm.corpus import add_conflicting_columns


def create_vectors_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<long>")


def brute_force_top_k(queries, candidates, k):
    def drop_nulls(rows):
        return [
            (vec_id, vector)
            for vec_id, vector in rows
            if None not in (vec_id, vector) and None not in vector
        ]

    for query_id, query in drop_nulls(queries):
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in drop_nulls(candidates)
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scored)[:k], start=1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize("magnitude, bin_bits", [(2, 3), (10**8, 15)])
def test_matches_brute_force_on_ties_and_edge_cases(spark, magnitude, bin_bits):
    rng = Random(magnitude)
    rows = [
        (n, [rng.randint(-magnitude, magnitude) for _ in range(4)]) for n in range(200)
    ]
    rows += [(n, [magnitude] * 4) for n in range(200, 300)]
    edge_cases = [
        (None, [9] * 4),
        (300, None),
        (301, [1, None]),
        (302, []),
        (303, [magnitude]),
        rows[7],
    ]
    queries = [*rows[::20], *edge_cases]
    candidates = rng.sample([*rows, *edge_cases], 306)

    dfs = (
        add_conflicting_columns(create_vectors_df(spark, vectors))
        for vectors in (queries, candidates)
    )
    assert as_multiset(top_k(*dfs, k=5, bin_bits=bin_bits)) == as_multiset(
        brute_force_top_k(queries, candidates, 5)
    )


def test_returns_all_candidates_when_fewer_than_k(spark):
    df = create_vectors_df(spark, [(1, [3]), (2, [-400])])
    assert as_multiset(top_k(df.limit(1), df, k=5, skip_own_id=False)) == as_multiset(
        [(1, 1, 1, 9), (1, 2, 2, -1200)]
    )


def test_returns_no_rows_for_empty_input_or_self_match_only(spark):
    single_row_df = create_vectors_df(spark, [(1, [3])])
    empty_df = create_vectors_df(spark, [])
    for queries, candidates in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert top_k(queries, candidates, k=5).collect() == []


def test_raises_when_scores_overflow_int64(spark):
    df = create_vectors_df(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(OverflowError):
        top_k(df, df, k=1)


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    values = [0.999, -0.001, float("nan"), float("-inf"), None]
    df = spark.createDataFrame([(values,), (None,)], "embedding array<float>")
    assert df.select(quantize("embedding", 256)).collect() == [
        ([255, -1, None, None, None],),
        (None,),
    ]
