"""Tests for surrogate keys, running totals and top-N ranking across partitions."""

from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import col, desc

from smeltery.operators.ordering import (
    add_running_totals,
    add_surrogate_key,
    top_n_per_group,
)
from tests.helpers import as_multiset, create_df, nulls_first, explain_plan


@pytest.mark.parametrize("partitions", [1, 7])
def test_surrogate_keys_are_consecutive_and_follow_sort_order(
    spark, many_tasks, partitions
):
    rng = Random(2)
    texts = [None, "", "a", "B", "é", "￿", "😀"]
    rows = [(rng.choice([None, *range(40)]), rng.choice(texts)) for _ in range(600)]
    df = create_df(spark, "number int, text string", rows).repartition(partitions)

    sorted_rows = sorted(rows, key=lambda row: nulls_first(row[::-1]))
    expected = [(key, *row) for key, row in enumerate(sorted_rows, start=1)]
    assert as_multiset(add_surrogate_key(df, ["text"], "key")) == as_multiset(expected)


def test_key_assignment_for_duplicate_rows_uses_multiple_tasks(spark, many_tasks):
    duplicates_df = spark.range(8000, numPartitions=8).selectExpr("'x' AS a")
    keyed_df = add_surrogate_key(duplicates_df, ["a"], "key")

    assert sorted(row.key for row in keyed_df.collect()) == list(range(1, 8001))
    assert len(keyed_df.inputFiles()) >= 4


def test_add_surrogate_key_handles_empty_input(spark):
    assert add_surrogate_key(spark.range(0), ["id"], "key").collect() == []


def test_running_totals_carry_over_between_slices(spark):
    values = Random(3).choices([None, -5, 0, 3, 2**40], k=50)
    df = create_df(spark, "position bigint, value bigint", enumerate(values, start=1))

    totals_df = add_running_totals(df, "position", rows_per_slice=7, total="value")
    expected = list(accumulate(value or 0 for value in values))
    assert [row.total for row in totals_df.orderBy("position").collect()] == expected


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("group", col("id") % 2)
    top_df = top_n_per_group(df, ["group"], [desc("id")], 2, "rank")

    assert as_multiset(top_df) == as_multiset(
        [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)]
    )
    assert "row_number(), 2, Partial" in explain_plan(top_df)
