"""Tests for subtotals with distinct counts, validated against Spark's built-in cube."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, grouping_id

from smeltery.operators.cubes import cube_with_distinct
from tests.helpers import as_multiset, create_df


@pytest.mark.parametrize("axes", [["a"], ["b", "a"], ["a", "b", "c"]])
def test_distinct_counts_match_builtin_cube_at_every_grouping_level(spark, axes):
    rng = Random(8)
    column_values = [
        [None, "hot", "hot", *map(str, range(30))],
        *[[None, 1, 2]] * 3,
        [None, -1, 5],
    ]
    rows = [tuple(map(rng.choice, column_values)) for _ in range(150)]
    df = create_df(spark, "id string, a int, b int, c int, amount int", rows)
    aggregates = [count("*").alias("lines"), F.sum("amount").alias("amount")]

    builtin_cube_df = df.cube(*axes).agg(
        grouping_id().alias("level"), *aggregates, count_distinct("id")
    )
    expected_df = builtin_cube_df.selectExpr("level", "* EXCEPT (level)")
    assert as_multiset(
        cube_with_distinct(df, axes, aggregates, "id", "ids")
    ) == as_multiset(expected_df)


def test_rejects_more_than_three_dimensions(spark):
    with pytest.raises(ValueError, match="1 to 3 axes"):
        cube_with_distinct(spark.range(1), list("abcd"), [], "id", "ids")
