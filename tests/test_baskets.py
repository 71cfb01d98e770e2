"""Tests for frequent pairs and itemsets, validated against brute-force subset counts."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from smeltery.operators.baskets import frequent_pairs
from smeltery.operators.itemsets import frequent_itemsets
from tests.helpers import as_multiset, create_df


def random_baskets(num_items: int, sizes: list[int]) -> list[list[str]]:
    rng = Random(6)
    return [
        sorted(rng.sample([f"item {n}" for n in range(num_items)], size))
        for size in sizes
    ]


def create_basket_lines_df(spark, baskets):
    lines = [
        (f"order {n}", item) for n, basket in enumerate(baskets) for item in basket
    ]
    null_lines = [(None, "item 0"), (None, "item 1"), ("order without items", None)]
    return create_df(
        spark, "basket string, item string", lines + lines[::3] + null_lines * 3
    )


def subset_counts(baskets, size: int) -> Counter:
    return Counter(
        subset for basket in baskets for subset in combinations(basket, size)
    )


@pytest.mark.parametrize(("min_baskets", "tile_items"), [(3, 256), (3, 4), (1, 4)])
def test_frequent_pairs_are_exact_for_any_tile_size(
    spark, join_strategy, min_baskets, tile_items
):
    baskets = random_baskets(30, [30, 25, 12, 12, 9, 6, 5, *[1, 2, 3, 4] * 12])
    item_counts = subset_counts(baskets, 1)
    expected = [
        (
            a,
            b,
            pair_count,
            item_counts[a,],
            item_counts[b,],
            pair_count * len(baskets) / item_counts[a,] / item_counts[b,],
        )
        for (a, b), pair_count in subset_counts(baskets, 2).items()
        if pair_count >= min_baskets
    ]
    assert as_multiset(
        frequent_pairs(create_basket_lines_df(spark, baskets), min_baskets, tile_items)
    ) == as_multiset(expected)


def test_oversized_baskets_are_counted_without_enumerating_pairs(spark):
    oversized_baskets_df = spark.range(400_000).selectExpr(
        "concat('all ', id % 2) AS basket", "concat('item ', id div 2) AS item"
    )
    single_item_baskets_df = oversized_baskets_df.selectExpr("item AS basket", "item")
    lines_df = oversized_baskets_df.union(single_item_baskets_df).union(
        create_basket_lines_df(spark, [["item 1", "item 2"]])
    )

    pairs_df = frequent_pairs(lines_df, 3).select("item_a", "item_b", "pair_baskets")
    assert as_multiset(pairs_df) == as_multiset([("item 1", "item 2", 3)])


@pytest.mark.parametrize(
    ("min_baskets", "min_share", "needed"),
    [(5, Fraction(0), 5), (2, Fraction("0.07"), 7), (101, Fraction(0), 101)],
)
def test_frequent_itemsets_meet_count_and_support_thresholds(
    spark, min_baskets, min_share, needed
):
    baskets = [
        *random_baskets(8, [8, *[1, 2, 3, 4, 5] * 19]),
        *([f"rare {n}"] for n in range(4)),
    ]
    expected = [
        ("|".join(subset), count, count / len(baskets))
        for size in range(1, 9)
        for subset, count in subset_counts(baskets, size).items()
        if count >= needed
    ]
    itemsets_df = frequent_itemsets(
        create_basket_lines_df(spark, baskets), min_baskets, min_share
    )
    assert as_multiset(
        itemsets_df.selectExpr("array_join(items, '|')", "baskets", "support")
    ) == as_multiset(expected)
