"""Frequent itemset mining. Input lines have ``basket`` and ``item`` and may have duplicates.

Each pass extends only the frequent itemsets, by one item. Most baskets resemble others, so
identical ones are merged into a weighted row up front and again after every pass. MLlib's FP-growth
cannot do this, and unlike its FP-trees, no step here has to fit in a single task's memory.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, expr, to_json

from smeltery.operators.joins import Lookup, join_lookups
from smeltery.operators.reshape import union_all
from smeltery.session import materialize


def frequent_itemsets(
    lines: DataFrame, min_baskets: int, min_support: Fraction
) -> DataFrame:
    """Return itemsets found in at least ``min_baskets`` baskets and ``min_support`` of all baskets.

    The result has the sorted ``items``, their basket count as ``baskets``, and their ``support``.
    """
    lines = materialize(lines.select("basket", "item").dropna())
    [(total_baskets,)] = lines.select(count_distinct("basket")).collect()
    min_count = max(min_baskets, math.ceil(min_support * total_baskets))

    # Each row represents ``weight`` baskets with the prefix ``items`` and the suffix ``rest``.
    prefixes = _build_baskets(lines, min_count).selectExpr(
        "slice(rest, 1, 0) AS items", "rest", "1L AS weight"
    )
    levels, itemset_key = [], to_json("items")
    while True:
        candidates = _extend_prefixes(prefixes)
        counts = candidates.groupBy("items").agg(expr("sum(weight) AS baskets"))
        frequent = counts.filter(col("baskets") >= min_count).withColumn(
            "found", col("items")
        )
        levels.append(
            Lookup.compute(frequent, itemset_key, ["found", "baskets"], unique=True)
        )
        if levels[-1].is_empty:
            break
        prefixes = join_lookups(
            candidates.filter("size(rest) > 0"), (itemset_key, levels[-1])
        )
        prefixes = prefixes.filter("baskets IS NOT NULL")
    return union_all(level.entries for level in levels).selectExpr(
        "found AS items", "baskets", f"try_divide(baskets, {total_baskets}L) AS support"
    )


def _build_baskets(lines: DataFrame, min_count: int) -> DataFrame:
    """Collect each basket's sorted items as ``rest``, dropping items in under ``min_count`` lines.

    Few items can reach that threshold, so even a basket with the entire catalog fits in one row.
    """
    item = col("item")
    frequent_items = lines.groupBy(item).count().filter(col("count") >= min_count)
    return (
        join_lookups(
            lines, (item, Lookup.compute(frequent_items, item, ["count"], unique=True))
        )
        .filter("count IS NOT NULL")
        .groupBy("basket")
        .agg(expr("sort_array(collect_set(item)) AS rest"))
    )


def _extend_prefixes(prefixes: DataFrame) -> DataFrame:
    """Merge rows with the same prefix and suffix, then emit one extended prefix per suffix item."""
    merged = materialize(
        prefixes.groupBy("items", "rest").agg(expr("sum(weight) AS weight"))
    )
    return merged.selectExpr("*", "posexplode(rest) AS (index, item)").selectExpr(
        "array_append(items, item) AS items",
        "slice(rest, index + 2, size(rest)) AS rest",
        "weight",
    )
