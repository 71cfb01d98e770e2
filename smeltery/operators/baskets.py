"""Frequent item pair mining. Input lines have ``basket`` and ``item`` and may have duplicates."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, collect_list, desc, expr

from smeltery.operators.joins import Lookup, join_lookups
from smeltery.operators.ordering import top_n_per_group
from smeltery.session import in_parallel, materialize, shuffle_partitions

TILE_ITEMS = 256


@dataclass(frozen=True)
class _BasketSummary:
    """Deduplicated lines, the basket count, and lookups of frequent items and oversized baskets."""

    members: DataFrame
    count: int
    common_items: Lookup
    oversized: Lookup


def frequent_pairs(
    lines: DataFrame, min_baskets: int, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Return item pairs that occur in at least ``min_baskets`` baskets, with exact counts and lift.

    Pairs are generated in tiles of about ``tile_items`` items and aggregated before the shuffle.
    Larger baskets are pruned first by prefix filtering: an item can skip its ``min_baskets - 1``
    largest baskets, because each of its frequent pairs also occurs in a smaller one. The skipped
    baskets are then probed only for the candidate pairs. A basket that contains the entire catalog
    therefore counts in full without generating any pairs.
    """
    summary = _summarize_baskets(lines, min_baskets, tile_items)
    members = join_lookups(
        summary.members,
        (col("item"), summary.common_items),
        (col("basket"), summary.oversized),
    ).filter("baskets IS NOT NULL")
    if summary.oversized.is_empty:
        pairs = _count_pairs(members, tile_items)
    else:
        pairs = _count_pairs_with_skipping(members, min_baskets, tile_items)
    return join_lookups(
        pairs.filter(col("pair_baskets") >= min_baskets),
        (col("item_a"), summary.common_items.renamed(baskets="baskets_a")),
        (col("item_b"), summary.common_items.renamed(baskets="baskets_b")),
        costly=True,
    ).selectExpr(
        "*",
        f"double(pair_baskets) * {summary.count}L / (double(baskets_a) * baskets_b) AS lift",
    )


def _summarize_baskets(
    lines: DataFrame, min_baskets: int, tile_items: int
) -> _BasketSummary:
    members = materialize(lines.select("basket", "item").dropna().distinct())
    item_counts = members.groupBy("item").agg(expr("count(*) AS baskets"))
    basket_sizes = members.groupBy("basket").agg(expr("count(*) AS size"))
    observation = Observation()
    basket_sizes = basket_sizes.observe(observation, expr("count(*) AS baskets"))
    frequent_items = item_counts.filter(f"baskets >= {min_baskets}")
    oversized_baskets = basket_sizes.filter(f"size > {tile_items}")
    lookups = in_parallel(
        lines.sparkSession,
        [
            lambda: Lookup.compute(
                frequent_items, col("item"), ["baskets"], unique=True
            ),
            lambda: Lookup.compute(
                oversized_baskets, col("basket"), ["size"], unique=True
            ),
        ],
    )
    return _BasketSummary(members, observation.get["baskets"], *lookups)


def _count_pairs(members: DataFrame, tile_items: int) -> DataFrame:
    """Count item pairs by splitting each basket into chunks, with one tile per pair of chunks."""
    num_chunks_sql = f"ceil(coalesce(size, 1) / {tile_items})"
    tile_cols = ["basket", "low", "high"]
    tiles = (
        members.selectExpr(
            "basket",
            "item",
            f"pmod(xxhash64(item), {num_chunks_sql}) AS chunk",
            f"explode(sequence(0L, {num_chunks_sql} - 1)) AS partner",
        )
        .selectExpr(
            "*", "least(chunk, partner) AS low", "greatest(chunk, partner) AS high"
        )
        .repartition(shuffle_partitions(members.sparkSession), *tile_cols)
        .groupBy(*tile_cols)
        .agg(
            expr("collect_list(if(chunk = low, item, NULL)) AS ones"),
            expr("collect_list(if(chunk = low, NULL, item)) AS others"),
        )
        .withColumn("others", expr("if(low = high, ones, others)"))
    )
    return (
        tiles.selectExpr("low = high AS is_diagonal", "others", "explode(ones) AS one")
        .selectExpr("is_diagonal", "one", "explode(others) AS other")
        .filter("one < other OR NOT is_diagonal")
        .groupBy(
            expr("least(one, other) AS item_a"), expr("greatest(one, other) AS item_b")
        )
        .agg(expr("count(*) AS pair_baskets"))
    )


def _count_pairs_with_skipping(
    members: DataFrame, min_baskets: int, tile_items: int
) -> DataFrame:
    """Count pairs without each item's largest baskets, then add the matches in skipped baskets."""
    oversized_rows = members.filter("size IS NOT NULL")
    size_order = [desc("size"), "basket"]
    largest_baskets = top_n_per_group(
        oversized_rows, ["item"], size_order, min_baskets - 1, "nth"
    )
    skipped_by_item = largest_baskets.groupBy("item").agg(
        collect_list("basket").alias("skipped")
    )
    skip_lookup = Lookup.compute(skipped_by_item, col("item"), ["skipped"], unique=True)
    membership = Lookup.of_keys(
        oversized_rows, expr("to_json(struct(basket, item))"), "is_shared"
    )

    pruned = join_lookups(members, (col("item"), skip_lookup))
    pruned = pruned.filter("skipped IS NULL OR NOT array_contains(skipped, basket)")
    candidates = join_lookups(
        materialize(_count_pairs(pruned, tile_items)),
        (col("item_a"), skip_lookup.renamed(skipped="skipped_a")),
        (col("item_b"), skip_lookup.renamed(skipped="skipped_b")),
    ).selectExpr(
        "*", "array_union(nvl(skipped_a, array()), nvl(skipped_b, array())) AS skipped"
    )
    probes = (
        candidates.filter(f"pair_baskets + size(skipped) >= {min_baskets}")
        .selectExpr("*", "explode_outer(skipped) AS basket")
        .selectExpr(
            "*", "if(array_contains(skipped_a, basket), item_b, item_a) AS item"
        )
    )
    return (
        join_lookups(probes, (expr("to_json(struct(basket, item))"), membership))
        .groupBy("item_a", "item_b")
        .agg(expr("max(pair_baskets) + count(is_shared) AS pair_baskets"))
    )
