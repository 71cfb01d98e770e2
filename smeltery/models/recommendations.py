"""Product recommendations based on clusters of customers with similar purchases.

The clusters (``taste`` column) form a multinomial mixture over products, fitted by
expectation-maximization. Each cluster ranks all products, and customers are recommended their
cluster's top products that they have not bought. There is no customer-product or product-product
cross join, so the cost is linear in the number of purchases.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, desc, expr, posexplode

from smeltery.functions.dates import date_literal
from smeltery.functions.text import match_key
from smeltery.operators.joins import KeySet, Lookup, join_lookups
from smeltery.operators.ordering import add_surrogate_key, top_n_per_group
from smeltery.session import materialize

# Pseudo-count of purchases per cluster, distributed in proportion to overall product popularity.
_PRIOR_PURCHASES = 200
# Each customer's purchases are encoded as bitmasks over blocks of this many ranks.
_BLOCK = 32


def recommend_products(
    sales_df: DataFrame,
    cutoff: date,
    top_n: int = 10,
    tastes: int = 32,
    iterations: int = 1,
) -> DataFrame:
    """Recommend the ``top_n`` products that each customer had not bought before ``cutoff``."""
    if not 1 <= top_n <= _BLOCK or iterations < 1:
        raise ValueError(
            f"Between 1 and {_BLOCK} products can be picked, in at least one pass."
        )
    lines_df = sales_df.filter(col("sls_order_dt") < date_literal(cutoff)).select(
        expr("sls_cust_id AS customer_id"),
        match_key("sls_prd_key").alias("product_number"),
    )
    metrics = Observation()
    purchases_df = lines_df.dropna().groupBy("customer_id", "product_number").count()
    purchases_df = materialize(
        purchases_df.observe(metrics, expr("count(*) AS purchases"))
    )
    prior_weight = _PRIOR_PURCHASES / max(metrics.get["purchases"], 1)
    buyer_counts_df = purchases_df.groupBy("product_number").count()
    popularity_df = add_surrogate_key(
        buyer_counts_df, [desc("count"), "product_number"], "place"
    )
    popularity_df = popularity_df.selectExpr("product_number", "place - 1 AS rank")

    assignments = _init_clusters(purchases_df, popularity_df, tastes)
    affinity_df = _compute_cluster_affinity(
        purchases_df, assignments, tastes, prior_weight
    )
    for _ in range(iterations):
        assignments = _assign_clusters(purchases_df, affinity_df, tastes, prior_weight)
        affinity_df = _compute_cluster_affinity(
            purchases_df, assignments, tastes, prior_weight
        )

    return _select_recommendations(
        join_lookups(purchases_df, ("customer_id", assignments)),
        _rank_products(affinity_df),
        top_n,
    )


def _init_clusters(
    purchases_df: DataFrame, popularity_df: DataFrame, tastes: int
) -> Lookup:
    """Seed one cluster per best seller and assign customers to the one they bought most often."""
    best_sellers_df = popularity_df.filter(col("rank") < tastes)
    # Safe to broadcast: there is only one row per cluster.
    assignments_df = (
        purchases_df.join(broadcast(best_sellers_df), "product_number")
        .groupBy("customer_id")
        .agg(expr(f"int(max(count * {tastes} + rank) % {tastes}) AS taste"))
    )
    return Lookup.compute(assignments_df, "customer_id", ["taste"], unique=True)


def _compute_cluster_affinity(
    purchases_df: DataFrame, assignments: Lookup, tastes: int, prior_weight: float
) -> DataFrame:
    """Return each product's ``buyers`` per cluster, their ``total``, and the smoothed counts."""
    count_exprs = (f"sum(if(taste = {n}, count, 0))" for n in range(tastes))
    return materialize(
        join_lookups(purchases_df, ("customer_id", assignments))
        .groupBy("product_number", "taste")
        .count()
        .groupBy("product_number")
        .agg(
            expr(f"array({', '.join(count_exprs)}) AS buyers"),
            expr("sum(count) AS total"),
        )
        .withColumn(
            "appeal", expr(f"transform(buyers, n -> n + total * {prior_weight}D)")
        )
    )


def _assign_clusters(
    purchases_df: DataFrame, affinity_df: DataFrame, tastes: int, prior_weight: float
) -> Lookup:
    """Assign each customer to the cluster that maximizes the likelihood of their purchases.

    Purchases are shuffled by customer with raw buyer counts, which compress far better than
    logarithms or their partial sums. There is at most one row per customer and product.
    """
    totals = affinity_df.selectExpr(
        *(f"sum(appeal[{n}])" for n in range(tastes))
    ).collect()[0]
    log_likelihood_sql = ", ".join(
        f"sum(ln((buyers[{n}] + total * {prior_weight}D) / {total or 1.0}D))"
        for n, total in enumerate(totals)
    )
    max_buyers = affinity_df.agg(F.max("total")).first()[0] or 0
    count_type = (
        "smallint" if max_buyers < 2**15 else "int" if max_buyers < 2**31 else "bigint"
    )
    counts_df = affinity_df.withColumn(
        "buyers", col("buyers").cast(f"array<{count_type}>")
    )
    product_key = col("product_number")
    likelihoods_df = (
        join_lookups(
            purchases_df,
            (product_key, Lookup.scan(counts_df, product_key, ["buyers", "total"])),
        )
        .select("customer_id", "buyers", "total")
        .repartition("customer_id")
        .groupBy("customer_id")
        .agg(expr(f"array({log_likelihood_sql}) AS fits"))
        .withColumn("taste", expr("int(array_position(fits, array_max(fits)) - 1)"))
    )
    return Lookup.compute(likelihoods_df, "customer_id", ["taste"], unique=True)


def _rank_products(affinity_df: DataFrame) -> DataFrame:
    """Return the zero-based ``rank`` of every product within each cluster."""
    scores_df = affinity_df.select(
        "product_number", posexplode("appeal").alias("taste", "score")
    )
    ranked_df = add_surrogate_key(
        scores_df, ["taste", desc("score"), "product_number"], "place"
    )
    rank_expr = f"place - 1 - taste * {affinity_df.count()}L AS rank"
    return ranked_df.selectExpr("taste", "product_number", rank_expr)


def _select_recommendations(
    purchases_df: DataFrame, rankings_df: DataFrame, top_n: int
) -> DataFrame:
    """Return each customer's first ``top_n`` gaps (unpurchased products) in their cluster ranking.

    These gaps must lie in the first block, a block with a purchase, or the block after one. Only
    those blocks are generated, and the search is exact even if a customer bought nearly everything.
    """
    join_key = concat_ws(" ", "taste", "product_number")
    blocks_df = (
        join_lookups(
            purchases_df,
            (join_key, Lookup.scan(rankings_df, join_key, ["rank"])),
            costly=True,
        )
        .selectExpr(
            "customer_id",
            "taste",
            f"""stack(3, 0L, 0L, rank div {_BLOCK} + 1, 0L,
                rank div {_BLOCK}, shiftleft(1L, int(rank % {_BLOCK}))) AS (block, bought)""",
        )
        .groupBy("customer_id", "taste", "block")
        .agg(expr("bit_or(bought) AS bought"))
        .withColumn("gaps", expr(f"{_BLOCK} - bit_count(bought)"))
    )
    block_window = Window.partitionBy("customer_id").orderBy("block")
    gaps_df = materialize(
        top_n_per_group(
            blocks_df.filter("gaps > 0"), ["customer_id"], ["block"], top_n, "nth"
        )
        .withColumn("earlier_gaps", F.sum("gaps").over(block_window) - col("gaps"))
        .filter(f"earlier_gaps < {top_n}")
        .selectExpr("*", f"explode(sequence(0, {_BLOCK - 1})) AS bit")
        .filter("getbit(bought, bit) = 0")
        .selectExpr(
            "customer_id",
            "taste",
            f"block * {_BLOCK} + bit AS rank",
            "int(earlier_gaps + bit + 1 - bit_count(bought % shiftleft(1L, bit))) AS pick_rank",
        )
        .filter(f"pick_rank <= {top_n}")
    )
    # Few ranks are recommended to any customer, so restrict the lookup to those.
    rank_key = expr("shiftleft(bigint(taste), 40) + rank")
    used_ranks_df = (
        KeySet(gaps_df, rank_key)
        .flag(rankings_df, rank_key, "is_wanted")
        .filter("is_wanted")
    )
    product_lookup = Lookup.compute(
        used_ranks_df, rank_key, ["product_number"], unique=True
    )
    recommendations_df = join_lookups(gaps_df, (rank_key, product_lookup)).filter(
        "product_number IS NOT NULL"
    )
    return recommendations_df.select("customer_id", "pick_rank", "product_number")
