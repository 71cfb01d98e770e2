"""Approximate dashboard metrics that shuffle compact sketches instead of every value."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, grouping_id, inline, percentile_approx

from smeltery.functions.dates import month_start
from smeltery.functions.sketches import distinct_sketch
from smeltery.functions.text import match_key
from smeltery.operators.profiles import estimate_column_cardinality
from smeltery.operators.reshape import add_label_columns, repeat_rows, union_all
from smeltery.plans.orders import order_summary
from smeltery.plans.star import CUSTOMER, Star
from smeltery.schemas import FEEDS
from smeltery.sources.layers import Layer

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# With this many counters, the error in a key's frequency is well under 0.1% of all lines.
_TRACKED_KEYS = 10_000


def distinct_kpis(star: Star) -> DataFrame:
    """Estimate distinct orders and customers by month and country, with subtotals.

    ``rollup_level`` is a bitmask: 2 if month is rolled up, plus 1 if country is. Subtotals merge
    the sketches from the finest grain, so the facts are scanned once.
    """
    sales = star.tallied_sales(
        "order_date",
        "country",
        "order_number",
        "facts",
        CUSTOMER.group,
        CUSTOMER.group_size,
    )
    # Sketches don't support weights, so hash each of a customer's dimension rows to its own value.
    customer_hash_expr = (
        "nvl2(customer_group, xxhash64(customer_group, country, copy), NULL)"
    )
    sketches = (
        repeat_rows(sales.fillna(1, [CUSTOMER.group_size]), CUSTOMER.group_size, "copy")
        .withColumn("customer", expr(customer_hash_expr))
        .groupBy(month_start("order_date").alias("order_month"), "country")
        .agg(
            expr("sum(if(copy = 0, facts, 0)) AS lines"),
            distinct_sketch("order_number").alias("orders"),
            distinct_sketch("customer").alias("customers"),
        )
    )
    cube = sketches.cube("order_month", "country").agg(
        grouping_id().cast("int").alias("rollup_level"),
        expr("sum(lines) AS line_count"),
        expr("hll_sketch_estimate(hll_union_agg(orders)) AS approx_orders"),
        expr("hll_sketch_estimate(hll_union_agg(customers)) AS approx_customers"),
    )
    return cube.selectExpr("rollup_level", "* EXCEPT (rollup_level)")


def order_value_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value for each month."""
    quantiles = percentile_approx("total_amount", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        order_summary(sales)
        .filter("total_amount IS NOT NULL")
        .groupBy(month_start("order_date").alias("order_month"))
        .agg(expr("count(*) AS order_count"), quantiles.alias("at"))
        .selectExpr(
            "order_month", "order_count", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
        )
    )


def raw_column_cardinality(bronze: Layer) -> DataFrame:
    """Estimate the cardinality of every raw column, to help distinguish keys from codes."""
    return union_all(
        add_label_columns(
            estimate_column_cardinality(bronze[feed]), table_name=feed.name
        )
        for feed in FEEDS
    )


def heavy_keys(sales: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Find customers and products estimated to account for at least ``min_share`` of all lines.

    Uses one scan. The default lists every key with at least 1% of the lines and none below 0.5%.
    """
    keys = {"customer": col("sls_cust_id"), "product": match_key("sls_prd_key")}
    k = math.ceil(1 / min_share) + 1
    top_k_exprs = [
        f"""transform(approx_top_k({kind}, {k}, {max(_TRACKED_KEYS, k)}), top -> struct(
            '{kind}' AS key_kind, string(top.item) AS key_value, top.count AS approx_lines))"""
        for kind in keys
    ]
    return (
        sales.withColumns(keys)
        .agg(
            expr(f"concat({', '.join(top_k_exprs)}) AS tops"),
            expr("count(*) AS total_lines"),
        )
        .select(inline("tops"), "total_lines")
        .filter(f"key_value IS NOT NULL AND approx_lines >= total_lines * {min_share}")
    )
