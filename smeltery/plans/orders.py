"""Order analyses: summaries, backlog, margins, price and volume effects, and market baskets."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from smeltery.functions.text import match_key
from smeltery.operators.baskets import frequent_pairs
from smeltery.operators.history import join_version_as_of
from smeltery.operators.itemsets import frequent_itemsets
from smeltery.operators.ordering import add_running_totals
from smeltery.operators.reshape import select_and_rename
from smeltery.plans.star import Star
from smeltery.session import materialize


def order_summary(sales: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Aggregate to one row per order. An order is late if any line shipped after its due date."""
    orders = sales.filter("sls_ord_num IS NOT NULL").groupBy(
        expr("sls_ord_num AS order_number")
    )
    return orders.agg(
        expr("min(sls_cust_id) AS customer_id"),
        expr("min(sls_order_dt) AS order_date"),
        expr("max(sls_ship_dt) AS shipping_date"),
        expr("min(sls_due_dt) AS due_date"),
        expr("count(*) AS line_count"),
        expr("sum(sls_sales) AS total_amount"),
        expr("sum(sls_quantity) AS total_quantity"),
        expr("bool_or(sls_ship_dt > sls_due_dt) AS shipped_late"),
        *extra_aggregates,
    )


def order_backlog(sales: DataFrame) -> DataFrame:
    """Compute the unshipped line count and amount at the end of each day with activity.

    A line opens on its order date and closes on its shipping date, so it produces two events
    regardless of lead time. Lines missing either date or shipped before ordering are excluded.
    """
    events = sales.filter("sls_ship_dt >= sls_order_dt").selectExpr(
        "stack(2, sls_order_dt, 1L, sls_ship_dt, -1L) AS (day, step)", "sls_sales"
    )
    daily_changes = events.groupBy("day").agg(
        expr("count_if(step > 0) AS ordered_lines"),
        expr("count_if(step < 0) AS shipped_lines"),
        expr("sum(step) AS net_lines"),
        expr("sum(step * sls_sales) AS net_amount"),
    )
    backlog = materialize(daily_changes).withColumn(
        "position", expr("datediff(day, DATE '1000-01-01')")
    )
    backlog = add_running_totals(
        backlog, "position", open_lines="net_lines", open_amount="net_amount"
    )
    return backlog.select(
        "day", "ordered_lines", "shipped_lines", "open_lines", "open_amount"
    )


def margin_at_historical_cost(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute gross margin by year and product line, using the cost as of each order date.

    Silver history has no gaps and its last version is open-ended. After excluding versions that
    never took effect, the valid version is therefore the latest to start on or before that date.
    """
    daily_sales = sales.groupBy(
        match_key("sls_prd_key").alias("product"), expr("sls_order_dt AS day")
    )
    daily_sales = daily_sales.agg(
        expr("count(*) AS lines"),
        expr("sum(sls_sales) FILTER (WHERE sls_quantity IS NOT NULL) AS amount"),
        expr("sum(sls_quantity) FILTER (WHERE sls_sales IS NOT NULL) AS units"),
    )
    versions = products.filter(
        "prd_end_dt IS NULL OR prd_end_dt >= prd_start_dt"
    ).select(
        match_key("prd_key").alias("product"),
        expr("prd_start_dt AS day"),
        "prd_id",
        "prd_cost",
        "prd_line",
    )
    return (
        join_version_as_of(daily_sales, versions, "product", "day")
        .groupBy(expr("year(day) AS order_year"), expr("prd_line AS product_line"))
        .agg(
            expr("sum(lines) AS line_count"),
            expr("sum(amount) FILTER (WHERE prd_cost IS NOT NULL) AS total_amount"),
            expr("sum(units * prd_cost) AS total_cost"),
        )
        .withColumn("margin", expr("total_amount - total_cost"))
    )


def price_volume_bridge(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Split each category's year-over-year change into price, volume, and new or lost products.

    Both indices cover products sold in both years and are linked by current-year units at
    prior-year prices. Years are compared only if both have sales. ``products`` must have one row
    per product number.
    """
    yearly_sales = materialize(
        sales.filter("sls_order_dt IS NOT NULL AND sls_sales > 0 AND sls_quantity > 0")
        .groupBy(
            match_key("sls_prd_key").alias("product"),
            expr("year(sls_order_dt) AS year"),
        )
        .agg(
            expr("struct(sum(sls_sales) AS amount, sum(sls_quantity) AS units) AS sold")
        )
        .join(
            products.select(match_key("product_number").alias("product"), "category"),
            "product",
        )
    )
    years = {year for (year,) in yearly_sales.select("year").distinct().collect()}
    periods_expr = (
        "stack(2, year, sold, NULL, year + 1, NULL, sold) AS (order_year, now, prior)"
    )
    amount_at_prior_prices = "sum(now.units * (prior.amount / prior.units))"
    return (
        yearly_sales.selectExpr("product", "category", periods_expr)
        .filter(col("order_year").isin([year for year in years if year - 1 in years]))
        .groupBy("order_year", "category", "product")
        .agg(expr("max(now) AS now"), expr("max(prior) AS prior"))
        .groupBy("order_year", "category")
        .agg(
            expr("zeroifnull(sum(prior.amount)) AS prior_amount"),
            expr("zeroifnull(sum(now.amount)) AS total_amount"),
            expr("sum(if(prior IS NULL, now.amount, 0)) AS new_amount"),
            expr("sum(if(now IS NULL, prior.amount, 0)) AS lost_amount"),
            expr(
                f"{amount_at_prior_prices} / sum(if(now IS NULL, NULL, prior.amount)) AS volume_index"
            ),
            expr(
                f"sum(if(prior IS NULL, NULL, now.amount)) / {amount_at_prior_prices} AS price_index"
            ),
        )
    )


def product_pairs(sales: DataFrame, min_orders: int = 3) -> DataFrame:
    """Find products often ordered together. Lift is observed over expected co-occurrence."""
    basket_items = sales.select(
        expr("sls_ord_num AS basket"), match_key("sls_prd_key").alias("item")
    )
    column_map = {
        "item_a": "product_a",
        "item_b": "product_b",
        "pair_baskets": "pair_orders",
        "baskets_a": "orders_a",
        "baskets_b": "orders_b",
        "lift": "lift",
    }
    return select_and_rename(frequent_pairs(basket_items, min_orders), column_map)


def frequent_subcategory_sets(
    star: Star, min_orders: int = 10, min_support: Fraction = Fraction("0.002")
) -> DataFrame:
    """Find subcategory itemsets of any size that are frequently ordered together."""
    basket_items = star.tallied_sales("order_number", "category_id").select(
        expr("order_number AS basket"), match_key("category_id").alias("item")
    )
    return frequent_itemsets(basket_items, min_orders, min_support).selectExpr(
        "array_join(items, '|') AS item_set",
        "size(items) AS set_size",
        "baskets AS order_count",
        "support",
    )
