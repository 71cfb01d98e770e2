"""Reporting and analytics jobs. Frequently read dashboard reports are saved as gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smeltery.loads.gold import publish_reports
from smeltery.plans import customers, marts, orders
from smeltery.plans.star import PRODUCT, customer_rows, dim_products
from smeltery.plans.survivorship import survivors
from smeltery.queries.inputs import (
    EXTRACTED_AT,
    save_as_gold_table,
    create_temp_warehouse,
    build_silver_layer,
    build_derived_star,
)
from smeltery.schemas import CUSTOMERS, PRODUCTS, SALES
from smeltery.sources.layers import read_extract


def flat_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a denormalized sales table with all product and customer attributes.

    One row per fact, for tools and models that cannot join.
    """
    return save_as_gold_table(
        "flat_sales", marts.flat_sales(build_derived_star(spark, data_dir))
    )


def sales_by_country_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by customer country and product category.

    Reports line count, revenue and quantity for each combination. Facts with a missing country or
    category are grouped separately, so totals match the fact table.
    """
    summary_df = marts.sales_summary(
        build_derived_star(spark, data_dir), "country", "category"
    )
    return save_as_gold_table("sales_by_country_category", summary_df)


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top-level KPIs: sales, units, orders, customers and products.

    Returns a single row over all facts, with exact distinct counts and the average order value.
    """
    return marts.sales_kpis(build_derived_star(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales per category, with year-to-date totals and year-over-year growth.

    Growth compares the same calendar month to control for seasonality. Facts with no order date
    are excluded.
    """
    return save_as_gold_table(
        "monthly_sales", marts.monthly_sales(build_derived_star(spark, data_dir))
    )


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the year-over-year sales change into price, volume and product range effects.

    One row per year and category. Products are deduplicated by survivorship rules, so each order
    line counts once.
    """
    silver = build_silver_layer(spark, data_dir)
    return orders.price_volume_bridge(silver[SALES], survivors(silver, PRODUCT))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales cube over year, country and category for drill-down.

    ``rollup_level`` distinguishes subtotal nulls from nulls in the data. Distinct order counts are
    recomputed at each level, because one order can span categories.
    """
    return save_as_gold_table(
        "sales_cube", marts.sales_cube(build_derived_star(spark, data_dir))
    )


def snowflake_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the product dimension as a snowflake schema and rejoin its three tables.

    Category and subcategory get their own tables and surrogate keys. The result has one row per
    product, showing that normalization drops no products.
    """
    snowflake = marts.snowflake_products(
        dim_products(build_silver_layer(spark, data_dir))
    )
    saved_tables = publish_reports(create_temp_warehouse(spark), **snowflake._asdict())
    return (
        marts.ProductSnowflake(**saved_tables)
        .rejoined()
        .select(
            "product_key",
            "product_number",
            "subcategory_key",
            "subcategory",
            "maintenance",
            "category_key",
            "category",
        )
    )


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order, with its value, dates and delivery status.

    An order is late if any of its lines shipped after that line's due date.
    """
    return save_as_gold_table(
        "order_summary",
        orders.order_summary(build_silver_layer(spark, data_dir)[SALES]),
    )


def customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's orders, spend and recency.

    One row per dimension row, with zeros for customers with no purchases. Recency is measured as
    of the extract date.
    """
    report_df = marts.customer_report(build_derived_star(spark, data_dir), EXTRACTED_AT)
    return save_as_gold_table("customer_report", report_df)


def product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all current products by sales, with buyer counts and cumulative share.

    One row per dimension row. The top ranks show how concentrated sales are, and products with no
    sales appear at the bottom.
    """
    return save_as_gold_table(
        "product_report", marts.product_report(build_derived_star(spark, data_dir))
    )


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per country and year.

    Products are ranked by revenue, with ties broken by ascending product key.
    """
    return marts.top_products_by_country(build_derived_star(spark, data_dir))


def sales_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by customer age, gender and marital status.

    Age is computed as of the order date and bucketed into ten-year bands.
    """
    return marts.sales_by_demographics(build_derived_star(spark, data_dir))


def shipping_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize shipping lead times and late shipments by country and month.

    Reports the late shipment rate and the mean and 90th percentile of days to ship. Lines with
    missing or invalid dates are excluded.
    """
    return marts.shipping_performance(build_derived_star(spark, data_dir))


def order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily count and value of unshipped order lines.

    One row per day on which lines were ordered or shipped, with the end-of-day backlog.
    """
    return orders.order_backlog(build_silver_layer(spark, data_dir)[SALES])


def margin_at_historical_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross margin using the product cost in effect on each order date.

    One row per year and product line. The star schema only holds the current cost, which would
    misstate the margins of earlier years.
    """
    silver = build_silver_layer(spark, data_dir)
    return orders.margin_at_historical_cost(silver[SALES], silver[PRODUCTS])


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products that are bought together, with their lift.

    One row per pair that co-occurs in at least three orders. Basket size is not capped.
    """
    return orders.product_pairs(read_extract(spark, data_dir)[SALES])


def frequent_subcategory_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of subcategories for bundling and cross-selling.

    An itemset must appear in at least ten orders and in at least 0.2% of all orders.
    """
    return orders.frequent_subcategory_sets(build_derived_star(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention for monthly first-purchase cohorts.

    One row per cohort and month offset, with the share of the cohort that was active.
    """
    return customers.cohort_retention(build_silver_layer(spark, data_dir)[SALES])


def likely_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate customers in the dimension by fuzzy matching.

    One row per pair of ids with the same birth date and last name, and first names within an edit
    distance of one.
    """
    return customers.likely_duplicates(
        customer_rows(build_silver_layer(spark, data_dir))
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids by shared customer number, so reopened accounts count as one customer.

    One row per id, with its cluster's smallest id and size. Links are followed transitively to any
    depth.
    """
    return customers.identity_clusters(read_extract(spark, data_dir)[CUSTOMERS])


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of CRM customer records, with validity ranges.

    Silver keeps only the latest record. Here a new version starts whenever a name or code changes.
    """
    history_df = customers.customer_history(read_extract(spark, data_dir)[CUSTOMERS])
    return save_as_gold_table("customer_history", history_df)
