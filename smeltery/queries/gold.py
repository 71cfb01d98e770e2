"""Jobs that publish the gold-layer star schema."""

from __future__ import annotations

from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.loads import erasure, gate
from smeltery.loads.gold import publish_star, publish_views
from smeltery.loads.lasting_star import publish_single_valued_star
from smeltery.loads.refresh import full_refresh
from smeltery.loads.silver import load_silver
from smeltery.plans import star
from smeltery.plans.marts import flat_sales
from smeltery.queries.inputs import (
    DELIVERED_AT,
    EXTRACTED_AT,
    restore_source_files,
    new_warehouse_target,
    create_temp_warehouse,
    build_silver_layer,
)
from smeltery.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES, FEEDS
from smeltery.session import in_parallel, with_hash_joins
from smeltery.sources.layers import read_extract

SALES_BY_LINE_AND_MARITAL_STATUS = """
    SELECT product_line, maintenance, marital_status,
           count(*) AS line_count,
           sum(sales_amount) AS total_amount,
           sum(quantity) AS total_quantity
    FROM fact_sales
    LEFT JOIN dim_products USING (product_key)
    LEFT JOIN dim_customers USING (customer_key)
    GROUP BY product_line, maintenance, marital_status
"""


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension: CRM customers with ERP birth date, gender and country.

    Surrogate keys run 1..N in customer id order. A customer with two ERP records gets two rows,
    and a customer with no ERP match gets nulls.
    """
    dim_df = star.dim_customers(build_silver_layer(spark, data_dir))
    return create_temp_warehouse(spark).replace(DIM_CUSTOMERS, dim_df)


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension: current product versions with their ERP category.

    Surrogate keys run 1..N, ordered by start date and product number. Historical versions remain
    in silver.
    """
    dim_df = star.dim_products(build_silver_layer(spark, data_dir))
    return create_temp_warehouse(spark).replace(DIM_PRODUCTS, dim_df)


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales fact table with the dimensions it references, and return the fact table.

    One row per order line and combination of matching dimension rows. Lines with an unmatched
    product or customer are kept with a null foreign key, so they still count toward totals.
    """
    warehouse = create_temp_warehouse(spark)
    publish_star(warehouse, build_silver_layer(spark, data_dir))
    return warehouse.read(FACT_SALES)


def single_valued_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a star schema with deduplicated dimensions and return its denormalized facts.

    There is exactly one row per order line, with all attributes, so totals match silver.
    """
    warehouse = create_temp_warehouse(spark, in_catalog=True)
    load_silver(warehouse, EXTRACTED_AT, read_extract(spark, data_dir))
    publish_single_valued_star(warehouse)
    return flat_sales(star.StoredStar(warehouse))


def gate_gold_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid order lines, then publish the star schema if it passes the quality gate.

    Returns one row per month and outcome, covering every order line. If the release is rejected,
    no row reports released facts.
    """
    warehouse = create_temp_warehouse(spark, in_catalog=True)
    load_silver(warehouse, EXTRACTED_AT, read_extract(spark, data_dir))
    with suppress(gate.ReleaseRefusedError):
        gate.release_checked_star(warehouse)
    return warehouse.read(gate.GATE_OUTCOMES)


def erase_dormant_customers(
    spark: SparkSession, data_dir: str, cutoff: date = date(2022, 1, 1)
) -> DataFrame:
    """Load all three layers, then erase the names and birth dates of dormant customers.

    Returns one row per customer, with the personal data remaining in the dimension. The source
    extract is not modified.
    """
    warehouse = create_temp_warehouse(spark)
    extract = read_extract(spark, data_dir)
    in_parallel(
        spark,
        [partial(warehouse.replace, feed.bronze, extract[feed]) for feed in FEEDS],
    )
    load_silver(warehouse, EXTRACTED_AT)
    publish_star(warehouse)
    erasure.erase_dormant_customers(warehouse, cutoff)
    pii_aggs = [
        F.max(name).alias(name) for name in ("first_name", "last_name", "birthdate")
    ]
    remaining_pii_df = (
        warehouse.read(DIM_CUSTOMERS).groupBy("customer_id").agg(*pii_aggs)
    )
    activity_df = erasure.customer_activity(warehouse, cutoff).withColumnRenamed(
        "dormant", "erased"
    )
    return activity_df.join(remaining_pii_df, "customer_id", "left")


def publish_gold_views(
    spark: SparkSession, data_dir: str, query: str = SALES_BY_LINE_AND_MARITAL_STATUS
) -> DataFrame:
    """Load the silver tables, publish the star schema as views over them and run a SQL query.

    The views are not materialized, so they reflect every silver reload. The default query
    aggregates sales by product line, maintenance flag and marital status. The result is bound to a
    cloned session that uses hash joins to avoid sorting the order lines.
    """
    warehouse = create_temp_warehouse(spark, in_catalog=True)
    load_silver(warehouse, EXTRACTED_AT, read_extract(spark, data_dir))
    publish_views(warehouse)
    return warehouse.catalog.sql(query, with_hash_joins(spark))


def warehouse_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full warehouse refresh from the source CSV files and return the sales summary.

    The summary has one row per month, country and category. Both data quality reports are written
    alongside it. The extract is not used.
    """
    warehouse_root, prefix = new_warehouse_target(spark)
    reports = full_refresh(
        spark,
        restore_source_files(spark, data_dir, *FEEDS),
        warehouse_root,
        DELIVERED_AT,
        catalog_prefix=prefix,
        reject_limit=None,
        missing_ok=True,
    )
    return reports["sales_summary"]
