"""Jobs that load the extract into the silver layer."""

from __future__ import annotations

from datetime import timedelta

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from smeltery.loads import silver
from smeltery.loads.audit import LOADED, AuditLog
from smeltery.operators.reshape import add_label_columns, union_all
from smeltery.queries.inputs import EXTRACTED_AT, create_temp_warehouse
from smeltery.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    FEEDS,
    LOAD_TIME,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Feed,
)
from smeltery.sources.layers import read_extract, read_silver_layer
from smeltery.sources.warehouse import Warehouse


def load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all six silver tables and return their audit records.

    One row per table, with the number of rows read and written and the load timestamp. Only the
    customer load drops rows.
    """
    return (
        AuditLog(_load_silver_feeds(spark, data_dir, *FEEDS))
        .status("silver")
        .select(
            "table_name",
            "load_order",
            "rows_read",
            "rows_written",
            "load_time",
            "status",
        )
    )


def load_silver_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a load failure and report what readers see at the failure and after recovery.

    Starting from the previous day's load, a load with strict date validation fails on the first
    invalid sales date. It is then resumed with strict validation disabled.
    """
    warehouse = create_temp_warehouse(spark)
    bronze = read_extract(spark, data_dir)
    silver.load_silver(warehouse, EXTRACTED_AT - timedelta(days=1), bronze)
    try:
        silver.load_silver(warehouse, EXTRACTED_AT, bronze, strict_dates=True)
    except PySparkException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
    failure_status_df = AuditLog(warehouse).status("silver")
    failure_summary_df = _summarize_visible_tables(
        warehouse, "rows_at_stop", "load_time_at_stop"
    )
    silver.load_silver(warehouse, EXTRACTED_AT, bronze, resume=True)
    final_summary_df = _summarize_visible_tables(
        warehouse, "final_rows", "final_load_time"
    )
    return (
        failure_status_df.join(failure_summary_df, "table_name", "left")
        .join(final_summary_df, "table_name", "left")
        .selectExpr(
            "table_name",
            "status AS status_at_stop",
            "zeroifnull(rows_at_stop) AS rows_at_stop",
            "load_time_at_stop",
            f"status != '{LOADED}' AS resumed",
            "zeroifnull(final_rows) AS final_rows",
            "final_load_time",
        )
    )


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest record for each customer, with names trimmed and codes mapped to labels.

    The CRM appends a record whenever a customer changes, but reports need only one per id.
    """
    return _load_silver_feeds(spark, data_dir, CUSTOMERS).read(CUSTOMERS.silver)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load product versions with split composite keys, product line labels and derived end dates.

    The source's end dates are unreliable, so each version ends the day before the next one starts.
    """
    return _load_silver_feeds(spark, data_dir, PRODUCTS).read(PRODUCTS.silver)


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load order lines with parsed dates and repaired amounts and prices.

    No rows are dropped. Unparseable dates become null, and values that cannot be repaired are left
    for the data quality checks to report.
    """
    return _load_silver_feeds(spark, data_dir, SALES).read(SALES.silver)


def silver_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load demographics, stripping id prefixes, nulling future birth dates and normalizing gender.

    Without its prefix, the id matches the CRM customer number. Duplicate ids are kept.
    """
    return _load_silver_feeds(spark, data_dir, DEMOGRAPHICS).read(DEMOGRAPHICS.silver)


def silver_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load locations, removing dashes from ids and standardizing country names.

    Without its dashes, the id matches the CRM customer number. Duplicate ids are kept.
    """
    return _load_silver_feeds(spark, data_dir, LOCATIONS).read(LOCATIONS.silver)


def silver_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ERP product categories unchanged, adding the load timestamp."""
    return _load_silver_feeds(spark, data_dir, CATEGORIES).read(CATEGORIES.silver)


def _load_silver_feeds(spark: SparkSession, data_dir: str, *feeds: Feed) -> Warehouse:
    warehouse = create_temp_warehouse(spark)
    silver.load_silver(warehouse, EXTRACTED_AT, read_extract(spark, data_dir), feeds)
    return warehouse


def _summarize_visible_tables(
    warehouse: Warehouse, count_col: str, time_col: str
) -> DataFrame:
    """Return the currently visible row count and load timestamp of each non-empty silver table."""
    layer = read_silver_layer(warehouse)
    load_times_df = union_all(
        add_label_columns(layer[feed].select(LOAD_TIME), table_name=feed.name)
        for feed in FEEDS
    )
    return load_times_df.groupBy("table_name").agg(
        count("*").alias(count_col), F.max(LOAD_TIME).alias(time_col)
    )
