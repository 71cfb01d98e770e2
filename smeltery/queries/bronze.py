"""Load the source CSV files into bronze. Rejects are counted, but no reject limit is enforced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smeltery.loads import bronze
from smeltery.loads.audit import AuditLog
from smeltery.queries.inputs import restore_source_files, create_temp_warehouse
from smeltery.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    FEEDS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Feed,
)
from smeltery.sources.warehouse import Warehouse


def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all six feeds and return their loaded and rejected row counts.

    Returns one row per feed from the audit log. ``over_default_limit`` flags feeds that would fail
    a regular load by exceeding the default reject limit.
    """
    return (
        AuditLog(_load_bronze_feeds(spark, data_dir, *FEEDS))
        .status("bronze")
        .selectExpr(
            "table_name",
            "load_order",
            "file_count",
            "rows_read AS data_lines",
            "rows_written AS rows_loaded",
            "rows_rejected",
            f"rows_rejected > {bronze.DEFAULT_REJECT_LIMIT} AS over_default_limit",
        )
    )


def bronze_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rejected line with its source file and rejection reason.

    Lines are never truncated, so that the source system can correct and resend them.
    """
    return bronze.read_rejected_lines(_load_bronze_feeds(spark, data_dir, *FEEDS))


def bronze_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the CRM customer records, typed but not cleansed."""
    return _load_bronze_feeds(spark, data_dir, CUSTOMERS).read(CUSTOMERS.bronze)


def bronze_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the CRM product versions, typed but not cleansed."""
    return _load_bronze_feeds(spark, data_dir, PRODUCTS).read(PRODUCTS.bronze)


def bronze_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the CRM order lines, typed but not cleansed."""
    return _load_bronze_feeds(spark, data_dir, SALES).read(SALES.bronze)


def bronze_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the ERP birth dates and genders, typed but not cleansed."""
    return _load_bronze_feeds(spark, data_dir, DEMOGRAPHICS).read(DEMOGRAPHICS.bronze)


def bronze_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the ERP customer countries, typed but not cleansed."""
    return _load_bronze_feeds(spark, data_dir, LOCATIONS).read(LOCATIONS.bronze)


def bronze_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the ERP product categories, typed but not cleansed."""
    return _load_bronze_feeds(spark, data_dir, CATEGORIES).read(CATEGORIES.bronze)


def _load_bronze_feeds(spark: SparkSession, data_dir: str, *feeds: Feed) -> Warehouse:
    warehouse = create_temp_warehouse(spark)
    source_dir = restore_source_files(spark, data_dir, *feeds)
    bronze.load_bronze(warehouse, source_dir, feeds, reject_limit=None, missing_ok=True)
    return warehouse
