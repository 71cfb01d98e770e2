"""Shared job setup: input layers, source files and temporary warehouses."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from smeltery.loads.gold import publish_reports
from smeltery.plans.silver import clean_layer
from smeltery.plans.star import DerivedStar
from smeltery.schemas import Feed
from smeltery.session import scratch_path
from smeltery.sources.archive import read_archive, restore_delivery
from smeltery.sources.layers import Layer, read_extract
from smeltery.sources.warehouse import Warehouse

# Snapshot time of the extract, and completion time of the subsequent file delivery.
EXTRACTED_AT = datetime(2025, 1, 1)
DELIVERED_AT = datetime(2025, 4, 1)


def build_silver_layer(spark: SparkSession, data_dir: str) -> Layer:
    """Build the silver layer from the raw tables in ``data_dir`` without materializing it."""
    return clean_layer(read_extract(spark, data_dir), EXTRACTED_AT)


def build_bronze_and_silver(spark: SparkSession, data_dir: str) -> tuple[Layer, Layer]:
    """Return the bronze (raw) and silver (cleansed) layers for ``data_dir``."""
    bronze = read_extract(spark, data_dir)
    return bronze, clean_layer(bronze, EXTRACTED_AT)


def build_derived_star(spark: SparkSession, data_dir: str) -> DerivedStar:
    """Build the star schema from the tables in ``data_dir`` without materializing it."""
    return DerivedStar(build_silver_layer(spark, data_dir))


def restore_source_files(spark: SparkSession, data_dir: str, *feeds: Feed) -> str:
    """Restore the given feeds' archived CSV files to a temporary directory and return its path."""
    source_dir = scratch_path(spark, "delivery")
    restore_delivery(
        read_archive(spark, f"{data_dir}/feed_lines.parquet"), source_dir, feeds
    )
    return source_dir


def new_warehouse_target(spark: SparkSession) -> tuple[str, str]:
    """Return a unique root directory and catalog prefix for a new warehouse."""
    root = scratch_path(spark, "warehouse")
    return root, f"trial_{root[-12:]}_"


def create_temp_warehouse(spark: SparkSession, in_catalog: bool = False) -> Warehouse:
    """Create an empty warehouse scoped to the lifetime of the Spark application."""
    root, prefix = new_warehouse_target(spark)
    return Warehouse(spark, root, prefix if in_catalog else None)


def save_as_gold_table(name: str, report_df: DataFrame) -> DataFrame:
    """Write a report as a gold table and return the saved table."""
    return publish_reports(
        create_temp_warehouse(report_df.sparkSession), **{name: report_df}
    )[name]
