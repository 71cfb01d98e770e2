"""Approximate aggregations computed with sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smeltery.plans import estimates
from smeltery.queries.inputs import build_silver_layer, build_derived_star
from smeltery.schemas import SALES
from smeltery.sources.layers import read_extract


def approx_distinct_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order and customer counts by month and country, with all subtotals.

    Line counts are exact. The estimates are typically within 1% and avoid shuffling the ids.
    """
    return estimates.distinct_kpis(build_derived_star(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per month.

    Each is an actual order value, with a rank error of at most 0.01% of the month's orders.
    """
    return estimates.order_value_quantiles(build_silver_layer(spark, data_dir)[SALES])


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each raw column.

    Comparing the estimate with the exact value count distinguishes keys from categorical columns.
    """
    return estimates.raw_column_cardinality(read_extract(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter customer and product keys in the order lines, such as catch-all accounts.

    Includes every key with at least 1% of the lines, and none with under 0.5%.
    """
    return estimates.heavy_keys(read_extract(spark, data_dir)[SALES])
