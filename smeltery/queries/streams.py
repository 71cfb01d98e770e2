"""Jobs that run each stream over a data directory in micro-batches and return its output table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from smeltery.plans.star import DIMENSIONS, Dimension, product_rows
from smeltery.queries.inputs import (
    restore_source_files,
    create_temp_warehouse,
    build_silver_layer,
)
from smeltery.schemas import CUSTOMERS, FACT_SALES, LOAD_TIME, SALES, Feed
from smeltery.session import in_parallel, scratch_path, small_splits
from smeltery.sources.feeds import read_feed
from smeltery.sources.layers import read_extract
from smeltery.streaming import customers, sales
from smeltery.streaming.inbox import batch_size, replay_as_stream

_NUM_BATCHES = 3
_ROWS_PER_STATE_PARTITION = 10_000_000
# Each monitor task holds all distinct lines of its partition of a micro-batch in hash tables.
_MONITORED_LINES_PER_CORE = 1_000_000


def stream_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the source CSV files in micro-batches and return the silver sales table.

    Each file is processed exactly once, and its invalid lines are quarantined in the same batch.
    """
    warehouse = create_temp_warehouse(spark)
    source_dir = restore_source_files(spark, data_dir, SALES)
    files = read_feed(spark, source_dir, SALES, missing_ok=True).inputFiles()
    files_per_batch = batch_size(len(files), _NUM_BATCHES)
    sales.ingest_sales_files(warehouse, source_dir, files_per_batch).awaitTermination()
    return warehouse.read(SALES.silver).drop(LOAD_TIME)


def stream_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table by joining streamed order lines to static dimension tables.

    The result is identical to the batch fact table, since the dimensions and their keys are fixed.
    """
    warehouse = create_temp_warehouse(spark)
    silver = build_silver_layer(spark, data_dir)

    def write_dimension(dimension: Dimension) -> DataFrame:
        return warehouse.replace(dimension.table, dimension.with_keys(silver))

    write_tasks = [partial(write_dimension, dimension) for dimension in DIMENSIONS]
    stream_df = in_parallel(
        spark, [partial(_replay_feed, spark, data_dir, SALES), *write_tasks]
    )[0]
    with small_splits(spark):
        sales.append_facts(warehouse, stream_df).awaitTermination()
    return warehouse.read(FACT_SALES)


def stream_latest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CRM records and return the latest record for each customer.

    A late-arriving older record never overwrites a newer one. ``records_seen`` counts all records.
    """
    warehouse = create_temp_warehouse(spark)
    stream_df = _replay_feed(spark, data_dir, CUSTOMERS)
    partitions = _state_partitions(spark, data_dir, CUSTOMERS)
    query = customers.maintain_latest_customers(
        warehouse, stream_df, state_partitions=partitions
    )
    query.awaitTermination()
    return warehouse.read(customers.LATEST_CUSTOMERS)


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all order lines and return the final sales totals per day and category.

    Lines are aggregated by order date however late they arrive, so late data updates past days.
    """
    warehouse = create_temp_warehouse(spark)
    stream_df = _replay_feed(spark, data_dir, SALES)
    products_df = product_rows(build_silver_layer(spark, data_dir))
    sales.maintain_daily_sales(warehouse, stream_df, products_df).awaitTermination()
    return warehouse.read(sales.DAILY_CATEGORY_SALES)


def stream_sales_quality(
    spark: SparkSession, data_dir: str, lines_per_core: int = _MONITORED_LINES_PER_CORE
) -> DataFrame:
    """Stream all order lines through the quality monitor and return its final violation counts.

    One row per check: dates, measures, unknown customers, unknown products and duplicates.
    """
    warehouse = create_temp_warehouse(spark)
    stream_df = _replay_feed(spark, data_dir, SALES, lines_per_core)
    silver = build_silver_layer(spark, data_dir)
    partitions = _state_partitions(spark, data_dir, SALES)
    sales.monitor_sales(
        warehouse, stream_df, silver, state_partitions=partitions
    ).awaitTermination()
    return warehouse.read(sales.SALES_MONITOR)


def _replay_feed(
    spark: SparkSession, data_dir: str, feed: Feed, rows_per_core: int | None = None
) -> DataFrame:
    df = read_extract(spark, data_dir)[feed]
    return replay_as_stream(
        df, scratch_path(spark, "inbox"), feed, _NUM_BATCHES, rows_per_core
    )


def _state_partitions(spark: SparkSession, data_dir: str, feed: Feed) -> int:
    """Return a partition count large enough to use every core and hold state for all feed rows."""
    row_count = read_extract(spark, data_dir)[feed].count()
    return max(
        spark.sparkContext.defaultParallelism, row_count // _ROWS_PER_STATE_PARTITION
    )
