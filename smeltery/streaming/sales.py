"""Streaming jobs for order lines: ingestion, facts, daily aggregates and quality monitoring."""

from __future__ import annotations

from contextvars import Context
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit, localtimestamp
from pyspark.sql.streaming import StreamingQuery

from smeltery.operators import checks
from smeltery.operators.history import current_versions
from smeltery.operators.joins import KeySet, Lookup, join_lookups
from smeltery.operators.reshape import select_and_rename, add_label_columns
from smeltery.plans.quality import check_sales_date_order
from smeltery.plans.silver import SALES_MEASURES, clean_sales
from smeltery.plans.star import DIMENSIONS, SALES_COLUMN_MAP
from smeltery.schemas import CUSTOMERS, FACT_SALES, LOAD_TIME, PRODUCTS, SALES, Table
from smeltery.session import in_parallel, materialize
from smeltery.sources.feeds import (
    accepted_rows,
    line_settings,
    parse_lines,
    rejected_rows,
    stream_lines,
    restore_long_file_names,
)
from smeltery.sources.layers import Layer
from smeltery.sources.releases import StagedChange, Release
from smeltery.sources.warehouse import Warehouse
from smeltery.streaming.inbox import FILES_PER_BATCH
from smeltery.streaming.sink import start_stream, state_settings

DAILY_CATEGORY_SALES = Table(
    "gold",
    "daily_category_sales",
    "order_date date, category string, line_count bigint, total_amount bigint, "
    "total_quantity bigint",
)
SALES_MONITOR = Table(
    "gold",
    "sales_monitor",
    "check_name string, lines_seen bigint, violations bigint, passed boolean",
)


def ingest_sales_files(
    warehouse: Warehouse,
    source_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Validate and cleanse sales CSV files as they land, and append them to the silver table.

    Raw rows are appended to bronze in the same release, so silver can be rebuilt without data loss.
    The bronze write is skipped only if the warehouse already has silver sales but no bronze table.
    """
    spark = warehouse.spark

    def stage_batch(batch_df: DataFrame, release: Release) -> list[StagedChange]:
        parsed_df = materialize(
            restore_long_file_names(parse_lines(batch_df, SALES), source_dir), spark
        )
        raw_df = accepted_rows(parsed_df, SALES)
        appends = {
            SALES.bronze: raw_df,
            SALES.silver: clean_sales(raw_df).withColumn(LOAD_TIME, localtimestamp()),
            SALES.delivery_quarantine: add_label_columns(
                rejected_rows(parsed_df, SALES), delivery=source_dir
            ),
        }
        writes = [
            partial(warehouse.stage_addition, table, df, release)
            for table, df in appends.items()
            if table in release
        ]
        return in_parallel(spark, writes)

    sales_tables = (
        [] if SALES.silver in warehouse.release() else [SALES.bronze, SALES.silver]
    )
    warehouse.define(*sales_tables, SALES.delivery_quarantine)
    stream_df = stream_lines(spark, source_dir, SALES, files_per_batch)
    return start_stream(
        stream_df,
        warehouse,
        "sales_files",
        stage_batch,
        interval,
        settings=line_settings(spark),
    )


def append_facts(
    warehouse: Warehouse, raw_sales: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append incoming order lines to the fact table, with surrogate keys from stored dimensions.

    Each task sorts its fact rows. Await a large backfill inside ``small_splits`` to avoid spills.
    """
    key_cache = _SurrogateKeyCache(warehouse)

    def stage_batch(batch_df: DataFrame, release: Release) -> list[StagedChange]:
        facts_df = join_lookups(batch_df, *key_cache.lookups(release), repetitive=True)
        return [warehouse.stage_addition(FACT_SALES, facts_df, release)]

    warehouse.define(FACT_SALES)
    stream_df = select_and_rename(clean_sales(raw_sales), SALES_COLUMN_MAP)
    return start_stream(stream_df, warehouse, "facts", stage_batch, interval)


def maintain_daily_sales(
    warehouse: Warehouse,
    raw_sales: DataFrame,
    products: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``DAILY_CATEGORY_SALES``, counting late lines under their order date.

    ``products`` is the product dimension. The summary table itself holds the aggregation state.
    """
    category_lookup = Lookup.compute(products, "product_number", ["category"])

    def stage_batch(batch_df: DataFrame, release: Release) -> list[StagedChange]:
        increments_df = join_lookups(
            batch_df, ("sls_prd_key", category_lookup)
        ).selectExpr(
            "sls_order_dt AS order_date",
            "category",
            "1L AS line_count",
            "sls_sales AS total_amount",
            "sls_quantity AS total_quantity",
        )
        group_keys = ["order_date", "category"]
        totals_df = _merge_increments(
            warehouse, release, DAILY_CATEGORY_SALES, increments_df, group_keys
        )
        return [warehouse.stage(DAILY_CATEGORY_SALES, totals_df).derived_from(release)]

    warehouse.define(DAILY_CATEGORY_SALES)
    required_columns = ["sls_prd_key", "sls_order_dt", "sls_sales", "sls_quantity"]
    stream_df = clean_sales(raw_sales).select(*required_columns)
    return start_stream(stream_df, warehouse, "daily_sales", stage_batch, interval)


def monitor_sales(
    warehouse: Warehouse,
    raw_sales: DataFrame,
    master_data: Layer,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain running counts of invalid, unmatched and duplicate lines in ``SALES_MONITOR``.

    Foreign keys are checked against the silver tables in ``master_data``. The state store retains
    every distinct raw line, so duplicates are detected no matter how far apart they arrive.
    """
    current_products = current_versions(master_data[PRODUCTS], "prd_end_dt")
    customer_keys, product_keys = in_parallel(
        warehouse.spark,
        [
            partial(KeySet, master_data[CUSTOMERS], "cst_id"),
            partial(KeySet, current_products, "prd_key"),
        ],
    )

    def stage_batch(batch_df: DataFrame, release: Release) -> list[StagedChange]:
        batch_df.persist()
        try:
            flagged_df = product_keys.flag(batch_df, "sls_prd_key", "known_product")
            violations_df = _count_violations(
                customer_keys.flag(flagged_df, "sls_cust_id", "known_customer")
            )
            totals_df = _merge_increments(
                warehouse, release, SALES_MONITOR, violations_df, ["check_name"]
            )
            report_df = totals_df.selectExpr("*", "violations = 0 AS passed")
            return [warehouse.stage(SALES_MONITOR, report_df).derived_from(release)]
        finally:
            batch_df.unpersist()

    warehouse.define(SALES_MONITOR)
    cleansed_df = clean_sales(raw_sales)
    check_results_df = cleansed_df.select(
        "sls_cust_id",
        "sls_prd_key",
        check_sales_date_order(cleansed_df).offends.alias("is_misdated"),
        checks.check_measures(cleansed_df, SALES_MEASURES).offends.alias(
            "is_inconsistent"
        ),
        lit(True).alias("is_line"),
    )
    stream_df = check_results_df.unionByName(
        _first_occurrence_markers(raw_sales), allowMissingColumns=True
    )
    settings = state_settings(state_partitions)
    return start_stream(
        stream_df, warehouse, "sales_monitor", stage_batch, interval, settings
    )


class _SurrogateKeyCache:
    """Cache of surrogate key lookups, refreshed only when a stored dimension changes."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._prepared_from = None
        self._lookups: list[Lookup] = []

    def lookups(self, release: Release) -> list[tuple[str, Lookup]]:
        snapshots = [release.contents(dim.table) for dim in DIMENSIONS]
        if snapshots != self._prepared_from:
            read = partial(self._warehouse.read, release=release)
            tasks = [
                partial(Lookup.scan, read(dim.table), dim.business_key, [dim.key])
                for dim in DIMENSIONS
            ]
            # The lookups outlive the micro-batch, so build them outside its scratch scope.
            self._lookups = Context().run(in_parallel, self._warehouse.spark, tasks)
            self._prepared_from = snapshots
        return [
            (dim.line_key, lookup) for dim, lookup in zip(DIMENSIONS, self._lookups)
        ]


def _first_occurrence_markers(raw_sales: DataFrame) -> DataFrame:
    """Emit one marker row for each distinct line not seen in an earlier micro-batch.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a heavily
    duplicated line doesn't overload one task. In a stream, ``current_timestamp`` identifies the
    micro-batch.
    """
    return (
        raw_sales.withColumn("batch_time", current_timestamp())
        .groupBy(*raw_sales.columns)
        .agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
        .filter("is_new")
        .selectExpr("false AS is_line")
    )


def _count_violations(batch_df: DataFrame) -> DataFrame:
    """Count violations per check from the order lines and marker rows of one micro-batch."""
    violation_exprs = {
        "sales_dates": "count_if(is_misdated)",
        "sales_measures": "count_if(is_inconsistent)",
        "unknown_customer": "count_if(is_line) - count_if(known_customer)",
        "unknown_product": "count_if(is_line) - count_if(known_product)",
        "repeated_line": "count_if(is_line) - count_if(NOT is_line)",
    }
    counts_df = batch_df.selectExpr(
        "count_if(is_line) AS lines_seen",
        *(f"{expr} AS {name}" for name, expr in violation_exprs.items()),
    )
    return counts_df.unpivot(
        "lines_seen", list(violation_exprs), "check_name", "violations"
    )


def _merge_increments(
    warehouse: Warehouse,
    release: Release,
    table: Table,
    increments_df: DataFrame,
    group_keys: list[str],
) -> DataFrame:
    """Add the measures of one micro-batch to a summary table's running totals."""
    measures = [name for name in increments_df.columns if name not in group_keys]
    combined_df = increments_df.unionByName(
        warehouse.read(table, release).select(*group_keys, *measures)
    )
    return combined_df.groupBy(*group_keys).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
