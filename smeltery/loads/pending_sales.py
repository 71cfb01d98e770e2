"""Buffering of order lines for late-arriving customer records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from smeltery.loads.delivery import receive
from smeltery.operators.joins import Lookup, join_lookups, find_orphans
from smeltery.operators.reshape import repeat_rows, union_all
from smeltery.plans.silver import clean_customers
from smeltery.schemas import CUSTOMERS, LOAD_TIME, SALES, Table
from smeltery.session import in_parallel, scratch_scope
from smeltery.sources.warehouse import Warehouse

PENDING_SALES = Table("silver", "pending_sales", SALES.silver.ddl)
RELEASED_SALES = Table(
    "silver", "released_sales", f"{SALES.silver.ddl}, customer_number string"
)


def hold_unmatched_sales(
    warehouse: Warehouse, sales_df: DataFrame, customers_df: DataFrame
) -> None:
    """Append order lines whose customer record has not arrived yet to ``PENDING_SALES``.

    Lines that are already pending or released are skipped. Lines have no primary key, so identical
    rows are compared by count and only the extra copies are appended.
    """
    warehouse.define(PENDING_SALES, RELEASED_SALES)
    base = warehouse.release()
    with scratch_scope(warehouse.spark):
        unmatched_df = find_orphans(
            sales_df.filter("sls_cust_id IS NOT NULL"),
            customers_df,
            ("sls_cust_id", "cst_id"),
        )
        existing_dfs = (
            warehouse.read(table, base) for table in (PENDING_SALES, RELEASED_SALES)
        )
        signed_dfs = [(unmatched_df, +1), *((df, -1) for df in existing_dfs)]
        net_counts_df = (
            union_all(
                df.selectExpr(*PENDING_SALES.columns, f"{n} AS n")
                for df, n in signed_dfs
            )
            .groupBy(*SALES.clean_columns)
            .agg(F.max(LOAD_TIME).alias(LOAD_TIME), F.sum("n").alias("n"))
        )
        new_lines_df = repeat_rows(net_counts_df.filter("n > 0"), "n", "copy")
        warehouse.publish(warehouse.stage_addition(PENDING_SALES, new_lines_df, base))


def release_pending_sales(warehouse: Warehouse, source_dir: str) -> None:
    """Move pending lines whose customer record has arrived to ``RELEASED_SALES``.

    Both tables are updated in one release, so each line is always in exactly one of them.
    """
    base = warehouse.release()
    with scratch_scope(warehouse.spark):
        delivery = receive(warehouse, base, source_dir, CUSTOMERS)
        customers_df = clean_customers(delivery.rows).withColumnRenamed(
            "cst_key", "customer_number"
        )
        customer_lookup = Lookup.compute(
            customers_df, "cst_id", ["cst_id", "customer_number"]
        )
        joined_df = join_lookups(
            warehouse.read(PENDING_SALES, base), ("sls_cust_id", customer_lookup)
        )
        writes = [
            partial(warehouse.stage, PENDING_SALES, joined_df.filter("cst_id IS NULL")),
            partial(
                warehouse.stage_addition,
                RELEASED_SALES,
                joined_df.dropna(subset="cst_id"),
                base,
            ),
        ]
        pending_change, released_change = in_parallel(warehouse.spark, writes)
    warehouse.publish(
        pending_change.derived_from(base), released_change, delivery.quarantine
    )


def summarize_late_arriving_customers(warehouse: Warehouse) -> DataFrame:
    """Return buffered sales totals and resolution status for each late-arriving customer."""
    release = warehouse.release()
    pending_df = warehouse.read(PENDING_SALES, release).withColumn(
        "resolved", lit(False)
    )
    released_df = warehouse.read(RELEASED_SALES, release).withColumn(
        "resolved", lit(True)
    )
    status_cols = ["resolved", "customer_number"]
    return (
        pending_df.unionByName(released_df, allowMissingColumns=True)
        .groupBy(expr("sls_cust_id AS customer_id"), *status_cols)
        .agg(
            expr("count(*) AS line_count"),
            expr("sum(sls_sales) AS total_amount"),
            expr("min(sls_order_dt) AS first_order_date"),
        )
        .select(
            "customer_id",
            "line_count",
            "total_amount",
            "first_order_date",
            *status_cols,
        )
    )
