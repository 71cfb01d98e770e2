"""PII erasure for dormant customers across the bronze, silver and gold layers."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from smeltery.functions.dates import date_literal
from smeltery.functions.text import match_key
from smeltery.operators.joins import KeySet
from smeltery.operators.reshape import union_all
from smeltery.schemas import CUSTOMERS, SALES, Table
from smeltery.session import in_parallel, scratch_scope
from smeltery.sources.releases import StagedChange, Release
from smeltery.sources.warehouse import Warehouse

# PII columns, keyed by the column that identifies the customer.
_NAME_COLUMNS = {
    "cst_id": ["cst_firstname", "cst_lastname"],
    "customer_id": ["first_name", "last_name"],
}
_BIRTH_DATE_COLUMNS = {"cid": ["bdate"], "customer_number": ["birthdate"]}


def erase_dormant_customers(warehouse: Warehouse, cutoff: date) -> list[str]:
    """Null out the names and birth dates of customers whose last activity was before ``cutoff``.

    All stored tables with these columns, including bronze, are rewritten in one release, so a
    reload cannot restore the values. Sales, facts and keys are unchanged. Rerun if interrupted.

    Superseded copies written by this process are deleted. Folders left by earlier runs are
    returned, and erasure is complete only once a retention job has deleted them. Quarantined
    records, streaming state and source files are not scanned.
    """
    release = warehouse.release()
    pii_tables = [
        entry.table
        for entry in release.tables.values()
        if _get_pii_columns(entry.table)
    ]

    def stage_erasure(table: Table) -> StagedChange:
        df = warehouse.read(table, release)
        for key_col, columns in _get_pii_columns(table).items():
            # ERP tables use the customer number, raw or cleansed, as their merge key.
            key = expr(table.merge_key) if key_col == "cid" else key_col
            flagged_df = (ids if key_col in _NAME_COLUMNS else numbers).flag(
                df, key, "dormant"
            )
            masked_cols = {name: when(~col("dormant"), col(name)) for name in columns}
            df = flagged_df.withColumns(masked_cols).drop("dormant")
        return warehouse.stage(table, df).derived_from(release)

    with scratch_scope(warehouse.spark):
        ids, numbers = _find_dormant_keys(warehouse, cutoff, release)
        warehouse.publish(
            *in_parallel(
                warehouse.spark, [partial(stage_erasure, t) for t in pii_tables]
            )
        )
    warehouse.discard_own_superseded(*pii_tables)
    return warehouse.superseded_folders(*pii_tables)


def customer_activity(
    warehouse: Warehouse, cutoff: date, release: Release | None = None
) -> DataFrame:
    """Return each customer's ``last_activity`` (record creation or order) and ``dormant`` flag."""
    is_dormant = (col("last_activity") < date_literal(cutoff)).eqNullSafe(True)
    return (
        _read_activity_events(warehouse, release or warehouse.release())
        .groupBy("customer_id")
        .agg(expr("max(day) AS last_activity"), expr("any(is_record) AS is_known"))
        .filter("customer_id IS NOT NULL AND is_known")
        .select("customer_id", "last_activity", is_dormant.alias("dormant"))
    )


def _read_activity_events(warehouse: Warehouse, release: Release) -> DataFrame:
    """Return the customer ID and date of every customer record and order line."""
    event_dfs = [
        warehouse.read(CUSTOMERS.bronze, release).selectExpr(
            "cst_id", "cst_create_date", "true"
        ),
        warehouse.read(SALES.silver, release).selectExpr(
            "sls_cust_id", "sls_order_dt", "false"
        ),
    ]
    return union_all(df.toDF("customer_id", "day", "is_record") for df in event_dfs)


def _find_dormant_keys(
    warehouse: Warehouse, cutoff: date, release: Release
) -> tuple[KeySet, KeySet]:
    """Return dormant customer IDs and numbers, excluding numbers shared with an active customer.

    A dormant customer was active before the cutoff and not since. Both ID sets are collected as
    bitmasks, so tasks avoid shuffling a last activity date for every customer they see.
    """
    events_df = _read_activity_events(warehouse, release)
    is_before = col("day") < date_literal(cutoff)
    tasks = [
        partial(KeySet, events_df.filter(cond), "customer_id")
        for cond in (is_before, ~is_before)
    ]
    active_before, active_since = in_parallel(warehouse.spark, tasks)
    customers_df = warehouse.read(CUSTOMERS.bronze, release).dropna(subset="cst_id")
    customers_df = active_since.flag(
        active_before.flag(customers_df, "cst_id", "early"), "cst_id", "late"
    )
    customers_df = customers_df.withColumn("dormant", expr("early AND NOT late"))
    by_number = customers_df.groupBy(match_key("cst_key").alias("number"))
    dormant_numbers_df = by_number.agg(expr("every(dormant) AS dormant")).filter(
        "dormant"
    )
    return KeySet(customers_df.filter("dormant"), "cst_id"), KeySet(
        dormant_numbers_df, col("number")
    )


def _get_pii_columns(table: Table) -> dict[str, list[str]]:
    groups = (_NAME_COLUMNS | _BIRTH_DATE_COLUMNS).items()
    return {
        key_col: columns
        for key_col, columns in groups
        if {key_col, *columns} <= set(table.columns)
    }
