"""Quality gate that publishes the star schema only if it passes the data quality checks."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, expr, lit, when

from smeltery.functions.dates import month_start
from smeltery.loads.audit import StagedOutput, run_load
from smeltery.operators.checks import check_measures
from smeltery.operators.joins import missing_keys
from smeltery.operators.reshape import union_all
from smeltery.plans.quality import check_sales_date_order, star_report
from smeltery.plans.silver import SALES_MEASURES
from smeltery.plans.star import CUSTOMER, DIMENSIONS, PRODUCT, DerivedStar, Dimension
from smeltery.schemas import FACT_SALES, SALES, Table
from smeltery.session import in_parallel, scratch_scope
from smeltery.sources.layers import Layer, read_silver_layer
from smeltery.sources.warehouse import Warehouse, infer_table

QUARANTINED_SALES = Table(
    "gold", "quarantined_sales", f"{SALES.silver.ddl}, violated array<string>"
)
GATE_OUTCOMES = Table(
    "gold",
    "gate_outcomes",
    "order_month date, outcome string, line_count bigint, total_amount bigint, "
    "released_facts bigint",
)


class ReleaseRefusedError(RuntimeError):
    """Raised when a candidate star schema fails a gold quality check."""


def release_checked_star(warehouse: Warehouse, silver: Layer | None = None) -> None:
    """Quarantine invalid order lines, build the star schema from the rest, and publish it if valid.

    In either case, ``QUARANTINED_SALES`` lists each invalid line with all its failed checks,
    ``gate_quality`` holds the candidate's report, and ``GATE_OUTCOMES`` reconciles all lines by
    month. A failure is audited and raised, leaving any previously published star schema unchanged.
    """
    with scratch_scope(warehouse.spark):
        stage = partial(
            _stage_candidate, warehouse, silver or read_silver_layer(warehouse)
        )
        run_load(warehouse, "release_checked_star", {FACT_SALES: stage})


def _stage_candidate(warehouse: Warehouse, silver: Layer) -> StagedOutput:
    spark = warehouse.spark
    dimension_dfs = in_parallel(
        spark, [partial(dim.with_keys, silver) for dim in DIMENSIONS]
    )
    dimensions = dict(zip(DIMENSIONS, dimension_dfs))
    checked_df = _with_violations(silver[SALES], dimensions)
    valid_layer = Layer(spark, {SALES: checked_df.filter("size(violated) = 0")}.get)
    tables = {
        QUARANTINED_SALES: checked_df.filter("size(violated) > 0"),
        FACT_SALES: DerivedStar(valid_layer, dimensions).facts(),
        **{dim.table: df for dim, df in dimensions.items()},
    }
    quarantine, *star_changes = in_parallel(
        spark, [partial(warehouse.stage, *item) for item in tables.items()]
    )

    candidate = {change.table: warehouse.preview(change) for change in star_changes}
    report_df = star_report(spark, candidate)
    report = warehouse.stage(infer_table("gold", "gate_quality", report_df), report_df)
    failed_checks = warehouse.preview(report).filter("NOT passed").collect()
    released_df = candidate[FACT_SALES].filter(lit(not failed_checks))
    audit_changes = [
        quarantine,
        report,
        warehouse.stage(GATE_OUTCOMES, _summarize_outcomes(checked_df, released_df)),
    ]
    if failed_checks:
        warehouse.publish(*audit_changes)
        names = ", ".join(
            sorted(f"{row.table_name} {row.check_name}" for row in failed_checks)
        )
        raise ReleaseRefusedError(f"The star was not released. It fails: {names}.")
    return StagedOutput(
        star_changes[0],
        [*star_changes[1:], *audit_changes],
        {"rows_rejected": quarantine.rows_written},
    )


def _with_violations(
    sales_df: DataFrame, dimensions: dict[Dimension, DataFrame]
) -> DataFrame:
    """Add a ``violated`` column listing each line's failed checks, most severe first."""
    tasks = [
        partial(missing_keys, sales_df, dimensions[dim], (column, dim.business_key))
        for dim, column in ((CUSTOMER, "sls_cust_id"), (PRODUCT, "sls_prd_key"))
    ]
    missing_customers, missing_products = in_parallel(sales_df.sparkSession, tasks)
    violations = {
        "unknown_customer": expr("sls_cust_id IS NULL OR lacks_customer"),
        "unknown_product": expr("sls_prd_key IS NULL OR lacks_product"),
        "sales_dates": check_sales_date_order(sales_df).offends,
        "sales_measures": check_measures(sales_df, SALES_MEASURES).offends,
    }
    violated = array_compact(
        array(*(when(cond, name) for name, cond in violations.items()))
    )
    flagged_df = missing_customers.flag(sales_df, "sls_cust_id", "lacks_customer")
    flagged_df = missing_products.flag(flagged_df, "sls_prd_key", "lacks_product")
    return flagged_df.select(*sales_df.columns, violated.alias("violated"))


def _summarize_outcomes(checked_df: DataFrame, released_df: DataFrame) -> DataFrame:
    lines_df = checked_df.selectExpr(
        "sls_order_dt", "nvl(get(violated, 0), 'passed')", "1", "sls_sales", "0"
    )
    facts_df = released_df.selectExpr("order_date", "'passed'", "0", "NULL", "1")
    month, outcome, *measures = GATE_OUTCOMES.columns
    return (
        union_all(df.toDF(*GATE_OUTCOMES.columns) for df in (lines_df, facts_df))
        .groupBy(month_start(month).alias(month), outcome)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
