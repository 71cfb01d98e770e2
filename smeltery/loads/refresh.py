"""Entry point for a full refresh of the warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from smeltery.loads.bronze import DEFAULT_REJECT_LIMIT, load_bronze
from smeltery.loads.gold import publish_reports, publish_star
from smeltery.loads.silver import load_silver
from smeltery.plans.marts import sales_summary
from smeltery.plans.quality import gold_report, silver_report
from smeltery.plans.star import StoredStar
from smeltery.session import in_parallel, scratch_scope
from smeltery.sources.layers import read_silver_layer
from smeltery.sources.warehouse import Warehouse


def full_refresh(
    spark: SparkSession,
    source_dir: str,
    target: str,
    as_of: datetime,
    *,
    catalog_prefix: str = "",
    reject_limit: int | None = DEFAULT_REJECT_LIMIT,
    missing_ok: bool = False,
) -> dict[str, DataFrame]:
    """Build or rebuild all three layers at ``target`` from the CSV files in ``source_dir``.

    Returns the stored reports ``silver_quality``, ``gold_quality`` and ``sales_summary``. Failed
    checks are reported but do not drop rows. Every step fully overwrites its tables, so the
    refresh can safely be rerun after an interruption at any point.
    """
    warehouse = Warehouse(spark, target, catalog_prefix)
    load_bronze(warehouse, source_dir, reject_limit=reject_limit, missing_ok=missing_ok)
    load_silver(warehouse, as_of)
    publish_star(warehouse)
    star = StoredStar(warehouse)
    builders = {
        "silver_quality": lambda: silver_report(read_silver_layer(warehouse), as_of),
        "gold_quality": lambda: gold_report(spark, warehouse.catalog.name),
        "sales_summary": lambda: sales_summary(
            star, "order_month", "country", "category"
        ),
    }
    with scratch_scope(spark):
        report_dfs = in_parallel(spark, builders.values())
        return publish_reports(warehouse, **dict(zip(builders, report_dfs)))
