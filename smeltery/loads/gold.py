"""Gold layer publishing: the star schema, as tables or views, and the reports built on it."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from smeltery.loads.audit import StagedOutput, run_load
from smeltery.plans import marts
from smeltery.plans.star import CUSTOMER, PRODUCT, DerivedStar, Star, StoredStar
from smeltery.plans.views import build_star_view_queries
from smeltery.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES, Table
from smeltery.session import in_parallel, scratch_scope, shuffle_partitions
from smeltery.sources.layers import Layer, read_silver_layer
from smeltery.sources.warehouse import Warehouse, infer_table

# Data marts for dashboards, each built from the star schema and the run date.
MARTS: dict[str, Callable[[Star, date], DataFrame]] = {
    "flat_sales": lambda star, _: marts.flat_sales(star),
    "sales_by_country_category": lambda star, _: marts.sales_summary(
        star, "country", "category"
    ),
    "sales_kpis": lambda star, _: marts.sales_kpis(star),
    "monthly_sales": lambda star, _: marts.monthly_sales(star),
    "sales_cube": lambda star, _: marts.sales_cube(star),
    "customer_report": marts.customer_report,
    "product_report": lambda star, _: marts.product_report(star),
    "top_products_by_country": lambda star, _: marts.top_products_by_country(star),
    "sales_by_demographics": lambda star, _: marts.sales_by_demographics(star),
    "shipping_performance": lambda star, _: marts.shipping_performance(star),
}


def publish_star(warehouse: Warehouse, silver: Layer | None = None) -> None:
    """Publish both dimensions and the fact table from ``silver`` (default: the stored layer).

    A rebuild reassigns the surrogate keys, so the three tables are always published atomically.
    """
    star = DerivedStar(silver or read_silver_layer(warehouse))
    builders = {
        DIM_CUSTOMERS: partial(star.dimension, CUSTOMER),
        DIM_PRODUCTS: partial(star.dimension, PRODUCT),
        FACT_SALES: star.facts,
    }
    with scratch_scope(warehouse.spark):
        _publish_atomically(warehouse, "publish_star", builders)


def publish_views(warehouse: Warehouse) -> None:
    """Register the three star schema tables as SQL views over the stored silver tables."""
    num_partitions = shuffle_partitions(warehouse.spark)
    warehouse.catalog.publish_views(
        build_star_view_queries(warehouse.catalog.name, num_partitions)
    )


def publish_marts(
    warehouse: Warehouse, as_of: date, names: Iterable[str] = tuple(MARTS)
) -> None:
    """Build the selected ``MARTS`` from the stored star schema and publish them."""
    star = StoredStar(warehouse)
    builders = {name: partial(MARTS[name], star, as_of) for name in names}
    with scratch_scope(warehouse.spark):
        publish_reports(
            warehouse,
            **dict(zip(builders, in_parallel(warehouse.spark, builders.values()))),
        )


def publish_reports(warehouse: Warehouse, **reports: DataFrame) -> dict[str, DataFrame]:
    """Atomically publish the reports as gold tables with the given names, and read them back."""
    tables = {infer_table("gold", name, df): df for name, df in reports.items()}
    builders = {table: partial(tables.get, table) for table in tables}
    _publish_atomically(warehouse, "publish_reports", builders)
    release = warehouse.release()
    return {table.name: warehouse.read(table, release) for table in tables}


def _publish_atomically(
    warehouse: Warehouse, job: str, builders: Mapping[Table, Callable[[], DataFrame]]
) -> None:
    def stage_table(table: Table) -> StagedOutput:
        return StagedOutput(warehouse.stage(table, builders[table]()))

    run_load(
        warehouse,
        job,
        {table: partial(stage_table, table) for table in builders},
        together=True,
    )
