"""The star schema: a sales fact table with customer and product dimensions.

Source keys are not unique and the joins don't deduplicate them, so joins can fan out. A customer
listed twice in the ERP has two dimension rows, and each of their order lines produces two facts.
"""

from __future__ import annotations

import math
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, nvl, when

from smeltery.functions.codes import coalesce_sources
from smeltery.functions.dates import month_start
from smeltery.functions.text import match_key
from smeltery.operators.history import current_versions
from smeltery.operators.joins import Lookup, broadcast_limit, join_lookups, join_key
from smeltery.operators.ordering import add_surrogate_key
from smeltery.operators.reshape import select_and_rename
from smeltery.plans.silver import UNKNOWN
from smeltery.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_SALES,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Table,
)
from smeltery.session import in_parallel
from smeltery.sources.layers import Layer
from smeltery.sources.warehouse import Warehouse

# Mappings from silver column names to business names.
CUSTOMER_COLUMN_MAP = {
    "cst_id": "customer_id",
    "cst_key": "customer_number",
    "cst_firstname": "first_name",
    "cst_lastname": "last_name",
    "cntry": "country",
    "cst_marital_status": "marital_status",
    "cst_gndr": "gender",
    "bdate": "birthdate",
    "cst_create_date": "cst_create_date",
}
PRODUCT_COLUMN_MAP = {
    "prd_id": "product_id",
    "prd_key": "product_number",
    "prd_nm": "product_name",
    "cat_id": "category_id",
    "cat": "category",
    "subcat": "subcategory",
    "maintenance": "maintenance",
    "prd_cost": "cost",
    "prd_line": "product_line",
    "prd_start_dt": "start_date",
}
SALES_COLUMN_MAP = {
    "sls_ord_num": "order_number",
    "sls_prd_key": "source_product",
    "sls_cust_id": "source_customer",
    "sls_order_dt": "order_date",
    "sls_ship_dt": "shipping_date",
    "sls_due_dt": "due_date",
    "sls_sales": "sales_amount",
    "sls_quantity": "quantity",
    "sls_price": "price",
}


def customer_rows(silver: Layer) -> DataFrame:
    """Enrich CRM customers with ERP birth date and country. The CRM gender takes precedence."""
    demographics, locations = in_parallel(
        silver.spark,
        [
            lambda: Lookup.scan(
                silver[DEMOGRAPHICS], "cid", ["bdate", "gen"], growing=True
            ),
            lambda: Lookup.scan(silver[LOCATIONS], "cid", ["cntry"], growing=True),
        ],
    )
    lookups = ("cst_key", demographics), ("cst_key", locations)
    customers = join_lookups(silver[CUSTOMERS], *lookups, costly=True)
    gender = coalesce_sources("cst_gndr", "gen", unknown=UNKNOWN)
    return select_and_rename(
        customers.withColumn("cst_gndr", gender), CUSTOMER_COLUMN_MAP
    )


def product_rows(silver: Layer) -> DataFrame:
    """Return the current version of each product, enriched with its ERP category."""
    categories = Lookup.scan(silver[CATEGORIES], "id", ["cat", "subcat", "maintenance"])
    current_df = current_versions(silver[PRODUCTS], "prd_end_dt")
    return select_and_rename(
        join_lookups(current_df, ("cat_id", categories)), PRODUCT_COLUMN_MAP
    )


def dim_customers(silver: Layer) -> DataFrame:
    """Build the customer dimension with surrogate keys 1..N, ordered by customer id."""
    order_by = ["customer_id", "country", "gender", "birthdate"]
    return add_surrogate_key(customer_rows(silver), order_by, "customer_key")


def dim_products(silver: Layer) -> DataFrame:
    """Build the product dimension with surrogate keys 1..N, ordered by start date and number."""
    order_by = ["start_date", match_key("product_number")]
    return add_surrogate_key(product_rows(silver), order_by, "product_key")


@dataclass(frozen=True)
class Dimension:
    """Defines how a dimension is built and how order lines join to it."""

    table: Table
    key: str
    group: str
    business_key: str
    line_key: str
    without_keys: Callable[[Layer], DataFrame]
    with_keys: Callable[[Layer], DataFrame]

    @property
    def attributes(self) -> list[str]:
        return [name for name in self.table.columns if name != self.key]

    @property
    def group_size(self) -> str:
        return f"{self.group}_size"

    def among(self, columns: Sequence[str]) -> list[str]:
        """Return the subset of ``columns`` that belongs to this dimension."""
        return [name for name in columns if name in self.table.columns]

    def is_named_in(self, columns: Sequence[str]) -> bool:
        """Return whether ``columns`` includes any of this dimension's table or group columns."""
        return not {*self.table.columns, self.group, self.group_size}.isdisjoint(
            columns
        )


PRODUCT = Dimension(
    table=DIM_PRODUCTS,
    key="product_key",
    group="product_group",
    business_key="product_number",
    line_key="source_product",
    without_keys=product_rows,
    with_keys=dim_products,
)
CUSTOMER = Dimension(
    table=DIM_CUSTOMERS,
    key="customer_key",
    group="customer_group",
    business_key="customer_id",
    line_key="source_customer",
    without_keys=customer_rows,
    with_keys=dim_customers,
)
DIMENSIONS = (PRODUCT, CUSTOMER)


def build_unique_lookup(silver: Layer, dimension: Dimension, attribute: str) -> Lookup:
    """Build a lookup of the minimum ``attribute`` per business key, so joins never fan out."""
    dim_df = dimension.without_keys(silver)
    by_key = dim_df.groupBy(join_key(dim_df, dimension.business_key).alias("key"))
    lookup_df = by_key.agg(F.min(attribute).alias(attribute))
    return Lookup.compute(lookup_df, "key", [attribute], unique=True)


class Star(ABC):
    """Read interface for a star schema that is either stored or derived on the fly.

    Reports request their columns up front, which keeps lookups narrow and easier to broadcast.
    """

    @abstractmethod
    def dimension(self, dimension: Dimension) -> DataFrame:
        """Return all rows of a dimension, with their surrogate keys."""

    @abstractmethod
    def sales(self, *columns: str) -> DataFrame:
        """Return one row per fact, with the requested fact and dimension columns."""

    @abstractmethod
    def tallied_sales(self, *columns: str) -> DataFrame:
        """Like ``sales``, but one weighted row may represent several facts with equal ``columns``.

        Aggregations use this to multiply by a weight instead of fanning out the order lines of a
        high-volume customer with many dimension rows. These extra columns can also be requested:

        ``facts``
            The row's weight: the number of facts it represents.
        ``product_group``, ``customer_group``
            With the requested attributes, identifies the matching dimension rows. Null if none.
        ``product_group_size``, ``customer_group_size``
            The number of matching dimension rows. Null if none.
        """

    @abstractmethod
    def grouped_dimension(self, dimension: Dimension) -> DataFrame:
        """Return a dimension with its group key, for joining to aggregates of ``sales_per_row``."""

    def summable_sales(self, *group_by: str) -> DataFrame:
        """Return weighted sales for summing by ``group_by``, which may include ``order_month``.

        ``lines``, ``sales_amount`` and ``quantity`` may already be partially aggregated.
        """
        columns = {"order_date" if name == "order_month" else name for name in group_by}
        weighted_df = self.tallied_sales(
            *sorted({*columns, "facts", "sales_amount", "quantity"})
        )
        return weighted_df.withColumns(
            {"lines": lit(1), **_order_month_if_requested(group_by)}
        )

    def sales_per_row(self, dimension: Dimension, *columns: str) -> DataFrame:
        """Return weighted sales with the group key, counting ``facts`` per dimension row.

        Groups missing from the dimension may appear. A join to ``grouped_dimension`` drops them.
        """
        names = dict.fromkeys(
            [dimension.group, dimension.group_size, "facts", *columns]
        )
        matched_df = self.tallied_sales(*names).filter(isnotnull(dimension.group_size))
        return matched_df.withColumn("facts", expr(f"facts div {dimension.group_size}"))

    def facts(self) -> DataFrame:
        """Return the fact table. Lines with no matching product or customer get a null key."""
        return self.sales(*FACT_SALES.columns)


class DerivedStar(Star):
    """A star schema derived from a silver layer. Surrogate keys are assigned lazily and only once.

    Sales also expose the order line's original keys as ``source_product`` and ``source_customer``.
    Dimensions passed in ``keyed_dims`` override the derived ones.
    """

    def __init__(
        self, silver: Layer, keyed_dims: Mapping[Dimension, DataFrame] | None = None
    ) -> None:
        self._silver = silver
        self._needs_keys: set[Dimension] = set()
        self._keyed = dict(keyed_dims or {})
        self._locks = {dimension: threading.Lock() for dimension in DIMENSIONS}

    def dimension(self, dimension: Dimension) -> DataFrame:
        with self._locks[dimension]:
            if dimension not in self._keyed:
                self._keyed[dimension] = dimension.with_keys(self._silver)
            return self._keyed[dimension]

    def sales(self, *columns: str) -> DataFrame:
        return self._lines_with(self._each_row, DIMENSIONS, columns).selectExpr(
            *columns
        )

    def facts(self) -> DataFrame:
        lines = self._lines_with(
            self._each_row, DIMENSIONS, FACT_SALES.columns, repetitive=True
        )
        return lines.selectExpr(*FACT_SALES.columns)

    def tallied_sales(self, *columns: str) -> DataFrame:
        dimensions = [
            dim for dim in DIMENSIONS if "facts" in columns or dim.is_named_in(columns)
        ]
        return self._tallied(dimensions, columns).selectExpr(*columns)

    def summable_sales(self, *group_by: str) -> DataFrame:
        spark = self._silver.spark
        tasks = [
            partial(self._each_group, dim, group_by) for dim in (PRODUCT, CUSTOMER)
        ]
        products, customers = in_parallel(spark, tasks)
        lines = join_lookups(
            select_and_rename(self._silver[SALES], SALES_COLUMN_MAP),
            (PRODUCT.line_key, products),
        )
        lines = lines.withColumns(
            {"lines": lit(1), **_order_month_if_requested(group_by)}
        )
        measures = ["lines", "sales_amount", "quantity"]
        if customers.size_bytes <= broadcast_limit(spark) or set(measures) & set(
            group_by
        ):
            lines = join_lookups(lines, (CUSTOMER.line_key, customers))
        else:
            # Pre-aggregate so that a hot customer key has one row per group and needs no salting.
            group_cols = [name for name in group_by if name in lines.columns]
            lines = lines.groupBy(
                *dict.fromkeys([CUSTOMER.line_key, PRODUCT.group_size, *group_cols])
            )
            lines = lines.agg(*(F.sum(name).alias(name) for name in measures))
            lines = lines.join(
                customers.table(CUSTOMER.line_key).hint("merge"),
                CUSTOMER.line_key,
                "left",
            )
        return lines.withColumn("facts", _fanout_factor(DIMENSIONS))

    def grouped_dimension(self, dimension: Dimension) -> DataFrame:
        dim_df = self.dimension(dimension)
        return dim_df.withColumn(
            dimension.group, join_key(dim_df, dimension.business_key)
        )

    def sales_per_row(self, dimension: Dimension, *columns: str) -> DataFrame:
        if dimension.is_named_in(columns):
            # The dimension with surrogate keys is read next, so reuse it for the group counts.
            self._needs_keys.add(dimension)
            return super().sales_per_row(dimension, *columns)
        # Skip this dimension's join: each line has the group key and counts once per dimension row.
        lines = self._tallied(
            [dim for dim in DIMENSIONS if dim is not dimension], columns
        )
        lines = lines.withColumn(dimension.group, join_key(lines, dimension.line_key))
        return lines.select(*dict.fromkeys([dimension.group, "facts", *columns]))

    def _tallied(
        self, dimensions: Sequence[Dimension], columns: Sequence[str]
    ) -> DataFrame:
        lines = self._lines_with(self._each_group, dimensions, columns)
        group_keys = {
            dim.group: when(isnotnull(dim.group_size), join_key(lines, dim.line_key))
            for dim in dimensions
        }
        return lines.withColumns({**group_keys, "facts": _fanout_factor(dimensions)})

    def _lines_with(
        self,
        build_lookup: Callable[[Dimension, Sequence[str]], Lookup],
        dimensions: Sequence[Dimension],
        columns: Sequence[str],
        repetitive: bool = False,
    ) -> DataFrame:
        tasks = [partial(build_lookup, dim, columns) for dim in dimensions]
        lookups = in_parallel(self._silver.spark, tasks)
        lines = select_and_rename(self._silver[SALES], SALES_COLUMN_MAP)
        line_keys = (dim.line_key for dim in dimensions)
        return join_lookups(lines, *zip(line_keys, lookups), repetitive=repetitive)

    def _each_row(self, dimension: Dimension, columns: Sequence[str]) -> Lookup:
        dim_df = self._members(dimension, columns)
        is_materialized = dimension.key in dim_df.columns
        build_lookup = (
            partial(Lookup.scan, growing=True) if is_materialized else Lookup.compute
        )
        return build_lookup(dim_df, dimension.business_key, dimension.among(columns))

    def _each_group(self, dimension: Dimension, columns: Sequence[str]) -> Lookup:
        dim_df = self._members(dimension, columns)
        attributes = dimension.among(columns)
        groups = dim_df.groupBy(
            join_key(dim_df, dimension.business_key).alias("key"), *attributes
        )
        groups = groups.agg(count("*").alias(dimension.group_size))
        if not dimension.is_named_in(columns):
            # A left join yields one fact for zero or one match, so only duplicate keys matter.
            groups = groups.filter(col(dimension.group_size) > 1)
        lookup_cols = [*attributes, dimension.group_size]
        return Lookup.compute(groups, col("key"), lookup_cols, unique=not attributes)

    def _members(self, dimension: Dimension, columns: Sequence[str]) -> DataFrame:
        if (
            dimension.key in columns
            or dimension in self._needs_keys
            or dimension in self._keyed
        ):
            return self.dimension(dimension)
        return dimension.without_keys(self._silver)


class StoredStar(Star):
    """A star schema published to a warehouse. All three tables are read from the same release.

    The stored facts already include join fan-out, so each dimension row is its own group.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._release = warehouse.release()

    def dimension(self, dimension: Dimension) -> DataFrame:
        return self._warehouse.read(dimension.table, self._release)

    def sales(self, *columns: str) -> DataFrame:
        return self._described(self._warehouse.read(FACT_SALES, self._release), columns)

    def tallied_sales(self, *columns: str) -> DataFrame:
        fact_df = self._warehouse.read(FACT_SALES, self._release).selectExpr(
            "*",
            "1L AS facts",
            *(f"{dim.key} AS {dim.group}" for dim in DIMENSIONS),
            *(f"nvl2({dim.key}, 1L, NULL) AS {dim.group_size}" for dim in DIMENSIONS),
        )
        return self._described(fact_df, columns)

    def grouped_dimension(self, dimension: Dimension) -> DataFrame:
        return self.dimension(dimension).withColumn(dimension.group, col(dimension.key))

    def _described(self, fact_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        attributes = [name for name in columns if name not in fact_df.columns]
        dimensions = [dim for dim in DIMENSIONS if dim.among(attributes)]
        tasks = [
            partial(self._lookup, dim, dim.among(attributes)) for dim in dimensions
        ]
        return join_lookups(
            fact_df, *in_parallel(self._warehouse.spark, tasks)
        ).selectExpr(*columns)

    def _lookup(self, dimension: Dimension, columns: list[str]) -> tuple[str, Lookup]:
        dim_df = self.dimension(dimension)
        return dimension.key, Lookup.scan(dim_df, dimension.key, columns, growing=True)


def _fanout_factor(dimensions: Sequence[Dimension]) -> Column:
    return math.prod((nvl(dim.group_size, lit(1)) for dim in dimensions), start=lit(1))


def _order_month_if_requested(columns: Sequence[str]) -> dict[str, Column]:
    return (
        {"order_month": month_start("order_date")} if "order_month" in columns else {}
    )
