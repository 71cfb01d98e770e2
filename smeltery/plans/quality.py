"""Data quality check suites for the warehouse, and queries that return the failing rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull

from smeltery.operators import checks
from smeltery.operators.checks import Check, ForeignKeyCheck, RowCheck, quality_report
from smeltery.operators.history import current_versions
from smeltery.operators.joins import missing_keys
from smeltery.operators.profiles import count_value_frequencies
from smeltery.operators.reshape import (
    filter_without_pushdown,
    add_label_columns,
    repeat_rows,
    union_all,
)
from smeltery.plans.silver import (
    CRM_GENDERS,
    MARITAL_STATUSES,
    SALES_MEASURES,
    UNKNOWN,
    demographics_id,
)
from smeltery.plans.star import CUSTOMER, PRODUCT, DerivedStar
from smeltery.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    FACT_SALES,
    LOCATIONS,
    PRODUCTS,
    SALES,
    STAR_TABLES,
    Feed,
    Table,
)
from smeltery.session import in_parallel, materialize
from smeltery.sources.layers import Layer

PRIMARY_KEYS = {
    CUSTOMERS: "cst_id",
    PRODUCTS: "prd_id",
    DEMOGRAPHICS: "cid",
    LOCATIONS: "cid",
    CATEGORIES: "id",
}
DISPLAY_TEXT_COLUMNS = {
    CUSTOMERS: ["cst_firstname", "cst_lastname"],
    PRODUCTS: ["prd_nm"],
    CATEGORIES: ["cat", "subcat"],
}
DIMENSION_REFERENCES = {"product_reference": PRODUCT, "customer_reference": CUSTOMER}


def silver_checks(
    silver: Layer, as_of: date
) -> dict[tuple[str, str], RowCheck | ForeignKeyCheck]:
    """Return the checks that must pass after a silver load, keyed by table and check name.

    Lookup keys are also checked, because duplicates cause join fan-out in the fact table.
    """
    customers = silver[CUSTOMERS]
    products = silver[PRODUCTS]
    sales = silver[SALES]

    def check_unique_key(feed: Feed) -> RowCheck:
        return checks.check_primary_key(silver[feed], PRIMARY_KEYS[feed])

    def check_allowed_labels(column: str, labels: Mapping[str, str]) -> RowCheck:
        return checks.check_domain(customers, column, [*labels.values(), UNKNOWN])

    suites = {
        CUSTOMERS: {
            "customer_id": check_unique_key(CUSTOMERS),
            "first_name_spaces": checks.check_trimmed(customers, "cst_firstname"),
            "last_name_spaces": checks.check_trimmed(customers, "cst_lastname"),
            "marital_domain": check_allowed_labels(
                "cst_marital_status", MARITAL_STATUSES
            ),
            "gender_domain": check_allowed_labels("cst_gndr", CRM_GENDERS),
        },
        PRODUCTS: {
            "product_id": check_unique_key(PRODUCTS),
            "product_categories": _check_category_exists(silver),
            "product_name_spaces": checks.check_trimmed(products, "prd_nm"),
            "product_costs": _check_product_cost(products),
            "product_validity": _check_product_date_order(products),
        },
        SALES: {
            "sales_dates": check_sales_date_order(sales),
            "sales_measures": checks.check_measures(sales, SALES_MEASURES),
        },
        DEMOGRAPHICS: {
            "demographics_id": check_unique_key(DEMOGRAPHICS),
            "erp_customer_match": _check_customer_exists(silver),
            "future_birthdates": checks.check_not_future(
                silver[DEMOGRAPHICS], "bdate", as_of
            ),
        },
        LOCATIONS: {
            "location_id": check_unique_key(LOCATIONS),
            "location_dashes": checks.check_pattern(silver[LOCATIONS], "cid", "-"),
        },
        CATEGORIES: {
            "category_id": check_unique_key(CATEGORIES),
            "category_spaces": checks.check_trimmed(
                silver[CATEGORIES], "cat", "subcat"
            ),
        },
    }
    return {
        (feed.name, name): check
        for feed, suite in suites.items()
        for name, check in suite.items()
    }


def silver_report(silver: Layer, as_of: date) -> DataFrame:
    """Return the violation count and pass/fail status of each silver check."""
    return quality_report(silver_checks(silver, as_of))


def gold_report(spark: SparkSession, sql_name: Callable[[Table], str]) -> DataFrame:
    """Validate the star schema in the catalog, resolving table names with ``sql_name``."""
    existing = [
        table for table in STAR_TABLES if spark.catalog.tableExists(sql_name(table))
    ]
    return star_report(
        spark, {table: spark.table(sql_name(table)) for table in existing}
    )


def star_report(spark: SparkSession, star: Mapping[Table, DataFrame]) -> DataFrame:
    """Check a star schema for completeness and referential integrity.

    A check that cannot run because a table or column is missing fails with one violation.
    """
    views = {table: star.get(table, spark.range(0).select()) for table in STAR_TABLES}
    suite: dict[tuple[str, str], Check] = {}
    for table, df in views.items():
        suite[table.name, "exists"] = checks.known_violations(
            spark, int(table not in star)
        )
        suite[table.name, "columns"] = checks.check_columns(df, table.columns)
        suite[table.name, "not_empty"] = checks.check_not_empty(df)

    fact_df = views[FACT_SALES]
    failed_check = checks.known_violations(spark, 1)
    for check_name, dimension in DIMENSION_REFERENCES.items():
        dim_df = views[dimension.table]
        key = dimension.key
        has_key = _has_column(dim_df, key)
        suite[dimension.table.name, "key_not_null"] = (
            checks.check_not_null(dim_df, key) if has_key else failed_check
        )
        suite[FACT_SALES.name, check_name] = (
            checks.check_foreign_key(fact_df, dim_df, (key, key))
            if has_key and _has_column(fact_df, key)
            else failed_check
        )
    return quality_report(suite)


def inspect_bronze_and_silver(
    bronze: Layer,
    silver: Layer,
    feeds: Iterable[Feed],
    inspect: Callable[[DataFrame, Feed], DataFrame],
) -> DataFrame:
    """Apply ``inspect`` to tables of both layers and label the results by layer and table."""
    return union_all(
        add_label_columns(
            inspect(layer[feed], feed), layer=layer_name, table_name=feed.name
        )
        for feed in feeds
        for layer_name, layer in (("bronze", bronze), ("silver", silver))
    )


def invalid_primary_keys(bronze: Layer, silver: Layer) -> DataFrame:
    """Return null and duplicate primary keys in the master and lookup tables."""

    def inspect(df: DataFrame, feed: Feed) -> DataFrame:
        invalid_df = checks.check_primary_key(df, PRIMARY_KEYS[feed]).violations()
        return invalid_df.selectExpr("string(key_value) AS key_value", "row_count")

    return inspect_bronze_and_silver(bronze, silver, PRIMARY_KEYS, inspect)


def untrimmed_texts(bronze: Layer, silver: Layer) -> DataFrame:
    """Return names and category labels with leading or trailing spaces, and their frequencies."""

    def inspect(df: DataFrame, feed: Feed) -> DataFrame:
        trim_check = checks.check_trimmed(
            count_value_frequencies(df, DISPLAY_TEXT_COLUMNS[feed]), "value"
        )
        return trim_check.violations().withColumnRenamed("value", "text_value")

    return inspect_bronze_and_silver(bronze, silver, DISPLAY_TEXT_COLUMNS, inspect)


def invalid_costs(bronze: Layer, silver: Layer) -> DataFrame:
    """Return product versions with a null or negative cost."""

    def inspect(df: DataFrame, _: Feed) -> DataFrame:
        return (
            _check_product_cost(df)
            .violations()
            .select("prd_id", "prd_key", "prd_nm", "prd_cost")
        )

    return inspect_bronze_and_silver(bronze, silver, [PRODUCTS], inspect).drop(
        "table_name"
    )


def future_birthdates(bronze: Layer, silver: Layer, as_of: date) -> DataFrame:
    """Return ERP customers with a birth date after ``as_of``."""

    def inspect(df: DataFrame, _: Feed) -> DataFrame:
        return (
            checks.check_not_future(df, "bdate", as_of)
            .violations()
            .select("cid", "bdate")
        )

    return inspect_bronze_and_silver(bronze, silver, [DEMOGRAPHICS], inspect).drop(
        "table_name"
    )


def uncategorized_products(silver: Layer) -> DataFrame:
    """Return product versions whose category code has no match in the ERP."""
    unmatched_df = _check_category_exists(silver).violations()
    return unmatched_df.select("prd_id", "cat_id", "prd_key", "prd_nm", "prd_start_dt")


def invalid_product_date_ranges(silver: Layer) -> DataFrame:
    """Return product versions that end before they start, caused by duplicate start dates."""
    return (
        _check_product_date_order(silver[PRODUCTS])
        .violations()
        .select(*PRODUCTS.clean_columns)
    )


def invalid_sales_dates(silver: Layer) -> DataFrame:
    """Return order lines dated after their ship or due date, with a flag for each case."""
    invalid_df = filter_without_pushdown(
        silver[SALES], check_sales_date_order(silver[SALES]).offends
    )
    return invalid_df.selectExpr(
        *SALES.clean_columns,
        "(sls_order_dt > sls_ship_dt) IS TRUE AS after_shipping",
        "(sls_order_dt > sls_due_dt) IS TRUE AS after_due",
    )


def inconsistent_sales(silver: Layer) -> DataFrame:
    """Return order lines whose measures are still inconsistent after repair, with the reason."""
    invalid_df = checks.check_measures(silver[SALES], SALES_MEASURES).violations()
    return invalid_df.select(
        *SALES.clean_columns, SALES_MEASURES.inconsistency().alias("reason")
    )


def duplicate_sales(raw_sales: DataFrame) -> DataFrame:
    """Return duplicate raw order lines and the repaired sales amount their extra copies add."""
    counts_df = raw_sales.groupBy(*raw_sales.columns).agg(expr("count(*) AS copies"))
    surplus_amount = SALES_MEASURES.repaired_amount() * (col("copies") - 1)
    return counts_df.filter("copies > 1").withColumn("surplus_amount", surplus_amount)


def inconsistent_orders(silver: Layer) -> DataFrame:
    """Return orders whose lines have conflicting or partially null customer ids or order dates.

    Partially null values can be backfilled from the order's other lines.
    """
    conditions = {
        "several_customers": "min(sls_cust_id) < max(sls_cust_id)",
        "several_dates": "min(sls_order_dt) < max(sls_order_dt)",
        "partly_anonymous": "count(sls_cust_id) NOT IN (0, count(*))",
        "partly_undated": "count(sls_order_dt) NOT IN (0, count(*))",
    }
    return (
        silver[SALES]
        .filter("sls_ord_num IS NOT NULL")
        .groupBy(expr("sls_ord_num AS order_number"))
        .agg(
            expr("count(*) AS line_count"),
            *(
                expr(f"({condition}) IS TRUE AS {name}")
                for name, condition in conditions.items()
            ),
        )
        .filter(" OR ".join(conditions))
    )


def orphaned_facts(silver: Layer) -> DataFrame:
    """Return facts with no matching product or customer, including the unmatched source keys."""
    columns = [
        "order_number",
        "order_date",
        "sales_amount",
        "source_product",
        "source_customer",
    ]
    orphaned_df = (
        DerivedStar(_filter_to_orphaned_sales(silver.with_stored(CUSTOMERS, PRODUCTS)))
        .tallied_sales(*columns, "facts", PRODUCT.group_size, CUSTOMER.group_size)
        .withColumn("missing_product", isnull(PRODUCT.group_size))
        .withColumn("missing_customer", isnull(CUSTOMER.group_size))
        .filter("missing_product OR missing_customer")
    )
    fact_df = repeat_rows(orphaned_df, "facts", "copy")
    return fact_df.select(*columns, "missing_product", "missing_customer")


def check_sales_date_order(sales: DataFrame) -> RowCheck:
    """Check that the order date is on or before the ship and due dates."""
    return checks.check_order(sales, "sls_order_dt", "sls_ship_dt", "sls_due_dt")


def normalize_demographics_ids(silver: Layer) -> DataFrame:
    """Strip any second prefix from demographics ids, since matching against the CRM ignores it."""
    return silver[DEMOGRAPHICS].withColumn("cid", demographics_id())


def _filter_to_orphaned_sales(silver: Layer) -> Layer:
    """Return the layer with only orphaned order lines, so joins don't shuffle the matched ones."""
    sales = silver[SALES]
    current_products = current_versions(silver[PRODUCTS], "prd_end_dt")
    tasks = [
        partial(missing_keys, sales, silver[CUSTOMERS], ("sls_cust_id", "cst_id")),
        partial(missing_keys, sales, current_products, ("sls_prd_key", "prd_key")),
    ]
    missing_customers, missing_products = in_parallel(silver.spark, tasks)
    flagged_df = missing_customers.flag(sales, "sls_cust_id", "lacks_customer")
    flagged_df = missing_products.flag(flagged_df, "sls_prd_key", "lacks_product")
    is_orphan = (
        "lacks_customer OR lacks_product OR sls_cust_id IS NULL OR sls_prd_key IS NULL"
    )
    orphaned_df = materialize(flagged_df.filter(is_orphan).select(*sales.columns))
    return Layer(
        silver.spark, lambda feed: orphaned_df if feed is SALES else silver[feed]
    )


def _check_customer_exists(silver: Layer) -> ForeignKeyCheck:
    demographics = normalize_demographics_ids(silver)
    return checks.check_foreign_key(demographics, silver[CUSTOMERS], ("cid", "cst_key"))


def _check_category_exists(silver: Layer) -> ForeignKeyCheck:
    return checks.check_foreign_key(
        silver[PRODUCTS], silver[CATEGORIES], ("cat_id", "id")
    )


def _check_product_cost(products: DataFrame) -> RowCheck:
    return checks.check_range(products, "prd_cost", 0)


def _check_product_date_order(products: DataFrame) -> RowCheck:
    return checks.check_order(products, "prd_start_dt", "prd_end_dt")


def _has_column(df: DataFrame, column: str) -> bool:
    return column in map(str.lower, df.columns)
