"""Tests for the passing and failing cases of each data quality check."""

import uuid

from smeltery.plans.quality import gold_report, silver_checks, silver_report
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
)
from smeltery.sources.layers import Layer
from tests.helpers import as_multiset, create_df
from tests.shop import AS_OF, GOLD, SILVER


def create_silver_layer(spark, tables) -> Layer:
    return Layer(
        spark,
        lambda feed: create_df(
            spark, feed.silver.ddl, [(*row, AS_OF) for row in tables.get(feed, [])]
        ),
    )


def get_failed_checks(report_df) -> dict[str, int]:
    rows = report_df.collect()
    assert all(row.passed == (row.violations == 0) for row in rows)
    return {
        f"{row.table_name}.{row.check_name}": row.violations
        for row in rows
        if not row.passed
    }


def get_failed_gold_checks(spark, views) -> dict[str, int]:
    prefix = f"test_{uuid.uuid4().hex}_"
    for table, df in views.items():
        df.createTempView(prefix + table.name)
    return get_failed_checks(gold_report(spark, lambda table: prefix + table.name))


def test_shop_data_fails_only_checks_that_cleansing_cannot_fix(spark):
    assert get_failed_checks(
        silver_report(create_silver_layer(spark, SILVER), AS_OF)
    ) == {
        "crm_prd_info.product_categories": 1,
        "crm_prd_info.product_name_spaces": 1,
        "crm_prd_info.product_costs": 1,
        "crm_sales_details.sales_dates": 1,
        "crm_sales_details.sales_measures": 5,
        "erp_cust_az12.erp_customer_match": 1,
        "erp_px_cat_g1v2.category_spaces": 1,
    }


def test_every_silver_check_can_fail(spark):
    invalid_tables = {
        CUSTOMERS: [(None, None, " a", "b ", None, "M", None)],
        PRODUCTS: [(None, None, None, "c ", None, None, "2024-01-02", "2024-01-01")],
        SALES: [(None, None, None, "2024-01-02", None, "2024-01-01", 1, 1, 2)],
        DEMOGRAPHICS: [(None, "2025-01-02", None)],
        LOCATIONS: [("k-1", None), ("k2", None), ("K2 ", None)],
        CATEGORIES: [(None, None, " d", None)],
    }
    failed_checks = get_failed_checks(
        silver_report(create_silver_layer(spark, invalid_tables), AS_OF)
    )
    assert list(failed_checks.values()) == [1] * 19


def test_check_returns_violating_and_compliant_rows(spark):
    check = silver_checks(create_silver_layer(spark, SILVER), AS_OF)[
        SALES.name, "sales_dates"
    ]

    assert as_multiset(check.violations().select("sls_ord_num")) == as_multiset(
        [("SO3",)]
    )
    assert check.compliant_rows().count() == len(SILVER[SALES]) - 1


def test_null_and_orphaned_keys_fail_gold_checks(spark):
    def create_df_with_null_key(table):
        return create_df(
            spark, table.ddl, [(None, *GOLD[table][0][1:]), *GOLD[table][1:]]
        )

    views = {table: create_df_with_null_key(table) for table in GOLD}
    views[FACT_SALES] = views[FACT_SALES].withColumnRenamed(
        "product_key", "PRODUCT_KEY"
    )
    assert get_failed_gold_checks(spark, views) == {
        "dim_customers.key_not_null": 1,
        "dim_products.key_not_null": 1,
        "fact_sales.product_reference": 3,
        "fact_sales.customer_reference": 4,
    }


def test_missing_views_and_columns_fail_without_aborting_other_checks(spark):
    views = {
        DIM_PRODUCTS: create_df(spark, DIM_PRODUCTS.ddl, GOLD[DIM_PRODUCTS]).drop(
            "cost", "category"
        ),
        FACT_SALES: create_df(spark, FACT_SALES.ddl, GOLD[FACT_SALES][:2]),
    }
    assert get_failed_gold_checks(spark, views) == {
        "dim_customers.exists": 1,
        "dim_customers.columns": len(DIM_CUSTOMERS.columns),
        "dim_customers.not_empty": 1,
        "dim_customers.key_not_null": 1,
        "dim_products.columns": 2,
        "fact_sales.customer_reference": 1,
    }
