"""Tests for the gold star schema as derived DataFrames, materialized tables and views."""

import uuid
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from smeltery.loads.gold import MARTS, publish_marts, publish_star, publish_views
from smeltery.loads.refresh import full_refresh
from smeltery.loads.silver import load_silver
from smeltery.plans.quality import gold_report, orphaned_facts
from smeltery.plans.silver import clean_layer
from smeltery.plans.star import CUSTOMER, DerivedStar, StoredStar
from smeltery.schemas import (
    CUSTOMERS,
    DEMOGRAPHICS,
    DIM_CUSTOMERS,
    FACT_SALES,
    PRODUCTS,
    SALES,
    STAR_TABLES,
)
from smeltery.sources.layers import Layer, read_silver_layer
from smeltery.sources.warehouse import Warehouse
from tests.helpers import (
    as_multiset,
    csv_line,
    explain_plan,
    create_bronze_layer,
    settings,
    write_feed,
)
from tests.shop import AS_OF, BRONZE, GOLD


def build_silver_with_extra_rows(spark, extra_rows):
    tables = {feed: [*rows, *extra_rows.get(feed, [])] for feed, rows in BRONZE.items()}
    return clean_layer(create_bronze_layer(spark, tables), AS_OF)


@pytest.fixture
def catalogued(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex}_")


def test_published_star_schema_matches_expected_rows(spark, warehouse, join_strategy):
    publish_star(warehouse, build_silver_with_extra_rows(spark, {}))
    for table in STAR_TABLES:
        assert as_multiset(warehouse.read(table)) == as_multiset(GOLD[table])


def test_duplicate_business_keys_fan_out_fact_rows(spark):
    duplicate_key_rows = {
        PRODUCTS: [(50, "CC-DD-p3 ", "Twin", 1, "M", "2020-01-01 00:00:00", None)],
        DEMOGRAPHICS: [("CU04", "1990-01-01", "F")],
    }
    facts_df = (
        DerivedStar(build_silver_with_extra_rows(spark, duplicate_key_rows))
        .facts()
        .filter("order_number = 'SO4'")
    )
    assert as_multiset(facts_df.select("product_key", "customer_key")) == as_multiset(
        [(1, 4), (1, 5), (3, 4), (3, 5)]
    )


def test_failed_fact_load_preserves_existing_dimensions_and_facts(spark, warehouse):
    publish_star(warehouse, build_silver_with_extra_rows(spark, {}))
    key_shift_and_overflow_rows = {
        CUSTOMERS: [(0, "CU00", "Al", "Ek", "M", "M", "2024-01-01")],
        SALES: [("SO9", "P1", 1, None, None, None, 1, 2, 2**31 - 1)],
    }
    with pytest.raises(PySparkException, match="overflows"):
        publish_star(
            warehouse, build_silver_with_extra_rows(spark, key_shift_and_overflow_rows)
        )

    for table in STAR_TABLES:
        assert as_multiset(warehouse.read(table)) == as_multiset(GOLD[table])


def test_all_marts_are_built_from_published_star_schema(spark, catalogued):
    publish_star(catalogued, build_silver_with_extra_rows(spark, {}))
    publish_marts(catalogued, AS_OF)

    for name in MARTS:
        assert not catalogued.catalog.sql(f"TABLE {name}").isEmpty()
    kpis_df = catalogued.catalog.sql("TABLE sales_kpis")
    assert as_multiset(kpis_df) == as_multiset([(9, 417, 20, 8, 5, 4, 417 / 8)])


def test_fact_view_uses_aqe_skew_joins_for_hot_keys(spark, catalogued):
    base_bronze = create_bronze_layer(spark, BRONZE)
    sales_df = spark.range(60_000, numPartitions=12).selectExpr(
        "string(id)",
        "if(id % 3 = 0, 'P1', string(id))",
        "if(id % 3 = 1, 1L, id)",
        *["int(id % 1000)"] * 6,
    )
    sales_df = sales_df.toDF(*SALES.bronze.columns)
    bronze = Layer(spark, lambda feed: sales_df if feed is SALES else base_bronze[feed])
    load_silver(catalogued, AS_OF, bronze)
    publish_views(catalogued)

    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, skew_join_conf):
        totals_df = catalogued.catalog.sql(
            "SELECT count(*), max(order_number) FROM fact_sales"
        )
        assert totals_df.collect()[0][0] == 60_000
    final_plan = explain_plan(totals_df, "simple").partition("== Initial Plan ==")[0]
    assert final_plan.count("skew=true") == 2


def test_views_reflect_silver_reload(spark, catalogued):
    load_silver(catalogued, AS_OF, create_bronze_layer(spark, {}))
    publish_views(catalogued)
    assert catalogued.catalog.sql("TABLE fact_sales").isEmpty()

    load_silver(catalogued, AS_OF, create_bronze_layer(spark, BRONZE))
    for table in STAR_TABLES:
        assert as_multiset(spark.table(catalogued.catalog.name(table))) == as_multiset(
            GOLD[table]
        )
    failed_checks_df = gold_report(spark, catalogued.catalog.name).filter("NOT passed")
    assert as_multiset(
        failed_checks_df.select("check_name", "violations")
    ) == as_multiset([("product_reference", 1), ("customer_reference", 1)])


@pytest.mark.parametrize("birth_days", [1, 20_000])
def test_customer_view_distributes_hot_erp_id_across_partitions(
    spark, catalogued, many_tasks, birth_days
):
    ids_df = spark.range(40_000, numPartitions=4)
    tables = {
        CUSTOMERS: ids_df.selectExpr(
            "id", "'CU' || id", *["'x'"] * 4, "DATE '2024-01-01'"
        ),
        DEMOGRAPHICS: ids_df.selectExpr(
            "'CU' || if(id < 20000, 7, id)",
            f"DATE '1950-01-01' + int(id % {birth_days})",
            "'F'",
        ),
    }
    base_bronze = create_bronze_layer(spark, BRONZE)
    bronze = Layer(
        spark,
        lambda feed: tables.get(feed, base_bronze[feed]).toDF(*feed.bronze.columns),
    )
    load_silver(catalogued, AS_OF, bronze)
    publish_views(catalogued)

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rows = catalogued.catalog.sql(
            "SELECT *, spark_partition_id() FROM dim_customers"
        ).collect()
    assert max(Counter(row[-1] for row in rows).values()) < len(rows) / 4
    assert as_multiset(row[:-1] for row in rows) == as_multiset(
        CUSTOMER.with_keys(read_silver_layer(catalogued))
    )


def test_sql_reads_consistent_snapshot_throughout_refresh(spark, tmp_path, monkeypatch):
    def refresh(subdir, extra_customers):
        for feed, rows in BRONZE.items():
            rows = [*rows, *(extra_customers if feed is CUSTOMERS else [])]
            write_feed(tmp_path / subdir, feed, map(csv_line, rows))
        full_refresh(spark, str(tmp_path / subdir), root, AS_OF, catalog_prefix=prefix)

    def get_first_order_customer():
        fact_table, customer_table = map(
            warehouse.catalog.name, (FACT_SALES, DIM_CUSTOMERS)
        )
        joined_df = original_sql(
            f"SELECT * FROM {fact_table} JOIN {customer_table} USING (customer_key)"
        )
        return tuple(
            joined_df.filter("sales_amount = 200")["first_name", "customer_key"].first()
        )

    def run_sql_with_fault_injection(statement):
        result = original_sql(statement)
        if statement.startswith("ALTER") and any(
            t.name in statement for t in STAR_TABLES
        ):
            observed.append(get_first_order_customer())
            if observed.count(("Ana", 2)) == 1:
                raise OSError("made-up crash")
        return result

    root = str(tmp_path / "dwh")
    prefix = f"test_{uuid.uuid4().hex}_"
    original_sql = spark.sql
    observed = []
    warehouse = Warehouse(spark, root, prefix)
    new_customers = [(0, "CU00", "Al", "Ek", "M", "M", None)]
    load_silver(warehouse, AS_OF, create_bronze_layer(spark, BRONZE))
    publish_star(warehouse)
    monkeypatch.setattr(spark, "sql", run_sql_with_fault_injection)
    with pytest.raises(OSError, match="made-up crash"):
        refresh("renumbering", new_customers)
    refresh("renumbering", new_customers)

    assert (
        len(observed) > 6
        and observed == sorted(observed)
        and {name for name, _ in observed} == {"Ana"}
    )
    expected_df = DerivedStar(
        build_silver_with_extra_rows(spark, {CUSTOMERS: new_customers})
    ).facts()
    assert as_multiset(warehouse.catalog.sql("TABLE fact_sales")) == as_multiset(
        expected_df
    )
