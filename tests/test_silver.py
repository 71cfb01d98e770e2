"""Tests for the cleansing rules and the silver load."""

from datetime import timedelta

import pytest
from pyspark.errors import PySparkException

from smeltery.loads.audit import AuditLog
from smeltery.loads.silver import load_silver
from smeltery.plans.silver import clean_products, clean_sales, clean_layer
from smeltery.schemas import CUSTOMERS, FEEDS, LOAD_TIME, PRODUCTS, SALES
from smeltery.sources.layers import read_extract
from tests.helpers import (
    as_multiset,
    create_df,
    explain_plan,
    create_bronze_layer,
    settings,
)
from tests.shop import AS_OF, BRONZE, SILVER


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_cleansing_rules_apply_regardless_of_session_time_zone(spark, feed):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Kiritimati"}):
        cleansed_df = clean_layer(create_bronze_layer(spark, BRONZE), AS_OF)[feed]
        assert as_multiset(cleansed_df) == as_multiset(
            (*row, AS_OF) for row in SILVER[feed]
        )
    assert cleansed_df.dtypes == list(feed.silver.types.items())


def test_product_history_is_partitioned_by_full_raw_key(spark):
    versions = [
        (1, "AA-BB-X", "2024-01-01 00:00:00"),
        (2, "CC-DD-X", "2024-02-01 00:00:00"),
        (4, "aa-bb-x ", "2024-03-01 00:00:00"),
        (3, "AA-BB-X", "2024-03-01 00:00:00"),
    ]
    raw_rows = [
        (product_id, key, None, None, None, start, None)
        for product_id, key, start in versions
    ]
    end_dates_df = clean_products(create_df(spark, PRODUCTS.raw_ddl, raw_rows)).select(
        "prd_id", "prd_end_dt"
    )
    assert as_multiset(end_dates_df) == as_multiset(
        [(1, "2024-02-29"), (2, None), (3, "2024-02-29"), (4, None)]
    )


def test_clean_sales_prunes_columns_and_pushes_down_filters_without_shuffle(
    spark, sample_data
):
    raw_df = read_extract(spark, str(sample_data / "sf0.001"))[SALES]
    plan = explain_plan(
        clean_sales(raw_df).filter("sls_cust_id = 7").select("sls_due_dt")
    )

    assert "Exchange" not in plan
    assert "ReadSchema: struct<sls_cust_id:bigint,sls_due_dt:int>" in plan
    assert "EqualTo(sls_cust_id,7)" in plan


def test_failed_load_aborts_preserves_existing_rows_and_can_resume(spark, warehouse):
    def get_load_times():
        return [warehouse.read(feed.silver).first()[LOAD_TIME] for feed in FEEDS]

    invalid_date_row = ("SO9", "P1", 1, 20240230, None, None, 1, 1, 1)
    bronze = create_bronze_layer(
        spark, BRONZE | {SALES: [*BRONZE[SALES], invalid_date_row]}
    )
    yesterday = AS_OF - timedelta(days=1)
    audit_log = AuditLog(warehouse)
    load_silver(warehouse, yesterday, bronze)

    with pytest.raises(PySparkException, match="20240230"):
        load_silver(warehouse, AS_OF, bronze, strict_dates=True)
    entries = audit_log.status("silver").orderBy("load_order").collect()
    assert [entry.status for entry in entries] == ["loaded"] * 2 + ["failed"] + [
        "not_run"
    ] * 3
    assert (entries[2].error_class, entries[2].sql_state) == (
        "USER_RAISED_EXCEPTION",
        "P0001",
    )
    assert "sls_order_dt is no real day" in entries[2].message
    assert get_load_times() == [AS_OF] * 2 + [yesterday] * 4

    loaded_files = warehouse.read(CUSTOMERS.silver).inputFiles()
    load_silver(warehouse, AS_OF, bronze, resume=True)
    assert get_load_times() == [AS_OF] * 6
    assert warehouse.read(CUSTOMERS.silver).inputFiles() == loaded_files
    assert warehouse.read(SALES.silver).count() == len(BRONZE[SALES]) + 1
    runs_df = (
        audit_log.history()
        .filter("table_name IS NULL AND seconds > 0")
        .orderBy("recorded_at")
    )
    assert [run.status for run in runs_df.collect()] == ["loaded", "failed", "loaded"]


def test_resume_skips_only_tables_loaded_with_same_as_of_timestamp(spark, warehouse):
    def resume_load(as_of) -> int:
        load_silver(
            warehouse,
            as_of,
            create_bronze_layer(spark, BRONZE),
            [CUSTOMERS],
            resume=True,
        )
        return warehouse.release().number

    later_as_of = AS_OF + timedelta(microseconds=123_456)
    assert resume_load(AS_OF) < resume_load(later_as_of) == resume_load(later_as_of)
