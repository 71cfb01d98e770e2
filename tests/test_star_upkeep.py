"""Tests for star schema maintenance: survivorship, stable-key updates, the quality gate and erasure."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from smeltery.loads import erasure
from smeltery.loads.audit import AuditLog
from smeltery.loads.gate import (
    GATE_OUTCOMES,
    QUARANTINED_SALES,
    ReleaseRefusedError,
    release_checked_star,
)
from smeltery.loads.gold import publish_marts, publish_star
from smeltery.loads.silver import load_silver
from smeltery.plans.silver import clean_layer
from smeltery.plans.star import CUSTOMER, StoredStar
from smeltery.schemas import (
    CUSTOMERS,
    DEMOGRAPHICS,
    DIM_CUSTOMERS,
    FACT_SALES,
    FEEDS,
    SALES,
)
from smeltery.sources import warehouse as warehouse_module
from smeltery.sources.layers import read_bronze_layer
from tests.helpers import as_multiset, create_bronze_layer
from tests.shop import AS_OF, BRONZE, GOLD


def build_bronze_with_extra_rows(spark, extra_rows):
    return create_bronze_layer(
        spark,
        {feed: [*rows, *extra_rows.get(feed, [])] for feed, rows in BRONZE.items()},
    )


def load_warehouse(warehouse, bronze):
    warehouse.publish(
        *(warehouse.stage(feed.bronze, bronze[feed].coalesce(1)) for feed in FEEDS)
    )
    load_silver(warehouse, AS_OF)


def keys(warehouse, dimension):
    return dict(
        warehouse.read(dimension.table)[dimension.business_key, dimension.key].collect()
    )


def get_latest_audit_entry(warehouse):
    return (
        AuditLog(warehouse)
        .status("gold")
        .filter(f"table_name = '{FACT_SALES.name}'")
        .first()
    )


def test_rejected_release_is_reported_and_preserves_previous_release(spark, warehouse):
    release_checked_star(
        warehouse, clean_layer(create_bronze_layer(spark, BRONZE), AS_OF)
    )
    invalid_bronze = create_bronze_layer(spark, BRONZE | {SALES: BRONZE[SALES][6:7]})
    with pytest.raises(ReleaseRefusedError, match="fact_sales not_empty"):
        release_checked_star(warehouse, clean_layer(invalid_bronze, AS_OF))

    assert as_multiset(warehouse.read(FACT_SALES)) == as_multiset(GOLD[FACT_SALES][:3])
    [quarantined_row] = warehouse.read(QUARANTINED_SALES).collect()
    assert quarantined_row.violated == ["unknown_product", "sales_measures"]
    assert as_multiset(warehouse.read(GATE_OUTCOMES)) == as_multiset(
        [("2024-04-01", "unknown_product", 1, 10, 0)]
    )
    assert get_latest_audit_entry(warehouse).error_class == "ReleaseRefusedError"


def test_erasure_retry_after_crash_removes_all_pii_copies(
    spark, warehouse, monkeypatch
):
    def read_stored_values():
        files = Path(urlparse(str(warehouse.root)).path).rglob("*.parquet")
        return {
            str(value)
            for file in files
            for column in pq.read_table(file)
            for value in column
        }

    def crash(*_, **__):
        raise OSError("made-up crash")

    dormant_rows = {
        CUSTOMERS: [
            (6, "CU06", "Gil", "Ux", "S", "M", "2020-01-01"),
            (7, "CU01", "Hal", "Vy", "S", "M", "2020-01-01"),
        ],
        DEMOGRAPHICS: [("NASCU06", "1966-06-06", "M")],
    }
    pii_values = {"Gil", "Ux", "Hal", "Vy", "1966-06-06"}
    load_warehouse(warehouse, build_bronze_with_extra_rows(spark, dormant_rows))
    publish_star(warehouse)
    publish_marts(warehouse, AS_OF, ["flat_sales"])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(warehouse, "discard_own_superseded", crash)
        erasure.erase_dormant_customers(warehouse, date(2022, 1, 1))
    assert pii_values <= read_stored_values()

    assert erasure.erase_dormant_customers(warehouse, date(2022, 1, 1)) == []
    assert not pii_values & read_stored_values()
    customers_df = warehouse.read(DIM_CUSTOMERS).filter("customer_id IN (1, 3, 6, 7)")
    assert as_multiset(customers_df["first_name", "birthdate"]) == as_multiset(
        [("Ana", "1980-05-05"), ("Cy", None), (None, None), (None, "1980-05-05")]
    )
    assert as_multiset(warehouse.read(FACT_SALES)) == as_multiset(GOLD[FACT_SALES])
    rebuilt_df = CUSTOMER.with_keys(clean_layer(read_bronze_layer(warehouse), AS_OF))
    assert as_multiset(warehouse.read(DIM_CUSTOMERS)) == as_multiset(rebuilt_df)


def test_erasure_reports_but_does_not_delete_copies_from_earlier_runs(
    spark, warehouse, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(warehouse_module, "_RUN_ID", "earlier")
        load_warehouse(warehouse, create_bronze_layer(spark, BRONZE))
    remaining_folders = erasure.erase_dormant_customers(warehouse, date(2030, 1, 1))
    assert len(remaining_folders) == 4 and set(remaining_folders) == set(
        warehouse.superseded_folders()
    )
