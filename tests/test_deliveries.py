"""Tests for merging deliveries into the sample warehouse: results, idempotency and partial runs."""

from datetime import datetime

import pytest

from smeltery.loads import customer_keys, pending_sales
from smeltery.loads.bronze import load_bronze
from smeltery.loads.silver import load_silver
from smeltery.plans.silver import clean_layer
from smeltery.schemas import CUSTOMERS, SALES
from smeltery.sources.layers import read_silver_layer
from tests.helpers import as_multiset, create_bronze_layer, write_feed
from tests.shop import AS_OF, BRONZE

LATER = datetime(2025, 4, 1)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Provide a helper that seeds a feed's silver table, writes a delivery and returns its directory."""

    def seed_and_write_delivery(feed, lines) -> str:
        load_silver(warehouse, AS_OF, create_bronze_layer(spark, BRONZE), [feed])
        write_feed(tmp_path / "delivery", feed, lines)
        return str(tmp_path / "delivery")

    return seed_and_write_delivery


def contents(warehouse):
    return {table: as_multiset(warehouse.read(table)) for table in warehouse.tables()}


def run_and_assert_idempotent(job, warehouse, *args):
    """Run a job twice, assert that the rerun changes no table, and return the first result."""
    result = job(warehouse, *args)
    first_run_snapshot = contents(warehouse)
    job(warehouse, *args)
    assert contents(warehouse) == first_run_snapshot
    return result


def test_new_customers_get_next_surrogate_keys_even_with_smaller_ids(
    spark, warehouse, deliver
):
    source_dir = deliver(
        CUSTOMERS, [f"{customer_id},,,,,," for customer_id in (9, 0, 0, 3, "")]
    )
    customer_keys.assign_customer_keys(
        warehouse, create_bronze_layer(spark, BRONZE)[CUSTOMERS]
    )
    keys_df = run_and_assert_idempotent(
        customer_keys.assign_delivered_customer_keys, warehouse, source_dir
    )

    assert as_multiset(keys_df) == as_multiset(
        [*((n, n, False) for n in range(1, 6)), (0, 6, True), (9, 7, True)]
    )


def test_pending_sales_are_released_for_late_arriving_customer(
    spark, warehouse, deliver
):
    source_dir = deliver(CUSTOMERS, ["9,OLD,,,,,2024-01-01", "9,CU09,,,,,2024-01-02"])
    load_silver(warehouse, AS_OF, create_bronze_layer(spark, BRONZE), [SALES])
    silver = read_silver_layer(warehouse)
    known_customers_df = silver[CUSTOMERS].filter("cst_id > 1")
    pending_sales.hold_unmatched_sales(warehouse, silver[SALES], known_customers_df)
    run_and_assert_idempotent(
        pending_sales.release_pending_sales, warehouse, source_dir
    )

    assert as_multiset(
        pending_sales.summarize_late_arriving_customers(warehouse)
    ) == as_multiset(
        [
            (1, 3, 240, "2021-06-01", False, None),
            (9, 1, None, "2024-05-01", True, "CU09"),
        ]
    )


def test_repeated_hold_adds_new_sales_and_preserves_released_sales(
    spark, warehouse, deliver
):
    def hold_and_release(sales_rows, late_customer_id):
        sales_df = clean_layer(create_bronze_layer(spark, {SALES: sales_rows}), AS_OF)[
            SALES
        ]
        pending_sales.hold_unmatched_sales(
            warehouse, sales_df, create_bronze_layer(spark, BRONZE)[CUSTOMERS]
        )
        pending_sales.release_pending_sales(
            warehouse, deliver(CUSTOMERS, [f"{late_customer_id},,,,,,"])
        )
        return as_multiset(
            pending_sales.summarize_late_arriving_customers(warehouse)[
                "customer_id", "line_count", "resolved"
            ]
        )

    customer_7_sale, customer_8_sale = (
        ("SO9", "P1", customer_id, 0, 0, 0, 5, 1, 5) for customer_id in (7, 8)
    )
    assert hold_and_release([*BRONZE[SALES], customer_8_sale], 9) == as_multiset(
        [(8, 1, False), (9, 1, True)]
    )
    second_batch = [*BRONZE[SALES], customer_8_sale, customer_8_sale, customer_7_sale]
    assert hold_and_release(second_batch, 8) == as_multiset(
        [(7, 1, False), (8, 2, True), (9, 1, True)]
    )
