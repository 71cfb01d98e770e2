"""Tests for exactly-once stream processing, including crashes just before and after a commit."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from smeltery.loads.silver import load_silver
from smeltery.plans.silver import clean_layer
from smeltery.schemas import (
    CUSTOMERS,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_SALES,
    LOAD_TIME,
    SALES,
)
from smeltery.streaming import customers, sales
from smeltery.streaming.inbox import read_inbox, replay_as_stream
from tests.helpers import (
    arrow_table,
    as_multiset,
    csv_line,
    create_df,
    create_bronze_layer,
    settings,
    write_feed,
)
from tests.shop import AS_OF, BRONZE, GOLD, SILVER


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def arriving(spark, tmp_path):
    """Return a factory for streams that emit each given list of raw rows as one micro-batch."""

    def create_stream(feed, *batches):
        (tmp_path / "inbox").mkdir()
        for batch_id, rows in enumerate(batches):
            pq.write_table(
                arrow_table(feed.raw_ddl, rows), tmp_path / f"inbox/{batch_id}.parquet"
            )
        return read_inbox(spark, str(tmp_path / "inbox"), feed, files_per_batch=1)

    return create_stream


@pytest.fixture
def run_with_crashes(warehouse, monkeypatch):
    """Return a stream runner that injects crashes after publishing batch 0 and before publishing batch 1."""
    original_publish = warehouse.publish

    def publish_and_crash(*changes, batches=None):
        if not batches:
            return original_publish(*changes)
        if 0 in batches.values():
            original_publish(*changes, batches=batches)
        raise OSError("made-up crash")

    def run(start_query):
        with monkeypatch.context() as patch:
            patch.setattr(warehouse, "publish", publish_and_crash)
            for _ in range(2):
                with pytest.raises(StreamingQueryException, match="made-up crash"):
                    start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def test_sales_files_and_rejects_are_ingested_exactly_once(
    warehouse, tmp_path, run_with_crashes
):
    lines = [csv_line(row) for row in BRONZE[SALES]]
    write_feed(tmp_path, SALES, [*lines[:4], "not a sale"], "_1")
    write_feed(tmp_path, SALES, [*lines[4:], ""], "_2")
    run_with_crashes(
        lambda: sales.ingest_sales_files(warehouse, str(tmp_path), files_per_batch=1)
    )

    write_feed(tmp_path, SALES, lines[:1], "_3")
    sales.ingest_sales_files(warehouse, str(tmp_path)).awaitTermination()

    silver_df = warehouse.read(SALES.silver).drop(LOAD_TIME)
    assert as_multiset(silver_df) == as_multiset(SILVER[SALES] + SILVER[SALES][:1])
    rejects_df = warehouse.read(SALES.delivery_quarantine).select(
        "file_name", "line_text"
    )
    assert as_multiset(rejects_df) == as_multiset(
        [
            ("source_crm/sales_details_1.csv", "not a sale"),
            ("source_crm/sales_details_2.csv", ""),
        ]
    )


def test_silver_reload_preserves_streamed_sales(spark, warehouse, tmp_path):
    warehouse.replace(SALES.bronze, create_bronze_layer(spark, BRONZE)[SALES])
    write_feed(tmp_path, SALES, [csv_line(BRONZE[SALES][0])])
    for _ in range(2):
        load_silver(warehouse, AS_OF, feeds=[SALES])
        sales.ingest_sales_files(warehouse, str(tmp_path)).awaitTermination()
        silver_df = warehouse.read(SALES.silver).drop(LOAD_TIME)
        assert as_multiset(silver_df) == as_multiset(SILVER[SALES] + SILVER[SALES][:1])


def test_file_with_old_modification_time_is_ingested(warehouse, tmp_path):
    write_feed(tmp_path, SALES, [csv_line(BRONZE[SALES][0])], "_new")
    sales.ingest_sales_files(warehouse, str(tmp_path)).awaitTermination()
    os.utime(
        write_feed(tmp_path, SALES, [csv_line(BRONZE[SALES][1])], "_restored"),
        (1e9, 1e9),
    )
    sales.ingest_sales_files(warehouse, str(tmp_path)).awaitTermination()

    assert as_multiset(warehouse.read(SALES.silver).drop(LOAD_TIME)) == as_multiset(
        SILVER[SALES][:2]
    )


def test_rejected_line_does_not_fail_stream(spark, warehouse, tmp_path):
    overflow_line = f"SO1,P1,no id,,,,1,2,{2**31 - 1}"
    for suffix in ("_1", "_2"):
        write_feed(tmp_path, SALES, [overflow_line], suffix)
    original_conf = spark.conf.getAll
    sales.ingest_sales_files(warehouse, str(tmp_path)).awaitTermination()

    rejects_df = warehouse.read(SALES.delivery_quarantine)
    assert as_multiset(rejects_df.select("line_text")) == as_multiset(
        [(overflow_line,)] * 2
    )
    assert spark.conf.getAll == original_conf


def test_streamed_facts_match_batch_fact_table(
    spark, warehouse, arriving, run_with_crashes
):
    for table in (DIM_CUSTOMERS, DIM_PRODUCTS):
        warehouse.replace(table, create_df(spark, table.ddl, GOLD[table]))
    stream_df = arriving(SALES, BRONZE[SALES][5:], BRONZE[SALES][:5])
    run_with_crashes(lambda: sales.append_facts(warehouse, stream_df))

    assert as_multiset(warehouse.read(FACT_SALES)) == as_multiset(GOLD[FACT_SALES])


def test_out_of_order_record_does_not_overwrite_newer_record(
    warehouse, arriving, run_with_crashes
):
    records = BRONZE[CUSTOMERS]
    stream_df = arriving(CUSTOMERS, records[1:2], records[:1], records[1:])
    run_with_crashes(lambda: customers.maintain_latest_customers(warehouse, stream_df))

    expected = [(*row, 4 if row[0] == 1 else 1) for row in SILVER[CUSTOMERS]]
    assert as_multiset(warehouse.read(customers.LATEST_CUSTOMERS)) == as_multiset(
        expected
    )


def test_late_arriving_row_updates_aggregate_for_its_order_date(
    spark, warehouse, arriving, run_with_crashes
):
    early_row, unknown_product_row, null_amount_row = (
        BRONZE[SALES][n] for n in (0, 6, 7)
    )
    stream_df = arriving(
        SALES, [early_row], [unknown_product_row, null_amount_row], [early_row]
    )
    products_df = create_df(spark, DIM_PRODUCTS.ddl, GOLD[DIM_PRODUCTS])
    run_with_crashes(
        lambda: sales.maintain_daily_sales(warehouse, stream_df, products_df)
    )

    assert as_multiset(warehouse.read(sales.DAILY_CATEGORY_SALES)) == as_multiset(
        [
            ("2021-06-01", "Bikes", 2, 400, 4),
            ("2024-04-01", None, 1, 10, 0),
            ("2024-05-01", "Bikes", 1, None, 2),
        ]
    )


def test_monitor_detects_duplicates_across_restarts(
    spark, warehouse, arriving, run_with_crashes
):
    null_row = (None,) * 9
    stream_df = arriving(
        SALES, [*BRONZE[SALES], null_row], [BRONZE[SALES][0]] * 2 + [null_row]
    )
    master_data = clean_layer(create_bronze_layer(spark, BRONZE), AS_OF)
    run_with_crashes(lambda: sales.monitor_sales(warehouse, stream_df, master_data))

    assert as_multiset(warehouse.read(sales.SALES_MONITOR)) == as_multiset(
        [
            ("sales_dates", 13, 1, False),
            ("sales_measures", 13, 7, False),
            ("unknown_customer", 13, 3, False),
            ("unknown_product", 13, 3, False),
            ("repeated_line", 13, 3, False),
        ]
    )


def test_replay_produces_multiple_batches(spark, warehouse, tmp_path):
    stream_df = replay_as_stream(
        create_bronze_layer(spark, BRONZE)[CUSTOMERS],
        f"{tmp_path}/inbox",
        CUSTOMERS,
        batches=3,
    )
    customers.maintain_latest_customers(warehouse, stream_df).awaitTermination()
    assert warehouse.release().batches == {"latest_customers": 2}


def test_state_partitions_apply_without_changing_session_conf(
    spark, warehouse, arriving
):
    stream_df = arriving(CUSTOMERS, BRONZE[CUSTOMERS])
    query = customers.maintain_latest_customers(
        warehouse, stream_df, state_partitions=3
    )
    query.awaitTermination()

    assert query.lastProgress.stateOperators[0].numShufflePartitions == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"


def test_stream_fails_to_start_when_checkpoint_is_missing(warehouse, arriving):
    warehouse.publish(batches={"latest_customers": 0})
    with pytest.raises(RuntimeError, match="lost its checkpoint"):
        customers.maintain_latest_customers(
            warehouse, arriving(CUSTOMERS, BRONZE[CUSTOMERS])
        )
