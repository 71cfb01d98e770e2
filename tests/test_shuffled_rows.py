"""Tests that jobs avoid shuffling most order lines, even when lookups are too large to broadcast."""

import uuid
from collections import Counter
from collections.abc import Callable
from datetime import date

import pytest
from pyspark.sql.functions import input_file_name, lit

from smeltery.loads.audit import AuditLog
from smeltery.loads.erasure import erase_dormant_customers
from smeltery.loads.silver import load_silver
from smeltery.models.recommendations import recommend_products
from smeltery.plans.star import CUSTOMER, DIMENSIONS, customer_rows
from smeltery.queries import gold, marts, quality, streams
from smeltery.queries.inputs import EXTRACTED_AT, build_silver_layer, build_derived_star
from smeltery.queries.reference_sql import reference_sql
from smeltery.schemas import (
    CUSTOMERS,
    DEMOGRAPHICS,
    FACT_SALES,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Table,
)
from smeltery.sources.layers import read_extract
from smeltery.streaming.inbox import replay_as_stream
from smeltery.streaming.sales import append_facts
from tests.helpers import (
    as_multiset,
    csv_line,
    create_df,
    explain_plan,
    run_sql,
    settings,
    write_data_folder,
)

NUM_ORDER_LINES = 200_000
# Too small to broadcast all products, or all customers as arrays.
SMALL_BROADCAST_CONF = {"spark.smeltery.broadcast.maxBytes": "8000"}
# Without the sort split limit, Spark would read all order lines in one task.
SMALL_SORT_SPLIT_CONF = {
    "spark.sql.files.minPartitionNum": "1",
    "spark.smeltery.sort.splitBytes": "20000",
}


@pytest.fixture(autouse=True)
def small_broadcasts(spark):
    broadcast_conf = {
        "spark.smeltery.broadcast.maxBytes": "40000",
        "spark.sql.autoBroadcastJoinThreshold": "1",
    }
    with settings(spark, broadcast_conf):
        yield


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    """Write synthetic sales for 2,000 customers, with a hot customer key, orphans and duplicate IDs."""

    def make_order_line(n: int) -> tuple:
        product_key = (
            None if n % 997 == 0 else f"P{n // 10 % 405 if n % 10 == 0 else n % 50}"
        )
        customer_id = None if n % 991 == 0 else 7 if n % 9 == 0 else n // 4 % 2010
        order_date = 20210105 if n // 4 % 2 else 20230105
        return (
            f"SO{n // 4}",
            product_key,
            customer_id,
            order_date,
            order_date + 1,
            order_date + 2,
            6,
            2,
            3,
        )

    feed_rows = map(make_order_line, range(0, NUM_ORDER_LINES + 20_000, 100))
    feed_lines = enumerate(map(csv_line, [SALES.bronze.columns, *feed_rows]), start=1)
    file_name = f"{SALES.folder}/{SALES.file_stem}.csv"
    tables = {
        "feed_lines": [(file_name, n, SALES.name, text) for n, text in feed_lines],
        SALES.name: list(map(make_order_line, range(NUM_ORDER_LINES))),
        CUSTOMERS.name: [
            (n, f"C{n}", "Ann", "Lee", "S", "F", "2020-01-01") for n in range(2000)
        ],
        LOCATIONS.name: [
            (f"C{n}", country) for n in range(0, 2000, 90) for country in ("DE", "US")
        ],
        PRODUCTS.name: [
            (
                n,
                f"AA-B{n // 400}-P{n % 400 * (1 + 19 * (n // 400))}",
                "Bell",
                1,
                "R",
                None,
                None,
            )
            for n in range(410)
        ],
    }
    return write_data_folder(tmp_path_factory.mktemp("shop"), tables)


def count_shuffled_rows(spark, query: Callable, data_dir: str) -> int:
    """Assert that a query matches its reference SQL and return the number of rows it shuffled."""
    columns, expected = run_sql(data_dir, reference_sql(query.__name__))
    actual, shuffled_rows = run_with_metric(
        spark, lambda: query(spark, data_dir).select(*columns).toArrow()
    )
    assert Counter(zip(*actual.to_pydict().values())) == Counter(expected)
    return shuffled_rows


def run_with_metric(
    spark, job: Callable[[], object], metric: str = "shuffleWriteRecords"
) -> tuple:
    """Run a job and return its result and the given metric summed over all its stages."""
    context = spark.sparkContext
    group_id = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        result = job()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    return result, sum_job_group_metric(spark, group_id, metric)


def sum_job_group_metric(
    spark, group_id: str, metric: str = "shuffleWriteRecords"
) -> int:
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(group_id)
    ]
    assert jobs
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        getattr(context.statusStore().lastStageAttempt(stage_id), metric)()
        for stage_id in stage_ids
    )


def test_reading_upserted_table_shuffles_few_rows(spark, warehouse):
    table = Table("silver", "items", "id bigint, version int", merge_key="id")
    warehouse.replace(
        table,
        spark.range(NUM_ORDER_LINES).selectExpr("nullif(id, 1) AS id", "1 AS version"),
    )
    for version, step in [(2, 100), (3, 200)]:
        updates_df = spark.range(0, NUM_ORDER_LINES, step).withColumn(
            "version", lit(version)
        )
        warehouse.publish(
            warehouse.stage_upsert(table, updates_df, warehouse.release())
        )

    actual, shuffled_rows = run_with_metric(
        spark, lambda: as_multiset(warehouse.read(table).groupBy("version").count())
    )
    assert actual == as_multiset([(1, NUM_ORDER_LINES - 2000), (2, 1000), (3, 1000)])
    assert shuffled_rows < NUM_ORDER_LINES / 4


def test_quality_gate_shuffles_few_rows(spark, shop):
    assert (
        count_shuffled_rows(spark, gold.gate_gold_release, shop) < NUM_ORDER_LINES / 2
    )


def test_single_valued_star_shuffles_order_lines_only_for_enrichment(spark, shop):
    assert (
        count_shuffled_rows(spark, gold.single_valued_star, shop)
        < 1.5 * NUM_ORDER_LINES
    )


def test_silver_load_counts_and_cleanses_rows_in_one_scan(spark, warehouse, tmp_path):
    tables = {
        SALES.name: [("SO1", "P1", 1, 20210105, 0, None, 6, 2, 3), [None] * 9] * 500,
        CUSTOMERS.name: [[None] * 7] * 3,
        LOCATIONS.name: [(None, None), ("C1", "DE"), ("C1", "DE")],
    }
    bronze = read_extract(spark, write_data_folder(tmp_path, tables))

    _, rows_read = run_with_metric(
        spark, lambda: load_silver(warehouse, EXTRACTED_AT, bronze), "inputRecords"
    )
    counts = dict(
        AuditLog(warehouse).status("silver").select("table_name", "rows_read").collect()
    )
    assert len(counts) == 6 and counts == {
        name: len(tables.get(name, [])) for name in counts
    }
    assert rows_read < 1.5 * len(tables[SALES.name])


def test_flat_sales_shuffles_hot_product_rows_once(spark, shop):
    assert count_shuffled_rows(spark, marts.flat_sales, shop) < 1.5 * NUM_ORDER_LINES


def test_flat_sales_samples_order_lines_once_for_both_dimensions(spark, shop):
    _, rows_read = run_with_metric(
        spark, lambda: marts.flat_sales(spark, shop), "inputRecords"
    )
    # Three scans: one for the sample, one for rare product keys and one for hot product keys.
    assert rows_read < 3.5 * NUM_ORDER_LINES


def test_recommendations_do_not_shuffle_score_vector_per_purchase(spark):
    sales_df = spark.range(NUM_ORDER_LINES).selectExpr(
        "id % 20000 AS sls_cust_id",
        "string(int(pow(5000, pmod(hash(id), 10000) / 10000))) AS sls_prd_key",
        "DATE'2024-01-01' AS sls_order_dt",
    )

    def count_recommendations() -> int:
        return recommend_products(sales_df, date(2024, 7, 1)).count()

    shuffle_conf = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        num_recommendations, shuffled_bytes = run_with_metric(
            spark, count_recommendations, "shuffleWriteBytes"
        )
    assert num_recommendations == 10 * 20_000
    assert shuffled_bytes < 200 * NUM_ORDER_LINES


def test_replay_adds_batches_to_respect_max_batch_size(spark, shop, tmp_path):
    batch_sizes = []
    max_batch_size = NUM_ORDER_LINES // 6
    rows_per_core = max_batch_size // spark.sparkContext.defaultParallelism
    stream_df = replay_as_stream(
        read_extract(spark, shop)[SALES],
        str(tmp_path / "inbox"),
        SALES,
        3,
        rows_per_core,
    )
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    writer = writer.option("checkpointLocation", str(tmp_path / "progress"))
    writer.trigger(availableNow=True).start().awaitTermination()

    assert sum(batch_sizes) == NUM_ORDER_LINES and max(batch_sizes) <= max_batch_size


def test_customer_report_shuffles_each_order_line_once(spark, shop):
    assert (
        count_shuffled_rows(spark, marts.customer_report, shop) < 1.2 * NUM_ORDER_LINES
    )


def test_streaming_key_lookup_shuffles_few_rows_across_batches(
    spark, shop, warehouse, tmp_path
):
    star = build_derived_star(spark, shop)
    for dimension in DIMENSIONS:
        warehouse.replace(dimension.table, star.dimension(dimension))
    stream_df = replay_as_stream(
        read_extract(spark, shop)[SALES], str(tmp_path / "inbox"), SALES, 3
    )
    query = append_facts(warehouse, stream_df)
    query.awaitTermination()

    assert sum_job_group_metric(spark, str(query.runId)) < NUM_ORDER_LINES / 4
    columns, expected = run_sql(shop, reference_sql("stream_fact_sales"))
    assert as_multiset(warehouse.read(FACT_SALES).select(*columns)) == as_multiset(
        expected
    )


def test_erasure_and_upstream_loads_shuffle_few_rows(spark, shop):
    assert (
        count_shuffled_rows(spark, gold.erase_dormant_customers, shop)
        < NUM_ORDER_LINES / 2
    )


def test_only_orphaned_rows_are_joined_to_large_dimensions(spark, shop):
    with settings(spark, {"spark.smeltery.broadcast.maxBytes": "2000"}):
        assert (
            count_shuffled_rows(spark, quality.check_fact_orphans, shop)
            < NUM_ORDER_LINES / 4
        )


def test_fact_key_lookup_shuffles_few_rows(spark, shop):
    assert count_shuffled_rows(spark, gold.fact_sales, shop) < NUM_ORDER_LINES / 4


def test_streaming_key_lookup_shuffles_few_rows_with_two_large_dimensions(
    spark, shop, warehouse, tmp_path
):
    star = build_derived_star(spark, shop)
    for dimension in DIMENSIONS:
        warehouse.replace(dimension.table, star.dimension(dimension))
    stream_df = replay_as_stream(
        read_extract(spark, shop)[SALES], str(tmp_path / "inbox"), SALES, 3
    )
    with settings(spark, SMALL_BROADCAST_CONF):
        query = append_facts(warehouse, stream_df)
        query.awaitTermination()

    assert sum_job_group_metric(spark, str(query.runId)) < NUM_ORDER_LINES / 4
    columns, expected = run_sql(shop, reference_sql("stream_fact_sales"))
    assert as_multiset(warehouse.read(FACT_SALES).select(*columns)) == as_multiset(
        expected
    )


def test_fact_batch_is_sorted_in_small_splits(spark, shop):
    original_max_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    with settings(spark, SMALL_SORT_SPLIT_CONF):
        facts_df = streams.stream_fact_sales(spark, shop)

    assert (
        max(
            num_rows
            for _, num_rows in facts_df.groupBy(input_file_name()).count().collect()
        )
        < NUM_ORDER_LINES / 4
    )
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == original_max_bytes


def test_customers_are_cleansed_once_and_joined_to_both_erp_tables_in_one_shuffle(
    spark, tmp_path
):
    ids = range(20_000)
    tables = {
        CUSTOMERS.name: [
            (n, f"C{n}", "Ann", "Lee", "S", "F", "2020-01-01") for n in ids
        ],
        DEMOGRAPHICS.name: [(f"NASC{n}", "1980-01-01", "F") for n in ids],
        LOCATIONS.name: [(f"C-{n}", "DE") for n in ids],
    }
    silver = build_silver_layer(spark, write_data_folder(tmp_path, tables))
    columns = ["customer_id", "country", "birthdate"]

    actual, shuffled_rows = run_with_metric(
        spark, lambda: as_multiset(customer_rows(silver).select(*columns))
    )
    assert actual == as_multiset((n, "Germany", "1980-01-01") for n in ids)
    assert shuffled_rows < 4.5 * len(ids)


def test_erasing_many_dormant_customers_avoids_shuffling_customer_rows(
    spark, warehouse
):
    ids = range(30_000)
    dates = [None, "2021-12-31", "2022-01-01"]
    customer_records = [(n, f"C{n}", "Ann", "Lee", "S", "F", dates[n % 3]) for n in ids]
    order_lines = [
        ("SO1", "P1", n, dates[n // 3 % 3], None, None, 6, 2, 3, None) for n in ids
    ]
    for table, rows in [
        (CUSTOMERS.bronze, customer_records),
        (SALES.silver, order_lines),
    ]:
        warehouse.replace(table, create_df(spark, table.ddl, rows))

    _, shuffled_rows = run_with_metric(
        spark, lambda: erase_dormant_customers(warehouse, date(2022, 1, 1))
    )
    erased_df = (
        warehouse.read(CUSTOMERS.bronze)
        .filter("cst_firstname IS NULL")
        .select("cst_id")
    )
    assert as_multiset(erased_df) == as_multiset(
        (n,) for n in ids if max(n % 3, n // 3 % 3) == 1
    )
    assert shuffled_rows < 1.5 * len(ids)


def test_fact_key_lookup_shuffles_few_rows_with_two_large_dimensions(spark, shop):
    with settings(spark, SMALL_BROADCAST_CONF):
        assert count_shuffled_rows(spark, gold.fact_sales, shop) < NUM_ORDER_LINES / 4


def test_single_large_file_is_sorted_in_splits(spark, warehouse):
    unsorted_table = Table("silver", "items", "id bigint")
    sorted_table = Table("gold", "items", unsorted_table.ddl, sorted_by="id")
    original_max_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    df = warehouse.replace(unsorted_table, spark.range(1_200_000, numPartitions=1))
    with settings(spark, SMALL_SORT_SPLIT_CONF):
        rows_per_file = (
            warehouse.replace(sorted_table, df)
            .groupBy(input_file_name())
            .count()
            .collect()
        )

    assert sorted(num_rows for _, num_rows in rows_per_file) == [
        200_000,
        500_000,
        500_000,
    ]
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == original_max_bytes
