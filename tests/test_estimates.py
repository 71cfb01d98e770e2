"""Tests that approximate aggregations stay within their stated error bounds."""

from collections import defaultdict

import pytest

from smeltery.plans.estimates import heavy_keys
from smeltery.queries import estimates
from smeltery.queries.reference_sql import reference_sql
from smeltery.schemas import FEEDS
from tests.helpers import run_sql, write_data_folder
from tests.odd_rows import generate_edge_case_tables


@pytest.fixture(scope="module", params=["odd", "empty"])
def data_dir(request, tmp_path_factory, sample_data):
    if request.param == "empty":
        return write_data_folder(tmp_path_factory.mktemp("empty"), {})
    return write_data_folder(
        tmp_path_factory.mktemp("odd"),
        generate_edge_case_tables(3),
        sample_data / "sf0.01",
    )


def approx_count(exact_count: int):
    return pytest.approx(exact_count, rel=0.05, abs=2) if exact_count else 0


def test_approx_distinct_orders_and_customers_at_every_grouping_level(spark, data_dir):
    _, exact_rows = run_sql(
        data_dir,
        f"""SELECT grouping(month, country), month, country, count(*) AS lines,
                   count(DISTINCT order_number), count(DISTINCT customer_key)
            FROM (SELECT *, date_trunc('month', order_date)::DATE AS month
                  FROM ({reference_sql("flat_sales")}))
            GROUP BY CUBE (month, country) HAVING lines > 0""",
    )
    actual = {
        row[:3]: row[3:]
        for row in estimates.approx_distinct_kpis(spark, data_dir).collect()
    }
    assert actual == {
        row[:3]: (row[3], approx_count(row[4]), approx_count(row[5]))
        for row in exact_rows
    }


def test_column_cardinalities(spark, data_dir):
    counts_sql = " UNION ALL ".join(
        f"SELECT '{feed.name}', '{name}', count({name}), count(DISTINCT {name}) FROM {feed.name}"
        for feed in FEEDS
        for name in feed.bronze.columns
    )
    actual = estimates.approx_column_cardinality(spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in actual} == {
        row[:2]: (row[2], approx_count(row[3]))
        for row in run_sql(data_dir, counts_sql)[1]
    }


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    _, orders = run_sql(
        data_dir,
        f"""SELECT date_trunc('month', order_date)::DATE, total_amount
            FROM ({reference_sql("order_summary")}) WHERE total_amount IS NOT NULL""",
    )
    amounts_by_month = defaultdict(list)
    for month, amount in orders:
        amounts_by_month[month].append(amount)

    actual = estimates.approx_order_value_quantiles(spark, data_dir).collect()
    assert {row[0]: row[1] for row in actual} == {
        month: len(amounts) for month, amounts in amounts_by_month.items()
    }
    for month, count, *quantiles in actual:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in amounts_by_month[month]
            assert (
                sum(amount < value for amount in amounts_by_month[month])
                <= (probability + 0.002) * count
            )
            assert (
                sum(amount <= value for amount in amounts_by_month[month])
                >= (probability - 0.002) * count
            )


def test_heavy_hitter_frequencies_are_within_tolerance(spark, data_dir):
    _, exact_rows = run_sql(
        data_dir,
        """SELECT kind, key, count(*) / (SELECT count(*) FROM crm_sales_details)
           FROM (SELECT unnest(['customer', 'product']) AS kind,
                        unnest([sls_cust_id::VARCHAR, upper(rtrim(sls_prd_key, ' '))]) AS key
                 FROM crm_sales_details)
           WHERE key IS NOT NULL GROUP BY kind, key""",
    )
    exact_shares = {row[:2]: row[2] for row in exact_rows}
    heavy_hitters = estimates.approx_heavy_keys(spark, data_dir).collect()
    approx_shares = {row[:2]: row[2] / row[3] for row in heavy_hitters}

    assert {key for key in exact_shares if exact_shares[key] >= 0.01} <= set(
        approx_shares
    )
    assert all(
        exact_shares[key] >= 0.005
        and abs(exact_shares[key] - approx_shares[key]) <= 0.0025
        for key in approx_shares
    )


def test_detects_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    sales_df = spark.range(400_000, numPartitions=4).selectExpr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS sls_cust_id",
        "if(id % 2 = 0, NULL, string(id)) AS sls_prd_key",
    )
    [heavy_hitter] = heavy_keys(sales_df).collect()
    assert tuple(heavy_hitter) == (
        "customer",
        "-1",
        pytest.approx(4000, abs=1000),
        400_000,
    )
