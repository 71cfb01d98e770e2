"""Tests for model accuracy against baselines on held-out data, data leakage and edge cases."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from smeltery.models.anomalies import score_anomalies
from smeltery.models.demand import forecast_demand
from smeltery.models.late_shipment import predict_late_shipments
from smeltery.models.logistic import fit_probability
from smeltery.models.recommendations import recommend_products
from smeltery.models.repeat_purchase import predict_repeat_purchases
from smeltery.plans.star import DerivedStar
from smeltery.queries import models
from smeltery.queries.inputs import build_silver_layer
from smeltery.queries.reference_sql import reference_sql
from smeltery.schemas import SALES
from smeltery.sources.layers import Layer
from tests.helpers import as_multiset, create_df, run_sql, write_data_folder
from tests.odd_rows import generate_edge_case_tables

# Each model's output column and its valid range (inclusive).
OUTPUTS = {
    models.customer_segments: ("segment", 0, 4),
    models.repeat_purchase_model: ("probability", 0, 1),
    models.late_shipment_model: ("probability", 0, 1),
    models.demand_forecast: ("forecast_quantity", 0, 1e12),
    models.product_recommendations: ("pick_rank", 1, 10),
    models.sales_anomaly_scores: ("anomaly_score", 0, 1e12),
}
SILVER_SALES = f"({reference_sql('silver_sales')})"


@pytest.fixture(scope="module")
def data_dir(sample_data):
    return str(sample_data / "sf0.01")


def replace_sales(silver: Layer, sales_df) -> Layer:
    return Layer(silver.spark, lambda feed: sales_df if feed is SALES else silver[feed])


def mean_squared_error(predicted, actual) -> float:
    return float(np.mean((np.array(predicted) - np.array(actual, dtype=float)) ** 2))


def squared_distances_to_centroids(points, labels):
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_segment_inertia_is_close_to_best_kmeans_restart(spark, data_dir):
    rows = models.customer_segments(spark, data_dir).collect()
    _, expected = run_sql(
        data_dir,
        f"""SELECT sls_cust_id, DATE '2025-01-01' - max(sls_order_dt),
                   count(DISTINCT sls_order_dt), sum(sls_sales)
            FROM {SILVER_SALES}
            WHERE sls_cust_id IS NOT NULL AND sls_sales > 0 AND year(sls_order_dt) < 2025
            GROUP BY ALL""",
    )
    assert as_multiset(row[:4] for row in rows) == as_multiset(expected)

    points = np.log1p([row[1:4] for row in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = np.array([row.segment for row in rows])
    restart_inertias = []
    for seed in range(20):
        labels = np.random.default_rng(seed).integers(5, size=len(points))
        for _ in range(60):
            labels = squared_distances_to_centroids(points, labels).argmin(axis=1)
        restart_inertias.append(
            squared_distances_to_centroids(points, labels).min(axis=1).sum()
        )

    distances = squared_distances_to_centroids(points, segments)
    assert set(segments) == set(range(5))
    assert np.mean(distances.argmin(axis=1) == segments) >= 0.95
    assert distances[np.arange(len(rows)), segments].sum() <= 1.25 * min(
        restart_inertias
    )


def test_logistic_fit_converges_with_many_rows_per_feature_value(spark):
    train_df = spark.range(2_000_000).selectExpr(
        "id % 5 AS x",
        "1 / (1 + exp(4 - x)) AS truth",
        "id div 5 % 1000 < 1000 * truth AS outcome",
    )
    abs_error = F.abs(fit_probability(train_df, ["x"], "outcome") - col("truth"))
    assert train_df.select(F.max(abs_error)).first()[0] < 0.005


def test_repeat_purchase_model_beats_baseline_without_leakage(spark, data_dir):
    rows = models.repeat_purchase_model(spark, data_dir).collect()
    _, expected = run_sql(
        data_dir,
        f"""SELECT sls_cust_id, max(sls_order_dt) FILTER (sls_order_dt < '2024-07-01') AS latest,
                   bool_or(sls_order_dt BETWEEN '2024-07-01' AND '2024-12-31')
            FROM {SILVER_SALES} WHERE sls_cust_id IS NOT NULL
            GROUP BY sls_cust_id HAVING latest IS NOT NULL""",
    )
    assert as_multiset(row[:3] for row in rows) == as_multiset(expected)
    labels = [row.bought_again for row in rows]
    assert mean_squared_error(
        [row.probability for row in rows], labels
    ) <= 0.8 * np.var(labels)

    history_df = build_silver_layer(spark, data_dir)[SALES].filter(
        "sls_order_dt < '2024-07-01'"
    )
    predictions_df = predict_repeat_purchases(
        history_df, date(2024, 7, 1), date(2025, 1, 1)
    )
    assert as_multiset(
        predictions_df.select("customer_id", "probability")
    ) == as_multiset((row[0], row[3]) for row in rows)


def test_late_shipment_model_beats_baseline_without_ship_date_leakage(spark, data_dir):
    rows = models.late_shipment_model(spark, data_dir).collect()
    _, orders = run_sql(
        data_dir,
        f"""SELECT order_number, order_date, shipped_late FROM ({reference_sql("order_summary")})
            WHERE order_date IS NOT NULL AND shipped_late IS NOT NULL""",
    )
    assert as_multiset(row[:3] for row in rows) == as_multiset(
        order for order in orders if order[1].year == 2024
    )
    labels = [row.shipped_late for row in rows]
    base_rate = np.mean(
        [is_late for _, order_date, is_late in orders if order_date.year < 2024]
    )
    model_mse = mean_squared_error([row.probability for row in rows], labels)
    assert model_mse <= 0.92 * mean_squared_error(base_rate, labels)

    silver = build_silver_layer(spark, data_dir)
    delayed_ship_date = expr(
        "if(year(sls_order_dt) >= 2024, sls_ship_dt + 99, sls_ship_dt)"
    )
    perturbed_silver = replace_sales(
        silver, silver[SALES].withColumn("sls_ship_dt", delayed_ship_date)
    )
    predictions_df = predict_late_shipments(
        perturbed_silver, date(2024, 1, 1), date(2025, 1, 1)
    )
    assert as_multiset(
        predictions_df.select("order_number", "probability")
    ) == as_multiset((row[0], row[3]) for row in rows)


def test_demand_forecast_beats_mean_baseline_without_leakage(spark, data_dir):
    rows = models.demand_forecast(spark, data_dir).collect()
    _, expected = run_sql(
        data_dir,
        f"""SELECT upper(rtrim(category_id, ' ')) AS series, make_date(2024, target, 1) AS month,
                   sum(if(year(order_date) = 2024 AND month(order_date) = target, quantity, 0)),
                   sum(if(order_date BETWEEN '2023-10-01' AND '2024-09-30', quantity, 0)) / 12
            FROM (SELECT *, unnest([10, 11, 12]) AS target FROM ({reference_sql("flat_sales")}))
            WHERE category_id IS NOT NULL AND quantity > 0
            GROUP BY series, target HAVING min(order_date) < '2024-10-01'""",
    )
    assert as_multiset(row[:3] for row in rows) == as_multiset(
        row[:3] for row in expected
    )
    baseline_error = sum(abs(actual - baseline) for *_, actual, baseline in expected)
    assert (
        sum(abs(actual - forecast) for *_, actual, forecast in rows)
        <= 0.8 * baseline_error
    )

    silver = build_silver_layer(spark, data_dir)
    historical_silver = replace_sales(
        silver, silver[SALES].filter("sls_order_dt < '2024-10-01'")
    )
    forecast_df = forecast_demand(
        DerivedStar(historical_silver), date(2024, 10, 1)
    ).drop("actual_quantity")
    assert as_multiset(forecast_df) == as_multiset((*row[:2], row[3]) for row in rows)


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, data_dir
):
    _, order_lines = run_sql(
        data_dir,
        f"""SELECT sls_cust_id, upper(rtrim(sls_prd_key, ' ')), sls_order_dt < '2024-07-01'
            FROM {SILVER_SALES}
            WHERE sls_cust_id IS NOT NULL AND sls_prd_key IS NOT NULL
              AND year(sls_order_dt) < 2025""",
    )
    train_purchases = defaultdict(set)
    test_purchases = defaultdict(set)
    recommendations = defaultdict(dict)
    for customer, product, is_training in order_lines:
        (train_purchases if is_training else test_purchases)[customer].add(product)
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    rows = models.product_recommendations(spark, data_dir).collect()
    for customer, rank, product in rows:
        recommendations[customer][product] = rank

    assert len(rows) == 10 * len(train_purchases)
    hits = baseline_hits = 0
    for customer, products in train_purchases.items():
        candidates = [
            product for product in popular_products if product not in products
        ]
        assert sorted(recommendations[customer].values()) == list(range(1, 11))
        assert set(recommendations[customer]) <= set(candidates)
        hits += bool(test_purchases[customer] & set(recommendations[customer]))
        baseline_hits += bool(test_purchases[customer] & set(candidates[:10]))
    assert hits > 1.2 * baseline_hits


def test_recommendations_for_heavy_buyer_favor_preferences_over_popularity(spark):
    road, trail = (
        [f"{category}{n:03d}" for n in range(320)] for category in ("ROAD", "TRAIL")
    )
    purchases = {n: [road[0], road[1 + n % 10]] for n in range(100)}
    purchases |= {n: [trail[0], trail[305 + n % 10]] for n in range(100, 150)}
    purchases[999] = [road[0], *trail[:300]]
    order_lines = [
        (customer, product, "2024-01-01")
        for customer in purchases
        for product in purchases[customer]
    ]
    sales_df = create_df(
        spark, "sls_cust_id bigint, sls_prd_key string, sls_order_dt date", order_lines
    )

    recommendations_df = recommend_products(
        sales_df, date(2024, 7, 1), tastes=2
    ).filter("customer_id = 999")
    assert as_multiset(
        recommendations_df.select("pick_rank", "product_number")
    ) == as_multiset(enumerate(trail[305:315], 1))


def test_recommends_all_unpurchased_products_when_few_remain(spark, join_strategy):
    unpurchased = {"P7", "P50", "P99"}
    products = {f"P{n}" for n in range(100)}
    purchases = {1: products, 2: products - unpurchased, 3: {"P1"}}
    order_lines = [
        (customer, product, "2024-01-01")
        for customer in purchases
        for product in purchases[customer]
    ]
    sales_df = create_df(
        spark, "sls_cust_id bigint, sls_prd_key string, sls_order_dt date", order_lines
    )

    recommendations = recommend_products(sales_df, date(2024, 7, 1), tastes=2).collect()
    assert Counter(row.customer_id for row in recommendations) == {2: 3, 3: 10}
    assert {
        row.product_number for row in recommendations if row.customer_id == 2
    } == unpurchased
    assert {row.pick_rank for row in recommendations if row.customer_id == 2} == {
        1,
        2,
        3,
    }


def test_anomaly_scoring_flags_tenfold_prices_but_not_normal_rows(spark, data_dir):
    silver = build_silver_layer(spark, data_dir)
    outliers_df = (
        silver[SALES]
        .filter("sls_ord_num LIKE '%00'")
        .withColumns(
            {
                "sls_ord_num": lit("mistyped"),
                "sls_price": expr("sls_price * 10"),
                "sls_sales": expr("sls_sales * 10"),
            }
        )
    )
    scores_df = score_anomalies(replace_sales(silver, silver[SALES].union(outliers_df)))
    grouped = scores_df.groupBy(expr("sls_ord_num <=> 'mistyped'"))
    anomaly_rates = dict(grouped.agg(expr("avg(int(is_anomaly))")).collect())

    assert anomaly_rates[True] > 0.95
    assert anomaly_rates[False] < 0.01


@pytest.mark.parametrize("model", OUTPUTS, ids=lambda model: model.__name__)
@pytest.mark.parametrize("data", ["odd", "one line", "empty"])
def test_model_outputs_are_in_range_on_degenerate_data(spark, tmp_path, model, data):
    single_row = [("S1", "P1", 1, 20240105, 20240106, 20240107, 5, 1, 5)]
    datasets = {
        "odd": generate_edge_case_tables(4),
        "one line": generate_edge_case_tables(4) | {SALES.name: single_row},
        "empty": {},
    }
    column, min_value, max_value = OUTPUTS[model]

    rows = model(spark, write_data_folder(tmp_path, datasets[data])).collect()
    assert all(min_value <= row[column] <= max_value for row in rows)
    assert bool(rows) == (data == "odd") or data == "one line"
