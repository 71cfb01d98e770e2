"""Jobs that fit each model on a data directory. Predictions use the last months as a holdout."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from smeltery.models.anomalies import score_anomalies
from smeltery.models.demand import forecast_demand
from smeltery.models.late_shipment import predict_late_shipments
from smeltery.models.recommendations import recommend_products
from smeltery.models.repeat_purchase import predict_repeat_purchases
from smeltery.models.segments import segment_customers
from smeltery.queries.inputs import EXTRACTED_AT, build_silver_layer, build_derived_star
from smeltery.schemas import SALES


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM).

    One row per paying customer. Segments are numbered in ascending order of typical spend.
    """
    return segment_customers(build_silver_layer(spark, data_dir)[SALES], EXTRACTED_AT)


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of a repeat purchase in the six-month holdout period.

    ``probability`` is based only on earlier orders, and ``bought_again`` is the observed outcome.
    """
    sales_df = build_silver_layer(spark, data_dir)[SALES]
    return predict_repeat_purchases(sales_df, _months_ago(6), _months_ago(0))


def late_shipment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of late shipment for each order in the one-year holdout period.

    The model is trained on earlier years and uses only features available at order time.
    """
    return predict_late_shipments(
        build_silver_layer(spark, data_dir), _months_ago(12), _months_ago(0)
    )


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast monthly units per subcategory for the three-month holdout period.

    Forecasts use only earlier sales and are returned alongside the actuals.
    """
    return forecast_demand(build_derived_star(spark, data_dir), _months_ago(3))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unpurchased products per customer, as of six months before the extract.

    Uses collaborative filtering on purchase history and ranks the best match first.
    """
    return recommend_products(
        build_silver_layer(spark, data_dir)[SALES], _months_ago(6)
    )


def sales_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each order line that passes the rule-based checks.

    Price, quantity and delivery times are compared with typical values. Flagged lines include a
    ``reason``, such as a price that is ten times too high.
    """
    return score_anomalies(build_silver_layer(spark, data_dir))


def _months_ago(months: int) -> date:
    year, month = divmod(EXTRACTED_AT.year * 12 + EXTRACTED_AT.month - 1 - months, 12)
    return date(year, month + 1, 1)
