"""Repeat purchase prediction: the probability that a customer buys again."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, datediff, when

from smeltery.functions.dates import date_literal
from smeltery.models.logistic import fit_probability
from smeltery.session import materialize

# Aggregates over a customer's distinct order dates. ``days_ago`` is relative to the cutoff.
_FEATURES = {
    "recency": "min(days_ago)",
    "tenure": "max(days_ago)",
    "order_days": "count(days_ago)",
    "order_days_in_year": "count_if(days_ago <= 365)",
    "order_days_in_quarter": "count_if(days_ago <= 91)",
}


def predict_repeat_purchases(
    sales_df: DataFrame, cutoff: date, until: date
) -> DataFrame:
    """Predict each existing customer's probability of buying in ``[cutoff, until)``.

    The model is trained on the preceding period of equal length, whose labels were all known at
    the cutoff. ``bought_again`` holds the actual outcome, for evaluation.
    """
    order_dates_df = sales_df.selectExpr(
        "sls_cust_id AS customer_id", "sls_order_dt AS day"
    ).dropna()
    order_dates_df = materialize(order_dates_df.distinct())
    train_df = _build_customer_features(
        order_dates_df, cutoff - (until - cutoff), cutoff
    )
    probability = fit_probability(train_df, list(_FEATURES), "bought_again")
    return _build_customer_features(order_dates_df, cutoff, until).select(
        "customer_id",
        "last_order_date",
        "bought_again",
        probability.alias("probability"),
    )


def _build_customer_features(
    order_dates_df: DataFrame, cutoff: date, until: date
) -> DataFrame:
    order_date = col("day")
    is_past = order_date < date_literal(cutoff)
    return (
        order_dates_df.filter(order_date < date_literal(until))
        .withColumn(
            "days_ago", when(is_past, datediff(date_literal(cutoff), order_date))
        )
        .groupBy("customer_id")
        .agg(
            F.max(when(is_past, order_date)).alias("last_order_date"),
            bool_or(~is_past).alias("bought_again"),
            *(F.expr(f"log1p({expr}) AS {name}") for name, expr in _FEATURES.items()),
        )
        .filter("last_order_date IS NOT NULL")
    )
