"""Late shipment prediction: the probability that an order ships after its due date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, col, count_if, explode, expr, log

from smeltery.functions.dates import date_literal
from smeltery.models.logistic import fit_probability
from smeltery.operators.joins import Lookup, join_lookups
from smeltery.plans.orders import order_summary
from smeltery.plans.star import CUSTOMER, PRODUCT, build_unique_lookup
from smeltery.schemas import SALES
from smeltery.session import in_parallel, materialize
from smeltery.sources.layers import Layer

# Features available at the time an order is placed.
_FEATURES = {
    "destination": "country",
    "season": "month(order_date)",
    "lead_time": "datediff(due_date, order_date)",
    "contents": "category_mix",
}
# Pseudo-count of orders per feature value, which shrinks rare values toward the global mean.
_PRIOR_ORDERS = 30


def predict_late_shipments(silver: Layer, cutoff: date, until: date) -> DataFrame:
    """Predict the late shipment probability of each order placed in ``[cutoff, until)``.

    Features are target-encoded as the log-odds of late shipment among earlier orders, then passed
    to a logistic regression. ``shipped_late`` holds the actual outcome.
    """
    is_train = col("order_date") < date_literal(cutoff)
    metrics = Observation()
    orders_df = _build_labelled_orders(silver).filter(
        col("order_date") < date_literal(until)
    )
    orders_df = materialize(
        orders_df.observe(
            metrics,
            count_if(is_train).alias("orders"),
            count_if(is_train & col("shipped_late")).alias("late"),
        )
    )
    late_rate = (metrics.get["late"] + 1) / (metrics.get["orders"] + 2)
    encoding = _fit_target_encoding(orders_df.filter(is_train), late_rate)
    features_df = (
        join_lookups(
            orders_df,
            *((_feature_key(name), encoding.renamed(risk=name)) for name in _FEATURES),
        )
        .fillna(0.0, list(_FEATURES))
        .withColumn("size", log("line_count"))
    )
    probability = fit_probability(
        features_df.filter(is_train), [*_FEATURES, "size"], "shipped_late"
    )
    return features_df.filter(~is_train).select(
        "order_number", "order_date", "shipped_late", probability.alias("probability")
    )


def _build_labelled_orders(silver: Layer) -> DataFrame:
    """Return orders with a known outcome, along with their country and a category bitmask."""
    category_lookup, country_lookup = in_parallel(
        silver.spark,
        [
            lambda: build_unique_lookup(silver, PRODUCT, "category"),
            lambda: build_unique_lookup(silver, CUSTOMER, "country"),
        ],
    )
    category_mix = expr(
        "bit_or(shiftleft(1L, pmod(hash(category), 64))) AS category_mix"
    )
    orders_df = order_summary(
        join_lookups(silver[SALES], ("sls_prd_key", category_lookup)), category_mix
    )
    orders_df = orders_df.drop("shipping_date", "total_amount", "total_quantity")
    labelled_df = orders_df.filter("shipped_late IS NOT NULL")
    return join_lookups(labelled_df, ("customer_id", country_lookup), costly=True).drop(
        "customer_id"
    )


def _fit_target_encoding(orders_df: DataFrame, late_rate: float) -> Lookup:
    """Compute each feature value's smoothed log-odds of late shipment relative to all orders."""
    values_df = orders_df.withColumn(
        "value", explode(array(*map(_feature_key, _FEATURES)))
    )
    late = count_if("shipped_late") / late_rate + _PRIOR_ORDERS
    on_time = count_if(~col("shipped_late")) / (1 - late_rate) + _PRIOR_ORDERS
    encoding_df = values_df.groupBy("value").agg(log(late / on_time).alias("risk"))
    return Lookup.compute(encoding_df, col("value"), ["risk"], unique=True)


def _feature_key(name: str) -> Column:
    return expr(f"concat_ws('=', '{name}', string({_FEATURES[name]}))")
