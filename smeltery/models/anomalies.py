"""Anomaly detection for order lines that pass validation but are outliers, such as a 10x price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)

from smeltery.functions.text import match_key
from smeltery.operators.joins import Lookup, join_lookups
from smeltery.plans.quality import check_sales_date_order
from smeltery.plans.silver import SALES_MEASURES
from smeltery.plans.star import PRODUCT, build_unique_lookup
from smeltery.schemas import SALES
from smeltery.sources.layers import Layer

# Log-scaled signals computed for each order line.
_SIGNALS = {
    "price": "ln(sls_price / typical_price)",
    "quantity": "ln(sls_quantity)",
    "days_to_ship": "log1p(datediff(sls_ship_dt, sls_order_dt))",
    "days_to_due": "log1p(datediff(sls_due_dt, sls_order_dt))",
}
# Minimum number of order lines for a product's own median price to be reliable.
_MIN_LINES = 3
# Lower bound on the spread, so a low-variance signal does not flag every small deviation.
_MIN_SPREAD = 0.1


def score_anomalies(silver: Layer, threshold: float = 3.0) -> DataFrame:
    """Score lines that pass the date and measure checks, and flag those at or above ``threshold``.

    For each signal, a line's absolute deviation from the median is divided by the 5th-95th
    percentile range. ``anomaly_score`` is the largest scaled deviation, and ``reason`` names that
    signal for flagged lines. Using quantiles makes the baseline robust to outliers.
    """
    sales_df = silver[SALES]
    is_valid = check_sales_date_order(sales_df).passes & SALES_MEASURES.is_consistent()
    priced_df = join_lookups(
        sales_df,
        ("sls_prd_key", _estimate_typical_prices(sales_df.filter(is_valid), silver)),
    )
    signal_struct = struct(
        *(F.expr(expr).alias(name) for name, expr in _SIGNALS.items())
    )
    # inline() drops invalid lines. A filter would be pushed down and cleanse each line twice.
    signals_df = priced_df.select("*", inline(when(is_valid, array(signal_struct))))

    # Bin the values first so the quantiles are computed over a small histogram.
    histograms_df = (
        signals_df.unpivot([], list(_SIGNALS), "signal", "value")
        .groupBy("signal", F.expr("floor(value * 100 + 0.5) / 100D AS value"))
        .count()
    )
    quantiles = F.expr("percentile(value, array(0.05, 0.5, 0.95), count)")
    baselines = dict(histograms_df.groupBy("signal").agg(quantiles).collect())

    distances = array(
        *(_scaled_deviation(name, baselines.get(name)) for name in _SIGNALS)
    )
    score = col("anomaly_score")
    top_signal = lit(list(_SIGNALS))[array_position("distances", score) - 1]
    return (
        signals_df.withColumn("distances", distances)
        .withColumn("anomaly_score", array_max("distances"))
        .select(
            *SALES.clean_columns,
            "typical_price",
            score,
            (score >= threshold).alias("is_anomaly"),
            when(score >= threshold, top_signal).alias("reason"),
        )
    )


def _estimate_typical_prices(sales_df: DataFrame, silver: Layer) -> Lookup:
    """Return each product's median price, or cost times median markup for low-volume products."""
    # Bins of 1% keep the price histogram small, even for a product with billions of lines.
    medians_df = (
        sales_df.groupBy(
            match_key("sls_prd_key").alias("product"),
            F.expr("int(100 * ln(sls_price))"),
        )
        .agg(F.expr("min(sls_price) AS price"), F.expr("count(*) AS lines"))
        .groupBy("product")
        .agg(
            F.expr("percentile(price, 0.5, lines) AS median"),
            F.expr("sum(lines) AS lines"),
        )
    )
    products_df = join_lookups(
        medians_df,
        ("product", build_unique_lookup(silver, PRODUCT, "cost")),
        costly=True,
    )
    products_df = Lookup.compute(
        products_df, "product", ["median", "lines", "cost"]
    ).table("product")
    reliable_df = products_df.filter(f"lines >= {_MIN_LINES} AND cost > 0")
    markup = reliable_df.select(
        F.expr("approx_percentile(median / cost, 0.5)")
    ).collect()[0][0]
    fallback_price = when(
        F.expr(f"lines < {_MIN_LINES} AND cost > 0"), col("cost") * lit(markup)
    )
    prices_df = products_df.withColumn(
        "typical_price", coalesce(fallback_price, "median")
    )
    return Lookup.scan(prices_df, "product", ["typical_price"])


def _scaled_deviation(signal: str, quantiles: list[float] | None) -> Column:
    if not quantiles:
        return lit(0.0)
    low, median, high = quantiles
    return F.abs(col(signal) - median) * (1 / max(high - low, _MIN_SPREAD))
