"""Monthly demand forecasting per subcategory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, array, col, expr, lit, posexplode

from smeltery.functions.dates import calendar_months_between, date_literal
from smeltery.functions.text import match_key
from smeltery.plans.star import Star
from smeltery.session import materialize

# A year with fewer active months is treated as incomplete and not used as a baseline for the next.
_MIN_ACTIVE_MONTHS = 11
# Prior strength: with this many units of history, a series' own and pooled ratios weigh equally.
_PRIOR_UNITS = 20_000


def forecast_demand(star: Star, first_month: date, months: int = 3) -> DataFrame:
    """Forecast units for up to twelve ``months`` from ``first_month``, using only earlier sales.

    Each forecast is the trailing twelve-month total times a ratio. The ratio compares that
    calendar month with the same twelve-month window in earlier years, so it captures both
    seasonality and growth. Each series' ratio is shrunk toward the pooled ratio of all series.
    ``actual_quantity`` holds the units actually sold in the forecast month.
    """
    if not 1 <= months <= 12:
        raise ValueError("A forecast covers 1 to 12 months.")
    origin = date_literal(first_month.replace(day=1))
    yearly_df = materialize(_aggregate_yearly_units(star, origin, months))
    previous_year_window = (
        Window.partitionBy("category_id").orderBy("year").rangeBetween(-1, -1)
    )
    complete_total = expr(f"if(active_months >= {_MIN_ACTIVE_MONTHS}, total, NULL)")
    training_filter = "FILTER (WHERE year < 0 AND base IS NOT NULL)"
    series_df = (
        yearly_df.withColumn("base", F.sum(complete_total).over(previous_year_window))
        .select("*", posexplode("opening_months").alias("step", "units"))
        .groupBy("category_id", "step")
        .agg(
            expr(f"zeroifnull(sum(units) {training_filter}) AS followed"),
            expr(f"zeroifnull(sum(base) {training_filter}) AS base"),
            expr("zeroifnull(sum(total) FILTER (WHERE year = -1)) AS last_year"),
            expr("zeroifnull(sum(units) FILTER (WHERE year = 0)) AS actual_quantity"),
            expr("min(year) < 0 AS has_history"),
        )
        .filter("has_history")
    )
    pooled_ratio = expr("try_divide(sum(followed), sum(base))")
    pooled = dict(series_df.groupBy("step").agg(pooled_ratio).collect())
    uniform_ratio = 1 / 12
    prior_ratios = [
        uniform_ratio if pooled.get(step) is None else pooled[step]
        for step in range(months)
    ]
    prior = lit(prior_ratios)[col("step")] * _PRIOR_UNITS
    ratio = (col("followed") + prior) / (col("base") + _PRIOR_UNITS)
    return series_df.select(
        "category_id",
        add_months(origin, "step").alias("forecast_month"),
        "actual_quantity",
        (col("last_year") * ratio).alias("forecast_quantity"),
    )


def _aggregate_yearly_units(star: Star, origin: Column, months: int) -> DataFrame:
    """Sum units per series and year. Years align to ``origin``, and year 0 is the forecast year."""
    monthly_df = (
        star.tallied_sales("category_id", "order_date", "quantity", "facts")
        .filter("category_id IS NOT NULL AND order_date IS NOT NULL AND quantity > 0")
        .groupBy(
            match_key("category_id").alias("category_id"),
            calendar_months_between(origin, "order_date").alias("offset"),
        )
        .agg(expr("sum(facts * quantity) AS units"))
    )
    step_totals = [
        expr(f"sum(if(pmod(offset, 12) = {step}, units, 0))") for step in range(months)
    ]
    return monthly_df.groupBy("category_id", expr("floor(offset / 12) AS year")).agg(
        expr("sum(units) AS total"),
        expr("count(*) AS active_months"),
        array(*step_totals).alias("opening_months"),
    )
