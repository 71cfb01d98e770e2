"""Customer analyses: identity resolution, change history and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, lower, nullif

from smeltery.functions.dates import calendar_months_between, month_start
from smeltery.functions.text import match_key
from smeltery.operators.graph import group_by_shared_tokens
from smeltery.operators.history import keep_latest, build_scd2_history
from smeltery.operators.joins import Lookup, join_lookups
from smeltery.operators.lookalikes import find_fuzzy_match_pairs
from smeltery.plans.silver import standardize_customers

TRACKED_ATTRIBUTES = (
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_marital_status",
    "cst_gndr",
)


def customer_history(raw_customers: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each customer from all dated CRM records."""
    daily_key_cols = ["cst_id", "cst_create_date"]
    daily_records = keep_latest(
        raw_customers.dropna(subset=daily_key_cols), daily_key_cols, "cst_create_date"
    )
    return build_scd2_history(
        standardize_customers(daily_records), *daily_key_cols, TRACKED_ATTRIBUTES
    )


def identity_clusters(raw_customers: DataFrame) -> DataFrame:
    """Map each customer id to the smallest id transitively linked by shared customer numbers.

    Includes superseded records, as a reopened account has records under its predecessor's number.
    """
    records = raw_customers.filter("cst_id IS NOT NULL")
    customer_numbers = records.withColumn(
        "number", nullif(match_key("cst_key"), lit(""))
    )
    master_lookup = group_by_shared_tokens(customer_numbers, "cst_id", "number")
    cluster_sizes = master_lookup.entries.groupBy("root").agg(
        expr("count(*) + 1 AS cluster_size")
    )
    size_lookup = Lookup.compute(cluster_sizes, "root", ["cluster_size"], unique=True)
    ids = join_lookups(
        records.select("cst_id").distinct(), ("cst_id", master_lookup), costly=True
    )
    ids = ids.selectExpr("cst_id", "coalesce(root, cst_id) AS master_id")
    clusters = join_lookups(ids, ("master_id", size_lookup), costly=True)
    return clusters.fillna(1, ["cluster_size"])


def likely_duplicates(customers: DataFrame) -> DataFrame:
    """Find id pairs with the same birth date and last name, and first names within one edit."""
    normalized = customers.filter("first_name != '' AND last_name != ''").withColumns(
        {"first_name": lower("first_name"), "last_name": lower("last_name")}
    )
    pairs = find_fuzzy_match_pairs(
        normalized, "customer_id", ["birthdate", "last_name"], "first_name"
    )
    return pairs.toDF("customer_id_a", "customer_id_b", "name_distance")


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention rates for customer cohorts defined by first purchase month."""
    activity = sales.select("sls_cust_id", month_start("sls_order_dt").alias("month"))
    cohort_month = F.min("month").over(Window.partitionBy("sls_cust_id"))
    # Every customer is active in their cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        activity.dropna()
        .distinct()
        .withColumn("cohort_month", cohort_month)
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("months_since"),
        )
        .agg(expr("count(*) AS active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", expr("active_customers / cohort_size"))
    )
