"""Audits of how cleansing and modelling changed the data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, isnull, lit, regexp_replace, when

from smeltery.functions.codes import coalesce_sources
from smeltery.functions.dates import month_start, parse_int_date
from smeltery.functions.text import letters_and_digits, match_key
from smeltery.operators import profiles
from smeltery.operators.history import close_intervals, current_versions
from smeltery.operators.joins import join_key
from smeltery.operators.reshape import select_and_rename, add_label_columns, union_all
from smeltery.plans.quality import inspect_bronze_and_silver, normalize_demographics_ids
from smeltery.plans.silver import (
    SALES_DATES,
    SALES_MEASURES,
    UNKNOWN,
    clean_sales,
    country_name,
)
from smeltery.plans.star import DIMENSIONS, SALES_COLUMN_MAP, Dimension, Star
from smeltery.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    ERP_ID_PREFIX,
    FEEDS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Feed,
)
from smeltery.session import in_parallel
from smeltery.sources.layers import Layer

CODED_COLUMNS = {
    CUSTOMERS: ["cst_marital_status", "cst_gndr"],
    PRODUCTS: ["prd_line"],
    DEMOGRAPHICS: ["gen"],
    CATEGORIES: ["maintenance"],
}


def code_value_domains(bronze: Layer, silver: Layer) -> DataFrame:
    """Count the value frequencies of each coded column before and after cleansing."""

    def count_code_values(df: DataFrame, feed: Feed) -> DataFrame:
        return profiles.count_value_frequencies(df, CODED_COLUMNS[feed])

    domains = inspect_bronze_and_silver(
        bronze, silver, CODED_COLUMNS, count_code_values
    )
    return domains.withColumnRenamed("value", "code_value")


def column_profiles(silver: Layer) -> DataFrame:
    """Return the row count, null count, min and max of every silver column."""
    return union_all(
        add_label_columns(
            profiles.profile_table(silver[feed], feed.clean_columns),
            table_name=feed.name,
        )
        for feed in FEEDS
    )


def erp_key_coverage(silver: Layer) -> DataFrame:
    """List every customer id in the two ERP tables and whether it has a match in the CRM."""
    tables = {
        DEMOGRAPHICS: normalize_demographics_ids(silver),
        LOCATIONS: silver[LOCATIONS],
    }
    ids = union_all(
        add_label_columns(df.select("cid"), table_name=feed.name)
        for feed, df in tables.items()
    )
    return profiles.profile_key_coverage(
        ids, silver[CUSTOMERS], ("cid", "cst_key"), by=["table_name"]
    )


def near_miss_keys(silver: Layer) -> DataFrame:
    """Suggest matches for foreign keys that fail only because of a stray space, dash or prefix.

    Fix these at the source first: each causes a missed join to an existing row in the star schema.
    """

    def normalize_customer_number(column: str) -> Column:
        return regexp_replace(letters_and_digits(column), f"^({ERP_ID_PREFIX})+", "")

    def find_near_misses(feed: Feed) -> DataFrame:
        return add_label_columns(
            profiles.find_near_miss_keys(silver[feed], *references[feed]),
            table_name=feed.name,
        )

    customer_reference = (
        silver[CUSTOMERS],
        ("cid", "cst_key"),
        normalize_customer_number,
    )
    products = current_versions(silver[PRODUCTS], "prd_end_dt")
    references = {
        DEMOGRAPHICS: customer_reference,
        LOCATIONS: customer_reference,
        SALES: (products, ("sls_prd_key", "prd_key"), letters_and_digits),
    }
    return union_all(map(find_near_misses, references))


def location_id_patterns(bronze: Layer, silver: Layer) -> DataFrame:
    """Profile the location id formats. None should contain a dash after cleansing."""
    patterns = inspect_bronze_and_silver(
        bronze,
        silver,
        [LOCATIONS],
        lambda df, _: profiles.profile_id_patterns(df, "cid"),
    )
    has_dash = expr("contains(id_pattern, '-') IS TRUE")
    return patterns.drop("table_name").withColumn("has_dash", has_dash)


def country_mappings(bronze: Layer, silver: Layer) -> DataFrame:
    """Map each country spelling to its standardized name, ranked by name to expose near misses."""

    def audit_layer(name: str, layer: Layer) -> DataFrame:
        return add_label_columns(
            profiles.audit_mapping(layer[LOCATIONS], "cntry", country_name), layer=name
        )

    tasks = [
        partial(audit_layer, "bronze", bronze),
        partial(audit_layer, "silver", silver),
    ]
    return union_all(in_parallel(silver.spark, tasks)).selectExpr(
        "layer",
        "old_value AS old_country",
        "new_value AS new_country",
        "row_count",
        "sort_order",
    )


def layer_reconciliation(bronze: Layer, silver: Layer, star: Star) -> DataFrame:
    """Reconcile line counts and sales amounts by order month, computed independently per layer.

    A month is balanced if gold equals silver. Bronze differs by the repairs made during cleansing.
    """
    layers = {
        "bronze": bronze[SALES].select(
            parse_int_date("sls_order_dt"), "sls_sales", lit(1)
        ),
        "silver": silver[SALES].select("sls_order_dt", "sls_sales", lit(1)),
        "gold": star.tallied_sales("order_date", "sales_amount", "facts"),
    }
    combined = union_all(
        add_label_columns(df.toDF("day", "amount", "lines"), layer=name)
        for name, df in layers.items()
    )
    totals = combined.groupBy(month_start("day").alias("order_month")).agg(
        *(
            expr(
                f"zeroifnull(sum({value_expr}) FILTER (WHERE layer = '{name}')) AS {name}_{metric}"
            )
            for metric, value_expr in {
                "lines": "lines",
                "amount": "lines * amount",
            }.items()
            for name in layers
        )
    )
    is_balanced = expr("gold_lines = silver_lines AND gold_amount = silver_amount")
    return totals.withColumn("balanced", is_balanced)


def sales_repairs(raw_sales: DataFrame) -> DataFrame:
    """Summarize line counts, raw and repaired amounts, and still-invalid lines by fault type."""
    flagged_sales = raw_sales.withColumns(
        {
            "amount_fault": SALES_MEASURES.amount_fault(),
            "price_fault": SALES_MEASURES.price_fault(),
            "given_amount": col("sls_sales"),
        }
    )
    fault_cols = ["amount_fault", "price_fault"]
    return (
        clean_sales(flagged_sales)
        .groupBy(*fault_cols)
        .agg(
            expr("count(*) AS line_count"),
            expr("zeroifnull(sum(given_amount)) AS raw_amount"),
            expr("zeroifnull(sum(sls_sales)) AS repaired_amount"),
            count_if(~SALES_MEASURES.is_consistent()).alias("still_invalid"),
        )
        .fillna("none", fault_cols)
    )


def sales_date_outcomes(raw_sales: DataFrame) -> DataFrame:
    """Count the values of each sales date column by parsing outcome.

    A value is either ``valid`` or set to null during cleansing as ``missing``, ``not_positive``,
    ``day_first`` (a valid date if parsed as ddmmyyyy), ``wrong_length`` or ``impossible``.
    """
    day_first_expr = """
        if(value BETWEEN 1 AND 99999999,
           value % 10000 * 10000 + value div 10000 % 100 * 100 + value div 1000000, NULL)
    """
    outcome = (
        when(isnull("value"), "missing")
        .when(parse_int_date("value").isNotNull(), "valid")
        .when(col("value") <= 0, "not_positive")
        .when(parse_int_date("day_first").isNotNull(), "day_first")
        .when(expr("length(string(value)) != 8"), "wrong_length")
        .otherwise("impossible")
    )
    return (
        profiles.count_value_frequencies(raw_sales, SALES_DATES)
        .withColumn("day_first", expr(day_first_expr))
        .groupBy("column_name", outcome.alias("outcome"))
        .agg(
            expr("sum(row_count) AS line_count"),
            expr("min(value) AS smallest"),
            expr("max(value) AS largest"),
        )
    )


def product_end_dates(raw_products: DataFrame) -> DataFrame:
    """Compare source end dates with the derived end dates that replace them in silver.

    Each is classified as ``agrees``, ``missing``, ``before_start``, ``closes_latest`` (the product
    may be discontinued), or as a ``gap`` or ``overlap`` relative to the next version.
    """
    verdict_expr = """
        CASE WHEN date(prd_end_dt) <=> derived_end THEN 'agrees'
             WHEN prd_end_dt IS NULL THEN 'missing'
             WHEN date(prd_end_dt) < date(prd_start_dt) THEN 'before_start'
             WHEN derived_end IS NULL THEN 'closes_latest'
             WHEN date(prd_end_dt) < derived_end THEN 'gap'
             ELSE 'overlap' END AS verdict
    """
    return (
        close_intervals(
            raw_products, match_key("prd_key"), "prd_start_dt", "derived_end"
        )
        .groupBy(expr(verdict_expr))
        .agg(expr("count(*) AS version_count"), expr("min(prd_id) AS example_id"))
    )


def join_fanout(silver: Layer) -> DataFrame:
    """Find duplicate dimension business keys and the extra fact rows and amounts they produce."""
    sales = select_and_rename(silver[SALES], SALES_COLUMN_MAP)

    def audit_dimension(dimension: Dimension) -> DataFrame:
        dimension_df = dimension.without_keys(silver)
        key_counts = dimension_df.groupBy(
            join_key(dimension_df, dimension.business_key).alias("key")
        ).count()
        sales_by_key = sales.groupBy(
            join_key(sales, dimension.line_key).alias("key")
        ).agg(expr("count(*) AS lines"), expr("sum(sales_amount) AS amount"))
        duplicate_keys = key_counts.filter("key IS NOT NULL AND count > 1").join(
            sales_by_key, "key", "left"
        )
        return add_label_columns(
            duplicate_keys, dimension=dimension.table.name
        ).selectExpr(
            "dimension",
            "string(key) AS business_key",
            "count AS dimension_rows",
            "zeroifnull(lines) AS sales_lines",
            "zeroifnull(lines) * (count - 1) AS extra_lines",
            "zeroifnull(amount) * (count - 1) AS extra_amount",
        )

    return union_all(map(audit_dimension, DIMENSIONS))


def gender_sources(silver: Layer) -> DataFrame:
    """Count each combination of CRM and ERP gender and show the value the dimension uses.

    Both sides are pre-aggregated by key, so counts are multiplied without materializing the pairs.
    """
    crm = silver[CUSTOMERS].groupBy(match_key("cst_key").alias("key"), "cst_gndr")
    erp = silver[DEMOGRAPHICS].groupBy(match_key("cid").alias("key"), "gen")
    combinations = (
        crm.agg(expr("count(*) AS crm_rows"))
        .join(erp.agg(expr("count(*) AS erp_rows")), "key", "left")
        .groupBy(expr("cst_gndr AS crm_gender"), expr("gen AS erp_gender"))
        .agg(expr("sum(crm_rows * coalesce(erp_rows, 1)) AS pair_count"))
    )
    crm_first_gender = coalesce_sources("crm_gender", "erp_gender", unknown=UNKNOWN)
    erp_first_gender = coalesce_sources("erp_gender", "crm_gender", unknown=UNKNOWN)
    return combinations.select(
        "crm_gender",
        "erp_gender",
        crm_first_gender.alias("gender"),
        (crm_first_gender != erp_first_gender).alias("is_conflict"),
        "pair_count",
    )
