"""Data quality reports, row-level checks and cleansing audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smeltery.loads.gold import publish_star
from smeltery.plans import audits, quality
from smeltery.plans.star import DerivedStar
from smeltery.queries.inputs import (
    EXTRACTED_AT,
    create_temp_warehouse,
    build_bronze_and_silver,
    build_silver_layer,
)
from smeltery.schemas import CUSTOMERS, PRODUCTS, SALES
from smeltery.sources.layers import read_extract


def silver_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the violation count and pass/fail status of each silver data quality check.

    One row for each of the nineteen checks. Failures are non-blocking; the ``check_`` jobs return
    the failing rows.
    """
    silver = build_silver_layer(spark, data_dir).with_stored(CUSTOMERS, PRODUCTS)
    return quality.silver_report(silver, EXTRACTED_AT).drop("table_name")


def gold_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema, then check its completeness and referential integrity.

    One row per view and check. Views are queried by catalog name to test what analysts will see.
    """
    warehouse = create_temp_warehouse(spark, in_catalog=True)
    publish_star(warehouse, build_silver_layer(spark, data_dir))
    report_df = quality.gold_report(spark, warehouse.catalog.name)
    return report_df.withColumnRenamed("table_name", "view_name")


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys in the master and lookup tables, before and after cleansing.

    One row per layer, table and invalid key. Keys are normalized the same way as join keys. A
    duplicate lookup key causes join fan-out in the fact table.
    """
    return quality.invalid_primary_keys(*build_bronze_and_silver(spark, data_dir))


def check_untrimmed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names and category labels with leading or trailing spaces, before and after cleansing.

    One row per layer, column and exact value. Untrimmed values form separate groups in reports.
    """
    return quality.untrimmed_texts(*build_bronze_and_silver(spark, data_dir))


def check_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product versions whose category code has no match in the ERP.

    Their sales are reported without a category. Historical versions are included.
    """
    return quality.uncategorized_products(build_silver_layer(spark, data_dir))


def check_product_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product versions with a null or negative cost, before and after cleansing.

    Cleansing replaces null costs with 0, so missing costs are only visible in bronze.
    """
    return quality.invalid_costs(*build_bronze_and_silver(spark, data_dir))


def check_product_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver product versions whose end date precedes their start date.

    These were superseded by a version with the same start date, so they never took effect.
    """
    return quality.invalid_product_date_ranges(build_silver_layer(spark, data_dir))


def check_sales_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines whose order date is after their shipping or due date.

    Two flags indicate which date is too early. Null dates are not violations.
    """
    return quality.invalid_sales_dates(build_silver_layer(spark, data_dir))


def check_sales_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines whose amount, quantity or price is still invalid after repair.

    ``reason`` is the first that applies of ``missing``, ``not_positive`` and ``mismatch``.
    """
    return quality.inconsistent_sales(build_silver_layer(spark, data_dir))


def check_repeated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order lines and the sales amount that the duplicates add.

    One row per duplicated raw line. The warehouse does not deduplicate them, since identical lines
    may be legitimate.
    """
    return quality.duplicate_sales(read_extract(spark, data_dir)[SALES])


def check_order_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose lines have inconsistent customers or order dates.

    One row per order, with flags for conflicting values and for partially missing values.
    """
    return quality.inconsistent_orders(build_silver_layer(spark, data_dir))


def check_future_birthdates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ERP customers with a future birth date, before and after cleansing.

    Cleansing sets these dates to null, so any silver row in the result indicates a faulty load.
    """
    return quality.future_birthdates(
        *build_bronze_and_silver(spark, data_dir), EXTRACTED_AT
    )


def check_fact_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts with no matching product or customer, with the source keys needed to fix them.

    One row per orphaned fact, with a flag for each of the two foreign keys.
    """
    return quality.orphaned_facts(build_silver_layer(spark, data_dir))


def code_value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct values of each coded column, before and after standardization.

    One row per layer, column and exact value, with its frequency. This exposes new source codes,
    which cleansing silently maps to unknown.
    """
    return audits.code_value_domains(*build_bronze_and_silver(spark, data_dir))


def profile_silver_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the row count, null count, minimum and maximum of every silver column.

    One row per column. The minimum and maximum expose placeholder dates and stray whitespace.
    """
    return audits.column_profiles(build_silver_layer(spark, data_dir))


def erp_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each ERP customer id has a match in the CRM.

    One row per ERP table and id. The birth dates and countries of unmatched ids are not loaded
    into the star schema.
    """
    return audits.erp_key_coverage(build_silver_layer(spark, data_dir))


def near_miss_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest likely matches for unmatched customer and product keys that are misspelled.

    One row per table and key. Keys are only reported; corrections belong in the source system.
    """
    return audits.near_miss_keys(build_silver_layer(spark, data_dir))


def location_id_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile location id formats, before and after cleansing.

    Digits are masked as ``9`` and letters as ``A``, reducing millions of ids to a few patterns.
    """
    return audits.location_id_patterns(*build_bronze_and_silver(spark, data_dir))


def country_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each spelling of a country is standardized.

    One row per layer and spelling, numbered by standardized value so that unmapped spellings sort
    next to mapped ones.
    """
    return audits.country_mappings(*build_bronze_and_silver(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly sales line counts and amounts across bronze, silver and gold.

    Differences between bronze and silver come from repairs. A month that is not ``balanced`` has
    been inflated by duplicate dimension keys.
    """
    bronze, silver = build_bronze_and_silver(spark, data_dir)
    return audits.layer_reconciliation(bronze, silver, DerivedStar(silver))


def sales_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the amount and price repairs by error type.

    One row per pair of error types, with the sales amount before and after repair and the number
    of lines that remain invalid.
    """
    return audits.sales_repairs(read_extract(spark, data_dir)[SALES])


def sales_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order, shipping and due dates that cleansing sets to null, by error type.

    One row per column and outcome. Dates in day-first format could be recovered.
    """
    return audits.sales_date_outcomes(read_extract(spark, data_dir)[SALES])


def product_end_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the source end dates, which cleansing discards, with the derived end dates.

    One row per outcome, with a sample version id for investigation.
    """
    return audits.product_end_dates(read_extract(spark, data_dir)[PRODUCTS])


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business keys in each dimension and the sales inflated by join fan-out.

    One row per dimension and key. Each dimension is evaluated as if the other had no duplicates.
    """
    return audits.join_fanout(build_silver_layer(spark, data_dir))


def gender_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often CRM and ERP agree on gender, and which source the dimension uses.

    One row per combination. The CRM takes precedence, with the ERP as fallback for missing values.
    """
    return audits.gender_sources(build_silver_layer(spark, data_dir))
