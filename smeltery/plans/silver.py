"""Cleansing rules that transform each raw table into its silver table."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    to_date,
    translate,
    trim,
    zeroifnull,
)

from smeltery.functions.codes import map_codes
from smeltery.functions.dates import timestamp_literal, null_if_future, parse_int_date
from smeltery.functions.measures import Measures
from smeltery.functions.text import match_key, remove_chars, split_key, strip_prefix
from smeltery.operators.history import close_intervals, keep_latest
from smeltery.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    ERP_ID_PREFIX,
    LOAD_TIME,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Feed,
)
from smeltery.sources.layers import Layer

# Mappings from source system codes to report labels.
UNKNOWN = "N/A"
UNKNOWN_PRODUCT_LINE = "n/a"
MARITAL_STATUSES = {"M": "Married", "S": "Single"}
CRM_GENDERS = {"M": "Male", "F": "Female"}
ERP_GENDERS = {"M": "Male", "MALE": "Male", "F": "Female", "FEMALE": "Female"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
COUNTRIES = {
    "DE": "Germany",
    "US": "United States",
    "USA": "United States",
    "": UNKNOWN,
}

# A product key starts with a category code of this length.
CATEGORY_CODE_LENGTH = 5

SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
SALES_MEASURES = Measures("sls_sales", "sls_quantity", "sls_price")


def clean_layer(bronze: Layer, as_of: datetime, strict_dates: bool = False) -> Layer:
    """Build the silver layer from all six raw tables. ``as_of`` is the shared run timestamp."""
    return Layer(
        bronze.spark, lambda feed: clean_table(feed, bronze[feed], as_of, strict_dates)
    )


def clean_table(
    feed: Feed, raw: DataFrame, as_of: datetime, strict_dates: bool = False
) -> DataFrame:
    """Apply a feed's cleansing rules to its raw rows and add the load timestamp."""
    transforms = {
        CUSTOMERS: clean_customers,
        PRODUCTS: clean_products,
        SALES: partial(clean_sales, strict_dates=strict_dates),
        DEMOGRAPHICS: partial(clean_demographics, as_of=as_of),
        LOCATIONS: clean_locations,
        CATEGORIES: lambda df: df,
    }
    return add_load_time(transforms[feed](raw), as_of)


def add_load_time(df: DataFrame, as_of: datetime) -> DataFrame:
    """Add the warehouse load timestamp column."""
    return df.withColumn(LOAD_TIME, timestamp_literal(as_of))


def clean_customers(raw: DataFrame) -> DataFrame:
    """Deduplicate to the latest record per customer id and standardize it. Drop null ids."""
    non_null_df = raw.filter("cst_id IS NOT NULL")
    return standardize_customers(
        keep_latest(non_null_df, ["cst_id"], "cst_create_date")
    )


def standardize_customers(df: DataFrame) -> DataFrame:
    """Trim names and map codes to labels. A marital code with a leading space maps to unknown."""
    return df.withColumns(
        {
            "cst_firstname": trim("cst_firstname"),
            "cst_lastname": trim("cst_lastname"),
            "cst_marital_status": map_codes(
                "cst_marital_status", MARITAL_STATUSES, UNKNOWN, normalize=match_key
            ),
            "cst_gndr": map_codes("cst_gndr", CRM_GENDERS, UNKNOWN),
        }
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """Derive each version's end date and split the key into category and product number.

    The source end dates are unreliable. Version history is built before the key is split,
    because the same product number in two categories identifies two different products.
    """
    category_code, product_number = split_key("prd_key", CATEGORY_CODE_LENGTH)
    versions = close_intervals(raw, match_key("prd_key"), "prd_start_dt", "prd_end_dt")
    return versions.withColumns(
        {
            "cat_id": translate(category_code, "-", "_"),
            "prd_key": product_number,
            "prd_cost": zeroifnull("prd_cost"),
            "prd_line": map_codes("prd_line", PRODUCT_LINES, UNKNOWN_PRODUCT_LINE),
            "prd_start_dt": to_date("prd_start_dt"),
        }
    ).selectExpr(*PRODUCTS.clean_columns)


def clean_sales(raw: DataFrame, strict_dates: bool = False) -> DataFrame:
    """Parse order line dates and repair measures. Requires no shuffle and supports streaming."""
    return raw.withColumns(
        {
            **{name: parse_int_date(name, strict_dates) for name in SALES_DATES},
            "sls_sales": SALES_MEASURES.repaired_amount(),
            "sls_price": SALES_MEASURES.repaired_price(),
        }
    )


def clean_demographics(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Convert customer numbers to CRM format, null out future birth dates and map gender codes."""
    return raw.withColumns(
        {
            "cid": demographics_id(),
            "bdate": null_if_future(col("bdate"), as_of),
            "gen": map_codes("gen", ERP_GENDERS, UNKNOWN),
        }
    )


def clean_locations(raw: DataFrame) -> DataFrame:
    """Convert customer numbers to CRM format and standardize country names."""
    return raw.withColumns({"cid": location_id(), "cntry": country_name("cntry")})


def demographics_id() -> Column:
    """Extract the customer number from a demographics ``cid`` by stripping the optional prefix."""
    return strip_prefix(col("cid"), ERP_ID_PREFIX)


def location_id() -> Column:
    """Extract the customer number from a location ``cid`` by removing any dashes."""
    return remove_chars("cid", "-")


def country_name(country: Column | str) -> Column:
    """Map known country codes to full names. Other values are only trimmed."""
    return map_codes(country, COUNTRIES, coalesce(trim(country), lit(UNKNOWN)))
