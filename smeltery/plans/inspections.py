"""Registry of data quality checks and audits for manual review after a load."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from smeltery.plans import audits, quality
from smeltery.plans.star import DerivedStar
from smeltery.schemas import PRODUCTS, SALES
from smeltery.sources.layers import Layer


class Loaded(NamedTuple):
    """The bronze and silver layers to inspect, and the reference date for the checks."""

    bronze: Layer
    silver: Layer
    as_of: date


INSPECTIONS: dict[str, Callable[[Loaded], DataFrame]] = {
    "check_primary_keys": lambda ctx: quality.invalid_primary_keys(
        ctx.bronze, ctx.silver
    ),
    "check_untrimmed_text": lambda ctx: quality.untrimmed_texts(ctx.bronze, ctx.silver),
    "check_product_categories": lambda ctx: quality.uncategorized_products(ctx.silver),
    "check_product_costs": lambda ctx: quality.invalid_costs(ctx.bronze, ctx.silver),
    "check_product_validity": lambda ctx: quality.invalid_product_date_ranges(
        ctx.silver
    ),
    "check_sales_dates": lambda ctx: quality.invalid_sales_dates(ctx.silver),
    "check_sales_measures": lambda ctx: quality.inconsistent_sales(ctx.silver),
    "check_repeated_sales": lambda ctx: quality.duplicate_sales(ctx.bronze[SALES]),
    "check_order_consistency": lambda ctx: quality.inconsistent_orders(ctx.silver),
    "check_future_birthdates": lambda ctx: quality.future_birthdates(
        ctx.bronze, ctx.silver, ctx.as_of
    ),
    "check_fact_orphans": lambda ctx: quality.orphaned_facts(ctx.silver),
    "code_value_domains": lambda ctx: audits.code_value_domains(ctx.bronze, ctx.silver),
    "profile_silver_tables": lambda ctx: audits.column_profiles(ctx.silver),
    "erp_key_coverage": lambda ctx: audits.erp_key_coverage(ctx.silver),
    "near_miss_keys": lambda ctx: audits.near_miss_keys(ctx.silver),
    "location_id_patterns": lambda ctx: audits.location_id_patterns(
        ctx.bronze, ctx.silver
    ),
    "country_mapping_audit": lambda ctx: audits.country_mappings(
        ctx.bronze, ctx.silver
    ),
    "layer_reconciliation": lambda ctx: audits.layer_reconciliation(
        ctx.bronze, ctx.silver, DerivedStar(ctx.silver)
    ),
    "sales_repair_audit": lambda ctx: audits.sales_repairs(ctx.bronze[SALES]),
    "sales_date_audit": lambda ctx: audits.sales_date_outcomes(ctx.bronze[SALES]),
    "product_end_date_audit": lambda ctx: audits.product_end_dates(
        ctx.bronze[PRODUCTS]
    ),
    "join_fanout_audit": lambda ctx: audits.join_fanout(ctx.silver),
    "gender_source_audit": lambda ctx: audits.gender_sources(ctx.silver),
}
