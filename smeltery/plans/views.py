"""The star schema as SQL views over the stored silver tables.

Views hold no data and reflect every silver reload, but they recompute the dimensions for each
query. For heavy use, materialize the star schema instead. Both produce the same rows and keys.

Duplicate ERP rows are pre-aggregated into counts, so a hot key contributes only its distinct values
to a join. Each joined row carries a ``weight`` and is exploded into that many dimension rows only
after it has been numbered and redistributed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from smeltery.functions.quoting import literal
from smeltery.plans.silver import UNKNOWN
from smeltery.plans.star import (
    CUSTOMER,
    CUSTOMER_COLUMN_MAP,
    PRODUCT,
    PRODUCT_COLUMN_MAP,
    SALES_COLUMN_MAP,
    Dimension,
)
from smeltery.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_SALES,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Feed,
    Table,
)

# Key assignment uses several range partitions (slices) per task, up to 2**_MAX_SLICE_BITS in total.
_SLICES_PER_TASK = 16
_MAX_SLICE_BITS = 12
_COPIES_PER_BLOCK = 256


def build_star_view_queries(
    sql_name: Callable[[Table], str], num_tasks: int
) -> dict[Table, str]:
    """Return the SQL query for each view, in dependency order.

    ``sql_name`` resolves a table's SQL name, and ``num_tasks`` is the shuffle parallelism.
    """

    def pre_aggregate_sql(feed: Feed, key: str, columns: str, count_alias: str) -> str:
        select_list = (
            f"{_join_key_sql(key)} AS key, {columns}, count(*) AS {count_alias}"
        )
        return f"(SELECT {select_list} FROM {sql_name(feed.silver)} GROUP BY ALL)"

    unknown = literal(UNKNOWN)
    gender = f"coalesce(nullif(cst_gndr, {unknown}), gen, {unknown})"
    customers_sql = f"""
        SELECT {_select_list_sql(CUSTOMER_COLUMN_MAP, cst_gndr=gender)},
            nvl(persons, 1) * nvl(places, 1) AS weight
        FROM (SELECT *, {_join_key_sql("cst_key")} AS key FROM {sql_name(CUSTOMERS.silver)})
        LEFT JOIN {pre_aggregate_sql(DEMOGRAPHICS, "cid", "bdate, gen", "persons")} USING (key)
        LEFT JOIN {pre_aggregate_sql(LOCATIONS, "cid", "cntry", "places")} USING (key)
    """
    from_current_products = f"FROM {sql_name(PRODUCTS.silver)} WHERE prd_end_dt IS NULL"
    products_sql = f"""
        SELECT {_select_list_sql(PRODUCT_COLUMN_MAP)}, nvl(categories, 1) AS weight
        FROM (SELECT *, {_join_key_sql("cat_id")} AS key {from_current_products})
        LEFT JOIN {pre_aggregate_sql(CATEGORIES, "id", "cat, subcat, maintenance", "categories")} USING (key)
    """
    facts_sql = f"""
        SELECT {", ".join(FACT_SALES.columns)}
        FROM (SELECT {_select_list_sql(SALES_COLUMN_MAP)} FROM {sql_name(SALES.silver)})
        LEFT JOIN {sql_name(DIM_PRODUCTS)}
            ON {_join_key_sql("source_product")} = {_join_key_sql("product_number")}
        LEFT JOIN {sql_name(DIM_CUSTOMERS)} ON source_customer = customer_id
    """
    customer_order = ["customer_id", "country", "gender", "birthdate"]
    product_order = ["start_date", _join_key_sql("product_number"), *PRODUCT.attributes]
    bits = min((_SLICES_PER_TASK * num_tasks - 1).bit_length(), _MAX_SLICE_BITS)
    return {
        DIM_CUSTOMERS: _surrogate_key_sql(
            _range_partition_sql(customers_sql, customer_order, bits), CUSTOMER, 2**bits
        ),
        DIM_PRODUCTS: _surrogate_key_sql(
            _range_partition_sql(products_sql, product_order, bits), PRODUCT, 2**bits
        ),
        FACT_SALES: facts_sql,
    }


def _range_partition_sql(source_sql: str, order_by: Sequence[str], bits: int) -> str:
    """Build SQL that adds a ``sort_key`` and a balanced range partition id, ``slice``.

    The sort keys with the smallest hashes form a deterministic sample. They serve as the partition
    boundaries (``fences``), and each row is assigned to its partition by binary search.
    """
    sort_key = (
        f"struct({', '.join(f'{expr} AS part_{n}' for n, expr in enumerate(order_by))})"
    )
    sample_sql = f"""
        SELECT {sort_key} AS fence FROM ({source_sql})
        ORDER BY xxhash64(fence), fence LIMIT {2**bits - 1}
    """
    steps = ", ".join(str(2**bit) for bit in reversed(range(bits)))
    binary_search = f"""
        aggregate(array({steps}), 0, (low, step) ->
            if(get(fences, low + step - 1) <= sort_key, low + step, low))
    """
    boundaries_sql = f"(SELECT sort_array(collect_list(fence)) FROM ({sample_sql}))"
    # Reference the boundaries only once, so they are inlined into the search, not copied per row.
    return f"""
        SELECT * EXCEPT (fences), {binary_search} AS slice
        FROM (SELECT *, {sort_key} AS sort_key, {boundaries_sql} AS fences FROM ({source_sql}))
    """


def _surrogate_key_sql(source_sql: str, dimension: Dimension, num_slices: int) -> str:
    """Build SQL that numbers weighted rows 1..N in one pass, without a single-partition window.

    Each row gets a key range within its slice. The range is split into blocks, which are hashed
    into buckets (``share``). The last row of each slice also emits the slice's total to every
    bucket, so each bucket can compute key offsets from the row counts of the preceding slices.
    """
    window_spec = "PARTITION BY slice ORDER BY sort_key"
    running_total_sql = f"""
        SELECT slice, weight, struct({", ".join(dimension.attributes)}) AS member,
            sum(weight) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS through,
            lead(slice) OVER ({window_spec}) IS NULL AS is_last
        FROM ({source_sql})
    """
    key_blocks = f"""
        transform(sequence(through - weight + 1, through, {_COPIES_PER_BLOCK}), low -> (
            pmod(hash(slice, low), {num_slices}) AS share, 0L AS total, member AS member,
            low AS low, least(low + {_COPIES_PER_BLOCK - 1}, through) AS high))
    """
    slice_totals = f"""
        transform(if(is_last, sequence(0, {num_slices - 1}), array()), share -> (
            share AS share, through AS total, NULL AS member, NULL AS low, NULL AS high))
    """
    offsets_sql = f"""
        SELECT *, zeroifnull(sum(total) OVER (
            PARTITION BY share ORDER BY slice RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )) AS earlier
        FROM (SELECT slice, inline(concat({key_blocks}, {slice_totals})) FROM ({running_total_sql}))
    """
    return f"""
        SELECT explode(sequence(earlier + low, earlier + high)) AS {dimension.key}, member.*
        FROM ({offsets_sql})
    """


def _select_list_sql(column_map: Mapping[str, str], **overrides: str) -> str:
    return ", ".join(
        f"{overrides.get(old, old)} AS {new}" for old, new in column_map.items()
    )


def _join_key_sql(column: str) -> str:
    return f"upper(rtrim({column}))"
