"""Data profiling operators that summarize tables for manual review."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_estimate,
    inline,
    isnotnull,
    lit,
    struct,
)

from smeltery.functions.quoting import identifier, literal
from smeltery.functions.sketches import distinct_sketch
from smeltery.functions.text import match_key, shape
from smeltery.operators.joins import join_key
from smeltery.operators.ordering import add_surrogate_key
from smeltery.operators.reshape import add_label_columns, union_all

_ROW_COUNT = "count(*) AS row_count"


def profile_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's row count, null count, and min and max as strings, in one scan."""
    profiles = [f"""struct(
            {literal(name)} AS column_name,
            {_ROW_COUNT},
            count(*) - count({identifier(name)}) AS null_count,
            string(min({identifier(name)})) AS min_value,
            string(max({identifier(name)})) AS max_value)""" for name in columns]
    return df.agg(expr(f"array({', '.join(profiles)}) AS all")).select(inline("all"))


def estimate_column_cardinality(df: DataFrame) -> DataFrame:
    """Compute each column's non-null count and approximate distinct count in one scan."""
    profiles = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("value_count"),
            hll_sketch_estimate(distinct_sketch(name)).alias("approx_distinct"),
        )
        for name in df.columns
    ]
    return df.agg(array(*profiles).alias("all")).select(inline("all"))


def count_value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each exact ``value`` per column, including null. The columns must share a type."""
    unpivoted = df.unpivot([], list(columns), "column_name", "value")
    return unpivoted.groupBy("column_name", "value").agg(expr(_ROW_COUNT))


def profile_id_patterns(df: DataFrame, column: str) -> DataFrame:
    """Return each id format with its frequency and its smallest id as an example."""
    return df.groupBy(shape(column).alias("id_pattern")).agg(
        expr(_ROW_COUNT), F.min(column).alias("example_id")
    )


def profile_key_coverage(
    child: DataFrame, parent: DataFrame, on: tuple[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Return each exact key in ``child``, its frequency, and whether it matches ``parent``."""
    child_key, parent_key = on
    counts = child.groupBy(*by, child_key).agg(expr(_ROW_COUNT))
    parent_keys_df = parent.select(
        join_key(parent, parent_key).alias("_known")
    ).distinct()
    return counts.join(
        parent_keys_df, join_key(counts, child_key) == col("_known"), "left"
    ).select(*counts.columns, isnotnull("_known").alias("is_matched"))


def find_near_miss_keys(
    child: DataFrame,
    parent: DataFrame,
    on: tuple[str, str],
    normalize: Callable[[str], Column],
) -> DataFrame:
    """Find unmatched string keys in ``child`` that match once both sides are normalized.

    Returns each ``key_value`` with its ``row_count`` and the smallest matching parent key as
    ``suggested_key``. ``is_ambiguous`` is true if several parent keys match.
    """
    child_key, parent_key = on
    min_key = F.min(match_key(parent_key))
    max_key = F.max(match_key(parent_key))
    candidates = parent.groupBy(normalize(parent_key).alias("form")).agg(
        min_key.alias("suggested_key"), (min_key != max_key).alias("is_ambiguous")
    )
    return (
        profile_key_coverage(child, parent, on)
        .filter("NOT is_matched")
        .join(candidates.filter("form != ''"), normalize(child_key) == col("form"))
        .select(
            col(child_key).alias("key_value"),
            "row_count",
            "suggested_key",
            "is_ambiguous",
        )
    )


def count_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``<table>_rows`` and ``<table>_nulls`` for each column of the shared schema."""
    combined = union_all(
        add_label_columns(table, _table=name) for name, table in tables.items()
    )

    def build_profile_expr(column: str) -> str:
        conditions = {"_rows": "true", "_nulls": f"{identifier(column)} IS NULL"}
        count_exprs = [
            f"count_if(_table = {literal(name)} AND {condition}) AS {identifier(name + suffix)}"
            for name in tables
            for suffix, condition in conditions.items()
        ]
        return f"struct({literal(column)} AS column_name, {', '.join(count_exprs)})"

    profiles = ", ".join(map(build_profile_expr, combined.columns[1:]))
    return combined.agg(expr(f"array({profiles}) AS all")).select(inline("all"))


def count_row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count the rows in two snapshots and the rows added and removed, including duplicates."""
    combined = union_all(
        [
            add_label_columns(before, _state="before"),
            add_label_columns(after, _state="after"),
        ]
    )
    counts = combined.groupBy(*before.columns).agg(
        expr("count_if(_state = 'before') AS _before"),
        expr("count_if(_state = 'after') AS _after"),
    )
    return counts.selectExpr(
        "zeroifnull(sum(_before)) AS rows_before",
        "zeroifnull(sum(_after)) AS rows_after",
        "zeroifnull(sum(greatest(_after - _before, 0))) AS rows_added",
        "zeroifnull(sum(greatest(_before - _after, 0))) AS rows_removed",
    )


def audit_mapping(
    df: DataFrame, column: str, rule: Callable[[Column], Column]
) -> DataFrame:
    """List each ``old_value`` with its mapped ``new_value``, numbered in ``new_value`` order."""
    counts = df.groupBy(col(column).alias("old_value")).agg(expr(_ROW_COUNT))
    mapped = counts.withColumn("new_value", rule(col("old_value")))
    return add_surrogate_key(mapped, ["new_value", "old_value"], "sort_order")
