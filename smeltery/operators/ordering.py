"""Global row numbering and running totals without a single-partition shuffle.

An unpartitioned window runs on a single core. These operators split the table into ordered slices,
process each slice independently, and collect only the per-slice totals.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, row_number, spark_partition_id

from smeltery.functions.quoting import identifier, literal
from smeltery.session import materialize

ROWS_PER_SLICE = 1_000_000

# monotonically_increasing_id stores the row index in these low bits and the partition id above.
POSITION_BITS = 33


def add_surrogate_key(
    df: DataFrame, order_by: Sequence[Column | str], key_col: str
) -> DataFrame:
    """Prepend a surrogate key column that numbers the rows 1..N without gaps.

    Ties are broken by the remaining columns, so the result doesn't depend on the input order;
    identical rows get consecutive numbers. The sorted rows are materialized before counting,
    because Spark resamples its range partition boundaries on each evaluation.
    """
    sort_cols = {column for column in order_by if isinstance(column, str)}
    tie_breakers = [column for column in df.columns if column not in sort_cols]
    # Sort last by source partition id so heavily duplicated rows can span several range partitions.
    sorted_df = materialize(
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order_by, *tie_breakers, "_origin")
        .selectExpr(
            *map(identifier, df.columns), "monotonically_increasing_id() AS _place"
        )
    )
    [offset_expr] = _slice_offset_exprs(
        sorted_df, f"shiftright(_place, {POSITION_BITS})", ["1"]
    )
    key_expr = (
        f"{offset_expr} + _place % {2**POSITION_BITS} + 1 AS {identifier(key_col)}"
    )
    return sorted_df.selectExpr(key_expr, *map(identifier, df.columns))


def add_running_totals(
    df: DataFrame,
    position_col: str,
    rows_per_slice: int = ROWS_PER_SLICE,
    **value_cols: str,
) -> DataFrame:
    """Add running totals of integer columns, ordered by ``position_col``.

    Each keyword maps an output column to an input column, as in ``total="value"``. Positions must
    be unique and count up from about 0, like the keys from ``add_surrogate_key``.
    """
    slice_id_expr = f"{identifier(position_col)} div {rows_per_slice:d}"
    value_exprs = [
        f"coalesce({identifier(column)}, 0)" for column in value_cols.values()
    ]
    slice_window = Window.partitionBy(expr(slice_id_expr)).orderBy(position_col)
    offset_exprs = _slice_offset_exprs(df, slice_id_expr, value_exprs)
    return df.withColumns(
        {
            name: expr(offset_expr) + F.sum(expr(value_expr)).over(slice_window)
            for name, value_expr, offset_expr in zip(
                value_cols, value_exprs, offset_exprs
            )
        }
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their rank.

    Spark applies the limit in each input partition before the shuffle, so a skewed group sends
    only a few rows per partition to its task.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(f"{identifier(rank_col)} <= {limit:d}")


def _slice_offset_exprs(
    df: DataFrame, slice_id_expr: str, value_exprs: Sequence[str]
) -> list[str]:
    """Build SQL for the sum of each value expression over all slices preceding the row's slice."""
    sums = ", ".join(f"sum({value_expr})" for value_expr in value_exprs)
    totals_by_slice = dict(
        df.groupBy(expr(slice_id_expr)).agg(expr(f"array({sums})")).collect()
    )
    ordered_totals = [
        totals_by_slice.get(i, [0] * len(value_exprs))
        for i in range(max(totals_by_slice, default=0) + 1)
    ]
    offset_lists = (
        ", ".join(map(literal, accumulate(totals, initial=0)))
        for totals in zip(*ordered_totals)
    )
    return [f"array({offsets})[int({slice_id_expr})]" for offsets in offset_lists]
