"""Cube aggregation with exact distinct counts, without shuffling each row once per grouping set."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    grouping_id,
    isnotnull,
    lag,
    lit,
    row_number,
)

from smeltery.functions.quoting import identifier

# Up to this many dimensions, every grouping set is a prefix of some rotation of the dimensions.
_MAX_AXES = 3


def cube_with_distinct(
    rows: DataFrame,
    dims: Sequence[str],
    measures: Sequence[Column],
    distinct_col: str,
    alias: str,
) -> DataFrame:
    """Cube over ``dims``, computing additive ``measures`` and a distinct count of ``distinct_col``.

    ``rollup_level`` has a bit set for each rolled-up dimension; the last one is the lowest bit.

    A plain cube would shuffle each distinct value once per grouping set. Instead, a window orders
    each value's cells and flags the first one in each subtotal. The flags are additive, so only
    the finest-grained cells are expanded. Regardless of how many rows a value has, its window
    partition holds at most one row per cell.
    """
    if not 1 <= len(dims) <= _MAX_AXES:
        raise ValueError(f"A cube has 1 to {_MAX_AXES} axes.")
    cells = rows.groupBy(distinct_col, *dims).agg(*measures)
    measure_cols = cells.columns[1 + len(dims) :]

    flags_by_level = {_rollup_level(dims, dims): lit(True)}
    for start in range(len(dims)):
        rotated_dims = [*dims[start:], *dims[:start]]
        window = Window.partitionBy(distinct_col).orderBy(*rotated_dims)
        is_first = row_number().over(window) == 1
        for prefix_len, dim in enumerate(rotated_dims):
            flags_by_level.setdefault(
                _rollup_level(dims, rotated_dims[:prefix_len]), is_first
            )
            is_first = is_first | ~lag(dim).over(window).eqNullSafe(col(dim))

    count_cols = [f"_distinct_{level}" for level in sorted(flags_by_level)]
    flagged = cells.withColumns(
        {
            count_cols[level]: (flag & isnotnull(distinct_col)).cast("int")
            for level, flag in flags_by_level.items()
        }
    )
    totals = [F.sum(column).alias(column) for column in (*measure_cols, *count_cols)]
    cube = (
        flagged.groupBy(*dims)
        .agg(*totals)
        .cube(*dims)
        .agg(grouping_id().cast("int").alias("rollup_level"), *totals)
    )
    distinct_count = expr(
        f"array({', '.join(count_cols)})[rollup_level] AS {identifier(alias)}"
    )
    return cube.select("rollup_level", *dims, *measure_cols, distinct_count)


def _rollup_level(dims: Sequence[str], grouping_set: Sequence[str]) -> int:
    return sum(
        2**bit for bit, dim in enumerate(reversed(dims)) if dim not in grouping_set
    )
