"""Operators for renaming columns and for unioning, filtering and repeating rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, when

from smeltery.functions.quoting import identifier, literal

_COPIES_PER_BLOCK = 100_000


def select_and_rename(df: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
    """Select the source columns in ``column_map`` and rename them to their target names."""
    return df.selectExpr(
        *(
            f"{identifier(source)} AS {identifier(target)}"
            for source, target in column_map.items()
        )
    )


def add_label_columns(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal columns that identify the source of the rows."""
    label_exprs = [
        f"{literal(value)} AS {identifier(name)}" for name, value in labels.items()
    ]
    return df.selectExpr(*label_exprs, "*")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on derived columns while preventing predicate pushdown.

    Spark pushes an ordinary filter below the projection, which evaluates those columns twice.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(0))))).drop("_kept")


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 0 in ``index_col``.

    Counts must be positive. Copies are generated in blocks to stay within the array size limit.
    """
    last_index_expr = f"{identifier(count_col)} - 1"
    indices_expr = (
        f"sequence(_first, least(_first + {_COPIES_PER_BLOCK - 1}, {last_index_expr}))"
    )
    return (
        df.selectExpr(
            "*",
            f"explode(sequence(0L, {last_index_expr}, {_COPIES_PER_BLOCK})) AS _first",
        )
        .selectExpr("*", f"explode({indices_expr}) AS {identifier(index_col)}")
        .drop("_first")
    )
