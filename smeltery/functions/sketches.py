"""Fixed-size, mergeable sketches for metrics that are expensive to compute exactly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from smeltery.functions.quoting import identifier

# 2**14 registers give a relative standard error of about 0.8%.
_LOG_REGISTERS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values of a column of any type into a HyperLogLog sketch.

    Values are hashed first because the sketch supports few types and ignores empty strings.
    """
    value = identifier(column)
    return expr(
        f"hll_sketch_agg(if({value} IS NULL, NULL, xxhash64({value})), {_LOG_REGISTERS})"
    )
