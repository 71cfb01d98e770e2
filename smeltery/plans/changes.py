"""Comparisons of a layer before and after an incoming batch is merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from smeltery.operators.profiles import count_nulls, count_row_changes
from smeltery.operators.reshape import add_label_columns, union_all
from smeltery.schemas import FEEDS, LOAD_TIME, Feed
from smeltery.sources.layers import Layer


def null_drift(
    existing: Layer,
    incoming: Layer,
    min_z_score: float = 5.0,
    min_rate_change: float = 0.01,
) -> DataFrame:
    """Compare each raw column's null rate between the existing and incoming rows.

    A source that stops populating a column violates no rule, so only this comparison detects it. A
    column has drifted if its null rate changed by at least ``min_rate_change`` and, to rule out
    noise in a small batch, by at least ``min_z_score`` standard errors.
    """

    def count_feed_nulls(feed: Feed) -> DataFrame:
        counts = count_nulls({"stored": existing[feed], "delivered": incoming[feed]})
        return add_label_columns(counts, table_name=feed.name)

    rate_change = "try_divide(delivered_nulls, delivered_rows) - try_divide(stored_nulls, stored_rows)"
    pooled_rate = (
        "try_divide(stored_nulls + delivered_nulls, stored_rows + delivered_rows)"
    )
    size_factor = "try_divide(1, stored_rows) + try_divide(1, delivered_rows)"
    z_score = f"try_divide({rate_change}, sqrt({pooled_rate} * (1 - {pooled_rate}) * ({size_factor})))"
    has_drifted = f"(abs(z_score) >= {min_z_score} AND abs({rate_change}) >= {min_rate_change}) IS TRUE"
    return (
        union_all(map(count_feed_nulls, FEEDS))
        .withColumn("z_score", expr(z_score))
        .withColumn("has_drifted", expr(has_drifted))
    )


def merge_changes(
    existing: DataFrame, merged: DataFrame, replaced: DataFrame, added: DataFrame
) -> DataFrame:
    """Count a table's rows before and after a merge, and the rows added and removed.

    Only the replaced rows are compared with their replacements. An updated row counts as both
    added and removed. Load timestamps are ignored.
    """
    row_changes = count_row_changes(replaced.drop(LOAD_TIME), added.drop(LOAD_TIME))
    metric_cols = ["rows_before", "rows_after", "rows_added", "rows_removed"]
    partial_counts = [
        existing.selectExpr("count(*)", "0L", "0L", "0L"),
        merged.selectExpr("0L", "count(*)", "0L", "0L"),
        row_changes.selectExpr("0L", "0L", "rows_added", "rows_removed"),
    ]
    return union_all(df.toDF(*metric_cols) for df in partial_counts).agg(
        *(F.sum(c).alias(c) for c in metric_cols)
    )
