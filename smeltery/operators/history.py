"""Operators for versioned records: deduplication, SCD Type 2 history and as-of joins.

No window partition receives all the rows of one entity. Rows are first reduced to a few per
calendar day, so even for an entity with billions of records, task size is bounded by the date range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    desc_nulls_last,
    expr,
    isnull,
    lag,
    last,
    lead,
    row_number,
    struct,
    to_date,
    unix_date,
    when,
)

from smeltery.operators.ordering import top_n_per_group

_SALT_BUCKETS = 256


def keep_latest(records: DataFrame, keys: Sequence[str], changed_at: str) -> DataFrame:
    """Deduplicate to the latest full record per key, ranking a null ``changed_at`` last.

    Ties are broken by the remaining columns in ascending order, with nulls first.
    """
    tiebreakers = [name for name in records.columns if name not in (*keys, changed_at)]
    order = [desc_nulls_last(changed_at), *tiebreakers]
    return top_n_per_group(records, keys, order, 1, "_recency").drop("_recency")


def latest_record(changed_at: str, columns: Sequence[str]) -> Column:
    """Build the aggregate equivalent of ``keep_latest`` for a date column.

    Intended for streams, which do not support window functions. Returns a struct with ``columns``
    and ``changed_at``.
    """
    is_undated = isnull(changed_at)
    age = -unix_date(changed_at)
    return F.min(
        struct(is_undated.alias("_undated"), age.alias("_age"), *columns, changed_at)
    )


def close_intervals(
    versions: DataFrame, entity: Column, start_col: str, end_col: str
) -> DataFrame:
    """Set ``end_col`` to the day before the entity's next version starts, or null for the last one.

    Versions are ordered by ``start_col``, then by the other columns, with nulls first.

    The first window is partitioned by entity, day and salt. Every version but the last in such a
    partition is superseded on the same day, so its end date is already known. Only the unresolved
    versions share a per-entity partition in the second window.
    """
    order = [start_col, *(name for name in versions.columns if name != start_col)]
    salted_window = Window.partitionBy("_entity", "_day", "_salt").orderBy(*order)
    unresolved_window = Window.partitionBy("_entity", "_settled_in").orderBy(*order)
    next_start = when(isnull("_settled_in"), lead("_day").over(unresolved_window))
    temp_cols = {
        "_entity": entity,
        "_day": to_date(start_col),
        "_salt": expr(f"spark_partition_id() % {_SALT_BUCKETS}"),
    }
    return (
        versions.withColumns(temp_cols)
        .withColumn("_settled_in", lead(F.hash("_day", "_salt")).over(salted_window))
        .withColumn(end_col, date_sub(next_start.otherwise(col("_day")), 1))
        .drop(*temp_cols, "_settled_in")
    )


def current_versions(versions: DataFrame, end_col: str) -> DataFrame:
    """Return the current versions, whose ``end_col`` is null."""
    return versions.filter(isnull(end_col))


def build_scd2_history(
    daily_records: DataFrame, key: str, date_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 versions with gapless validity from at most one record per key and day.

    A record starts a new version if any of ``tracked_cols`` differs from the previous record.
    """
    window = Window.partitionBy(key).orderBy(date_col)
    values = struct(*tracked_cols)
    flagged = daily_records.withColumn(
        "_same", values.eqNullSafe(lag(values).over(window))
    )
    return flagged.filter("NOT _same").select(
        key,
        row_number().over(window).alias("version_no"),
        *tracked_cols,
        col(date_col).alias("valid_from"),
        date_sub(lead(date_col).over(window), 1).alias("valid_to"),
    )


def join_version_as_of(
    daily_rows: DataFrame, versions: DataFrame, key: str, date_col: str
) -> DataFrame:
    """As-of join each row to the latest version that started on or before its date.

    Both tables must have ``key`` and ``date_col``, and ``daily_rows`` must be aggregated to that
    grain. Among versions that start on the same day, the greatest is used, compared column by
    column. Null keys and dates never match. The tables are unioned and versions are forward-filled,
    which avoids joining each row to every version of its key.
    """
    attributes = [name for name in versions.columns if name not in (key, date_col)]
    version_starts = (
        versions.dropna(subset=[key, date_col])
        .groupBy(key, date_col)
        .agg(F.max(struct(*attributes)).alias("_starting"))
    )
    fill_window = (
        Window.partitionBy(key)
        .orderBy(date_col, isnull("_starting"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        daily_rows.unionByName(version_starts, allowMissingColumns=True)
        .withColumn("_version", last("_starting", ignorenulls=True).over(fill_window))
        .filter("_starting IS NULL")
        .select(*daily_rows.columns, "_version.*")
    )
