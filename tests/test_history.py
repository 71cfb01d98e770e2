"""Tests for deduplication, SCD2 and as-of join operators, validated against plain Python."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from random import Random

import pytest
from pyspark.sql.functions import col

from smeltery.operators.history import (
    join_version_as_of,
    close_intervals,
    keep_latest,
    latest_record,
    build_scd2_history,
)
from tests.helpers import as_multiset, create_df, nulls_first

RECORDS = [
    (1, "new", "2024-01-02"),
    (1, "a", "2024-01-01"),
    (1, None, None),
    (2, "b", "2024-01-01"),
    (2, None, "2024-01-01"),
    (3, "b", None),
    (3, "a", None),
    (3, "a", None),
]
LATEST = [(1, "new", "2024-01-02"), (2, None, "2024-01-01"), (3, "a", None)]


@pytest.mark.parametrize("partitions", [1, 5])
def test_keeps_latest_record_and_breaks_ties_by_smallest_value(spark, partitions):
    records_df = create_df(spark, "id int, name string, day date", RECORDS).repartition(
        partitions
    )
    aggregated_df = records_df.groupBy("id").agg(
        latest_record("day", ["name"]).alias("record")
    )

    assert as_multiset(keep_latest(records_df, ["id"], "day")) == as_multiset(LATEST)
    assert as_multiset(
        aggregated_df.select("id", "record.name", "record.day")
    ) == as_multiset(LATEST)


@pytest.mark.parametrize("partitions", [1, 13])
def test_close_intervals_is_independent_of_partitioning(spark, many_tasks, partitions):
    rng = Random(4)
    start_times = [
        None,
        *(datetime(2024, 2, 27) + timedelta(hours=9 * n) for n in range(12)),
    ]
    entities = ["hot"] * 20 + [None, *"abcdefghijklmnopqrst"]
    rows = [
        tuple(map(rng.choice, (entities, start_times, range(3)))) for _ in range(300)
    ]

    histories = defaultdict(list)
    for row in sorted(rows, key=nulls_first):
        histories[row[0]].append(row)
    expected = [
        (*row, next_start and next_start.date() - timedelta(days=1))
        for history in histories.values()
        for row, next_start in zip(
            history, [*(start for _, start, _ in history[1:]), None]
        )
    ]

    versions_df = create_df(spark, "entity string, start timestamp_ntz, cost int", rows)
    intervals_df = close_intervals(
        versions_df.repartition(partitions), col("entity"), "start", "end"
    )
    assert as_multiset(intervals_df) == as_multiset(expected)


def test_scd2_creates_new_version_only_on_change(spark):
    names = [None, None, "a", "a", None]
    records = [(1, date(2024, 1, 1 + 2 * n), name) for n, name in enumerate(names)]
    daily_df = create_df(spark, "id int, day date, name string", records)

    assert as_multiset(
        build_scd2_history(daily_df, "id", "day", ["name"])
    ) == as_multiset(
        [
            (1, 1, None, "2024-01-01", "2024-01-04"),
            (1, 2, "a", "2024-01-05", "2024-01-08"),
            (1, 3, None, "2024-01-09", None),
        ]
    )


def test_as_of_join_matches_latest_effective_version(spark):
    versions = [
        ("a", "2024-01-10", 1),
        ("a", "2024-01-20", 2),
        ("a", "2024-01-20", 3),
        ("a", None, 8),
        (None, "2024-01-01", 9),
    ]
    expected = [
        ("a", "2024-01-09", None),
        ("a", "2024-01-10", 1),
        ("a", "2024-01-19", 1),
        ("a", "2030-01-01", 3),
        ("a", None, None),
        ("b", "2024-01-15", None),
        (None, "2024-01-15", None),
    ]
    dates_df = create_df(spark, "key string, day date", expected)
    costs_df = create_df(spark, "key string, day date, cost int", versions)
    assert as_multiset(
        join_version_as_of(dates_df, costs_df, "key", "day")
    ) == as_multiset(expected)
