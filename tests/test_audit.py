"""Tests for step execution, publishing and audit logging in sequential table loads."""

from functools import partial

import pytest

from smeltery.loads.audit import AuditLog, StagedOutput, run_load
from smeltery.schemas import CATEGORIES, DEMOGRAPHICS, LOCATIONS
from tests.helpers import create_bronze_layer
from tests.shop import BRONZE

ERP_FEEDS = [DEMOGRAPHICS, LOCATIONS, CATEGORIES]


def build_load_steps(warehouse, started_feeds, failing=None):
    """Build one load step per ERP feed. Each appends its feed to ``started_feeds`` when it starts."""
    bronze_dfs = create_bronze_layer(warehouse.spark, BRONZE)

    def stage_feed(feed):
        started_feeds.append(feed)
        if feed == failing:
            raise OSError("a failure made up for the test")
        return StagedOutput(warehouse.stage(feed.bronze, bronze_dfs[feed]))

    warehouse.define(*(feed.bronze for feed in ERP_FEEDS))
    return {feed.bronze: partial(stage_feed, feed) for feed in ERP_FEEDS}


def row_counts(warehouse):
    return [warehouse.read(feed.bronze).count() for feed in ERP_FEEDS]


@pytest.mark.parametrize("together", [False, True])
def test_skips_remaining_tables_after_failure(warehouse, together):
    started_feeds = []
    steps = build_load_steps(warehouse, started_feeds, failing=LOCATIONS)
    with pytest.raises(OSError, match="made up"):
        run_load(warehouse, "trial", steps, together=together, one_by_one=True)

    assert started_feeds == [DEMOGRAPHICS, LOCATIONS]
    entries = AuditLog(warehouse).status("bronze").orderBy("load_order").collect()
    first_status, first_row_count = (
        ("not_run", 0) if together else ("loaded", len(BRONZE[DEMOGRAPHICS]))
    )
    assert [entry.status for entry in entries] == [first_status, "failed", "not_run"]
    assert row_counts(warehouse) == [first_row_count, 0, 0]


@pytest.mark.parametrize("together", [False, True])
def test_records_duration_per_table(warehouse, together):
    steps = build_load_steps(warehouse, [])
    initial_release = warehouse.release().number
    run_load(warehouse, "trial", steps, together=together, one_by_one=True)

    entries = AuditLog(warehouse).history().filter("status = 'loaded'").collect()
    durations = {entry.table_name: entry.seconds for entry in entries}
    assert 0 < sum(durations[feed.name] for feed in ERP_FEEDS) <= durations[None]
    assert row_counts(warehouse) == [len(BRONZE[feed]) for feed in ERP_FEEDS]
    assert warehouse.release().number - initial_release == (
        1 if together else len(ERP_FEEDS)
    )
