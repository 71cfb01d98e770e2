"""Full load of the CSV feeds into typed, uncleansed bronze tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation

from smeltery.loads.audit import StagedOutput, run_load
from smeltery.operators.reshape import union_all
from smeltery.schemas import FEEDS, Feed
from smeltery.sources.feeds import count_files, is_rejected, read_feed
from smeltery.sources.warehouse import Warehouse

DEFAULT_REJECT_LIMIT = 10


class RejectLimitError(ValueError):
    """Raised when a feed's rejected line count exceeds the reject limit."""


def load_bronze(
    warehouse: Warehouse,
    source_dir: str,
    feeds: Sequence[Feed] = FEEDS,
    *,
    reject_limit: int | None = DEFAULT_REJECT_LIMIT,
    missing_ok: bool = False,
) -> None:
    """Overwrite each feed's bronze and quarantine tables from the files in ``source_dir``.

    The load fails if a feed has more than ``reject_limit`` rejected lines (``None`` for no limit).
    Its bronze table is then unchanged, but its quarantine table lists the new lines to correct.
    A feed with no files also fails the load, unless ``missing_ok`` is set, in which case its table
    is truncated.
    """

    def stage_feed(feed: Feed) -> StagedOutput:
        observation = Observation()
        df = read_feed(
            warehouse.spark,
            source_dir,
            feed,
            missing_ok=missing_ok,
            counted=observation,
        )
        staged_rows, staged_rejects = warehouse.stage_with_rejects(
            feed.bronze, feed.quarantine, df, is_rejected()
        )
        if reject_limit is not None and staged_rejects.rows_written > reject_limit:
            warehouse.publish(staged_rejects)
            raise RejectLimitError(
                f"{feed.name} has {staged_rejects.rows_written} bad lines, and {reject_limit} are "
                f"allowed. They are listed in {feed.quarantine}."
            )
        counts = {
            "file_count": count_files(df),
            "rows_read": observation.get["rows_read"],
            "rows_rejected": staged_rejects.rows_written,
        }
        return StagedOutput(staged_rows, [staged_rejects], counts)

    warehouse.define(
        *(table for feed in feeds for table in (feed.bronze, feed.quarantine))
    )
    run_load(
        warehouse,
        "load_bronze",
        {feed.bronze: partial(stage_feed, feed) for feed in feeds},
    )


def read_rejected_lines(
    warehouse: Warehouse, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Return the lines rejected by each feed's latest load, with source file and reject reason."""
    release = warehouse.release()
    return union_all(warehouse.read(feed.quarantine, release) for feed in feeds)
