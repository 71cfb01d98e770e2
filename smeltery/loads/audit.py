"""Load orchestration with a per-table audit log."""

from __future__ import annotations

import json
import logging
import time
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import as_completed
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from smeltery.operators.history import keep_latest
from smeltery.schemas import Table
from smeltery.session import started
from smeltery.sources.files import glob_escape
from smeltery.sources.releases import StagedChange
from smeltery.sources.warehouse import Warehouse

LOADED = "loaded"
FAILED = "failed"
NOT_RUN = "not_run"

AUDIT_DDL = (
    "run_id string, job string, layer string, table_name string, load_order int, "
    "as_of timestamp_ntz, status string, seconds double, file_count bigint, rows_read bigint, "
    "rows_written bigint, rows_rejected bigint, error_class string, sql_state string, "
    "message string, load_time timestamp_ntz, recorded_at timestamp"
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagedOutput:
    """Output of a load step: its staged change, changes to publish with it, and audit counts."""

    change: StagedChange
    companions: Sequence[StagedChange] = ()
    counts: Mapping[str, int] = field(default_factory=dict)


class AuditLog:
    """Append-only JSON Lines log in the warehouse. Writes run on the driver, without executors."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._spark = warehouse.spark
        self._folder = warehouse.root / "_audit/entries"

    def record(self, *entries: Mapping[str, object]) -> None:
        now = datetime.now(timezone.utc)
        lines = [
            json.dumps({**entry, "recorded_at": now}, default=datetime.isoformat)
            for entry in entries
        ]
        path = self._folder / f"{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex}.json"
        path.create_text("\n".join(lines))

    def history(self) -> DataFrame:
        """Return all audit entries. Those with a null ``table_name`` are run-level summaries."""
        paths = [glob_escape(str(self._folder))] if self._folder.exists() else []
        return self._spark.read.schema(AUDIT_DDL).json(paths)

    def status(self, layer: str) -> DataFrame:
        """Return the latest entry for each table in a layer."""
        entries = self.history().filter(
            (col("layer") == layer) & isnotnull("table_name")
        )
        return keep_latest(entries, ["table_name"], "recorded_at")


def run_load(
    warehouse: Warehouse,
    job_name: str,
    steps: Mapping[Table, Callable[[], StagedOutput]],
    *,
    as_of: datetime | None = None,
    skip: Collection[str] = (),
    together: bool = False,
    one_by_one: bool = False,
) -> None:
    """Stage the tables of one layer concurrently and publish them in the given order.

    The first failure in that order is logged and re-raised. Later steps are cancelled and remain
    ``not_run``. The tables of failed and cancelled steps are unchanged. With ``together``, all
    tables are published atomically. Tables named in ``skip`` are not loaded.

    In a concurrent run, a table's ``seconds`` includes time spent waiting for cores. With
    ``one_by_one``, steps run sequentially, so timings exclude that wait and no step starts after
    a failure.
    """
    audit_log = AuditLog(warehouse)
    run_metadata = {
        "run_id": uuid.uuid4().hex,
        "job": job_name,
        "layer": next(iter(steps)).layer,
        "as_of": as_of and as_of.replace(tzinfo=None),
    }
    entries = {
        table: {**run_metadata, "table_name": table.name, "load_order": order}
        for order, table in enumerate(steps, start=1)
        if table.name not in skip
    }
    audit_log.record(*({**entry, "status": NOT_RUN} for entry in entries.values()))
    run_start = time.monotonic()

    def elapsed(since: float = run_start) -> dict[str, float]:
        return {"seconds": time.monotonic() - since}

    def stage_table(table: Table) -> list[StagedChange]:
        entry = entries[table]
        step_start = time.monotonic()
        try:
            staged = steps[table]()
        finally:
            entry.update(elapsed(step_start))
        entry.update(staged.counts, rows_written=staged.change.rows_written)
        logger.info(
            "%s: wrote %d rows in %.1f s",
            table,
            entry["rows_written"],
            entry["seconds"],
        )
        return [staged.change, *staged.companions]

    batches = [[table] for table in entries] if one_by_one else [list(entries)]
    pending_changes, pending_entries = [], []
    for batch in batches:
        with started(
            warehouse.spark, [partial(stage_table, table) for table in batch]
        ) as futures:
            table_by_future = dict(zip(futures, batch))
            for future in as_completed(futures) if together else futures:
                entry = entries[table_by_future[future]]
                try:
                    pending_changes += future.result()
                    pending_entries.append({**entry, "status": LOADED})
                    if not together or len(pending_entries) == len(entries):
                        warehouse.publish(*pending_changes)
                        audit_log.record(*pending_entries)
                        pending_changes, pending_entries = [], []
                except Exception as error:
                    failure = {"status": FAILED, **_describe_error(error)}
                    audit_log.record(
                        entry | failure, run_metadata | failure | elapsed()
                    )
                    raise
    audit_log.record(run_metadata | {"status": LOADED} | elapsed())
    logger.info("%s: published after %.1f s", job_name, elapsed()["seconds"])


def _describe_error(error: Exception) -> dict[str, str | None]:
    is_spark_error = isinstance(error, PySparkException)
    return {
        "error_class": (error.getCondition() if is_spark_error else None)
        or type(error).__name__,
        "sql_state": error.getSqlState() if is_spark_error else None,
        "message": str(error),
    }
