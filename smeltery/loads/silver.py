"""Full load of the silver layer."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from smeltery.loads.audit import LOADED, AuditLog, StagedOutput, run_load
from smeltery.plans.silver import clean_layer
from smeltery.schemas import CUSTOMERS, FEEDS, LOAD_TIME, PRODUCTS, Feed
from smeltery.session import in_parallel
from smeltery.sources.layers import Layer, read_bronze_layer
from smeltery.sources.warehouse import Warehouse

_JOB = "load_silver"

# Cleansing these feeds shuffles, and a count observed before a shuffle is wrong on stage retry.
_SEPARATELY_COUNTED_FEEDS = (CUSTOMERS, PRODUCTS)


def load_silver(
    warehouse: Warehouse,
    as_of: datetime,
    bronze: Layer | None = None,
    feeds: Sequence[Feed] = FEEDS,
    *,
    strict_dates: bool = False,
    resume: bool = False,
    one_by_one: bool = False,
) -> None:
    """Overwrite the silver tables with cleansed rows from ``bronze`` (default: the stored layer).

    ``as_of`` is the load timestamp of every row and the cutoff for future birth dates. With
    ``strict_dates``, an invalid sales date fails the load instead of becoming null. With
    ``resume``, tables that the audit log shows as loaded for this ``as_of`` are skipped.
    With ``one_by_one``, tables load sequentially, each after the previous one is published.
    """
    bronze = bronze or read_bronze_layer(warehouse)
    input_metrics = {
        feed: Observation() for feed in feeds if feed not in _SEPARATELY_COUNTED_FEEDS
    }

    def read_with_metrics(feed: Feed) -> DataFrame:
        df = bronze[feed]
        return (
            df.observe(input_metrics[feed], expr("count(*) AS rows"))
            if feed in input_metrics
            else df
        )

    silver = clean_layer(Layer(bronze.spark, read_with_metrics), as_of, strict_dates)

    def stage_feed(feed: Feed) -> StagedOutput:
        output_metrics = Observation()
        max_load_time = expr(
            f"replace(string(max({LOAD_TIME})), ' ', 'T') AS load_time"
        )
        write = partial(
            warehouse.stage,
            feed.silver,
            silver[feed].observe(output_metrics, max_load_time),
        )
        if feed in input_metrics:
            change = write()
            rows_read = input_metrics[feed].get["rows"]
        else:
            change, rows_read = in_parallel(
                warehouse.spark, [write, bronze[feed].count]
            )
        return StagedOutput(
            change, counts={"rows_read": rows_read, **output_metrics.get}
        )

    warehouse.define(*(feed.silver for feed in feeds))
    steps = {feed.silver: partial(stage_feed, feed) for feed in feeds}
    loaded_tables = _get_loaded_tables(warehouse, as_of) if resume else ()
    run_load(
        warehouse, _JOB, steps, as_of=as_of, skip=loaded_tables, one_by_one=one_by_one
    )


def _get_loaded_tables(warehouse: Warehouse, as_of: datetime) -> Collection[str]:
    return {
        entry.table_name
        for entry in AuditLog(warehouse).status("silver").collect()
        if (entry.job, entry.status, entry.as_of)
        == (_JOB, LOADED, as_of.replace(tzinfo=None))
    }
