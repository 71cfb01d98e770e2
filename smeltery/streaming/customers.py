"""Streaming upserts of customer records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from smeltery.operators.history import latest_record
from smeltery.plans.silver import standardize_customers
from smeltery.schemas import CUSTOMERS, Table
from smeltery.session import materialize
from smeltery.sources.releases import StagedChange, Release
from smeltery.sources.warehouse import Warehouse
from smeltery.streaming.sink import start_stream, state_settings

LATEST_CUSTOMERS = Table(
    "silver",
    "latest_customers",
    f"{CUSTOMERS.raw_ddl}, records_seen bigint",
    merge_key="cst_id",
)


def maintain_latest_customers(
    warehouse: Warehouse,
    raw_customers: DataFrame,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain each customer's latest record in ``LATEST_CUSTOMERS``, regardless of arrival order.

    The state store holds the latest raw record per ID, because ties are broken on raw values. Each
    micro-batch upserts only the customers it contains.
    """
    attributes = [
        c for c in raw_customers.columns if c not in ("cst_id", "cst_create_date")
    ]
    latest_df = (
        raw_customers.filter("cst_id IS NOT NULL")
        .groupBy("cst_id")
        .agg(
            latest_record("cst_create_date", attributes).alias("record"),
            expr("count(*) AS records_seen"),
        )
        .select("cst_id", "record.*", "records_seen")
    )

    def stage_batch(batch_df: DataFrame, release: Release) -> list[StagedChange]:
        return [
            warehouse.stage_upsert(LATEST_CUSTOMERS, materialize(batch_df), release)
        ]

    warehouse.define(LATEST_CUSTOMERS)
    stream_df = standardize_customers(latest_df).select(*LATEST_CUSTOMERS.columns)
    settings = state_settings(state_partitions)
    return start_stream(
        stream_df, warehouse, "latest_customers", stage_batch, interval, settings
    )
