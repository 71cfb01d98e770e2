"""Exactly-once sink that writes micro-batches to warehouse tables."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from smeltery.session import scratch_scope
from smeltery.sources.releases import StagedChange, Release
from smeltery.sources.warehouse import Warehouse

# State grows with the data. Unless the session overrides these defaults, keep it on disk in RocksDB
# and use changelog checkpointing so that each batch uploads only its changes.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_stream_start_lock = threading.Lock()


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    stage_batch: Callable[[DataFrame, Release], Sequence[StagedChange]],
    interval: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start or resume the stream ``name``, publishing the changes from ``stage_batch`` per batch.

    The stream stops after processing all available data, unless a trigger ``interval`` such as
    ``"1 minute"`` is set. Each batch ID is committed in the same release as its rows, so a batch
    that Spark replays after a crash is not applied twice. ``settings`` apply to this stream only.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        release = warehouse.release()
        last_committed_id = release.batches.get(name, -1)
        if batch_id < last_committed_id:
            raise RuntimeError(
                f"The checkpoint of stream {name} is older than its tables."
            )
        if batch_id == last_committed_id:
            # This batch is already committed, but must still run to update the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(warehouse.spark):
            warehouse.publish(*stage_batch(batch_df, release), batches={name: batch_id})

    checkpoint = warehouse.root / f"_streams/{name}"
    if name in warehouse.release().batches and not checkpoint.exists():
        raise RuntimeError(f"Stream {name} has lost its checkpoint {checkpoint}.")
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _stream_settings(stream_df.sparkSession, settings or {}):
        return writer.option("checkpointLocation", str(checkpoint)).start()


def state_settings(num_partitions: int | None) -> dict[str, str]:
    """Return settings for a new stream's state partition count, which defaults to the session's.

    The count is fixed for the life of the checkpoint, and each partition adds per-batch overhead.
    """
    return (
        {"spark.sql.shuffle.partitions": str(num_partitions)} if num_partitions else {}
    )


@contextmanager
def _stream_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings so that a stream copies them when it starts."""
    with _stream_start_lock:
        previous_conf = {
            key: spark.conf.get(key, None) for key in (*_STATE_DEFAULTS, *settings)
        }
        defaults = {
            key: value
            for key, value in _STATE_DEFAULTS.items()
            if previous_conf[key] is None
        }
        try:
            for key, value in {**defaults, **settings}.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
