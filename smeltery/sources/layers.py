"""Access the six source tables as a single layer, regardless of where they are stored."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from smeltery.schemas import Feed
from smeltery.session import in_parallel, materialize
from smeltery.sources.releases import Release
from smeltery.sources.warehouse import Warehouse


class Layer:
    """One lazily loaded DataFrame per feed, accessed as ``layer[SALES]``."""

    def __init__(
        self, spark: SparkSession, read_table: Callable[[Feed], DataFrame]
    ) -> None:
        self.spark = spark
        self._open_table = cache(read_table)

    def __getitem__(self, feed: Feed) -> DataFrame:
        return self._open_table(feed)

    def with_stored(self, *feeds: Feed) -> Layer:
        """Return a copy of the layer with ``feeds`` materialized, to avoid recomputing them."""
        dfs = in_parallel(
            self.spark, [partial(materialize, self[feed]) for feed in feeds]
        )
        df_by_feed = dict(zip(feeds, dfs))
        return Layer(
            self.spark,
            lambda feed: df_by_feed[feed] if feed in df_by_feed else self[feed],
        )


def read_extract(spark: SparkSession, folder: str) -> Layer:
    """Read already typed raw tables, each stored as ``<folder>/<table>.parquet``."""
    return Layer(
        spark,
        lambda feed: spark.read.schema(feed.raw_ddl).parquet(
            f"{folder}/{feed.name}.parquet"
        ),
    )


def read_bronze_layer(warehouse: Warehouse) -> Layer:
    """Read the warehouse's raw tables, all pinned to the current release."""
    release = warehouse.release()
    return Layer(warehouse.spark, lambda feed: warehouse.read(feed.bronze, release))


def read_silver_layer(warehouse: Warehouse, release: Release | None = None) -> Layer:
    """Read the warehouse's cleansed tables, all pinned to ``release`` (default: the latest)."""
    release = release or warehouse.release()
    return Layer(warehouse.spark, lambda feed: warehouse.read(feed.silver, release))
