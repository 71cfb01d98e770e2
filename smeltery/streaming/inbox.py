"""Streaming sources for landing directories of raw Parquet files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from smeltery.schemas import Feed
from smeltery.session import PARQUET_OPTIONS
from smeltery.sources.files import file_stream_reader

FILES_PER_BATCH = 1000
_ROWS_PER_FILE = 2_000_000


def read_inbox(
    spark: SparkSession,
    inbox_dir: str,
    feed: Feed,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a feed's raw rows from the files that land in ``inbox_dir``."""
    return file_stream_reader(spark, feed.raw_ddl, files_per_batch).parquet(inbox_dir)


def replay_as_stream(
    df: DataFrame,
    inbox_dir: str,
    feed: Feed,
    batches: int,
    rows_per_core: int | None = None,
) -> DataFrame:
    """Replay a raw table as a stream via the new directory ``inbox_dir``, e.g. for a backfill.

    Produces about ``batches`` micro-batches, or more if they would be very large. If tasks hold
    their part of a batch in memory, use ``rows_per_core`` to cap its size.
    """
    spark = df.sparkSession
    # Write enough files for each batch to use every core.
    cores = spark.sparkContext.defaultParallelism
    rows_per_task = max(math.ceil(df.count() / (batches * cores)), 1)
    rows_per_file = min(_ROWS_PER_FILE, rows_per_task, rows_per_core or rows_per_task)
    df.write.options(maxRecordsPerFile=rows_per_file, **PARQUET_OPTIONS).parquet(
        inbox_dir
    )
    file_count = len(spark.read.schema(feed.raw_ddl).parquet(inbox_dir).inputFiles())
    files_per_batch = batch_size(file_count, batches)
    if rows_per_core:
        files_per_batch = min(files_per_batch, cores * rows_per_core // rows_per_file)
    return read_inbox(spark, inbox_dir, feed, files_per_batch)


def batch_size(file_count: int, batches: int) -> int:
    """Return the files per batch needed to finish in ``batches``, capped at ``FILES_PER_BATCH``."""
    return min(max(math.ceil(file_count / batches), 1), FILES_PER_BATCH)
