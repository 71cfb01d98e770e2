"""Helpers for vectorized code on executors: chunking, shared file access and package shipping."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from smeltery.session import scratch_folder

CHUNK_BYTES = 2 * 2**20

_ROW_BYTES = 256
_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of whole texts. Its input is always non-null, valid UTF-8."""
    ship_package(SparkSession.active())

    @arrow_udf(return_type)
    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _with_memory_release(batches):
            for chunk in iter_chunk_slices(texts, chunk_bytes):
                yield func(texts[chunk])

    return process_chunks(sanitize_text(text))


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[dict]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over non-empty record batches. Each output batch is a dict of columns."""
    ship_package(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _with_memory_release(batches):
            if batch.num_rows:
                yield from map(pa.record_batch, func(batch))

    return df.mapInArrow(process_partition, schema)


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with the Unicode replacement character."""
    return make_valid_utf8(coalesce(text, lit("")))


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices, each exceeding ``chunk_bytes`` by at most its last text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    chunk_ids = (np.cumsum(sizes) - sizes) // chunk_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified URI, as formatted by Spark, to a PyArrow filesystem and path."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))


def read_shared_table(uri: str, batch_size: int) -> Iterator[pa.RecordBatch]:
    """Stream record batches from the Parquet files that Spark wrote to a shared directory."""
    fs, directory = resolve_filesystem(uri)
    for file_info in fs.get_file_info(FileSelector(directory, allow_not_found=True)):
        if file_info.base_name.startswith("part-"):
            with pq.ParquetFile(
                file_info.path, filesystem=fs, buffer_size=2**20
            ) as file:
                yield from file.iter_batches(batch_size, use_threads=False)


def ship_package(spark: SparkSession) -> None:
    """Ship this package to executors once per application, so it need not be installed there."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for path in package_dir.rglob("*.py"):
                archive.writestr(
                    path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
                )
        zip_path = scratch_folder(spark) / f"{package_dir.name}-{uuid.uuid4().hex}.zip"
        zip_path.create_bytes(buffer.getvalue())
        sc.addPyFile(str(zip_path))
        _shipped_app_ids.add(sc.applicationId)


def _with_memory_release(batches: Iterator) -> Iterator:
    """Yield batches, releasing unused Arrow memory after each one.

    Workers are reused across tasks, and Arrow's allocator would otherwise retain their peak memory.
    """
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()
