"""Exact duplicate detection using an extendible hash index on shared storage.

Texts are bucketed by hash prefix. A bucket that would exceed capacity is split on the next bit,
doubling the directory. A single task then processes each bucket's key range, chaining texts with
the same hash and comparing their bytes.

The documents are read twice and must be identical on both passes. The first pass only hashes them.
A text with a unique hash has no duplicates, so it is indexed by its digest and never shuffled. The
second pass fetches the remaining texts for comparison.

Duplicates are combined map-side within each batch, and their ids are stored separately. Even under
heavy skew, such as one text making up a third of the corpus, the bucket's task receives that text
once per batch and holds a single copy.

Texts are equal if they match after ASCII lowercasing; null equals empty. Every row is counted and
reported, including repeated rows. A null id sorts before all other ids.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    shiftright,
    zeroifnull,
)

from smeltery.llm.workers import map_batches, read_shared_table
from smeltery.operators.joins import KeySet, Lookup, join_lookups, semi_join
from smeltery.session import (
    materialize,
    materialize_only,
    scratch_path,
    scratch_scope,
    shuffle_partitions,
)
from smeltery.sources.files import Location

BUCKET_BYTES = 32 * 2**20
KEY_BITS = 62
# The directory has at most 2**23 slots, enough for 256 TiB at the default bucket size.
MAX_DEPTH = 23

_ENTRY_BYTES = 300
_ENTRIES_PER_BATCH = 512
_TEXT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return ``HashIndex.groups`` for the documents, using a temporary index."""
    spark = docs.sparkSession

    def compute_groups() -> DataFrame:
        return HashIndex.build(
            docs, scratch_path(spark, "index"), id_column, text_column
        ).groups()

    return materialize_only(spark, compute_groups)


class HashIndex:
    """An on-disk hash index with a ``directory``, entries in ``buckets`` and ids in ``members``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = str(Location(spark, path))

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str,
        id_column: str = "doc_id",
        text_column: str = "text",
        bucket_bytes: int = BUCKET_BYTES,
        key_bits: int = KEY_BITS,
    ) -> HashIndex:
        """Build an index in a new folder. ``bucket_bytes`` and ``key_bits`` never affect groups."""
        spark = docs.sparkSession
        texts = docs.select(
            col(id_column).cast("long").alias("id"),
            coalesce(text_column, lit("")).cast("binary").alias("text"),
        )
        with scratch_scope(spark):
            entries = _build_index_entries(texts, key_bits).withColumn(
                "entry", monotonically_increasing_id()
            )
            staging_path = scratch_path(spark, "entries")
            entries.write.options(**_TEXT_WRITE_OPTIONS).parquet(staging_path)
            entries = spark.read.schema(entries.schema).parquet(staging_path)
            buckets = split_buckets(
                _bytes_per_prefix(entries, bucket_bytes, key_bits), bucket_bytes
            )
            slots = pa.table({"slot": np.arange(len(buckets)), "bucket": buckets})
            directory = spark.createDataFrame(slots)
            partitioned = _partition_entries(entries, directory, len(buckets), key_bits)
            partitioned.write.options(**_TEXT_WRITE_OPTIONS).parquet(
                f"{path}/buckets", partitionBy="bucket"
            )
            entries.select("entry", "ids").write.parquet(f"{path}/members")
            directory.write.parquet(f"{path}/directory")
        return cls(spark, path)

    def directory(self) -> DataFrame:
        """Return the mapping from each ``slot`` (hash prefix) to its ``bucket``."""
        return self._spark.read.parquet(f"{self._path}/directory")

    def groups(self) -> DataFrame:
        """Return one row per document, describing its duplicate group.

        The columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. The
        largest id in each group is kept. The digest is computed on the normalized text.
        """
        buckets = self.directory().select("bucket").distinct()
        partitioned = buckets.repartitionById(
            buckets.count(), col("bucket").cast("int")
        )
        schema = "entry long, keep_id long, group_size long, text_sha256 string"
        entry_groups = map_batches(
            partitioned, partial(_resolve_buckets, self._path), schema
        )
        members = self._spark.read.parquet(f"{self._path}/members")
        # Force a sort-merge join: Spark would underestimate the size of entry_groups from its
        # few input rows and broadcast it.
        rows = members.join(entry_groups.hint("merge"), "entry").withColumn(
            "doc_id", explode("ids")
        )
        return rows.selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "doc_id <=> keep_id AS kept",
            "text_sha256",
        )


def split_buckets(prefix_bytes: np.ndarray, capacity: int) -> np.ndarray:
    """Build the directory, one bucket id per slot, from the byte count of each hash prefix.

    The directory starts with one slot and doubles while any bucket exceeds capacity and can be
    split. A bucket id is a 1 bit followed by the bucket's prefix bits, so unsplit slots share it.
    """
    buckets = np.ones(1, np.int64)
    while len(buckets) < len(prefix_bytes):
        over_capacity = prefix_bytes.reshape(len(buckets), -1).sum(axis=1) > capacity
        if not over_capacity.any():
            break
        child_buckets = 2 * buckets[:, None] + [0, 1]
        buckets = np.where(
            over_capacity[:, None], child_buckets, buckets[:, None]
        ).ravel()
    return buckets


def _build_index_entries(texts: DataFrame, key_bits: int) -> DataFrame:
    """Build entries for all rows, with ``text`` for duplicate candidates, otherwise ``digest``."""
    schema = "id long, key long, digest binary"
    hashed = materialize(map_batches(texts, partial(_hash_texts, key_bits), schema))
    duplicate_keys = hashed.groupBy("key").count().filter("count > 1")
    # Rows with the same id, or a null id, are fetched together. Extra comparisons are harmless.
    join_key = zeroifnull("id")
    candidate_ids = KeySet(semi_join(hashed, duplicate_keys, ("key", "key")), join_key)

    unique = candidate_ids.flag(hashed, join_key, "is_suspect").filter("NOT is_suspect")
    unique = unique.selectExpr(
        "key", f"{_ENTRY_BYTES}L AS size", "digest", "array(id) AS ids"
    )
    candidates = (
        candidate_ids.flag(texts, join_key, "is_suspect")
        .filter("is_suspect")
        .drop("is_suspect")
    )
    schema = "key long, size long, text binary, ids array<long>"
    merged = map_batches(candidates, partial(_merge_duplicates, key_bits), schema)
    return merged.unionByName(unique, allowMissingColumns=True)


def _hash_key(text: bytes, key_bits: int) -> int:
    return xxhash.xxh3_64_intdigest(text) >> (64 - key_bits)


def _hash_texts(key_bits: int, batch: pa.RecordBatch) -> Iterator[dict]:
    keys, digests = [], []
    for value in batch["text"]:
        text = value.as_py().lower()
        keys.append(_hash_key(text, key_bits))
        digests.append(hashlib.sha256(text).digest())
    yield {"id": batch["id"], "key": keys, "digest": pa.array(digests, pa.binary())}


def _merge_duplicates(key_bits: int, batch: pa.RecordBatch) -> Iterator[dict]:
    ids_by_text = defaultdict(list)
    for doc_id, text in zip(batch["id"].to_pylist(), batch["text"]):
        ids_by_text[text.as_py().lower()].append(doc_id)
    distinct_texts = list(ids_by_text)
    for start in range(0, len(distinct_texts), _ENTRIES_PER_BATCH):
        texts = distinct_texts[start : start + _ENTRIES_PER_BATCH]
        yield {
            "key": [_hash_key(text, key_bits) for text in texts],
            "size": [len(text) + _ENTRY_BYTES for text in texts],
            "text": pa.array(texts, pa.binary()),
            "ids": pa.array(
                [ids_by_text[text] for text in texts], pa.list_(pa.int64())
            ),
        }


def _bytes_per_prefix(entries: DataFrame, capacity: int, key_bits: int) -> np.ndarray:
    """Sum the bytes of distinct entries per hash prefix, at a much finer grain than a bucket."""
    total_bytes = entries.agg(F.sum("size")).first()[0] or 0
    depth = min(math.ceil(total_bytes / capacity).bit_length() + 3, key_bits, MAX_DEPTH)
    key_sizes = entries.groupBy("key").agg(F.max("size").alias("size"))
    prefix_totals = (
        key_sizes.groupBy(shiftright("key", key_bits - depth)).sum("size").toArrow()
    )
    prefix_bytes = np.zeros(2**depth, np.int64)
    prefix_bytes[prefix_totals[0].to_numpy()] = prefix_totals[1].to_numpy()
    return prefix_bytes


def _partition_entries(
    entries: DataFrame, directory: DataFrame, num_slots: int, key_bits: int
) -> DataFrame:
    """Assign entries to buckets and range-partition by key so each task writes few files."""
    rows = entries.selectExpr(
        "entry", "key", "text", "digest", "array_max(ids) AS last_id", "size(ids) AS n"
    )
    slot = shiftright("key", key_bits - (num_slots.bit_length() - 1))
    num_partitions = max(num_slots, shuffle_partitions(entries.sparkSession))
    rows = join_lookups(rows, (slot, Lookup.scan(directory, col("slot"), ["bucket"])))
    return rows.repartitionById(
        num_partitions, (col("key") / 2**key_bits * num_partitions).cast("int")
    )


@dataclass(slots=True)
class _DuplicateGroup:
    text: bytes | None
    digest: str
    size: int = 0
    keep_id: int | None = None


def _resolve_buckets(path: str, owned: pa.RecordBatch) -> Iterator[dict]:
    for bucket in owned["bucket"].to_pylist():
        chains: dict[int, list[_DuplicateGroup]] = defaultdict(list)
        groups: dict[int, _DuplicateGroup] = {}
        for batch in read_shared_table(
            f"{path}/buckets/bucket={bucket}", _ENTRIES_PER_BATCH
        ):
            for entry in batch.to_pylist():
                groups[entry["entry"]] = _insert_entry(chains[entry["key"]], entry)
        if groups:
            yield {
                "entry": list(groups),
                "keep_id": pa.array(
                    [group.keep_id for group in groups.values()], pa.int64()
                ),
                "group_size": [group.size for group in groups.values()],
                "text_sha256": [group.digest for group in groups.values()],
            }


def _insert_entry(chain: list[_DuplicateGroup], entry: dict) -> _DuplicateGroup:
    """Add an entry to the hash chain's group with identical bytes, creating one if needed."""
    text, max_id = entry["text"], entry["last_id"]
    group = next((group for group in chain if group.text == text), None)
    if group is None:
        group = _DuplicateGroup(
            text, (entry["digest"] or hashlib.sha256(text).digest()).hex()
        )
        chain.append(group)
    group.size += entry["n"]
    if max_id is not None and (group.keep_id is None or max_id > group.keep_id):
        group.keep_id = max_id
    return group
