"""Write shuffled, balanced shards with a two-pass external shuffle using only Spark built-ins.

The first pass uses a seeded hash to partition rows into buckets that fit in memory. The second
applies a Fisher-Yates shuffle to each bucket and writes it. The concatenated buckets are split into
shards whose row counts differ by at most one. Rows cross the network only once.

Output is deterministic for the same rows and seed, regardless of input partitioning. Every row is
written, including duplicates and rows with nulls, and identical texts are distributed like any
others. The one exception to determinism is a row whose duplicates would overflow a bucket: these
are salted by their position in the input.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    get,
    inline_outer,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from smeltery.functions.quoting import identifier
from smeltery.operators.joins import Lookup, join_lookups
from smeltery.operators.ordering import add_running_totals
from smeltery.session import materialize, scratch_scope, shuffle_partitions

BUCKET_BYTES = 8 * 2**20

_BUCKETS_PER_TASK = 4
_ROW_BYTES = 200


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the rows to a new Parquet directory partitioned by shard, and read them back.

    Adds ``shard`` and ``slot`` (position within the shard) columns, both contiguous from 0.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    spark = docs.sparkSession
    columns = [identifier(name) for name in docs.drop("shard", "slot").columns]
    records = docs.select(
        xxhash64(lit(seed), id_column, text_column).alias("key"),
        (octet_length(coalesce(text_column, lit(""))) + _ROW_BYTES).alias("size"),
        struct(*columns).alias("row"),
    )
    with scratch_scope(spark):
        records, key_stats = _salt_hot_keys(records, bucket_bytes)
        num_rows, num_bytes = (
            total or 0 for total in key_stats.agg(F.sum("n"), F.sum("size")).first()
        )
        num_buckets = max(math.ceil(num_bytes / bucket_bytes), shards)
        shuffled = _shuffle_buckets(
            _group_into_buckets(records, key_stats, num_buckets), seed
        )
        shard_expr = f"int(position * {shards} div {max(num_rows, 1)}L) AS shard"
        slot_expr = (
            f"position - (shard * {num_rows}L + {shards - 1}) div {shards} AS slot"
        )
        sharded = shuffled.selectExpr("*", shard_expr).selectExpr(
            "row.*", slot_expr, "shard"
        )
        sharded.sortWithinPartitions("shard", "slot").write.parquet(
            path, partitionBy="shard", compression="zstd"
        )
    return spark.read.schema(sharded.schema).parquet(path)


def _salt_hot_keys(
    records: DataFrame, bucket_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Salt heavily duplicated keys, returning the records and per-key row counts and sizes."""
    key_stats = materialize(
        records.groupBy("key").agg(count("*").alias("n"), F.sum("size").alias("size"))
    )
    is_hot = (col("n") > 1) & (col("size") > bucket_bytes)
    hot_keys = Lookup.scan(key_stats.filter(is_hot), col("key"), ["n"])
    if hot_keys.is_empty:
        return records, key_stats
    joined = join_lookups(records, (col("key"), hot_keys))
    salted_key = xxhash64("key", monotonically_increasing_id())
    salted = materialize(
        joined.filter("n IS NOT NULL").withColumns({"key": salted_key, "n": lit(1)})
    )
    return (
        joined.filter("n IS NULL").unionByName(salted).drop("n"),
        key_stats.filter(~is_hot).unionByName(salted.drop("row")),
    )


def _group_into_buckets(
    records: DataFrame, key_stats: DataFrame, num_buckets: int
) -> DataFrame:
    """Return one row per ``bucket`` with its ``members`` and global row offset (``before``)."""
    bucket = pmod("key", lit(num_buckets))
    counts = materialize(
        key_stats.groupBy(bucket.alias("bucket")).agg(F.sum("n").alias("n"))
    )
    offsets = add_running_totals(counts, "bucket", end="n").selectExpr(
        "bucket", "end - n AS before"
    )
    offsets = Lookup.compute(offsets, col("bucket"), ["before"], unique=True)
    num_tasks = max(
        shuffle_partitions(records.sparkSession),
        math.ceil(num_buckets / _BUCKETS_PER_TASK),
    )
    num_tasks = min(num_tasks, num_buckets)
    return (
        join_lookups(records, (bucket, offsets))
        .withColumns(
            {"bucket": bucket, "task": (bucket * num_tasks / num_buckets).cast("int")}
        )
        .repartitionById(num_tasks, "task")
        .groupBy("task", "bucket", "before")
        .agg(collect_list(struct("key", "row")).alias("members"))
    )


def _shuffle_buckets(buckets: DataFrame, seed: int) -> DataFrame:
    """Sort each bucket by key, shuffle it, and return each ``row`` with its global ``position``."""
    sorted_indices = "sort_array(transform(members.key, (key, arrival) -> struct(key, arrival))).arrival"
    swap_index = f"int(pmod(xxhash64({seed:d}L, bucket, step), step + 1))"
    rows = expr(f"transform({sorted_indices}, arrival -> members[arrival].row)")
    with_swaps = buckets.selectExpr(
        "*", f"transform(sequence(0, size(members) - 1), step -> {swap_index}) AS draws"
    )
    # Pass rows through the generator; selecting them alongside it would copy the bucket per row.
    exploded = inline_outer(arrays_zip(rows, fisher_yates(col("draws")))).alias(
        "row", "place"
    )
    return with_swaps.select("before", exploded).selectExpr(
        "row", "before + place AS position"
    )


def fisher_yates(swap_indices: Column) -> Column:
    """Return each item's final position after a Fisher-Yates shuffle.

    Step i = 0, 1, ... swaps the items at i and ``swap_indices[i]`` <= i.

    Spark arrays are immutable and copying on every swap would take quadratic time, so each item's
    moves are traced instead. Step i puts item i at ``swap_indices[i]``, after which the item moves
    to position j whenever step j targets its current position. Sorting the swaps by target position
    gives each next move, and pointer doubling resolves all of them in O(n log n).
    """
    size = F.size(swap_indices)
    steps = transform(
        swap_indices,
        lambda position, step: struct(position.alias("place"), step.alias("step")),
    )
    # A sentinel that sorts after every real step terminates each position's list of swaps.
    sentinels = transform(
        swap_indices,
        lambda _, position: struct(position.alias("place"), size.alias("step")),
    )

    def resolve_swaps(swaps: Column) -> Column:
        heads = F.filter(
            swaps, lambda _, idx: (idx == 0) | (get(swaps, idx - 1).step == size)
        )
        next_positions = transform(
            heads, lambda head: when(head.step < size, head.step).otherwise(head.place)
        )

        def finalize(roots: Column) -> Column:
            def resolve_position(swap: Column, idx: Column) -> Column:
                next_step = get(swaps, idx + 1).step
                position = coalesce(get(roots, next_step), swap.place)
                return struct(swap.step.alias("step"), position.alias("place"))

            return F.slice(
                sort_array(transform(swaps, resolve_position)), 1, size
            ).place

        rounds = sequence(lit(0), ceil(log2(size)))
        return aggregate(
            rounds,
            next_positions,
            lambda acc, _: transform(acc, lambda idx: acc[idx]),
            finalize,
        )

    # Bind the swaps to a lambda argument so they are sorted once rather than at every reference.
    return transform(array(sort_array(concat(steps, sentinels))), resolve_swaps)[0]
