"""Skew-tolerant left joins of a large table to lookups of any size.

A lookup is broadcast only after its size has been measured. An oversized lookup with integer keys
and fixed-width values may still fit once packed: into bitmasks if its values are sequential in key
order, or else into arrays. Otherwise both sides are shuffled, and hot keys on either side are
salted. Adaptive query execution alone is not enough: it cannot split the right side of a left join,
nor a join whose input was just aggregated.

Large lookups on the same column share a shuffle. When they join on different columns, all but the
largest broadcast their most frequently used entries. Rows with those keys skip that shuffle and
stay narrow in the next. A single sample identifies the hot and frequent keys of all these joins.

Session settings:

``spark.smeltery.broadcast.maxBytes``
    Maximum uncompressed size of a broadcast lookup. Broadcasting is disabled while Spark's own
    ``spark.sql.autoBroadcastJoinThreshold`` is negative.
``spark.smeltery.skew.hotKeyRows``
    Minimum row count for a key to be salted. The key must also fill half a shuffle partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextvars import copy_context
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    explode_outer,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    pmod,
    rand,
    row_number,
    sequence,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    try_subtract,
    when,
    xxhash64,
    zeroifnull,
)

from smeltery.functions.quoting import identifier
from smeltery.functions.text import match_key
from smeltery.session import in_parallel, materialize, shuffle_partitions

BROADCAST_BYTES = 64 * 1024 * 1024
HOT_KEY_ROWS = 10_000

_KEY = "_key"
_SAMPLED_ROWS_PER_HOT_KEY = 100
_KEY_STATS_SAMPLE_FRACTION = 0.05
_SHUFFLE_ROWS_PER_TASK = 500_000
_MASK_ROW_BYTES = 40
_ARRAY_BYTES = 32
_MAX_ENTRIES_PER_BLOCK = 4096
_INTEGER_TYPES = ("int", "bigint")
_VALUE_BYTES = {"boolean": 1, "int": 4, "date": 4, "bigint": 8}


def join_key(rows: DataFrame, column: str) -> Column:
    """Return a column's join key: strings normalized by ``match_key``, other types unchanged."""
    is_string = (column.lower(), "string") in (
        (name.lower(), dtype) for name, dtype in rows.dtypes
    )
    return match_key(column) if is_string else col(column)


class Lookup:
    """The right side of a left join, with its measured size. Reusable across joins."""

    def __init__(
        self, entries: DataFrame, size_bytes: int, hot_keys: list | None = None
    ) -> None:
        self.entries = entries
        self.size_bytes = size_bytes
        self._hot_keys = hot_keys
        self._runs: Row | None = None
        self._numberings: dict[int, DataFrame | None] = {}
        self._scope = copy_context()

    @classmethod
    def scan(
        cls,
        table: DataFrame,
        key: Column | str,
        columns: Sequence[str],
        growing: bool = False,
    ) -> Lookup:
        """Build a lookup from a table that is cheap to re-read, measuring its size in one scan.

        A ``growing`` table is likely to be shuffled, so the same scan also detects its hot keys.
        """
        entries = _select_lookup_entries(table, key, columns)
        if growing:
            return cls(entries, *_size_and_hot_keys(entries))
        return cls(
            entries, entries.select(_size_bytes(entries)).collect()[0].size_bytes
        )

    @classmethod
    def compute(
        cls,
        table: DataFrame,
        key: Column | str,
        columns: Sequence[str],
        unique: bool = False,
    ) -> Lookup:
        """Build a lookup by materializing a derived table, measuring its size in the same pass.

        Hot key detection is skipped if the keys are known to be ``unique``.
        """
        entries = _select_lookup_entries(table, key, columns)
        observation = Observation()
        entries = materialize(entries.observe(observation, _size_bytes(entries)))
        return cls(entries, observation.get["size_bytes"], [] if unique else None)

    @classmethod
    def of_keys(cls, table: DataFrame, key: Column | str, flag_col: str) -> Lookup:
        """Build a lookup of distinct keys. Joining it adds ``flag_col``, which is true or null."""
        keys = (
            _select_lookup_entries(table, key, [])
            .distinct()
            .withColumn(flag_col, lit(True))
        )
        return cls.compute(keys, col(_KEY), [flag_col], unique=True)

    @property
    def is_empty(self) -> bool:
        return self.size_bytes == 0

    def hot_keys(self) -> list:
        """Return the lookup's hot keys, sampling them on first use if they are not yet known."""
        if self._hot_keys is None:
            self._hot_keys = _hot_keys(self.entries, col(_KEY))
        return self._hot_keys

    def most_used(self, counts: DataFrame, limit: int) -> DataFrame | None:
        """Return all entries for the keys with the highest ``counts``, up to ``limit`` bytes."""
        if limit <= 0:
            return None
        key_levels = counts.selectExpr(_KEY, "int(8 * log2(count)) AS _level")
        matched = materialize(self.entries.join(key_levels.hint("merge"), _KEY))
        level_sizes = matched.groupBy("_level").agg(_size_bytes(self.entries)).collect()
        level_sizes.sort(reverse=True)
        running_totals = accumulate(size_bytes for _, size_bytes in level_sizes)
        levels = [
            level
            for (level, _), total in zip(level_sizes, running_totals)
            if total <= limit
        ]
        return (
            matched.filter(col("_level") >= levels[-1]).drop("_level")
            if levels
            else None
        )

    def numbering(self, limit: int) -> DataFrame | None:
        """Return the result of ``_pack_sequential_entries`` for ``limit``, cached on first use.

        It is materialized in the scratch scope the lookup was created in, to share its lifetime.
        """
        if limit not in self._numberings:
            self._numberings[limit] = self._scope.copy().run(
                _pack_sequential_entries, self.entries, limit
            )
        return self._numberings[limit]

    def packs_into(self, limit: int) -> bool:
        """Check whether the entries fit in ``limit`` bytes as arrays, one row per 64-key block."""
        dtypes = dict(self.entries.dtypes)
        if dtypes.pop(_KEY) not in _INTEGER_TYPES or not set(dtypes.values()) <= set(
            _VALUE_BYTES
        ):
            return False
        entry_bytes = 2 + sum(_VALUE_BYTES[dtype] for dtype in dtypes.values())
        size_bytes = entry_bytes * (self.size_bytes // _fixed_row_bytes(self.entries))
        if self.is_empty or size_bytes > limit:
            return False
        if self._runs is None:
            blocks = self.entries.groupBy(_block_and_bit(col(_KEY))[0]).count()
            self._runs = blocks.selectExpr(
                "count(*) AS number", "max(count) AS longest"
            ).first()
        size_bytes += self._runs.number * (
            _MASK_ROW_BYTES + _ARRAY_BYTES * (len(dtypes) + 1)
        )
        return size_bytes <= limit and self._runs.longest <= _MAX_ENTRIES_PER_BLOCK

    def screen(self, rows: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches without shuffling them.

        When few rows match a large lookup, only the first part needs to be joined. The filter is a
        bitmap of hashed keys, capped at the broadcast limit. ``key`` must have the lookup's key type.
        """
        limit = broadcast_limit(rows.sparkSession)
        num_bits = 64 * (min(limit, self.size_bytes // 4) // _MASK_ROW_BYTES)
        if self.size_bytes <= limit or num_bits <= 0:
            return rows, rows.limit(0)
        masks = _masks(
            self.entries, *_block_and_bit(pmod(xxhash64(_KEY), lit(num_bits)))
        )
        block, bit = _block_and_bit(pmod(xxhash64(key), lit(num_bits)))
        joined = rows.join(broadcast(masks), block == col("_run"), "left")
        may_match = _has_bit(bit)
        return tuple(
            joined.filter(cond).drop("_run", "_mask")
            for cond in (may_match, ~may_match)
        )

    def renamed(self, **renames: str) -> Lookup:
        """Return a copy with renamed columns, so the lookup can be joined more than once."""
        return Lookup(
            self.entries.withColumnsRenamed(renames), self.size_bytes, self._hot_keys
        )

    def table(self, key_name: str) -> DataFrame:
        """Return the entries as a DataFrame with the key column renamed to ``key_name``."""
        return self.entries.withColumnRenamed(_KEY, key_name)


class KeySet:
    """The distinct keys of a table, for membership tests.

    Integers are stored as bitmasks over blocks of 64. Dense IDs therefore stay broadcastable far
    longer than a plain list would, and sparse IDs need no more rows than that list.
    """

    def __init__(self, table: DataFrame, key: Column | str) -> None:
        keys = _select_lookup_entries(table, key, [])
        self._holds_integers = dict(keys.dtypes)[_KEY] in _INTEGER_TYPES
        masks = _masks(keys, *self._place(col(_KEY)))
        lookup = Lookup.compute(masks, col("_run"), ["_mask"], unique=True)
        self._masks = lookup.renamed(_mask="_members")

    def flag(self, rows: DataFrame, key: Column | str, flag_col: str) -> DataFrame:
        """Flag whether each row's key is in the set. Key types must agree; nulls never match."""
        block, bit = self._place(_resolve_join_key(rows, key))
        flagged = join_lookups(rows, (block, self._masks)).withColumn(
            flag_col, _has_bit(bit, "_members")
        )
        return flagged.drop("_members")

    def _place(self, key: Column) -> tuple[Column, Column]:
        return _block_and_bit(key) if self._holds_integers else (key, expr("1L"))


def join_lookups(
    rows: DataFrame,
    *lookups: tuple[Column | str, Lookup],
    costly: bool = False,
    repetitive: bool = False,
) -> DataFrame:
    """Left join ``rows`` to each lookup, given as a ``(join key, lookup)`` pair.

    Keys given by name are normalized by ``join_key``; expressions are compared exactly. Unmatched
    rows are kept with nulls, and a row with several matches is repeated for each.

    Before a shuffle, ``rows`` are read an extra time to sample their keys. If they are ``costly``
    to compute, they are materialized first. Filter them beforehand: a later filter is applied
    before the shuffle, but is no longer pushed down to the scan.

    Set ``repetitive`` if most rows use a small fraction of the keys, as order lines do. Even a
    single large lookup then broadcasts its most used entries, and only the other rows are shuffled.
    """
    limit = broadcast_limit(rows.sparkSession)
    small, sequential, packed, large = [], [], [], []
    for on, lookup in lookups:
        if lookup.size_bytes <= limit:
            small.append((on, lookup))
        elif rows.select(on).dtypes[0][1] not in _INTEGER_TYPES:
            large.append((on, lookup))
        elif lookup.numbering(limit) is not None:
            sequential.append((on, lookup))
        elif lookup.packs_into(limit):
            packed.append((on, lookup))
        else:
            large.append((on, lookup))
    if costly and large:
        rows = materialize(rows)

    # Run the shuffle joins first, while the rows are still narrow.
    large.sort(key=lambda pair: pair[1].size_bytes)
    enriched = _apply_shuffle_joins(rows, rows, large, repetitive)
    for on, lookup in sequential:
        keyed = enriched.withColumn(_KEY, _resolve_join_key(rows, on))
        enriched = _left_join_packed_entries(
            keyed, lookup.numbering(limit), lookup.entries.columns[1]
        )
    for on, lookup in packed:
        enriched = _packed_left_join(
            enriched.withColumn(_KEY, _resolve_join_key(rows, on)), lookup.entries
        )
    for on, lookup in small:
        keyed = enriched.withColumn(_KEY, _resolve_join_key(rows, on))
        enriched = keyed.join(broadcast(lookup.entries), _KEY, "left")
    columns = [
        *rows.columns,
        *(name for _, lookup in lookups for name in lookup.entries.columns),
    ]
    return enriched.selectExpr(*(identifier(name) for name in columns if name != _KEY))


def flag_matches(
    child: DataFrame, parent: DataFrame, on: tuple[str, str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true if the row's key exists in ``parent``. Null keys never match."""
    child_key, parent_key = on
    flagged = join_lookups(
        child, (child_key, Lookup.of_keys(parent, parent_key, flag_col))
    )
    return flagged.withColumn(flag_col, isnotnull(flag_col))


def semi_join(child: DataFrame, parent: DataFrame, on: tuple[str, str]) -> DataFrame:
    """Return the rows of ``child`` whose key exists in ``parent``."""
    return (
        flag_matches(child, parent, on, "_matched").filter("_matched").drop("_matched")
    )


def find_orphans(child: DataFrame, parent: DataFrame, on: tuple[str, str]) -> DataFrame:
    """Return the rows of ``child`` whose key is null or missing from ``parent``."""
    return (
        flag_matches(child, parent, on, "_matched")
        .filter("NOT _matched")
        .drop("_matched")
    )


def missing_keys(child: DataFrame, parent: DataFrame, on: tuple[str, str]) -> KeySet:
    """Return the keys of ``child`` that are missing from ``parent``, shuffling only distinct keys.

    When most references resolve, the result can be broadcast regardless of the parent's size.
    """
    child_keys, parent_keys = (
        _select_lookup_entries(rows, key, []).distinct()
        for rows, key in zip((child, parent), on)
    )
    return KeySet(
        child_keys.join(parent_keys.hint("merge"), _KEY, "left_anti"), col(_KEY)
    )


def split_hot_keys_and_repartition(
    rows: DataFrame, column: str
) -> tuple[DataFrame, DataFrame]:
    """Split off the rows with hot keys and repartition the rest by key.

    Returns the repartitioned rows, which can be grouped by key without another shuffle, and the
    hot-key rows. Rows with a null key are excluded from both.
    """
    key = col(column)
    hot_keys, row_count = _sample_keys(rows, key)
    num_partitions = max(
        shuffle_partitions(rows.sparkSession), row_count // _SHUFFLE_ROWS_PER_TASK
    )
    keyed = rows.filter(key.isNotNull())
    is_hot = key.isin(hot_keys)
    return keyed.filter(~is_hot).repartition(num_partitions, key), keyed.filter(is_hot)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum lookup size to broadcast in bytes, or -1 if broadcasting is disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(
        spark.conf.get("spark.smeltery.broadcast.maxBytes", str(BROADCAST_BYTES))
    )


def _resolve_join_key(rows: DataFrame, key: Column | str) -> Column:
    return join_key(rows, key) if isinstance(key, str) else key


def _select_lookup_entries(
    table: DataFrame, key: Column | str, columns: Sequence[str]
) -> DataFrame:
    return table.select(_resolve_join_key(table, key).alias(_KEY), *columns).filter(
        f"{_KEY} IS NOT NULL"
    )


def _block_and_bit(value: Column) -> tuple[Column, Column]:
    """Return the index of the 64-integer block containing ``value``, and its bit in the mask."""
    position = value.bitwiseAND(63).cast("int")
    return shiftright(value, 6), call_function("shiftleft", expr("1L"), position)


def _lower_bits_mask() -> Column:
    """Return a bitmask of the keys that precede the row's key within its block."""
    return expr(f"~shiftleft(-1L, int({_KEY} & 63))")


def _masks(
    rows: DataFrame, block: Column, bit: Column, *extra_aggs: Column
) -> DataFrame:
    return rows.groupBy(block.alias("_run")).agg(
        bit_or(bit).alias("_mask"), *extra_aggs
    )


def _has_bit(bit: Column, mask_col: str = "_mask") -> Column:
    return zeroifnull(col(mask_col).bitwiseAND(bit)) != 0


def _fixed_row_bytes(rows: DataFrame) -> int:
    return 8 * (len(rows.columns) + 3)


def _size_bytes(rows: DataFrame) -> Column:
    """Estimate in-memory size: a word per column, per-row overhead and variable-length data."""
    fixed_size = str(_fixed_row_bytes(rows))
    variable_sizes = [
        f"coalesce(octet_length(string({identifier(name)})) + 7L, 0L)"
        for name, dtype in rows.dtypes
        if dtype.startswith(("string", "binary", "array", "map", "struct"))
    ]
    return expr(
        f"coalesce(sum({' + '.join([fixed_size, *variable_sizes])}), 0L) AS size_bytes"
    )


def _hot_key_rows(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.smeltery.skew.hotKeyRows", str(HOT_KEY_ROWS)))


def _hot_key_sample_fraction(spark: SparkSession) -> float:
    """Return the sampling fraction needed to detect hot keys."""
    return min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / _hot_key_rows(spark))


def _hot_key_threshold(
    spark: SparkSession, fraction: float, sample_size: int = 0
) -> float:
    """Return the minimum count of a hot key among ``sample_size`` rows sampled at ``fraction``."""
    return max(
        _hot_key_rows(spark) * fraction, sample_size / (2 * shuffle_partitions(spark))
    )


def _hot_keys(rows: DataFrame, key: Column) -> list:
    """Sample for keys that fill half a shuffle partition. They affect performance, not results."""
    return _sample_keys(rows, key)[0]


def _sample_keys(rows: DataFrame, key: Column) -> tuple[list, int]:
    """Return the hot keys and the estimated number of rows with a non-null key."""
    spark = rows.sparkSession
    fraction = _hot_key_sample_fraction(spark)
    counts = (
        rows.sample(fraction, seed=0)
        .select(key.alias(_KEY))
        .dropna()
        .rollup(_KEY)
        .count()
    )
    candidates = counts.filter(
        col("count") >= _hot_key_threshold(spark, fraction)
    ).orderBy(desc("count"))
    # At most 2 * partitions keys can each fill half a partition. The null key is the rollup total.
    top_counts = dict(candidates.take(2 * shuffle_partitions(spark) + 1))
    total = top_counts.pop(None, 0)
    threshold = _hot_key_threshold(spark, fraction, total)
    return [value for value, count in top_counts.items() if count >= threshold], round(
        total / fraction
    )


def _size_and_hot_keys(entries: DataFrame) -> tuple[int, list]:
    """Measure the size of all entries and detect hot keys from a sample, in a single scan."""
    spark = entries.sparkSession
    fraction = _hot_key_sample_fraction(spark)
    marked = entries.withColumn("_sampled", when(rand(seed=0) < fraction, col(_KEY)))
    stats = marked.rollup("_sampled").agg(
        expr("grouping(_sampled) = 1 AS is_total"),
        expr("count(_sampled) AS uses"),
        _size_bytes(entries),
    )
    candidates = stats.filter(
        col("is_total") | (col("uses") >= _hot_key_threshold(spark, fraction))
    )
    candidates = candidates.orderBy(desc("is_total"), desc("uses"))
    if not (top_rows := candidates.take(2 * shuffle_partitions(spark) + 1)):
        return 0, []
    total_row, *key_rows = top_rows
    threshold = _hot_key_threshold(spark, fraction, total_row.uses)
    return total_row.size_bytes, [
        row["_sampled"] for row in key_rows if row.uses >= threshold
    ]


class _KeyStats(NamedTuple):
    """Sampled key frequencies and hot keys for one join."""

    counts: DataFrame
    hot_keys: list


def _sample_key_stats(rows: DataFrame, keys: Sequence[Column]) -> list[_KeyStats]:
    """Sample key statistics for several joins in a single scan of ``rows``."""
    spark = rows.sparkSession
    key_cols = [f"key_{n}" for n in range(len(keys))]
    fraction = max(_KEY_STATS_SAMPLE_FRACTION, _hot_key_sample_fraction(spark))
    sample = rows.sample(fraction, seed=0).select(*keys).toDF(*key_cols)
    counts = sample.groupingSets([[name] for name in key_cols], *key_cols).count()
    totals = Observation()
    sums = (
        expr(f"zeroifnull(sum(nvl2({name}, count, 0))) AS {name}") for name in key_cols
    )
    counts = materialize(counts.observe(totals, *sums))

    # Each row of ``counts`` holds the key of one join, and nulls for the others.
    thresholds = [
        when(isnotnull(name), _hot_key_threshold(spark, fraction, total))
        for name, total in totals.get.items()
    ]
    hot_rows = counts.filter(col("count") >= coalesce(*thresholds)).collect()
    return [
        _KeyStats(
            counts=_select_lookup_entries(counts, col(name), ["count"]),
            hot_keys=[row[name] for row in hot_rows if row[name] is not None],
        )
        for name in key_cols
    ]


def _apply_shuffle_joins(
    rows: DataFrame,
    source: DataFrame,
    lookups: Sequence[tuple[Column | str, Lookup]],
    repetitive: bool = False,
    usage: Sequence[_KeyStats] = (),
) -> DataFrame:
    """Join large lookups recursively. Keys are sampled from ``source``, the rows before any join.

    The first call samples for all lookups and passes the remaining key statistics on as ``usage``.
    """
    if not lookups:
        return rows
    (on, lookup), *remaining = lookups
    spark = rows.sparkSession
    key = _resolve_join_key(source, on)

    def shuffle_join(left: DataFrame, *extra_lookups: Lookup) -> DataFrame:
        get_left_hot_keys = (
            (lambda: usage[0].hot_keys) if usage else partial(_hot_keys, source, key)
        )
        samplers = [
            get_left_hot_keys,
            *(right.hot_keys for right in (lookup, *extra_lookups)),
        ]
        return _salted_left_joins(
            left, in_parallel(spark, samplers)[0], [lookup, *extra_lookups]
        )

    keyed = rows.withColumn(_KEY, key)
    if remaining and all(
        isinstance(column, str) and column == on for column, _ in lookups
    ):
        return shuffle_join(keyed, *(right for _, right in remaining))
    if not remaining and not repetitive:
        return shuffle_join(keyed)
    usage = usage or _sample_key_stats(
        source, [_resolve_join_key(source, column) for column, _ in lookups]
    )
    top_entries = lookup.most_used(usage[0].counts, broadcast_limit(spark))
    if top_entries is None:
        return _apply_shuffle_joins(
            shuffle_join(keyed), source, remaining, usage=usage[1:]
        )

    top_keys = broadcast(top_entries.select(_KEY))
    rare_rows, common_rows = (
        keyed.join(top_keys, _KEY, how) for how in ("left_anti", "left_semi")
    )
    combined = shuffle_join(rare_rows).unionByName(
        common_rows, allowMissingColumns=True
    )
    joined = _apply_shuffle_joins(
        combined, source, remaining, usage=usage[1:]
    ).withColumn(_KEY, key)
    aliases = {
        name: f"_popular_{n}"
        for n, name in enumerate(top_entries.columns)
        if name != _KEY
    }
    return (
        joined.join(broadcast(top_entries.withColumnsRenamed(aliases)), _KEY, "left")
        .withColumns(
            {name: coalesce(identifier(name), alias) for name, alias in aliases.items()}
        )
        .drop(*aliases.values())
    )


def _pack_sequential_entries(entries: DataFrame, limit: int) -> DataFrame | None:
    """Pack entries whose single value column is sequential in key order, like a surrogate key.

    A block of 64 keys then needs only its ``_first`` value and each key's entry count. Counts are
    bit-sliced: the mask ``_times_<n>`` holds the keys whose count has the bit of weight n set.
    Returns None if the entries are not sequential or would take more than ``limit`` bytes.
    """
    dtypes = [dtype for _, dtype in entries.dtypes]
    if limit <= 0 or len(dtypes) != 2 or not set(dtypes) <= set(_INTEGER_TYPES):
        return None
    block, bit = _block_and_bit(col(_KEY))
    entries = entries.toDF(_KEY, "value").withColumn("_run", block)
    block_stats = entries.groupBy("_run").agg(
        expr("count(*) AS size"), expr("try_subtract(max(value), min(value)) AS span")
    )
    summary = block_stats.selectExpr(
        "count(*)", "max(size)", "every(span <=> size - 1)"
    )
    num_blocks, max_size, is_dense = summary.first()
    if (
        not is_dense
        or max_size > _MAX_ENTRIES_PER_BLOCK
        or num_blocks * _MASK_ROW_BYTES > limit
    ):
        return None

    offset = row_number().over(Window.partitionBy("_run").orderBy(_KEY, "value")) - 1
    with_first_value = entries.withColumn("_first", try_subtract("value", offset))
    bit_slices = [
        bit_or(when(col("count").bitwiseAND(2**n) != 0, bit)).alias(f"_times_{2**n}")
        for n in range(max_size.bit_length())
    ]
    counts = with_first_value.groupBy("_run", "_first", _KEY).count()
    packed = materialize(counts.groupBy("_run", "_first").agg(*bit_slices))
    non_null_counts = packed.select(
        *(F.count(name).alias(name) for name in packed.columns)
    ).first()
    packed = packed.select(*(name for name in packed.columns if non_null_counts[name]))
    # Out-of-order or null entries produce inconsistent ``_first`` values within a block.
    is_sequential = non_null_counts["_run"] == non_null_counts["_first"] == num_blocks
    return (
        packed
        if is_sequential and num_blocks * _fixed_row_bytes(packed) <= limit
        else None
    )


def _left_join_packed_entries(
    left: DataFrame, blocks: DataFrame, value_col: str
) -> DataFrame:
    """Broadcast join ``_pack_sequential_entries`` blocks, decoding values from ``_first``."""
    block, bit = _block_and_bit(col(_KEY))
    weights = {mask: int(mask.removeprefix("_times_")) for mask in blocks.columns[2:]}

    def count_entries(key_bits: Column) -> Column:
        return sum(
            weights[mask] * bit_count(zeroifnull(mask).bitwiseAND(key_bits))
            for mask in weights
        )

    first = col("_first") + count_entries(_lower_bits_mask())
    num_matches = count_entries(bit)
    values = when(num_matches > 0, sequence(first, first + (num_matches - 1)))
    joined = left.join(broadcast(blocks), block == col("_run"), "left")
    return joined.withColumn(value_col, explode_outer(values)).drop(*blocks.columns)


def _packed_left_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Broadcast join ``right`` as one row per 64-key block: a key bitmask and ordered value arrays.

    The values of a block's n-th key span from ``_starts[n]`` up to the next start offset.
    """
    value_cols = [name for name in right.columns if name != _KEY]
    block, bit = _block_and_bit(col(_KEY))
    entries = sort_array(collect_list(struct(_KEY, *map(identifier, value_cols))))
    is_start = f"n -> NOT get(_entries, n).{_KEY} <=> get(_entries, n - 1).{_KEY}"
    blocks = _masks(right, block, bit, entries.alias("_entries")).selectExpr(
        "_run",
        "_mask",
        f"CAST(filter(sequence(0, size(_entries)), {is_start}) AS array<smallint>) AS _starts",
        *(f"_entries.{name} AS {name}" for name in map(identifier, value_cols)),
    )
    key_index = bit_count(col("_mask").bitwiseAND(_lower_bits_mask()))
    start, end = (get("_starts", n).cast("int") for n in (key_index, key_index + 1))
    return (
        left.join(broadcast(blocks), block == col("_run"), "left")
        .withColumn("_at", explode_outer(when(_has_bit(bit), sequence(start, end - 1))))
        .withColumns({name: get(identifier(name), col("_at")) for name in value_cols})
        .drop("_run", "_mask", "_starts", "_at")
    )


def _salted_left_joins(
    left: DataFrame, left_hot_keys: list, lookups: Sequence[Lookup]
) -> DataFrame:
    """Left join by salting each side's hot keys and replicating matching rows on the other side.

    A row's salt is derived from its partition ID. This spreads out even identical rows and, unlike
    a random salt, is deterministic across task retries. Lookups without hot keys are joined first
    and share a single shuffle of the left side.
    """
    num_salts = shuffle_partitions(left.sparkSession)
    key = col(_KEY)
    is_hot_left = key.isNull() | key.isin(left_hot_keys)

    def assign_salt(is_hot: Column) -> Column:
        return when(is_hot, spark_partition_id() % num_salts).otherwise(0)

    def explode_salts(is_hot: Column) -> Column:
        return explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))

    left = left.withColumn("_left_salt", assign_salt(is_hot_left))
    on = [_KEY, "_left_salt"]
    for lookup in sorted(lookups, key=lambda x: bool(x.hot_keys())):
        # File sizes underestimate a highly repetitive lookup, so Spark must not auto-broadcast it.
        right = lookup.entries.withColumn("_left_salt", explode_salts(is_hot_left))
        if not lookup.hot_keys():
            left = left.join(right.hint("merge"), on, "left")
            continue
        is_hot_right = key.isNotNull() & key.isin(lookup.hot_keys())
        left = left.withColumn("_right_salt", explode_salts(is_hot_right))
        right = right.withColumns(
            {"_right_salt": assign_salt(is_hot_right), "_hit": lit(True)}
        )
        joined = left.join(right.hint("merge"), [*on, "_right_salt"], "left")
        # A right-side hot key always matches under some salt, so its unmatched replicas are dropped.
        is_unmatched_replica = is_hot_right & isnull("_hit")
        left = joined.filter(~is_unmatched_replica).drop("_right_salt", "_hit")
    return left.drop("_left_salt")
