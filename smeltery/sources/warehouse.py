"""Parquet tables with staged writes and atomic publishing.

Overwriting a Parquet directory deletes it before the new rows exist, so a failed job loses the
table. Instead, each full load writes to a new directory, and merges and streams append numbered
batches to it. A batch may list keys whose earlier rows it replaces; readers filter those rows out
with an anti join::

    <root>/silver/crm_cust_info/load_id=<id>/rows/batch_no=<n>/part-*.parquet
    <root>/silver/crm_cust_info/load_id=<id>/replaced/batch_no=<n>/part-*.parquet
    <root>/_releases/0000000007.json

Published files are immutable, so running queries finish on the release they started with.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Mapping
from contextlib import nullcontext
from dataclasses import replace
from datetime import datetime, timezone
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit

from smeltery.operators.joins import Lookup, broadcast_limit
from smeltery.schemas import Table
from smeltery.session import PARQUET_OPTIONS, in_parallel, small_splits
from smeltery.sources.catalog import KEYS_DDL, Catalog, replaced_key_condition
from smeltery.sources.files import Location, glob_escape
from smeltery.sources.releases import StagedChange, TableSnapshot, Release, ReleaseLog

# Identifies the loads written by this process.
_RUN_ID = uuid.uuid4().hex[:16]


class MissingTableError(LookupError):
    """Raised when a required table does not exist in the warehouse."""


class Warehouse:
    """A collection of tables under one root directory on shared storage.

    If ``catalog_prefix`` is set, even to an empty string, tables are also registered in the Spark
    catalog.
    """

    def __init__(
        self, spark: SparkSession, root: str, catalog_prefix: str | None = None
    ) -> None:
        self.spark = spark
        self.root = Location(spark, root)
        self._releases = ReleaseLog(self.root / "_releases")
        self._publishing = threading.Lock()
        self._catalog = None
        if catalog_prefix is not None:
            self._catalog = Catalog(spark, self.root, catalog_prefix)

    @property
    def catalog(self) -> Catalog:
        if self._catalog is None:
            raise ValueError(
                "Open the warehouse with a catalog_prefix to use it from SQL."
            )
        return self._catalog

    def release(self) -> Release:
        """Return the latest release. Pass it to multiple reads for a consistent snapshot."""
        return self._releases.latest()

    def tables(self) -> list[Table]:
        """Return the definitions of all stored tables, as declared at write time."""
        return [snapshot.table for snapshot in self.release().tables.values()]

    def read(self, table: Table, release: Release | None = None) -> DataFrame:
        """Read a snapshot of the table. Later releases don't affect the returned DataFrame."""
        release = release or self.release()
        if table not in release:
            raise MissingTableError(f"{table} does not exist in {self.root}")
        return self._open(release.contents(table))

    def preview(self, change: StagedChange) -> DataFrame:
        """Return the rows the table will contain once the change is published."""
        return self._open(change.contents)

    def added_since(self, contents: TableSnapshot, version: str) -> DataFrame | None:
        """Return the rows appended after ``version``, or None if a full load has run since."""
        load_path, _, batch_count = version.rpartition("#")
        if int(batch_count) and load_path != contents.load:
            return None
        df = self._batches(contents, "rows", contents.table.ddl)
        return df.filter(col("batch_no") >= int(batch_count)).drop("batch_no")

    def replaced_by(self, upsert: StagedChange) -> DataFrame:
        """Return the existing rows that an upsert replaces."""
        existing_df = self._open(upsert.based_on)
        if not upsert.contents.has_replacements:
            return existing_df.limit(0)
        existing_df = existing_df.withColumn(
            "batch_no", lit(upsert.based_on.batches - 1)
        )
        return self._join_replaced(existing_df, upsert.contents, "left_semi")

    def define(self, *tables: Table, reset: bool = False) -> None:
        """Create empty tables. Existing tables are left unchanged unless ``reset`` is set."""
        release = self.release()
        to_create = [table for table in tables if reset or table not in release]
        if to_create:
            self.publish(
                *(
                    StagedChange(TableSnapshot(table)).derived_from(release)
                    for table in to_create
                )
            )

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table and return its stored rows. On failure, the old rows are kept."""
        return self.read(table, self.publish(self.stage(table, rows)))

    def compact(self, table: Table) -> None:
        """Compact the batches written by merges and streams into one, dropping replaced rows."""
        release = self.release()
        change = self.stage(table, self.read(table, release).hint("rebalance"))
        snapshot = replace(change.contents, source=release.contents(table).source)
        self.publish(replace(change, contents=snapshot).derived_from(release))

    def stage(self, table: Table, rows: DataFrame) -> StagedChange:
        """Stage a full overwrite of the table. Columns are matched by name."""
        load_path = _new_load_path(table)
        return StagedChange(
            TableSnapshot(table, load_path, 1), self._write(table, rows, load_path, 0)
        )

    def stage_addition(
        self,
        table: Table,
        rows: DataFrame,
        release: Release,
        replaced_keys: DataFrame | None = None,
    ) -> StagedChange:
        """Stage a batch to append to the table as of ``release``, without reading existing data.

        ``replaced_keys`` is a single-column DataFrame of merge keys whose existing rows to remove.
        """
        base = release.contents(table)
        if base.table != table:
            raise TypeError(
                f"{table} is stored as {base.table!r}; replace it to change that"
            )
        if base.load is None:
            return self.stage(table, rows).derived_from(release)
        batch_no = self._claim_batch(base)
        writes = [partial(self._write, table, rows, base.load, batch_no)]
        if replaced_keys is not None:
            keys_df = (
                replaced_keys.toDF("key")
                .selectExpr("string(key) AS replaced_key")
                .dropna()
            )
            keys_path = f"{self.root}/{base.load}/replaced/batch_no={batch_no}"
            writes.append(partial(keys_df.distinct().write.parquet, keys_path))
        snapshot = replace(
            base,
            batches=batch_no + 1,
            abandoned=[*base.abandoned, *range(base.batches, batch_no)],
            has_replacements=base.has_replacements or replaced_keys is not None,
        )
        return StagedChange(snapshot, in_parallel(self.spark, writes)[0], based_on=base)

    def stage_upsert(
        self, table: Table, rows: DataFrame, release: Release
    ) -> StagedChange:
        """Stage an upsert of ``rows`` on the merge key. Rows with a null key are only inserted."""
        return self.stage_addition(
            table, rows, release, rows.selectExpr(table.merge_key)
        )

    def stage_with_rejects(
        self, table: Table, quarantine: Table, rows: DataFrame, is_rejected: Column
    ) -> tuple[StagedChange, StagedChange]:
        """Stage overwrites of a table and its quarantine table in a single pass over ``rows``.

        ``rows`` must contain the columns of both tables.
        """
        combined_table = Table(
            table.layer, table.name, f"{table.ddl}, {quarantine.ddl}, rejected boolean"
        )
        rows = _validate_columns(
            combined_table, rows.withColumn("rejected", is_rejected)
        )
        load_paths = [_new_load_path(table), _new_load_path(quarantine)]
        observation = Observation()
        counts = expr("count_if(NOT rejected) AS `false`"), expr(
            "count_if(rejected) AS `true`"
        )
        staging_dir = self.root / f"{load_paths[0]}/parted"
        rows.observe(observation, *counts).write.partitionBy("rejected").parquet(
            str(staging_dir)
        )

        def stage_partition(
            target: Table, load_path: str, partition_value: str
        ) -> StagedChange:
            (self.root / f"{load_path}/rows").make_folder()
            batch_dir = self.root / f"{load_path}/rows/batch_no=0"
            if observation.get[partition_value]:
                (staging_dir / f"rejected={partition_value}").move_to(batch_dir)
            else:
                batch_dir.make_folder()
            return StagedChange(
                TableSnapshot(target, load_path, 1), observation.get[partition_value]
            )

        return stage_partition(table, load_paths[0], "false"), stage_partition(
            quarantine, load_paths[1], "true"
        )

    def publish(
        self, *changes: StagedChange, batches: Mapping[str, int] | None = None
    ) -> Release:
        """Atomically commit the staged changes together with the streams' micro-batch IDs."""
        with self._publishing:
            release = self._releases.add(changes, batches or {})
            if self._catalog:
                self._catalog.publish(release, [change.table for change in changes])
        return release

    def register_tables(self) -> None:
        """Register all stored tables in the catalog, for sessions without a shared metastore."""
        with self._publishing:
            self.catalog.publish(self.release(), self.tables())

    def superseded_folders(self, *tables: Table) -> list[str]:
        """List load directories not referenced by the latest release, for retention cleanup.

        Covers the given tables, or all tables by default, and includes loads still in progress.
        Each load ID begins with its UTC start time, so retain any directory whose age is less than
        the duration of the longest load or query.
        """
        active_paths = {
            f"{self.root}/{snapshot.load}"
            for snapshot in self.release().tables.values()
        }
        patterns = [f"{table.layer}/{table.name}" for table in tables] or ["[!_]*/*"]
        load_paths = (
            path
            for pattern in patterns
            for path in self.root.glob(f"{pattern}/load_id=*")
        )
        return [path for path in load_paths if path not in active_paths]

    def discard_own_superseded(self, *tables: Table) -> None:
        """Delete the superseded loads written by this process. Other loads are never deleted."""
        for path in self.superseded_folders(*tables):
            if path.endswith(_RUN_ID):
                Location(self.spark, path).remove()

    def _claim_batch(self, base: TableSnapshot) -> int:
        """Reserve the next batch number not already claimed by an aborted or concurrent job."""
        for batch_no in count(base.batches):
            try:
                (self.root / f"{base.load}/claims/{batch_no}").create_text("")
            except FileExistsError:
                continue
            return batch_no

    def _write(
        self, table: Table, rows: DataFrame, load_path: str, batch_no: int
    ) -> int:
        rows = _validate_columns(table, rows)
        observation = Observation()
        if table.sorted_by:
            rows = rows.sortWithinPartitions(table.sorted_by)
        rows = rows.observe(observation, expr("count(*) AS rows"))
        path = f"{self.root}/{load_path}/rows/batch_no={batch_no}"
        with small_splits(self.spark) if table.sorted_by else nullcontext():
            rows.write.options(**PARQUET_OPTIONS).parquet(path)
        return observation.get["rows"]

    def _open(self, contents: TableSnapshot) -> DataFrame:
        df = self._batches(contents, "rows", contents.table.ddl)
        if contents.has_replacements:
            return self._join_replaced(df, contents, "left_anti")
        return df.drop("batch_no")

    def _join_replaced(
        self, rows: DataFrame, contents: TableSnapshot, how: str
    ) -> DataFrame:
        """Semi or anti join against the replaced keys, shuffling at most the candidate rows."""
        keys_df = self._batches(contents, "replaced", KEYS_DDL)
        lookup = Lookup.scan(keys_df, col("replaced_key"), ["batch_no"])
        if lookup.size_bytes <= broadcast_limit(self.spark):
            keys_df = broadcast(keys_df)
        candidates_df, unmatched_df = lookup.screen(
            rows, expr(f"string({contents.table.merge_key})")
        )
        join_condition = expr(replaced_key_condition(contents.table))
        joined_df = candidates_df.alias("stored").join(
            keys_df.alias("replaced"), join_condition, how
        )
        return (
            joined_df.union(unmatched_df) if how == "left_anti" else joined_df
        ).drop("batch_no")

    def _batches(self, contents: TableSnapshot, kind: str, ddl: str) -> DataFrame:
        ddl += ", batch_no int"
        if contents.load is None:
            empty_expr = f"inline(CAST(array() AS array<struct<{ddl}>>))"
            return self.spark.range(0, numPartitions=1).selectExpr(empty_expr)
        path = glob_escape(f"{self.root}/{contents.load}/{kind}")
        batch_filters = [
            f"batch_no < {contents.batches}",
            *(f"batch_no != {n}" for n in contents.abandoned),
        ]
        return (
            self.spark.read.schema(ddl)
            .parquet(path)
            .filter(" AND ".join(batch_filters))
        )


def infer_table(layer: str, name: str, rows: DataFrame) -> Table:
    """Infer a table definition from a DataFrame, for results without a predeclared schema."""
    return Table(
        layer, name, ", ".join(f"{column} {dtype}" for column, dtype in rows.dtypes)
    )


def _validate_columns(table: Table, rows: DataFrame) -> DataFrame:
    rows = rows.selectExpr(*table.columns)
    if dict(rows.dtypes) != table.types:
        raise TypeError(f"{table} is declared as ({table.ddl}), not {rows.dtypes}")
    return rows


def _new_load_path(table: Table) -> str:
    load_id = (
        f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}-{_RUN_ID}"
    )
    return f"{table.layer}/{table.name}/load_id={load_id}"
