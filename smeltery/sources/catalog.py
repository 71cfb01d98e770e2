"""Register warehouse tables in Spark's catalog so that analysts can query them in SQL.

Each table's batches are partitions of an external table. The table is exposed as a stable view
that looks up the live batches in a single-row pointer view. The three star schema tables share a
pointer, as do the other tables of each layer, so replacing that view switches them atomically.
Spark inlines the pointer during planning and lists only the live partitions.
"""

from __future__ import annotations

import threading
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from smeltery.functions.quoting import identifier, literal
from smeltery.schemas import STAR_TABLES, Table
from smeltery.sources.files import Location
from smeltery.sources.releases import TableSnapshot, Release

KEYS_DDL = "replaced_key string"

# The current database is shared by all threads of a session.
_current_database_lock = threading.Lock()


def replaced_key_condition(table: Table) -> str:
    """Build the join condition matching ``stored`` rows to ``replaced`` keys from later batches."""
    return f"string({table.merge_key}) = replaced_key AND stored.batch_no < replaced.batch_no"


class Catalog:
    """A database per layer, named ``<prefix>bronze``, ``<prefix>silver`` and ``<prefix>gold``."""

    def __init__(self, spark: SparkSession, root: Location, prefix: str) -> None:
        self._spark = spark
        self._root = root
        self._prefix = prefix
        self._layers: set[str] = set()
        self._named: dict[str, Table] = {}
        self._registered: dict[str, TableSnapshot] = {}

    def database(self, layer: str) -> str:
        return identifier(self._prefix + layer)

    def name(self, table: Table, suffix: str = "") -> str:
        """Return the table's qualified SQL name."""
        return f"{self.database(table.layer)}.{identifier(table.name + suffix)}"

    def publish(self, release: Release, tables: Iterable[Table]) -> None:
        """Switch the views of ``tables``, and of tables sharing their pointers, to a release."""
        for pointer in sorted(set(map(self._pointer, tables))):
            snapshots = [
                s for s in release.tables.values() if self._pointer(s.table) == pointer
            ]
            for snapshot in snapshots:
                self._register(snapshot)
            self._point(pointer, snapshots)
            for table in (snapshot.table for snapshot in snapshots):
                if self._named.get(str(table)) != table:
                    self._replace_view(self.name(table), self._live_rows(table))
                    self._named[str(table)] = table

    def publish_views(self, queries: Mapping[Table, str]) -> None:
        """Expose tables that share a pointer as query-backed views until they are next published.

        Each view returns its stored rows while the pointer is non-empty, and its query's result
        otherwise. Switching between the two is therefore also atomic, in both directions.
        """
        [pointer] = set(map(self._pointer, queries))
        for table in queries:
            self._prepare(table)
        if not self._spark.catalog.tableExists(pointer):
            self._point(pointer, [])
        for table, query in queries.items():
            self._named.pop(str(table), None)
            fallback = f"SELECT * FROM ({query}) WHERE (SELECT size(stored) = 0 FROM {pointer})"
            self._replace_view(
                self.name(table), f"{self._live_rows(table)} UNION ALL {fallback}"
            )
        self._point(pointer, [])

    def sql(self, query: str, session: SparkSession | None = None) -> DataFrame:
        """Run a query, resolving unqualified table names against the gold layer.

        The result belongs to ``session``, which defaults to the catalog's session.
        """
        spark = session or self._spark
        with _current_database_lock:
            previous_database = spark.catalog.currentDatabase()
            spark.catalog.setCurrentDatabase(self.database("gold"))
            try:
                return spark.sql(query)
            finally:
                spark.catalog.setCurrentDatabase(previous_database)

    def _pointer(self, table: Table) -> str:
        view = "live_star" if table in STAR_TABLES else "live_loads"
        return f"{self.database(table.layer)}.{view}"

    def _point(self, pointer: str, snapshots: Sequence[TableSnapshot]) -> None:
        def build_batch_map(table_snapshots: Iterable[TableSnapshot]) -> str:
            entries = (
                f"{literal(s.table.name)}, map({literal(s.load)}, array_except("
                f"sequence(0, {s.batches - 1}), array({', '.join(map(str, s.abandoned))})))"
                for s in table_snapshots
                if s.load
            )
            return f"CAST(map({', '.join(entries)}) AS map<string, map<string, array<int>>>)"

        replaced_map = build_batch_map(s for s in snapshots if s.has_replacements)
        self._replace_view(
            pointer,
            f"SELECT {build_batch_map(snapshots)} AS stored, {replaced_map} AS replaced",
        )

    def _live_rows(self, table: Table) -> str:
        def select_live_batches(source: str, kind: str) -> str:
            batches = f"(SELECT {kind}[{literal(table.name)}] FROM {self._pointer(table)})[load_id]"
            return f"(SELECT * FROM {source} WHERE array_contains({batches}, batch_no)) AS {kind}"

        from_clause = select_live_batches(self.name(table, "_loads"), "stored")
        if table.merge_key:
            keys_subquery = select_live_batches(
                self._replaced_keys(table.layer), "replaced"
            )
            from_clause += (
                f" LEFT ANTI JOIN {keys_subquery} ON {replaced_key_condition(table)}"
            )
        return f"SELECT {', '.join(map(identifier, table.columns))} FROM {from_clause}"

    def _register(self, snapshot: TableSnapshot) -> None:
        """Register the batches added since the last call for this table as partitions."""
        table = snapshot.table
        previous = self._registered.get(str(snapshot.table))
        if previous is None or previous.table != table:
            self._prepare(table)
        first_batch = (
            previous.batches if previous and previous.load == snapshot.load else 0
        )
        targets = {"rows": self.name(table, "_loads")}
        if snapshot.has_replacements:
            targets["replaced"] = self._replaced_keys(table.layer)
        for kind, target in targets.items():
            folders = {
                n: self._root / f"{snapshot.load}/{kind}/batch_no={n}"
                for n in range(first_batch, snapshot.batches)
            }
            partitions = " ".join(
                f"PARTITION (load_id = {literal(snapshot.load)}, batch_no = {batch_no}) "
                f"LOCATION {literal(str(folder))}"
                for batch_no, folder in folders.items()
                if folder.exists()
            )
            if partitions:
                self._spark.sql(f"ALTER TABLE {target} ADD IF NOT EXISTS {partitions}")
        self._registered[str(table)] = snapshot

    def _prepare(self, table: Table) -> None:
        """Create the layer's database and external tables. Dropping a table keeps its files."""
        if table.layer not in self._layers:
            location = literal(f"{self._root}/{table.layer}")
            database = self.database(table.layer)
            self._spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}"
            )
            self._create_external(
                self._replaced_keys(table.layer), KEYS_DDL, table.layer
            )
            self._layers.add(table.layer)
        loads_table = self.name(table, "_loads")
        exists = self._spark.catalog.tableExists(loads_table)
        if exists and dict(self._spark.table(loads_table).dtypes[:-2]) != table.types:
            self._spark.sql(f"DROP TABLE {loads_table}")
        self._create_external(loads_table, table.ddl, f"{table.layer}/{table.name}")

    def _create_external(self, name: str, ddl: str, folder: str) -> None:
        location = self._root / folder
        location.make_folder()
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({ddl}, load_id string, batch_no int) "
            f"USING parquet PARTITIONED BY (load_id, batch_no) LOCATION {literal(str(location))}"
        )

    def _replaced_keys(self, layer: str) -> str:
        return f"{self.database(layer)}.replaced_keys"

    def _replace_view(self, name: str, query: str) -> None:
        # CREATE OR REPLACE drops the old view first, whereas ALTER replaces it atomically.
        command = "ALTER" if self._spark.catalog.tableExists(name) else "CREATE"
        self._spark.sql(f"{command} VIEW {name} AS {query}")
