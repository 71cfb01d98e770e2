"""Helpers for building test inputs and comparing results."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from smeltery.schemas import FEEDS, Feed
from smeltery.sources.archive import ARCHIVE_DDL
from smeltery.sources.layers import Layer

DATA_FOLDER_TABLES = {feed.name: feed.raw_ddl for feed in FEEDS} | {
    "feed_lines": ARCHIVE_DDL
}

SALTED_JOINS = {
    "spark.smeltery.broadcast.maxBytes": "-1",
    "spark.smeltery.skew.hotKeyRows": "5",
}

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_table(ddl: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the given schema. Dates and timestamps may be ISO strings."""
    rows = list(rows)
    columns = [column.split() for column in ddl.split(", ")]
    return pa.table(
        {
            name: pa.array([row[index] for row in rows]).cast(_ARROW_TYPES[dtype])
            for index, (name, dtype) in enumerate(columns)
        }
    )


def create_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(arrow_table(ddl, rows), ddl)


def create_bronze_layer(spark: SparkSession, tables: Mapping[Feed, Sequence]) -> Layer:
    """Create a bronze layer from the given rows; all other tables are empty."""
    return Layer(
        spark, lambda feed: create_df(spark, feed.raw_ddl, tables.get(feed, []))
    )


def as_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Count rows for order-insensitive comparison, with dates as ISO strings and floats rounded."""

    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.10g}")
        return str(value) if hasattr(value, "isoformat") else value

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(normalize, row)) for row in rows)


def write_feed(
    source_dir: Path, feed: Feed, lines: Iterable[str], suffix: str = ""
) -> Path:
    """Write a CSV file for the feed, with a header and the given data lines."""
    path = source_dir / feed.folder / f"{feed.file_stem}{suffix}.csv"
    path.parent.mkdir(parents=True, exist_ok=True)
    header = ",".join(feed.bronze.columns)
    path.write_bytes("".join(f"{line}\n" for line in [header, *lines]).encode())
    return path


def csv_line(row: Sequence) -> str:
    return ",".join("" if value is None else str(value) for value in row)


def write_data_folder(
    data_dir: Path, tables: Mapping[str, Sequence], base_dir: Path | None = None
) -> str:
    """Write one Parquet file per table, appending the given rows to any from ``base_dir``."""
    for name, ddl in DATA_FOLDER_TABLES.items():
        table = arrow_table(ddl, tables.get(name, []))
        if base_dir:
            base_table = pq.read_table(
                base_dir / f"{name}.parquet", columns=table.column_names
            )
            table = pa.concat_tables([base_table.cast(table.schema), table])
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(data_dir: Path | str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a data directory and return the column names and rows."""
    dtypes, rows = run_typed_sql(data_dir, query)
    return [name for name, _ in dtypes], rows


def run_typed_sql(
    data_dir: Path | str, query: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Like ``run_sql``, but pair each column name with its Spark type name."""
    with duckdb.connect() as connection:
        for name in DATA_FOLDER_TABLES:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        result = connection.sql(query)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def explain_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    """Override session settings for the duration of a ``with`` block."""
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def nulls_first(row: Sequence) -> list:
    """Return a sort key that orders nulls first, matching Spark's ascending order."""
    return [(value is not None, value) for value in row]
