"""Read the CSV feeds, parsing every data line into either a typed row or a rejected row.

The feeds are unquoted: every comma is a delimiter, and the first line of a file is its header.
They are read as text because Spark's CSV reader silently skips blank lines and validates only the
columns that a query selects. Parsing takes a single pass with no shuffle, and large files are
split across tasks.
"""

from __future__ import annotations

import re
from contextlib import suppress
from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    expr,
    length,
    lit,
    nvl,
    regexp_extract,
    replace,
    sha2,
    translate,
    url_decode,
    url_encode,
    when,
)

from smeltery.functions.parsing import parse_field
from smeltery.functions.quoting import identifier
from smeltery.operators.ordering import POSITION_BITS
from smeltery.schemas import MAX_TEXT_LENGTH, Feed
from smeltery.sources.files import Location, file_stream_reader, glob_escape

_LINE_SCHEMA = "value string"
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_LABELLED_PART_PATTERN = "/file=(@[^/]*)/.*"
_MAX_LABEL_LENGTH = 200

# Lookup table in a source folder, mapping each hashed file name (``stand_in``) to ``full_name``.
LONG_FILE_NAMES = "long_file_names"


def read_feed(
    spark: SparkSession,
    source_dir: str,
    feed: Feed,
    *,
    required_column: str | None = None,
    missing_ok: bool = False,
    counted: Observation | None = None,
) -> DataFrame:
    """Read and parse a feed's files in ``source_dir``. See ``parse_lines`` for the output schema.

    A feed with no files raises an error unless ``missing_ok``, which treats it as empty. The result
    belongs to a session with ``line_settings``, so materialize it before joining to other tables.
    ``counted`` records the ``rows_read`` metric, the number of data lines passed to the parser.
    """
    session = _new_session_with_settings(
        spark, frozenset((spark.conf.getAll | line_settings(spark)).items())
    )
    lines_df = _add_file_metadata(_open_files(session, source_dir, feed, missing_ok))
    return restore_long_file_names(
        parse_lines(lines_df, feed, required_column, counted), source_dir
    )


def stream_lines(
    spark: SparkSession, source_dir: str, feed: Feed, files_per_batch: int
) -> DataFrame:
    """Return a streaming DataFrame of the lines in a feed's incoming files.

    Start the stream with ``line_settings``, and pass each micro-batch to ``parse_lines``.
    """
    reader = file_stream_reader(spark, _LINE_SCHEMA, files_per_batch).options(
        **_TEXT_OPTIONS
    )
    return _add_file_metadata(
        reader.text(f"{glob_escape(source_dir)}/{_file_pattern(feed)}")
    )


def line_settings(spark: SparkSession) -> dict[str, str]:
    """Return the session settings required by ``parse_lines``.

    Headers are detected by position, since a data line can look identical. These settings ensure
    that no task reads multiple files, so the header is the first line of a file's first split.
    """
    split_size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    return {
        "spark.sql.files.maxPartitionBytes": split_size,
        "spark.sql.files.openCostInBytes": split_size,
        "spark.sql.files.maxPartitionNum": str(2**31 - 1),
        # Lets a task write valid and rejected rows concurrently, which avoids a sort.
        "spark.sql.maxConcurrentOutputFileWriters": "4",
        # Feeds are not file sink output, and checking a glob for sink metadata only logs an error.
        "spark.sql.streaming.fileStreamSink.ignoreMetadata": "true",
    }


def parse_lines(
    lines_df: DataFrame,
    feed: Feed,
    required_column: str | None = None,
    counted: Observation | None = None,
) -> DataFrame:
    """Drop the headers, then parse and validate every field of the remaining lines.

    Returns the feed's typed columns plus its quarantine columns, which are null for valid rows.
    A rejected row's ``reason`` is the first failed check: ``field_count``, ``too_long``,
    ``bad_value`` or, if ``required_column`` is empty, ``missing_key``.
    """
    spark = lines_df.sparkSession
    if any(
        spark.conf.get(key, None) != value
        for key, value in line_settings(spark).items()
    ):
        raise ValueError(
            "Headers can only be told apart in a session with line_settings."
        )
    is_header = (
        f"starts_file AND monotonically_increasing_id() % {2**POSITION_BITS} = 0"
    )
    lines_df = lines_df.filter(f"NOT ({is_header})")
    if counted:
        lines_df = lines_df.observe(counted, expr("count(*) AS rows_read"))

    types = feed.bronze.types
    raw_fields = [
        f"get(fields, {index}) AS raw_{name}" for index, name in enumerate(types)
    ]
    reject_cols = {
        "feed": lit(feed.name),
        "file_name": _source_file_name(feed),
        "line_text": col("line_text"),
        "field_count": col("field_count"),
    }
    return (
        lines_df.selectExpr("*", "split(line_text, ',') AS fields")
        .selectExpr("*", "size(fields) AS field_count", *raw_fields)
        .withColumns(
            {name: parse_field(f"raw_{name}", dtype) for name, dtype in types.items()}
        )
        .withColumn("reason", _reject_reason(types, required_column))
        .withColumns(
            {name: when(is_rejected(), value) for name, value in reject_cols.items()}
        )
        .selectExpr(*types, *feed.quarantine.columns)
    )


def is_rejected() -> Column:
    """Return a predicate matching parsed rows that failed validation."""
    return expr("reason IS NOT NULL")


def accepted_rows(parsed_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the valid rows with the feed's typed columns."""
    return parsed_df.filter(~is_rejected()).selectExpr(*feed.bronze.columns)


def rejected_rows(parsed_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the rejected rows with their source file and rejection reason."""
    return parsed_df.filter(is_rejected()).selectExpr(*feed.quarantine.columns)


def count_files(parsed_df: DataFrame) -> int:
    """Count the input files of a ``read_feed`` result. A multi-part file counts as one."""
    paths = (
        path for path in parsed_df.inputFiles() if f"/{LONG_FILE_NAMES}/" not in path
    )
    return len({re.sub(_LABELLED_PART_PATTERN, r"/\1", path) for path in paths})


def hash_long_file_name(file_name: Column | str) -> Column:
    """Return the SHA-256 hash of a file name too long for a ``folder_label``, otherwise null."""
    return when(
        length(folder_label(file_name)) > _MAX_LABEL_LENGTH, sha2(file_name, 256)
    )


def restore_long_file_names(parsed_df: DataFrame, source_dir: str) -> DataFrame:
    """Replace hashed file names in rejected rows with the original names."""
    lookup_path = Location(parsed_df.sparkSession, source_dir) / LONG_FILE_NAMES
    if not lookup_path.exists():
        return parsed_df
    lookup_df = parsed_df.sparkSession.read.parquet(glob_escape(str(lookup_path)))
    # Safe to broadcast: the lookup is no larger than the file listing Spark uses to plan the scan.
    joined_df = parsed_df.join(
        broadcast(lookup_df), expr("file_name = stand_in"), "left"
    )
    return joined_df.withColumn("file_name", nvl("full_name", "file_name")).drop(
        *lookup_df.columns
    )


def folder_label(file_name: Column | str) -> Column:
    """Encode a file name so that it is safe to use in a folder name.

    A file may be split into parts, each with a header, under a ``file=<label>`` folder. The parts
    are then counted and reported as a single file.
    """
    escaped = replace(url_encode(file_name), lit("*"), lit("%2A"))
    return concat(lit("@"), translate(escaped, "%", "~"))


def _source_file_name(feed: Feed) -> Column:
    """Extract the source file name from the ``path`` column."""
    label = regexp_extract("path", _LABELLED_PART_PATTERN, 1)
    relative_path = regexp_extract("path", f".*/({feed.folder}/.*)", 1)
    escaped = when(label != "", translate(label, "~@", "%")).otherwise(
        replace(relative_path, lit("+"), lit("%2B"))
    )
    return url_decode(escaped)


def _file_pattern(feed: Feed) -> str:
    """Build a case-insensitive glob for a feed's files, relative to the source folder.

    Files are either named ``<stem>*.csv``, optionally gzipped, or under a ``<stem>`` folder.
    """
    pattern = f"{feed.file_stem}{{,*.csv,*.csv.gz}}"
    case_insensitive = "".join(
        f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in pattern
    )
    return f"{feed.folder}/{case_insensitive}"


@lru_cache(maxsize=4)
def _new_session_with_settings(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    """Create another session in the same application, leaving the caller's settings unchanged."""
    session = spark.newSession()
    for key, value in settings - session.conf.getAll.items():
        # Application-level settings cannot be set per session, and don't need to be copied.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    return session


def _open_files(
    spark: SparkSession, source_dir: str, feed: Feed, missing_ok: bool
) -> DataFrame:
    source = Location(spark, source_dir)
    paths = [f"{glob_escape(str(source))}/{_file_pattern(feed)}"]
    if not source.has_match(_file_pattern(feed)):
        if not missing_ok:
            raise FileNotFoundError(
                f"No {feed.folder}/{feed.file_stem}*.csv in {source}"
            )
        paths = []
    return spark.read.schema(_LINE_SCHEMA).options(**_TEXT_OPTIONS).text(paths)


def _add_file_metadata(lines_df: DataFrame) -> DataFrame:
    return lines_df.selectExpr(
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
        "_metadata.file_path AS path",
        "_metadata.file_block_start = 0 AS starts_file",
    )


def _reject_reason(types: dict[str, str], required_column: str | None) -> Column:
    string_cols = [name for name, dtype in types.items() if dtype == "string"]
    too_long = [f"length(raw_{name}) > {MAX_TEXT_LENGTH}" for name in string_cols]
    parse_failed = [
        f"(raw_{name} != '' AND {name} IS NULL)"
        for name in types
        if name not in string_cols
    ]
    missing_key = (
        f"{identifier(required_column)} IS NULL" if required_column else "false"
    )
    return expr(f"""
        CASE WHEN field_count != {len(types)} THEN 'field_count'
             WHEN {" OR ".join(too_long) or "false"} THEN 'too_long'
             WHEN {" OR ".join(parse_failed) or "false"} THEN 'bad_value'
             WHEN {missing_key} THEN 'missing_key' END
    """)
