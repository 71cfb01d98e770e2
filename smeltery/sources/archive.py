"""Read deliveries archived as a table of lines and restore them as CSV files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, row_number

from smeltery.schemas import FEEDS, Feed
from smeltery.sources.feeds import LONG_FILE_NAMES, folder_label, hash_long_file_name
from smeltery.sources.files import Location

ARCHIVE_DDL = "file_name string, line_no bigint, feed string, line_text string"

# Smaller parts would not justify the task overhead, and larger ones would be split again on read.
_MIN_PART_LINES = 50_000
_MAX_PART_LINES = 2_000_000


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archived delivery, with one row per line of each source file."""
    return spark.read.schema(ARCHIVE_DDL).parquet(path)


def restore_delivery(
    archive_df: DataFrame,
    source_dir: str,
    feeds: Sequence[Feed] = FEEDS,
    lines_per_part: int | None = None,
) -> None:
    """Restore the archived files of ``feeds`` into the new folder ``source_dir``, ready to load.

    Each task writes at most ``lines_per_part`` lines of a file, by default the archive's line
    count per core. Longer files are split into parts, and parts without the original header get
    an empty placeholder line. File names too long for a folder name are replaced by their hash.
    """
    files_df = archive_df.groupBy("file_name").count()
    line_count, long_name_count = files_df.agg(
        F.sum("count"), count(hash_long_file_name("file_name"))
    ).first()
    if lines_per_part is None:
        lines_per_core = (
            line_count or 0
        ) // archive_df.sparkSession.sparkContext.defaultParallelism
        lines_per_part = min(max(lines_per_core, _MIN_PART_LINES), _MAX_PART_LINES)
    partition_cols = ["feed", "file", "part"]
    name_col = (
        coalesce(hash_long_file_name("file_name"), "file_name")
        if long_name_count
        else "file_name"
    )
    # The writer preserves line order only if the partition columns are non-nullable.
    lines_df = archive_df.filter(
        col("feed").isin([feed.name for feed in feeds])
    ).select(
        coalesce("feed", lit("")).alias("feed"),
        coalesce(folder_label(name_col), lit("")).alias("file"),
        expr(f"line_no div {lines_per_part:d} AS part"),
        expr("line_no != 1 AS is_data"),
        "line_no",
        "line_text",
    )
    sort_cols = ["is_data", "line_no"]
    position = row_number().over(
        Window.partitionBy(*partition_cols).orderBy(*sort_cols)
    )
    text_expr = r"if(position = 1 AND is_data, concat('\n', line_text), line_text)"
    (
        lines_df.withColumn("position", position)
        .sortWithinPartitions(*partition_cols, *sort_cols)
        .selectExpr(*partition_cols, f"{text_expr} AS line_text")
        .write.partitionBy(*partition_cols)
        .options(lineSep="\n", maxRecordsPerFile=0)
        .text(source_dir)
    )
    source = Location(archive_df.sparkSession, source_dir)
    if long_name_count:
        lookup_df = files_df.select(hash_long_file_name("file_name"), "file_name").toDF(
            "stand_in", "full_name"
        )
        lookup_df.dropna().write.parquet(str(source / LONG_FILE_NAMES))
    for feed in feeds:
        partition_dir = source / f"feed={feed.name}"
        (source / feed.folder).make_folder()
        if partition_dir.exists():
            partition_dir.move_to(source / f"{feed.folder}/{feed.file_stem}")
