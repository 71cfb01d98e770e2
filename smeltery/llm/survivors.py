"""Filter documents using the results of a deduplication function."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    struct,
    to_json,
    xxhash64,
)

from smeltery.operators.joins import Lookup, join_lookups
from smeltery.operators.ordering import top_n_per_group


def drop_duplicates(
    docs: DataFrame,
    dedup_fn: Callable[[DataFrame], DataFrame],
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows retained by ``dedup_fn``, with all their original columns.

    ``dedup_fn`` maps rows of ``doc_id`` and ``text`` to rows of ``doc_id`` and ``kept``, as
    ``exact_duplicates`` and ``near_duplicates`` do. A null id falls back to the hash of the text.
    Rows that share an id are retained if any of them is kept, then deduplicated by text.
    Texts are not shuffled as long as the list of dropped ids is small enough to broadcast.
    """
    records = docs.select(
        coalesce(col(id_column).cast("long"), xxhash64(text_column)).alias("doc_id"),
        col(text_column).alias("text"),
        struct("*").alias("row"),
    )
    keep_flags = dedup_fn(records.drop("row")).groupBy("doc_id")
    keep_flags = keep_flags.agg(bool_or("kept").alias("kept"), count("*").alias("n"))
    dropped_or_shared_ids = Lookup.compute(
        keep_flags.filter("NOT kept OR n > 1"), "doc_id", ["kept"], unique=True
    )
    joined = join_lookups(records, ("doc_id", dropped_or_shared_ids))
    unique_id_docs = joined.filter("kept IS NULL").select("row.*")
    if dropped_or_shared_ids.entries.filter("kept").isEmpty():
        return unique_id_docs
    shared_id_docs = top_n_per_group(
        joined.filter("kept"), ["doc_id", "text"], [to_json("row")], 1, "turn"
    )
    return unique_id_docs.union(shared_id_docs.select("row.*"))
