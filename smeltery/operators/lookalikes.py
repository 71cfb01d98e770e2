"""An exact similarity join for strings within an edit distance of one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, struct, to_json, xxhash64

from smeltery.operators.joins import Lookup, join_lookups
from smeltery.session import materialize, shuffle_partitions

# Hashes of every pattern formed by replacing a character with a wildcard or inserting one. Two
# strings share a pattern if and only if their edit distance is at most one.
_WILDCARD_PATTERNS = """
    flatten(transform(sequence(0, length(text)), i -> array(
        xxhash64(block, left(text, i), i, substr(text, i + 1)),
        xxhash64(block, left(text, i), i, substr(text, i + 2)))))
"""


def find_fuzzy_match_pairs(
    df: DataFrame, key_col: str, blocking_cols: Sequence[str], text_col: str
) -> DataFrame:
    """Find key pairs that match on ``blocking_cols`` and are within one edit on ``text_col``.

    Returns ``key_a``, ``key_b`` and their edit ``distance``, with ``key_a < key_b``. Records with
    a null in any of the given columns never match.

    Avoids a cross join within each block by joining distinct spellings on wildcard patterns, where
    every candidate is a match. The cost therefore scales with the output size, even if a
    placeholder value skews most records into one block.
    """
    df = df.select(
        col(key_col).alias("key"), *blocking_cols, col(text_col).alias("text")
    ).dropna()
    candidates = _drop_singleton_blocks(materialize(df), blocking_cols).distinct()
    candidates = candidates.withColumn("block", to_json(struct(*blocking_cols)))
    spelling_lookup = Lookup.compute(
        candidates, concat("block", "text"), ["key", "block", "text"]
    )
    key_lookup = Lookup(
        spelling_lookup.entries.drop("block", "text"), spelling_lookup.size_bytes
    )

    left_matches = join_lookups(
        _match_similar_spellings(spelling_lookup.entries),
        (col("one"), key_lookup),
        costly=True,
    )
    # Repartition by key between the joins to spread a common spelling's pairs across all tasks.
    left_matches = left_matches.repartition(shuffle_partitions(df.sparkSession), "key")
    pairs = join_lookups(
        left_matches, (col("other"), key_lookup.renamed(key="partner")), costly=True
    )
    return (
        pairs.filter("key < partner OR (distance > 0 AND key > partner)")
        .groupBy(
            expr("least(key, partner) AS key_a"),
            expr("greatest(key, partner) AS key_b"),
        )
        .agg(F.min("distance").alias("distance"))
    )


def _drop_singleton_blocks(df: DataFrame, blocking_cols: Sequence[str]) -> DataFrame:
    """Drop blocks with only one distinct key, which are common and cannot produce a pair."""
    block_hash = xxhash64(*blocking_cols)
    blocks = df.groupBy(block_hash.alias("fingerprint"))
    shared_blocks = blocks.agg(expr("min(key) < max(key) AS is_shared")).filter(
        "is_shared"
    )
    lookup = Lookup.compute(shared_blocks, "fingerprint", ["is_shared"], unique=True)
    return join_lookups(df, (block_hash, lookup)).filter("is_shared").drop("is_shared")


def _match_similar_spellings(df: DataFrame) -> DataFrame:
    """Return spelling pairs one edit apart, plus self-pairs for spellings with multiple keys."""
    spellings = df.groupBy("block", "text").count()
    patterns = spellings.selectExpr(
        "block", "text", f"explode(array_distinct({_WILDCARD_PATTERNS})) AS pattern"
    )
    variants = patterns.withColumnRenamed("text", "variant")
    fuzzy_matches = (
        patterns.join(variants.hint("merge"), ["pattern", "block"])
        .filter("text < variant AND levenshtein(text, variant) = 1")
        .selectExpr(
            "block || text AS one", "block || variant AS other", "1 AS distance"
        )
        .distinct()
    )
    exact_matches = spellings.filter("count > 1").selectExpr(
        "block || text AS one", "block || text AS other", "0 AS distance"
    )
    return fuzzy_matches.unionByName(exact_matches)
