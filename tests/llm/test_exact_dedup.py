"""Tests for exact deduplication with the extendible hash index, against a Python reference."""

import hashlib
from collections import defaultdict
from random import Random

import numpy as np
import pytest

from smeltery.llm.exact_dedup import HashIndex, exact_duplicates, split_buckets
from tests.helpers import as_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)


def brute_force_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    for text, ids in groups.items():
        keep_id = max((n for n in ids if n is not None), default=None)
        yield from (
            (n, keep_id, len(ids), n == keep_id, hashlib.sha256(text).hexdigest())
            for n in ids
        )


@pytest.mark.parametrize("key_bits", [62, 3])
def test_groups_match_reference_despite_hash_collisions(spark, tmp_path, key_bits):
    rng = Random(0)
    texts = [generate_text(Random(rng.randrange(150)), 20) for _ in range(400)]
    texts += [texts[0].upper(), "É", "é", "x ", *EDGE_CASE_TEXTS * 2]
    rows = [
        *enumerate(texts, start=-9),
        (None, "x"),
        (None, "only unnamed"),
        *[(7000, "twice")] * 2,
    ]
    docs_df = add_conflicting_columns(create_documents_df(spark, rows)).repartition(5)
    HashIndex.build(
        docs_df, str(tmp_path / "index"), bucket_bytes=20_000, key_bits=key_bits
    )

    reopened_index = HashIndex(spark, str(tmp_path / "index"))
    assert as_multiset(reopened_index.groups()) == as_multiset(
        brute_force_exact_dedup(rows)
    )
    assert reopened_index.directory().select("bucket").distinct().count() > 3


def test_splits_only_buckets_over_capacity():
    sizes = np.array([1, 1, 1, 1, 2, 2, 9, 1])
    assert split_buckets(sizes, 100).tolist() == [0b1]
    assert split_buckets(sizes, 10).tolist() == [0b10, 0b10, 0b110, 0b111]
    assert split_buckets(sizes, 5).tolist() == [
        *[0b10] * 4,
        0b110,
        0b110,
        0b1110,
        0b1111,
    ]


def test_hot_key_is_indexed_once_per_batch(spark, tmp_path):
    docs_df = spark.range(30_000, numPartitions=4).selectExpr(
        "id AS doc_id", "'The same' AS text"
    )
    groups_df = HashIndex.build(docs_df, str(tmp_path)).groups()

    assert spark.read.parquet(str(tmp_path / "buckets")).count() == 4
    assert as_multiset(
        groups_df.groupBy("keep_id", "group_size").count()
    ) == as_multiset([(29_999, 30_000, 30_000)])


def test_unique_texts_are_indexed_by_digest_only(spark, tmp_path, join_strategy):
    rows = [(n, f"Text {n}") for n in range(-70, 70)]
    rows += [(100, "TEXT 5"), (100, "Same id"), (None, "Unnamed")]
    groups_df = HashIndex.build(
        create_documents_df(spark, rows).repartition(3), str(tmp_path)
    ).groups()

    entries = spark.read.parquet(str(tmp_path / "buckets")).collect()
    assert sum(entry.n for entry in entries) == len(rows)
    assert {bytes(entry.text) for entry in entries if entry.text} == {
        b"text 5",
        b"same id",
    }
    assert as_multiset(groups_df) == as_multiset(brute_force_exact_dedup(rows))


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(create_documents_df(spark, [])).collect() == []
