"""Tests for the two-pass shuffle: permutation, shard balance and query plan."""

from collections import Counter
from itertools import product
from random import Random

import numpy as np
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from smeltery.llm.sharding import fisher_yates, write_shards
from tests.helpers import as_multiset, explain_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    add_conflicting_columns,
)


def assert_balanced_and_gapless(rows, num_shards):
    counts = Counter(row.shard for row in rows)
    assert set(counts) <= set(range(num_shards))
    assert max(counts.values()) - min(counts[shard] for shard in range(num_shards)) <= 1
    expected = [
        (shard, slot) for shard, count in counts.items() for slot in range(count)
    ]
    assert as_multiset((row.shard, row.slot) for row in rows) == as_multiset(expected)


def test_permutation_matches_sequential_fisher_yates(spark):
    def reference_positions(draws):
        items = list(range(len(draws)))
        for step, draw in enumerate(draws):
            items[step], items[draw] = items[draw], items[step]
        return np.argsort(items).tolist()

    rng = Random(0)
    cases = [
        [0],
        [0] * 70,
        [0, *range(69)],
        *map(list, product(*map(range, range(1, 6)))),
    ]
    cases += [
        [rng.randint(0, step) for step in range(size)] for size in (2, 33, 20_000)
    ]
    df = spark.createDataFrame([(case,) for case in cases], "draws array<int>")
    for draws, positions in df.select("draws", fisher_yates(col("draws"))).collect():
        assert positions == reference_positions(draws)


def test_sharding_preserves_all_rows_and_columns(spark, tmp_path, join_strategy):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        *[(5, "hot")] * 300,
        *((n, "same") for n in range(400)),
    ]
    docs = add_conflicting_columns(create_documents_df(spark, rows))
    sharded_df = write_shards(docs, str(tmp_path / "shards"), 7, bucket_bytes=10_000)

    assert as_multiset(sharded_df.drop("shard", "slot")) == as_multiset(
        docs.drop("shard", "slot")
    )
    assert_balanced_and_gapless(sharded_df.collect(), 7)
    assert sharded_df.where("text = 'hot'").select("shard").distinct().count() == 7


def test_order_is_random_and_depends_only_on_seed(spark, tmp_path):
    def get_shuffled_ids(dir_name, seed, num_partitions):
        docs = spark.range(2000, numPartitions=num_partitions).selectExpr(
            "id AS doc_id", "'' AS text"
        )
        sharded_df = write_shards(docs, str(tmp_path / dir_name), 4, seed).orderBy(
            "shard", "slot"
        )
        return [row.doc_id for row in sharded_df.collect()]

    doc_ids = get_shuffled_ids("first", 1, 1)
    assert doc_ids == get_shuffled_ids("again", 1, 9) != get_shuffled_ids("other", 2, 1)
    assert abs(np.corrcoef(range(2000), doc_ids)[0, 1]) < 0.08
    assert abs(np.corrcoef(doc_ids[1:], doc_ids[:-1])[0, 1]) < 0.08


def test_plan_has_single_shuffle_and_no_python_operators(spark, tmp_path, monkeypatch):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(explain_plan(writer._df, "simple"))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    docs = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    assert_balanced_and_gapless(
        write_shards(docs, str(tmp_path / "shards"), 24).collect(), 24
    )
    assert plans[-1].count(" Exchange ") == 1
    assert not any(
        keyword in plan
        for plan in plans
        for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        write_shards(
            create_documents_df(spark, []), str(tmp_path / "shards"), 3
        ).collect()
        == []
    )
