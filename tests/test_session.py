"""Tests for the shared checkpoint directory and concurrent jobs."""

import time
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from smeltery.session import in_parallel, materialize, scratch_path, scratch_scope


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))

    assert materialized_df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    def input_files_exist(df) -> bool:
        return all(Path(urlparse(file).path).exists() for file in df.inputFiles())

    before_df = materialize(spark.range(3))
    with scratch_scope(spark):
        [scoped_df] = in_parallel(spark, [partial(materialize, spark.range(3))])
        assert input_files_exist(scoped_df)
    after_df = materialize(spark.range(3))

    assert [input_files_exist(df) for df in (before_df, scoped_df, after_df)] == [
        True,
        False,
        True,
    ]


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "step")


def test_failure_cancels_concurrent_jobs(spark):
    def fail():
        time.sleep(1)
        raise ValueError("made-up failure")

    long_running_df = spark.range(10**15).selectExpr("max(hash(id))")
    with pytest.raises(ValueError, match="made-up failure"):
        in_parallel(spark, [long_running_df.collect, fail])
    assert in_parallel(spark, [spark.range(1).count, spark.range(2).count]) == [1, 2]
