"""Training data for the classifiers: size-limited samples of labelled texts and sparse features."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from smeltery.llm.arrays import reduce_segments
from smeltery.llm.workers import sanitize_text
from smeltery.operators.joins import Lookup, join_lookups
from smeltery.session import materialize, scratch_scope

_SNIPPET_WORDS = 8


@dataclass(frozen=True)
class SampleLimit:
    """Maximum row count and total text bytes of a training sample."""

    max_rows: int = 6_000
    max_bytes: int = 24 * 2**20


@dataclass(frozen=True)
class Sample:
    """Untruncated texts, their labels, and each sampled label's row count in the full table."""

    texts: pa.Array
    labels: np.ndarray
    population: dict


def draw_stratified_sample(
    texts: DataFrame, labels: DataFrame, limit: SampleLimit, seed: int
) -> Sample:
    """Draw a class-balanced sample, as far as the minority classes allow.

    ``texts`` has columns ``id`` and ``text``, and ``labels`` has ``id`` and ``label``. Sampling is
    deterministic, based on a seeded hash of the id. Rows with a null id or label are excluded.
    Repeated ids are deduplicated by taking the maximum label and text.
    """
    spark = texts.sparkSession
    texts = texts.select("id", sanitize_text("text").alias("text"))
    sizes = texts.groupBy("id").agg(F.max(octet_length("text")).alias("size"))
    labels = labels.dropna().groupBy("id").agg(F.max("label").alias("label"))
    with scratch_scope(spark):
        eligible = materialize(sizes.join(labels, "id"))
        label_counts = Lookup.compute(
            eligible.groupBy("label").count(), col("label"), ["count"], unique=True
        )
        # A uniform value scaled by the label count approximates the row's rank within its label.
        rank = shiftrightunsigned(xxhash64(lit(seed), "id"), 11) / 2**53 * col("count")
        ranked = join_lookups(eligible, (col("label"), label_counts)).withColumn(
            "turn", rank
        )
        sampled = (
            ranked.filter(col("turn") < limit.max_rows)
            .orderBy("turn")
            .take(limit.max_rows)
        )

    label_by_id, remaining_bytes = {}, limit.max_bytes
    for row in sampled:
        if row["size"] <= remaining_bytes:
            label_by_id[row["id"]] = row["label"]
            remaining_bytes -= row["size"]
    ids = spark.createDataFrame(pa.table({"id": pa.array(label_by_id, pa.int64())}))
    sample_df = texts.join(broadcast(ids), "id").groupBy("id").agg(F.max("text"))
    sample_table = sample_df.toArrow().sort_by("id")
    return Sample(
        sample_table[1].combine_chunks(),
        np.array([label_by_id[doc_id] for doc_id in sample_table["id"].to_pylist()]),
        {row["label"]: row["count"] for row in sampled},
    )


def sample_snippets(texts: pa.Array, rng: np.random.Generator) -> pa.Array:
    """Sample a short span of consecutive words from each text."""

    def sample_snippet(text: str) -> str:
        words = text.split()
        start = rng.integers(max(len(words), 1))
        return " ".join(words[start : start + rng.integers(1, _SNIPPET_WORDS + 1)])

    return pa.array(
        [sample_snippet(text.as_py()) for text in texts.cast(pa.large_string())],
        texts.type,
    )


@dataclass(frozen=True)
class SparseRows:
    """Sparse feature matrix in CSR format, one row per text. ``bounds`` holds the row offsets."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return reduce_segments(
            np.add, weights.take(self.columns) * self.values, self.bounds
        )

    def rows(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the column indices and values of each row."""
        return [
            (self.columns[start:stop], self.values[start:stop])
            for start, stop in pairwise(self.bounds)
        ]
