"""Exact top-k inner product search using distributed histogram selection.

Each pass scores every candidate against every query and builds a histogram over the range known to
contain the query's kth highest score. The merged histogram narrows that range by ``bin_bits`` bits.
Once it converges to a single threshold, a final pass selects the scores above the threshold and
breaks ties by smallest id.

Candidates are never shuffled and the score matrix is never materialized. Queries are written to
shared storage and streamed by each task in blocks, so neither side has to fit in memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    lit,
    monotonically_increasing_id,
    transform,
    when,
)

from smeltery.llm.workers import map_batches, read_shared_table
from smeltery.operators.ordering import top_n_per_group
from smeltery.session import materialize, scratch_path

_QUERIES_PER_BLOCK = 128
_EXCLUDED = -(2**62)


def quantize(vector: Column | str, scale: float) -> Column:
    """Quantize each component x to ``floor(scale * x)``. Non-finite components become null."""
    return transform(
        vector, lambda x: when(F.abs(x) < math.inf, floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own_id: bool = True,
    bin_bits: int = 10,
) -> DataFrame:
    """Return up to ``k`` highest-scoring candidates per query. Requires integer vectors.

    Returns ``query_id``, 1-based ``rank``, ``candidate_id`` and ``score``. Ties go to the smaller
    id. Rows with a null id, vector or component are dropped, and duplicate rows are retained.
    Shorter vectors are zero-padded. Raises ``OverflowError`` if scores could exceed 2**61.
    """
    if k < 1 or bin_bits < 1:
        raise ValueError("k and bin_bits must be at least 1.")
    queries = _filter_valid_vectors(queries, id_column, vector_column)
    queries = materialize(queries.withColumn("query", monotonically_increasing_id()))
    candidates = materialize(
        _filter_valid_vectors(candidates, id_column, vector_column)
    )
    # Inner products are bounded by the product of the norms; the margin covers rounding error.
    score_limit = math.ceil(_max_norm(queries) * _max_norm(candidates) * 1.001) + 1
    if score_limit >= 2**61:
        raise OverflowError(
            "The inner products of these vectors may not fit in 64 bits."
        )

    ranges = queries.withColumns(
        {"low": lit(-score_limit).cast("long"), "wanted": lit(k)}
    )
    remaining_bits = (2 * score_limit).bit_length()
    while True:
        scorer = _Scorer(
            scratch_path(queries.sparkSession, "queries"), skip_own_id, score_limit
        )
        ranges.write.parquet(scorer.queries_path)
        ranges = queries.sparkSession.read.schema(ranges.schema).parquet(
            scorer.queries_path
        )
        if not remaining_bits:
            break
        shift = max(remaining_bits - bin_bits, 0)
        hist_func = partial(
            _compute_score_histograms, scorer, 2 ** (remaining_bits - shift), shift
        )
        ranges = _narrow_score_ranges(
            ranges,
            map_batches(candidates, hist_func, "query long, bin long, n long"),
            shift,
        )
        remaining_bits = shift

    schema = "query long, query_id long, candidate_id long, score long"
    matches = map_batches(candidates, partial(_select_top_candidates, scorer), schema)
    ranked = top_n_per_group(
        matches, ["query"], [desc("score"), "candidate_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "candidate_id", "score")


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = df.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    if not dict(df.dtypes)["vector"].endswith("int>"):
        raise TypeError("The vectors must hold integers; see quantize.")
    return df.filter("id IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")


def _max_norm(df: DataFrame) -> float:
    squared_norm = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"
    return df.selectExpr(f"coalesce(sqrt(max({squared_norm})), 0D)").first()[0]


def _narrow_score_ranges(
    ranges: DataFrame, histograms: DataFrame, shift: int
) -> DataFrame:
    """Narrow each range to the kth score's bin and subtract higher bins' counts from ``wanted``."""
    window = Window.partitionBy("query").orderBy(desc("bin"))
    bins = histograms.groupBy("query", "bin").agg(F.sum("n").alias("n"))
    bins = bins.withColumn("above", F.sum("n").over(window) - col("n"))
    top_bins = bins.join(ranges.select("query", "wanted"), "query").filter(
        "above < wanted"
    )
    cutoff = top_bins.groupBy("query").agg(
        F.min("bin").alias("bin"), F.max("above").alias("above")
    )
    return ranges.join(cutoff, "query").selectExpr(
        "query",
        "id",
        "vector",
        f"low + shiftleft(bin, {shift}) AS low",
        "wanted - above AS wanted",
    )


@dataclass(frozen=True)
class _Scorer:
    queries_path: str
    skip_own_id: bool
    score_limit: int

    def tiles(self, candidates: pa.RecordBatch) -> Iterator[tuple[dict, np.ndarray]]:
        """Yield each block of queries with its score matrix, one row per query."""
        # Matrix multiplication is much faster on doubles than integers, and exact up to 2**53.
        dtype = np.float64 if self.score_limit < 2**53 else np.int64
        matrix = _to_matrix(candidates["vector"], dtype)
        ids = candidates["id"].to_numpy()
        for block in read_shared_table(self.queries_path, _QUERIES_PER_BLOCK):
            query_matrix = _to_matrix(block["vector"], dtype)
            dim = min(query_matrix.shape[1], matrix.shape[1])
            scores = (query_matrix[:, :dim] @ matrix[:, :dim].T).astype(np.int64)
            queries = {
                name: block[name].to_numpy()
                for name in ("query", "id", "low", "wanted")
            }
            if self.skip_own_id:
                scores[queries["id"][:, None] == ids] = _EXCLUDED
            yield queries, scores


def _to_matrix(vectors: pa.Array, dtype: type) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), dtype)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _compute_score_histograms(
    scorer: _Scorer, bins: int, shift: int, candidates: pa.RecordBatch
) -> Iterator[dict]:
    """Count scores per bin, pruning bins below the batch's kth score, which cannot be top-k."""
    for queries, scores in scorer.tiles(candidates):
        # Out-of-range scores go to an underflow bin and an overflow bin.
        bin_indices = np.clip((scores - queries["low"][:, None]) >> shift, -1, bins)
        bin_indices += 1 + (bins + 2) * np.arange(len(scores))[:, None]
        counts = np.bincount(bin_indices.ravel(), minlength=len(scores) * (bins + 2))
        counts = counts.reshape(len(scores), bins + 2)[:, 1:-1]
        counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        rows, columns = np.nonzero(
            (counts > 0) & (counts_above < queries["wanted"][:, None])
        )
        yield {
            "query": queries["query"][rows],
            "bin": columns,
            "n": counts[rows, columns],
        }


def _select_top_candidates(
    scorer: _Scorer, candidates: pa.RecordBatch
) -> Iterator[dict]:
    """Yield candidates above the kth score, plus the lowest-id ties that could be in the top k."""
    candidates = candidates.sort_by("id")
    for queries, scores in scorer.tiles(candidates):
        kth_score = queries["low"][:, None]
        is_tie = scores == kth_score
        is_tie &= is_tie.cumsum(axis=1, dtype=np.int32) <= queries["wanted"][:, None]
        rows, columns = np.nonzero(is_tie | (scores > kth_score))
        yield {
            "query": queries["query"][rows],
            "query_id": queries["id"][rows],
            "candidate_id": candidates["id"].take(columns),
            "score": scores[rows, columns],
        }
