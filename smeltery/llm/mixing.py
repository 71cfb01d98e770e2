"""Sample a corpus to target mixture weights by iterative proportional fitting (raking).

Token counts are aggregated by cell: a combination of source, language, topic or whichever columns
have a target. Raking scales the cells to each column's target in turn until all targets are met.
Documents are then sampled without replacement, each with the probability of its cell.

Null is treated as a regular value. A document without tokens has zero weight, but is still sampled
with its cell's probability. The random draw depends only on the seed, id and text, so duplicate
rows get the same sampling decision.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    contains,
    expr,
    from_json,
    greatest,
    least,
    lit,
    log,
    posexplode,
    regexp_count,
    shiftrightunsigned,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from smeltery.functions.quoting import identifier
from smeltery.operators.joins import Lookup, join_lookups
from smeltery.session import materialize, materialize_only

MAX_SWEEPS = 500
CELLS_IN_MEMORY = 250_000

# Substrings that identify each topic. The first matching topic takes precedence.
TOPIC_KEYWORDS = {
    "legal": ("License", "Copyright", "rights reserved"),
    "technical": (" = ", "://", "();"),
    "correspondence": ("@", "Dear ", "Regards"),
}

_TOLERANCE = 1e-7
_LOG_FACTOR_LIMIT = 30.0
_MIN_RATIO = 1e-300
_PROBABILITY = "if(is_wanted, exp(least(log_factor, 0D)), 0D)"


@dataclass(frozen=True)
class TemperedWeights:
    """Weights proportional to ``tokens ** exponent``: 1 preserves proportions, and 0 is uniform.

    A value with too few tokens is sampled in full, and its shortfall is redistributed to the rest.
    """

    exponent: float


Target = Mapping[str | None, float] | TemperedWeights

BALANCED_TARGETS = {
    "source": TemperedWeights(0),
    "lang": TemperedWeights(0.7),
    "topic": TemperedWeights(0.9),
}


@dataclass(frozen=True)
class Mixture:
    """Calibrated per-cell sampling probabilities and the marginal targets they were fitted to."""

    columns: Sequence[str]
    cells: DataFrame
    goals: DataFrame

    def marginals(self) -> DataFrame:
        """Return ``available``, ``target`` and ``expected`` tokens per ``column`` and ``value``."""
        expected = _explode_axes(self.cells).groupBy("margin")
        expected = expected.agg(expr("sum(mass * probability) AS expected"))
        column = lit(list(self.columns))[col("axis")].alias("column")
        joined = self.goals.join(expected.hint("merge"), "margin")
        return joined.select(column, "value", "available", "target", "expected")

    def draw(
        self,
        docs: DataFrame,
        seed: int = 0,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Add each row's sampling ``probability`` (0 for unknown cells) and a ``sampled`` flag."""
        columns = [
            identifier(name) for name in docs.drop("probability", "sampled").columns
        ]
        uniform = (
            shiftrightunsigned(xxhash64(lit(seed), id_column, text_column), 11) / 2**53
        )
        rows = docs.select(
            struct(*columns).alias("row"),
            _cell_key(self.columns).alias("cell"),
            uniform.alias("chance"),
        )
        cell_lookup = Lookup.scan(self.cells, col("cell"), ["probability"])
        rows = join_lookups(rows, (col("cell"), cell_lookup))
        rows = rows.withColumn("probability", coalesce("probability", lit(0.0)))
        return rows.selectExpr(
            "row.*", "probability", "chance < probability AS sampled"
        )


def fit_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target],
    tokens: Column,
    budget: float = 0.5,
    max_sweeps: int = MAX_SWEEPS,
    cells_in_memory: int = CELLS_IN_MEMORY,
) -> Mixture:
    """Fit sampling probabilities to each column's target, for a ``budget`` fraction of all tokens.

    Explicit weights are relative and keyed by the value cast to string; unlisted values are
    excluded. The budget is reduced if a value has too few tokens for its explicit weight. If
    targets conflict, the first column takes precedence; ``marginals`` reports the resulting totals.

    The documents are scanned once. Up to ``cells_in_memory`` cell totals are collected and raked on
    the driver. Above that, the same algorithm runs as Spark jobs and gives the same probabilities.
    """
    if not 0 < budget <= 1:
        raise ValueError("The budget is a share above 0, and 1 at most.")
    mass = coalesce(F.sum(tokens), lit(0)).cast("double").alias("mass")
    totals = materialize(docs.groupBy(_cell_key(list(targets)).alias("cell")).agg(mass))
    margin_targets = _compute_margin_targets(totals, list(targets.values()), budget)
    # Rake the first column last, so that it takes precedence.
    axes = range(len(targets))[::-1]
    rake = _rake_in_memory if totals.count() <= cells_in_memory else _rake_distributed
    raked = rake(
        _join_margin_targets(totals, margin_targets, axes),
        axes,
        math.log(budget),
        max_sweeps,
    )
    return Mixture(list(targets), raked, margin_targets)


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words, as a cheap approximation of the token count."""
    return regexp_count(coalesce(text, lit("")), lit(r"\S+")).cast("long")


def infer_topic(
    text: Column | str, topic_keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Assign a coarse topic to unlabelled text by keyword match, defaulting to ``general``."""
    matches = [
        when(reduce(or_, (contains(text, lit(keyword)) for keyword in keywords)), topic)
        for topic, keywords in topic_keywords.items()
    ]
    return coalesce(*matches, lit("general"))


def _cell_key(columns: Sequence[str]) -> Column:
    return to_json(array(*(col(name).cast("string") for name in columns)))


def _margin_key(axis: Column, value: Column) -> Column:
    """Build the key of a margin: all cells with a given value in a given column."""
    return concat_ws("=", axis, value)


def _explode_axes(cells: DataFrame) -> DataFrame:
    """Explode each cell into one row per column, adding ``axis``, ``value`` and ``margin``."""
    values = posexplode(from_json("cell", "array<string>")).alias("axis", "value")
    return cells.select("*", values).withColumn(
        "margin", _margin_key(col("axis"), col("value"))
    )


def _target_weight(target: Target) -> Column:
    if isinstance(target, TemperedWeights):
        return greatest("available", lit(1.0)) ** target.exponent
    if any(weight < 0 for weight in target.values()):
        raise ValueError("Weights must not be negative.")
    explicit_weights = [
        when(col("value").eqNullSafe(value), float(weight))
        for value, weight in target.items()
    ]
    return coalesce(*explicit_weights, lit(0.0))


def _compute_margin_targets(
    cells: DataFrame, targets: Sequence[Target], budget: float
) -> DataFrame:
    """Compute each margin's ``available`` tokens, ``weight`` and ``target`` tokens to sample."""
    margins = _explode_axes(cells).groupBy("axis", "value", "margin")
    margins = margins.agg(F.sum("mass").alias("available"))
    weight = array(*map(_target_weight, targets))[col("axis")]
    margins = materialize(margins.withColumn("weight", weight))
    eligible = margins.filter("weight > 0 AND available > 0")

    total = budget * (cells.agg(F.sum("mass")).first()[0] or 0.0)
    for axis, target in enumerate(targets):
        if not isinstance(target, TemperedWeights):
            feasible_total = expr("min(available / weight) * sum(weight)")
            max_total = (
                eligible.filter(col("axis") == axis).agg(feasible_total).first()[0]
            )
            total = min(total, max_total or 0.0)
    return margins.withColumn(
        "target", least("available", _allocate_tokens(eligible, len(targets), total))
    )


def _allocate_tokens(margins: DataFrame, axes: int, total: float) -> Column:
    """Allocate ``total`` to margins by weight, redistributing the shortfall of exhausted ones."""
    tokens_per_weight = np.zeros(axes)
    while True:
        allocation = col("weight") * lit(tokens_per_weight.tolist())[col("axis")]
        is_exhausted = col("available") <= allocation
        remaining = total - F.sum(when(is_exhausted, col("available")).otherwise(0.0))
        rate = try_divide(remaining, F.sum(when(~is_exhausted, col("weight"))))
        rates = dict(margins.groupBy("axis").agg(rate).collect())
        new_rates = np.maximum(
            tokens_per_weight, [rates.get(axis) or 0.0 for axis in range(axes)]
        )
        if np.allclose(new_rates, tokens_per_weight, rtol=1e-12, atol=0):
            return allocation
        tokens_per_weight = new_rates


def _join_margin_targets(
    cells: DataFrame, margin_targets: DataFrame, axes: range
) -> DataFrame:
    """Add each cell's margin and target per axis, and ``is_wanted`` if all its weights are > 0."""
    values = from_json("cell", "array<string>")
    cells = cells.withColumns(
        {f"margin_{n}": _margin_key(lit(n), values[n]) for n in axes}
    )
    target_lookup = Lookup.scan(
        margin_targets.filter("weight > 0"), col("margin"), ["target"]
    )
    lookups = [
        (col(f"margin_{n}"), target_lookup.renamed(target=f"goal_{n}")) for n in axes
    ]
    has_all_targets = " AND ".join(f"goal_{n} IS NOT NULL" for n in axes)
    return join_lookups(cells, *lookups).withColumn("is_wanted", expr(has_all_targets))


def _rake_in_memory(
    cells: DataFrame, axes: range, start: float, max_sweeps: int
) -> DataFrame:
    """Fit each cell's ``probability`` as the product of one factor per axis, capped at 1."""
    table = cells.toArrow().sort_by("cell")
    mass = table["mass"].to_numpy()
    is_wanted = table["is_wanted"].to_numpy()
    margins = [
        table[f"margin_{axis}"].combine_chunks().dictionary_encode() for axis in axes
    ]
    targets = [table[f"goal_{axis}"].to_numpy() for axis in axes]
    log_factor = np.full(len(mass), start)

    def compute_probability() -> np.ndarray:
        return np.exp(np.minimum(log_factor, 0)) * is_wanted

    for _ in range(max_sweeps):
        largest_step = 0.0
        for margin, target in zip(margins, targets):
            codes = margin.indices.to_numpy()
            expected = np.bincount(codes, mass * compute_probability())[codes]
            ratio = np.divide(
                target, expected, out=np.ones_like(target), where=expected > 0
            )
            step = np.log(np.maximum(ratio, _MIN_RATIO))
            log_factor = np.clip(
                log_factor + step, -_LOG_FACTOR_LIMIT, _LOG_FACTOR_LIMIT
            )
            largest_step = np.abs(step).max(initial=largest_step)
        if largest_step < _TOLERANCE:
            break
    raked = pa.table(
        {"cell": table["cell"], "mass": mass, "probability": compute_probability()}
    )
    return cells.sparkSession.createDataFrame(raked)


def _rake_distributed(
    cells: DataFrame, axes: range, start: float, max_sweeps: int
) -> DataFrame:
    """Run the ``_rake_in_memory`` algorithm in Spark, with one aggregation and join per step."""
    cells = cells.withColumn("log_factor", lit(start))
    for _ in range(max_sweeps):
        cells = materialize_only(
            cells.sparkSession, partial(_run_raking_sweep, cells, axes)
        )
        if cells.filter(col("largest_step") >= _TOLERANCE).isEmpty():
            break
    return cells.selectExpr("cell", "mass", f"{_PROBABILITY} AS probability")


def _run_raking_sweep(cells: DataFrame, axes: range) -> DataFrame:
    limit = lit(_LOG_FACTOR_LIMIT)
    updates = {
        "log_factor": least(greatest(expr("log_factor + step"), -limit), limit),
        "largest_step": greatest("largest_step", F.abs("step")),
    }
    cells = cells.withColumn("largest_step", lit(0.0))
    for axis in axes:
        margin = col(f"margin_{axis}")
        ratio = expr(
            f"coalesce(try_divide(max(goal_{axis}), sum(mass * {_PROBABILITY})), 1D)"
        )
        step = log(greatest(ratio, lit(_MIN_RATIO))).alias("step")
        step_lookup = Lookup.compute(
            cells.groupBy(margin).agg(step), margin, ["step"], unique=True
        )
        cells = (
            join_lookups(cells, (margin, step_lookup)).withColumns(updates).drop("step")
        )
    return cells
