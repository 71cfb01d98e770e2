"""Logistic regression that returns the fitted model as a column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, col, exp, expr, lit

from smeltery.session import materialize

_RIDGE_PENALTY = 1e-4
# Coefficient precision. Further digits are noise from nondeterministic task completion order.
_DIGITS = 5


def fit_probability(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit the probability of a boolean ``label_col`` as an expression over ``feature_cols``.

    Identical rows are aggregated into sample weights in one pass, so iterations read only those.
    """
    label = col(label_col).cast("double").alias("label")
    metrics = Observation()
    weighted_df = materialize(
        train_df.groupBy(array(*feature_cols).alias("cell"), label)
        .count()
        .sortWithinPartitions("cell", "label")
        .observe(
            metrics,
            expr("zeroifnull(sum(count)) AS examples"),
            expr("zeroifnull(sum(if(label = 1, count, 0))) AS positives"),
        )
    )
    total = metrics.get["examples"]
    positives = metrics.get["positives"]
    if positives in (0, total):
        return lit((positives + 1) / (total + 2))

    regression = LogisticRegression(
        weightCol="count", regParam=_RIDGE_PENALTY, tol=1e-4
    )
    model = regression.fit(weighted_df.withColumn("features", array_to_vector("cell")))
    weights = [round(float(weight), _DIGITS) for weight in model.coefficients]
    terms = (col(name) * weight for name, weight in zip(feature_cols, weights))
    return 1 / (1 + exp(-sum(terms, lit(round(model.intercept, _DIGITS)))))
