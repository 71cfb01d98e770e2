"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, expr, lit, log1p

from smeltery.functions.dates import date_literal
from smeltery.session import in_parallel, materialize

_FEATURES = ("recency_days", "order_days", "total_amount")
# K-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def segment_customers(
    sales_df: DataFrame, as_of: date, num_segments: int = 5
) -> DataFrame:
    """Cluster customers with at least one positive sale before ``as_of`` using k-means.

    Features are log-transformed and standardized so that a few very large accounts do not dominate
    the scale. Segments are numbered in ascending order of typical spend.
    """
    as_of_date = date_literal(as_of)
    paid_df = sales_df.filter("sls_cust_id IS NOT NULL AND sls_sales > 0")
    customers_df = (
        paid_df.filter(col("sls_order_dt") < as_of_date)
        .groupBy(expr("sls_cust_id AS customer_id"))
        .agg(
            datediff(as_of_date, F.max("sls_order_dt")).alias("recency_days"),
            expr("count(DISTINCT sls_order_dt) AS order_days"),
            expr("sum(sls_sales) AS total_amount"),
        )
    )
    moments = Observation()
    customers_df = materialize(
        customers_df.observe(
            moments,
            *(expr(f"avg(log1p({name})) AS mean_{name}") for name in _FEATURES),
            *(
                expr(f"stddev_pop(log1p({name})) AS spread_{name}")
                for name in _FEATURES
            ),
        )
    )
    scaled_features = _standardize_features(moments.get)
    if not scaled_features:
        return customers_df.withColumn("segment", lit(0))

    features_df = customers_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    estimators = [
        KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01) for seed in _SEEDS
    ]
    models = in_parallel(
        sales_df.sparkSession,
        [partial(kmeans.fit, features_df) for kmeans in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    centers = [tuple(reversed(center)) for center in best_model.clusterCenters()]
    segment_ids = array(*(lit(sorted(centers).index(center)) for center in centers))
    return best_model.transform(features_df).select(
        *customers_df.columns, segment_ids[col("prediction")].alias("segment")
    )


def _standardize_features(moments: dict[str, float | None]) -> list[Column]:
    """Return z-scores of the log features, dropping zero-variance features as uninformative."""
    return [
        (log1p(name) - moments[f"mean_{name}"]) / moments[f"spread_{name}"]
        for name in _FEATURES
        if (moments[f"spread_{name}"] or 0) > 1e-12
    ]
