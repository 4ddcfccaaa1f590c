"""Customer segmentation by k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    count,
    datediff,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType

from starmart.model import INT, Field, to_struct_type
from starmart.reports.customers import summarize_customer_purchases
from starmart.session import create_local_dataframe
from starmart.star import Star
from starmart.storage.outputs import store_table
from starmart.storage.scratch import materialize

FEATURES = ("recency_days", "orders", "revenue")

# Features are scaled as (ln(1 + value) - mean) * scale. Centroids are stored in this scaled space.
MODEL_SCHEMA = to_struct_type(
    Field("cluster_no", INT),
    *(Field(name, ArrayType(DoubleType())) for name in ("centre", "means", "scales")),
)


def cluster_customers(
    star: Star, location: str, clusters: int = 5, *, seed: int
) -> DataFrame:
    """Assign each buyer a ``cluster_no``, and save the scaling and centroids to ``location``."""
    activity = customer_activity(star)
    model = store_table(
        fit_clusters(activity, clusters, seed=seed).coalesce(1), location
    )
    return assign_clusters(activity, model)


def customer_activity(star: Star) -> DataFrame:
    """Return recency, order count and revenue per ``customer_key``.

    Recency is the number of days from the customer's last purchase to the latest sale overall.
    """
    history = summarize_customer_purchases(star).select(
        "customer_key", "last_purchase", "orders", "revenue"
    )
    history = materialize(history, "activity")
    last_sale_date = history.agg(F.max("last_purchase")).first()[0]
    recency = datediff(lit(last_sale_date), "last_purchase").alias("recency_days")
    return history.select("customer_key", recency, "orders", "revenue")


def fit_clusters(activity: DataFrame, clusters: int, *, seed: int) -> DataFrame:
    """Fit k-means on standardized log features and return one ``MODEL_SCHEMA`` row per cluster."""
    log_features = [log1p(name) for name in FEATURES]
    scales = (
        when(F.max(x) > F.min(x), 1 / stddev_pop(x)).otherwise(0.0)
        for x in log_features
    )
    n_buyers, means, scales = activity.agg(
        count("*"), array(*map(avg, log_features)), array(*scales)
    ).first()
    centroids = []
    if n_buyers:
        feature_vector = array_to_vector(array(*_scale_features(means, scales)))
        k_means = KMeans(k=clusters, seed=seed, maxIter=100, tol=0.005)
        model = k_means.fit(activity.select(feature_vector.alias("features")))
        centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    rows = (
        {"cluster_no": cluster_no, "centre": centroid, "means": means, "scales": scales}
        for cluster_no, centroid in enumerate(centroids, start=1)
    )
    return create_local_dataframe(activity.sparkSession, rows, MODEL_SCHEMA)


def assign_clusters(activity: DataFrame, model: DataFrame) -> DataFrame:
    """Add the nearest centroid's ``cluster_no``, including for customers not seen in training."""
    clusters = model.collect()
    if not clusters:
        return activity.withColumn("cluster_no", lit(None).cast(INT))
    features = _scale_features(clusters[0]["means"], clusters[0]["scales"])
    distances = (
        struct(
            sum((x - c) ** 2 for x, c in zip(features, cluster["centre"])).alias(
                "distance"
            ),
            lit(cluster["cluster_no"]).alias("cluster_no"),
        )
        for cluster in clusters
    )
    return activity.withColumn("cluster_no", array_min(array(*distances))["cluster_no"])


def _scale_features(means: Sequence[float], scales: Sequence[float]) -> list[Column]:
    return [
        (log1p(name) - mean) * scale
        for name, mean, scale in zip(FEATURES, means, scales)
    ]
