"""SKU segmentation by sales seasonality."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, broadcast, expr

from selvedge.models.holdout import SEED
from selvedge.models.registry import ModelRegistry

MODEL_NAME = "sku_segments_model"
SHARES = tuple(f"q{quarter}_share" for quarter in range(1, 5))
_ATTEMPTS = 5


def seasonal_profiles(sales: DataFrame) -> DataFrame:
    """Compute the share of each SKU's units sold in each calendar quarter, excluding product returns."""
    shares = (
        expr(
            f"sum(IF(quarter(sale_date) = {quarter}, units_sold, 0)) / sum(units_sold) AS {share}"
        )
        for quarter, share in enumerate(SHARES, 1)
    )
    return (
        sales.filter("sku IS NOT NULL AND sale_date IS NOT NULL AND units_sold > 0")
        .groupBy("sku")
        .agg(*shares)
    )


def train(
    profiles: DataFrame,
    registry: ModelRegistry,
    max_segments: int = 4,
    seed: int = SEED,
) -> KMeansModel | None:
    """Fit and register a k-means model. Return None if there are fewer than two distinct profiles.

    Profiles are deduplicated and weighted by count, so one shared by many SKUs cannot produce multiple centroids.
    """
    points = _with_features(profiles.groupBy(*SHARES).count())
    num_clusters = points.limit(max_segments).count()
    if num_clusters < 2:
        return None
    # Poor initialization can leave a cluster empty, so retry with a different seed.
    for attempt_seed in range(seed, seed + _ATTEMPTS):
        estimator = KMeans(
            k=num_clusters,
            seed=attempt_seed,
            weightCol="count",
            predictionCol="segment",
            maxIter=300,
        )
        model = estimator.fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            break
    else:
        raise RuntimeError(
            f"{_ATTEMPTS} starts of k-means each left a segment empty. Try another seed."
        )
    metrics = {"cost": model.summary.trainingCost, "iterations": model.summary.numIter}
    registry.register(
        MODEL_NAME, model, {"k": num_clusters, "seed": attempt_seed}, metrics
    )
    return model


def with_segments(profiles: DataFrame, model: KMeansModel | None) -> DataFrame:
    """Add each profile's ``segment`` and its squared ``distance`` from that segment's mean profile.

    If ``model`` is None, all profiles are treated as identical and assigned to one segment.
    """
    if model is None:
        return profiles.selectExpr("*", "0 AS segment", "0D AS distance")
    assigned = model.transform(_with_features(profiles))
    centroids = assigned.groupBy("segment").agg(
        *(avg(share).alias(f"mean_{share}") for share in SHARES)
    )
    distance = " + ".join(f"pow({share} - mean_{share}, 2)" for share in SHARES)
    # Safe to broadcast: one row per segment.
    with_centroids = assigned.join(broadcast(centroids), "segment")
    return with_centroids.selectExpr(
        *profiles.columns, "segment", f"{distance} AS distance"
    )


def _with_features(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("features", array_to_vector(array(*SHARES)))
