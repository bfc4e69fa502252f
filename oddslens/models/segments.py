"""Segment wallets by trading style using k-means on the wallet feature space."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddslens.concurrency import run_concurrently
from oddslens.models.feature_space import FeatureSpace
from oddslens.sources.storage import materialize


def segment_wallets(
    space: FeatureSpace, n_segments: int = 5, n_starts: int = 4
) -> DataFrame:
    """Return each wallet's `segment` and its `distance` to the segment's centroid.

    Segments are numbered from 0 by descending size. The best of `n_starts` k-means runs is used.
    """
    clustered = materialize(_run_kmeans(space, n_segments, n_starts))
    size_window = Window.orderBy(F.desc("size"), "first_wallet")
    centroids = (
        clustered.groupBy("cluster")
        .agg(
            F.count("*").alias("size"),
            F.min("proxy_wallet").alias("first_wallet"),
            F.struct(*[F.avg(name).alias(name) for name in space.names]).alias(
                "centre"
            ),
        )
        .withColumn("segment", F.row_number().over(size_window) - 1)
    )
    distance = F.sqrt(
        sum(F.pow(F.col(name) - F.col("centre")[name], 2) for name in space.names)
    )
    # The centroids are safe to broadcast: there is only one row per segment.
    return clustered.join(F.broadcast(centroids), "cluster").select(
        "proxy_wallet", "segment", distance.alias("distance")
    )


def _run_kmeans(space: FeatureSpace, n_clusters: int, n_starts: int) -> DataFrame:
    feature_cols = list(space.names)
    if (
        space.wallets.select(feature_cols).distinct().limit(n_clusters + 1).count()
        <= n_clusters
    ):
        return space.wallets.withColumn("cluster", F.xxhash64(*feature_cols))
    points = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        space.wallets
    )
    points = materialize(points)

    def fit(seed: int) -> KMeansModel:
        estimator = KMeans(
            k=n_clusters, seed=seed, maxIter=100, tol=0.01, predictionCol="cluster"
        )
        return estimator.fit(points)

    def selection_key(model: KMeansModel) -> tuple[int, float]:
        n_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        return n_clusters - n_nonempty, model.summary.trainingCost

    models = run_concurrently(
        points.sparkSession, *[partial(fit, seed) for seed in range(n_starts)]
    )
    return min(models, key=selection_key).transform(points).drop("features")
