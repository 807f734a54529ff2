"""Clustering of ozone sites by the shape of their diurnal profile."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.catalog import OZONE
from airshed.functions.units import Unit
from airshed.functions.values import is_finite
from airshed.periods import Period
from airshed.scratch import materialize
from airshed.session import run_concurrently
from airshed.sources.tables import Tables

_HOURS = range(24)


def daily_shapes(concentrations: DataFrame) -> DataFrame:
    """Return each site's ``profile``: its 24 hourly means, normalised by their average.

    Sites are dropped unless they cover every hour of the day and have a positive, finite average.
    """
    hourly_means = F.sort_array(F.collect_list(F.struct("hour", "mean")))["mean"]
    return (
        concentrations.groupBy("site_id", "hour")
        .agg(F.avg("value").alias("mean"))
        .groupBy("site_id")
        .agg(hourly_means.alias("means"), F.avg("mean").alias("level"))
        .filter(
            (F.size("means") == len(_HOURS))
            & (F.col("level") > 0)
            & is_finite(F.col("level"))
        )
        .selectExpr("site_id", "transform(means, mean -> mean / level) AS profile")
    )


def cluster_diurnal_shapes(shapes: DataFrame, k: int = 4, n_init: int = 4) -> DataFrame:
    """Return each site's k-means ``cluster`` and its Euclidean ``distance`` from the centroid."""
    clustered = materialize(shapes, "daily-shapes")
    if len(clustered.select("profile").distinct().take(2)) < 2:
        clustered = clustered.withColumn("cluster", F.lit(0))
    else:
        clustered = _fit_best_k_means(
            clustered.withColumn("features", array_to_vector("profile")), k, n_init
        )
    mean_profile = F.expr(
        f"array({', '.join(f'avg(profile[{hour}])' for hour in _HOURS)})"
    )
    centroids = F.broadcast(
        clustered.groupBy("cluster").agg(mean_profile.alias("centre"))
    )
    squared_diffs = (
        "zip_with(profile, centre, (own, mean) -> (own - mean) * (own - mean))"
    )
    distance = f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS distance"
    return clustered.join(centroids, "cluster").selectExpr(
        "site_id", "cluster", distance
    )


def _fit_best_k_means(vectors: DataFrame, k: int, n_init: int) -> DataFrame:
    """Assign clusters using the best of ``n_init`` runs, since a single outlier site can get its own centroid."""
    estimators = (
        KMeans(k=k, seed=seed, maxIter=100, tol=1e-6, predictionCol="cluster")
        for seed in range(n_init)
    )
    models = run_concurrently(
        vectors.sparkSession,
        *(partial(estimator.fit, vectors) for estimator in estimators),
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(vectors)


def diurnal_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ozone sites into four clusters by the shape of their diurnal profile."""
    return cluster_diurnal_shapes(
        daily_shapes(
            Tables(spark, data_dir).concentrations(Period.HOURLY, OZONE, unit=Unit.PPB)
        )
    )
