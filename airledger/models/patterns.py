"""Pollutant patterns: k-means clustering of provinces and principal component analysis of pollutants."""

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.models.training import SEED, repartition_deterministically
from airledger.operators.matrix_sums import compute_moments
from airledger.operators.series import (
    compute_pollutant_means,
    nullify_invalid_concentrations,
)
from airledger.schemas import POLLUTANTS
from airledger.workspace import materialize

_COMPONENT_SCHEMA = "component int, pollutant string, loading double, explained_share double, readings bigint"
_KMEANS_RESTARTS = 5
_MAX_KMEANS_ITERATIONS = 10_000
# A clustering is compact if its within-cluster variance is at most this fraction of the total variance.
_COMPACTNESS_THRESHOLD = 0.5


def province_profiles(readings: DataFrame) -> DataFrame:
    """Return each province's ``profile``: the logs of its eight mean concentrations, standardised across provinces."""
    means = compute_pollutant_means(readings).na.drop()
    log_means = materialize(
        means.withColumns({name: F.log1p(name) for name in POLLUTANTS})
    )
    scaling_stats = log_means.agg(
        *(
            F.struct(F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_pop(name)))
            for name in POLLUTANTS
        )
    ).first()
    standardised = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(POLLUTANTS, scaling_stats, strict=True)
    ]
    return log_means.select("province_id", F.array(*standardised).alias("profile"))


def cluster_province_profiles(readings: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster provinces by pollutant profile with k-means. Each cluster's id is its lowest province id."""
    profiles = province_profiles(readings)
    num_profiles = profiles.count()
    if num_profiles == 0:
        return profiles.select(
            "province_id",
            F.col("province_id").alias("cluster_id"),
            F.lit(0.0).alias("distance"),
        )

    points = repartition_deterministically(
        profiles, ["province_id"], num_profiles
    ).withColumn("features", array_to_vector(F.col("profile")))
    assignments = _fit_clusters(points, num_clusters, num_profiles).transform(points)
    centroids = assignments.groupBy("prediction").agg(
        F.min("province_id").alias("cluster_id"),
        F.array(*(F.avg(F.col("profile")[i]) for i in range(len(POLLUTANTS)))).alias(
            "centre"
        ),
    )
    squared_distance_sql = " + ".join(
        f"pow(profile[{i}] - centre[{i}], 2)" for i in range(len(POLLUTANTS))
    )
    # Safe to broadcast: there is one centroid per cluster regardless of the number of provinces.
    return assignments.join(F.broadcast(centroids), "prediction").selectExpr(
        "province_id", "cluster_id", f"sqrt({squared_distance_sql}) AS distance"
    )


def pollutant_principal_components(
    readings: DataFrame, num_components: int = 3
) -> DataFrame:
    """Return the leading eigenvectors of the log-concentration correlation matrix, using only complete readings."""
    complete_df = nullify_invalid_concentrations(readings).select(*POLLUTANTS).na.drop()
    moments = compute_moments(complete_df, [F.log1p(name) for name in POLLUTANTS])
    stddevs = np.sqrt(moments.covariances.diagonal())
    if not stddevs.all():
        return readings.sparkSession.createDataFrame([], _COMPONENT_SCHEMA)

    eigenvalues, eigenvectors = np.linalg.eigh(
        moments.covariances / np.outer(stddevs, stddevs)
    )
    loadings = eigenvectors.T[::-1][:num_components]
    signs = np.sign(loadings[range(num_components), np.abs(loadings).argmax(axis=1)])
    columns = {
        "component": np.repeat(np.arange(1, num_components + 1), len(POLLUTANTS)),
        "pollutant": POLLUTANTS * num_components,
        "loading": (loadings * signs[:, None]).ravel(),
        "explained_share": np.repeat(
            eigenvalues[::-1][:num_components], len(POLLUTANTS)
        )
        / len(POLLUTANTS),
        "readings": np.full(loadings.size, moments.rows),
    }
    return readings.sparkSession.createDataFrame(pa.table(columns), _COMPONENT_SCHEMA)


def _fit_clusters(points: DataFrame, num_clusters: int, num_points: int) -> KMeansModel:
    """Return the first compact model, or else the one with the lowest cost.

    Runs that do not converge, or that leave a cluster empty despite having enough distinct profiles, are skipped.
    """
    expected_clusters = points.select("profile").distinct().limit(num_clusters).count()
    candidates = []
    for seed in range(SEED, SEED + _KMEANS_RESTARTS):
        model = KMeans(
            k=num_clusters, maxIter=_MAX_KMEANS_ITERATIONS, seed=seed, solver="row"
        ).fit(points)
        if (
            np.count_nonzero(model.summary.clusterSizes) < expected_clusters
            or model.summary.numIter == _MAX_KMEANS_ITERATIONS
        ):
            continue
        if model.summary.trainingCost <= _COMPACTNESS_THRESHOLD * num_points * len(
            POLLUTANTS
        ):
            return model
        candidates.append(model)
    if not candidates:
        raise ArithmeticError(f"No start settled on {expected_clusters} clusters")
    return min(candidates, key=lambda model: model.summary.trainingCost)
