"""Nearest-neighbor search, k-means clustering and PCA on the chemistry of monitoring sites."""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loamline.analytics.readings import (
    PARAMETER_COL,
    known,
    mean_logarithm,
    read_master,
    with_logarithm,
)
from loamline.operators.neighbors import nearest_neighbors
from loamline.session import run_concurrently
from loamline.storage import materialize, resolve_output_dir, table_path

FEATURES = (
    "ph",
    "conductivity",
    "organic_matter",
    "potassium",
    "iron",
    "manganese",
    "copper",
)

N_SIMILAR_SITES = 5
N_SOIL_TYPES = 5
KMEANS_STARTS = 4

# A standard deviation this small is floating-point error from summing a constant feature.
_ZERO_VARIANCE_TOLERANCE = 1e-12

# Loadings whose magnitudes match to this many decimal places are treated as tied.
_TIE_DECIMALS = 9


@dataclass(frozen=True)
class SiteProfiles:
    """Sites with a standardized feature vector (``profile``) and the scaling parameters used."""

    sites: DataFrame
    means: list[float]
    deviations: list[float]

    def save_scaling(self, model_dir: str) -> None:
        columns = {
            "feature": FEATURES,
            "mean_log": self.means,
            "deviation": self.deviations,
        }
        _write_parquet(
            self.sites.sparkSession, columns, table_path(model_dir, "scaling")
        )


def build_site_profiles(master: DataFrame) -> SiteProfiles:
    """Compute mean log values per site, standardized across the sites with all ``FEATURES``."""
    log_means = materialize(
        with_logarithm(known(master, "site_name"))
        .filter(F.col(PARAMETER_COL).isin(*FEATURES))
        .groupBy("site_name")
        .agg(*(mean_logarithm(name).alias(name) for name in FEATURES))
        .dropna()
    )
    means, stddevs = log_means.agg(
        *(
            F.array(*(F.coalesce(agg_func(name), F.lit(0.0)) for name in FEATURES))
            for agg_func in (F.avg, F.stddev_pop)
        )
    ).first()
    z_scores = (
        (
            (F.col(name) - mean) / stddev
            if stddev > _ZERO_VARIANCE_TOLERANCE
            else F.lit(0.0)
        )
        for name, mean, stddev in zip(FEATURES, means, stddevs)
    )
    sites = log_means.select("site_name", F.array(*z_scores).alias("profile"))
    return SiteProfiles(sites, means, stddevs)


def similar_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's five nearest neighbors by chemistry profile."""
    sites = build_site_profiles(read_master(spark, data_dir)).sites
    return nearest_neighbors(sites.toDF("name", "vector"), N_SIMILAR_SITES).toDF(
        "site_name", "neighbor_site", "neighbor_rank", "distance"
    )


def cluster_sites(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster the sites into five soil types and return each site's distance to its cluster mean.

    The scaling parameters and cluster means are saved under ``output_dir`` for assigning new sites.
    """
    profiles = build_site_profiles(read_master(spark, data_dir))
    sites = materialize(profiles.sites)
    assignments, cluster_means = _assign_nonempty_clusters(
        sites, _fit_best_centroids(sites)
    )

    model_dir = resolve_output_dir(spark, "cluster_sites", output_dir)
    profiles.save_scaling(model_dir)
    cluster_means.write.parquet(table_path(model_dir, "cluster_means"))
    return assignments.join(cluster_means, "cluster_no").select(
        "site_name", "cluster_no", _euclidean_distance(F.col("mean")).alias("distance")
    )


def chemistry_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Project each site onto the first two principal components of the chemistry profiles.

    The scaling parameters, loadings and explained variance ratios are saved under ``output_dir``.
    """
    profiles = build_site_profiles(read_master(spark, data_dir))
    feature_exprs = [f"profile[{index}]" for index in range(len(FEATURES))]
    covariance_exprs = (
        f"coalesce(avg({x} * {y}), 0D)" for x in feature_exprs for y in feature_exprs
    )
    covariance = np.reshape(
        profiles.sites.selectExpr(*covariance_exprs).first(), (len(FEATURES), -1)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    loadings = np.array(
        [_normalize_axis_sign(eigenvectors[:, index]) for index in (-1, -2)]
    )

    model_dir = resolve_output_dir(spark, "chemistry_components", output_dir)
    profiles.save_scaling(model_dir)
    variance_ratios = eigenvalues[[-1, -2]] / (eigenvalues.sum() or 1)
    columns = {
        "component": [1, 2],
        "variance_share": variance_ratios,
        **dict(zip(FEATURES, loadings.T)),
    }
    _write_parquet(spark, columns, table_path(model_dir, "loadings"))

    first_score, second_score = (
        sum(F.expr(feature) * weight for feature, weight in zip(feature_exprs, axis))
        for axis in loadings.tolist()
    )
    return profiles.sites.select(
        "site_name",
        first_score.alias("first_score"),
        second_score.alias("second_score"),
    )


def _fit_best_centroids(sites: DataFrame) -> list[list[float]]:
    """Run k-means with several seeds and return the centroids of the lowest-cost model."""
    if sites.isEmpty():
        return [[0.0] * len(FEATURES)]
    vectors = sites.select(array_to_vector("profile").alias("features")).persist()
    # Only the row solver handles having fewer distinct profiles than clusters.
    make_kmeans = partial(KMeans, k=N_SOIL_TYPES, maxIter=100, tol=0.005, solver="row")
    fit_tasks = (
        partial(make_kmeans(seed=seed).fit, vectors) for seed in range(KMEANS_STARTS)
    )
    try:
        models = run_concurrently(sites.sparkSession, *fit_tasks)
    finally:
        vectors.unpersist()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _assign_nonempty_clusters(
    sites: DataFrame, centroids: list[list[float]]
) -> tuple[DataFrame, DataFrame]:
    """Return the sites with their nearest centroid's ``cluster_no``, and each cluster's ``mean``.

    K-means can leave a cluster empty when many sites have identical profiles. In that case, a
    cluster with distinct profiles is split by replacing its centroid with two of those profiles.
    This repeats until no cluster is empty or none can be split.
    """
    mean = F.array(*(F.avg(F.col("profile")[index]) for index in range(len(FEATURES))))
    while True:
        assignments = sites.withColumn("cluster_no", _nearest_centroid(centroids))
        clusters = materialize(
            assignments.groupBy("cluster_no").agg(
                mean.alias("mean"),
                F.array(F.min("profile"), F.max("profile")).alias("extremes"),
            )
        )
        extremes = dict(clusters.select("cluster_no", "extremes").take(N_SOIL_TYPES))
        splittable = [
            cluster_no
            for cluster_no, pair in extremes.items()
            if math.dist(*pair) > _ZERO_VARIANCE_TOLERANCE
        ]
        if len(extremes) == N_SOIL_TYPES or not splittable:
            return assignments, clusters.drop("extremes")
        retained_centroids = [
            centroids[cluster_no - 1]
            for cluster_no in extremes
            if cluster_no != splittable[0]
        ]
        centroids = retained_centroids + extremes[splittable[0]]


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    distances = F.transform(F.lit(centroids), _euclidean_distance)
    return F.array_position(distances, F.array_min(distances)).cast("int")


def _euclidean_distance(point: Column) -> Column:
    squared_diffs = F.zip_with("profile", point, lambda x, y: F.pow(x - y, 2))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def _normalize_axis_sign(axis: np.ndarray) -> np.ndarray:
    """Orient the axis so that its largest-magnitude loading (the first, if tied) is positive."""
    return axis * np.sign(axis[np.abs(axis).round(_TIE_DECIMALS).argmax()])


def _write_parquet(spark: SparkSession, columns: dict, path: str) -> None:
    spark.createDataFrame(pa.table(columns)).write.parquet(path)
