"""Cluster airports by their seasonal delay patterns."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from gatehold.functions.dates import flight_month
from gatehold.functions.measures import delay_totals, named
from gatehold.operators.filters import filter_known_departures
from gatehold.operators.lineage import checkpoint

_MONTHS = range(1, 13)
_MAX_ITERATIONS = 1000
_MAX_STARTS = 20


def monthly_shares(flights: DataFrame) -> DataFrame:
    """Compute each airport's twelve monthly departure delay rates, imputing missing months with its overall rate."""
    rate_exprs = (
        f"coalesce(max(CASE WHEN flight_month = {month} THEN n_delayed / n_flights END),"
        " sum(n_delayed) / sum(n_flights))"
        for month in _MONTHS
    )
    return (
        filter_known_departures(flights)
        .groupBy("origin_id", flight_month())
        .agg(*delay_totals())
        .groupBy("origin_id")
        .agg(*named(monthly_shares=f"array({', '.join(rate_exprs)})"))
    )


def _fit_kmeans(features: DataFrame, k: int) -> KMeansModel:
    """Fit k-means to convergence, retrying with a new seed if any cluster is empty."""
    for seed in range(_MAX_STARTS):
        model = KMeans(
            k=k, seed=seed, initSteps=2 + seed, maxIter=_MAX_ITERATIONS, tol=1e-9
        ).fit(features)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model
    raise RuntimeError(
        f"k-means found no {k} non-empty clusters in {_MAX_STARTS} starts"
    )


def season_clusters(flights: DataFrame, k: int = 5) -> DataFrame:
    """Group airports into ``k`` (at least 2) clusters by their monthly delay rates.

    With ``k`` or fewer distinct feature vectors, each forms its own cluster. A cluster's id is its
    lowest airport id, and its centroid is the unweighted mean of its members.
    """
    features = checkpoint(monthly_shares(flights)).withColumn(
        "features", array_to_vector("monthly_shares")
    )
    if features.select("monthly_shares").distinct().count() > k:
        assignments = _fit_kmeans(features, k).transform(features)
    else:
        assignments = features.selectExpr("*", "monthly_shares AS prediction")
    centroid = ", ".join(f"avg(monthly_shares[{month - 1}])" for month in _MONTHS)
    clusters = assignments.groupBy("prediction").agg(
        *named(cluster_id="min(origin_id)", centre=f"array({centroid})")
    )
    squared_diffs = "zip_with(monthly_shares, centre, (a, b) -> (a - b) * (a - b))"
    return assignments.join(clusters, "prediction").selectExpr(
        "origin_id",
        "monthly_shares",
        "cluster_id",
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS centre_distance",
    )
