"""Cluster coins by return, volatility and market cap using k-means."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    expr,
    lit,
    struct,
    when,
)

from mintmark.execution import create_literal_dataframe, materialize
from mintmark.models.market import latest_performance
from mintmark.storage.warehouse import Warehouse

NUM_SEGMENTS = 5
FEATURES = ("double(return_30d_pct)", "log1p(volatility_30d_pct)", "ln(market_cap_usd)")

# Fit acceptance thresholds: the minimum fraction of coins that are closest to their own cluster's mean, and the
# maximum ratio of within-cluster to total variance.
MIN_STABLE_FRACTION = 0.95
MAX_UNEXPLAINED_VARIANCE_RATIO = 0.7

_SEEDS = range(20240301, 20240309)
_MODEL_SCHEMA = "segment int, centre array<double>, feature_means array<double>, feature_scales array<double>"


def risk_profiles(price_fact: DataFrame) -> DataFrame:
    """Return each coin's latest 30-day return, volatility and market cap, if all are present and the cap is positive."""
    latest_metrics = latest_performance(price_fact).select(
        "coin_id", "return_30d_pct", "volatility_30d_pct", "market_cap_usd"
    )
    return latest_metrics.where(
        "return_30d_pct IS NOT NULL AND volatility_30d_pct IS NOT NULL AND market_cap_usd > 0"
    )


def fit_segments(profiles: DataFrame) -> DataFrame:
    """Fit the model and return one row per ``segment`` with its ``centre`` and the standardisation means and scales.

    Segments are numbered in ascending order of volatility. There are fewer than five only if there are fewer than
    five distinct profiles.
    """
    means = ", ".join(f"avg({feature})" for feature in FEATURES)
    scales = ", ".join(
        f"if(min({x}) < max({x}), try_divide(1, stddev_pop({x})), 0)" for x in FEATURES
    )
    stats = profiles.selectExpr(
        "count(*) AS n", f"array({means}) AS means", f"array({scales}) AS scales"
    ).first()
    centroids = (
        _fit_centroids(
            profiles.select(array(_standardise_features(*stats[1:])).alias("point"))
        )
        if stats.n
        else []
    )
    rows = [
        (segment_id, centroid, stats.means, stats.scales)
        for segment_id, centroid in enumerate(centroids, start=1)
    ]
    return create_literal_dataframe(profiles.sparkSession, rows, _MODEL_SCHEMA)


def _fit_centroids(points: DataFrame) -> list[list[float]]:
    """Run k-means to convergence, retrying with different seeds until a fit meets the acceptance thresholds."""
    features = points.withColumn("features", array_to_vector("point"))
    for seed in _SEEDS:
        model = KMeans(k=NUM_SEGMENTS, seed=seed, maxIter=10_000, tol=1e-12).fit(
            features
        )
        if _is_good_fit(model.transform(features)):
            return sorted(
                (centroid.tolist() for centroid in model.clusterCenters()),
                key=lambda centroid: centroid[1],
            )
    raise RuntimeError(f"None of {len(_SEEDS)} starts gave settled, tight segments")


def _is_good_fit(predictions: DataFrame) -> bool:
    point = [col("point")[axis] for axis in range(len(FEATURES))]
    cluster_means = dict(
        predictions.groupBy("prediction").agg(array(*map(avg, point))).collect()
    )
    distances = {
        cluster_id: _squared_distance(point, mean)
        for cluster_id, mean in cluster_means.items()
    }
    assigned_distance = coalesce(
        *(
            when(col("prediction") == cluster_id, distance)
            for cluster_id, distance in distances.items()
        )
    )
    is_stable = assigned_distance <= array_min(array(*distances.values())) + 1e-12
    global_mean_distance = _squared_distance(point, [0.0] * len(point))
    stable_fraction, within_ss, total_ss = predictions.agg(
        avg(is_stable.cast("int")),
        F.sum(assigned_distance),
        F.sum(global_mean_distance),
    ).first()
    has_enough_clusters = len(cluster_means) == NUM_SEGMENTS or np.isclose(within_ss, 0)
    return (
        has_enough_clusters
        and stable_fraction >= MIN_STABLE_FRACTION
        and within_ss <= MAX_UNEXPLAINED_VARIANCE_RATIO * total_ss
    )


def _squared_distance(point: list[Column], centroid: list[float]) -> Column:
    return sum(
        F.pow(value - centroid_value, 2)
        for value, centroid_value in zip(point, centroid)
    )


def assign_segments(profiles: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``segment`` of the nearest centroid in a fitted or stored model, or null if the model is empty."""
    segments = model.collect()
    if not segments:
        return profiles.withColumn("segment", lit(None).cast("int"))
    point = _standardise_features(segments[0].feature_means, segments[0].feature_scales)
    candidates = [
        struct(
            _squared_distance(point, row.centre).alias("distance"),
            lit(row.segment).alias("segment"),
        )
        for row in segments
    ]
    return profiles.withColumn("segment", array_min(array(candidates))["segment"])


def segment_coins(warehouse: Warehouse, price_fact: DataFrame) -> DataFrame:
    """Fit the model, write it to ``models.risk_segments`` and use the stored model to assign each coin a segment."""
    profiles = materialize(risk_profiles(price_fact), "risk-profiles")
    model_table = warehouse.table("models", "risk_segments")
    model_table.replace(fit_segments(profiles))
    return assign_segments(profiles, model_table.read())


def _standardise_features(means: list[float], scales: list[float]) -> list[Column]:
    return [
        (expr(feature) - mean) * scale
        for feature, mean, scale in zip(FEATURES, means, scales)
    ]
