"""Detect anomalous trips against per-road baselines, independently of the fixed danger thresholds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.operators.motion import (
    cells_moved,
    elapsed_s,
    is_valid_move,
    stays_on_road,
)
from kerbline.operators.readings import TRACK_SERIES
from kerbline.operators.travel import build_trips
from kerbline.plans import runs
from kerbline.plans.joins import join_dimension
from kerbline.plans.series import with_lag_columns
from kerbline.plans.staging import materialize
from kerbline.rules import SMOOTHING_S

TRIP_FEATURES = ("pace", "unsteadiness", "weaving", "standing")
# Maximum fraction of scored trips to flag, split equally across the features.
FLAG_RATE = 0.01

# Shrink each road's baseline toward the global baseline, as if the road had this many extra average trips.
_PRIOR_TRIPS = 20
# Floor on the standard deviation, so that tiny deviations are not flagged on roads with near-identical trips.
_MIN_SPREAD = 0.02
# Fraction of each feature's values clipped at each tail, so that an outlier cannot inflate the variance of the
# baseline it is scored against.
_WINSOR_FRACTION = 0.02
# Floor on the z-score threshold, however uniform the traffic is.
_MIN_THRESHOLD = 3.5
_PERCENTILE_ACCURACY = 100_000


def extract_trip_features(
    readings: DataFrame, roads: DataFrame, min_duration_s: float = 3
) -> DataFrame:
    """Compute each trip's features, which are null with under ``min_duration_s`` of driving or no known limit.

    ``pace`` and ``unsteadiness`` are the mean and standard deviation of the speed-to-limit ratio, ``weaving`` is
    lane changes per second and ``standing`` is the fraction of time stopped. Position jumps are excluded because
    they are device faults rather than driving behaviour.
    """
    is_valid = stays_on_road() & is_valid_move()
    speed = cells_moved() / (elapsed_s() + SMOOTHING_S)

    def time_weighted_sum(value: Column) -> runs.Measure:
        return runs.total(F.when(is_valid, value * elapsed_s()))

    trip_totals = build_trips(
        with_lag_columns(readings, TRACK_SERIES, time_us=1, road_name=1, car_length=1),
        driven_s=time_weighted_sum(F.lit(1)),
        speed_sum=time_weighted_sum(speed),
        square_sum=time_weighted_sum(speed * speed),
        standing_s=time_weighted_sum((cells_moved() == 0).cast("int")),
        own_limit=runs.max_measure("speed_limit"),
    )
    limit = F.coalesce(
        *[F.when(F.col(name) > 0, F.col(name)) for name in ("speed_limit", "own_limit")]
    )
    driven_s = F.when(
        (F.col("driven_s") >= min_duration_s) & limit.isNotNull(), F.col("driven_s")
    )
    mean = F.col("speed_sum") / driven_s
    return join_dimension(
        trip_totals,
        roads.select("road_name", "speed_limit"),
        ["road_name"],
        costly=True,
    ).select(
        "car_plate",
        "start_us",
        "end_us",
        "road_name",
        (mean / limit).alias("pace"),
        (F.sqrt(F.abs(F.col("square_sum") / driven_s - mean * mean)) / limit).alias(
            "unsteadiness"
        ),
        (F.col("n_lane_changes") / driven_s).alias("weaving"),
        (F.col("standing_s") / driven_s).alias("standing"),
    )


def _compute_road_moments(features: DataFrame) -> DataFrame:
    moments = [(feature, power) for feature in TRIP_FEATURES for power in (1, 2)]
    global_moments = dict(
        zip(
            moments,
            features.agg(
                *[F.avg(F.pow(feature, power)) for feature, power in moments]
            ).first(),
        )
    )

    def smoothed_moment(feature: str, power: int) -> Column:
        prior_sum = (global_moments[feature, power] or 0.0) * _PRIOR_TRIPS
        return (F.sum(F.pow(feature, power)) + prior_sum) / (
            F.count(feature) + _PRIOR_TRIPS
        )

    aggregates = []
    for feature in TRIP_FEATURES:
        variance = F.greatest(
            smoothed_moment(feature, 2) - smoothed_moment(feature, 1) ** 2,
            F.lit(_MIN_SPREAD**2),
        )
        aggregates += [
            smoothed_moment(feature, 1).alias(f"{feature}_mean"),
            F.sqrt(variance).alias(f"{feature}_spread"),
        ]
    return features.groupBy("road_name").agg(*aggregates)


def compute_road_baselines(features: DataFrame) -> DataFrame:
    """Compute winsorised ``<feature>_mean`` and ``<feature>_spread`` (standard deviation) for each road.

    Estimates for roads with few trips are shrunk toward the global baseline.
    """
    quantiles = features.agg(
        *[
            F.percentile_approx(
                feature, [_WINSOR_FRACTION, 1 - _WINSOR_FRACTION], _PERCENTILE_ACCURACY
            )
            for feature in TRIP_FEATURES
        ]
    ).first()
    bounds = {
        feature: limits for feature, limits in zip(TRIP_FEATURES, quantiles) if limits
    }
    clipped = {
        feature: F.least(F.greatest(feature, F.lit(low)), F.lit(high))
        for feature, (low, high) in bounds.items()
    }
    return _compute_road_moments(
        features.dropna(subset=list(TRIP_FEATURES)).withColumns(clipped)
    )


def score_trips(
    features: DataFrame, baselines: DataFrame, flag_rate: float = FLAG_RATE
) -> DataFrame:
    """Add an anomaly ``score``, its ``reason`` (the top-scoring feature) and ``unusual`` (score above 1).

    The features are far from normally distributed, so each has its own threshold: the absolute z-score against the
    road baseline that only its share of ``flag_rate`` exceeds. The score is the largest ratio of z-score to
    threshold. All three columns are null for a trip with null features.
    """
    z_scores = {
        feature: F.abs(F.col(feature) - F.col(f"{feature}_mean"))
        / F.col(f"{feature}_spread")
        for feature in TRIP_FEATURES
    }
    joined = join_dimension(features, materialize(baselines), ["road_name"])
    quantile = 1 - flag_rate / len(TRIP_FEATURES)
    thresholds = joined.agg(
        *[
            F.percentile_approx(z_score, quantile, _PERCENTILE_ACCURACY)
            for z_score in z_scores.values()
        ]
    ).first()
    top_score = F.greatest(
        *[
            F.struct(
                (z_scores[feature] / max(threshold or 0.0, _MIN_THRESHOLD)).alias(
                    "score"
                ),
                F.lit(feature).alias("reason"),
            )
            for feature, threshold in zip(TRIP_FEATURES, thresholds)
        ]
    )
    scored = joined.select(
        *features.columns, F.when(F.col("pace").isNotNull(), top_score).alias("worst")
    )
    return scored.select(*features.columns, "worst.*").withColumn(
        "unusual", F.col("score") > 1
    )
