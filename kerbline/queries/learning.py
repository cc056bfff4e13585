"""Machine learning queries. Forecasts hold out the last ``holdout_s`` of history for scoring and train on the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.clock import seconds_to_us
from kerbline.models import next_position, styles, trip_forecasts, unusual
from kerbline.operators import incidents, motion
from kerbline.plans.staging import materialize
from kerbline.queries import inputs

HOLDOUT_S = 1200


def _get_holdout_cutoff_us(spark: SparkSession, data_dir: str, holdout_s: float) -> int:
    return inputs.get_now_us(spark, data_dir) - seconds_to_us(holdout_s)


def crossing_time_model(
    spark: SparkSession, data_dir: str, holdout_s: float = HOLDOUT_S
) -> DataFrame:
    """Return each complete trip's actual duration and the duration predicted from its first three readings."""
    cutoff_us = _get_holdout_cutoff_us(spark, data_dir, holdout_s)
    trips = trip_forecasts.trip_features(
        inputs.readings(spark, data_dir), inputs.roads(spark, data_dir)
    )
    model = trip_forecasts.fit_crossing_time(
        trip_forecasts.filter_finished_trips(trips, cutoff_us)
    )
    return trips.filter(F.col("complete") & (F.col("start_us") > cutoff_us)).select(
        "car_plate",
        "start_us",
        "road_name",
        trip_forecasts.duration_s().alias("actual_s"),
        trip_forecasts.predict_crossing_time_s(model).alias("predicted_s"),
    )


def standstill_risk_model(
    spark: SparkSession, data_dir: str, holdout_s: float = HOLDOUT_S
) -> DataFrame:
    """Return whether each trip came to a standstill, and the risk predicted from its first three readings."""
    cutoff_us = _get_holdout_cutoff_us(spark, data_dir, holdout_s)
    readings = inputs.readings(spark, data_dir)
    features = trip_forecasts.trip_features(readings, inputs.roads(spark, data_dir))
    trips = materialize(
        trip_forecasts.with_stopped(features, incidents.standstills(readings))
    )
    model = trip_forecasts.fit_standstill_risk(
        trip_forecasts.filter_finished_trips(trips, cutoff_us)
    )
    holdout = trips.filter(F.col("start_us") > cutoff_us)
    return holdout.select(
        "car_plate",
        "start_us",
        "road_name",
        "stopped",
        model.probability().alias("risk"),
    )


def next_position_model(
    spark: SparkSession, data_dir: str, holdout_s: float = HOLDOUT_S
) -> DataFrame:
    """Return each reading's actual position and the position predicted from the preceding readings."""
    cutoff_us = _get_holdout_cutoff_us(spark, data_dir, holdout_s)
    steps = materialize(
        next_position.step_features(
            inputs.readings(spark, data_dir), inputs.roads(spark, data_dir)
        )
    )
    model = next_position.fit_next_position(steps.filter(F.col("time_us") <= cutoff_us))
    return steps.filter(F.col("time_us") > cutoff_us).select(
        "car_plate",
        "time_us",
        "previous_cell",
        "actual_cell",
        next_position.predict_next_cell(model).alias("predicted_cell"),
    )


def driver_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vehicles into four driving styles by speed, lane changes and stops."""
    return styles.with_style(
        styles.driving_habits(motion.build_steps(inputs.readings(spark, data_dir)))
    )


def unusual_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's anomaly score against its road's baseline, with the main reason."""
    features = materialize(
        unusual.extract_trip_features(
            inputs.readings(spark, data_dir), inputs.roads(spark, data_dir)
        )
    )
    return unusual.score_trips(features, unusual.compute_road_baselines(features))
