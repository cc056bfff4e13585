"""Predict a vehicle's position at its next reading.

The prediction uses dead reckoning from the last valid position, plus a learned correction based on the previous
step's speed and the speed limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.models.linear import LinearModel, fit_least_squares
from kerbline.operators.motion import (
    cells_moved,
    elapsed_s,
    is_position_jump,
    stays_on_road,
)
from kerbline.operators.readings import TRACK_SERIES
from kerbline.plans.joins import join_dimension
from kerbline.plans.series import with_lag_columns

_FEATURES = ("toward_last_speed", "toward_limit", "blind_advance")
# Weight of the speed limit prior, in seconds of driving. It stabilizes speed estimates over very short intervals.
_LIMIT_WEIGHT_S = 0.1


def step_features(readings: DataFrame, roads: DataFrame) -> DataFrame:
    """Build one feature row per step.

    ``actual_cell`` and ``jumped`` describe the step's outcome. The features use only earlier readings.
    """
    lagged = with_lag_columns(
        readings,
        TRACK_SERIES,
        time_us=3,
        road_name=3,
        car_length=3,
        road_length=1,
        speed_limit=1,
    )
    road_dim = roads.select(
        "road_name", "length", F.col("speed_limit").alias("listed_limit")
    )
    steps = join_dimension(
        lagged.filter(stays_on_road() & cells_moved().isNotNull()),
        road_dim,
        ["road_name"],
        costly=True,
    )

    def is_observed(lag: int) -> Column:
        return stays_on_road(1) & stays_on_road(lag) & cells_moved(lag).isNotNull()

    speed_limit = F.greatest(F.lit(0), F.coalesce("listed_limit", "prev_speed_limit"))

    def mean_speed(*lags: int) -> Column:
        cells = sum(
            F.when(F.col(f"sound{lag}"), cells_moved(lag)).otherwise(0) for lag in lags
        )
        seconds = sum(
            F.when(F.col(f"sound{lag}"), elapsed_s(lag)).otherwise(0) for lag in lags
        )
        return (cells + speed_limit * _LIMIT_WEIGHT_S) / (seconds + _LIMIT_WEIGHT_S)

    # A jump right after a valid step indicates an outlier position, so extrapolate from the reading before it.
    is_outlier = (
        is_observed(1) & is_position_jump(1) & ~(is_observed(2) & is_position_jump(2))
    )
    start = F.when(
        is_outlier, F.col("prev2_car_length") + mean_speed(2) * elapsed_s(1)
    ).otherwise(F.col("prev_car_length"))
    exit_cell = F.coalesce("prev_road_length", "length").cast("long") - 1

    def extrapolate_cell(speed: Column) -> Column:
        return F.least(
            F.col("start") + speed * elapsed_s(),
            F.when(F.col("start") <= exit_cell, exit_cell),
        )

    baseline = F.col("reckoned_cell")
    return (
        steps.withColumns(
            {f"sound{lag}": is_observed(lag) & ~is_position_jump(lag) for lag in (1, 2)}
        )
        .withColumn("start", start)
        .withColumn("reckoned_cell", extrapolate_cell(mean_speed(1, 2)))
        .select(
            "car_plate",
            "time_us",
            F.col("prev_car_length").alias("previous_cell"),
            F.col("car_length").alias("actual_cell"),
            is_position_jump().alias("jumped"),
            baseline,
            (extrapolate_cell(mean_speed(1)) - baseline).alias("toward_last_speed"),
            (extrapolate_cell(speed_limit) - baseline).alias("toward_limit"),
            F.when(F.expr("sound1 OR sound2"), 0.0)
            .otherwise(baseline - F.col("start"))
            .alias("blind_advance"),
        )
    )


def fit_next_position(features: DataFrame) -> LinearModel:
    """Fit the dead-reckoning residual. Steps that end in a position jump do not reflect driving and are excluded."""
    return fit_least_squares(
        features.filter("NOT jumped"),
        F.col("actual_cell") - F.col("reckoned_cell"),
        _FEATURES,
    )


def predict_next_cell(model: LinearModel) -> Column:
    return F.col("reckoned_cell") + model.score()
