"""Predict a trip's duration and standstill risk from its first three readings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.clock import seconds_to_us, seconds_between
from kerbline.functions.traffic import null_as_false
from kerbline.models.linear import LinearModel, fit_least_squares, fit_logistic
from kerbline.operators.motion import cells_moved, elapsed_s, is_valid_move
from kerbline.operators.readings import TRACK_SERIES
from kerbline.operators.travel import build_trips
from kerbline.plans.joins import join_dimension
from kerbline.plans.runs import Measure
from kerbline.plans.series import SeriesSpec, with_lag_columns
from kerbline.plans.staging import materialize
from kerbline.rules import LIVE_WINDOW_S

_OPENING_READINGS = 3
# Defaults for road attributes missing from both the road table and the readings.
_DEFAULT_ROAD_LENGTH = 500
_DEFAULT_SPEED_LIMIT = 18
_DEFAULT_COLLISION_RATE = 3
# Weight of the speed limit prior, in seconds of driving. Stabilises speeds measured over very short intervals.
_LIMIT_WEIGHT_S = 0.1

_CROSSING_FEATURES = ("log_length", "log_limit", "log_pace", "log_seen_s")
_STANDSTILL_FEATURES = ("log_collision_rate", "log_pace", "from_entry", "has_opening")
_TRIP_EVENTS = SeriesSpec(("car_plate",), ("time_us", "is_stop"), TRACK_SERIES.slice)


def _trips_with_opening(readings: DataFrame) -> DataFrame:
    """Build trips with ``opening``, an array of each trip's first three readings."""
    # Collect only a trip's first three readings per slice, which must include its first three overall.
    is_candidate = F.lit(False)
    for offset in range(1, _OPENING_READINGS + 1):
        is_candidate |= ~null_as_false(
            F.lag("road_name", offset).over(TRACK_SERIES.in_slice())
            == F.col("road_name")
        )
    reading = F.array(F.struct("time_us", "car_length", "road_length", "speed_limit"))
    marked = TRACK_SERIES.cut(readings).withColumn(
        "opening", F.when(is_candidate, reading)
    )

    def collect_earliest(name: str) -> Column:
        return F.slice(
            F.sort_array(F.flatten(F.collect_list(name))), 1, _OPENING_READINGS
        )

    return build_trips(marked, opening=Measure(F.col("opening"), collect_earliest))


def trip_features(readings: DataFrame, roads: DataFrame) -> DataFrame:
    """Return each trip's time range, ``complete`` flag and features, which use no readings after its first three."""
    # Expose the opening readings as lag columns of the third reading so the motion expressions can be reused.
    motion_columns = {
        f"{prefix}{column}": F.get("opening", index)[column]
        for index, prefix in enumerate(("prev2_", "prev_", ""))
        for column in ("time_us", "car_length")
    }
    road_dim = roads.select(
        "road_name",
        "length",
        F.col("speed_limit").alias("listed_limit"),
        "prob_of_collision",
    )
    trips = join_dimension(
        materialize(_trips_with_opening(readings)), road_dim, ["road_name"]
    ).withColumns(motion_columns)

    def sum_valid_moves(metric: Callable[[int], Column]) -> Column:
        return sum(
            F.when(is_valid_move(offset), metric(offset)).otherwise(0)
            for offset in (0, 1)
        )

    length = _first_positive(
        F.array_max("opening.road_length"), F.col("length"), usual=_DEFAULT_ROAD_LENGTH
    )
    limit = _first_positive(
        F.col("listed_limit"),
        F.array_max("opening.speed_limit"),
        usual=_DEFAULT_SPEED_LIMIT,
    )
    observed_s = sum_valid_moves(elapsed_s) + _LIMIT_WEIGHT_S
    pace = (
        sum_valid_moves(lambda offset: F.abs(cells_moved(offset))) / limit
        + _LIMIT_WEIGHT_S
    ) / observed_s
    return trips.select(
        "car_plate",
        "start_us",
        "end_us",
        "road_name",
        "complete",
        F.log(length).alias("log_length"),
        F.log(limit).alias("log_limit"),
        F.log(pace).alias("log_pace"),
        F.log(observed_s).alias("log_seen_s"),
        F.log(
            _first_positive(F.col("prob_of_collision"), usual=_DEFAULT_COLLISION_RATE)
        ).alias("log_collision_rate"),
        null_as_false(F.col("prev2_car_length") == 0)
        .cast("double")
        .alias("from_entry"),
        (F.size("opening") == _OPENING_READINGS).cast("double").alias("has_opening"),
    )


def _first_positive(*values: Column, usual: int) -> Column:
    return F.coalesce(*[F.when(value > 0, value) for value in values], F.lit(usual))


def filter_finished_trips(features: DataFrame, cutoff_us: int) -> DataFrame:
    """Return the trips that no reading after ``cutoff_us`` can extend, which are safe to use for training."""
    return features.filter(F.col("end_us") <= cutoff_us - seconds_to_us(LIVE_WINDOW_S))


def duration_s() -> Column:
    return seconds_between("start_us", "end_us")


def _log_baseline_time_s() -> Column:
    """Return the log of the time needed to cross the road at the trip's initial speed."""
    return F.col("log_length") - F.col("log_limit") - F.col("log_pace")


def fit_crossing_time(features: DataFrame) -> LinearModel:
    """Fit a linear model on complete trips for the log ratio of actual to baseline (initial speed) crossing time."""
    complete_trips = features.filter("complete AND end_us > start_us")
    return fit_least_squares(
        complete_trips, F.log(duration_s()) - _log_baseline_time_s(), _CROSSING_FEATURES
    )


def predict_crossing_time_s(model: LinearModel) -> Column:
    return F.exp(_log_baseline_time_s() + model.score())


def with_stopped(features: DataFrame, stops: DataFrame) -> DataFrame:
    """Add ``stopped``: whether the trip contains a standstill, i.e. the next event after its start is a stop."""
    events = features.selectExpr(
        "car_plate", "start_us AS time_us", "false AS is_stop"
    ).union(stops.selectExpr("car_plate", "start_us", "true"))
    stopped_trips = (
        with_lag_columns(events, _TRIP_EVENTS, time_us=1, is_stop=1)
        .filter("is_stop AND NOT prev_is_stop")
        .selectExpr("car_plate", "prev_time_us AS start_us", "true AS stopped")
    )
    return features.join(stopped_trips, ["car_plate", "start_us"], "left").fillna(
        False, ["stopped"]
    )


def fit_standstill_risk(labelled: DataFrame) -> LinearModel:
    """Fit a logistic regression that predicts ``stopped`` from the road's collision rate and the initial pace."""
    return fit_logistic(labelled, F.col("stopped"), _STANDSTILL_FEATURES)
