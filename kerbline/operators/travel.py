"""Vehicle movements: single-road trips, transfers between roads and end-to-end journeys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.clock import floor_to, seconds_to_us, seconds_between
from kerbline.functions.traffic import is_at_exit, null_as_false
from kerbline.operators.motion import elapsed_s
from kerbline.operators.readings import TRACK_SERIES
from kerbline.plans import runs
from kerbline.plans.series import with_session_start, with_lag_columns
from kerbline.rules import LIVE_WINDOW_S, RANKING_SIZE


def top_vehicles(readings: DataFrame, n: int = RANKING_SIZE) -> DataFrame:
    """Return the ``n`` plates seen on the most distinct roads over all history; ties go to the lower plate."""
    road_counts = readings.groupBy("car_plate").agg(
        F.count_distinct("road_name").alias("n_roads")
    )
    return road_counts.orderBy(F.desc("n_roads"), "car_plate").limit(n)


def build_time_span_measures() -> dict[str, runs.Measure]:
    """Build the ``start_us``, ``end_us`` and ``n_readings`` measures for a run of readings."""
    return {
        "start_us": runs.min_measure("time_us"),
        "end_us": runs.max_measure("time_us"),
        "n_readings": runs.size(),
    }


def without_silence(previous: Callable[[str], Column]) -> Column:
    """Return the condition for merging two time spans: the gap between them is shorter than ``LIVE_WINDOW_S``."""
    return F.col("start_us") - previous("end_us") < seconds_to_us(LIVE_WINDOW_S)


def build_trips(readings: DataFrame, **extra_measures: runs.Measure) -> DataFrame:
    """Sessionize each plate's readings into single-road trips, one row per trip, with any ``extra_measures``.

    An inactivity gap ends a trip, as does a reading without a road, which belongs to no trip. A trip is ``complete``
    if it runs from cell 0 to the exit.
    """
    trip_spec = runs.RunSpec(
        same=["road_name"],
        joins=without_silence,
        measures={
            **build_time_span_measures(),
            "first_cell": runs.first("car_length"),
            "last_cell": runs.last("car_length"),
            "first_lane": runs.first("car_lane"),
            "last_lane": runs.last("car_lane"),
            "exits": runs.last(is_at_exit()),
            **extra_measures,
        },
        tallies={
            "n_lane_changes": lambda previous: F.col("first_lane")
            != previous("last_lane")
        },
    )
    return runs.aggregate_runs(
        readings, TRACK_SERIES, trip_spec, keep=F.col("road_name").isNotNull()
    ).select(
        "car_plate",
        "start_us",
        "end_us",
        "road_name",
        "first_cell",
        "last_cell",
        "n_readings",
        "n_lane_changes",
        null_as_false((F.col("first_cell") == 0) & F.col("exits")).alias("complete"),
        *extra_measures,
    )


def find_transfers(readings: DataFrame) -> DataFrame:
    """Return one row per vehicle move from the exit of one road to cell 0 of another within the live window."""
    return (
        with_lag_columns(
            readings.withColumn("exits", is_at_exit()),
            TRACK_SERIES,
            time_us=1,
            road_name=1,
            exits=1,
        )
        .filter("prev_exits AND car_length = 0 AND road_name <> prev_road_name")
        .filter(F.col("time_us") - F.col("prev_time_us") < seconds_to_us(LIVE_WINDOW_S))
        .select(
            "car_plate",
            F.col("prev_road_name").alias("from_road"),
            F.col("road_name").alias("to_road"),
            elapsed_s().alias("gap_s"),
        )
    )


def road_transfers(readings: DataFrame) -> DataFrame:
    """Aggregate transfers by road pair, with each pair's ``share`` of all transfers leaving ``from_road``."""
    return (
        find_transfers(readings)
        .groupBy("from_road", "to_road")
        .agg(
            F.count("*").alias("n_transfers"),
            F.count_distinct("car_plate").alias("n_vehicles"),
            F.avg("gap_s").alias("mean_gap_s"),
        )
        .withColumn(
            "share",
            F.col("n_transfers")
            / F.sum("n_transfers").over(Window.partitionBy("from_road")),
        )
    )


def build_journeys(readings: DataFrame) -> DataFrame:
    """Sessionize each plate's readings across roads, one row per journey. Readings without a road are skipped."""
    endpoints = {
        "origin_road": runs.first("road_name"),
        "destination_road": runs.last("road_name"),
    }
    journey_spec = runs.RunSpec(
        joins=without_silence, measures={**build_time_span_measures(), **endpoints}
    )
    return runs.aggregate_runs(
        readings.filter("road_name IS NOT NULL"), TRACK_SERIES, journey_spec
    )


def aggregate_origin_destination(readings: DataFrame) -> DataFrame:
    """Compute the journey count, vehicle count and mean duration for each origin-destination pair."""
    return (
        build_journeys(readings)
        .groupBy("origin_road", "destination_road")
        .agg(
            F.count("*").alias("n_journeys"),
            F.count_distinct("car_plate").alias("n_vehicles"),
            F.avg(seconds_between("start_us", "end_us")).alias("mean_duration_s"),
        )
    )


def extend_sessions(sessions: DataFrame, new_times: DataFrame) -> DataFrame:
    """Merge distinct, previously unseen (plate, time) pairs into ``sessions``, each plate's periods of activity.

    A new timestamp can start a session, extend one or merge two. Timestamps in the same minute always share a session,
    so they are pre-aggregated before the shuffle by plate.
    """
    minute_spans = (
        new_times.groupBy(
            "car_plate",
            floor_to("time_us", seconds_to_us(LIVE_WINDOW_S)).alias("minute_us"),
        )
        .agg(
            F.min("time_us").alias("start_us"),
            F.max("time_us").alias("end_us"),
            F.count("*").alias("n_readings"),
        )
        .drop("minute_us")
    )
    spans = minute_spans.unionByName(sessions)
    return (
        with_session_start(
            spans,
            ["car_plate"],
            "start_us",
            "end_us",
            seconds_to_us(LIVE_WINDOW_S) - 1,
            "session_us",
        )
        .groupBy("car_plate", F.col("session_us").alias("start_us"))
        .agg(F.max("end_us").alias("end_us"), F.sum("n_readings").alias("n_readings"))
    )
