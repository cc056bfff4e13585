"""Detect standstills and derive crashes, near misses and hot spots from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.clock import SECOND_US, floor_to, seconds_to_us, explode_periods
from kerbline.operators.live import filter_on_carriageway
from kerbline.operators.readings import TRACK_SERIES, drop_null_keys
from kerbline.operators.travel import build_time_span_measures, without_silence
from kerbline.plans import runs
from kerbline.plans.joins import join_dimension, prefilter
from kerbline.plans.series import with_session_start
from kerbline.plans.skew import dedupe_rows
from kerbline.rules import STANDSTILL_S
from kerbline.schemas import CELL

# Time bucket size for joining standstills to nearby readings.
_MATCH_PERIOD_US = 10 * SECOND_US
# Number of salt values used to spread the standstills of one cell.
_CELL_SALTS = 1024


def standstills(readings: DataFrame, min_duration_s: float = STANDSTILL_S) -> DataFrame:
    """Return one row each time a plate stays in one cell for at least ``min_duration_s`` with no reporting gap."""
    run_spec = runs.RunSpec(
        same=CELL, joins=without_silence, measures=build_time_span_measures()
    )
    meets_min_duration = F.col("end_us") - F.col("start_us") >= seconds_to_us(
        min_duration_s
    )
    stops = runs.aggregate_runs(
        readings, TRACK_SERIES, run_spec, keep=meets_min_duration
    )
    return stops.select("car_plate", "start_us", "end_us", *CELL, "n_readings")


def with_overdue(stops: DataFrame, roads: DataFrame) -> DataFrame:
    """Add ``overdue``: whether a standstill exceeded its road's crash clearance time. Null for unknown roads."""
    is_overdue = (
        F.col("end_us") - F.col("start_us")
        > F.col("collision_fix_time").cast("long") * SECOND_US
    )
    joined = join_dimension(
        stops,
        roads.select("road_name", "collision_fix_time"),
        ["road_name"],
        costly=True,
    )
    return joined.select(*stops.columns, is_overdue.alias("overdue"))


def crash_events(stops: DataFrame, min_duration_s: float = STANDSTILL_S) -> DataFrame:
    """Merge overlapping standstills in each cell into events, keeping those with two or more plates.

    Standstills last at least ``min_duration_s``, so those that start in the same time bucket of that size always
    overlap. They are pre-aggregated, which reduces a hot cell to one row per bucket.
    """
    buckets = stops.groupBy(
        *CELL, floor_to("start_us", seconds_to_us(min_duration_s)).alias("period_us")
    ).agg(
        F.min("start_us").alias("start_us"),
        F.max("end_us").alias("end_us"),
        F.collect_set("car_plate").alias("plates"),
    )
    return (
        with_session_start(buckets, CELL, "start_us", "end_us", 0, "event_us")
        .select(
            *CELL,
            F.col("event_us").alias("start_us"),
            "end_us",
            F.explode("plates").alias("car_plate"),
        )
        .groupBy(*CELL, "start_us")
        .agg(
            F.max("end_us").alias("end_us"),
            F.sort_array(F.collect_set("car_plate")).alias("plates"),
        )
        .select(
            *CELL,
            "start_us",
            "end_us",
            F.size("plates").cast("long").alias("n_vehicles"),
            "plates",
        )
        .filter("n_vehicles >= 2")
    )


def approaching_vehicles(
    readings: DataFrame, stops: DataFrame, within_cells: int = 50
) -> DataFrame:
    """Find the other plates at most ``within_cells`` behind a stopped vehicle in its lane during each standstill.

    Time and position are bucketed to turn the range join into an equi-join, so a reading joins only the standstills
    that cover its time bucket and lane segment. Most readings match none and are filtered out before the shuffle.
    """
    cell = F.col("stopped_cell").cast("long")
    bucketed_stops = (
        stops.withColumnsRenamed(
            {"car_plate": "stopped_plate", "car_length": "stopped_cell"}
        )
        .withColumn(
            "period_us", explode_periods("start_us", "end_us", _MATCH_PERIOD_US)
        )
        .withColumn(
            "stretch", explode_periods(cell - within_cells, cell - 1, within_cells)
        )
    )
    bucketed_readings = readings.select(
        "car_plate",
        "time_us",
        *CELL,
        floor_to("time_us", _MATCH_PERIOD_US).alias("period_us"),
        floor_to(F.col("car_length").cast("long"), within_cells).alias("stretch"),
    )
    join_keys = ["road_name", "car_lane", "period_us", "stretch"]
    gap = cell - F.col("car_length")
    return (
        prefilter(bucketed_readings, bucketed_stops, join_keys)
        .join(bucketed_stops, join_keys)
        .filter("car_plate <> stopped_plate AND time_us BETWEEN start_us AND end_us")
        .filter(gap.between(1, within_cells))
        .groupBy("stopped_plate", "start_us", "car_plate", "road_name")
        .agg(
            F.min("time_us").alias("first_seen_us"),
            F.min(gap).cast("int").alias("min_gap"),
        )
    )


def hot_spots(stops: DataFrame, within_cells: int = 10) -> DataFrame:
    """Find road segments with two or more standstills, each at most ``within_cells`` from the next.

    Segments are built from each road's distinct cells, then joined back to the standstills on a salted key so that
    a hot cell does not overload one task. Each cell is replicated only for the salts that its standstills use.
    """
    salted = stops.withColumn(
        "salt", F.pmod(F.xxhash64("car_plate", "start_us"), F.lit(_CELL_SALTS))
    )
    cells = salted.groupBy("road_name", "car_length").agg(
        F.collect_set("salt").alias("salts")
    )
    segments = with_session_start(
        cells, ["road_name"], "car_length", "car_length", within_cells, "from_cell"
    )
    return (
        salted.join(
            segments.withColumn("salt", F.explode("salts")),
            ["road_name", "car_length", "salt"],
        )
        .groupBy("road_name", "from_cell")
        .agg(
            F.max("car_length").alias("to_cell"),
            F.count("*").alias("n_standstills"),
            F.count_distinct("car_plate").alias("n_vehicles"),
            F.sum(F.col("end_us") - F.col("start_us")).alias("blocked_us"),
        )
        .filter("n_standstills >= 2")
    )


def cell_sightings(landed: DataFrame) -> DataFrame:
    """Return the distinct non-exit cells reported per plate and second, including every version of a row."""
    second = floor_to("time_us", SECOND_US).alias("second_us")
    return dedupe_rows(
        filter_on_carriageway(drop_null_keys(landed)).select(*CELL, second, "car_plate")
    )


def crash_alerts(sightings: DataFrame) -> DataFrame:
    """Return each cell and second in ``cell_sightings`` that is shared by two or more plates."""
    return (
        sightings.groupBy(*CELL, "second_us")
        .agg(
            F.count("*").alias("n_vehicles"),
            F.sort_array(F.collect_list("car_plate")).alias("plates"),
        )
        .filter("n_vehicles >= 2")
    )
