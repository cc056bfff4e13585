"""Queries for per-road statistics, incidents and road network analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators import (
    backtest,
    estimates,
    incidents,
    motion,
    network,
    roads,
    travel,
)
from kerbline.plans.staging import kept_in_place, materialize, run_concurrently
from kerbline.queries import inputs


def _load_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return motion.build_steps(inputs.readings(spark, data_dir))


def _load_standstills(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.standstills(inputs.readings(spark, data_dir))


def _load_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return travel.find_transfers(inputs.readings(spark, data_dir))


def road_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean speed, stopped-reading count and estimated crossing time per road."""
    return roads.road_stats(motion.kinematics(inputs.readings(spark, data_dir)))


def measured_crossing_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each road's measured entry-to-exit time with its crossing time at the speed limit."""
    trips = travel.build_trips(inputs.readings(spark, data_dir))
    return roads.compute_crossing_times(trips, inputs.roads(spark, data_dir))


def segment_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median speed per 50-cell road segment to identify bottlenecks."""
    return roads.compute_segment_speeds(_load_steps(spark, data_dir))


def hourly_direction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by road, direction and hour, excluding spurious speeds caused by road changes."""
    return roads.compute_hourly_direction_stats(
        _load_steps(spark, data_dir), inputs.roads(spark, data_dir)
    )


def lane_change_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lane-to-lane flows per road, including traffic that stays in its lane."""
    return roads.compute_lane_change_flows(_load_steps(spark, data_dir))


def speed_density_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the relationship between speed and traffic density for each road."""
    return roads.fit_speed_density(_load_steps(spark, data_dir))


def approx_vehicle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct vehicle counts by road and hour, with subtotals and a grand total."""
    return estimates.vehicle_counts(inputs.read_landed(spark, data_dir))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate speed percentiles per road, for use in setting speed limits."""
    return estimates.speed_quantiles(_load_steps(spark, data_dir))


def standstills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stop of at least ten seconds, flagged if it exceeded the road's clearance time."""
    return incidents.with_overdue(
        _load_standstills(spark, data_dir), inputs.roads(spark, data_dir)
    )


def crash_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all historical crashes, defined as vehicles stopped in the same cell at the same time."""
    return incidents.crash_events(_load_standstills(spark, data_dir))


def vehicles_approaching_standstills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles that approached a stopped vehicle from behind in the same lane."""
    readings = inputs.readings(spark, data_dir)
    return incidents.approaching_vehicles(
        readings, materialize(incidents.standstills(readings))
    )


def collision_warning_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report true-positive warnings, correctly predicted crashes and lead time per road and collision rule."""
    readings = inputs.readings(spark, data_dir)
    with kept_in_place(readings.drop("seq", "received_at", "speed_limit")) as tracks:
        warnings, crashes = run_concurrently(
            spark,
            lambda: materialize(backtest.collision_warnings(tracks)),
            lambda: materialize(incidents.crash_events(incidents.standstills(tracks))),
        )
    return backtest.backtest(warnings, crashes)


def standstill_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find road segments where standstills cluster."""
    return incidents.hot_spots(_load_standstills(spark, data_dir))


def road_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate road-to-road transfers, with each destination's share of outgoing traffic."""
    return travel.road_transfers(inputs.readings(spark, data_dir))


def origin_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate journey counts and durations by origin and destination road."""
    return travel.aggregate_origin_destination(inputs.readings(spark, data_dir))


def road_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each road by how much of the network's traffic flows onto it."""
    return network.compute_road_rank(_load_transfers(spark, data_dir))


def road_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group roads into connected components of the transfer graph."""
    return network.find_road_networks(
        _load_transfers(spark, data_dir), inputs.roads(spark, data_dir)
    )


def fastest_routes(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Find the shortest time at the speed limit from ``source`` (default: the busiest road) to each reachable road."""
    return network.fastest_routes(
        _load_transfers(spark, data_dir), inputs.roads(spark, data_dir), source
    )
