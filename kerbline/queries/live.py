"""Queries over current and point-in-time snapshots of live traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.clock import seconds_to_us
from kerbline.functions.traffic import is_over_speed
from kerbline.operators import live, motion, replay
from kerbline.operators.readings import dedupe_readings
from kerbline.queries import inputs
from kerbline.schemas import READING


def _load_live_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = inputs.read_landed(spark, data_dir)
    return live.live_snapshot(landed, inputs.get_now_us(spark, data_dir))


def _load_live_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshot without kinematics, so the scan can skip all but the last minute."""
    landed = inputs.read_landed(spark, data_dir)
    return live.current_vehicles(
        dedupe_readings(landed), inputs.get_now_us(spark, data_dir)
    )


def _load_snapshot_with_collision_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.with_collision_risk(_load_live_snapshot(spark, data_dir))


def current_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest position and kinematics of every vehicle that reported in the last minute."""
    return _load_live_snapshot(spark, data_dir)


def n_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the roads with at least one live vehicle."""
    return live.live_counts(_load_live_positions(spark, data_dir), ["n_roads"])


def n_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the live vehicles."""
    return live.live_counts(_load_live_positions(spark, data_dir), ["n_cars"])


def n_over_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the live vehicles above the speed limit."""
    return live.live_counts(_load_live_snapshot(spark, data_dir), ["n_over_speed"])


def n_collisions_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the live vehicles at risk of collision."""
    return live.live_counts(
        _load_snapshot_with_collision_risk(spark, data_dir), ["n_collisions_risk"]
    )


def freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the freshness timestamp of the results: the time of the latest live reading."""
    return live.live_counts(_load_live_positions(spark, data_dir), ["stamp_us"])


def overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four live counts and their timestamp from one snapshot, without publishing them."""
    return live.overview(_load_snapshot_with_collision_risk(spark, data_dir))


def over_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live vehicles above the speed limit, each with its collision risk flag."""
    return live.over_speed(_load_snapshot_with_collision_risk(spark, data_dir))


def collision_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live vehicles at risk of being rear-ended, using the published list's rule."""
    return live.collision_risk(_load_snapshot_with_collision_risk(spark, data_dir))


def collision_risk_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live vehicles whose follower would reach them within two seconds, along with that follower."""
    return live.close_followers(_load_live_snapshot(spark, data_dir))


def colocated_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells occupied by two or more live vehicles."""
    return live.colocated_vehicles(_load_live_positions(spark, data_dir))


def live_road_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live, speeding and stopped vehicle counts and density per road, including empty and unlisted roads."""
    return live.road_board(
        _load_live_snapshot(spark, data_dir), inputs.roads(spark, data_dir)
    )


def snapshot_as_of(
    spark: SparkSession, data_dir: str, as_of_us: int | None = None, ago_s: float = 75
) -> DataFrame:
    """Return the live vehicles as of ``as_of_us``, which defaults to ``ago_s`` seconds before the latest reading."""
    landed = inputs.read_landed(spark, data_dir)
    if as_of_us is None:
        as_of_us = inputs.get_now_us(spark, data_dir) - seconds_to_us(ago_s)
    return live.live_snapshot(landed, as_of_us).select(
        *READING.names,
        "speed",
        is_over_speed().alias("over_speed"),
        F.lit(as_of_us).cast("long").alias("as_of_us"),
    )


def overview_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the four live counts at ten-second intervals over the full history."""
    until_us = inputs.get_now_us(spark, data_dir)
    return replay.overview_backfill(
        motion.kinematics(inputs.readings(spark, data_dir)), until_us
    )


def tailgating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find violations of the two-second rule over the full history, with the follower, leader and duration."""
    return replay.tailgating_history(inputs.readings(spark, data_dir))
