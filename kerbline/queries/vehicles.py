"""Queries for vehicle movement and driving behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.clock import seconds_to_us
from kerbline.operators import (
    convoys,
    danger,
    estimates,
    motion,
    reports,
    speeding,
    tracks,
    travel,
)
from kerbline.plans.staging import materialize
from kerbline.queries import inputs
from kerbline.rules import WEAVING_RULE, BanRule, DangerRule


def kinematics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute speed, acceleration and the lane flag for each reading."""
    return motion.kinematics(inputs.readings(spark, data_dir))


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each vehicle's position to whole seconds for replay and comparison."""
    return motion.resample_tracks(inputs.readings(spark, data_dir))


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each vehicle's history into single-road trips."""
    return travel.build_trips(inputs.readings(spark, data_dir))


def top_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 vehicles by distinct road count."""
    return travel.top_vehicles(inputs.readings(spark, data_dir))


def approx_top_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 100 most-travelled vehicles without deduplicating re-sent readings."""
    return estimates.top_vehicles(inputs.read_landed(spark, data_dir))


def convoy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of vehicles that repeatedly enter the same roads together."""
    return convoys.convoy_groups(inputs.readings(spark, data_dir))


def split_shared_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split readings from shared plates into one track per vehicle, with corrected speeds."""
    return tracks.split_shared_plates(inputs.readings(spark, data_dir))


def speeding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive speeding readings, used as evidence for fines and bans."""
    return speeding.speeding_episodes(inputs.readings(spark, data_dir))


def top_speeders_per_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five vehicles that most often exceed the speed limit on each road."""
    return speeding.get_top_speeders_per_road(
        motion.build_steps(inputs.readings(spark, data_dir))
    )


def banned_vehicles(
    spark: SparkSession, data_dir: str, rule: BanRule = BanRule()
) -> DataFrame:
    """Find vehicles banned under ``rule`` (default: ten or more speeding episodes in the last ten seconds)."""
    as_of_us = inputs.get_now_us(spark, data_dir)
    kinematics_df = motion.compute_kinematics_since(
        inputs.read_landed(spark, data_dir), as_of_us - seconds_to_us(rule.window_s)
    )
    return speeding.banned_vehicles(kinematics_df, as_of_us, rule)


def ban_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's ban periods over the full history."""
    return speeding.ban_periods(
        kinematics(spark, data_dir), census=inputs.read_landed(spark, data_dir)
    )


def dangerous_driving(
    spark: SparkSession, data_dir: str, rule: DangerRule = DangerRule()
) -> DataFrame:
    """Compute each live vehicle's rolling risk score and danger flag, using the published list's rule by default."""
    as_of_us = inputs.get_now_us(spark, data_dir)
    kinematics_df = motion.compute_kinematics_since(
        inputs.read_landed(spark, data_dir), as_of_us - danger.score_lookback_us(rule)
    )
    return danger.dangerous_driving(materialize(kinematics_df), as_of_us, rule)


def dangerous_vehicles(
    spark: SparkSession, data_dir: str, rule: DangerRule = DangerRule()
) -> DataFrame:
    """Return the live vehicles flagged as dangerous, using the published list's rule by default."""
    dangerous_df = reports.filter_flagged_rows(
        dangerous_driving(spark, data_dir, rule), "list_dangerous_cars"
    )
    return dangerous_df.select(
        "car_plate", "time_us", "road_name", "risk_counter", "risk_i"
    )


def dangerous_vehicles_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dangerous live vehicles, assigning risk points for changing lanes instead of staying in lane."""
    return dangerous_vehicles(spark, data_dir, WEAVING_RULE)


def risk_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk score and danger flag at every reading for point-in-time lookups."""
    return danger.risk_scores(
        kinematics(spark, data_dir), census=inputs.read_landed(spark, data_dir)
    )
