"""Speeding episodes and the resulting bans. An episode is a run of consecutive speeding readings."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.clock import MINUTE_US, SECOND_US, seconds_to_us
from kerbline.functions.traffic import is_over_speed, is_speeding
from kerbline.operators.motion import speed
from kerbline.operators.readings import (
    HOT_PLATE_SERIES,
    TRACK_SERIES,
    with_track_slices,
    split_hot_plates,
)
from kerbline.plans import runs
from kerbline.plans.ranking import get_top_n_per_key
from kerbline.plans.series import (
    trailing_sum,
    with_lookback,
    with_lag_columns,
    with_trailing_sums,
)
from kerbline.plans.staging import materialize
from kerbline.rules import BanRule


def banned_vehicles(
    kinematics: DataFrame, as_of_us: int, rule: BanRule = BanRule()
) -> DataFrame:
    """Return the plates banned at ``as_of_us``, with their episode count in the rule's window as ``count_speeding``."""
    in_window = kinematics.filter(
        F.col("time_us").between(as_of_us - seconds_to_us(rule.window_s), as_of_us)
    )
    flagged = with_track_slices(
        in_window.select("car_plate", "time_us", is_speeding().alias("speeding")),
        SECOND_US,
    )
    return (
        with_lag_columns(flagged, replace(TRACK_SERIES, sparse=True), speeding=1)
        .filter("speeding AND prev_speeding IS NOT TRUE")
        .groupBy("car_plate")
        .agg(F.count("*").alias("count_speeding"))
        .filter(F.col("count_speeding") >= rule.min_episodes)
    )


def _build_contiguous_run_spec(**measures: runs.Measure) -> runs.RunSpec:
    """Build a spec for runs of filtered readings that were consecutive before filtering."""
    return runs.RunSpec(
        measures={
            "follows_us": runs.first("prev_time_us"),
            "start_us": runs.min_measure("time_us"),
            "end_us": runs.max_measure("time_us"),
            **measures,
        },
        joins=lambda previous: F.col("follows_us") == previous("end_us"),
    )


def speeding_episodes(readings: DataFrame) -> DataFrame:
    """Return every speeding episode with the road it started on. Episodes can span roads and reporting gaps."""
    speeding = (
        with_lag_columns(readings, TRACK_SERIES, time_us=1, car_length=1)
        .withColumn("speed", speed())
        .filter(is_speeding())
    )
    episode_spec = _build_contiguous_run_spec(
        road_name=runs.first("road_name"),
        n_readings=runs.size(),
        max_speed=runs.max_measure("speed"),
    )
    return runs.aggregate_runs(speeding, TRACK_SERIES, episode_spec).drop("follows_us")


def get_ban_lookback_us(rule: BanRule) -> int:
    """Return the lookback needed to detect the start of a ban: the windows of the current and previous readings."""
    return 2 * seconds_to_us(rule.window_s)


def _count_episodes_in_slices(
    kinematics: DataFrame, n_rows: int, rule: BanRule
) -> DataFrame:
    lookback_us = get_ban_lookback_us(rule)
    window = TRACK_SERIES.window("slice_us")
    # A window's count includes the episodes that ended in it, plus any episode still in progress.
    n_ended = trailing_sum(
        F.col("ends").cast("int"), window, seconds_to_us(rule.window_s), 1
    )
    return (
        with_lookback(
            kinematics,
            TRACK_SERIES,
            n_rows,
            max(MINUTE_US, lookback_us),
            lookback_us,
            "slice_us",
        )
        .withColumn(
            "ends", is_speeding() & ~F.lead(is_speeding(), 1, False).over(window)
        )
        .withColumn("episodes", n_ended + is_speeding().cast("int"))
        .withColumns(
            {
                f"prev_{name}": F.lag(name).over(window)
                for name in ("time_us", "episodes")
            }
        )
        .filter("time_us >= slice_us")
    )


def _count_episodes_for_hot_plates(kinematics: DataFrame, rule: BanRule) -> DataFrame:
    """Count episodes per trailing window for hot plates, where one window's readings would overload a task."""
    flagged = kinematics.select(
        "car_plate", "time_us", "road_name", "speed", is_speeding().alias("speeding")
    )
    lagged = materialize(
        with_lag_columns(flagged, HOT_PLATE_SERIES, time_us=1, speeding=1)
    )
    end_flag = F.expr("int(prev_speeding IS TRUE AND NOT speeding)")
    counts = with_trailing_sums(
        lagged,
        HOT_PLATE_SERIES,
        seconds_to_us(rule.window_s),
        1,
        dated="prev_time_us",
        ended=end_flag,
    )
    return with_lag_columns(
        counts.withColumn("episodes", F.expr("ended + int(speeding)")),
        HOT_PLATE_SERIES,
        episodes=1,
    )


def _find_banned_readings(
    kinematics: DataFrame, rule: BanRule, census: DataFrame | None = None
) -> DataFrame:
    """Return the readings at which a plate is banned, with ``episodes`` and ``prev_episodes``."""
    if rule.min_episodes < 2:
        raise ValueError(
            "replaying bans needs min_episodes of 2 or more; for single episodes use speeding_episodes"
        )
    regular_readings, hot_readings, n_rows = split_hot_plates(kinematics, census)
    counts = with_track_slices(
        _count_episodes_in_slices(regular_readings, n_rows, rule), MINUTE_US
    )
    if hot_readings is not None:
        hot_counts = with_track_slices(
            _count_episodes_for_hot_plates(hot_readings, rule), SECOND_US
        )
        counts = counts.unionByName(hot_counts, allowMissingColumns=True)
    return counts.filter(F.col("episodes") >= rule.min_episodes)


def ban_periods(
    kinematics: DataFrame, rule: BanRule = BanRule(), census: DataFrame | None = None
) -> DataFrame:
    """Evaluate the ban rule at every reading and return each ban's start, end and peak episode count.

    For ``census``, see ``split_hot_plates``.
    """
    period_spec = _build_contiguous_run_spec(peak_episodes=runs.max_measure("episodes"))
    return runs.aggregate_runs(
        _find_banned_readings(kinematics, rule, census), TRACK_SERIES, period_spec
    ).drop("follows_us")


def find_ban_alerts(kinematics: DataFrame, rule: BanRule = BanRule()) -> DataFrame:
    """Return the readings at which a ban starts. ``kinematics`` is scanned more than once."""
    ban_starts = _find_banned_readings(kinematics, rule).filter(
        F.col("prev_episodes") < rule.min_episodes
    )
    return ban_starts.select("car_plate", "time_us", "road_name", "speed")


def get_top_speeders_per_road(steps: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` plates with the most steps above the speed limit on each road; ties go to the lower plate."""
    speeders = (
        steps.filter(is_over_speed())
        .groupBy("road_name", "car_plate")
        .agg(F.count("*").alias("n_speeding"), F.max(F.abs("speed")).alias("max_speed"))
    )
    ranked = get_top_n_per_key(
        speeders, ["road_name"], [F.desc("n_speeding"), "car_plate"], n
    )
    return ranked.select("road_name", "place", "car_plate", "n_speeding", "max_speed")
