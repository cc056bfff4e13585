"""Compute the rolling risk score used to flag dangerous driving.

A reading's window frame covers the same plate's readings from ``frame_s`` to ``settle_s`` earlier. The reading
scores one point (``risk_counter``) each for unsafe speed, unsafe acceleration, and a lane flag set both on the
reading and somewhere in its frame. ``risk_i`` is the sum of the points in the frame, or null if the frame is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from kerbline.functions.clock import floor_to, seconds_to_us
from kerbline.functions.traffic import null_as_false
from kerbline.operators.live import is_live
from kerbline.operators.readings import HOT_PLATE_SERIES, TRACK_SERIES, split_hot_plates
from kerbline.plans.joins import join_dimension
from kerbline.plans.series import (
    trailing_sum,
    with_lookback,
    with_lag_columns,
    with_trailing_sums,
)
from kerbline.plans.staging import materialize, staged
from kerbline.rules import LIVE_WINDOW_S, DangerRule
from kerbline.schemas import KINEMATICS


def _flag_to_int(condition: Column) -> Column:
    return null_as_false(condition).cast("int")


def _lane_flag(rule: DangerRule) -> Column:
    """Return the lane flag used for scoring. Note that ``lane_change`` is true when the lane is unchanged."""
    return ~F.col("lane_change") if rule.real_lane_changes else F.col("lane_change")


def _with_risk_counter(kinematics: DataFrame, rule: DangerRule) -> DataFrame:
    points = _flag_to_int(F.col("speed") > rule.safe_speed) + _flag_to_int(
        F.col("acceleration") > rule.safe_acceleration
    )
    return kinematics.withColumn("risk_counter", points)


def _is_dangerous(rule: DangerRule) -> Column:
    return null_as_false(F.col("risk_i") >= rule.threshold)


def score_lookback_us(rule: DangerRule, live_s: float = LIVE_WINDOW_S) -> int:
    """Return the lookback needed for a live score: the latest reading's frame plus the frames of the rows in it."""
    return min(seconds_to_us(rule.lookback_s), seconds_to_us(live_s + 2 * rule.frame_s))


def dangerous_driving(
    kinematics: DataFrame,
    as_of_us: int,
    rule: DangerRule = DangerRule(),
    live_s: float = LIVE_WINDOW_S,
) -> DataFrame:
    """Return the latest kinematics row of every live vehicle, with its score and ``dangerous_driving`` flag.

    A single score per vehicle needs only aggregations, which a hot plate cannot skew. Time is split into
    frame-sized buckets, so a frame contains a lane flag only if it contains a bucket's first or last flag.
    ``kinematics`` is scanned more than once, so it should be stored or staged.
    """
    frame_us = seconds_to_us(rule.frame_s)
    settle_us = seconds_to_us(rule.settle_s)
    time = F.col("time_us")
    latest = F.col("latest_us")

    def is_in_frame(event_time: Column, reference_time: Column) -> Column:
        return event_time.between(reference_time - frame_us, reference_time - settle_us)

    recent = kinematics.filter(
        time.between(as_of_us - score_lookback_us(rule, live_s) + 1, as_of_us)
    )
    flag_time = F.when(_lane_flag(rule), time)
    vehicles = (
        recent.groupBy("car_plate", floor_to(time, frame_us - settle_us + 1))
        .agg(
            F.array(F.min(flag_time), F.max(flag_time)).alias("flags_us"),
            F.max(time).alias("latest_us"),
        )
        .groupBy("car_plate")
        .agg(
            F.flatten(F.collect_list("flags_us")).alias("flags_us"),
            F.max(latest).alias("latest_us"),
        )
    )
    lane_point = _flag_to_int(
        _lane_flag(rule)
        & F.exists("flags_us", lambda flag_us: is_in_frame(flag_us, time))
    )
    return (
        join_dimension(_with_risk_counter(recent, rule), vehicles, ["car_plate"])
        .filter(is_live(as_of_us, live_s, "latest_us") & (time >= latest - frame_us))
        .withColumn("risk_counter", F.col("risk_counter") + lane_point)
        .groupBy("car_plate")
        .agg(
            F.max_by(F.struct(*KINEMATICS.names, "risk_counter"), time).alias(
                "reading"
            ),
            F.sum(F.when(is_in_frame(time, latest), F.col("risk_counter"))).alias(
                "risk_i"
            ),
        )
        .select("reading.*", "risk_i", _is_dangerous(rule).alias("dangerous_driving"))
    )


def _score_slices(
    kinematics: DataFrame, n_rows: int, rule: DangerRule, lookback_us: int
) -> DataFrame:
    """Score each time slice of a track. The slice length equals the lookback, so every row is shuffled twice."""

    def sum_over_frame(value: Column) -> Column:
        return trailing_sum(
            value,
            TRACK_SERIES.window("slice_us"),
            seconds_to_us(rule.frame_s),
            seconds_to_us(rule.settle_s),
        )

    lane_point = _flag_to_int(
        _lane_flag(rule) & (sum_over_frame(_flag_to_int(_lane_flag(rule))) > 0)
    )
    return (
        with_lookback(
            _with_risk_counter(kinematics, rule),
            TRACK_SERIES,
            n_rows,
            lookback_us,
            lookback_us,
            "slice_us",
        )
        .withColumns(
            {
                "risk_counter": F.col("risk_counter") + lane_point,
                "frame_size": sum_over_frame(F.lit(1)),
            }
        )
        .withColumn(
            "risk_i",
            F.when(F.col("frame_size") > 0, sum_over_frame(F.col("risk_counter"))),
        )
        .withColumn("dangerous_driving", _is_dangerous(rule))
    )


def _score_skewed_plates(kinematics: DataFrame, rule: DangerRule) -> DataFrame:
    """Score hot plates, whose frames contain too many readings for a single task."""
    frame_bounds = seconds_to_us(rule.frame_s), seconds_to_us(rule.settle_s)
    projected = _with_risk_counter(kinematics, rule).select(
        "car_plate", "time_us", "road_name", "lane_change", "risk_counter"
    )
    observation = Observation()
    with staged(
        projected.observe(observation, F.count("*").alias("n_rows"))
    ) as staged_df:
        n_rows = observation.get["n_rows"]
        flag = _flag_to_int(_lane_flag(rule))
        frame_sums = with_trailing_sums(
            staged_df,
            HOT_PLATE_SERIES,
            *frame_bounds,
            n_rows=n_rows,
            n_flags=flag,
            frame_size=F.lit(1),
        )
        lane_point = _flag_to_int(_lane_flag(rule) & (F.col("n_flags") > 0))
        with_points = materialize(
            frame_sums.withColumn("risk_counter", F.col("risk_counter") + lane_point)
        )
    return (
        with_trailing_sums(
            with_points,
            HOT_PLATE_SERIES,
            *frame_bounds,
            n_rows=n_rows,
            points=F.col("risk_counter"),
        )
        .withColumn("risk_i", F.when(F.col("frame_size") > 0, F.col("points")))
        .withColumn("dangerous_driving", _is_dangerous(rule))
    )


def risk_scores(
    kinematics: DataFrame,
    rule: DangerRule = DangerRule(),
    census: DataFrame | None = None,
) -> DataFrame:
    """Compute the score and danger flag for every reading. See ``split_hot_plates`` for ``census``."""
    columns = ["car_plate", "time_us", "risk_counter", "risk_i", "dangerous_driving"]
    regular_df, hot_df, n_rows = split_hot_plates(kinematics, census)
    scores = (
        _score_slices(regular_df, n_rows, rule, 2 * seconds_to_us(rule.frame_s))
        .filter("time_us >= slice_us")
        .select(columns)
    )
    return (
        scores
        if hot_df is None
        else scores.union(_score_skewed_plates(hot_df, rule).select(columns))
    )


def alert_lookback_us(rule: DangerRule) -> int:
    """Return the lookback needed for an alert, which also depends on the previous reading's score."""
    return 3 * seconds_to_us(rule.frame_s)


def danger_alerts(kinematics: DataFrame, rule: DangerRule = DangerRule()) -> DataFrame:
    """Return the readings at which a plate's driving becomes dangerous. ``kinematics`` is scanned more than once."""
    regular_df, hot_df, n_rows = split_hot_plates(kinematics)
    scores = (
        _score_slices(regular_df, n_rows, rule, alert_lookback_us(rule))
        .withColumn(
            "prev_dangerous_driving",
            F.lag("dangerous_driving").over(TRACK_SERIES.window("slice_us")),
        )
        .filter("time_us >= slice_us")
    )
    if hot_df is not None:
        hot_scores = with_lag_columns(
            _score_skewed_plates(hot_df, rule), HOT_PLATE_SERIES, dangerous_driving=1
        )
        scores = scores.unionByName(hot_scores, allowMissingColumns=True)
    alerts = scores.filter("dangerous_driving AND prev_dangerous_driving IS NOT TRUE")
    return alerts.select("car_plate", "time_us", "road_name", "risk_i")
