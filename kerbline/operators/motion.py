"""Compute speed, acceleration and lane behaviour from consecutive readings of each plate."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.clock import (
    SECOND_US,
    seconds_to_us,
    seconds_between,
    explode_ticks,
)
from kerbline.functions.traffic import null_as_false
from kerbline.operators.readings import (
    TRACK_SERIES,
    get_readings_since,
    with_track_slices,
)
from kerbline.plans.series import get_lag_column_name, with_lag_columns
from kerbline.rules import LIVE_WINDOW_S, SMOOTHING_S
from kerbline.schemas import KINEMATICS

# Number of lags that ``with_motion`` needs for each column.
MOTION_LAG_DEPTHS = {"time_us": 1, "car_length": 2, "car_lane": 1}

# Maximum plausible speed (cells per second) and maximum error of a valid position (cells).
TOP_SPEED = 70
JITTER_CELLS = 2
# Use shorter slices than for a full history so that a few minutes of data still spread across the cluster.
_RECENT_SLICE_US = 10 * SECOND_US

LaneRule = Literal["same", "changed"]


def lagged_column(column: str, back: int) -> Column:
    """Return ``column`` lagged by ``back`` readings, using the column names from ``with_lag_columns``."""
    return F.col(get_lag_column_name(column, back) if back else column)


def cells_moved(back: int = 0) -> Column:
    """Return the signed distance from the reading at lag ``back + 1`` to the reading at lag ``back``."""
    return lagged_column("car_length", back).cast("long") - lagged_column(
        "car_length", back + 1
    )


def elapsed_s(back: int = 0) -> Column:
    return seconds_between(
        lagged_column("time_us", back + 1), lagged_column("time_us", back)
    )


def speed(back: int = 0, eps: float = SMOOTHING_S) -> Column:
    return F.try_divide(cells_moved(back), elapsed_s(back) + eps)


def stays_on_road(back: int = 0) -> Column:
    """Check whether a reading is on the same road as the previous one and less than ``LIVE_WINDOW_S`` after it."""
    same_road = lagged_column("road_name", back) == lagged_column("road_name", back + 1)
    return null_as_false(
        same_road
        & (
            lagged_column("time_us", back) - lagged_column("time_us", back + 1)
            < seconds_to_us(LIVE_WINDOW_S)
        )
    )


def _is_plausible_move(back: int) -> Column:
    return cells_moved(back).between(
        -JITTER_CELLS, elapsed_s(back) * TOP_SPEED + JITTER_CELLS
    )


def is_valid_move(back: int = 0) -> Column:
    """Check whether a move is non-null and physically plausible."""
    return null_as_false(_is_plausible_move(back))


def is_position_jump(back: int = 0) -> Column:
    """Check whether a move is non-null and backwards or too fast, implying a faulty or another vehicle's position."""
    return null_as_false(~_is_plausible_move(back))


def with_motion(df: DataFrame, eps: float = SMOOTHING_S) -> DataFrame:
    """Add ``speed``, ``acceleration`` and ``lane_change``. Requires the lag columns in ``MOTION_LAG_DEPTHS``."""
    interval_s = elapsed_s() + eps
    return df.withColumns(
        {
            "speed": speed(eps=eps),
            "acceleration": F.try_divide(
                cells_moved() - cells_moved(1), interval_s * interval_s
            ),
            "lane_change": F.col("car_lane") == F.col("prev_car_lane"),
        }
    )


def kinematics(
    readings: DataFrame, eps: float = SMOOTHING_S, lane_rule: LaneRule = "same"
) -> DataFrame:
    """Compute the signed speed, acceleration and lane flag of every reading for downstream analyses.

    Speed and acceleration are finite differences of position over the latest interval plus ``eps``. They are
    computed across road changes and gaps of any length, so entering a new road produces a negative speed;
    ``build_steps`` excludes such pairs. A value is null if any of its operands is null.

    ``lane_change`` is true when the lane is *unchanged*, which is how the published lists define it.
    ``lane_rule="changed"`` makes it true for actual lane changes instead.
    """
    if lane_rule not in ("same", "changed"):
        raise ValueError(f"lane_rule must be 'same' or 'changed', not {lane_rule!r}")
    lagged = with_lag_columns(readings, TRACK_SERIES, **MOTION_LAG_DEPTHS)
    motion = with_motion(lagged, eps).select(*KINEMATICS.names)
    return (
        motion.withColumn("lane_change", ~F.col("lane_change"))
        if lane_rule == "changed"
        else motion
    )


def compute_kinematics_since(raw_df: DataFrame, since_us: int) -> DataFrame:
    """Compute ``kinematics`` from ``since_us`` onwards from raw rows, without shuffling the rest of the history."""
    readings = with_track_slices(get_readings_since(raw_df, since_us), _RECENT_SLICE_US)
    return kinematics(readings).filter(F.col("time_us") >= since_us)


def build_steps(readings: DataFrame) -> DataFrame:
    """Pair consecutive readings that have positions, share a road and are less than ``LIVE_WINDOW_S`` apart.

    Each step has the later reading's columns, its ``speed``, and the earlier reading's ``prev_`` columns.
    """
    lagged = with_lag_columns(
        readings, TRACK_SERIES, time_us=1, road_name=1, car_lane=1, car_length=1
    )
    return lagged.filter(stays_on_road() & cells_moved().isNotNull()).withColumn(
        "speed", speed()
    )


def resample_tracks(readings: DataFrame, interval_us: int = SECOND_US) -> DataFrame:
    """Interpolate positions onto a common time grid, omitting ticks that fall outside every step."""
    start = F.col("prev_time_us")
    end = F.col("time_us")
    fraction = (F.col("tick_us") - start) / (end - start)
    return (
        build_steps(readings)
        .withColumn("tick_us", explode_ticks(start + 1, end, interval_us))
        .select(
            "car_plate",
            "tick_us",
            "road_name",
            "car_lane",
            (F.col("prev_car_length") + cells_moved() * fraction).alias(
                "position_cells"
            ),
        )
    )
