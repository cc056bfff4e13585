"""Per-road statistics. Inputs named ``kinematics``, ``steps`` and ``trips`` come from the corresponding operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.clock import (
    HOUR_US,
    MINUTE_US,
    floor_to,
    seconds_to_us,
    explode_periods,
    seconds_between,
)
from kerbline.functions.traffic import is_over_speed, is_stopped
from kerbline.plans.joins import join_dimension
from kerbline.plans.medians import aggregate_with_median

# A fitted slope below this is floating-point noise.
_SLOPE_EPSILON = 1e-9


def _count_distinct_vehicles() -> Column:
    return F.count_distinct("car_plate").alias("n_vehicles")


def road_stats(kinematics: DataFrame) -> DataFrame:
    """Compute each road's mean absolute speed, stopped readings (``n_accidents``) and traversal time at that speed."""
    mean_speed = F.avg(F.abs("speed"))
    return kinematics.groupBy("road_name").agg(
        mean_speed.alias("mean_speed"),
        F.count_if(is_stopped()).alias("n_accidents"),
        F.try_divide(F.avg("road_length"), mean_speed).alias("avg_traversal_time"),
    )


def road_totals(kinematics: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Compute the additive aggregates behind ``road_stats``, grouped by road and any ``extra_keys``.

    The integer parts of the speeds are summed separately and exactly, so an outlier can be retracted without drift.
    """
    speed = F.abs("speed")
    return kinematics.groupBy("road_name", *extra_keys).agg(
        F.count("*").alias("n_readings"),
        F.count("speed").alias("n_speeds"),
        F.sum(F.floor(speed)).alias("whole_speed_sum"),
        F.sum(speed - F.floor(speed)).alias("fraction_speed_sum"),
        F.count_if(is_stopped()).alias("n_accidents"),
        F.count("road_length").alias("n_lengths"),
        F.sum("road_length").alias("length_sum"),
    )


def compute_road_stats_from_totals(totals: DataFrame) -> DataFrame:
    """Derive the ``road_stats`` columns, plus ``n_readings``, from the output of ``road_totals``."""
    speed_sum = F.expr(
        "IF(sum(n_accidents) = sum(n_speeds), 0, sum(whole_speed_sum) + sum(fraction_speed_sum))"
    )
    mean_speed = F.try_divide(speed_sum, F.sum("n_speeds"))
    return totals.groupBy("road_name").agg(
        F.sum("n_readings").alias("n_readings"),
        mean_speed.alias("mean_speed"),
        F.sum("n_accidents").alias("n_accidents"),
        F.try_divide(
            F.try_divide(F.sum("length_sum"), F.sum("n_lengths")), mean_speed
        ).alias("avg_traversal_time"),
    )


def compute_crossing_times(trips: DataFrame, roads: DataFrame) -> DataFrame:
    """Compute the mean and median duration of each road's complete trips, and the crossing time at the speed limit."""
    duration = F.when(F.col("complete"), seconds_between("start_us", "end_us"))
    duration_stats = aggregate_with_median(
        trips.select(
            "car_plate", "start_us", "road_name", duration.alias("duration_s")
        ),
        ["road_name"],
        F.col("duration_s"),
        "median_s",
        F.count("*").alias("n_trips"),
        F.count("duration_s").alias("n_complete"),
        F.avg("duration_s").alias("mean_s"),
    )
    time_at_limit = roads.filter("speed_limit > 0").selectExpr(
        "road_name", "length / speed_limit AS at_limit_s"
    )
    return duration_stats.join(time_at_limit, "road_name", "left")


def compute_segment_speeds(steps: DataFrame, segment_cells: int = 50) -> DataFrame:
    """Compute traffic counts and the exact median speed for each road segment of ``segment_cells`` cells."""
    segment = F.floor(F.col("car_length") / segment_cells).cast("int")
    return aggregate_with_median(
        steps.select(
            "road_name", segment.alias("segment"), "car_plate", "time_us", "speed"
        ),
        ["road_name", "segment"],
        F.abs("speed"),
        "median_speed",
        F.count("*").alias("n_steps"),
        _count_distinct_vehicles(),
        F.count_if(is_stopped()).alias("n_stopped"),
    )


def compute_hourly_direction_stats(steps: DataFrame, roads: DataFrame) -> DataFrame:
    """Aggregate traffic by road, direction and UTC hour. Lanes missing from ``roads`` get direction 'unknown'."""
    hour = floor_to("time_us", HOUR_US).alias("hour_us")
    per_vehicle = steps.groupBy("road_name", "car_lane", hour, "car_plate").agg(
        F.count("*").alias("n_steps"),
        F.sum(F.abs("speed")).alias("speed_sum"),
        F.count_if(is_stopped()).alias("n_stopped"),
        F.count_if(is_over_speed()).alias("n_over_speed"),
    )
    lane = F.col("car_lane")
    forward_lanes = F.col("lanes_f").cast("long")
    direction = (
        F.when((lane >= 0) & (lane < forward_lanes), "forward")
        .when(
            (lane >= forward_lanes) & (lane < forward_lanes + F.col("lanes_b")),
            "backward",
        )
        .otherwise("unknown")
    )
    return (
        join_dimension(
            per_vehicle,
            roads.select("road_name", "lanes_f", "lanes_b"),
            ["road_name"],
            costly=True,
        )
        .groupBy("road_name", direction.alias("direction"), "hour_us")
        .agg(
            _count_distinct_vehicles(),
            (F.sum("speed_sum") / F.sum("n_steps")).alias("mean_speed"),
            F.sum("n_stopped").alias("n_stopped"),
            F.sum("n_over_speed").alias("n_over_speed"),
        )
    )


def compute_lane_change_flows(steps: DataFrame) -> DataFrame:
    """Count the steps between each pair of lanes on a road, with their ``share`` of all steps from the source lane."""
    return (
        steps.selectExpr(
            "road_name",
            "prev_car_lane AS from_lane",
            "car_lane AS to_lane",
            "car_plate",
        )
        .dropna(subset=["from_lane", "to_lane"])
        .groupBy("road_name", "from_lane", "to_lane")
        .agg(F.count("*").alias("n_steps"), _count_distinct_vehicles())
        .withColumn(
            "share",
            F.col("n_steps")
            / F.sum("n_steps").over(Window.partitionBy("road_name", "from_lane")),
        )
    )


def fit_speed_density(steps: DataFrame) -> DataFrame:
    """Fit a least-squares regression of per-minute median speed on vehicle count for each road.

    The slope and intercept are null for a road whose vehicle count is constant.
    """
    per_minute = aggregate_with_median(
        steps.select(
            "road_name",
            floor_to("time_us", MINUTE_US).alias("minute_us"),
            "car_plate",
            "time_us",
            "speed",
        ),
        ["road_name", "minute_us"],
        F.abs("speed"),
        "median_speed",
        _count_distinct_vehicles(),
    )
    has_variance = F.min("n_vehicles") < F.max("n_vehicles")
    slope = F.regr_slope("median_speed", "n_vehicles")
    return per_minute.groupBy("road_name").agg(
        F.count("*").alias("n_points"),
        F.when(
            has_variance, F.when(F.abs(slope) < _SLOPE_EPSILON, 0.0).otherwise(slope)
        ).alias("slope"),
        F.when(has_variance, F.regr_intercept("median_speed", "n_vehicles")).alias(
            "intercept"
        ),
    )


def get_distinct_plates_per_window(
    landed: DataFrame, window_s: float = 60, slide_s: float = 10
) -> DataFrame:
    """Return the distinct (road, sliding window, plate) combinations across all row versions in ``landed``.

    Rows are deduplicated per slide interval before being exploded into the windows that contain them.
    """
    window_us = seconds_to_us(window_s)
    slide_us = seconds_to_us(slide_s)
    if window_us % slide_us:
        raise ValueError("window_s must be a multiple of slide_s")
    slide = floor_to("time_us", slide_us).alias("slide_us")
    plates_per_slide = (
        landed.select("road_name", slide, "car_plate").dropna().distinct()
    )
    window_starts = explode_periods(
        F.col("slide_us") - window_us + slide_us, "slide_us", slide_us
    )
    return plates_per_slide.select(
        "road_name", window_starts.alias("window_start_us"), "car_plate"
    ).distinct()


def with_vehicles_per_lane(traffic: DataFrame, roads: DataFrame) -> DataFrame:
    """Add ``per_lane``, ``n_vehicles`` divided by the lane count; null if the road is unknown or has no lanes."""
    lane_counts = roads.selectExpr(
        "road_name", "bigint(lanes_f) + lanes_b AS lanes"
    ).filter("lanes > 0")
    per_lane = (F.col("n_vehicles") / F.col("lanes")).alias("per_lane")
    return join_dimension(traffic, lane_counts, ["road_name"]).select(
        *traffic.columns, per_lane
    )
