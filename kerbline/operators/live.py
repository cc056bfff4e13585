"""Live traffic state: current vehicles, speeding and collision risk.

``snapshot`` has one row per live vehicle. In functions that take ``moment``, it can hold multiple snapshots,
keyed by the ``moment`` columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.clock import seconds_to_us
from kerbline.functions.traffic import (
    is_at_exit,
    null_as_false,
    is_over_speed,
    is_stopped,
)
from kerbline.operators.motion import MOTION_LAG_DEPTHS, with_motion
from kerbline.operators.readings import get_latest_readings_since
from kerbline.plans.ranking import get_latest_per_key
from kerbline.plans.series import SeriesSpec, get_lag_column_name, with_lag_columns
from kerbline.plans.skew import repartition_by_row_count, hot_key_test
from kerbline.rules import LIVE_WINDOW_S, TWO_SECOND_RULE, CollisionRule
from kerbline.schemas import CELL, COUNTS, KINEMATICS, LISTS

_FOLLOWER_COLUMNS = {
    "car_plate": "follower_plate",
    "car_length": "follower_cell",
    "speed": "follower_speed",
}


def is_live(
    as_of_us: int, live_s: float = LIVE_WINDOW_S, time_col: str = "time_us"
) -> Column:
    return (F.col(time_col) > as_of_us - seconds_to_us(live_s)) & (
        F.col(time_col) <= as_of_us
    )


def current_vehicles(
    readings: DataFrame, as_of_us: int, live_s: float = LIVE_WINDOW_S
) -> DataFrame:
    """Return the latest reading or kinematics row for each plate seen in the ``live_s`` up to ``as_of_us``."""
    return get_latest_per_key(
        readings.filter(is_live(as_of_us, live_s)), ["car_plate"], "time_us"
    )


def live_snapshot(
    landed: DataFrame, as_of_us: int, live_s: float = LIVE_WINDOW_S
) -> DataFrame:
    """Compute ``current_vehicles`` of the kinematics directly from each plate's last three landed readings."""
    last_three = get_latest_readings_since(
        landed.filter(F.col("time_us") <= as_of_us), as_of_us - seconds_to_us(live_s), 3
    )
    newest_first = Window.partitionBy("car_plate").orderBy(F.desc("time_us"))
    lag_columns = {
        get_lag_column_name(column, offset): F.lead(column, offset).over(newest_first)
        for column, depth in MOTION_LAG_DEPTHS.items()
        for offset in range(1, depth + 1)
    }
    latest = last_three.withColumns(lag_columns).filter("place = 1")
    return with_motion(latest.filter(is_live(as_of_us, live_s))).select(
        *KINEMATICS.names
    )


def with_follower(
    snapshot: DataFrame, moment: Sequence[str] = (), census: DataFrame | None = None
) -> DataFrame:
    """Add ``follower_plate``, ``follower_cell`` and ``follower_speed`` of the next vehicle behind in the lane.

    Ties within a cell are broken by plate. Vehicles with a null speed are partitioned separately, so they never
    mask another follower. Lanes are range-partitioned on their sort order, which splits a hot cell however its
    plates are distributed but costs three shuffles. If ``census``, a cheap-to-scan DataFrame with roughly the same
    rows, is given, only skewed lanes are range-partitioned and the rest need a single shuffle.
    """
    lane_keys = (*moment, "road_name", "car_lane")
    lane_series = SeriesSpec(
        (*lane_keys, "_has_speed"), ("car_length", "car_plate"), "_range", sparse=True
    )
    has_speed = F.col("speed").isNotNull()

    def lag_by_range(df: DataFrame) -> DataFrame:
        partitioned = df.withColumn("_has_speed", has_speed).repartitionByRange(
            *lane_series.keys, *lane_series.order
        )
        partitioned = partitioned.withColumn("_range", F.spark_partition_id())
        lagged = with_lag_columns(
            partitioned, lane_series, **dict.fromkeys(_FOLLOWER_COLUMNS, 1)
        ).drop("_has_speed", "_range")
        return lagged.withColumnsRenamed(
            {
                get_lag_column_name(column): name
                for column, name in _FOLLOWER_COLUMNS.items()
            }
        )

    def lag_by_lane(df: DataFrame) -> DataFrame:
        partitioned = repartition_by_row_count(
            df, census.count(), *lane_keys
        ).withColumn("_has_speed", has_speed)
        lag_columns = {
            name: F.lag(column).over(lane_series.window())
            for column, name in _FOLLOWER_COLUMNS.items()
        }
        return partitioned.withColumns(lag_columns).drop("_has_speed")

    if census is None:
        return lag_by_range(snapshot)
    is_hot_key = hot_key_test(census, lane_keys)
    if is_hot_key is None:
        return lag_by_lane(snapshot)
    return lag_by_lane(snapshot.filter(~is_hot_key)).unionByName(
        lag_by_range(snapshot.filter(is_hot_key))
    )


def is_collision_predicted(rule: CollisionRule) -> Column:
    speed = F.col("follower_speed")
    catches_up = (speed > 0) & (
        F.col("follower_cell") + speed * rule.horizon_s >= F.col("car_length")
    )
    return null_as_false(catches_up | (speed < 0) if rule.reverse else catches_up)


def with_collision_risk(
    snapshot: DataFrame,
    rule: CollisionRule = CollisionRule(),
    moment: Sequence[str] = (),
) -> DataFrame:
    """Add a non-null ``collision_risk`` flag: whether the follower would reach this vehicle under ``rule``."""
    return with_follower(snapshot, moment).select(
        *snapshot.columns, is_collision_predicted(rule).alias("collision_risk")
    )


def collision_risk(flagged: DataFrame) -> DataFrame:
    """Filter the output of ``with_collision_risk`` to vehicles at risk."""
    return flagged.filter("collision_risk")


def over_speed(flagged: DataFrame) -> DataFrame:
    """Filter the output of ``with_collision_risk`` to vehicles over the speed limit in either direction."""
    return flagged.filter(is_over_speed()).select(*LISTS["list_over_speed"].names)


def close_followers(
    snapshot: DataFrame,
    rule: CollisionRule = TWO_SECOND_RULE,
    moment: Sequence[str] = (),
) -> DataFrame:
    """Return each at-risk vehicle with its follower and the ``gap`` between them in cells."""
    gap = F.col("car_length").cast("long") - F.col("follower_cell")
    return (
        with_follower(snapshot.filter("speed IS NOT NULL"), moment)
        .filter(is_collision_predicted(rule))
        .select(
            *moment,
            "car_plate",
            *CELL,
            "speed",
            "follower_plate",
            "follower_speed",
            gap.alias("gap"),
        )
    )


_METRIC_AGGREGATES = {
    "n_roads": lambda: F.count_distinct("road_name"),
    "n_cars": lambda: F.count("*"),
    "n_over_speed": lambda: F.count_if(is_over_speed()),
    "n_collisions_risk": lambda: F.count_if("collision_risk"),
    "stamp_us": lambda: F.max("time_us"),
}


def live_counts(
    snapshot: DataFrame,
    metrics: Sequence[str] = tuple(_METRIC_AGGREGATES),
    moment: Sequence[str] = (),
) -> DataFrame:
    """Return one row per snapshot with the four counts and ``stamp_us``, the timestamp of its latest reading.

    ``metrics`` selects a subset of the five. Only ``n_collisions_risk`` needs the flag from ``with_collision_risk``.
    """
    return snapshot.groupBy(*moment).agg(
        *[_METRIC_AGGREGATES[name]().alias(name) for name in metrics]
    )


def overview(flagged: DataFrame) -> DataFrame:
    """Unpivot the four counts into rows of ``metric``, ``metric_value`` and ``stamp_us``."""
    unpivoted = live_counts(flagged).unpivot(
        "stamp_us", list(COUNTS), "metric", "metric_value"
    )
    return unpivoted.select("metric", "metric_value", "stamp_us")


def filter_on_carriageway(readings: DataFrame) -> DataFrame:
    """Keep rows with a known cell, excluding the exit, where departed vehicles accumulate without colliding."""
    return readings.dropna(subset=list(CELL)).filter(~is_at_exit())


def colocated_vehicles(snapshot: DataFrame) -> DataFrame:
    """Return crash sites: cells occupied by two or more live vehicles."""
    return (
        filter_on_carriageway(snapshot)
        .groupBy(*CELL)
        .agg(F.count("*").alias("n_vehicles"))
        .filter("n_vehicles >= 2")
    )


def road_board(snapshot: DataFrame, roads: DataFrame) -> DataFrame:
    """Return total, speeding and stopped vehicle counts and vehicles per cell for every listed or occupied road."""
    aggregates = {
        "n_cars": F.count("*"),
        "n_over_speed": F.count_if(is_over_speed()),
        "n_stopped": F.count_if(is_stopped()),
    }
    traffic_counts = (
        snapshot.filter("road_name IS NOT NULL")
        .groupBy("road_name")
        .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
    )
    road_sizes = roads.selectExpr(
        "road_name", "double(length) * (double(lanes_f) + lanes_b) AS cells"
    )
    return (
        traffic_counts.join(road_sizes, "road_name", "full")
        .fillna(0, list(aggregates))
        .select(
            "road_name",
            F.col("cells").isNotNull().alias("listed"),
            *aggregates,
            F.when(F.col("cells") > 0, F.col("n_cars") / F.col("cells")).alias(
                "density"
            ),
        )
    )
