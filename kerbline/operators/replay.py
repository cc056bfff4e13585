"""Replay the live rules at many points in time in a single pass over the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.clock import (
    SECOND_US,
    ceil_to,
    floor_to,
    seconds_to_us,
    explode_ticks,
)
from kerbline.functions.traffic import is_at_exit, null_as_false
from kerbline.operators.live import close_followers, live_counts, with_collision_risk
from kerbline.operators.motion import speed
from kerbline.operators.readings import TRACK_SERIES, drop_null_keys
from kerbline.plans.joins import prefilter
from kerbline.plans.ranking import get_latest_per_key, get_top_n_per_key
from kerbline.plans.series import with_lag_columns
from kerbline.rules import TWO_SECOND_RULE, CollisionRule, Rules
from kerbline.schemas import CELL, COUNTS, READING_FIELDS


def _compute_counts_per_tick(
    states: DataFrame, interval_us: int, rules: Rules
) -> DataFrame:
    """Compute live counts per tick, given each plate's latest reading at every tick (``from_us``) where it changes."""
    superseded_us = F.lead("from_us").over(
        Window.partitionBy("car_plate").orderBy("from_us")
    )
    snapshots = states.withColumn(
        "until_us",
        F.least(superseded_us, F.col("time_us") + seconds_to_us(rules.live_s)),
    ).select(
        explode_ticks(F.col("from_us"), F.col("until_us") - 1, interval_us).alias(
            "tick_us"
        ),
        "car_plate",
        "time_us",
        *CELL,
        "speed_limit",
        "speed",
    )
    return live_counts(
        with_collision_risk(snapshots, rules.collision, ["tick_us"]), moment=["tick_us"]
    )


def overview_backfill(
    kinematics_df: DataFrame,
    until_us: int,
    interval_s: float = 10,
    rules: Rules = Rules(),
) -> DataFrame:
    """Backfill the live counts and their timestamp for every tick up to ``until_us`` that has a live vehicle."""
    interval_us = seconds_to_us(interval_s)
    tick_aligned = kinematics_df.withColumn("from_us", ceil_to("time_us", interval_us))
    states = get_latest_per_key(tick_aligned, ["car_plate", "from_us"], "time_us")
    return _compute_counts_per_tick(states, interval_us, rules).filter(
        F.col("tick_us") <= until_us
    )


def replay_scheduled_refreshes(
    raw_df: DataFrame,
    interval_s: float = 900,
    rules: Rules = Rules(),
    after_us: int | None = None,
) -> DataFrame:
    """Compute the counts that a refresh would report at the end (``pass_us``) of each interval in which rows arrived.

    Unlike ``overview_backfill``, a refresh sees only the rows received before it, so late rows never change it.
    Refreshes with no visible readings are omitted; if no vehicle is live, counts are 0 and the timestamp is null.
    With ``after_us``, only later refreshes are computed, using the plates that could still be live by then.
    """
    interval_us = seconds_to_us(interval_s)
    next_refresh_us = floor_to(F.unix_micros("received_at"), interval_us) + interval_us
    visible = drop_null_keys(raw_df).withColumn(
        "from_us", F.greatest(next_refresh_us, ceil_to("time_us", interval_us))
    )
    refreshes = (
        raw_df.select(next_refresh_us.alias("pass_us"))
        .distinct()
        .filter(F.col("pass_us") >= visible.agg(F.min("from_us")).scalar())
    )
    if after_us is not None:
        refreshes = refreshes.filter(F.col("pass_us") > after_us)
        visible = prefilter(
            visible,
            visible.filter(F.col("time_us") > after_us - seconds_to_us(rules.live_s)),
            ["car_plate"],
        )
    counts = _compute_counts_per_tick(
        _get_latest_as_of_refresh(visible), interval_us, rules
    ).withColumnRenamed("tick_us", "pass_us")
    return refreshes.join(counts, "pass_us", "left").fillna(0, list(COUNTS))


def _get_latest_as_of_refresh(visible: DataFrame) -> DataFrame:
    """Return each plate's latest reading and speed as of every refresh (``from_us``) with new rows for that plate.

    Only the two newest readings per refresh can affect the result. Processed in order, each either supersedes the
    current latest reading or is itself superseded; the newest superseded reading so far is the second latest.
    """
    new_readings = get_top_n_per_key(
        get_latest_per_key(visible, ["car_plate", "from_us", "time_us"], "seq"),
        ["car_plate", "from_us"],
        [F.desc("time_us")],
        2,
    )
    window = Window.partitionBy("car_plate").orderBy("from_us", "time_us")
    reading = F.col("reading")
    prev_latest = F.col("held")
    superseded = F.when(
        reading.time_us != prev_latest.time_us, F.least(reading, prev_latest)
    )
    return (
        new_readings.withColumn("reading", F.struct("time_us", "seq", *READING_FIELDS))
        .withColumn(
            "held",
            F.max(reading).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .withColumns(
            {
                "latest": F.greatest(reading, prev_latest),
                "before": F.max(superseded).over(window),
            }
        )
        .filter("place = 1")
        .selectExpr(
            "car_plate",
            "from_us",
            "latest.*",
            "before.time_us AS prev_time_us",
            "before.car_length AS prev_car_length",
        )
        .withColumn("speed", speed())
    )


def build_per_second_snapshots(readings: DataFrame) -> DataFrame:
    """Return each plate's last reading per second (``second_us``) with its speed, if in a lane and before the exit."""
    # A second never spans two slices, so finding its last reading reuses the shuffle for the lag columns.
    next_us = F.lead("time_us").over(TRACK_SERIES.in_slice())
    sliced = TRACK_SERIES.cut(readings).withColumn(
        "second_us", floor_to("time_us", SECOND_US)
    )
    flagged = sliced.withColumn(
        "outdated", null_as_false(next_us < F.col("second_us") + SECOND_US)
    )
    return (
        with_lag_columns(flagged, TRACK_SERIES, time_us=1, car_length=1)
        .filter(~F.col("outdated") & ~is_at_exit())
        .dropna(subset=["road_name", "car_lane"])
        .select("second_us", "car_plate", *CELL, speed().alias("speed"))
    )


def tailgating_history(
    readings: DataFrame, rule: CollisionRule = TWO_SECOND_RULE
) -> DataFrame:
    """Count the per-second snapshots with tailgating and find the minimum gap for each road, follower and leader."""
    return (
        close_followers(build_per_second_snapshots(readings), rule, ["second_us"])
        .groupBy(
            "road_name", "follower_plate", F.col("car_plate").alias("leader_plate")
        )
        .agg(F.count("*").alias("n_seconds"), F.min("gap").alias("min_gap"))
    )
