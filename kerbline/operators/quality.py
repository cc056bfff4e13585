"""Data quality checks on the feed: invalid rows, late arrivals, shared plates and heavy hitters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.clock import MINUTE_US, floor_to, seconds_to_us
from kerbline.operators.readings import (
    LATE_THRESHOLD_S,
    TRACK_SERIES,
    dedupe_readings,
    arrival_delay_us,
    drop_null_keys,
    is_late,
)
from kerbline.plans.joins import join_dimension
from kerbline.plans.series import (
    SeriesSpec,
    with_lag_columns,
    with_quantile_slices,
    with_running_max,
)

_ARRIVAL_SERIES = SeriesSpec(keys=("car_plate",), order=("seq",), slice="seq_slice")


def audit_readings(raw_df: DataFrame, roads: DataFrame) -> DataFrame:
    """Count data quality issues by type per road, ignoring duplicates. Road table checks are null for unknown roads.

    A road's superseded count is its rows with non-null keys minus its deduplicated readings, which avoids joining
    each row to its later versions.
    """
    road_dim = roads.selectExpr(
        "road_name",
        "bigint(lanes_f) + lanes_b AS lanes",
        "length",
        "speed_limit AS listed_limit",
    )
    is_known_road = F.count("length") > 0

    def count_violations(condition: str) -> Column:
        return F.when(is_known_road, F.count_if(F.expr(condition)))

    issue_counts = (
        join_dimension(raw_df.distinct(), road_dim, ["road_name"], costly=True)
        .groupBy("road_name")
        .agg(
            is_known_road.alias("listed"),
            F.count("*").alias("n_rows"),
            F.count_if(
                F.expr(" OR ".join(f"{name} IS NULL" for name in raw_df.columns))
            ).alias("n_incomplete"),
            F.count_if(F.expr("car_plate IS NOT NULL AND time_us IS NOT NULL")).alias(
                "n_identified"
            ),
            count_violations("car_lane < 0 OR car_lane >= lanes").alias("n_bad_lane"),
            count_violations("car_length < 0 OR car_length >= length").alias(
                "n_off_road"
            ),
            count_violations(
                "road_length <> length OR speed_limit <> listed_limit"
            ).alias("n_outdated"),
        )
    )
    reading_counts = (
        dedupe_readings(raw_df)
        .groupBy(F.col("road_name").alias("road"))
        .agg(F.count("*").alias("n_readings"))
    )
    return issue_counts.join(
        reading_counts, F.expr("road_name <=> road"), "left"
    ).selectExpr(
        "road_name",
        "listed",
        "n_rows",
        "n_incomplete",
        "n_identified - coalesce(n_readings, 0) AS n_superseded",
        "n_bad_lane",
        "n_off_road",
        "n_outdated",
    )


def arrival_lateness(
    raw_df: DataFrame, threshold_s: float = LATE_THRESHOLD_S
) -> DataFrame:
    """Compute late and out-of-order row counts and the maximum delay per arrival minute, to help size a watermark.

    A row is out of order if a newer reading for the same plate arrived before it.
    """
    arrivals = drop_null_keys(raw_df).select(
        "seq", "received_at", "car_plate", "time_us"
    )
    sliced = with_quantile_slices(arrivals, "seq", _ARRIVAL_SERIES.slice).distinct()
    return (
        with_running_max(sliced, _ARRIVAL_SERIES, F.col("time_us"), "newest_so_far_us")
        .groupBy(floor_to(F.unix_micros("received_at"), MINUTE_US).alias("minute_us"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_late(threshold_s)).alias("n_late"),
            F.count_if(F.col("time_us") < F.col("newest_so_far_us")).alias(
                "n_out_of_order"
            ),
            F.max(arrival_delay_us()).alias("max_delay_us"),
        )
    )


def compute_feed_health(parsed: DataFrame) -> DataFrame:
    """Count parsed messages per arrival minute and ``verdict`` ('valid' or the rejection reason).

    Duplicates are counted because they also add load to the channel. Supports streaming DataFrames.
    """
    verdict = F.coalesce("reject_reason", F.lit("valid")).alias("verdict")
    return (
        parsed.groupBy(F.window("received_at", "1 minute"), verdict)
        .agg(
            F.count("*").alias("n_messages"),
            F.max(arrival_delay_us()).alias("max_delay_us"),
        )
        .select(
            F.unix_micros("window.start").alias("minute_us"),
            "verdict",
            "n_messages",
            "max_delay_us",
        )
    )


def is_road_flip(within_s: float = 5) -> Column:
    """Check whether a plate's last three readings implausibly switch to another road and back within ``within_s``."""
    is_round_trip = F.expr(
        "road_name = prev2_road_name AND road_name <> prev_road_name"
    )
    return is_round_trip & (
        F.col("time_us") - F.col("prev2_time_us") <= seconds_to_us(within_s)
    )


def shared_plates(readings: DataFrame) -> DataFrame:
    """Find plates that flip between roads, with the flip count and the first and last flip times."""
    return (
        with_lag_columns(readings, TRACK_SERIES, time_us=2, road_name=2)
        .filter(is_road_flip())
        .groupBy("car_plate")
        .agg(
            F.count("*").alias("n_flips"),
            F.min("prev_time_us").alias("first_us"),
            F.max("prev_time_us").alias("last_us"),
        )
    )


def heavy_reporters(raw_df: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find plates that sent at least ``min_share`` of all rows with a plate. Counts are exact and include duplicates."""
    plate_counts = (
        raw_df.filter("car_plate IS NOT NULL")
        .groupBy("car_plate")
        .agg(F.count("*").alias("n_rows"))
    )
    counts_with_total = plate_counts.withColumn(
        "n_total", raw_df.agg(F.count("car_plate")).scalar()
    )
    return counts_with_total.filter(F.col("n_rows") >= F.col("n_total") * min_share)
