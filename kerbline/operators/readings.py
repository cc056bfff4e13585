"""Clean and deduplicate raw rows into readings.

Raw rows are position reports as ingested, and may be duplicated, re-sent, out of order or incomplete. A reading
is the latest version of a report with a non-null plate and time, so readings are unique per plate and timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.clock import MINUTE_US, SECOND_US, floor_to, seconds_to_us
from kerbline.functions.traffic import null_as_false
from kerbline.plans.joins import join_dimension, prefilter
from kerbline.plans.ranking import get_latest_per_key, get_top_n_per_key
from kerbline.plans.series import SeriesSpec
from kerbline.plans.skew import hot_key_test, count_rows_per_bucket
from kerbline.schemas import READING_KEY

# A row is late if its arrival delay exceeds this threshold.
LATE_THRESHOLD_S = 60
# Each plate's readings in time order, partitioned into one-minute slices unless ``track_slice`` sets shorter ones.
TRACK_SERIES = SeriesSpec(
    ["car_plate"],
    ["time_us"],
    slice=f"time_us - pmod(time_us, {MINUTE_US})",
    own_slice="track_slice",
)
# The same series in one-second slices, which caps each slice at one million readings.
HOT_PLATE_SERIES = SeriesSpec(
    ["car_plate"],
    ["time_us"],
    slice=f"time_us - pmod(time_us, {SECOND_US})",
    sparse=True,
)

# Devices report at least every few seconds, so this lookback almost always covers two readings of a moving vehicle.
_CONTEXT_LOOKBACK_US = 10 * SECOND_US


def drop_null_keys(raw_df: DataFrame) -> DataFrame:
    """Drop rows with a null plate or time."""
    return raw_df.filter("car_plate IS NOT NULL AND time_us IS NOT NULL")


def dedupe_readings(raw_df: DataFrame, version: str = "seq") -> DataFrame:
    """Deduplicate by plate and time, keeping the entire row with the highest ``version``.

    Duplicates are reduced before the shuffle, and downstream time filters are still pushed down to the scan.
    """
    return get_latest_per_key(drop_null_keys(raw_df), READING_KEY, version)


def with_track_slices(readings: DataFrame, width_us: int) -> DataFrame:
    """Assign rows to track slices of ``width_us``, which must be a whole number of seconds that divides a minute."""
    return readings.withColumn(TRACK_SERIES.own_slice, floor_to("time_us", width_us))


def dedupe_into_tracks(
    raw_df: DataFrame, version: str = "seq", by_time: bool = False
) -> DataFrame:
    """Deduplicate like ``dedupe_readings``, partitioning so that kinematics, trips, etc. need no further shuffle.

    This is the cheaper option for a full history. An initial scan of plates and times detects hot (plate, minute)
    keys. Only those are deduplicated before the shuffle, and they get one-second slices, which hold at most one
    million readings. Each row's slice is stored in ``track_slice``. A longer history increases the number of
    partitions rather than their size. ``by_time`` range-partitions the rows by time.
    """
    raw_df = drop_null_keys(raw_df)
    plate_minute_key = ["car_plate", F.expr(TRACK_SERIES.slice)]
    bucket_counts = count_rows_per_bucket(raw_df, plate_minute_key)
    is_hot_key = hot_key_test(bucket_counts, plate_minute_key)
    if is_hot_key is None:
        raw_df = with_track_slices(raw_df, MINUTE_US)
    else:
        hot_rows = with_track_slices(
            dedupe_readings(raw_df.filter(is_hot_key), version), SECOND_US
        )
        raw_df = with_track_slices(raw_df.filter(~is_hot_key), MINUTE_US).union(
            hot_rows
        )
    next_us = F.lead("time_us").over(
        TRACK_SERIES.in_slice().orderBy("time_us", version)
    )
    partitioned = TRACK_SERIES.arrange(
        raw_df, version, n_rows=sum(bucket_counts), by_range=by_time
    )
    versions = TRACK_SERIES.cut(partitioned).withColumn("_next_us", next_us)
    return versions.filter("_next_us IS DISTINCT FROM time_us").drop(
        "_slice", "_next_us"
    )


def split_hot_plates(
    rows: DataFrame, census: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None, int]:
    """Return the rows of normal plates, the rows of hot plates (None if there are none) and the total row count.

    Counts come from one scan of ``rows``, or of ``census``, a roughly equivalent DataFrame that is cheaper to scan.
    """
    bucket_counts = count_rows_per_bucket(
        drop_null_keys(rows if census is None else census), ["car_plate"]
    )
    is_hot_key = hot_key_test(bucket_counts, ["car_plate"])
    normal_rows, hot_rows = (
        (rows, None)
        if is_hot_key is None
        else (rows.filter(~is_hot_key), rows.filter(is_hot_key))
    )
    return normal_rows, hot_rows, sum(bucket_counts)


def dedupe_with_version_count(raw_df: DataFrame) -> DataFrame:
    """Deduplicate like ``dedupe_readings`` and add ``n_versions``, the number of times each reading was sent."""
    raw_df = drop_null_keys(raw_df)
    is_hot_key = hot_key_test(raw_df, READING_KEY)
    window = Window.partitionBy(*READING_KEY).orderBy("seq")
    deduped = (
        (raw_df if is_hot_key is None else raw_df.filter(~is_hot_key))
        .withColumns(
            {
                "n_versions": F.dense_rank().over(window).cast("long"),
                "_next": F.lead("seq").over(window),
            }
        )
        .filter("_next IS NULL")
        .drop("_next")
    )
    if is_hot_key is None:
        return deduped
    hot_rows = raw_df.filter(is_hot_key)
    version_counts = hot_rows.groupBy(*READING_KEY).agg(
        F.count_distinct("seq").alias("n_versions")
    )
    return deduped.unionByName(
        dedupe_readings(hot_rows).join(version_counts, list(READING_KEY))
    )


def get_latest_time_us(raw_df: DataFrame) -> int | None:
    """Return the latest reading time, or None if there is none. Using it as the clock makes a run reproducible."""
    return drop_null_keys(raw_df).agg(F.max("time_us")).first()[0]


def arrival_delay_us() -> Column:
    """Return the delay from event time to arrival, which is negative if the vehicle's clock runs ahead."""
    return F.unix_micros("received_at") - F.col("time_us")


def is_late(threshold_s: float = LATE_THRESHOLD_S) -> Column:
    return null_as_false(arrival_delay_us() > seconds_to_us(threshold_s))


def get_latest_readings(readings: DataFrame, n: int) -> DataFrame:
    """Return the latest ``n`` readings per plate, with ``place`` 1 for the most recent."""
    return get_top_n_per_key(readings, ["car_plate"], [F.desc("time_us")], n)


def get_readings_since(raw_df: DataFrame, since_us: int) -> DataFrame:
    """Return readings from ``since_us`` onwards, plus at least the previous two for each of their plates, however old.

    For most plates, those two readings fall just before ``since_us``.
    """
    recent, older = _split_history(
        raw_df, since_us - _CONTEXT_LOOKBACK_US, F.col("time_us") < since_us, enough=2
    )
    return dedupe_readings(recent).union(
        get_latest_readings(dedupe_readings(older), 2).drop("place")
    )


def get_latest_readings_since(raw_df: DataFrame, since_us: int, n: int) -> DataFrame:
    """Return ``get_latest_readings`` for plates seen since ``since_us``. A few other plates may be included."""
    recent, older = _split_history(raw_df, since_us, F.lit(True), enough=n)
    return get_latest_readings(dedupe_readings(recent.union(older)), n)


def _split_history(
    raw_df: DataFrame, from_us: int, count_filter: Column, enough: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows from ``from_us`` onwards, and the older rows of plates with too few recent readings.

    A plate has too few if fewer than ``enough`` of its distinct recent timestamps match ``count_filter``.
    The rest of the history is scanned but never shuffled.
    """
    raw_df = drop_null_keys(raw_df)
    recent = raw_df.filter(F.col("time_us") >= from_us)
    # Hash timestamps into a 64-bit bitmap to get a lower bound on their distinct count without shuffling them.
    time_bit = F.when(count_filter, F.expr("shiftleft(1L, hash(time_us))"))
    plate_counts = recent.groupBy("car_plate").agg(
        F.bit_count(F.bit_or(time_bit)).alias("times")
    )
    plates_needing_history = plate_counts.filter(
        ~null_as_false(F.col("times") >= enough)
    )
    return recent, prefilter(
        raw_df.filter(F.col("time_us") < from_us), plates_needing_history, ["car_plate"]
    )


def select_working_set(readings: DataFrame, after_us: int) -> DataFrame:
    """Select readings after ``after_us`` (``tier`` 'recent') and the previous two for each such plate ('context').

    Computing kinematics on this subset gives every recent reading the same values as using the full history.
    """
    recent = readings.filter(F.col("time_us") > after_us)
    context = get_latest_readings(
        readings.filter(F.col("time_us") <= after_us), 2
    ).join(recent.select("car_plate").distinct(), "car_plate", "left_semi")
    return recent.withColumn("tier", F.lit("recent")).unionByName(
        context.drop("place").withColumn("tier", F.lit("context"))
    )


def enrich_with_roads(positions: DataFrame, roads: DataFrame) -> DataFrame:
    """Set ``road_length`` and ``speed_limit`` from the road table; both are null for an unknown road."""
    base_df = positions.drop("road_length", "speed_limit")
    road_dim = roads.select(
        "road_name", F.col("length").alias("road_length"), "speed_limit"
    )
    return join_dimension(base_df, road_dim, ["road_name"]).select(
        *base_df.columns, "road_length", "speed_limit"
    )
