"""Streaming jobs that maintain per-vehicle state from landed readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.clock import seconds_to_us
from kerbline.jobs.kinematics import KinematicsTable
from kerbline.operators.motion import speed
from kerbline.operators.readings import (
    LATE_THRESHOLD_S,
    TRACK_SERIES,
    dedupe_readings,
    drop_null_keys,
    get_latest_readings,
)
from kerbline.operators.travel import extend_sessions
from kerbline.plans.series import get_lag_column_name
from kerbline.rules import LIVE_WINDOW_S
from kerbline.schemas import INT, KINEMATICS, LONG, READING, READING_KEY, STRING, schema
from kerbline.sources.changelog import DeduplicationStore
from kerbline.streaming.job import StreamJob, OnTimeStreamJob


def _is_still_live(df: DataFrame, time_col: str) -> Column:
    """Return whether ``time_col`` is within the live window of its maximum value in ``df``.

    Evaluated at read time, because no row is emitted when a vehicle stops reporting.
    """
    return F.col(time_col) > df.agg(F.max(time_col)).scalar() - seconds_to_us(
        LIVE_WINDOW_S
    )


class Kinematics(OnTimeStreamJob):
    """Compute kinematics for every on-time reading.

    Rows are written immediately and updated if an adjacent reading arrives later.
    """

    def __init__(
        self, spark: SparkSession, root: str, late_threshold_s: float = LATE_THRESHOLD_S
    ) -> None:
        super().__init__(spark, root, late_threshold_s)
        self.kinematics = KinematicsTable(spark, root)

    def process_timely(self, batch_df: DataFrame, batch_id: int) -> None:
        self.kinematics.merge(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.kinematics.rows.read().select(*KINEMATICS.names)


class CurrentVehicles(StreamJob):
    """Maintain the latest reading, speed and ``live`` flag for each plate.

    Each row also stores the previous reading, since a late arrival can replace it as the second most recent.
    """

    _REMEMBERED = ("time_us", "car_length", "seq")

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        vehicle_schema = schema(
            READING, seq=LONG, prev_time_us=LONG, prev_car_length=INT, prev_seq=LONG
        )
        self.vehicles = self.table("vehicles", vehicle_schema, ["car_plate"])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        stored_df = self.vehicles.read(
            batch_id, batch_df.select("car_plate").distinct()
        )
        previous_df = stored_df.select(
            "car_plate",
            *[
                F.col(get_lag_column_name(name)).alias(name)
                for name in self._REMEMBERED
            ],
        )
        combined_df = (
            batch_df.select(*READING.names, "seq")
            .union(stored_df.select(*READING.names, "seq"))
            .unionByName(previous_df, allowMissingColumns=True)
        )
        lag_columns = {
            get_lag_column_name(name): F.lag(name).over(TRACK_SERIES.window())
            for name in self._REMEMBERED
        }
        latest_two_df = get_latest_readings(dedupe_readings(combined_df), 2)
        self.vehicles.append(
            batch_id, latest_two_df.withColumns(lag_columns).filter("place = 1")
        )

    def result(self) -> DataFrame:
        vehicles_df = self.vehicles.read()
        is_live = _is_still_live(vehicles_df, "time_us")
        return vehicles_df.select(
            *READING.names, speed().alias("speed"), is_live.alias("live")
        )


class Sessions(StreamJob):
    """Sessionize readings by plate and flag active sessions as ``still_live``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.times = DeduplicationStore(
            spark, f"{root}/times", schema(car_plate=STRING, time_us=LONG), "time_us"
        )
        session_schema = schema(
            car_plate=STRING, start_us=LONG, end_us=LONG, n_readings=LONG
        )
        self.sessions = self.table(
            "sessions", session_schema, ["car_plate", "start_us"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_readings_df = self.times.add(
            batch_id, drop_null_keys(batch_df).select(*READING_KEY).distinct()
        )
        plates_df = new_readings_df.select("car_plate").distinct()
        # Only sessions ending at most one live window before a new reading can change, and end_us never decreases.
        cutoffs_df = new_readings_df.select(
            (F.col("time_us") - seconds_to_us(LIVE_WINDOW_S)).alias("end_us")
        )
        lower_bound = self.sessions.not_before(batch_id, cutoffs_df, "end_us")
        extended_df = extend_sessions(
            self.sessions.read(batch_id, plates_df, bound=lower_bound), new_readings_df
        )
        self.sessions.replace(batch_id, extended_df, plates_df, lower_bound)

    def result(self) -> DataFrame:
        sessions_df = self.sessions.read()
        return sessions_df.withColumn(
            "still_live", _is_still_live(sessions_df, "end_us")
        )
