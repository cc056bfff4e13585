"""Queries that refresh the published results and return the output as a consumer would read it."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.clock import seconds_to_us
from kerbline.jobs import refresh
from kerbline.operators import live, reports
from kerbline.operators.readings import (
    dedupe_readings,
    arrival_delay_us,
    get_latest_time_us,
)
from kerbline.queries import inputs
from kerbline.schemas import CELL
from kerbline.sources.messages import to_landed_rows
from kerbline.sources.results import ResultStore
from kerbline.sources.tables import read_table, stream_table
from kerbline.streaming.monitor import Monitor, WallClockMonitor

# Maps each historical list to the value column used in its digest.
_HISTORICAL_VALUE_COLUMNS = {
    "top_100": "n_roads",
    "list_banned_cars": "count_speeding",
    "list_roads": "avg_traversal_time",
    "list_dangerous_cars": "risk_i",
}


def _open_result_store(spark: SparkSession, out_dir: str | None) -> ResultStore:
    return ResultStore(spark, inputs.resolve_output_dir(spark, out_dir, "results"))


def refresh_all(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a full refresh of all ten published results from the keyed store."""
    store = _open_result_store(spark, out_dir)
    refresh.refresh_from_store(read_table(spark, data_dir, "keyed_records"), store)
    return refresh.digest(store)


def refresh_live(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the four counts and the two live lists from one snapshot."""
    store = _open_result_store(spark, out_dir)
    refresh.refresh_live(
        inputs.read_landed(spark, data_dir), store, inputs.get_now_us(spark, data_dir)
    )
    return store.counts()


def refresh_historical(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the vehicle ranking, bans, road statistics and dangerous-driving flags from one snapshot."""
    store = _open_result_store(spark, out_dir)
    refresh.refresh_historical(
        inputs.readings(spark, data_dir), store, inputs.get_now_us(spark, data_dir)
    )
    filtered_lists = {
        name: reports.filter_flagged_rows(df, name)
        for name, df in store.lists(list(_HISTORICAL_VALUE_COLUMNS)).items()
    }
    return reports.build_list_digest(filtered_lists, _HISTORICAL_VALUE_COLUMNS)


def refresh_loop(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Log the live counts as of the end of each 15-minute interval."""
    return refresh.log_scheduled_metrics(
        inputs.read_landed(spark, data_dir),
        inputs.resolve_output_dir(spark, out_dir, "passes"),
    )


def monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream messages into the kinematics table and keep all ten published results up to date."""
    job = Monitor(spark, inputs.resolve_output_dir(spark, out_dir, "monitor"))
    return job.drain(stream_table(spark, data_dir, "messages"))


def monitor_wall_clock(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    silences_s: Sequence[float] = (5, 30, 60),
) -> DataFrame:
    """Return the wall-clock monitor's results as vehicles and bans expire on an idle feed.

    Runs one pass per offset in ``silences_s``, measured from the latest reading that was not future-dated on arrival.
    """
    readings = dedupe_readings(to_landed_rows(read_table(spark, data_dir, "messages")))
    latest_event_us = get_latest_time_us(readings.filter(arrival_delay_us() >= 0))
    monitor_dir = inputs.resolve_output_dir(spark, out_dir, "monitor")
    result_dfs = []
    for clock_us in [
        (latest_event_us or 0) + seconds_to_us(idle_s) for idle_s in silences_s
    ]:
        job = WallClockMonitor(spark, monitor_dir, clock=lambda now_us=clock_us: now_us)
        job.run_pass(stream_table(spark, data_dir, "messages"))
        result_dfs.append(
            job.result().select(F.lit(clock_us).cast("long").alias("clock_us"), "*")
        )
    return reduce(DataFrame.union, result_dfs).filter(
        F.lit(latest_event_us is not None)
    )


def publish_roundtrip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the collision-risk list as sorted CSV and read it back with row numbers."""
    store = _open_result_store(spark, out_dir)
    list_name = "list_collisions_risk"
    landed_df = inputs.read_landed(spark, data_dir)
    as_of_us = inputs.get_now_us(spark, data_dir)
    flagged_df = live.with_collision_risk(live.live_snapshot(landed_df, as_of_us))
    store.publish(
        {list_name: refresh.build_live_lists(flagged_df)[list_name]}, {}, as_of_us
    )
    numbered_df = store.numbered(list_name, reports.REPORTS[list_name].order)
    return numbered_df.select(
        "car_plate", "row_no", "time_us", *CELL, "speed", "stamp_us"
    )


def report_preview(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish all results from the readings and return the union of the six dashboard reports."""
    store = _open_result_store(spark, out_dir)
    refresh.refresh_all(
        inputs.readings(spark, data_dir), store, inputs.get_now_us(spark, data_dir)
    )
    report_dfs = [
        reports.build_report(df, name).select(F.lit(name).alias("result_name"), "*")
        for name, df in store.lists().items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), report_dfs
    )
