"""Streaming queries that process all available input and then stop. Rerun with the same ``out_dir`` to resume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.queries import inputs
from kerbline.sources.tables import read_table, stream_table
from kerbline.streaming import alerts, ingest, totals, vehicles


def subscribe_to_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert channel messages into a copy of the keyed store with last-write-wins semantics."""
    job = ingest.Subscriber(
        spark, inputs.resolve_output_dir(spark, out_dir, "subscriber")
    )
    job.seed(read_table(spark, data_dir, "keyed_records"))
    return job.drain(stream_table(spark, data_dir, "messages"))


def ingest_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest channel messages into a history of validated readings, partitioned by date."""
    job = ingest.Ingest(spark, inputs.resolve_output_dir(spark, out_dir, "ingest"))
    return job.drain(stream_table(spark, data_dir, "messages"))


def stream_feed_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count valid and rejected channel messages per minute, broken down by rejection reason."""
    job = ingest.FeedHealth(
        spark, inputs.resolve_output_dir(spark, out_dir, "feed-health")
    )
    return job.drain(stream_table(spark, data_dir, "messages"))


def stream_kinematics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute speed, acceleration and the lane flag incrementally, accepting readings up to one minute late."""
    job = vehicles.Kinematics(
        spark, inputs.resolve_output_dir(spark, out_dir, "kinematics")
    )
    return job.drain(stream_table(spark, data_dir, "readings"))


def stream_current_vehicles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each vehicle's latest position, speed and live status."""
    job = vehicles.CurrentVehicles(
        spark, inputs.resolve_output_dir(spark, out_dir, "current-vehicles")
    )
    return job.drain(stream_table(spark, data_dir, "readings"))


def stream_vehicle_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize readings to record when each vehicle started and stopped reporting."""
    job = vehicles.Sessions(
        spark, inputs.resolve_output_dir(spark, out_dir, "sessions")
    )
    return job.drain(stream_table(spark, data_dir, "readings"))


def stream_fines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track fines per vehicle, issuing one for each speeding episode."""
    job = alerts.Fines(spark, inputs.resolve_output_dir(spark, out_dir, "fines"))
    return job.drain(stream_table(spark, data_dir, "readings"))


def stream_ban_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an alert when a vehicle reaches ten speeding episodes within ten seconds."""
    job = alerts.BanAlerts(
        spark, inputs.resolve_output_dir(spark, out_dir, "ban-alerts")
    )
    return job.drain(stream_table(spark, data_dir, "readings"))


def stream_danger_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an alert when a vehicle's risk score reaches the threshold, counting actual lane changes."""
    job = alerts.DangerAlerts(
        spark, inputs.resolve_output_dir(spark, out_dir, "danger-alerts")
    )
    return job.drain(stream_table(spark, data_dir, "readings"))


def stream_crash_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an alert when different vehicles report the same cell within the same second."""
    job = alerts.CrashAlerts(
        spark, inputs.resolve_output_dir(spark, out_dir, "crash-alerts")
    )
    return job.drain(stream_table(spark, data_dir, "readings"))


def stream_top_vehicles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the ranking of the 100 most-travelled vehicles."""
    job = totals.TopVehicles(
        spark, inputs.resolve_output_dir(spark, out_dir, "top-vehicles")
    )
    return job.drain(stream_table(spark, data_dir, "readings"))


def stream_road_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain per-road statistics, updating them when late readings change previously computed speeds."""
    job = totals.RoadStats(
        spark, inputs.resolve_output_dir(spark, out_dir, "road-stats")
    )
    return job.drain(stream_table(spark, data_dir, "readings"))


def stream_road_traffic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute vehicles per road and per lane over a one-minute sliding window."""
    job = totals.RoadTraffic(
        spark,
        inputs.resolve_output_dir(spark, out_dir, "road-traffic"),
        inputs.roads(spark, data_dir),
    )
    return job.drain(stream_table(spark, data_dir, "readings"))
