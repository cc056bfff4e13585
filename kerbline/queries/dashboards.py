"""Dashboard queries over the metrics and lists polled from other sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators import polls, reports
from kerbline.queries import inputs
from kerbline.sources.tables import read_table, stream_table
from kerbline.streaming.metrics import MetricHistory


def metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 1,024 samples of each site's three charted metrics."""
    return polls.metric_history(read_table(spark, data_dir, "metric_polls"))


def collect_metric_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the metric polls and maintain each site's chart history in a table."""
    job = MetricHistory(
        spark, inputs.resolve_output_dir(spark, out_dir, "metric-history")
    )
    return job.drain(stream_table(spark, data_dir, "metric_polls"))


def history_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples in each of the chart's time ranges, from the last second to the full history."""
    metric_polls = read_table(spark, data_dir, "metric_polls")
    return polls.expand_history_by_range(
        polls.metric_history(metric_polls), polls.get_latest_poll_times(metric_polls)
    )


def overview_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each site's four metrics on one time axis."""
    return polls.build_overview_chart(read_table(spark, data_dir, "metric_polls"))


def stalled_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of a minute or more in which a dashboard showed a stale metric."""
    return polls.find_stalled_results(read_table(spark, data_dir, "metric_polls"))


def result_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age of each result at its latest poll, per site."""
    return polls.compute_result_age(
        read_table(spark, data_dir, "metric_polls"),
        read_table(spark, data_dir, "list_payloads"),
    )


def load_vehicle_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each site's latest vehicle lists into the rows and columns shown on the dashboard."""
    return reports.parse_latest_vehicle_lists(
        read_table(spark, data_dir, "list_payloads")
    )


def load_road_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all polled lists of road statistics into one typed table."""
    return reports.parse_road_lists(read_table(spark, data_dir, "list_payloads"))


def ban_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each site's successive ban lists into a changelog of bans and releases."""
    return reports.ban_list_changes(read_table(spark, data_dir, "list_payloads"))
