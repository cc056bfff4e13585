"""Build dashboard views from the counts polled from control rooms (sites)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.clock import seconds_to_us, seconds_between
from kerbline.plans import runs
from kerbline.plans.series import SeriesSpec, with_quantile_slices
from kerbline.schemas import COUNTS

# Metrics plotted on the overview chart, and the number of samples retained for each.
CHARTED_METRICS = ("n_cars", "n_over_speed", "n_collisions_risk")
HISTORY_SIZE = 1024
# Chart time ranges in seconds; None means the full history.
CHART_RANGES_S = {"1s": 1, "10s": 10, "1min": 60, "5min": 300, "all": None}

METRIC_KEY = ("site_id", "metric")
_POLL_SERIES = SeriesSpec(keys=METRIC_KEY, order=("seq",), slice="seq_slice")


def _aggregate_stamp_runs(
    polls: DataFrame, keep: Column | None = None, **measures: runs.Measure
) -> DataFrame:
    """Aggregate consecutive polls of a metric with the same ``stamp_us``, ignoring duplicates and null timestamps."""
    deduped = with_quantile_slices(
        polls.filter("stamp_us IS NOT NULL"), "seq", _POLL_SERIES.slice
    ).distinct()
    run_spec = runs.RunSpec(
        same=["stamp_us"], measures={"first_seq": runs.min_measure("seq"), **measures}
    )
    return runs.aggregate_runs(deduped, _POLL_SERIES, run_spec, keep)


def filter_charted_polls(polls: DataFrame) -> DataFrame:
    """Filter to polls of charted metrics with a non-null timestamp and select the sample columns."""
    charted = polls.filter(
        F.col("metric").isin(*CHARTED_METRICS) & F.col("stamp_us").isNotNull()
    )
    return charted.select(*METRIC_KEY, "seq", "stamp_us", "metric_value")


def get_latest_samples(polls: DataFrame, n: int) -> DataFrame:
    """Return the latest ``n`` samples per site and charted metric, with ``place`` 1 for the most recent.

    A sample is a poll whose timestamp differs from the previous poll's, so an unrefreshed result is plotted once.
    Duplicate polls sort next to each other and are dropped by the same check. Each slice of the log contributes
    its latest ``n + 1`` samples, because its first poll may repeat the last timestamp of the previous slice.
    """

    def get_latest_changes(
        df: DataFrame, limit: int, *partition_cols: str
    ) -> DataFrame:
        newest_first = Window.partitionBy(*METRIC_KEY, *partition_cols).orderBy(
            F.desc("seq")
        )
        lagged = df.withColumn("prev_stamp_us", F.lead("stamp_us").over(newest_first))
        changes = lagged.filter("prev_stamp_us IS DISTINCT FROM stamp_us").drop(
            "prev_stamp_us"
        )
        return changes.withColumn("place", F.row_number().over(newest_first)).filter(
            F.col("place") <= limit
        )

    sliced = with_quantile_slices(
        filter_charted_polls(polls), "seq", _POLL_SERIES.slice
    )
    return get_latest_changes(
        get_latest_changes(sliced, n + 1, _POLL_SERIES.slice), n
    ).drop(_POLL_SERIES.slice)


def metric_history(polls: DataFrame, limit: int = HISTORY_SIZE) -> DataFrame:
    """Return the samples retained for the chart, up to ``limit`` per site and metric."""
    return get_latest_samples(polls, limit).drop("place")


def get_latest_poll_times(polls: DataFrame) -> DataFrame:
    """Return the time of each site's latest poll as ``clock_us``."""
    return polls.groupBy("site_id").agg(
        F.max(F.unix_micros("polled_at")).alias("clock_us")
    )


def expand_history_by_range(
    history: DataFrame,
    poll_times: DataFrame,
    ranges: Mapping[str, float | None] = CHART_RANGES_S,
) -> DataFrame:
    """Explode each sample into one row per range containing it. Ranges look back from the site's ``clock_us``."""
    age_us = F.col("clock_us") - F.col("stamp_us")
    matching_ranges = [
        (
            F.lit(name)
            if span_s is None
            else F.when(age_us.between(0, seconds_to_us(span_s)), name)
        )
        for name, span_s in ranges.items()
    ]
    return (
        history.join(poll_times, "site_id")
        .select(
            *METRIC_KEY,
            F.explode(F.array(*matching_ranges)).alias("range_name"),
            "seq",
            "stamp_us",
            "metric_value",
        )
        .filter("range_name IS NOT NULL")
    )


def build_overview_chart(polls: DataFrame) -> DataFrame:
    """Pivot the four counts into one row per site and timestamp, using the first polled value of each."""
    first_values = [
        F.expr(f"min_by(metric_value, seq) FILTER (WHERE metric = '{name}') AS {name}")
        for name in COUNTS
    ]
    return (
        polls.filter(F.col("metric").isin(*COUNTS) & F.col("stamp_us").isNotNull())
        .groupBy("site_id", "stamp_us")
        .agg(F.timestamp_micros("stamp_us").alias("stamp_at"), *first_values)
    )


def find_stalled_results(polls: DataFrame, min_duration_s: float = 60) -> DataFrame:
    """Find periods of at least ``min_duration_s`` in which every poll of a metric returned the same timestamp."""
    polled_us = F.unix_micros("polled_at")
    stalled_us = F.col("last_us") - F.col("first_us")
    stalls = _aggregate_stamp_runs(
        polls.select(*METRIC_KEY, "seq", "stamp_us", "polled_at"),
        keep=stalled_us >= seconds_to_us(min_duration_s),
        n_polls=runs.size(),
        first_us=runs.min_measure(polled_us),
        last_us=runs.max_measure(polled_us),
    )
    return stalls.select(
        *METRIC_KEY, "first_seq", "stamp_us", "n_polls", stalled_us.alias("stalled_us")
    )


def age_s(now_us: Column) -> Column:
    """Return whole seconds from ``stamp_us`` to ``now_us``, rounded half to even, or 0 if the timestamp is null."""
    return F.coalesce(
        F.bround(seconds_between("stamp_us", now_us)).cast("long"), F.lit(0)
    )


def compute_result_age(metric_polls: DataFrame, list_polls: DataFrame) -> DataFrame:
    """Compute the age of each count and list per site, as of its latest poll."""
    common_cols = ("site_id", "seq", "polled_at", "stamp_us")
    counts = metric_polls.selectExpr(
        *common_cols, "'count' AS result_kind", "metric AS result_name"
    )
    lists = list_polls.selectExpr(
        *common_cols, "'list' AS result_kind", "list_name AS result_name"
    )
    return (
        counts.union(lists)
        .groupBy("site_id", "result_kind", "result_name")
        .agg(
            F.max_by("stamp_us", "seq").alias("stamp_us"),
            F.max_by("polled_at", "seq").alias("polled_at"),
        )
        .withColumn("age_s", age_s(F.unix_micros("polled_at")))
        .drop("polled_at")
    )
