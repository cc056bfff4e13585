"""Jobs that refresh the published results.

The live results are the four counts and the lists of speeding vehicles and vehicles at risk of collision. The
historical results are the ranking, bans, road statistics and dangerous driving assessments. Each refresh computes
its results from a single snapshot at ``as_of_us`` and publishes them with the latest live reading's timestamp.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from kerbline.folders import scratch_scope
from kerbline.functions.clock import seconds_to_us
from kerbline.operators import live, polls
from kerbline.operators.danger import dangerous_driving, score_lookback_us
from kerbline.operators.motion import kinematics
from kerbline.operators.readings import dedupe_into_tracks, get_latest_time_us
from kerbline.operators.replay import replay_scheduled_refreshes
from kerbline.operators.reports import REPORTS, build_list_digest
from kerbline.operators.roads import compute_road_stats_from_totals, road_totals
from kerbline.operators.speeding import banned_vehicles
from kerbline.operators.travel import top_vehicles
from kerbline.plans.staging import materialize_and_observe, run_concurrently, staged
from kerbline.rules import Rules
from kerbline.schemas import COUNTS, LONG, READING, schema
from kerbline.sources.changelog import ChangeLog
from kerbline.sources.keyed_store import (
    REJECTED_RECORD,
    parse_keyed_records,
    get_rejected_records,
    records_to_readings,
    parse_valid_keyed_records,
)
from kerbline.sources.results import ResultEntry, ResultStore

# The column reported as the metric value for each list in the digest.
_METRIC_COLUMNS = {
    "list_over_speed": "speed",
    "list_collisions_risk": "speed",
    "top_100": "n_roads",
    "list_banned_cars": "count_speeding",
    "list_roads": "mean_speed",
    "list_dangerous_cars": "risk_i",
}


def build_live_lists(flagged: DataFrame) -> dict[str, DataFrame]:
    """Build the two live lists from a snapshot with collision flags. At-risk vehicles are sorted in road order."""
    at_risk = live.collision_risk(flagged).orderBy(
        *REPORTS["list_collisions_risk"].order
    )
    return {
        "list_over_speed": live.over_speed(flagged),
        "list_collisions_risk": at_risk,
    }


def reach_us(rules: Rules) -> int:
    """Return the lookback window in which a refresh needs individual readings. Aggregates suffice for older data."""
    return max(
        seconds_to_us(rules.live_s),
        seconds_to_us(rules.ban.window_s),
        score_lookback_us(rules.danger, rules.live_s),
    )


def build_historical_lists(
    recent: DataFrame,
    as_of_us: int,
    rules: Rules,
    *,
    ranking: DataFrame,
    totals: DataFrame,
) -> dict[str, DataFrame]:
    """Build the historical lists from the lookback window's kinematics, the ``ranking`` and the ``road_totals``."""
    return {
        "top_100": ranking,
        "list_banned_cars": banned_vehicles(recent, as_of_us, rules.ban),
        "list_roads": compute_road_stats_from_totals(totals),
        "list_dangerous_cars": dangerous_driving(
            recent, as_of_us, rules.danger, rules.live_s
        ),
    }


@contextmanager
def _stage_snapshot(
    readings: DataFrame, as_of_us: int, rules: Rules
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield totals per road and plate, and recent kinematics. Both come from one pass, and nothing else is staged."""
    motion = kinematics(readings).filter(F.col("time_us") <= as_of_us)
    recent = F.when(
        F.col("time_us") >= as_of_us - reach_us(rules), F.struct(*motion.columns)
    )
    with staged(road_totals(motion, "car_plate", recent.alias("recent"))) as totals:
        yield totals, totals.filter("recent.time_us IS NOT NULL").select("recent.*")


def publish_snapshot(
    store: ResultStore,
    snapshot: DataFrame,
    rules: Rules,
    extra_lists: Mapping[str, DataFrame],
    stamp_us: int | None = None,
) -> None:
    """Publish the live results for ``snapshot`` together with ``extra_lists``.

    ``stamp_us`` defaults to the timestamp of the latest live reading.
    """

    def write_live_results() -> tuple[Row, list[ResultEntry]]:
        with staged(live.with_collision_risk(snapshot, rules.collision)) as flagged:
            return run_concurrently(
                store.spark,
                lambda: live.live_counts(flagged).first(),
                lambda: store.write_lists(build_live_lists(flagged)),
            )

    (metrics, live_entries), extra_entries = run_concurrently(
        store.spark, write_live_results, lambda: store.write_lists(extra_lists)
    )
    count_entries = [ResultEntry(name, metrics[name]) for name in COUNTS]
    store.commit(
        [*count_entries, *live_entries, *extra_entries],
        metrics.stamp_us if stamp_us is None else stamp_us,
    )


def refresh_live(
    raw_readings: DataFrame, store: ResultStore, as_of_us: int, rules: Rules = Rules()
) -> None:
    """Publish the live results from raw readings. With no live vehicles, counts are 0 and the timestamp is null."""
    publish_snapshot(
        store, live.live_snapshot(raw_readings, as_of_us, rules.live_s), rules, {}
    )


def refresh_historical(
    readings: DataFrame, store: ResultStore, as_of_us: int, rules: Rules = Rules()
) -> None:
    """Publish the historical results. The lists are empty if there are no readings."""
    with _stage_snapshot(readings, as_of_us, rules) as (totals, recent):
        stamp_us = get_latest_time_us(
            recent.filter(live.is_live(as_of_us, rules.live_s))
        )
        lists = build_historical_lists(
            recent, as_of_us, rules, ranking=top_vehicles(totals), totals=totals
        )
        store.publish(lists, {}, stamp_us)


def refresh_all(
    readings: DataFrame, store: ResultStore, as_of_us: int, rules: Rules = Rules()
) -> bool:
    """Publish all ten results in one commit. Return False without publishing if there are no readings yet."""
    with _stage_snapshot(readings, as_of_us, rules) as (totals, recent):
        if totals.isEmpty():
            return False
        lists = build_historical_lists(
            recent, as_of_us, rules, ranking=top_vehicles(totals), totals=totals
        )
        publish_snapshot(
            store, live.current_vehicles(recent, as_of_us, rules.live_s), rules, lists
        )
    return True


def digest(store: ResultStore) -> DataFrame:
    """Summarize the published results as one row per list entry and one row, with an empty ``item``, per count."""
    counts = store.counts().selectExpr(
        "metric", "''", "double(metric_value)", "stamp_us"
    )
    return build_list_digest(store.lists(), _METRIC_COLUMNS).union(counts)


def read_chart_data(
    store: ResultStore, range_name: str, clock_us: int | None = None
) -> DataFrame:
    """Read the published counts for a chart range ending at ``clock_us``, which defaults to the latest timestamp."""
    published = store.count_log().withColumn("site_id", F.lit(0))
    end_us = F.max("stamp_us") if clock_us is None else F.lit(clock_us)
    end_times = published.groupBy("site_id").agg(end_us.alias("clock_us"))
    history = polls.expand_history_by_range(
        polls.metric_history(published),
        end_times,
        {range_name: polls.CHART_RANGES_S[range_name]},
    )
    return polls.build_overview_chart(history).select(
        "stamp_us", "stamp_at", *polls.CHARTED_METRICS
    )


def quarantine(spark: SparkSession, root: str) -> ChangeLog:
    """Return the quarantine table of invalid records from the latest load of the keyed store."""
    return ChangeLog(spark, f"{root}/rejected_records", REJECTED_RECORD, ["record_key"])


def _quarantine_invalid(rejected: DataFrame, root: str) -> None:
    quarantine_log = quarantine(rejected.sparkSession, root)
    quarantine_log.replace(quarantine_log.next_batch(), rejected)


def load_store(records: DataFrame, root: str) -> DataFrame:
    """Parse the entire keyed store into typed readings, quarantining invalid records under ``root``."""
    _quarantine_invalid(get_rejected_records(records), root)
    return records_to_readings(parse_valid_keyed_records(records))


def refresh_from_store(
    records: DataFrame,
    store: ResultStore,
    as_of_us: int | None = None,
    rules: Rules = Rules(),
) -> bool:
    """Run a full refresh from the keyed store's records, quarantining invalid ones.

    ``as_of_us`` defaults to the timestamp of the latest record.
    """
    # Stage the parsed records, which is cheaper than parsing again. Only rejected records need their raw value.
    validated = parse_keyed_records(records).withColumn(
        "record_value", F.when(~F.col("valid"), F.col("record_value"))
    )
    with scratch_scope():
        parsed, metrics = materialize_and_observe(validated, newest_us=F.max("time_us"))

        def publish() -> bool:
            readings = dedupe_into_tracks(
                parsed.select(*READING.names, "record_key"), version="record_key"
            )
            return refresh_all(
                readings,
                store,
                metrics["newest_us"] if as_of_us is None else as_of_us,
                rules,
            )

        _, published = run_concurrently(
            store.spark,
            lambda: _quarantine_invalid(parsed.filter("NOT valid"), store.root),
            lambda: metrics["newest_us"] is not None and publish(),
        )
    return published


def log_scheduled_metrics(
    raw_readings: DataFrame,
    root: str,
    until_us: int | None = None,
    interval_s: float = 900,
    rules: Rules = Rules(),
) -> DataFrame:
    """Append the counts for every scheduled refresh that has not been logged yet, and return the full log.

    All pending refreshes are computed in one job, so backfilling after downtime costs no more than one refresh.
    If the store is still receiving data, pass the wall-clock time as ``until_us`` to exclude incomplete periods.
    """
    log_schema = schema(pass_us=LONG, **dict.fromkeys(COUNTS, LONG), stamp_us=LONG)
    log = ChangeLog(
        raw_readings.sparkSession, f"{root}/passes", log_schema, ["pass_us"]
    )
    batch_id = log.next_batch()
    last_logged_us = log.read().agg(F.max("pass_us")).first()[0] if batch_id else None
    pending = replay_scheduled_refreshes(
        raw_readings, interval_s, rules, last_logged_us
    )
    log.append(
        batch_id,
        pending if until_us is None else pending.filter(F.col("pass_us") <= until_us),
    )
    return log.read()
