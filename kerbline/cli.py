"""Command-line interface. Run ``python -m kerbline COMMAND`` or pass this file to ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.folders import scratch_scope, list_subfolders
from kerbline.functions.clock import seconds_to_us, wall_clock_us
from kerbline.jobs import refresh
from kerbline.jobs.history import ReadingHistory
from kerbline.jobs.roads import RoadTable
from kerbline.operators.polls import HISTORY_SIZE, CHART_RANGES_S, age_s
from kerbline.operators.readings import dedupe_into_tracks, get_latest_time_us
from kerbline.operators.reports import build_report
from kerbline.queries.catalog import QUERIES
from kerbline.rules import Rules
from kerbline.schemas import COUNTS, KEYED_RECORD, LANDED_READING, LISTS, METRIC_POLL
from kerbline.session import get_cluster_session, get_local_session
from kerbline.sources.changelog import list_superseded_folders
from kerbline.sources.messages import read_messages
from kerbline.sources.results import ResultStore
from kerbline.sources.road_file import read_road_lines
from kerbline.sources.tables import stream_files
from kerbline.streaming import alerts, totals, vehicles
from kerbline.streaming.ingest import Ingest, Subscriber
from kerbline.streaming.job import StreamJob
from kerbline.streaming.metrics import MetricHistory
from kerbline.streaming.monitor import Monitor, WallClockMonitor

Arguments = argparse.Namespace

_log = logging.getLogger("kerbline")
_STREAM_JOBS = {
    "kinematics": vehicles.Kinematics,
    "current-vehicles": vehicles.CurrentVehicles,
    "sessions": vehicles.Sessions,
    "fines": alerts.Fines,
    "ban-alerts": alerts.BanAlerts,
    "danger-alerts": alerts.DangerAlerts,
    "crash-alerts": alerts.CrashAlerts,
    "top-vehicles": totals.TopVehicles,
    "road-stats": totals.RoadStats,
    "road-traffic": totals.RoadTraffic,
    "metric-history": MetricHistory,
}


def _read_message_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_messages(
        spark, args.messages, args.format, streaming=True, max_files=args.max_files
    )


def _run_message_stream(job: StreamJob, args: Arguments) -> None:
    job.start(_read_message_stream(job.spark, args), args.every).awaitTermination()


def _resolve_as_of_us(args: Arguments) -> int | None:
    return wall_clock_us() if args.wall_clock else args.as_of_us


def _run_periodically(action: Callable[[], None], interval_s: float | None) -> None:
    action()
    while interval_s is not None:
        time.sleep(interval_s)
        action()


def _subscribe(spark: SparkSession, args: Arguments) -> None:
    """Stream messages into the keyed store."""
    job = Subscriber(spark, args.out)
    if args.seed:
        job.seed(spark.read.schema(KEYED_RECORD).parquet(args.seed))
    _run_message_stream(job, args)


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Stream messages into the validated reading history."""
    _run_message_stream(Ingest(spark, args.out), args)


def _monitor(spark: SparkSession, args: Arguments) -> None:
    """Stream messages in and keep the ten results under OUT/results current."""
    if _resolve_as_of_us(args) is None:
        _run_message_stream(Monitor(spark, args.out, args.rules), args)
    else:
        job = WallClockMonitor(
            spark, args.out, args.rules, lambda: _resolve_as_of_us(args)
        )
        _run_periodically(
            lambda: job.run_pass(_read_message_stream(spark, args)), args.every
        )


def _run_stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on landed readings (or on metric polls for metric-history)."""
    extra_args = []
    if args.job == "road-traffic":
        if not args.roads:
            raise SystemExit("road-traffic needs --roads")
        extra_args.append(RoadTable(spark, args.roads).read())
    input_schema = METRIC_POLL if args.job == "metric-history" else LANDED_READING
    stream_df = stream_files(spark, args.input, input_schema, max_files=args.max_files)
    job = _STREAM_JOBS[args.job](spark, args.out, *extra_args)
    job.start(stream_df, args.every).awaitTermination()
    job.result().show()


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Publish the ten results from the keyed store or from the reading history."""
    store = ResultStore(spark, args.out)

    def publish(as_of_us: int | None) -> bool:
        if args.history:
            readings = ReadingHistory(spark, args.history).scan(as_of_us)
            effective_as_of_us = (
                get_latest_time_us(readings) if as_of_us is None else as_of_us
            )
            tracks = dedupe_into_tracks(readings)
            return effective_as_of_us is not None and refresh.refresh_all(
                tracks, store, effective_as_of_us, args.rules
            )
        if args.store:
            records = Subscriber(spark, args.store).result()
        else:
            records = spark.read.schema(KEYED_RECORD).parquet(args.dump)
        return refresh.refresh_from_store(records, store, as_of_us, args.rules)

    def refresh_once() -> None:
        if not publish(_resolve_as_of_us(args)):
            _log.info("no readings yet, so nothing is published")

    _run_periodically(refresh_once, args.every)


def _log_metrics(spark: SparkSession, args: Arguments) -> None:
    """Log the live counts for each completed period that has not been logged yet."""

    def log_pending_periods() -> None:
        landed_df = spark.read.schema(LANDED_READING).parquet(args.readings)
        refresh.log_scheduled_metrics(
            landed_df,
            args.out,
            wall_clock_us() - seconds_to_us(args.grace),
            args.period,
        )

    _run_periodically(log_pending_periods, args.every)


def _load_roads(spark: SparkSession, args: Arguments) -> None:
    """Merge a road file into the road table."""
    RoadTable(spark, args.out).load(read_road_lines(spark, args.file)).groupBy(
        "action"
    ).count().show()


def _show(spark: SparkSession, args: Arguments) -> None:
    """Print a published result in dashboard format, along with its age."""
    store = ResultStore(spark, args.results)
    if args.name in LISTS:
        build_report(store.lists([args.name])[args.name], args.name, args.whole).show(
            args.rows, truncate=False
        )
    else:
        store.counts().filter(F.col("metric") == args.name).drop("stamp_us").show()
    timestamp_df = store.stamps().filter(F.col("result_name") == args.name)
    age = age_s(F.lit(wall_clock_us()))
    timestamp_df.select(
        F.timestamp_micros("stamp_us").alias("stamp"), age.alias("age_s")
    ).show(truncate=False)


def _chart(spark: SparkSession, args: Arguments) -> None:
    """Print the overview chart data: published counts over a time range ending at the as-of time."""
    chart_df = refresh.read_chart_data(
        ResultStore(spark, args.results), args.range, _resolve_as_of_us(args)
    )
    chart_df.orderBy("stamp_us").drop("stamp_us").show(HISTORY_SIZE, truncate=False)


def _list_superseded(spark: SparkSession, args: Arguments) -> None:
    """List a job's folders from earlier runs that are no longer read, so a retention task can delete them."""
    for root in (args.out, f"{args.out}/results"):
        superseded_paths = [
            path
            for table in list_subfolders(spark, root)
            for path in list_superseded_folders(spark, table)
        ]
        for path in superseded_paths + ResultStore(spark, root).superseded_editions():
            print(path)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run any query on a folder of input tables."""
    query = QUERIES[args.name]
    cli_options = {
        "out_dir": args.out,
        "as_of_us": args.as_of_us,
        "source": args.source,
    }
    options = {name: value for name, value in cli_options.items() if value is not None}
    if unsupported := options.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{args.name} takes no {', '.join(sorted(unsupported))}")
    with scratch_scope():
        result = query(spark, args.data, **options)
        if args.save:
            result.write.parquet(args.save)
        else:
            result.show(args.rows)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kerbline", description="Highway telemetry analytics on Spark."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, tuned for small tables",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")

    def add_command(
        name: str, handler: Callable[[SparkSession, Arguments], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_job_command(
        name: str, handler: Callable[[SparkSession, Arguments], None]
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument(
            "--out", required=True, help="the job's folder; give it again to resume"
        )
        subparser.add_argument(
            "--every",
            type=float,
            metavar="SECONDS",
            help="keep running; by default, stop when done",
        )
        return subparser

    def add_stream_command(
        name: str, handler: Callable[[SparkSession, Arguments], None]
    ) -> argparse.ArgumentParser:
        subparser = add_job_command(name, handler)
        subparser.add_argument(
            "messages", help="a folder in which message files land, or one file"
        )
        subparser.add_argument(
            "--format", choices=["parquet", "text"], default="parquet"
        )
        subparser.add_argument("--max-files", type=int, help="files per micro-batch")
        return subparser

    add_stream_command("subscribe", _subscribe).add_argument(
        "--seed", help="Parquet records that a new store starts from"
    )
    add_stream_command("ingest", _ingest)

    follow_parser = add_job_command("follow", _run_stream)
    follow_parser.add_argument("job", choices=_STREAM_JOBS)
    follow_parser.add_argument(
        "input", help="a folder in which Parquet files land, or one file"
    )
    follow_parser.add_argument("--max-files", type=int, help="files per micro-batch")
    follow_parser.add_argument(
        "--roads", help="the folder of the road table, for road-traffic"
    )

    monitor_parser = add_stream_command("monitor", _monitor)
    refresh_parser = add_job_command("refresh", _refresh)
    for command_parser in (monitor_parser, refresh_parser):
        command_parser.add_argument(
            "--rules",
            type=Rules.from_json,
            default=Rules(),
            help="other thresholds, as JSON",
        )
    source_group = refresh_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--store", help="the folder of a subscribe job")
    source_group.add_argument("--history", help="the folder of an ingest job")
    source_group.add_argument("--dump", help="the keyed store's records as Parquet")

    metrics_parser = add_job_command("log-passes", _log_metrics)
    metrics_parser.add_argument("readings", help="landed readings as Parquet")
    metrics_parser.add_argument(
        "--period",
        type=float,
        default=900,
        metavar="SECONDS",
        help="the time between passes",
    )
    metrics_parser.add_argument(
        "--grace",
        type=float,
        default=60,
        metavar="SECONDS",
        help="the time that rows take to land",
    )

    roads_parser = add_command("load-roads", _load_roads)
    roads_parser.add_argument("file")
    roads_parser.add_argument(
        "--out", required=True, help="the folder of the road table"
    )

    show_parser = add_command("show", _show)
    show_parser.add_argument("name", choices=[*COUNTS, *LISTS])
    show_parser.add_argument(
        "--results", required=True, help="the folder that the results are published in"
    )
    show_parser.add_argument(
        "--whole", action="store_true", help="do not cut a list to its preview"
    )
    show_parser.add_argument(
        "--rows", type=int, default=100, help="how many rows to print"
    )

    chart_parser = add_command("chart", _chart)
    chart_parser.add_argument(
        "--results", required=True, help="the folder that the results are published in"
    )
    chart_parser.add_argument("--range", choices=CHART_RANGES_S, default="10s")
    for as_of_parser in (monitor_parser, refresh_parser, chart_parser):
        clock_group = as_of_parser.add_mutually_exclusive_group()
        clock_group.add_argument(
            "--as-of-us",
            type=int,
            help="a fixed clock; by default it is the newest reading",
        )
        clock_group.add_argument(
            "--wall-clock",
            action="store_true",
            help="let time go on while the feed is silent",
        )

    add_command("superseded", _list_superseded).add_argument(
        "--out", required=True, help="the job's folder"
    )

    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="the folder of the input tables"
    )
    query_parser.add_argument(
        "--out", help="where a query that keeps tables keeps them"
    )
    query_parser.add_argument(
        "--as-of-us", type=int, help="the moment, for snapshot_as_of"
    )
    query_parser.add_argument("--source", help="the first road, for fastest_routes")
    query_parser.add_argument(
        "--save", help="write the result to this new Parquet folder"
    )
    query_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print otherwise"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    _log.setLevel(logging.INFO)
    args.run(
        SparkSession.getActiveSession()
        or (get_local_session(args.local) if args.local else get_cluster_session()),
        args,
    )


if __name__ == "__main__":
    main()
