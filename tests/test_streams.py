"""Tests that streaming jobs match batch results regardless of delivery order, batch boundaries and failures."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kerbline.schemas import METRIC_POLL, TABLES
from kerbline.sources.changelog import ChangeLog
from kerbline.sources.messages import read_messages
from kerbline.sources.tables import read_table, stream_files
from kerbline.streaming import alerts, ingest, totals, vehicles
from kerbline.streaming.job import StreamJob
from kerbline.streaming.metrics import MetricHistory
from kerbline.streaming.monitor import Monitor, WallClockMonitor
from tests.support import (
    create_arrow_table,
    at,
    create_df,
    micros_to_datetime,
    create_landed_df,
    reading,
    get_selected_test_params,
    values,
    write_tables,
)

JOBS = {
    "subscribe_to_store": ("messages", ingest.Subscriber),
    "ingest_stream": ("messages", ingest.Ingest),
    "stream_feed_health": ("messages", ingest.FeedHealth),
    "monitor": ("messages", Monitor),
    "collect_metric_history": ("metric_polls", MetricHistory),
    "stream_kinematics": ("readings", vehicles.Kinematics),
    "stream_current_vehicles": ("readings", vehicles.CurrentVehicles),
    "stream_vehicle_sessions": ("readings", vehicles.Sessions),
    "stream_fines": ("readings", alerts.Fines),
    "stream_ban_alerts": ("readings", alerts.BanAlerts),
    "stream_danger_alerts": ("readings", alerts.DangerAlerts),
    "stream_crash_alerts": ("readings", alerts.CrashAlerts),
    "stream_top_vehicles": ("readings", totals.TopVehicles),
    "stream_road_stats": ("readings", totals.RoadStats),
    "stream_road_traffic": ("readings", totals.RoadTraffic),
}


def write_input_batches(rows: list[dict], table: str, input_dir: Path) -> list[dict]:
    """Write rows in random order to three overlapping files. The last is small, so it leaves most rows unchanged."""
    rows = random.Random(7).sample(rows, len(rows))
    batches = [
        rows[: len(rows) // 2],
        rows[len(rows) // 2 - 30 : -40],
        rows[-40:] + rows[:5],
    ]
    input_dir.mkdir()
    for batch_id, batch in enumerate(batches):
        pq.write_table(
            create_arrow_table(batch, TABLES[table]),
            input_dir / f"part-{batch_id}.parquet",
        )
    return [row for batch in batches for row in batch]


@pytest.fixture(scope="module")
def survivors(request, spark, awkward_tables, tmp_path_factory):
    """Each selected job after it was crashed half way through a batch and restarted. Several run side by side."""
    failing_roots: set[str] = set()
    original_append = ChangeLog.append

    def append_then_crash(log, batch_id, *args, **kwargs):
        original_append(log, batch_id, *args, **kwargs)
        if batch_id == 1 and log.path.startswith(tuple(failing_roots)):
            raise OSError("lost the cluster half way through a batch")

    def crash_and_restart(name: str, work_dir: Path) -> tuple[StreamJob, str]:
        table, job_class = JOBS[name]
        delivered_rows = write_input_batches(
            awkward_tables[table], table, work_dir / "inbox"
        )
        data_dir = write_tables(
            work_dir / "all", **{**awkward_tables, table: delivered_rows}
        )
        root = str(work_dir / "job")

        def run_job() -> StreamJob:
            extra_args = (
                [read_table(spark, data_dir, "roads")]
                if job_class is totals.RoadTraffic
                else []
            )
            job = job_class(spark, root, *extra_args)
            if job_class is ingest.Subscriber:
                job.seed(read_table(spark, data_dir, "keyed_records"))
            job.drain(
                stream_files(spark, str(work_dir / "inbox"), TABLES[table], max_files=1)
            )
            return job

        failing_roots.add(root)
        with pytest.raises(StreamingQueryException, match="lost the cluster"):
            run_job()
        failing_roots.remove(root)
        return run_job(), data_dir

    job_names = [params["name"] for params in get_selected_test_params(request)]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(ChangeLog, "append", append_then_crash)
        patch.setattr("kerbline.sources.changelog.COMPACT_EVERY", 2)
        yield {
            name: pool.submit(crash_and_restart, name, tmp_path_factory.mktemp(name))
            for name in job_names
        }


@pytest.mark.parametrize(("settle_s", "first_minute"), [(None, 2), (600, 1)])
def test_feed_health_drops_late_messages_only_with_watermark(
    spark, tmp_path, settle_s, first_minute
):
    (tmp_path / "inbox").mkdir()
    stream_df = stream_files(spark, str(tmp_path / "inbox"), TABLES["messages"])
    for batch_id, arrival_times in enumerate([[0, 3600], [30]]):
        rows = [
            {
                "seq": t,
                "received_at": micros_to_datetime(at(t)),
                "kind": "message",
                "payload": "",
            }
            for t in arrival_times
        ]
        pq.write_table(
            create_arrow_table(rows, TABLES["messages"]),
            tmp_path / "inbox" / f"{batch_id}.parquet",
        )
        counts_df = ingest.FeedHealth(spark, str(tmp_path / "job"), settle_s).drain(
            stream_df
        )
    assert values(counts_df, "minute_us", "n_messages") == [
        (at(0), first_minute),
        (at(3600), 1),
    ]


def test_corrected_reading_retracts_fine(spark, tmp_path):
    job = alerts.Fines(spark, str(tmp_path))
    job.process(create_landed_df(spark, [reading("X", 0, 0), reading("X", 1, 90)]), 0)
    assert values(job.result()) == [("X", 1, at(1))]
    job.process(create_landed_df(spark, [reading("X", 1, 9, seq=5)]), 1)
    assert job.result().isEmpty()


def test_alert_is_written_once_and_retracted_after_correction(spark, tmp_path):
    # The ten episodes cross an hour boundary, so they span two blocks of the stored kinematics.
    stop_and_go_rows = [reading("X", n * 0.4 - 4, (n + 1) // 2 * 20) for n in range(20)]
    job = alerts.BanAlerts(spark, str(tmp_path))
    job.process(create_landed_df(spark, stop_and_go_rows), 0)
    job.process(create_landed_df(spark, [reading("X", 4, 200)]), 1)
    assert (
        values(job.result(), "time_us") == [at(3.6)] and job.alerts.changes(1).isEmpty()
    )
    job.process(
        create_landed_df(
            spark, [{**stop_and_go_rows[1], "speed_limit": 99, "seq": 50}]
        ),
        2,
    )
    assert job.result().isEmpty()


def test_metric_history_evicts_old_polls_and_handles_late_arrivals(spark, tmp_path):
    def create_polls_df(stamps_by_seq: dict[int, int]):
        rows = [
            {"seq": seq, "site_id": 1, "metric": "n_cars", "stamp_us": stamp_us}
            for seq, stamp_us in stamps_by_seq.items()
        ]
        return create_df(spark, rows, METRIC_POLL)

    job = MetricHistory(spark, str(tmp_path), limit=2)
    job.process(create_polls_df({10: 1, 20: 2, 30: 3, 40: 4, 50: 5}), 0)
    assert values(job.polls.read(), "seq") == [30, 40, 50]
    job.process(create_polls_df({25: 4, 35: 4}), 1)
    assert values(job.result(), "seq", "stamp_us") == [(35, 4), (50, 5)]


def test_top_vehicles_updates_when_rank_rises_or_falls(spark, tmp_path):
    job = totals.TopVehicles(spark, str(tmp_path))
    plates = [f"P{n:03}" for n in range(110)]
    job.process(
        create_landed_df(
            spark,
            [
                reading(plate, n, road_name=f"A{n}")
                for plate in plates
                for n in range(2)
            ],
        ),
        0,
    )
    job.process(create_landed_df(spark, [reading("P109", 5, road_name="B")]), 1)
    assert values(job.result(), "car_plate") == [*plates[:99], "P109"]
    job.process(
        create_landed_df(spark, [reading("P000", 1, road_name="A0", seq=999)]), 2
    )
    assert values(job.result(), "car_plate") == [*plates[1:100], "P109"]


def test_vehicles_expire_by_wall_clock_and_not_by_future_timestamps(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    stream_df = read_messages(spark, str(tmp_path / "inbox"), "text", streaming=True)

    def run_monitor_at(clock_s: float, *lines: str) -> list[str]:
        if lines:
            (tmp_path / "inbox" / f"{clock_s}.txt").write_text("\n".join(lines))
        job = WallClockMonitor(
            spark, str(tmp_path / "job"), clock=lambda: round(clock_s * 10**6)
        )
        job.run_pass(stream_df)
        return values(job.results.lists()["list_dangerous_cars"], "car_plate")

    assert run_monitor_at(159.999999, "100,A1,X,0,0,500,15") == ["X"]
    assert run_monitor_at(160) == []
    assert run_monitor_at(205, "200,A1,X,0,9,500,15", "9999999999,A1,F,0,0,500,15") == [
        "F",
        "X",
    ]
    counts_df = (
        Monitor(spark, str(tmp_path / "job"))
        .results.count_log()
        .filter("metric = 'n_cars'")
    )
    assert values(counts_df, "seq", "metric_value", "stamp_us") == [
        (0, 1, 10**8),
        (1, 0, 10**8),
        (2, 2, 9999999999 * 10**6),
    ]
