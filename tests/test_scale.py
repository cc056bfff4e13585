"""Scalability tests that check query plans, shuffle volume and partition sizes."""

from __future__ import annotations

import os
import uuid
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from kerbline.folders import create_scratch_folder, scratch_scope
from kerbline.jobs import refresh
from kerbline.jobs.history import ReadingHistory
from kerbline.operators import danger, live, motion, readings, speeding, travel
from kerbline.operators.repair import REPAIRABLE_KINEMATICS, repair_kinematics
from kerbline.plans.staging import materialize, run_concurrently, staged
from kerbline.queries.catalog import QUERIES
from kerbline.rules import BanRule
from kerbline.sources.changelog import create_empty_table
from kerbline.sources.messages import WIRE_LAYOUT
from kerbline.sources.results import ResultStore
from kerbline.sources.tables import read_table
from kerbline.streaming.alerts import CrashAlerts, DangerAlerts, Fines
from kerbline.streaming.monitor import Monitor
from tests.support import (
    add_ingest_metadata,
    assert_tables_equal,
    run_reference_query,
    collect_plan_metrics,
    reading,
    run_sql,
    settings,
    collect_stage_metrics,
    values,
    write_tables,
)

NUM_ROWS = 90_000


@pytest.fixture(scope="module")
def feed(spark):
    """Three hours of skewed traffic: a third of the rows share one plate, and another third are versions of one row."""
    return materialize(
        spark.range(NUM_ROWS).selectExpr(
            "IF(id % 3 = 1, id % 30, id) AS seq",
            "CASE id % 3 WHEN 0 THEN 'van' WHEN 1 THEN 'echo' ELSE string(id div 300) END AS car_plate",
            "IF(id % 3 = 1, 0, id * 120000) AS time_us",
            "'A1' AS road_name",
            "0 AS car_lane",
            "int(IF(id % 3 = 1, id % 30, id % 500)) AS car_length",
            "500 AS road_length",
            "15 AS speed_limit",
        )
    )


def get_max_partition_rows(spark, df) -> int:
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"},
    ):
        partitioned_df = materialize(df.withColumn("task", F.spark_partition_id()))
        return max(values(partitioned_df.groupBy("task").count(), "count"))


def count_shuffled_rows(df) -> int:
    return sum(
        metrics["shuffleRecordsWritten"]
        for name, metrics in collect_plan_metrics(df)
        if name == "Exchange"
    )


def test_deduplication_is_exact_and_reduces_rows_before_shuffle(feed):
    expected_df = readings.dedupe_readings(feed)
    assert values(expected_df.where("car_plate = 'echo'"), "car_length") == [28]
    for deduped_df in (
        expected_df,
        readings.dedupe_into_tracks(feed),
        readings.dedupe_with_version_count(feed),
    ):
        assert count_shuffled_rows(deduped_df) < 0.68 * NUM_ROWS
        assert_tables_equal(deduped_df.select(*feed.columns), expected_df)
    multi_version_df = readings.dedupe_with_version_count(feed).where("n_versions > 1")
    assert values(multi_version_df, "car_plate", "n_versions") == [("echo", 10)]


def test_hot_plate_is_spread_across_partitions(spark, feed):
    kinematics_df = motion.kinematics(readings.dedupe_into_tracks(feed))
    assert get_max_partition_rows(spark, kinematics_df) < NUM_ROWS / 15
    assert (
        get_max_partition_rows(spark, danger.risk_scores(kinematics_df)) < NUM_ROWS / 15
    )


@pytest.fixture
def small_tasks(monkeypatch) -> int:
    monkeypatch.setattr("kerbline.plans.skew.TASK_ROWS", 4000)
    return 4000


def get_peak_avg_rows_per_task(spark, action) -> float:
    """Return the highest average number of shuffle rows read per task across the stages of ``action``."""
    return max(
        stage.shuffleReadRecords() / stage.numTasks()
        for stage in collect_stage_metrics(spark, action)
    )


def test_origin_destination_task_count_scales_with_history_size(
    spark, feed, small_tasks
):
    journeys_df = travel.aggregate_origin_destination(readings.dedupe_into_tracks(feed))
    assert get_peak_avg_rows_per_task(spark, journeys_df.toArrow) <= small_tasks
    assert_tables_equal(
        journeys_df, travel.aggregate_origin_destination(readings.dedupe_readings(feed))
    )


def test_risk_score_task_count_scales_with_history_size(request, spark, feed):
    dense_df = feed.withColumn("time_us", F.expr("time_us div 100"))
    kinematics_df = materialize(
        motion.kinematics(readings.dedupe_into_tracks(dense_df))
    )
    expected = danger.risk_scores(kinematics_df).toArrow()
    rows_per_task = request.getfixturevalue("small_tasks")
    assert (
        get_peak_avg_rows_per_task(
            spark,
            lambda: assert_tables_equal(danger.risk_scores(kinematics_df), expected),
        )
        <= 1.2 * rows_per_task
    )


@pytest.fixture(scope="module")
def burst_dir(tmp_path_factory, awkward_tables) -> str:
    """The edge-case tables plus one hot plate that sends most of the rows within a single minute."""
    burst = [
        reading(
            "van",
            n / 150 - 65,
            n // 7 % 60 * (n % 4000 > 1800),
            seq=10**6 + n,
            road_name=f"A{1 + n // 4100}",
        )
        for n in range(9500)
    ]
    tables = {
        **awkward_tables,
        "readings": awkward_tables["readings"] + add_ingest_metadata(burst),
    }
    return write_tables(tmp_path_factory.mktemp("burst"), **tables)


def test_one_minute_burst_is_spread_across_partitions(spark, burst_dir):
    assert (
        get_max_partition_rows(spark, QUERIES["kinematics"](spark, burst_dir))
        < 9500 / 6
    )


def test_rolling_rules_and_repairs_spread_burst_across_partitions(spark, burst_dir):
    kinematics_df = materialize(QUERIES["kinematics"](spark, burst_dir))
    assert get_max_partition_rows(spark, danger.risk_scores(kinematics_df)) < 9500 / 6
    banned_df = speeding._find_banned_readings(
        kinematics_df.withColumn("speed_limit", F.lit(1)), BanRule()
    )
    assert get_max_partition_rows(spark, banned_df) < 9500 / 6
    incoming_df = readings.dedupe_readings(read_table(spark, burst_dir, "readings"))
    assert (
        get_max_partition_rows(
            spark,
            repair_kinematics(
                create_empty_table(spark, REPAIRABLE_KINEMATICS), incoming_df
            ),
        )
        < 9500 / 6
    )


@pytest.mark.parametrize(
    "name",
    ["risk_score_history", "ban_periods", "stream_ban_alerts", "stream_danger_alerts"],
)
def test_rolling_rules_match_reference_when_all_plates_are_hot_keys(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(readings, "hot_key_test", lambda df, keys: F.lit(True))
    assert_tables_equal(
        QUERIES[name](spark, awkward_dir), run_reference_query(name, awkward_dir)
    )


@pytest.mark.parametrize(
    "name",
    ["kinematics", "trips", "standstills", "speeding_episodes", "tailgating_history"],
)
def test_shorter_time_slices_preserve_results(spark, burst_dir, name):
    assert_tables_equal(
        QUERIES[name](spark, burst_dir), run_reference_query(name, burst_dir)
    )


def test_hot_cell_is_spread_across_partitions(spark):
    jam_df = spark.range(NUM_ROWS).selectExpr(
        "concat('FLEET-', id) AS car_plate",
        "'A1' AS road_name",
        "0 AS car_lane",
        "499 AS car_length",
        "1D AS speed",
    )
    assert (
        get_max_partition_rows(spark, live.with_collision_risk(jam_df)) < NUM_ROWS / 8
    )


def test_skew_detection_splits_only_hot_lane_and_preserves_followers(spark):
    traffic_df = spark.range(NUM_ROWS).selectExpr(
        "concat('FLEET-', id) AS car_plate",
        "CASE WHEN id % 5 = 0 THEN 'jam' WHEN id % 997 > 0 THEN string(id % 997) END AS road_name",
        "IF(id % 11 = 0, NULL, 0) AS car_lane",
        "int(IF(id % 5 = 0, 499, nullif(id % 13, 0))) AS car_length",
        "double(nullif(id % 17, 0)) AS speed",
    )
    followers_df = live.with_follower(traffic_df, census=traffic_df)
    assert_tables_equal(followers_df, live.with_follower(traffic_df))
    assert get_max_partition_rows(spark, followers_df) < NUM_ROWS / 12
    assert count_shuffled_rows(followers_df) < 1.5 * NUM_ROWS


def test_backtest_shuffles_history_once_by_plate_and_once_by_lane(spark, sample_dir):
    n_rows = run_sql("SELECT seq FROM readings", sample_dir).num_rows
    persisted_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    stages = collect_stage_metrics(
        spark,
        lambda: QUERIES["collision_warning_backtest"](spark, sample_dir).toArrow(),
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) <= 2 * n_rows
    assert sum(stage.shuffleReadRecords() for stage in stages) <= 2 * n_rows
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_before


@pytest.fixture(scope="module")
def ragged_dir(tmp_path_factory, awkward_tables) -> str:
    """The edge-case tables plus a short burst with nulls in each field. All readings and messages are duplicated."""
    fields = [
        "car_plate",
        "time_us",
        "road_name",
        "car_lane",
        "car_length",
        "road_length",
        "speed_limit",
    ]
    burst = [
        reading("van", n / 2000, n % 400, seq=10**6 + n, car_lane=int(n % 9 == 0))
        for n in range(4500)
    ]
    for n, field in enumerate(3 * fields):
        burst[200 * n][field] = None
    duplicated = {
        "readings": 2 * (awkward_tables["readings"] + add_ingest_metadata(burst)),
        "messages": 2 * awkward_tables["messages"],
    }
    return write_tables(
        tmp_path_factory.mktemp("ragged"), **{**awkward_tables, **duplicated}
    )


def test_backtest_handles_nulls_duplicates_and_bursts(spark, ragged_dir):
    name = "collision_warning_backtest"
    assert_tables_equal(
        QUERIES[name](spark, ragged_dir), run_reference_query(name, ragged_dir)
    )


@pytest.mark.parametrize(
    ("name", "times"),
    [
        ("n_cars", 0.15),
        ("over_speed", 0.2),
        ("banned_vehicles", 0.2),
        ("enrich_with_roads", 0),
        ("approx_vehicle_counts", 0.05),
        ("kinematics", 1.2),
        ("road_stats", 1.2),
        ("top_vehicles", 1.1),
        ("trips", 1.1),
        ("standstills", 1.1),
        ("vehicles_approaching_standstills", 1.2),
    ],
)
def test_query_shuffle_to_input_ratio_is_bounded(spark, sample_dir, name, times):
    n_rows = run_sql("SELECT seq FROM readings", sample_dir).num_rows
    assert count_shuffled_rows(QUERIES[name](spark, sample_dir)) <= times * n_rows


def test_metric_history_shuffles_polls_at_most_twice(spark, sample_dir):
    n_polls = run_sql("SELECT seq FROM metric_polls", sample_dir).num_rows
    assert (
        count_shuffled_rows(QUERIES["metric_history"](spark, sample_dir)) <= 2 * n_polls
    )


def test_refresh_shuffles_store_once(spark, sample_dir, tmp_path, monkeypatch):
    shuffle_counts = []
    records_df = read_table(spark, sample_dir, "keyed_records")
    monkeypatch.setattr(
        refresh,
        "refresh_all",
        lambda df, *_: shuffle_counts.append(
            count_shuffled_rows(motion.kinematics(df))
        ),
    )
    refresh.refresh_from_store(records_df, ResultStore(spark, str(tmp_path)))
    assert 0 < sum(shuffle_counts) <= 1.3 * records_df.count()


@pytest.mark.parametrize(("filter_slots", "times"), [(1 << 22, 0.1), (1, 1.1)])
def test_store_and_merge_each_shuffle_history_at_most_once(
    spark, tmp_path, monkeypatch, filter_slots, times
):
    def count_shuffle_writes(action) -> int:
        return sum(
            stage.shuffleWriteRecords()
            for stage in collect_stage_metrics(spark, action)
        )

    def merge() -> None:
        action_counts_df = history.merge(messages_df).groupBy("action").count()
        assert values(action_counts_df) == [("kept", NUM_ROWS - 90), ("updated", 90)]

    monkeypatch.setattr("kerbline.plans.joins._FILTER_SLOTS", filter_slots)
    landed_df = spark.range(NUM_ROWS).selectExpr(
        "id AS seq",
        "timestamp_seconds(0) AS received_at",
        "string(id % 300) AS car_plate",
        "id * 2000000 AS time_us",
        "'A1' AS road_name",
        *[
            f"1 AS {name}"
            for name in ("car_lane", "car_length", "road_length", "speed_limit")
        ],
    )
    corrected_df = landed_df.where("seq < 45000 AND seq % 500 = 0").withColumn(
        "car_lane", F.lit(2)
    )
    messages_df = corrected_df.select(
        "seq",
        "received_at",
        F.lit("message").alias("kind"),
        WIRE_LAYOUT.format().alias("payload"),
    )
    history = ReadingHistory(spark, str(tmp_path))
    assert count_shuffle_writes(lambda: history.store(landed_df)) <= 1.1 * NUM_ROWS
    assert len(history.scan().inputFiles()) <= 10
    assert count_shuffle_writes(merge) <= times * NUM_ROWS


def count_input_rows(spark, action) -> int:
    """Return the number of rows that ``action`` reads from files, according to Spark's stage metrics."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )


def test_merge_avoids_extra_scans_to_count_rows_or_dates(spark, sample_dir):
    n_rows, n_messages = (
        run_sql(f"SELECT seq FROM {table}", sample_dir).num_rows
        for table in ("readings", "messages")
    )
    n_read = count_input_rows(
        spark,
        lambda: QUERIES["merge_messages_into_readings"](spark, sample_dir).toArrow(),
    )
    assert n_read <= 5 * n_rows + 8 * n_messages


@pytest.mark.parametrize("reopened", [False, True])
def test_merge_task_count_scales_with_history_size(
    request, spark, sample_dir, tmp_path, monkeypatch, reopened
):
    history = ReadingHistory(spark, str(tmp_path))
    history.store(read_table(spark, sample_dir, "readings"))
    if reopened:
        history = ReadingHistory(spark, str(tmp_path))
    monkeypatch.setattr("kerbline.plans.joins._FILTER_SLOTS", 1)
    rows_per_task = request.getfixturevalue("small_tasks")
    resent_df = history.scan().where("hash(seq) % 500 = 0")
    messages_df = resent_df.select(
        "seq",
        "received_at",
        F.lit("message").alias("kind"),
        WIRE_LAYOUT.format().alias("payload"),
    )
    assert (
        get_peak_avg_rows_per_task(spark, lambda: history.merge(messages_df))
        <= rows_per_task
    )


def test_merge_handles_nulls_duplicates_and_bursts(spark, ragged_dir):
    name = "merge_messages_into_readings"
    assert_tables_equal(
        QUERIES[name](spark, ragged_dir), run_reference_query(name, ragged_dir)
    )


def test_danger_alerts_scan_kinematics_three_times_and_hot_plates_four_more(
    spark, feed, tmp_path
):
    backlog_df = materialize(
        feed.where("car_plate <> 'echo'").withColumn(
            "received_at", F.timestamp_micros("time_us")
        )
    )
    n_rows = backlog_df.count()
    n_hot_rows = backlog_df.where("car_plate = 'van'").count()
    n_read = count_input_rows(
        spark, lambda: DangerAlerts(spark, str(tmp_path)).process(backlog_df, 0)
    )
    # The backlog itself is also scanned three times, and a few plates share the hot plate's hash slot.
    assert n_read <= 6 * n_rows + 4.1 * n_hot_rows


def test_danger_alerts_handle_nulls_duplicates_and_bursts(spark, ragged_dir):
    name = "stream_danger_alerts"
    alerts_df = QUERIES[name](spark, ragged_dir)
    assert "van" in values(alerts_df, "car_plate")
    assert_tables_equal(alerts_df, run_reference_query(name, ragged_dir))


@pytest.mark.parametrize("job_class", [Monitor, Fines])
def test_small_batch_input_rows_stay_bounded_when_history_grows_tenfold(
    spark, tmp_path, job_class
):
    def make_batch(start_s: int, end_s: int):
        readings_df = spark.range(
            120 * start_s // 10, 120 * end_s // 10, numPartitions=2
        ).selectExpr(
            "id AS seq",
            "timestamp_seconds(0) AS received_at",
            "string(id % 120) AS car_plate",
            "(id div 120) * 10000000 AS time_us",
            "concat('A', id % 7) AS road_name",
            "0 AS car_lane",
            "int(id div 120 % 2 * 400) AS car_length",
            "500 AS road_length",
            "15 AS speed_limit",
        )
        messages_df = readings_df.select(
            "seq",
            "received_at",
            F.lit("message").alias("kind"),
            WIRE_LAYOUT.format().alias("payload"),
        )
        return messages_df if job_class is Monitor else readings_df

    def measure_rows_read(history_hours: int) -> int:
        job = job_class(spark, str(tmp_path / str(history_hours)))
        now_s = 100 * 3600
        job.process(make_batch(now_s - history_hours * 3600, now_s), 0)
        job.process(make_batch(now_s, now_s + 10), 1)
        return count_input_rows(
            spark, lambda: job.process(make_batch(now_s + 10, now_s + 30), 2)
        )

    # Allow some overhead: more tasks write a larger load, and each task's hourly file is scanned from a page boundary.
    n_read_1h = measure_rows_read(1)
    n_read_10h = measure_rows_read(10)
    assert 0 < n_read_10h <= 1.25 * n_read_1h


@pytest.mark.parametrize(
    "name",
    [
        "overview",
        "dangerous_driving",
        "crash_events",
        "load_vehicle_lists",
        "heavy_reporters",
    ],
)
def test_plans_have_no_python_udfs_or_cross_joins(spark, sample_dir, name):
    operators = {
        operator
        for operator, _ in collect_plan_metrics(QUERIES[name](spark, sample_dir))
    }
    assert not [
        op
        for op in operators
        if any(
            keyword in op for keyword in ("Python", "Pandas", "Cartesian", "NestedLoop")
        )
    ]


def test_live_counts_push_down_time_filter_and_prune_columns(spark, sample_dir, capsys):
    QUERIES["n_cars"](spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThan(time_us," in plan
    assert "ReadSchema: struct<seq:bigint,car_plate:string,time_us:bigint>" in plan


def test_staged_data_is_stored_in_checkpoint_dir_until_released(spark):
    with staged(spark.range(3)) as staged_df:
        files = staged_df.inputFiles()
        assert all(spark.conf.get("spark.checkpoint.dir") in path for path in files)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(*files)


def test_scratch_scope_removes_only_data_staged_within_it(spark, awkward_dir):
    outer_df = materialize(spark.range(3))
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    entries_before = set(os.listdir(checkpoint_dir))
    with scratch_scope():
        assert not QUERIES["fastest_routes"](spark, awkward_dir).isEmpty()
        run_concurrently(spark, lambda: materialize(outer_df))
        assert set(os.listdir(checkpoint_dir)) > entries_before
    assert set(os.listdir(checkpoint_dir)) == entries_before and outer_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "stage")
