"""Tests for batch job output tables and idempotent reruns."""

from __future__ import annotations

from datetime import date

from kerbline.jobs import refresh
from kerbline.jobs.history import ReadingHistory, TieredHistory, archive_old_readings
from kerbline.jobs.kinematics import KinematicsTable
from kerbline.jobs.roads import RoadTable
from kerbline.operators.motion import kinematics
from kerbline.operators.readings import dedupe_readings
from kerbline.queries import feed, streams
from kerbline.queries.definitions import load_sql_definition
from kerbline.schemas import KINEMATICS, LANDED_READING, READING
from kerbline.sources.tables import read_table
from tests.support import (
    assert_tables_equal,
    at,
    run_reference_query,
    count_files_read,
    micros_to_datetime,
    create_landed_df,
    reading,
    run_sql,
    values,
    write_tables,
)

DAY_S = 86_400


def test_history_is_partitioned_by_date_and_store_is_idempotent(spark, tmp_path):
    history = ReadingHistory(spark, str(tmp_path))
    readings_df = create_landed_df(
        spark,
        [
            reading("X", 0, 1),
            reading("X", 0, 2),
            reading("X", DAY_S, 3),
            reading(None, 5),
        ],
    )
    history.store(readings_df)
    assert count_files_read(history.scan(at(10))) == 1
    history.store(readings_df)
    assert history.readings.changes(1).isEmpty()
    assert values(history.scan(), "reading_date", "car_length") == [
        (date(2023, 11, 14), 2),
        (date(2023, 11, 15), 3),
    ]
    assert values(history.scan(at(10)), "car_length") == [2]
    assert len(list(tmp_path.glob("readings/*/reading_date=2023-11-1[45]"))) == 2


def test_stream_appends_to_batch_written_history(spark, tmp_path):
    ReadingHistory(spark, str(tmp_path)).store(
        create_landed_df(spark, [reading("stored", 0)])
    )
    message = {
        "seq": 1,
        "received_at": micros_to_datetime(0),
        "kind": "message",
        "payload": "5,A1,streamed,0,10,500,15",
    }
    data_dir = write_tables(tmp_path / "data", messages=[message])
    assert values(
        streams.ingest_stream(spark, data_dir, str(tmp_path)), "car_plate"
    ) == ["stored", "streamed"]


def test_message_merge_is_idempotent(spark, awkward_dir, tmp_path):
    feed.merge_messages_into_readings(spark, awkward_dir, str(tmp_path))
    rerun_df = feed.merge_messages_into_readings(spark, awkward_dir, str(tmp_path))
    assert set(values(rerun_df, "action")) == {"kept", "unchanged"}

    history = ReadingHistory(spark, str(tmp_path))
    expected = run_reference_query("merge_messages_into_readings", awkward_dir).drop(
        "action"
    )
    assert_tables_equal(history.scan().select(*READING.names), expected)
    valid_sql = load_sql_definition("valid_messages")
    invalid_sql = f"SELECT DISTINCT * FROM messages ANTI JOIN ({valid_sql}) USING (seq) WHERE kind = 'message'"
    assert_tables_equal(
        history.rejects.read().drop("reject_reason"), run_sql(invalid_sql, awkward_dir)
    )


def test_messages_can_be_merged_into_empty_history(spark, awkward_dir, tmp_path):
    history = ReadingHistory(spark, str(tmp_path))
    messages_df = read_table(spark, awkward_dir, "messages")
    assert set(values(history.merge(messages_df), "action")) == {"inserted"}
    assert set(
        values(history.merge(messages_df.filter("kind <> 'message'")), "action")
    ) == {"kept"}
    assert set(values(history.merge(messages_df.limit(0)), "action")) == {"kept"}


def test_road_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    feed.upsert_roads(spark, awkward_dir, str(tmp_path))
    assert set(
        values(feed.upsert_roads(spark, awkward_dir, str(tmp_path)), "action")
    ) == {"kept", "unchanged"}

    table = RoadTable(spark, str(tmp_path))
    assert_tables_equal(
        table.read(), run_reference_query("upsert_roads", awkward_dir).drop("action")
    )
    rejects = dict(values(table.rejects.read(), "line_no", "reject_reason"))
    assert (
        rejects[0] == "unreadable lanes_f"
        and None not in rejects.values()
        and len(rejects) >= 7
    )


def test_repaired_kinematics_match_full_recompute(spark, awkward_dir, tmp_path):
    feed.repair_kinematics(spark, awkward_dir, str(tmp_path))
    stored_df = KinematicsTable(spark, str(tmp_path)).rows.read()
    assert_tables_equal(
        stored_df.select(*KINEMATICS.names),
        run_reference_query("kinematics", awkward_dir),
    )


def test_late_reading_updates_later_rows_without_scanning_their_partitions(
    spark, tmp_path
):
    table = KinematicsTable(spark, str(tmp_path))
    earlier_rows = [reading("X", -DAY_S + n, n) for n in range(6)]
    later_rows = [
        reading("X", DAY_S, 50),
        *[reading("X", 2 * DAY_S + n, 60 + n) for n in range(6)],
    ]
    unrelated_rows = [reading("Y", 5, 1)]
    late_arrivals = [reading("X", 0, 20)]
    table.merge(0, create_landed_df(spark, earlier_rows + later_rows))
    table.merge(1, create_landed_df(spark, unrelated_rows))

    original_files = {
        path: path.read_bytes()
        for path in tmp_path.glob("kinematics/batches=0000000000-*/*/*.parquet")
    }
    assert original_files
    for path in original_files:
        path.write_bytes(b"must not be read")
    written_df = table.merge(2, create_landed_df(spark, late_arrivals))
    for path, content in original_files.items():
        path.write_bytes(content)

    expected = [(at(0), "inserted"), (at(DAY_S), "updated"), (at(2 * DAY_S), "updated")]
    assert values(written_df, "time_us", "action") == expected
    assert_tables_equal(
        table.rows.read().select(*KINEMATICS.names),
        kinematics(
            create_landed_df(
                spark, earlier_rows + later_rows + unrelated_rows + late_arrivals
            )
        ),
    )


def test_archiving_preserves_all_readings_and_recent_kinematics(
    spark, awkward_dir, tmp_path
):
    readings_df = dedupe_readings(read_table(spark, awkward_dir, "readings"))
    archive_old_readings(
        readings_df.filter(f"time_us < {at(-900)}"), str(tmp_path), at(-900), keep_s=500
    )
    all_tiers_df = archive_old_readings(readings_df, str(tmp_path), at(0), keep_s=500)
    assert_tables_equal(
        all_tiers_df,
        archive_old_readings(readings_df, str(tmp_path / "at_once"), at(0), keep_s=500),
    )
    assert set(values(all_tiers_df, "tier")) == {"recent", "context", "archived"}
    assert_tables_equal(all_tiers_df.select(*LANDED_READING.names), readings_df)
    working_df = TieredHistory(spark, str(tmp_path)).working.read()
    recent_filter = f"time_us > {at(-500)}"
    assert_tables_equal(
        kinematics(working_df).filter(recent_filter),
        kinematics(readings_df).filter(recent_filter),
    )


def test_scheduled_metrics_resume_without_duplicates(spark, awkward_dir, tmp_path):
    readings_df = read_table(spark, awkward_dir, "readings")
    expected = run_reference_query("refresh_loop", awkward_dir)
    partial_df = readings_df.filter(f"unix_micros(received_at) < {at(-1000)}")
    assert (
        0
        < refresh.log_scheduled_metrics(
            partial_df, str(tmp_path), until_us=at(-1000)
        ).count()
        < expected.num_rows
    )
    assert_tables_equal(
        refresh.log_scheduled_metrics(readings_df, str(tmp_path)), expected
    )
    assert_tables_equal(
        refresh.log_scheduled_metrics(readings_df, str(tmp_path)), expected
    )
