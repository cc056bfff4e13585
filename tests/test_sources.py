"""Tests for wire messages, keyed records and the road file. The malformed inputs are synthetic."""

from __future__ import annotations

import os

import pytest

from kerbline.operators.readings import dedupe_readings, enrich_with_roads
from kerbline.queries import feed
from kerbline.schemas import MESSAGE, READING, ROAD
from kerbline.sources import keyed_store, messages, road_file
from tests.support import (
    assert_tables_equal,
    run_reference_query,
    create_df,
    micros_to_datetime,
    create_landed_df,
    reading,
    run_sql,
    settings,
    values,
)

REPORTS = [
    reading("007", 0.000001, 10),
    reading("Ａ7", 0.5, -3, road_name='"B"', car_lane=2),
    reading("7", 1, 999999999),
]


def create_messages_df(spark, payloads, kind="message"):
    rows = [
        {
            "seq": seq,
            "received_at": micros_to_datetime(0),
            "kind": kind,
            "payload": payload,
        }
        for seq, payload in enumerate(payloads)
    ]
    return create_df(spark, rows, MESSAGE)


def test_reject_reason_reports_first_invalid_field(spark):
    expected_reasons = {
        "5,A1,007,0,10,500,15": None,
        "5,A1,007,0,10,500,15,extra,": None,
        "5,A1,007,0,10": "missing road_length",
        "5,A1,007,x,10": "unreadable car_lane",
        "5.,A1,007,0,10,500,15": "unreadable time_us",
        "5,,007,0,10,500,15": "unreadable road_name",
        "5,A1,007,0,10,500,15\n": "unreadable speed_limit",
        "5,A1,007,0,1234567890,500,15": "unreadable car_length",
        "": "unreadable time_us",
        None: "missing time_us",
    }
    parsed_rows = messages.parse_messages(
        create_messages_df(spark, expected_reasons)
    ).collect()
    assert {row.payload: row.reject_reason for row in parsed_rows} == expected_reasons
    assert all(
        row.valid == (row.reject_reason is None) == (row.car_plate == "007")
        for row in parsed_rows
    )


def test_control_messages_are_skipped(spark):
    assert messages.parse_messages(
        create_messages_df(spark, ["5,A1,007,0,10,500,15"], kind="subscribe")
    ).isEmpty()


def test_timestamps_round_half_up_to_microseconds(spark):
    expected_micros = {
        "1700000000.9": 1700000000900000,
        "1700000000.0000005": 1700000000000001,
        "1700000000.0000004" + "9" * 80: 1700000000000000,
        "9999999999.9999995": 10000000000000000,
        "0000000001": 1000000,
    }
    parsed_df = messages.parse_messages(
        create_messages_df(
            spark, [f"{text},A1,007,0,10,500,15" for text in expected_micros]
        )
    )
    assert [time_us for _, time_us in values(parsed_df, "seq", "time_us")] == list(
        expected_micros.values()
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_every_message_and_record_has_one_validation_result(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    messages_df = feed.parse_messages(spark, data_dir)
    records_df = feed.parse_keyed_records(spark, data_dir)
    assert_tables_equal(
        messages_df.select("seq"),
        run_sql("SELECT DISTINCT seq FROM messages WHERE kind = 'message'", data_dir),
    )
    assert_tables_equal(
        messages_df.filter("valid").drop("valid", "reject_reason"),
        run_reference_query("valid_messages", data_dir),
    )
    assert_tables_equal(
        records_df.select("record_key"),
        run_sql("SELECT record_key FROM keyed_records", data_dir),
    )
    assert_tables_equal(
        keyed_store.records_to_readings(records_df.filter("valid")),
        run_reference_query("load_store", data_dir),
    )
    for parsed_df in (messages_df, records_df):
        assert parsed_df.filter(
            "valid IS DISTINCT FROM (reject_reason IS NULL)"
        ).isEmpty()
        assert values(
            parsed_df.filter("NOT valid").select(*READING.names).distinct()
        ) == [(None,) * 7]


def test_exported_messages_round_trip(spark, tmp_path):
    readings_df = create_landed_df(spark, REPORTS)
    path = str(tmp_path / "export")
    messages.export_messages(messages.encode_messages(readings_df), path)
    replayed_df = messages.parse_messages(messages.read_messages(spark, path, "text"))
    assert_tables_equal(
        replayed_df.select(*READING.names), readings_df.select(*READING.names)
    )


def test_newer_text_file_overrides_older_file(spark, tmp_path):
    for name, mtime_s, cell in [("b.txt", 100, 10), ("a.txt", 101, 12)]:
        (tmp_path / name).write_text(f"5,A1,007,0,{cell},500,15\n")
        os.utime(tmp_path / name, (mtime_s, mtime_s))
    parsed_df = messages.parse_messages(
        messages.read_messages(spark, str(tmp_path), "text")
    )
    assert values(dedupe_readings(parsed_df), "car_length") == [12]


def test_reads_messages_from_source_with_binary_values_and_offsets(spark):
    topic_df = spark.range(2).selectExpr(
        "id AS offset",
        "timestamp_seconds(id) AS timestamp",
        "binary(concat('5,A1,007,0,', id, ',500,15')) AS value",
    )
    landed_df = messages.to_landed_rows(
        messages.to_messages(topic_df, topic_df["offset"], topic_df["timestamp"])
    )
    assert values(dedupe_readings(landed_df), "car_plate", "car_length") == [("007", 1)]


def test_keyed_records_round_trip(spark):
    readings_df = create_landed_df(spark, REPORTS).select(*READING.names)
    assert_tables_equal(
        keyed_store.records_to_readings(
            keyed_store.parse_valid_keyed_records(
                keyed_store.to_keyed_records(readings_df)
            )
        ),
        readings_df,
    )


def test_road_file_preserves_line_order_across_partitions(spark, tmp_path):
    lines = ["# roads", ""] + [
        f"A{n % 3} 2 1 {n} 015 20 15 03 004 018 -02 001 20" for n in range(100, 400)
    ]
    path = tmp_path / "roads.txt"
    path.write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert values(road_file.read_road_lines(spark, str(path))) == list(
            enumerate(lines, 1)
        )
        actual = values(
            road_file.read_roads(spark, str(path)),
            "road_name",
            "length",
            "speed_limit",
            "car_acc_min",
        )
    assert actual == [("A0", 399, 15, -2), ("A1", 397, 15, -2), ("A2", 398, 15, -2)]


def test_unmatched_road_keeps_row_with_null_length_and_limit(spark):
    roads_df = create_df(
        spark, [{"road_name": "A1", "length": 300, "speed_limit": 20}], ROAD
    )
    readings_df = create_landed_df(
        spark,
        [reading("X", n, road_name=road) for n, road in enumerate(["A1", "a1", None])],
    )
    actual = values(
        enrich_with_roads(readings_df, roads_df),
        "road_name",
        "road_length",
        "speed_limit",
    )
    assert actual == [(None, None, None), ("A1", 300, 20), ("a1", None, None)]
