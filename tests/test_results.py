"""Tests for publishing, reading and reporting results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kerbline.jobs import refresh
from kerbline.operators import polls, reports
from kerbline.operators.readings import dedupe_readings
from kerbline.rules import TWO_SECOND_RULE, Rules
from kerbline.schemas import KEYED_RECORD, LISTS, LONG, METRIC_POLL, schema
from kerbline.sources.results import ResultStore
from kerbline.sources.tables import read_table
from tests.support import (
    assert_tables_equal,
    at,
    create_df,
    create_landed_df,
    reading,
    values,
)

# Synthetic plates that are likely to be corrupted by a CSV round trip.
CSV_EDGE_CASES = [
    "007",
    "",
    " ",
    " x ",
    '"',
    '""',
    'a"b',
    "a,b",
    "a\nb",
    "a\r\nb",
    "\r",
    "\\",
    '\\"',
    "#1",
    "null",
]
CSV_EDGE_CASES += [
    "Ａ\U0001f697",
    None,
    "\t",
    "\0",
    "a\0b",
    "\ufeffx",
    "car_plate",
    "\n",
    "\u2028",
]


@pytest.fixture
def store(spark, tmp_path) -> ResultStore:
    return ResultStore(spark, str(tmp_path))


def ranking(spark, plates):
    return create_df(
        spark,
        [{"car_plate": plate, "n_roads": n} for n, plate in enumerate(plates)],
        LISTS["top_100"],
    )


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_strings_round_trip_unchanged(spark, tmp_path, file_format):
    ResultStore(spark, str(tmp_path), file_format).publish(
        {"top_100": ranking(spark, CSV_EDGE_CASES)}, {}, 5
    )
    assert_tables_equal(
        ResultStore(spark, str(tmp_path)).lists()["top_100"].drop("stamp_us"),
        ranking(spark, CSV_EDGE_CASES),
    )


def test_list_is_written_as_plain_csv_with_header(spark, store, tmp_path):
    store.publish({"top_100": ranking(spark, ["007"]).coalesce(1)}, {}, 5)
    assert [path.read_text() for path in tmp_path.glob("top_100/*/*.csv")] == [
        "car_plate,n_roads\n007,0\n"
    ]


def test_unpublished_list_is_empty_with_expected_schema(store):
    for name, df in store.lists().items():
        assert df.isEmpty() and df.schema == schema(LISTS[name], stamp_us=LONG)


def test_publishing_replaces_only_the_given_results(spark, store):
    store.publish({"top_100": ranking(spark, ["a"])}, {"n_cars": 3, "n_roads": 1}, 10)
    store.publish({"top_100": ranking(spark, [])}, {"n_cars": 0}, None)
    assert store.lists()["top_100"].isEmpty()
    assert values(store.counts()) == [("n_cars", 0, None), ("n_roads", 1, 10)]
    assert values(
        store.count_log().filter("metric = 'n_cars'"), "seq", "metric_value"
    ) == [(0, 3), (1, 0)]


def test_job_deletes_only_its_own_old_versions(spark, store, tmp_path, monkeypatch):
    monkeypatch.setattr("kerbline.sources.results._KEPT_EDITIONS", 2)
    ResultStore(spark, str(tmp_path)).publish(
        {"top_100": ranking(spark, ["earlier run"])}, {}, 1
    )
    for plate in "abc":
        store.publish({"top_100": ranking(spark, [plate])}, {}, 2)
    on_disk_df = spark.read.csv(str(tmp_path / "top_100" / "*"), header=True)
    assert values(on_disk_df, "car_plate") == ["b", "c", "earlier run"]
    assert values(store.lists()["top_100"], "car_plate") == ["c"]


def test_failed_publish_leaves_results_unchanged(spark, store):
    store.publish({"top_100": ranking(spark, ["old"])}, {"n_cars": 1}, 10)
    failing_df = spark.range(1).selectExpr(
        "string(raise_error('no bans today')) AS car_plate", "id AS count_speeding"
    )
    with pytest.raises(Exception, match="no bans today"):
        store.publish(
            {"top_100": ranking(spark, ["new"]), "list_banned_cars": failing_df},
            {"n_cars": 2},
            20,
        )
    assert values(refresh.digest(store)) == [
        ("n_cars", "", 1.0, 10),
        ("top_100", "old", 0.0, 10),
    ]


def test_refresh_respects_as_of_time_and_rules(spark, store):
    start_cells = {"A": 0, "B": 15}
    readings_df = create_landed_df(
        spark,
        [
            reading(plate, n, start + n * 11)
            for plate, start in start_cells.items()
            for n in range(9)
        ],
    )
    refresh.refresh_live(readings_df, store, at(4.5), Rules(collision=TWO_SECOND_RULE))
    assert values(
        store.lists()["list_collisions_risk"], "car_plate", "car_length", "stamp_us"
    ) == [("B", 59, at(4))]
    refresh.refresh_all(readings_df, store, at(68))
    assert values(store.counts(), "metric_value", "stamp_us") == [(0, None)] * 4
    assert values(store.lists()["top_100"], "car_plate") == ["A", "B"]


def test_refresh_without_valid_readings_quarantines_records_and_skips_publish(
    spark, store
):
    records_df = create_df(
        spark, [{"record_key": "lock:refresh", "record_value": "1"}], KEYED_RECORD
    )
    assert not refresh.refresh_from_store(records_df, store)
    assert store.stamps().isEmpty()
    assert values(refresh.quarantine(spark, store.root).read()) == [
        ("lock:refresh", "1", "unreadable time_us")
    ]


def test_report_selects_columns_filters_flagged_rows_and_limits_preview(spark):
    risk_rows = [
        reading(f"P{n}", 0, 100 - n, speed=n, collision_risk=n != 7) for n in range(9)
    ]
    risk_df = create_df(spark, risk_rows, LISTS["list_collisions_risk"])
    preview_df = reports.build_report(risk_df, "list_collisions_risk")
    assert [tuple(row) for row in preview_df.collect()] == [
        (f"P{n}", n) for n in (8, 6, 5, 4, 3)
    ]
    assert (
        reports.build_report(risk_df, "list_collisions_risk", whole=True).count() == 8
    )


@pytest.mark.parametrize(
    ("limit", "expected"), [(1024, [(1, 5), (2, 6), (3, 6)]), (2, [(2, 6), (3, 6)])]
)
def test_metric_history_keeps_first_poll_per_timestamp(spark, limit, expected):
    samples = [(1, 5), (None, 9), (1, 6), (2, 6), (3, 6)]
    rows = [
        {
            "seq": seq,
            "site_id": 1,
            "metric": "n_cars",
            "stamp_us": stamp_us,
            "metric_value": value,
        }
        for seq, (stamp_us, value) in enumerate(samples)
    ]
    assert (
        values(
            polls.metric_history(create_df(spark, rows, METRIC_POLL), limit),
            "stamp_us",
            "metric_value",
        )
        == expected
    )


def test_age_rounds_half_to_even_and_is_zero_for_null_timestamp(spark):
    timestamps_df = create_df(
        spark,
        [{"stamp_us": at(-2.5)}, {"stamp_us": at(-3.5)}, {"stamp_us": None}],
        schema(stamp_us=LONG),
    )
    assert values(
        timestamps_df.select(polls.age_s(F.lit(at(0))).alias("age")), "age"
    ) == [0, 2, 4]
