"""Boundary tests for the query rules, with hand-calculated expected results."""

from __future__ import annotations

import pytest

from kerbline.queries.catalog import QUERIES
from kerbline.schemas import ROAD
from tests.support import (
    add_ingest_metadata,
    at,
    micros_to_datetime,
    reading,
    values,
    write_tables,
)

A1 = dict.fromkeys(ROAD.names, 1) | {
    "road_name": "A1",
    "length": 500,
    "speed_limit": 15,
}


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(name: str, rows=(), *columns: str, **tables) -> list:
        return values(
            QUERIES[name](
                spark,
                write_tables(
                    tmp_path, readings=add_ingest_metadata(rows), roads=[A1], **tables
                ),
            ),
            *columns,
        )

    return run_query


def make_stationary_readings(
    plate: str, start_s: float, end_s: float, cell: int, **fields
) -> list[dict]:
    return [
        reading(plate, start_s, cell, **fields),
        reading(plate, end_s, cell, **fields),
    ]


def make_poll_records(*payloads: tuple[str, str | None]) -> list[dict]:
    return [
        {
            "seq": n,
            "site_id": 1,
            "polled_at": micros_to_datetime(at(n)),
            "list_name": list_name,
            "stamp_us": 10 * n,
            "csv_text": csv_text,
        }
        for n, (list_name, csv_text) in enumerate(payloads)
    ]


def test_overview_backfill_counts_reading_from_its_tick_until_one_minute_old(answer):
    rows = [
        reading("X", -0.9, 0),
        reading("X", 0, 16),
        reading("Y", 10.000001, road_name=None),
        reading("Z", 89),
    ]
    assert answer("overview_backfill", rows) == [
        *[(at(tick), 1, 1, 1, 0, at(0)) for tick in (0, 10)],
        *[(at(tick), 1, 2, 1, 0, at(10.000001)) for tick in (20, 30, 40, 50)],
        *[(at(tick), 0, 1, 0, 0, at(10.000001)) for tick in (60, 70)],
    ]


def test_scheduled_refresh_includes_only_previously_received_readings(answer):
    rows = [
        reading("expired", 840),
        reading("live", 840.000001),
        reading("late", 899, received_at=micros_to_datetime(at(900))),
    ]
    rows += [
        reading(plate, time_s, received_at=micros_to_datetime(at(899)))
        for plate, time_s in [("on time", 900), ("ahead", 901)]
    ]
    assert answer("refresh_loop", rows) == [
        (at(900), 1, 2, 0, 0, at(900)),
        (at(1800), 0, 0, 0, 0, None),
    ]


def test_tailgating_includes_exact_two_second_headway_and_excludes_road_exit(answer):
    follower = [reading("F", 0.5 + 0.9 * n, 450 + 10 * n) for n in range(5)]
    leader = [reading("L", n, cell) for n, cell in enumerate([470, 480, 491, 495, 499])]
    assert answer("tailgating_history", follower + leader) == [("A1", "F", "L", 2, 15)]


def test_ban_lasts_while_tenth_latest_episode_is_at_most_ten_seconds_old(answer):
    stop_and_go_rows = [reading("X", n / 2, (n + 1) // 2 * 20) for n in range(20)]
    assert answer(
        "ban_periods",
        stop_and_go_rows + make_stationary_readings("X", 10.5, 10.500001, 200),
    ) == [("X", at(9.5), at(10.5), 10)]


def test_audit_counts_each_violation_at_its_boundary_value(answer):
    rows = [
        reading("X", 0, 499, car_lane=1),
        reading("X", 1, 500, car_lane=2),
        reading("X", 2, None, speed_limit=16),
    ]
    rows += [
        reading("X", 0, -1, road_name="a1"),
        reading("X", 1, 500, car_lane=2, seq=1),
    ]
    assert answer("audit_readings", rows) == [
        ("A1", True, 3, 1, 1, 1, 1, 1),
        ("a1", False, 1, 0, 0, None, None, None),
    ]


def test_row_is_late_after_more_than_one_minute_and_out_of_order_only_if_strictly_older(
    answer,
):
    arrivals = [
        ("X", 50, 49),
        ("X", 0, 60),
        ("X", 50, 110.000001),
        ("Y", 1, 61),
        (None, 0, 119),
    ]
    rows = [
        reading(plate, event_s, received_at=micros_to_datetime(at(received_s)))
        for plate, event_s, received_s in arrivals
    ]
    assert answer("arrival_lateness", rows) == [
        (at(0), 1, 0, 0, -1_000_000),
        (at(60), 3, 1, 1, 60_000_001),
    ]


def test_hot_spots_cluster_standstills_up_to_ten_cells_apart(answer):
    rows = (
        make_stationary_readings("X", 0, 10, 100)
        + make_stationary_readings("X", 20, 79, 110, car_lane=1)
        + make_stationary_readings("Y", 0, 15, 120)
    )
    rows += (
        make_stationary_readings("brief", 0, 9.999999, 125)
        + make_stationary_readings("silent", 0, 60, 126)
        + make_stationary_readings("far", 0, 30, 131)
    )
    assert answer("standstill_hot_spots", rows) == [("A1", 100, 120, 3, 2, 84_000_000)]


def test_vehicle_lists_include_first_five_speeders_and_only_flagged_dangerous_vehicles(
    answer,
):
    speeders_csv = (
        "speed,car_plate,collision_risk\r\n16.5,007,True\r\n\r\ncut short\r\n"
        + "fast,008,0\r\n" * 6
    )
    poll_records = make_poll_records(
        ("top_100", "car_plate,n_roads\nold,9"),
        ("top_100", None),
        ("list_over_speed", speeders_csv),
        (
            "list_dangerous_cars",
            "car_plate,dangerous_driving\nsafe,False\nunsure,\nwild,1",
        ),
    )
    assert answer("load_vehicle_lists", list_payloads=poll_records) == [
        (1, "list_dangerous_cars", 1, "wild", None, None, None, 30),
        (1, "list_over_speed", 1, "007", 16.5, True, None, 20),
        *[
            (1, "list_over_speed", row_no, "008", None, False, None, 20)
            for row_no in (2, 3, 4, 5)
        ],
    ]


def test_null_ban_list_is_ignored_and_empty_list_releases_all_vehicles(answer):
    csv_texts = ["car_plate\n007\n007\n7", None, "n,car_plate\n1,7\n2,\n3,8", ""]
    assert answer(
        "ban_list_changes",
        list_payloads=make_poll_records(
            *[("list_banned_cars", text) for text in csv_texts]
        ),
    ) == [
        (1, 0, "007", "banned", 0),
        (1, 0, "7", "banned", 0),
        (1, 2, "007", "released", 20),
        (1, 2, "8", "banned", 20),
        (1, 3, "7", "released", 30),
        (1, 3, "8", "released", 30),
    ]


def test_cleaning_normalizes_identifiers_and_detects_jumps_between_valid_readings(
    answer,
):
    rows = [
        reading(" x０7", 0, 999),
        reading("X07", 0, 100, road_name="a1 ", road_length=50),
        reading("x07", 1, 131),
    ]
    rows += [
        reading("X07", 2, 500),
        reading("X07", 3, 9, car_lane=2),
        reading("X07", 4, road_name=" "),
        reading(" ", 0),
    ]
    rows += [
        reading("X07", time_s, cell)
        for time_s, cell in [(60, 120), (61, 150), (62, 140), (63, 400), (123, 141)]
    ]
    expected_verdicts = [
        "ok",
        "jump",
        "off_road",
        "bad_lane",
        "incomplete",
        "jump",
        "ok",
        "ok",
        "ok",
        "ok",
    ]
    actual = answer(
        "clean_readings", rows, "time_us", "car_plate", "road_length", "verdict"
    )
    assert [row[1:] for row in actual] == [
        ("X07", 500, verdict) for verdict in expected_verdicts
    ]


def test_backtest_matches_warning_to_crash_within_ten_seconds(answer):
    follower = [reading("F", 0.5 + 0.9 * n, 10 * n) for n in range(4)]
    leader = [reading("L", n, 5 + 10 * n) for n in range(4)] + make_stationary_readings(
        "L", 13, 30, 200
    )
    assert answer(
        "collision_warning_backtest",
        follower + leader + make_stationary_readings("M", 14, 31, 200),
    ) == [
        ("A1", "original", 0, 0, 1, 0, None),
        ("A1", "two_second", 3, 2, 1, 1, 10.0),
    ]
