"""Boundary tests for the traffic rules, using hand-calculated expected values."""

from __future__ import annotations

import pytest

from kerbline.operators import danger, incidents, live, motion, roads, speeding, travel
from kerbline.rules import TWO_SECOND_RULE, BanRule, DangerRule
from tests.support import at, create_landed_df, create_kinematics_df, reading, values

TRIP_READINGS = [
    reading("007", seconds, cell, car_lane=lane)
    for seconds, lane, cell in [
        (0, 0, 0),
        (0.9, 0, 10),
        (1.8, 1, 30),
        (2.7, 1, 30),
        (4.6, 0, 70),
    ]
]


def test_kinematics_for_single_trip(spark):
    rows = (
        motion.kinematics(create_landed_df(spark, TRIP_READINGS))
        .orderBy("time_us")
        .collect()
    )
    assert [row.speed for row in rows] == [None, 10, 20, 0, 20]
    assert [row.acceleration for row in rows] == [None, None, 10, -20, 10]
    assert [row.lane_change for row in rows] == [None, True, False, True, False]


def test_kinematics_options(spark):
    rows = (
        motion.kinematics(
            create_landed_df(spark, TRIP_READINGS), eps=0, lane_rule="changed"
        )
        .orderBy("time_us")
        .collect()
    )
    assert rows[1].speed == pytest.approx(10 / 0.9)
    assert [row.lane_change for row in rows] == [None, False, True, False, True]
    with pytest.raises(ValueError, match="lane_rule"):
        motion.kinematics(create_landed_df(spark, TRIP_READINGS), lane_rule="other")


def test_road_stats_for_moving_and_stationary_traffic(spark):
    parked_rows = [reading("P", seconds, 5, road_name="B2") for seconds in range(3)]
    stats_df = roads.road_stats(
        motion.kinematics(create_landed_df(spark, TRIP_READINGS + parked_rows))
    )
    assert values(stats_df) == [("A1", 12.5, 1, 40.0), ("B2", 0.0, 2, None)]


def test_live_window_excludes_expired_and_future_readings(spark):
    readings_df = create_landed_df(
        spark,
        [
            reading("in", 40.000001),
            reading("now", 100),
            reading("out", 40),
            reading("soon", 101),
        ],
    )
    assert values(live.current_vehicles(readings_df, at(100)), "car_plate") == [
        "in",
        "now",
    ]
    assert values(live.live_snapshot(readings_df, at(100)), "car_plate") == [
        "in",
        "now",
    ]
    assert values(live.live_snapshot(readings_df, at(100), live_s=61), "car_plate") == [
        "in",
        "now",
        "out",
    ]


def test_snapshot_uses_previous_readings_regardless_of_age(spark):
    readings_df = create_landed_df(
        spark,
        [reading("X", -9_000_000, 7), reading("X", -99.9, 0), reading("X", 0, 50)],
    )
    assert values(live.live_snapshot(readings_df, at(0)), "speed", "acceleration") == [
        (0.5, 57 / 100**2)
    ]


@pytest.fixture(scope="module")
def lane(spark):
    vehicles = zip(
        "AGBCDEF", [100, 110, 130, 200, 400, 400, 401], [20, None, 5, -16, 10, 0, 15]
    )
    return create_kinematics_df(
        spark, [reading(plate, 0, cell, speed=speed) for plate, cell, speed in vehicles]
    )


def test_collision_risk_with_default_rule(lane):
    flagged_df = live.with_collision_risk(lane)
    assert values(live.collision_risk(flagged_df), "car_plate") == ["D", "E"]
    assert values(live.over_speed(flagged_df), "car_plate", "collision_risk") == [
        ("A", False),
        ("C", False),
    ]
    assert values(live.live_counts(flagged_df)) == [(1, 7, 2, 2, at(0))]


def test_collision_risk_with_two_second_rule(lane):
    assert values(
        live.collision_risk(live.with_collision_risk(lane, TWO_SECOND_RULE)),
        "car_plate",
    ) == ["B", "E"]
    assert values(live.close_followers(lane), "car_plate", "follower_plate", "gap") == [
        ("B", "A", 30),
        ("E", "D", 0),
    ]


def test_colocated_vehicles_excludes_exit_cell(spark, lane):
    exited_df = create_kinematics_df(
        spark, [reading("X", 0, 499), reading("Y", 0, 499)]
    )
    assert values(live.colocated_vehicles(lane.union(exited_df))) == [("A1", 0, 400, 2)]


@pytest.mark.parametrize(
    ("speeds", "as_of_s", "rule", "expected"),
    [
        ([20, 5], 10, BanRule(), [10]),
        ([20, 5], 10.1, BanRule(), []),
        ([20, None], 10.1, BanRule(min_episodes=9), [9]),
        ([20, 5], 30, BanRule(window_s=30), [10]),
        ([20, 20], 10, BanRule(min_episodes=1), [1]),
        ([-20, 5], 10, BanRule(min_episodes=1), []),
    ],
)
def test_speeding_bans(spark, speeds, as_of_s, rule, expected):
    kinematics_df = create_kinematics_df(
        spark, [reading("X", n / 2, speed=speeds[n % 2]) for n in range(20)]
    )
    assert (
        values(
            speeding.banned_vehicles(kinematics_df, at(as_of_s), rule), "count_speeding"
        )
        == expected
    )


FAST = {"speed": 101, "acceleration": 101, "lane_change": False}
LANE_CHANGE_ONLY = {"speed": 100, "acceleration": 100, "lane_change": True}


@pytest.mark.parametrize(
    ("driving", "times", "counters", "scores", "dangerous"),
    [
        (FAST, [0, 1, 2, 3], [2, 2, 2, 2], [None, 2, 4, 6], True),
        (FAST, [0, 1, 2, 2.5], [2, 2, 2, 2], [None, 2, 4, 4], False),
        (FAST, [0, 100], [2, 2], [None, 2], False),
        (FAST, [0, 100.000001], [2, 2], [None, None], False),
        (LANE_CHANGE_ONLY, [0, 1, 2, 3], [0, 1, 1, 1], [None, 0, 1, 2], False),
        (LANE_CHANGE_ONLY, [-200, -100, 0], [0, 1, 1], [None, 0, 1], False),
    ],
)
def test_risk_scores(spark, driving, times, counters, scores, dangerous):
    kinematics_df = create_kinematics_df(
        spark, [reading("X", seconds, **driving) for seconds in times]
    )
    history = values(
        danger.risk_scores(kinematics_df), "time_us", "risk_counter", "risk_i"
    )
    assert history == list(zip(map(at, times), counters, scores))
    result_df = danger.dangerous_driving(kinematics_df, at(times[-1] + 59.999999))
    assert values(result_df, "risk_counter", "risk_i", "dangerous_driving") == [
        (counters[-1], scores[-1], dangerous)
    ]


def test_dangerous_driving_ignores_readings_outside_lookback_window(spark):
    kinematics_df = create_kinematics_df(
        spark, [reading("X", seconds, **FAST) for seconds in range(4)]
    )
    assert values(
        danger.dangerous_driving(kinematics_df, at(3), DangerRule(lookback_s=3)),
        "risk_i",
    ) == [4]


def test_ranking_breaks_ties_by_plate(spark):
    plate_road_pairs = [("b", "A1"), ("b", "A2"), ("a", "A1"), ("c", "A1"), ("0", None)]
    readings_df = create_landed_df(
        spark,
        [
            reading(plate, n, road_name=road)
            for n, (plate, road) in enumerate(plate_road_pairs)
        ],
    )
    assert [tuple(row) for row in travel.top_vehicles(readings_df, 2).collect()] == [
        ("b", 2),
        ("a", 1),
    ]


def test_trip_ends_on_one_minute_gap_or_null_road(spark):
    rows = [
        reading("X", 0, 0),
        reading("X", 59.9, 499, car_lane=1),
        reading("X", 119.9, 3),
    ]
    rows += [reading("X", 120, 4, road_name=None), reading("X", 121, 5)]
    trips = values(
        travel.build_trips(create_landed_df(spark, rows)),
        "start_us",
        "n_readings",
        "n_lane_changes",
        "complete",
    )
    assert trips == [
        (at(0), 2, 1, True),
        (at(119.9), 1, 0, False),
        (at(121), 1, 0, False),
    ]


def test_contiguous_standstills_merge_into_one_crash(spark):
    intervals = [("A", 55, 65), ("B", 65, 80), ("C", 80.000001, 95), ("D", 60, 69.9)]
    readings_df = create_landed_df(
        spark,
        [
            reading(plate, seconds, 30)
            for plate, *times in intervals
            for seconds in times
        ],
    )
    crashes_df = incidents.crash_events(incidents.standstills(readings_df))
    assert values(crashes_df, "start_us", "end_us", "plates") == [
        (at(55), at(80), ["A", "B"])
    ]
