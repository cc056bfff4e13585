"""Tests that approximate aggregations stay within their documented error bounds."""

from __future__ import annotations

import math

import pytest

from kerbline.operators import estimates
from kerbline.queries import roads, vehicles
from kerbline.queries.definitions import load_sql_definition
from tests.support import run_sql, values

LOCATED_READINGS_SQL = "(SELECT * FROM readings WHERE time_us IS NOT NULL AND car_plate IS NOT NULL AND road_name IS NOT NULL)"


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def fetch_exact_rows(sql: str, data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def test_vehicle_counts(spark, data_dir):
    sql = f"""SELECT road_name, floor(time_us / 3600e6)::BIGINT * 3600000000 AS hour_us, count(DISTINCT car_plate)
              FROM {LOCATED_READINGS_SQL} GROUP BY CUBE (road_name, hour_us)"""
    approx_counts = {
        (road, hour): n
        for road, hour, n in values(roads.approx_vehicle_counts(spark, data_dir))
    }
    assert approx_counts == pytest.approx(
        {(road, hour): n for road, hour, n in fetch_exact_rows(sql, data_dir)}, rel=0.03
    )


def test_vehicle_counts_beyond_sketch_exact_range(spark):
    high_cardinality_df = spark.range(400_000).selectExpr(
        "string(id % 200000) AS car_plate", "id AS time_us", "'A1' AS road_name"
    )
    assert values(
        estimates.vehicle_counts(high_cardinality_df), "n_vehicles"
    ) == pytest.approx([200_000] * 4, rel=0.03)


def test_top_vehicles(spark, data_dir):
    exact_counts = dict(
        fetch_exact_rows(
            f"SELECT car_plate, count(DISTINCT road_name) FROM {LOCATED_READINGS_SQL} GROUP BY ALL",
            data_dir,
        )
    )
    approx_counts = dict(values(vehicles.approx_top_vehicles(spark, data_dir)))
    assert approx_counts == pytest.approx(
        {plate: exact_counts[plate] for plate in approx_counts}, rel=0.03
    )
    assert sorted(approx_counts.values()) == pytest.approx(
        sorted(exact_counts.values())[-100:], rel=0.03
    )


def test_speed_quantiles(spark, data_dir):
    sql = f"SELECT road_name, list_sort(list(abs(speed))) FROM ({load_sql_definition('steps')}) GROUP BY ALL"
    speeds_by_road = dict(fetch_exact_rows(sql, data_dir))
    actual = values(roads.approx_speed_quantiles(spark, data_dir))
    assert {road: n for road, n, *_ in actual} == {
        road: len(speeds) for road, speeds in speeds_by_road.items()
    }
    for road, n, *quantiles in actual:
        for probability, estimate in zip([0.5, 0.85, 0.99], quantiles):
            min_rank = max(1, math.floor((probability - 0.002) * n))
            max_rank = min(n, math.ceil((probability + 0.002) * n))
            assert (
                speeds_by_road[road][min_rank - 1]
                <= estimate
                <= speeds_by_road[road][max_rank - 1]
            )
