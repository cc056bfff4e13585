"""Tests for splitting shared plates into one track per vehicle. In the small cases, the lane is the ground truth."""

from __future__ import annotations

import pandas as pd
import pytest

from kerbline.operators import tracks
from kerbline.operators.tracks import split_shared_plates
from kerbline.queries.definitions import load_sql_definition
from kerbline.schemas import LANDED_READING
from tests.support import (
    run_reference_query,
    create_df,
    create_landed_df,
    reading,
    run_sql,
)


def make_trip_readings(
    plate: str,
    lane: int,
    start_s: float,
    speed: float,
    roads: str = "A",
    interval_s: float = 1,
) -> list[dict]:
    return [
        reading(
            plate,
            start_s + (leg * 42 + n) * interval_s,
            int(n * interval_s * speed),
            road_name=road,
            car_lane=lane,
        )
        for leg, road in enumerate(roads)
        for n in range(40)
    ]


CASES = {
    "apart": make_trip_readings("apart", 0, 0, 11, "ABC")
    + make_trip_readings("apart", 1, 20.5, 22, "DE"),
    "trio": [
        row
        for lane in range(3)
        for row in make_trip_readings("trio", lane, 30 + 10.3 * lane, 11)
    ],
    "five": [
        row
        for lane in range(5)
        for row in make_trip_readings("five", lane, 35 + 3.17 * lane, 11)
    ],
    "overtaken": make_trip_readings("overtaken", 0, 0, 7)
    + make_trip_readings("overtaken", 1, 10.4, 18),
    "at a seam": make_trip_readings("at a seam", 0, 42, 7)
    + make_trip_readings("at a seam", 1, 52.4, 18),
}
# The first 100 s of each sample vehicle that drives at least that long, shifted to a common start time.
FIRST_MINUTES_SQL = f"""
    SELECT * REPLACE (time_us - first_us + first_us % 5000000 AS time_us)
    FROM (SELECT *, min(time_us) OVER (PARTITION BY car_plate) AS first_us FROM ({load_sql_definition("latest_versions")}))
    WHERE time_us < first_us + 100000000 AND car_plate NOT IN (SELECT car_plate FROM ({load_sql_definition("shared_plates")}))
    QUALIFY count(DISTINCT time_us // 5000000) OVER (PARTITION BY car_plate) >= 20"""


@pytest.fixture(scope="module")
def split(spark) -> pd.DataFrame:
    single_vehicle_rows = make_trip_readings("alone", 0, 0, 11, "AB", 1.5)
    shared_plate_rows = make_trip_readings("faulty", 0, 0, 11) + make_trip_readings(
        "faulty", 1, 5.5, 11, "B"
    )
    for rows in (single_vehicle_rows, shared_plate_rows):
        rows[9]["road_name"], rows[15]["car_length"] = "a", 490
        rows[20]["road_name"] = rows[25]["car_length"] = None
    rows = (
        single_vehicle_rows
        + shared_plate_rows
        + [row for case in CASES.values() for row in case]
    )
    result = split_shared_plates(create_landed_df(spark, rows)).toPandas()
    assert len(result) == len(rows)
    return result


@pytest.mark.parametrize("plate", CASES)
def test_each_vehicle_gets_its_own_track_with_correct_speed(split, plate):
    plate_pdf = split[split.car_plate == plate]
    assert (
        plate_pdf.shared.all()
        and len(plate_pdf.groupby(["track", "car_lane"]))
        == plate_pdf.track.nunique()
        == plate_pdf.car_lane.nunique()
    )
    assert (plate_pdf.speed.round(6).groupby(plate_pdf.track).nunique() == 1).all()
    assert plate_pdf.speed.isna().sum() == len(plate_pdf) / 40


def test_faulty_readings_do_not_create_shared_plates_or_extra_tracks(split):
    assert set(split.track[split.car_plate == "alone"]) == {"alone"}
    faulty_pdf = split[split.car_plate == "faulty"]
    assert (
        faulty_pdf.track.nunique() == 2
        and faulty_pdf.speed.dropna().between(9.9, 11).all()
    )


def test_incomplete_readings_are_assigned_to_nearest_track_without_skew(
    spark, monkeypatch
):
    original_tracks = tracks._tracks

    def chain_with_size_check(summaries):
        if len(summaries) > 2:
            raise ValueError(f"{len(summaries)} rows in the task that chains two legs")
        return original_tracks(summaries)

    monkeypatch.setattr(tracks, "_tracks", chain_with_size_check)
    incomplete_rows = [
        reading(
            "busy", n + 0.25, None if n % 2 else 5, road_name="A" if n % 2 else None
        )
        for n in range(900)
    ]
    rows = (
        make_trip_readings("busy", 0, 10, 11)
        + make_trip_readings("busy", 1, 15.5, 11, "B")
        + incomplete_rows
    )
    result = (
        split_shared_plates(create_landed_df(spark, rows))
        .toPandas()
        .sort_values("time_us")
    )
    first_track, second_track = result.dropna(subset="speed").track.unique()
    incomplete_pdf = result[result.road_name.isna() | result.car_length.isna()]
    assert (
        len(result) == len(rows)
        and incomplete_pdf.track.tolist() == [first_track] * 49 + [second_track] * 851
    )


@pytest.mark.parametrize("size", [2, 3])
def test_sample_vehicles_sharing_a_plate_get_separate_tracks(spark, sample_dir, size):
    rows = run_sql(FIRST_MINUTES_SQL, sample_dir).to_pylist()
    plates = sorted({row["car_plate"] for row in rows})
    plate_mapping = {
        plate: f"#{n // size}"
        for n, plate in enumerate(plates[: len(plates) // size * size])
    }
    ground_truth = {
        (plate_mapping[row["car_plate"]], row["time_us"]): row
        for row in rows
        if row["car_plate"] in plate_mapping
    }
    relabelled_rows = [
        {**row, "car_plate": plate} for (plate, _), row in ground_truth.items()
    ]
    other_rows = [
        row
        for row in run_reference_query("latest_versions", sample_dir).to_pylist()
        if row["car_plate"] not in plate_mapping
    ]

    result = split_shared_plates(
        create_df(spark, relabelled_rows + other_rows, LANDED_READING)
    )
    result = result.where("car_plate LIKE '#%'").toPandas()
    result["vehicle"] = [
        ground_truth[key]["car_plate"] for key in zip(result.car_plate, result.time_us)
    ]
    assert (
        result.car_plate.nunique() >= 8
        and (result.groupby("car_plate").track.nunique() == size).mean() >= 0.9
    )
    assert result.groupby(["track", "vehicle"]).size().groupby(
        "track"
    ).max().sum() >= 0.95 * len(result)
    assert result.speed.dropna().between(-5, 70).mean() >= 0.998
