"""Evaluate the ML models on holdout data and synthetic cases with known outcomes."""

from __future__ import annotations

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from kerbline.models.unusual import FLAG_RATE
from kerbline.queries import learning
from kerbline.queries.definitions import load_sql_definition
from tests.support import (
    add_ingest_metadata,
    assert_tables_equal,
    at,
    reading,
    run_sql,
    values,
    write_tables,
)

HOLDOUT_CUTOFF_SQL = (
    f"({load_sql_definition('newest_time')}) - {learning.HOLDOUT_S} * 1000000"
)


def test_crossing_time_model_halves_mean_baseline_mae(spark, sample_dir):
    predictions_df = learning.crossing_time_model(spark, sample_dir)
    complete_trips_sql = f"""
        SELECT car_plate, start_us, road_name, (end_us - start_us) / 1e6 AS actual_s
        FROM ({load_sql_definition("trips")}) WHERE complete"""
    assert_tables_equal(
        predictions_df.drop("predicted_s"),
        run_sql(
            f"{complete_trips_sql} AND start_us > {HOLDOUT_CUTOFF_SQL}", sample_dir
        ),
    )

    trips_pdf = predictions_df.toPandas()
    train_mean = (
        run_sql(f"{complete_trips_sql} AND end_us <= {HOLDOUT_CUTOFF_SQL}", sample_dir)
        .to_pandas()
        .actual_s.mean()
    )
    assert (
        np.isfinite(trips_pdf.predicted_s).all() and (trips_pdf.predicted_s >= 0).all()
    )
    assert (trips_pdf.predicted_s - trips_pdf.actual_s).abs().mean() <= 0.5 * (
        train_mean - trips_pdf.actual_s
    ).abs().mean()


def test_standstill_risk_ranks_stopped_trips_higher(spark, sample_dir):
    predictions_df = learning.standstill_risk_model(spark, sample_dir)
    labelled_trips_sql = f"""
        SELECT car_plate, start_us, road_name, EXISTS (
            SELECT * FROM ({load_sql_definition("standstills")}) AS stop
            WHERE stop.car_plate = trip.car_plate AND stop.start_us BETWEEN trip.start_us AND trip.end_us
        ) AS stopped
        FROM ({load_sql_definition("trips")}) AS trip WHERE start_us > {HOLDOUT_CUTOFF_SQL}"""
    assert_tables_equal(
        predictions_df.drop("risk"), run_sql(labelled_trips_sql, sample_dir)
    )

    trips_pdf = predictions_df.toPandas()
    positive_scores = trips_pdf.risk[trips_pdf.stopped].to_numpy()
    negative_scores = trips_pdf.risk[~trips_pdf.stopped].to_numpy()
    assert trips_pdf.risk.between(0, 1).all()
    assert (positive_scores[:, None] > negative_scores[None, :]).mean() >= 0.65


def test_next_position_model_beats_last_position_baseline(spark, sample_dir):
    predictions_df = learning.next_position_model(spark, sample_dir)
    steps_sql = f"SELECT car_plate, time_us, x1 AS previous_cell, car_length AS actual_cell FROM ({load_sql_definition('steps')})"
    assert_tables_equal(
        predictions_df.drop("predicted_cell"),
        run_sql(f"{steps_sql} WHERE time_us > {HOLDOUT_CUTOFF_SQL}", sample_dir),
    )

    steps_pdf = predictions_df.toPandas()
    assert np.isfinite(steps_pdf.predicted_cell).all()
    baseline_mae = (steps_pdf.previous_cell - steps_pdf.actual_cell).abs().mean()
    assert (
        steps_pdf.predicted_cell - steps_pdf.actual_cell
    ).abs().mean() <= 0.4 * baseline_mae


def test_driver_style_features_match_reference_and_clusters_are_compact(
    spark, sample_dir
):
    clusters_df = learning.driver_style_clusters(spark, sample_dir)
    features_sql = f"""
        SELECT car_plate, median(speed / speed_limit) AS pace, avg(coalesce(car_lane <> lane1, false)::INT) AS weaving,
               avg((speed = 0)::INT) AS stopping
        FROM ({load_sql_definition("steps")}) WHERE speed_limit > 0 GROUP BY car_plate HAVING count(*) >= 20"""
    assert_tables_equal(clusters_df.drop("style"), run_sql(features_sql, sample_dir))

    drivers_pdf = clusters_df.toPandas()
    scaled_features = drivers_pdf[["pace", "weaving", "stopping"]].pipe(
        lambda features: features / features.std()
    )
    centroids = scaled_features.groupby(drivers_pdf["style"]).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()[None]) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == drivers_pdf["style"]).mean() >= 0.95
    assert (
        squared_distances[drivers_pdf.index, drivers_pdf["style"]].sum()
        <= 0.6 * ((scaled_features - scaled_features.mean()) ** 2).to_numpy().sum()
    )


def make_crossing_readings(
    plate: str, start_s: float, speed: float, road: str = "A1"
) -> list[dict]:
    cells = [*range(0, 199, round(speed)), 199]
    return [
        reading(plate, start_s + n, cell, road_name=road, road_length=200)
        for n, cell in enumerate(cells)
    ]


@pytest.mark.parametrize(
    ("query", "time", "forecast"),
    [
        (learning.crossing_time_model, "start_us", "predicted_s"),
        (learning.standstill_risk_model, "start_us", "risk"),
        (learning.next_position_model, "time_us", "predicted_cell"),
    ],
)
def test_forecasts_do_not_leak_future_data(spark, tmp_path, query, time, forecast):
    rng = random.Random(3)
    base_rows = [
        row
        for n in range(30)
        for row in make_crossing_readings(f"P{n}", n * 20, rng.uniform(8, 30))
    ]
    base_rows += [
        reading(f"S{n}", n * 50 + second, min(second, 2) * 25)
        for n in range(5)
        for second in range(15)
    ]
    base_rows.append(reading("clock", 3000))
    smooth_trip = make_crossing_readings("X", 2000, 20)
    standstill_rows = [
        reading("X", 2003 + n * 6, cell, road_length=200)
        for n, cell in enumerate([41, 41, 41, 199])
    ]
    delayed_trip = smooth_trip[:3] + standstill_rows

    def get_initial_forecasts(scenario: str, holdout_rows: list[dict]) -> list[float]:
        predictions_df = query(
            spark,
            write_tables(
                tmp_path / scenario,
                readings=add_ingest_metadata(base_rows + holdout_rows),
            ),
        )
        return values(
            predictions_df.where(f"car_plate = 'X' AND {time} <= {at(2003)}"), forecast
        )

    expected = get_initial_forecasts("smooth", smooth_trip)
    assert expected and get_initial_forecasts("held_up", delayed_trip) == pytest.approx(
        expected
    )


def test_trip_anomalies_are_scored_per_road(spark, tmp_path):
    rng = random.Random(5)
    rows = [
        row
        for n in range(600)
        for row in make_crossing_readings(f"T{n}", n, rng.uniform(9, 11), "town")
    ]
    rows += [
        row
        for n in range(30)
        for row in make_crossing_readings(f"M{n}", n, rng.uniform(24, 26), "motorway")
    ]
    rows += make_crossing_readings("racer", 0, 25, "town") + [
        reading("glimpse", 0, road_name="town")
    ]
    rows += [
        {**row, "car_lane": n % 2}
        for n, row in enumerate(make_crossing_readings("weaver", 0, 10, "town"))
    ]
    scored_df = learning.unusual_trips(
        spark, write_tables(tmp_path, readings=add_ingest_metadata(rows))
    )

    assert values(scored_df.where("unusual"), "car_plate", "reason") == [
        ("racer", "pace"),
        ("weaver", "weaving"),
    ]
    assert values(
        scored_df.where("score IS NULL"), "car_plate", "reason", "unusual"
    ) == [("glimpse", None, None)]


def test_injected_anomalies_are_detected_within_flag_rate(spark, sample_dir, tmp_path):
    tables = {
        name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        for name in ("readings", "roads")
    }
    anomalous_rows = []
    for road in tables["roads"][:3]:
        name, limit = road["road_name"], road["speed_limit"]
        anomalous_rows += [
            reading(f"racer on {name}", n, n * 68, road_name=name) for n in range(9)
        ]
        anomalous_rows += [
            reading(
                f"weaver on {name}",
                n / 2,
                n * limit // 2,
                road_name=name,
                car_lane=n % 2,
            )
            for n in range(20)
        ]
    tables["readings"] += [
        {**row, "seq": -1 - row["seq"]} for row in add_ingest_metadata(anomalous_rows)
    ]
    scored_pdf = learning.unusual_trips(
        spark, write_tables(tmp_path, **tables)
    ).toPandas()

    assert (
        scored_pdf[scored_pdf.car_plate.str.contains(" on ")].unusual.tolist()
        == [True] * 6
    )
    assert scored_pdf.unusual.dropna().mean() <= FLAG_RATE
    assert scored_pdf.unusual.isna().equals(scored_pdf.score.isna())
