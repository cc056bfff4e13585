"""Clean historical readings: normalise names, refresh road attributes and flag invalid records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.clock import seconds_to_us
from kerbline.functions.text import normalize_name
from kerbline.operators.motion import stays_on_road
from kerbline.operators.readings import TRACK_SERIES, dedupe_into_tracks
from kerbline.plans.joins import join_dimension
from kerbline.plans.series import with_lag_and_lead
from kerbline.rules import LIVE_WINDOW_S
from kerbline.schemas import LANDED_READING


def with_normalized_names(landed: DataFrame) -> DataFrame:
    return landed.withColumns(
        {name: normalize_name(name) for name in ("car_plate", "road_name")}
    )


def _is_jump(tolerance_cells: int) -> Column:
    """Check whether a position is over ``tolerance_cells`` outside the range between two consistent neighbours."""
    cell, prev_cell, next_cell = (
        F.col(f"{prefix}car_length").cast("long") for prefix in ("", "prev_", "next_")
    )
    trip_continues = F.expr(
        f"next_road_name = road_name AND next_time_us - time_us < {seconds_to_us(LIVE_WINDOW_S)}"
    )
    out_of_range = ~cell.between(
        prev_cell - tolerance_cells, next_cell + tolerance_cells
    )
    return stays_on_road() & trip_continues & (prev_cell <= next_cell) & out_of_range


def validate_readings(
    landed: DataFrame, roads: DataFrame, tolerance_cells: int = 10
) -> DataFrame:
    """Deduplicate ``landed``, take length and speed limit from ``roads`` where available, and add a ``verdict``.

    The verdict is the first match among 'incomplete', 'off_road', 'bad_lane', 'jump' and 'ok'. Jump detection only
    considers readings that pass the other checks.
    """
    road_dim = roads.selectExpr(
        "road_name",
        "length",
        "speed_limit AS listed_limit",
        "bigint(lanes_f) + lanes_b AS lanes",
    )
    failure_reason = F.expr("""CASE
            WHEN road_name IS NULL OR car_lane IS NULL OR car_length IS NULL THEN 'incomplete'
            WHEN car_length < 0 OR car_length >= road_length THEN 'off_road'
            WHEN car_lane < 0 OR car_lane >= lanes THEN 'bad_lane'
        END""")
    road_attributes = {
        "road_length": F.coalesce("length", "road_length"),
        "speed_limit": F.coalesce("listed_limit", "speed_limit"),
    }
    enriched = join_dimension(landed, road_dim, ["road_name"]).withColumns(
        road_attributes
    )
    checked = dedupe_into_tracks(
        enriched.select(*LANDED_READING.names, failure_reason.alias("verdict"))
    )
    valid = with_lag_and_lead(
        checked.filter("verdict IS NULL"),
        TRACK_SERIES,
        "time_us",
        "road_name",
        "car_length",
    )
    verdict = F.when(_is_jump(tolerance_cells), "jump").otherwise("ok").alias("verdict")
    invalid = checked.filter("verdict IS NOT NULL").select(
        *LANDED_READING.names, "verdict"
    )
    return valid.select(*LANDED_READING.names, verdict).union(invalid)
