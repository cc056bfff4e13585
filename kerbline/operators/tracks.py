"""Split the readings of a plate shared by any number of vehicles into one track per vehicle.

Within each time slice of a shared plate, a reading is assigned to the fragment whose speed best predicts its position.
Only the fragment summaries are then grouped by road visit and linked in the same way into legs, each covering one
vehicle's travel along one road. Consecutive legs are chained into tracks, using one row per leg.
Faulty and incomplete readings are excluded from chaining and matched to their nearest track slice by slice.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from kerbline.functions.clock import MINUTE_US, SECOND_US, floor_to
from kerbline.functions.text import normalize_name
from kerbline.functions.traffic import null_as_false
from kerbline.operators.motion import (
    JITTER_CELLS,
    TOP_SPEED,
    cells_moved,
    speed,
    stays_on_road,
)
from kerbline.operators.quality import is_road_flip
from kerbline.operators.readings import TRACK_SERIES
from kerbline.plans.joins import join_null_safe, join_dimension
from kerbline.plans.ranking import get_top_n_per_key
from kerbline.plans.series import SeriesSpec, with_lag_columns, with_running_max
from kerbline.plans.staging import materialize
from kerbline.rules import LIVE_WINDOW_S
from kerbline.schemas import CELL, DOUBLE, LONG, READING_KEY, STRING, schema

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A plate is shared if its conflicts in any minute reach both this count and this share. One fault causes one conflict.
_MIN_CLASHES, _CLASH_SHARE = 5, 0.03
# A vehicle that has not reported on a road for this long is assumed to have left it.
_LEG_GAP_US = 10 * SECOND_US
# Speed is smoothed over roughly this interval because positions are quantized to whole cells.
_SPEED_SMOOTHING_S = 2
# Number of readings to look ahead when estimating a fragment's initial speed.
_LOOKAHEAD = 32
# A tracklet with fewer readings is treated as faulty data from an already tracked vehicle.
_MIN_LEG_READINGS = 3
# Number of most common upstream roads retained per road as a vehicle's likely origins.
_MAX_UPSTREAM_ROADS = 32


@dataclass
class _Tracklet:
    """Consecutive readings of one vehicle on one road, with its final speed. ``parts`` holds member start times."""

    road: str | None
    start_us: int
    start_cell: int | None
    end_us: int
    end_cell: int | None
    n_readings: int = 1
    speed: float | None = None
    parts: list[int] = field(default_factory=list)
    feeders: list[str] | None = None

    def way_to(self, other: _Tracklet) -> tuple[float, int]:
        """Return the gap in seconds and cells from the end of this tracklet to the start of ``other``."""
        return (
            other.start_us - self.end_us
        ) / SECOND_US, other.start_cell - self.end_cell

    def misfit(self, other: _Tracklet) -> float:
        """Return the cost of appending ``other`` to this tracklet, or infinity if it cannot be the same vehicle."""
        if not (
            self.road
            and self.road == other.road
            and 0 < other.start_us - self.end_us < _LEG_GAP_US
        ):
            return math.inf
        seconds, cells = self.way_to(other)
        if not -JITTER_CELLS <= cells <= seconds * TOP_SPEED + JITTER_CELLS:
            return math.inf
        expected_speed = other.speed if self.speed is None else self.speed
        if expected_speed is None:
            return math.log(1 + seconds * TOP_SPEED) + 2
        uncertainty = 1 + seconds + seconds**2
        error = abs(cells - expected_speed * seconds) / uncertainty
        # When two vehicles pass each other, only their reporting intervals distinguish them.
        interval_penalty = min(
            1.5, 3 * abs(math.log(seconds * SECOND_US / self.period_us()))
        )
        return (
            math.log(uncertainty) + 2 * math.log(1 + error**2) + interval_penalty
            if error < 8
            else math.inf
        )

    def extend(self, other: _Tracklet) -> None:
        seconds = (other.end_us - self.end_us) / SECOND_US
        observed_speed = (
            (other.end_cell - self.end_cell) / seconds
            if other.n_readings < 3
            else other.speed
        )
        weight = seconds / min(
            (other.end_us - self.start_us) / SECOND_US, max(seconds, _SPEED_SMOOTHING_S)
        )
        self.speed = weight * observed_speed + (1 - weight) * (self.speed or 0.0)
        self.end_us, self.end_cell, self.n_readings = (
            other.end_us,
            other.end_cell,
            self.n_readings + other.n_readings,
        )
        self.parts += other.parts

    def period_us(self) -> float:
        return (self.end_us - self.start_us + 1) / max(1, self.n_readings - 1)


_TRACKLET_SUMMARY_SCHEMA = schema(
    road=STRING,
    start_us=LONG,
    start_cell=LONG,
    end_us=LONG,
    end_cell=LONG,
    n_readings=LONG,
    speed=DOUBLE,
)


def _estimate_initial_speed(
    first: _Tracklet, candidates: list[_Tracklet]
) -> float | None:
    """Return the speed from reading ``first`` that fits the most ``candidates``, or None if fewer than two fit."""
    offsets = [
        first.way_to(candidate)
        for candidate in candidates
        if first.misfit(candidate) < math.inf
    ]

    def score_fit(slope: float) -> float:
        return sum(
            max(0.0, 1 - abs(cells - slope * seconds) / (3 + 2 * seconds))
            for seconds, cells in offsets
        )

    best_speed = max(
        (cells / seconds for seconds, cells in offsets), key=score_fit, default=None
    )
    return (
        best_speed if best_speed is not None and score_fit(best_speed) > 1.3 else None
    )


def _link_tracklets(tracklets: list[_Tracklet]) -> list[_Tracklet]:
    """Greedily merge each of the time-ordered ``tracklets`` into its lowest-cost predecessor, if it has one."""
    linked: list[_Tracklet] = []
    active: list[_Tracklet] = []
    for i, tracklet in enumerate(tracklets):
        active = [
            prev
            for prev in active
            if prev.road and tracklet.start_us - prev.end_us < _LEG_GAP_US
        ]
        cost, best_idx = min(
            ((prev.misfit(tracklet), j) for j, prev in enumerate(active)),
            default=(math.inf, None),
        )
        if cost < math.inf:
            active[best_idx].extend(tracklet)
            continue
        if tracklet.speed is None:
            tracklet.speed = _estimate_initial_speed(
                tracklet, tracklets[i : i + _LOOKAHEAD]
            )
        linked.append(tracklet)
        active.append(tracklet)
    return linked


def _link_and_label_rows(
    rows: pa.Table, tracklets: list[_Tracklet], name: str
) -> pa.Table:
    """Link per-row ``tracklets``, adding each group's start time as ``name`` and its ``summary`` on its first row."""
    root_by_start = {
        start_us: root for root in _link_tracklets(tracklets) for start_us in root.parts
    }
    summaries = [
        vars(tracklet) if root_by_start[tracklet.start_us] is tracklet else None
        for tracklet in tracklets
    ]
    labelled = rows.append_column(
        name,
        pa.array([root_by_start[tracklet.start_us].start_us for tracklet in tracklets]),
    )
    return labelled.append_column(
        "summary", pa.array(summaries, to_arrow_type(_TRACKLET_SUMMARY_SCHEMA))
    )


def _assign_fragments(readings: pa.Table) -> pa.Table:
    """Label one slice's readings with their fragment's start time. A fragment's first row holds its ``summary``."""
    readings = readings.sort_by("time_us")
    times, roads, cells = (
        readings[name].to_pylist() for name in ("time_us", "road_name", "car_length")
    )
    tracklets = [
        _Tracklet(None if x is None else road, t, x, t, x, parts=[t])
        for t, road, x in zip(times, roads, cells)
    ]
    return _link_and_label_rows(readings, tracklets, "fragment_us")


def _compute_handover_cost(prev_leg: _Tracklet, leg: _Tracklet) -> float:
    """Return the cost of chaining two legs, favouring a gap of a few reports, a common route and equal report rates."""
    gap_us = min(leg.start_us - prev_leg.end_us, LIVE_WINDOW_S * SECOND_US)
    continues_on_road = (
        prev_leg.road == leg.road and leg.start_cell >= prev_leg.end_cell - JITTER_CELLS
    )
    rate_cost = abs(math.log(gap_us / prev_leg.period_us() / 3)) + 4 * abs(
        math.log(leg.period_us() / prev_leg.period_us())
    )
    return rate_cost - 3 * (continues_on_road or prev_leg.road in (leg.feeders or ()))


def _compute_assignment_regret(
    prev_leg: _Tracklet, leg: _Tracklet, competing_legs: list[_Tracklet]
) -> float:
    """Return the handover cost from ``prev_leg`` to ``leg``, minus the lowest among legs starting just after it."""
    return _compute_handover_cost(prev_leg, leg) - min(
        (_compute_handover_cost(prev_leg, other) for other in competing_legs), default=0
    )


def _assign_tracklets(fragments: pa.Table) -> pa.Table:
    """Label one visit's fragments with their tracklet's start time. A tracklet's first row holds its ``summary``."""
    fragments = fragments.sort_by("fragment_us")
    tracklets = [
        _Tracklet(**summary, parts=[summary["start_us"]])
        for summary in fragments["summary"].to_pylist()
    ]
    return _link_and_label_rows(
        fragments.drop_columns("summary"), tracklets, "piece_us"
    )


def _tracks(summaries: pa.Table) -> pa.Table:
    """Assign each leg of one plate to a track, identified by ``track_us``."""
    summaries = summaries.sort_by("piece_us")
    leg_records = zip(
        summaries["summary"].to_pylist(), summaries["feeders"].to_pylist()
    )
    legs = [_Tracklet(**summary, feeders=feeders) for summary, feeders in leg_records]
    # Start a new track only when all others are active, so the track count equals the peak of concurrent vehicles.
    track_by_leg: dict[int, int] = {}
    last_legs: dict[int, _Tracklet] = {}
    for i, leg in enumerate(legs):
        idle_tracks = [
            track
            for track, prev_leg in last_legs.items()
            if prev_leg.end_us < leg.start_us
        ]
        competing_legs = [
            other
            for other in legs[i + 1 : i + len(idle_tracks)]
            if other.start_us - leg.start_us < _LEG_GAP_US
        ]
        track = min(
            idle_tracks,
            key=lambda t: _compute_assignment_regret(last_legs[t], leg, competing_legs),
            default=leg.start_us,
        )
        track_by_leg[leg.start_us], last_legs[track] = track, leg
    return summaries.select(["car_plate", "piece_us", "summary"]).append_column(
        "track_us", pa.array(track_by_leg.values())
    )


def _link_fragments_by_visit(fragments: DataFrame) -> DataFrame:
    """Link fragments into tracklets within each visit of a plate to a road. Readings with no position stay unlinked."""
    road_series = SeriesSpec(
        ("car_plate", "road_name"),
        TRACK_SERIES.order,
        TRACK_SERIES.slice,
        TRACK_SERIES.own_slice,
        sparse=True,
    )
    with_max_end = with_running_max(
        fragments.where("summary.road <> ''"),
        road_series,
        F.col("summary.end_us"),
        "reached_us",
    )
    visit_start = F.expr(
        f"IF(time_us - prev_reached_us < {_LEG_GAP_US}, NULL, time_us)"
    )
    visits = with_running_max(
        materialize(with_lag_columns(with_max_end, road_series, reached_us=1)),
        road_series,
        visit_start,
        "visit_us",
    )
    passthrough_cols = [
        "car_plate",
        "road_name",
        TRACK_SERIES.own_slice,
        "fragment_us",
        "visit_us",
    ]
    missing_position = fragments.where("coalesce(summary.road, '') = ''").withColumn(
        "visit_us", F.col("fragment_us")
    )
    singletons = missing_position.selectExpr(
        *passthrough_cols, "fragment_us AS piece_us", "summary"
    )
    grouped = visits.select(*passthrough_cols, "summary").groupBy(
        "car_plate", "road_name", "visit_us"
    )
    return grouped.applyInArrow(
        _assign_tracklets, singletons.schema.toNullable()
    ).union(singletons)


def _match_nearest_tracks(unmatched: DataFrame, legs: DataFrame) -> DataFrame:
    """Match each tracklet to the last active track, preferring its road on ties, or the first if none has started."""
    tracks = legs.where("piece_us = track_us").select("car_plate", "track_us")
    candidates = join_null_safe(
        unmatched.select("car_plate", "piece_us", "summary.road"),
        tracks,
        ["car_plate"],
        "inner",
    )
    leg_ends = legs.selectExpr(
        "car_plate",
        "piece_us",
        "track_us",
        "struct(summary.end_us, summary.road) AS leg",
    )
    events = candidates.unionByName(leg_ends, allowMissingColumns=True).withColumn(
        "time_us", F.col("piece_us")
    )
    with_last_leg = with_running_max(
        events,
        SeriesSpec(("car_plate", "track_us"), TRACK_SERIES.order, TRACK_SERIES.slice),
        F.col("leg"),
        "last",
    )
    distance = "struct(last IS NULL, greatest(0, piece_us - last.end_us), NOT last.road <=> road, track_us)"
    nearest_track = F.min(F.expr(distance))["track_us"].alias("track_us")
    return (
        with_last_leg.where("leg IS NULL")
        .groupBy("car_plate", "piece_us")
        .agg(nearest_track)
    )


def _assign_fragments_to_tracks(fragments: DataFrame, feeders: DataFrame) -> DataFrame:
    """Return each fragment's ``track_us`` and a ``stray`` flag for those outside any leg, which get no speed."""
    linked = materialize(_link_fragments_by_visit(fragments))
    tracklets = linked.where("summary IS NOT NULL")
    is_long = F.col("summary.n_readings") >= _MIN_LEG_READINGS
    # If a plate has only short tracklets, use the earliest as its leg.
    first_leg = F.coalesce(
        F.min(F.when(is_long, F.col("piece_us"))), F.min("piece_us")
    ).alias("first_us")
    tracklets = join_null_safe(
        tracklets, tracklets.groupBy("car_plate").agg(first_leg), ["car_plate"], "inner"
    )
    is_leg = is_long | (F.col("piece_us") == F.col("first_us"))
    output_schema = schema(
        car_plate=STRING, piece_us=LONG, summary=_TRACKLET_SUMMARY_SCHEMA, track_us=LONG
    )
    legs_with_feeders = join_null_safe(
        tracklets.where(is_leg), feeders, ["road_name"], "left"
    )
    legs = materialize(
        legs_with_feeders.groupBy("car_plate").applyInArrow(_tracks, output_schema)
    )
    nearest_matches = _match_nearest_tracks(tracklets.where(~is_leg), legs).withColumn(
        "stray", F.lit(True)
    )
    tracks = (
        legs.drop("summary")
        .withColumn("stray", F.lit(False))
        .unionByName(nearest_matches)
    )
    return linked.select("car_plate", "fragment_us", "piece_us").join(
        tracks, ["car_plate", "piece_us"]
    )


def _with_speed_and_conflict_flag(readings: DataFrame) -> DataFrame:
    """Normalize road names (raw in ``spelt``), then add same-road speed and ``clash``: a road flip or backward jump."""
    normalized = readings.withColumns(
        {"spelt": F.col("road_name"), "road_name": normalize_name("road_name")}
    )
    is_conflict = null_as_false(
        is_road_flip() | stays_on_road() & (cells_moved() < -JITTER_CELLS)
    )
    changes_road = F.expr(
        f"road_name <> prev_road_name AND time_us - prev_time_us < {_LEG_GAP_US}"
    )
    return TRACK_SERIES.cut(
        with_lag_columns(normalized, TRACK_SERIES, time_us=2, road_name=2, car_length=1)
    ).select(
        *READING_KEY,
        *CELL,
        "spelt",
        F.when(changes_road & ~is_conflict, F.col("prev_road_name")).alias("feeder"),
        F.col("_slice").alias(TRACK_SERIES.own_slice),
        F.when(stays_on_road(), speed()).alias("speed"),
        is_conflict.alias("clash"),
    )


def _find_conflicting_plates(flagged: DataFrame) -> DataFrame:
    threshold = F.greatest(F.lit(_MIN_CLASHES), _CLASH_SHARE * F.count("*"))
    by_minute = flagged.groupBy("car_plate", floor_to("time_us", MINUTE_US))
    conflicting = by_minute.agg(
        (F.count_if("clash") >= threshold).alias("shared")
    ).where("shared")
    return conflicting.select("car_plate", "shared").distinct()


def _find_upstream_roads(unshared_readings: DataFrame) -> DataFrame:
    """Return each road's most common upstream roads as ``feeders``, based on vehicles with unshared plates."""
    flows = (
        unshared_readings.where("feeder IS NOT NULL")
        .groupBy("road_name", "feeder")
        .count()
    )
    top_flows = get_top_n_per_key(
        flows, ["road_name"], [F.desc("count"), "feeder"], _MAX_UPSTREAM_ROADS
    )
    return top_flows.groupBy("road_name").agg(F.collect_list("feeder").alias("feeders"))


def split_shared_plates(readings: DataFrame) -> DataFrame:
    """Return every reading with a ``shared`` plate flag, its corrected ``speed`` and its vehicle's ``track``.

    The tracks of a shared plate are named ``<plate>@<time of the first reading>``; any other plate is its own track.
    A faulty or incomplete reading of a shared plate is assigned to the nearest track with a null speed. Speed is never
    computed across roads or vehicles.
    """
    flagged = materialize(_with_speed_and_conflict_flag(readings))
    classified = join_dimension(
        flagged, materialize(_find_conflicting_plates(flagged)), ["car_plate"]
    ).fillna(False, ["shared"])

    shared_readings = classified.where("shared").drop("speed", "clash", "feeder")
    fragment_schema = schema(
        shared_readings.schema, fragment_us=LONG, summary=_TRACKLET_SUMMARY_SCHEMA
    ).toNullable()
    with_fragments = materialize(
        shared_readings.groupBy("car_plate", TRACK_SERIES.own_slice).applyInArrow(
            _assign_fragments, fragment_schema
        )
    )
    tracks = _assign_fragments_to_tracks(
        with_fragments.where("summary IS NOT NULL"),
        _find_upstream_roads(classified.where("NOT shared")),
    )
    with_tracks = with_fragments.drop("summary").join(
        materialize(tracks), ["car_plate", "fragment_us"]
    )

    vehicle_series = SeriesSpec(
        ("car_plate", "track_us", "stray"),
        TRACK_SERIES.order,
        TRACK_SERIES.slice,
        TRACK_SERIES.own_slice,
        sparse=True,
    )
    resolved = (
        with_lag_columns(
            with_tracks, vehicle_series, time_us=1, road_name=1, car_length=1
        )
        .withColumn("speed", F.when(stays_on_road() & ~F.col("stray"), speed()))
        .withColumn("track", F.concat_ws("@", "car_plate", "track_us"))
    )
    output_cols = [
        *READING_KEY,
        F.col("spelt").alias("road_name"),
        "car_lane",
        "car_length",
        "shared",
        "speed",
    ]
    return resolved.select(*output_cols, "track").union(
        classified.where("NOT shared").select(*output_cols, "car_plate")
    )
