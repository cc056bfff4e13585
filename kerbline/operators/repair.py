"""Incrementally update kinematics when readings arrive late or are re-sent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.traffic import is_speeding
from kerbline.operators.motion import MOTION_LAG_DEPTHS, speed, with_motion
from kerbline.operators.readings import HOT_PLATE_SERIES, TRACK_SERIES
from kerbline.plans.series import with_lag_columns
from kerbline.schemas import (
    BOOLEAN,
    KINEMATICS,
    LONG,
    READING,
    READING_KEY,
    STRING,
    schema,
)

# ``seq`` orders the versions of a reading, ``fined`` marks the start of a speeding episode, and ``action``
# records how the last repair changed the row's kinematics.
REPAIRABLE_KINEMATICS = schema(KINEMATICS, seq=LONG, fined=BOOLEAN, action=STRING)

_LAG_DEPTHS = {**MOTION_LAG_DEPTHS, "time_us": 2, "speed_limit": 1}
_VALUE_COLUMNS = tuple(name for name in KINEMATICS.names if name not in READING_KEY)
_METADATA_COLUMNS = ("seq", "fined")


def _with_motion_and_fines(lagged: DataFrame) -> DataFrame:
    return with_motion(lagged).withColumn(
        "fined", is_speeding() & ~is_speeding(speed(back=1), "prev_speed_limit")
    )


def compute_initial_kinematics(readings: DataFrame) -> DataFrame:
    """Compute kinematics for the initial load, equivalent to ``repair_kinematics`` with no stored rows."""
    lagged = with_lag_columns(readings, TRACK_SERIES, **_LAG_DEPTHS)
    return (
        _with_motion_and_fines(lagged)
        .withColumn("action", F.lit("inserted"))
        .select(*REPAIRABLE_KINEMATICS.names)
    )


def repair_kinematics(stored: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the rows to upsert into ``stored`` to apply the incoming ``readings``.

    A reading affects its own row and at most the next two, so ``stored`` only needs each reading's existing row,
    if any, and the two on either side; duplicates are harmless. ``action`` is 'inserted' or 'updated', or
    'unchanged' if only ``seq`` or ``fined`` differs. Rows are processed in one-second slices to split hot plates.
    """
    old = F.col("old")

    def has_changed(columns: Sequence[str]) -> Column:
        return F.struct(*columns) != F.struct(
            *[old[name].alias(name) for name in columns]
        )

    reading_cols = [*READING.names, "seq"]
    old_values = F.struct(*_VALUE_COLUMNS, *_METADATA_COLUMNS).alias("old")
    versions = stored.select(
        *reading_cols, F.lit(True).alias("stored"), old_values
    ).unionByName(
        readings.select(*reading_cols, F.lit(False).alias("stored")),
        allowMissingColumns=True,
    )
    # Keep the latest version per timestamp, preferring the stored row on ties. Newer versions sort after the stored row.
    window = HOT_PLATE_SERIES.in_slice().orderBy("time_us", "seq", "stored")
    replaced_values = F.when(
        F.lag("time_us").over(window) == F.col("time_us"), F.lag("old").over(window)
    )
    merged = (
        HOT_PLATE_SERIES.cut(HOT_PLATE_SERIES.arrange(versions, "seq", "stored"))
        .withColumns(
            {
                "old": F.coalesce(old, replaced_values),
                "next_us": F.lead("time_us").over(window),
            }
        )
        .filter("next_us IS DISTINCT FROM time_us")
        .withColumn("arrived", ~F.col("stored"))
    )
    affected = with_lag_columns(
        merged, HOT_PLATE_SERIES, arrived=2, **_LAG_DEPTHS
    ).filter("arrived OR prev_arrived OR prev2_arrived")
    action = (
        F.when(old.isNull(), "inserted")
        .when(has_changed(_VALUE_COLUMNS), "updated")
        .when(has_changed(_METADATA_COLUMNS), "unchanged")
    )
    return (
        _with_motion_and_fines(affected)
        .withColumn("action", action)
        .filter("action IS NOT NULL")
        .select(*REPAIRABLE_KINEMATICS.names)
    )
