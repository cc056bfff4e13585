"""Row-level predicates on readings, shared across analyses. They never evaluate to null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_as_false(condition: Column) -> Column:
    """Coalesce a null ``condition`` to false."""
    return F.coalesce(condition, F.lit(False))


def is_over_speed() -> Column:
    """Return whether speed exceeds the limit in either direction. Used for live lists and road statistics."""
    return null_as_false(F.abs("speed") > F.col("speed_limit"))


def is_speeding(speed: Column | None = None, limit_col: str = "speed_limit") -> Column:
    """Return whether forward speed exceeds the limit. Used for fines and bans."""
    return null_as_false(
        (F.col("speed") if speed is None else speed) > F.col(limit_col)
    )


def is_stopped() -> Column:
    return null_as_false(F.col("speed") == 0)


def is_at_exit(
    position_col: str = "car_length", road_length_col: str = "road_length"
) -> Column:
    """Return whether the vehicle is in the road's last cell, a position every exiting vehicle reports."""
    return null_as_false(F.col(position_col) == F.col(road_length_col).cast("long") - 1)
