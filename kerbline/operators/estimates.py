"""Approximate aggregates from mergeable sketches, for datasets too large to count exactly on every refresh.

Each needs a single scan and shuffles one small sketch per group instead of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.clock import HOUR_US, floor_to
from kerbline.operators.readings import drop_null_keys
from kerbline.rules import RANKING_SIZE

# A HyperLogLog sketch has 2 ** _SKETCH_BITS registers, for a standard error of 0.8%. Small sets stay exact.
_SKETCH_BITS = 14
_SPEED_QUANTILES = {"p50": 0.5, "p85": 0.85, "p99": 0.99}


def _filter_with_road_name(landed: DataFrame) -> DataFrame:
    return drop_null_keys(landed).filter("road_name IS NOT NULL")


def _build_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of ``column``. Values are hashed first because the sketch ignores empty strings."""
    return F.hll_sketch_agg(F.xxhash64(column), _SKETCH_BITS)


def vehicle_counts(landed: DataFrame) -> DataFrame:
    """Estimate distinct plates per road and UTC hour, per road, per hour and overall. A null key means 'all'."""
    return (
        _filter_with_road_name(landed)
        .groupBy("road_name", floor_to("time_us", HOUR_US).alias("hour_us"))
        .agg(_build_sketch("car_plate").alias("plates"))
        .cube("road_name", "hour_us")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("plates")).alias("n_vehicles"))
    )


def top_vehicles(landed: DataFrame, n: int = RANKING_SIZE) -> DataFrame:
    """Return the top ``n`` plates by approximate distinct road count, including every version of a row."""
    road_counts = (
        _filter_with_road_name(landed)
        .groupBy("car_plate")
        .agg(F.hll_sketch_estimate(_build_sketch("road_name")).alias("n_roads"))
    )
    return road_counts.orderBy(F.desc("n_roads"), "car_plate").limit(n)


def speed_quantiles(steps: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate each road's p50, p85 and p99 absolute speed, to within ``rank_error`` of the true rank."""
    quantiles = F.percentile_approx(
        F.abs("speed"), list(_SPEED_QUANTILES.values()), round(1 / rank_error)
    )
    return steps.groupBy("road_name").agg(
        F.count("*").alias("n_steps"),
        *[quantiles[index].alias(name) for index, name in enumerate(_SPEED_QUANTILES)],
    )
