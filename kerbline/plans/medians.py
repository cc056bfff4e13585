"""Exact medians for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.plans.joins import join_null_safe, join_dimension
from kerbline.plans.staging import materialize


def aggregate_with_median(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    output_col: str,
    *other_aggs: Column,
    accuracy: int = 2000,
) -> DataFrame:
    """Group by ``keys`` and return ``other_aggs``, followed by the exact median of ``value`` as ``output_col``.

    Spark's ``median`` holds every distinct value of a group in one task's memory. To avoid that, a quantile sketch
    first finds bounds guaranteed to contain the median. Clamping values to those bounds preserves the median and
    leaves only a few distinct values per ``accuracy`` rows. These are counted and ranked in a window, which can spill.
    """
    df = materialize(df)
    margin = min(0.5, 4 / accuracy)
    quantiles = F.percentile_approx(value, [0.5 - margin, 0.5 + margin], accuracy)
    bounds = materialize(
        df.groupBy(*keys).agg(quantiles[0].alias("_low"), quantiles[1].alias("_high"))
    )

    low, high = F.col("_low"), F.col("_high")
    clamped = F.when(value < low, low).when(value > high, high).otherwise(value)
    running_window = Window.partitionBy(*keys).orderBy("_value")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    medians = (
        join_dimension(df.filter(value.isNotNull()), bounds, keys)
        .groupBy(*keys, clamped.alias("_value"))
        .agg(F.count("*").alias("_rows"))
        .withColumns(
            {
                "_up_to": F.sum("_rows").over(running_window),
                "_all": F.sum("_rows").over(full_window),
            }
        )
        .filter("_all BETWEEN 2 * (_up_to - _rows) AND 2 * _up_to")
        .groupBy(*keys)
        .agg(F.avg("_value").alias(output_col))
    )
    return (
        join_null_safe(df.groupBy(*keys).agg(*other_aggs), medians, keys, "left")
        if other_aggs
        else medians
    )
