"""Detect convoys: groups of vehicles that repeatedly enter the same roads together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.clock import floor_to, seconds_to_us
from kerbline.plans.graphs import connected_components
from kerbline.plans.joins import join_dimension
from kerbline.plans.ranking import get_top_n_per_key
from kerbline.plans.staging import materialize


def find_convoy_pairs(
    readings: DataFrame, within_s: float = 3, min_roads: int = 3
) -> DataFrame:
    """Find plate pairs (``src``, ``dst``) that entered ``min_roads`` or more distinct roads at most ``within_s`` apart.

    A full self-join would be quadratic in the number of vehicles entering a busy road together. Prefix filtering
    avoids this by excluding each plate's ``min_roads - 1`` busiest roads from candidate generation. No pair is
    missed, because the least busy road that a matching pair shares is excluded by neither plate. Candidates are
    then verified on all roads (Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins", 2006).
    """
    within_us = seconds_to_us(within_s)
    # Entries in the same time bucket always match. Across adjacent buckets, only the first and last entries matter.
    entries = materialize(
        readings.filter("road_name IS NOT NULL AND car_length = 0")
        .groupBy(
            "car_plate", "road_name", floor_to("time_us", within_us).alias("period_us")
        )
        .agg(F.min("time_us").alias("first_us"), F.max("time_us").alias("last_us"))
    )
    plate_counts = entries.groupBy("car_plate").agg(
        F.count_distinct("road_name").alias("n_roads"), F.count("*").alias("n_entries")
    )
    eligible_entries = join_dimension(entries, plate_counts, ["car_plate"]).filter(
        F.col("n_roads") >= min_roads
    )
    prefix_entries = materialize(
        _drop_busiest_roads(eligible_entries, entries, min_roads - 1)
    )

    # Use the plate with fewer entries as src, so that verifying a pair never expands the longer history.
    src_has_fewer_entries = F.expr(
        "n_entries < other_n_entries OR n_entries = other_n_entries AND src < dst"
    )
    candidates = (
        _prepare_src_entries(prefix_entries, within_us)
        .join(_prepare_dst_entries(prefix_entries), ["road_name", "period_us"])
        .filter(_is_within_time_gap(within_us) & src_has_fewer_entries)
        .select("src", "dst")
        .distinct()
    )
    return (
        candidates.join(_prepare_src_entries(entries, within_us), "src")
        .join(_prepare_dst_entries(entries), ["dst", "road_name", "period_us"])
        .filter(_is_within_time_gap(within_us))
        .groupBy("src", "dst")
        .agg(F.count_distinct("road_name").alias("n_roads"))
        .filter(F.col("n_roads") >= min_roads)
        .drop("n_roads")
    )


def _drop_busiest_roads(df: DataFrame, entries: DataFrame, n: int) -> DataFrame:
    """Drop each plate's rows on its ``n`` roads where a self-join would produce the most pairs."""
    bucket_counts = entries.groupBy("road_name", "period_us").count()
    pair_counts = bucket_counts.groupBy("road_name").agg(
        F.sum(F.col("count") * F.col("count")).alias("n_pairs")
    )
    plate_roads = join_dimension(
        entries.select("car_plate", "road_name").distinct(), pair_counts, ["road_name"]
    )
    busiest_roads = get_top_n_per_key(
        plate_roads, ["car_plate"], [F.desc("n_pairs"), "road_name"], n
    )
    return df.join(busiest_roads, ["car_plate", "road_name"], "left_anti")


def _prepare_src_entries(entries: DataFrame, within_us: int) -> DataFrame:
    period = F.col("period_us")
    nearby_periods = F.explode(F.array(period - within_us, period, period + within_us))
    return entries.withColumnRenamed("car_plate", "src").withColumn(
        "period_us", nearby_periods
    )


def _prepare_dst_entries(entries: DataFrame) -> DataFrame:
    value_columns = ("first_us", "last_us", "n_entries", "n_roads")
    return entries.withColumnsRenamed(
        {"car_plate": "dst", **{name: f"other_{name}" for name in value_columns}}
    )


def _is_within_time_gap(within_us: int) -> Column:
    return (
        F.greatest("first_us", "other_first_us") - F.least("last_us", "other_last_us")
        <= within_us
    )


def convoy_groups(
    readings: DataFrame, within_s: float = 3, min_roads: int = 3
) -> DataFrame:
    """Return each paired plate with its ``convoy``, the convoy's size and its number of direct companions.

    A convoy is a connected component of the pairs, identified by its smallest plate.
    """
    pairs = materialize(find_convoy_pairs(readings, within_s, min_roads))
    degrees = (
        pairs.select(F.explode(F.array("src", "dst")).alias("node"))
        .groupBy("node")
        .count()
    )
    components = connected_components(pairs).join(degrees, "node")
    return components.toDF("car_plate", "convoy", "n_vehicles", "n_companions")
