"""Backtest collision warnings against historical crashes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.clock import (
    SECOND_US,
    floor_to,
    seconds_to_us,
    seconds_between,
    explode_ticks,
)
from kerbline.operators.live import is_collision_predicted, with_follower
from kerbline.operators.replay import build_per_second_snapshots
from kerbline.rules import TWO_SECOND_RULE, CollisionRule
from kerbline.schemas import CELL

RULES = {"original": CollisionRule(), "two_second": TWO_SECOND_RULE}


def collision_warnings(
    readings: DataFrame, rules: Mapping[str, CollisionRule] = RULES
) -> DataFrame:
    """Return one row per vehicle, rule and second at risk of collision. ``warned_us`` is the end of that second.

    ``readings`` is scanned more than once, so it should be ``kept_in_place``.
    """
    triggered_rules = F.array_compact(
        F.array(
            [F.when(is_collision_predicted(rule), name) for name, rule in rules.items()]
        )
    )
    readings_by_second = readings.withColumn(
        "second_us", floor_to("time_us", SECOND_US)
    )
    with_followers = with_follower(
        build_per_second_snapshots(readings).filter("speed IS NOT NULL"),
        ["second_us"],
        readings_by_second,
    )
    warned_us = (F.col("second_us") + SECOND_US).alias("warned_us")
    return with_followers.select(
        "road_name",
        "car_plate",
        warned_us,
        F.explode(triggered_rules).alias("rule_name"),
    )


def backtest(
    warnings: DataFrame,
    crashes: DataFrame,
    rules: Mapping[str, CollisionRule] = RULES,
    within_s: float = 10,
) -> DataFrame:
    """Count confirmed warnings and predicted crashes per rule, for each road with a warning or a crash.

    A warning predicts a crash that has the same vehicle and road and starts up to ``within_s`` later. That window
    spans only a few seconds, so it is exploded into equi-join keys. Both inputs are read twice and should be staged.
    """
    start = F.col("start_us")
    crash_windows = crashes.withColumn("car_plate", F.explode("plates")).select(
        *CELL,
        start,
        "car_plate",
        explode_ticks(start - seconds_to_us(within_s), start, SECOND_US).alias(
            "warned_us"
        ),
    )
    matches = warnings.join(crash_windows, ["road_name", "car_plate", "warned_us"])
    confirmed_warnings = matches.select(*warnings.columns).distinct()
    predicted_crashes = matches.groupBy(*CELL, start, "rule_name").agg(
        F.max(seconds_between("warned_us", start)).alias("lead_s")
    )
    events = (
        predicted_crashes.selectExpr(
            "road_name", "rule_name AS by_rule", "'n_foreseen' AS tally", "lead_s"
        )
        .union(
            confirmed_warnings.selectExpr(
                "road_name", "rule_name", "'n_confirmed'", "NULL"
            )
        )
        .union(warnings.selectExpr("road_name", "rule_name", "'n_warnings'", "NULL"))
        .union(crashes.selectExpr("road_name", "NULL", "'n_crashes'", "NULL"))
    )
    applies_to_rule = F.expr("by_rule IS NULL OR by_rule = rule_name")
    metrics = ("n_warnings", "n_confirmed", "n_crashes", "n_foreseen")
    return (
        events.withColumn("rule_name", F.explode(F.lit(list(rules))))
        .groupBy("road_name", "rule_name")
        .agg(
            *[
                F.count_if(applies_to_rule & (F.col("tally") == metric)).alias(metric)
                for metric in metrics
            ],
            F.avg(F.when(applies_to_rule, F.col("lead_s"))).alias("mean_lead_s"),
        )
    )
