"""Streaming jobs that maintain fines and alerts from landed readings.

Each alert is written once, as soon as its input rows have arrived. If a later row invalidates the alert, it is
updated or retracted.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from kerbline.jobs.kinematics import (
    BLOCK_KEY,
    BLOCK_US,
    KinematicsTable,
    get_overlapping_blocks,
    with_block,
)
from kerbline.operators import danger, speeding
from kerbline.operators.incidents import cell_sightings, crash_alerts
from kerbline.operators.readings import LATE_THRESHOLD_S
from kerbline.plans.skew import repartition_by_row_count
from kerbline.plans.staging import materialize, staged
from kerbline.rules import WEAVING_RULE, BanRule, DangerRule
from kerbline.schemas import DOUBLE, INT, LONG, READING_KEY, STRING, STRINGS, schema
from kerbline.sources.changelog import DeduplicationStore
from kerbline.streaming.job import StreamJob, OnTimeStreamJob


class Fines(StreamJob):
    """Maintains each plate's fine count (one per speeding episode) and latest fine time. Includes late rows."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.kinematics = KinematicsTable(spark, root)
        self.fines = self.table(
            "fines", schema(car_plate=STRING, time_us=LONG), READING_KEY
        )
        self.register = self.table(
            "register",
            schema(car_plate=STRING, n_fines=LONG, last_fine_us=LONG),
            ["car_plate"],
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        fine_changes = self.kinematics.merge(batch_id, batch).filter(
            "fined OR action <> 'inserted'"
        )
        self.fines.append(batch_id, fine_changes, withdrawn="NOT fined")
        # Add new fines to each plate's total. Recount its stored fines only if one of its readings was rewritten.
        per_fine_exprs = ["car_plate", "1L AS n_fines", "time_us AS last_fine_us"]
        affected_plates = fine_changes.select("car_plate").distinct()
        plates_to_recount = fine_changes.filter("action <> 'inserted'").select(
            "car_plate"
        )
        partial_totals = (
            fine_changes.filter("fined")
            .selectExpr(*per_fine_exprs)
            .union(self.register.read(batch_id, affected_plates))
        )
        if not plates_to_recount.isEmpty():
            stored_fines = self.fines.read(matching=plates_to_recount).selectExpr(
                *per_fine_exprs
            )
            partial_totals = partial_totals.join(
                plates_to_recount.distinct(), "car_plate", "left_anti"
            ).union(stored_fines)
        totals = (
            partial_totals.groupBy("car_plate")
            .agg(F.sum("n_fines"), F.max("last_fine_us"))
            .toDF(*partial_totals.columns)
        )
        self.register.replace(batch_id, totals, affected_plates)

    def result(self) -> DataFrame:
        return self.register.read()


class _TrackAlerts(OnTimeStreamJob):
    """Base class for per-reading alerts that depend on the plate's kinematics over the preceding ``lookback_us``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        late_s: float,
        lookback_us: int,
        **metric_fields: DataType,
    ) -> None:
        super().__init__(spark, root, late_s)
        self.reach_us = lookback_us
        self.kinematics = KinematicsTable(spark, root)
        table_schema = schema(
            car_plate=STRING,
            time_us=LONG,
            road_name=STRING,
            **metric_fields,
            block_us=LONG,
        )
        self.alerts = self.table("alerts", table_schema, READING_KEY)

    @abstractmethod
    def detect(self, kinematics: DataFrame) -> DataFrame:
        """Return the alerts detected in the given kinematics rows."""

    def process_timely(self, batch: DataFrame, batch_id: int) -> None:
        upserted_rows = self.kinematics.merge(batch_id, batch)
        if self.alerts.last_batch(before=batch_id) is None:
            self.alerts.append(batch_id, with_block(self.detect(upserted_rows)))
            return
        with staged(
            get_overlapping_blocks(upserted_rows, after_us=self.reach_us).select(
                *BLOCK_KEY
            )
        ) as affected_blocks:
            context_blocks = get_overlapping_blocks(
                affected_blocks, self.reach_us, BLOCK_US - 1, time="block_us"
            )
            detected_alerts = with_block(
                self.detect(
                    materialize(self.kinematics.rows.read(matching=context_blocks))
                )
            )
            self.alerts.replace(
                batch_id,
                detected_alerts.join(affected_blocks, list(BLOCK_KEY), "left_semi"),
                affected_blocks,
            )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("block_us")


class BanAlerts(_TrackAlerts):
    """Emits an alert for each reading where a ban begins."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        late_s: float = LATE_THRESHOLD_S,
        rule: BanRule = BanRule(),
    ) -> None:
        super().__init__(
            spark, root, late_s, speeding.get_ban_lookback_us(rule), speed=DOUBLE
        )
        self.rule = rule

    def detect(self, kinematics: DataFrame) -> DataFrame:
        return speeding.find_ban_alerts(kinematics, self.rule)


class DangerAlerts(_TrackAlerts):
    """Emits an alert for each reading where driving becomes dangerous. By default, actual lane changes add risk points."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        late_s: float = LATE_THRESHOLD_S,
        rule: DangerRule = WEAVING_RULE,
    ) -> None:
        super().__init__(
            spark, root, late_s, danger.alert_lookback_us(rule), risk_i=LONG
        )
        self.rule = rule

    def detect(self, kinematics: DataFrame) -> DataFrame:
        return danger.danger_alerts(kinematics, self.rule)


class CrashAlerts(OnTimeStreamJob):
    """Emits an alert when multiple plates report the same cell in the same second."""

    def __init__(
        self, spark: SparkSession, root: str, late_s: float = LATE_THRESHOLD_S
    ) -> None:
        super().__init__(spark, root, late_s)
        key_schema = schema(
            road_name=STRING, car_lane=INT, car_length=INT, second_us=LONG
        )
        self.sightings = DeduplicationStore(
            spark,
            f"{root}/sightings",
            schema(key_schema, car_plate=STRING),
            "second_us",
        )
        self.alerts = self.table(
            "alerts",
            schema(key_schema, n_vehicles=LONG, plates=STRINGS),
            key_schema.names,
        )

    def process_timely(self, batch: DataFrame, batch_id: int) -> None:
        new_sightings = self.sightings.add(batch_id, cell_sightings(batch))
        existing_sightings = self.sightings.read(
            batch_id, new_sightings.drop("car_plate")
        )
        partitioned_sightings = repartition_by_row_count(
            new_sightings.union(existing_sightings),
            new_sightings.count(),
            *self.alerts.keys,
        )
        self.alerts.append(batch_id, crash_alerts(partitioned_sightings))

    def result(self) -> DataFrame:
        return self.alerts.read()
