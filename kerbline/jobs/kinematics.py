"""Incrementally update stored kinematics with new, late and corrected readings, without a full recompute.

An in-order reading depends only on the two latest readings for its plate, which are stored in the tails table.
A batch of in-order readings therefore scans only the previous batch's output.

To handle late data, each plate's rows are bucketed into ten-minute blocks, and a batch rereads the blocks that received
late readings. From any other block, however old, it needs only the first two and last two rows. These boundary rows
are stored in a third table, so hour partitions unaffected by the batch are never scanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbline.folders import scratch_scope
from kerbline.functions.clock import HOUR_US, MINUTE_US, floor_to, explode_periods
from kerbline.operators.readings import (
    dedupe_into_tracks,
    dedupe_readings,
    get_latest_readings,
)
from kerbline.operators.repair import (
    REPAIRABLE_KINEMATICS,
    compute_initial_kinematics,
    repair_kinematics,
)
from kerbline.plans.ranking import get_top_n_per_key
from kerbline.plans.staging import (
    materialize,
    materialize_and_observe,
    run_concurrently,
)
from kerbline.schemas import INT, LONG, READING, READING_KEY, schema
from kerbline.sources.changelog import ChangeLog

BLOCK_US = 10 * MINUTE_US
BLOCK_KEY = ("car_plate", "block_us")


def with_block(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "block_us": floor_to("time_us", BLOCK_US),
            "hour_us": floor_to("time_us", HOUR_US),
        }
    )


def get_overlapping_blocks(
    df: DataFrame, before_us: int = 0, after_us: int = 0, time: str = "time_us"
) -> DataFrame:
    """Return the distinct blocks, with their hours, that overlap any row's ``[time - before_us, time + after_us]``."""
    block = explode_periods(
        F.col(time) - before_us, F.col(time) + after_us, BLOCK_US
    ).alias("block_us")
    return (
        df.select("car_plate", block)
        .distinct()
        .withColumn("hour_us", floor_to("block_us", HOUR_US))
    )


def _update_block_boundaries(
    boundaries_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Return each block's first two rows (``place`` 1 and 2) and last two rows (``place`` -1 and -2).

    Readings are never deleted, so only the previous ``boundaries_df`` and the boundaries of ``changes_df`` are needed.
    """
    candidates_df = get_top_n_per_key(changes_df, BLOCK_KEY, ["time_us"], 2).union(
        get_top_n_per_key(changes_df, BLOCK_KEY, [F.desc("time_us")], 2)
    )
    block_window = Window.partitionBy(*BLOCK_KEY).orderBy("time_us", "is_new")
    row_num = F.row_number().over(block_window)
    n_rows = F.count("*").over(
        block_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        candidates_df.withColumn("is_new", F.lit(True))
        .union(boundaries_df.withColumn("is_new", F.lit(False)))
        .withColumn("next_us", F.lead("time_us").over(block_window))
        .filter("next_us IS DISTINCT FROM time_us")
        .withColumn("places", F.array(row_num, row_num - n_rows - 1))
        .withColumn("place", F.explode("places"))
        .filter("abs(place) <= 2")
    )


class KinematicsTable:
    """Incremental kinematics table under ``root``. Matches a full recompute regardless of batching or batch order."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        table_schema = schema(REPAIRABLE_KINEMATICS, block_us=LONG, hour_us=LONG)
        self.rows = ChangeLog(
            spark,
            f"{root}/kinematics",
            table_schema,
            READING_KEY,
            partition_by="hour_us",
        )
        self._tails = ChangeLog(
            spark,
            f"{root}/tails",
            schema(table_schema, place=INT),
            ["car_plate", "place"],
        )
        self._block_ends = ChangeLog(
            spark,
            f"{root}/block_ends",
            schema(table_schema, place=INT),
            [*BLOCK_KEY, "place"],
        )

    def merge(self, batch_id: int, landed_df: DataFrame) -> DataFrame:
        """Merge landed rows as batch ``batch_id`` and return the rows written."""
        landed_df = landed_df.select(*READING.names, "seq")
        if self.rows.last_batch(before=batch_id) is None:
            self._append(
                batch_id, compute_initial_kinematics(dedupe_into_tracks(landed_df))
            )
        elif self.rows.last_batch() != batch_id:
            with scratch_scope():
                self._repair(batch_id, landed_df)
        return self.rows.changes(batch_id)

    def replaced(self, batch_id: int) -> DataFrame:
        """Return the previous versions of the rows a batch overwrote, so they can be retracted from aggregates."""
        updated_df = self.rows.changes(batch_id).filter("action <> 'inserted'")
        return self.rows.read(batch_id, updated_df.select(*READING_KEY, "hour_us"))

    def since(self, time_us: int) -> DataFrame:
        """Return rows at or after ``time_us``, pruning earlier hour partitions."""
        return self.rows.read().filter(
            (F.col("hour_us") > time_us - HOUR_US) & (F.col("time_us") >= time_us)
        )

    def _append(self, batch_id: int, df: DataFrame) -> None:
        # Sort by time so that scans can also skip Parquet pages outside their time range.
        self.rows.append(
            batch_id, with_block(df).sortWithinPartitions("hour_us", "time_us")
        )

    def _repair(self, batch_id: int, landed_df: DataFrame) -> None:
        spark = self.rows.spark
        previous_batch_id = self.rows.last_batch(before=batch_id)

        def prepare_inputs() -> tuple[DataFrame, DataFrame, DataFrame, int | None]:
            incoming_df, _ = run_concurrently(
                spark,
                lambda: materialize(dedupe_readings(landed_df)),
                lambda: self._update_tails(previous_batch_id),
            )
            tails_df = materialize(
                self._tails.read(matching=incoming_df.select("car_plate"))
            )
            latest_times_df = tails_df.filter("place = 1").select(
                "car_plate", F.col("time_us").alias("newest_us")
            )
            late_df = incoming_df.join(latest_times_df, "car_plate").filter(
                "time_us <= newest_us"
            )
            late_blocks_df, metrics = materialize_and_observe(
                get_overlapping_blocks(late_df), first_us=F.min("block_us")
            )
            return (
                incoming_df,
                tails_df.drop("place"),
                late_blocks_df,
                metrics["first_us"],
            )

        (incoming_df, context_df, late_blocks_df, first_us), _ = run_concurrently(
            spark, prepare_inputs, lambda: self._update_ends(previous_batch_id)
        )
        if first_us is not None:
            boundaries_df = self._block_ends.read(
                matching=late_blocks_df.select("car_plate")
            ).drop("place")
            context_df = context_df.union(boundaries_df).union(
                self.rows.read(batch_id, late_blocks_df, bound=f"time_us >= {first_us}")
            )
        self._append(batch_id, repair_kinematics(context_df, incoming_df))

    def _update_tails(self, batch_id: int) -> None:
        latest_changes_df = get_latest_readings(
            self.rows.changes_between(self._tails.last_batch(), batch_id + 1), 2
        )
        previous_tails_df = self._tails.read(
            batch_id, latest_changes_df.select("car_plate")
        )
        plate_window = Window.partitionBy("car_plate").orderBy(
            F.desc("time_us"), F.desc("is_new")
        )
        tails_df = (
            latest_changes_df.withColumn("is_new", F.lit(True))
            .union(previous_tails_df.withColumn("is_new", F.lit(False)))
            .withColumn("later_us", F.lag("time_us").over(plate_window))
            .filter("later_us IS DISTINCT FROM time_us")
            .withColumn("place", F.row_number().over(plate_window))
        )
        self._tails.append(batch_id, tails_df.filter("place <= 2"))

    def _update_ends(self, batch_id: int) -> None:
        changes_df = self.rows.changes(batch_id)
        lower_bound = self._block_ends.not_before(batch_id, changes_df, "block_us")
        boundaries_df = self._block_ends.read(
            batch_id, changes_df.select(*BLOCK_KEY), bound=lower_bound
        )
        self._block_ends.append(
            batch_id,
            _update_block_boundaries(boundaries_df, changes_df).sortWithinPartitions(
                "block_us"
            ),
        )
