"""End-to-end streaming pipeline that consumes raw messages and publishes all ten results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kerbline.folders import scratch_scope
from kerbline.functions.clock import wall_clock_us
from kerbline.jobs.kinematics import KinematicsTable
from kerbline.jobs.refresh import (
    digest,
    build_historical_lists,
    publish_snapshot,
    reach_us,
    read_chart_data,
)
from kerbline.operators.live import current_vehicles
from kerbline.plans.staging import materialize, run_concurrently
from kerbline.rules import Rules
from kerbline.sources.changelog import create_empty_table
from kerbline.sources.messages import (
    to_landed_rows,
    get_rejected_messages,
    open_rejects_table,
)
from kerbline.sources.results import ResultStore
from kerbline.streaming.job import StreamJob
from kerbline.streaming.totals import RoadTotals, Visits, advance_stamp


class Monitor(StreamJob):
    """Stores readings with their kinematics and republishes the ten results after every batch.

    Batches do not rescan the history: road statistics come from running totals, the ranking from the previous ranking
    and the updated plates, and everything else from the last few minutes. Results are evaluated as of the latest
    reading's event time, so replays are deterministic.
    """

    def __init__(self, spark: SparkSession, root: str, rules: Rules = Rules()) -> None:
        super().__init__(spark, root)
        self.rules = rules
        self.rejects = open_rejects_table(spark, root)
        self.kinematics = KinematicsTable(spark, root)
        self.road_totals = RoadTotals(spark, root)
        self.visits = Visits(spark, root)
        self.results = ResultStore(spark, f"{root}/results")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        _, upserted_rows = run_concurrently(
            self.spark,
            lambda: self.rejects.append(batch_id, get_rejected_messages(batch)),
            lambda: self.kinematics.merge(batch_id, to_landed_rows(batch)),
        )
        replaced_rows = self.kinematics.replaced(batch_id)
        stamp_us, _, _ = run_concurrently(
            self.spark,
            lambda: advance_stamp(self.results, upserted_rows),
            lambda: self.road_totals.revise(batch_id, upserted_rows, replaced_rows),
            lambda: self.visits.revise(batch_id, upserted_rows, replaced_rows),
        )
        if stamp_us is not None:
            self._publish(stamp_us, self.rules, upserted_rows)

    def _publish(self, stamp_us: int, rules: Rules, upserted_rows: DataFrame) -> None:
        with scratch_scope():
            recent_kinematics, ranking = run_concurrently(
                self.spark,
                lambda: materialize(self.kinematics.since(stamp_us - reach_us(rules))),
                lambda: self.visits.ranking(self.results, upserted_rows),
            )
            lists = build_historical_lists(
                recent_kinematics,
                stamp_us,
                rules,
                ranking=ranking,
                totals=self.road_totals.read(),
            )
            publish_snapshot(
                self.results,
                current_vehicles(recent_kinematics, stamp_us, rules.live_s),
                rules,
                lists,
                stamp_us,
            )

    def result(self) -> DataFrame:
        """Return a summary of the ten results. The full lists are available from ``results``."""
        return digest(self.results)


class WallClockMonitor(Monitor):
    """A monitor that evaluates expiry against ``clock``, so vehicles and bans expire even when the feed is idle.

    Future-dated readings are included but do not expire other vehicles. The published timestamp is still the latest
    reading's event time.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rules: Rules = Rules(),
        clock: Callable[[], int] = wall_clock_us,
    ) -> None:
        super().__init__(spark, root, rules)
        self.clock = clock
        self._published = False

    def run_pass(self, stream: DataFrame) -> None:
        """Process the available input and republish all results, even if there is no new data."""
        self._published = False
        self.start(stream).awaitTermination()
        empty_changes = create_empty_table(self.spark, self.kinematics.rows.columns)
        if (
            not self._published
            and (stamp_us := advance_stamp(self.results, empty_changes)) is not None
        ):
            self._publish(stamp_us, self.rules, empty_changes)

    def chart(self, range_name: str) -> DataFrame:
        """Return the recorded counts for the named chart range, ending at the current ``clock`` time."""
        return read_chart_data(self.results, range_name, self.clock())

    def _publish(self, stamp_us: int, rules: Rules, upserted_rows: DataFrame) -> None:
        super()._publish(
            stamp_us, rules.reaching_further(stamp_us - self.clock()), upserted_rows
        )
        self._published = True
