"""Aggregates over the full history, maintained as running totals so that a batch's cost scales with its changes.

When a late or corrected reading rewrites a kinematics row, the row's previous contribution is subtracted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from kerbline.functions.clock import HOUR_US, floor_to
from kerbline.jobs.kinematics import KinematicsTable
from kerbline.operators import roads
from kerbline.operators.readings import dedupe_readings, drop_null_keys
from kerbline.operators.travel import top_vehicles
from kerbline.plans.staging import materialize
from kerbline.rules import RANKING_SIZE
from kerbline.schemas import DOUBLE, LONG, READING_KEY, STRING, schema
from kerbline.sources.changelog import RunningTotals, DeduplicationStore
from kerbline.sources.results import ResultStore
from kerbline.streaming.job import StreamJob


class RoadTotals(RunningTotals):
    """Running totals used to compute the road statistics."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        table_schema = schema(
            road_name=STRING,
            n_readings=LONG,
            n_speeds=LONG,
            whole_speed_sum=LONG,
            fraction_speed_sum=DOUBLE,
            n_accidents=LONG,
            n_lengths=LONG,
            length_sum=LONG,
        )
        super().__init__(spark, f"{root}/road_totals", table_schema, ["road_name"])

    def revise(
        self, batch_id: int, upserted_rows: DataFrame, replaced_rows: DataFrame
    ) -> None:
        self.add(
            batch_id, roads.road_totals(upserted_rows), roads.road_totals(replaced_rows)
        )


class Visits(RunningTotals):
    """Reading counts per plate and road. A visit is deleted when corrections reduce its count to zero."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        table_schema = schema(car_plate=STRING, road_name=STRING, n_readings=LONG)
        super().__init__(
            spark, f"{root}/visits", table_schema, ["car_plate", "road_name"]
        )

    def revise(
        self, batch_id: int, upserted_rows: DataFrame, replaced_rows: DataFrame
    ) -> None:
        reading_count = F.count("*").alias("n_readings")
        self.add(
            batch_id,
            upserted_rows.groupBy(*self.keys).agg(reading_count),
            replaced_rows.groupBy(*self.keys).agg(reading_count),
        )

    def ranking(self, results: ResultStore, upserted_rows: DataFrame) -> DataFrame:
        """Rank the most-travelled vehicles from the last ranking in ``results`` and the plates in ``upserted_rows``.

        All other plates are unchanged and ranked below the previous cutoff. Once the ranking is full, all plates are
        therefore re-ranked only if a correction lowers that cutoff.
        """

        def get_sort_key(row: Row) -> tuple[int, str]:
            return -row.n_roads, row.car_plate

        if self.last_batch() == 0:
            return top_vehicles(self.read())
        previous_ranking = results.lists(["top_100"])["top_100"]
        previous_rows = previous_ranking.collect()
        if len(previous_rows) == RANKING_SIZE:
            candidate_plates = previous_ranking.select("car_plate").union(
                upserted_rows.select("car_plate")
            )
            new_ranking = materialize(
                top_vehicles(self.read(matching=candidate_plates))
            )
            if max(map(get_sort_key, new_ranking.collect())) <= max(
                map(get_sort_key, previous_rows)
            ):
                return new_ranking
        return top_vehicles(self.read())


def advance_stamp(results: ResultStore, upserted_rows: DataFrame) -> int | None:
    """Return the latest event time across the last publication and a batch's upserted rows."""
    timestamps = (
        results.stamps().select("stamp_us").union(upserted_rows.select("time_us"))
    )
    return timestamps.agg(F.max("stamp_us")).first()[0]


class RoadStats(StreamJob):
    """Maintains per-road statistics."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.kinematics = KinematicsTable(spark, root)
        self.totals = RoadTotals(spark, root)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        upserted_rows = self.kinematics.merge(batch_id, batch)
        self.totals.revise(batch_id, upserted_rows, self.kinematics.replaced(batch_id))

    def result(self) -> DataFrame:
        return roads.compute_road_stats_from_totals(self.totals.read())


class TopVehicles(StreamJob):
    """Ranks the most-travelled vehicles and publishes them as ``top_100`` after every batch."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        table_schema = schema(
            car_plate=STRING, time_us=LONG, road_name=STRING, seq=LONG, hour_us=LONG
        )
        self.sightings = self.table(
            "sightings", table_schema, READING_KEY, partition_by="hour_us"
        )
        self.visits = Visits(spark, root)
        self.results = ResultStore(spark, f"{root}/results")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        hour = floor_to("time_us", HOUR_US).alias("hour_us")
        incoming_rows = drop_null_keys(batch).select(
            *READING_KEY, "road_name", "seq", hour
        )
        lower_bound = self.sightings.not_before(batch_id, incoming_rows, "time_us")
        existing_rows = self.sightings.read(
            batch_id,
            incoming_rows.select(*READING_KEY, "hour_us"),
            exact=False,
            bound=lower_bound,
        )
        rows_to_upsert = (
            dedupe_readings(incoming_rows)
            .join(
                existing_rows.select(*READING_KEY, F.col("seq").alias("stored_seq")),
                list(READING_KEY),
                "left",
            )
            .filter("stored_seq IS NULL OR seq > stored_seq")
        )
        self.sightings.append(batch_id, rows_to_upsert)

        upserted_rows = self.sightings.changes(batch_id)
        self.visits.revise(
            batch_id,
            upserted_rows,
            existing_rows.join(upserted_rows, list(READING_KEY), "left_semi"),
        )
        ranking = self.visits.ranking(self.results, upserted_rows)
        self.results.publish(
            {"top_100": ranking}, {}, advance_stamp(self.results, upserted_rows)
        )

    def result(self) -> DataFrame:
        ranking = self.results.lists(["top_100"])["top_100"]
        # The published ranking has at most 100 rows, so an unpartitioned window is safe.
        rank = F.row_number().over(Window.orderBy(F.desc("n_roads"), "car_plate"))
        return ranking.select("car_plate", "n_roads", rank.alias("place"))


class RoadTraffic(StreamJob):
    """Maintains each road's exact distinct vehicle count and vehicles per lane over a one-minute sliding window."""

    def __init__(self, spark: SparkSession, root: str, road_table: DataFrame) -> None:
        super().__init__(spark, root)
        self.road_table = road_table
        key_schema = schema(road_name=STRING, window_start_us=LONG)
        self.sightings = DeduplicationStore(
            spark,
            f"{root}/sightings",
            schema(key_schema, car_plate=STRING),
            "window_start_us",
        )
        self.windows = RunningTotals(
            spark,
            f"{root}/windows",
            schema(key_schema, n_vehicles=LONG),
            key_schema.names,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_sightings = self.sightings.add(
            batch_id, roads.get_distinct_plates_per_window(batch)
        )
        self.windows.add(
            batch_id,
            new_sightings.groupBy(*self.windows.keys).agg(
                F.count("*").alias("n_vehicles")
            ),
        )

    def result(self) -> DataFrame:
        return roads.with_vehicles_per_lane(self.windows.read(), self.road_table)
