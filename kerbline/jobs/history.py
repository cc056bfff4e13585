"""Storage, tiering (working set and archive) and cleaning of the reading history table."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.clock import DAY_US, seconds_to_us, utc_date
from kerbline.operators.cleaning import validate_readings, with_normalized_names
from kerbline.operators.readings import (
    dedupe_into_tracks,
    dedupe_readings,
    select_working_set,
)
from kerbline.plans.joins import upsert_rows, split_by_prefilter
from kerbline.plans.skew import repartition_by_row_count
from kerbline.plans.staging import (
    materialize,
    materialize_and_observe,
    run_concurrently,
    staged,
    write_and_read,
)
from kerbline.rules import DangerRule
from kerbline.schemas import (
    DATE,
    LANDED_READING,
    LONG,
    READING,
    READING_FIELDS,
    READING_KEY,
    STRING,
    schema,
)
from kerbline.sources.changelog import ChangeLog
from kerbline.sources.messages import (
    to_landed_rows,
    get_rejected_messages,
    open_rejects_table,
)
from kerbline.sources.tables import table_path

_ARRIVAL_COLUMNS = ("seq", "received_at")


class ReadingHistory:
    """Readings stored under ``root``, partitioned by UTC date, plus the messages rejected during ingestion.

    A redelivered reading replaces the stored one if its ``seq`` is higher. Merged corrections have independent
    sequence numbers, so they carry a ``revision`` that takes precedence over ``seq``.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        table_schema = schema(LANDED_READING, revision=LONG, reading_date=DATE)
        self.readings = ChangeLog(
            spark,
            f"{root}/readings",
            table_schema,
            READING_KEY,
            ["revision", "seq"],
            "reading_date",
        )
        self.rejects = open_rejects_table(spark, root)
        self._n_loaded: int | None = None

    def store(self, landed_df: DataFrame) -> None:
        """Deduplicate landed rows and upsert them. Idempotent: storing the same rows again writes nothing."""
        batch_id = self.readings.next_batch()
        # The initial load has no join with existing rows, so the deduplication shuffle can also cluster by date.
        is_initial_load = batch_id == 0
        readings = _with_revision_and_date(
            dedupe_into_tracks(landed_df, by_time=is_initial_load)
        )
        if is_initial_load:
            observation = Observation()
            self.readings.upsert(
                batch_id, readings.observe(observation, F.count("*").alias("n_rows"))
            )
            self._n_loaded = observation.get["n_rows"]
        else:
            self.readings.upsert(batch_id, readings, clustered=True)

    def ingest(self, messages: DataFrame) -> None:
        """Parse and append raw messages. Existing rows are not read, so cost is independent of history size.

        Replaying messages only writes identical row versions, so a stream can safely retry a batch, and calls
        can be interleaved with ``store`` and ``merge``.
        """
        run_concurrently(
            self.spark,
            lambda: self.rejects.append(
                self.rejects.next_batch(), get_rejected_messages(messages)
            ),
            lambda: self.readings.append(
                self.readings.next_batch(),
                _with_revision_and_date(dedupe_readings(to_landed_rows(messages))),
            ),
        )

    def merge(self, messages: DataFrame) -> DataFrame:
        """Upsert a batch of raw messages and return every reading with its merge ``action``.

        A single join produces both the rows to write and the report. Readings that cannot match skip the join.
        """
        existing_df = self.readings.read()
        metric_exprs = {
            "n_rows": F.count("*"),
            "dates": F.collect_set(utc_date("time_us")),
        }
        _, (incoming_df, batch_metrics) = run_concurrently(
            self.spark,
            lambda: self.rejects.upsert(
                self.rejects.next_batch(), get_rejected_messages(messages)
            ),
            lambda: materialize_and_observe(
                dedupe_readings(to_landed_rows(messages)), **metric_exprs
            ),
        )
        date_filter = F.col("reading_date").isin(batch_metrics["dates"])
        candidates_df, unmatched_df = split_by_prefilter(
            existing_df.filter(date_filter), incoming_df, READING_KEY
        )
        # The ingestion metadata of existing readings is neither compared nor reported.
        candidates_df = candidates_df.withColumns(
            {
                name: F.lit(None).cast(LANDED_READING[name].dataType)
                for name in _ARRIVAL_COLUMNS
            }
        )
        n_rows = self._most_stored(date_filter) + batch_metrics["n_rows"]
        join_inputs = [
            repartition_by_row_count(df, n_rows, *READING_KEY)
            for df in (candidates_df, incoming_df)
        ]
        merged_df = materialize(upsert_rows(*join_inputs, READING_KEY, READING_FIELDS))

        batch_id = self.readings.next_batch()
        changed_df = merged_df.filter("action IN ('inserted', 'updated')")
        self.readings.append(
            batch_id,
            _with_revision_and_date(changed_df, revision=batch_id + 1),
            clustered=True,
        )
        unaffected_df = unmatched_df.union(existing_df.filter(~date_filter)).withColumn(
            "action", F.lit("kept")
        )
        output_columns = [*READING_KEY, *READING_FIELDS, "action"]
        return merged_df.select(output_columns).union(
            unaffected_df.select(output_columns)
        )

    def scan(self, as_of_us: int | None = None) -> DataFrame:
        """Return the stored readings, optionally up to ``as_of_us`` with later date partitions pruned."""
        df = self.readings.read().drop("revision")
        if as_of_us is None:
            return df
        as_of_date = date(1970, 1, 1) + timedelta(days=as_of_us // DAY_US)
        return df.filter(
            (F.col("reading_date") <= as_of_date) & (F.col("time_us") <= as_of_us)
        )

    def summary(self) -> DataFrame:
        """Return the reading, plate and road counts and the time range for each date partition."""
        plate_road_stats_df = (
            self.scan()
            .groupBy("reading_date", "car_plate", "road_name")
            .agg(
                F.count("*").alias("n"),
                F.min("time_us").alias("first_us"),
                F.max("time_us").alias("last_us"),
            )
        )
        return plate_road_stats_df.groupBy("reading_date").agg(
            F.sum("n").alias("n_readings"),
            F.count_distinct("car_plate").alias("n_plates"),
            F.count_distinct("road_name").alias("n_roads"),
            F.min("first_us").alias("first_us"),
            F.max("last_us").alias("last_us"),
        )

    def _most_stored(self, date_filter: Column) -> int:
        """Return an upper bound on the number of readings matching ``date_filter`` without scanning them."""
        if self._n_loaded is not None and self.readings.last_batch() == 0:
            return self._n_loaded
        return self.readings.count_versions(date_filter)


def _with_revision_and_date(readings: DataFrame, revision: int = 0) -> DataFrame:
    return readings.withColumns(
        {"revision": F.lit(revision), "reading_date": utc_date("time_us")}
    )


class TieredHistory:
    """Reading history under ``root``, split into a small ``working`` table and an ``archive`` partitioned by UTC date."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.working = ChangeLog(
            spark, f"{root}/working", schema(LANDED_READING, tier=STRING), READING_KEY
        )
        archive_schema = schema(LANDED_READING, reading_date=DATE)
        self.archive = ChangeLog(
            spark,
            f"{root}/archive",
            archive_schema,
            READING_KEY,
            ["seq"],
            "reading_date",
        )

    def read(self) -> DataFrame:
        """Return each reading once with its ``tier``. Archived readings back in the working set count as context."""
        working_df = self.working.read()
        archived_df = self.archive.read().join(
            working_df.select(*READING_KEY), list(READING_KEY), "left_anti"
        )
        return working_df.unionByName(
            archived_df.drop("reading_date").withColumn("tier", F.lit("archived"))
        )


def archive_old_readings(
    readings: DataFrame, root: str, as_of_us: int, keep_s: float = DangerRule.lookback_s
) -> DataFrame:
    """Archive old ``readings`` under ``root``, overwrite the working table with the rest, and return both tiers.

    ``readings`` may be the full history, or the previous working table plus new arrivals. The archive is
    written first, so a failed run loses no data. Live results, bans and danger verdicts can be
    refreshed from the working table alone.
    """
    history = TieredHistory(readings.sparkSession, root)
    cutoff_us = as_of_us - seconds_to_us(keep_s)
    with staged(select_working_set(readings, cutoff_us)) as working_df:
        context_df = working_df.filter("tier = 'context'")
        expired_df = readings.filter(F.col("time_us") <= cutoff_us).join(
            context_df, list(READING_KEY), "left_anti"
        )
        history.archive.upsert(
            history.archive.next_batch(), _with_revision_and_date(expired_df)
        )
        history.working.replace(history.working.next_batch(), working_df)
    return history.read()


def write_clean_readings(
    landed_df: DataFrame, roads: DataFrame, out_dir: str
) -> DataFrame:
    """Validate readings, write three new tables to ``out_dir``, and return every reading with its ``verdict``.

    ``readings`` holds valid rows in the landed schema, so queries can use ``out_dir`` as their data directory.
    ``quarantine`` holds invalid rows with their verdict, and ``unidentified`` holds rows with a null time or plate.
    """
    normalized_df = with_normalized_names(landed_df)
    unidentified_df = normalized_df.filter("car_plate IS NULL OR time_us IS NULL")
    with staged(validate_readings(normalized_df, roads)) as validated_df:
        valid_df, invalid_df, _ = run_concurrently(
            landed_df.sparkSession,
            lambda: write_and_read(
                validated_df.filter("verdict = 'ok'").drop("verdict"),
                table_path(out_dir, "readings"),
            ),
            lambda: write_and_read(
                validated_df.filter("verdict <> 'ok'"),
                table_path(out_dir, "quarantine"),
            ),
            lambda: unidentified_df.write.parquet(table_path(out_dir, "unidentified")),
        )
    return valid_df.withColumn("verdict", F.lit("ok")).unionByName(invalid_df)
