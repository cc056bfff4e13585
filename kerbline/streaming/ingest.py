"""Streaming jobs that ingest the telemetry channel into storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.jobs.history import ReadingHistory
from kerbline.operators.quality import compute_feed_health
from kerbline.plans.ranking import get_latest_per_key
from kerbline.plans.staging import run_concurrently, staged
from kerbline.schemas import KEYED_RECORD, LONG, READING, STRING, schema
from kerbline.sources.keyed_store import messages_to_records, get_short_messages
from kerbline.sources.messages import parse_messages, open_rejects_table
from kerbline.streaming.job import StreamJob


class Subscriber(StreamJob):
    """Upserts messages into the keyed store, keeping the highest ``seq`` per key. Short messages are quarantined."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.store = self.table(
            "store", schema(KEYED_RECORD, seq=LONG), ["record_key"], versions=["seq"]
        )
        self.rejects = open_rejects_table(spark, root)

    def seed(self, records: DataFrame) -> None:
        """Initialize a new store with ``records``, which any message can overwrite. No-op if the store is in use."""
        if self.store.last_batch() is None:
            self.store.append(0, records.withColumn("seq", F.lit(None)))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        latest_records = get_latest_per_key(
            messages_to_records(batch), ["record_key"], "seq"
        )
        # The store's batch 0 is reserved for the seed.
        run_concurrently(
            self.spark,
            lambda: self.rejects.append(batch_id, get_short_messages(batch)),
            lambda: self.store.append(batch_id + 1, latest_records),
        )

    def result(self) -> DataFrame:
        return self.store.read().drop("seq")


class Ingest(StreamJob):
    """Validates and parses messages into the reading history. Invalid ones are quarantined with their payloads."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.history = ReadingHistory(spark, root)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.history.ingest(batch)

    def result(self) -> DataFrame:
        return self.history.scan().select(*READING.names, "seq", "reading_date")


class FeedHealth(StreamJob):
    """Counts messages per minute and validation outcome, so that faulty firmware is visible immediately.

    The counts live in Spark's state store, a few rows per minute. By default state is never evicted, so a log can be
    replayed in any order. With ``watermark_delay_s``, each minute is finalized once the watermark passes it.
    """

    def __init__(
        self, spark: SparkSession, root: str, watermark_delay_s: float | None = None
    ) -> None:
        super().__init__(spark, root)
        self.settle_s = watermark_delay_s
        table_schema = schema(
            minute_us=LONG, verdict=STRING, n_messages=LONG, max_delay_us=LONG
        )
        self.minutes = self.table("minutes", table_schema, ["minute_us", "verdict"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        if self.settle_s is not None:
            stream = stream.withWatermark("received_at", f"{self.settle_s} seconds")
        return compute_feed_health(parse_messages(stream))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Staging forces evaluation even when the table skips a retried batch; Spark needs that to commit its state.
        with staged(batch) as counts:
            self.minutes.append(batch_id, counts)

    def result(self) -> DataFrame:
        return self.minutes.read()
