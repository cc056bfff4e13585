"""Streaming job that maintains each site's charted count history from polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.operators.polls import (
    HISTORY_SIZE,
    METRIC_KEY,
    filter_charted_polls,
    get_latest_samples,
)
from kerbline.plans.joins import join_dimension
from kerbline.plans.staging import run_concurrently, staged
from kerbline.schemas import LONG, STRING, schema
from kerbline.streaming.job import StreamJob


class MetricHistory(StreamJob):
    """Maintains the latest ``limit`` samples per site and charted metric, regardless of poll delivery order.

    A late poll can split or replace a sample, so the raw polls are stored too. It can never reduce the number of
    later samples, so polls older than the latest ``limit + 1`` samples are pruned.
    """

    def __init__(
        self, spark: SparkSession, root: str, limit: int = HISTORY_SIZE
    ) -> None:
        super().__init__(spark, root)
        self.limit = limit
        table_schema = schema(
            site_id=LONG, metric=STRING, seq=LONG, stamp_us=LONG, metric_value=LONG
        )
        self.polls = self.table("polls", table_schema, [*METRIC_KEY, "seq"])
        self.history = self.table("history", table_schema, [*METRIC_KEY, "seq"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_polls = filter_charted_polls(batch)
        affected_keys = new_polls.select(*METRIC_KEY).distinct()
        polls = new_polls.union(self.polls.read(batch_id, affected_keys))
        with staged(get_latest_samples(polls, self.limit + 1)) as samples:
            cutoffs = samples.filter(F.col("place") > self.limit).select(
                *METRIC_KEY, F.col("seq").alias("horizon")
            )
            retained_polls = (
                join_dimension(polls, cutoffs, METRIC_KEY)
                .filter("horizon IS NULL OR seq >= horizon")
                .distinct()
            )
            run_concurrently(
                self.spark,
                lambda: self.polls.replace(batch_id, retained_polls, affected_keys),
                lambda: self.history.replace(
                    batch_id,
                    samples.filter(F.col("place") <= self.limit),
                    affected_keys,
                ),
            )

    def result(self) -> DataFrame:
        return self.history.read()
