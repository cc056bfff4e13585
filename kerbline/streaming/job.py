"""Base classes for streaming jobs.

Spark's stateful operators drop rows behind the watermark and process each key in a single task. Here, late and
corrected readings must be applied in any delivery order, and the data is skewed: one plate can be a third of the
feed. Jobs on readings therefore keep their state in tables, and each micro-batch recomputes the affected rows with
the batch operators.
"""

from __future__ import annotations

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kerbline.folders import scratch_scope
from kerbline.operators.readings import LATE_THRESHOLD_S, is_late
from kerbline.plans.staging import run_concurrently
from kerbline.schemas import LANDED_READING
from kerbline.sources.changelog import ChangeLog
from kerbline.sources.messages import assign_arrival_seq

_log = logging.getLogger(__name__)


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``root`` and resumes from them on restart."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the stream before it reaches ``process``. Returns it unchanged by default."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent when retried after a failure at any point."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def table(
        self, name: str, table_schema: StructType, keys: Sequence[str], **options
    ) -> ChangeLog:
        return ChangeLog(
            self.spark, f"{self.root}/{name}", table_schema, keys, **options
        )

    def start(
        self, stream: DataFrame, trigger_interval_s: float | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``trigger_interval_s`` seconds. If unset, process the backlog and stop."""
        trigger = (
            {"availableNow": True}
            if trigger_interval_s is None
            else {"processingTime": f"{trigger_interval_s} seconds"}
        )
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._process_and_log)
        )
        return (
            writer.option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def drain(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def _process_and_log(self, batch: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        with scratch_scope():
            self.process(assign_arrival_seq(batch, batch_id), batch_id)
        _log.info(
            "%s took in batch %d in %.1f s",
            type(self).__name__,
            batch_id,
            time.monotonic() - start_time,
        )


class OnTimeStreamJob(StreamJob):
    """A job on landed readings that routes those delayed by more than ``late_s`` seconds to the ``late_rows`` table.

    Lateness is computed from each row's own ``received_at``, so it does not depend on batch boundaries.
    """

    def __init__(
        self, spark: SparkSession, root: str, late_s: float = LATE_THRESHOLD_S
    ) -> None:
        super().__init__(spark, root)
        self.late_s = late_s
        self.late_rows = self.table("late_rows", LANDED_READING, ["seq"])

    @abstractmethod
    def process_timely(self, batch: DataFrame, batch_id: int) -> None:
        """Process the on-time rows of a micro-batch."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        late_condition = is_late(self.late_s)
        run_concurrently(
            self.spark,
            lambda: self.late_rows.append(
                batch_id, batch.filter(late_condition).distinct()
            ),
            lambda: self.process_timely(batch.filter(~late_condition), batch_id),
        )
