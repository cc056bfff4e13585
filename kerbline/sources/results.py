"""Storage for published results: lists as CSV or Parquet folders, and a metrics table of counts and timestamps.

Publishing writes each list to a new folder, then appends one batch referencing those folders to the metrics table.
Readers resolve results through that table, so a publication's results and timestamps become visible atomically.
"""

from __future__ import annotations

import logging
import uuid
from collections import deque
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from kerbline.folders import (
    SUCCESS_MARKER_OPTIONS,
    UniqueFolder,
    list_committed_folders,
)
from kerbline.plans.ranking import number_rows
from kerbline.plans.staging import run_concurrently
from kerbline.schemas import COUNTS, LISTS, LONG, STRING, schema
from kerbline.sources.changelog import ChangeLog, create_empty_table

_log = logging.getLogger(__name__)

# ``seq`` is the publication number. Counts set ``metric_value``; lists set ``folder`` and ``file_format``.
_METRICS_SCHEMA = schema(
    metric=STRING,
    seq=LONG,
    stamp_us=LONG,
    metric_value=LONG,
    folder=STRING,
    file_format=STRING,
)

# CSV with a header row, configured so that strings round-trip losslessly.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Versions of each list retained for in-flight readers. A running job only deletes versions it published itself.
_KEPT_EDITIONS = 8


class ResultEntry(NamedTuple):
    """A result that is ready to be published: a count's value, or the folder that a list was written to."""

    name: str
    value: int | None = None
    folder: UniqueFolder | None = None


class ResultStore:
    """Publishes and reads the results under ``root``. Supports one writer at a time."""

    def __init__(
        self, spark: SparkSession, root: str, file_format: str = "csv"
    ) -> None:
        self.spark = spark
        self.root = root
        self.file_format = file_format
        self._metrics = ChangeLog(
            spark, f"{root}/metrics", _METRICS_SCHEMA, ["metric", "seq"]
        )
        self._editions: dict[str, deque[UniqueFolder]] = {
            name: deque() for name in LISTS
        }

    def publish(
        self,
        lists: Mapping[str, DataFrame],
        counts: Mapping[str, int],
        stamp_us: int | None,
    ) -> None:
        """Replace the given lists and counts, even with empty results. Other results are unchanged."""
        self.commit(
            [*self.write_lists(lists), *starmap(ResultEntry, counts.items())], stamp_us
        )

    def write_lists(self, lists: Mapping[str, DataFrame]) -> list[ResultEntry]:
        """Write lists concurrently to new folders, invisible to readers until committed (phase one of ``publish``)."""

        def write_list(name: str) -> ResultEntry:
            folder = UniqueFolder(self.spark, f"{self.root}/{name}", "edition")
            writer = lists[name].select(*LISTS[name].names).write
            writer.save(
                folder.path,
                self.file_format,
                **_get_format_options(self.file_format),
                **SUCCESS_MARKER_OPTIONS,
            )
            return ResultEntry(name, folder=folder)

        return run_concurrently(
            self.spark, *[partial(write_list, name) for name in lists]
        )

    def commit(self, entries: Sequence[ResultEntry], stamp_us: int | None) -> None:
        """Commit ``entries`` to the metrics table (phase two of ``publish``).

        Rows for the other results are carried forward, so readers only need the latest batch.
        """
        seq = self._metrics.next_batch()
        rows = [
            F.struct(
                *map(
                    F.lit,
                    [
                        name,
                        seq,
                        stamp_us,
                        value,
                        folder and folder.name,
                        folder and self.file_format,
                    ],
                )
            )
            for name, value, folder in entries
        ]
        new_metrics = self.spark.sql("SELECT 1").select(
            F.inline(F.array(*[row.cast(_METRICS_SCHEMA) for row in rows]))
        )
        unchanged_metrics = self._latest().filter(
            ~F.col("metric").isin([entry.name for entry in entries])
        )
        self._metrics.append(seq, new_metrics.union(unchanged_metrics))
        _log.info(
            "published %d results under %s with stamp %s",
            len(entries),
            self.root,
            stamp_us,
        )

        for name, _, folder in entries:
            if folder:
                self._editions[name].append(folder)
                if len(self._editions[name]) > _KEPT_EDITIONS:
                    self._editions[name].popleft().remove()

    def _latest(self) -> DataFrame:
        last_batch_id = self._metrics.last_batch()
        return (
            create_empty_table(self.spark, _METRICS_SCHEMA)
            if last_batch_id is None
            else self._metrics.changes(last_batch_id)
        )

    def stamps(self) -> DataFrame:
        """Return the ``result_name`` and ``stamp_us`` of every published result."""
        return self._latest().select(F.col("metric").alias("result_name"), "stamp_us")

    def counts(self) -> DataFrame:
        """Return the latest ``metric_value`` and ``stamp_us`` of each published count."""
        return (
            self._latest()
            .filter(F.col("metric").isin(*COUNTS))
            .select("metric", "metric_value", "stamp_us")
        )

    def count_log(self) -> DataFrame:
        """Return the full history of published counts. ``seq`` gives the publication order."""
        return (
            self._metrics.read()
            .filter(F.col("metric").isin(*COUNTS))
            .drop("folder", "file_format")
        )

    def lists(self, names: Sequence[str] = tuple(LISTS)) -> dict[str, DataFrame]:
        """Read a consistent snapshot of the named lists, each with its ``stamp_us``.

        An unpublished list is returned as an empty DataFrame with the expected schema.
        """
        return {name: df.drop("_file") for name, df in self._read(names).items()}

    def superseded_editions(self) -> list[str]:
        """Return the paths of list versions that are past the retention limit but still exist."""
        version_rank = F.row_number().over(
            Window.partitionBy("metric").orderBy(F.desc("seq"))
        )
        list_entries = self._metrics.read().dropna(subset="folder")
        versions = list_entries.groupBy("metric", "folder").agg(
            F.max("seq").alias("seq")
        )
        existing_folders = [
            folder
            for name in LISTS
            for folder in list_committed_folders(self.spark, f"{self.root}/{name}")
        ]
        expired_versions = versions.withColumn("age", version_rank).filter(
            (F.col("age") > _KEPT_EDITIONS) & F.col("folder").isin(existing_folders)
        )
        return sorted(
            f"{self.root}/{row.metric}/{row.folder}"
            for row in expired_versions.collect()
        )

    def numbered(self, name: str, order_by: Sequence[str]) -> DataFrame:
        """Read a list with row numbers in ``row_no``. It must have been published sorted by ``order_by``."""
        return number_rows(self._read([name])[name], "_file", order_by, "row_no").drop(
            "_file"
        )

    def _read(self, names: Sequence[str]) -> dict[str, DataFrame]:
        latest_entries = {row.metric: row for row in self._latest().collect()}
        return {name: self._read_list(name, latest_entries.get(name)) for name in names}

    def _read_list(self, name: str, entry: Row | None) -> DataFrame:
        if entry is None:
            return create_empty_table(
                self.spark, schema(LISTS[name], stamp_us=LONG, _file=STRING)
            )
        # A random null sentinel matches no real value, so the reader can distinguish nulls from quoted empty strings.
        options = _get_format_options(
            entry.file_format, nullValue=uuid.uuid4().hex, mode="FAILFAST"
        )
        df = self.spark.read.load(
            f"{self.root}/{name}/{entry.folder}",
            entry.file_format,
            LISTS[name],
            **options,
        )
        stamp_us = F.lit(entry.stamp_us).cast("long")
        return df.withColumns(
            {"stamp_us": stamp_us, "_file": F.col("_metadata.file_name")}
        )


def _get_format_options(file_format: str, **read_options: str) -> dict[str, str]:
    return {**_CSV_OPTIONS, **read_options} if file_format == "csv" else {}
