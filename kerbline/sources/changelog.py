"""Merge-on-read upserts on plain Parquet, with one folder of changed rows per batch.

Rewriting a daily partition for each late row is expensive and would lose the partition if the job failed
mid-write. Instead, each batch appends a folder that becomes visible once Spark commits it, and readers select
the latest version of each key. This makes micro-batch retries idempotent: the batch's folder is either already
committed or is written again, and the table state before the batch remains readable.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbline.folders import (
    SUCCESS_MARKER_OPTIONS,
    UniqueFolder,
    list_committed_folders,
)
from kerbline.functions.clock import HOUR_US, floor_to
from kerbline.plans.joins import fits_broadcast, join_null_safe, upsert_rows, prefilter
from kerbline.plans.ranking import get_latest_per_key
from kerbline.schemas import BOOLEAN, LONG, schema

# Number of similarly sized folders to compact into one, so folders read grow logarithmically with batch count.
COMPACT_EVERY = 8
# Minimum number of write tasks per partition, except for small partitions.
_WRITERS_PER_PARTITION = 8
# Small Parquet pages let scans with a time predicate skip nearly all out-of-range rows.
_WRITER_OPTIONS = {"parquet.page.row.count.limit": "2000", **SUCCESS_MARKER_OPTIONS}
_BATCH_FOLDER_PATTERN = re.compile(r"batches=(\d+)-(\d+)-\w+")


class _BatchFolder(NamedTuple):
    first: int
    last: int
    name: str


def _list_batch_folders(spark: SparkSession, path: str) -> list[_BatchFolder]:
    matches = map(_BATCH_FOLDER_PATTERN.fullmatch, list_committed_folders(spark, path))
    folders = [
        _BatchFolder(int(match[1]), int(match[2]), match[0])
        for match in matches
        if match
    ]
    return sorted(folders, key=lambda folder: (folder.first, -folder.last, folder.name))


def _select_covering_folders(
    folders: Sequence[_BatchFolder], before: int | None
) -> list[_BatchFolder]:
    """Return the minimal set of folders that covers each batch exactly once, oldest first."""
    selected: list[_BatchFolder] = []
    for folder in folders:
        if (before is None or folder.last < before) and (
            not selected or folder.first > selected[-1].last
        ):
            selected.append(folder)
    return selected


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the folders under ``path`` that are not needed by new readers or a retry of the last batch.

    A job only deletes folders written in the same run, so these are left to the storage retention policy.
    """
    folders = _list_batch_folders(spark, path)
    last_batch_id = max((folder.last for folder in folders), default=0)
    required_folders = {
        *_select_covering_folders(folders, None),
        *_select_covering_folders(folders, last_batch_id),
    }
    return [
        f"{path}/{folder.name}"
        for folder in folders
        if folder not in required_folders and folder.first < last_batch_id - 1
    ]


def create_empty_table(spark: SparkSession, columns: StructType) -> DataFrame:
    null_exprs = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in columns
    )
    return spark.sql(f"SELECT {null_exprs} LIMIT 0")


class ChangeLog:
    """A single-writer table with primary key ``keys``, written in batches with increasing IDs.

    The latest version of a row has the highest ``versions`` values, with ties broken by the later batch. The
    ``partition_by`` column must be functionally dependent on the keys. Keys must be unique within a batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        keys: Sequence[str],
        versions: Sequence[str] = (),
        partition_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.columns = columns
        self.keys = list(keys)
        self._versions = list(versions)
        self._partitions = [partition_by] if partition_by else []
        self._made: list[UniqueFolder] = []

    def last_batch(self, before: int | None = None) -> int | None:
        folders = self._current_folders(before)
        return folders[-1].last if folders else None

    def next_batch(self) -> int:
        last_batch_id = self.last_batch()
        return 0 if last_batch_id is None else last_batch_id + 1

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        exact: bool = True,
        bound: str = "true",
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding batch ``before``.

        Returns an empty DataFrame with the table schema if nothing has been written.

        ``matching`` filters the table with a semi join ahead of any shuffle; if ``exact`` is false, a few false
        positives may remain. Its columns must be functionally dependent on the keys, and including the partition
        column enables partition pruning. The ``bound`` predicate is pushed down to the scan, so a key's latest
        version must satisfy it whenever an older version does.
        """
        return self._read(self._current_folders(before), matching, exact, bound)

    def count_versions(self, partitions: Column) -> int:
        """Count rows matching the ``partitions`` predicate, including old versions. Reads only Parquet footers."""
        folders = self._current_folders()
        return self._scan(folders).filter(partitions).count() if folders else 0

    def not_before(self, batch_id: int, rows: DataFrame, time: str) -> str:
        """Build a ``bound`` predicate that skips stored rows older than the minimum ``time`` in ``rows``."""
        if self.last_batch(batch_id) is None:
            return "true"
        (min_time,) = rows.agg(F.min(time)).first()
        return "false" if min_time is None else f"{time} >= {min_time}"

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows inserted or updated by a recent batch."""
        batch_folders = [
            folder
            for folder in _list_batch_folders(self.spark, self.path)
            if folder.first == folder.last == batch_id
        ]
        if not batch_folders:
            raise ValueError(f"{self.path} has no folder for batch {batch_id}")
        return (
            self._scan(batch_folders[:1])
            .filter("NOT _withdrawn")
            .drop("_batch", "_withdrawn")
        )

    def changes_between(self, after: int | None, before: int) -> DataFrame:
        """Return rows in the snapshot preceding batch ``before`` last written after batch ``after`` (all if None)."""
        first_batch_id = 0 if after is None else after + 1
        folders = [
            folder
            for folder in self._current_folders(before)
            if folder.last >= first_batch_id
        ]
        return self._read(folders, None, True, f"_batch >= {first_batch_id}")

    def append(
        self,
        batch_id: int,
        rows: DataFrame,
        withdrawn: str = "false",
        clustered: bool = False,
    ) -> None:
        """Append ``rows`` without reading existing data. Rows matching the ``withdrawn`` predicate become tombstones.

        Retrying the last batch is a no-op. Set ``clustered`` for batches that span many partitions: it adds a
        shuffle to write a few large files per partition instead of one file per task and partition.
        """
        last_batch_id = self.last_batch()
        if last_batch_id is not None and batch_id < last_batch_id:
            raise ValueError(
                f"{self.path} is at batch {last_batch_id}, past {batch_id}; was the stream's checkpoint lost?"
            )
        if batch_id == last_batch_id:
            return
        cast_exprs = [
            f"CAST({field.name} AS {field.dataType.simpleString()})"
            for field in self.columns
        ]
        batch_df = rows.selectExpr(
            *cast_exprs, f"{batch_id}L AS _batch", f"{withdrawn} AS _withdrawn"
        )
        self._write(batch_df, batch_id, batch_id, clustered)
        self._compact()

    def upsert(
        self,
        batch_id: int,
        rows: DataFrame,
        clustered: bool = False,
        bound: str = "true",
    ) -> None:
        """Write only new or changed ``rows``, so that ``changes`` excludes unchanged rows."""
        if self.last_batch(batch_id) is not None:
            existing_df = self.read(
                batch_id,
                rows.select(*self.keys, *self._partitions),
                exact=False,
                bound=bound,
            )
            rows = join_null_safe(rows, existing_df, self.columns.names, "left_anti")
        self.append(batch_id, rows, clustered=clustered)

    def replace(
        self,
        batch_id: int,
        rows: DataFrame,
        scope: DataFrame | None = None,
        bound: str = "true",
    ) -> None:
        """Overwrite the table, or the subset matching ``scope`` and ``bound``, with ``rows``. Keys must not be null."""
        if self.last_batch(batch_id) is None:
            self.append(batch_id, rows)
            return
        value_cols = [name for name in self.columns.names if name not in self.keys]
        existing_df = self.read(batch_id, scope, bound=bound)
        merged_df = upsert_rows(
            existing_df, rows.select(*self.columns.names), self.keys, value_cols
        )
        self.append(
            batch_id,
            merged_df.filter("action <> 'unchanged'"),
            withdrawn="action = 'kept'",
        )

    def _read(
        self,
        folders: Sequence[_BatchFolder],
        matching: DataFrame | None,
        exact: bool,
        bound: str,
    ) -> DataFrame:
        if not folders:
            return create_empty_table(self.spark, self.columns)
        rows = self._scan(folders).filter(bound)
        if matching is not None:
            rows = self._narrow(rows, matching, exact)
        if len(folders) > 1:
            rows = self._newest(rows)
        return rows.filter("NOT _withdrawn").drop("_batch", "_withdrawn")

    def _stored(self) -> StructType:
        return schema(self.columns, _batch=LONG, _withdrawn=BOOLEAN)

    def _current_folders(self, before: int | None = None) -> list[_BatchFolder]:
        return _select_covering_folders(
            _list_batch_folders(self.spark, self.path), before
        )

    def _scan(self, folders: Sequence[_BatchFolder]) -> DataFrame:
        reader = self.spark.read.schema(self._stored()).option("basePath", self.path)
        return reader.parquet(
            *[f"{self.path}/{folder.name}" for folder in folders]
        ).selectExpr(*self._stored().names)

    def _narrow(self, rows: DataFrame, matching: DataFrame, exact: bool) -> DataFrame:
        for partition_col in set(self._partitions) & set(matching.columns):
            partition_values = [
                row[0] for row in matching.select(partition_col).distinct().collect()
            ]
            if not partition_values:
                return rows.limit(0)
            rows, matching = rows.filter(
                F.col(partition_col).isin(partition_values)
            ), matching.drop(partition_col)
        if not (exact and fits_broadcast(matching)):
            rows = prefilter(rows, matching, matching.columns)
        return (
            join_null_safe(rows, matching, matching.columns, "left_semi")
            if exact
            else rows
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        return get_latest_per_key(
            rows, [*self.keys, *self._partitions], *self._versions, "_batch"
        )

    def _write(self, rows: DataFrame, first: int, last: int, clustered: bool) -> None:
        if clustered:
            writer_bucket = F.pmod(
                F.xxhash64(*self.keys), F.lit(_WRITERS_PER_PARTITION)
            )
            rows = (
                rows.withColumn("_writer", writer_bucket)
                .hint("rebalance", *self._partitions, "_writer")
                .drop("_writer")
            )
        folder = UniqueFolder(
            self.spark, self.path, f"batches={first:010d}-{last:010d}"
        )
        rows.write.options(**_WRITER_OPTIONS).parquet(
            folder.path, partitionBy=self._partitions or None
        )
        self._made.append(folder)

    def _compact(self) -> None:
        """Compact the most recent folders while at least ``COMPACT_EVERY`` of them are similar in size.

        Superseded folders are retained until the next compaction, for in-flight readers and batch retries.
        Folders written by an earlier run are never deleted; ``list_superseded_folders`` lists them.
        """
        folders = self._current_folders()
        active_names = {folder.name for folder in folders}
        superseded_folders = [
            folder for folder in self._made if folder.name not in active_names
        ]
        while len(folders) >= COMPACT_EVERY:
            older_folders = folders[:-COMPACT_EVERY]
            candidates = folders[-COMPACT_EVERY:]
            if (
                candidates[0].last - candidates[0].first
                > candidates[-1].last - candidates[-1].first
            ):
                break
            compacted_df = self._newest(self._scan(candidates))
            if not older_folders:
                compacted_df = compacted_df.filter("NOT _withdrawn")
            self._write(
                compacted_df, candidates[0].first, candidates[-1].last, clustered=True
            )
            folders = self._current_folders()
        if folders[-1].name not in active_names:
            for folder in superseded_folders:
                folder.remove()
                self._made.remove(folder)


class DeduplicationStore(ChangeLog):
    """Stores all distinct rows seen in a stream, with no expiry, partitioned by the hour of ``time``."""

    def __init__(
        self, spark: SparkSession, path: str, columns: StructType, time: str
    ) -> None:
        super().__init__(
            spark,
            path,
            schema(columns, hour_us=LONG),
            columns.names,
            partition_by="hour_us",
        )
        self._time = time

    def add(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Store ``rows``, which must be distinct, and return those not seen in an earlier batch."""
        with_hour_df = rows.withColumn("hour_us", floor_to(self._time, HOUR_US))
        self.upsert(
            batch_id, with_hour_df, bound=self.not_before(batch_id, rows, self._time)
        )
        return self.changes(batch_id)


class RunningTotals(ChangeLog):
    """Running sums per key. The first non-key column is a row count; a key is deleted when its count reaches 0."""

    def add(
        self, batch_id: int, added: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Add the per-key sums in ``added`` to the totals and subtract those in ``removed``."""
        if self.last_batch(batch_id) is None:
            self.append(batch_id, added)
            return
        sum_cols = [name for name in self.columns.names if name not in self.keys]
        deltas_df = added
        if removed is not None:
            deltas_df = added.unionByName(
                removed.withColumns({name: -F.col(name) for name in sum_cols})
            )
        totals_df = (
            deltas_df.unionByName(self.read(batch_id, deltas_df.select(*self.keys)))
            .groupBy(*self.keys)
            .agg(*[F.sum(name).alias(name) for name in sum_cols])
        )
        self.append(batch_id, totals_df, withdrawn=f"{sum_cols[0]} = 0")
