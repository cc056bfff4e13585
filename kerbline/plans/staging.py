"""Materialize a DataFrame once for reuse by several consumers.

Results are written to the shared checkpoint folder rather than cached on executors, so they survive executor
loss. Consumers also get column pruning and accurate size statistics for join planning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from weakref import WeakKeyDictionary

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from kerbline.folders import UniqueFolder, create_scratch_folder

_STAGING_FOLDERS: WeakKeyDictionary[DataFrame, UniqueFolder] = WeakKeyDictionary()


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``rows`` to the checkpoint folder with the writer ``options``, and read them back to truncate lineage.

    The files remain until the result is passed to ``release`` or the enclosing ``scratch_scope`` exits.
    """
    folder = create_scratch_folder(rows.sparkSession, "stage")
    staged_df = write_and_read(rows, folder.path, options)
    _STAGING_FOLDERS[staged_df] = folder
    return staged_df


def materialize_and_observe(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and return the result with the ``aggregates`` observed over all rows in the same job."""
    observation = Observation()
    staged_df = materialize(
        rows.observe(
            observation, *[value.alias(name) for name, value in aggregates.items()]
        )
    )
    return staged_df, observation.get


def release(*staged_dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results that will not be read again."""
    for df in staged_dfs:
        _STAGING_FOLDERS.pop(df).remove()


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block, and delete the files on exit."""
    folder = create_scratch_folder(rows.sparkSession, "stage")
    try:
        yield write_and_read(rows, folder.path)
    finally:
        folder.remove()


@contextmanager
def kept_in_place(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within a ``with`` block, preserving the partitioning and sort order that ``staged`` would lose.

    The data is stored on executor disks, like shuffle output. Partitions lost with an executor are recomputed.
    """
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        # Spark only uses the partitioning and sort order in downstream plans once the cache is populated.
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def write_and_read(
    rows: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``rows`` as a new Parquet table and return a scan of it. Fails if ``path`` exists."""
    rows.write.options(**(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> tuple:
    """Run independent Spark actions concurrently, wait for all of them and return their results."""
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return tuple(future.result() for future in futures)
