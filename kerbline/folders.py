"""Folder utilities for any Hadoop-compatible file system: local disk, HDFS or an object store."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

# Writer options that force Spark to write the _SUCCESS marker, even on clusters that disable it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class UniqueFolder:
    """A uniquely named folder path under ``parent``.

    These are the only folders the package deletes, so data that existed before a run is never removed.
    """

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self._spark = spark
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"

    def remove(self) -> None:
        file_system, path = _resolve_hadoop_path(self._spark, self.path)
        file_system.delete(path, True)


_SCRATCH_SCOPE: ContextVar[list[UniqueFolder]] = ContextVar("scratch_scope")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all scratch folders created inside the ``with`` block on exit.

    A query result may read lazily from these folders, so write or collect it within the block.
    """
    created_folders: list[UniqueFolder] = []
    token = _SCRATCH_SCOPE.set(created_folders)
    try:
        yield
    finally:
        _SCRATCH_SCOPE.reset(token)
        for folder in created_folders:
            folder.remove()


def create_scratch_folder(spark: SparkSession, label: str) -> UniqueFolder:
    """A fresh folder under ``spark.checkpoint.dir``, which every executor can reach.

    A single-machine session without that setting gets a temporary folder for as long as the process runs.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="kerbline-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
        sc.setCheckpointDir(root)
    folder = UniqueFolder(spark, root.rstrip("/"), label)
    _SCRATCH_SCOPE.get([]).append(folder)
    return folder


def list_committed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the names of the subfolders of ``parent`` that contain a ``_SUCCESS`` marker."""
    file_system, marker_glob = _resolve_hadoop_path(spark, f"{parent}/*/_SUCCESS")
    return [
        marker.getPath().getParent().getName()
        for marker in file_system.globStatus(marker_glob) or []
    ]


def list_subfolders(spark: SparkSession, parent: str) -> list[str]:
    """Return the paths of the immediate subfolders of ``parent``."""
    file_system, child_glob = _resolve_hadoop_path(spark, f"{parent}/*")
    statuses = file_system.globStatus(child_glob) or []
    return [
        f"{parent}/{status.getPath().getName()}"
        for status in statuses
        if status.isDirectory()
    ]


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
