"""Helpers for selecting input documents and staging intermediate tables."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.plans.staging import materialize, write_and_read

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A single row can be several megabytes, so the Parquet writer must check its buffer sizes early and often.
_PARQUET_WRITE_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null ID and replacing null text with an empty string."""
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    return valid_docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def stage(df: DataFrame, codec: str = "snappy") -> DataFrame:
    """Write ``df`` to the shared checkpoint directory, clean up its upstream shuffle files and read it back."""
    with _eager_shuffle_cleanup(df.sparkSession):
        return materialize(df, {**_PARQUET_WRITE_OPTIONS, "compression": codec})


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Materialize ``df`` like ``stage``, but to a new directory managed by the caller."""
    with _eager_shuffle_cleanup(df.sparkSession):
        return write_and_read(df, path, _PARQUET_WRITE_OPTIONS)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count.

    Passing it explicitly to ``repartition`` stops AQE from coalescing small but expensive partitions.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def broadcast_model(df: DataFrame, model: object) -> Broadcast:
    """Broadcast a bounded-size ``model`` and its class definition using the SparkContext of ``df``."""
    return df.sparkSession.sparkContext.broadcast(_CloudpickleWrapper(model))


class _CloudpickleWrapper:
    def __init__(self, model: object) -> None:
        self._model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._model),)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    # Only the caller that enabled cleanup disables it, so concurrent staging calls leave the session config unchanged.
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF, "false") == "false"
    if was_disabled:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
