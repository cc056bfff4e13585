"""Input helpers shared by most queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.folders import create_scratch_folder
from kerbline.operators.readings import dedupe_into_tracks, get_latest_time_us
from kerbline.sources.tables import read_table


def read_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_into_tracks(read_landed(spark, data_dir))


def roads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "roads")


def get_now_us(spark: SparkSession, data_dir: str) -> int:
    """Return the latest event time as the current time, or an arbitrary 0 if there are no readings."""
    return get_latest_time_us(read_landed(spark, data_dir)) or 0


def resolve_output_dir(spark: SparkSession, out_dir: str | None, label: str) -> str:
    return out_dir or create_scratch_folder(spark, label).path
