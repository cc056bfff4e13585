"""Read the input tables in a data folder, each a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbline.schemas import TABLES

# Approximate micro-batch size limit when processing a backlog.
MAX_BATCH_BYTES = 16 << 30


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(TABLES[table]).parquet(table_path(data_dir, table))


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return stream_files(spark, table_path(data_dir, table), TABLES[table])


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Stream files as they land in a folder, or replay a single file. ``max_files`` caps the files per micro-batch."""
    rate_limit = (
        {"maxFilesPerTrigger": max_files}
        if max_files
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    # The file source only accepts a single file through a glob. The ``{name}`` glob matches a file or a folder.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return (
        spark.readStream.schema(schema)
        .format(file_format)
        .options(**rate_limit)
        .load(f"{parent}{separator}{{{name}}}")
    )
