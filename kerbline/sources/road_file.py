"""Read the road file: no header, and each line has a name and twelve integers separated by single spaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.text import INTEGER_PATTERN, NAME_PATTERN, RecordLayout
from kerbline.plans.ranking import get_latest_per_key, number_rows
from kerbline.schemas import ROAD, ROAD_LINE, STRING, schema
from kerbline.sources.records import get_invalid_records, parse_valid_records

_LINE_LAYOUT = RecordLayout(
    " ",
    {
        name: NAME_PATTERN if name == "road_name" else INTEGER_PATTERN
        for name in ROAD.names
    },
    ignores_extra=False,
)
REJECTED_LINE = schema(ROAD_LINE, reject_reason=STRING)


def read_road_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a folder's files in name order, numbering the lines from 1 regardless of file splits."""
    lines = spark.read.text(path).select(
        F.col("value").alias("line_text"),
        F.struct("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("read_order"),
    )
    return number_rows(lines, "split", ["split", "read_order"], "line_no").select(
        *ROAD_LINE.names
    )


def parse_road_lines(lines: DataFrame) -> DataFrame:
    """Return one row per road, parsed from its last valid line. Zero-padded numbers are parsed as decimal."""
    return get_latest_per_key(
        parse_valid_records(lines, line_text=_LINE_LAYOUT), ["road_name"], "line_no"
    ).select(*ROAD.names)


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    return get_invalid_records(lines, line_text=_LINE_LAYOUT)


def read_roads(spark: SparkSession, path: str) -> DataFrame:
    """Load the road table from a road file, dropping invalid lines."""
    return parse_road_lines(read_road_lines(spark, path))
