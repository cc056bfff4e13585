"""Read, parse and export telemetry channel messages: one per position report, interleaved with control messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.text import (
    INTEGER_PATTERN,
    NAME_PATTERN,
    TIME_PATTERN,
    RecordLayout,
)
from kerbline.plans.ranking import number_rows
from kerbline.plans.staging import materialize
from kerbline.schemas import LANDED_READING, MESSAGE, STRING, schema
from kerbline.sources.changelog import ChangeLog
from kerbline.sources.records import (
    get_invalid_records,
    parse_records,
    parse_valid_records,
)
from kerbline.sources.tables import stream_files

# Wire format of a position report.
WIRE_LAYOUT = RecordLayout(
    separator=",",
    fields={
        "time_us": TIME_PATTERN,
        "road_name": NAME_PATTERN,
        "car_plate": NAME_PATTERN,
        "car_lane": INTEGER_PATTERN,
        "car_length": INTEGER_PATTERN,
        "road_length": INTEGER_PATTERN,
        "speed_limit": INTEGER_PATTERN,
    },
)
_REJECTED_MESSAGE = schema(MESSAGE, reject_reason=STRING)

# Temporary column with a text line's source file metadata, from which ``assign_arrival_seq`` derives ``seq``.
_ORIGIN_COLUMN = "origin"
# Number of low bits of ``seq`` reserved for the line number. The high bits hold the micro-batch ID.
_LINE_BITS = 38


def read_messages(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    streaming: bool = False,
    max_files: int | None = None,
) -> DataFrame:
    """Read messages from a Parquet log of the channel, or from ``"text"`` files with one payload per line.

    Text files have no sequence numbers. ``received_at`` is the file's modification time, and ``seq`` is ordered by
    that time, file path and line position. For a stream, ``assign_arrival_seq`` assigns ``seq`` per micro-batch.
    """
    is_text = file_format == "text"
    source_schema = schema(value=STRING) if is_text else MESSAGE
    if streaming:
        df = stream_files(spark, path, source_schema, file_format, max_files)
    else:
        df = spark.read.schema(source_schema).format(file_format).load(path)
    if not is_text:
        return df
    file_metadata = F.struct(
        *[
            f"_metadata.file_{field}"
            for field in ("modification_time", "path", "block_start")
        ]
    )
    lines = df.select(
        F.lit(None).cast("long"),
        "_metadata.file_modification_time",
        F.lit("message"),
        "value",
        file_metadata,
    ).toDF(*MESSAGE.names, _ORIGIN_COLUMN)
    return lines if streaming else assign_arrival_seq(lines)


def assign_arrival_seq(batch: DataFrame, batch_id: int = 0) -> DataFrame:
    """Assign each text line a ``seq`` greater than those of earlier micro-batches. Other input is returned unchanged.

    Numbering is independent of file splits, so a retried batch gets the same values.
    """
    if _ORIGIN_COLUMN not in batch.columns:
        return batch
    lines = materialize(batch.withColumn("read_order", F.monotonically_increasing_id()))
    numbered_lines = number_rows(
        lines,
        _ORIGIN_COLUMN,
        [_ORIGIN_COLUMN, "read_order"],
        "line_no",
        consecutive=True,
    )
    return numbered_lines.withColumn(
        "seq", F.col("line_no") + (batch_id << _LINE_BITS)
    ).select(*MESSAGE.names)


def to_messages(df: DataFrame, seq: Column, received_at: Column) -> DataFrame:
    """Convert any source with payloads in a ``value`` column, such as a broker topic, to the message schema.

    ``seq`` must increase in arrival order for each plate, like the offset in a topic keyed by plate.
    """
    return df.select(
        seq, received_at, F.lit("message"), F.col("value").cast("string")
    ).toDF(*MESSAGE.names)


def filter_telemetry(messages: DataFrame) -> DataFrame:
    """Keep position reports and drop control messages."""
    return messages.filter("kind = 'message'")


def parse_messages(messages: DataFrame) -> DataFrame:
    """Return each telemetry message with its validation result and typed fields. Supports streaming DataFrames."""
    return parse_records(filter_telemetry(messages), payload=WIRE_LAYOUT)


def to_landed_rows(messages: DataFrame) -> DataFrame:
    """Parse valid messages into the ``LANDED_READING`` schema."""
    return parse_valid_records(filter_telemetry(messages), payload=WIRE_LAYOUT).select(
        *LANDED_READING.names
    )


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the deduplicated invalid messages with their raw payloads."""
    return get_invalid_records(
        filter_telemetry(messages), payload=WIRE_LAYOUT
    ).distinct()


def open_rejects_table(spark: SparkSession, root: str) -> ChangeLog:
    """Open the table under ``root`` that stores a job's rejected messages."""
    return ChangeLog(spark, f"{root}/rejects", _REJECTED_MESSAGE, ["seq", "payload"])


def encode_messages(landed_readings: DataFrame) -> DataFrame:
    """Encode each distinct row as ``seq`` and a wire-format ``payload``, including re-sent and incomplete rows."""
    return (
        landed_readings.select("seq", *WIRE_LAYOUT.fields)
        .distinct()
        .select("seq", WIRE_LAYOUT.format().alias("payload"))
    )


def export_messages(encoded_messages: DataFrame, path: str) -> None:
    """Write payloads, one per line, to a new folder of UTF-8 text files that ``read_messages`` can replay."""
    encoded_messages.select("payload").write.text(path)
