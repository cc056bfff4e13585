"""Record format for the last-write-wins keyed store. Each reading is a key-value pair of space-delimited strings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.text import (
    INTEGER_PATTERN,
    NAME_PATTERN,
    TIME_PATTERN,
    RecordLayout,
    join_fields,
)
from kerbline.functions.traffic import null_as_false
from kerbline.plans.ranking import get_latest_per_key
from kerbline.schemas import KEYED_RECORD, READING, READING_KEY, STRING, schema
from kerbline.sources.messages import WIRE_LAYOUT, filter_telemetry
from kerbline.sources.records import (
    get_invalid_records,
    parse_records,
    parse_valid_records,
)

# Field layouts for a stored record's key and value.
LAYOUTS = {
    "record_key": RecordLayout(
        " ", {"time_us": TIME_PATTERN, "car_plate": NAME_PATTERN}
    ),
    "record_value": RecordLayout(
        " ",
        {
            "road_name": NAME_PATTERN,
            "car_lane": INTEGER_PATTERN,
            "car_length": INTEGER_PATTERN,
            "road_length": INTEGER_PATTERN,
            "speed_limit": INTEGER_PATTERN,
        },
    ),
}
REJECTED_RECORD = schema(KEYED_RECORD, reject_reason=STRING)


def to_keyed_records(readings: DataFrame) -> DataFrame:
    """Serialize typed readings as key-value records."""
    return readings.select(
        *[layout.format().alias(name) for name, layout in LAYOUTS.items()]
    )


def _has_all_fields() -> Column:
    return null_as_false(
        F.size(WIRE_LAYOUT.split("payload")) >= len(WIRE_LAYOUT.fields)
    )


def messages_to_records(messages: DataFrame) -> DataFrame:
    """Convert telemetry messages with all fields present to records, keeping ``seq``. Values are not validated."""
    raw_fields = WIRE_LAYOUT.texts("fields")
    key_value_cols = [
        join_fields(
            layout.separator, [raw_fields[field] for field in layout.fields]
        ).alias(name)
        for name, layout in LAYOUTS.items()
    ]
    complete_df = filter_telemetry(messages).filter(_has_all_fields())
    return complete_df.withColumn("fields", WIRE_LAYOUT.split("payload")).select(
        "seq", *key_value_cols
    )


def get_short_messages(messages: DataFrame) -> DataFrame:
    """Return deduplicated telemetry messages that have too few fields, with a rejection reason."""
    incomplete_df = filter_telemetry(messages).filter(~_has_all_fields()).distinct()
    return incomplete_df.withColumn(
        "reject_reason", F.lit(f"fewer than {len(WIRE_LAYOUT.fields)} fields")
    )


def parse_keyed_records(records: DataFrame) -> DataFrame:
    """Parse each record, adding its validation result and typed reading columns."""
    return parse_records(records, **LAYOUTS)


def parse_valid_keyed_records(records: DataFrame) -> DataFrame:
    """Return only the valid records, with their typed reading columns."""
    return parse_valid_records(records, **LAYOUTS)


def records_to_readings(parsed_records: DataFrame) -> DataFrame:
    """Convert the output of ``parse_valid_keyed_records`` to deduplicated readings.

    If a vehicle's keys format the same timestamp differently, keep the row with the greatest ``record_key``.
    """
    return get_latest_per_key(parsed_records, READING_KEY, "record_key").select(
        *READING.names
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    return get_invalid_records(records, **LAYOUTS)
