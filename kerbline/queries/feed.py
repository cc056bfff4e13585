"""Ingest, validate, convert and store the vehicle feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.jobs import history, refresh
from kerbline.jobs.kinematics import KinematicsTable
from kerbline.jobs.roads import RoadTable
from kerbline.operators import quality, readings
from kerbline.queries import inputs
from kerbline.schemas import KINEMATICS, READING, READING_FIELDS, READING_KEY
from kerbline.sources import keyed_store, messages
from kerbline.sources.tables import read_table


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate each distinct message, returning its typed fields or a reject reason."""
    deduped = (
        read_table(spark, data_dir, "messages")
        .select("seq", "kind", "payload")
        .distinct()
    )
    return messages.parse_messages(deduped).select(
        "seq", "valid", *READING.names, "reject_reason"
    )


def encode_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the landed readings as wire messages in text files, for replay into another system."""
    encoded = messages.encode_messages(inputs.read_landed(spark, data_dir))
    messages.export_messages(
        encoded, inputs.resolve_output_dir(spark, out_dir, "messages")
    )
    return encoded


def to_keyed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the readings as key and value strings for the keyed store."""
    return keyed_store.to_keyed_records(inputs.readings(spark, data_dir))


def parse_keyed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate each keyed store record, returning its typed fields or a reject reason."""
    parsed = keyed_store.parse_keyed_records(
        read_table(spark, data_dir, "keyed_records")
    )
    return parsed.select("record_key", "valid", *READING.names, "reject_reason")


def load_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the keyed store as typed readings, and quarantine invalid records."""
    return refresh.load_store(
        read_table(spark, data_dir, "keyed_records"),
        inputs.resolve_output_dir(spark, out_dir, "store"),
    )


def load_road_file(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the road file into a typed road table, and quarantine invalid lines."""
    table = RoadTable(spark, inputs.resolve_output_dir(spark, out_dir, "roads"))
    table.load(read_table(spark, data_dir, "road_lines"))
    return table.read()


def upsert_roads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert a revised road file into a copy of the road table, and return the merge action for each road."""
    table = RoadTable(spark, inputs.resolve_output_dir(spark, out_dir, "roads"))
    if table.roads.last_batch() is None:
        table.store(inputs.roads(spark, data_dir))
    return table.load(read_table(spark, data_dir, "road_lines"))


def enrich_with_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each landed row with the length and speed limit from the road table."""
    positions = inputs.read_landed(spark, data_dir).drop("received_at")
    return readings.enrich_with_roads(positions, inputs.roads(spark, data_dir))


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each reading, with its version count."""
    return readings.dedupe_with_version_count(
        inputs.read_landed(spark, data_dir).select(*READING.names, "seq")
    )


def store_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the landed rows into a history table partitioned by date, and return a summary of each partition."""
    table = history.ReadingHistory(
        spark, inputs.resolve_output_dir(spark, out_dir, "history")
    )
    table.store(inputs.read_landed(spark, data_dir))
    return table.summary()


def merge_messages_into_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert raw messages into a copy of the reading history, and return the merge action for each reading."""
    table = history.ReadingHistory(
        spark, inputs.resolve_output_dir(spark, out_dir, "history")
    )
    if table.readings.last_batch() is None:
        table.store(inputs.read_landed(spark, data_dir))
    return table.merge(read_table(spark, data_dir, "messages"))


def repair_kinematics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the kinematics of on-time rows, merge in late-arriving rows, and return the rows that changed."""
    table = KinematicsTable(
        spark, inputs.resolve_output_dir(spark, out_dir, "kinematics")
    )
    landed = inputs.read_landed(spark, data_dir)
    table.merge(table.rows.next_batch(), landed.filter(~readings.is_late()))
    repaired = table.merge(table.rows.next_batch(), landed.filter(readings.is_late()))
    return repaired.filter("action <> 'unchanged'").select(*KINEMATICS.names, "action")


def archive_old_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the history into a working table and an archive without changing any recent speed."""
    landed = inputs.read_landed(spark, data_dir)
    output_dir = inputs.resolve_output_dir(spark, out_dir, "tiers")
    tiers = history.archive_old_readings(
        readings.dedupe_readings(landed), output_dir, inputs.get_now_us(spark, data_dir)
    )
    return tiers.select("car_plate", "time_us", "seq", "tier")


def clean_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a history with normalized names and no impossible readings, and return each reading's validation result."""
    output_dir = inputs.resolve_output_dir(spark, out_dir, "clean")
    validated = history.write_clean_readings(
        inputs.read_landed(spark, data_dir), inputs.roads(spark, data_dir), output_dir
    )
    return validated.select(*READING_KEY, "seq", *READING_FIELDS, "verdict")


def audit_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, superseded, misplaced and outdated rows per road."""
    return quality.audit_readings(
        inputs.read_landed(spark, data_dir), inputs.roads(spark, data_dir)
    )


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute statistics on late and out-of-order arrivals."""
    return quality.arrival_lateness(inputs.read_landed(spark, data_dir))


def shared_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plates used by two vehicles at once, which causes incorrect speeds and bans."""
    return quality.shared_plates(inputs.readings(spark, data_dir))


def heavy_reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: plates that send a disproportionate number of readings."""
    return quality.heavy_reporters(inputs.read_landed(spark, data_dir))
