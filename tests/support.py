"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbline.queries.definitions import load_sql_definition
from kerbline.schemas import KINEMATICS, LANDED_READING, TABLES

# Test timestamps are given as offsets in seconds from this hour-aligned base time.
BASE_US = 1_700_002_800_000_000


def at(seconds: float) -> int:
    return BASE_US + round(seconds * 1_000_000)


def micros_to_datetime(time_us: int) -> datetime:
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=time_us)


def reading(plate: str | None, seconds: float, cell: int | None = 0, **fields) -> dict:
    """Build a reading in lane 0 of a 500-cell road with speed limit 15, unless overridden by ``fields``."""
    defaults = {"road_name": "A1", "car_lane": 0, "road_length": 500, "speed_limit": 15}
    return {
        "car_plate": plate,
        "time_us": at(seconds),
        "car_length": cell,
        **defaults,
        **fields,
    }


def create_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def add_ingest_metadata(rows: Iterable[dict]) -> list[dict]:
    """Add ``seq`` in input order and ``received_at`` equal to the event time, unless a row already has them."""
    return [
        {
            "seq": seq,
            "received_at": micros_to_datetime(row["time_us"] or BASE_US),
            **row,
        }
        for seq, row in enumerate(rows)
    ]


def create_landed_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_df(spark, add_ingest_metadata(rows), LANDED_READING)


def create_kinematics_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_df(spark, rows, KINEMATICS)


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write every table to ``folder`` as Parquet and return the path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` (all by default) as sorted tuples, or as scalars if a single column is requested."""
    rows = _to_sorted_tuples((df.select(*columns) if columns else df).toArrow())
    return [row[0] for row in rows] if len(columns) == 1 else rows


def get_selected_test_params(request: pytest.FixtureRequest) -> list[dict]:
    """Return the parameters of selected tests that use this fixture, ignoring same-named fixtures in other modules."""
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    return [
        item.callspec.params
        for item in module_items
        if request.fixturename in item.fixturenames
    ]


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def collect_plan_metrics(df: DataFrame) -> list[tuple[str, dict[str, int]]]:
    """Run a query and return the name, shuffle record count and file count of each operator in its final plan."""
    df = df.select("*")
    df.toArrow()
    plan_metrics = []
    pending = [df._jdf.queryExecution().executedPlan()]
    while pending:
        node = pending.pop()
        name, metrics, children = node.nodeName(), node.metrics(), node.children()
        if name == "AdaptiveSparkPlan":
            pending.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            pending.append(node.plan())
        else:
            metric_keys = [
                key
                for key in ("shuffleRecordsWritten", "numFiles")
                if metrics.contains(key)
            ]
            plan_metrics.append(
                (name, {key: metrics.apply(key).value() for key in metric_keys})
            )
            pending += [children.apply(n) for n in range(children.size())]
    return plan_metrics


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return the metrics for each of its stages from Spark's status store."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def count_files_read(df: DataFrame) -> int:
    return sum(metrics.get("numFiles", 0) for _, metrics in collect_plan_metrics(df))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql))


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    return run_sql(load_sql_definition(name), data_dir)


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Doubles use a tolerance, as summation order varies."""
    actual, expected = _normalize_table(actual), _normalize_table(expected)
    assert actual.column_names == expected.column_names
    assert [_format_type(field.type) for field in actual.schema] == [
        _format_type(field.type) for field in expected.schema
    ]
    actual_rows = _to_sorted_tuples(actual)
    expected_rows = _to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row} in {actual.column_names}"
    assert len(actual_rows) == len(expected_rows)


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    naive_timestamp = pa.timestamp("us")
    fields = [
        field.with_type(naive_timestamp) if pa.types.is_timestamp(field.type) else field
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _format_type(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (
                value is not None,
                float(f"{value:.9g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=sort_key)


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
