"""Schemas for the input tables and published results.

``car_length`` is a vehicle's position along the road in cells, not its size. Columns ending in ``_us`` are
epoch microseconds. ``seq`` is the arrival sequence number; rows with the same ``seq`` are duplicates.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
STRINGS = ArrayType(STRING)
TIMESTAMP = TimestampType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


READING_KEY = ("car_plate", "time_us")
READING_FIELDS = ("road_name", "car_lane", "car_length", "road_length", "speed_limit")
CELL = ("road_name", "car_lane", "car_length")

ARRIVAL = schema(seq=LONG, received_at=TIMESTAMP)
READING = schema(
    car_plate=STRING,
    time_us=LONG,
    road_name=STRING,
    car_lane=INT,
    car_length=INT,
    road_length=INT,
    speed_limit=INT,
)
LANDED_READING = schema(ARRIVAL, READING)
KINEMATICS = schema(READING, speed=DOUBLE, acceleration=DOUBLE, lane_change=BOOLEAN)

MESSAGE = schema(ARRIVAL, kind=STRING, payload=STRING)
KEYED_RECORD = schema(record_key=STRING, record_value=STRING)

# The columns of the road file, in file order.
ROAD = schema(
    road_name=STRING,
    lanes_f=INT,
    lanes_b=INT,
    length=INT,
    speed_limit=INT,
    prob_of_new_car=INT,
    prob_of_changing_lane=INT,
    prob_of_collision=INT,
    car_speed_min=INT,
    car_speed_max=INT,
    car_acc_min=INT,
    car_acc_max=INT,
    collision_fix_time=INT,
)
ROAD_LINE = schema(line_no=LONG, line_text=STRING)

_POLL = schema(seq=LONG, site_id=LONG, polled_at=TIMESTAMP)
METRIC_POLL = schema(_POLL, metric=STRING, stamp_us=LONG, metric_value=LONG)
LIST_PAYLOAD = schema(_POLL, list_name=STRING, stamp_us=LONG, csv_text=STRING)

TABLES = {
    "readings": LANDED_READING,
    "messages": MESSAGE,
    "keyed_records": KEYED_RECORD,
    "roads": ROAD,
    "road_lines": ROAD_LINE,
    "metric_polls": METRIC_POLL,
    "list_payloads": LIST_PAYLOAD,
}

# Dashboards look up the four counts and six lists by these names.
COUNTS = ("n_roads", "n_cars", "n_over_speed", "n_collisions_risk")
LISTS = {
    "list_over_speed": schema(
        car_plate=STRING,
        time_us=LONG,
        road_name=STRING,
        speed=DOUBLE,
        speed_limit=INT,
        collision_risk=BOOLEAN,
    ),
    "list_collisions_risk": schema(KINEMATICS, collision_risk=BOOLEAN),
    "top_100": schema(car_plate=STRING, n_roads=LONG),
    "list_banned_cars": schema(car_plate=STRING, count_speeding=LONG),
    "list_roads": schema(
        road_name=STRING, mean_speed=DOUBLE, n_accidents=LONG, avg_traversal_time=DOUBLE
    ),
    "list_dangerous_cars": schema(
        KINEMATICS, risk_counter=INT, risk_i=LONG, dangerous_driving=BOOLEAN
    ),
}
