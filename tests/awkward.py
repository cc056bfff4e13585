"""Small synthetic test tables that cover every boundary condition in the rules.

Timestamps fall on a coarse grid, so gaps of exactly 1, 10, 60 and 100 seconds are common. The data includes
duplicate, re-sent, late, early and incomplete rows, as well as deliberately malformed text.
"""

from __future__ import annotations

import random

from kerbline.schemas import LISTS, READING_FIELDS, ROAD
from tests.support import BASE_US, at, micros_to_datetime, reading

ROADS = [
    "A1",
    "A2",
    "A3",
    "a1",
    "A1 ",
    'B,"4"',
    "Ａ５",
    "\U0001f6e3",
    "two\r\nlines\n",
    "",
]
PLATES = [
    "007",
    "7",
    "07 ",
    "ab",
    "AB",
    "ＡB",
    "\U0001f697",
    "",
    "x,y",
    '"',
    "#1",
    "NULL",
    "\\N",
    "0070",
    "0071",
]
EXIT_CELL = 59

_GAPS_S = [0.1] * 6 + [0.5] * 6 + [0.9, 1, 1, 1, 2, 2.5, 5, 5, 10]
_LONG_GAPS_S = [59.999999, 60, 99, 100, 100.000001, 700, 4000]
_DELAYS_S = [0.01] * 40 + [0, 5, 30, 60, 60.000001, 200, 2000, -3, -1000]
_EDGE_CASE_FIELDS = [
    "",
    "nan",
    "1.7e9",
    "+3",
    "2.5",
    "99999999999",
    "３",
    " 1",
    "1\n",
    "-0",
]
_METRIC_KEYS = [(1, "n_cars")] * 14 + [
    (1, "n_roads"),
    (1, "N_CARS"),
    (2, "n_over_speed"),
    (2, "n_collisions_risk"),
]


def tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    reports = _generate_reports(rng)
    roads = [_generate_road(rng, name) for name in [*ROADS[:-2], "quiet"]]
    roads[3].update(speed_limit=0, lanes_f=0, lanes_b=0)
    return {
        "readings": _generate_landed_rows(rng, reports),
        "messages": _generate_messages(
            rng, rng.sample(reports, len(reports) // 5) + _generate_reports(rng)
        ),
        "keyed_records": _generate_keyed_records(rng, reports),
        "roads": roads,
        "road_lines": _generate_road_lines(rng, roads),
        "metric_polls": _generate_metric_polls(rng),
        "list_payloads": _generate_list_payloads(rng),
    }


def _make_report(
    plate: str, seconds: float, cell: int, road: str, lane: int = 0
) -> dict:
    return reading(
        plate, seconds, cell, road_name=road, car_lane=lane, road_length=EXIT_CELL + 1
    )


def _generate_reports(rng: random.Random) -> list[dict]:
    """Generate traffic reports with the latest reading at second 0."""
    reports = []
    for plate in PLATES:
        reports += _shift_to_end_at(
            _generate_vehicle_reports(rng, plate, 130),
            rng.choice([0, 0, -0.5, -3, -10, -59.999999, -60, -75, -135]),
        )
    for i in range(40):
        reports += _shift_to_end_at(
            _generate_vehicle_reports(rng, f"N{i}", rng.randint(1, 4)),
            rng.choice([0, -1, -1, -20, -80, -900]),
        )
    for plate, end_s in [
        ("jerky", 0),
        ("jerky", -595),
        ("jumpy", -0.1),
        ("jumpy", -3595),
    ]:
        reports += _shift_to_end_at(
            [_make_report(plate, n * 0.4, n // 2 * 40, "A2", n % 2) for n in range(60)],
            end_s,
        )
    for i in range(9):
        for leg, road in enumerate(rng.sample(ROADS[:5], 4)):
            reports.append(
                _make_report(
                    f"C{i}", -2000 + ROADS.index(road) * 50 + i + leg % 2 * 0.5, 0, road
                )
            )
    for i in range(14):
        start_s, cell = -1300 + rng.randrange(8) * 10, rng.choice([20, 20, 30, 41, 52])
        reports += [
            _make_report(f"S{i % 9}", start_s + n * 5, cell, "A1")
            for n in range(rng.randint(2, 5))
        ]
    reports += [reading("007", -BASE_US / 1e6 + n * 0.7, n + 5) for n in range(-5, 3)]
    return reports


def _generate_vehicle_reports(
    rng: random.Random, plate: str, n_reports: int
) -> list[dict]:
    seconds = 0.0
    cell = rng.choice([0, 0, 20])
    lane = 0
    road = rng.choice(ROADS[:3])
    stationary_steps = 0
    reports = []
    for _ in range(n_reports):
        reports.append(_make_report(plate, seconds, cell, road, lane))
        seconds += rng.choice(_LONG_GAPS_S if rng.random() < 0.05 else _GAPS_S)
        if stationary_steps:
            stationary_steps -= 1
        elif cell == EXIT_CELL or rng.random() < 0.04:
            cell, road = 0, rng.choice(ROADS + ROADS[:2] * 3)
        else:
            cell = min(EXIT_CELL, cell + rng.choice([0, 1, 3, 9, 15, 15, 20, 30, -2]))
            lane = rng.choice([lane] * 6 + [0, 1, 2])
            stationary_steps = rng.choice([0] * 25 + [8])
    return reports


def _shift_to_end_at(reports: list[dict], end_s: float) -> list[dict]:
    shift_us = at(end_s) - reports[-1]["time_us"]
    return [{**report, "time_us": report["time_us"] + shift_us} for report in reports]


def _inject_fault(rng: random.Random, report: dict, fault_rate: float) -> dict:
    if rng.random() >= fault_rate:
        return report
    faults = [{name: None} for name in report]
    faults += [
        {"road_name": rng.choice(ROADS)},
        {"car_length": rng.randrange(EXIT_CELL)},
    ] * 3
    extremes = [
        {"car_length": 2**31 - 1},
        {"car_length": -(2**31)},
        {"road_length": -(2**31)},
    ]
    return {
        **report,
        **rng.choice([*faults, *extremes, {"speed_limit": 0}, {"car_lane": -1}]),
    }


def _assign_seq_and_shuffle(
    rng: random.Random, rows: list[dict], copies: bool = True
) -> list[dict]:
    """Assign increasing, non-contiguous ``seq`` values, duplicate some rows if ``copies`` is set, and shuffle."""
    sequenced_rows = [
        {**row, "seq": i * 10 + rng.randrange(10) - 500} for i, row in enumerate(rows)
    ]
    sequenced_rows += rng.choices(
        sequenced_rows, k=len(sequenced_rows) // 10 if copies else 0
    )
    rng.shuffle(sequenced_rows)
    return sequenced_rows


def _generate_landed_rows(rng: random.Random, reports: list[dict]) -> list[dict]:
    resent_reports = rng.sample(reports, len(reports) // 12)
    deliveries = [(report, 0.06) for report in reports] + [
        (report, 0.7) for report in resent_reports
    ]
    rows = [
        {
            **_inject_fault(rng, report, fault_rate),
            "received_at": micros_to_datetime(
                report["time_us"] + round(rng.choice(_DELAYS_S) * 1e6)
            ),
        }
        for report, fault_rate in deliveries
    ]
    rng.shuffle(rows)
    return _assign_seq_and_shuffle(rng, rows)


def _serialize_fields(rng: random.Random, report: dict) -> dict[str, str]:
    serialized = {name: str(value) for name, value in report.items()}
    seconds = f"{report['time_us'] // 10**6}.{report['time_us'] % 10**6:06d}"
    precision_variants = [
        seconds + "49",
        seconds + "5",
        seconds + "4" + "9" * 60,
        seconds.rstrip("0"),
    ]
    serialized["time_us"] = rng.choice([seconds] * 9 + precision_variants)
    if rng.random() < 0.06:
        serialized[rng.choice(list(serialized))] = rng.choice(_EDGE_CASE_FIELDS)
    return serialized


def _join_and_corrupt_fields(
    rng: random.Random, fields: list[str], separator: str
) -> str | None:
    payload = separator.join(fields)
    malformed_payloads = [
        None,
        "",
        separator.join(fields[:-1]),
        payload + separator,
        payload + separator + "x",
    ]
    return rng.choice([payload] * 60 + malformed_payloads)


def _generate_messages(rng: random.Random, reports: list[dict]) -> list[dict]:
    rows = []
    for report in reports + [
        {**report, "car_length": 7} for report in rng.sample(reports, 100)
    ]:
        serialized = _serialize_fields(rng, report)
        fields = [
            serialized[name]
            for name in ("time_us", "road_name", "car_plate", *READING_FIELDS[1:])
        ]
        kind = rng.choice(["message"] * 40 + ["pong", "Message"])
        rows.append(
            {
                "received_at": micros_to_datetime(report["time_us"]),
                "kind": kind,
                "payload": _join_and_corrupt_fields(rng, fields, ","),
            }
        )
    return _assign_seq_and_shuffle(rng, rows)


def _generate_keyed_records(rng: random.Random, reports: list[dict]) -> list[dict]:
    store: dict[str, str | None] = {"lock:refresh": "1"}
    for report in reports + [
        {**report, "car_length": 7} for report in rng.sample(reports, 100)
    ]:
        serialized = _serialize_fields(rng, report)
        store[f"{serialized['time_us']} {serialized['car_plate']}"] = (
            _join_and_corrupt_fields(
                rng, [serialized[name] for name in READING_FIELDS], " "
            )
        )
    return [{"record_key": key, "record_value": value} for key, value in store.items()]


def _generate_road(rng: random.Random, name: str) -> dict:
    overrides = {
        "length": EXIT_CELL + 1,
        "speed_limit": rng.choice([12, 15, 15]),
        "collision_fix_time": rng.choice([10, 15]),
    }
    return {
        **{column: rng.randint(1, 2) for column in ROAD.names},
        "road_name": name,
        **overrides,
        "car_acc_min": -2,
    }


def _generate_road_lines(rng: random.Random, roads: list[dict]) -> list[dict]:
    road_updates = [
        _generate_road(rng, rng.choice(["A3", "a1", "new", "New", ""]))
        for _ in range(20)
    ] + roads[:2]
    lines = [
        " ".join([road["road_name"], *[f"{road[name]:03d}" for name in ROAD.names[1:]]])
        for road in road_updates
    ]
    malformed_lines = [
        lines[0] + " ",
        lines[1] + " 1",
        lines[2][:-4],
        lines[3].replace(" ", "  ", 1),
        lines[4] + "\n",
        "",
    ]
    header = " ".join(ROAD.names)
    return [
        {"line_no": line_no, "line_text": text}
        for line_no, text in enumerate([header, *lines, *malformed_lines])
    ]


def _generate_metric_polls(rng: random.Random) -> list[dict]:
    rows, last_timestamps = [], {}
    for step in range(3600):
        metric_key = rng.choice(_METRIC_KEYS)
        polled_us = at(step * 0.5 + rng.choice([0] * 9 + [-20]))
        if metric_key not in last_timestamps or rng.random() < (
            0.6 if metric_key == (1, "n_cars") else 0.15
        ):
            last_timestamps[metric_key] = polled_us - rng.choice(
                [0, 0, 500_000, 2_500_000, 3_500_000, -1_500_000]
            )
        stamp_us = rng.choice([last_timestamps[metric_key]] * 19 + [None])
        value = rng.choice([None, *range(9)])
        rows.append(
            {
                "site_id": metric_key[0],
                "metric": metric_key[1],
                "polled_at": micros_to_datetime(polled_us),
                "stamp_us": stamp_us,
                "metric_value": value,
            }
        )
    return _assign_seq_and_shuffle(rng, rows)


def _generate_list_payloads(rng: random.Random) -> list[dict]:
    values_by_type = {
        "string": ["007", "7", " 7", '"8"', "Ａ", ""],
        "boolean": ["True", "True", "1", "False", "0", "true", ""],
        "double": ["1.5", "-0.25", "3", "1e-05", "nan", "1.5d", " 2", ""],
        **dict.fromkeys(["integer", "long"], ["4", "-04", "2.0", "+1", ""]),
    }
    rows = []
    for step in range(260):
        list_name = rng.choice([*LISTS, "list_banned_cars"])
        fields = list(LISTS[list_name]) + rng.choice(
            [[], [], [], [LISTS[list_name][0]]]
        )
        fields = rng.sample(fields, len(fields) - rng.choice([0] * 7 + [1]))
        lines = [",".join(field.name for field in fields)]
        for _ in range(rng.randrange(16)):
            values = [
                rng.choice(values_by_type[field.dataType.typeName()])
                for field in fields
            ]
            lines.append(
                rng.choice(
                    [",".join(values)] * 9
                    + ["", ",".join(values[1:]), ",".join(values) + ","]
                )
            )
        csv_text = rng.choice(["\n", "\r\n"]).join(lines) + rng.choice(["", "\n", "\r"])
        rows.append(
            {
                "site_id": rng.randrange(6),
                "polled_at": micros_to_datetime(at(step)),
                "list_name": list_name,
                "stamp_us": rng.choice([None, at(step - 2.5), at(step - 3.5)]),
                "csv_text": rng.choice([csv_text] * 12 + [None, "", "\n" + csv_text]),
            }
        )
    return _assign_seq_and_shuffle(rng, rows, copies=False)
