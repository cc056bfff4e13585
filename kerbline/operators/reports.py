"""Build dashboard reports for the published lists from typed rows or polled CSV text."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.text import parse_csv_text
from kerbline.plans.ranking import get_latest_per_key
from kerbline.plans.series import SeriesSpec, with_lag_columns, with_quantile_slices
from kerbline.schemas import BOOLEAN, CELL, DOUBLE, LISTS, LONG, STRING, schema

PREVIEW_ROWS = 5


@dataclass(frozen=True)
class Report:
    """Display settings for a dashboard list: its columns, an optional flag to filter on, and whether it is previewed.

    Rows are sorted by ``ranked_by`` descending, if set, and then by ``order`` ascending.
    """

    columns: Sequence[str]
    order: Sequence[str] = ("car_plate",)
    ranked_by: str | None = None
    flag: str | None = None
    previewed: bool = False

    def sort_keys(self) -> list[Column | str]:
        return (
            [F.desc(self.ranked_by), *self.order]
            if self.ranked_by
            else list(self.order)
        )


REPORTS = {
    "list_over_speed": Report(["car_plate", "speed", "collision_risk"], previewed=True),
    "list_collisions_risk": Report(
        ["car_plate", "speed"],
        [*CELL, "car_plate"],
        flag="collision_risk",
        previewed=True,
    ),
    "top_100": Report(["car_plate", "n_roads"], ranked_by="n_roads"),
    "list_banned_cars": Report(["car_plate"]),
    "list_roads": Report(
        ["road_name", "mean_speed", "avg_traversal_time", "n_accidents"],
        ["road_name"],
        previewed=True,
    ),
    "list_dangerous_cars": Report(["car_plate"], flag="dangerous_driving"),
}

_VEHICLE_REPORTS = {
    name: report for name, report in REPORTS.items() if "car_plate" in report.columns
}
_VEHICLE_LIST_SCHEMA = schema(
    car_plate=STRING, speed=DOUBLE, collision_risk=BOOLEAN, n_roads=LONG
)
_BAN_POLL_SERIES = SeriesSpec(keys=("site_id",), order=("seq",), slice="seq_slice")


def filter_flagged_rows(df: DataFrame, list_name: str) -> DataFrame:
    """Filter rows on the flag column of ``list_name``, or return all rows if the list has no flag."""
    flag = REPORTS[list_name].flag
    return df.filter(flag) if flag else df


def build_report(df: DataFrame, list_name: str, whole: bool = False) -> DataFrame:
    """Filter, sort and project ``list_name`` for the dashboard. ``whole`` disables the preview row limit."""
    report = REPORTS[list_name]
    sorted_df = filter_flagged_rows(df, list_name).orderBy(*report.sort_keys())
    return (
        sorted_df.limit(PREVIEW_ROWS) if report.previewed and not whole else sorted_df
    ).select(*report.columns)


def build_list_digest(
    lists: Mapping[str, DataFrame], value_cols: Mapping[str, str]
) -> DataFrame:
    """Union timestamped lists into a table of ``result_name``, ``item`` (plate or road), ``figure`` and ``stamp_us``."""
    list_dfs = [
        df.select(
            F.lit(name),
            REPORTS[name].columns[0],
            F.col(value_cols[name]).cast("double"),
            "stamp_us",
        )
        for name, df in lists.items()
    ]
    return reduce(DataFrame.union, list_dfs).toDF(
        "result_name", "item", "figure", "stamp_us"
    )


def parse_latest_vehicle_lists(polls: DataFrame) -> DataFrame:
    """Parse each site's latest vehicle lists into the rows and columns the dashboard shows, numbered in CSV order."""

    def report_matches(predicate: Callable[[Report], bool]) -> Column:
        return F.col("list_name").isin(
            [name for name, report in _VEHICLE_REPORTS.items() if predicate(report)]
        )

    def passes_flag_filter(line: Column) -> Column:
        flags = [
            F.when(F.col("list_name") == name, line[report.flag])
            for name, report in REPORTS.items()
            if report.flag
        ]
        return report_matches(lambda report: not report.flag) | F.coalesce(*flags)

    def null_if_hidden(column: str) -> Column:
        return F.when(
            report_matches(lambda report: column in report.columns),
            F.col("line")[column],
        ).alias(column)

    latest = get_latest_per_key(
        polls.filter(F.col("list_name").isin(*_VEHICLE_REPORTS)),
        ["site_id", "list_name"],
        "seq",
    )
    lines = parse_csv_text(
        "csv_text", schema(_VEHICLE_LIST_SCHEMA, dangerous_driving=BOOLEAN)
    )
    return (
        _explode_numbered_lines(latest, F.filter(lines, passes_flag_filter))
        .filter(
            (F.col("row_no") <= PREVIEW_ROWS)
            | report_matches(lambda report: not report.previewed)
        )
        .select(
            "site_id",
            "list_name",
            "row_no",
            *map(null_if_hidden, _VEHICLE_LIST_SCHEMA.names),
            "stamp_us",
        )
    )


def parse_road_lists(polls: DataFrame) -> DataFrame:
    """Parse every polled road list into typed rows with an ``in_preview`` flag."""
    lines = _explode_numbered_lines(
        polls.filter("list_name = 'list_roads'"),
        parse_csv_text("csv_text", LISTS["list_roads"]),
    )
    in_preview = (F.col("row_no") <= PREVIEW_ROWS).alias("in_preview")
    return lines.select("seq", "row_no", "site_id", "stamp_us", "line.*", in_preview)


def _explode_numbered_lines(polls: DataFrame, lines: Column) -> DataFrame:
    exploded = polls.select("*", F.posexplode(lines).alias("position", "line"))
    return exploded.withColumn("row_no", F.col("position") + 1)


def ban_list_changes(polls: DataFrame) -> DataFrame:
    """Return the plates 'banned' and 'released' between each site's consecutive ban lists, skipping null CSV text."""
    ban_polls = polls.filter("list_name = 'list_banned_cars' AND csv_text IS NOT NULL")
    plates = F.array_compact(
        parse_csv_text("csv_text", schema(car_plate=STRING))["car_plate"]
    )
    ban_lists = with_quantile_slices(ban_polls, "seq", _BAN_POLL_SERIES.slice).select(
        "site_id", "seq", _BAN_POLL_SERIES.slice, "stamp_us", plates.alias("plates")
    )
    prev_plates = F.coalesce("prev_plates", F.array())
    changes = F.create_map(
        F.lit("banned"),
        F.array_except("plates", prev_plates),
        F.lit("released"),
        F.array_except(prev_plates, "plates"),
    )
    return (
        with_lag_columns(ban_lists, _BAN_POLL_SERIES, plates=1)
        .select(
            "site_id", "seq", "stamp_us", F.explode(changes).alias("change", "changed")
        )
        .select(
            "site_id",
            "seq",
            F.explode("changed").alias("car_plate"),
            "change",
            "stamp_us",
        )
    )
