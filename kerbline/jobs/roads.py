"""Maintain the road table by upserting revisions of the road file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.plans.joins import upsert_rows
from kerbline.plans.staging import run_concurrently
from kerbline.schemas import ROAD
from kerbline.sources.changelog import ChangeLog
from kerbline.sources.road_file import (
    REJECTED_LINE,
    parse_road_lines,
    get_rejected_lines,
)


class RoadTable:
    """The road table stored under ``root``, with the rejected lines from the most recently loaded file."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.roads = ChangeLog(spark, f"{root}/roads", ROAD, ["road_name"])
        self.rejects = ChangeLog(spark, f"{root}/rejects", REJECTED_LINE, ["line_no"])

    def store(self, roads: DataFrame) -> None:
        """Upsert parsed roads by ``road_name``."""
        self.roads.upsert(self.roads.next_batch(), roads)

    def load(self, lines: DataFrame) -> DataFrame:
        """Upsert a road file without deleting any roads. Return every road with the ``action`` applied to it."""
        existing = self.read()
        incoming = parse_road_lines(lines)
        run_concurrently(
            self.spark,
            lambda: self.rejects.replace(
                self.rejects.next_batch(), get_rejected_lines(lines)
            ),
            lambda: self.store(incoming),
        )
        return upsert_rows(existing, incoming, ["road_name"], ROAD.names[1:])

    def read(self) -> DataFrame:
        return self.roads.read()
