"""Graph analysis of the road network. ``transfers`` has one row per vehicle move from ``from_road`` to ``to_road``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.plans.graphs import connected_components, page_rank, shortest_paths
from kerbline.plans.staging import materialize


def _links(transfers: DataFrame) -> DataFrame:
    return transfers.groupBy(
        F.col("from_road").alias("src"), F.col("to_road").alias("dst")
    ).agg(F.count("*").alias("n_transfers"))


def compute_road_rank(
    transfers: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute each linked road's PageRank ``score``, weighting edges by the observed traffic flows."""
    total_outgoing = F.sum("n_transfers").over(Window.partitionBy("src"))
    weighted_edges = _links(transfers).withColumn(
        "share", F.col("n_transfers") / total_outgoing
    )
    return page_rank(materialize(weighted_edges), damping, tolerance).toDF(
        "road_name", "score"
    )


def find_road_networks(transfers: DataFrame, roads: DataFrame) -> DataFrame:
    """Return each listed or linked road's connected component (``network``, its minimum road name) and its size."""
    components = connected_components(_links(transfers)).withColumnRenamed(
        "node", "road_name"
    )
    return components.join(roads.select("road_name"), "road_name", "full").select(
        "road_name",
        F.coalesce("component", "road_name").alias("network"),
        F.coalesce("n_nodes", F.lit(1)).alias("n_roads"),
    )


def fastest_routes(
    transfers: DataFrame, roads: DataFrame, source: str | None = None
) -> DataFrame:
    """Find the minimum ``travel_s`` at the speed limit from ``source`` to each reachable road, including both ends.

    Routes follow observed transfers between roads in the road table. ``source`` defaults to the road with the
    most such outgoing transfers.
    """
    road_costs = roads.filter("length > 0 AND speed_limit > 0").selectExpr(
        "road_name", "length / speed_limit AS cost"
    )
    edges = materialize(
        _links(transfers)
        .join(road_costs.selectExpr("road_name AS src"), "src")
        .join(road_costs.withColumnRenamed("road_name", "dst"), "dst")
    )
    if source is None:
        outflows = edges.groupBy(F.col("src").alias("road_name")).agg(
            F.sum("n_transfers").alias("n_leaving")
        )
        start = road_costs.join(
            outflows.orderBy(F.desc("n_leaving"), "road_name").limit(1),
            "road_name",
            "left_semi",
        )
    else:
        start = road_costs.filter(F.col("road_name") == source)
    routes = shortest_paths(edges, materialize(start.toDF("node", "distance")))
    return routes.toDF("road_name", "travel_s", "previous_road")
