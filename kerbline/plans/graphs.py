"""Graph algorithms implemented as iterative joins. Edges have the columns ``src`` and ``dst``.

Each algorithm runs until convergence, with no iteration limit, and stores its state in the shared
checkpoint directory. Joins are null-safe so that adaptive execution can split the edges of a high-degree node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.plans.joins import join_null_safe, join_dimension
from kerbline.plans.staging import materialize, materialize_and_observe, release

# Number of hops planned as one job before the state is checkpointed and tested for convergence.
_HOPS_PER_JOB = 6
# The first component iterations order by node ID, which resolves a star centred on its minimum node in one pass.
_ORDERED_SWEEPS = 2


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    )


def compute_component_labels(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (the minimum node ID), ignoring edge direction, materialized.

    Each iteration relabels every node as its lowest-hashing neighbour, itself included, and drops the resulting
    self-loops. The graph contracts by a constant factor regardless of shape, so even a chain takes logarithmically
    many iterations (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    label_maps: list[DataFrame] = []
    active_edges = materialize(_symmetrize_edges(edges))
    checkpoints = [active_edges]
    while True:
        iteration = len(label_maps)
        if iteration < _ORDERED_SWEEPS:
            label = F.min(F.least("src", "dst"))
        else:
            hashed_endpoints = [
                F.expr(
                    f"struct(xxhash64({iteration}, {endpoint}) AS hash, {endpoint} AS node)"
                )
                for endpoint in ("src", "dst")
            ]
            label = F.min(F.least(*hashed_endpoints)).node
        label_map = active_edges.groupBy(F.col("src").alias("node")).agg(
            label.alias("label")
        )
        label_maps.append(label_map)
        relabelled = active_edges
        for endpoint in ("src", "dst"):
            relabelled = join_null_safe(
                relabelled,
                label_map.toDF(endpoint, f"new_{endpoint}"),
                [endpoint],
                "inner",
            )
        relabelled = relabelled.selectExpr("new_src AS src", "new_dst AS dst")
        active_edges, metrics = materialize_and_observe(
            relabelled.filter("src <> dst").distinct(), n_links=F.count("*")
        )
        checkpoints.append(active_edges)
        if not metrics["n_links"]:
            break

    labels = label_maps[-1]
    for label_map in reversed(label_maps[:-1]):
        labels = join_null_safe(
            label_map, labels.toDF("label", "final"), ["label"], "left"
        ).select("node", F.coalesce("final", "label").alias("label"))
    if len(label_maps) > _ORDERED_SWEEPS:
        checkpoints.append(materialize(labels))
        min_nodes = checkpoints[-1].groupBy("label").agg(F.min("node").alias("least"))
        labels = join_null_safe(checkpoints[-1], min_nodes, ["label"], "inner").select(
            "node", "least"
        )
    components = materialize(labels.toDF("node", "component"))
    release(*checkpoints)
    return components


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the output of ``compute_component_labels`` with each component's size as ``n_nodes``."""
    labels = compute_component_labels(edges)
    sizes = labels.groupBy("component").agg(F.count("*").alias("n_nodes"))
    return join_dimension(labels, sizes, ["component"]).select(
        "node", "component", "n_nodes"
    )


def _with_self_loops(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add self-loops, flagged ``stays``, to carry node state forward so a hop is one join and one aggregation."""
    self_loops = nodes.selectExpr(
        "node AS src", "node AS dst", "true AS stays"
    ).distinct()
    return materialize(
        edges.withColumn("stays", F.lit(False)).unionByName(
            self_loops, allowMissingColumns=True
        )
    )


def page_rank(edges: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Return each ``node`` with its PageRank ``score``, within a relative error of ``tolerance``.

    An edge's ``share`` is its transition probability from ``src``. With probability ``1 - damping``, and always at
    a dangling node, the walk teleports to a random node.

    The scores are proportional to the solution of ``visits = 1 + damping * inflow(visits)``. Each job also tracks
    ``echo``, the residual contribution of its starting visits. If a job's largest relative change is ``delta`` and
    its largest relative residual is ``decay``, all later jobs together change a node by at most
    ``delta * (decay + decay ** 2 + ...)``. That bounds the error, which normalizing the sum to 1 can double.
    """
    transitions = _with_self_loops(
        edges.select("src", "dst", "share"),
        edges.selectExpr("explode(array(src, dst)) AS node"),
    )
    hop_aggs = [
        (1 + damping * F.coalesce(F.expr("sum(share * visits)"), F.lit(0.0))).alias(
            "visits"
        ),
        (damping * F.coalesce(F.expr("sum(share * echo)"), F.lit(0.0))).alias("echo"),
        F.expr("max(start) FILTER (WHERE stays) AS start"),
    ]
    state = transitions.filter("stays").select(
        F.col("dst").alias("node"), F.lit(1 / (1 - damping)).alias("visits")
    )
    checkpoints: list[DataFrame] = []
    while True:
        state = state.selectExpr("node", "visits", "visits AS echo", "visits AS start")
        for _ in range(_HOPS_PER_JOB):
            state = (
                state.join(transitions, F.expr("node <=> src"))
                .groupBy(F.expr("dst AS node"))
                .agg(*hop_aggs)
            )
        state, metrics = materialize_and_observe(
            state,
            moved=F.expr("max(abs(visits / start - 1))"),
            kept=F.expr("max(echo / start)"),
        )
        release(*checkpoints)
        checkpoints = [state]
        delta = metrics["moved"] or 0
        decay = metrics["kept"] or 0
        if max(delta, decay) < 1 and delta * decay / (1 - decay) / (
            1 - delta
        ) <= tolerance / (2 + tolerance):
            release(transitions)
            return state.select(
                "node",
                (F.col("visits") / state.agg(F.sum("visits")).scalar()).alias("score"),
            )


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``node``, ``distance`` and ``previous`` for every node reachable from ``sources``.

    Edges have a positive ``cost``; sources have ``node`` and an initial ``distance``. Each hop relaxes only the edges
    of nodes whose distance just improved, and the search ends when no distance improves.
    """
    transitions = _with_self_loops(
        edges.select("src", "dst", "cost"),
        sources.select("node").union(edges.select("dst")),
    )
    # On equal distance the existing path sorts first, so ties do not count as improvements.
    best_path = F.expr("""min(struct(
            IF(stays, distance, distance + cost) AS distance,
            NOT stays AS improved,
            IF(stays, previous, src) AS previous
        )) AS best""")
    state = sources.selectExpr(
        "node", "distance", "true AS improved", "NULL AS previous"
    )
    checkpoints: list[DataFrame] = []
    while True:
        for _ in range(_HOPS_PER_JOB):
            candidates = state.join(
                transitions, F.expr("node <=> src AND (stays OR improved)")
            )
            state = (
                candidates.groupBy("dst")
                .agg(best_path)
                .selectExpr("dst AS node", "best.*")
            )
        state, metrics = materialize_and_observe(
            state, n_improved=F.count_if("improved")
        )
        release(*checkpoints)
        checkpoints = [state]
        if not metrics["n_improved"]:
            release(transitions)
            return state.drop("improved")
