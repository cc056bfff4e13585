"""Flat proximity graph over one shard of unit vectors (Subramanya et al., "DiskANN", 2019).

A shard has a few hundred vectors, so its graph is a boolean adjacency matrix and search is vectorized across queries.
"""

from __future__ import annotations

import numpy as np

# Prune a candidate if a selected neighbour is closer to it by this factor. The first pass is strict, the second relaxed.
_ALPHAS = (1.0, 1.2)
_CANDIDATES_PER_EDGE = 3
_RANDOM_CYCLES = 3
_MAX_BATCH_ELEMENTS = 1 << 18


def pair_dot_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the dot product of ``left[row]`` and ``right[column]`` for each index pair."""
    dots = np.empty(len(rows), left.dtype)
    step = _MAX_BATCH_ELEMENTS // left.shape[1] + 1
    for i in range(0, len(rows), step):
        dots[i : i + step] = np.einsum(
            "ij,ij->i", left[rows[i : i + step]], right[columns[i : i + step]]
        )
    return dots


def search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
    threshold: float | None = None,
) -> np.ndarray:
    """Run a beam search and return each query's cosine similarity to visited points, with -inf for unvisited ones.

    Each search starts at the medoid, and also at the query itself if ``queries`` is ``points``. It expands the best
    unexpanded point until ``beam_width`` better points are known. If ``threshold`` is set, it then expands every point
    with at least that similarity, regardless of the beam width, until no more are found.
    """
    scores = np.full((len(queries), len(points)), -np.inf, np.float32)
    unexpanded = scores.copy()
    unvisited = np.ones(scores.shape, bool)

    def visit(query_indices: np.ndarray, targets: np.ndarray) -> None:
        rows, columns = np.divmod(
            np.flatnonzero(targets & unvisited[query_indices]), len(points)
        )
        rows = query_indices[rows]
        scores[rows, columns] = unexpanded[rows, columns] = pair_dot_products(
            queries, points, rows, columns
        )
        unvisited[rows, columns] = False

    entry_points = (
        np.eye(len(points), dtype=bool)
        if queries is points
        else np.zeros(scores.shape, bool)
    )
    entry_points[:, np.argmax(points @ points.mean(axis=0))] = True
    active = np.arange(len(queries))
    visit(active, entry_points)
    while len(active):
        best = unexpanded[active].argmax(axis=1)
        score = unexpanded[active, best]
        in_beam = (score > -np.inf) & (
            (scores[active] > score[:, None]).sum(axis=1, dtype=np.uint16) < beam_width
        )
        active, best = active[in_beam], best[in_beam]
        unexpanded[active, best] = -np.inf
        visit(active, graph[best])
    while threshold is not None and len(
        active := np.flatnonzero(unexpanded.max(axis=1) >= threshold)
    ):
        frontier = unexpanded[active] >= threshold
        unexpanded[active] = -np.inf
        visit(active, frontier.astype(np.float32) @ graph.astype(np.float32) > 0)
    return scores


def robust_prune(
    points: np.ndarray, scores: np.ndarray, degree: int, alpha: float
) -> np.ndarray:
    """Select up to ``degree`` top-scoring neighbours per point, skipping those occluded by a closer selected one."""
    graph = np.zeros(scores.shape, bool)
    candidates = np.argsort(-scores, axis=1)[:, : _CANDIDATES_PER_EDGE * degree]
    n_blocks = candidates.size * points.shape[1] // (16 * _MAX_BATCH_ELEMENTS) + 1
    for rows in np.array_split(np.arange(len(points)), n_blocks):
        vectors = points[candidates[rows]]
        # For unit vectors, cosine distance is half the squared Euclidean distance.
        point_dist = 1 - scores[rows[:, None], candidates[rows]]
        pair_dist = 1 - vectors @ vectors.transpose(0, 2, 1)
        keep_mask = point_dist < np.inf
        for rank in range(keep_mask.shape[1] - 1):
            occluded = (
                alpha**2 * pair_dist[:, rank, rank + 1 :] <= point_dist[:, rank + 1 :]
            )
            keep_mask[:, rank + 1 :] &= ~(keep_mask[:, rank, None] & occluded)
        graph[rows[:, None], candidates[rows]] = keep_mask & (
            keep_mask.cumsum(axis=1) <= degree
        )
    return graph


def build_graph(points: np.ndarray, degree: int, beam_width: int) -> np.ndarray:
    """Refine a random graph in two passes: search for every point, prune the visited set, and add reverse edges.

    The initial random cycles are retained to keep the graph connected when all edges of a tight cluster are internal.
    """
    cycles = np.zeros((len(points), len(points)), bool)
    rng = np.random.default_rng(0)
    for _ in range(_RANDOM_CYCLES):
        order = rng.permutation(len(points))
        cycles[order, np.roll(order, 1)] = True
    graph = cycles | cycles.T
    for alpha in _ALPHAS:
        scores = search(points, graph, points, beam_width)
        np.fill_diagonal(scores, -np.inf)
        pruned = robust_prune(points, np.maximum(scores, scores.T), degree, alpha)
        graph = pruned | pruned.T | cycles
    return graph
