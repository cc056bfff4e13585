"""Near-duplicate detection for embeddings, using range search over a proximity graph.

Each vector is assigned to the shards of its nearest clusters. Each shard builds a graph with robust pruning, and a
vector's adjacency lists are merged across its shards. Each vector is then queried against its shards, and candidate
links are verified in double precision. Finally, recall is measured against brute force, and the search is retried with
more overlap and a wider beam if it is below the target.

Identical vectors are deduplicated first. A shard skewed by many near duplicates is salted into parts, each with its own
graph that the other parts also query. Vectors within half the threshold angle of a dense cluster's centroid form a
clique: by the triangle inequality they are all linked, so their links are counted directly and they are compared only
with vectors outside the clique. Links are aggregated locally; the full edge list is never materialised.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.arrays import (
    expand_lengths,
    label_components,
    hash_rows,
    lengths_to_offsets,
)
from kerbline.llm.proximity_graph import build_graph, pair_dot_products, search
from kerbline.llm.tables import broadcast_model, get_shuffle_partitions, stage
from kerbline.plans.graphs import compute_component_labels
from kerbline.plans.joins import join_null_safe
from kerbline.plans.staging import release

_BITS_PER_CODEBOOK = 8
_KMEANS_ITERATIONS = 8
_BATCH_ROWS = 2048
# The search also expands points within this multiple of the squared distance threshold.
_SEARCH_RADIUS_FACTOR = 1.5
_ATTEMPTS = 4
# Cosine margin for clique membership, so that rounding errors cannot admit a pair below the threshold.
_EPSILON = 1e-9


@dataclass(frozen=True)
class GraphIndexConfig:
    """Settings for the sharded graph index and its recall audit.

    Each vector is assigned to ``overlap`` shards of about ``shard_size`` vectors, selects ``degree`` edges and is
    queried with beam width ``beam``. Clusters are fitted on at most ``sample_size`` vectors. The target ``recall`` is
    checked on a ``probe_share`` fraction of all vectors, or on about ``n_probes`` vectors if that is larger.
    """

    shard_size: int = 512
    overlap: int = 3
    degree: int = 12
    beam: int = 24
    sample_size: int = 20_000
    n_probes: int = 1000
    recall: float = 0.97
    probe_share: float = 0.01

    def parts_for(self, n_vectors: Column) -> Column:
        """Return the number of parts, one graph each, needed for ``n_vectors`` vectors of a shard."""
        return F.ceil(n_vectors / (1.5 * self.shard_size))


def _normalize_rows(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _group_batches(
    batches: Iterator[pa.RecordBatch], *key_columns: str
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Group each batch by ``key_columns`` and yield ``(key, rows)`` in chunks of at most ``_BATCH_ROWS`` rows."""
    for batch in batches:
        keys = np.column_stack([batch[name].to_numpy() for name in key_columns])
        for key in np.unique(keys, axis=0):
            rows = batch.filter((keys == key).all(axis=1))
            for start in range(0, len(rows), _BATCH_ROWS):
                yield tuple(key.tolist()), rows.slice(start, _BATCH_ROWS)


def _search_threshold(threshold: float) -> float:
    """Return the minimum cosine similarity at which the range search expands a point."""
    return 1 - _SEARCH_RADIUS_FACTOR * (1 - threshold) - 1e-5


def fit_codebooks(sample: np.ndarray, bits: int, threshold: float) -> list[np.ndarray]:
    """Fit residual k-means codebooks. Each of up to ``2 ** bits`` centroids is the sum of one row per codebook.

    Seeds exclude near duplicates. Otherwise a dense cluster would get many centroids and be split across their shards.
    """
    candidates = sample[:_BATCH_ROWS]
    seeds = np.flatnonzero(
        ~np.tril(candidates @ candidates.T >= _search_threshold(threshold), -1).any(
            axis=1
        )
    )
    codebooks = []
    n_codebooks = math.ceil(bits / _BITS_PER_CODEBOOK)
    for level in range(n_codebooks):
        centroids = sample[seeds[: 1 << (bits + level) // n_codebooks]]
        for _ in range(_KMEANS_ITERATIONS):
            nearest = ((centroids**2).sum(axis=1) - 2 * sample @ centroids.T).argmin(
                axis=1
            )
            for cluster_id in np.unique(nearest):
                centroids[cluster_id] = sample[nearest == cluster_id].mean(axis=0)
        codebooks.append(centroids)
        sample = sample - centroids[nearest]
    return codebooks


def nearest_clusters(
    vectors: np.ndarray, codebooks: list[np.ndarray], overlap: int
) -> np.ndarray:
    """Return the ids of up to ``overlap`` nearby clusters per vector, using beam search over the codebooks."""
    residuals = vectors[:, None, :]
    cluster_ids = np.zeros((len(vectors), 1), np.int64)
    row_idx = np.arange(len(vectors))[:, None]
    for centroids in codebooks:
        distances = (
            (residuals**2).sum(axis=2, keepdims=True)
            - 2 * residuals @ centroids.T
            + (centroids**2).sum(axis=1)
        )
        beam_idx, codes = np.divmod(
            np.argsort(distances.reshape(len(vectors), -1), axis=1)[:, :overlap],
            len(centroids),
        )
        residuals = residuals[row_idx, beam_idx] - centroids[codes]
        cluster_ids = cluster_ids[row_idx, beam_idx] * len(centroids) + codes
    return cluster_ids


def _assign_shards(
    vectors: DataFrame, codebooks: dict, index: GraphIndexConfig
) -> DataFrame:
    """Assign each vector to the ``shards`` of its nearest clusters."""
    broadcast_codebooks = broadcast_model(vectors, codebooks)

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, rows in _group_batches(batches, "dimensions", "bits"):
            clusters = nearest_clusters(
                _normalize_rows(rows["embedding"]),
                broadcast_codebooks.value[key],
                index.overlap,
            )
            shards = hash_rows(
                np.repeat(rows["space"].to_numpy(), clusters.shape[1]), clusters.ravel()
            ).view(np.int64)
            shard_lists = pa.ListArray.from_arrays(
                np.arange(len(rows) + 1, dtype=np.int32) * clusters.shape[1], shards
            )
            yield rows.select(["vec_id", "copies", "embedding"]).append_column(
                "shards", shard_lists
            )

    schema = f"vec_id long, copies long, embedding {dict(vectors.dtypes)['embedding']}, shards array<long>"
    return vectors.mapInArrow(assign_batches, schema)


def _find_cliques(
    assigned: DataFrame, threshold: float, index: GraphIndexConfig
) -> DataFrame:
    """Stage the vectors near an oversized shard's centroid, with their ``clique`` (minimum id) and ``n_links`` in it.

    The centroid is estimated from a sample about the size of one part. A vector close to several centroids is assigned
    to the largest shard.
    """

    def estimate_centroid(sample: pa.Table) -> pa.Table:
        points = _normalize_rows(sample.sort_by("vec_id")["embedding"])
        is_similar = (points @ points.T >= threshold) | np.eye(len(points), dtype=bool)
        centroid = points[is_similar[is_similar.sum(axis=1).argmax()]].mean(axis=0)
        return pa.table({"shard": sample["shard"].slice(0, 1), "centre": [centroid]})

    def filter_near_centroid(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, rows in _group_batches(batches, "dimensions"):
            cosines = np.einsum(
                "ij,ij->i",
                _normalize_rows(rows["embedding"]),
                _normalize_rows(rows["centre"]),
            )
            yield rows.select(["vec_id", "copies", "shard", "n_parts"]).filter(
                cosines >= half_angle_cosine
            )

    half_angle_cosine = math.sqrt((1 + threshold) / 2) + _EPSILON
    members = assigned.select(
        "vec_id", "copies", "embedding", F.explode("shards").alias("shard")
    )
    shard_sizes = members.groupBy("shard").agg(
        index.parts_for(F.count("*")).alias("n_parts")
    )
    oversized = join_null_safe(
        members, shard_sizes.filter("n_parts > 1"), ["shard"], "inner"
    )
    sampled = oversized.filter("pmod(xxhash64(shard, vec_id), n_parts) = 0")
    centroids = stage(
        sampled.groupBy("shard").applyInArrow(
            estimate_centroid, "shard long, centre array<double>"
        )
    )
    with_centroids = join_null_safe(
        oversized, centroids, ["shard"], "inner"
    ).withColumn("dimensions", F.size("embedding"))
    clique_members = stage(
        with_centroids.mapInArrow(
            filter_near_centroid, "vec_id long, copies long, shard long, n_parts long"
        )
        .groupBy("vec_id", "copies")
        .agg(F.max(F.struct("n_parts", "shard"))["shard"].alias("shard"))
    )
    totals = clique_members.groupBy("shard").agg(
        F.min("vec_id").alias("clique"), F.sum("copies").alias("total")
    )
    with_totals = join_null_safe(clique_members, totals, ["shard"], "inner")
    cliques = stage(
        with_totals.selectExpr("vec_id", "clique", "total - copies AS n_links")
    )
    release(centroids, clique_members)
    return cliques


def _build_shard_members(
    assigned: DataFrame, cliques: DataFrame, index: GraphIndexConfig
) -> DataFrame:
    """Return one row per vector and ``shard``, with its ``clique``, ``part`` and lower shard ids (``earlier``).

    The largest clique of an oversized shard occupies the last parts, which need not be compared with each other: each
    member is compared with the first ``n_partners`` parts. A vector outside any clique forms a singleton clique.
    """
    labelled = assigned.join(cliques.drop("n_links"), "vec_id", "left")
    members = labelled.withColumn("clique", F.coalesce("clique", "vec_id")).withColumn(
        "shard", F.explode("shards")
    )
    largest = F.max(F.struct("count", "clique"))
    main_clique = F.when(
        (index.parts_for(F.sum("count")) > 1)
        & (largest["count"] > index.shard_size // 2),
        largest,
    )
    main_clique_size = F.coalesce(main_clique["count"], F.lit(0))
    layouts = (
        members.groupBy("shard", "clique")
        .count()
        .groupBy("shard")
        .agg(
            main_clique["clique"].alias("main"),
            index.parts_for(main_clique_size).alias("main_parts"),
            index.parts_for(F.sum("count") - main_clique_size).alias("stray_parts"),
        )
    )
    salt = "xxhash64(shard, vec_id)"
    return join_null_safe(
        members, layouts.filter("stray_parts > 0"), ["shard"], "inner"
    ).selectExpr(
        "vec_id",
        "copies",
        "embedding",
        "clique",
        "shard",
        f"IF(clique = main, stray_parts + pmod({salt}, main_parts), pmod({salt}, stray_parts)) AS part",
        "IF(clique = main, stray_parts, stray_parts + main_parts) AS n_partners",
        "filter(shards, s -> s < shard) AS earlier",
    )


def _build_adjacency_lists(members: DataFrame, index: GraphIndexConfig) -> DataFrame:
    """Return each vector's ``neighbours`` across its shards. The union is small: at most ``overlap`` lists each."""

    def build_part_graph(part: pa.Table) -> pa.Table:
        part = part.sort_by("vec_id")
        graph = build_graph(
            _normalize_rows(part["embedding"]).astype(np.float32),
            index.degree,
            index.beam,
        )
        targets = part["vec_id"].to_numpy()[np.nonzero(graph)[1]]
        neighbours = pa.ListArray.from_arrays(
            lengths_to_offsets(graph.sum(axis=1)).astype(np.int32), targets
        )
        return pa.table({"vec_id": part["vec_id"], "neighbours": neighbours})

    parts = members.select("shard", "part", "vec_id", "embedding").repartition(
        get_shuffle_partitions(members), "shard", "part"
    )
    adjacency = parts.groupBy("shard", "part").applyInArrow(
        build_part_graph, "vec_id long, neighbours array<long>"
    )
    return adjacency.groupBy("vec_id").agg(
        F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours")
    )


def _incidence_matrix(
    lists: pa.ChunkedArray, values: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Return a boolean matrix whose entry ``[i, j]`` is true if ``lists[i]`` contains ``values[j]``."""
    rows, _ = expand_lengths(pc.list_value_length(lists).to_numpy())
    matrix = np.zeros((len(lists), len(values) + 1), bool)
    matrix[
        rows, pc.index_in(pc.list_flatten(lists), values).fill_null(-1).to_numpy()
    ] = True
    return matrix[:, :-1].copy()


def _links(members: DataFrame, threshold: float, index: GraphIndexConfig) -> DataFrame:
    """Return partial counts of each vector's ``n_links`` outside its clique, with the local component's ``least`` id."""

    def search_candidates(query_rows: pa.Table, part: pa.Table) -> np.ndarray:
        points = _normalize_rows(part["embedding"]).astype(np.float32)
        queries = (
            points
            if query_rows is part
            else _normalize_rows(query_rows["embedding"]).astype(np.float32)
        )
        cutoff = _search_threshold(threshold)
        return (
            search(
                points,
                _incidence_matrix(part["neighbours"], part["vec_id"]),
                queries,
                index.beam,
                cutoff,
            )
            >= cutoff
        )

    def count_tile_links(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("vec_id")
        low, high = (
            np.flatnonzero(tile["part"].to_numpy() == tile[side][0].as_py())
            for side in ("low", "high")
        )
        # Count each pair once: in its clique if both vectors share one, otherwise in their first common shard.
        clique = tile["clique"].to_numpy()
        earlier = _incidence_matrix(
            tile["earlier"], pc.list_flatten(tile["earlier"]).unique()
        ).astype(np.float32)
        eligible = (clique[low, None] != clique[high]) & (
            earlier[low] @ earlier[high].T == 0
        )
        if not eligible.any():
            candidates = eligible
        elif np.array_equal(low, high):
            candidates = search_candidates(tile, tile)
            candidates = np.triu(candidates | candidates.T, 1)
        else:
            candidates = (
                search_candidates(tile.take(low), tile.take(high))
                | search_candidates(tile.take(high), tile.take(low)).T
            )
        rows, columns = np.nonzero(candidates & eligible)
        unit_vectors = _normalize_rows(tile["embedding"])
        verified = (
            pair_dot_products(unit_vectors, unit_vectors, low[rows], high[columns])
            >= threshold
        )
        left = low[rows[verified]]
        right = high[columns[verified]]
        ids = tile["vec_id"].to_numpy()
        copies = tile["copies"].to_numpy()
        n_links = np.bincount(
            np.r_[left, right], copies[np.r_[right, left]], len(ids)
        ).astype(np.int64)
        link_counts = pa.table(
            {
                "vec_id": ids,
                "n_links": n_links,
                "least": ids[label_components(len(ids), left, right)],
            }
        )
        return link_counts.filter(n_links > 0)

    tiles = (
        members.join(_build_adjacency_lists(members, index), "vec_id")
        .withColumn("other", F.expr("explode(sequence(0, n_partners - 1))"))
        .withColumns(
            {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
        )
        .repartition(get_shuffle_partitions(members), "shard", "low", "high")
    )
    return tiles.groupBy("shard", "low", "high").applyInArrow(
        count_tile_links, "vec_id long, n_links long, least long"
    )


def _find_links(
    vectors: DataFrame, codebooks: dict, threshold: float, index: GraphIndexConfig
) -> DataFrame:
    """Stage the union of the link counts from graph search and from cliques, the latter flagged ``in_clique``."""
    assigned = stage(_assign_shards(vectors, codebooks, index))
    cliques = _find_cliques(assigned, threshold, index)
    members = stage(_build_shard_members(assigned, cliques, index))
    release(assigned)
    clique_links = cliques.selectExpr(
        "vec_id", "n_links", "clique AS least", "true AS in_clique"
    )
    links = stage(
        _links(members, threshold, index)
        .withColumn("in_clique", F.lit(False))
        .unionByName(clique_links)
    )
    release(members, cliques)
    return links


def _true_links(vectors: DataFrame, probes: pa.Table, threshold: float) -> DataFrame:
    """Count each probe's links to other distinct vectors (``n_true``) by brute force, omitting probes with none."""
    broadcast_probes = broadcast_model(vectors, probes)

    def count_probe_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (dimensions,), rows in _group_batches(batches, "dimensions"):
            in_space = pc.is_in(broadcast_probes.value["space"], rows["space"].unique())
            matching_probes = broadcast_probes.value.filter(
                pc.and_(
                    in_space, pc.equal(broadcast_probes.value["dimensions"], dimensions)
                )
            )
            for probe_batch in matching_probes.combine_chunks().to_batches(_BATCH_ROWS):
                ids = probe_batch["vec_id"].to_numpy()
                linked = (
                    _normalize_rows(probe_batch["embedding"])
                    @ _normalize_rows(rows["embedding"]).T
                    >= threshold
                )
                linked &= (
                    probe_batch["space"].to_numpy()[:, None] == rows["space"].to_numpy()
                )
                linked &= ids[:, None] != rows["vec_id"].to_numpy()
                yield pa.record_batch(
                    {"vec_id": ids, "n": linked @ rows["copies"].to_numpy()}
                )

    counts = vectors.mapInArrow(count_probe_links, "vec_id long, n long").filter(
        "n > 0"
    )
    return counts.groupBy("vec_id").agg(F.sum("n").alias("n_true"))


def _estimate_recall(links: DataFrame, ground_truth: DataFrame) -> float | None:
    """Return the lower of micro- and macro-averaged recall over the probes, or None if they have no links.

    Links within a clique need no search and are excluded. Probes in cliques are evaluated separately, so that a large
    clique's external links cannot mask links missed elsewhere.
    """
    found_counts = (
        links.join(ground_truth, "vec_id", "left_semi")
        .groupBy("vec_id")
        .agg(
            F.expr("sum(IF(in_clique, 0, n_links)) AS n"),
            F.expr("sum(IF(in_clique, n_links, 0)) AS n_counted"),
        )
    )
    audit = (
        ground_truth.join(found_counts, "vec_id", "left")
        .fillna(0)
        .withColumn("n_sought", F.expr("n_true - n_counted"))
    )
    probe_groups = audit.filter("n_sought > 0").groupBy(F.col("n_counted") > 0)
    recalls = probe_groups.agg(
        F.expr("least(sum(n) / sum(n_sought), avg(n / n_sought)) AS recall")
    )
    return recalls.agg(F.min("recall")).first()[0]


def _find_links_with_recall(
    vectors: DataFrame, threshold: float, index: GraphIndexConfig
) -> tuple[DataFrame, float | None]:
    """Return the links and their estimated recall, retrying with a wider search if recall is below the target.

    Probes are broadcast in blocks of at most about ``sample_size`` rows.
    """
    sample_key = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 52)) / (1 << 52)
    n_vectors = max(1, vectors.count())
    oversampled = vectors.filter(sample_key * n_vectors < 2 * index.sample_size)
    sample = oversampled.orderBy(sample_key).limit(index.sample_size).toArrow()
    codebooks = {}
    for dimensions, bits in vectors.select("dimensions", "bits").distinct().collect():
        embeddings = sample["embedding"].filter(
            pc.equal(sample["dimensions"], dimensions)
        )
        codebooks[dimensions, bits] = (
            fit_codebooks(_normalize_rows(embeddings), bits, threshold)
            if len(embeddings)
            else []
        )
    probe_fraction = min(1.0, max(index.probe_share, index.n_probes / n_vectors))
    bounds = np.linspace(
        0, probe_fraction, int(probe_fraction * n_vectors / index.sample_size) + 2
    ).tolist()
    blocks = (
        vectors.filter((sample_key >= low) & (sample_key < high)).toArrow()
        for low, high in pairwise(bounds)
    )
    ground_truth_dfs = [
        stage(_true_links(vectors, probes, threshold)) for probes in blocks
    ]
    for _ in range(_ATTEMPTS):
        links = _find_links(vectors, codebooks, threshold, index)
        recall = _estimate_recall(links, reduce(DataFrame.union, ground_truth_dfs))
        if recall is None or recall >= index.recall:
            release(*ground_truth_dfs)
            return links, recall
        release(links)
        index = replace(index, overlap=2 * index.overlap, beam=2 * index.beam)
    raise RuntimeError(
        f"recall is {recall:.3f} after {_ATTEMPTS} attempts; try larger shards or more overlap"
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    index: GraphIndexConfig = GraphIndexConfig(),
) -> DataFrame:
    """Link vectors with the same ``label`` and dimension whose cosine similarity is at least ``threshold``.

    Expects ``vec_id``, ``embedding`` and ``label``. For each input row, returns ``vec_id``, ``n_links``,
    ``component_id`` (the minimum id in its connected component), ``kept`` and ``audited_recall``, which is null if no
    probe has a link outside its clique. A row has no links if its label or vector is null, or if the vector is empty,
    all zeros or has a null or non-finite element. Rows with a null id are dropped; repeated rows count as duplicates.
    """
    rows = embeddings.filter("vec_id IS NOT NULL").select(
        F.col("vec_id").cast("long"), "embedding", "label"
    )
    valid_rows = rows.filter(
        "label IS NOT NULL AND exists(embedding, x -> x <> 0) AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    digest = F.struct(F.xxhash64("embedding"), F.hash("embedding"))
    keyed = valid_rows.withColumns(
        {"space": F.xxhash64("label", F.size("embedding")), "digest": digest}
    )
    exact_groups = keyed.groupBy("space", "digest").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    with_groups = stage(
        join_null_safe(keyed, exact_groups, ["space", "digest"], "inner").drop(
            "label", "digest"
        )
    )
    representatives = with_groups.filter("copies > 1 AND vec_id = first_id").distinct()
    distinct = (
        with_groups.filter("copies = 1")
        .union(representatives)
        .withColumn("dimensions", F.size("embedding"))
    )
    shards_needed = F.count("*") / index.shard_size
    bits = F.when(
        shards_needed > 1, F.ceil(F.log2(shards_needed * index.overlap))
    ).otherwise(0)
    vectors = stage(
        join_null_safe(
            distinct,
            distinct.groupBy("space").agg(bits.alias("bits")),
            ["space"],
            "inner",
        )
    )

    links, recall = _find_links_with_recall(vectors, threshold, index)
    release(vectors)
    components = compute_component_labels(
        links.selectExpr("vec_id AS src", "least AS dst")
    ).toDF("first_id", "component_id")
    totals = links.groupBy(F.col("vec_id").alias("first_id")).agg(
        F.sum("n_links").alias("n_others")
    )
    linked = join_null_safe(
        with_groups, totals.join(components, "first_id"), ["first_id"], "left"
    )
    dedup_results = linked.groupBy("vec_id").agg(
        F.expr("max(copies - 1 + coalesce(n_others, 0)) AS n_links"),
        F.expr("min(coalesce(component_id, first_id)) AS component_id"),
    )
    return (
        rows.join(dedup_results, "vec_id", "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
        .withColumn("audited_recall", F.lit(recall).cast("double"))
    )
