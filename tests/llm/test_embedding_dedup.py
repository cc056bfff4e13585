"""Test near-duplicate links between embeddings against a brute-force pairwise comparison."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kerbline.llm import embedding_dedup
from kerbline.llm.arrays import label_components
from kerbline.llm.embedding_dedup import (
    GraphIndexConfig,
    find_near_duplicate_vectors,
    fit_codebooks,
    nearest_clusters,
)
from kerbline.llm.proximity_graph import build_graph, robust_prune, search
from tests.support import values

EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def create_embeddings_df(spark, rows):
    table = pa.Table.from_pylist(
        [dict(zip(EMBEDDING_SCHEMA.names, row)) for row in rows], EMBEDDING_SCHEMA
    )
    return spark.createDataFrame(table).withColumns(
        dict.fromkeys(["shard", "copies", "kept", "space"], F.lit("mine"))
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_audit_improves_recall_without_false_positives(spark):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(700, 32))
    near_duplicates = base_vectors[:300] + rng.normal(0, 0.19, (300, 32))
    dense_cluster = base_vectors[0] + rng.normal(0, 0.11, (500, 32))
    vectors = np.vstack(
        [base_vectors, near_duplicates, dense_cluster, base_vectors[[5] * 40]]
    ).astype(np.float32)
    labels = (np.arange(len(vectors)) % 50 == 7).astype(int)
    adjacency = (
        l2_normalize(vectors.astype(float)) @ l2_normalize(vectors.astype(float)).T
        >= 0.98
    ) & (labels[:, None] == labels)
    embeddings_df = create_embeddings_df(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    )

    # Without shard overlap, too many near-duplicate pairs are split across shards.
    result = (
        find_near_duplicate_vectors(
            embeddings_df, index=GraphIndexConfig(shard_size=100, overlap=1)
        )
        .toPandas()
        .sort_values("vec_id")
    )
    expected_n_links = adjacency.sum(axis=1) - 1
    assert (
        result.n_links <= expected_n_links
    ).all() and result.n_links.sum() >= 0.97 * expected_n_links.sum()
    assert result.n_links.sum() % 2 == 0 and result.audited_recall.min() >= 0.97
    components = label_components(len(vectors), *np.nonzero(adjacency))
    assert (components[result.component_id] == components).all()
    assert (~result.kept).sum() >= 0.97 * (components != np.arange(len(vectors))).sum()


def test_dense_cluster_has_exact_link_counts_and_is_compared_only_with_outliers(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    base_vectors = rng.normal(size=(400, 32))
    centroid = l2_normalize(base_vectors[:1]) * math.sqrt(32)
    dense_cluster = centroid + rng.normal(0, 0.04, (3000, 32))
    outliers = centroid + rng.normal(0, 0.17, (30, 32))
    vectors = np.vstack(
        [base_vectors, outliers, dense_cluster, dense_cluster[:20]]
    ).astype(np.float32)
    adjacency = (
        l2_normalize(vectors.astype(float)) @ l2_normalize(vectors.astype(float)).T
        >= 0.98
    )
    partner_counts = []
    original_links = embedding_dedup._links

    def spy_links(members_df, *args):
        partner_counts.append(members_df.agg(F.sum("n_partners")).first()[0])
        return original_links(members_df, *args)

    monkeypatch.setattr(embedding_dedup, "_links", spy_links)
    embeddings_df = create_embeddings_df(
        spark, [(n, v, 0) for n, v in enumerate(vectors.tolist())]
    )
    index_config = GraphIndexConfig(shard_size=100)
    result = (
        find_near_duplicate_vectors(embeddings_df, index=index_config)
        .toPandas()
        .sort_values("vec_id")
    )
    assert result.n_links.tolist() == (adjacency.sum(axis=1) - 1).tolist()
    assert (
        result.component_id.tolist()
        == label_components(len(vectors), *np.nonzero(adjacency)).tolist()
    )
    # Comparing the dense cluster's chunks with each other would put each of its vectors in 20 tiles per shard.
    assert sum(partner_counts) < 2 * index_config.overlap * len(vectors)


def test_probe_count_scales_with_table_and_recall_is_null_without_links(
    spark, monkeypatch
):
    probe_batches = []
    original_true_links = embedding_dedup._true_links

    def spy_true_links(vectors, probes, threshold):
        probe_batches.append(probes["vec_id"].to_pylist())
        return original_true_links(vectors, probes, threshold)

    monkeypatch.setattr(embedding_dedup, "_true_links", spy_true_links)
    vectors = np.random.default_rng(5).normal(size=(5000, 32))
    embeddings_df = create_embeddings_df(
        spark, [(n, v, n % 20) for n, v in enumerate(vectors.tolist())]
    )
    recall_df = find_near_duplicate_vectors(
        embeddings_df, index=GraphIndexConfig(sample_size=40, n_probes=5)
    ).select("audited_recall")
    probe_ids = sum(probe_batches, [])
    assert len(set(probe_ids)) == len(probe_ids) >= 35 and len(probe_batches) == 2
    assert recall_df.dtypes == [
        ("audited_recall", "double")
    ] and recall_df.distinct().collect() == [(None,)]


def test_dense_cluster_does_not_mask_low_recall_elsewhere(spark, monkeypatch):
    rng = np.random.default_rng(6)
    base_vectors = rng.normal(size=(6, 32))
    pairs = np.repeat(base_vectors[1:], 2, axis=0) + rng.normal(0, 0.02, (10, 32))
    vectors = np.vstack([pairs, base_vectors[0] + rng.normal(0, 0.02, (900, 32))])
    original_links = embedding_dedup._links
    monkeypatch.setattr(
        embedding_dedup,
        "_links",
        lambda *args: original_links(*args).where("vec_id >= 10"),
    )
    monkeypatch.setattr(embedding_dedup, "_ATTEMPTS", 1)
    embeddings_df = create_embeddings_df(
        spark, [(n, v, 0) for n, v in enumerate(vectors.tolist())]
    )
    with pytest.raises(RuntimeError, match="recall is 0.000"):
        find_near_duplicate_vectors(
            embeddings_df, index=GraphIndexConfig(shard_size=100)
        )


def test_densely_packed_vectors_are_assigned_to_one_cluster():
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(6000, 32))
    vectors[::3] = vectors[0] + rng.normal(0, 0.05, (2000, 32))
    clusters = nearest_clusters(
        l2_normalize(vectors), fit_codebooks(l2_normalize(vectors), 12, 0.98), 1
    )
    assert len(np.unique(clusters[::3])) == 1 and len(np.unique(clusters)) > 1000


def test_invalid_vectors_have_no_links(spark):
    def make_unit_vector(cosine: float) -> list[float]:
        return [cosine, math.sqrt(1 - cosine**2)]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    rows = [
        (1, [1.0, 0.0], 0),
        (2, make_unit_vector(0.98001), 0),
        (3, [3e38, 0.0], 0),
        (4, [1.0, 0.0, 0.0], 0),
    ]
    rows += [
        (5, [1.0, 0.0], 1),
        (6, make_unit_vector(0.97999), 1),
        (7, [1.0, 0.0], None),
        (8, [1.0, 0.0], None),
    ]
    rows += [
        (9, [0.0, 1.0], 0),
        (9, [0.0, 1.0], 0),
        (None, [1.0, 0.0], 0),
        *[(10 + n, v, 0) for n, v in enumerate(invalid_vectors)],
    ]
    actual = values(
        find_near_duplicate_vectors(create_embeddings_df(spark, rows)),
        "vec_id",
        "n_links",
        "component_id",
        "kept",
    )
    singletons = [(n, 0, n, True) for n in [*range(4, 9), *range(10, 22)]]
    assert actual == sorted(
        [
            (1, 2, 1, True),
            (2, 2, 1, False),
            (3, 2, 1, False),
            *[(9, 1, 9, True)] * 2,
            *singletons,
        ]
    )
    assert find_near_duplicate_vectors(create_embeddings_df(spark, [])).isEmpty()


def test_robust_prune_skips_occluded_candidate():
    points = np.array(
        [[math.cos(angle), math.sin(angle)] for angle in (0, 0.1, 0.2, -0.3)],
        np.float32,
    )
    scores = np.where(np.eye(4), -np.inf, points @ points.T)
    assert robust_prune(points, scores, 3, 1.2)[0].tolist() == [
        False,
        True,
        False,
        True,
    ]


def test_search_from_medoid_finds_neighbours_without_visiting_most_points():
    rng = np.random.default_rng(1)
    points = l2_normalize(rng.normal(size=(900, 12))).astype(np.float32)
    queries = l2_normalize(points[:200] + rng.normal(0, 0.03, (200, 12))).astype(
        np.float32
    )
    visited = search(points, build_graph(points, 12, 24), queries, 16, 0.97) > -np.inf
    assert (
        visited[np.arange(200), np.arange(200)].mean() >= 0.99 and visited.mean() < 0.3
    )


def test_multiple_codebooks_yield_many_clusters_and_colocate_similar_vectors():
    rng = np.random.default_rng(2)
    vectors = l2_normalize(rng.normal(size=(3000, 16)))
    codebooks = fit_codebooks(vectors, 10, 0.98)
    clusters, perturbed_clusters = (
        nearest_clusters(v, codebooks, 3)
        for v in (vectors, l2_normalize(vectors + rng.normal(0, 0.02, vectors.shape)))
    )
    assert [len(codebook) for codebook in codebooks] == [32, 32] and len(
        np.unique(clusters)
    ) > 900
    assert (clusters[:, :, None] == perturbed_clusters[:, None, :]).any(
        axis=(1, 2)
    ).mean() > 0.95
