"""Test near-duplicate clusters against a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbline.llm import near_dedup
from kerbline.llm.bloom import BloomFilter
from kerbline.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    Documents,
    create_documents_df,
    apply_random_edits,
    drop_null_ids,
    generate_text,
    with_edge_case_rows,
)
from tests.support import assert_tables_equal, collect_plan_metrics, values

VOCABULARY = [f"w{n}" for n in range(400)]
ROWS = with_edge_case_rows(
    [
        *(apply_random_edits(generate_text(n // 2, 120), n, n % 7) for n in range(80)),
        *(
            apply_random_edits(generate_text(100, 150), n, 1 + n % 5)
            for n in range(150)
        ),
        *(
            generate_text(200, 100) + generate_text(300 + n, 3 + n // 2)
            for n in range(120)
        ),
        *(" ".join(VOCABULARY[start : start + 100]) for start in range(0, 120, 9)),
        *[
            " ".join(VOCABULARY[300:313]),
            " ".join(VOCABULARY[300:311]).upper(),
            "two words",
            "ONE",
            "É",
            "é",
        ],
        *[generate_text(500, 30)] * 60,
    ]
)


def brute_force_clusters(rows: Documents, shingle_size: int) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in drop_null_ids(rows):
        words = text.encode().lower().split()
        shingle_sets[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        shingle_sets.items(), 2
    ):
        n_shared = len(left_shingles & right_shingles)
        if (
            n_shared
            and 100 * n_shared
            >= 80 * (len(left_shingles) + len(right_shingles) - n_shared)
            and right_id not in clusters[left_id]
        ):
            clusters.update(
                dict.fromkeys(
                    clusters[left_id] | clusters[right_id],
                    clusters[left_id] | clusters[right_id],
                )
            )
    return sorted(
        (n, len(shingle_sets[n]), min(clusters[n]), n == min(clusters[n]))
        for n, _ in drop_null_ids(rows)
    )


@pytest.mark.parametrize("leaf_size", [512, 8])
def test_clusters_match_brute_force(spark, leaf_size):
    config = SimilarityConfig(shingle_words=4, leaf_size=leaf_size)
    assert values(
        find_near_duplicates(create_documents_df(spark, ROWS), config)
    ) == brute_force_clusters(ROWS, 4)


def test_meets_target_recall_at_similarity_threshold(spark):
    # Each pair shares 40 of its 50 shingles.
    texts = [
        " ".join(f"{n}.{word}" for word in range(start, start + 49))
        for n in range(1500)
        for start in (0, 5)
    ]
    duplicates_df = find_near_duplicates(
        create_documents_df(spark, list(enumerate(texts)))
    ).filter("NOT kept")
    pairs = values(duplicates_df, "doc_id", "component_id")
    assert (
        all(doc_id == component_id + 1 for doc_id, component_id in pairs)
        and len(pairs) >= SimilarityConfig.recall * 1500
    )


def test_meets_target_recall_in_deep_trees():
    config = SimilarityConfig()
    rng = np.random.default_rng(0)
    n_pairs = 4000

    def collides_at_depth(pair: tuple, node: int, depth: int) -> bool:
        children_a, children_b = (
            near_dedup._get_child_nodes(shingles, node, config.branches)
            for shingles in pair
        )
        return any(
            depth == 1 or collides_at_depth(pair, child, depth - 1)
            for child in children_a[children_a == children_b]
        )

    n_found = 0
    for shingles in rng.integers(1 << 64, size=(n_pairs, 50), dtype=np.uint64):
        common_roots = rng.integers(1 << 63, size=rng.binomial(config.trees, 0.8))
        n_found += any(
            collides_at_depth((shingles[:45], shingles[5:]), root, 6)
            for root in common_roots
        )
    assert n_found >= config.recall * n_pairs


def test_oversized_node_splits_on_tokens_outside_sketch(spark, monkeypatch):
    tiled_doc_ids = []
    original_signatures = near_dedup._signatures
    original_tiles = near_dedup._tiles

    def spy_tiles(members_df, leaf_size):
        tiled_doc_ids.extend(
            row.doc_id for row in members_df.select("doc_id").distinct().collect()
        )
        return original_tiles(members_df, leaf_size)

    constant_signature = {
        "sketch": F.lit(bytes(128)),
        "roots": F.array(F.lit(1).cast("long")),
    }
    monkeypatch.setattr(
        near_dedup,
        "_signatures",
        lambda *args: original_signatures(*args).withColumns(constant_signature),
    )
    monkeypatch.setattr(near_dedup, "_tiles", spy_tiles)
    texts = [
        " ".join(VOCABULARY),
        " ".join(VOCABULARY[1:]),
        *(generate_text(n, 30) for n in range(60)),
    ]
    result_df = find_near_duplicates(
        create_documents_df(spark, list(enumerate(texts))),
        SimilarityConfig(leaf_size=8),
    )
    assert values(result_df.filter("NOT kept"), "doc_id", "component_id") == [
        (1, 0)
    ] and set(tiled_doc_ids) <= {0, 1}


def test_keeps_one_document_per_cluster(spark):
    keep_ids = {component_id for _, _, component_id, _ in brute_force_clusters(ROWS, 5)}
    expected_df = create_documents_df(
        spark, [row for row in dict.fromkeys(ROWS) if row[0] in keep_ids]
    )
    assert_tables_equal(
        drop_near_duplicates(create_documents_df(spark, ROWS)), expected_df
    )
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_dense_cluster_dedup_shuffles_at_most_three_bloom_bits_per_document(
    spark, monkeypatch
):
    bit_counts, original_of = [], BloomFilter.of

    def spy_of(df, key):
        bloom = original_of(df, key)
        shuffle_counts = [
            metrics["shuffleRecordsWritten"]
            for name, metrics in collect_plan_metrics(bloom.blocks)
            if name == "Exchange"
        ]
        bit_counts.extend(shuffle_counts[:1])
        return bloom

    monkeypatch.setattr(BloomFilter, "of", spy_of)
    cluster_df = create_documents_df(
        spark,
        [(n, apply_random_edits(generate_text(100, 300), n, 1)) for n in range(40)],
    )
    assert values(
        drop_near_duplicates(cluster_df, SimilarityConfig(leaf_size=16)), "doc_id"
    ) == [0]
    assert 0 < max(bit_counts) <= 3 * 40
