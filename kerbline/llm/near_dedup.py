"""Near-duplicate detection using a chosen-path set similarity join (Christiani, Pagh and Sivertsen, 2018).

Each of several independent trees assigns a document to a node keyed by one of its MinHash values, so two documents
collide with probability equal to their Jaccard similarity. Small nodes are leaves and are compared exhaustively:
MinHash sketches select candidates, which are then verified against their full shingle sets. Oversized nodes are
split recursively using additional node-specific MinHash values.

Splitting never separates copies of the same text, so an oversized node is first compared in random leaves, which
links most duplicates. Only documents outside its largest component (outliers, counted in ``strays``) count towards
further splitting. Once few outliers remain, or splitting stops reducing their number, they are compared with the
whole node in tiles. Leaves return spanning links, which avoids emitting every pair in a duplicate group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.arrays import (
    split_batches_by_bytes,
    expand_lengths,
    flatten_bytes,
    label_components,
    hash_rows,
    find_run_boundaries,
    hash_words,
    rebatch_by_key,
)
from kerbline.llm.bloom import apply_dedup_decisions, join_annotations
from kerbline.llm.tables import get_shuffle_partitions, stage, select_texts
from kerbline.plans.graphs import compute_component_labels
from kerbline.plans.joins import join_null_safe
from kerbline.plans.staging import release

_SKETCH_TOKENS = 128
# Minimum number of branches for an oversized node, and the number of MinHash values each branch splits on.
_BRANCHES = _TOKENS_PER_BRANCH = 4
# Reject a pair if its sketch agreement is this many standard deviations below that expected at the threshold.
_SKETCH_TOLERANCE = 4.5
# A document uses one leaf slot (``places``) per this many shingles, capped at an eighth of the leaf.
_SHINGLES_PER_PLACE = 2048
_BATCH_BYTES = 1 << 20
_BLOCK_SIZE = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Each shingle has ``shingle_words`` words. A link at the threshold is found with probability at least ``recall``,
    regardless of tree depth. ``leaf_size`` bounds the number of documents compared at once.
    """

    shingle_words: int = 5
    percent: int = 80
    recall: float = 0.995
    leaf_size: int = 512

    @property
    def branches(self) -> int:
        """Number of branches needed for a pair at the threshold to collide in more than 1.5 of them on average."""
        return max(
            _BRANCHES, math.ceil(1.6 / (self.percent / 100) ** _TOKENS_PER_BRANCH)
        )

    @property
    def trees(self) -> int:
        """Number of trees needed to reach ``recall``, given the probability that a single tree misses a pair."""
        threshold = self.percent / 100
        extinction_prob = 0.0
        for _ in range(100):
            extinction_prob = (
                1 - threshold**_TOKENS_PER_BRANCH * (1 - extinction_prob)
            ) ** self.branches
        miss_prob = 1 - threshold * (1 - extinction_prob)
        return math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1

    @property
    def least_agreement(self) -> float:
        threshold = self.percent / 100
        return _SKETCH_TOKENS * threshold - _SKETCH_TOLERANCE * math.sqrt(
            _SKETCH_TOKENS * threshold * (1 - threshold)
        )


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct 64-bit shingle hashes. A text with some but too few words is one shingle."""
    words, offsets = hash_words(texts)
    padded = np.insert(words, np.repeat(offsets[1:], shingle_words), 0)
    shingles = hash_rows(
        *[padded[i : len(padded) - shingle_words + i] for i in range(shingle_words)]
    )
    for row, (start, end) in enumerate(pairwise(offsets.tolist())):
        first = start + row * shingle_words
        hashes = np.sort(
            shingles[first : first + max(end - start - shingle_words + 1, end > start)]
        )
        yield np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])


def _minhash(values: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Compute one MinHash value per factor. Factors must be odd so that multiplication permutes the hashes."""
    blocks = (
        factors[:, None] * values[i : i + _BLOCK_SIZE]
        for i in range(0, len(values), _BLOCK_SIZE)
    )
    return (
        reduce(np.minimum, (block.min(axis=1) for block in blocks))
        if len(values)
        else factors[:0]
    )


def _signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's shingle count, shingle set digest, root key per tree and 8-bit MinHash sketch."""
    factors = hash_rows(np.arange(similarity.trees + _SKETCH_TOKENS)) | np.uint64(1)
    sketch_factors = factors[:_SKETCH_TOKENS].astype(np.uint32)
    root_factors = factors[_SKETCH_TOKENS:]

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, limit=_BATCH_BYTES):
            sets = list(shingle_sets(batch["text"], similarity.shingle_words))
            roots = [
                _minhash(shingles, root_factors).view(np.int64) for shingles in sets
            ]
            sketches = [
                _minhash(shingles.astype(np.uint32), sketch_factors)
                for shingles in sets
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                    ],
                    "roots": pa.array(roots, pa.list_(pa.int64())),
                    "sketch": [
                        sketch.astype(np.uint8).tobytes() for sketch in sketches
                    ],
                }
            )

    return texts.mapInArrow(
        compute_signatures,
        "doc_id long, n_shingles long, digest binary, roots array<long>, sketch binary",
    )


def _find_candidate_clusters(
    leaves: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Cluster each ``leaf`` by its candidate pairs: documents with different ``label`` values and similar sketches.

    The ``cluster`` id is a hash of its members, so a cluster found by several trees is verified only once.
    """

    def compare_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "leaf"):
            leaf, doc_ids, labels, sizes = (
                batch[name].to_numpy()
                for name in ("leaf", "doc_id", "label", "n_shingles")
            )
            sketches = flatten_bytes(batch["sketch"])[0].reshape(-1, _SKETCH_TOKENS)
            all_rows = cluster = active = np.arange(len(batch))
            leaf_ends = np.searchsorted(leaf, leaf, side="right")
            step = 1
            while len(active := active[active + step < leaf_ends[active]]):
                left, right = active, active + step
                size_ok = 100 * np.minimum(
                    sizes[left], sizes[right]
                ) >= percent * np.maximum(sizes[left], sizes[right])
                left = left[
                    size_ok
                    & (labels[left] != labels[right])
                    & (cluster[left] != cluster[right])
                ]
                left = left[
                    (sketches[left] == sketches[left + step]).sum(
                        axis=1, dtype=np.uint8
                    )
                    >= min_agreement
                ]
                if len(left):
                    cluster = label_components(
                        len(batch), cluster[left], cluster[left + step]
                    )[cluster]
                step += 1
            cluster_ids = np.zeros(len(batch), np.int64)
            np.add.at(cluster_ids, cluster, hash_rows(doc_ids).view(np.int64))
            matched = all_rows[np.bincount(cluster)[cluster] > 1]
            yield pa.record_batch(
                {
                    "cluster": cluster_ids[cluster[matched]],
                    "doc_id": doc_ids[matched],
                    "label": labels[matched],
                }
            )

    percent = similarity.percent
    min_agreement = similarity.least_agreement
    members = leaves.select("leaf", "doc_id", "label", "n_shingles", "sketch")
    partitioned = members.repartition(
        get_shuffle_partitions(members), "leaf"
    ).sortWithinPartitions("leaf")
    return partitioned.mapInArrow(
        compare_sketches, "cluster long, doc_id long, label long"
    ).distinct()


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes from the incidence matrix of shared shingles. The diagonal is not valid."""
    set_idx, _ = expand_lengths(np.array([len(shingles) for shingles in sets]))
    codes, _ = pd.factorize(np.concatenate(sets))
    is_shared = np.bincount(codes) > 1
    set_idx = set_idx[is_shared[codes]]
    column = (is_shared.cumsum() - 1)[codes[is_shared[codes]]]
    sizes = np.zeros((len(sets), len(sets)))
    for start in range(0, is_shared.sum(), _BLOCK_SIZE):
        in_block = (column >= start) & (column < start + _BLOCK_SIZE)
        incidence = np.zeros(
            (len(sets), min(_BLOCK_SIZE, is_shared.sum() - start)), np.float32
        )
        incidence[set_idx[in_block], column[in_block] - start] = 1
        sizes += incidence @ incidence.T
    return sizes


def _links(
    texts: DataFrame, leaves: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each leaf exhaustively and return staged links between labels that span its connected components."""

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(
            split_batches_by_bytes(batches, limit=_BATCH_BYTES), "cluster"
        ):
            sets, labels = (
                list(shingle_sets(batch["text"], similarity.shingle_words)),
                batch["label"].to_numpy(),
            )
            sizes = np.array([len(shingles) for shingles in sets])
            min_labels = labels.copy()
            for start, end in pairwise(
                find_run_boundaries(batch["cluster"].to_numpy())
            ):
                intersection = _intersection_sizes(sets[start:end])
                union = sizes[start:end, None] + sizes[start:end] - intersection
                edges = np.nonzero(100 * intersection >= similarity.percent * union)
                min_labels[start:end] = labels[
                    start + label_components(end - start, *edges)
                ]
            yield pa.record_batch(
                {
                    "src": labels[labels != min_labels],
                    "dst": min_labels[labels != min_labels],
                }
            )

    candidates = stage(_find_candidate_clusters(leaves, similarity))
    clusters = join_annotations(texts, candidates, "inner").repartition(
        get_shuffle_partitions(texts), "cluster"
    )
    links = stage(
        clusters.sortWithinPartitions("cluster", "label").mapInArrow(
            verify_candidates, "src long, dst long"
        )
    )
    release(candidates)
    return links


def _tiles(members: DataFrame, leaf_size: int) -> DataFrame:
    """Build leaves that pair each outlier with all members of its node, hashing both groups into half-leaf buckets."""
    outlier_buckets, main_buckets = (
        F.ceil(F.col(name) / (leaf_size // 2)) for name in ("strays", "main.size")
    )
    is_outlier = F.col("label") != F.col("main.label")
    row_hash = F.xxhash64("node", "doc_id")
    bucket = F.when(is_outlier, F.pmod(row_hash, outlier_buckets)).otherwise(
        outlier_buckets + F.pmod(row_hash, main_buckets)
    )
    partners = F.sequence(
        F.lit(0), outlier_buckets + F.when(is_outlier, main_buckets).otherwise(0) - 1
    )
    paired = members.select(
        "*", bucket.alias("part"), F.explode(partners).alias("partner")
    )
    return paired.withColumn(
        "leaf",
        F.xxhash64("node", F.least("part", "partner"), F.greatest("part", "partner")),
    )


def _get_child_nodes(shingles: np.ndarray, node: int, n_branches: int) -> np.ndarray:
    """Return the child node on each branch of ``node`` for a document with these ``shingles``.

    Permutations are seeded per node. With a shared pool of MinHash values, misses would be correlated across trees.
    """
    hash_indices = np.arange(n_branches * _TOKENS_PER_BRANCH)
    minhashes = _minhash(
        shingles,
        hash_rows(np.full(len(hash_indices), node), hash_indices) | np.uint64(1),
    )
    return hash_rows(*minhashes.reshape(_TOKENS_PER_BRANCH, n_branches)).view(np.int64)


def _split_nodes(
    texts: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign ``members`` to child nodes and stage the result, with the parent's outlier count in ``strays_above``."""
    passthrough_cols = ["doc_id", "label", "n_shingles", "places", "sketch"]
    n_branches = similarity.branches

    def assign_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, limit=_BATCH_BYTES):
            sets, parents = (
                list(shingle_sets(batch["text"], similarity.shingle_words)),
                batch["parents"].flatten(),
            )
            row_indices, _ = expand_lengths(batch["parents"].value_lengths().to_numpy())
            for i in range(0, len(row_indices), _BLOCK_SIZE):
                rows, block = row_indices[i : i + _BLOCK_SIZE], parents.slice(
                    i, _BLOCK_SIZE
                )
                nodes = [
                    _get_child_nodes(sets[row], node, n_branches)
                    for row, node in zip(rows, block.field("node").to_numpy())
                ]
                child_batch = (
                    batch.select(passthrough_cols)
                    .take(rows.repeat(n_branches))
                    .append_column("node", np.concatenate(nodes))
                )
                yield child_batch.append_column(
                    "strays_above", block.field("strays").to_numpy().repeat(n_branches)
                )

    doc_parents = stage(
        members.groupBy(*passthrough_cols).agg(
            F.collect_set(F.struct("node", "strays")).alias("parents")
        )
    )
    schema = "doc_id long, label long, n_shingles long, places long, sketch binary, node long, strays_above long"
    children = stage(
        join_annotations(texts, doc_parents, "inner").mapInArrow(
            assign_children, schema
        )
    )
    release(doc_parents)
    return children


def _find_links_by_splitting(
    texts: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find links by splitting, then tiling, oversized nodes. Outliers halve at each level, so depth is logarithmic."""
    members = members.withColumn("strays_above", F.lit(math.inf))
    levels = []
    # With this few outliers, tiling replicates the node's rows no more than splitting would.
    has_few_outliers = (
        F.col("strays") <= similarity.branches * similarity.leaf_size // 2
    )
    should_tile = has_few_outliers | (2 * F.col("strays") > F.col("strays_above"))
    while True:
        nodes = (
            members.groupBy("node", "label")
            .agg(F.sum("places").alias("size"))
            .groupBy("node")
            .agg(
                F.max(F.struct("size", "label")).alias("main"),
                (F.sum("size") - F.max("size")).alias("strays"),
            )
        )
        levels.append(
            stage(join_null_safe(members, nodes.where("strays > 0"), ["node"], "inner"))
        )
        if len(levels) > 1:
            release(members)
        if levels[-1].where(~should_tile).isEmpty():
            break
        members = _split_nodes(texts, levels[-1].where(~should_tile), similarity)
    leaves = _tiles(
        reduce(DataFrame.unionByName, levels).where(should_tile), similarity.leaf_size
    )
    links = _links(texts, leaves, similarity)
    release(*levels)
    return links


def _with_component_label(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.toDF("doc_id", "label"), "doc_id", "left")
    return joined.withColumn("label", F.coalesce("label", "doc_id"))


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (smallest id in its component) and ``kept``.

    Texts are split on ASCII whitespace, with A to Z lower-cased. A text without words has no shingles or links.
    Every reported link is exact, barring 64-bit shingle hash collisions; only recall is probabilistic.
    """
    texts = select_texts(docs)
    leaf_size = similarity.leaf_size
    signatures = stage(_signatures(texts, similarity))
    non_empty = signatures.where("n_shingles > 0")
    canonical = (
        non_empty.groupBy("digest")
        .agg(F.min("doc_id").alias("dst"), F.count("*").alias("n"))
        .where("n > 1")
    )
    digest_matches = join_null_safe(
        non_empty.select("digest", "doc_id"), canonical, ["digest"], "inner"
    )
    exact_duplicates = stage(
        digest_matches.where("doc_id <> dst").select("doc_id", "dst")
    )

    n_slots = F.least(
        F.ceil(F.col("n_shingles") / _SHINGLES_PER_PLACE), F.lit(max(1, leaf_size // 8))
    )
    roots = non_empty.join(exact_duplicates, "doc_id", "left_anti").select(
        F.explode("roots").alias("node"),
        "doc_id",
        "n_shingles",
        "sketch",
        n_slots.alias("places"),
    )
    nodes = roots.groupBy("node").agg(
        F.ceil(F.sum("places") / leaf_size).alias("n_leaves"), F.count("*").alias("n")
    )
    members = stage(
        join_null_safe(roots, nodes.where("n > 1").drop("n"), ["node"], "inner")
    )
    leaf = F.xxhash64("node", F.pmod(F.xxhash64("node", "doc_id"), F.col("n_leaves")))
    links = _links(
        texts, members.withColumns({"leaf": leaf, "label": F.col("doc_id")}), similarity
    )
    components = compute_component_labels(links.union(exact_duplicates))
    release(links, exact_duplicates)

    oversized = members.where("n_leaves > 1").drop("n_leaves")
    if not oversized.isEmpty():
        links = _find_links_by_splitting(
            texts, _with_component_label(oversized, components), similarity
        )
        if not links.isEmpty():
            previous_components = components
            components = compute_component_labels(links.union(components))
            release(previous_components)
        release(links)
    release(members)
    labelled = _with_component_label(
        signatures.select("doc_id", "n_shingles"), components
    )
    return labelled.selectExpr(
        "doc_id", "n_shingles", "label AS component_id", "doc_id = label AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, with all their columns. Repeated rows are kept once."""
    decisions = find_near_duplicates(docs, similarity).groupBy("doc_id", "kept").count()
    return apply_dedup_decisions(docs, stage(decisions.where("NOT kept OR count > 1")))
