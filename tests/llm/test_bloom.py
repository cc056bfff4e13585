"""Test that the Bloom filter has no false negatives and that its cost scales with the number of distinct keys."""

from __future__ import annotations

from kerbline.llm.bloom import BloomFilter, join_annotations
from tests.support import collect_plan_metrics, values


def test_duplicate_keys_set_filter_bits_once(spark):
    annotations_df = spark.range(50_000, numPartitions=2).selectExpr(
        "id % 100 AS doc_id", "id AS note"
    )
    bloom = BloomFilter.of(annotations_df, "doc_id")
    assert bloom.n_blocks == 1
    assert (
        max(
            metrics.get("shuffleRecordsWritten", 0)
            for _, metrics in collect_plan_metrics(bloom.blocks)
        )
        <= 3 * 100
    )
    docs_df = spark.range(1000).toDF("doc_id")
    assert values(join_annotations(docs_df, annotations_df, "inner")) == values(
        annotations_df
    )
