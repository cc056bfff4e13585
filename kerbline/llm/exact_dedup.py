"""Two-pass exact deduplication using a Bloom filter, with no Python on the executors.

The first pass inserts the text digests into a filter that keeps the bits set at least twice. In the second pass, rows
that miss the filter are guaranteed unique and skip aggregation; only the remaining candidates are grouped by digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.bloom import MAX_BLOCKS, BloomFilter, apply_dedup_decisions
from kerbline.llm.tables import stage, select_texts
from kerbline.plans.joins import join_null_safe

# Matches a run of ASCII whitespace, except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def _split_duplicate_candidates(
    docs: DataFrame, max_blocks: int
) -> tuple[DataFrame, DataFrame]:
    digest = F.unhex(
        F.sha2(F.regexp_replace("text", _IRREGULAR_WHITESPACE_PATTERN, " "), 256)
    )
    digests = stage(select_texts(docs).select("doc_id", digest.alias("digest")))
    candidates, unique = BloomFilter.of(
        digests, "digest", at_least=2, max_blocks=max_blocks
    ).split(digests, "digest")
    # A skewed group is partially aggregated before the shuffle, and AQE splits its side of the join.
    groups = candidates.groupBy("digest").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return join_null_safe(candidates, groups, ["digest"], "inner"), unique


def find_exact_duplicates(docs: DataFrame, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """Group texts that are identical after collapsing each run of ASCII whitespace to a single space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the minimum id in its group), ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text. Null and empty texts form one group, and repeated rows count towards the
    group size. ``max_blocks`` caps the Bloom filter size and does not affect the result.
    """
    grouped, unique = _split_duplicate_candidates(docs, max_blocks)
    singletons = unique.withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
    )
    return grouped.unionByName(singletons).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id = keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their columns. Repeated rows are kept once."""
    grouped, _ = _split_duplicate_candidates(docs, MAX_BLOCKS)
    return apply_dedup_decisions(
        docs,
        stage(
            grouped.filter("group_size > 1").selectExpr(
                "doc_id", "doc_id = keep_id AS kept"
            )
        ),
    )
