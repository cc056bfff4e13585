"""Bloom filters built from DataFrame operations, which let most rows skip a shuffle.

A filter only affects how rows are routed, never the result. Its size is capped because it is broadcast: beyond
about 30 million keys it starts to saturate, so the false positive rate rises and more rows are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# All bits for a key are in one block (a 4 kB bitmap), so a lookup is a single join. A filter is capped at 64 MB.
_BLOCK_BITS = 1 << 15
MAX_BLOCKS = 1 << 14
_BITS_PER_KEY = 16
_NUM_HASHES = 3


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter with ``n_blocks`` blocks. ``blocks`` holds a ``bitmap`` for each non-empty block."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, df: DataFrame, key: str, at_least: int = 1, max_blocks: int = MAX_BLOCKS
    ) -> BloomFilter:
        """Build a filter containing every ``key`` value that occurs ``at_least`` times or more.

        This triggers a count of ``df``, so stage it first.

        Occurrences are counted per bit, as in a counting Bloom filter, and only bits that reach the threshold are set.
        When ``at_least`` is 1, the filter's size and cost scale with the number of distinct keys rather than rows.
        """
        if at_least == 1:
            df = df.select(key).distinct()
        n_blocks = min(max_blocks, df.count() * _BITS_PER_KEY // _BLOCK_BITS + 1)
        block = _block_index(df[key], n_blocks)
        bit = F.explode(F.array(_bit_positions(df[key])))
        bits = df.select(block.alias("block"), bit.alias("bit"))
        if at_least > 1:
            bits = (
                bits.groupBy("block", "bit").count().filter(F.col("count") >= at_least)
            )
        # Repartition before aggregating. Otherwise every task would shuffle a nearly empty copy of the whole filter.
        blocks = (
            bits.repartition("block")
            .groupBy("block")
            .agg(F.bitmap_construct_agg("bit").alias("bitmap"))
        )
        return cls(blocks, n_blocks)

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split ``df``, without a shuffle, into rows whose ``key`` may be in the filter and definite non-matches."""
        might_contain = _block_index(df[key], self.n_blocks) == self.blocks["block"]
        for bit in _bit_positions(df[key]):
            byte = F.substring(
                self.blocks["bitmap"], (F.shiftright(bit, 3) + 1).cast("int"), 1
            )
            might_contain &= (
                F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int"))
                == 1
            )
        blocks = F.broadcast(self.blocks)
        return df.join(blocks, might_contain, "left_semi"), df.join(
            blocks, might_contain, "left_anti"
        )


def _block_index(key: Column, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key.cast("string")), F.lit(n_blocks))


def _bit_positions(key: Column) -> list[Column]:
    # Cast keys to string so that equal ids of different integer types get the same hash.
    return [
        F.pmod(F.xxhash64(key.cast("string"), F.lit(salt)), F.lit(_BLOCK_BITS))
        for salt in range(_NUM_HASHES)
    ]


def join_annotations(
    docs: DataFrame, doc_annotations: DataFrame, how: str
) -> DataFrame:
    """Join ``docs`` to staged ``doc_annotations`` on ``doc_id``, using an ``inner`` or ``left`` join.

    Only documents that may have an annotation are shuffled.
    """
    candidates, unmatched = BloomFilter.of(doc_annotations, "doc_id").split(
        docs, "doc_id"
    )
    joined = candidates.join(doc_annotations, "doc_id", how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Apply staged ``decisions``: keep one row for each listed ``doc_id`` marked ``kept``, and none otherwise.

    Unlisted documents pass through, and rows with a null ``doc_id`` are dropped.
    """
    candidates, unmatched = BloomFilter.of(decisions, "doc_id").split(
        docs.filter(F.col("doc_id").isNotNull()), "doc_id"
    )
    return unmatched.unionByName(
        candidates.join(
            decisions.filter("NOT kept"), "doc_id", "left_anti"
        ).dropDuplicates(["doc_id"])
    )
