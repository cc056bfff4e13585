"""Data skew helpers: sizing shuffles by row count, detecting hot keys and salting."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MIN_FAN_OUT = 32
# The maximum number of hot keys and the minimum rows per hot key, regardless of the partition count.
_MAX_HOT_KEYS = 10_000
_MIN_HOT_ROWS = 1000
_BUCKETS_PER_HOT_KEY = 4
# Approximate maximum number of rows for one task to sort or hash.
TASK_ROWS = 500_000


def repartition_by_row_count(
    df: DataFrame, n_rows: int, *keys: Column | str, by_range: bool = False
) -> DataFrame:
    """Repartition about ``n_rows`` rows by ``keys``, targeting at most ``TASK_ROWS`` rows per partition.

    The session's shuffle partition count does not scale with table size, and adaptive execution coalesces partitions
    by compressed size, which greatly underestimates the memory that narrow rows need.
    """
    repartition = df.repartitionByRange if by_range else df.repartition
    if n_rows <= TASK_ROWS:
        return repartition(*keys)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return repartition(cores * math.ceil(n_rows / (cores * TASK_ROWS)), *keys)


def fan_out(df: DataFrame) -> int:
    """Return the number of salt buckets needed to spread a hot key across all shuffle partitions."""
    return max(
        _MIN_FAN_OUT, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def row_salt(df: DataFrame) -> Column:
    """Return a deterministic salt below ``fan_out``, so a retried task partitions rows the same way.

    Doubles are excluded from the hash because a recomputed sum can differ in its last bit.
    """
    hash_cols = [name for name, dtype in df.dtypes if "double" not in dtype]
    return F.pmod(F.xxhash64(*hash_cols), F.lit(fan_out(df))).cast("int")


def _hash_bucket(keys: Sequence[Column | str], n_buckets: int) -> Column:
    return F.pmod(F.hash(*keys), F.lit(n_buckets))


def count_rows_per_bucket(df: DataFrame, keys: Sequence[Column | str]) -> list[int]:
    """Count the rows in each of a bounded number of hash buckets, in one scan of the key columns."""
    n_buckets = _BUCKETS_PER_HOT_KEY * min(_MAX_HOT_KEYS, 2 * fan_out(df))
    counts = dict(df.groupBy(_hash_bucket(keys, n_buckets)).count().collect())
    return [counts.get(bucket, 0) for bucket in range(n_buckets)]


def hot_key_test(
    df_or_counts: DataFrame | Sequence[int], keys: Sequence[Column | str]
) -> Column | None:
    """Return a predicate matching keys large enough to fill half a shuffle partition, or None if there are none.

    Detection uses ``count_rows_per_bucket``. Callers that also need the total can pass those counts instead of a
    DataFrame. Keys that share a bucket with a hot key also match, which only affects how their rows are routed.
    """
    counts = (
        count_rows_per_bucket(df_or_counts, keys)
        if isinstance(df_or_counts, DataFrame)
        else df_or_counts
    )
    threshold = max(_MIN_HOT_ROWS, _BUCKETS_PER_HOT_KEY * sum(counts) / len(counts))
    hot_buckets = [bucket for bucket, count in enumerate(counts) if count >= threshold]
    return _hash_bucket(keys, len(counts)).isin(hot_buckets) if hot_buckets else None


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Deduplicate a DataFrame whose rows are mostly distinct already. Scans the input up to four times.

    A plain ``distinct`` first holds a whole input split in a hash table. Here only heavily duplicated rows are
    deduplicated before the shuffle, and the rest afterwards in tasks of bounded size.
    """
    n_rows = df.count()
    if n_rows <= TASK_ROWS:
        return df.distinct()
    is_hot = hot_key_test(df, df.columns)
    if is_hot is not None:
        df = df.filter(~is_hot).union(df.filter(is_hot).distinct())
    return repartition_by_row_count(df, n_rows, *df.columns).distinct()
