"""Joins that handle key skew on the large side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.plans.skew import fan_out, hot_key_test, row_salt
from kerbline.plans.staging import materialize

# Number of hash buckets in a prefilter, which bounds its broadcast size.
_FILTER_SLOTS = 1 << 22


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def join_dimension(
    df: DataFrame, dimension: DataFrame, keys: Sequence[str], costly: bool = False
) -> DataFrame:
    """Left-join a ``dimension`` that has one row per key.

    A small dimension is broadcast. A large one is shuffled, after one pass that finds the hot keys: their rows
    are salted across all partitions, and only their dimension rows are replicated. Set ``costly`` if ``df`` is
    expensive to compute, so it is materialized once for both passes.
    """
    if fits_broadcast(dimension):
        return df.join(F.broadcast(dimension), list(keys), "left")
    if costly:
        df = materialize(df)
    is_hot = hot_key_test(df, keys)
    if is_hot is None:
        return df.join(dimension, list(keys), "left")
    salted = df.withColumn("_salt", F.when(is_hot, row_salt(df)).otherwise(0))
    max_salt = F.when(is_hot, fan_out(df) - 1).otherwise(0)
    replicated = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), max_salt))
    )
    return salted.join(replicated, [*keys, "_salt"], "left").drop("_salt")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join using null-safe equality on the join keys.

    Each side gets its own shuffle, which allows adaptive execution to split a skewed partition.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def prefilter(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep every row whose ``keys`` are in ``lookup``, plus some false positives, without shuffling ``df``.

    Only hash bucket IDs are broadcast, so the broadcast size is bounded regardless of the number of lookup keys.
    """
    return split_by_prefilter(df, lookup, keys)[0]


def split_by_prefilter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows that pass ``prefilter`` and the rest, whose ``keys`` are never in ``lookup``."""
    # Equal values only hash identically if they have the same data type.
    typed_keys = [
        F.col(key).cast(df.schema[key].dataType.simpleString()) for key in keys
    ]
    bucket = F.pmod(F.hash(*typed_keys), F.lit(_FILTER_SLOTS))
    buckets = F.broadcast(lookup.select(bucket.alias("_slot")).distinct())
    condition = bucket == F.col("_slot")
    return df.join(buckets, condition, "left_semi"), df.join(
        buckets, condition, "left_anti"
    )


def upsert_rows(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Upsert ``incoming`` into ``existing``, each with one row per key, and record the outcome in ``action``.

    The action is 'inserted' or 'kept' for a key on one side only, otherwise 'unchanged' or 'updated' based on
    ``compare_cols``. An incoming row replaces the entire existing row.
    """
    value_cols = [column for column in incoming.columns if column not in keys]
    old, new = F.col("old"), F.col("new")
    is_unchanged = F.struct(*[old[name] for name in compare_cols]) == F.struct(
        *[new[name] for name in compare_cols]
    )
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return (
        existing.select(*keys, F.struct(*value_cols).alias("old"))
        .join(
            incoming.select(*keys, F.struct(*value_cols).alias("new")),
            list(keys),
            "full",
        )
        .select(*keys, F.coalesce(new, old).alias("merged"), action.alias("action"))
        .select(*keys, "merged.*", "action")
    )
