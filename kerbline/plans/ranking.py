"""Top-N selection and row numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.plans.skew import row_salt

# Up to this many rows per key, Spark applies a rank filter before the shuffle as well as after it.
_MAP_SIDE_LIMIT = 1000


def get_top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, numbered from 1 in ``rank_col``.

    No task receives more than ``n`` rows per key from each upstream partition or salt bucket.
    """

    def filter_top_n(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, rank).filter(F.col(rank_col) <= n)

    if n > _MAP_SIDE_LIMIT:
        df = filter_top_n(df, *keys, row_salt(df))
    return filter_top_n(df, *keys)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], *version_cols: str
) -> DataFrame:
    """Return the row with the highest ``version_cols`` for each key. Null versions rank last."""
    return get_top_n_per_key(
        df, keys, [F.desc(version) for version in version_cols], 1, "_age"
    ).drop("_age")


def number_rows(
    df: DataFrame,
    chunk_col: str,
    order_by: Sequence[str],
    output_col: str,
    consecutive: bool = False,
) -> DataFrame:
    """Assign global row numbers from 1 by ascending ``order_by``, without moving all rows to one partition.

    ``chunk_col`` must identify contiguous ranges of that order, such as the files of a sorted table. Rows are
    numbered within their chunk, and only the per-chunk counts are summed globally. If the last column of
    ``order_by`` is ``consecutive`` within a chunk, the sort is skipped.
    """
    preceding_chunks = Window.orderBy("_lowest").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        df.groupBy(chunk_col)
        .agg(F.count("*").alias("_rows"), F.min(F.struct(*order_by)).alias("_lowest"))
        .select(
            chunk_col,
            "_lowest",
            F.coalesce(F.sum("_rows").over(preceding_chunks), F.lit(0)).alias(
                "_offset"
            ),
        )
    )
    if consecutive:
        chunk_row_number = F.col(order_by[-1]) - F.col("_lowest")[order_by[-1]] + 1
    else:
        chunk_row_number = F.row_number().over(
            Window.partitionBy(chunk_col).orderBy(*order_by)
        )
    return df.join(offsets, chunk_col).select(
        *df.columns, (F.col("_offset") + chunk_row_number).alias(output_col)
    )
