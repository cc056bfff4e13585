"""Skew-resistant window operations on ordered series of any length.

A window partitioned by plate sends all of a plate's history to one task, and one unthrottled device can produce a
third of the feed. These functions split each series into slices, process the slices in parallel, and then correct
the slice boundaries using a few rows per slice. The results match those of a plain window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kerbline.functions.clock import explode_periods
from kerbline.plans.skew import repartition_by_row_count, fan_out


@dataclass(frozen=True)
class SeriesSpec:
    """The partitioning and ordering of a series. ``keys`` identify a series and ``order`` is unique within it.

    ``slice`` is a SQL expression that is non-decreasing along ``order``; rows of a series with the same value are
    processed together. If present, the column ``own_slice`` overrides it with slices suited to the data's density.
    A series is ``sparse`` if most of its slices contain only one or two rows.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice: str
    own_slice: str | None = None
    sparse: bool = False

    def window(self, *extra_keys: Column | str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)

    def cut(self, rows: DataFrame) -> DataFrame:
        """Add the ``_slice`` column that ``in_slice`` windows partition by."""
        return rows.withColumn("_slice", self._slice_of(rows))

    def in_slice(self) -> WindowSpec:
        return self.window("_slice")

    def arrange(
        self,
        rows: DataFrame,
        *tiebreakers: Column | str,
        n_rows: int = 0,
        by_range: bool = False,
    ) -> DataFrame:
        """Repartition and sort by slice, so later per-slice operations need no further shuffle or sort.

        The partition count scales with the estimate ``n_rows``, if given. ``by_range`` keeps adjacent slices in
        the same partition, at the cost of a scan to find the range bounds.
        """
        slice_expr = self._slice_of(rows)
        partition_cols = (
            [slice_expr, *self.keys] if by_range else [*self.keys, slice_expr]
        )
        repartitioned = repartition_by_row_count(
            rows, n_rows, *partition_cols, by_range=by_range
        )
        return repartitioned.sortWithinPartitions(
            *self.keys, slice_expr, *self.order, *tiebreakers
        )

    def _slice_of(self, rows: DataFrame) -> Column:
        return F.expr(self.own_slice if self.own_slice in rows.columns else self.slice)


def with_quantile_slices(rows: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add ``output_col``, which buckets rows into roughly equal slices by the non-null numeric ``input_col``.

    Use this for orderings with no natural unit, such as arrival sequence numbers. Computing the quantiles scans
    the column once.
    """
    n_slices = fan_out(rows)
    quantiles = rows.approxQuantile(
        input_col, [i / n_slices for i in range(1, n_slices)], 0.25 / n_slices
    )
    splits = [-math.inf, *sorted(set(quantiles) or {0.0}), math.inf]
    return Bucketizer(
        splits=splits, inputCol=input_col, outputCol=output_col
    ).transform(rows)


def get_lag_column_name(column: str, offset: int = 1) -> str:
    return f"prev_{column}" if offset == 1 else f"prev{offset}_{column}"


def with_lag_columns(rows: DataFrame, series: SeriesSpec, **depths: int) -> DataFrame:
    """Add lag columns: ``x=2`` adds ``prev_x`` and ``prev2_x``, which are null at the start of the series.

    Only the first few rows of a slice depend on earlier slices, and only on their last few rows. Just these
    boundary rows share the window over the whole series. Interior rows bypass it on a branch that reuses the
    shuffle or, in a sparse series where they are too few to justify that, stay in per-slice window partitions.
    """
    lag_specs = {
        get_lag_column_name(column, offset): (column, offset)
        for column in depths
        for offset in range(1, depths[column] + 1)
    }

    def build_lags(window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.lag(column, offset).over(window)
            for name, (column, offset) in lag_specs.items()
        }

    max_lag = max(depths.values())
    slice_window = series.in_slice()
    flagged = series.cut(rows).withColumns(
        {
            **build_lags(slice_window),
            "_opens": F.lag(F.lit(False), max_lag, True).over(slice_window),
            "_closes": F.lead(F.lit(False), max_lag, True).over(slice_window),
        }
    )
    if series.sparse:
        boundary_lags = build_lags(
            series.window(F.expr("IF(_opens OR _closes, NULL, _slice)"))
        )
        at_start = F.col("_opens")
        result = flagged.withColumns(
            {
                name: F.when(at_start, boundary_lags[name]).otherwise(F.col(name))
                for name in lag_specs
            }
        )
    else:
        boundary_rows = flagged.filter("_opens OR _closes").withColumns(
            build_lags(series.window())
        )
        result = flagged.filter("NOT _opens").union(boundary_rows.filter("_opens"))
    return result.drop("_slice", "_opens", "_closes")


def with_lag_and_lead(rows: DataFrame, series: SeriesSpec, *columns: str) -> DataFrame:
    """Add ``prev_x`` and ``next_x`` for each of ``columns``. Only a slice's first and last row need other slices."""
    shift_fns = {"prev": F.lag, "next": F.lead}

    def build_shifts(window: WindowSpec) -> dict[str, Column]:
        return {
            f"{prefix}_{column}": fn(column).over(window)
            for prefix, fn in shift_fns.items()
            for column in columns
        }

    slice_window = series.in_slice()
    boundary_flags = {
        prefix: fn(F.lit(False), 1, True).over(slice_window)
        for prefix, fn in shift_fns.items()
    }
    flagged = series.cut(rows).withColumns(
        build_shifts(slice_window)
        | {f"_{prefix}": flag for prefix, flag in boundary_flags.items()}
    )
    corrected_cols = {
        name: F.when(F.col(f"_{name.partition('_')[0]}"), cross_slice_value).otherwise(
            F.col(name)
        )
        for name, cross_slice_value in build_shifts(series.window()).items()
    }
    boundary_rows = flagged.filter("_prev OR _next").withColumns(corrected_cols)
    return (
        flagged.filter("NOT (_prev OR _next)")
        .union(boundary_rows)
        .drop("_slice", "_prev", "_next")
    )


def with_running_max(
    rows: DataFrame, series: SeriesSpec, value: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, the running maximum of ``value`` over the series, ignoring nulls. Keys must not be null."""
    return _with_running_aggregate(rows, series, {output_col: value}, F.max, F.greatest)


def with_running_sums(
    rows: DataFrame, series: SeriesSpec, n_rows: int = 0, /, **values: Column
) -> DataFrame:
    """Add a running sum over the series for each of the non-null ``values``. Keys must not be null.

    The partition count scales with the estimate ``n_rows``, if given.
    """
    return _with_running_aggregate(
        rows,
        series,
        values,
        F.sum,
        lambda acc, x: F.coalesce(acc, F.lit(0)) + x,
        n_rows,
    )


def _with_running_aggregate(
    rows: DataFrame,
    series: SeriesSpec,
    values: Mapping[str, Column],
    agg_fn: Callable[[Column | str], Column],
    combine_fn: Callable[[Column, Column], Column],
    n_rows: int = 0,
) -> DataFrame:
    """Compute a running aggregate per slice and combine it with the pre-aggregated values of preceding slices."""
    sliced = series.cut(rows)
    carry_cols = {name: f"_carried_{name}" for name in values}
    preceding_slices = (
        Window.partitionBy(*series.keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = (
        sliced.groupBy(*series.keys, "_slice")
        .agg(*[agg_fn(value).alias(carry_cols[name]) for name, value in values.items()])
        .withColumns(
            {name: agg_fn(name).over(preceding_slices) for name in carry_cols.values()}
        )
    )
    running_window = series.in_slice().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_cols = [
        combine_fn(F.col(carry_cols[name]), agg_fn(value).over(running_window)).alias(
            name
        )
        for name, value in values.items()
    ]
    if n_rows:
        sliced = repartition_by_row_count(sliced, n_rows, *series.keys, "_slice")
    return sliced.join(prefix_aggs, [*series.keys, "_slice"]).select(
        *rows.columns, *running_cols
    )


def with_trailing_sums(
    rows: DataFrame,
    series: SeriesSpec,
    max_age: int,
    min_age: int,
    dated: str | None = None,
    n_rows: int | None = None,
    **values: Column,
) -> DataFrame:
    """Add the ``trailing_sum`` of each of the non-null ``values``, for window frames spanning any number of slices.

    Each value is added to a running sum when it enters the frame and subtracted when it leaves, so no task buffers
    a whole frame. Its age is measured from the row's time, or from the column ``dated``. ``series`` must be sliced
    by its order column alone. ``rows`` should be staged: they are read twice, and counted unless ``n_rows`` is given.
    """
    (time_col,), delta_cols = series.order, {name: f"_step_{name}" for name in values}
    # Every row emits a query event (sign 0). Rows with a non-zero value also emit frame entry (1) and exit (-1) events.
    has_value = reduce(or_, [value != 0 for value in values.values()])
    signs = F.when(has_value, F.lit([0, 1, -1])).otherwise(F.lit([0]))
    sign = F.col("_sign")
    value_time = F.col(dated or time_col)
    is_query = sign == 0
    events = rows.withColumn("_sign", F.explode(signs)).select(
        *series.keys,
        F.when(is_query, F.col(time_col))
        .when(sign == 1, value_time + min_age)
        .otherwise(value_time + (max_age + 1))
        .alias(time_col),
        *[
            F.when(is_query, F.col(name)).alias(name)
            for name in rows.columns
            if name not in (*series.keys, time_col)
        ],
        *[(value * sign).alias(delta_cols[name]) for name, value in values.items()],
        is_query.alias("_asks"),
    )
    # At the same timestamp, deltas are applied before queries because false sorts first.
    event_series = replace(series, order=(time_col, "_asks"))
    n_events = 3 * (rows.count() if n_rows is None else n_rows)
    summed = with_running_sums(
        events,
        event_series,
        n_events,
        **{name: F.col(delta) for name, delta in delta_cols.items()},
    )
    return summed.filter("_asks").select(*rows.columns, *values)


def with_lookback(
    rows: DataFrame,
    series: SeriesSpec,
    n_rows: int,
    width: int,
    lookback: int,
    slice_col: str,
) -> DataFrame:
    """Split time into slices of ``width`` and replicate each row into the later slices within ``lookback`` of it.

    ``slice_col`` holds the slice's start time. Rows with an earlier time are replicas, included only as context.
    The result is repartitioned by slice, sized for about ``n_rows`` rows plus their replicas.
    """
    (time_col,) = series.order
    replicated = rows.withColumn(
        slice_col, explode_periods(time_col, F.col(time_col) + lookback, width)
    )
    return repartition_by_row_count(
        replicated, n_rows * (width + lookback) // width, *series.keys, slice_col
    )


def trailing_sum(
    value: Column, window: WindowSpec, max_age: int, min_age: int
) -> Column:
    """Sum ``value`` over the range from ``max_age`` to ``min_age`` before the current row, or return 0 if it is empty.

    Spark recomputes a sliding frame for every row, which is quadratic on a dense series. Subtracting two
    cumulative sums takes one pass.
    """

    def cumulative_sum(age: int) -> Column:
        return F.coalesce(
            F.sum(value).over(window.rangeBetween(Window.unboundedPreceding, -age)),
            F.lit(0),
        )

    return cumulative_sum(min_age) - cumulative_sum(max_age + 1)


def with_session_start(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: int,
    output_col: str,
) -> DataFrame:
    """Sessionize intervals chained by gaps of at most ``max_gap``, and add the session start as ``output_col``.

    All intervals of a key share one window partition, so callers pre-aggregate them to one per minute or cell.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = prev_max_end.isNull() | (
        F.col(start_col).cast("long") - prev_max_end > max_gap
    )
    return intervals.withColumn(
        output_col, F.when(is_new_session, F.col(start_col))
    ).withColumn(output_col, F.max(output_col).over(window))
