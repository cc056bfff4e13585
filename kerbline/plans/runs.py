"""Aggregate consecutive rows of a series into runs (gaps and islands), such as trips, standstills and episodes.

Rows are aggregated within each slice first. Only a slice's first and last run can cross a slice boundary, so only
those two are merged again over the whole series.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.clock import as_column
from kerbline.plans.series import SeriesSpec

# A predicate on two adjacent rows or partial runs. Its argument looks up a column of the earlier one by name.
PairPredicate = Callable[[Callable[[str], Column]], Column]


@dataclass(frozen=True)
class Measure:
    """A per-row value and the aggregate function that combines it across partial runs."""

    value: Column
    combine: Callable[[str], Column]


def first(value: Column | str) -> Measure:
    return Measure(as_column(value), lambda name: F.min_by(name, "_position"))


def last(value: Column | str) -> Measure:
    return Measure(as_column(value), lambda name: F.max_by(name, "_position"))


def min_measure(value: Column | str) -> Measure:
    return Measure(as_column(value), F.min)


def max_measure(value: Column | str) -> Measure:
    return Measure(as_column(value), F.max)


def total(value: Column | str) -> Measure:
    return Measure(as_column(value), F.sum)


def size() -> Measure:
    return total(F.lit(1))


@dataclass(frozen=True)
class RunSpec:
    """The conditions that group rows into a run, and the aggregates to compute for it.

    Adjacent rows belong to one run if their ``same`` columns are equal and non-null, and ``joins`` is true.
    ``tallies`` count the adjacent pairs within a run that match a predicate. Predicates refer to measures by name.
    """

    measures: Mapping[str, Measure]
    same: Sequence[str] = ()
    joins: PairPredicate | None = None
    tallies: Mapping[str, PairPredicate] = field(default_factory=dict)


def aggregate_runs(
    df: DataFrame, series: SeriesSpec, spec: RunSpec, keep: Column | None = None
) -> DataFrame:
    """Return one row per maximal run that matches ``keep``, with its keys, ``spec.same``, measures and tallies."""
    (order_col,) = series.order
    keep = F.lit(True) if keep is None else keep
    single_row_runs = series.cut(df).select(
        *series.keys,
        *spec.same,
        *[measure.value.alias(name) for name, measure in spec.measures.items()],
        *[F.lit(0).alias(name) for name in spec.tallies],
        "_slice",
        F.col(order_col).alias("_position"),
    )
    slice_runs = (
        _merge_partial_runs(single_row_runs, series.keys, "_slice", spec, keep)
        .filter(F.col("_at_seam") | keep)
        .withColumn("_scope", F.when(~F.col("_at_seam"), F.col("_slice")))
    )
    merged_runs = _merge_partial_runs(slice_runs, series.keys, "_scope", spec, keep)
    return merged_runs.filter(keep).select(
        *series.keys, *spec.same, *spec.measures, *spec.tallies
    )


def _merge_partial_runs(
    df: DataFrame, keys: Sequence[str], scope_col: str, spec: RunSpec, keep: Column
) -> DataFrame:
    """Merge adjacent partial runs that belong to the same run, within each key and ``scope_col`` value."""
    window = Window.partitionBy(*keys, scope_col).orderBy("_position")

    def previous(name: str) -> Column:
        return F.lag(name).over(window)

    same_run = spec.joins(previous) if spec.joins else F.lit(True)
    for name in spec.same:
        same_run &= F.col(name) == previous(name)
    if scope_col != "_slice":
        # Partial runs within the same slice have already been merged.
        same_run &= F.col("_slice") != previous("_slice")

    tally_cols = {
        name: F.col(name) + F.when(same_run & pred(previous), 1).otherwise(0)
        for name, pred in spec.tallies.items()
    }
    boundary_cols = {
        "_opens": F.when(same_run, 0).otherwise(1),
        "_at_seam": previous("_position").isNull()
        | F.lead("_position").over(window).isNull(),
    }
    run_cols = {
        "_run": F.sum("_opens").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
        "_alone": F.col("_opens") + F.lead("_opens", 1, 1).over(window) == 2,
    }
    return (
        df.withColumns({**tally_cols, **boundary_cols})
        .withColumns(run_cols)
        .filter(F.expr("_at_seam OR NOT _alone") | keep)
        .groupBy(*keys, scope_col, "_run", *spec.same)
        .agg(
            *[
                measure.combine(name).alias(name)
                for name, measure in spec.measures.items()
            ],
            *[F.sum(name).alias(name) for name in spec.tallies],
            F.min("_position").alias("_position"),
            F.max("_at_seam").alias("_at_seam"),
        )
    )
