"""Check that skew-resistant plans match the equivalent standard window, join or aggregation."""

from __future__ import annotations

import itertools
import random
import statistics
from dataclasses import replace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kerbline.plans import runs
from kerbline.plans.joins import (
    fits_broadcast,
    join_null_safe,
    join_dimension,
    upsert_rows,
    prefilter,
)
from kerbline.plans.medians import aggregate_with_median
from kerbline.plans.ranking import number_rows, get_top_n_per_key
from kerbline.plans.series import (
    SeriesSpec,
    trailing_sum,
    with_lag_and_lead,
    with_lag_columns,
    with_quantile_slices,
    with_running_max,
    with_running_sums,
    with_trailing_sums,
)
from kerbline.plans.skew import hot_key_test
from kerbline.schemas import DOUBLE, LONG, STRING, schema
from tests.support import (
    assert_tables_equal,
    collect_plan_metrics,
    create_df,
    settings,
    values,
)

SERIES = SeriesSpec(keys=("key",), order=("t",), slice="t div 10")


@pytest.fixture(scope="module")
def points() -> list[dict]:
    """Generate time series ranging from dense to so sparse that most slices are empty."""
    rng = random.Random(1)
    return [
        {"key": key, "t": t, "x": rng.choice([None, 1, 1, 1, 1, 2])}
        for key, n in [("dense", 380), ("thin", 60), ("rare", 9), ("one", 1)]
        for t in sorted(rng.sample(range(-200, 200), n))
    ]


@pytest.fixture(scope="module")
def rows(spark, points):
    return create_df(spark, points, schema(key=STRING, t=LONG, x=LONG))


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and a few have a null key."""
    return spark.range(9000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 <> 1 THEN id % 700 END AS key"
    )


@pytest.mark.parametrize("sparse", [False, True])
def test_lag_columns_match_window_lag(rows, sparse):
    expected_df = rows.select(
        "*",
        F.lag("t").over(SERIES.window()).alias("prev_t"),
        F.lag("x").over(SERIES.window()).alias("prev_x"),
        F.lag("x", 2).over(SERIES.window()).alias("prev2_x"),
        F.lag("x", 3).over(SERIES.window()).alias("prev3_x"),
    )
    assert_tables_equal(
        with_lag_columns(rows, replace(SERIES, sparse=sparse), t=1, x=3), expected_df
    )


def test_running_aggregates_match_window_aggregates(rows):
    non_monotonic_col = F.col("t") * F.col("x")
    assert_tables_equal(
        with_running_max(rows, SERIES, non_monotonic_col, "y"),
        rows.withColumn("y", F.max(non_monotonic_col).over(SERIES.window())),
    )
    assert_tables_equal(
        with_running_sums(rows, SERIES, y=F.col("t")),
        rows.withColumn("y", F.sum("t").over(SERIES.window())),
    )


def test_trailing_sum_matches_range_window(rows):
    expected_sum = F.coalesce(
        F.sum("x").over(SERIES.window().rangeBetween(-25, -2)), F.lit(0)
    )
    assert_tables_equal(
        rows.withColumn("y", trailing_sum(F.col("x"), SERIES.window(), 25, 2)),
        rows.withColumn("y", expected_sum),
    )
    assert_tables_equal(
        with_trailing_sums(rows, SERIES, 25, 2, y=F.coalesce("x", F.lit(0))),
        rows.withColumn("y", expected_sum),
    )


def test_lag_and_lead_match_window_functions(rows):
    expected_columns = {
        "prev_x": F.lag("x").over(SERIES.window()),
        "next_x": F.lead("x").over(SERIES.window()),
    }
    assert_tables_equal(
        with_lag_and_lead(rows, SERIES, "x"), rows.withColumns(expected_columns)
    )


@pytest.mark.parametrize("min_size", [1, 4])
def test_aggregate_runs_matches_itertools_groupby(rows, points, min_size):
    run_spec = runs.RunSpec(
        same=["x"],
        measures={"start": runs.first("t"), "end": runs.last("t"), "n": runs.size()},
        tallies={"n_gaps": lambda previous: F.col("start") - previous("end") > 1},
    )
    expected = []
    for (key, x), run_rows in itertools.groupby(
        points, lambda point: (point["key"], point["x"])
    ):
        times = [row["t"] for row in run_rows]
        if x is not None and len(times) >= min_size:
            n_gaps = sum(
                curr_time - prev_time > 1
                for prev_time, curr_time in itertools.pairwise(times)
            )
            expected.append((key, x, times[0], times[-1], len(times), n_gaps))
    run_filter = F.col("x").isNotNull() & (F.col("n") >= min_size)
    assert values(runs.aggregate_runs(rows, SERIES, run_spec, run_filter)) == sorted(
        expected
    )


def test_quantile_slices_are_ordered_and_balanced_despite_outlier(spark):
    numbers_df = spark.range(5000).selectExpr(
        "IF(id = 0, 9000000000000000000, id * id) AS n"
    )
    slices = values(
        with_quantile_slices(numbers_df, "n", "s")
        .groupBy("s")
        .agg(F.min("n"), F.max("n"), F.count("*"))
    )
    assert all(
        prev_slice[2] < curr_slice[1]
        for prev_slice, curr_slice in itertools.pairwise(slices)
    )
    assert max(count for *_, count in slices) < 5000 / 16


@pytest.mark.parametrize("n", [3, 1500])
def test_top_n_per_key_matches_row_number_filter(skewed, n):
    ranked_df = skewed.withColumn(
        "place", F.row_number().over(Window.partitionBy("key").orderBy(F.desc("id")))
    )
    assert_tables_equal(
        get_top_n_per_key(skewed, ["key"], [F.desc("id")], n),
        ranked_df.filter(F.col("place") <= n),
    )


def test_number_rows_matches_global_row_number(skewed):
    chunked_df = skewed.withColumn("chunk", F.expr("hash(key div 50)"))
    expected_df = chunked_df.withColumn(
        "n", F.row_number().over(Window.orderBy("key", "id")).cast("long")
    )
    assert_tables_equal(
        number_rows(chunked_df, "chunk", ["key", "id"], "n"), expected_df
    )


@pytest.mark.parametrize("accuracy", [20, 2000])
def test_medians_are_exact(spark, accuracy):
    rng = random.Random(2)
    groups = {
        f"size {n}": [rng.lognormvariate(0, 2) - 1 for _ in range(n)]
        for n in [*range(1, 45), 999, 1000, 6000]
    }
    groups |= {
        "ties": [0.0] * 3000 + [1.0] * 3000,
        "flat": [2.5] * 500,
        None: [1.0, 2.0, 4.0, 8.0],
    }
    points = [
        {"key": key, "x": x} for key, xs in groups.items() for x in [*xs, None]
    ] + [{"key": "blank", "x": None}]
    df = create_df(spark, points, schema(key=STRING, x=DOUBLE)).repartition(7)
    medians_df = aggregate_with_median(
        df, ["key"], F.col("x"), "median", F.count("x").alias("n"), accuracy=accuracy
    )
    expected = {key: (len(xs), statistics.median(xs)) for key, xs in groups.items()} | {
        "blank": (0, None)
    }
    assert {key: (n, median) for key, n, median in medians_df.collect()} == expected


def test_hot_key_predicate_matches_only_hot_keys_and_hash_collisions(skewed):
    hot_df = skewed.filter(hot_key_test(skewed, ["key"]))
    assert hot_df.filter("key = 0").count() == skewed.filter("key = 0").count()
    assert hot_df.select("key").distinct().count() < 15
    assert hot_key_test(skewed, ["id"]) is None


def test_join_dimension_salts_hot_keys_when_too_large_to_broadcast(spark, skewed):
    dimension_df = spark.range(0, 700, 2).selectExpr("id AS key", "id * 10 AS fact")
    assert fits_broadcast(dimension_df)
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "100",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        assert not fits_broadcast(dimension_df)
        joined_df = join_dimension(skewed, dimension_df, ["key"])
        assert_tables_equal(joined_df, skewed.join(dimension_df, "key", "left"))
        assert (
            max(values(joined_df.groupBy(F.spark_partition_id()).count(), "count"))
            < 9000 / 4
        )


def test_aqe_splits_skewed_null_safe_join_with_aggregate(spark, skewed):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    with settings(spark, skew_join_conf):
        joined_df = join_null_safe(
            skewed, skewed.groupBy("key").count(), ["key"], "left"
        )
        assert joined_df.filter("count IS NULL").isEmpty()
        assert "SortMergeJoin(skew=true)" in dict(
            collect_plan_metrics(joined_df.groupBy("key").sum("id", "count"))
        )


def test_prefilter_keeps_all_matches_with_few_false_positives(spark, skewed):
    filtered_df = prefilter(
        skewed, spark.range(5, 10).selectExpr("int(id) AS key"), ["key"]
    )
    assert_tables_equal(
        filtered_df.filter("key BETWEEN 5 AND 9"), skewed.filter("key BETWEEN 5 AND 9")
    )
    assert filtered_df.count() < 100


def test_upsert_rows_uses_null_safe_equality(spark):
    table_schema = schema(key=STRING, x=LONG)
    target_df = create_df(
        spark,
        [{"key": "a", "x": None}, {"key": "b", "x": 1}, {"key": "c", "x": 1}],
        table_schema,
    )
    source_df = create_df(
        spark,
        [{"key": "a", "x": None}, {"key": "b", "x": None}, {"key": "d", "x": None}],
        table_schema,
    )
    assert values(upsert_rows(target_df, source_df, ["key"], ["x"])) == [
        ("a", None, "unchanged"),
        ("b", None, "updated"),
        ("c", 1, "kept"),
        ("d", None, "inserted"),
    ]
