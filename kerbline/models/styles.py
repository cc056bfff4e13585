"""Cluster vehicles into driving styles by speed, lane change frequency and stop frequency."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.traffic import null_as_false, is_stopped
from kerbline.plans.medians import aggregate_with_median
from kerbline.plans.staging import materialize, run_concurrently

HABIT_FEATURES = ("pace", "weaving", "stopping")


def driving_habits(steps: DataFrame, min_steps: int = 20) -> DataFrame:
    """Compute each plate's median speed-to-limit ratio and its fractions of lane-changing and stopped steps.
    Only steps with a positive speed limit are used, and a plate needs at least ``min_steps`` of them.
    """
    step_features = steps.filter("speed_limit > 0").select(
        "car_plate",
        "time_us",
        (F.col("speed") / F.col("speed_limit")).alias("of_limit"),
        null_as_false(F.col("car_lane") != F.col("prev_car_lane"))
        .cast("int")
        .alias("weaves"),
        is_stopped().cast("int").alias("stands"),
    )
    habits = aggregate_with_median(
        step_features,
        ["car_plate"],
        F.col("of_limit"),
        "pace",
        F.count("*").alias("n_steps"),
        F.avg("weaves").alias("weaving"),
        F.avg("stands").alias("stopping"),
    )
    return habits.filter(F.col("n_steps") >= min_steps).select(
        "car_plate", *HABIT_FEATURES
    )


def with_style(habits: DataFrame, n_styles: int = 4, restarts: int = 3) -> DataFrame:
    """Add ``style``, the k-means cluster ID of the habit features scaled to unit variance.

    The features are long-tailed, so a single initialisation can waste a cluster on outliers. The model is fitted
    ``restarts`` times and the fit with the lowest training cost is used.
    """
    habits = materialize(habits)
    if habits.isEmpty():
        return habits.withColumn("style", F.lit(0))
    assembled = VectorAssembler(
        inputCols=list(HABIT_FEATURES), outputCol="unscaled"
    ).transform(habits)
    scaled = (
        StandardScaler(inputCol="unscaled", outputCol="features")
        .fit(assembled)
        .transform(assembled)
    )
    estimators = [
        KMeans(k=n_styles, predictionCol="style", maxIter=100, tol=1e-3, seed=seed)
        for seed in range(restarts)
    ]
    models = run_concurrently(
        habits.sparkSession,
        *[partial(estimator.fit, scaled) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled).select(*habits.columns, "style")
