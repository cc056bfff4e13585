"""Linear models trained with MLlib and scored with native column expressions.

A fitted model is just a few coefficients, so scoring stays in whole-stage codegen and works on streaming DataFrames.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature column. Fitting on an empty training set gives the all-zero default."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    def score(self) -> Column:
        return sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )

    def probability(self) -> Column:
        return 1 / (1 + F.exp(-self.score()))


def _assemble_training_data(
    df: DataFrame, label: Column, features: Sequence[str]
) -> DataFrame:
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(df)
    return assembled.select(label.cast("double").alias("label"), "features")


def fit_least_squares(
    df: DataFrame, label: Column, features: Sequence[str], reg_param: float = 0.001
) -> LinearModel:
    """Fit a ridge regression in one pass. Standardization is off to avoid huge weights on low-variance features."""
    if df.isEmpty():
        return LinearModel()
    regression = LinearRegression(
        solver="normal", regParam=reg_param, standardization=False
    )
    model = regression.fit(_assemble_training_data(df, label, features))
    return LinearModel(
        model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
    )


def fit_logistic(
    df: DataFrame, label: Column, features: Sequence[str], reg_param: float = 0.001
) -> LinearModel:
    """Fit a logistic regression in a few passes.

    If only one class is present, return an intercept-only model that predicts the smoothed base rate.
    """
    n_positive, n_negative = df.agg(F.count_if(label), F.count_if(~label)).first()
    if not n_positive or not n_negative:
        return LinearModel(math.log((n_positive + 1) / (n_negative + 1)))
    model = GeneralizedLinearRegression(family="binomial", regParam=reg_param).fit(
        _assemble_training_data(df, label, features)
    )
    return LinearModel(
        model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
    )
