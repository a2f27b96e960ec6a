"""Linear and logistic models: fitted by Spark ML, stored as a small table, scored as an expression.

Models are stored as human-readable (model, feature, weight) rows, and scoring stays inside
whole-stage code generation.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_if, exp, lit, rint

from tillbook.sources.scratch import create_local_df

# A small ridge penalty keeps the fit well defined when features are constant or collinear.
L2_PENALTY = 0.001
# Coefficients are rounded so that they do not depend on floating-point summation order.
COEFFICIENT_DECIMALS = 7
_INTERCEPT = "(intercept)"


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per named feature."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    def score(self, features: Mapping[str, Column]) -> Column:
        terms = (
            features[name] * weight for name, weight in sorted(self.weights.items())
        )
        return sum(terms, lit(self.intercept))

    def probability(self, features: Mapping[str, Column]) -> Column:
        return 1 / (1 + exp(-self.score(features)))


def deterministic_sum(value: Column) -> Column:
    """Sum in fixed point (five decimals) so that, unlike with doubles, row order has no effect."""
    return F.sum(rint(value * 100_000).cast("bigint")).cast("decimal(19,0)") / 100_000


def fit_logistic(
    df: DataFrame, features: Mapping[str, Column], label: Column
) -> LinearModel:
    """Fit a logistic regression, falling back to the smoothed base rate if a class is missing."""
    num_positive, num_negative = df.agg(count_if(label), count_if(~label)).first()
    if not (num_positive and num_negative):
        return LinearModel(math.log((num_positive + 1) / (num_negative + 1)))
    estimator = LogisticRegression(regParam=L2_PENALTY, maxIter=25, tol=1e-4)
    return _to_linear_model(
        estimator.fit(_assemble_training_data(df, features, label)), features
    )


def fit_linear(
    df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    *,
    weight: Column | None = None,
    intercept: bool = True,
) -> LinearModel:
    """Fit least squares in one pass. Empty input or a constant label gives a constant model."""
    min_label, max_label = df.agg(F.min(label), F.max(label)).first()
    if min_label == max_label:
        return LinearModel(float(min_label or 0) if intercept else 0.0)
    train_df = _assemble_training_data(df, features, label, weight)
    # Standardisation would amplify the rounding error in a near-constant feature and overfit to it.
    estimator = LinearRegression(
        regParam=L2_PENALTY,
        standardization=False,
        solver="normal",
        fitIntercept=intercept,
        weightCol="weight",
    )
    return _to_linear_model(estimator.fit(train_df), features)


def to_table(spark: SparkSession, models: Mapping[str, LinearModel]) -> DataFrame:
    """Serialise named models to (model, feature, weight) rows."""
    rows = [
        (name, feature, weight)
        for name, model in models.items()
        for feature, weight in {_INTERCEPT: model.intercept, **model.weights}.items()
    ]
    return create_local_df(spark, rows, "model string, feature string, weight double")


def models_from_table(df: DataFrame) -> dict[str, LinearModel]:
    """Deserialise models from the output of ``to_table``."""
    weights_by_model: dict[str, dict[str, float]] = {}
    for name, feature, weight in df.collect():
        weights_by_model.setdefault(name, {})[feature] = weight
    return {
        name: LinearModel(weights.pop(_INTERCEPT), weights)
        for name, weights in weights_by_model.items()
    }


def _assemble_training_data(
    df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    weight: Column | None = None,
) -> DataFrame:
    feature_array = array(*(feature.cast("double") for feature in features.values()))
    return df.select(
        array_to_vector(feature_array).alias("features"),
        label.cast("double").alias("label"),
        (lit(1.0) if weight is None else weight).alias("weight"),
    )


def _to_linear_model(spark_model, features: Mapping[str, Column]) -> LinearModel:
    weights = (
        round(float(weight), COEFFICIENT_DECIMALS)
        for weight in spark_model.coefficients.toArray()
    )
    return LinearModel(
        round(spark_model.intercept, COEFFICIENT_DECIMALS), dict(zip(features, weights))
    )
