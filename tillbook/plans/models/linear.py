"""Linear models fitted with MLlib and scored with native column expressions.

Coefficients are rounded to remove floating-point noise caused by the order of distributed
summation. The same training data then yields identical predictions on any cluster.
"""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, exp, lit

Features = Mapping[str, Column]

_RIDGE_PENALTY = 0.001
_DECIMALS = 4


def fit_linear_regression(
    df: DataFrame, features: Features, label: Column, fallback: Column
) -> Column:
    """Fit a linear regression and return its prediction, or ``fallback`` if labels do not vary."""
    training_df = _build_training_set(df, features, label)
    if training_df is None:
        return fallback
    return _linear_predictor(
        LinearRegression(regParam=_RIDGE_PENALTY, solver="normal").fit(training_df),
        features,
    )


def fit_logistic_regression(
    df: DataFrame, features: Features, label: Column, fallback: Column
) -> Column:
    """Fit a logistic regression and return its probability, or ``fallback`` if labels do not vary."""
    training_df = _build_training_set(df, features, label)
    if training_df is None:
        return fallback
    log_odds = _linear_predictor(
        LogisticRegression(regParam=_RIDGE_PENALTY).fit(training_df), features
    )
    return 1 / (1 + exp(-log_odds))


def _build_training_set(
    df: DataFrame, features: Features, label: Column
) -> DataFrame | None:
    training_df = df.select(
        array_to_vector(array(*features.values()).cast("array<double>")).alias(
            "features"
        ),
        label.cast("double").alias("label"),
    )
    (has_label_variance,) = training_df.agg(F.min("label") < F.max("label")).first()
    return training_df if has_label_variance else None


def _linear_predictor(model, features: Features) -> Column:
    weights = (
        round(float(weight), _DECIMALS) for weight in model.coefficients.toArray()
    )
    terms = (weight * feature for weight, feature in zip(weights, features.values()))
    return sum(terms, lit(round(model.intercept, _DECIMALS)))
