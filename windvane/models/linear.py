"""Linear and logistic regression models, fitted with MLlib and returned as column expressions."""

from collections.abc import Sequence

from pyspark.ml import Predictor
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit, when

# Just enough L2 regularisation to keep the solution unique when features are collinear.
_RIDGE_PENALTY = 1e-4


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to the range [low, high], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def _fit(
    estimator: Predictor, training: DataFrame, features: Sequence[str], label: Column
) -> Column:
    if training.isEmpty():
        return lit(None).cast("double")
    dataset = training.select(*features, label.cast("double").alias("label"))
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    model = estimator.fit(assembler.transform(dataset))
    terms = (
        col(name) * float(weight) for name, weight in zip(features, model.coefficients)
    )
    return sum(terms, lit(model.intercept))


def fit_linear(training: DataFrame, features: Sequence[str], label: Column) -> Column:
    """Fit a linear regression and return its prediction column, or null with no training data."""
    return _fit(
        LinearRegression(solver="normal", regParam=_RIDGE_PENALTY),
        training,
        list(features),
        label,
    )


def fit_logistic(training: DataFrame, features: Sequence[str], label: Column) -> Column:
    """Fit a logistic regression and return P(label is true), or null with no training data."""
    log_odds = _fit(
        LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4),
        training,
        list(features),
        label,
    )
    return 1 / (1 + exp(-log_odds))
