"""Helpers for fitting Spark ML linear models on a training split and scoring the rest of the feature table."""

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.arithmetic import sum_columns
from duebook.workspace import materialize


def build_feature_table(
    df: DataFrame, keep_cols: Sequence[Column | str], features: Mapping[str, Column]
) -> DataFrame:
    """Materialize ``keep_cols`` and the features (cast to double, nulls filled with 0) for training and scoring."""
    feature_cols = (
        F.coalesce(value.cast("double"), F.lit(0.0)).alias(name)
        for name, value in features.items()
    )
    return materialize(df.select(*keep_cols, *feature_cols), "features")


def fit_logistic_regression(
    train_df: DataFrame,
    label: str,
    features: Sequence[str],
    penalty: float = 1e-3,
    max_rows: int = 5_000_000,
) -> Column:
    """Fit a logistic regression and return a column expression for the probability that the binary ``label`` is 1.

    The solver makes many passes, so larger inputs are uniformly downsampled to about ``max_rows`` labelled rows.
    If the training data lacks either class, no model is fitted and the smoothed positive rate is returned.
    """
    class_counts = dict(train_df.groupBy(label).count().collect())
    if len(class_counts) < 2:
        return F.lit((class_counts.get(1, 0) + 1) / (sum(class_counts.values()) + 2))
    sample = train_df.sample(min(max_rows / sum(class_counts.values()), 1.0), seed=0)
    model = LogisticRegression(labelCol=label, regParam=penalty, tol=1e-4).fit(
        _with_feature_vector(sample, features)
    )
    return 1 / (
        1 + F.exp(-_linear_predictor(model.intercept, model.coefficients, features))
    )


def fit_linear_regression(
    train_df: DataFrame, label: str, features: Sequence[str], fallback: Column
) -> Column:
    """Return a column expression for the least-squares prediction of ``label``, or ``fallback`` without training rows.

    The normal equations need a single pass, and light regularization keeps them solvable with collinear features.
    """
    if train_df.isEmpty():
        return fallback.cast("double")
    model = LinearRegression(labelCol=label, solver="normal", regParam=1.0).fit(
        _with_feature_vector(train_df, features)
    )
    return _linear_predictor(model.intercept, model.coefficients, features)


def _with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.array(*features)))


def _linear_predictor(
    intercept: float, weights: Sequence[float], features: Sequence[str]
) -> Column:
    return (
        sum_columns(
            F.col(name) * float(weight) for name, weight in zip(features, weights)
        )
        + intercept
    )
