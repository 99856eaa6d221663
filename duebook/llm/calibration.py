"""Sample a bounded set of labelled texts and use it to calibrate raw scores into probabilities."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.corpus import doc_id, whole_text
from duebook.workspace import materialize

MAX_LABELLED = 20_000
_RIDGE = 0.1


def labelled_texts(
    docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED
) -> DataFrame:
    """Return ``text`` and ``label`` for the ``max_labelled`` labelled ids with the lowest hash, materialized for reuse.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1). Its rows with nulls are dropped, and ids are deduplicated
    by keeping the highest label.
    """
    labels_by_id = (
        labels.select(doc_id(), F.col("label").cast("int")).dropna().groupBy("doc_id")
    )
    sampled_labels = (
        labels_by_id.agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    texts = docs.select(doc_id(), "text").join(F.broadcast(sampled_labels), "doc_id")
    texts = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    return materialize(texts.select(whole_text(), "label"), "labelled-texts")


def fit_logistic(
    labelled: DataFrame, features: Sequence[Column], prior: Sequence[float]
) -> list[float]:
    """Fit a logistic regression on rows from ``labelled_texts`` and return the intercept and weights.

    A ridge penalty shrinks the coefficients towards ``prior`` and keeps them finite when the classes are
    separable. Empty input returns ``prior``.
    """
    sample = (
        labelled.select("label", F.lit(1.0), *features)
        .toDF(*map(str, range(len(features) + 2)))
        .toArrow()
    )
    rows = np.column_stack([column.to_numpy() for column in sample.columns])
    rows = rows[np.lexsort(rows.T)]
    labels, inputs, prior = rows[:, 0], rows[:, 1:], np.array(prior, float)

    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        return (np.logaddexp(0, logits) - labels * logits).sum() + _RIDGE / 2 * (
            (weights - prior) ** 2
        ).sum()

    weights, step = prior, np.ones(len(prior))
    while np.abs(step).max() > 1e-6:
        probs = (1 + np.tanh(inputs @ weights / 2)) / 2
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + _RIDGE * np.eye(
            len(prior)
        )
        step = np.linalg.solve(
            hessian, inputs.T @ (labels - probs) - _RIDGE * (weights - prior)
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights = weights + step
    return weights.tolist()


def probability(features: Sequence[Column], weights: Sequence[float]) -> Column:
    logit = sum(
        (weight * feature for weight, feature in zip(weights[1:], features)),
        F.lit(weights[0]),
    )
    return 1 / (1 + F.exp(-logit))
