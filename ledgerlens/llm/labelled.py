"""Training rows for the text classifiers: a bounded, repeatable sample of labelled documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGEST_TEXT = 100_000  # characters; longer texts are scored, but not trained on


def fold(id_col: str, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id's digits, modulo the number of folds."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int,
                    id_col: str = "doc_id", text_col: str = "text"
                    ) -> tuple[list[bytes], np.ndarray]:
    """At most ``rows`` distinct texts of each label value 0 and 1, with their labels.

    The sample depends only on the ids, not on partitioning or table size. Rows with a null
    id, text or label are left out, and so are texts over ``LONGEST_TEXT``.
    """
    known = labels.select(F.col(id_col), F.col(label).cast("int").alias("label"))
    picked = None
    for value in (0, 1):
        part = known.filter(F.col("label") == value).orderBy(F.xxhash64(id_col), id_col)
        part = part.limit(rows)
        picked = part if picked is None else picked.unionByName(part)
    texts = (docs.select(id_col, F.col(text_col).alias("text"))
             .filter(F.length("text").between(1, LONGEST_TEXT))
             .join(F.broadcast(picked), id_col)  # at most 2 * rows ids
             .groupBy("text").agg(F.max("label").alias("label"), F.min(id_col).alias("first"))
             .orderBy("first").collect())
    return [r["text"].encode() for r in texts], np.array([r["label"] for r in texts], float)


def logistic_fit(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression (the last is the constant), by Newton's method."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (p - labels) / len(x) + ridge * weights
        hessian = (x.T * (p * (1 - p))) @ x / len(x) + ridge * np.eye(x.shape[1])
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def logistic(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30)))
