"""Bounded samples of labelled rows, for models that are fitted in one place."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_share(*parts) -> Column:
    """A number from 0 to 1 that depends only on the given values, for draws that reruns repeat."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def draw_per_class(rows: DataFrame, label: str, most: int, seed: int = 0) -> DataFrame:
    """About ``most`` rows of each value of ``label`` (all, if there are fewer), with the ``weight`` each stands for."""
    share = F.lit(None).cast("double")
    for row in rows.groupBy(label).count().collect():  # one row for each class
        share = F.when(F.col(label) == row[0], min(1.0, most / row["count"])).otherwise(share)
    return rows.withColumn("weight", 1 / share).filter(hash_share(F.lit(seed), "doc_id") < share)


def fit_logistic(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalty: float = 1e-3,
                 steps: int = 25) -> np.ndarray:
    """Coefficients of a logistic regression, the intercept last, by Newton's method with an L2 penalty."""
    inputs = np.column_stack([features, np.ones(len(features))])
    found = np.zeros(inputs.shape[1])
    weights = weights / weights.sum()
    ridge = np.full(len(found), penalty)
    ridge[-1] = 1e-9
    for _ in range(steps):
        chance = logistic(inputs @ found)
        slope = inputs.T @ (weights * (labels - chance)) - ridge * found
        curve = (inputs * (weights * chance * (1 - chance))[:, None]).T @ inputs + np.diag(ridge + 1e-9)
        step = np.linalg.solve(curve, slope)
        found += step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return found


def logistic(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scores, -35, 35)))
