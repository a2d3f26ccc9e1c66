"""A linear reward model over hashed word counts, fitted on preference pairs."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.functions import conv
from pairloom.functions.text import md5_head, words

# Ship this module's task functions by value, so Python workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

N_FEATURES = 256
PENALTY = 0.005  # times the sum of squared weights


def _log_counts(buckets: pd.Series) -> pd.Series:
    return pd.Series([np.log1p(np.bincount(np.asarray(b, dtype="int64"), minlength=N_FEATURES)) for b in buckets])


def word_features(tokens: Column) -> Column:
    """ln(1 + count) of the words in each of the hash buckets."""
    buckets = F.transform(tokens, lambda word: (md5_head(word) % N_FEATURES).cast("int"))
    return F.pandas_udf(_log_counts, "array<double>")(buckets)


def feature_differences(pairs: DataFrame) -> DataFrame:
    """(split, x): features of the chosen branch minus those of the rejected one."""

    def features(side: str) -> Column:
        branch = conv.branch(F.col(side), F.col("prompt"))
        return word_features(F.flatten(F.transform(branch, lambda t: words(t["content"]))))

    both = pairs.select("split", features("chosen").alias("c"), features("rejected").alias("r"))
    return both.select("split", F.zip_with("c", "r", lambda c, r: c - r).alias("x"))


def fit_weights(differences: DataFrame) -> list[float]:
    """Weights that minimise the mean of ln(1 + exp(-w.x)) plus the penalty; zeros without rows.

    Each row also counts mirrored, with the other side as the preferred one.
    That leaves the minimum where it is and gives the classifier both classes.
    """
    if differences.isEmpty():
        return [0.0] * N_FEATURES
    mirrored = differences.select(F.explode(F.array(F.lit(1.0), F.lit(-1.0))).alias("sign"), "x").select(
        F.when(F.col("sign") > 0, 1.0).otherwise(0.0).alias("label"),
        array_to_vector(F.transform("x", lambda v: v * F.col("sign"))).alias("features"))
    # The classifier's penalty is half of regParam times the sum of squares.
    fit = LogisticRegression(fitIntercept=False, standardization=False, regParam=2 * PENALTY, maxIter=1000, tol=1e-12)
    return [float(w) for w in fit.fit(mirrored).coefficients]


def weighted_sum(features: Column, weights: list[float]) -> Column:
    products = F.zip_with(features, F.array(*[F.lit(w) for w in weights]), lambda x, w: x * w)
    return F.aggregate(products, F.lit(0.0), lambda total, v: total + v)


def preference_summary(differences: DataFrame, weights: list[float]) -> DataFrame:
    """Per split: pairs, the share whose chosen side has the higher reward, and the mean logistic loss."""
    d = F.col("d")
    loss = F.log1p(F.exp(-F.abs(d))) + F.greatest(-d, F.lit(0.0))
    return differences.select("split", weighted_sum(F.col("x"), weights).alias("d")).groupBy("split").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg((d > 0).cast("double")).alias("accuracy"), F.avg(loss).alias("mean_loss"))


def saved_reward_model(weights: DataFrame):
    """A reward model for the evaluation jobs, from the table (feature, weight) that training saved.

    It scores a column of conversations rendered with the default turn markers,
    which do not count as words.
    """
    values = [row["weight"] for row in weights.orderBy("feature").collect()]  # one row per feature

    def score(text: Column) -> Column:
        plain = F.regexp_replace(text, r"<\|im_start\|>[^\n]*\n|<\|im_end\|>\n", " ")
        return weighted_sum(word_features(words(plain)), values)

    return score
