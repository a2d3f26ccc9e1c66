"""Runs compared pair by pair: tuning gains, accuracy by kind of pair, and shared test pairs.

Pairs are first counted by pattern (which runs saw a pair, and with what
outcome). Only these few patterns are then spread over the runs compared, so
the work grows with the pairs and not with pairs times runs squared.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.functions import conv
from pairloom.operators.metrics import sequence_logprob, strictly_greater
from pairloom.operators.prepare import filter_score_delta

# Ship this module's task functions by value, so Python workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOTE_GAPS = (0, 1, 2, 5, 10, 20, 50)


def pair_verdicts(seq: DataFrame) -> DataFrame:
    """(run_id, model_role, pair_id, right): whether a model prefers the chosen side of a pair it scored in full.

    If a side was scored more than once, its latest scoring counts.
    """
    means = sequence_logprob(seq, extra=("scored_at",))

    def latest(side: str) -> Column:
        scoring = F.struct("scored_at", "score_id", F.col("mean_logprob").alias("mean"))
        return F.max(F.when(F.col("side") == side, scoring))

    sides = means.groupBy("run_id", "model_role", "pair_id").agg(
        latest("chosen").alias("chosen"), latest("rejected").alias("rejected"))
    return sides.filter(F.col("chosen").isNotNull() & F.col("rejected").isNotNull()).select(
        "run_id", "model_role", "pair_id", strictly_greater(F.col("chosen.mean"), F.col("rejected.mean")).alias("right"))


def tuning_gain(verdicts: DataFrame) -> DataFrame:
    """Each run's tuned model against its own frozen model and every other run's tuned model, on shared pairs.

    ``gain`` is the difference in accuracy; ``p_value`` is that of a two-sided
    sign test over the pairs on which just one of the two models is right.
    """

    def right(role: str) -> Column:
        return F.max(F.when(F.col("model_role") == role, F.col("right")))

    frozen = (
        verdicts.groupBy("run_id", "pair_id").agg(right("policy").alias("own"), right("reference").alias("other"))
        .filter(F.col("own").isNotNull() & F.col("other").isNotNull())
        .select("run_id", F.lit("frozen").alias("against"), "own", "other", F.lit(1).alias("n"))
    )
    patterns = (
        verdicts.filter(F.col("model_role") == "policy").groupBy("pair_id")
        .agg(F.array_sort(F.collect_list(F.struct("run_id", "right"))).alias("models"))
        .groupBy("models").agg(F.count(F.lit(1)).alias("n"))
    )
    others = (
        patterns.select("n", "models", F.explode("models").alias("a")).select("n", "a", F.explode("models").alias("b"))
        .filter(F.col("a.run_id") != F.col("b.run_id"))
        .select(F.col("a.run_id").alias("run_id"), F.col("b.run_id").alias("against"),
                F.col("a.right").alias("own"), F.col("b.right").alias("other"), "n")
    )
    own, other, n = F.col("own"), F.col("other"), F.col("n")
    counts = frozen.unionByName(others).groupBy("run_id", "against").agg(
        F.sum(n).alias("pairs"),
        F.sum(F.when(own & ~other, n).otherwise(0)).alias("only_run"),
        F.sum(F.when(other & ~own, n).otherwise(0)).alias("only_other"),
    )
    return counts.select(
        "run_id", "against", "pairs", "only_run", "only_other",
        ((F.col("only_run") - F.col("only_other")) / F.col("pairs")).alias("gain"),
        F.pandas_udf(_sign_test, "double")("only_run", "only_other").alias("p_value"),
    )


def _sign_test(wins: pd.Series, losses: pd.Series) -> pd.Series:
    return pd.Series([min(1.0, 2 * at_most_heads(min(w, l), w + l)) for w, l in zip(wins.tolist(), losses.tolist())],
                     dtype="float64")


def at_most_heads(heads: int, tosses: int) -> float:
    """The probability of at most ``heads`` heads (no more than half) in ``tosses`` fair coin tosses."""
    log_largest = (math.lgamma(tosses + 1) - math.lgamma(heads + 1) - math.lgamma(tosses - heads + 1)
                   - tosses * math.log(2))
    # Relative to the largest term, that of `heads` itself, until terms no longer change the sum.
    term = total = 1.0
    while heads > 0 and term > total * 1e-17:
        term *= heads / (tosses - heads + 1)
        total += term
        heads -= 1
    return math.exp(log_largest) * total


def accuracy_slices(verdicts: DataFrame, latest: DataFrame) -> DataFrame:
    """Accuracy of each tuned model by source, vote gap, number of prompt turns and longer branch.

    ``latest`` holds one row per pair_id. Every scored pair counts once in each dimension.
    """

    def characters(side: str) -> Column:
        return F.aggregate(conv.branch(F.col(side), F.col("prompt")), F.lit(0).cast("bigint"),
                           lambda total, t: total + F.length(t["content"]))

    chosen, rejected = F.col("chosen_chars"), F.col("rejected_chars")
    gaps = F.array(*[F.lit(gap) for gap in VOTE_GAPS])
    kinds = {
        "source": F.col("source"),
        "vote_gap": F.array_max(F.filter(gaps, lambda gap: gap < F.col("score_delta"))).cast("string"),
        "prompt_turns": F.size("prompt").cast("string"),
        "longer_branch": F.when(chosen > rejected, "chosen").when(chosen < rejected, "rejected").otherwise("equal"),
    }
    pairs = (
        filter_score_delta(latest)
        .withColumns({"chosen_chars": characters("chosen"), "rejected_chars": characters("rejected")})
        .select("pair_id", *[kind.alias(name) for name, kind in kinds.items()])
    )
    counts = (
        verdicts.filter(F.col("model_role") == "policy").join(pairs, "pair_id").groupBy("run_id", *kinds)
        .agg(F.count(F.lit(1)).alias("pairs"), F.count_if("right").alias("correct"))
    )
    slices = F.explode(F.array(*[F.struct(F.lit(k).alias("dimension"), F.col(k).alias("slice")) for k in kinds]))
    return (
        counts.select("run_id", "pairs", "correct", slices.alias("s"))
        .groupBy("run_id", "s.dimension", "s.slice").agg(F.sum("pairs").alias("pairs"), F.sum("correct").alias("correct"))
        .withColumn("accuracy", F.col("correct") / F.col("pairs"))
    )


def split_overlap(members: DataFrame, runs: DataFrame) -> DataFrame:
    """How many of a run's test pairs another run tested on too, or was trained on, for all ordered pairs of runs.

    ``members`` has the rows (load, pair_id, split) of every distinct load;
    ``runs`` names the ``load`` of each ``run_id``, which may have no rows.
    """

    def loads(split: str) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("split") == split, F.col("load"))))

    patterns = (
        members.distinct().groupBy("pair_id").agg(loads("test").alias("tested"), loads("train").alias("trained"))
        .filter(F.size("tested") > 0)
        .groupBy("tested", "trained").agg(F.count(F.lit(1)).alias("n"))
    )
    own = patterns.select(F.explode("tested").alias("load"), "tested", "trained", "n")
    sizes = own.groupBy("load").agg(F.sum("n").alias("test_pairs"))

    def shared(column: str) -> DataFrame:
        return own.select("load", F.explode(column).alias("other_load"), "n").groupBy("load", "other_load").agg(
            F.sum("n").alias(f"{column}_pairs"))

    everyone = runs.select(F.collect_list(F.struct(F.col("run_id").alias("other_run_id"), F.col("load").alias("other_load"))))
    grid = runs.select("run_id", "load", F.explode(everyone.scalar()).alias("o")).select("run_id", "load", "o.*")
    both = ["load", "other_load"]
    joined = grid.join(sizes, "load", "left").join(shared("tested"), both, "left").join(shared("trained"), both, "left")
    return joined.select(
        "run_id", "other_run_id",
        F.coalesce("test_pairs", F.lit(0)).alias("test_pairs"),
        F.coalesce("tested_pairs", F.lit(0)).alias("shared_test"),
        F.coalesce("trained_pairs", F.lit(0)).alias("seen_in_training"),
    )
