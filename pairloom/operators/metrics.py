"""Evaluation metrics over scored sequences, generations and tone predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.functions import conv
from pairloom.functions.text import let
from pairloom.operators.inference import PAD_ID

NAN = float("nan")


def _used_logprobs(ids: Column, logprobs: Column, pad_id: int = PAD_ID) -> Column:
    """Log-probabilities of positions i >= 1 whose token is not the pad id (logprobs[i-1] predicts ids[i])."""
    tail = F.slice(ids, 2, F.greatest(F.size(ids) - 1, F.lit(0)))
    paired = F.zip_with(tail, logprobs, lambda i, lp: F.when(i.isNotNull() & (i != pad_id), F.struct(lp.alias("lp"))))
    return F.transform(F.filter(paired, lambda x: x.isNotNull()), lambda x: x["lp"])


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, v: acc + F.coalesce(v, F.lit(NAN)))


def sequence_logprob(seq: DataFrame, pad_id: int = PAD_ID, extra: tuple[str, ...] = ()) -> DataFrame:
    """Mean log-probability per scored sequence over non-pad tokens after the first, with any ``extra`` input columns."""
    ids = F.col("token_ids")
    tail = F.slice(ids, 2, F.greatest(F.size(ids) - 1, F.lit(0)))
    def average(used: Column) -> Column:
        n_used = F.size(used)
        return F.when(n_used > 0, F.try_divide(_sum(used), n_used)).otherwise(F.lit(NAN))

    mean = F.when(F.col("logprobs").isNull(), F.lit(None).cast("double")).otherwise(
        let(_used_logprobs(ids, F.col("logprobs"), pad_id), average)
    )
    return seq.select(
        "score_id",
        "run_id",
        "model_role",
        "pair_id",
        "side",
        F.size(F.filter(tail, lambda i: i != pad_id)).cast("int").alias("tokens_used"),
        mean.alias("mean_logprob"),
        *extra,
    )


def _side_value(side: str, value: str) -> Column:
    """The value of the lowest score_id row of one side within a group (null if the side is absent)."""
    return F.min(F.when(F.col("side") == side, F.struct(F.col("score_id"), F.col(value).alias("v"))))


def strictly_greater(a: Column, b: Column) -> Column:
    """a > b, false when either is null or NaN (Spark orders NaN above all numbers)."""
    return F.coalesce((a > b) & ~F.isnan(a) & ~F.isnan(b), F.lit(False))


def logprob_accuracy(seq_means: DataFrame) -> DataFrame:
    """Per run: pairs where the policy's chosen mean log-probability beats the rejected one.

    A run whose pairs all lack a side has no pairs and an accuracy of 0.
    """
    policy = seq_means.filter(F.col("model_role") == "policy")
    per_pair = policy.groupBy("run_id", "pair_id").agg(
        _side_value("chosen", "mean_logprob").alias("c"), _side_value("rejected", "mean_logprob").alias("r")
    )
    complete = F.col("c").isNotNull() & F.col("r").isNotNull()
    correct = complete & strictly_greater(F.col("c.v"), F.col("r.v"))
    return per_pair.groupBy("run_id").agg(
        F.count_if(complete).alias("pairs"), F.count_if(correct).alias("correct")
    ).withColumn("accuracy", F.coalesce(F.try_divide(F.col("correct"), F.col("pairs")), F.lit(0.0)).cast("double"))


def best_of_n(candidates: DataFrame) -> DataFrame:
    """Best and worst scored candidate per (run_id, pair_id), all scores descending and the spread.

    Candidates are ordered by score descending, stably in sample_idx order:
    the best is the highest score with the lowest sample_idx, the worst the
    lowest score with the highest sample_idx.
    """
    s, i, g = F.col("rm_score"), F.col("sample_idx"), F.col("gen_id")
    item = F.struct(i.alias("idx"), F.col("text").alias("text"), s.alias("score"))
    agg = candidates.groupBy("run_id", "pair_id").agg(
        F.count(F.lit(1)).cast("int").alias("n"),
        F.max_by(item, F.struct(s, -i, -g)).alias("best"),
        F.min_by(item, F.struct(s, -i, -g)).alias("worst"),
        F.sort_array(F.collect_list(s), asc=False).alias("all_scores"),
    )
    return agg.select(
        "run_id",
        "pair_id",
        "n",
        F.col("best.idx").alias("best_idx"),
        F.col("best.text").alias("best_text"),
        F.col("best.score").alias("best_score"),
        F.col("worst.idx").alias("worst_idx"),
        F.col("worst.text").alias("worst_text"),
        F.col("worst.score").alias("worst_score"),
        "all_scores",
        (F.col("best.score") - F.col("worst.score")).alias("score_spread"),
    )


def mean_spread(bon: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run of the registry: its configured N, the number of best-of-N groups and their mean spread."""
    per_run = bon.groupBy("run_id").agg(F.count(F.lit(1)).alias("groups"), F.avg("score_spread").alias("mean_spread"))
    return runs.select("run_id", F.col("best_of_n").cast("int").alias("n")).join(per_run, "run_id", "left").select(
        "run_id", "n", F.coalesce(F.col("groups"), F.lit(0)).cast("bigint").alias("groups"), "mean_spread"
    )


def informal_value(label: Column, score: Column) -> Column:
    """score when the lower-cased label contains 'informal', else 1 - score."""
    return F.when(F.lower(label).contains("informal"), score).otherwise(F.lit(1.0) - score)


def informality(labels: DataFrame, gen_runs: DataFrame) -> DataFrame:
    """Mean informal probability per (run_id, classifier); ``gen_runs`` has one row per gen_id."""
    scored = labels.filter(F.col("score").isNotNull()).join(gen_runs.select("gen_id", "run_id"), "gen_id")
    return scored.groupBy("run_id", "classifier").agg(
        F.count(F.lit(1)).alias("num_texts"),
        F.avg(informal_value(F.col("label"), F.col("score"))).alias("mean_informal_prob"),
    )


def preview_generations(samples: DataFrame, latest: DataFrame) -> DataFrame:
    """Sample generations beside their prompt's last turn and the human chosen opening."""
    pairs = latest.select("pair_id", "prompt", "chosen")
    return samples.join(pairs, "pair_id").select(
        "gen_id",
        "pair_id",
        F.substring(F.try_element_at(F.col("prompt"), F.lit(-1))["content"], 1, 150).alias("prompt_last"),
        F.substring(F.col("text"), 1, 300).alias("generated"),
        conv.chosen_start(F.col("prompt"), F.col("chosen")).alias("chosen"),
        "rm_score",
    )
