"""Batch inference over tables: tokenising, scoring, generating, classifying and embedding.

A model is anything callable as ``model(column) -> column``. Two kinds exist:

* deterministic stand-in models written as Spark expressions (``standin_*``),
  used to test the table side of inference without weights. They are built
  on ``H(s)``, the first 8 hex digits of md5(s) read as an integer, and say
  nothing about real model quality;
* ``batch_model``, which wraps a caller-supplied function over pandas Series
  (an ONNX session, a tokenizer, ...) in an Arrow-batched pandas UDF. The
  function is loaded once per task and fed whole Arrow batches.

The operators only assume the ``model(column)`` interface, so the same job
runs with either kind.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from pairloom.functions import conv
from pairloom.functions.text import let, md5_head, words

PAD_ID = 0


# ---------------------------------------------------------------------------
# Model wrappers
# ---------------------------------------------------------------------------


@dataclass
class batch_model:
    """Run ``load()``'s returned function over Arrow batches of one column.

    ``load`` is called once per task (a partition), not per row or batch, and
    must return a function mapping a pandas Series to a pandas Series of
    ``return_type`` values. Results must depend only on each input value, so
    retries and any batching give the same output.
    """

    load: Callable[[], Callable[[pd.Series], pd.Series]]
    return_type: DataType | str

    def __call__(self, col: Column) -> Column:
        load = self.load

        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            fn = load()
            for batch in batches:
                yield fn(batch)

        return F.pandas_udf(run, self.return_type)(col)


# ---------------------------------------------------------------------------
# Stand-in models as Spark expressions
# ---------------------------------------------------------------------------


def standin_token_ids(text: Column) -> Column:
    """Words of the text, each with id H(word) % 1000."""
    return F.transform(words(text), lambda w: (md5_head(w) % 1000).cast("int"))


def standin_language_model(model: str) -> Callable[[Column], Column]:
    """Log-probability of token i given the previous one: -(1 + H('model:prev:id') % 64) / 8."""

    def over(ids: Column) -> Column:
        n = F.size(ids)
        nxt = F.slice(ids, 2, F.greatest(n - 1, F.lit(0)))
        values = F.transform(
            nxt,
            lambda x, i: -(
                F.lit(1) + md5_head(F.concat_ws(":", F.lit(model), F.get(ids, i).cast("string"), x.cast("string"))) % 64
            ).cast("double")
            / 8.0,
        )
        return F.when(n > 1, values).otherwise(F.array().cast("array<double>"))

    def logprobs(ids: Column) -> Column:
        return let(ids, over)

    return logprobs


def standin_reward(text: Column) -> Column:
    """(H(text) % 33 - 16) / 4: coarse, so ties are common."""
    return ((md5_head(text) % 33) - 16).cast("double") / 4.0


def standin_classifier(text: Column) -> Column:
    h = md5_head(text)
    return F.struct(
        F.when(h % 2 == 0, F.lit("informal")).otherwise(F.lit("formal")).alias("label"),
        (F.lit(0.5) + (h % 32).cast("double") / 64.0).alias("score"),
    )


def standin_embedder(text: Column, dims: int = 16) -> Column:
    def counts(hashes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.lit(dims - 1)),
            lambda j: F.size(F.filter(hashes, lambda h: h == j)).cast("float"),
        )

    return let(F.transform(words(text), lambda w: (md5_head(w) % dims).cast("int")), counts)


def standin_generator(seed: int = 42, max_words: int = 32):
    """Up to ``max_words`` consecutive words of the last prompt turn from a seeded start word."""

    def generate(prompt: Column, pair_id: Column, sample_idx: Column) -> Column:
        key = md5_head(F.concat_ws(":", F.lit(str(seed)), pair_id.cast("string"), sample_idx.cast("string")))

        def pick(ws: Column) -> Column:
            w = F.coalesce(F.size(ws), F.lit(0))
            start = key % F.greatest(w, F.lit(1))
            text = F.array_join(F.slice(ws, (start + 1).cast("int"), max_words), " ")
            return F.when(w > 0, text).otherwise(F.lit(""))

        return let(words(F.try_element_at(prompt, F.lit(-1))["content"]), pick)

    return generate


# ---------------------------------------------------------------------------
# Operators
# ---------------------------------------------------------------------------


def by_side(df: DataFrame, keys: list[str], chosen: Column, rejected: Column, value: str) -> DataFrame:
    """One row per input row and side ('chosen', 'rejected')."""
    return df.select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.lit("chosen").alias("side"), chosen.alias(value)),
                F.struct(F.lit("rejected").alias("side"), rejected.alias(value)),
            )
        ).alias("__s"),
    ).select(*keys, "__s.side", f"__s.{value}")


def tokenize_truncate(texts: DataFrame, text_col: str = "text", max_length: int = 4096,
                      pad_to: int | None = None, tokenizer=standin_token_ids, pad_id: int = PAD_ID) -> DataFrame:
    """Token ids cut to ``max_length``; with ``pad_to``, left-padded with ``pad_id``.

    Tokenizers without a pad token usually pad with their end-of-sequence id;
    pass it as ``pad_id`` (scoring then ignores those ids as padding too).
    """
    ids = F.slice(tokenizer(F.col(text_col)), 1, max_length)
    out = texts.withColumn("token_ids", ids).withColumn("length", F.size("token_ids"))
    if pad_to is not None:
        pad = F.array_repeat(F.lit(pad_id), F.greatest(F.lit(pad_to) - F.col("length"), F.lit(0)))
        out = out.withColumn("token_ids", F.concat(pad, F.col("token_ids")))
    return out.drop(text_col)


def token_logprobs(tokens: DataFrame, model: str = "policy", language_model=None) -> DataFrame:
    lm = language_model or standin_language_model(model)
    return tokens.withColumn("model", F.lit(model)).withColumn("logprobs", lm(F.col("token_ids")))


def reward_scores(conversations: DataFrame, conv_col: str, reward_model=standin_reward,
                  prefix: str = conv.DEFAULT_TURN_PREFIX, suffix: str = conv.DEFAULT_TURN_SUFFIX) -> Column:
    """Score column for a conversation column rendered without the open header."""
    return reward_model(conv.render(F.col(conv_col), prefix, suffix))


def generate_samples(rows: DataFrame, seed: int = 42, generator=None) -> DataFrame:
    """One continuation per prompt (sample_idx 0), with the chosen opening alongside."""
    gen = generator or standin_generator(seed)
    return rows.select(
        "pair_id",
        F.lit(0).alias("sample_idx"),
        "prompt",
        gen(F.col("prompt"), F.col("pair_id"), F.lit(0)).alias("generated"),
        conv.chosen_start(F.col("prompt"), F.col("chosen")).alias("chosen_start"),
    )


def generate_candidates(prompts: DataFrame, k: int = 8, seed: int = 42, generator=None) -> DataFrame:
    """k continuations per prompt; rows are (pair_id, sample_idx, text)."""
    gen = generator or standin_generator(seed)
    expanded = prompts.select("pair_id", "prompt", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("sample_idx"))
    return expanded.select(
        "pair_id", F.col("sample_idx").cast("int"), gen(F.col("prompt"), F.col("pair_id"), F.col("sample_idx")).alias("text")
    )


def classify_texts(gens: DataFrame, classifier=standin_classifier) -> DataFrame:
    return gens.select("gen_id", classifier(F.col("text")).alias("p")).select("gen_id", "p.label", "p.score")


def embed_texts(texts: DataFrame, embedder=standin_embedder) -> DataFrame:
    """(origin, id, text) rows to (origin, id, embedding)."""
    return texts.select("origin", "id", embedder(F.col("text")).alias("embedding"))


def accuracy_summary(deltas: DataFrame, delta_col: str = "delta") -> DataFrame:
    """accuracy (share of delta > 0, NaN not counted), mean delta and count; zeros for no rows."""
    d = F.col(delta_col)
    n = F.count(F.lit(1))
    return deltas.agg(
        F.coalesce(F.try_divide(F.count_if(F.coalesce((d > 0) & ~F.isnan(d), F.lit(False))), n), F.lit(0.0))
        .cast("double")
        .alias("accuracy"),
        F.coalesce(F.avg(d), F.lit(0.0)).cast("double").alias("mean_score_delta"),
        n.cast("bigint").alias("num_eval"),
    )


def first_turn_accuracy(rows: DataFrame, reward_model=standin_reward) -> DataFrame:
    """Reward agreement on prompt + first assistant reply of each branch; rows without one are skipped.

    ``rows`` are pairs already cut to the evaluation cap, so the cap applies
    before skipping and skipped rows leave the denominator.
    """
    from pairloom.operators.turns import first_turn_pairs

    firsts = first_turn_pairs(rows, keep_unusable=True)
    kept = F.col("usable")
    delta = F.when(kept, reward_model(conv.render(F.col("chosen"))) - reward_model(conv.render(F.col("rejected"))))
    d = F.col("delta")
    n = F.count_if(kept)
    return firsts.select("usable", delta.alias("delta")).agg(
        F.coalesce(F.try_divide(F.count_if(kept & F.coalesce((d > 0) & ~F.isnan(d), F.lit(False))), n), F.lit(0.0))
        .cast("double").alias("accuracy"),
        F.coalesce(F.avg(F.when(kept, d)), F.lit(0.0)).cast("double").alias("mean_score_delta"),
        n.cast("bigint").alias("num_eval"),
        F.count_if(~kept).cast("bigint").alias("skipped"),
    )


def tokenizer_model(tokenizer_json: str, add_special_tokens: bool = False) -> batch_model:
    """A subword tokenizer from the ``tokenizers`` library as a model over text columns.

    ``tokenizer_json`` is the serialised tokenizer (the content of a
    ``tokenizer.json`` file), so it travels with the task and needs no shared
    file system. Each task builds the tokenizer once and encodes whole Arrow
    batches with ``encode_batch``; the result is ``array<int>`` of token ids.
    """

    def load():
        from tokenizers import Tokenizer

        tok = Tokenizer.from_str(tokenizer_json)

        def encode(texts: pd.Series) -> pd.Series:
            values = texts.tolist()
            present = [t for t in values if t is not None]
            encoded = iter(tok.encode_batch(present, add_special_tokens=add_special_tokens)) if present else iter(())
            return pd.Series([next(encoded).ids if t is not None else None for t in values], dtype=object)

        return encode

    return batch_model(load, "array<int>")
