"""Jobs that run models over the loaded pairs and the generations table.

By default the deterministic stand-in models of ``pairloom.operators.inference``
are used; every job accepts a caller-supplied model with the same interface.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.functions import conv
from pairloom.operators import inference as inf
from pairloom.operators import turns
from pairloom.operators.prepare import first_rows
from pairloom.plans.evaluation import WORDS_SQL
from pairloom.plans.loading import LOADED_PAIRS_SQL, pairs, unique_generations
from pairloom.plans.profiling import RENDER_SQL


def _rendered_sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    rendered = turns.render_chat(pairs(spark, tables_dir))
    return inf.by_side(rendered, ["pair_id", "crawled_at"], F.col("chosen_text"), F.col("rejected_text"), "text")


def tokenize_truncate(spark: SparkSession, tables_dir: str, max_length: int = 4096, pad_to: int | None = None,
                      tokenizer=inf.standin_token_ids) -> DataFrame:
    sides = _rendered_sides(spark, tables_dir)
    return inf.tokenize_truncate(sides, "text", max_length, pad_to, tokenizer)


def token_logprobs(spark: SparkSession, tables_dir: str, model: str = "policy", language_model=None) -> DataFrame:
    tokens = tokenize_truncate(spark, tables_dir).drop("length")
    return inf.token_logprobs(tokens, model, language_model).select(
        "pair_id", "crawled_at", "side", "model", "token_ids", "logprobs"
    )


def reward_scores(spark: SparkSession, tables_dir: str, reward_model=inf.standin_reward) -> DataFrame:
    return _score_sides(pairs(spark, tables_dir), reward_model)


def _score_sides(rows: DataFrame, reward_model) -> DataFrame:
    sides = inf.by_side(
        rows, ["pair_id", "crawled_at"], conv.render(F.col("chosen")), conv.render(F.col("rejected")), "text"
    )
    return sides.select("pair_id", "crawled_at", "side", reward_model(F.col("text")).alias("score"))


def test_rows(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    """Test-split rows, or the first ``n`` of them in shuffled order (the evaluation caps)."""
    split = pairs(spark, tables_dir)
    if n is None:
        return split.filter(F.col("split") == "test")
    return first_rows(split, n, "test").drop("rank")


def generate_samples(spark: SparkSession, tables_dir: str, num_samples: int | None = None, seed: int = 42,
                     generator=None) -> DataFrame:
    return inf.generate_samples(test_rows(spark, tables_dir, num_samples), seed, generator)


def candidate_prompts(spark: SparkSession, tables_dir: str, num_prompts: int | None = None) -> DataFrame:
    """One prompt per distinct pair_id (its first row in shuffled order) of the test rows, or of the first n rows."""
    return test_rows(spark, tables_dir, num_prompts).groupBy("pair_id").agg(
        F.min("order_key").alias("order_key"), F.min_by("prompt", "crawled_at").alias("prompt"))


def generate_candidates(spark: SparkSession, tables_dir: str, num_prompts: int | None = None, k: int = 8,
                        seed: int = 42, generator=None) -> DataFrame:
    return inf.generate_candidates(candidate_prompts(spark, tables_dir, num_prompts), k, seed, generator)


def classify_texts(spark: SparkSession, tables_dir: str, classifier=inf.standin_classifier) -> DataFrame:
    unique = unique_generations(spark, tables_dir).filter(F.col("text").isNotNull())
    return inf.classify_texts(unique, classifier)


def embedding_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(origin, id, text): unique generations and test-split human reference texts, one per pair_id."""
    generated = (
        unique_generations(spark, tables_dir)
        .filter(F.col("text").isNotNull())
        .select(F.lit("generation").alias("origin"), F.col("gen_id").alias("id"), "text")
    )
    human = (
        turns.human_corpus(pairs(spark, tables_dir))
        .filter(F.col("split") == "test")
        .groupBy("pair_id")
        .agg(F.min_by("text", "crawled_at").alias("text"))
        .select(F.lit("human").alias("origin"), F.col("pair_id").alias("id"), "text")
    )
    return generated.unionByName(human)


def embed_texts(spark: SparkSession, tables_dir: str, embedder=inf.standin_embedder) -> DataFrame:
    return inf.embed_texts(embedding_inputs(spark, tables_dir), embedder)


def reward_accuracy(spark: SparkSession, tables_dir: str, max_samples: int | None = None,
                    reward_model=inf.standin_reward) -> DataFrame:
    return reward_accuracy_of(test_rows(spark, tables_dir, max_samples), reward_model)


def reward_accuracy_of(rows: DataFrame, reward_model=inf.standin_reward) -> DataFrame:
    """Reward agreement on whole conversations of the given pair rows."""
    deltas = rows.select(
        (reward_model(conv.render(F.col("chosen"))) - reward_model(conv.render(F.col("rejected")))).alias("delta")
    )
    return inf.accuracy_summary(deltas)


def first_turn_accuracy(spark: SparkSession, tables_dir: str, max_samples: int | None = None,
                        reward_model=inf.standin_reward) -> DataFrame:
    """Reward agreement on first replies; the cap applies before unusable rows are skipped."""
    return inf.first_turn_accuracy(test_rows(spark, tables_dir, max_samples), reward_model)


def score_generations(spark: SparkSession, tables_dir: str, num_samples: int | None = None,
                      reward_model=inf.standin_reward) -> DataFrame:
    samples = generate_samples(spark, tables_dir, num_samples)
    gen = reward_model(conv.render(conv.append_reply(F.col("prompt"), F.col("generated"))))
    human = reward_model(conv.render(conv.append_reply(F.col("prompt"), F.col("chosen_start"))))
    scored = samples.select("pair_id", "sample_idx", gen.alias("rm_score_generated"), human.alias("rm_score_chosen"))
    return scored.withColumn("rm_score_delta", F.col("rm_score_generated") - F.col("rm_score_chosen"))


# -- cross-check SQL (DuckDB, tables registered as views by name) ---------------------

# H(s): the first 8 hex digits of md5(s) as an integer, the basis of the stand-in models.
_H = "cast(concat('0x', substr(md5({s}), 1, 8)) as bigint)"

REWARD_SCORES_SQL = f"""
with p as ({LOADED_PAIRS_SQL}), r as (
  select pair_id, crawled_at, {RENDER_SQL.format(c='chosen')} as c, {RENDER_SQL.format(c='rejected')} as j from p
)
select pair_id, crawled_at, 'chosen' as side, ({_H.format(s='c')} % 33 - 16) / 4 as score from r
union all
select pair_id, crawled_at, 'rejected' as side, ({_H.format(s='j')} % 33 - 16) / 4 as score from r
"""

CLASSIFY_TEXTS_SQL = f"""
select gen_id, case when {_H.format(s='text')} % 2 = 0 then 'informal' else 'formal' end as label,
       0.5 + ({_H.format(s='text')} % 32) / 64 as score
from (select distinct on (gen_id) * from generations) g where text is not null
"""

_TEST = f"(select * from ({LOADED_PAIRS_SQL}) q where split = 'test')"
_IDS = "list_transform({w}, lambda w: ({h} % 1000)::integer)[1:4096]"

TOKENIZE_TRUNCATE_SQL = f"""
with p as ({LOADED_PAIRS_SQL}), s as (
  select pair_id, crawled_at, 'chosen' as side, {RENDER_SQL.format(c='chosen')} as text from p
  union all
  select pair_id, crawled_at, 'rejected' as side, {RENDER_SQL.format(c='rejected')} as text from p
), t as (select pair_id, crawled_at, side, {_IDS.format(w=WORDS_SQL.format(t='text'), h=_H.format(s='w'))} as ids from s)
select pair_id, crawled_at, side, ids as token_ids, len(ids)::integer as length from t
"""

TOKEN_LOGPROBS_SQL = f"""
with t as ({TOKENIZE_TRUNCATE_SQL})
select pair_id, crawled_at, side, 'policy' as model, token_ids,
       list_transform(range(2, len(token_ids) + 1), lambda i:
         -(1 + {_H.format(s="'policy:' || token_ids[i - 1]::varchar || ':' || token_ids[i]::varchar")} % 64) / 8)
         as logprobs
from t
"""

_GENERATE = ("case when coalesce(len({ws}), 0) = 0 then '' else array_to_string({ws}[({h} % len({ws})) + 1:"
             "({h} % len({ws})) + 32], ' ') end")
_LAST_WORDS = WORDS_SQL.format(t="prompt[-1].content")

GENERATE_SAMPLES_SQL = f"""
select pair_id, 0 as sample_idx, prompt,
       {_GENERATE.format(ws=_LAST_WORDS, h=_H.format(s="'42:' || pair_id::varchar || ':0'"))} as generated,
       coalesce(left(chosen[len(prompt) + 1].content, 200), '') as chosen_start
from {_TEST} t
"""

GENERATE_CANDIDATES_SQL = f"""
with f as (select pair_id, arg_min(prompt, crawled_at) as prompt from {_TEST} t group by pair_id),
c as (select pair_id, prompt, unnest(range(8)) as sample_idx from f)
select pair_id, sample_idx::integer as sample_idx,
       {_GENERATE.format(ws=_LAST_WORDS, h=_H.format(s="'42:' || pair_id::varchar || ':' || sample_idx::varchar"))}
         as text
from c
"""

_REWARD = "(" + _H.format(s="{t}") + " % 33 - 16) / 4"

REWARD_ACCURACY_SQL = f"""
with d as (select {_REWARD.format(t=RENDER_SQL.format(c='chosen'))} - {_REWARD.format(t=RENDER_SQL.format(c='rejected'))}
                  as delta from {_TEST} t)
select coalesce((count(*) filter (where delta > 0 and not isnan(delta))) / nullif(count(*), 0), 0.0) as accuracy,
       coalesce(avg(delta), 0.0) as mean_score_delta, count(*) as num_eval
from d
"""

FIRST_TURN_ACCURACY_SQL = f"""
with f as (
  select prompt,
         list_filter(chosen[len(prompt) + 1:], lambda t: t.role = 'assistant')[1] as c,
         list_filter(rejected[len(prompt) + 1:], lambda t: t.role = 'assistant')[1] as r
  from {_TEST} t
), d as (
  select c is not null and r is not null as usable,
         case when c is not null and r is not null then
           {_REWARD.format(t=RENDER_SQL.format(c='list_concat(prompt, [c])'))}
           - {_REWARD.format(t=RENDER_SQL.format(c='list_concat(prompt, [r])'))} end as delta
  from f
)
select coalesce((count(*) filter (where usable and delta > 0 and not isnan(delta)))
                / nullif(count(*) filter (where usable), 0), 0.0) as accuracy,
       coalesce(avg(delta) filter (where usable), 0.0) as mean_score_delta,
       count(*) filter (where usable) as num_eval, count(*) filter (where not usable) as skipped
from d
"""

SCORE_GENERATIONS_SQL = f"""
with s as ({GENERATE_SAMPLES_SQL}), r as (
  select pair_id, sample_idx,
         {_REWARD.format(t=RENDER_SQL.format(c="list_concat(prompt, [{'role': 'assistant', 'content': generated}])"))} as g,
         {_REWARD.format(t=RENDER_SQL.format(c="list_concat(prompt, [{'role': 'assistant', 'content': chosen_start}])"))} as h
  from s
)
select pair_id, sample_idx, g as rm_score_generated, h as rm_score_chosen, g - h as rm_score_delta from r
"""

_EMBED = ("list_transform(range(16), lambda j: len(list_filter({ws}, lambda w: " + _H.format(s="w") + " % 16 = j))::float)")

EMBED_TEXTS_SQL = f"""
with h as (
  select pair_id, arg_min(text, crawled_at) as text from (
    select pair_id, crawled_at, coalesce(list_filter(chosen, lambda t: t.role = 'assistant')[-1].content, '') as text
    from {_TEST} t
  ) x where text <> '' group by pair_id
)
select 'generation' as origin, gen_id as id, {_EMBED.format(ws=WORDS_SQL.format(t='text'))} as embedding
from (select distinct on (gen_id) * from generations) g where text is not null
union all
select 'human' as origin, pair_id as id, {_EMBED.format(ws=WORDS_SQL.format(t='text'))} as embedding from h
"""
