"""Jobs that profile, preview and export the loaded pairs, and per-pair projections."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.operators import profile, turns
from pairloom.plans.evaluation import UNIQUE_GENERATIONS_SQL, WORDS_SQL
from pairloom.plans.loading import LOADED_PAIRS_SQL, latest_pairs, loaded_pairs, pairs, unique_generations
from pairloom.session import new_table_path

log = logging.getLogger(__name__)


# -- per-pair projections -------------------------------------------------------------


def branch_turns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return turns.branch_turns(pairs(spark, tables_dir))


def first_turn_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return turns.first_turn_pairs(pairs(spark, tables_dir)).select(*turns.KEY, "chosen", "rejected")


def last_assistant_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return turns.last_assistant_text(pairs(spark, tables_dir))


def human_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return turns.human_corpus(pairs(spark, tables_dir)).select("pair_id", "crawled_at", "split", "order_key", "text")


def chosen_start(spark: SparkSession, tables_dir: str, length: int = 200) -> DataFrame:
    return turns.chosen_start(pairs(spark, tables_dir), length)


def turn_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return turns.turn_counts(pairs(spark, tables_dir))


def approx_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return turns.approx_tokens(pairs(spark, tables_dir))


def render_chat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return turns.render_chat(pairs(spark, tables_dir))


def append_reply(spark: SparkSession, tables_dir: str) -> DataFrame:
    unique = unique_generations(spark, tables_dir).filter(F.col("text").isNotNull())
    return turns.append_reply(unique, latest_pairs(spark, tables_dir))


# -- profiles -----------------------------------------------------------------------


def distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.chosen_token_distribution(pairs(spark, tables_dir))


def dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.dataset_profile(pairs(spark, tables_dir))


def inspect_dataset(spark: SparkSession, tables_dir: str, source: str | None = None, show_samples: int = 2) -> DataFrame:
    """The inspection job: load for a source, report split sizes and previews, return the length profile."""
    result = loaded_pairs(spark, tables_dir, source=source)
    for row in result.pairs.groupBy("split").count().collect():
        log.info("split %s: %d pairs", row["split"], row["count"])
    if show_samples > 0:
        for row in profile.preview_pairs(result.pairs, show_samples).collect():
            log.info("preview %s #%d: %s", row["split"], row["rank"], row.asDict(recursive=True))
    return profile.dataset_profile(result.pairs)


def preview_pairs(spark: SparkSession, tables_dir: str, show: int = 2) -> DataFrame:
    return profile.preview_pairs(pairs(spark, tables_dir), show)


def dry_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.dry_run_summary(pairs(spark, tables_dir))


def over_length_pairs(spark: SparkSession, tables_dir: str, max_length: int = 2048) -> DataFrame:
    return profile.over_length_pairs(pairs(spark, tables_dir), max_length)


def top_threads(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return profile.top_threads(pairs(spark, tables_dir), k)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.source_mix(pairs(spark, tables_dir))


def approx_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_length_quantiles(pairs(spark, tables_dir))


def split_prompt_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.split_prompt_leakage(pairs(spark, tables_dir))


def pair_shape_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.pair_shape_audit(pairs(spark, tables_dir))


def generation_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.generation_length_profile(unique_generations(spark, tables_dir))


# -- exports for trainers -----------------------------------------------------------


def export_splits(df: DataFrame, output: str, fmt: str = "parquet") -> DataFrame:
    """Write one folder per split (``split=train``, ``split=test``) as Parquet or JSON lines."""
    df.write.mode("errorifexists").partitionBy("split").format(fmt).save(output)
    return df.sparkSession.read.schema(df.schema).format(fmt).load(output).select(*df.columns)


def prepare_sft_splits(spark: SparkSession, tables_dir: str, literal: bool = False, output: str | None = None,
                       fmt: str = "parquet") -> DataFrame:
    messages = turns.sft_messages(pairs(spark, tables_dir), literal)
    return export_splits(messages, output or new_table_path(spark, "sft_splits"), fmt)


def prepare_preference_splits(spark: SparkSession, tables_dir: str, output: str | None = None,
                              fmt: str = "parquet") -> DataFrame:
    prefs = pairs(spark, tables_dir).select("pair_id", "split", "prompt", "chosen", "rejected")
    return export_splits(prefs, output or new_table_path(spark, "preference_splits"), fmt)



# -- cross-check SQL (DuckDB, tables registered as views by name) ---------------------

_LOADED = f"({LOADED_PAIRS_SQL})"
_TOKENS = "(coalesce(list_sum(list_transform({c}, lambda t: length(t.content))), 0) // 4)"
_BRANCH = "{side}[len(prompt) + 1:]"

TURN_COUNTS_SQL = f"""
select pair_id, crawled_at, split, len(prompt)::integer as prompt_turns, len(chosen)::integer as chosen_turns,
       len(rejected)::integer as rejected_turns
from {_LOADED} p
"""

APPROX_TOKENS_SQL = f"""
select pair_id, crawled_at, split, {_TOKENS.format(c='prompt')} as prompt_tokens,
       {_TOKENS.format(c='chosen')} as chosen_tokens, {_TOKENS.format(c='rejected')} as rejected_tokens
from {_LOADED} p
"""

DISTRIBUTION_SQL = f"""
with t as (select split, {_TOKENS.format(c='chosen')} as v from {_LOADED} p)
select split, count(*) as n, min(v) as min, list_sort(list(v))[count(*) // 4 + 1] as p25,
       list_sort(list(v))[count(*) // 2 + 1] as p50, list_sort(list(v))[3 * count(*) // 4 + 1] as p75,
       max(v) as max, sum(v) / count(*) as mean
from t group by split
"""

DATASET_PROFILE_SQL = f"""
with t as (
  select split, unnest([
    {{'field': 'prompt', 'measure': 'turns', 'v': len(prompt)}},
    {{'field': 'chosen', 'measure': 'turns', 'v': len(chosen)}},
    {{'field': 'rejected', 'measure': 'turns', 'v': len(rejected)}},
    {{'field': 'prompt', 'measure': 'approx_tokens', 'v': {_TOKENS.format(c='prompt')}}},
    {{'field': 'chosen', 'measure': 'approx_tokens', 'v': {_TOKENS.format(c='chosen')}}},
    {{'field': 'rejected', 'measure': 'approx_tokens', 'v': {_TOKENS.format(c='rejected')}}}
  ]) as m
  from {_LOADED} p
), f as (select split, m.field as field, m.measure as measure, m.v::bigint as v from t)
select split, field, measure, count(*) as n, min(v) as min, list_sort(list(v))[count(*) // 4 + 1] as p25,
       list_sort(list(v))[count(*) // 2 + 1] as p50, list_sort(list(v))[3 * count(*) // 4 + 1] as p75,
       max(v) as max, sum(v) / count(*) as mean
from f group by split, field, measure
"""

OVER_LENGTH_PAIRS_SQL = f"""
with t as (select split, {_TOKENS.format(c='chosen')} > 2048 as c, {_TOKENS.format(c='rejected')} > 2048 as r
           from {_LOADED} p)
select split, count(*) as rows, count(*) filter (where c) as chosen_over, count(*) filter (where r) as rejected_over,
       count(*) filter (where c or r) as either_over, (count(*) filter (where c or r)) / count(*) as over_share
from t group by split
"""

SOURCE_MIX_SQL = f"""
select source, split, count(*) as rows, avg(score_delta) as mean_delta, max(score_delta) as max_delta
from {_LOADED} p group by source, split
"""

TOP_THREADS_SQL = f"""
with per as (
  select thread_id, count(*) as rows, count(*) filter (where split = 'test') as test_rows from {_LOADED} p
  group by thread_id
)
select row_number() over (order by rows desc, thread_id)::integer as rank, thread_id, rows, test_rows,
       rows / (select count(*) from {_LOADED} q) as share
from per order by rows desc, thread_id limit 10
"""

DRY_RUN_SUMMARY_SQL = f"""
select split, count(*) as rows,
       arg_min(len(prompt), (order_key, crawled_at))::integer as prompt_turns,
       arg_min(len(chosen), (order_key, crawled_at))::integer as chosen_turns,
       arg_min(len(rejected), (order_key, crawled_at))::integer as rejected_turns,
       arg_min(coalesce(left(prompt[1].content, 120), ''), (order_key, crawled_at)) as first_prompt_text
from {_LOADED} p group by split
"""

PAIR_SHAPE_AUDIT_SQL = f"""
with b as (
  select split, prompt, chosen, rejected, {_BRANCH.format(side='chosen')} as cb, {_BRANCH.format(side='rejected')} as rb
  from {_LOADED} p
)
select split, count(*) as rows, count(*) filter (where len(rb) = 0) as empty_rejected,
       count(*) filter (where len(cb) = 0 or cb[1].role <> 'assistant') as chosen_not_assistant_first,
       count(*) filter (where len(list_filter(cb, lambda t: t.role = 'assistant')) > 0
                         and len(list_filter(rb, lambda t: t.role = 'assistant')) > 0) as first_turn_usable,
       count(*) filter (where len(list_filter(prompt || chosen || rejected,
                         lambda t: t.role not in ('system', 'user', 'assistant'))) > 0) as odd_roles
from b group by split
"""

RENDER_SQL = ("coalesce(array_to_string(list_transform({c}, lambda t: '<|im_start|>' || t.role || chr(10) || t.content "
           "|| '<|im_end|>' || chr(10)), ''), '')")

BRANCH_TURNS_SQL = f"""
select pair_id, crawled_at, split, {_BRANCH.format(side='chosen')} as chosen_branch,
       {_BRANCH.format(side='rejected')} as rejected_branch
from {_LOADED} p
"""

FIRST_TURN_PAIRS_SQL = f"""
with f as (
  select pair_id, crawled_at, split, prompt,
         list_filter({_BRANCH.format(side='chosen')}, lambda t: t.role = 'assistant')[1] as c,
         list_filter({_BRANCH.format(side='rejected')}, lambda t: t.role = 'assistant')[1] as r
  from {_LOADED} p
)
select pair_id, crawled_at, split, list_concat(prompt, [c]) as chosen, list_concat(prompt, [r]) as rejected
from f where c is not null and r is not null
"""

LAST_ASSISTANT_TEXT_SQL = f"""
select pair_id, crawled_at, split,
       coalesce(list_filter(chosen, lambda t: t.role = 'assistant')[-1].content, '') as text
from {_LOADED} p
"""

HUMAN_CORPUS_SQL = f"""
select * from (
  select pair_id, crawled_at, split, order_key,
         coalesce(list_filter(chosen, lambda t: t.role = 'assistant')[-1].content, '') as text
  from {_LOADED} p
) h where text <> ''
"""

CHOSEN_START_SQL = f"""
select pair_id, crawled_at, split, coalesce(left(chosen[len(prompt) + 1].content, 200), '') as chosen_start
from {_LOADED} p
"""

RENDER_CHAT_SQL = f"""
select pair_id, crawled_at, split,
       {RENDER_SQL.format(c='prompt')} || '<|im_start|>assistant' || chr(10) as prompt_text,
       {RENDER_SQL.format(c='chosen')} as chosen_text, {RENDER_SQL.format(c='rejected')} as rejected_text
from {_LOADED} p
"""

# Word counts use the same whitespace rule as the jobs; generations are one row per gen_id.
GENERATION_LENGTH_PROFILE_SQL = f"""
with g as (select run_id, kind, len({WORDS_SQL.format(t='text')})::bigint as v
           from {UNIQUE_GENERATIONS_SQL} u where text is not null)
select run_id, kind, count(*) as n, count(*) filter (where v = 0) as empty, min(v) as min,
       list_sort(list(v))[count(*) // 4 + 1] as p25, list_sort(list(v))[count(*) // 2 + 1] as p50,
       list_sort(list(v))[3 * count(*) // 4 + 1] as p75, max(v) as max, sum(v) / count(*) as mean
from g group by run_id, kind
"""

SPLIT_PROMPT_LEAKAGE_SQL = f"""
select prompt, count(*) filter (where split = 'train') as train_rows, count(*) filter (where split = 'test') as test_rows,
       count(distinct thread_id) as threads
from {_LOADED} p group by prompt
having count(*) filter (where split = 'train') > 0 and count(*) filter (where split = 'test') > 0
"""
