"""Jobs that compute evaluation metrics from the scored and generated tables of runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.operators import comparisons, diversity, metrics, objectives, passages, reward, turns
from pairloom.operators import mauve as mauve_op
from pairloom.operators.inference import standin_embedder
from pairloom.plans.loading import latest_pairs, loaded_pairs, pairs, unique_generations
from pairloom.session import broadcast_if_small, materialize, new_table_path, read_table


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate generations with text, one row per gen_id."""
    return unique_generations(spark, tables_dir).filter(
        (F.col("kind") == "candidate") & F.col("text").isNotNull()
    )


def _losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return broadcast_if_small(objectives.run_losses(_table(spark, tables_dir, "eval_runs")))


def _scored_pairs(spark: SparkSession, tables_dir: str, length_normalize: bool = False) -> DataFrame:
    return objectives.scored_pairs(_table(spark, tables_dir, "seq_logprobs"), _losses(spark, tables_dir),
                                   length_normalize)


# -- scored sequences and objectives ------------------------------------------------


def sequence_logprob(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.sequence_logprob(_table(spark, tables_dir, "seq_logprobs"))


def logprob_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.logprob_accuracy(sequence_logprob(spark, tables_dir))


def tuning_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether tuning helped: each tuned model against its frozen base and every other run on shared pairs."""
    return comparisons.tuning_gain(comparisons.pair_verdicts(_table(spark, tables_dir, "seq_logprobs")))


def accuracy_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where tuned models prefer the wrong side, by source, vote gap, prompt depth and longer branch."""
    verdicts = comparisons.pair_verdicts(_table(spark, tables_dir, "seq_logprobs"))
    return comparisons.accuracy_slices(verdicts, latest_pairs(spark, tables_dir))


def train_reward_model(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Fit a reward model on the train pairs, save its weights, and report how well it ranks the pairs of each split.

    ``reward.saved_reward_model`` turns the table at ``output`` into a model for the evaluation jobs.
    """
    differences = materialize(reward.feature_differences(pairs(spark, tables_dir)), "reward_features")
    weights = reward.fit_weights(differences.filter(F.col("split") == "train"))
    saved = spark.createDataFrame(list(enumerate(weights)), "feature int, weight double")
    saved.write.mode("errorifexists").parquet(output or new_table_path(spark, "reward_model"))
    return reward.preference_summary(differences, weights)


def completion_logprob(spark: SparkSession, tables_dir: str, ld_alpha: float | None = None) -> DataFrame:
    return objectives.completion_logprob(_table(spark, tables_dir, "seq_logprobs"), ld_alpha)


def preference_loss(spark: SparkSession, tables_dir: str, length_normalize: bool = False) -> DataFrame:
    return objectives.preference_loss(_scored_pairs(spark, tables_dir, length_normalize)).select(
        "run_id", "loss_type", "beta", "pairs", "skipped", "mean_loss", "mean_margin", "accuracy"
    )


def sft_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return objectives.sft_loss(_table(spark, tables_dir, "seq_logprobs"))


def mixed_loss(spark: SparkSession, tables_dir: str, length_normalize: bool = False) -> DataFrame:
    return objectives.mixed_loss(_scored_pairs(spark, tables_dir, length_normalize))


def lowest_margin_pairs(spark: SparkSession, tables_dir: str, k: int = 20, length_normalize: bool = False) -> DataFrame:
    return objectives.lowest_margin_pairs(_scored_pairs(spark, tables_dir, length_normalize), k)


def length_bias_probe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return objectives.length_bias_probe(pairs(spark, tables_dir))


# -- generations --------------------------------------------------------------------


def best_of_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    gens = unique_generations(spark, tables_dir)
    return metrics.best_of_n(gens.filter((F.col("kind") == "candidate") & F.col("rm_score").isNotNull()))


def mean_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.mean_spread(best_of_n(spark, tables_dir), _table(spark, tables_dir, "eval_runs"))


def informality(spark: SparkSession, tables_dir: str) -> DataFrame:
    gens = unique_generations(spark, tables_dir).select("gen_id", "run_id")
    return metrics.informality(_table(spark, tables_dir, "text_labels"), gens).select(
        "run_id", "classifier", "num_texts", "mean_informal_prob"
    )


def preview_generations(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    gens = unique_generations(spark, tables_dir).filter(F.col("kind") == "sample")
    if run_id is not None:
        gens = gens.filter(F.col("run_id") == run_id)
    return metrics.preview_generations(gens, latest_pairs(spark, tables_dir))


def word_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diversity.word_tokens(unique_generations(spark, tables_dir).filter(F.col("text").isNotNull()))


def ngrams(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    return diversity.ngram_rows(word_tokens(spark, tables_dir), n)


def generation_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diversity.generation_groups(candidates(spark, tables_dir))


def distinct_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diversity.distinct_n(candidates(spark, tables_dir))


def approx_distinct_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diversity.approx_distinct_ngrams(candidates(spark, tables_dir))


def self_bleu(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diversity.self_bleu(candidates(spark, tables_dir))


def diversity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diversity.diversity_report(candidates(spark, tables_dir))


# -- memorisation -------------------------------------------------------------------


def _corpus_texts(spark: SparkSession, tables_dir: str, max_docs: int | None, **load_args) -> DataFrame:
    return diversity.corpus_texts(turns.human_corpus(pairs(spark, tables_dir, **load_args)), max_docs)


def corpus_ngrams(spark: SparkSession, tables_dir: str, n: int = 8, max_docs: int | None = None) -> DataFrame:
    return diversity.corpus_ngrams(_corpus_texts(spark, tables_dir, max_docs), n)


def training_overlap(spark: SparkSession, tables_dir: str, n: int = 8, max_docs: int | None = None) -> DataFrame:
    return training_overlap_from(spark, tables_dir, candidates(spark, tables_dir), n, max_docs)


def training_overlap_from(spark: SparkSession, tables_dir: str, cands: DataFrame, n: int = 8,
                          max_docs: int | None = None, **load_args) -> DataFrame:
    """Overlap of the given candidate texts with the training corpus of a load, whose gram set is written once."""
    grams, texts_used = corpus_gram_set(spark, tables_dir, n, max_docs, **load_args)
    return diversity.training_overlap(cands, grams, texts_used, n)


def corpus_gram_set(spark: SparkSession, tables_dir: str, n: int = 8, max_docs: int | None = None,
                    **load_args) -> tuple[DataFrame, int]:
    """The distinct n-grams of a load's training replies, and the number of replies they are from."""
    load = loaded_pairs(spark, tables_dir, **load_args)
    if (n, max_docs) not in load.gram_sets:
        texts = _corpus_texts(spark, tables_dir, max_docs, **load_args)
        load.gram_sets[n, max_docs] = materialize(diversity.corpus_ngrams(texts, n), "corpus_ngrams"), texts.count()
    return load.gram_sets[n, max_docs]


def training_overlap_hashed(spark: SparkSession, tables_dir: str, n: int = 8, max_docs: int | None = None) -> DataFrame:
    texts = _corpus_texts(spark, tables_dir, max_docs)
    keys = materialize(diversity.corpus_fingerprints(texts, n), "corpus_fingerprints")
    return diversity.training_overlap_hashed(candidates(spark, tables_dir), keys, texts.count(), n)


def copied_passages(spark: SparkSession, tables_dir: str, n: int = 8) -> DataFrame:
    """What models memorised: each generation's longest passage from a human training reply, and the pair it is from."""
    corpus = turns.human_corpus(pairs(spark, tables_dir)).filter(F.col("split") == "train").select("pair_id", "text")
    texts = unique_generations(spark, tables_dir).filter(F.col("text").isNotNull())
    return passages.copied_passages(texts, corpus, n)


# -- distribution similarity --------------------------------------------------------


def human_test_replies(spark: SparkSession, tables_dir: str, **load_args) -> DataFrame:
    """``id, text`` of the human replies of a load's test pairs, the references for generated texts."""
    replies = turns.human_corpus(pairs(spark, tables_dir, **load_args)).filter(F.col("split") == "test")
    return replies.select(F.col("pair_id").alias("id"), "text")


def mauve(spark: SparkSession, tables_dir: str, embedder=standin_embedder) -> DataFrame:
    """MAUVE per run: each run's candidate texts against the human test replies."""
    human = human_test_replies(spark, tables_dir)
    generated = candidates(spark, tables_dir).select("run_id", F.col("gen_id").alias("id"), "text")
    return mauve_op.mauve(generated, human, embedder)


# -- cross-check SQL (DuckDB, tables registered as views by name) ---------------------

_USED = ("list_transform(list_filter(list_zip(token_ids[2:], logprobs), lambda z: z[1] <> 0), lambda z: z[2])")

SEQUENCE_LOGPROB_SQL = f"""
select score_id, run_id, model_role, pair_id, side,
       len(list_filter(token_ids[2:], lambda i: i <> 0))::integer as tokens_used,
       case when logprobs is null then null
            when len({_USED}) = 0 then 'NaN'::double
            else list_sum({_USED}) / len({_USED}) end as mean_logprob
from seq_logprobs
"""

LOGPROB_ACCURACY_SQL = f"""
with m as ({SEQUENCE_LOGPROB_SQL}), p as (
  select run_id, pair_id, arg_min(mean_logprob, score_id) filter (where side = 'chosen') as c,
         arg_min(mean_logprob, score_id) filter (where side = 'rejected') as r,
         count(*) filter (where side = 'chosen') as nc, count(*) filter (where side = 'rejected') as nr
  from m where model_role = 'policy' group by run_id, pair_id
)
select run_id, count(*) as pairs,
       count(*) filter (where c is not null and r is not null and not isnan(c) and not isnan(r) and c > r) as correct,
       (count(*) filter (where c is not null and r is not null and not isnan(c) and not isnan(r) and c > r)) / count(*)
         as accuracy
from p where nc > 0 and nr > 0 group by run_id
"""

SFT_LOSS_SQL = f"""
select run_id, count(*) as sequences, sum(len({_USED})) as tokens,
       case when sum(len({_USED})) > 0 then -sum(coalesce(list_sum({_USED}), 0)) / sum(len({_USED})) end as loss
from seq_logprobs where model_role = 'policy' and side = 'chosen' and logprobs is not null group by run_id
"""

UNIQUE_GENERATIONS_SQL = "(select distinct on (gen_id) * from generations)"

BEST_OF_N_SQL = f"""
with c as (select * from {UNIQUE_GENERATIONS_SQL} g where kind = 'candidate' and rm_score is not null)
select run_id, pair_id, count(*)::integer as n,
       arg_max(sample_idx, (rm_score, -sample_idx, -gen_id)) as best_idx,
       arg_max(text, (rm_score, -sample_idx, -gen_id)) as best_text, max(rm_score) as best_score,
       arg_min(sample_idx, (rm_score, -sample_idx, -gen_id)) as worst_idx,
       arg_min(text, (rm_score, -sample_idx, -gen_id)) as worst_text, min(rm_score) as worst_score,
       list_sort(list(rm_score), 'DESC') as all_scores, max(rm_score) - min(rm_score) as score_spread
from c group by run_id, pair_id
"""

MEAN_SPREAD_SQL = f"""
with b as ({BEST_OF_N_SQL})
select e.run_id, e.best_of_n as n, count(b.run_id) as groups, avg(b.score_spread) as mean_spread
from eval_runs e left join b on b.run_id = e.run_id group by e.run_id, e.best_of_n
"""

INFORMALITY_SQL = f"""
select g.run_id, l.classifier, count(*) as num_texts,
       avg(case when contains(lower(l.label), 'informal') then l.score else 1 - l.score end) as mean_informal_prob
from text_labels l join {UNIQUE_GENERATIONS_SQL} g on g.gen_id = l.gen_id
where l.score is not null group by g.run_id, l.classifier
"""

# Words: maximal runs of characters other than Python's whitespace set.
WORDS_SQL = ("regexp_extract_all({t}, '[^\\x09-\\x0d\\x1c-\\x20\\x{{85}}\\x{{a0}}\\x{{1680}}\\x{{2000}}-\\x{{200a}}"
          "\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}]+')")

WORD_TOKENS_SQL = f"""
select gen_id, {WORDS_SQL.format(t='text')} as tokens, len({WORDS_SQL.format(t='text')})::integer as n_tokens
from {UNIQUE_GENERATIONS_SQL} g where text is not null
"""

DISTINCT_N_SQL = f"""
with c as (select run_id, {WORDS_SQL.format(t='text')} as w from {UNIQUE_GENERATIONS_SQL} g
           where kind = 'candidate' and text is not null),
grams as (
  select run_id, 1 as n, unnest(w) as gram from c
  union all
  select run_id, 2 as n, unnest(list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1])) as gram from c
),
runs as (select distinct run_id, unnest([1, 2]) as n from c),
per as (select run_id, n, count(*) as total, count(distinct gram) as distinct_ from grams group by run_id, n)
select r.run_id, r.n::integer as n, coalesce(p.total, 0) as total, coalesce(p.distinct_, 0) as "distinct",
       coalesce(p.distinct_ / p.total, 0.0) as ratio
from runs r left join per p on p.run_id = r.run_id and p.n = r.n
"""
