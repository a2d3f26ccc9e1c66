"""Jobs against the DuckDB cross-check SQL kept beside them, over the same Parquet tables."""

import duckdb
import pytest

from conftest import compare_rows
from pairloom.plans import evaluation, inference, loading, profiling, reports

CASES = {
    "scan_source": (loading.scan_source, loading.SCAN_SOURCE_SQL),
    "shard_counts": (loading.shard_counts, loading.SHARD_COUNTS_SQL),
    "quarantine_bad_rows": (loading.quarantine_bad_rows, loading.QUARANTINE_BAD_ROWS_SQL),
    "filter_score_delta": (loading.filter_score_delta, loading.FILTER_SCORE_DELTA_SQL),
    "filter_stats": (loading.filter_stats, loading.FILTER_STATS_SQL),
    "split_pairs": (loading.split_pairs, loading.SPLIT_PAIRS_SQL),
    "split_counts": (loading.split_counts, loading.SPLIT_COUNTS_SQL),
    "pair_versions": (loading.pair_versions, loading.PAIR_VERSIONS_SQL),
    "head_rows": (loading.head_rows, loading.HEAD_ROWS_SQL),
    "score_threshold_sweep": (loading.score_threshold_sweep, loading.SCORE_THRESHOLD_SWEEP_SQL),
    "branch_turns": (profiling.branch_turns, profiling.BRANCH_TURNS_SQL),
    "first_turn_pairs": (profiling.first_turn_pairs, profiling.FIRST_TURN_PAIRS_SQL),
    "last_assistant_text": (profiling.last_assistant_text, profiling.LAST_ASSISTANT_TEXT_SQL),
    "human_corpus": (profiling.human_corpus, profiling.HUMAN_CORPUS_SQL),
    "chosen_start": (profiling.chosen_start, profiling.CHOSEN_START_SQL),
    "render_chat": (profiling.render_chat, profiling.RENDER_CHAT_SQL),
    "reward_scores": (inference.reward_scores, inference.REWARD_SCORES_SQL),
    "classify_texts": (inference.classify_texts, inference.CLASSIFY_TEXTS_SQL),
    "tokenize_truncate": (inference.tokenize_truncate, inference.TOKENIZE_TRUNCATE_SQL),
    "token_logprobs": (inference.token_logprobs, inference.TOKEN_LOGPROBS_SQL),
    "generate_samples": (inference.generate_samples, inference.GENERATE_SAMPLES_SQL),
    "generate_candidates": (inference.generate_candidates, inference.GENERATE_CANDIDATES_SQL),
    "reward_accuracy": (inference.reward_accuracy, inference.REWARD_ACCURACY_SQL),
    "first_turn_accuracy": (inference.first_turn_accuracy, inference.FIRST_TURN_ACCURACY_SQL),
    "score_generations": (inference.score_generations, inference.SCORE_GENERATIONS_SQL),
    "embed_texts": (inference.embed_texts, inference.EMBED_TEXTS_SQL),
    "upsert_latest_pairs": (loading.upsert_latest_pairs, loading.UPSERT_LATEST_PAIRS_SQL),
    "split_prompt_leakage": (profiling.split_prompt_leakage, profiling.SPLIT_PROMPT_LEAKAGE_SQL),
    "generation_length_profile": (profiling.generation_length_profile, profiling.GENERATION_LENGTH_PROFILE_SQL),
    "turn_counts": (profiling.turn_counts, profiling.TURN_COUNTS_SQL),
    "approx_tokens": (profiling.approx_tokens, profiling.APPROX_TOKENS_SQL),
    "distribution": (profiling.distribution, profiling.DISTRIBUTION_SQL),
    "dataset_profile": (profiling.dataset_profile, profiling.DATASET_PROFILE_SQL),
    "over_length_pairs": (profiling.over_length_pairs, profiling.OVER_LENGTH_PAIRS_SQL),
    "source_mix": (profiling.source_mix, profiling.SOURCE_MIX_SQL),
    "top_threads": (profiling.top_threads, profiling.TOP_THREADS_SQL),
    "dry_run_summary": (profiling.dry_run_summary, profiling.DRY_RUN_SUMMARY_SQL),
    "pair_shape_audit": (profiling.pair_shape_audit, profiling.PAIR_SHAPE_AUDIT_SQL),
    "sequence_logprob": (evaluation.sequence_logprob, evaluation.SEQUENCE_LOGPROB_SQL),
    "logprob_accuracy": (evaluation.logprob_accuracy, evaluation.LOGPROB_ACCURACY_SQL),
    "sft_loss": (evaluation.sft_loss, evaluation.SFT_LOSS_SQL),
    "best_of_n": (evaluation.best_of_n, evaluation.BEST_OF_N_SQL),
    "mean_spread": (evaluation.mean_spread, evaluation.MEAN_SPREAD_SQL),
    "informality": (evaluation.informality, evaluation.INFORMALITY_SQL),
    "word_tokens": (evaluation.word_tokens, evaluation.WORD_TOKENS_SQL),
    "distinct_n": (evaluation.distinct_n, evaluation.DISTINCT_N_SQL),
    "report_overwrites": (reports.report_overwrites, reports.REPORT_OVERWRITES_SQL),
}

TABLES = ("trajectories", "generations", "seq_logprobs", "text_labels", "eval_runs", "eval_reports")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"create view {name} as select * from read_parquet('{folder}/{name}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_crosscheck_sql(spark, duck, name):
    folder, con = duck
    job, sql = CASES[name]
    missing, extra = compare_rows(job(spark, folder).collect(), con.execute(sql).fetchall())
    assert not missing and not extra, f"missing {missing[:2]} extra {extra[:2]}"
