"""Each table job against a plain-Python version of its definition, on real and on odd tables."""

import pytest

import bruteforce as B
from conftest import compare_rows
from pairloom.plans import evaluation, inference, loading, profiling, reports

SCALES = ["sf0.01", "odd"]

CASES = {
    "scan_shards": (loading.scan_shards, B.q_scan_shards),
    "scan_source": (loading.scan_source, B.q_scan_source),
    "shard_counts": (loading.shard_counts, B.q_shard_counts),
    "parse_pairs": (loading.parse_pairs, B.q_parse_pairs),
    "quarantine_bad_rows": (loading.quarantine_bad_rows, B.q_quarantine_bad_rows),
    "quarantine_summary": (loading.quarantine_summary, B.q_quarantine_summary),
    "thread_split_leakage": (loading.thread_split_leakage, B.q_thread_split_leakage),
    "load_pairs": (loading.load_pairs, B.q_load_pairs),
    "split_pairs": (loading.split_pairs, B.q_split_pairs),
    "filter_score_delta": (loading.filter_score_delta, B.q_filter_score_delta),
    "filter_stats": (loading.filter_stats, B.q_filter_stats),
    "split_counts": (loading.split_counts, B.q_split_counts),
    "score_threshold_sweep": (loading.score_threshold_sweep, B.q_score_threshold_sweep),
    "upsert_latest_pairs": (loading.upsert_latest_pairs, B.q_upsert_latest_pairs),
    "pair_versions": (loading.pair_versions, B.q_pair_versions),
    "head_rows": (loading.head_rows, B.q_head_rows),
    "branch_turns": (profiling.branch_turns, B.q_branch_turns),
    "first_turn_pairs": (profiling.first_turn_pairs, B.q_first_turn_pairs),
    "last_assistant_text": (profiling.last_assistant_text, B.q_last_assistant_text),
    "human_corpus": (profiling.human_corpus, B.q_human_corpus),
    "chosen_start": (profiling.chosen_start, B.q_chosen_start),
    "turn_counts": (profiling.turn_counts, B.q_turn_counts),
    "approx_tokens": (profiling.approx_tokens, B.q_approx_tokens),
    "render_chat": (profiling.render_chat, B.q_render_chat),
    "append_reply": (profiling.append_reply, B.q_append_reply),
    "distribution": (profiling.distribution, B.q_distribution),
    "preview_pairs": (profiling.preview_pairs, B.q_preview_pairs),
    "dry_run_summary": (profiling.dry_run_summary, B.q_dry_run_summary),
    "over_length_pairs": (profiling.over_length_pairs, B.q_over_length_pairs),
    "top_threads": (profiling.top_threads, B.q_top_threads),
    "source_mix": (profiling.source_mix, B.q_source_mix),
    "split_prompt_leakage": (profiling.split_prompt_leakage, B.q_split_prompt_leakage),
    "pair_shape_audit": (profiling.pair_shape_audit, B.q_pair_shape_audit),
    "generation_length_profile": (profiling.generation_length_profile, B.q_generation_length_profile),
    "prepare_sft_splits": (profiling.prepare_sft_splits, B.q_prepare_sft_splits),
    "prepare_preference_splits": (profiling.prepare_preference_splits, B.q_prepare_preference_splits),
    "tokenize_truncate": (inference.tokenize_truncate, B.q_tokenize_truncate),
    "token_logprobs": (inference.token_logprobs, B.q_token_logprobs),
    "reward_scores": (inference.reward_scores, B.q_reward_scores),
    "generate_samples": (inference.generate_samples, B.q_generate_samples),
    "generate_candidates": (inference.generate_candidates, B.q_generate_candidates),
    "classify_texts": (inference.classify_texts, B.q_classify_texts),
    "embed_texts": (inference.embed_texts, B.q_embed_texts),
    "reward_accuracy": (inference.reward_accuracy, B.q_reward_accuracy),
    "first_turn_accuracy": (inference.first_turn_accuracy, B.q_first_turn_accuracy),
    "score_generations": (inference.score_generations, B.q_score_generations),
    "sequence_logprob": (evaluation.sequence_logprob, B.q_sequence_logprob),
    "logprob_accuracy": (evaluation.logprob_accuracy, B.q_logprob_accuracy),
    "completion_logprob": (evaluation.completion_logprob, B.q_completion_logprob),
    "preference_loss": (evaluation.preference_loss, B.q_preference_loss),
    "sft_loss": (evaluation.sft_loss, B.q_sft_loss),
    "mixed_loss": (evaluation.mixed_loss, B.q_mixed_loss),
    "lowest_margin_pairs": (evaluation.lowest_margin_pairs, B.q_lowest_margin_pairs),
    "best_of_n": (evaluation.best_of_n, B.q_best_of_n),
    "mean_spread": (evaluation.mean_spread, B.q_mean_spread),
    "informality": (evaluation.informality, B.q_informality),
    "preview_generations": (evaluation.preview_generations, B.q_preview_generations),
    "word_tokens": (evaluation.word_tokens, B.q_word_tokens),
    "ngrams": (evaluation.ngrams, B.q_ngrams),
    "generation_groups": (evaluation.generation_groups, B.q_generation_groups),
    "distinct_n": (evaluation.distinct_n, B.q_distinct_n),
    "corpus_ngrams": (evaluation.corpus_ngrams, B.q_corpus_ngrams),
    "training_overlap": (evaluation.training_overlap, B.q_training_overlap),
    "training_overlap_hashed": (evaluation.training_overlap_hashed, B.q_training_overlap),
    "copied_passages": (evaluation.copied_passages, B.q_copied_passages),
    "diversity_report": (evaluation.diversity_report, B.q_diversity_report),
    "ingest_reports": (reports.ingest_reports, B.q_ingest_reports),
    "run_leaderboard": (reports.run_leaderboard, B.q_run_leaderboard),
    "report_overwrites": (reports.report_overwrites, B.q_report_overwrites),
    "tuning_gain": (evaluation.tuning_gain, B.q_tuning_gain),
    "accuracy_slices": (evaluation.accuracy_slices, B.q_accuracy_slices),
    "leak_free_splits": (loading.leak_free_splits, B.q_leak_free_splits),
    "run_split_overlap": (reports.run_split_overlap, B.q_run_split_overlap),
}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_bruteforce(spark, data_root, scale, name):
    job, expected = CASES[name]
    tables = f"{data_root}/{scale}"
    missing, extra = compare_rows(job(spark, tables).collect(), expected(tables))
    assert not missing and not extra, f"missing {missing[:3]} extra {extra[:3]}"


@pytest.mark.parametrize("scale", SCALES)
def test_report_quarantine_lists_unreadable_reports(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    got = sorted(r.report_id for r in reports.report_quarantine(spark, tables).collect())
    assert got == sorted(B.q_report_quarantine(tables))
