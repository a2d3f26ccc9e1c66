"""Evaluation jobs whose results are approximate, fitted or composed, checked against exact versions."""

import json
import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import bruteforce as B
from conftest import compare_rows
from pairloom.operators import inference, prepare
from pairloom.plans import evaluation, inference as inference_plans, reports
from pairloom.sources import reports as report_source


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_approx_distinct_within_tolerance(spark, tables):
    exact = B.distinct_counts(tables)
    got = {(r.run_id, r.n): r for r in evaluation.approx_distinct_ngrams(spark, tables).collect()}
    assert set(got) == set(exact)
    for key, (total, distinct) in exact.items():
        r = got[key]
        assert r.total == total and r.approx_distinct <= total
        if distinct < 1000:
            assert r.approx_distinct == distinct
        else:
            assert abs(r.approx_distinct - distinct) <= 0.03 * distinct


def test_self_bleu_matches_sentence_bleu(spark, tables):
    want = B.self_bleu_by_run(tables)
    got = {r.run_id: r.self_bleu for r in evaluation.self_bleu(spark, tables).collect()}
    assert set(got) == set(want)
    for run, value in want.items():
        assert got[run] == pytest.approx(value, rel=1e-9)


def test_length_bias_probe_matches_newton(spark, tables):
    pairs = B.load_pairs(tables)

    def x(r):
        p = B.approx_tokens(r["prompt"])
        return (max(B.approx_tokens(r["chosen"]) - p, 0) - max(B.approx_tokens(r["rejected"]) - p, 0)) / 100

    xs = np.array([x(r) for r in pairs if r["split"] == "train"])
    w = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-w * xs))
        w += np.sum(xs * (1 - p)) / np.sum(xs * xs * p * (1 - p))
    got = {r.split: r for r in evaluation.length_bias_probe(spark, tables).collect()}
    for split in ("train", "test"):
        sub = [x(r) for r in pairs if r["split"] == split]
        assert got[split].pairs == len(sub)
        assert got[split].w == pytest.approx(w, rel=1e-9)
        assert got[split].accuracy == pytest.approx(sum(w * v > 0 for v in sub) / len(sub))


def test_compare_runs_defaults(spark, tables):
    baseline, tuned = reports.default_comparison(spark.read.parquet(f"{tables}/eval_runs.parquet"))
    missing, extra = compare_rows(reports.compare_runs(spark, tables).collect(), B.q_compare_runs(tables, baseline, tuned))
    assert not missing and not extra


def test_written_reports_read_back_complete(spark, tables, tmp_path):
    metrics = {(r.run_id, r.metric): r.value for r in reports.evaluate_run(spark, tables).collect()}
    written = reports.write_report(spark, tables, num_samples=3, output=str(tmp_path / "out"))
    runs = {r.run_id: r for r in spark.read.parquet(f"{tables}/eval_runs.parquet").collect()}
    files = {str(file.relative_to(tmp_path / "out")): file for file in (tmp_path / "out").rglob("*.json")}
    assert len(files) == len(runs) == written.count() and not list((tmp_path / "out").glob("_staging*"))
    mauve = {r.run_id: r.mauve for r in evaluation.mauve(spark, tables).collect()}
    read_back = {}
    for row in written.collect():
        run, body = runs[row.run_id], files[f"{row.run_id}/{row.path}"].read_text(encoding="utf-8")
        report = json.loads(body)
        assert body.rstrip("\n") == row.body and report["eval_mode"] == run.eval_mode and report["checkpoint"] == run.checkpoint
        assert len(report["samples"]) <= 3 and all(("rm_score_delta" in s) == (run.reward_model is not None) for s in report["samples"])
        for item in report.get("best_of_n", {}).get("samples", []):
            assert item["score_spread"] == item["best"]["rm_score"] - item["worst"]["rm_score"] == item["all_scores"][0] - item["all_scores"][-1]
        extra = report.get("extra_metrics", {})
        assert ("extra_metrics" in report) == run.extra_metrics and ("mauve" in extra) == (run.extra_metrics and row.run_id in mauve)
        assert all(part["ngram_size"] == 8 and part["training_docs_used"] > 0 for part in [extra.get("training_overlap")] if part)
        assert all(part["classifier"] for part in [extra.get("formality")] if part)
        for path, value in B._leaves(report, ""):
            read_back[(row.run_id, path.removeprefix("extra_metrics."))] = value
    added = ("mauve.", "training_overlap.ngram_size", "training_overlap.training_docs_used")
    assert {key: value for key, value in read_back.items() if not key[1].startswith(added)} == pytest.approx(metrics)
    with pytest.raises(FileExistsError):
        report_source.write_report_files(written.select("run_id", "path", "body"), str(tmp_path / "out"))


def test_reports_keep_nan_and_stay_in_their_folder(spark, tmp_path):
    made_up = spark.createDataFrame([("a/b", "../../x:y/eval_results.json", float("nan"), None, "é"), ("c", "eval_results.json", 1.5, None, "")],
                                    "run_id string, path string, accuracy double, gain double, checkpoint string")
    bodies = made_up.select("run_id", "path", report_source.report_text(F.struct("accuracy", "gain", "checkpoint")).alias("body"))
    files = dict(report_source.write_report_files(bodies, str(tmp_path)))
    assert files == {"a/b": f"{tmp_path}/a_b/x_y/eval_results.json", "c": f"{tmp_path}/c/eval_results.json"}
    saved = spark.read.text(list(files.values()), wholetext=True).select(
        F.monotonically_increasing_id().alias("report_id"), F.lit("r").alias("run_id"), F.lit("p").alias("path"),
        F.current_timestamp().alias("written_at"), F.col("value").alias("body"))
    values = sorted(str(r.value) for r in report_source.report_metrics(saved).collect())
    assert values == ["1.5", "nan"] and "é" in saved.orderBy(F.length("body").desc()).first().body + saved.collect()[0].body


def test_report_paths(spark):
    runs = spark.createDataFrame([("baseline", "org/m", None, None), ("checkpoint", "m", None, "out/a/final"), ("checkpoint", "m", None, "final")],
                                 "eval_mode string, model_name string, model_override string, checkpoint string")
    assert [r[0] for r in runs.select(reports.report_path(runs)).collect()] == [
        "outputs/baseline_org_m/eval_results.json", "out/a/eval_results.json", "eval_results.json"]


def test_evaluate_run_composes_the_metric_jobs(spark, tables):
    got = {(r.run_id, r.metric): r.value for r in reports.evaluate_run(spark, tables).collect()}
    runs = {r.run_id: r for r in spark.read.parquet(f"{tables}/eval_runs.parquet").collect()}
    acc = {r.run_id: r.accuracy for r in evaluation.logprob_accuracy(spark, tables).collect()}
    for run, value in acc.items():
        if run in runs:
            assert got[(run, "implicit_reward_accuracy")] == pytest.approx(value)
    for run, cfg in runs.items():
        has = (run, "rm_full_trajectory_accuracy.num_eval") in got
        assert has == (cfg.reward_model is not None)
        if not cfg.extra_metrics:
            assert not any(k[0] == run and k[1].startswith("diversity.") for k in got)
        assert ((run, "best_of_n.n") in got) == (cfg.best_of_n > 0)


def test_batch_model_matches_expression_stand_in(spark):
    def load():
        import hashlib
        import re

        word = re.compile(r"[^\t\n\x0b\x0c\r\x1c-\x20\x85\xa0  -     　]+")

        def score(texts: pd.Series) -> pd.Series:
            return texts.map(lambda t: [int(hashlib.md5(w.encode()).hexdigest()[:8], 16) % 1000 for w in word.findall(t)])

        return score

    texts = spark.createDataFrame([(i, f"w{i} x{i % 3}  tail end") for i in range(50)], "id int, text string")
    model = inference.batch_model(load, "array<int>")
    for parts in (1, 5):
        got = texts.repartition(parts).select("id", model(F.col("text")).alias("a"), inference.standin_token_ids(F.col("text")).alias("b"))
        assert all(r.a == r.b for r in got.collect())


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=30), min_size=1, max_size=60), st.sampled_from([0.05, 0.1, 0.33, 0.5]),
       st.integers(min_value=1, max_value=6))
def test_split_is_exact_disjoint_and_partition_free(spark, ids, share, parts):
    from datetime import datetime

    rows = [(i, datetime(2024, 1, 1 + (i % 3))) for i in ids]
    df = spark.createDataFrame(rows, "pair_id bigint, crawled_at timestamp").repartition(parts)
    got = prepare.split_pairs(df, share, 7).collect()
    assert len(got) == len(rows)
    test = sorted((r.order_key, r.crawled_at) for r in got if r.split == "test")
    train = sorted((r.order_key, r.crawled_at) for r in got if r.split == "train")
    assert len(test) == math.ceil(len(rows) * share)
    if test and train:
        assert test[-1] <= train[0]


def test_tokenizer_model_in_tokenize_truncate(spark):
    from tokenizers import Tokenizer, models, pre_tokenizers

    # A tiny word-level vocabulary made up for the test.
    vocab = {"[UNK]": 0, "hello": 1, "world": 2, "again": 3}
    tok = Tokenizer(models.WordLevel(vocab, unk_token="[UNK]"))
    tok.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    texts = spark.createDataFrame([(1, "hello world"), (2, "world again hello unknown"), (3, "")], "id int, text string")
    model = inference.tokenizer_model(tok.to_str())
    got = {r.id: (r.token_ids, r.length) for r in inference.tokenize_truncate(texts, "text", 3, 5, model).collect()}
    assert got == {1: ([0, 0, 0, 1, 2], 2), 2: ([0, 0, 2, 3, 1], 3), 3: ([0, 0, 0, 0, 0], 0)}


def test_runs_are_evaluated_on_their_own_data_settings(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = {(r.run_id, r.metric): r.value for r in reports.evaluate_run(spark, tables).collect()}
    for run in spark.read.parquet(f"{tables}/eval_runs.parquet").filter("reward_model is not null").collect():
        data = run.data
        pairs = B.load_pairs(tables, source=data.source, test_split=data.test_split or 0.05,
                             seed=42 if data.seed is None else data.seed,
                             threshold=0.0 if data.score_delta_threshold is None else data.score_delta_threshold)
        deltas = [B.reward(B.render(r["chosen"])) - B.reward(B.render(r["rejected"])) for r in pairs if r["split"] == "test"]
        acc, mean, n = B._acc(deltas)
        assert got[(run.run_id, "rm_full_trajectory_accuracy.num_eval")] == n
        assert got[(run.run_id, "rm_full_trajectory_accuracy.accuracy")] == pytest.approx(acc)
        if run.extra_metrics and (run.run_id, "training_overlap.overlap_rate") in got:
            corpus = {g for r in pairs if r["split"] == "train" for g in B.grams(B.words(B.last_assistant(r["chosen"])), 8)}
            assert got[(run.run_id, "training_overlap.training_unique_ngrams")] == len(corpus)


def test_trained_reward_model_reaches_the_minimum_and_scores_after_saving(spark, data_root, tmp_path):
    from pairloom.operators import reward

    tables, saved = f"{data_root}/sf0.01", str(tmp_path / "model")
    got = evaluation.train_reward_model(spark, tables, saved).collect()
    want = {split: row for split, *row in B.q_train_reward_model(tables)}
    assert {r.split: (r.pairs, r.accuracy, r.mean_loss) for r in got}.keys() == want.keys()
    for r in got:
        assert [r.pairs, r.accuracy, r.mean_loss] == pytest.approx(want[r.split], rel=1e-6)
    model = reward.saved_reward_model(spark.read.parquet(saved))
    scored = inference_plans.reward_accuracy(spark, tables, reward_model=model).first()
    assert scored.num_eval == next(r.pairs for r in got if r.split == "test") and 0 < scored.accuracy < 1


def test_branch_layout_gives_the_same_pairs_as_the_full_layout(spark, tmp_path):
    from pairloom.plans import loading

    # Conversations made up for the test.
    ask, yes, no = ({"role": r, "content": c} for r, c in (("user", "Tea?"), ("assistant", "Yes"), ("assistant", "No")))
    schema = "pair_id long, thread_id string, prompt string, chosen string, rejected string, score_delta double, crawled_at timestamp"

    def rows(before):
        cells = [json.dumps(c) for c in ([ask], before + [yes], before + [no])]
        empty = [json.dumps(c) for c in ([ask], before, before + [no])]
        return spark.createDataFrame([(1, "t", *cells, 3.0, None), (2, "t", *empty, 1.0, None)], schema).coalesce(1)

    results = []
    for layout, before in (("full", [ask]), ("branch", [])):
        folder = str(tmp_path / layout)
        rows(before).write.parquet(folder)
        rows(before).write.parquet(f"{folder}/older")
        results.append(sorted(loading.load_shard_folder(spark, folder, layout=layout).drop("source").collect()))
    assert results[0] == results[1] and len(results[0]) == 2
    with pytest.raises(FileNotFoundError):
        loading.load_shard_folder(spark, str(tmp_path / "none"))


def test_trainer_exports_as_json_lines(spark, data_root):
    import os
    import tempfile

    from pairloom.plans import profiling

    tables = f"{data_root}/sf0.01"
    out = os.path.join(tempfile.mkdtemp(prefix="export-"), "sft")
    got = profiling.prepare_sft_splits(spark, tables, output=out, fmt="json").collect()
    assert sorted(f for f in os.listdir(out) if not f.startswith(".")) == ["_SUCCESS", "split=test", "split=train"]
    missing, extra = compare_rows(got, B.q_prepare_sft_splits(tables))
    assert not missing and not extra


def test_run_metric_drift_joins_saved_and_recomputed(spark, tables):
    got = {(r.run_id, r.metric): r for r in reports.run_metric_drift(spark, tables).collect()}
    latest = B.latest_metrics(tables)
    recomputed = {(r.run_id, r.metric): r.value for r in reports.evaluate_run(spark, tables).collect()}
    want = {}
    for run, metrics in latest.items():
        for metric, saved in metrics.items():
            name = metric[len("extra_metrics."):] if metric.startswith("extra_metrics.") else metric
            if (run, name) in recomputed:
                want[(run, name)] = (saved, recomputed[(run, name)])
    assert set(got) == set(want) and want
    for key, (saved, again) in want.items():
        r = got[key]
        assert (r.saved_value == saved or (math.isnan(saved) and math.isnan(r.saved_value)))
        assert r.recomputed_value == pytest.approx(again)
