"""Hand-worked cases at the edges of the jobs' definitions."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from pairloom.functions.jsonconv import decode_conversation
from pairloom.operators import diversity, metrics, prepare, reports
from pairloom.plans import loading
from pairloom.plans import reports as evaluation_reports


def test_ranks_are_complete_over_many_partitions_of_wide_rows(spark):
    rows = spark.range(0, 300_000, 1, 64).select(
        F.col("id").alias("pair_id"), F.md5(F.col("id").cast("string")).alias("order_key"),
        F.timestamp_seconds("id").alias("crawled_at"), F.lit("test").alias("split"),
        F.repeat(F.sha2(F.col("id").cast("string"), 256), 8).alias("prompt"))
    for n, want in ((None, 300_000), (150_000, 150_000), (7, 7)):
        got = prepare.first_rows(rows, n).agg(
            F.count("rank"), F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
        assert tuple(got) == (want, want, 1, want)


def test_run_with_one_side_only_has_no_pairs(spark):
    means = spark.createDataFrame(
        [("a", "policy", 1, "chosen", 1, -1.0), ("b", "policy", 1, "chosen", 2, -1.0), ("b", "policy", 1, "rejected", 3, -2.0)],
        "run_id string, model_role string, pair_id long, side string, score_id long, mean_logprob double")
    got = {r.run_id: (r.pairs, r.correct, r.accuracy) for r in metrics.logprob_accuracy(means).collect()}
    assert got == {"a": (0, 0, 0.0), "b": (1, 1, 1.0)}


def test_newest_report_counts_even_without_metrics(spark):
    table = spark.createDataFrame([(1, "r", 1), (2, "r", 2), (3, "s", 1)], "report_id long, run_id string, written_at int")
    values = table.filter("report_id != 2").withColumn("metric", F.lit("m")).withColumn("value", F.lit(1.0))
    readable = table.select("report_id", F.lit(True).alias("readable"))
    assert [r.run_id for r in reports.latest_reports(table, values, readable).collect()] == ["s"]


def test_deep_nesting_and_huge_integers_do_not_stop_decoding():
    assert decode_conversation("[" * 200_000) == (None, "not_json")
    turn = '{"role": "user", "content": "hi", "score": ' + "9" * 5000 + "}"
    assert decode_conversation(f"[{turn}]") == ([{"role": "user", "content": "hi"}], None)
    assert json.loads("1", parse_int=float) == 1.0


def test_short_runs_have_a_row_for_every_size(spark):
    texts = spark.createDataFrame([("r", 1, 0, "one two")], "run_id string, pair_id long, sample_idx int, text string")
    got = {r.n: (r.total, r.approx_distinct) for r in diversity.approx_distinct_ngrams(texts).collect()}
    assert got == {1: (2, 2), 2: (1, 1), 3: (0, 0), 4: (0, 0)}


def test_merging_chunks_into_a_table_is_independent_of_order_and_repeats(spark, tmp_path):
    turns = [("user", "hello")]
    schema = ("pair_id long, source string, thread_id string, prompt array<struct<role:string,content:string>>, "
              "chosen array<struct<role:string,content:string>>, rejected array<struct<role:string,content:string>>, "
              "score_delta double, crawled_at timestamp")

    def chunk(*crawls):
        rows = [(pair, "s", "t", turns, turns, turns, float(day), datetime(2024, 1, day)) for pair, day in crawls]
        return spark.createDataFrame(rows, schema)

    first, second = chunk((1, 1), (2, 5), (2, 5)), chunk((1, 3), (2, 4), (3, 1))
    for name, chunks in (("a", (first, second)), ("b", (second, first, second, first))):
        for rows in chunks:
            merged = prepare.append_crawls(rows, str(tmp_path / name))
        assert sorted((r.pair_id, r.score_delta, r.versions) for r in merged.collect()) == [(1, 3.0, 2), (2, 5.0, 2), (3, 1.0, 1)]
        assert spark.read.parquet(str(tmp_path / name)).count() == 5


def test_evaluation_uses_the_given_reward_model(spark, data_root):
    rows = evaluation_reports.evaluate_run(
        spark, f"{data_root}/sf0.001", reward_model=lambda text: F.length(text).cast("double") * 0 + 1)
    deltas = [r.value for r in rows.filter("metric = 'rm_full_trajectory_accuracy.mean_score_delta'").collect()]
    assert deltas and set(deltas) == {0.0}


def test_other_load_settings_decode_nothing_again(spark, data_root, monkeypatch):
    tables, stage, calls = f"{data_root}/sf0.001", prepare.stage_rows, []
    monkeypatch.setattr(prepare, "stage_rows", lambda *args: calls.append(args) or stage(*args))
    loading.forget_loads()
    usual = loading.loaded_pairs(spark, tables)
    strict = loading.loaded_pairs(spark, tables, threshold=5.0, seed=7, source="reddit")
    assert 0 < strict.pairs.count() < usual.pairs.count()
    evaluation_reports.evaluate_run(spark, tables)
    assert len(calls) == 1
