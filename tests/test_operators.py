"""Hand-worked cases for the operators, on small tables built here (all content is made up for the tests)."""

import json
import math
import os
import tempfile
import tracemalloc
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import bruteforce as B
from pairloom.functions.jsonconv import _decoder, validate_conversations
from pairloom.functions.text import ngrams, words
from pairloom.operators import diversity, inference, metrics, passages, prepare, profile, turns
from pairloom.operators.mauve import bucket_counts, mauve, mauve_from_counts
from pairloom.session import decode_batches
from pairloom.sources.shards import NoRowsError, NoShardsError, read_shard_folder

CONV = "array<struct<role:string,content:string>>"
TS = datetime(2024, 1, 1)


def u(text):
    return ("user", text)


def a(text):
    return ("assistant", text)


def s(text):
    return ("system", text)


def pairs_df(spark, rows):
    """rows: (pair_id, prompt, chosen, rejected) with turns as (role, content)."""
    data = [(pid, "test", f"{pid:032x}", TS, p, c, r) for pid, p, c, r in rows]
    schema = f"pair_id bigint, split string, order_key string, crawled_at timestamp, prompt {CONV}, chosen {CONV}, rejected {CONV}"
    return spark.createDataFrame(data, schema)


# -- decoding ---------------------------------------------------------------------------


def test_strict_json_reasons(spark):
    ok = '[{"role": "user", "content": "hi", "author": "x"}]'
    cells = [
        (1, ok, "valid"),
        (2, "[{'role': 'user', 'content': 'hi'}]", "not_json"),  # single quotes
        (3, '[{"role": "user", "content": "hi"}', "not_json"),  # truncated
        (4, "", "not_json"),
        (5, None, "not_json"),
        (6, ok + " trailing", "not_json"),
        (7, ok + "]", "not_json"),
        (8, '[{"role": "user", "content": NaN}]', "not_json"),
        (9, '{"role": "user", "content": "hi"}', "not_array"),
        (10, "null", "not_array"),
        (11, '"text"', "not_array"),
        (12, '[{"role": "user"}]', "bad_turn"),
        (13, '[{"role": "user", "content": null}]', "bad_turn"),
        (14, '[{"role": "user", "content": 5}]', "bad_turn"),
        (15, "[1]", "bad_turn"),
        (16, "[]", "valid"),
        (17, '[{"role": "user", "content": "a]\\"}"}]', "valid"),
        (18, ' \n[{"role":"user","content":"x","meta":{"k":[1,{"z":2}]}}]\t ', "valid"),
    ]
    df = spark.createDataFrame([(i, c, 1.0) for i, c, _ in cells], "id int, prompt string, score_delta double")
    got = {r.id: (r.reason or "valid", r.prompt) for r in validate_conversations(df, ("prompt",)).collect()}
    for i, _, want in cells:
        assert got[i][0] == want, (i, got[i])
    assert [tuple(t) for t in got[1][1]] == [("user", "hi")]
    assert [tuple(t) for t in got[17][1]] == [("user", 'a]"}')]


def test_first_failing_column_and_null_score(spark):
    good = '[{"role": "user", "content": "x"}]'
    df = spark.createDataFrame(
        [(1, good, "[", "{}", 1.0), (2, good, good, good, None), (3, good, good, "{}", None)],
        "id int, prompt string, chosen string, rejected string, score_delta double",
    )
    got = {r.id: (r.bad_column, r.reason) for r in validate_conversations(df).collect()}
    assert got == {1: ("chosen", "not_json"), 2: ("score_delta", "null_score"), 3: ("rejected", "not_array")}


def test_decoding_holds_few_rows_as_python_objects():
    turns = json.dumps([{"role": "user", "content": f"made-up turn {i} " * 20} for i in range(100)])
    cells = pa.array([turns] * 1000)  # 34 MB
    tracemalloc.start()
    try:
        decoded = _decoder(("prompt",)).func(cells)
        assert len(decoded) == 1000 and decoded.null_count == 0
        assert tracemalloc.get_traced_memory()[1] < 10e6
    finally:
        tracemalloc.stop()


def test_batches_to_decode_are_small_in_bytes(spark):
    @F.arrow_udf("int")
    def size(texts: pa.Array) -> pa.Array:
        return pa.array([len(texts)] * len(texts), pa.int32())

    texts = spark.range(0, 64, 1, 1).select(F.repeat(F.lit("x"), 1 << 20).alias("text"))
    with decode_batches(spark):
        assert texts.select(size("text").alias("n")).agg(F.max("n")).first()[0] <= 5


def test_threshold_is_strict_and_drops_nan(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (0.5,), (float("nan"),), (None,)], "score_delta double")
    assert [r.score_delta for r in prepare.filter_score_delta(df, 0.0).collect()] == [0.5]


# -- split ------------------------------------------------------------------------------


def test_split_exact_size_and_copies(spark):
    # 40 pairs, the boundary pair present three times as identical copies.
    rows = [(i, TS) for i in range(40)]
    keyed = spark.createDataFrame(rows, "pair_id bigint, crawled_at timestamp").withColumn(
        "order_key", prepare.order_key(42, F.col("pair_id"))
    )
    ordered = sorted(r.order_key for r in keyed.collect())
    boundary = [r.pair_id for r in keyed.collect() if r.order_key == ordered[2]][0]
    extra = spark.createDataFrame([(boundary, TS), (boundary, TS)], "pair_id bigint, crawled_at timestamp")
    all_rows = keyed.unionByName(extra.withColumn("order_key", prepare.order_key(42, F.col("pair_id"))))
    for parts in (1, 7):
        split = prepare.assign_split(all_rows.repartition(parts), prepare.find_split_boundary(all_rows, 0.1))
        got = split.collect()
        test = [r for r in got if r.split == "test"]
        assert len(got) == 42 and len(test) == math.ceil(42 * 0.1)
        assert sorted(r.order_key for r in test) == sorted(r.order_key for r in sorted(got, key=lambda r: r.order_key)[:5])


def test_split_extremes(spark):
    keyed = spark.createDataFrame([(1, TS, "a"), (2, TS, "b")], "pair_id bigint, crawled_at timestamp, order_key string")
    assert {r.split for r in prepare.split_pairs(keyed.drop("order_key"), 0.0).collect()} == {"train"}
    assert {r.split for r in prepare.split_pairs(keyed.drop("order_key"), 1.0).collect()} == {"test"}


# -- conversations ----------------------------------------------------------------------


def test_first_turn_pairs(spark):
    df = pairs_df(spark, [
        (1, [u("u0")], [u("u0"), u("u1"), a("a1")], [u("u0"), a("a2")]),
        (2, [u("u0")], [u("u0"), a("a1")], [u("u0")]),
    ])
    got = turns.first_turn_pairs(df).collect()
    assert len(got) == 1
    assert [tuple(t) for t in got[0].chosen] == [u("u0"), a("a1")]
    assert [tuple(t) for t in got[0].rejected] == [u("u0"), a("a2")]


def test_last_assistant_text_does_not_fall_back(spark):
    df = pairs_df(spark, [(1, [], [a("x"), u("q"), a("")], []), (2, [], [s("sys"), u("q")], [])])
    assert sorted(r.text for r in turns.last_assistant_text(df).collect()) == ["", ""]


def test_chosen_start_takes_any_role(spark):
    df = pairs_df(spark, [(1, [u("q")], [u("q"), u("x" * 250)], [u("q")])])
    assert turns.chosen_start(df).first().chosen_start == "x" * 200


def test_sft_messages_literal(spark):
    df = pairs_df(spark, [(1, [u("u0")], [u("u0"), a("a1")], [u("u0")])])
    assert [tuple(t) for t in turns.sft_messages(df).first().messages] == [u("u0"), a("a1")]
    assert [tuple(t) for t in turns.sft_messages(df, literal=True).first().messages] == [u("u0"), u("u0"), a("a1")]


def test_approx_tokens_sum_then_divide(spark):
    df = pairs_df(spark, [(1, [u("abc"), a("def")], [], [])])
    r = turns.approx_tokens(df).first()
    assert (r.prompt_tokens, r.chosen_tokens) == (1, 0)


def test_words_and_short_ngrams(spark):
    df = spark.createDataFrame([(" a b ",), ("one two three four five six seven",), ("　 \t",)], "t string")
    got = df.select(words(F.col("t")).alias("w"), ngrams(words(F.col("t")), 8).alias("g")).collect()
    assert got[0].w == ["a", "b"] and got[1].g == [] and got[2].w == []


# -- distributions ----------------------------------------------------------------------


def test_quartile_rule(spark):
    df = spark.createDataFrame([("g", v) for v in (10, 20, 30, 40)], "g string, v bigint")
    r = profile.distribution(df, ["g"], "v").first()
    assert (r.n, r.min, r.p25, r.p50, r.p75, r.max, r.mean) == (4, 10, 20, 30, 40, 40, 25.0)


# -- metrics ----------------------------------------------------------------------------


def test_best_of_n_stable_ties(spark):
    df = spark.createDataFrame(
        [(i, "r", 1, i, f"t{i}", sc) for i, sc in enumerate((1.0, 3.0, 3.0, 1.0))],
        "gen_id bigint, run_id string, pair_id bigint, sample_idx int, text string, rm_score double",
    )
    r = metrics.best_of_n(df).first()
    assert (r.best_idx, r.worst_idx, r.score_spread, r.all_scores) == (1, 3, 2.0, [3.0, 3.0, 1.0, 1.0])


def test_sequence_logprob_skips_first_and_pad(spark):
    df = spark.createDataFrame(
        [(1, "r", "policy", 1, "chosen", [5, 7, 0, 9], [-1.0, -9.0, -3.0]),
         (2, "r", "policy", 1, "rejected", [5], []),
         (3, "r", "policy", 2, "chosen", [5, 6], None)],
        "score_id bigint, run_id string, model_role string, pair_id bigint, side string, token_ids array<int>, logprobs array<double>",
    )
    got = {r.score_id: (r.tokens_used, r.mean_logprob) for r in metrics.sequence_logprob(df).collect()}
    assert got[1] == (2, -2.0) and got[2][0] == 0 and math.isnan(got[2][1]) and got[3] == (1, None)


def test_accuracy_summary(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (-0.5,)], "delta double")
    r = inference.accuracy_summary(df).first()
    assert (r.accuracy, r.mean_score_delta, r.num_eval) == pytest.approx((1 / 3, 1 / 6, 3))
    r = inference.accuracy_summary(df.union(spark.createDataFrame([(float("nan"),)], "delta double"))).first()
    assert r.accuracy == 0.25 and math.isnan(r.mean_score_delta)
    r = inference.accuracy_summary(df.limit(0)).first()
    assert (r.accuracy, r.mean_score_delta, r.num_eval) == (0.0, 0.0, 0)


def test_first_turn_accuracy_caps_before_skipping(spark):
    df = pairs_df(spark, [
        (1, [u("q")], [u("q"), u("x")], [u("q"), a("y")]),
        (2, [u("q")], [u("q"), a("good")], [u("q"), a("bad")]),
        (3, [u("q")], [u("q"), a("c")], [u("q"), a("d")]),
    ])
    capped = prepare.first_rows(df, 2, "test").drop("rank")
    r = inference.first_turn_accuracy(capped).first()
    assert (r.num_eval, r.skipped) == (1, 1)


def test_informality_label_rule(spark):
    labels = spark.createDataFrame([(1, "c", "informal", 0.9), (2, "c", "Formal", 0.8)],
                                   "gen_id bigint, classifier string, label string, score double")
    gens = spark.createDataFrame([(1, "r"), (2, "r")], "gen_id bigint, run_id string")
    assert metrics.informality(labels, gens).first().mean_informal_prob == pytest.approx(0.55)


# -- diversity --------------------------------------------------------------------------


def gens_df(spark, texts, run="r", pair=1):
    return spark.createDataFrame(
        [(i, run, pair, i, t) for i, t in enumerate(texts)],
        "gen_id bigint, run_id string, pair_id bigint, sample_idx int, text string",
    )


def test_distinct_n_pooled(spark):
    got = {r.n: r.ratio for r in diversity.distinct_n(gens_df(spark, ["a b a", "a b"])).collect()}
    assert got[1] == pytest.approx(0.4) and got[2] == pytest.approx(2 / 3)


def test_training_overlap_counts_occurrences(spark):
    corpus = spark.createDataFrame([("a b c",)], "text string")
    grams = diversity.corpus_ngrams(corpus, 2)
    r = diversity.training_overlap(gens_df(spark, ["a b a b", "z"]), grams, 1, 2).first()
    assert (r.overlap_rate, r.generated_ngrams, r.training_unique_ngrams) == (pytest.approx(2 / 3), 3, 2)


def test_self_bleu_worked_values(spark):
    scores = sorted(r.bleu for r in diversity.self_bleu_scores(gens_df(spark, ["a b c", "a b c d"])).collect())
    assert scores == pytest.approx([59.460356, 71.653131], abs=1e-6)
    equal = [r.bleu for r in diversity.self_bleu_scores(gens_df(spark, ["x y z", "x y z"])).collect()]
    assert equal == pytest.approx([100.0, 100.0])
    assert diversity.self_bleu(gens_df(spark, ["alone"])).count() == 0


def test_mauve_of_equal_histograms_is_one(spark):
    rows = [(run, True, c) for run in ("same", "apart") for c in (0, 0, 1, 2)]
    rows += [("same", False, c) for c in (0, 0, 1, 2)] + [("apart", False, c) for c in (3, 3)]
    clusters = spark.createDataFrame(rows, "run_id string, human boolean, cluster int")
    got = {r.run_id: r for r in mauve_from_counts(bucket_counts(clusters)).collect()}
    assert got["same"].mauve == pytest.approx(1.0)
    assert got["apart"].mauve < 0.01
    assert (got["same"].num_generations, got["same"].num_references) == (4, 4)


def test_mauve_matches_a_direct_curve(spark):
    import numpy as np

    human = [0, 0, 0, 1, 1, 2]
    gen = [0, 1, 1, 1, 3]
    rows = [("r", True, c) for c in human] + [("r", False, c) for c in gen]
    clusters = spark.createDataFrame(rows, "run_id string, human boolean, cluster int")
    got = mauve_from_counts(bucket_counts(clusters)).first().mauve
    p = np.bincount(human, minlength=4) / len(human)
    q = np.bincount(gen, minlength=4) / len(gen)

    def kl(a, b):
        m = a > 0
        return float(np.sum(a[m] * np.log(a[m] / b[m])))

    pts = [(1.0, 0.0)]
    for w in np.linspace(1e-6, 1 - 1e-6, 25):
        r = w * p + (1 - w) * q
        pts.append((np.exp(-5 * kl(q, r)), np.exp(-5 * kl(p, r))))
    pts.append((0.0, 1.0))
    area = abs(sum((x1 - x0) * (y1 + y0) / 2 for (x0, y0), (x1, y1) in zip(pts, pts[1:])))
    assert got == pytest.approx(area, rel=1e-9)


def test_mauve_of_a_run_ignores_other_runs(spark):
    words = ["red", "green", "blue", "stone", "river", "cloud"]
    human = spark.createDataFrame([(i, f"{words[i % 6]} {words[i % 5]}") for i in range(60)], "id long, text string")
    rows = [(run, 100 * step + i, f"{words[i * step % 6]} {words[i % 4]}")
            for run, step in (("a", 1), ("b", 2), ("c", 3)) for i in range(20 * step)]
    generated = spark.createDataFrame(rows, "run_id string, id long, text string")
    together = {r.run_id: r for r in mauve(generated, human, inference.standin_embedder).collect()}
    alone = mauve(generated.filter("run_id = 'b'"), human, inference.standin_embedder).collect()
    assert set(together) == {"a", "b", "c"}
    assert [tuple(r) for r in alone] == [(("b", pytest.approx(together["b"].mauve), 40, 60))]


def test_many_buckets_are_fitted_without_their_centres_on_the_driver(spark, monkeypatch):
    from pairloom.operators import mauve as mauve_module

    monkeypatch.setattr(mauve_module, "KMeans", None)
    vectors = np.random.default_rng(3).random((3000, 3))
    rows = spark.createDataFrame([(i % 3 == 0, v.tolist()) for i, v in enumerate(vectors)], "human boolean, embedding array<double>")
    k = 300
    counts = [{r.cluster: (r.references, r.generations) for r in bucket_counts(
        mauve_module.quantize(part, k, variance=1.0, max_iter=4).withColumn("run_id", F.lit("r"))).collect()}
        for part in (rows.repartition(3), rows.coalesce(1))]
    assert counts[0] == counts[1] and len(counts[0]) == k
    assert [sum(c[i] for c in counts[0].values()) for i in (0, 1)] == [1000, 2000]


def test_each_vector_is_in_the_bucket_with_the_nearest_mean(spark):
    from pyspark.ml.functions import array_to_vector

    from pairloom.operators.mauve import cluster_into_many

    vectors = np.random.default_rng(4).random((500, 2))
    rows = spark.createDataFrame([(True, v.tolist()) for v in vectors], "human boolean, v array<double>").coalesce(1)
    clusters = np.array([r.cluster for r in cluster_into_many(
        rows.select("human", array_to_vector("v").alias("features")), 20, 1, 100, 0.0).collect()])
    means = np.array([vectors[clusters == c].mean(axis=0) for c in range(20)])
    nearest = ((vectors[:, None] - means) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == clusters).all()


# -- objectives -------------------------------------------------------------------------


def _seq(spark, rows):
    return spark.createDataFrame(
        rows, "score_id bigint, run_id string, model_role string, pair_id bigint, side string, "
              "token_ids array<int>, logprobs array<double>")


# -- shard folders ----------------------------------------------------------------------


def _write_shard(path, pair_id):
    table = pa.table({
        "pair_id": [pair_id], "thread_id": ["t"], "prompt": ['[{"role": "user", "content": "q"}]'],
        "chosen": ['[{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]'],
        "rejected": ['[{"role": "user", "content": "q"}]'], "score_delta": [1.0],
        "crawled_at": pa.array([TS], pa.timestamp("us")),
    })
    pq.write_table(table, path)


def test_shard_folder_listing_and_errors(spark):
    folder = tempfile.mkdtemp(prefix="shards-")
    for name, pid in (("reddit_shard_00000", 1), ("reddit2_shard_00000", 2), ("hacker_news_shard_00000", 3)):
        _write_shard(f"{folder}/{name}.parquet", pid)
    os.makedirs(f"{folder}/sub")
    os.makedirs(f"{folder}/k=1")
    _write_shard(f"{folder}/sub/reddit_shard_00009.parquet", 9)
    _write_shard(f"{folder}/k=1/reddit_shard_00008.parquet", 8)
    assert sorted(r.pair_id for r in read_shard_folder(spark, folder).collect()) == [1, 2, 3]
    got = {r.shard for r in read_shard_folder(spark, folder, "reddit").collect()}
    assert got == {"reddit_shard_00000.parquet", "reddit2_shard_00000.parquet"}
    with pytest.raises(NoShardsError):
        read_shard_folder(spark, tempfile.mkdtemp(prefix="empty-"))
    with pytest.raises(NoRowsError):
        read_shard_folder(spark, folder, "lobsters")
    with pytest.raises(prepare.AllFilteredError):
        prepare.load_pairs(read_shard_folder(spark, folder), threshold=100.0)


def test_first_rows_large_n_uses_distributed_rank(spark):
    rows = [(i, "test", f"{(i * 7919) % 1000:04d}", TS, [], [], []) for i in range(300)]
    schema = f"pair_id bigint, split string, order_key string, crawled_at timestamp, prompt {CONV}, chosen {CONV}, rejected {CONV}"
    df = spark.createDataFrame(rows, schema).repartition(5)
    small = [(r["rank"], r.pair_id) for r in prepare.first_rows(df, 40).collect()]
    ranked = prepare.rank_all(df.filter("split = 'test'")).filter("rank <= 40").collect()
    assert sorted(small) == sorted((r["rank"], r.pair_id) for r in ranked)
    assert sorted(r["rank"] for r in ranked) == list(range(1, 41))


def test_flatten_generations_round_trips_groups(spark):
    gens = gens_df(spark, ["b", "", "a", "b"])
    groups = diversity.generation_groups(gens)
    flat = diversity.flatten_generations(groups).collect()
    assert [(r.sample_idx, r.text) for r in sorted(flat, key=lambda r: r.sample_idx)] == [(0, "b"), (1, ""), (2, "a"), (3, "b")]


def test_padding_with_a_given_pad_id(spark):
    texts = spark.createDataFrame([(1, "a b")], "id int, text string")
    r = inference.tokenize_truncate(texts, "text", 8, 4, pad_id=2).first()
    assert r.token_ids[:2] == [2, 2] and r.length == 2


def test_copied_passages_across_texts_with_ties_and_repeats(spark):
    rng = np.random.default_rng(1)
    corpus = [(int(i), " ".join(rng.choice(list("abc"), size))) for i, size in enumerate(rng.integers(0, 60, 40))]
    corpus += [corpus[7], (3, corpus[7][1]), (90, "one two three four five six seven eight nine"), (91, "four five six seven eight nine ten eleven twelve")]
    texts = [(i, "r", " ".join(rng.choice(list("abc"), size))) for i, size in enumerate(rng.integers(0, 90, 60))]
    texts += [(100, "s", "x one  two\u00a0three four five six seven eight nine ten eleven twelve"), (101, "s", ""), (102, "s", corpus[7][1])]
    got = passages.copied_passages(spark.createDataFrame(texts, "gen_id long, run_id string, text string"),
                                   spark.createDataFrame(corpus, "pair_id long, text string"), 8)
    assert sorted(tuple(r) for r in got.collect()) == sorted(B.copied_passages(texts, corpus))


def test_no_passages_without_a_corpus(spark):
    texts = spark.createDataFrame([(1, "r", "a b c d e f g h i")], "gen_id long, run_id string, text string")
    assert passages.copied_passages(texts, spark.createDataFrame([], "pair_id long, text string")).collect() == []
