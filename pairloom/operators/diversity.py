"""Diversity and memorisation metrics over generated texts.

All metrics work on long tables of n-grams and aggregate before any join, so
frequent grams combine map-side instead of skewing a shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairloom.functions.text import bleu_tokens, ngrams, words

# ---------------------------------------------------------------------------
# Words, n-grams and groups
# ---------------------------------------------------------------------------


def word_tokens(texts: DataFrame) -> DataFrame:
    return texts.select("gen_id", words(F.col("text")).alias("tokens")).withColumn(
        "n_tokens", F.size("tokens").cast("int")
    )


def ngram_rows(tokens: DataFrame, n: int = 2) -> DataFrame:
    """One row per text and window start: (gen_id, pos, gram)."""
    return tokens.select("gen_id", F.posexplode(ngrams(F.col("tokens"), n)).alias("pos", "gram")).select(
        "gen_id", F.col("pos").cast("int"), "gram"
    )


def generation_groups(candidates: DataFrame) -> DataFrame:
    """Each prompt's candidate texts of a run, ordered by (sample_idx, gen_id)."""
    agg = candidates.groupBy("run_id", "pair_id").agg(
        F.array_sort(F.collect_list(F.struct("sample_idx", "gen_id", "text"))).alias("items")
    )
    return agg.select(
        "run_id", "pair_id", F.size("items").cast("int").alias("k"), F.transform("items", lambda x: x["text"]).alias("texts")
    )


def _run_grams(candidates: DataFrame, sizes) -> DataFrame:
    """(run_id, n, gram) occurrences of the given sizes over candidate texts."""
    tokens = candidates.select("run_id", words(F.col("text")).alias("tokens"))
    grams = F.array(*[F.struct(F.lit(n).alias("n"), ngrams(F.col("tokens"), n).alias("g")) for n in sizes])
    by_size = tokens.select("run_id", F.explode(grams).alias("s")).select("run_id", "s.n", "s.g")
    return by_size.select("run_id", F.col("n").cast("int"), F.explode("g").alias("gram"))


def distinct_n(candidates: DataFrame, sizes=(1, 2)) -> DataFrame:
    """Unique over total n-grams per run, pooled over all its texts; 0.0 with no n-grams."""
    counts = _run_grams(candidates, sizes).groupBy("run_id", "n", "gram").agg(F.count(F.lit(1)).alias("c"))
    per_run = counts.groupBy("run_id", "n").agg(F.sum("c").alias("total"), F.count(F.lit(1)).alias("distinct"))
    runs = candidates.select("run_id").distinct()
    grid = runs.select("run_id", F.explode(F.array(*[F.lit(n) for n in sizes])).alias("n"))
    return grid.join(per_run, ["run_id", "n"], "left").select(
        "run_id",
        F.col("n").cast("int"),
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
        F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct"),
        F.coalesce(F.try_divide(F.col("distinct"), F.col("total")), F.lit(0.0)).cast("double").alias("ratio"),
    )


def approx_distinct_ngrams(candidates: DataFrame, sizes=(1, 2, 3, 4), lg_k: int = 16,
                           exact_below: int = 1500) -> DataFrame:
    """Distinct n-grams per (run_id, n) from HyperLogLog sketches, exact for small counts.

    Each task builds one sketch per group and only sketches (2^lg_k registers,
    about 0.4% standard error at lg_k = 16) are shuffled and merged. Groups
    whose estimate is under ``exact_below`` are recounted exactly; only their
    grams take part in that second pass.
    """
    grams = _run_grams(candidates, sizes)
    est = grams.groupBy("run_id", "n").agg(
        F.count(F.lit(1)).alias("total"),
        F.hll_sketch_estimate(F.hll_sketch_agg("gram", lg_k)).alias("approx"),
    )
    small = est.filter(F.col("approx") < exact_below).select("run_id", "n")
    few = candidates.join(small.select("run_id").distinct(), "run_id", "left_semi")
    exact = (
        _run_grams(few, sizes).join(small, ["run_id", "n"], "left_semi")
        .groupBy("run_id", "n")
        .agg(F.count_distinct("gram").alias("exact"))
    )
    grid = candidates.select("run_id").distinct().select("run_id", F.explode(F.array(*map(F.lit, sizes))).alias("n"))
    return grid.join(est, ["run_id", "n"], "left").join(exact, ["run_id", "n"], "left").select(
        "run_id",
        F.col("n").cast("int").alias("n"),
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.least(F.coalesce("exact", "approx"), F.col("total")), F.lit(0)).cast("bigint").alias(
            "approx_distinct"),
    )


# ---------------------------------------------------------------------------
# Memorisation: overlap with the training corpus
# ---------------------------------------------------------------------------


def corpus_texts(corpus: DataFrame, max_docs: int | None = None) -> DataFrame:
    """Training texts in (order_key, crawled_at) order, the first ``max_docs`` when given."""
    texts = corpus.filter(F.col("split") == "train") if "split" in corpus.columns else corpus
    if max_docs is not None:
        texts = texts.orderBy("order_key", "crawled_at", "pair_id").limit(int(max_docs))
    return texts.select("text")


def corpus_ngrams(texts: DataFrame, n: int = 8) -> DataFrame:
    """Distinct word n-grams of the texts (case-sensitive, exact)."""
    return texts.select(F.explode(ngrams(words(F.col("text")), n)).alias("gram")).distinct()


def _overlap(candidates: DataFrame, corpus_keys: DataFrame, texts_used: int, n: int, key) -> DataFrame:
    gen = candidates.select("run_id", F.explode(ngrams(words(F.col("text")), n)).alias("gram"))
    per_gram = gen.select("run_id", key(F.col("gram")).alias("k")).groupBy("run_id", "k").agg(
        F.count(F.lit(1)).alias("c")
    )
    flagged = per_gram.join(corpus_keys.select(F.col("k"), F.lit(True).alias("hit")), "k", "left")
    per_run = flagged.groupBy("run_id").agg(
        F.sum("c").alias("generated_ngrams"), F.sum(F.when(F.col("hit"), F.col("c")).otherwise(0)).alias("matched")
    )
    runs = candidates.select("run_id").distinct()
    unique = corpus_keys.select(F.count(F.lit(1))).scalar()
    return runs.join(per_run, "run_id", "left").select(
        "run_id",
        F.lit(n).alias("ngram_size"),
        F.coalesce(F.try_divide(F.col("matched"), F.col("generated_ngrams")), F.lit(0.0)).cast("double").alias(
            "overlap_rate"
        ),
        F.coalesce("generated_ngrams", F.lit(0)).cast("bigint").alias("generated_ngrams"),
        F.lit(texts_used).cast("bigint").alias("training_docs_used"),
        unique.cast("bigint").alias("training_unique_ngrams"),
    )


def training_overlap(candidates: DataFrame, corpus_grams: DataFrame, texts_used: int, n: int = 8) -> DataFrame:
    """Share of each run's generated n-gram occurrences found in the corpus set (exact grams)."""
    return _overlap(candidates, corpus_grams.select(F.col("gram").alias("k")), texts_used, n, lambda g: g)


def corpus_fingerprints(texts: DataFrame, n: int = 8) -> DataFrame:
    """Distinct 64-bit fingerprints of the corpus n-grams: 8 bytes a gram through the shuffle."""
    grams = texts.select(F.explode(ngrams(words(F.col("text")), n)).alias("gram"))
    return grams.select(F.xxhash64("gram").alias("k")).distinct()


def training_overlap_hashed(candidates: DataFrame, corpus_keys: DataFrame, texts_used: int, n: int = 8) -> DataFrame:
    """training_overlap with grams compared by xxhash64 fingerprints.

    A collision can only add a match or merge two corpus grams, so the rate
    is an upper bound and the unique count a lower bound of the exact values.
    """
    return _overlap(candidates, corpus_keys, texts_used, n, lambda g: F.xxhash64(g))


# ---------------------------------------------------------------------------
# Self-BLEU
# ---------------------------------------------------------------------------

MAX_ORDER = 4


def self_bleu_scores(candidates: DataFrame) -> DataFrame:
    """Sentence BLEU (0-100) of each candidate against its siblings in the same (run_id, pair_id) group.

    Texts are tokenised with the 13a scheme. An n-gram's count is clipped to
    its highest count in any sibling: with m1 >= m2 the two highest per-text
    counts of the gram in the group, that is m2 for a text holding m1 and m1
    otherwise, so no text is ever joined with each of its siblings. Orders
    with no match use exponential smoothing, orders longer than the text are
    left out, no unigram match scores 0, and the brevity penalty uses the
    closest sibling length (the shorter on a tie). Groups of one are skipped.
    All steps group by the prompt group plus further keys, so after one
    partitioning by (run_id, pair_id) they run as hash aggregations without
    further shuffles or sorts.
    """
    # Every later grouping and window is by (run_id, pair_id) plus more keys, so one hash
    # partitioning on the group serves them all without further shuffles or joins.
    keyed = candidates.repartition("run_id", "pair_id").select(
        "run_id", "pair_id", "gen_id", bleu_tokens(F.col("text")).alias("tokens")
    )
    group = Window.partitionBy("run_id", "pair_id")
    keyed = keyed.withColumn("k", F.count(F.lit(1)).over(group)).filter(F.col("k") >= 2)
    keyed = keyed.withColumn("hyp_len", F.size("tokens"))
    by_len = group.orderBy("hyp_len", "gen_id")
    prev_len = F.lag("hyp_len").over(by_len)
    next_len = F.lead("hyp_len").over(by_len)
    keyed = keyed.withColumn(
        "ref_len",
        F.when(
            prev_len.isNotNull() & (next_len.isNull() | (F.col("hyp_len") - prev_len <= next_len - F.col("hyp_len"))),
            prev_len,
        ).otherwise(next_len),
    )
    text_key = ["run_id", "pair_id", "gen_id", "hyp_len", "ref_len"]
    def tagged(n: int):
        return lambda g: F.struct(F.lit(n).alias("n"), g.alias("gram"))

    all_orders = F.concat(*[F.transform(ngrams(F.col("tokens"), n), tagged(n)) for n in range(1, MAX_ORDER + 1)])
    # explode_outer keeps texts without any n-gram (they score 0 and stay in the average).
    grams = (
        keyed.select(*text_key, F.explode_outer(all_orders).alias("o"))
        .select(*text_key, F.col("o.n").alias("n"), F.col("o.gram").alias("gram"))
        .groupBy(*text_key, "n", "gram")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    # m1 and m2 are the two highest per-text counts of a gram in its group; one ordered window
    # (one sort) gives both. A text holding m1 is limited by m2, every other text by m1.
    same_gram = (
        Window.partitionBy("run_id", "pair_id", "n", "gram")
        .orderBy(F.col("c").desc())
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    ranked = grams.select(
        *text_key, "n", "c",
        F.max("c").over(same_gram).alias("m1"),
        F.coalesce(F.nth_value("c", 2).over(same_gram), F.lit(0)).alias("m2"),
    )
    clipped = ranked.withColumn(
        "hit", F.least(F.col("c"), F.when(F.col("c") == F.col("m1"), F.col("m2")).otherwise(F.col("m1")))
    )
    stats = clipped.groupBy(*text_key).agg(
        *[F.sum(F.when(F.col("n") == n, F.col("hit")).otherwise(0)).alias(f"hit{n}") for n in range(1, MAX_ORDER + 1)]
    )
    return stats.select("run_id", "pair_id", "gen_id", _sentence_bleu().alias("bleu"))


def _sentence_bleu():
    c = F.col("hyp_len")
    r = F.col("ref_len")
    log_sum = F.lit(0.0)
    zeros = F.lit(0)
    for n in range(1, MAX_ORDER + 1):
        total = (c - n + 1).cast("double")
        hit = F.col(f"hit{n}").cast("double")
        active = c >= n
        zeros_here = zeros + F.when(active & (hit == 0), 1).otherwise(0)
        precision = F.when(hit > 0, F.try_divide(F.lit(100.0) * hit, total)).otherwise(
            F.try_divide(F.lit(100.0), F.pow(F.lit(2.0), zeros_here) * total)
        )
        log_sum = log_sum + F.when(active, F.log(precision)).otherwise(F.lit(0.0))
        zeros = zeros_here
    eff_order = F.least(c, F.lit(MAX_ORDER)).cast("double")
    geo = F.exp(F.try_divide(log_sum, eff_order))
    bp = F.when(c >= r, F.lit(1.0)).otherwise(F.exp(F.lit(1.0) - F.try_divide(r.cast("double"), c.cast("double"))))
    return F.when((c == 0) | (F.col("hit1") == 0), F.lit(0.0)).otherwise(bp * geo)


def self_bleu(candidates: DataFrame) -> DataFrame:
    """Per run: mean self-BLEU over all generations in groups of at least two, with counts."""
    per_group = self_bleu_scores(candidates).groupBy("run_id", "pair_id").agg(
        F.sum("bleu").alias("s"), F.count(F.lit(1)).alias("n")
    )
    return per_group.groupBy("run_id").agg(
        (F.sum("s") / F.sum("n")).alias("self_bleu"),
        F.sum("n").alias("generations"),
        F.count(F.lit(1)).alias("groups"),
    )


def diversity_report(candidates: DataFrame, seed: int = 42) -> DataFrame:
    """distinct-1, distinct-2, self-BLEU, number of prompts and samples of the first prompt, per run."""
    groups = candidates.groupBy("run_id", "pair_id").agg(F.count(F.lit(1)).cast("int").alias("k"))
    first_key = F.md5(F.concat(F.lit(f"{seed}:"), F.col("pair_id").cast("string")))
    per_run = groups.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("num_prompts"), F.min_by("k", first_key).alias("samples_per_prompt")
    )
    dn = distinct_n(candidates, (1, 2)).groupBy("run_id").agg(
        F.max(F.when(F.col("n") == 1, F.col("ratio"))).alias("distinct_1"),
        F.max(F.when(F.col("n") == 2, F.col("ratio"))).alias("distinct_2"),
    )
    sb = self_bleu(candidates).select("run_id", "self_bleu")
    return (
        per_run.join(dn, "run_id", "left")
        .join(sb, "run_id", "left")
        .select("run_id", "distinct_1", "distinct_2", "self_bleu", "num_prompts", "samples_per_prompt")
    )


def flatten_generations(groups: DataFrame) -> DataFrame:
    """Prompt groups (run_id, pair_id, texts) back to one row per text with its position."""
    return groups.select("run_id", "pair_id", F.posexplode("texts").alias("sample_idx", "text")).select(
        "run_id", "pair_id", F.col("sample_idx").cast("int"), "text"
    )
