"""Passages that generated texts copy word for word from a corpus.

A passage is looked for by its length, not by pairing texts: a run of words that
stands in the corpus has a key that the corpus has too, so one semi-join tells
for all texts whether their runs of a given length exist there. However common
a run is, it is compared once. The longest length of each text is then found by
adding 2^k, ..., 2 and 1 words as long as such a run still exists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairloom.functions.text import let, words
from pairloom.session import materialize


def _key(run: Column) -> Column:
    """128 bits that stand for a run of words."""
    return F.struct(F.xxhash64(run).alias("a"), F.xxhash64(F.lit(1), run).alias("b"))


def _first_keys(texts: DataFrame, n: int) -> DataFrame:
    """``id, pos, key`` of every run of ``n`` words."""
    def runs(tokens: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(tokens) - n),
                           lambda i: F.struct(i.alias("pos"), _key(F.slice(tokens, i + 1, n)).alias("key")))

    return texts.select("id", F.explode(let(F.col("words"), runs)).alias("run")).select("id", "run.pos", "run.key")


def _with_starts(texts: DataFrame, n: int, other: DataFrame) -> DataFrame:
    """The texts that share a run of ``n`` words with the ``other`` side, with the places where shared runs start.

    Of each start, ``reach`` is the number of words up to the end of the
    unbroken series of shared runs that it belongs to. No longer passage can
    start there.
    """
    hits = _first_keys(texts, n).join(other, "key", "left_semi").select("id", "pos")
    series = F.col("pos") - F.row_number().over(Window.partitionBy("id").orderBy("pos"))
    last = F.max("pos").over(Window.partitionBy("id", "series"))
    starts = hits.withColumn("series", series).withColumn("reach", last - F.col("pos") + n)
    return texts.join(starts.groupBy("id").agg(F.collect_list(F.struct("pos", "reach")).alias("starts")), "id")


def _runs_of(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """``pair_id, key`` of the corpus runs that have one of the lengths."""
    sized = texts.withColumn("length", F.explode(F.array(*map(F.lit, lengths))))
    keys = F.transform(F.filter("starts", lambda s: s["reach"] >= F.col("length")),
                       lambda s: _key(F.slice("words", s["pos"] + 1, F.col("length"))))
    return sized.select("pair_id", F.explode(keys).alias("key"))


def _lengths(texts: DataFrame, length: Column) -> list[int]:
    return sorted(row[0] for row in texts.select(length).distinct().collect())


def copied_passages(generations: DataFrame, corpus: DataFrame, n: int = 8) -> DataFrame:
    """The longest passage of at least ``n`` words that each text has in common with a corpus text.

    Takes ``gen_id, run_id, text`` with unique ids and ``pair_id, text``, and
    returns ``gen_id, run_id, start, words, passage, source_pair_id`` for each
    text with such a passage: its place and number of words, and the lowest
    pair_id of the corpus texts that hold all of it. Of equally long passages
    the earliest counts.
    """
    texts = generations.select(F.col("gen_id").alias("id"), "run_id", words(F.col("text")).alias("words"))
    texts = texts.filter(F.size("words") >= n)
    sources = corpus.select("pair_id", words(F.col("text")).alias("words")).filter(F.size("words") >= n).distinct()
    sources = materialize(sources.withColumn("id", F.monotonically_increasing_id()), "corpus_words")
    shared = materialize(_first_keys(texts, n).select("key").distinct().join(
        _first_keys(sources, n).select("key").distinct(), "key"), "shared_runs")
    sources = materialize(_with_starts(sources, n, shared), "sources")
    texts = materialize(_with_starts(texts, n, shared).withColumn("length", F.lit(n)), "copying")

    longest = texts.agg(F.max(F.array_max("starts.reach"))).first()[0] or n
    step = 1 << (longest - n).bit_length() >> 1
    while step:
        longer = F.col("length") + step
        tried = texts.withColumn("fits", F.filter("starts", lambda s: s["reach"] >= longer)).filter(F.size("fits") > 0)
        lengths = _lengths(tried, longer)
        if lengths:
            runs = tried.select("id", F.explode(F.transform("fits", lambda s: F.struct(
                s.alias("start"), _key(F.slice("words", s["pos"] + 1, longer)).alias("key")))).alias("run"))
            found = runs.select("id", "run.*").join(_runs_of(sources, lengths).select("key").distinct(), "key", "left_semi")
            found = found.groupBy("id").agg(F.collect_list("start").alias("found"))
            texts = materialize(texts.join(found, "id", "left").select(
                "id", "run_id", "words", F.coalesce("found", "starts").alias("starts"),
                F.when(F.col("found").isNull(), F.col("length")).otherwise(longer).alias("length")), "copying")
        step >>= 1

    start = F.array_min(F.transform("starts", lambda s: s["pos"]))
    passages = texts.withColumn("start", start).withColumn("run", F.slice("words", F.col("start") + 1, F.col("length")))
    lengths = _lengths(texts, F.col("length"))
    holders = _runs_of(sources, lengths or [n]).groupBy("key").agg(F.min("pair_id").alias("source_pair_id"))
    return passages.withColumn("key", _key(F.col("run"))).join(holders, "key").select(
        F.col("id").alias("gen_id"), "run_id", F.col("start").cast("int"), F.col("length").cast("int").alias("words"),
        F.array_join("run", " ").alias("passage"), "source_pair_id")
