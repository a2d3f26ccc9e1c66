"""Mixing sources to target weights by Pareto order sampling.

A source whose target is r times its size gives every document floor(r) certain
copies. The rest of the target is a sample without replacement with unequal
probabilities: a document's inclusion odds are those of the remaining share p,
p / (1 - p), times the square root of its size relative to the source's average.
Longer documents are so taken more often than scraps of a few words.
Documents are ranked by random odds u / (1 - u) divided by their inclusion odds,
and the first ones are taken until their words reach what is left of the target,
so the sample has a fixed size in words, not only on average. One more document
is then swapped in or out where that brings the source closer to its target.

The outcome is a cut in the ranking per source. The cut is found from word
counts per slice of the ranking and the few documents of the slice that holds
it, so a source of any size is never sorted or moved as a whole, and the
documents themselves only meet the small table of cuts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairloom.session import materialize, read_table

SLICES = 4096
MOST_COPIES = 3
WEIGHTS = (1, 2, 3)  # by source in code point order, repeating
_WORDS = r"[^\x20\x09-\x0D]+"


def source_key(source: Column) -> Column:
    """A key that sorts by code point with null last, and is never null."""
    return F.coalesce(F.concat(F.lit("a"), source), F.lit("b"))


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   most: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to one row per source (``source_key, source_size``).

    The sizes of all sources together are shared out by weight. A share stops at
    ``most`` times its source's size; what exceeds that is shared among the
    others by weight until no share is above its limit.
    """
    order = F.row_number().over(Window.orderBy("source_key")) - 1
    weighted = materialize(sources.select("*", F.element_at(
        F.array(*(F.lit(float(w)) for w in weights)), (order % len(weights) + 1).cast("int")).alias("weight")), "sources")
    limit = F.col("source_size") * F.lit(float(most))
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    rate = 0.0
    while True:  # each turn the rate grows and at least one more source reaches its limit
        full = limit <= F.col("weight") * F.lit(rate)
        held, open_weight = weighted.agg(F.sum(F.when(full, limit).otherwise(0.0)),
                                         F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        if not open_weight or (total - held) / open_weight <= rate:
            break
        rate = (total - held) / open_weight
    return weighted.withColumn("target", F.least(limit, F.col("weight") * F.lit(rate)))


def _pull() -> Column:
    """What a document's inclusion odds are proportional to within its source."""
    return F.sqrt(F.col("size") + 1.0)


def _ranked(rows: DataFrame, seed: int) -> DataFrame:
    """Add the rank of each document in its source's order (``rank``) and the slice it falls into."""
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    rank = u / (1 - u) * (1 - F.col("share")) / F.greatest("share", F.lit(1e-12)) * F.col("mean_pull") / _pull()
    return rows.withColumn("rank", rank).withColumn(
        "slice", F.floor(F.col("rank") / (1 + F.col("rank")) * SLICES).cast("int"))


def plan_mix(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """One row per source with its target and the cut that decides each document's copies.

    ``sizes`` has ``doc_id, source_key, size``.
    """
    sources = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"), F.avg(_pull()).alias("mean_pull"))
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    plan = source_targets(sources, weights).withColumn("whole", F.floor(ratio)).withColumn(
        "share", ratio - F.col("whole")).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    plan = materialize(plan, "mix")

    ranked = _ranked(sizes.join(plan.select("source_key", "share", "rest", "mean_pull"), "source_key"), seed)
    slices = ranked.groupBy("source_key", "rest", "slice").agg(F.sum("size").alias("words"))
    reached = F.sum("words").over(Window.partitionBy("source_key").orderBy("slice"))
    edge = materialize(
        slices.withColumn("reached", reached).filter(F.col("reached") >= F.col("rest")).groupBy("source_key").agg(
            F.min_by(F.struct("slice", (F.col("reached") - F.col("words")).alias("before")), "slice").alias("edge")),
        "edges")
    in_edge = ranked.join(edge, "source_key").filter(F.col("slice") == F.col("edge.slice"))
    middle = F.col("edge.before") + F.sum("size").over(
        Window.partitionBy("source_key").orderBy("rank", "doc_id")) - F.col("size") / 2
    cut = in_edge.withColumn("middle", middle).filter(F.col("middle") <= F.col("rest")).groupBy("source_key").agg(
        F.max(F.struct("rank", "doc_id")).alias("cut"))
    plan = materialize(
        plan.join(edge.select("source_key", F.col("edge.slice").alias("cut_slice")), "source_key", "left").join(
            cut, "source_key", "left"), "mix")

    chosen = _ranked(sizes.join(plan, "source_key"), seed).withColumn("taken", _before_cut())
    gap = materialize(chosen.groupBy("source_key").agg(
        (F.first("rest") - F.sum(F.when(F.col("taken"), F.col("size")).otherwise(0))).alias("gap")), "gaps")
    miss = F.abs(F.abs("gap") - F.col("size"))
    swap = chosen.join(gap, "source_key").filter(
        (F.col("taken") == (F.col("gap") < 0)) & (F.col("share") > 0) & (miss < F.abs("gap"))).groupBy("source_key").agg(
        F.min(F.struct(miss.alias("miss"), "rank", "doc_id")).alias("swap"))
    return materialize(plan.join(swap.select("source_key", F.struct("swap.rank", "swap.doc_id").alias("swap")),
                                 "source_key", "left"), "mix")


def _before_cut() -> Column:
    at = F.struct("rank", "doc_id")
    return F.coalesce((F.col("share") > 0) & (
        (F.col("slice") < F.col("cut_slice")) | ((F.col("slice") == F.col("cut_slice")) & (at <= F.col("cut")))),
        F.lit(False))


def count_copies(rows: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``copies`` (0 to 3) and the plan's columns to rows with ``doc_id``, ``source_key`` and ``size``."""
    swapped = F.coalesce(F.struct("rank", "doc_id") == F.col("swap"), F.lit(False))
    return _ranked(rows.join(plan, "source_key"), seed).withColumn(
        "copies", (F.col("whole") + (_before_cut() != swapped).cast("int")).cast("int"))


def _n_words() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(_WORDS)), F.lit(0)).cast("long")


def _sizes(documents: DataFrame) -> DataFrame:
    return materialize(documents.select(
        "doc_id", source_key(F.col("source")).alias("source_key"), _n_words().alias("size")), "sizes")


def mix_documents(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """The mixed corpus: every document as many times as the mix takes it, with the same columns.

    Sizes count words, runs of anything but ASCII white space; texts that are
    null or blank have none and are sampled like the shortest ones. Documents
    without a source form a source of their own. Rows that repeat an id and a
    size are taken or left together. The same input and seed give the same mix.
    """
    plan = plan_mix(_sizes(documents), weights, seed)
    keyed = documents.select("doc_id", F.struct("*").alias("document"), source_key(F.col("source")).alias("source_key"),
                             _n_words().alias("size"))
    copies = count_copies(keyed, plan, seed).filter("copies > 0")
    return copies.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def source_mix_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document of ``documents`` the default mix takes, beside its source's target."""
    sizes = _sizes(read_table(spark, tables_dir, "documents"))
    return count_copies(sizes, plan_mix(sizes)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
