"""Dataset profiles: length distributions, split summaries, previews and shape audits.

Distributions use a zero-based quartile rule: with n sorted values, p25, p50
and p75 are the values at positions n//4, n//2 and 3n//4. They are computed
exactly from a value histogram (one row per distinct value and group) with a
running count, so a group's work grows with its number of distinct values,
not with its number of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairloom.functions import conv
from pairloom.functions.text import words
from pairloom.operators import turns
from pairloom.operators.prepare import first_rows

SPLITS = ("test", "train")


def distribution(values: DataFrame, group_cols: list[str], value: str, extra: dict | None = None) -> DataFrame:
    """n, min, p25, p50, p75, max and mean of ``value`` per group (groups without values are absent).

    ``extra`` maps output names to aggregates over the histogram, whose rows
    carry the value and its count ``__c``.
    """
    extra = extra or {}
    v = F.col(value)
    hist = values.filter(v.isNotNull()).groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("__c"))
    group = Window.partitionBy(*group_cols)
    running = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("__cum", F.sum("__c").over(running)).withColumn("__n", F.sum("__c").over(group))
    before = F.col("__cum") - F.col("__c")

    def at(position):
        return F.min(F.when((before <= position) & (position < F.col("__cum")), v))

    n = F.col("__n")
    out = hist.groupBy(*group_cols).agg(
        F.first(n).alias("n"),
        F.min(v).alias("min"),
        at(F.floor(n / 4)).alias("p25"),
        at(F.floor(n / 2)).alias("p50"),
        at(F.floor(3 * n / 4)).alias("p75"),
        F.max(v).alias("max"),
        (F.sum(v.cast("bigint") * F.col("__c")).cast("double") / F.first(n)).alias("mean"),
        *[agg.alias(name) for name, agg in extra.items()],
    )
    return out.select(
        *group_cols,
        F.col("n").cast("bigint"),
        *list(extra),
        *[F.col(c).cast("bigint").alias(c) for c in ("min", "p25", "p50", "p75", "max")],
        "mean",
    )


def _lengths(pairs: DataFrame) -> DataFrame:
    cols = []
    for field in ("prompt", "chosen", "rejected"):
        cols.append(F.size(field).cast("bigint").alias(f"{field}|turns"))
        cols.append(conv.char_tokens(F.col(field)).alias(f"{field}|approx_tokens"))
    return pairs.select("split", *cols)


def dataset_profile(pairs: DataFrame) -> DataFrame:
    """Turn and approximate-token distributions of prompt, chosen and rejected, per split."""
    lengths = _lengths(pairs)
    value_cols = [c for c in lengths.columns if c != "split"]
    long = lengths.unpivot(["split"], value_cols, "key", "value").select(
        "split",
        F.split_part("key", F.lit("|"), F.lit(1)).alias("field"),
        F.split_part("key", F.lit("|"), F.lit(2)).alias("measure"),
        "value",
    )
    return distribution(long, ["split", "field", "measure"], "value")


def chosen_token_distribution(pairs: DataFrame) -> DataFrame:
    tokens = pairs.select("split", conv.char_tokens(F.col("chosen")).alias("chosen_tokens"))
    return distribution(tokens, ["split"], "chosen_tokens")


def approx_length_quantiles(pairs: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Quartiles of chosen approximate tokens per split from a mergeable quantile sketch.

    The exact count per split comes first (a tiny aggregate), so the sketch
    can be asked for the zero-based rank floor(q * n) directly; its rank error
    is at most n / accuracy.
    """
    tokens = pairs.select("split", conv.char_tokens(F.col("chosen")).alias("v"))
    counts = {r["split"]: r["n"] for r in tokens.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return tokens.sparkSession.createDataFrame([], "split string, n bigint, q25 bigint, q50 bigint, q75 bigint")
    aggs = []
    for s, n in sorted(counts.items()):
        # Asking for (r + 0.5) / n makes the sketch's rank ceil(p * n) land on 1-based rank r + 1.
        ps = [(math.floor(q * n) + 0.5) / n for q in (0.25, 0.5, 0.75)]
        aggs.append(F.percentile_approx(F.when(F.col("split") == s, F.col("v")), ps, accuracy).alias(f"q_{s}"))
    res = tokens.groupBy("split").agg(F.count(F.lit(1)).alias("n"), *aggs)
    pick = F.coalesce(*[F.when(F.col("split") == s, F.col(f"q_{s}")) for s in sorted(counts)])
    return res.select(
        "split",
        F.col("n").cast("bigint"),
        pick[0].cast("bigint").alias("q25"),
        pick[1].cast("bigint").alias("q50"),
        pick[2].cast("bigint").alias("q75"),
    )


def dry_run_summary(pairs: DataFrame) -> DataFrame:
    """Per split: its size and a glimpse of the first row in shuffled order."""
    glimpse = F.struct(
        F.size("prompt").alias("prompt_turns"),
        F.size("chosen").alias("chosen_turns"),
        F.size("rejected").alias("rejected_turns"),
        F.coalesce(F.substring(F.get(F.col("prompt"), 0)["content"], 1, 120), F.lit("")).alias("first_prompt_text"),
    )
    agg = pairs.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min_by(glimpse, F.struct("order_key", "crawled_at")).alias("g"),
    )
    return agg.select("split", "rows", "g.prompt_turns", "g.chosen_turns", "g.rejected_turns", "g.first_prompt_text")


def preview_pairs(pairs: DataFrame, show: int = 2, splits=SPLITS) -> DataFrame:
    """The first ``show`` pairs of each split in shuffled order, with turns cut to 120 characters."""
    p = F.col("prompt")
    cb = conv.branch(F.col("chosen"), p)
    rb = conv.branch(F.col("rejected"), p)
    parts = []
    for s in splits:
        top = first_rows(pairs, show, s)
        parts.append(
            top.select(
                "split",
                "rank",
                "pair_id",
                F.transform(F.slice(p, 1, 3), lambda t: conv.truncate_turn(t, 120)).alias("prompt_head"),
                F.greatest(F.size(p) - 3, F.lit(0)).alias("more_prompt_turns"),
                F.size(cb).alias("chosen_turns"),
                conv.truncate_turn(F.get(cb, 0), 120).alias("chosen_first"),
                F.size(rb).alias("rejected_turns"),
                conv.truncate_turn(F.get(rb, 0), 120).alias("rejected_first"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def over_length_pairs(pairs: DataFrame, max_length: int = 2048) -> DataFrame:
    t = turns.approx_tokens(pairs)
    c_over = F.col("chosen_tokens") > max_length
    r_over = F.col("rejected_tokens") > max_length
    return t.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(c_over).alias("chosen_over"),
        F.count_if(r_over).alias("rejected_over"),
        F.count_if(c_over | r_over).alias("either_over"),
    ).withColumn("over_share", (F.col("either_over") / F.col("rows")).cast("double"))


def top_threads(pairs: DataFrame, k: int = 10) -> DataFrame:
    """Threads with the most kept rows (ties by thread_id), with their share of all kept rows."""
    total = pairs.select(F.count(F.lit(1))).scalar()
    per = pairs.groupBy("thread_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("split") == "test").alias("test_rows")
    )
    top = per.orderBy(F.col("rows").desc(), F.col("thread_id").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("thread_id").asc())).cast("int")
    )
    return ranked.select("rank", "thread_id", "rows", "test_rows", (F.col("rows") / total).cast("double").alias("share"))


def source_mix(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("source", "split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("score_delta").alias("mean_delta"),
        F.max("score_delta").alias("max_delta"),
    )


def split_prompt_leakage(pairs: DataFrame) -> DataFrame:
    """Prompts (exact turn sequences) that occur in both splits.

    Counted per (prompt, thread) first and then per prompt, so the prompt
    text is shuffled once per map-side group and never copied for a
    distinct count.
    """
    per_thread = pairs.groupBy("prompt", "thread_id").agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
    )
    per = per_thread.groupBy("prompt").agg(
        F.sum("train_rows").alias("train_rows"),
        F.sum("test_rows").alias("test_rows"),
        F.count("thread_id").alias("threads"),
    )
    return per.filter((F.col("train_rows") > 0) & (F.col("test_rows") > 0))


def pair_shape_audit(pairs: DataFrame) -> DataFrame:
    p = F.col("prompt")
    cb = conv.branch(F.col("chosen"), p)
    rb = conv.branch(F.col("rejected"), p)
    usable = conv.first_assistant(cb).isNotNull() & conv.first_assistant(rb).isNotNull()
    chosen_first_role = F.get(cb, 0)["role"]
    return pairs.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.size(rb) == 0).alias("empty_rejected"),
        F.count_if(F.coalesce(chosen_first_role != F.lit(conv.ASSISTANT), F.lit(True))).alias(
            "chosen_not_assistant_first"
        ),
        F.count_if(usable).alias("first_turn_usable"),
        F.count_if(turns.odd_role_flag(p, F.col("chosen"), F.col("rejected"))).alias("odd_roles"),
    )


def unique_generations(generations: DataFrame) -> DataFrame:
    """One row per gen_id (rows sharing a gen_id are identical copies)."""
    return generations.dropDuplicates(["gen_id"])


def generation_length_profile(generations: DataFrame) -> DataFrame:
    gens = unique_generations(generations).filter(F.col("text").isNotNull())
    counts = gens.select("run_id", "kind", F.size(words(F.col("text"))).cast("bigint").alias("words"))
    empty = F.coalesce(F.sum(F.when(F.col("words") == 0, F.col("__c"))), F.lit(0)).cast("bigint")
    return distribution(counts, ["run_id", "kind"], "words", extra={"empty": empty})
