"""Per-pair projections of conversations: branches, first replies, lengths and renderings.

All of these are narrow transformations (no shuffle) over the split pairs table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.functions import conv

KEY = ["pair_id", "crawled_at", "split"]


def branch_turns(pairs: DataFrame) -> DataFrame:
    p = F.col("prompt")
    return pairs.select(
        *KEY,
        conv.branch(F.col("chosen"), p).alias("chosen_branch"),
        conv.branch(F.col("rejected"), p).alias("rejected_branch"),
    )


def first_turn_pairs(pairs: DataFrame, keep_unusable: bool = False) -> DataFrame:
    """Prompt plus the first exact-'assistant' turn of each branch; rows lacking one are dropped.

    With ``keep_unusable`` the rows stay and ``usable`` tells them apart.
    """
    p = F.col("prompt")
    c_first = conv.first_assistant(conv.branch(F.col("chosen"), p))
    r_first = conv.first_assistant(conv.branch(F.col("rejected"), p))
    usable = c_first.isNotNull() & r_first.isNotNull()
    out = pairs.select(
        *KEY,
        *([c for c in ("order_key",) if c in pairs.columns]),
        F.when(usable, F.array_append(p, c_first)).alias("chosen"),
        F.when(usable, F.array_append(p, r_first)).alias("rejected"),
        usable.alias("usable"),
    )
    if keep_unusable:
        return out
    return out.filter("usable").drop("usable")


def last_assistant_text(pairs: DataFrame) -> DataFrame:
    return pairs.select(*KEY, conv.last_assistant_content(F.col("chosen")).alias("text"))


def human_corpus(pairs: DataFrame) -> DataFrame:
    """Non-empty last assistant texts of chosen conversations, per split (whitespace-only stays)."""
    texts = pairs.select(*KEY, "order_key", conv.last_assistant_content(F.col("chosen")).alias("text"))
    return texts.filter(F.col("text") != "")


def chosen_start(pairs: DataFrame, length: int = 200) -> DataFrame:
    return pairs.select(*KEY, conv.chosen_start(F.col("prompt"), F.col("chosen"), length).alias("chosen_start"))


def turn_counts(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        *KEY,
        F.size("prompt").alias("prompt_turns"),
        F.size("chosen").alias("chosen_turns"),
        F.size("rejected").alias("rejected_turns"),
    )


def approx_tokens(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        *KEY,
        conv.char_tokens(F.col("prompt")).alias("prompt_tokens"),
        conv.char_tokens(F.col("chosen")).alias("chosen_tokens"),
        conv.char_tokens(F.col("rejected")).alias("rejected_tokens"),
    )


def render_chat(pairs: DataFrame, prefix: str = conv.DEFAULT_TURN_PREFIX,
                suffix: str = conv.DEFAULT_TURN_SUFFIX) -> DataFrame:
    return pairs.select(
        *KEY,
        conv.render(F.col("prompt"), prefix, suffix, open_assistant=True).alias("prompt_text"),
        conv.render(F.col("chosen"), prefix, suffix).alias("chosen_text"),
        conv.render(F.col("rejected"), prefix, suffix).alias("rejected_text"),
    )


def append_reply(generations: DataFrame, latest: DataFrame) -> DataFrame:
    """Each generation's text appended to its pair's prompt as an assistant turn.

    ``generations`` must already hold one row per gen_id; generations whose
    pair is absent from ``latest`` (one row per pair_id) are left out.
    """
    prompts = latest.select("pair_id", "prompt")
    return generations.join(prompts, "pair_id").select(
        "gen_id", "run_id", "pair_id", "sample_idx", conv.append_reply(F.col("prompt"), F.col("text")).alias("conversation")
    )


def sft_messages(pairs: DataFrame, literal: bool = False) -> DataFrame:
    """Supervised conversations: prompt then the chosen branch (or all of chosen with ``literal``)."""
    p = F.col("prompt")
    tail = F.col("chosen") if literal else conv.branch(F.col("chosen"), p)
    return pairs.select("pair_id", "split", F.concat(p, tail).alias("messages"))


def odd_role_flag(*convs) -> F.Column:
    allowed = F.array(*[F.lit(r) for r in conv.STANDARD_ROLES])
    flags = [F.exists(c, lambda t: ~F.array_contains(allowed, t["role"])) for c in convs]
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return out
