"""Column helpers over conversations (``array<struct<role:string,content:string>>``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ASSISTANT = "assistant"
STANDARD_ROLES = ("system", "user", "assistant")


def turn(role: Column | str, content: Column) -> Column:
    role_col = F.lit(role) if isinstance(role, str) else role
    return F.struct(role_col.alias("role"), content.cast("string").alias("content"))


def branch(side: Column, prompt: Column) -> Column:
    """Turns of ``side`` after its first ``size(prompt)`` positions, cut by position only."""
    start = F.size(prompt) + 1
    length = F.greatest(F.size(side) - F.size(prompt), F.lit(0))
    return F.slice(side, start, length)


def char_tokens(conv: Column) -> Column:
    """Characters summed over all turns, then floor-divided by 4 (0 for an empty conversation)."""
    chars = F.aggregate(conv, F.lit(0).cast("bigint"), lambda acc, t: acc + F.coalesce(F.length(t["content"]), F.lit(0)))
    return F.floor(chars / 4).cast("bigint")


def first_assistant(conv: Column) -> Column:
    """First turn whose role is exactly 'assistant', or null."""
    return F.get(F.filter(conv, lambda t: t["role"] == F.lit(ASSISTANT)), 0)


def last_assistant_content(conv: Column) -> Column:
    """Content of the last turn whose role is exactly 'assistant'; '' if there is none."""
    found = F.try_element_at(F.filter(conv, lambda t: t["role"] == F.lit(ASSISTANT)), F.lit(-1))
    return F.coalesce(found["content"], F.lit(""))


def truncate_turn(t: Column, n: int) -> Column:
    return F.when(t.isNotNull(), F.struct(t["role"].alias("role"), F.substring(t["content"], 1, n).alias("content")))


def chosen_start(prompt: Column, chosen: Column, length: int = 200) -> Column:
    """First ``length`` characters of the chosen turn at position size(prompt), whatever its role."""
    return F.coalesce(F.substring(F.get(chosen, F.size(prompt))["content"], 1, length), F.lit(""))


def append_reply(prompt: Column, text: Column) -> Column:
    return F.array_append(prompt, turn(ASSISTANT, text))


DEFAULT_TURN_PREFIX = "<|im_start|>{role}\n"
DEFAULT_TURN_SUFFIX = "<|im_end|>\n"


def _with_role(template: str, role: Column) -> Column:
    if "{role}" not in template:
        return F.lit(template)
    head, _, tail = template.partition("{role}")
    return F.concat(F.lit(head), role, _with_role(tail, role))


def render(conv: Column, prefix: str = DEFAULT_TURN_PREFIX, suffix: str = DEFAULT_TURN_SUFFIX,
           open_assistant: bool = False) -> Column:
    """Concatenate prefix + content + suffix per turn; optionally append the open assistant header."""
    body = F.array_join(
        F.transform(conv, lambda t: F.concat(_with_role(prefix, t["role"]), t["content"], _with_role(suffix, t["role"]))),
        "",
    )
    body = F.coalesce(body, F.lit(""))
    if open_assistant:
        body = F.concat(body, _with_role(prefix, F.lit(ASSISTANT)))
    return body
