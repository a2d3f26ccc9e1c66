"""Text column helpers: words, n-grams, a stable md5-based hash and BLEU tokenisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.split() treats as whitespace; a word is a maximal run of anything else.
WHITESPACE_CLASS = (
    "\\x09-\\x0d\\x1c-\\x20\\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}"
)
WHITESPACE_RUN = f"[{WHITESPACE_CLASS}]+"


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Spark inlines a projected expression into every place that uses it,
    including inside lambdas of higher-order functions, where it would be
    recomputed for each array element. Binding it as a lambda argument
    evaluates it once.
    """
    return F.get(F.transform(F.array(value), body), 0)


def words(text: Column) -> Column:
    """Maximal runs of non-whitespace characters, in order; ``[]`` for blank text.

    Splitting on whitespace runs gives the same tokens as extracting the
    non-whitespace runs (only a leading or trailing piece can be empty) and
    measured twice as fast.
    """
    return F.array_remove(F.split(text, WHITESPACE_RUN), "")


def ngrams(tokens: Column, n: int | Column) -> Column:
    """Sliding windows of ``n`` tokens joined by one space; empty when there are fewer than n."""
    n_col = n if isinstance(n, Column) else F.lit(n)

    def windows(t: Column) -> Column:
        size = F.size(t)
        return F.when(
            size >= n_col,
            F.transform(F.sequence(F.lit(0), size - n_col), lambda i: F.array_join(F.slice(t, i + 1, n_col), " ")),
        ).otherwise(F.array().cast("array<string>"))

    return let(tokens, windows)


def md5_head(text: Column) -> Column:
    """The first 8 hex digits of md5 over the UTF-8 bytes, read as an unsigned integer."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


# Tokenisation of the "13a" BLEU scheme: pad punctuation and symbols with spaces,
# split periods and commas off unless next to a digit, and a dash after a digit.
_BLEU_STEPS = [
    ("([\\{-\\~\\[-\\` -\\&\\(-\\+\\:-\\@\\/])", " $1 "),
    ("([^0-9])([\\.,])", "$1 $2 "),
    ("([\\.,])([^0-9])", " $1 $2"),
    ("([0-9])(-)", "$1 $2 "),
]


def bleu_tokens(text: Column) -> Column:
    """Words of a text under the 13a BLEU tokenisation, case kept."""
    line = F.replace(text, F.lit("<skipped>"), F.lit(""))
    line = F.replace(line, F.lit("-\n"), F.lit(""))
    line = F.replace(line, F.lit("\n"), F.lit(" "))
    for entity, char in (("&quot;", '"'), ("&amp;", "&"), ("&lt;", "<"), ("&gt;", ">")):
        line = F.replace(line, F.lit(entity), F.lit(char))
    line = F.concat(F.lit(" "), line, F.lit(" "))
    for pattern, repl in _BLEU_STEPS:
        line = F.regexp_replace(line, pattern, repl)
    return words(line)
