"""Secrets in whole texts, found with a trigram index before any pattern runs.

For each pattern a Boolean query over trigrams is derived: every match contains
all trigrams of at least one of the strings that the pattern's literal parts can
spell. Each task indexes its texts block by block, intersects and unites the
posting lists of those trigrams, and runs the pattern only over the texts that
remain. A pattern without such trigrams, like a run of hexadecimal digits, scans
every text. The index lives as long as its block; nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as ops
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairloom.llm.words import LOWER, SLICE_BYTES, row_slices, text_bytes
from pairloom.session import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the fewest characters that ``group`` must have to count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    any_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=6, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abp]-[A-Za-z0-9-]{20,}"),
)
BASE_KINDS = ("assign", "access", "hex")

Clause = frozenset[frozenset[int]]  # one of the inner sets must occur as a whole
_MOST_STRINGS = 64


def _trigrams(text: str) -> frozenset[int]:
    """Codes of the trigrams of the lower-cased UTF-8 bytes."""
    data = LOWER[np.frombuffer(text.encode(), dtype=np.uint8)].tolist()
    return frozenset(a << 16 | b << 8 | c for a, b, c in zip(data, data[1:], data[2:]))


def trigram_query(pattern: str) -> list[Clause]:
    """Clauses that all hold for any text with a match; none if the pattern has no mandatory trigram."""
    clauses: list[Clause] = []

    def close(strings: set[str]) -> set[str]:
        needed = {_trigrams(text) for text in strings}
        if needed and frozenset() not in needed:
            clauses.append(frozenset(one for one in needed if not any(other < one for other in needed)))
        return {""}

    def spelled(items) -> set[str] | None:
        """All strings that the items match, if they are few."""
        strings = {""}
        for op, value in items:
            if op is ops.LITERAL:
                choices = {chr(value)}
            elif op is ops.IN and all(kind is ops.LITERAL for kind, _ in value):
                choices = {chr(code) for _, code in value}
            elif op is ops.SUBPATTERN:
                choices = spelled(value[3])
            elif op is ops.BRANCH:
                branches = [spelled(branch) for branch in value[1]]
                choices = None if None in branches else set().union(*branches)
            elif op is ops.MAX_REPEAT and value[1] == 1:
                choices = spelled(value[2])
                choices = choices and (choices | {""} if value[0] == 0 else choices)
            else:
                return None
            if choices is None or len(strings) * len(choices) > _MOST_STRINGS:
                return None
            strings = {a + b for a in strings for b in choices}
        return strings

    open_strings = {""}
    for item in parser.parse(pattern):
        choices = spelled([item])
        if choices is None or len(open_strings) * len(choices) > _MOST_STRINGS:
            open_strings = close(open_strings)
        if choices is not None:
            open_strings = {a + b for a in open_strings for b in choices}
    close(open_strings)
    return clauses


class TrigramIndex:
    """Posting lists of the wanted trigrams over one block of texts."""

    def __init__(self, texts: pa.Array, wanted: np.ndarray):
        data, bounds = text_bytes(texts)
        data = LOWER[data].astype(np.uint32)
        self.rows, self.postings = len(texts), {}
        if len(data) < 3 or not len(wanted):
            return
        codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        likely = np.zeros(1 << 16, dtype=bool)
        likely[wanted & 0xFFFF] = True
        places = np.flatnonzero(likely[codes & 0xFFFF])
        places = places[np.isin(codes[places], wanted)]
        rows = np.searchsorted(bounds, places, side="right") - 1
        inside = places + 3 <= bounds[rows + 1]
        for code in wanted:
            self.postings[int(code)] = np.unique(rows[inside & (codes[places] == code)])

    def candidates(self, query: list[Clause]) -> np.ndarray:
        """Rows that satisfy the query, in order; all rows for a query without clauses."""
        left = np.arange(self.rows)
        for clause in query:
            some = [np.zeros(0, dtype=np.int64)]
            for trigrams in clause:
                lists = sorted((self.postings.get(code, some[0]) for code in trigrams), key=len)
                common = lists[0]
                for other in lists[1:]:
                    common = np.intersect1d(common, other, assume_unique=True)
                some.append(common)
            left = np.intersect1d(left, np.concatenate(some))
        return left


def scan_texts(texts: pa.Array, rules: tuple[Rule, ...]) -> list[list[tuple[str, int, int]]]:
    """For each text its (kind, start, end) spans in code points, by start, then in the order of the rules."""
    queries = [trigram_query(rule.pattern) for rule in rules]
    wanted = sorted({code for query in queries for clause in query for trigrams in clause for code in trigrams})
    index = TrigramIndex(texts, np.array(wanted, dtype=np.uint32))
    spans: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    strings = texts.to_pylist()
    for order, (rule, query) in enumerate(zip(rules, queries)):
        pattern = rule.compiled()
        for row in index.candidates(query):
            for match in pattern.finditer(strings[row] or ""):
                if match.end(rule.group) - match.start(rule.group) >= rule.least:
                    spans[row].append((match.start(), order, match.end()))
    return [[(rules[order].kind, start, end) for start, order, end in sorted(found)] for found in spans]


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id, spans`` for every row: the secrets of its whole text, as (kind, start, end).

    Positions count code points, the end is exclusive. Matches of one kind do
    not overlap; those of different kinds can. A null or empty text has none.
    Repeated rows and null ids are kept as they are; other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for rows in row_slices(batch.column(1), SLICE_BYTES):
                part = batch.slice(rows.start, rows.stop - rows.start)
                spans = [[dict(zip(("kind", "start", "end"), span)) for span in found]
                         for found in scan_texts(part.column(1), rules)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(spans, spans_type)], ["doc_id", "spans"])

    schema = T.StructType([T.StructField("doc_id", documents.schema["doc_id"].dataType),
                           T.StructField("spans", T.ArrayType(T.StructType([
                               T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                               T.StructField("end", T.LongType())])))])
    return documents.select("doc_id", "text").mapInArrow(scan, schema)


def mask_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES, mask: str = "[removed]") -> DataFrame:
    """The documents with every secret in ``text`` replaced by ``mask``; texts without one stay as they are.

    All columns are kept. If there is a column ``n_chars``, it follows the new
    length of the texts that change.
    """

    def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
        parts, done = [], 0
        for _, start, end in spans:
            if start >= done:
                parts += [text[done:start], mask]
            done = max(done, end)
        return "".join(parts) + text[done:]

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("text")
            for rows in row_slices(batch.column(place), SLICE_BYTES):
                part = batch.slice(rows.start, rows.stop - rows.start)
                texts, found = part.column(place).to_pylist(), scan_texts(part.column(place), rules)
                changed = {row: masked(texts[row], spans) for row, spans in enumerate(found) if spans}
                if changed:
                    new = pa.array([changed.get(row, text) for row, text in enumerate(texts)], batch.schema[place].type)
                    part = part.set_column(place, batch.schema[place], new)
                    if (size := batch.schema.get_field_index("n_chars")) >= 0:
                        sizes = part.column(size).to_pylist()
                        sizes = [len(changed[row]) if row in changed else n for row, n in enumerate(sizes)]
                        part = part.set_column(size, batch.schema[size], pa.array(sizes, batch.schema[size].type))
                yield part

    return documents.mapInArrow(clean, documents.schema)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of the whole ``documents`` table: secrets by kind, all spans, and a digest of the base kinds."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(joined(of(*BASE_KINDS)), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
