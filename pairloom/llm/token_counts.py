"""Token counts of whole texts without tokenising them: every distinct pre-token is counted once.

A byte-level vocabulary first splits a text into pre-tokens (words with the
space before them, numbers, punctuation, white space) and never merges across
their borders. So a text has as many tokens as its pre-tokens have together. The
documents become tables of pre-token frequencies, the tokenizer runs once over
the distinct pre-tokens of the corpus, and a join and a sum do the rest.

A few thousand pre-tokens make up most of any text. Tasks get their counts, a
table of bounded size, and add them up where the text is read. Only the rare
pre-tokens travel, each to one place where its tokens are counted for all texts
that have it, so no key of that shuffle is hot.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from pairloom.llm.words import row_slices
from pairloom.session import materialize, read_table

LIMIT = 1024
COMMON = 1 << 17  # most frequent pre-tokens, whose counts every task gets ...
COMMON_LENGTH = 64  # ... if they have at most so many characters: some 20 MB in all
COMMON_FROM = 16  # they are looked for in one of so many texts; the choice changes no count
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Blocks whose characters have long had their class. Others may be newer than the tokenizer's own tables.
UNSETTLED = regex.compile(r"[^\x00-\u0557\u1E00-\u206F\u20A0-\u20BF\u3000-\u30FF\u4E00-\u9FA5\uAC00-\uD7A3\uFF00-\uFFEF"
                          r"\U0001F300-\U0001F64F]")


class PreTokens:
    """Splits texts as the tokenizer of a byte-level vocabulary does before it merges."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core already
        self.tokenizer = Tokenizer.from_file(path)
        rules = json.loads(self.tokenizer.to_str())
        first, added = rules["pre_tokenizer"] or {}, rules["added_tokens"]
        if (rules["normalizer"] or first.get("type") != "ByteLevel" or not first["use_regex"] or first["add_prefix_space"]
                or any(token[rule] for token in added for rule in ("single_word", "lstrip", "rstrip"))):
            raise ValueError(f"{path} is not a plain byte-level vocabulary")
        names = sorted((token["content"] for token in added), key=len, reverse=True)
        self.added = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None

    def split(self, text: str) -> list[str]:
        """The pre-tokens in order; an added token that is spelled out in the text is one of them."""
        if self.added is None or not self.added.search(text):
            return self._plain(text)
        parts = self.added.split(text)
        return [piece for i, part in enumerate(parts) for piece in ([part] if i % 2 else self._plain(part))]

    def _plain(self, text: str) -> list[str]:
        if UNSETTLED.search(text):
            return [text[start:end] for _, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return PRE_TOKEN.findall(text)


@lru_cache(maxsize=1)
def load_pre_tokens(path: str) -> PreTokens:
    """One tokenizer for each Python worker."""
    return PreTokens(path)


def piece_frequencies(documents: DataFrame, tokenizer_json: str, known: dict[str, int]) -> DataFrame:
    """``doc_id, n_bytes, tokens, pieces, uses`` of each text.

    ``tokens`` counts those of the ``known`` pre-tokens. The other distinct ones
    are listed as ``pieces``, and ``uses`` says how often the text has each.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = load_pre_tokens(tokenizer_json)
        for batch in batches:
            for rows in row_slices(batch.column(1)):
                part = batch.slice(rows.start, rows.stop - rows.start)
                tokens, pieces, uses, edges = [], [], [], [0]
                for text in part.column(1).to_pylist():
                    total = 0
                    for piece, count in Counter(splitter.split(text or "")).items():
                        if piece in known:
                            total += count * known[piece]
                        else:
                            pieces.append(piece)
                            uses.append(count)
                    tokens.append(total)
                    edges.append(len(pieces))
                offsets = pa.array(edges, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pc.fill_null(pc.binary_length(part.column(1)), 0).cast(pa.int64()), pa.array(tokens, pa.int64()),
                     pa.ListArray.from_arrays(offsets, pa.array(pieces, pa.string())),
                     pa.ListArray.from_arrays(offsets, pa.array(uses, pa.int32()))],
                    names=["doc_id", "n_bytes", "tokens", "pieces", "uses"])

    schema = T.StructType([documents.schema["doc_id"], T.StructField("n_bytes", T.LongType()), T.StructField("tokens", T.LongType()),
                           T.StructField("pieces", T.ArrayType(T.StringType())),
                           T.StructField("uses", T.ArrayType(T.IntegerType()))])
    return documents.select("doc_id", "text").mapInArrow(split, schema)


def common_pieces(documents: DataFrame, tokenizer_json: str) -> dict[str, int]:
    """The most frequent pre-tokens of a share of the texts, with the number of tokens of each."""
    drawn = documents.filter(F.pmod(F.xxhash64("doc_id"), F.lit(COMMON_FROM)) == 0)
    pieces = piece_frequencies(drawn, tokenizer_json, {}).select(F.explode("pieces").alias("piece"))
    counted = materialize(pieces.filter(F.length("piece") <= COMMON_LENGTH).groupBy("piece").agg(
        F.floor(4 * F.log2(F.count(F.lit(1)))).alias("level")), "counted")
    least, total = None, 0
    for level, count in counted.groupBy("level").count().orderBy(F.desc("level")).collect():  # at most some 200 levels
        total += count
        if total > COMMON:
            break
        least = level
    rows = counted.filter(F.col("level") >= F.lit(least)).select("piece").toPandas()
    found = load_pre_tokens(tokenizer_json).tokenizer.encode_batch_fast(rows["piece"].tolist(), add_special_tokens=False)
    return dict(zip(rows["piece"], map(len, found)))


def count_rare_pieces(uses: DataFrame, tokenizer_json: str) -> DataFrame:
    """``row, tokens`` for the rows ``row, piece, uses``: what each pre-token adds to its text.

    All rows of a pre-token meet in one task, one after the other, and share one count.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_pre_tokens(tokenizer_json).tokenizer
        for batch in batches:
            pieces = batch.column("piece").dictionary_encode()
            found = tokenizer.encode_batch_fast(pieces.dictionary.to_pylist(), add_special_tokens=False)
            tokens = pc.multiply(pa.array(map(len, found), pa.int64()).take(pieces.indices), batch.column("uses"))
            yield pa.RecordBatch.from_arrays([batch.column("row"), tokens], names=["row", "tokens"])

    return uses.repartition("piece").sortWithinPartitions("piece").mapInArrow(count, "row long, tokens long")


def count_tokens(documents: DataFrame, tokenizer_json: str, limit: int = LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``documents`` (``doc_id`` and ``text``).

    Counts are those of the tokenizer itself without a begin or end token. Null
    and empty texts have no bytes and no tokens. Repeated rows and rows without
    an id are counted one by one; other columns are ignored. No rows give none.
    """
    # Row numbers are written with the rows, so every later job sees the same ones.
    texts = materialize(piece_frequencies(documents, tokenizer_json, common_pieces(documents, tokenizer_json)).withColumn(
        "row", F.monotonically_increasing_id()), "pieces")
    uses = texts.select("row", F.explode(F.arrays_zip("pieces", "uses")).alias("of")).select("row", "of.pieces", "of.uses")
    rare = count_rare_pieces(uses.withColumnRenamed("pieces", "piece"), tokenizer_json).groupBy("row").agg(F.sum("tokens").alias("rare"))
    return texts.join(rare, "row", "left").withColumn("n_tokens", F.col("tokens") + F.coalesce("rare", F.lit(0))).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of the whole ``documents`` table and which texts exceed 1,024 tokens."""
    return count_tokens(read_table(spark, tables_dir, "documents"), default_vocabulary())
