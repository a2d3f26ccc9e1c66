"""Shards that readers can skip by several metadata columns at once: Hilbert-curve ordering.

Each metadata column is quantised to 32 steps of about equal row counts. The
steps are the coordinates of a cell, and a Hilbert curve visits all cells so
that neighbours on the curve are neighbours in space. Documents sorted by their
place on the curve and cut into runs give files with a narrow range in every
column, so that a filter on any of them skips most files.

Places are exact without a global sort in one task: quantiles of the sort key
divide the rows into many even stretches, whose sizes are added up, and each
stretch numbers its own rows.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairloom.session import materialize, read_table

BITS = 5
STRETCHES = 1024
SHARDS = 40
DIMENSIONS = ("lang", "source", "size")


def hilbert_index(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of integer coordinates below 2 ** bits.

    From the top bit down, each coordinate's bit says whether the lower bits of
    the first one are mirrored or exchanged with its own; a Gray code of what
    remains gives the order. Neighbouring places differ by one in one coordinate.
    """
    x = np.array(coordinates, dtype=np.int64).T
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for axis in range(len(x)):
            mirrored = (x[axis] & bit) > 0
            exchanged = np.where(mirrored, 0, (x[0] ^ x[axis]) & low)
            x[0] = np.where(mirrored, x[0] ^ low, x[0] ^ exchanged)
            x[axis] ^= exchanged
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flips = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flips
    place = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            place = place << 1 | (x[axis] >> level & 1)
    return place


def _sortable(rows: DataFrame, names: tuple[str, ...]) -> list[Column]:
    """For each column a number in the same order: strings by the six bytes after what all values begin with."""
    strings = [name for name in names if isinstance(rows.schema[name].dataType, T.StringType)]
    ends = rows.agg(*(f(name).alias(f"{f.__name__}_{name}") for name in strings for f in (F.min, F.max))).first()
    numbers = []
    for name in names:
        if name in strings:
            common = len(os.path.commonprefix([(ends[f"{end}_{name}"] or "").encode() for end in ("min", "max")]))
            rest = F.rpad(F.substring(F.encode(name, "UTF-8"), common + 1, 6), 6, F.lit(b"\x00"))
            number = F.conv(F.hex(rest), 16, 10).cast("double")
        else:
            number = F.col(name).cast("double")
        numbers.append(F.coalesce(number, F.lit(-1.0)))
    return numbers


def _quantiles(rows: DataFrame, names: list[str], parts: int) -> list[list[float]]:
    shares = [i / parts for i in range(1, parts)]
    found = rows.agg(*(F.percentile_approx(name, shares, 10_000).alias(name) for name in names)).first()
    return [found[name] or [] for name in names]  # a frequent value fills several steps, which keeps others away


def place_on_curve(rows: DataFrame, names: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """Add ``place`` (from 0, without gaps) in the order of the Hilbert curve through the named columns.

    Nulls come before all values of their column. Rows of one cell are ordered
    by a hash of ``doc_id``.
    """
    axes = [f"axis_{i}" for i in range(len(names))]
    numbered = materialize(rows.select("*", *(n.alias(a) for n, a in zip(_sortable(rows, names), axes))), "curve")
    steps = _quantiles(numbered, axes, 1 << BITS)

    @F.pandas_udf(T.LongType())
    def curve(frame: pd.DataFrame) -> pd.Series:
        cells = [np.searchsorted(edges, frame[name], side="left") for name, edges in zip(frame, steps)]
        return pd.Series(hilbert_index(np.stack(cells, axis=1), BITS))

    spread = F.shiftrightunsigned(F.xxhash64("doc_id"), len(names) * BITS + 12)
    key = F.shiftleft(curve(F.struct(*axes)), 52 - len(names) * BITS).bitwiseOR(spread)
    keyed = materialize(numbered.withColumn("curve_key", key).drop(*axes), "curve")
    [edges] = _quantiles(keyed, ["curve_key"], STRETCHES)

    @F.pandas_udf(T.IntegerType())
    def stretch(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, keys, side="left").astype(np.int32))

    keyed = materialize(keyed.withColumn("stretch", stretch("curve_key")), "curve")
    counts = keyed.groupBy("stretch").agg(F.count(F.lit(1)).alias("rows"))
    before = counts.select("stretch", (F.sum("rows").over(Window.orderBy("stretch")) - F.col("rows")).alias("before"))
    own = F.row_number().over(Window.partitionBy("stretch").orderBy("curve_key", "doc_id"))
    return keyed.withColumn("own", own).join(F.broadcast(before), "stretch").withColumn(  # at most STRETCHES rows
        "place", F.col("before") + F.col("own") - 1).drop("stretch", "before", "own", "curve_key")


def assign_shards(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id, lang, source, size, text_crc32, shard, slot`` for every document.

    ``size`` is the text's UTF-8 length plus 16 bytes of overhead. Row counts of
    shards differ by one at most; ``slot`` numbers a shard's rows from 0. Null
    texts count as empty. Repeated rows each get a place; with fewer documents
    than shards, some shards stay empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", "lang", "source", (F.octet_length(text) + 16).cast("long").alias("size"),
                            F.crc32(text).alias("text_crc32"))
    placed = place_on_curve(rows)
    total = F.lit(documents.count())
    shard = F.expr(f"place * {shards} div greatest(total, 1)").cast("int")
    return placed.withColumn("total", total).withColumn("shard", shard).withColumn(
        "slot", F.expr(f"place - (shard * total + {shards - 1}) div {shards}")).drop("place", "total")


def write_shards(documents: DataFrame, path: str, shards: int = SHARDS) -> DataFrame:
    """Write the documents as one folder of files per shard, in slot order, and return the shard table."""
    assigned = materialize(assign_shards(documents, shards), "shards")
    documents.join(assigned.select("doc_id", "shard", "slot"), "doc_id").repartition("shard").sortWithinPartitions(
        "shard", "slot").drop("slot").write.partitionBy("shard").parquet(path)
    return assigned


def curve_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document of the whole ``documents`` table."""
    return assign_shards(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
