"""Compressing vectors to short codes: a codebook for each part, searched by equal averages.

A vector of whole numbers is cut into equal parts. Every part position has a
codebook of ``ENTRIES`` entries, refined by a few rounds of k-means, and a part
is stored as the index of its nearest entry.

The nearest entry is found without comparing all of them. For two parts of d
components whose sums differ by g, the squared distance is at least g*g / d. So
the entries are sorted by their sum and tried outwards from the part's own sum,
until on both sides the gap alone exceeds the best distance found.

All arithmetic is on 64-bit integers, so every run gives the same codes. Tasks
return only sums and counts for each entry; the codebooks are a few thousand
numbers at any size of the table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.session import broadcast_if_small, materialize, read_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
LARGEST = 1 << 27  # of a component, so that squared distances of whole vectors stay in 64 bits


def whole_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, label, vector``: components times ``scale``, rounded down; null and non-finite vectors are left out."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    bound = F.lit(float(LARGEST))
    scaled = F.transform("embedding", lambda x: F.floor(F.least(F.greatest(x.cast("double") * scale, -bound), bound)))
    return embeddings.filter(F.col("embedding").isNotNull()).filter(~bad).select(
        "vec_id", "label", scaled.cast("array<long>").alias("vector"))


class Codebook:
    """The entries of one part position, sorted by the sum of their components."""

    def __init__(self, entries: np.ndarray):
        sums = entries.sum(axis=1)
        self.order = np.argsort(sums, kind="stable")
        self.entries, self.sums = entries[self.order], sums[self.order]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each part's nearest entry (the lowest index of equally near ones) and its squared distance."""
        size, last = parts.shape[1], len(self.sums) - 1
        sums = parts.sum(axis=1)
        start = np.searchsorted(self.sums, sums)
        best = np.full(len(parts), np.iinfo(np.int64).max)
        index = np.full(len(parts), len(self.sums))
        sides = {1: (np.arange(len(parts)), start), -1: (np.arange(len(parts)), start - 1)}
        while sides:
            for step, (rows, at) in list(sides.items()):
                inside = (at >= 0) & (at <= last)
                rows, at = rows[inside], at[inside]
                gap = self.sums[at] - sums[rows]
                near = gap * gap // size <= best[rows]  # distances are whole numbers: rounding down decides alike
                rows, at = rows[near], at[near]
                away = parts[rows] - self.entries[at]
                distance, entry = np.einsum("ij,ij->i", away, away), self.order[at]
                better = (distance < best[rows]) | ((distance == best[rows]) & (entry < index[rows]))
                best[rows[better]], index[rows[better]] = distance[better], entry[better]
                sides[step] = rows, at + step
                if not len(rows):
                    del sides[step]
        return index, best


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _assign(vectors: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry and squared distance of every part: two arrays of one row for each vector and one column for each part."""
    found = [Codebook(book).nearest(part) for book, part in zip(books, np.split(vectors, len(books), axis=1))]
    return np.stack([entry for entry, _ in found], axis=1), np.stack([distance for _, distance in found], axis=1)


def fit_codebooks(vectors: DataFrame, first: np.ndarray, parts: int = PARTS, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) that start from the parts of the ``first`` vectors.

    In each round every part goes to its nearest entry, and each entry becomes
    the mean of its parts, rounded down. An entry without parts stays.
    """
    books = np.stack(np.split(first, parts, axis=1))
    count, size = books.shape[1:]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, uses = np.zeros((parts * count, size), np.int64), np.zeros(parts * count, np.int64)
        for batch in batches:
            rows = _matrix(batch.column(0))
            slot = (_assign(rows, books)[0] + np.arange(parts) * count).ravel()
            np.add.at(totals, slot, rows.reshape(-1, size))
            uses += np.bincount(slot, minlength=len(uses))
        used = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(uses[used]), pa.array(list(totals[used]), pa.list_(pa.int64()))],
            names=["slot", "uses", "total"])

    for _ in range(rounds):
        found = vectors.select("vector").mapInArrow(sums, "slot long, uses long, total array<long>")
        total = F.array(*[F.sum(F.col("total")[i]) for i in range(size)])
        means = found.groupBy("slot").agg(F.sum("uses").alias("uses"), total.alias("total")).collect()  # one row an entry
        books = books.copy()
        for row in means:
            books[row.slot // count, row.slot % count] = [value // row.uses for value in row.total]
    return books


def digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal text, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def encode_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """``vec_id, label, code, error, codebooks_sha256`` of each row of ``vec_id, label, vector`` (whole numbers).

    ``code`` has two hex digits for each part's entry, ``error`` is the squared
    distance between the vector and what its code stands for. The codebooks
    start from the vectors with the ``entries`` smallest ids; a smaller table
    gives smaller codebooks. All vectors should have one length, a multiple of
    ``parts``. Where they don't, the most common such length counts (the longest
    of several), and other vectors get a null code and error. Repeated rows are
    coded one by one. No rows give none.
    """
    lengths = vectors.filter(F.size("vector") % parts == 0).filter(F.size("vector") > 0).groupBy(
        F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = lengths.length if lengths else 0
    coded = vectors.filter(F.size("vector") == length)
    if not length:
        return vectors.select("vec_id", "label", *(F.lit(None).cast(kind).alias(name) for name, kind in (
            ("code", "string"), ("error", "long"), ("codebooks_sha256", "string"))))
    first = coded.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    books = fit_codebooks(coded, np.array([row.vector for row in first], dtype=np.int64), parts, rounds)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = np.asarray(batch.column("vector").value_lengths()) == length
            codes, errors = np.full(len(fits), None, dtype=object), np.zeros(len(fits), np.int64)
            if fits.any():
                index, distance = _assign(_matrix(batch.column("vector").filter(pa.array(fits))), books)
                codes[fits] = [row.tobytes().hex() for row in index.astype(np.uint8)]
                errors[fits] = distance.sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(codes, pa.string()), pa.array(errors, mask=~fits)],
                names=["vec_id", "label", "code", "error"])

    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, " \
             f"label {vectors.schema['label'].dataType.simpleString()}, code string, error long"
    return vectors.select("vec_id", "label", "vector").mapInArrow(encode, schema).withColumn(
        "codebooks_sha256", F.lit(digest(books)))


def with_label_error(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the sum of ``error`` over all rows of the same label; null labels are one label."""
    sums = codes.groupBy("label").agg(F.try_sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    return codes.join(broadcast_if_small(sums), F.col("label").eqNullSafe(F.col("of_label")), "left").drop("of_label")


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of 16 bytes for every vector of the whole ``embeddings`` table, with their errors."""
    vectors = materialize(whole_vectors(read_table(spark, tables_dir, "embeddings")), "vectors")
    return with_label_error(materialize(encode_vectors(vectors), "codes")).select(
        "vec_id", "code", "error", "label_error", "codebooks_sha256")
