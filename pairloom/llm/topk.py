"""Exact top-k by inner product from sorted lists: no-random-access aggregation.

A block of candidates has one list for each dimension, sorted by value. For a
query the lists are read in step from the end that scores best, and many queries
read together. What has been
read of a candidate bounds its score from below and above: an unread part is
worth no more than the value its list has reached, and no less than the list's
last. Reading stops when no candidate outside the best ones can still qualify;
the scores of those that remain are then resolved.

Blocks are independent, so the best of all blocks contain the best of all rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairloom.session import materialize, read_table

BEST = 10
SCALE = 1024
CANDIDATES = 4096  # in a block
QUERIES = 1024
TOGETHER = 128  # queries that read a block's lists in step
STEPS = 4  # parts in which a list is read


class SortedLists:
    """The candidates of one block, by dimension in ascending order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.floats = self.vectors.astype(np.float64)
        lists = np.argsort(self.vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(self.floats, lists, axis=0)
        self.places = np.argsort(lists, axis=0, kind="stable")

    def _bounds(self, weights: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of every candidate's score, by query, once each list is read to ``depth``.

        A list is read from its high end for queries with a positive weight there, else from its low end.
        """
        rows = len(self.ids)
        known, low, high = 0.0, 0.0, 0.0
        for weight, read, last, reached in (
                (np.maximum(weights, 0), self.places >= rows - depth, self.values[0], self.values[rows - depth]),
                (np.minimum(weights, 0), self.places < depth, self.values[-1], self.values[depth - 1])):
            known = known + weight @ (self.floats * read).T
            unread = (~read).T.astype(np.float64)
            low, high = low + (weight * last) @ unread, high + (weight * reached) @ unread
        return known + low, known + high

    def best(self, queries: np.ndarray, query_ids: np.ndarray, most: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query, ids and scores of the ``most`` highest, ties by smaller id; its own id takes no part."""
        rows = len(self.ids)
        left: list[np.ndarray] = [np.flatnonzero(self.ids != query_id) for query_id in query_ids]
        reading = np.arange(len(queries)) if self.vectors.shape[1] and rows > most + 1 else np.arange(0)
        for depth in np.unique(np.linspace(0, rows, STEPS + 1).astype(int))[1:]:
            if not len(reading):
                break
            lower, upper = self._bounds(queries[reading].astype(np.float64), depth)
            own = self.ids == query_ids[reading, None]
            lower[own] = upper[own] = -np.inf
            bar = np.partition(lower, -most, axis=1)[:, -most, None]
            able = upper >= bar - 1e-9 * np.abs(bar) - 0.5  # scores are whole numbers
            for query, row in zip(reading, able):
                left[query] = np.flatnonzero(row)
            reading = reading[able.sum(axis=1) > 4 * most]
        found = []
        for query, rest in zip(queries, left):
            scores = self.vectors[rest] @ query
            top = np.lexsort((self.ids[rest], -scores))[:most]
            found.append((self.ids[rest][top], scores[top]))
        return found


def top_products(candidates: DataFrame, queries: DataFrame, most: int = BEST) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's highest inner products with all candidates but itself.

    Both tables have ``vec_id`` and an array of whole numbers, ``vector``. Only
    vectors of equal length are compared. Ties go to the smaller id; a query with
    fewer candidates gets all of them. No candidates or no queries give no rows.
    """
    blocks = -(-candidates.count() // CANDIDATES)
    batches = -(-queries.count() // QUERIES)

    def dealt(rows: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        return rows.select("vec_id", "vector", F.size("vector").alias("dimensions"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(max(count, 1))).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(others, 1) - 1).cast("long"))).alias(other))

    keys = ["dimensions", "block", "batch"]

    def search(block: pd.DataFrame, batch: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(batch):
            lists = SortedLists(block["vec_id"].to_numpy(), np.stack(block["vector"]).astype(np.int64))
            query_ids, vectors = batch["vec_id"].to_numpy(), np.stack(batch["vector"]).astype(np.int64)
            for start in range(0, len(batch), TOGETHER):
                part = slice(start, start + TOGETHER)
                for query_id, (ids, scores) in zip(query_ids[part], lists.best(vectors[part], query_ids[part], most)):
                    found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    best = dealt(candidates, "block", blocks, "batch", batches).groupBy(*keys).cogroup(
        dealt(queries, "batch", batches, "block", blocks).groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, vector`` with each component as a whole number, without null and non-finite vectors."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return embeddings.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).filter(~bad).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))


def nearest_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best partners of every hundredth vector among all rows of ``embeddings``."""
    vectors = materialize(whole_vectors(read_table(spark, tables_dir, "embeddings")), "vectors")
    return top_products(vectors, vectors.filter("vec_id % 100 = 0"))
