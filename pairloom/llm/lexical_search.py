"""Ranked lexical search with an index in strata of equal length.

A document's score for a query adds up, over their common terms, the term's
weight times an impact that grows with its occurrences and falls with the
document's length. Length enters only as a whole number, the normaliser. So
documents with the same normaliser form a stratum, in which the impact of a term
depends on its number of occurrences alone: it is computed once for each number,
for all documents that have it.

The highest impact of each query term in a stratum bounds what any of its
documents can score. A query visits the strata from the highest bound down, and
ends when the next bound is below the last of its best documents.

The queries go to the documents: tasks read term frequencies where they lie and
return their best documents for every query, which are then merged. Nothing else
is shuffled. Words are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairloom.llm.words import ALPHANUMERIC, hash_words, row_slices
from pairloom.session import materialize, read_table

BEST = 50
POSTINGS = 2_000_000  # of an index in a task, about 100 MB
QUERY_TERMS = 1 << 20  # of the queries that are searched for at once
VISIT = 2048  # documents of the strata that a query visits at once


def query_terms(queries: DataFrame, id_column: str) -> DataFrame:
    """``query, terms``: the distinct term hashes of all texts with the same id."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = hash_words(batch.column(1), ALPHANUMERIC)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(words.offsets, pa.int32()),
                                                           pa.array(words.hashes.view(np.int64)))], names=["query", "terms"])

    schema = T.StructType([T.StructField("query", queries.schema[id_column].dataType), T.StructField("terms", T.ArrayType(T.LongType()))])
    terms = queries.select(id_column, "text").mapInArrow(split, schema)
    return terms.groupBy("query").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))


def term_frequencies(documents: DataFrame, terms: np.ndarray) -> DataFrame:
    """``doc_id, length, terms, uses``: words of each text, and which of the sorted ``terms`` it has how often.

    ``terms`` of a row are positions in the given ones.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch.column(1)):
                part = batch.slice(rows.start, rows.stop - rows.start)
                words = hash_words(part.column(1), ALPHANUMERIC)
                place = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
                known = np.flatnonzero(terms[place] == words.hashes)
                owner = np.searchsorted(words.offsets, known, side="right") - 1
                found, uses = np.unique(owner * len(terms) + place[known], return_counts=True)
                edges = pa.array(np.searchsorted(found, np.arange(len(part) + 1) * len(terms)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(words.counts()), pa.ListArray.from_arrays(edges, pa.array(found % len(terms), pa.int32())),
                     pa.ListArray.from_arrays(edges, pa.array(uses, pa.int32()))], names=["doc_id", "length", "terms", "uses"])

    schema = T.StructType([documents.schema["doc_id"], T.StructField("length", T.LongType()),
                           T.StructField("terms", T.ArrayType(T.IntegerType())), T.StructField("uses", T.ArrayType(T.IntegerType()))])
    return documents.select("doc_id", "text").mapInArrow(count, schema)


class StratifiedIndex:
    """Postings of some documents by term, normaliser and number of occurrences."""

    def __init__(self, ids: np.ndarray, normalisers: np.ndarray, owner: np.ndarray, terms: np.ndarray, uses: np.ndarray):
        self.ids = ids
        norms, stratum, self.sizes = np.unique(normalisers, return_inverse=True, return_counts=True)
        lists = terms.astype(np.int64) * len(norms) + stratum[owner]
        order = np.lexsort((uses, lists))
        lists, uses, self.owner = lists[order], uses[order].astype(np.int64), owner[order]
        changes = np.flatnonzero((np.diff(lists) != 0) | (np.diff(uses) != 0)) + 1
        first = np.concatenate([[0], changes]).astype(np.int64)  # of each run with one term, stratum and number of uses
        impacts = 1_000_000_000 * uses[first] // (1000 * uses[first] + 20 * norms[lists[first] % len(norms)])
        self.impacts = np.repeat(impacts, np.diff(np.append(first, len(uses))))
        self.lists, starts = np.unique(lists, return_index=True)
        self.starts, self.ends = starts, np.append(starts[1:], len(lists))

    def best(self, terms: np.ndarray, weights: np.ndarray, found: tuple[np.ndarray, np.ndarray], most: int):
        """The ``most`` best documents (scores and ids) among those already ``found`` and the index's own."""
        strata = len(self.sizes)
        wanted = terms[:, None] * strata + np.arange(strata)
        place = np.minimum(np.searchsorted(self.lists, wanted), len(self.lists) - 1)
        held = self.lists[place] == wanted
        starts, lengths = self.starts[place], np.where(held, self.ends[place] - self.starts[place], 0)
        bounds = (weights[:, None] * np.where(held, self.impacts[self.ends[place] - 1], 0)).sum(axis=0)
        order = np.argsort(-bounds, kind="stable")
        visits = np.flatnonzero(np.diff(np.cumsum(self.sizes[order]) // VISIT, prepend=-1))
        for first, last in zip(visits, [*visits[1:], strata]):
            least = found[0][-1] if len(found[0]) == most else 1
            if bounds[order[first]] < least:
                break
            here = order[first:last]
            begin, count = starts[:, here].ravel(), lengths[:, here].ravel()
            posting = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
            worth = np.repeat(np.repeat(weights, len(here)), count) * self.impacts[posting]
            scores = np.bincount(self.owner[posting], worth, len(self.ids)).astype(np.int64)  # exact: sums are far below 2**53
            good = np.flatnonzero(scores >= least)
            scores, ids = np.append(found[0], scores[good]), np.append(found[1], self.ids[good])
            top = np.lexsort((ids, -scores))[:most]
            found = scores[top], ids[top]
        return found


def _indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[StratifiedIndex]:
    """Indexes of about POSTINGS postings over the rows ``doc_id, normaliser, terms, uses``."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch.column("terms").flatten())
        if size >= POSTINGS:
            yield _index(pa.Table.from_batches(held))
            held, size = [], 0
    if size:
        yield _index(pa.Table.from_batches(held))


def _index(rows: pa.Table) -> StratifiedIndex:
    terms, uses = (rows[name].combine_chunks() for name in ("terms", "uses"))
    owner = np.repeat(np.arange(len(rows)), terms.value_lengths().to_numpy())
    return StratifiedIndex(rows["doc_id"].to_numpy(), rows["normaliser"].to_numpy(), owner,
                           terms.flatten().to_numpy(), uses.flatten().to_numpy())


def _search(documents: DataFrame, queries: list[Row], most: int) -> DataFrame:
    """``query, doc_id, score`` of the best documents of every task for each query."""
    terms = np.unique(np.array([term for query in queries for term in query.terms], dtype=np.int64).view(np.uint64))
    frequencies = materialize(term_frequencies(documents, terms), "frequencies")
    count, words = frequencies.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    weights = np.zeros(len(terms), dtype=np.int64)
    for term, having in frequencies.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * count + 2) / (2 * having + 1)))  # one row for each query term
    ids = [query.query for query in queries]
    positions = [np.searchsorted(terms, np.array(query.terms, dtype=np.int64).view(np.uint64)) for query in queries]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(ids)
        for index in _indexes(batches):
            found = [index.best(own, weights[own], best, most) for own, best in zip(positions, found)]
        owners = pa.array(np.repeat(np.arange(len(ids)), [len(scores) for scores, _ in found]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()).take(owners), pa.array(np.concatenate([best for _, best in found])),
             pa.array(np.concatenate([scores for scores, _ in found]))], names=["query", "doc_id", "score"])

    normaliser = F.expr(f"100 - 50 + (50 * length * {count}L) div {max(words, 1)}L")
    return frequencies.filter("doc_id is not null and size(terms) > 0").select(
        "doc_id", normaliser.alias("normaliser"), "terms", "uses").mapInArrow(search, "query long, doc_id long, score long")


def rank_documents(documents: DataFrame, queries: DataFrame, id_column: str = "item_id", most: int = BEST) -> DataFrame:
    """``<id_column>, rank, doc_id, score``: the ``most`` best documents for the text of each query.

    Terms are runs of ASCII letters, digits and all non-ASCII characters, A-Z
    lower-cased. Equal scores are ranked by document id, and documents without a
    common term are left out. Queries with the same id are one query with the
    terms of all; null and empty texts have no terms, and find nothing. Repeated
    documents are ranked one by one; those without an id count in the statistics
    only. Ids are whole numbers. Other columns are ignored.
    """
    terms = materialize(query_terms(queries, id_column).filter(F.size("terms") > 0), "queries")
    batches = (terms.agg(F.sum(F.size("terms"))).first()[0] or 0) // QUERY_TERMS + 1
    best = None
    for batch in range(batches):
        searched = terms.filter(F.pmod(F.xxhash64("query"), F.lit(batches)) == batch).collect()  # about QUERY_TERMS terms
        if searched:
            found = _search(documents, searched, most)
            best = found if best is None else best.union(found)
    if best is None:
        best = documents.sparkSession.createDataFrame([], "query long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= most).select(
        F.col("query").alias(id_column), "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents of the whole ``documents`` table that match each ``benchmark`` item best."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
