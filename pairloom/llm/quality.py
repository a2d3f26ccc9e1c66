"""Quality of documents by co-training two classifiers on separate views.

One classifier reads the text itself, as counts of three-byte runs; the other
only knows the page around it: language, source, length and layout. Starting from
the labelled documents, each labels the unlabelled ones that it is most certain
of, and these become training rows of the other. After some rounds both are
calibrated on labelled documents that neither has learnt from and combined into
one probability, with which every document is scored.

Only the fit works on a bounded sample; its size is a parameter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairloom.llm.sampling import draw_per_class, fit_logistic, hash_share, logistic
from pairloom.llm.words import SLICE_BYTES, mix, row_slices, text_bytes
from pairloom.session import materialize, read_table

LABELLED_PER_CLASS = 3000
UNLABELLED = 3000
ROUNDS = 4
EXCHANGED = 150  # documents that each view labels for the other in a round
RUN_BUCKETS = 256
KEEP_FROM = 0.3  # a document must look clearly bad to be rejected
_NAMES = 16  # hash buckets for languages and for sources
_TEXT_WIDTH, _PAGE_WIDTH = RUN_BUCKETS + 2, 7 + 2 * _NAMES


def text_view(texts: pa.Array) -> np.ndarray:
    """One row for each text: the square roots of its shares of three-byte runs, by hash bucket, and how uneven they are.

    Few runs making up most of a long text are a sign of repetition.
    """
    data, bounds = text_bytes(texts)
    counts = np.zeros((len(texts), RUN_BUCKETS))
    if len(data) >= 3:
        codes = data[:-2].astype(np.uint64) << np.uint64(16) | data[1:-1].astype(np.uint64) << np.uint64(8) | data[2:]
        owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
        inside = owner[:-2] == owner[2:]
        cells = owner[:-2] * RUN_BUCKETS + (mix(codes) % np.uint64(RUN_BUCKETS)).astype(np.int64)
        counts = np.bincount(cells[inside], minlength=counts.size).reshape(counts.shape).astype(np.float64)
    total = counts.sum(axis=1, keepdims=True)
    shares = counts / (total + 30)  # a handful of characters says little about a text
    uneven = (shares**2).sum(axis=1, keepdims=True)
    return np.hstack([np.sqrt(shares), uneven, uneven * np.log1p(total)])


def page_view(texts: pa.Array, langs: pa.Array, sources: pa.Array) -> np.ndarray:
    """One row for each document: hashed language and source, length, lines, and shares of kinds of characters."""
    data, bounds = text_bytes(texts)
    sizes = np.maximum(np.diff(bounds), 1)

    def share(marked: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(marked)])
        return (sums[bounds[1:]] - sums[bounds[:-1]]) / sizes

    upper = (data >= ord("A")) & (data <= ord("Z"))
    lower = (data >= ord("a")) & (data <= ord("z"))
    digit = (data >= ord("0")) & (data <= ord("9"))
    space, line = data == ord(" "), data == ord("\n")
    layout = np.column_stack([
        np.log1p(np.diff(bounds)) / 10, np.log1p(share(line) * sizes) / 10, share(upper), share(digit), share(space) * 3,
        share((data < 128) & ~(upper | lower | digit | space | line)) * 3, share(line) * 10])
    named = np.zeros((len(texts), 2 * _NAMES))
    for offset, names in ((0, langs), (_NAMES, sources)):
        for row, name in enumerate(names.to_pylist()):
            named[row, offset + (_NAMES - 1 if name is None else sum(str(name).encode()) % (_NAMES - 1))] = 1
    return np.column_stack([layout, named])


@dataclass
class QualityModel:
    """Coefficients of the two views, and of the combination of their scores."""

    text: np.ndarray
    page: np.ndarray
    combined: np.ndarray

    def scores(self, text: np.ndarray, page: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The combined probability of good quality and the raw score of each view."""
        views = np.column_stack([text @ self.text[:-1] + self.text[-1], page @ self.page[:-1] + self.page[-1]])
        views = np.clip(views, -12, 12)
        return logistic(views @ self.combined[:-1] + self.combined[-1]), views[:, 0], views[:, 1]


def co_train(text: np.ndarray, page: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> QualityModel:
    """Fit both views; ``labels`` is 1, 0 or NaN for unlabelled rows. Every fourth labelled row only calibrates."""
    known = np.flatnonzero(~np.isnan(labels))
    calibrates = known[::4]
    learns = np.setdiff1d(known, calibrates)
    pool = np.flatnonzero(np.isnan(labels))
    views = [text, page]
    given = [(learns, labels[learns], weights[learns])] * 2
    good = np.average(labels[learns], weights=weights[learns]) if len(learns) else 0.5
    models = []
    for turn in range(ROUNDS + 1):
        models = [fit_logistic(view[rows], marks, w, 1e-4) for view, (rows, marks, w) in zip(views, given)]
        if turn == ROUNDS or not len(pool):
            break
        taken = []
        for teacher in (0, 1):
            scores = views[teacher][pool] @ models[teacher][:-1] + models[teacher][-1]
            order = np.argsort(scores)
            few = min(EXCHANGED, len(pool) // 2)
            bad = max(1, round(few * (1 - good)))
            certain = np.concatenate([order[:bad], order[len(order) - (few - bad):]]) if few > bad else order[:few]
            certain = certain[np.abs(scores[certain]) > 2]
            rows, marks, w = given[1 - teacher]
            given[1 - teacher] = (np.concatenate([rows, pool[certain]]), np.concatenate([marks, scores[certain] > 0]),
                                  np.concatenate([w, np.ones(len(certain))]))
            taken.append(certain)
        pool = np.delete(pool, np.unique(np.concatenate(taken)))
    model = QualityModel(*models, np.array([0.5, 0.5, 0.0]))
    if len(np.unique(labels[calibrates])) == 2:
        _, *scores = model.scores(text[calibrates], page[calibrates])
        model.combined = fit_logistic(np.column_stack(scores), labels[calibrates], weights[calibrates], 1e-4)
    return model


def fit_quality(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on a bounded sample of labelled (``doc_id, quality``) and unlabelled documents."""
    labels = labels.select("doc_id", F.col("quality").cast("double").alias("quality")).filter("quality in (0, 1)")
    drawn = draw_per_class(labels, "quality", LABELLED_PER_CLASS)
    share = min(1.0, UNLABELLED / max(documents.count(), 1))
    others = documents.select("doc_id").filter(hash_share(F.lit(3), "doc_id") < share).join(labels, "doc_id", "left_anti")
    drawn = F.broadcast(materialize(drawn.unionByName(  # of bounded size
        others.select("doc_id", F.lit(None).cast("double").alias("quality"), F.lit(1.0).alias("weight"))), "drawn"))

    def views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch.column(0), SLICE_BYTES):
                part = batch.slice(rows.start, rows.stop - rows.start)
                both = np.hstack([text_view(part.column(0)), page_view(*part.columns[:3])]).astype(np.float32)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[3:], pa.array([row.tobytes() for row in both], pa.binary())],
                    ["doc_id", "quality", "weight", "views"])

    rows = documents.select("doc_id", "text", "lang", "source").join(drawn, "doc_id").select(
        "text", "lang", "source", "doc_id", "quality", "weight").mapInArrow(views, T.StructType(
            [documents.schema["doc_id"], T.StructField("quality", T.DoubleType()), T.StructField("weight", T.DoubleType()),
             T.StructField("views", T.BinaryType())])).toPandas().sort_values("doc_id")
    both = np.frombuffer(b"".join(rows["views"]), dtype=np.float32).reshape(-1, _TEXT_WIDTH + _PAGE_WIDTH).astype(np.float64)
    return co_train(both[:, :_TEXT_WIDTH], both[:, _TEXT_WIDTH:], rows["quality"].to_numpy(dtype=float),
                    rows["weight"].to_numpy(dtype=float))


def _scored(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[tuple[pa.RecordBatch, tuple]]:
    """The rows in parts of bounded size, each with its scores."""
    for batch in batches:
        columns = [batch.schema.get_field_index(name) for name in ("text", "lang", "source")]
        for rows in row_slices(batch.column(columns[0]), SLICE_BYTES):
            part = batch.slice(rows.start, rows.stop - rows.start)
            texts, langs, sources = (part.column(i) for i in columns)
            yield part, model.scores(text_view(texts), page_view(texts, langs, sources))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Every row of ``documents`` with ``quality``, ``text_score`` and ``page_score`` added.

    ``quality`` is the probability of good quality. All rows and columns are kept,
    null and empty texts included: they are scored by what their page says.
    Columns of these names are replaced.
    """
    added = ["quality", "text_score", "page_score"]
    documents = documents.drop(*added)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found in _scored(batches, model):
            yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, found)], [*part.schema.names, *added])

    return documents.mapInArrow(score, T.StructType(
        [*documents.schema.fields, *(T.StructField(name, T.DoubleType()) for name in added)]))


def keep_good(documents: DataFrame, model: QualityModel, least: float = KEEP_FROM) -> DataFrame:
    """The rows of ``documents`` whose quality is at least ``least``, with all their columns as they are.

    Null and empty texts are judged by what their page says. Repeated rows are
    judged alike. No rows give none.
    """
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, (chance, *_) in _scored(batches, model):
            yield part.filter(pa.array(chance >= least))

    return documents.mapInArrow(keep, documents.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document of the whole ``documents`` table, and whether the corpus keeps it."""
    documents, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    scored = score_quality(documents.select("doc_id", "text", "lang", "source"), fit_quality(documents, labels))
    return scored.select("doc_id", "quality", "text_score", "page_score", (F.col("quality") >= KEEP_FROM).alias("kept"))
