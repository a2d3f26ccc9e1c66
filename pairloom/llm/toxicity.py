"""Toxicity of whole texts: two Kneser-Ney language models, one for each class.

Both models predict the next byte of the lower-cased words from the four before
it. Counts of toxic and ordinary labelled texts are discounted, and what the
discount frees goes to shorter contexts, weighted by the number of different
contexts a byte follows. The last step down is shared: counts over the whole
corpus, labelled or not. Expressions that neither class has seen therefore get
the same probability from both and say nothing.

A text's score is the mean difference of its two log-likelihoods per byte, turned
into a probability on labelled texts that the models have not seen. Working on
bytes catches inflected and compound forms of words that were never labelled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairloom.llm.sampling import draw_per_class, fit_logistic, logistic
from pairloom.llm.words import ALPHANUMERIC, LOWER, mix, row_slices, text_bytes
from pairloom.session import materialize, read_table

LABELLED_PER_CLASS = 20_000  # labelled texts that the class models and the calibration see at most
DISCOUNT = 0.75
SLOTS = 1 << 21  # counts of five-byte runs are kept by hash, so the model has a fixed size
TOXIC_FROM = 0.3
_SPACE = ord(" ")


def _plain(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased words with one space between them, as bytes, and the texts' offsets.

    A text's bytes depend on itself alone, not on the text before it.
    """
    data, bounds = text_bytes(texts)
    data = LOWER[data]
    data = np.where(ALPHANUMERIC[data], data, np.uint8(_SPACE))
    keep = np.ones(len(data) + 1, dtype=bool)
    keep[1:-1] = (data[1:] != _SPACE) | (data[:-1] != _SPACE)
    keep[bounds] = True
    places = np.concatenate([[0], np.cumsum(keep[:-1])])
    return data[keep[:-1]], places[bounds]


def _runs(data: np.ndarray, length: int) -> np.ndarray:
    """The run of ``length`` bytes that ends at each place, as one number; only full runs are given."""
    runs = np.zeros(max(len(data) - length + 1, 0), dtype=np.uint64)
    for i in range(length if len(runs) else 0):
        runs = runs << np.uint64(8) | data[i : len(data) - length + 1 + i]
    return runs


def _inside(bounds: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of the full runs lie within one text."""
    ends = np.arange(length - 1, total)
    return ends - bounds[np.searchsorted(bounds, ends, side="right") - 1] >= length - 1


def _slot(values: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    return (mix(values) & np.uint64(slots - 1)).astype(np.int64)


def count_runs(texts: DataFrame) -> pd.DataFrame:
    """Counts of byte runs over all rows of ``text, role``.

    Rows with role 0 or 1 (ordinary or toxic) give their five-byte runs, by hash
    slot with one run for each; all rows give their three-byte runs.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        everyone = np.zeros(1 << 24, dtype=np.int64)
        for batch in batches:
            roles = batch.column(1).fill_null(-1).to_numpy(zero_copy_only=False)
            for rows in row_slices(batch.column(0)):
                data, bounds = _plain(batch.column(0)[rows])
                if len(data) < 3:
                    continue
                short = _runs(data, 3)[_inside(bounds, 3, len(data))]
                values, uses = np.unique(short, return_counts=True)
                everyone[values.astype(np.int64)] += uses
                if len(data) < 5 or (roles[rows] < 0).all():
                    continue
                ends = np.arange(4, len(data))
                role = roles[rows][np.searchsorted(bounds, ends, side="right") - 1]
                use = _inside(bounds, 5, len(data)) & (role >= 0)
                long, role = _runs(data, 5)[use], role[use]
                values, place = np.unique(long, return_inverse=True)
                both = [np.bincount(place[role == r], minlength=len(values)) for r in (0, 1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(values), 5)), pa.array(_slot(values)), pa.array(values.astype(np.int64)),
                     pa.array(both[0]), pa.array(both[1])], names)
        seen = np.flatnonzero(everyone)
        none = np.zeros(len(seen), dtype=np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(seen), 3)), pa.array(seen), pa.array(seen), pa.array(everyone[seen]), pa.array(none)],
            names)

    names = ["length", "slot", "run", "ordinary", "toxic"]
    counted = texts.select("text", "role").mapInArrow(count, ", ".join(f"{name} long" for name in names))
    return counted.groupBy("length", "slot").agg(
        F.min("run").alias("run"), F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")).toPandas()


@dataclass
class ToxicityModel:
    """Differences of log-probabilities, toxic minus ordinary, by hashed byte run, and the calibration."""

    by_run: list[np.ndarray]  # for runs of 5 and 4 bytes; NaN where neither class has the run
    by_context: list[np.ndarray]  # for their contexts, when the run is new
    calibration: np.ndarray | None = None

    def differences(self, texts: pa.Array) -> np.ndarray:
        """Mean difference per byte for each text; 0 for texts of fewer than five bytes."""
        data, bounds = _plain(texts)
        if len(data) < 5:
            return np.zeros(len(texts))
        long = _runs(data, 5)
        total = np.zeros(len(long), dtype=np.float32)
        unseen = np.ones(len(long), dtype=bool)
        for length, by_run, by_context in zip((5, 4), self.by_run, self.by_context):
            runs = long & np.uint64((1 << 8 * length) - 1)
            value = by_run[_slot(runs, len(by_run))]
            new = np.isnan(value)
            context = by_context[_slot(runs >> np.uint64(8), len(by_context))]
            total += np.where(unseen, np.where(new, context, value), 0)
            unseen &= new
        total[~_inside(bounds, 5, len(data))] = 0
        sums, filled = np.zeros(len(texts)), np.diff(bounds) > 0
        sums[filled] = np.add.reduceat(np.append(total, np.zeros(4)), bounds[:-1][filled])
        return sums / np.maximum(np.diff(bounds) - 4, 1)

    def scores(self, texts: pa.Array) -> np.ndarray:
        differences = self.differences(texts)
        scores = logistic(differences * self.calibration[0] + self.calibration[1])
        return np.where(differences == 0, 0.0, scores)


def _kneser_ney(counts: pd.DataFrame) -> ToxicityModel:
    shared = np.full((1 << 16, 256), 0.1, dtype=np.float32)  # by context of two bytes, then the next one
    short = counts[counts.length == 3]
    shared.ravel()[short.run] += short.ordinary
    shared /= shared.sum(axis=1, keepdims=True)
    shared = shared.ravel()
    long = counts[counts.length == 5]
    runs = long.run.to_numpy().astype(np.uint64)
    uses = [long.ordinary.to_numpy(), long.toxic.to_numpy()]

    four, where = np.unique(runs & np.uint64(0xFFFFFFFF), return_inverse=True)
    follows = [np.bincount(where, weights=use > 0, minlength=len(four)) for use in uses]
    lower = [shared[(four & np.uint64(0xFFFFFF)).astype(np.int64)]] * 2
    model = ToxicityModel([], [])
    for values, seen in ((four, follows), (runs, uses)):
        contexts, context = np.unique(values >> np.uint64(8), return_inverse=True)
        chances, freed = [], []
        for times, below in zip(seen, lower):
            total = np.bincount(context, weights=times, minlength=len(contexts))
            taken = np.bincount(context, weights=np.minimum(times, DISCOUNT), minlength=len(contexts))
            left = np.where(total > 0, taken / np.maximum(total, 1), 1.0)
            chances.append(np.maximum(times - DISCOUNT, 0) / np.maximum(total, 1)[context] + left[context] * below)
            freed.append(left)
        by_run, by_context = np.full(SLOTS, np.nan, np.float32), np.zeros(SLOTS // 2, np.float32)
        by_run[_slot(values)] = np.log(chances[1]) - np.log(chances[0])
        by_context[_slot(contexts, SLOTS // 2)] = np.log(freed[1]) - np.log(freed[0])
        model.by_run.insert(0, by_run)
        model.by_context.insert(0, by_context)
        lower = [chance[where] for chance in chances] if values is four else chances
    return model


def _score(texts: DataFrame, values, name: str) -> DataFrame:
    """Replace ``text`` (the last column) by a number for each text."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            found = [values(column[rows]) for rows in row_slices(column)]
            yield batch.set_column(batch.num_columns - 1, name, pa.array(np.concatenate([np.zeros(0), *found])))

    return texts.mapInArrow(score, T.StructType([*texts.schema.fields[:-1], T.StructField(name, T.DoubleType())]))


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on ``labels`` (``doc_id, toxic``), a quarter of which only calibrates the score."""
    drawn = draw_per_class(labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter(
        "doc_id is not null and toxic in (0, 1)"), "toxic", LABELLED_PER_CLASS)
    calibrates = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0
    drawn = F.broadcast(materialize(drawn.withColumn("calibrates", calibrates), "labelled"))  # of bounded size
    texts = documents.select("doc_id", "text")
    model = _kneser_ney(count_runs(texts.join(drawn, "doc_id", "left").withColumn(
        "role", F.when(~F.col("calibrates"), F.col("toxic")))))
    seen = _score(texts.join(drawn.filter("calibrates"), "doc_id").select("toxic", "weight", "text"),
                  model.differences, "difference").toPandas()
    model.calibration = np.array([50.0, 0.0])
    if seen.toxic.nunique() == 2:
        scale = seen.difference.std() or 1.0
        model.calibration = fit_logistic(seen[["difference"]].to_numpy() / scale, seen.toxic.to_numpy(),
                                         seen.weight.to_numpy(), 1e-4) / [scale, 1]
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` from 0 to 1 for every row; texts with almost no words get 0.

    Only the text is used. Null texts count as empty; repeated rows are scored alike.
    """
    return _score(documents.select("doc_id", "text"), model.scores, "score")


def held_out(doc_id: Column) -> Column:
    """The quarter of all documents whose labels are kept for checking."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document of the whole ``documents`` table, learnt without the held-out labels."""
    documents, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = fit_toxicity(documents, labels.filter(~held_out(F.col("doc_id"))))
    return score_toxicity(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
