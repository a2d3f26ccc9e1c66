"""License notices in whole texts, found by voting on diagonals.

Every run of three words of a text is hashed and joined with the runs of the
license templates. A hit at word p of the text and word q of a template votes
for the diagonal p - q, the place where the template would start: a verbatim
copy puts all its votes on one diagonal, and a copy with a word inserted or left
out puts them on neighbouring ones, which are therefore merged. The merged span is
verified by the share of the template's places that it covers, each counted once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairloom.llm.words import ALPHANUMERIC, hash_words, row_slices, shingles
from pairloom.session import read_table

RUN = 3  # words hashed together; no template may be shorter
SLACK = 2  # words by which neighbouring diagonals may differ
LEAST_COVER = 0.8  # share of a notice that must be found

# Short phrases that name a license; they must occur word for word.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
# Opening sentences of the license texts themselves; small edits are tolerated.
NOTICES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
           " documentation files the software to deal in the software without restriction",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that"
           " the following conditions are met",
    "gpl": "licensed under the gnu general public license version",
}


def _hash_runs(documents: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs``: the hash of every run of RUN words, by its first word."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch.column(1)):
                part = batch.slice(rows.start, rows.stop - rows.start)
                words = hash_words(part.column(1), ALPHANUMERIC)
                runs = shingles(words, RUN, whole_if_shorter=False)
                lists = pa.ListArray.from_arrays(pa.array(runs.offsets.astype(np.int32)),
                                                 pa.array(runs.hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(words.counts().astype(np.int64)), lists],
                                                 ["doc_id", "n_words", "runs"])

    schema = T.StructType([T.StructField("doc_id", documents.schema["doc_id"].dataType),
                           T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(T.LongType()))])
    return documents.select("doc_id", "text").mapInArrow(hashes, schema)


def _template_runs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """``run, template, label, exact, needed, place``: where each template has each run of words."""
    rows = [(0, "", "", False, 1, 0)]  # met by the end mark that every text has
    for exact, texts in ((True, phrases), (False, notices)):
        for label, text in texts.items():
            runs = shingles(hash_words(pa.array([text]), ALPHANUMERIC), RUN, whole_if_shorter=False).hashes
            if not len(runs):
                raise ValueError(f"the template {text!r} has fewer than {RUN} words")
            rows += [(int(run), text, label, exact, len(runs), place)
                     for place, run in enumerate(runs.view(np.int64))]
    return spark.createDataFrame(
        rows, "run long, template string, label string, exact boolean, needed int, place int")


def find_licenses(documents: DataFrame, phrases: dict[str, str] | None = None,
                  notices: dict[str, str] | None = None) -> DataFrame:
    """``doc_id, n_words, matches`` for every document: its license phrases and notices.

    A match is (label, exact, first_word, cover): whether a phrase was found word
    for word, the word of the text (from 0) where the template starts, and the
    covered share of the template. Words are runs of letters, digits and
    non-ASCII characters, A-Z lower-cased. Null and empty texts have no words
    and no matches. Rows that repeat an id count as one document. Other columns
    are ignored.
    """
    templates = _template_runs(documents.sparkSession, phrases or PHRASES, notices or NOTICES)
    marked = _hash_runs(documents).select(
        "doc_id", "n_words", F.posexplode(F.concat("runs", F.array(F.lit(0).cast("long")))).alias("word", "run"))
    # The templates are a fixed list of a few hundred rows.
    hits = marked.join(F.broadcast(templates), "run").repartition("doc_id")
    by_template = Window.partitionBy("doc_id", "template", "label", "exact").orderBy("diagonal")
    step = F.col("diagonal") - F.lag("diagonal").over(by_template)
    # Phrases are short and must match word for word, so each of their diagonals stands alone.
    apart = step > F.when(F.col("exact"), 0).otherwise(SLACK)
    merged = hits.withColumn("diagonal", F.col("word") - F.col("place")).withColumn(
        "starts", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("span", F.sum("starts").over(by_template)).groupBy(
        "doc_id", "template", "label", "exact", "needed", "span").agg(
        F.min("diagonal").alias("first_word"), F.count_distinct("place").alias("places"), F.max("n_words").alias("n_words"))
    cover = F.col("places") / F.col("needed")
    verified = (F.col("template") != "") & (cover >= F.when(F.col("exact"), 1.0).otherwise(LEAST_COVER))
    match = F.struct("label", "exact", F.col("first_word").cast("long").alias("first_word"), cover.alias("cover"))
    return merged.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.sort_array(F.collect_list(F.when(verified, match))).alias("matches"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of the whole ``documents`` table: license phrases counted, their places, and all labels."""
    found = find_licenses(read_table(spark, tables_dir, "documents"))
    found = found.withColumn("base", F.filter("matches", lambda m: m["exact"]))

    def labels(matches):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    places = F.transform("base", lambda m: m["first_word"])
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"), labels(F.col("base")).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["cover"])), F.lit(0.0)).alias("score"))
