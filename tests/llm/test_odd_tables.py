"""Corpus jobs and pipeline stages on empty tables, repeated rows and clashing column names. All texts are made up."""

import os
import sys

import pyarrow as pa
import pytest

from pairloom.llm import license_scan, minhash, mixing, packing, quality, secret_scan, sharding, topk, toxicity

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, quality string, score int, kept string"
LABELS = "doc_id long, quality int, toxic int"
JOBS = [toxicity.document_toxicity, quality.document_quality, mixing.source_mix_sample, sharding.curve_shards, topk.nearest_by_product,
        packing.packed_sequences, minhash.near_duplicate_documents, secret_scan.secret_spans, license_scan.license_labels]


def tables(spark, folder, rows, labels=()):
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), LABELS).write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([], "vec_id long, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return tables(spark, tmp_path_factory.mktemp("empty"), [])


@pytest.mark.parametrize("job", [*JOBS, corpus_pipeline.run], ids=lambda job: job.__name__)
def test_empty_tables_give_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []


def test_stages_keep_columns_and_their_values(spark, tmp_path):
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(words[i:] + words[:i]), "en", f"s{i % 2}", 5, f"own{i}", i, "mine") for i in range(30)]
    rows += [(40, None, None, None, None, "own40", 40, "mine"), rows[3], rows[3]]
    folder = tables(spark, tmp_path, rows, [(i, i % 2, 0) for i in range(20)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        kept = docs.collect()
        assert docs.columns == [field.split()[0] for field in DOCUMENTS.split(", ")], name
        assert kept and all(r.quality == f"own{r.doc_id}" and r.score == r.doc_id and r.kept == "mine" for r in kept), name


def test_toxicity_of_a_text_does_not_depend_on_its_neighbours():
    text = " some words, of a text"
    alone = toxicity._plain(pa.array([text]))[0].tobytes()
    for before in ("abc", "abc.", "", None, " "):
        data, bounds = toxicity._plain(pa.array([before, text, text]))
        assert [data[a:b].tobytes() for a, b in zip(bounds[1:], bounds[2:])] == [alone, alone]
