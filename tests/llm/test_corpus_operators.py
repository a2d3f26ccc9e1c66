"""Corpus operators against brute force on small rows, odd ones included. All texts and secrets are made up."""

import itertools
import math
import os
import re
import tracemalloc
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairloom.llm import (
    embedding_neighbours, license_scan, minhash, mixing, packing, quality, secret_scan, sharding, topk, toxicity,
)
from pairloom.operators.components import connected_components, merge_components

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, component string, size int"


@pytest.fixture(scope="module")
def documents(spark):
    rng = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choice(vocabulary, size)) for size in rng.integers(3, 90, 60)]
    words = texts[0].split() * 3
    texts += [" ".join(words), " ".join([*words[:-1], "changed"]), texts[1], texts[1].upper(), None, "", "  \n", "one",
              "password=hunter22 x", "Under the MIT License.", "long " * 30_000]
    rows = [(i, text, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", len(text or ""), "x", i)
            for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3).cache()


def _sets(documents, size):
    sets = {}
    for row in documents.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", (row.text or "").lower())
        runs = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        sets[row.doc_id] = set(runs or ([tuple(words)] if words else []))
    return sets


def test_near_duplicates_match_all_pairs(documents):
    sets = _sets(documents, 2)
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicates(documents, size=2).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_similar_texts_with_few_equal_coordinates_are_linked(spark):
    words = [f"w3012x{i}" for i in range(100)]  # 80 of 100 words in common, but only 10 of 32 coordinates
    texts = spark.createDataFrame([(1, " ".join(words[:90])), (2, " ".join(words[10:]))], "doc_id long, text string")
    assert {r.component_id for r in minhash.near_duplicates(texts, size=1).collect()} == {1}


def test_a_group_of_similar_texts_is_connected_by_few_links(spark):
    words = " ".join(f"w{i}" for i in range(50))
    texts = spark.createDataFrame([(0, i, i, f"{words} x{i}") for i in range(100)],
                                  "group long, doc_id long, component long, text string")
    links = minhash._similar_in_tiles(texts, 1, 80).collect()
    assert len(links) <= 3 * 99  # three tiles of two blocks, not all 4,950 pairs
    assert {r.component for r in connected_components(spark.createDataFrame(links)).collect()} == {0}


def test_further_links_merge_components(spark):
    first, further = [(9, 8), (8, 7), (3, 4), (20, 21)], [(9, 4), (30, 3), (40, 41), (5, 5)]
    merged = merge_components(*(f(spark.createDataFrame(rows, "a long, b long")) for f, rows in (
        (connected_components, first), (lambda links: links, further))))
    assert sorted(map(tuple, merged.collect())) == [
        (3, 3), (4, 3), (7, 3), (8, 3), (9, 3), (20, 20), (21, 20), (30, 3), (40, 40), (41, 40)]


def test_secrets_and_licenses_of_whole_texts(documents):
    spans = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.find_secrets(documents).collect()}
    assert len(spans) == documents.count()
    assert {i: s for i, s in spans.items() if s} == {68: [("assign", 0, 17)]}
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(documents).collect()}
    assert masked[68] == "[removed] x" and masked[64] is None
    found = {r.doc_id: (r.n_words, [m.label for m in r.matches]) for r in license_scan.find_licenses(documents).collect()}
    assert found[69] == (4, ["mit"]) and found[64] == (0, []) and found[70] == (30_000, []) and len(found) == len(spans)


def test_trigram_queries_hold_for_matches():
    assert secret_scan.trigram_query(r"[0-9a-f]{24,}") == []
    [clause] = secret_scan.trigram_query(r"(token|secret)\s*=")
    assert clause == {secret_scan._trigrams("token"), secret_scan._trigrams("secret")}


def test_mix_reaches_targets_and_repeats(documents):
    mixed = mixing.mix_documents(documents)
    assert mixed.columns == documents.columns
    first, again = (sorted(r.doc_id for r in mixing.mix_documents(documents).collect()) for _ in range(2))
    assert first == again and max(first.count(i) for i in set(first)) <= 3


def test_longer_documents_are_sampled_more_often(spark):
    sizes = spark.range(8000).selectExpr("id as doc_id", "if(id % 9 = 0, 'b', 'a') as source_key", "if(id % 2 = 0, 8L, 399L) as size")
    rows = mixing.count_copies(sizes, mixing.plan_mix(sizes, (1, 3))).filter("source_key = 'a'").groupBy("size").agg(
        F.avg(F.col("copies") - F.col("whole")).alias("rate"), F.sum(F.col("copies") * F.col("size")).alias("taken"),
        F.first("target").alias("target")).collect()
    odds = {r["size"]: r.rate / (1 - r.rate) for r in rows}
    assert odds[399] / odds[8] == pytest.approx(math.sqrt(400 / 9), rel=0.25)
    assert sum(r.taken for r in rows) == pytest.approx(rows[0].target, abs=200)  # half a long document


def test_sources_reach_their_targets(spark):
    sizes = spark.range(3000).selectExpr(
        "id as doc_id", "case when id % 10 = 0 then 'a' when id % 10 < 4 then 'b' else 'c' end as source_key", "id % 50 as size")
    total = {r[0]: r[1] for r in sizes.groupBy("source_key").agg(F.sum("size")).collect()}
    target, rest = {"a": min(3 * total["a"], sum(total.values()) / 6)}, {"b": 2, "c": 3}
    target |= {s: (sum(total.values()) - target["a"]) * w / 5 for s, w in rest.items()}
    got = mixing.count_copies(sizes, mixing.plan_mix(sizes)).groupBy("source_key").agg(
        F.first("target").alias("target"), F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("copies").alias("most"))
    for r in got.collect():
        assert r.target == pytest.approx(target[r.source_key]) == pytest.approx(r.taken, abs=5) and r.most <= 3  # sizes in "a" are tens


def test_notices_need_most_of_their_own_words(spark):
    notice = license_scan.NOTICES["bsd"].split()
    texts = {1: notice, 2: notice[:9] + ["also"] + notice[9:], 3: notice[:12],
             4: notice[:11] + notice[9:11] * 8,  # votes enough, but from the same places
             5: ["x"] * 5 + notice[::-1]}
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    found = {r.doc_id: [(m.label, m.first_word) for m in r.matches] for r in license_scan.find_licenses(rows).collect()}
    assert found == {1: [("bsd", 0)], 2: [("bsd", 0)], 3: [], 4: [], 5: []}


def test_shards_are_even_and_gapless(documents):
    shards = sharding.assign_shards(documents, 4).groupBy("shard").agg(
        F.count("slot").alias("rows"), F.max("slot").alias("last"), F.count_distinct("slot").alias("slots")).collect()
    assert sorted(r.rows for r in shards) == [17, 18, 18, 18] and all(r.last + 1 == r.rows == r.slots for r in shards)


def test_sequences_hold_every_token_once(documents):
    tokenizer = packing.load_tokenizer(packing.default_vocabulary()).tokenizer
    rows = packing.pack_documents(documents, packing.default_vocabulary()).collect()
    want = {r.doc_id: len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in documents.collect()}
    got, ends = dict.fromkeys(want, 0), {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        got[row.doc_id] += row.length
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert got == want and max(ends.values()) <= packing.CAPACITY


def test_packing_ends_where_short_pieces_are_scarce(spark, monkeypatch):
    monkeypatch.setattr(packing, "PACKER_PIECES", 500)
    lengths = np.random.default_rng(7).integers(1100, 2000, 2000)
    rows = packing.pack_pieces(spark.createDataFrame([(int(x),) for x in lengths], "length long")).collect()
    assert sorted(r.length for r in rows) == sorted(lengths)
    assert len({r.sequence_id for r in rows}) == 2000 and {r.offset for r in rows} == {0}


@pytest.fixture(scope="module")
def embeddings(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((60, 8))
    vectors = np.concatenate([base, base[:20] + 0.05 * rng.standard_normal((20, 8)), base[:2]]).astype(np.float32)
    rows = [(i, [float(x) for x in v], i % 2 if i < 60 else (i - 60) % 2) for i, v in enumerate(vectors)]
    rows += [(200, None, 1), (201, [0.0] * 8, 1), (202, [None] + [1.0] * 7, 1), (203, [float("nan")] * 8, 0),
             (204, rows[0][1], None), (205, [], 1)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def test_vector_links_match_all_pairs(embeddings):
    rows = {r.vec_id: r for r in embeddings.collect() if r.vec_id < 100}
    units = {i: np.array(r.embedding) / np.linalg.norm(r.embedding) for i, r in rows.items()}
    want = {i: sum(i != j and rows[i].label == rows[j].label and units[i] @ units[j] >= 0.93 for j in rows) for i in rows}
    got = {r.vec_id: r.n_links for r in embedding_neighbours.near_vectors(embeddings).collect()}
    assert got == want | dict.fromkeys(range(200, 206), 0)


def _near(rng, vectors, cosine):
    """For each unit vector, a random one at this cosine."""
    away = rng.standard_normal(vectors.shape)
    away -= (away * vectors).sum(axis=1, keepdims=True) * vectors
    return cosine * vectors + np.sqrt(1 - cosine**2) * away / np.linalg.norm(away, axis=1, keepdims=True)


def _vector_groups(spark, vectors):
    rows = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<float>, label int")
    return {r.vec_id: (r.component_id, r.n_links) for r in embedding_neighbours.near_vectors(rows).collect()}


def test_links_between_groups_of_copies_are_found(spark):
    rng = np.random.default_rng(5)
    one = rng.standard_normal((20, 32))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    centres = np.stack([one, _near(rng, one, 0.94)], axis=1).reshape(40, 32)
    got = _vector_groups(spark, _near(rng, np.repeat(centres, 30, axis=0), 0.99999))
    assert got == {i: (i // 60 * 60, 59) for i in range(1200)}


def test_lone_pairs_are_found_beside_a_large_group(spark):
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((8000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    copies = _near(rng, np.repeat(vectors[:1], 3000, axis=0), 0.99)
    got = _vector_groups(spark, np.concatenate([vectors, _near(rng, vectors[1:301], 0.95), copies]))
    assert [got[8000 + i] for i in range(300)] == [(1 + i, 1) for i in range(300)]
    assert {got[i][0] for i in range(8300, 11300)} == {0}


def test_top_products_match_all_pairs(embeddings):
    vectors = topk.whole_vectors(embeddings.filter("vec_id != 205"))
    rows = {r.vec_id: np.array(r.vector) for r in vectors.collect()}
    got = {}
    for r in topk.top_products(vectors, vectors.filter("vec_id % 10 = 0"), 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    assert got == {q: sorted((-int(rows[q] @ rows[i]), i) for i in rows if i != q)[:5] for q in rows if q % 10 == 0}


def test_classifiers_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    seen, kept = labels.filter("doc_id % 4 != 2"), labels.filter("doc_id % 4 = 2")
    scored = quality.score_quality(documents, quality.fit_quality(documents, seen)).join(kept, "doc_id")
    means = {r[0]: r[1] for r in scored.groupBy(kept["quality"]).agg(F.avg(scored["text_score"])).collect()}
    assert means[1] > means[0] + 1
    scores = toxicity.score_toxicity(documents, toxicity.fit_toxicity(documents, seen))
    assert scores.filter("score between 0 and 1").count() == documents.count()


def test_scoring_quality_holds_little_beside_the_batch():
    texts = pa.array(["some words of a made-up text " * 300] * 2000)  # 17 MB
    names = pa.array(["en"] * len(texts))
    batch = pa.RecordBatch.from_arrays([texts, names, names], ["text", "lang", "source"])
    model = quality.QualityModel(np.zeros(quality._TEXT_WIDTH + 1), np.zeros(quality._PAGE_WIDTH + 1), np.zeros(3))
    tracemalloc.start()
    try:
        assert sum(part.num_rows for part, _ in quality._scored(iter([batch]), model)) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 50e6
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("work", [lambda docs: minhash.sketch_texts(docs, 5), secret_scan.mask_secrets])
def test_work_on_single_texts_holds_little_beside_the_batch(work):
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType())])
    documents = Mock(schema=schema)
    documents.select.return_value = documents
    work(documents)
    in_task = documents.mapInArrow.call_args.args[0]
    texts = pa.array(["some words of a made-up text " * 300] * 2000)  # 17 MB
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), texts], ["doc_id", "text"])
    tracemalloc.start()
    try:
        assert sum(part.num_rows for part in in_task(iter([batch]))) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 20e6
    finally:
        tracemalloc.stop()
