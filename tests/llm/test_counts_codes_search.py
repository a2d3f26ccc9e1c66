"""Token counts, vector codes and lexical search of small made-up tables against brute force."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pairloom.llm import lexical_search, token_counts, vector_codes


def write(spark, folder, **tables):
    """Write the tables, given as rows and a schema, as ``<folder>/<name>.parquet``."""
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(11)
    vocabulary = [f"{a}{b}" for a in ("the", "Ma", "xé", "qu", "7") for b in ("", "a", "tion", "ñ", "55", "'s")]
    texts = [" ".join(rng.choice(vocabulary, size)) for size in rng.integers(1, 120, 150)]
    texts += texts[:8] + [None, "", "  \n\t ", "don't  we'll\n\n go", "a<|endoftext|> b <|endoftext|><|endoftext|>",
                          "Ա՘ ꟎1 ½² x y z 😀!!", "the " * 20_000, "THE the\x00the"]
    return texts


COLUMNS = "doc_id long, text string, piece string, tokens int, terms string, n_tokens double"


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory):
    documents = [(i, text, "p", 7, None, 0.5) for i, text in enumerate(texts)]
    documents += [documents[3], documents[3], (None, "the Ma", "p", 7, None, 0.5)]
    items = [(0, texts[0]), (1, texts[5]), (1, "THE qua"), (2, None), (3, "--"), (4, "notfound"), (5, "the the xé 755")]
    return write(spark, tmp_path_factory.mktemp("texts"), documents=(documents, COLUMNS),
                 benchmark=([(*item, "x", 1.0) for item in items], "item_id long, text string, query string, score double"))


def test_token_counts_are_the_tokenizers_own(spark, tables):
    tokenizer = Tokenizer.from_file(token_counts.default_vocabulary())
    want = Counter()
    for row in spark.read.parquet(f"{tables}/documents.parquet").collect():
        n = len(tokenizer.encode(row.text or "", add_special_tokens=False).ids)
        want[row.doc_id, len((row.text or "").encode()), n, n > 1024] += 1
    assert Counter(tuple(r) for r in token_counts.document_token_counts(spark, tables).collect()) == want


def test_rare_pre_tokens_are_counted_like_common_ones(spark, tables, monkeypatch):
    want = sorted(map(str, token_counts.document_token_counts(spark, tables).collect()))
    monkeypatch.setattr(token_counts, "COMMON", 3)
    assert sorted(map(str, token_counts.document_token_counts(spark, tables).collect())) == want


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError):
        token_counts.PreTokens(token_counts.default_vocabulary().replace("byte_bpe_50k", "word_bpe_49k"))


def _terms(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def _ranked(documents, items, most):
    """Every document scored for every item, in the plainest way."""
    counts = [(doc_id, Counter(_terms(text))) for doc_id, text in documents]
    n, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    having = Counter(term for _, c in counts for term in c)
    terms = {}
    for item, text in items:
        terms.setdefault(item, set()).update(_terms(text))
    result = []
    for item, wanted in terms.items():
        scores = []
        for doc_id, c in counts:
            norm = 100 - 50 + 50 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * having[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * norm))
                        for t in wanted if c[t])
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        result += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:most], 1)]
    return sorted(result)


def test_search_ranks_like_scoring_everything(spark, tables):
    documents, items = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "benchmark"))
    want = _ranked([(r.doc_id, r.text) for r in documents.collect()], [(r.item_id, r.text) for r in items.collect()], 50)
    assert len(want) == 150
    assert sorted(tuple(r) for r in lexical_search.benchmark_matches(spark, tables).collect()) == want


def test_search_in_several_batches_of_queries(spark, tables, monkeypatch):
    want = sorted(lexical_search.benchmark_matches(spark, tables).collect())
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", 10)
    assert sorted(lexical_search.benchmark_matches(spark, tables).collect()) == want


def test_best_documents_of_several_indexes(monkeypatch):
    monkeypatch.setattr(lexical_search, "POSTINGS", 500)
    monkeypatch.setattr(lexical_search, "VISIT", 4)
    rng = np.random.default_rng(8)
    uses, norms, weights = rng.integers(0, 4, (400, 12)), rng.integers(50, 80, 400), rng.integers(1, 2000, 12)
    rows = [{"doc_id": i, "normaliser": int(norms[i]), "terms": np.flatnonzero(u).tolist(), "uses": u[u > 0].tolist()}
            for i, u in enumerate(uses)]
    batches = pa.Table.from_pylist(rows).to_batches(max_chunksize=30)
    query, found = np.array([1, 4, 5, 11]), (np.zeros(0, np.int64), np.zeros(0, np.int64))
    for index in lexical_search._indexes(iter(batches)):
        found = index.best(query, weights[query], found, 7)
    scores = (weights * (10**9 * uses // np.maximum(1000 * uses + 20 * norms[:, None], 1)))[:, query].sum(axis=1)
    want = np.lexsort((np.arange(400), -scores))[:7]
    assert found[1].tolist() == want.tolist() and found[0].tolist() == scores[want].tolist()


def test_strata_with_low_bounds_are_not_visited():
    rng = np.random.default_rng(2)
    lengths = np.repeat([50, 5000], 3000)
    index = lexical_search.StratifiedIndex(np.arange(6000), lengths, np.arange(6000), np.zeros(6000, np.int32), rng.integers(1, 3, 6000))
    index.owner = np.where(lengths[index.owner] == 50, index.owner, -1)  # counting a long document would now fail
    scores, ids = index.best(np.array([0]), np.array([10]), (np.zeros(0, np.int64), np.zeros(0, np.int64)), 5)
    assert len(ids) == 5 and ids.max() < 3000 and set(scores) == {10 * (2 * 10**9 // 3000)}


def _coded(rows, parts=16, entries=64, rounds=2):
    """Codes by comparing every part with every entry."""
    kept = sorted((i, label, [math.floor(256 * x) for x in vector]) for i, vector, label in rows
                  if vector is not None and all(x is not None and math.isfinite(x) for x in vector))
    split = np.array([vector for _, _, vector in kept]).reshape(len(kept), parts, -1).transpose(1, 0, 2)
    books = split[:, :entries].copy()
    for turn in range(rounds + 1):
        distances = ((split[:, :, None] - books[:, None]) ** 2).sum(axis=3)
        nearest = distances.argmin(axis=2)
        if turn < rounds:
            books = np.array([[part[of == e].sum(axis=0) // (of == e).sum() if (of == e).any() else book[e] for e in range(len(book))]
                              for part, of, book in zip(split, nearest, books)])
    errors, of_label = distances.min(axis=2).sum(axis=0), Counter()
    for (_, label, _), error in zip(kept, errors):
        of_label[label] += int(error)
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    return sorted((i, bytes(nearest[:, k].astype(np.uint8)).hex(), int(errors[k]), of_label[label], digest)
                  for k, (i, label, _) in enumerate(kept))


VECTORS = "vec_id long, embedding array<float>, label int, code int, error string"


def test_codes_match_comparing_all_entries(spark, tmp_path):
    rng = np.random.default_rng(4)
    vectors = np.concatenate([rng.standard_normal((300, 48)), rng.integers(-2, 3, (200, 48)) / 256]).astype(np.float32)
    rows = [(i * 7 % 500, [float(x) for x in v], None if i % 5 == 0 else i % 3) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [None] + [1.0] * 47, 1), (902, [float("inf")] * 48, 1), (903, rows[0][1], 1), (904, [0.0] * 48, None)]
    folder = write(spark, tmp_path, embeddings=([(*row, 1, "x") for row in rows], VECTORS))
    got = sorted(tuple(r) for r in vector_codes.compressed_vectors(spark, folder).collect())
    assert got == _coded(rows) and len(got) == 502


def test_codes_of_few_repeated_and_odd_vectors(spark, tmp_path):
    rows = [(1, [3e38] * 16, 1), (1, [3e38] * 16, 1), (2, [0.5] * 16, None), (3, [], 1), (4, [1.0] * 5, 1)]
    folder = write(spark, tmp_path, embeddings=([(*row, 1, "x") for row in rows], VECTORS))
    got = {(r.vec_id, r.code, r.error, r.label_error) for r in vector_codes.compressed_vectors(spark, folder).collect()}
    assert got == {(1, "00" * 16, 0, 0), (2, "02" * 16, 0, 0), (3, None, None, 0), (4, None, None, 0)}


def test_empty_tables_give_no_rows(spark, tmp_path):
    folder = write(spark, tmp_path, documents=([], COLUMNS), benchmark=([(1, "a b")], "item_id long, text string"), embeddings=([], VECTORS))
    for job in (token_counts.document_token_counts, lexical_search.benchmark_matches, vector_codes.compressed_vectors):
        assert job(spark, folder).collect() == []
