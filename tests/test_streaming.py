"""Streaming jobs stopped and restarted on the same checkpoint give the batch result, once."""

import tempfile

import pyarrow.parquet as pq
import pytest

import bruteforce as B
from conftest import compare_rows
from pairloom.streaming import jobs


def _shard_files(data_root, name, key, parts):
    """Split a table into parquet files by a key column, returning their paths grouped into `parts` phases."""
    table = pq.read_table(f"{data_root}/sf0.01/{name}.parquet")
    folder = tempfile.mkdtemp(prefix=f"stream-{name}-")
    staged = tempfile.mkdtemp(prefix=f"staged-{name}-")
    values = sorted(set(table.column(key).to_pylist()), key=str)
    files = []
    for i, v in enumerate(values):
        mask = [x == v for x in table.column(key).to_pylist()]
        path = f"{staged}/part_{i:03d}.parquet"
        pq.write_table(table.filter(mask), path)
        files.append(path)
    return folder, [files[i::parts] for i in range(parts)]


def _land(folder, files):
    import shutil

    for f in files:
        shutil.copy(f, folder)


def _paths():
    base = tempfile.mkdtemp(prefix="stream-state-")
    return jobs.StreamPaths(f"{base}/checkpoint", f"{base}/out")


def test_ingest_resumes_without_loss_or_duplication(spark, data_root):
    folder, phases = _shard_files(data_root, "trajectories", "shard", 2)
    paths = _paths()
    _land(folder, phases[0])
    jobs.ingest_shards(spark, folder, paths, max_files_per_trigger=1)
    first = jobs.ingested_pairs(spark, paths).count()
    _land(folder, phases[1])
    jobs.ingest_shards(spark, folder, paths, max_files_per_trigger=1)
    jobs.ingest_shards(spark, folder, paths)  # nothing new: no rows added
    got = jobs.ingested_pairs(spark, paths).collect()
    assert 0 < first < len(got)
    want = [r for r in B.q_parse_pairs(f"{data_root}/sf0.01") if B.kept(r[6])]
    missing, extra = compare_rows(got, want)
    assert not missing and not extra


def test_load_counts_stream_matches_batch(spark, data_root):
    folder, phases = _shard_files(data_root, "trajectories", "shard", 3)
    paths = _paths()
    previous = {}
    for phase in phases:
        _land(folder, phase)
        jobs.load_counts_stream(spark, folder, paths, max_files_per_trigger=1)
        now = {r.source: r for r in jobs.load_counts(spark, paths).collect()}
        for src, row in previous.items():
            assert now[src].loaded >= row.loaded
        previous = now
    want = {}
    for r in B.rows(f"{data_root}/sf0.01", "trajectories"):
        _, reason, _ = B.decode(r)
        w = want.setdefault(B.source_of(r["shard"]), [0, 0, 0])
        w[0] += 1
        w[1] += bool(reason)
        w[2] += (not reason) and B.kept(r["score_delta"])
    assert {s: (r.loaded, r.invalid, r.kept, r.dropped) for s, r in previous.items()} == {
        s: (v[0], v[1], v[2], v[0] - v[1] - v[2]) for s, v in want.items()
    }


def test_streams_that_decode_start_with_small_batches(spark, monkeypatch):
    rows, seen = "spark.sql.execution.arrow.maxRecordsPerBatch", []
    monkeypatch.setattr(jobs, "_run", lambda *_: seen.append(int(spark.conf.get(rows))))
    before = spark.conf.get(rows)
    jobs.load_counts_stream(spark, tempfile.mkdtemp(prefix="stream-empty-"), _paths())
    assert seen == [2000] and spark.conf.get(rows) == before


def test_run_metrics_count_each_generation_once(spark, data_root):
    folder, phases = _shard_files(data_root, "generations", "run_id", 2)
    paths = _paths()
    _land(folder, phases[0])
    jobs.run_metrics_stream(spark, folder, paths)
    _land(folder, phases[1])
    # A repeat of already-seen rows arrives later and must not be counted again.
    import shutil

    shutil.copy(phases[0][0], f"{folder}/late_repeat.parquet")
    jobs.run_metrics_stream(spark, folder, paths)
    got = {r.run_id: r for r in jobs.run_metrics(spark, paths).collect()}
    by = {}
    for g in B.unique_gens(f"{data_root}/sf0.01"):
        a = by.setdefault(g["run_id"], [0, 0, []])
        a[0] += 1
        a[1] += g["text"] is None or not B.words(g["text"])
        if g["rm_score"] is not None:
            a[2].append(g["rm_score"])
    assert set(got) == set(by)
    for run, (n, empty, scores) in by.items():
        r = got[run]
        assert (r.generations, r.empty, r.scored) == (n, empty, len(scores))
        if scores:
            assert r.mean_rm_score == pytest.approx(sum(scores) / len(scores))
        else:
            assert r.mean_rm_score is None
