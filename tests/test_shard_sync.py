"""A pairs table that follows its shard folder, and input tables that change while an application runs. All turns are made up."""

import os

import pytest
from pyspark.sql import functions as F

from pairloom.operators import prepare
from pairloom.plans import loading, shard_sync
from pairloom.sources import shards

PROMPT = '[{"role": "user", "content": "hi"}]'
TURNS = PROMPT[:-1] + ', {"role": "assistant", "content": "%s"}]'


def write_shard(spark, folder, name, pair_ids, reply="yes"):
    rows = [(i, "t", PROMPT, TURNS % reply, TURNS % "no", float(i % 5), "2024-01-01") for i in pair_ids]
    table = spark.createDataFrame(rows, "pair_id long, thread_id string, prompt string, chosen string, rejected string, "
                                        "score_delta double, crawled_at string").withColumn("crawled_at", F.to_timestamp("crawled_at"))
    os.makedirs(folder, exist_ok=True)
    table.toPandas().to_parquet(f"{folder}/{name}", coerce_timestamps="us", index=False)


def split_of(pairs):
    return sorted((r.pair_id, r.split, r.chosen[-1].content) for r in pairs.collect())


def test_update_decodes_only_new_and_changed_files(spark, tmp_path, monkeypatch):
    folder, target, read = str(tmp_path / "shards"), str(tmp_path / "table"), []
    original = shards.read_shard_files
    monkeypatch.setattr(shards, "read_shard_files", lambda spark, folder, names: read.append(sorted(names)) or original(spark, folder, names))
    a, b, c, d = (f"s_shard_0000{i}.parquet" for i in range(4))
    write_shard(spark, folder, a, range(0, 30))
    write_shard(spark, folder, b, range(30, 50))
    write_shard(spark, folder, c, [])
    assert shard_sync.sync_shards(spark, folder, target).load == 1
    write_shard(spark, folder, b, range(30, 60), reply="changed")
    write_shard(spark, folder, d, range(60, 70))
    os.remove(f"{folder}/{c}")
    table = shard_sync.sync_shards(spark, folder, target)
    assert read == [[a, b, c], [b, d]]
    assert {r.shard: (r.state, r.load) for r in table.files.collect()} == {
        a: ("untouched", 1), b: ("changed", 2), c: ("removed", 1), d: ("new", 2)}
    assert split_of(table.pairs()) == split_of(loading.load_shard_folder(spark, folder))
    assert shard_sync.sync_shards(spark, folder, target).load == 2 and len(read) == 2
    os.remove(f"{folder}/{a}")
    assert {r.load for r in shard_sync.sync_shards(spark, folder, target).pairs().collect()} == {2} and len(read) == 2


def test_load_that_was_cut_short_is_not_seen(spark, tmp_path, monkeypatch):
    folder, target = str(tmp_path / "shards"), str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        shard_sync.open_table(spark, target)
    write_shard(spark, folder, "s_shard_00000.parquet", range(10))
    before = split_of(shard_sync.sync_shards(spark, folder, target).pairs())
    write_shard(spark, folder, "s [1]_shard_00001.parquet", range(10, 30))
    (tmp_path / "table" / "rows" / "load=2").mkdir()  # what a job leaves that ended while writing rows
    assert split_of(shard_sync.open_table(spark, target).pairs()) == before
    assert len(split_of(shard_sync.sync_shards(spark, folder, target).pairs())) == 24


def test_changed_table_is_loaded_anew_and_written_tables_are_removed(spark, tmp_path):
    def tables(pair_ids):
        write_shard(spark, str(tmp_path), "trajectories.parquet", pair_ids)
        return str(tmp_path)

    def kept():
        return sorted(r.pair_id for r in loading.pairs(spark, str(tmp_path)).collect())

    named = spark.read.parquet(f"{tables(range(5))}/trajectories.parquet").withColumn("shard", F.lit("s_shard_00000.parquet")).toPandas()
    named.to_parquet(tmp_path / "trajectories.parquet", coerce_timestamps="us", index=False)
    assert kept() == [1, 2, 3, 4]
    named[named.pair_id < 3].to_parquet(tmp_path / "trajectories.parquet", coerce_timestamps="us", index=False)
    assert kept() == [1, 2]
    written = prepare.stage_rows(loading.raw_trajectories(spark, str(tmp_path)))
    [file] = {os.path.dirname(os.path.dirname(path.removeprefix("file://"))) for path in written.inputFiles()}
    assert os.path.exists(file)
    loading.release_tables(spark)
    assert not os.path.exists(file) and kept() == [1, 2]
