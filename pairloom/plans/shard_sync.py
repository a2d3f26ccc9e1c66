"""A pairs table that follows a folder of shard files, decoding only files that are new or have changed.

The table's folder holds the decoded rows of every load (``rows/load=N``) and,
for each load, the list of shard files as it found them (``files/load=N``). The
list is written last, and readers follow the newest one, so a load that was cut
short leaves the table as it was. Rows of files that were removed or replaced
are in no list any more, and so in no result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.operators import prepare
from pairloom.session import broadcast_if_small, decode_batches
from pairloom.sources import shards

UNCHANGED, CHANGED, NEW, REMOVED = "untouched", "changed", "new", "removed"


@dataclass
class SyncedPairs:
    """A table after its latest load: the number of that load, and ``shard, size, modified, load, state`` of every file.

    ``load`` is the load that read the file, ``state`` what the latest load found it to be.
    """

    spark: SparkSession
    target: str
    load: int
    files: DataFrame

    def rows(self) -> DataFrame:
        """All decoded rows of the present files, invalid ones included, with their ``load``."""
        present = self.files.filter(F.col("state") != REMOVED).select("shard", "load")
        return self.spark.read.parquet(f"{self.target}/rows").join(broadcast_if_small(present), ["shard", "load"], "left_semi")

    def pairs(self, test_split: float = 0.05, seed: int = 42, threshold: float = 0.0) -> DataFrame:
        """The kept pairs with their conversations, ``shard``, ``load`` and the ``split`` that a fresh load gives them."""
        valid = prepare.filter_score_delta(self.rows().filter("status = 'valid'"), threshold)
        return prepare.split_pairs(valid.drop("status", "bad_column", "reason"), test_split, seed)


def _newest(spark: SparkSession, target: str) -> int:
    """The number of the newest finished load, 0 before the first."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{target}/files/load=*/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return max((int(file.getPath().getParent().getName().removeprefix("load=")) for file in found or []), default=0)


def open_table(spark: SparkSession, target: str) -> SyncedPairs:
    """The table at ``target`` as its newest finished load left it."""
    target = target.rstrip("/")
    newest = _newest(spark, target)
    if not newest:
        raise FileNotFoundError(f"no finished load in {target}")
    return SyncedPairs(spark, target, newest, spark.read.parquet(f"{target}/files/load={newest}"))


def sync_shards(spark: SparkSession, folder: str, target: str, layout: str = "full") -> SyncedPairs:
    """Bring the table at ``target`` up to date with the shard files in ``folder``; the first call creates it.

    A file counts as changed when its size or time differs. If none did, nothing
    is read or written. A folder without any shard is an error, so a wrong path
    never empties the table. One job at a time may update a table.
    """
    target = target.rstrip("/")
    newest = _newest(spark, target)
    found = shards.shard_files(spark, folder)
    known = (open_table(spark, target).files.filter(F.col("state") != REMOVED) if newest else
             found.limit(0).withColumn("load", F.lit(0)))
    known = known.select("shard", *(F.col(name).alias(f"known_{name}") for name in ("size", "modified", "load")))
    same = (F.col("size") == F.col("known_size")) & (F.col("modified") == F.col("known_modified"))
    state = (F.when(F.col("size").isNull(), REMOVED).when(F.col("known_size").isNull(), NEW)
             .when(same, UNCHANGED).otherwise(CHANGED))
    files = found.join(known, "shard", "full").withColumn("state", state).select(
        "shard", F.coalesce("size", "known_size").alias("size"), F.coalesce("modified", "known_modified").alias("modified"),
        F.when(F.col("state").isin(NEW, CHANGED), F.lit(newest + 1)).otherwise(F.col("known_load")).alias("load"), "state").cache()
    try:
        counts = {row.state: row["count"] for row in files.groupBy("state").count().collect()}
        if not counts.keys() - {REMOVED}:
            raise shards.NoShardsError(f"no parquet shards in {folder}")
        if counts.keys() == {UNCHANGED}:
            return open_table(spark, target)
        if counts.keys() & {NEW, CHANGED}:
            names = [row.shard for row in files.filter(F.col("load") == newest + 1).select("shard").collect()]
            rows = prepare.decoded_rows(shards.read_shard_files(spark, folder, names), layout=layout)
            with decode_batches(spark):  # a load that was cut short is written again
                rows.write.mode("overwrite").partitionBy("status").parquet(f"{target}/rows/load={newest + 1}")
        files.coalesce(1).write.mode("overwrite").parquet(f"{target}/files/load={newest + 1}")
    finally:
        files.unpersist()
    return open_table(spark, target)
