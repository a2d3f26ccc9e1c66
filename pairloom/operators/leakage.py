"""A train/test split that keeps comment threads and prompts whole."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairloom.operators.components import connected_components
from pairloom.operators.prepare import order_key
from pairloom.session import materialize


def related_groups(pairs: DataFrame) -> DataFrame:
    """(pair_id, group_id): pairs that share a thread or an equal prompt, directly or through others.

    A group is named by its lowest pair_id. Each pair is linked with the lowest
    pair of its thread and of its prompt only, so a large thread costs one link
    per pair.
    """
    keys = materialize(
        pairs.select("pair_id", "thread_id", F.sha2(F.to_json("prompt"), 256).alias("prompt_key")).distinct(), "pair_keys")

    def links(key: str) -> DataFrame:
        lowest = keys.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min("pair_id").alias("b"))
        return keys.join(lowest, key).select(F.col("pair_id").alias("a"), "b")

    groups = connected_components(links("thread_id").unionByName(links("prompt_key")))
    return keys.select("pair_id").distinct().join(groups.withColumnRenamed("id", "pair_id"), "pair_id", "left").select(
        "pair_id", F.coalesce("component", "pair_id").alias("group_id"))


def split_groups(rows: DataFrame, test_split: float = 0.05, seed: int = 42) -> DataFrame:
    """Add ``split`` to rows with a ``group_id``, whole groups at a time.

    Groups are taken in the seeded order of their ids until the test split has
    its share of the rows. A group larger than that share is always for training.
    """
    sizes = materialize(rows.groupBy("group_id").agg(F.count(F.lit(1)).alias("rows")), "group_sizes")
    target = math.ceil((sizes.agg(F.sum("rows")).first()[0] or 0) * test_split)
    ordered = sizes.filter(F.col("rows") <= target).withColumn("key", order_key(seed, F.col("group_id"))).withColumn(
        "prefix", F.substring("key", 1, 3))
    # Rows are added up within each of the 4,096 key prefixes, after those of all lower prefixes.
    offsets, before = [], 0
    for prefix, count in sorted(ordered.groupBy("prefix").agg(F.sum("rows")).collect()):
        if before < target:
            offsets.append((prefix, before))
        before += count
    offsets = rows.sparkSession.createDataFrame(offsets, "prefix string, before long")
    earlier = Window.partitionBy("prefix").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    test = (
        ordered.join(F.broadcast(offsets), "prefix")
        .withColumn("taken", F.col("before") + F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
        .filter(F.col("taken") < target)
    ).select("group_id", F.lit("test").alias("split"))
    return rows.join(test, "group_id", "left").withColumn("split", F.coalesce("split", F.lit("train")))
