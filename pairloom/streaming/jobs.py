"""Structured Streaming jobs over arriving shard and generation files.

Each job reads new Parquet files as they land, keeps its progress (and any
state) in a checkpoint folder, and writes every micro-batch into a folder
named by its batch id with overwrite semantics. A batch that is replayed
after a failure rewrites its own folder, so the sink never holds a batch
twice; together with the checkpointed offsets, a stopped job resumes exactly
where it stopped.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.functions.jsonconv import validate_conversations
from pairloom.functions.text import words
from pairloom.operators.prepare import PAIR_COLUMNS, passes_threshold
from pairloom.session import decode_batches, new_table_path
from pairloom.sources.shards import raw_rows, source_of


@dataclass
class StreamPaths:
    """Where a streaming job keeps its checkpoint and writes its output."""

    checkpoint: str
    output: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "StreamPaths":
        base = new_table_path(spark, name)
        return cls(f"{base}/_checkpoint", f"{base}/out")


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files from a folder, or the single file at ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if path.endswith(".parquet") and not os.path.isdir(path):
        # A plain file path makes the file source treat it as the base folder; a one-file glob does not.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def _run(query_builder, available_now: bool = True, timeout_s: float | None = None):
    writer = query_builder.trigger(availableNow=True) if available_now else query_builder
    query = writer.start()
    if timeout_s is None:
        query.awaitTermination()
    else:
        query.awaitTermination(timeout_s)
    return query


# -- ingest -------------------------------------------------------------------------


def _ingest_batch(output: str, threshold: float):
    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = validate_conversations(raw_rows(batch).withColumn("source", source_of(F.col("shard"))))
        decoded = decoded.persist()
        try:
            valid = F.col("reason").isNull()
            kept = decoded.filter(valid & passes_threshold(F.col("score_delta"), threshold)).select(*PAIR_COLUMNS)
            with decode_batches(batch.sparkSession):
                kept.write.mode("overwrite").parquet(f"{output}/pairs/batch_id={batch_id}")
            bad = decoded.filter(~valid).select("pair_id", "shard", "crawled_at", "bad_column", "reason")
            bad.write.mode("overwrite").parquet(f"{output}/quarantine/batch_id={batch_id}")
        finally:
            decoded.unpersist()

    return write


def ingest_shards(spark: SparkSession, shards_path: str, paths: StreamPaths, threshold: float = 0.0,
                  max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start (or resume) the ingest stream; returns the StreamingQuery."""
    from pairloom.sources.shards import RAW_SCHEMA

    stream = read_stream(spark, shards_path, RAW_SCHEMA, max_files_per_trigger)
    builder = (
        stream.writeStream.foreachBatch(_ingest_batch(paths.output, threshold))
        .option("checkpointLocation", paths.checkpoint)
    )
    return _run(builder, available_now)


def ingested_pairs(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The appended pairs table as written so far."""
    from pairloom.functions.jsonconv import CONV_DDL

    schema = (
        "pair_id bigint, source string, thread_id string, prompt {c}, chosen {c}, rejected {c}, "
        "score_delta double, crawled_at timestamp, batch_id bigint"
    ).format(c=CONV_DDL)
    return spark.read.schema(schema).parquet(f"{paths.output}/pairs").select(*PAIR_COLUMNS)


# -- running counts -----------------------------------------------------------------


def _latest_per_key(output: str, spark: SparkSession, key: str, schema: str) -> DataFrame:
    rows = spark.read.schema(f"{schema}, batch_id bigint").parquet(output)
    newest = rows.groupBy(key).agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, [key, "batch_id"]).drop("batch_id")


def _write_updates(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return write


LOAD_COUNT_SCHEMA = "source string, loaded bigint, invalid bigint, kept bigint, dropped bigint"


def load_counts_stream(spark: SparkSession, shards_path: str, paths: StreamPaths, threshold: float = 0.0,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Running per-source loaded/invalid/kept/dropped counts; state lives in the checkpoint."""
    from pairloom.sources.shards import RAW_SCHEMA

    stream = read_stream(spark, shards_path, RAW_SCHEMA, max_files_per_trigger)
    decoded = validate_conversations(raw_rows(stream).withColumn("source", source_of(F.col("shard"))))
    valid = F.col("reason").isNull()
    kept = valid & passes_threshold(F.col("score_delta"), threshold)
    counts = decoded.groupBy("source").agg(
        F.count(F.lit(1)).alias("loaded"), F.count_if(~valid).alias("invalid"), F.count_if(kept).alias("kept")
    ).withColumn("dropped", F.col("loaded") - F.col("invalid") - F.col("kept"))
    builder = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_write_updates(paths.output))
        .option("checkpointLocation", paths.checkpoint)
    )
    with decode_batches(spark):  # a stream keeps the settings that it starts with
        return _run(builder, available_now)


def load_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _latest_per_key(paths.output, spark, "source", LOAD_COUNT_SCHEMA)


RUN_METRIC_SCHEMA = "run_id string, generations bigint, empty bigint, scored bigint, score_sum double"


def run_metrics_stream(spark: SparkSession, generations_path: str, paths: StreamPaths,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Running per-run generation counts and reward sums; seen gen_ids are kept in the state store."""
    schema = "gen_id bigint, run_id string, pair_id bigint, sample_idx int, kind string, text string, " \
             "rm_score double, created_at timestamp"
    stream = read_stream(spark, generations_path, schema, max_files_per_trigger)
    unique = stream.dropDuplicates(["gen_id"])
    empty = F.col("text").isNull() | (F.size(words(F.col("text"))) == 0)
    counts = unique.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("generations"),
        F.count_if(empty).alias("empty"),
        F.count("rm_score").alias("scored"),
        F.sum("rm_score").alias("score_sum"),
    )
    builder = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_write_updates(paths.output))
        .option("checkpointLocation", paths.checkpoint)
    )
    return _run(builder, available_now)


def run_metrics(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    latest = _latest_per_key(paths.output, spark, "run_id", RUN_METRIC_SCHEMA)
    return latest.select(
        "run_id", "generations", "empty", "scored",
        F.when(F.col("scored") > 0, F.try_divide(F.col("score_sum"), F.col("scored"))).alias("mean_rm_score"),
    )

