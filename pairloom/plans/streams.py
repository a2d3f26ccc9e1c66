"""Streaming jobs over the table folder: each runs to completion over the files present, then returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairloom.streaming import jobs


def _path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_ingest_shards(spark: SparkSession, tables_dir: str, threshold: float = 0.0,
                         paths: jobs.StreamPaths | None = None) -> DataFrame:
    paths = paths or jobs.StreamPaths.fresh(spark, "ingest_stream")
    jobs.ingest_shards(spark, _path(tables_dir, "trajectories"), paths, threshold)
    return jobs.ingested_pairs(spark, paths)


def stream_load_counts(spark: SparkSession, tables_dir: str, threshold: float = 0.0,
                       paths: jobs.StreamPaths | None = None) -> DataFrame:
    paths = paths or jobs.StreamPaths.fresh(spark, "load_counts_stream")
    jobs.load_counts_stream(spark, _path(tables_dir, "trajectories"), paths, threshold)
    return jobs.load_counts(spark, paths)


def stream_run_metrics(spark: SparkSession, tables_dir: str, paths: jobs.StreamPaths | None = None) -> DataFrame:
    paths = paths or jobs.StreamPaths.fresh(spark, "run_metrics_stream")
    jobs.run_metrics_stream(spark, _path(tables_dir, "generations"), paths)
    return jobs.run_metrics(spark, paths)
