"""Run comparison and report bookkeeping over long metric rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_reports(reports: DataFrame, metrics: DataFrame, readable: DataFrame) -> DataFrame:
    """Metric rows of each run's latest readable report (greatest written_at, then report_id).

    A latest report without numeric metrics gives its run no rows; an older one does not stand in.
    """
    ok = reports.join(readable.filter("readable").select("report_id"), "report_id", "left_semi").filter(
        F.col("run_id").isNotNull()
    )
    latest = ok.groupBy("run_id").agg(F.max_by("report_id", F.struct("written_at", "report_id")).alias("report_id"))
    return metrics.join(latest, ["run_id", "report_id"])


def compare_runs(latest: DataFrame, baseline: str, tuned: str) -> DataFrame:
    base = latest.filter(F.col("run_id") == baseline).select("metric", F.col("value").alias("baseline_value"))
    tune = latest.filter(F.col("run_id") == tuned).select("metric", F.col("value").alias("tuned_value"))
    joined = base.join(tune, "metric", "full_outer")
    return joined.select(
        "metric", "baseline_value", "tuned_value", (F.col("tuned_value") - F.col("baseline_value")).alias("gain")
    )


def run_leaderboard(latest: DataFrame, runs: DataFrame, metric: str = "implicit_reward_accuracy") -> DataFrame:
    values = latest.filter((F.col("metric") == metric) & ~F.isnan("value")).select("run_id", "value")
    order = [F.col("value").desc(), F.col("run_id").asc()]
    ranked = values.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    info = runs.select("run_id", "model_name", "checkpoint")
    return ranked.join(info, "run_id", "left").select("rank", "run_id", "model_name", "checkpoint", "value")


def report_overwrites(reports: DataFrame) -> DataFrame:
    """Paths written more than once: the surviving report and the runs whose results it replaced."""
    per_path = reports.groupBy("path").agg(
        F.count(F.lit(1)).alias("writes"),
        F.count_distinct("run_id").alias("runs"),
        F.max_by(F.struct("report_id", "run_id"), F.struct("written_at", "report_id")).alias("survivor"),
        F.collect_set("run_id").alias("all_runs"),
    ).filter(F.col("writes") > 1)
    survivor_run = F.col("survivor.run_id")
    lost = F.array_sort(
        F.filter("all_runs", lambda r: survivor_run.isNull() | (r != survivor_run))
    )
    return per_path.select(
        "path", "writes", "runs", F.col("survivor.report_id").alias("surviving_report_id"), lost.alias("lost_run_ids")
    )
