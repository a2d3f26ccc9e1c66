"""Saved evaluation reports: nested JSON files written for runs, and read back as long metric rows.

A report body is JSON that may hold bare ``NaN`` numbers, which Spark's JSON
readers reject or turn into strings, and its sections vary by run. Bodies are
therefore decoded with Python's json module inside Arrow-batched
``mapInPandas`` tasks: each task flattens its own reports, and Spark
distributes the rows like any other scan.
"""

from __future__ import annotations

import json
import sys
import uuid
from typing import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Ship this module's task functions by value, so Python workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Values cross the Arrow boundary as text: pandas would turn NaN into a missing value.
METRIC_SCHEMA = "report_id bigint, metric string, value string"
STATUS_SCHEMA = "report_id bigint, readable boolean, error string"


def _numeric_leaves(node, path: str):
    if isinstance(node, bool) or node is None or isinstance(node, str):
        return
    if isinstance(node, (int, float)):
        yield path, float(node)
        return
    if isinstance(node, dict):
        for key, child in node.items():
            if key == "samples":
                continue
            yield from _numeric_leaves(child, f"{path}.{key}" if path else key)
    # Lists carry per-sample records, not metrics.


def _decode(body):
    if body is None:
        return None, "null body"
    try:
        return json.loads(body, parse_int=float), None
    except (ValueError, RecursionError) as err:
        return None, f"not JSON: {err}"


def _flatten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ids, metrics, values = [], [], []
        for rid, body in zip(batch["report_id"], batch["body"]):
            doc, _ = _decode(body)
            if not isinstance(doc, dict):
                continue
            for metric, value in _numeric_leaves(doc, ""):
                ids.append(rid)
                metrics.append(metric)
                values.append(repr(value))
        yield pd.DataFrame({"report_id": pd.Series(ids, dtype="int64"), "metric": pd.Series(metrics, dtype=object),
                            "value": pd.Series(values, dtype=object)})


def _status(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ok, errors = [], []
        for body in batch["body"]:
            doc, err = _decode(body)
            if err is None and not isinstance(doc, dict):
                err = "top level is not an object"
            ok.append(err is None)
            errors.append(err)
        yield pd.DataFrame({"report_id": batch["report_id"].astype("int64"), "readable": ok, "error": errors})


def report_metrics(reports: DataFrame) -> DataFrame:
    """One row per readable report and numeric leaf outside 'samples': dotted key path and value."""
    leaves = reports.select("report_id", "body").mapInPandas(_flatten, METRIC_SCHEMA)
    meta = reports.select("report_id", "run_id", "path", "written_at")
    return meta.join(leaves, "report_id").select(
        "report_id", "run_id", "path", "written_at", "metric", F.col("value").cast("double").alias("value")
    )


def report_quarantine(reports: DataFrame) -> DataFrame:
    """Reports whose body cannot be read, with the reason."""
    status = reports.select("report_id", "body").mapInPandas(_status, STATUS_SCHEMA)
    return status.filter(~F.col("readable")).select("report_id", "error")


def report_documents(reports: DataFrame) -> DataFrame:
    """(report_id, readable) for every report; used to pick the latest readable report per run."""
    return reports.select("report_id", "body").mapInPandas(_status, STATUS_SCHEMA).select("report_id", "readable")


# Fields that are written as null where a run has no value; others are left out then.
NULLABLE = ("model_override", "checkpoint", "self_bleu")


def _present(node):
    if isinstance(node, dict):
        return {key: _present(value) for key, value in node.items() if value is not None or key in NULLABLE}
    return [_present(value) for value in node] if isinstance(node, list) else node


# Spark's to_json writes NaN as a string; Python's json writes the bare NaN that readers of these reports expect.
report_text = F.udf(lambda report: json.dumps(_present(report.asDict(recursive=True)), indent=2, ensure_ascii=False), StringType())


def report_file(run_id: str, path: str) -> str:
    """The place of a report below the output folder: the run's own folder, then the report's path without its root."""
    parts = [run_id.replace("/", "_"), *path.split("/")]
    return "/".join(part.replace(":", "_") for part in parts if part not in ("", ".", ".."))


def write_report_files(reports: DataFrame, folder: str) -> list[tuple[str, str]]:
    """Write each report of ``run_id, path, body`` as one UTF-8 file below ``folder``; returns the files by run.

    Tasks write into a staging folder, where Spark keeps one file per report
    however often a task is repeated. The finished files are then renamed to
    their places. A report that is already there is never replaced.
    """
    spark = reports.sparkSession
    path_of = spark._jvm.org.apache.hadoop.fs.Path
    system = path_of(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    files = [(row.run_id, f"{folder}/{report_file(row.run_id, row.path)}") for row in reports.select("run_id", "path").collect()]
    taken = [file for _, file in files if system.exists(path_of(file))]
    if taken:
        raise FileExistsError(f"these reports exist already: {taken}")
    staging = f"{folder}/_staging-{uuid.uuid4().hex}"
    reports.select(F.hex("run_id").alias("run"), "body").repartition("run").write.partitionBy("run").text(staging)
    for run_id, file in files:
        [written] = system.globStatus(path_of(f"{staging}/run={run_id.encode().hex().upper()}/part-*"))
        system.mkdirs(path_of(file).getParent())
        if not system.rename(written.getPath(), path_of(file)):
            raise OSError(f"cannot move a report to {file}")
    system.delete(path_of(staging), True)
    return files
