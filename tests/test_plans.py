"""Plan checks: Python runs only where intended, and no window gathers unbounded rows into one task."""

import pytest

from pairloom.plans import evaluation, inference, loading, profiling, reports
from pairloom.session import session_conf

JOBS = {
    name: job
    for module in (loading, profiling, inference, evaluation, reports)
    for name, job in vars(module).items()
    if callable(job) and getattr(job, "__module__", "") == module.__name__ and not name.startswith("_")
    and name not in {
        "raw_trajectories", "loaded_pairs", "staged_rows", "forget_loads", "pairs", "latest_pairs",
        "unique_generations", "test_rows", "candidates", "candidate_prompts", "embedding_inputs", "export_splits",
        "default_comparison", "report_path", "run_metrics", "reward_accuracy_of", "training_overlap_from",
        "evaluate_run", "write_report", "runs_by_load", "load_shard_folder", "corpus_gram_set", "human_test_replies", "reuse", "release_tables",
    }
}

# Jobs whose plans legitimately evaluate Python: the JSON decode of the loader, report parsing and the sign test.
PYTHON_ALLOWED = {"load_pairs", "ingest_reports", "report_quarantine", "compare_runs", "run_leaderboard", "run_metric_drift",
                  "tuning_gain"}
# One row per evaluation run: ranking the runs in one task is bounded by the run registry.
SINGLE_TASK_WINDOW_ALLOWED = {"run_leaderboard"}
PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonMapInArrow")
BOUNDED_INPUT = ("TakeOrderedAndProject", "GlobalLimit", "CollectLimit")


def _nodes(plan):
    yield plan
    children = plan.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, data_root, name):
    tables = f"{data_root}/sf0.001"
    with session_conf(spark, "spark.sql.adaptive.enabled", "false"):
        plan = JOBS[name](spark, tables)._jdf.queryExecution().executedPlan()
        nodes = list(_nodes(plan))
    names = [n.nodeName() for n in nodes]
    if name not in PYTHON_ALLOWED:
        assert not [n for n in names if n in PYTHON_NODES], names
    for node in nodes:
        if node.nodeName() == "Window" and node.partitionSpec().isEmpty():
            below = [n.nodeName() for n in _nodes(node)]
            assert name in SINGLE_TASK_WINDOW_ALLOWED or any(b in below for b in BOUNDED_INPUT), (name, below)


def test_checks_see_windows_and_python(spark, data_root):
    tables = f"{data_root}/sf0.001"
    with session_conf(spark, "spark.sql.adaptive.enabled", "false"):
        top = list(_nodes(profiling.top_threads(spark, tables)._jdf.queryExecution().executedPlan()))
        from pairloom.functions.jsonconv import validate_conversations

        raw = spark.read.parquet(f"{tables}/trajectories.parquet")
        decode = list(_nodes(validate_conversations(raw)._jdf.queryExecution().executedPlan()))
    assert any(n.nodeName() == "Window" and n.partitionSpec().isEmpty() for n in top)
    assert any(n.nodeName() in PYTHON_NODES for n in decode)
