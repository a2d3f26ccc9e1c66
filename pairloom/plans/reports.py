"""Jobs that assemble evaluation runs into metric rows and reports, and read saved reports back."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairloom.functions import conv
from pairloom.operators import comparisons, diversity, mauve, metrics
from pairloom.operators import reports as rep
from pairloom.plans import evaluation as ev
from pairloom.plans import inference as inf_plans
from pairloom.operators import inference as inf
from pairloom.operators.prepare import AllFilteredError
from pairloom.plans.loading import latest_pairs, loaded_pairs, reuse, unique_generations
from pairloom.session import materialize, new_table_path, read_table
from pairloom.sources import reports as report_source
from pairloom.sources.shards import NoRowsError


def ingest_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_source.report_metrics(read_table(spark, tables_dir, "eval_reports"))


def report_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_source.report_quarantine(read_table(spark, tables_dir, "eval_reports"))


def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    reports = read_table(spark, tables_dir, "eval_reports")
    return rep.latest_reports(reports, report_source.report_metrics(reports), report_source.report_documents(reports))


def default_comparison(runs: DataFrame) -> tuple[str, str]:
    """The newest checkpoint run that has a baseline of the same model, and that model's newest baseline."""
    base = runs.filter(F.col("eval_mode") == "baseline").groupBy("model_name").agg(
        F.max_by("run_id", "started_at").alias("baseline")
    )
    tuned = runs.filter(F.col("eval_mode") != "baseline").join(base, "model_name")
    row = tuned.orderBy(F.col("started_at").desc(), F.col("run_id").desc()).select("baseline", "run_id").first()
    if row is None:
        raise ValueError("no checkpoint run has a baseline run of the same model")
    return row["baseline"], row["run_id"]


def compare_runs(spark: SparkSession, tables_dir: str, baseline: str | None = None, tuned: str | None = None):
    if baseline is None or tuned is None:
        baseline, tuned = default_comparison(read_table(spark, tables_dir, "eval_runs"))
    return rep.compare_runs(_latest(spark, tables_dir), baseline, tuned)


def run_leaderboard(spark: SparkSession, tables_dir: str, metric: str = "implicit_reward_accuracy") -> DataFrame:
    return rep.run_leaderboard(_latest(spark, tables_dir), read_table(spark, tables_dir, "eval_runs"), metric)


def report_overwrites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.report_overwrites(read_table(spark, tables_dir, "eval_reports"))


def run_metric_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved against recomputed values per run and metric, to catch stale or overwritten reports.

    The saved side is each run's latest readable report; report paths map to
    evaluate_run's metric names by dropping the ``extra_metrics.`` prefix.
    Metrics present on one side only are left out.
    """
    saved = _latest(spark, tables_dir).select(
        "run_id",
        F.regexp_replace("metric", r"^extra_metrics\.", "").alias("metric"),
        F.col("report_id").alias("saved_report_id"),
        F.col("value").alias("saved_value"),
    )
    recomputed = evaluate_run(spark, tables_dir).select("run_id", "metric", F.col("value").alias("recomputed_value"))
    return saved.join(recomputed, ["run_id", "metric"]).select(
        "run_id", "metric", "saved_report_id", "saved_value", "recomputed_value",
        (F.col("recomputed_value") - F.col("saved_value")).alias("drift"),
    )


# -- the evaluation job -------------------------------------------------------------


def _long(df: DataFrame, prefix: str, columns: list[str]) -> DataFrame:
    """(run_id, metric, value) rows from wide per-run metric columns; null values are dropped."""
    stacked = df.select(
        "run_id",
        F.explode(
            F.array(*[F.struct(F.lit(prefix + c).alias("metric"), F.col(c).cast("double").alias("value")) for c in columns])
        ).alias("m"),
    )
    return stacked.select("run_id", "m.metric", "m.value").filter(F.col("value").isNotNull())


def _broadcast_scalars(df: DataFrame, runs: DataFrame, prefix: str, columns: list[str]) -> DataFrame:
    """Per-run rows of a metric computed once for the whole test split."""
    row = df.first()
    values = [F.lit(row[c]).cast("double").alias(c) for c in columns]
    return _long(runs.select("run_id", *values), prefix, columns)


def evaluate_run(spark: SparkSession, tables_dir: str, run_ids: list[str] | None = None,
                 output: str | None = None, reward_model=inf.standin_reward) -> DataFrame:
    """Metric rows of the given runs (default: every run), written by run_id.

    ``reward_model`` scores a column of rendered conversations. Each run is
    evaluated on its own data settings. With the defaults the written rows are
    kept for the application, so a report built afterwards reads them instead
    of evaluating again.
    """
    if run_ids is None and output is None and reward_model is inf.standin_reward:
        return run_metrics(spark, tables_dir)
    return _evaluate(spark, tables_dir, run_ids, output, reward_model)


def runs_by_load(runs: DataFrame) -> list[tuple[dict, list[str]]]:
    """The distinct data settings of the runs, as arguments of a load, each with its runs; null fields are left out."""
    names = {"source": "source", "test_split": "test_split", "seed": "seed", "threshold": "score_delta_threshold"}
    defaults = {"source": None, "test_split": 0.05, "seed": 42, "threshold": 0.0}
    loads: dict[tuple, list[str]] = {}
    for row in runs.select("run_id", *[F.col("data")[field].alias(name) for name, field in names.items()]).collect():
        setting = tuple(default if row[name] is None else row[name] for name, default in defaults.items())
        loads.setdefault(setting, []).append(row["run_id"])
    return [(dict(zip(defaults, setting)), run_ids) for setting, run_ids in loads.items()]


def _load_or_none(spark: SparkSession, tables_dir: str, load_args: dict) -> DataFrame | None:
    """The pairs of a load, or None where its settings keep no row."""
    try:
        return loaded_pairs(spark, tables_dir, **load_args).pairs
    except (NoRowsError, AllFilteredError):
        return None


def run_split_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many test pairs of each run every run also tested on, or was trained on, to see which runs compare fairly."""
    loads = runs_by_load(read_table(spark, tables_dir, "eval_runs"))
    members = [spark.createDataFrame([], "load int, pair_id bigint, split string")]
    for i, (load_args, _) in enumerate(loads):
        rows = _load_or_none(spark, tables_dir, load_args)
        if rows is not None:
            members.append(rows.select(F.lit(i).alias("load"), "pair_id", "split"))
    runs = spark.createDataFrame([(run, i) for i, (_, run_ids) in enumerate(loads) for run in run_ids],
                                 "run_id string, load int")
    return comparisons.split_overlap(reduce(DataFrame.unionByName, members), runs)


def _evaluate(spark: SparkSession, tables_dir: str, run_ids: list[str] | None = None,
              output: str | None = None, reward_model=inf.standin_reward) -> DataFrame:
    """Every metric each run's flags call for, as (run_id, metric, value) rows written by run_id.

    Generation and scoring outputs are materialised once and all metrics read
    them. Runs with equal data settings share one load. Metrics of a load that
    keeps no row are left out.
    """
    runs = read_table(spark, tables_dir, "eval_runs")
    if run_ids is not None:
        runs = runs.filter(F.col("run_id").isin(list(run_ids)))
    gens = unique_generations(spark, tables_dir)
    cands = gens.filter((F.col("kind") == "candidate") & F.col("text").isNotNull())
    seq_means = metrics.sequence_logprob(read_table(spark, tables_dir, "seq_logprobs"))

    parts = []
    acc = metrics.logprob_accuracy(seq_means).join(runs.select("run_id"), "run_id", "left_semi")
    parts.append(_long(acc.withColumnRenamed("accuracy", "implicit_reward_accuracy"), "",
                       ["implicit_reward_accuracy"]))

    cols = ["accuracy", "mean_score_delta", "num_eval"]
    for load_args, run_list in runs_by_load(runs.filter(F.col("reward_model").isNotNull())):
        rows = _load_or_none(spark, tables_dir, load_args)
        if rows is None:
            continue
        test = rows.filter(F.col("split") == "test")
        these = runs.filter(F.col("run_id").isin(run_list))
        parts.append(_broadcast_scalars(inf_plans.reward_accuracy_of(test, reward_model), these,
                                        "rm_full_trajectory_accuracy.", cols))
        parts.append(_broadcast_scalars(inf.first_turn_accuracy(test, reward_model), these,
                                        "rm_first_turn_accuracy.", cols))

    bon_runs = runs.filter(F.col("best_of_n") > 0)
    scored = gens.filter((F.col("kind") == "candidate") & F.col("rm_score").isNotNull())
    spread = metrics.mean_spread(metrics.best_of_n(scored), bon_runs)
    parts.append(_long(spread, "best_of_n.", ["n", "mean_spread"]))

    extra_runs = runs.filter(F.col("extra_metrics")).select("run_id")
    extra_cands = cands.join(extra_runs, "run_id", "left_semi")
    div = diversity.diversity_report(extra_cands)
    parts.append(_long(div, "diversity.", ["distinct_1", "distinct_2", "self_bleu", "num_prompts", "samples_per_prompt"]))
    for load_args, run_list in runs_by_load(runs.filter("extra_metrics")):
        if _load_or_none(spark, tables_dir, load_args) is not None:
            texts = cands.filter(F.col("run_id").isin(run_list))
            overlap = ev.training_overlap_from(spark, tables_dir, texts, **load_args)
            parts.append(_long(overlap, "training_overlap.", ["overlap_rate", "generated_ngrams", "training_unique_ngrams"]))
    labels = read_table(spark, tables_dir, "text_labels").filter(F.col("score").isNotNull())
    tone = labels.join(gens.select("gen_id", "run_id"), "gen_id").join(extra_runs, "run_id", "left_semi")
    formality = tone.groupBy("run_id").agg(
        F.avg(metrics.informal_value(F.col("label"), F.col("score"))).alias("mean_informal_prob"),
        F.count(F.lit(1)).alias("num_texts"),
    )
    parts.append(_long(formality, "formality.", ["mean_informal_prob", "num_texts"]))

    rows = reduce(DataFrame.unionByName, parts)
    return materialize(rows, "run_metrics", partition_by=["run_id"]) if output is None else _write(rows, output)


def run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """evaluate_run's rows for every run, computed once for the tables as they are and reused by reports."""
    inputs = ("trajectories", "generations", "seq_logprobs", "text_labels", "eval_runs")
    return reuse(spark, tables_dir, inputs, ("metrics",), lambda: _evaluate(spark, tables_dir))


def _write(rows: DataFrame, output: str) -> DataFrame:
    rows.write.mode("errorifexists").partitionBy("run_id").parquet(output)
    return rows.sparkSession.read.parquet(output).select("run_id", "metric", "value")


# -- reports ------------------------------------------------------------------------


def report_path(runs: DataFrame) -> F.Column:
    """Where a run's report goes: outputs/baseline_<tag>/ for baselines, else beside the checkpoint."""
    tag = F.coalesce(F.col("model_override"), F.regexp_replace(F.col("model_name"), "/", "_"))
    folder = F.when(F.col("eval_mode") == "baseline", F.concat(F.lit("outputs/baseline_"), tag, F.lit("/"))).otherwise(
        F.regexp_extract(F.col("checkpoint"), r"^(.*/)[^/]*$", 1))
    return F.concat(F.coalesce(folder, F.lit("")), F.lit("eval_results.json"))


# Metric fields of each report section; the counts among them are written as whole numbers.
SECTIONS = {
    "rm_full_trajectory_accuracy": ["accuracy", "mean_score_delta", "num_eval"],
    "rm_first_turn_accuracy": ["accuracy", "mean_score_delta", "num_eval"],
    "best_of_n": ["n", "mean_spread"],
    "diversity": ["distinct_1", "distinct_2", "self_bleu", "num_prompts", "samples_per_prompt"],
    "mauve": ["mauve", "num_generations", "num_references"],
    "training_overlap": ["ngram_size", "overlap_rate", "generated_ngrams", "training_docs_used", "training_unique_ngrams"],
    "formality": ["mean_informal_prob", "num_texts"],
}
COUNTS = {"n", "num_eval", "num_prompts", "samples_per_prompt", "num_generations", "num_references", "ngram_size",
          "generated_ngrams", "training_docs_used", "training_unique_ngrams", "num_texts"}


def write_report(spark: SparkSession, tables_dir: str, num_samples: int = 10, output: str | None = None,
                 reward_model=inf.standin_reward, embedder=inf.standin_embedder) -> DataFrame:
    """Save one nested JSON report per run: settings, every metric that applies, and samples.

    A report is the file ``<output>/<run_id>/<path>``, where ``path`` is the
    conventional place of a run's results. Sibling checkpoints share that path,
    so the run's own folder keeps them apart. Returns ``run_id, path, file, body``.

    ``reward_model`` scores both the generated reply and the human opening of a
    sample, so that their difference compares like with like.
    """
    runs = read_table(spark, tables_dir, "eval_runs")
    values = evaluate_run(spark, tables_dir, reward_model=reward_model).unionByName(
        _report_only_metrics(spark, tables_dir, runs.filter("extra_metrics"), embedder))
    wide = values.groupBy("run_id").agg(F.map_from_entries(F.collect_list(F.struct("metric", "value"))).alias("m"))

    def section(name: str, *more) -> F.Column:
        fields = [F.col("m")[f"{name}.{field}"].cast("bigint" if field in COUNTS else "double").alias(field)
                  for field in SECTIONS[name]]
        held = F.coalesce(*[F.col("m")[f"{name}.{field}"] for field in SECTIONS[name]]).isNotNull()
        return F.when(held, F.struct(*fields, *more)).alias(name)

    gens = unique_generations(spark, tables_dir).select("gen_id", "run_id")
    names = read_table(spark, tables_dir, "text_labels").filter("score is not null").join(gens, "gen_id").groupBy("run_id").agg(
        F.array_join(F.array_sort(F.collect_set("classifier")), ", ").alias("classifier"))
    parts = [wide, names, _reply_samples(spark, tables_dir, num_samples, reward_model), _best_of_n_samples(spark, tables_dir, num_samples)]
    rows = reduce(lambda left, right: left.join(right, "run_id", "left"), parts, runs)
    scored = F.col("reward_model").isNotNull()
    samples = F.transform(F.coalesce("samples", F.array()), lambda s: F.when(scored, s).otherwise(s.withField(
        "rm_score_generated", F.lit(None)).withField("rm_score_chosen", F.lit(None)).withField("rm_score_delta", F.lit(None))))
    extra = F.struct(section("diversity"), section("mauve"), section("training_overlap"), section("formality", F.col("classifier")))
    report = F.struct(
        "eval_mode", "model_name", "model_override", "profile", "checkpoint",
        F.col("m")["implicit_reward_accuracy"].alias("implicit_reward_accuracy"),
        section("rm_first_turn_accuracy"), section("rm_full_trajectory_accuracy"), samples.alias("samples"),
        section("best_of_n", F.coalesce("best_samples", F.array()).alias("samples")),
        F.when(F.col("extra_metrics"), extra).alias("extra_metrics"))
    written = materialize(rows.select("run_id", report_path(runs).alias("path"), report_source.report_text(report).alias("body")), "reports")
    files = report_source.write_report_files(written, output or new_table_path(spark, "report_files"))
    return written.join(spark.createDataFrame(files, "run_id string, file string"), "run_id").select("run_id", "path", "file", "body")


def _report_only_metrics(spark: SparkSession, tables_dir: str, runs: DataFrame, embedder) -> DataFrame:
    """MAUVE and the size of the training corpus, on each run's own data settings, as metric rows."""
    candidates = ev.candidates(spark, tables_dir).select("run_id", F.col("gen_id").alias("id"), "text")
    found = [spark.createDataFrame([], "run_id string, metric string, value double")]
    for load_args, run_list in runs_by_load(runs):
        if _load_or_none(spark, tables_dir, load_args) is None:
            continue
        these = candidates.filter(F.col("run_id").isin(run_list))
        human = ev.human_test_replies(spark, tables_dir, **load_args)
        found.append(_long(mauve.mauve(these, human, embedder), "mauve.", SECTIONS["mauve"]))
        size, used = 8, ev.corpus_gram_set(spark, tables_dir, 8, **load_args)[1]
        corpus = these.select("run_id", F.lit(size).alias("ngram_size"), F.lit(used).alias("training_docs_used")).distinct()
        found.append(_long(corpus, "training_overlap.", ["ngram_size", "training_docs_used"]))
    return reduce(DataFrame.unionByName, found)


def _first_of_runs(rows: DataFrame, key: str, most: int) -> DataFrame:
    """The rows with the ``most`` lowest keys of each run, with their ``place`` from 1."""
    # First within parts of a run, so that one run's rows are never sorted in one task.
    part = Window.partitionBy("run_id", F.pmod(F.xxhash64(key), F.lit(64))).orderBy(key)
    few = rows.withColumn("place", F.row_number().over(part)).filter(F.col("place") <= most)
    return few.withColumn("place", F.row_number().over(Window.partitionBy("run_id").orderBy(key))).filter(F.col("place") <= most)


def _listed(items: DataFrame, name: str, fields: list) -> DataFrame:
    """One array of structs per run, in order of ``place``."""
    ordered = F.array_sort(F.collect_list(F.struct("place", F.struct(*fields).alias("item"))))
    return items.groupBy("run_id").agg(F.transform(ordered, lambda x: x["item"]).alias(name))


def _reply_samples(spark: SparkSession, tables_dir: str, most: int, reward_model) -> DataFrame:
    """The first sample generations of each run beside the human opening, both scored."""
    first = _first_of_runs(unique_generations(spark, tables_dir).filter(F.col("kind") == "sample"), "gen_id", most)
    pairs = latest_pairs(spark, tables_dir).select("pair_id", "prompt", conv.chosen_start(F.col("prompt"), F.col("chosen")).alias("chosen_start"))
    shown = first.join(pairs, "pair_id", "left").select(
        "run_id", "place", F.coalesce("prompt", F.array()).alias("prompt"), F.coalesce("text", F.lit("")).alias("generated"),
        F.coalesce("chosen_start", F.lit("")).alias("chosen_start"))
    for reply, score in (("generated", "rm_score_generated"), ("chosen_start", "rm_score_chosen")):
        shown = shown.withColumn(score, reward_model(conv.render(conv.append_reply(F.col("prompt"), F.col(reply)))).cast("double"))
    delta = (F.col("rm_score_generated") - F.col("rm_score_chosen")).alias("rm_score_delta")
    return _listed(shown, "samples", ["prompt", "generated", "chosen_start", "rm_score_generated", "rm_score_chosen", delta])


def _best_of_n_samples(spark: SparkSession, tables_dir: str, most: int) -> DataFrame:
    """The first prompts of each run with their best and worst candidates."""
    first = _first_of_runs(ev.best_of_n(spark, tables_dir), "pair_id", most)
    shown = first.join(latest_pairs(spark, tables_dir).select("pair_id", "prompt"), "pair_id", "left")
    ends = [F.struct(F.col(f"{end}_text").alias("text"), F.col(f"{end}_score").alias("rm_score")).alias(end) for end in ("best", "worst")]
    return _listed(shown, "best_samples", [F.coalesce("prompt", F.array()).alias("prompt"), *ends, "all_scores", "score_spread"])


# -- cross-check SQL (DuckDB, tables registered as views by name) ---------------------

REPORT_OVERWRITES_SQL = """
with s as (
  select path, count(*) as writes, count(distinct run_id) as runs,
         arg_max(report_id, (written_at, report_id)) as surviving_report_id,
         arg_max(run_id, (written_at, report_id)) as surviving_run
  from eval_reports group by path having count(*) > 1
)
select s.path, s.writes, s.runs, s.surviving_report_id,
       coalesce((select list_sort(list(distinct r.run_id)) from eval_reports r
                 where r.path = s.path and r.report_id <> s.surviving_report_id and r.run_id is not null
                   and (s.surviving_run is null or r.run_id <> s.surviving_run)), []) as lost_run_ids
from s
"""
