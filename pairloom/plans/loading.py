"""Jobs over a folder of tables: scanning, validating, filtering and splitting the raw pairs.

Every job takes ``(spark, tables_dir, ...)`` where ``tables_dir`` holds one
Parquet table per name (``trajectories.parquet`` and so on).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.operators import leakage, prepare
from pairloom.session import materialize, new_table_path, read_table, remove_tables, table_version
from pairloom.sources import shards

log = logging.getLogger(__name__)

_LOADS: dict[tuple, prepare.LoadResult | DataFrame] = {}  # results kept for reuse within the application


def raw_trajectories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trajectories")


def reuse(spark: SparkSession, tables_dir: str, tables: tuple[str, ...], what: tuple, make):
    """The result of ``make()``, kept for the application as long as the ``tables`` that it is from do not change."""
    key = spark.sparkContext.applicationId, tables_dir.rstrip("/"), table_version(spark, tables_dir, *tables), what
    if key not in _LOADS:
        _LOADS[key] = make()
    return _LOADS[key]


def loaded_pairs(
    spark: SparkSession,
    tables_dir: str,
    source: str | None = None,
    test_split: float = 0.05,
    seed: int = 42,
    threshold: float = 0.0,
) -> prepare.LoadResult:
    """The load for these settings, with its split boundary found once per application and reused.

    Jobs downstream of the loader read the decoded rows, which all settings
    share, instead of decoding the raw JSON again. A changed table is loaded anew.
    """
    return reuse(spark, tables_dir, ("trajectories",), (source or None, float(test_split), int(seed), float(threshold)),
                 lambda: prepare.split_staged(staged_rows(spark, tables_dir, source, seed, threshold), test_split))


def staged_rows(spark: SparkSession, tables_dir: str, source: str | None = None, seed: int = 42,
                threshold: float = 0.0) -> prepare.StagedRows:
    """The raw rows as these settings see them; they are decoded and written once per application for all settings."""
    staged = reuse(spark, tables_dir, ("trajectories",), ("staged",), lambda: prepare.stage_rows(raw_trajectories(spark, tables_dir)))
    return prepare.StagedRows(staged, source or None, int(seed), float(threshold))


def forget_loads() -> None:
    """Drop all results kept for reuse; the next job loads its tables anew."""
    _LOADS.clear()


def release_tables(spark: SparkSession) -> None:
    """Delete every table that the library wrote for this application and forget what was loaded from them.

    DataFrames returned earlier can no longer be read, so save what is still needed first.
    """
    forget_loads()
    remove_tables(spark)


def pairs(spark: SparkSession, tables_dir: str, **load_args) -> DataFrame:
    """The split pairs table with its defaults (or the given load settings)."""
    return loaded_pairs(spark, tables_dir, **load_args).pairs


# -- jobs ---------------------------------------------------------------------------


def load_pairs(spark: SparkSession, tables_dir: str, source: str | None = None, test_split: float = 0.05,
               seed: int = 42, threshold: float = 0.0) -> DataFrame:
    """The loader job itself: always decodes and splits afresh, writing staging and pairs tables.

    The numbers of rows loaded, invalid, kept and dropped are logged and
    written as the table ``load_counts`` beside the pairs.
    """
    return _reported(prepare.load_pairs(raw_trajectories(spark, tables_dir), source, test_split, seed, threshold))


def load_shard_folder(spark: SparkSession, folder: str, source: str | None = None, test_split: float = 0.05,
                      seed: int = 42, threshold: float = 0.0, layout: str = "full") -> DataFrame:
    """The loader job over the shard files directly in ``folder``.

    With ``layout="branch"`` the files' chosen and rejected sides hold only the
    turns after the prompt; the pairs returned have the prompt in both.
    """
    raw = shards.read_shard_folder(spark, folder, source)
    return _reported(prepare.load_pairs(raw, source, test_split, seed, threshold, layout))


def _reported(result: prepare.LoadResult) -> DataFrame:
    log.info("loaded %d rows: %d invalid, %d kept, %d dropped", result.loaded, result.invalid, result.kept, result.dropped)
    materialize(result.stats(), "load_counts")
    return result.pairs


def scan_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shards.scan_shards(raw_trajectories(spark, tables_dir))


def scan_source(spark: SparkSession, tables_dir: str, source: str | None = "reddit") -> DataFrame:
    return shards.scan_source(raw_trajectories(spark, tables_dir), source)


def shard_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shards.shard_counts(shards.raw_rows(raw_trajectories(spark, tables_dir)))


def parse_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid decoded rows, read from the staged load (decoded once per application)."""
    return staged_rows(spark, tables_dir).valid


def quarantine_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged_rows(spark, tables_dir).quarantine


def filter_score_delta(spark: SparkSession, tables_dir: str, threshold: float = 0.0) -> DataFrame:
    staged = staged_rows(spark, tables_dir, threshold=threshold)
    return staged.kept_rows.select("pair_id", "crawled_at", "score_delta")


def filter_stats(spark: SparkSession, tables_dir: str, source: str | None = None, threshold: float = 0.0) -> DataFrame:
    return staged_rows(spark, tables_dir, source=source, threshold=threshold).stats()


def split_pairs(spark: SparkSession, tables_dir: str, test_split: float = 0.05, seed: int = 42) -> DataFrame:
    result = loaded_pairs(spark, tables_dir, test_split=test_split, seed=seed)
    return result.pairs.select("pair_id", "crawled_at", "order_key", "split")


def split_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs(spark, tables_dir).groupBy("split").agg(F.count(F.lit(1)).alias("rows"))


def score_threshold_sweep(spark: SparkSession, tables_dir: str,
                          thresholds=(-1, 0, 1, 2, 5, 10, 20, 50)) -> DataFrame:
    valid = staged_rows(spark, tables_dir).valid.select("score_delta")
    return prepare.score_threshold_sweep(valid, thresholds)


def upsert_latest_pairs(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge the valid rows into a pairs table keyed by pair_id: the one kept at ``target``, or else a new one."""
    valid = staged_rows(spark, tables_dir).valid
    if target is not None:
        return prepare.append_crawls(valid, target)
    merged = prepare.upsert_latest_pairs(valid)
    written = prepare.MergedPairs(materialize(merged.pairs, "latest_pairs"), materialize(merged.crawls, "crawl_log"))
    return written.table()


def latest_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged newest-valid-crawl table, as later evaluation jobs read it."""
    return reuse(spark, tables_dir, ("trajectories",), ("latest",), lambda: upsert_latest_pairs(spark, tables_dir))


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid raw rows counted per shard, failing column and reason, to find a broken crawl batch."""
    bad = staged_rows(spark, tables_dir).quarantine
    return bad.groupBy("shard", "bad_column", "reason").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("pair_id").alias("pairs")
    )


def thread_split_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Threads with kept rows in both splits: their pairs share a first prompt turn across train and test."""
    per = pairs(spark, tables_dir).groupBy("thread_id").agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
    )
    return per.filter((F.col("train_rows") > 0) & (F.col("test_rows") > 0))


def leak_free_splits(spark: SparkSession, tables_dir: str, test_split: float = 0.05, seed: int = 42,
                     output: str | None = None) -> DataFrame:
    """A split that shares no pair, thread or prompt between train and test, written with one folder per split.

    The table at ``output`` also holds the conversations; the result names each row's group and split.
    """
    kept = staged_rows(spark, tables_dir, seed=seed).kept_rows
    grouped = kept.join(leakage.related_groups(kept), "pair_id")
    rows = leakage.split_groups(grouped, test_split, seed).select(*prepare.PAIR_COLUMNS, "group_id", "split")
    path = output or new_table_path(spark, "leak_free_splits")
    rows.write.mode("errorifexists").partitionBy("split").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select("pair_id", "thread_id", "crawled_at", "group_id", "split")


def unique_generations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The generations table with one row per gen_id, written once per application and reused.

    Rows sharing a gen_id are identical copies. Every generation metric reads
    this table, so inference output is deduplicated and persisted once
    before the metrics read it.
    """
    return reuse(spark, tables_dir, ("generations",), ("unique",), lambda: materialize(
        read_table(spark, tables_dir, "generations").dropDuplicates(["gen_id"]), "unique_generations"))


def pair_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.pair_versions(raw_trajectories(spark, tables_dir))


def head_rows(spark: SparkSession, tables_dir: str, split: str = "test", n: int | None = 500) -> DataFrame:
    ranked = prepare.first_rows(pairs(spark, tables_dir), n, split)
    return ranked.select("rank", "pair_id", "order_key", "crawled_at")


# -- cross-check SQL (DuckDB, tables registered as views by name) ---------------------

# Decoded and validated raw rows: reason is null on valid rows; conversations are lists of structs.
_CONV_REASON = """case when {c} is null or not json_valid({c}) then 'not_json'
         when json_type({c}) <> 'ARRAY' then 'not_array'
         when not coalesce(list_bool_and(list_transform(json_extract({c}, '$[*]'), lambda e:
              coalesce(json_type(e) = 'OBJECT' and json_type(e, '$.role') = 'VARCHAR'
                       and json_type(e, '$.content') = 'VARCHAR', false))), true) then 'bad_turn' end"""
_CONV_VALUE = ("list_transform(json_extract({c}, '$[*]'), lambda e: "
               "{{'role': json_extract_string(e, '$.role'), 'content': json_extract_string(e, '$.content')}})")

DECODED_ROWS_SQL = f"""
with r as (
  select pair_id, shard, split_part(shard, '_shard_', 1) as source, thread_id, prompt, chosen, rejected,
         score_delta, timezone('UTC', crawled_at) as crawled_at,
         {_CONV_REASON.format(c='prompt')} as r_prompt,
         {_CONV_REASON.format(c='chosen')} as r_chosen,
         {_CONV_REASON.format(c='rejected')} as r_rejected
  from trajectories
)
select *,
  case when r_prompt is not null then 'prompt' when r_chosen is not null then 'chosen'
       when r_rejected is not null then 'rejected' when score_delta is null then 'score_delta' end as bad_column,
  coalesce(r_prompt, r_chosen, r_rejected, case when score_delta is null then 'null_score' end) as reason
from r
"""

VALID_PAIRS_SQL = f"""
select pair_id, shard, source, thread_id,
       {_CONV_VALUE.format(c='prompt')} as prompt, {_CONV_VALUE.format(c='chosen')} as chosen,
       {_CONV_VALUE.format(c='rejected')} as rejected, score_delta, crawled_at
from ({DECODED_ROWS_SQL}) d where reason is null
"""

# The default load: kept rows, md5 order key, ceil(n * 0.05) lowest keys as test.
LOADED_PAIRS_SQL = f"""
with kept as (
  select *, md5('42:' || pair_id::varchar) as order_key
  from ({VALID_PAIRS_SQL}) v where score_delta > 0 and not isnan(score_delta)
), ranked as (
  select *, row_number() over (order by order_key, crawled_at) as rn, count(*) over () as n from kept
)
select * exclude (rn, n), case when rn <= ceil(n * 0.05::double) then 'test' else 'train' end as split from ranked
"""

SCAN_SOURCE_SQL = """
select pair_id, shard, thread_id, prompt, chosen, rejected, score_delta, timezone('UTC', crawled_at) as crawled_at
from trajectories where starts_with(shard, 'reddit')
"""

SHARD_COUNTS_SQL = """
select shard, split_part(shard, '_shard_', 1) as source, count(*) as rows, count(distinct pair_id) as pairs,
       (select count(distinct shard) from trajectories) as shards_total
from trajectories group by shard
"""

QUARANTINE_BAD_ROWS_SQL = f"""
select pair_id, shard, crawled_at, bad_column, reason from ({DECODED_ROWS_SQL}) d where reason is not null
"""

FILTER_SCORE_DELTA_SQL = f"""
select pair_id, crawled_at, score_delta from ({VALID_PAIRS_SQL}) v where score_delta > 0 and not isnan(score_delta)
"""

FILTER_STATS_SQL = f"""
select count(*) as loaded, count(*) filter (where reason is not null) as invalid,
       count(*) filter (where reason is null and score_delta > 0 and not isnan(score_delta)) as kept,
       count(*) - count(*) filter (where reason is not null)
         - count(*) filter (where reason is null and score_delta > 0 and not isnan(score_delta)) as dropped,
       0.0::double as threshold
from ({DECODED_ROWS_SQL}) d
"""

SPLIT_PAIRS_SQL = f"select pair_id, crawled_at, order_key, split from ({LOADED_PAIRS_SQL}) p"

SPLIT_COUNTS_SQL = f"select split, count(*) as rows from ({LOADED_PAIRS_SQL}) p group by split"

PAIR_VERSIONS_SQL = """
select pair_id, count(distinct crawled_at) as versions, count(*) as copies,
       timezone('UTC', min(crawled_at)) as first_crawled_at, timezone('UTC', max(crawled_at)) as last_crawled_at,
       arg_min(score_delta, crawled_at) as first_delta, arg_max(score_delta, crawled_at) as last_delta
from trajectories group by pair_id having count(distinct crawled_at) > 1
"""

HEAD_ROWS_SQL = f"""
select row_number() over (order by order_key, crawled_at)::integer as rank, pair_id, order_key, crawled_at
from ({LOADED_PAIRS_SQL}) p where split = 'test' order by order_key, crawled_at limit 500
"""

SCORE_THRESHOLD_SWEEP_SQL = f"""
with v as ({VALID_PAIRS_SQL}), t as (select unnest([-1, 0, 1, 2, 5, 10, 20, 50])::double as threshold)
select t.threshold, count(v.pair_id) filter (where v.score_delta > t.threshold and not isnan(v.score_delta)) as kept,
       coalesce((count(v.pair_id) filter (where v.score_delta > t.threshold and not isnan(v.score_delta)))
                / nullif(count(v.pair_id), 0), 0.0) as kept_share,
       ceil((count(v.pair_id) filter (where v.score_delta > t.threshold and not isnan(v.score_delta))) * 0.05)::bigint
         as test_rows
from t left join v on true group by t.threshold
"""

UPSERT_LATEST_PAIRS_SQL = f"""
select pair_id, arg_max(source, crawled_at) as source, arg_max(thread_id, crawled_at) as thread_id,
       arg_max(prompt, crawled_at) as prompt, arg_max(chosen, crawled_at) as chosen,
       arg_max(rejected, crawled_at) as rejected, arg_max(score_delta, crawled_at) as score_delta,
       max(crawled_at) as crawled_at, count(distinct crawled_at) as versions
from ({VALID_PAIRS_SQL}) v group by pair_id
"""
