"""Preparing preference pairs: decode, validate, filter, split and merge re-crawls.

The loader keeps pairs whose chosen side beat the rejected one by more than a
threshold, then holds out a seeded, exactly sized test split. The split order
is the md5 of ``"<seed>:<pair_id>"``, so it does not depend on partitioning or
file order, and the boundary is found from bounded bucket counts rather than a
global sort.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from pairloom.functions.jsonconv import validate_conversations
from pairloom.session import decode_batches, materialize
from pairloom.sources.shards import NoRowsError, raw_rows, source_of

PAIR_COLUMNS = ["pair_id", "source", "thread_id", "prompt", "chosen", "rejected", "score_delta", "crawled_at"]
STAGED_SEED = 42  # the usual seed, whose order keys are stored with the decoded rows


class AllFilteredError(ValueError):
    """Every loaded row was invalid or at or below the score-delta threshold."""


def decode_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with the three conversations decoded, ``source`` added, and ``bad_column``/``reason``."""
    rows = raw_rows(raw).withColumn("source", source_of(F.col("shard")))
    return validate_conversations(rows)


def parse_pairs(raw: DataFrame) -> DataFrame:
    """Valid rows with decoded conversations; repeats and NaN scores stay."""
    return decode_rows(raw).filter(F.col("reason").isNull()).select(*PAIR_COLUMNS)


def quarantine_bad_rows(raw: DataFrame) -> DataFrame:
    """Invalid rows with the first failing column and the reason."""
    return (
        decode_rows(raw)
        .filter(F.col("reason").isNotNull())
        .select("pair_id", "shard", "crawled_at", "bad_column", "reason")
    )


def passes_threshold(score: Column, threshold: float) -> Column:
    """``score > threshold`` with NaN and null failing (Spark orders NaN above every number)."""
    return F.coalesce((score > F.lit(float(threshold))) & ~F.isnan(score), F.lit(False))


def filter_score_delta(pairs: DataFrame, threshold: float = 0.0) -> DataFrame:
    return pairs.filter(passes_threshold(F.col("score_delta"), threshold))


def filter_stats(raw: DataFrame, threshold: float = 0.0) -> DataFrame:
    """One row: loaded, invalid, kept and dropped counts for one load."""
    decoded = decode_rows(raw)
    valid = F.col("reason").isNull()
    kept = valid & passes_threshold(F.col("score_delta"), threshold)
    return decoded.agg(
        F.count(F.lit(1)).alias("loaded"),
        F.count_if(~valid).alias("invalid"),
        F.count_if(kept).alias("kept"),
    ).select(
        "loaded",
        "invalid",
        "kept",
        (F.col("loaded") - F.col("invalid") - F.col("kept")).alias("dropped"),
        F.lit(float(threshold)).alias("threshold"),
    )


def order_key(seed: int, pair_id: Column) -> Column:
    """Lower-case hex md5 of ``"<seed>:<pair_id>"``; the shuffled order of the split."""
    return F.md5(F.concat(F.lit(f"{seed}:"), pair_id.cast("string")))


# ---------------------------------------------------------------------------
# Exact split boundary from bucket counts
# ---------------------------------------------------------------------------

_HEX_STEP = 3  # 16^3 = 4096 buckets per refinement step
_COLLECT_LIMIT = 200_000  # distinct keys of one bucket small enough to rank on the driver


@dataclass(frozen=True)
class SplitBoundary:
    """Rows below ``key`` are test, rows above are train, and ``take`` copies of ``key`` are test."""

    total: int
    test_rows: int
    key: tuple[str, int] | None = None
    take: int = 0
    key_rows: int = 0
    everything: bool = field(default=False)


def _micros(col: str = "crawled_at") -> Column:
    return F.unix_micros(F.col(col))


def find_split_boundary(keys: DataFrame, test_split: float) -> SplitBoundary:
    """Locate the (order_key, crawled_at) boundary of the lowest ceil(n * test_split) rows.

    ``keys`` needs columns ``order_key`` and ``crawled_at``. Each pass counts
    rows per hex prefix of the order key (at most 4096 groups), descends into
    the bucket that holds the boundary rank, and ranks distinct keys on the
    driver only once a bucket is small. Rows that share a key are copies of
    one crawl, so only their count matters.
    """
    keys = keys.select("order_key", _micros().alias("ts"))
    prefix = ""
    rank = None  # 1-based rank of the boundary row within the current bucket
    total = None
    length = _HEX_STEP
    while True:
        bucket = F.substring("order_key", 1, length)
        scoped = keys.filter(F.col("order_key").startswith(prefix)) if prefix else keys
        counts = sorted(scoped.groupBy(bucket.alias("b")).count().collect(), key=lambda r: r["b"])
        if total is None:
            total = sum(r["count"] for r in counts)
            k = math.ceil(total * float(test_split))
            if k <= 0:
                return SplitBoundary(total, 0)
            if k >= total:
                return SplitBoundary(total, total, everything=True)
            rank = k
        seen = 0
        chosen = None
        for r in counts:
            if seen + r["count"] >= rank:
                chosen = r
                break
            seen += r["count"]
        rank -= seen
        prefix = chosen["b"]
        if chosen["count"] <= _COLLECT_LIMIT or length >= 32:
            break
        length = min(32, length + _HEX_STEP)
    groups = (
        keys.filter(F.col("order_key").startswith(prefix))
        .groupBy("order_key", "ts")
        .count()
        .collect()
    )
    groups.sort(key=lambda r: (r["order_key"], r["ts"]))
    seen = 0
    for r in groups:
        if seen + r["count"] >= rank:
            return SplitBoundary(
                total,
                math.ceil(total * float(test_split)),
                key=(r["order_key"], r["ts"]),
                take=rank - seen,
                key_rows=r["count"],
            )
        seen += r["count"]
    raise RuntimeError("split boundary not found; the input changed while it was read")


def assign_split(kept: DataFrame, boundary: SplitBoundary) -> DataFrame:
    """Add ``split`` ('test' or 'train') to rows carrying ``order_key`` and ``crawled_at``."""
    if boundary.everything:
        return kept.withColumn("split", F.lit("test"))
    if boundary.key is None:
        return kept.withColumn("split", F.lit("train"))
    key, ts = boundary.key
    ok, us = F.col("order_key"), _micros()
    reached = (ok <= F.lit(key)) & ((ok < F.lit(key)) | (us <= F.lit(ts)))
    at = (ok == F.lit(key)) & (us == F.lit(ts))
    # One branch for each split: a reader of one split drops the other branch, and the test branch's
    # range of order keys lets it skip the row groups beyond.
    train = kept.filter(~F.coalesce(reached, F.lit(False))).withColumn("split", F.lit("train"))
    if boundary.take >= boundary.key_rows:
        return kept.filter(reached).withColumn("split", F.lit("test")).unionByName(train)
    test = kept.filter(reached & ~at).withColumn("split", F.lit("test"))
    # Copies of the boundary crawl straddle the boundary: label exactly `take` of them test.
    copies = Window.partitionBy("order_key", "crawled_at").orderBy("pair_id")
    on = (
        kept.filter(at)
        .withColumn("__i", F.row_number().over(copies))
        .withColumn("split", F.when(F.col("__i") <= boundary.take, "test").otherwise("train"))
        .drop("__i")
    )
    return test.unionByName(train).unionByName(on)


def split_pairs(kept: DataFrame, test_split: float = 0.05, seed: int = 42) -> DataFrame:
    """Add ``order_key`` and an exact ``split`` to kept rows."""
    keyed = kept.withColumn("order_key", order_key(seed, F.col("pair_id")))
    return assign_split(keyed, find_split_boundary(keyed, test_split))


# ---------------------------------------------------------------------------
# The loader
# ---------------------------------------------------------------------------


@dataclass
class StagedRows:
    """Decoded raw rows as one load sees them: those of a source, kept above a threshold, in the order of a seed.

    Loads with other settings read the same ``staged`` table.
    """

    staged: DataFrame
    source: str | None = None
    seed: int = STAGED_SEED
    threshold: float = 0.0

    @property
    def considered(self) -> DataFrame:
        return self.staged.filter(F.col("shard").startswith(self.source)) if self.source else self.staged

    @cached_property
    def _counts(self) -> Row:
        valid = F.col("status") == "valid"
        return self.considered.agg(
            F.count(F.lit(1)).alias("loaded"), F.count_if(~valid).alias("invalid"),
            F.count_if(valid & passes_threshold(F.col("score_delta"), self.threshold)).alias("kept")).first()

    @property
    def loaded(self) -> int:
        return self._counts["loaded"]

    @property
    def invalid(self) -> int:
        return self._counts["invalid"]

    @property
    def kept(self) -> int:
        return self._counts["kept"]

    @property
    def dropped(self) -> int:
        return self.loaded - self.invalid - self.kept

    @property
    def quarantine(self) -> DataFrame:
        return self.considered.filter(F.col("status") == "invalid").select(
            "pair_id", "shard", "crawled_at", "bad_column", "reason"
        )

    @property
    def valid(self) -> DataFrame:
        """Valid rows, kept or not, without the split."""
        return self.considered.filter(F.col("status") == "valid").select(*PAIR_COLUMNS)

    @property
    def kept_rows(self) -> DataFrame:
        key = F.col("order_key") if self.seed == STAGED_SEED else order_key(self.seed, F.col("pair_id"))
        rows = filter_score_delta(self.considered.filter(F.col("status") == "valid"), self.threshold)
        return rows.select(*PAIR_COLUMNS, key.alias("order_key"))

    def stats(self) -> DataFrame:
        """One row: loaded, invalid, kept and dropped counts and the threshold."""
        return self.staged.sparkSession.createDataFrame(
            [(self.loaded, self.invalid, self.kept, self.dropped, float(self.threshold))],
            "loaded bigint, invalid bigint, kept bigint, dropped bigint, threshold double",
        )


@dataclass
class LoadResult(StagedRows):
    """A load: the staged rows plus its pairs with their split, and the n-gram sets written of its training texts."""

    pairs: DataFrame = None
    gram_sets: dict[tuple, tuple[DataFrame, int]] = field(default_factory=dict)


def with_prompt(decoded: DataFrame) -> DataFrame:
    """Put the prompt's turns before those of each branch, for shards whose branches leave them out."""
    return decoded.withColumns({side: F.concat("prompt", side) for side in ("chosen", "rejected")})


def decoded_rows(raw: DataFrame, source: str | None = None, layout: str = "full") -> DataFrame:
    """The raw rows decoded and validated, with their ``status``, ``valid`` or ``invalid``, ready to be written by it.

    ``layout`` tells whether the two sides repeat the prompt (``full``) or hold the turns after it only (``branch``).
    """
    if layout not in ("full", "branch"):
        raise ValueError(f"layout is 'full' or 'branch', not {layout!r}")
    rows = raw_rows(raw)
    if source:
        rows = rows.filter(F.col("shard").startswith(source))
    decoded = validate_conversations(rows.withColumn("source", source_of(F.col("shard"))))
    if layout == "branch":
        decoded = with_prompt(decoded)
    rows = decoded.select(
        "pair_id", "shard", *PAIR_COLUMNS[1:], "bad_column", "reason",
        order_key(STAGED_SEED, F.col("pair_id")).alias("order_key"),
        F.when(F.col("reason").isNotNull(), "invalid").otherwise("valid").alias("status"),
    )
    # The partitioned write sorts each task's rows by status anyway; adding the order key to that
    # one sort gives every Parquet row group a narrow key range, so filters on the usual seed's
    # order keys skip most row groups.
    return rows.sortWithinPartitions("status", "order_key")


def stage_rows(raw: DataFrame, source: str | None = None, layout: str = "full") -> DataFrame:
    """Decode and validate the raw rows once and write them partitioned by ``status``."""
    rows = decoded_rows(raw, source, layout)
    with decode_batches(rows.sparkSession):
        return materialize(rows, "staged_pairs", partition_by=["status"])


def split_staged(rows: StagedRows, test_split: float = 0.05) -> LoadResult:
    """Split the kept rows, without writing them again.

    No considered row and no kept row are separate errors.
    """
    if rows.loaded == 0:
        raise NoRowsError(f"no raw rows loaded for source prefix {rows.source!r}")
    if rows.kept == 0:
        raise AllFilteredError(
            f"all {rows.loaded} rows were invalid or had score_delta <= {rows.threshold} "
            f"(source {rows.source!r})"
        )
    kept = rows.kept_rows
    pairs = assign_split(kept, find_split_boundary(kept, test_split)).select(*PAIR_COLUMNS, "split", "order_key")
    return LoadResult(rows.staged, rows.source, rows.seed, rows.threshold, pairs)


def load_pairs(
    raw: DataFrame,
    source: str | None = None,
    test_split: float = 0.05,
    seed: int = STAGED_SEED,
    threshold: float = 0.0,
    layout: str = "full",
) -> LoadResult:
    """Scan, decode, validate, filter and split raw shard rows; write the results once.

    Decoding is one pass that writes a staging table partitioned by row
    status. The counts come from that table, the split boundary from its kept
    rows' keys only, and the pairs table is then written partitioned by split.
    """
    load = split_staged(StagedRows(stage_rows(raw, source, layout), source, seed, threshold), test_split)
    load.pairs = materialize(load.pairs, "pairs", partition_by=["split"])
    return load


def first_rows(pairs: DataFrame, n: int | None, split: str | None = "test") -> DataFrame:
    """The first ``n`` rows (all for None) of a split in (order_key, crawled_at) order, with a 1-based ``rank``."""
    return rank_all(pairs.filter(F.col("split") == split) if split else pairs, n)


def rank_all(rows: DataFrame, n: int | None = None) -> DataFrame:
    """1-based rank in (order_key, crawled_at, pair_id) order of all rows, or of the first ``n``.

    Rows are ranked within each three-digit prefix of their order key, after the
    rows of all lower prefixes. The ranks depend on the keys alone, not on how
    the rows happen to be partitioned; prefixes beyond ``n`` are never sorted.
    """
    keyed = rows.withColumn("__prefix", F.substring("order_key", 1, _HEX_STEP))
    offsets, before = [], 0
    for prefix, count in sorted(keyed.groupBy("__prefix").count().collect()):  # at most 4,096 rows: keys are hexadecimal
        if n is None or before < int(n):
            offsets.append((prefix, before))
        before += count
    offsets = rows.sparkSession.createDataFrame(offsets, "__prefix string, __before long")
    own = Window.partitionBy("__prefix").orderBy("order_key", "crawled_at", "pair_id")
    ranked = keyed.join(F.broadcast(offsets), "__prefix").withColumn(
        "rank", (F.col("__before") + F.row_number().over(own)).cast("int")).drop("__prefix", "__before")
    return ranked if n is None else ranked.filter(F.col("rank") <= int(n))


@dataclass
class MergedPairs:
    """A pairs table keyed by pair_id with the log of distinct crawl times it was built from."""

    pairs: DataFrame
    crawls: DataFrame

    def table(self) -> DataFrame:
        versions = self.crawls.groupBy("pair_id").agg(F.count(F.lit(1)).alias("versions"))
        return self.pairs.join(versions, "pair_id").select(*PAIR_COLUMNS, "versions")


def upsert_latest_pairs(valid: DataFrame, target: MergedPairs | None = None) -> MergedPairs:
    """Merge valid rows into a table keyed by pair_id, where the newest crawl wins.

    Per pair the row with the greatest ``crawled_at`` stands; identical repeats
    collapse. The crawl log keeps distinct (pair_id, crawled_at) so that
    ``versions`` stays exact when the same rows are merged again or chunks
    arrive in any order: the merge is idempotent and order-independent.
    Both aggregations combine map-side, so a pair with many rows is not
    gathered whole into one task before reduction.
    """
    incoming = valid.select(*PAIR_COLUMNS)
    crawls = incoming.select("pair_id", "crawled_at")
    if target is not None:
        incoming = incoming.unionByName(target.pairs.select(*PAIR_COLUMNS))
        crawls = crawls.unionByName(target.crawls.select("pair_id", "crawled_at"))
    rest = [c for c in PAIR_COLUMNS if c != "pair_id"]
    latest = incoming.groupBy("pair_id").agg(F.max_by(F.struct(*rest), F.col("crawled_at")).alias("r"))
    pairs = latest.select("pair_id", *[F.col("r")[c].alias(c) for c in rest])
    return MergedPairs(pairs, crawls.distinct())


def append_crawls(valid: DataFrame, target: str) -> DataFrame:
    """Add the crawls that the table at ``target`` lacks and return the newest crawl of each of its pairs.

    The table is created if it does not exist and only ever grows, so a merge
    writes no more than the new rows. Merging rows again, or chunks in another
    order, gives the same result.
    """
    spark, keys = valid.sparkSession, ["pair_id", "crawled_at"]
    crawls = valid.select(*PAIR_COLUMNS).dropDuplicates(keys)
    try:
        crawls = crawls.join(spark.read.schema(crawls.schema).parquet(target).select(*keys), keys, "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    crawls.select(*PAIR_COLUMNS).write.mode("append").parquet(target)
    return upsert_latest_pairs(spark.read.schema(crawls.select(*PAIR_COLUMNS).schema).parquet(target)).table()


def pair_versions(raw: DataFrame) -> DataFrame:
    """Pairs crawled at more than one time, with their first and newest crawl and score."""
    rows = raw_rows(raw)
    # Rows with equal (pair_id, crawled_at) are copies, so any of their scores stands for the crawl.
    per_crawl = rows.groupBy("pair_id", "crawled_at").agg(
        F.count(F.lit(1)).alias("c"), F.first("score_delta").alias("score_delta")
    )
    agg = per_crawl.groupBy("pair_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("c").alias("copies"),
        F.min("crawled_at").alias("first_crawled_at"),
        F.max("crawled_at").alias("last_crawled_at"),
        F.min_by("score_delta", "crawled_at").alias("first_delta"),
        F.max_by("score_delta", "crawled_at").alias("last_delta"),
    )
    return agg.filter(F.col("versions") > 1)


def score_threshold_sweep(valid: DataFrame, thresholds=(-1, 0, 1, 2, 5, 10, 20, 50), test_split: float = 0.05):
    """Rows each candidate threshold would keep, in one pass over the scores."""
    ts = [float(t) for t in thresholds]
    agg = valid.agg(
        F.count(F.lit(1)).alias("valid"),
        *[F.count_if(passes_threshold(F.col("score_delta"), t)).alias(f"k{i}") for i, t in enumerate(ts)],
    )
    stacked = agg.select(
        "valid",
        F.explode(
            F.array(*[F.struct(F.lit(t).alias("threshold"), F.col(f"k{i}").alias("kept")) for i, t in enumerate(ts)])
        ).alias("s"),
    )
    return stacked.select(
        F.col("s.threshold").alias("threshold"),
        F.col("s.kept").alias("kept"),
        F.coalesce(F.try_divide(F.col("s.kept"), F.col("valid")), F.lit(0.0)).cast("double").alias("kept_share"),
        F.ceil(F.col("s.kept").cast("double") * F.lit(float(test_split))).cast("bigint").alias("test_rows"),
    )
