"""Raw preference shards: the declared raw schema, source prefixes and shard counts.

A crawl writes shards named ``<source>_shard_NNNNN.parquet``. Rows are read
either from a table that already carries the ``shard`` name of each row, or
from a folder of shard files, where the name comes from the file itself.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

RAW_SCHEMA = StructType(
    [
        StructField("pair_id", LongType()),
        StructField("shard", StringType()),
        StructField("thread_id", StringType()),
        StructField("prompt", StringType()),
        StructField("chosen", StringType()),
        StructField("rejected", StringType()),
        StructField("score_delta", DoubleType()),
        StructField("crawled_at", TimestampType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]


class NoShardsError(FileNotFoundError):
    """No shard file or row matched the request."""


class NoRowsError(ValueError):
    """Shards were found, but no row was loaded from them."""


def source_of(shard: Column) -> Column:
    """The shard name before '_shard_' (e.g. 'reddit2' for 'reddit2_shard_00900.parquet')."""
    return F.substring_index(shard, "_shard_", 1)


def raw_rows(raw: DataFrame) -> DataFrame:
    """The raw table cast to the declared raw schema (extra columns are dropped)."""
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])


def _prefix_filter(df: DataFrame, source: str | None) -> DataFrame:
    if not source:
        return df
    # StringStartsWith is pushed into the Parquet scan.
    return df.filter(F.col("shard").startswith(source))


def scan_shards(raw: DataFrame, check_empty: bool = True) -> DataFrame:
    """Every raw row, repeats kept, with the shard's ``source`` added."""
    rows = raw_rows(raw)
    if check_empty and rows.isEmpty():
        raise NoRowsError("the raw shard table has no rows")
    cols = [c for c in RAW_COLUMNS]
    cols.insert(2, "source")
    return rows.withColumn("source", source_of(F.col("shard"))).select(*cols)


def scan_source(raw: DataFrame, source: str | None, check_empty: bool = True) -> DataFrame:
    """Rows of shards whose file name starts with ``source`` (case-sensitive; None or '' keeps all)."""
    rows = _prefix_filter(raw_rows(raw), source)
    if check_empty and rows.isEmpty():
        raise NoShardsError(f"no shard rows match source prefix {source!r}")
    return rows


def _glob_escape(text: str) -> str:
    return "".join("\\" + ch if ch in "*?[]{}\\" else ch for ch in text)


def read_shard_folder(spark: SparkSession, folder: str, source: str | None = None) -> DataFrame:
    """Read the ``*.parquet`` shards directly inside ``folder`` into the raw schema.

    The source prefix is part of the path glob, so unmatched files are never
    listed for reading. Sub-folders are not read. ``shard`` is the file name;
    when the files lack ``pair_id`` it is derived from the file name and row
    position, which is stable for a given file.
    """
    folder = folder.rstrip("/")
    df = _read_glob(spark, [f"{folder}/*.parquet"], NoShardsError(f"no parquet shards in {folder}"))
    if source:
        df = _read_glob(
            spark, [f"{folder}/{_glob_escape(source)}*.parquet"],
            NoRowsError(f"no shard in {folder} starts with source {source!r}"),
        )
    return _with_names(df)


def read_shard_files(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """Read the named shards of ``folder`` like ``read_shard_folder`` does; Spark writes names in URL form."""
    paths = [f"{folder.rstrip('/')}/{_glob_escape(unquote(name))}" for name in names]
    return _with_names(_read_glob(spark, paths, NoShardsError(f"a shard of {folder} is gone")))


def shard_files(spark: SparkSession, folder: str) -> DataFrame:
    """``shard, size, modified`` of the ``*.parquet`` files directly inside ``folder``, without opening them."""
    files = spark.read.format("binaryFile").load(f"{folder.rstrip('/')}/*.parquet")
    return files.select(F.col("_metadata.file_name").alias("shard"), F.col("length").alias("size"),
                        F.col("modificationTime").alias("modified"))


def _with_names(df: DataFrame) -> DataFrame:
    file_name = F.col("_metadata.file_name")
    if "pair_id" not in df.columns:
        df = df.withColumn("pair_id", F.xxhash64(file_name, F.col("_metadata.row_index")))
    df = df.withColumn("shard", file_name)
    for f in RAW_SCHEMA.fields:
        if f.name not in df.columns:
            df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
    return raw_rows(df)


def _read_glob(spark: SparkSession, patterns: list[str], missing: Exception) -> DataFrame:
    try:
        return spark.read.parquet(*patterns)
    except Exception as err:
        # A glob that matches nothing raises PATH_NOT_FOUND; report it as the loader's own error.
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            raise missing from err
        raise


def shard_counts(raw: DataFrame) -> DataFrame:
    """Rows and distinct pair ids per shard, with the number of distinct shards on every row.

    Counted in two aggregation levels (per shard and pair, then per shard)
    rather than with a distinct aggregate, which would copy every row.
    """
    per_pair = raw.groupBy("shard", "pair_id").agg(F.count(F.lit(1)).alias("c"))
    per_shard = per_pair.groupBy("shard").agg(F.sum("c").alias("rows"), F.count(F.lit(1)).alias("pairs"))
    total = raw.select(F.count_distinct("shard").alias("n"))
    return per_shard.select(
        "shard",
        source_of(F.col("shard")).alias("source"),
        "rows",
        "pairs",
        total.scalar().alias("shards_total"),
    )
