"""MAUVE: how close each run's generated texts are to human texts, from clustered embeddings.

Each run is compared on its own: the embeddings of the human texts (P) and of
the run's generations (Q) are L2-normalised, projected onto the principal
components that explain ``variance`` of their spread, and quantised with k-means
into ``max(2, round(min(nP, nQ) / 10))`` buckets. A run's score therefore does
not depend on which other runs are scored with it. The texts are embedded once
for all runs, and the fits of several runs share the cluster. The buckets grow in
number with the texts, so many of them are fitted without gathering them in one place.

With bucket histograms p (human) and q (generated) and r = w*p + (1-w)*q for
weights w in (0, 1), the divergence curve is the points
(exp(-s*KL(q||r)), exp(-s*KL(p||r))) between (1, 0) and (0, 1), and MAUVE is the
area under it by trapezoids in weight order. Empty buckets add 0 to a divergence.
"""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, Normalizer, VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairloom.session import materialize

EMPTY_SCHEMA = "run_id string, mauve double, num_generations bigint, num_references bigint"
FITS_AT_ONCE = 8
FEW_BUCKETS = 256  # up to these, Spark's k-means is used: it sends the distances between all centres to the driver
_ROWS_PER_PARTITION = 100_000
_BLOCK_BITS = 14  # 16,384 vectors are compared with the centres at once
_SCALE = 1 << 30


def cluster_count(n_p: int, n_q: int) -> int:
    return max(2, round(min(n_p, n_q) / 10))


def quantize(embedded: DataFrame, k: int, variance: float = 0.9, seed: int = 25, max_iter: int = 20) -> DataFrame:
    """``human, cluster`` for each row of (human, embedding) after normalising and PCA."""
    vectors = embedded.select("human", array_to_vector(F.col("embedding")).alias("raw"))
    unit = Normalizer(inputCol="raw", outputCol="unit", p=2.0).transform(vectors)
    dims = len(embedded.select("embedding").first()["embedding"])
    pca = PCA(k=dims, inputCol="unit", outputCol="components").fit(unit)
    explained = np.cumsum(np.asarray(pca.explainedVariance.toArray()))
    keep = int(np.searchsorted(explained, variance * explained[-1] - 1e-12) + 1) if explained[-1] > 0 else dims
    slicer = VectorSlicer(inputCol="components", outputCol="features", indices=list(range(min(keep, dims))))
    projected = slicer.transform(pca.transform(unit)).select("human", "features")
    if k > FEW_BUCKETS:
        return cluster_into_many(projected, k, seed, max_iter)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(projected)
    return model.transform(projected).select("human", "cluster")


def cluster_into_many(projected: DataFrame, k: int, seed: int, max_iter: int, tol: float = 1e-4) -> DataFrame:
    """``human, cluster`` for each row of (human, features) by k-means, whose centres are a table and never on the driver.

    It starts from ``k`` different vectors drawn by their hash and ends when no
    centre moves further than ``tol``. Coordinates are rounded to multiples of
    2^-30: sums of whole numbers do not depend on the order of the rows.
    """
    point = F.transform(vector_to_array("features"), lambda x: F.round(x * _SCALE).cast("long"))
    block = F.shiftright(F.monotonically_increasing_id(), _BLOCK_BITS)
    points = materialize(projected.select("human", point.alias("point"), block.alias("block")), "mauve_points")
    dims = len(points.first()["point"])
    centres = materialize(_first_centres(points, k, seed), "mauve_centres")
    for _ in range(max_iter):
        means = _nearest(points, centres).groupBy("cluster").agg(
            F.array(*[F.sum(F.col("point")[i]) / F.count(F.lit(1)) for i in range(dims)]).alias("mean"))
        # A centre without vectors stays where it is.
        after = centres.select("cluster", "centre").join(means, "cluster", "left").withColumn("mean", F.coalesce("mean", "centre"))
        steps = F.zip_with("mean", "centre", lambda a, b: (a - b) * (a - b))
        far = F.aggregate(steps, F.lit(0.0), lambda total, x: total + x) > (tol * _SCALE) ** 2
        centres = materialize(after.select("cluster", F.col("mean").alias("centre"), far.alias("moved")), "mauve_centres")
        if centres.filter("moved").isEmpty():
            break
    return _nearest(points, centres).select("human", "cluster")


def _first_centres(points: DataFrame, k: int, seed: int) -> DataFrame:
    """``cluster, centre``: the ``k`` different vectors with the lowest hashes, or all if there are fewer."""
    different = points.select("point").distinct().withColumn("place", F.xxhash64(F.lit(seed), "point"))
    share = min(1.0, 2 * k / max(different.count(), 1))  # about twice as many as needed are sorted, not all
    low = different.filter(F.col("place") <= int((2 * share - 1) * (2**63 - 1))).orderBy("place", "point").limit(k)
    return low.select(F.monotonically_increasing_id().cast("int").alias("cluster"), F.col("point").cast("array<double>").alias("centre"))


def _nearest(points: DataFrame, centres: DataFrame) -> DataFrame:
    """``human, point, cluster``: every vector with its nearest centre, the lowest number of equally near ones."""
    def matrix(column: pa.ChunkedArray) -> np.ndarray:
        return np.asarray(pa.concat_arrays([part.flatten() for part in column.chunks]), dtype=float).reshape(len(column), -1)

    def assign(rows: pa.Table, centres: pa.Table) -> pa.Table:
        centres = centres.sort_by("cluster")
        vectors, ends = matrix(rows["point"]), matrix(centres["centre"])
        norms, step = (ends * ends).sum(axis=1), max(1, (1 << 21) // len(ends))
        found = [np.argmin(norms - 2 * (vectors[i : i + step] @ ends.T), axis=1) for i in range(0, len(vectors), step)]
        return rows.select(["human", "point"]).append_column("cluster", centres["cluster"].take(pa.array(np.concatenate(found))))

    everywhere = centres.select("cluster", "centre").crossJoin(points.select(F.col("block").alias("at")).distinct())
    return points.groupBy("block").cogroup(everywhere.groupBy("at")).applyInArrow(
        assign, "human boolean, point array<bigint>, cluster int")


def bucket_counts(clusters: DataFrame) -> DataFrame:
    """Human and generated texts per bucket of each run, from (run_id, human, cluster) rows."""
    return clusters.groupBy("run_id", "cluster").agg(
        F.count_if("human").alias("references"), F.count_if(~F.col("human")).alias("generations"))


def mauve_from_counts(counts: DataFrame, scaling: float = 5.0, n_weights: int = 25) -> DataFrame:
    """MAUVE per run from (run_id, cluster, references, generations) rows."""
    totals = counts.groupBy("run_id").agg(
        F.sum("generations").alias("num_generations"), F.sum("references").alias("num_references"))
    weights = np.linspace(1e-6, 1 - 1e-6, n_weights).tolist()
    grid = counts.join(totals, "run_id").select(
        "run_id", (F.col("references") / F.col("num_references")).alias("p"),
        (F.col("generations") / F.col("num_generations")).alias("q"),
        F.explode(F.array(*[F.lit(w) for w in weights])).alias("w"))
    r = F.col("w") * F.col("p") + (F.lit(1.0) - F.col("w")) * F.col("q")

    def divergence(a):
        return F.sum(F.when(a > 0, a * F.log(a / r)).otherwise(F.lit(0.0)))

    curve = grid.groupBy("run_id", "w").agg(
        F.exp(-scaling * divergence(F.col("q"))).alias("x"), F.exp(-scaling * divergence(F.col("p"))).alias("y"))
    ends = totals.select(
        "run_id", F.explode(F.array(F.struct(F.lit(-1.0).alias("w"), F.lit(1.0).alias("x"), F.lit(0.0).alias("y")),
                                    F.struct(F.lit(2.0).alias("w"), F.lit(0.0).alias("x"), F.lit(1.0).alias("y")))).alias("e")
    ).select("run_id", "e.w", "e.x", "e.y")
    # A run's curve has n_weights + 2 points, so each window partition is small.
    order = Window.partitionBy("run_id").orderBy("w")
    steps = curve.unionByName(ends).select(
        "run_id", "x", "y", F.lag("x").over(order).alias("px"), F.lag("y").over(order).alias("py")
    ).filter(F.col("px").isNotNull())
    area = steps.groupBy("run_id").agg(
        F.abs(F.sum((F.col("x") - F.col("px")) * (F.col("y") + F.col("py")) / 2.0)).alias("mauve"))
    return area.join(totals, "run_id").select("run_id", "mauve", "num_generations", "num_references")


def mauve(generated: DataFrame, human: DataFrame, embedder, variance: float = 0.9, scaling: float = 5.0,
          n_weights: int = 25, seed: int = 25) -> DataFrame:
    """MAUVE per run: ``generated`` is (run_id, id, text), ``human`` is (id, text). No row if either side is empty."""
    texts = generated.select("run_id", F.lit(False).alias("human"), "id", "text").unionByName(
        human.select(F.lit(None).cast("string").alias("run_id"), F.lit(True).alias("human"), "id", "text"))
    embedded = materialize(texts.select("run_id", "human", "id", embedder(F.col("text")).alias("embedding")),
                           "mauve_embeddings", partition_by=["run_id"])
    sizes = embedded.groupBy("run_id", "human").count().collect()  # one row for each run
    n_p = sum(r["count"] for r in sizes if r["human"])
    runs = [(r["run_id"], r["count"]) for r in sizes if not r["human"] and r["run_id"] is not None]
    if not n_p or not runs:
        return generated.sparkSession.createDataFrame([], EMPTY_SCHEMA)

    def count_buckets(run: tuple[str, int]) -> DataFrame:
        run_id, n_q = run
        own = embedded.filter(F.col("human") | (F.col("run_id") == run_id))
        # The fit draws rows by their place, so places must depend on this run's rows alone.
        placed = own.repartition(-(-(n_p + n_q) // _ROWS_PER_PARTITION), "id").sortWithinPartitions("human", "id")
        clusters = quantize(placed, cluster_count(n_p, n_q), variance, seed)
        return materialize(bucket_counts(clusters.withColumn("run_id", F.lit(run_id))), "mauve_buckets")

    with ThreadPool(min(FITS_AT_ONCE, len(runs))) as pool:
        counts = pool.map(inheritable_thread_target(embedded.sparkSession)(count_buckets), runs)
    return mauve_from_counts(reduce(DataFrame.unionByName, counts), scaling, n_weights)
