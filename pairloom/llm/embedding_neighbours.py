"""Near-duplicate embeddings: a neighbour graph refined by NN-descent.

Each vector keeps two short lists of its most similar ones: those of its own
group and those of other groups. Copies of a vector can therefore fill one list
and still leave room for links that lead elsewhere. In every round the
neighbours of each vector, in both directions, are compared with each other: a
neighbour's neighbour is likely a neighbour. Fresh random projections bring
together vectors that no neighbour connects yet. Links at or above the threshold
join groups.

A round that joins nothing is checked on drawn vectors that are compared with
all rows. Only if they have no link to another group either is the graph
finished. All members of a group are then compared, block by block, which gives
every vector's number of links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairloom.operators.components import connected_components
from pairloom.session import materialize, read_table

THRESHOLD = 0.93
NEIGHBOURS = 8  # in each of a vector's two lists
PROPOSALS = 4  # new neighbours for each list that one comparison offers to a vector
CELL = 48  # vectors compared with each other at once, about
TABLES = 8  # random projections of each round
SIGNS = 62  # of each projection
AUDITED = 1000


def _matrix(vectors: pa.Array | pd.Series) -> np.ndarray:
    """Unit vectors in double precision from packed single-precision ones."""
    rows = np.stack([np.frombuffer(x, dtype=np.float32) for x in vectors]).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def pack_vectors(embeddings: DataFrame) -> DataFrame:
    """``id, space, vector`` of the rows that can link: ``vec_id, embedding, label`` without gaps.

    Only vectors of one ``space`` (label and length) are comparable.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            rows = []
            for vec_id, label, vector in zip(frame["vec_id"], frame["label"], frame["embedding"]):
                vector = np.array([np.nan if x is None else x for x in vector], dtype=np.float64)
                if len(vector) and np.isfinite(vector).all() and vector.any():
                    rows.append((vec_id, f"{label}/{len(vector)}", vector.astype(np.float32).tobytes()))
            yield pd.DataFrame(rows, columns=["id", "space", "vector"])

    usable = embeddings.filter("vec_id is not null and label is not null and embedding is not null")
    schema = T.StructType([T.StructField("id", embeddings.schema["vec_id"].dataType), T.StructField("space", T.StringType()),
                           T.StructField("vector", T.BinaryType())])
    return usable.select("vec_id", "label", "embedding").mapInPandas(pack, schema)


def _offers(cells: Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]) -> Iterator[pa.RecordBatch]:
    """``id, other, likeness, apart``: what the members of each cell (ids, groups, vectors) offer each other.

    Each gets the most similar of all members and the most similar of other groups.
    """
    found = []
    for ids, groups, vectors in cells:
        matrix = _matrix(vectors)
        alike = matrix @ matrix.T
        np.fill_diagonal(alike, -2)
        apart = groups[:, None] != groups[None, :]
        for likeness in (alike, np.where(apart, alike, -2)):
            best = np.argsort(-likeness, axis=1, kind="stable")[:, :PROPOSALS]
            one, other = np.repeat(np.arange(len(ids)), best.shape[1]), best.ravel()
            real = likeness[one, other] > -2
            one, other = one[real], other[real]
            found.append((ids[one], ids[other], alike[one, other], apart[one, other]))
            if apart.sum() == len(ids) * (len(ids) - 1):  # no two share a group, so both lists are the same
                break
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)],
                                         ["id", "other", "likeness", "apart"])


def _offer_schema(vectors: DataFrame) -> T.StructType:
    kind = vectors.schema["id"].dataType
    return T.StructType([T.StructField("id", kind), T.StructField("other", kind), T.StructField("likeness", T.DoubleType()),
                         T.StructField("apart", T.BooleanType())])


def meet_by_projection(vectors: DataFrame, turn: int) -> DataFrame:
    """Offers between vectors (``id, space, vector, group, members``) that lie on the same sides of random planes.

    Sorted by these signs, similar vectors are close to each other, and each run
    of about CELL is compared. A large group would fill its runs alone, so each
    projection thins groups more than the one before: the first takes all
    members, the last about one of each group.
    """

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for width, rows in frame.groupby(frame["vector"].map(len)):
                matrix = _matrix(rows["vector"])
                for table in range(TABLES):
                    random = np.random.default_rng([turn, table, width])
                    planes, factor = random.standard_normal((matrix.shape[1], SIGNS)), random.integers(1 << 62) * 2 + 1
                    draw = rows["draw"].to_numpy().astype(np.uint64) * np.uint64(factor)
                    taken = draw / 2.0**64 <= rows["members"].to_numpy(dtype=float) ** (-table / (TABLES - 1))
                    code = (matrix[taken] @ planes > 0) @ (1 << np.arange(SIGNS)[::-1])
                    yield rows[taken].assign(place=rows["space"][taken] + f"/{table}", code=code)[names]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column(0).to_numpy(zero_copy_only=False)
            ids, groups = (batch.column(i).to_numpy(zero_copy_only=False) for i in (3, 4))
            vectors = batch.column(5).to_pylist()
            edges = [0, *(np.flatnonzero(places[1:] != places[:-1]) + 1), len(places)]
            runs = [np.linspace(a, b, -(-(b - a) // CELL) + 1).astype(int) for a, b in zip(edges, edges[1:]) if b > a]
            yield from _offers((ids[a:b], groups[a:b], vectors[a:b]) for run in runs for a, b in zip(run, run[1:]) if b - a > 1)

    names = ["place", "code", "draw", "id", "group", "vector"]
    kind = vectors.schema["id"].dataType
    projected = vectors.withColumn("draw", F.xxhash64("id", F.lit(turn))).mapInPandas(project, T.StructType(
        [T.StructField("place", T.StringType()), T.StructField("code", T.LongType()), T.StructField("draw", T.LongType()),
         T.StructField("id", kind), T.StructField("group", kind), T.StructField("vector", T.BinaryType())]))
    order = ["place", "code", "draw"]  # the draw parts equal vectors, so that many copies are no single range
    return projected.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare, _offer_schema(vectors))


def meet_by_neighbour(graph: DataFrame, vectors: DataFrame) -> DataFrame:
    """Offers between the neighbours of each vector, in both directions, in parts of about CELL."""
    near = graph.select(F.col("id").alias("cell"), F.col("other").alias("id")).union(
        graph.select(F.col("other"), F.col("id"))).distinct()
    parts = near.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / CELL).alias("parts"))
    cells = near.join(parts, "cell").join(vectors.select("id", "group", "vector"), "id").groupBy(
        "cell", F.pmod(F.xxhash64("id", "cell"), F.col("parts"))).agg(
        F.collect_list(F.struct("id", "group", "vector")).alias("members")).filter(F.size("members") > 1)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            ids, groups, packed = lists.flatten().flatten()
            ids, groups = (x.to_numpy(zero_copy_only=False) for x in (ids, groups))
            edges = np.concatenate([[0], np.cumsum(lists.value_lengths())])
            yield from _offers((ids[a:b], groups[a:b], packed[a:b].to_pylist()) for a, b in zip(edges, edges[1:]))

    return cells.select("members").mapInArrow(compare, _offer_schema(vectors))


def refine_graph(graph: DataFrame | None, vectors: DataFrame, turn: int) -> DataFrame:
    """One round: ``id, other, likeness, apart``, the NEIGHBOURS most similar of each vector's own group and of others."""
    offers = meet_by_projection(vectors, turn)
    if graph is not None:
        for end in ("id", "other"):
            graph = graph.join(vectors.select(F.col("id").alias(end), F.col("group").alias(f"group_{end}")), end)
        known = graph.select("id", "other", "likeness", (F.col("group_id") != F.col("group_other")).alias("apart"))
        offers = offers.union(known).union(meet_by_neighbour(graph, vectors))
    # Ties are drawn by hash, so that no vector is in all lists.
    order = Window.partitionBy("id", "apart").orderBy(F.desc("likeness"), F.xxhash64("id", "other"))
    return materialize(offers.groupBy("id", "other", "apart").agg(F.max("likeness").alias("likeness")).withColumn(
        "place", F.row_number().over(order)).filter(F.col("place") <= NEIGHBOURS).select(
        "id", "other", "likeness", "apart"), "graph")


def missed_links(vectors: DataFrame, threshold: float, turn: int) -> DataFrame:
    """Links ``a, b`` to other groups that AUDITED drawn vectors have, found by comparing them with all rows.

    Every group is as likely to be drawn from as any other, whatever its size.
    """
    share = F.pmod(F.xxhash64("id", F.lit(turn), F.lit("audit")), F.lit(1 << 40))
    drawn = vectors.orderBy(share.cast("double") * F.col("members")).limit(AUDITED).toPandas()
    spaces = {space: (rows["id"].to_numpy(), rows["group"].to_numpy(), _matrix(rows["vector"]))
              for space, rows in drawn.groupby("space")}

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for space, rows in frame.groupby("space"):
                if space in spaces:
                    ids, groups, matrix = spaces[space]
                    linked = matrix @ _matrix(rows["vector"]).T >= threshold
                    one, other = np.nonzero(linked & (groups[:, None] != rows["group"].to_numpy()[None, :]))
                    yield pd.DataFrame({"a": ids[one], "b": rows["id"].to_numpy()[other]})

    kind = vectors.schema["id"].dataType
    return materialize(vectors.select("id", "space", "group", "vector").mapInPandas(compare, T.StructType(
        [T.StructField("a", kind), T.StructField("b", kind)])), "missed")


def group_vectors(vectors: DataFrame, threshold: float) -> DataFrame:
    """Add ``group``, the smallest id that links reach, and its number of ``members`` to ``id, space, vector``.

    Every round but the last joins groups, so the rounds come to an end.
    """
    grouped = vectors.withColumn("group", F.col("id")).withColumn("members", F.lit(1).cast("long"))
    graph, turn = None, 0
    while True:
        graph = refine_graph(graph, grouped, turn)
        links = graph.filter(F.col("apart") & (F.col("likeness") >= threshold)).select(
            F.col("id").alias("a"), F.col("other").alias("b"))
        if links.isEmpty():
            links = missed_links(grouped, threshold, turn)
            if links.isEmpty():
                return grouped
        # Earlier links may have left the lists; the groups remember them.
        groups = connected_components(links.union(grouped.filter("id != group").select("id", "group")))
        sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
        grouped = materialize(vectors.join(groups.join(sizes, "component"), "id", "left").select(
            *vectors.columns, F.coalesce("component", "id").alias("group"), F.coalesce("members", F.lit(1)).alias("members")),
            "grouped")
        turn += 1


def count_links(members: DataFrame, threshold: float) -> DataFrame:
    """``id, n_links`` within each group (``id, group, vector``), comparing pairs of blocks of its members."""
    blocks = members.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / 64).alias("blocks"))
    tiles = members.join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks"))).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).withColumn(
        "low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        matrix, block = _matrix(tile["vector"]), tile["block"].to_numpy()
        linked = matrix @ matrix.T >= threshold
        np.fill_diagonal(linked, False)
        if tile["low"].iloc[0] != tile["high"].iloc[0]:  # links within a block belong to the block's own tile
            linked &= block[:, None] != block[None, :]
        return pd.DataFrame({"id": tile["id"], "n_links": linked.sum(axis=1)})

    schema = T.StructType([members.schema["id"], T.StructField("n_links", T.LongType())])
    tiles = tiles.select("group", "low", "high", "block", "id", "vector").repartition("group", "low", "high")
    # Dealt anew: left as the join has dealt them, all tiles of a large group would stay in one task.
    return tiles.groupBy("group", "low", "high").applyInPandas(
        compare, schema).groupBy("id").agg(F.sum("n_links").alias("n_links"))


def near_vectors(embeddings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``embeddings``.

    Vectors of one label link if their cosine is at least ``threshold``.
    ``component_id`` is the smallest id that links reach. Rows without a label,
    and vectors that are null, empty, zero or not finite, link with nothing;
    equal vectors link like others. Rows that repeat an id are one vector.
    """
    vectors = materialize(pack_vectors(embeddings).dropDuplicates(["id"]), "vectors")
    groups = group_vectors(vectors, threshold).filter("members > 1")
    links = materialize(count_links(groups.select("id", "group", "vector"), threshold), "links")
    found = materialize(groups.select("id", F.col("group").alias("component")).join(links, "id").withColumnRenamed(
        "id", "vec_id"), "links")
    return embeddings.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("vec_id"), F.lit(True)).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))
