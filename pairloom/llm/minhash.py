"""Near-duplicate texts: an inverted index over MinHash signature coordinates.

A coordinate of a text's signature holds, for two hash functions, the smallest
hashes of its word shingles. Two texts agree in a coordinate with a probability
equal to the square of the Jaccard similarity of their shingle sets. So similar
texts agree in many, while texts that only share some common words hardly ever
do, and posting lists stay short. Texts are posted under their (coordinate, value) pairs;
texts that meet in enough posting lists and agree in at least ``matches``
coordinates are compared on their full shingle sets.

Three things keep this from growing with the square of a group. Texts with equal
sets are represented by one of them. Each text is posted only under its rarest
pairs: if two texts agree in ``matches`` of H coordinates, then under any common
order of the pairs they share at least c of their first H - matches + c, so the
common pairs at the end are skipped. And texts that are known to be connected
are not compared again: members are first compared with one hub, and only lists
and groups that this leaves in several parts are compared in full, in tiles of
bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairloom.llm.words import SLICE_BYTES, SPACES, hash_words, mix, row_slices, shingles
from pairloom.operators.components import connected_components, merge_components
from pairloom.session import materialize, read_table

COORDINATES = 32
MATCHES = 7  # at similarity 0.8, fewer coordinates agree for one pair in five million
COLLISIONS = 4  # of a text's posted pairs, so many must be shared
HUB_ROUNDS = 2
BLOCK = 64  # members of a group that are compared with as many others at once
NEAR_BLOCKS = 4  # so many neighbouring blocks meet first, and so many times as many in each further round
LIST_BLOCK = 1024  # the same for members of a posting list, whose signatures are compared
TILE_ROWS = 20_000  # members of several short lists that are handed to a task together
_COLUMNS = 4096
_BITMAP_WORDS = 1 << 17  # one megabyte


def _multipliers(count: int) -> np.ndarray:
    return np.random.default_rng(20240229).integers(0, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def sketch_texts(documents: DataFrame, size: int, coordinates: int = COORDINATES) -> DataFrame:
    """``doc_id, n_shingles, set_key, signature`` of every text's set of ``size``-word shingles.

    ``set_key`` is equal for equal sets. It and the signature are null for texts
    without words.
    """
    factors = _multipliers(2 * coordinates).reshape(coordinates, 2)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch.column(1), SLICE_BYTES):
                part = batch.slice(rows.start, rows.stop - rows.start)
                runs = shingles(hash_words(part.column(1), SPACES), size)
                filled = runs.counts() > 0
                signature = np.zeros((len(filled), coordinates), dtype=np.uint32)
                starts = runs.offsets[:-1][filled]
                if len(starts):
                    for i, both in enumerate(factors):
                        one, other = (np.minimum.reduceat(runs.hashes * factor >> np.uint64(32), starts) for factor in both)
                        signature[filled, i] = mix(one << np.uint64(32) | other) >> np.uint64(32)
                counts, keys = [], []
                for start, end in zip(runs.offsets[:-1], runs.offsets[1:]):
                    members = np.unique(runs.hashes[start:end])
                    counts.append(len(members))
                    sums = (members.sum(dtype=np.uint64), ((members >> np.uint64(7)) * members).sum(dtype=np.uint64))
                    keys.append(np.array(sums).tobytes() if len(members) else None)
                edges = np.concatenate([[0], np.cumsum(filled * coordinates)]).astype(np.int32)
                signatures = pa.ListArray.from_arrays(
                    pa.array(edges), pa.array(signature[filled].ravel().view(np.int32)), mask=pa.array(~filled))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), signatures],
                    names=["doc_id", "n_shingles", "set_key", "signature"])

    schema = T.StructType([T.StructField("doc_id", documents.schema["doc_id"].dataType),
                           T.StructField("n_shingles", T.LongType()), T.StructField("set_key", T.BinaryType()),
                           T.StructField("signature", T.ArrayType(T.IntegerType()))])
    return documents.select("doc_id", "text").mapInArrow(sketch, schema)


def _only(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id, text`` of the documents whose ids are in ``ids``.

    A bitmap of fixed size over hashed ids drops most other rows where they are
    read, so that few texts are moved for the join that follows.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(_BITMAP_WORDS * 64))
    words = ids.select(slot.alias("slot")).selectExpr(
        "shiftright(slot, 6) as word", "shiftleft(1L, cast(slot & 63 as int)) as bit")
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    bitmap = np.zeros(_BITMAP_WORDS, dtype=np.int64)
    bitmap[found["word"]] = found["bits"]

    @F.pandas_udf(T.BooleanType())
    def wanted(slots: pd.Series) -> pd.Series:
        slots = slots.to_numpy()
        return pd.Series((bitmap[slots >> 6] >> (slots & 63) & 1).astype(bool))

    return documents.select("doc_id", "text").filter(wanted(slot)).join(ids, "doc_id", "left_semi")


def post_rare_pairs(sketches: DataFrame, matches: int = MATCHES, collisions: int = COLLISIONS) -> DataFrame:
    """``pair, doc_id, rare``: the posting lists of the texts that can have a similar one.

    Of each text's (coordinate, value) pairs the rarest H - matches + collisions
    are posted. Pairs that no other text has need no list; texts with fewer than
    ``collisions`` shared ones have no similar text. The rarest H - matches + 1 are
    marked ``rare``: similar texts meet in at least one of these.
    """
    pairs = sketches.select("doc_id", F.posexplode("signature").alias("coordinate", "value")).select(
        "doc_id", F.expr("shiftleft(cast(coordinate as bigint), 32) | (value & 4294967295)").alias("pair"))
    shared = materialize(pairs.groupBy("pair").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1"), "pairs")
    posted = F.expr(f"size(ranked) - {matches - collisions}")  # of H - matches + c, the unshared pairs come first
    ranked = pairs.join(shared, "pair").groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("texts", "pair"))).alias("ranked"))
    return ranked.select("doc_id", F.slice("ranked", F.lit(1), F.greatest(posted, F.lit(0))).alias("ranked")).filter(
        F.size("ranked") >= collisions).select("doc_id", F.size("ranked").alias("posted"), F.posexplode("ranked.pair").alias(
            "place", "pair")).select("doc_id", "pair", (F.col("place") <= F.col("posted") - collisions).alias("rare"))


def _agreeing(pairs: DataFrame, signatures: DataFrame, matches: int, percent: int) -> DataFrame:
    """Of the candidate pairs ``a, b``, those whose signatures agree in enough coordinates."""
    for end in ("a", "b"):
        pairs = pairs.join(signatures.select(F.col("doc_id").alias(end), F.col("signature").alias(f"signature_{end}"),
                                             F.col("n_shingles").alias(f"n_{end}")), end)
    agree = F.size(F.filter(F.zip_with("signature_a", "signature_b", lambda x, y: x == y), lambda same: same))
    near_sizes = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent  # others cannot be similar enough
    return pairs.filter(near_sizes & (agree >= matches)).select("a", "b")


def _deal_tiles(rows: DataFrame, start: int = 0, end: int = 1 << 30) -> DataFrame:
    """Copy each row into the tiles (``low, high``) that compare its block with other blocks of its group.

    ``blocks`` is the number of blocks of the row's group. Blocks meet if their
    numbers differ by at least ``start`` and less than ``end``.
    """
    first = F.greatest(F.lit(0).cast("long"), F.col("block") - (end - 1))
    last = F.least(F.col("blocks") - 1, F.col("block") + (end - 1))
    return rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks"))).withColumn(
        "other", F.explode(F.sequence(first, last))).filter(F.abs(F.col("block") - F.col("other")) >= start).withColumn(
        "low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))


def _connecting_links(ids: np.ndarray, components: np.ndarray, similar: np.ndarray) -> pd.DataFrame:
    """Links ``a, b`` that connect the components which similar pairs in a square table connect, as few as can be."""
    parts, member, part = np.unique(components, return_index=True, return_inverse=True)
    linked = np.eye(len(parts), dtype=bool)
    a, b = np.nonzero(similar)
    linked[part[a], part[b]] = True
    root = np.full(len(parts), -1)
    for start in range(len(parts)):
        ahead = [start] if root[start] < 0 else []
        while ahead:
            reached = np.flatnonzero(linked[ahead.pop()] & (root < 0))
            root[reached] = start
            ahead.extend(reached)
    joined = np.flatnonzero(root != np.arange(len(parts)))
    return pd.DataFrame({"a": ids[member[root[joined]]], "b": ids[member[joined]]})


def _agreeing_in_lists(members: DataFrame, signatures: DataFrame, matches: int, percent: int) -> DataFrame:
    """Links ``a, b`` between the components that posting lists still hold, comparing all signatures of a list.

    Long lists are dealt into tiles, and short ones are handed over together.
    """
    members = members.filter("rare")
    lists = members.groupBy("pair").agg(F.min("component").alias("first"), F.max("component").alias("last"), F.ceil(
        F.count(F.lit(1)) / LIST_BLOCK).alias("blocks")).filter("first != last").select("pair", "blocks")
    left = materialize(members.join(lists, "pair"), "left")
    bucket = F.pmod(F.xxhash64("pair"), F.lit(-(-left.count() // TILE_ROWS) or 1))
    tiles = _deal_tiles(left.join(signatures.select("doc_id", "signature"), "doc_id")).select(
        bucket.alias("bucket"), "low", "high", "pair", "doc_id", "component", "n_shingles", "signature")

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        ids, components, sizes = (tile[name].to_numpy() for name in ("doc_id", "component", "n_shingles"))
        signature, found = np.stack(tile["signature"]), []
        for rows in tile.groupby("pair").indices.values():
            size = sizes[rows]
            agree = np.zeros((len(rows), len(rows)), dtype=np.int16)
            for values in signature[rows].T:
                agree += values[:, None] == values
            near = 100 * np.minimum(size[:, None], size) >= percent * np.maximum(size[:, None], size)
            found.append(_connecting_links(ids[rows], components[rows], near & (agree >= matches)))
        return pd.concat(found).drop_duplicates()

    kind = signatures.schema["doc_id"].dataType
    return tiles.repartition("bucket", "low", "high").groupBy("bucket", "low", "high").applyInPandas(
        compare, T.StructType([T.StructField("a", kind), T.StructField("b", kind)]))


def _meet(postings: DataFrame, signatures: DataFrame, matches: int, percent: int) -> DataFrame:
    """``id, component``: texts connected by agreeing signatures.

    Every list first compares its members with a hub, which connects large
    groups with one comparison a member. The next round takes a hub from the
    first component of each list and compares only the members outside of it.
    Members of a list that are still apart then meet each other.
    """
    components = None
    for turn in range(HUB_ROUNDS):
        members = _with_component(postings, components)
        drawn = F.struct("component", F.xxhash64("doc_id", F.lit(turn)).alias("draw"), "doc_id")
        lists = materialize(members.groupBy("pair").agg(F.min(drawn).alias("hub"), F.max("component").alias("last")).filter(
            "hub.component != last").select("pair", "hub"), "lists")
        candidates = members.join(lists, "pair").filter("component != hub.component").select(
            F.least("doc_id", "hub.doc_id").alias("a"), F.greatest("doc_id", "hub.doc_id").alias("b")).distinct()
        found = materialize(_agreeing(candidates, signatures, matches, percent), "agreeing")
        components = connected_components(found) if components is None else merge_components(components, found)
    found = _agreeing_in_lists(_with_component(postings, components), signatures, matches, percent)
    return merge_components(components, materialize(found, "agreeing"))


def _with_component(members: DataFrame, components: DataFrame | None) -> DataFrame:
    """Add each text's ``component``, its own id if it has no link."""
    if components is None:
        return members.withColumn("component", F.col("doc_id"))
    return materialize(members.join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")), "members")


def _similar_to_hub(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a, b`` between each group's smallest id and the members whose whole sets are similar to its set."""
    hubs = texts.filter("doc_id = group").select("group", F.col("text").alias("hub_text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch.column(2), SLICE_BYTES):
                part = batch.slice(rows.start, rows.stop - rows.start)
                one, other = (shingles(hash_words(part.column(i), SPACES), size).sets() for i in (2, 3))
                common = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(one, other)])
                union = np.array([len(x) + len(y) for x, y in zip(one, other)]) - common
                yield part.select(["a", "b"]).filter(pa.array(100 * common >= percent * union))

    pairs = texts.filter("doc_id != group").join(hubs, "group").select(
        F.col("group").alias("a"), F.col("doc_id").alias("b"), "text", "hub_text")
    return pairs.mapInArrow(compare, T.StructType([pairs.schema["a"], pairs.schema["b"]]))


def _similar_in_tiles(texts: DataFrame, size: int, percent: int, start: int = 0, end: int = 1 << 30) -> DataFrame:
    """Links ``a, b`` that connect the components within each group, comparing members on their whole sets.

    A group is dealt into blocks of about BLOCK members, and each pair of blocks
    is compared by itself, so a task never holds a whole group. Only blocks
    whose numbers differ by ``start`` to ``end - 1`` are compared.
    """
    blocks = texts.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    tiles = _deal_tiles(texts.join(blocks, "group"), start, end)

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        if tile["component"].nunique() == 1:
            return tile.iloc[:0][["doc_id", "component"]].set_axis(["a", "b"], axis=1)
        sets = shingles(hash_words(pa.array(tile["text"]), SPACES), size).sets()
        counts = np.array([len(x) for x in sets])
        owner = np.repeat(np.arange(len(sets)), counts)
        _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner, column = owner[uses[column] > 1], column[uses[column] > 1]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common = np.zeros((len(sets), len(sets)), dtype=np.float32)
        for start in range(0, len(uses), _COLUMNS):
            first, last = np.searchsorted(column, [start, start + _COLUMNS])
            if last > first:
                present = np.zeros((len(sets), _COLUMNS), dtype=np.float32)
                present[owner[first:last], column[first:last] - start] = 1
                common += present @ present.T
        similar = 100 * common >= percent * (counts[:, None] + counts[None, :] - common)
        return _connecting_links(tile["doc_id"].to_numpy(), tile["component"].to_numpy(), similar)

    kind = texts.schema["doc_id"].dataType
    tiles = tiles.select("group", "low", "high", "doc_id", "component", "text").repartition("group", "low", "high")  # not by group alone
    return tiles.groupBy("group", "low", "high").applyInPandas(
        compare, T.StructType([T.StructField("a", kind), T.StructField("b", kind)]))


def _meet_in_groups(texts: DataFrame, components: DataFrame, size: int, percent: int) -> DataFrame:
    """``components`` after all members of each group that are still apart have met on their whole sets.

    Neighbouring blocks of a group meet first, more distant ones in later rounds.
    What one round connects needs no further link, so the number of links grows
    with the size of a group and not with its square.
    """
    start, end = 0, NEAR_BLOCKS
    while True:
        texts = _with_component(texts, components)
        split = materialize(texts.groupBy("group").agg(
            F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("texts")).filter(
            (F.col("low") != F.col("high")) & (F.col("texts") > start * BLOCK)).select("group"), "split")
        if split.isEmpty():
            return components
        texts = texts.join(split, "group", "left_semi")
        links = materialize(_similar_in_tiles(texts, size, percent, start, end), "links")
        components, texts = merge_components(components, links), texts.drop("component")
        start, end = end, end * NEAR_BLOCKS


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80, coordinates: int = COORDINATES,
                    matches: int = MATCHES) -> DataFrame:
    """Groups of texts linked by a shingle-set similarity of ``percent`` or more.

    Returns ``doc_id, n_shingles, component_id, kept`` for every row of
    ``documents`` (columns ``doc_id`` and ``text``; others are ignored).
    ``component_id`` is the smallest id that links reach, ``kept`` marks the text
    that has it. Words are runs of anything but ASCII white space, A-Z
    lower-cased; a text with fewer than ``size`` words has one shingle of all of
    them. Null, empty and blank texts have no shingles and link with nothing.
    Rows that repeat an id are one document. A row without an id links with
    nothing and is kept.
    """
    sketches = materialize(sketch_texts(documents, size, coordinates), "sketches")
    classes = materialize(
        sketches.filter("set_key is not null and doc_id is not null").groupBy("set_key").agg(
            F.min("doc_id").alias("doc_id")), "classes")
    signatures = sketches.join(classes.select("doc_id"), "doc_id", "left_semi").filter("set_key is not null")
    postings = materialize(post_rare_pairs(signatures, matches), "postings")
    signatures = materialize(signatures.join(postings.select("doc_id").distinct(), "doc_id", "left_semi"), "signatures")
    postings = materialize(postings.join(signatures.select("doc_id", "n_shingles"), "doc_id"), "postings")

    groups = _meet(postings, signatures, matches, percent).select(F.col("id").alias("doc_id"), F.col("component").alias("group"))
    texts = materialize(_only(documents, groups.select("doc_id")).join(groups, "doc_id"), "texts")
    links = materialize(_similar_to_hub(texts, size, percent), "links")
    components = _meet_in_groups(texts, connected_components(links), size, percent)
    classes = materialize(_with_component(classes, components).select("set_key", "component"), "classes")
    return sketches.drop("signature").join(classes, "set_key", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table on two-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), size=2)
