"""Connected components of a table of links, without bringing links or labels to one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """One row per linked id with the smallest id that links reach from it.

    ``links`` has columns ``a`` and ``b`` of one type; direction, repeats and
    self-links do not matter, and links with a null end are ignored. Returns
    ``id, component``; no rows for no links.

    Each id first takes the smallest id linked with it. Links whose ends then
    have the same label are settled; of a group around one id that is all of
    them. Only links between different labels go through further rounds.
    """
    links = materialize(links.select("a", "b").filter("a != b").distinct(), "links")
    labels = _smallest_linked(links)
    ends_a, ends_b = _labels_of_ends(labels)
    apart = materialize(links.join(ends_a, "a").join(ends_b, "b").filter("label_a != label_b").select(
        F.least("label_a", "label_b").alias("a"), F.greatest("label_a", "label_b").alias("b")).distinct(), "links")
    return labels if apart.isEmpty() else materialize(_follow(labels, _lower_labels(apart)), "labels")


def merge_components(components: DataFrame, links: DataFrame) -> DataFrame:
    """``components``, as ``connected_components`` returns them, after further links ``a, b``.

    The links that made ``components`` are not looked at again.
    """
    ends_a, ends_b = _labels_of_ends(components)
    merged = connected_components(links.join(ends_a, "a", "left").join(ends_b, "b", "left").select(
        F.coalesce("label_a", "a").alias("a"), F.coalesce("label_b", "b").alias("b")))
    added = merged.join(components.select("id"), "id", "left_anti").select("id", "component")
    return materialize(_follow(components, merged).union(added), "labels")


def _smallest_linked(links: DataFrame) -> DataFrame:
    """``id, component``: the smallest of each id and those linked with it."""
    ends = links.select(F.col("a").alias("id"), F.col("b").alias("other")).union(
        links.select(F.col("b"), F.col("a")))
    return materialize(
        ends.groupBy("id").agg(F.min("other").alias("other"))
        .select("id", F.least("id", "other").alias("component")), "labels")


def _labels_of_ends(labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (labels.select(F.col("id").alias("a"), F.col("component").alias("label_a")),
            labels.select(F.col("id").alias("b"), F.col("component").alias("label_b")))


def _follow(labels: DataFrame, further: DataFrame) -> DataFrame:
    """``labels`` with each component replaced by its own label in ``further``, if it has one there."""
    ahead = further.select(F.col("id").alias("component"), F.col("component").alias("next"))
    return labels.join(ahead, "component", "left").select("id", F.coalesce("next", "component").alias("component"))


def _lower_labels(links: DataFrame) -> DataFrame:
    """The components of distinct ``links``, found in rounds.

    Every round looks at the links whose ends still have different labels and
    lowers the labels of both ends and of the ids they were labelled with, then
    follows labels one step further. Chains therefore shorten geometrically.
    Labels are written out after each round, so that a lost executor costs one
    round at most.
    """
    labels = _smallest_linked(links)
    while True:
        ends_a, ends_b = _labels_of_ends(labels)
        apart = materialize(
            links.join(ends_a, "a").join(ends_b, "b").filter("label_a != label_b")
            .select(F.explode(F.array("a", "b", "label_a", "label_b")).alias("id"),
                    F.least("label_a", "label_b").alias("lower"))
            .groupBy("id").agg(F.min("lower").alias("lower")), "apart")
        if apart.isEmpty():
            return labels
        lowered = labels.join(apart, "id", "left").select("id", F.least("component", "lower").alias("component"))
        lowered = materialize(lowered, "labels")
        labels = materialize(_follow(lowered, lowered), "labels")
