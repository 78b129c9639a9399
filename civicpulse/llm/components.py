"""Connected components of a link table, without gathering links in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``links`` (``a`` and ``b``, whole numbers, never null).

    ``component`` is one of the component's own nodes, the same for all of them.

    Each pass points every node at the first of its neighbours and itself, in a
    random order that changes with the pass, and then replaces nodes by what
    they point at. Linked nodes merge and links inside a merged node vanish, so
    the table shrinks by a constant factor in each pass, for long chains as for
    stars. Intermediate tables lie in the shared folder. No links give an empty
    table.
    """
    links = staged(links.where("a <> b").distinct(), "links")
    passes: list[DataFrame] = []
    while not links.isEmpty():
        order = lambda node: F.xxhash64(F.col(node), F.lit(len(passes)))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = staged(
            both.groupBy("a").agg(F.min_by("b", order("b")).alias("b"))
            .select(F.col("a").alias("node"), F.when(order("b") < order("a"), F.col("b")).otherwise(F.col("a")).alias("parent")),
            "parents")
        passes.append(parents)
        links = staged(
            links.join(parents.select(F.col("node").alias("a"), F.col("parent").alias("pa")), "a")
            .join(parents.select(F.col("node").alias("b"), F.col("parent").alias("pb")), "b")
            .where("pa <> pb").select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct(),
            "links")
    if not passes:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = passes[-1].withColumnRenamed("parent", "component")
    for parents in reversed(passes[:-1]):
        later = found.select(F.col("node").alias("parent"), "component")
        found = parents.join(later, "parent", "left").select("node", F.coalesce("component", "parent").alias("component"))
    return found
