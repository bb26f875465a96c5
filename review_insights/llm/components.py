"""Connected components of a graph given as a table of edges.

Each round every node points to the smallest node among itself and its neighbours, and the edges
are rewritten between the nodes pointed to. Stars, the usual shape here, shrink to a point in one
or two rounds; after the first round nodes are ordered by a hash that changes each round, so long
chains shrink by a constant share per round too. A node with very many edges only ever appears as
an aggregation key with map-side combining or as a join key, never as one task's list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_insights.llm.storage import Workspace


def components(work: Workspace, edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (columns ``a`` and ``b``, any integers).

    Two nodes have the same root exactly if a path of edges joins them. Loops and repeated edges
    do no harm; an empty table gives an empty table.
    """
    edges = work.store(edges.where("a <> b").select("a", "b"))
    labels, step = None, 0
    while labels is None or not edges.isEmpty():
        ranked = lambda c: F.struct((F.col(c) if step == 0 else F.xxhash64(F.lit(step), c)).alias("rank"), F.col(c).alias("node"))
        ends = edges.union(edges.select("b", "a"))
        smallest = ends.groupBy("a").agg(F.min(ranked("b")).alias("neighbour"))
        parents = work.store(smallest.select("a", F.least("neighbour", ranked("a"))["node"].alias("parent")))
        at = lambda name: parents.select(F.col("a").alias(name), F.col("parent").alias(f"{name}_parent"))
        edges = work.store(
            edges.join(at("a"), "a").join(at("b"), "b").where("a_parent <> b_parent")
            .select(F.least("a_parent", "b_parent").alias("a"), F.greatest("a_parent", "b_parent").alias("b")).distinct()
        )
        if labels is None:
            labels = parents.select(F.col("a").alias("node"), F.col("parent").alias("root"))
        else:
            labels = labels.join(at("root"), "root", "left").select("node", F.coalesce("root_parent", "root").alias("root"))
        step += 1
    return work.store(labels)
