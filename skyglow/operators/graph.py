"""Connected components of a graph kept in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyglow.session import stored


def components(edges: DataFrame, name: str = "components") -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``; nodes that are connected share a root.

    Each pass sends every node to the neighbour, or itself, that comes first
    in an order drawn anew for the pass, and goes on with the graph of the
    places they were sent to. That graph loses a constant share of its nodes
    each time, so passes grow with the logarithm of the longest path. Work
    tables are written to the shared folder; nothing is collected.
    """
    edges = stored(edges.where("a != b").distinct(), name)
    passes = []
    while not edges.isEmpty():
        turn = F.lit(len(passes))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = F.struct(F.xxhash64(turn, "b").alias("h"), F.col("b").alias("to"))
        own = F.struct(F.xxhash64(turn, "a").alias("h"), F.col("a").alias("to"))
        sent = stored(both.groupBy("a").agg(F.min(order).alias("best"))
                      .select(F.col("a").alias("node"), F.least("best", own)["to"].alias("root")), name)
        passes.append(sent)
        first = edges.join(sent.select(F.col("node").alias("a"), F.col("root").alias("ra")), "a")
        moved = first.join(sent.select(F.col("node").alias("b"), F.col("root").alias("rb")), "b")
        edges = stored(moved.select(F.col("ra").alias("a"), F.col("rb").alias("b")).where("a != b").distinct(), name)
    if not passes:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    out = passes[-1]
    for sent in reversed(passes[:-1]):
        later = out.select(F.col("node").alias("root"), F.col("root").alias("last"))
        out = sent.join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return out
