"""Connected components of a graph that may be larger than any one machine's memory.

Alternating star steps: every node hands its larger neighbours, then all its neighbours,
to the smallest one, until each component is a star around its smallest node.  The number
of steps grows with the logarithm of the graph's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.sources.storage import cut_lineage


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link every ``v`` of a node ``u`` to the smallest node among u and its neighbours."""
    # The minima get a computed key, so that both sides of the join are exchanged and
    # adaptive execution can split a node with very many neighbours.
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select(
        F.expr("u ^ 0").alias("k"), F.least("u", "m").alias("m"))
    return edges.join(least, F.col("u") == F.col("k"))


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (a long, b long); a component is
    named by its smallest node.  Loops and repeated edges do no harm."""
    stars = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    stars, seen = cut_lineage(stars), None
    while True:
        both = stars.unionAll(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = cut_lineage(large.unionAll(stars.groupBy("u").agg(F.min("v").alias("v"))).distinct())
        small = _to_smallest(large)
        stars = cut_lineage(small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                            .unionAll(small.select("u", F.col("m").alias("v"))).where("u != v").distinct())
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
        stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
