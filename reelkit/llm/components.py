"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.llm.tables import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among the node and its neighbours."""
    ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = ends.groupBy("a").agg(F.min("b").alias("_m")) \
        .select("a", F.least("a", "_m").alias("_m"))
    return ends.filter("b > a").join(least, "a").select(F.col("b").alias("a"),
                                                        F.col("_m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("_m"))
    moved = down.join(least, "a").filter("b > _m").select(F.col("b").alias("a"),
                                                          F.col("_m").alias("b"))
    return moved.unionByName(least.select("a", F.col("_m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) but the roots themselves.

    The root is the smallest node that can be reached.  Large-star and small-star steps take
    turns until every node is linked to its root alone; each round is stored, so no round is
    computed twice.  Links of a node to itself are ignored; nodes aren't null.
    """
    current = stored(links.select("a", "b").filter("a <> b"), "component_links")
    sign = None
    while True:
        now = current.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == sign or now[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        sign = now
        current = stored(_small_star(_large_star(current)), "component_links")
