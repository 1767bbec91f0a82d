"""Connected components of links, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.plans.storage import reliable_checkpoint

#: Nodes that hold more than one in so many of all links are looked up in a broadcast table.
FREQUENT = 2_000


def components(links: DataFrame) -> DataFrame:
    """One row (node, root) for every node of ``links`` (a, b); root is its component's least node.

    Each round moves every link towards the least neighbour, first from the side of the larger
    nodes, then from that of the smaller ones, until only stars are left. A node's links are
    never gathered: their minimum is, and it is joined back.
    """
    spark = links.sparkSession

    def settle(rows: DataFrame) -> tuple[DataFrame, tuple]:
        rows = reliable_checkpoint(spark, rows.filter("a != b").distinct())
        return rows, tuple(rows.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges, state = settle(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large, (count, _) = settle(_with_least(both, 2 * state[0]).filter("b > a")
                                   .select(F.col("b").alias("a"), F.least("a", "m").alias("b")))
        edges, now = settle(_with_least(large, count).select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")))
        if now == state:
            break
        state = now
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _with_least(rows: DataFrame, count: int) -> DataFrame:
    """``rows`` (a, b), ``count`` of them, with m: the least b of their a.

    A node with more than 1 / FREQUENT of all rows is looked up in a broadcast table, which has
    less than FREQUENT rows, so that its links stay in the tasks that hold them.
    """
    least = rows.groupBy(F.col("a").alias("_a")).agg(F.min("b").alias("m"), F.count("*").alias("n"))
    frequent = F.col("n") > count / FREQUENT
    found = rows.join(F.broadcast(least.filter(frequent).select("_a", "m")), F.col("a") == F.col("_a"), "left")
    others = found.filter("m is null").select("a", "b").join(least.filter(~frequent), F.col("a") == F.col("_a"))
    return found.filter("m is not null").select("a", "b", "m").unionByName(others.select("a", "b", "m"))
