"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.session import write_table


def connected_components(links: DataFrame) -> DataFrame:
    """node and root for every node of ``links`` (a, b); nodes of one component share a root.

    In each step a node joins its neighbour of lowest priority number, drawn anew by a hash,
    and the graph shrinks to the nodes that were joined, so steps grow with the logarithm of
    the largest component.  Everything stays in tables; only the count of open links is read.
    """
    links = write_table(links.select("a", "b").filter("a <> b"), "links")
    roots = None
    step = 0
    while not links.isEmpty():
        step += 1

        def rank(c: Column, salt: int = step) -> Column:
            return F.struct(F.xxhash64(c, F.lit(salt)).alias("draw"), c.alias("to"))

        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = write_table(
            both.groupBy(F.col("a").alias("node")).agg(F.min(rank(F.col("b"))).alias("low")).select("node", F.least("low", rank(F.col("node")))["to"].alias("to")),
            "contraction",
        )
        if roots is None:
            roots = joined.select("node", F.col("to").alias("root"))
        else:
            later = joined.select(F.col("node").alias("at"), "to")
            roots = roots.join(later, F.col("root") == F.col("at"), "left").select("node", F.coalesce("to", "root").alias("root"))
        roots = write_table(roots, "roots")
        ends = [joined.select(F.col("node").alias(x), F.col("to").alias(f"{x}_to")) for x in "ab"]
        links = links.join(ends[0], "a").join(ends[1], "b").select(F.col("a_to").alias("a"), F.col("b_to").alias("b"))
        links = write_table(links.filter("a <> b").distinct(), "links")
    if roots is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots
