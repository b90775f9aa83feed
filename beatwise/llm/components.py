"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from beatwise.llm import exchange as ex


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has a link: (node, root); ``links`` has columns a and b.

    In each step a node takes the smallest root among its neighbours', then
    that root's own root, so chains shorten by half or more.
    """
    spark = links.sparkSession
    both = ex.stored(links.select("a", "b").unionAll(links.select("b", "a").toDF("a", "b")).where("a != b").distinct(), "links")
    roots = ex.stored(both.groupBy("a").agg(F.least(F.min("b"), "a").alias("root")).toDF("node", "root"), "roots")
    while True:
        near = both.join(roots, both.b == roots.node).groupBy("a").agg(F.min("root").alias("near"))
        least = roots.join(near, roots.node == near.a).select("node", F.col("root").alias("old"), F.least("root", "near").alias("next"))
        up = roots.toDF("up", "above")
        now = least.join(up, least.next == up.up).select("node", F.least("next", "above").alias("root"), (F.least("next", "above") < F.col("old")).alias("moved"))
        now = ex.stored(now, "roots")
        ex.forget(spark, roots)
        roots = now.drop("moved")
        if not now.where("moved").limit(1).count():
            ex.forget(spark, both)
            return roots
