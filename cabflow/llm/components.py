"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.tables import saved


def _toward_smallest(links: DataFrame, upward: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them and the node itself:
    larger neighbours if ``upward``, else smaller ones and the node."""
    links = links.unionAll(links.select("b", "a")) if upward else links
    smallest = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")).withColumn("m", F.least("node", "m"))
    near = links.where("b > a") if upward else links
    moved = near.join(smallest, near["a"] == smallest["node"]).select(F.col("b").alias("a"), F.col("m").alias("b"))
    own = smallest.select(F.col("node").alias("a"), F.col("m").alias("b"))
    return (moved if upward else moved.unionAll(own)).where("a <> b").distinct()


def component_roots(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): the smallest node it is connected with.

    Alternates between linking each node's larger and its smaller neighbours to
    the smallest one near it, until every node links to its root only. Links
    are joined and aggregated by Spark; a node with very many links is
    aggregated before the shuffle and split in the join.
    """
    links = saved(spark, links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = saved(spark, _toward_smallest(_toward_smallest(links, upward=True), upward=False), "links")
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionAll(roots.select("root", "root").distinct())
