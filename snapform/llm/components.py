"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Hang each node's larger (or else smaller) neighbours on its smallest one."""
    ways = links.select(F.col("a").alias("node"), F.col("b").alias("near"))
    back = links.select(F.col("b").alias("node"), F.col("a").alias("near"))
    ways = ways.unionByName(back) if large else ways.where("near < node").unionByName(back.where("near < node"))
    least = ways.groupBy("node").agg(F.min("near").alias("least")).select("node", F.least("node", "least").alias("root"))
    met = ways.join(least, "node")
    if large:
        out = met.where("near > node").select(F.col("near").alias("a"), F.col("root").alias("b"))
    else:
        out = met.select(F.col("near").alias("a"), F.col("root").alias("b")).unionByName(
            least.select(F.col("node").alias("a"), F.col("root").alias("b"))
        )
    return out.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component`, its smallest reachable node, for all nodes of the links
    `a`, `b`.

    Alternates two steps that hang neighbours on smaller nodes until every component is
    a star around its smallest node. Each round is written to the shared checkpoint
    folder, so a lost executor costs no more than its part of one round."""
    links = links.where("a <> b").checkpoint()
    seen = None
    while True:
        links = _star(_star(links, large=True), large=False).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
