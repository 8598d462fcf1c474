"""Connected components of a table of links, without collecting any."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.llm.storage import written


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Tie each node's larger neighbours, or its smaller ones and itself, to the smallest of them all."""
    both = links.union(links.select("b", "a")) if larger else links
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    tied = both.where("b > a") if larger else both.union(both.select("a", "a")).distinct()
    return tied.join(least, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); the root is the component's smallest node.

    Large and small stars alternate until nothing changes, so every node ends
    up tied to its root after about log(size) steps, whatever the shape.
    Each step is written to the shared folder.
    """
    links = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        links = written(_star(_star(links, larger=True), larger=False))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") / 2 ** 32)).first()
        now = now[0], round(now[1] or 0)
        if now == before:
            roots = links.select("b").distinct()
            return links.toDF("node", "root").union(roots.select("b", "b"))
        before = now
