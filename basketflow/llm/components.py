"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.tables import tasks_for


def components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links`` (a, b); the component is its smallest node.

    Each round ties every node's larger neighbours, then its smaller ones, to
    the smallest neighbour, until all links lead straight to it. Minima are
    pre-aggregated, so a node with very many links is no burden to one task.
    """
    def tied(pairs: DataFrame, keep_node: bool) -> DataFrame:
        least = pairs.groupBy("a").agg(F.min("b").alias("least"))
        if not keep_node:
            least = least.withColumn("least", F.least("a", "least"))
            return pairs.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        others = pairs.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return others.unionAll(least.select("a", F.col("least").alias("b")))

    state = lambda frame: frame.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct().checkpoint()
    before, now = None, state(links)
    tasks = tasks_for(now[0])  # the links never become more
    while now != before:
        links = links.coalesce(tasks)
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = tied(both, keep_node=False).coalesce(tasks).distinct().coalesce(tasks)
        links = tied(large, keep_node=True).coalesce(tasks).distinct().coalesce(tasks).checkpoint()
        before, now = now, state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
