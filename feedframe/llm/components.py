"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.session import work_dir


def component_roots(spark: SparkSession, links: DataFrame) -> DataFrame:
    """node and root, the smallest node that the links (a, b) reach, for every node that has a link.

    Large-star and small-star steps alternate until no link changes. Each step's links are written to the shared
    work folder, which cuts the lineage and survives lost executors. A node's smallest neighbour is an aggregate,
    joined back, so a node with very many links is no bottleneck.
    """
    folder = work_dir(spark, "components")

    def written(links: DataFrame, name: str) -> DataFrame:
        links.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def state(links: DataFrame) -> tuple:
        return links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    def star(links: DataFrame, large: bool) -> DataFrame:
        both = links.select("a", "b")
        if large:
            both = both.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        joined = both.join(least, "a")
        moved = joined.where(F.col("b") > F.col("a")) if large else joined
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
        if not large:
            moved = moved.union(least.select("a", F.col("least").alias("b")))
        return moved.where("a <> b").distinct()

    links = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b"), "0")
    before, step = None, 0
    while before != (now := state(links)):
        before, step = now, step + 1
        links = written(star(star(links, large=True), large=False), str(step))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
