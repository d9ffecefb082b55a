"""Connected components of links between numbers, as rounds of joins.

Each round connects every node's larger neighbours, then its smaller ones, to
the smallest node seen (large-star and small-star), until no link changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _linked_to_least(links: DataFrame, larger: bool) -> DataFrame:
    """Replace the links of each node by links to the least of it and its neighbours.

    The least neighbour comes from a partially aggregated minimum and joins
    back, so that no node's links gather in one place.
    """
    if larger:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    linked = links.join(least, "a")
    if larger:
        linked = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        linked = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return linked.where("a <> b").distinct()


def connected_components(links: DataFrame, run_dir: str) -> DataFrame:
    """node and component (the least node reachable) of every node in ``links`` (a, b: long).

    Links may repeat and point either way.  Rounds are written under
    ``run_dir``, which cuts the lineage; their number grows with the logarithm
    of the longest chain.
    """
    spark = links.sparkSession
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    step, before = 0, None
    while True:
        path = f"{run_dir}/links-{step}"
        links.write.parquet(path)
        links = spark.read.schema("a long, b long").parquet(path)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
        step, before = step + 1, state
        links = _linked_to_least(_linked_to_least(links, larger=True), larger=False)
