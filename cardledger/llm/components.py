"""Connected groups of a link table by alternating star contractions, all in joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.storage import stored


def components(links: DataFrame, folder: str) -> DataFrame:
    """Per linked node ``node`` the smallest node ``root`` that it reaches over links ``(a, b)``.

    Every round hangs each node below the smallest neighbour it knows, once from its larger and once
    from its smaller neighbours, until nothing moves. The number of rounds grows with the logarithm
    of the longest chain, and each round leaves at most as many links as there were.
    """
    links = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                   .where("node <> root").distinct(), f"{folder}/0")
    if links.isEmpty():
        return links
    both, before, turn = None, None, 0
    while True:
        turn += 1
        both = links.union(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        low = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        large = (both.join(low, "node").where(F.col("root") > F.col("node"))
                 .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())
        large = stored(large, f"{folder}/{turn}-large")
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = (large.join(low, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
                 .where("node <> root").union(low.select("node", "low")).distinct())
        links = stored(small, f"{folder}/{turn}-small")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return links
        before = state
