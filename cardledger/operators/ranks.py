"""Ranks over a whole table without sending it through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rows_below(rows: DataFrame, column: str) -> DataFrame:
    """For each value of ``column``: ``below``, the number of rows with a lower value (NULL is lowest).

    Values are counted, sorted into ranges, and summed up within each range; what the ranges before it
    hold is added from a table of one row per range.
    """
    counts = rows.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    ranges = counts.repartitionByRange(column).withColumn("part", F.spark_partition_id()).checkpoint()
    before = ranges.groupBy("part").agg(F.sum("n").alias("total")).select(
        "part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    within = F.sum("n").over(Window.partitionBy("part").orderBy(column)) - F.col("n")
    return ranges.withColumn("within", within).join(F.broadcast(before), "part").select(
        column, (F.col("before") + F.col("within")).alias("below"))
