"""Joining rows that meet under a key, without listing the pairs of a group that is known to belong together.

Near-duplicates come in groups. Once a few links have tied a group together, the
other pairs inside it tell nothing new about who is reachable from whom. Only rows
of different components are of interest then, and under most keys one component
holds nearly all rows. Its rows are joined with the others, never with each other,
so the work follows the number of outsiders and not the square of the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def crowding_components(filed: DataFrame) -> DataFrame:
    """``key, main``: the component with most rows under each key, where that is more than one row."""
    return (filed.groupBy("key", "component").count()
            .groupBy("key").agg(F.max(F.struct("count", "component")).alias("most"))
            .where(F.col("most.count") > 1).select("key", F.col("most.component").alias("main")))


def meetings(filed: DataFrame, sought: DataFrame, condition: Column) -> DataFrame:
    """Pairs of a ``filed`` and a ``sought`` row under one ``key`` that differ in component and meet ``condition``.

    Both have ``key`` and ``component``, which is null in neither. Their other
    columns need different names; ``condition`` is a column over them. The result
    has all of them, and ``component`` as ``component_a`` and ``component_b``.
    """
    crowding = crowding_components(filed)
    in_main = F.coalesce(F.col("component") == F.col("main"), F.lit(False))
    # Part 0: filed rows outside the main component with all sought rows. Part 1: the main component with outsiders.
    left = (filed.join(crowding, "key", "left").withColumn("part", in_main.cast("int"))
            .drop("main").withColumnRenamed("component", "component_a"))
    parts = F.when(in_main | F.col("main").isNull(), F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1)))
    right = (sought.join(crowding, "key", "left").withColumn("part", F.explode(parts))
             .drop("main").withColumnRenamed("component", "component_b"))
    return (left.join(right, (left["key"] == right["key"]) & (left["part"] == right["part"])
                      & (F.col("component_a") != F.col("component_b")) & condition)
            .drop(right["key"]).drop("part"))
