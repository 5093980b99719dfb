"""Connected components of a graph given as an edge table.

The graph shrinks from round to round. Every node joins the one of its neighbours
and itself that comes first in a random order, drawn anew for each round. The
edges then run between the nodes that were joined, without repeats or loops. At
least about half of the nodes go each time, on long chains too, so all rounds
together move little more than the first one. Once no edge is left, the joins are
followed back from the last round to the first.

Each round is stored in the shared checkpoint folder. The joins read stored tables
directly, so adaptive execution can split a crowded node over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refilens.sources.storage import Scratch


def _joined_nodes(links: DataFrame, round_no: int) -> DataFrame:
    """``node, parent``: the first of each node and its neighbours in the round's order."""
    def place(node: str) -> Column:
        return F.xxhash64(node, F.lit(round_no))

    ends = links.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
        F.struct(F.col("b").alias("node"), F.col("a").alias("other")))).alias("e")).select("e.*")
    return (ends.groupBy("node").agg(F.min_by("other", place("other")).alias("other"))
            .select("node", F.when(place("other") < place("node"), F.col("other")).otherwise(F.col("node")).alias("parent")))


def component_labels(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, label``: for each node of an edge, some node of its component, the same for all of them.

    Ids are integers; edges with a null end are ignored, and direction, repeats
    and self-loops make no difference.
    """
    scratch = Scratch(edges.sparkSession, "components")
    links = scratch.store(
        edges.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b")).dropna(), "links-0")
    rounds: list[DataFrame] = []
    while not links.isEmpty():
        n = len(rounds)
        trees = scratch.store(_joined_nodes(links, n), f"trees-{n}")
        rounds.append(trees)
        moved = (links.join(trees.select(F.col("node").alias("a"), F.col("parent").alias("low")), "a")
                 .join(trees.select(F.col("node").alias("b"), F.col("parent").alias("high")), "b")
                 .where(F.col("low") != F.col("high"))
                 .select(F.least("low", "high").alias("a"), F.greatest("low", "high").alias("b")).distinct())
        links = scratch.store(moved, f"links-{n + 1}")
        scratch.drop(f"links-{n}")
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("label"))
    labels = rounds[-1].withColumnRenamed("parent", "label")
    for trees in reversed(rounds[:-1]):
        labels = (trees.join(labels.withColumnRenamed("node", "parent"), "parent", "left")
                  .select("node", F.coalesce("label", "parent").alias("label")))
    found = scratch.store(labels, "labels")
    scratch.drop(f"links-{len(rounds)}", *[f"trees-{n}" for n in range(len(rounds))])
    return found


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component``: for each node of an edge, the smallest node it is connected to.

    Edges as in ``component_labels``.
    """
    labels = component_labels(edges, a, b)
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")
