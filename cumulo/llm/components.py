"""Connected components of a graph that no single machine needs to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulo.llm.columns import materialize


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger neighbours (``large``), or itself and its smaller ones, to the smallest it knows."""
    down = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    near = down.union(down.select("other", "node")) if large else down
    least = near.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    if large:
        linked = near.join(least, "node").where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        linked = near.join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b")).union(
            least.select("node", "least"))
    return linked.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` is connected with.

    ``edges`` has two columns of one orderable type, in any direction and with
    any repeats.  Gives ``node`` and ``component`` for every node that has a
    link to another one.  Each round links nodes to ever smaller ones, first
    around every node and then below it, until all point straight to their
    component's smallest; the number of rounds grows with the logarithm of the graph.
    """
    edges = materialize(edges.toDF("a", "b").where("a != b").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64(F.greatest("a", "b"), F.least("a", "b")).cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
        before = state
        edges = materialize(_star(_star(edges, True), False))
