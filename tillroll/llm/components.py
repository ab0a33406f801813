"""Connected components of very large graphs, and spanning forests of small ones."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id that each id reaches, from edges (a, b), by alternating large-star and small-star.

    Large-star ties each node's larger neighbours to its smallest neighbour, small-star its smaller
    ones. Both keep the components and never add edges; they end when each component is a star
    around its smallest id. Returns id and component for every id that has an edge to another."""
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges, before = edges.checkpoint(), None
    lowest = F.min("b").over(Window.partitionBy("a"))
    while True:
        both = edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        large = both.withColumn("low", F.least("a", lowest)).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # Dealt out by node before repeats are dropped, so that the window needs no shuffle of its own.
        small = large.repartition("a").distinct().withColumn("low", lowest)
        edges = (small.select(F.inline(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))))
                 .where("a != b").distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = now


def spanning_forest(n: int, near: Callable[[int], np.ndarray], keep: Callable[[np.ndarray], None]) -> list[tuple[int, int]]:
    """Edges that join items 0 to n - 1 exactly as all their links would.

    ``near(i)`` tells which of the items still apart link to item i; ``keep(mask)`` drops the others
    from that list. Each item is only compared with those that nothing has reached yet."""
    edges, apart, reached = [], np.arange(n), []
    while len(apart) > 1 or reached and len(apart):
        if not reached:
            reached = [int(apart[0])]
            first = np.ones(len(apart), bool)
            first[0] = False
            keep(first)
            apart = apart[first]
        i = reached.pop()
        hit = near(i)
        if hit.any():
            found = apart[hit].tolist()
            edges += [(i, j) for j in found]
            reached += found
            keep(~hit)
            apart = apart[~hit]
    return edges
