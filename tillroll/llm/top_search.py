"""Exact search for the vectors with the highest inner products, by ball trees."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.vectors import highest, in_pairs_of_blocks, matrices, rows_in_block, whole_vectors

#: Vectors in a leaf of a tree.
LEAF = 128


class BallTree:
    """Nested balls around vectors, each halved across its longest extent until a leaf is small."""

    def __init__(self, points: np.ndarray, ids: np.ndarray) -> None:
        self.order = np.arange(len(points))
        self.spans: list[tuple[int, int]] = []
        self.children: list[tuple[int, int] | None] = []
        self.centres: list[np.ndarray] = []
        self.radii: list[float] = []
        self._grow(points.astype(float), 0, len(points))
        self.points, self.ids = points[self.order], ids[self.order]

    def _grow(self, points: np.ndarray, start: int, end: int) -> int:
        node, inside = len(self.spans), points[self.order[start:end]]
        centre = inside.mean(axis=0)
        away = ((inside - centre) ** 2).sum(axis=1)
        self.spans.append((start, end))
        self.children.append(None)
        self.centres.append(centre)
        self.radii.append(np.sqrt(away.max()))
        if end - start > LEAF:
            one = inside[away.argmax()]
            across = inside[((inside - one) ** 2).sum(axis=1).argmax()] - one
            self.order[start:end] = self.order[start:end][np.argsort(inside @ across, kind="stable")]
            middle = (start + end) // 2
            self.children[node] = self._grow(points, start, middle), self._grow(points, middle, end)
        return node

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and ball, a number that no inner product with a vector inside exceeds."""
        centres, radii = np.array(self.centres), np.array(self.radii)
        length = np.sqrt((queries.astype(float) ** 2).sum(axis=1))[:, None]
        reach = np.sqrt((centres ** 2).sum(axis=1)) + radii
        return queries @ centres.T + length * radii + 1e-9 * length * reach

    def search(self, query: np.ndarray, bounds: np.ndarray, own: int, k: int, least: float) -> list[tuple[int, int]]:
        """The k best (score, minus id) of those that score ``least`` or more, looking into the most promising balls first."""
        best: list[tuple[int, int]] = []
        ahead = [(-bounds[0], 0)]
        while ahead and -ahead[0][0] >= least:
            node = heapq.heappop(ahead)[1]
            if self.children[node]:
                for child in self.children[node]:
                    if bounds[child] >= least:
                        heapq.heappush(ahead, (-bounds[child], child))
                continue
            start, end = self.spans[node]
            scores, ids = self.points[start:end] @ query, self.ids[start:end]
            there = np.flatnonzero((scores >= least) & (ids != own))
            for i in there[highest(scores[there], ids[there], k)]:
                (heapq.heappush if len(best) < k else heapq.heappushpop)(best, (int(scores[i]), -int(ids[i])))
            if len(best) == k:
                least = max(least, best[0][0])
        return best


def top_products(vectors: DataFrame, query: Column, scale: float = 1024, k: int = 10) -> DataFrame:
    """For each query row, the ``k`` other rows with the highest inner products; ties go to the smaller vec_id.

    ``vectors`` has vec_id and embedding, whose components are taken times ``scale``, rounded down. All rows are dealt
    into shards, each with a tree. A query first searches one shard; its k-th score there is then known to all
    shards, which skip every ball that can't reach it. No vector is left out for another reason, except that of equal
    vectors only the first k + 1 by id can be among the results.

    Returns query_id, rank, vec_id, score. Rows with a null id or vector, or with a null or non-finite component, take
    no part; of rows that share a vec_id, the one with the largest vector does. Shorter vectors are filled up with
    zeros. With fewer than k other rows, all are returned; an empty table gives no rows. Other columns are ignored.
    Scores beyond 2^56 fail.
    """
    rows = whole_vectors(vectors, scale)
    same = Window.partitionBy("vector").orderBy("vec_id")
    firsts = rows.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy").checkpoint()
    key, most = dict(rows.dtypes)["vec_id"], rows_in_block(rows)

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(rows):
            q, points = matrices(queries["vector"], rows["vector"])
            tree = BallTree(points, rows["vec_id"].to_numpy())
            for own, least, vector, bounds in zip(queries["vec_id"], queries["least"], q, tree.bounds(q)):
                found += [(own, -i, s) for s, i in tree.search(vector, bounds, own, k, least)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    def met(queries: DataFrame, one_shard: bool) -> DataFrame:
        keys = "by", "block", "other"
        sides = [side.where(F.col("other") == F.col("block") % F.col("others")) if one_shard else side
                 for side in in_pairs_of_blocks(queries, firsts, F.lit(0), most)]
        found = sides[0].groupBy(*keys).cogroup(sides[1].groupBy(*keys)).applyInPandas(
            search, f"query_id {key}, vec_id {key}, score long")
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    queries = rows.where(query)
    known = (met(queries.withColumn("least", F.lit(float("-inf"))), True).where(F.col("rank") == k)
             .select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("least")))
    queries = queries.join(known, "vec_id", "left").fillna(float("-inf"), subset=["least"])
    return met(queries, False).select("query_id", "rank", "vec_id", "score")
