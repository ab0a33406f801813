"""Hard negatives: rows of another label that score nearly as high for an anchor as its own label's best."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.vectors import highest, in_pairs_of_blocks, matrices, rows_in_block, whole_vectors

#: Matrices with a side of at most so many numbers are multiplied directly.
SMALLEST = 16


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two matrices of whole numbers, with seven products of quarters in place of eight.

    Odd sides get a row or column of zeros. Sums wrap at 64 bits, so the result is exact if it fits in 64 bits itself."""
    (n, m), k = a.shape, b.shape[1]
    if min(n, m, k) <= SMALLEST:
        return a @ b
    a, b = np.pad(a, ((0, n % 2), (0, m % 2))), np.pad(b, ((0, m % 2), (0, k % 2)))
    (a11, a12), (a21, a22) = (np.hsplit(rows, 2) for rows in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(rows, 2) for rows in np.vsplit(b, 2))
    both = strassen(a11 + a22, b11 + b22)
    left, right = strassen(a21 + a22, b11), strassen(a11 + a12, b22)
    upper, lower = strassen(a11, b12 - b22), strassen(a22, b21 - b11)
    return np.block([[both + lower - right + strassen(a12 - a22, b21 + b22), upper + right],
                     [left + lower, both - left + upper + strassen(a21 - a11, b11 + b12)]])[:n, :k]


def hard_negatives(vectors: DataFrame, anchor: Column, scale: float = 256, positives: int = 5, negatives: int = 5,
                   least: int = 80) -> DataFrame:
    """For each anchor and each of its best ``positives`` rows of the same label, the best rows of other labels
    that score from ``least`` percent of the positive's score up to that score.

    ``vectors`` has vec_id, label and embedding. Scores are inner products of the embeddings times ``scale``, rounded
    down; ties go to the smaller vec_id. Blocks of anchors and candidates are multiplied whole. Each pair of blocks
    keeps a heap of the best rows for an anchor, and the heaps are merged: first those of positives, between blocks of
    one label, then those of the window below each positive's score.

    Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score. Rows with a null id, label or
    vector, or with a null or non-finite component, take no part; of rows that share a vec_id, the one with the
    largest label and vector does. Shorter vectors are filled up with zeros. An anchor without positives or without
    rows in the window gives no row, nor does an empty table; other columns are ignored. Scores beyond 2^56 fail.
    """
    rows = whole_vectors(vectors, scale, "label")
    anchors, most = rows.where(anchor), rows_in_block(rows)

    def best_positives(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        a, b = matrices(anchors["vector"], rows["vector"])
        ids, found = rows["vec_id"].to_numpy(), []
        for anchor_id, scores in zip(anchors["vec_id"], strassen(a, b.T)):
            best = [i for i in highest(scores, ids, positives + 1) if ids[i] != anchor_id][:positives]
            found += [(anchor_id, ids[i], scores[i]) for i in best]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score"])

    def best_in_windows(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(windows(anchors, rows), columns=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    def windows(anchors: pd.DataFrame, rows: pd.DataFrame) -> Iterator[tuple]:
        a, b = matrices(anchors["vector"], rows["vector"])
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        for anchor, scores in zip(anchors.itertuples(), strassen(a, b.T)):
            goals = [p["positive_score"] for p in anchor.positives]
            near = np.flatnonzero((labels != anchor.label) & (scores <= max(goals)) & (100 * scores >= least * min(goals)))
            near = near[np.lexsort((ids[near], -scores[near]))]
            for p, goal in zip(anchor.positives, goals):
                start = np.searchsorted(-scores[near], -goal)
                for i in near[start:start + negatives]:
                    if 100 * scores[i] >= least * goal:
                        yield anchor.vec_id, p["positive_id"], goal, ids[i], scores[i]

    def met(left: DataFrame, by: Column, search, schema: str) -> DataFrame:
        left, right = in_pairs_of_blocks(left, rows, by, most)
        keys = "by", "block", "other"
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, schema)

    def merged(found: DataFrame, k: int, score: str, row: str, *heap: str) -> DataFrame:
        order = Window.partitionBy(*heap).orderBy(F.desc(score), row)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    key = dict(rows.dtypes)["vec_id"]
    own = merged(met(anchors, F.col("label"), best_positives, f"anchor_id {key}, positive_id {key}, positive_score long"),
                 positives, "positive_score", "positive_id", "anchor_id")
    own = own.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = met(anchors.join(own, "vec_id"), F.lit(0), best_in_windows,
                f"anchor_id {key}, positive_id {key}, positive_score long, negative_id {key}, negative_score long")
    return merged(found, negatives, "negative_score", "negative_id", "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
