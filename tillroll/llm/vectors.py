"""Embeddings as whole numbers, and blocks of them that meet in pairs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import bucket_of, join_hot

#: Numbers that a block of vectors holds: 2 MB.
BLOCK = 2 ** 18


def usable(embedding: str = "embedding") -> Column:
    """True for a vector without null, infinite or undefined components."""
    return F.col(embedding).isNotNull() & F.forall(embedding, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))


def scaled(scale: float, embedding: str = "embedding") -> Column:
    """Each component times ``scale``, rounded down to a whole number."""
    return F.transform(embedding, lambda c: F.floor(c.cast("double") * scale))


def whole_vectors(rows: DataFrame, scale: float, *columns: str) -> DataFrame:
    """vec_id, ``columns`` and the vector in whole numbers, for rows that lack none of them.

    Of rows that share a vec_id, the one with the largest values stays. Stored, as searches read it several times."""
    rows = rows.where(usable()).select("vec_id", *columns, scaled(scale).alias("vector")).dropna(subset=["vec_id", *columns])
    return (rows.groupBy("vec_id").agg(F.max(F.struct(*columns, "vector")).alias("row"))
            .select("vec_id", *(f"row.{c}" for c in (*columns, "vector"))).checkpoint())


def rows_in_block(vectors: DataFrame) -> int:
    """How many of these vectors fit in a block."""
    return max(1, BLOCK // max(1, vectors.agg(F.max(F.size("vector"))).first()[0] or 1))


def in_pairs_of_blocks(left: DataFrame, right: DataFrame, by: Column, most: int) -> tuple[DataFrame, DataFrame]:
    """Deal both sides into blocks of about ``most`` rows for each value of ``by``, and copy each block to all it has to meet.

    Rows of the two sides belong together where ``by``, ``block`` and ``other`` agree: the numbers of the left and of
    the right block. ``others`` is the number of right blocks."""
    left, right = left.withColumn("by", by), right.withColumn("by", by)
    blocks = F.ceil(F.count("*") / most)
    sizes = (left.groupBy("by").agg(blocks.alias("blocks"))
             .join(right.groupBy("by").agg(blocks.alias("others")), "by"))

    def dealt(rows: DataFrame, mine: str, n: str, met: str, m: str) -> DataFrame:
        rows = (join_hot(rows, sizes, "by", "vec_id").withColumn(mine, bucket_of(F.col(n), F.col("vec_id"), F.lit("block")))
                .withColumn(met, F.explode(F.sequence(F.lit(0).cast("long"), F.col(m) - 1))))
        # Columns of their own for each side, as both may come from the same table.
        return rows.select(*(F.col(c).alias(c) for c in rows.columns))

    return dealt(left, "block", "blocks", "other", "others"), dealt(right, "other", "others", "block", "blocks")


def matrices(*vectors: pd.Series) -> list[np.ndarray]:
    """One row for each vector, filled up with zeros to the longest of all; fails if products might exceed 64 bits."""
    width = max((len(v) for part in vectors for v in part), default=0)
    out = [np.zeros((len(part), width), np.int64) for part in vectors]
    for rows, part in zip(out, vectors):
        for row, v in zip(rows, part):
            row[:len(v)] = v
    if np.prod([np.sqrt((m.astype(float) ** 2).sum(axis=1).max(initial=0)) for m in out]) >= 2 ** 56:
        raise OverflowError("vectors are too long for scores of 64 bits")
    return out


def highest(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores in falling order, ties by smaller id."""
    near = np.flatnonzero(scores >= np.partition(scores, -k)[-k]) if len(scores) > k else np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))][:k]
