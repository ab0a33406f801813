"""Mix sources to target weights by pivotal dependent rounding."""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import bucket_of, word_array


def share_targets(sizes: dict[str | None, int], weights: tuple[int, ...], limit: float) -> dict[str | None, float]:
    """Share the sum of all sizes among the sources by weight, none above ``limit`` times its size.

    Weights repeat over the sources in code point order, null last. What a source can't take is
    shared again among the rest by weight."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target: dict[str | None, float] = {}
    left, open_ = float(sum(sizes.values())), list(names)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if unit * weight[s] > limit * sizes[s]]
        if not full:
            return target | {s: unit * weight[s] for s in open_}
        for s in full:
            target[s] = float(limit * sizes[s])
            left -= target[s]
        open_ = [s for s in open_ if s not in target]
    return target


def pivot(size: np.ndarray, chance: np.ndarray, draw: np.random.Generator, close: bool) -> np.ndarray:
    """Round chances to 0 or 1 in pairs, keeping each one's expectation and the sum of size * chance.

    Two open rows trade words until one of them is integral; the other meets the next row. One row
    may stay open at the end; with ``close`` a coin settles it."""
    p, s = chance.tolist(), size.tolist()
    held = None
    coins = draw.random(len(p) + 1)
    for i in range(len(p)):
        if not 0 < p[i] < 1:
            continue
        if held is None:
            held = i
            continue
        j = held
        up = min((1 - p[j]) * s[j], p[i] * s[i])
        down = min(p[j] * s[j], (1 - p[i]) * s[i])
        move = up if coins[i] * (up + down) < down else -down
        p[j] += move / s[j]
        p[i] -= move / s[i]
        for k in (j, i):
            if min(p[k], 1 - p[k]) * s[k] < 1e-6:
                p[k] = float(round(p[k]))
        held = next((k for k in (j, i) if 0 < p[k] < 1), None)
    if close and held is not None:
        p[held] = float(coins[-1] < p[held])
    return np.array(p)


def settler(seed: int, level: int, last: bool) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """The rounding of one block at a level of the tree."""
    def settle(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
        name = b"-" if pd.isna(key[0]) else b"+" + key[0].encode()
        draw = np.random.default_rng([seed, level, int(key[1]), zlib.crc32(name)])
        return block.assign(chance=pivot(block["size"].to_numpy(), block["chance"].to_numpy(), draw, last))
    return settle


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), limit: int = 3, seed: int = 0,
                block_rows: int = 4096) -> DataFrame:
    """How often each document enters a mix whose sources have the sizes that their weights ask for.

    Sizes count words. A source with target T and size S takes each document T / S times on
    average: the whole part surely, the fraction by pivotal rounding. The rounding runs in blocks of
    about ``block_rows`` documents of a source; the one row that each block leaves open goes on to
    the next level, where ``block_rows`` blocks meet, until one block is left. So the words taken
    from a source miss its target by less than one document, and nothing larger than a block meets
    in a task.

    Returns doc_id, source, size, source_size, target, copies and taken (copies * size). Blank and
    null texts have size 0 and are taken 0 times. A null source is a source of its own. Rows that
    repeat a doc_id are decided apart. Sources and their totals pass through the driver, documents
    don't. The result depends on the rows and the seed, not on how they are partitioned.
    """
    sized = docs.select("doc_id", "source", F.size(word_array(F.col("text"))).cast("long").alias("size"))
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    target = share_targets({r.source: r["size"] for r in totals}, weights, limit)
    blocks = max([1, *(-(-r.n // block_rows) for r in totals)])
    plan = docs.sparkSession.createDataFrame(
        [(r.source, r["size"], target[r.source], -(-r.n // block_rows)) for r in totals],
        "to_source string, source_size long, target double, blocks long")
    rows = (sized.join(plan, F.col("source").eqNullSafe(F.col("to_source"))).drop("to_source")
            .withColumn("times", F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)))
            .withColumn("chance", F.col("times") - F.floor("times"))
            .withColumn("block", bucket_of(F.col("blocks"), F.lit(seed), F.col("doc_id"))).drop("blocks"))
    schema, level, settled = rows.schema, 0, []
    while True:
        last = blocks <= 1
        rows = rows.groupBy("source", "block").applyInPandas(settler(seed, level, last), schema)
        if last:
            break
        rows = rows.checkpoint()
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        settled.append(rows.where(~is_open))
        rows = rows.where(is_open).withColumn("block", F.floor(F.col("block") / block_rows))
        blocks, level = -(-blocks // block_rows), level + 1
    for part in settled:
        rows = rows.unionByName(part)
    copies = (F.floor("times") + F.round("chance")).cast("long")
    return rows.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
                       (copies * F.col("size")).alias("taken"))
