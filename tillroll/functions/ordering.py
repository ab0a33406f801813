"""Global order over large tables without a single-task window.

A window with an ``ORDER BY`` and no ``PARTITION BY`` runs in one task. The
helpers here give the same answers (positions, running sums, forward fills) by
a two-pass parallel scan:

1. range-partition the rows on the sort key and sort inside each partition, so
   partition ``k`` holds a contiguous slice of the global order;
2. checkpoint that layout to the session's checkpoint directory, which fixes
   the slices (a lost executor re-reads them instead of re-sampling bounds);
3. summarise each partition (row count, totals, last value) -- one row per
   partition, so the broadcast has a proven size bound;
4. combine each row's in-partition result with the carry of all earlier
   partitions.

The sequence number ``monotonically_increasing_id()`` over the checkpointed,
sorted partitions increases along the global order, so it doubles as a
globally ordered tie-free key.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART = "_part"
SEQ = "_seq"
#: Rows that one task of an ordered scan sorts, about.
ROWS_PER_SLICE = 200_000


def checkpoint_ready(df: DataFrame) -> None:
    """Make sure the session has a checkpoint folder (taken from ``spark.checkpoint.dir``)."""
    spark = df.sparkSession
    directory = spark.conf.get("spark.checkpoint.dir", None)
    if not directory and spark.sparkContext.getCheckpointDir() is None:
        raise RuntimeError(
            "ordered scans need a shared checkpoint folder: set spark.checkpoint.dir for the session"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(directory)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder once and continue from there.

    Used at grain boundaries (deduplicated lines, per customer, per product) where a result is
    read more than once; the lineage is cut, so a lost executor does not send the job back to the
    raw feed. Spark deletes the files when no DataFrame needs them any more, if the session has
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` set to true.
    """
    checkpoint_ready(df)
    return df.checkpoint()


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the session's checkpoint folder and read it from there.

    For large tables: unlike ``materialize``, it compresses the rows, and later readers take only the columns
    that they need. The table stays in the checkpoint folder, which is to be emptied when no session uses it."""
    checkpoint_ready(df)
    spark = df.sparkSession
    path = f"{spark.sparkContext.getCheckpointDir()}/stored-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ordered_slices(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Return ``df`` range-partitioned and sorted by ``order``, checkpointed, with
    ``_part`` (slice number) and ``_seq`` (globally increasing sequence number).

    The number of slices follows the number of rows, and their bounds come from a sample,
    so slices are alike however the values cluster.

    ``order`` must be a total order (add key columns as tie-breakers) for the
    result to be deterministic.
    """
    # The rows are counted and sampled before they are dealt out, so they are stored first.
    stored = materialize(df)
    slices = 1 + stored.count() // ROWS_PER_SLICE
    laid_out = materialize(stored.repartitionByRange(slices, *order).sortWithinPartitions(*order))
    return laid_out.select(
        "*", F.spark_partition_id().alias(PART), F.monotonically_increasing_id().alias(SEQ)
    )


def _carry(slices: DataFrame, aggs: dict[str, Column]) -> DataFrame:
    """Per-slice summaries plus the running total of all *earlier* slices (exclusive)."""
    per = slices.groupBy(PART).agg(*[a.alias(k) for k, a in aggs.items()], F.min(SEQ).alias("_first"))
    earlier = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    out = per
    for k in aggs:
        out = out.withColumn(f"{k}_before", F.coalesce(F.sum(k).over(earlier), F.lit(0)))
    return out


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                  total: str | None = None) -> DataFrame:
    """Add a 1-based global position in ``order``; optionally the row count as ``total``."""
    s = ordered_slices(df, order)
    c = _carry(s, {"_n": F.count(F.lit(1))})
    cols = [F.col(PART), F.col("_first"), F.col("_n_before")]
    if total:
        cols.append(F.sum("_n").over(Window.partitionBy()).alias(total))
    c = c.select(*cols)
    out = s.join(F.broadcast(c), PART).withColumn(
        name, (F.col("_n_before") + (F.col(SEQ) - F.col("_first")) + 1).cast("bigint")
    )
    return out.drop(PART, SEQ, "_first", "_n_before")


def with_running_sums(df: DataFrame, order: Sequence[Column], sums: dict[str, Column | str],
                      position: str | None = None) -> DataFrame:
    """Add inclusive running sums over the global ``order`` (and optionally a position)."""
    s = ordered_slices(df, order)
    s = s.select("*", *[(F.col(v) if isinstance(v, str) else v).alias(f"_v_{k}") for k, v in sums.items()])
    aggs = {f"_t_{k}": F.sum(f"_v_{k}") for k in sums}
    aggs["_n"] = F.count(F.lit(1))
    c = _carry(s, aggs).select(PART, "_first", *[f"{k}_before" for k in aggs])
    inside = Window.partitionBy(PART).orderBy(SEQ).rowsBetween(Window.unboundedPreceding, 0)
    out = s.join(F.broadcast(c), PART)
    for k in sums:
        out = out.withColumn(k, F.col(f"_t_{k}_before") + F.sum(f"_v_{k}").over(inside))
    if position:
        out = out.withColumn(position, (F.col("_n_before") + (F.col(SEQ) - F.col("_first")) + 1).cast("bigint"))
    drop = [PART, SEQ, "_first"] + [f"{k}_before" for k in aggs] + [f"_v_{k}" for k in sums]
    return out.drop(*drop)


def forward_fill(df: DataFrame, order: Sequence[Column], value: str, out: str) -> DataFrame:
    """``out`` = the latest non-null ``value`` at or before each row in the global ``order``.

    Rows before the first non-null value get null. The carried value is the
    maximum of ``struct(seq, value)``, which picks the value with the highest
    sequence number, i.e. the nearest earlier one.
    """
    s = ordered_slices(df, order)
    tagged = F.when(F.col(value).isNotNull(), F.struct(F.col(SEQ).alias("s"), F.col(value).alias("v")))
    s = s.withColumn("__ff_tag", tagged)
    per = s.groupBy(PART).agg(F.max("__ff_tag").alias("__ff_last"))
    earlier = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    per = per.select(PART, F.max("__ff_last").over(earlier).alias("__ff_carry"))
    inside = Window.partitionBy(PART).orderBy(SEQ).rowsBetween(Window.unboundedPreceding, 0)
    filled = s.join(F.broadcast(per), PART).withColumn(
        "__ff_best", F.greatest(F.max("__ff_tag").over(inside), F.col("__ff_carry"))
    )
    return filled.withColumn(out, F.col("__ff_best.v")).drop(PART, SEQ, "__ff_tag", "__ff_carry", "__ff_best")


def backward_fill(df: DataFrame, order: Sequence[Column], value: str, out: str) -> DataFrame:
    """``out`` = the next non-null ``value`` at or after each row in ``order`` (trailing nulls stay).

    The same ordered scan as ``forward_fill`` over the reversed order.
    """
    reverse = [c.desc_nulls_last() if isinstance(c, Column) else F.col(c).desc_nulls_last() for c in order]
    return forward_fill(df, reverse, value, out)


def rank_desc(df: DataFrame, metric: str, name: str) -> DataFrame:
    """``name`` = 1 + number of rows with a strictly larger ``metric`` (ties share a rank, gaps follow).

    Works on the distinct metric values with their multiplicity, so a value
    shared by many rows is one row in the ordered scan; the ranks are joined
    back on the value (null-safe).
    """
    counts = df.groupBy(metric).agg(F.count(F.lit(1)).alias("_n"))
    run = with_running_sums(counts, [F.col(metric).desc_nulls_last()], {"_cum": "_n"})
    ranks = run.select(F.col(metric).alias("_m"), (F.col("_cum") - F.col("_n") + 1).cast("bigint").alias(name))
    return df.join(ranks, df[metric].eqNullSafe(ranks["_m"]), "left").drop("_m")


def small_rank_desc(df: DataFrame, metric: str, name: str) -> DataFrame:
    """``rank()`` by ``metric`` descending with a plain window; for bounded domains such as stores."""
    return df.withColumn(name, F.rank().over(Window.orderBy(F.col(metric).desc_nulls_last())).cast("bigint"))
