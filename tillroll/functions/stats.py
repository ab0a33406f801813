"""Distributed statistics: exact interpolated percentiles, box statistics,
histograms, kernel densities, moments and correlation.

Exact percentiles never collect all values in one task (which Spark's
``percentile`` aggregate does with its value map):

1. count each distinct value (map-side partial aggregation, so one value held
   by a third of the rows costs one row);
2. sum the counts along the order of the values by an ordered scan, whose tasks
   each sort a slice of about equally many distinct values, however they cluster;
3. pick the values whose running count spans a wanted rank.

Interpolation follows the usual linear rule: with ``n`` values sorted
ascending and ``h = (n - 1) * p``, the percentile is
``x[floor(h)] + (h - floor(h)) * (x[ceil(h)] - x[floor(h)])``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ordering import materialize, with_running_sums


def _join_groups(left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on the group keys, null-safe (a null key is a group of its own)."""
    if not by:
        return left.crossJoin(right)
    renamed = right.select(*[F.col(c).alias(f"__g_{c}") if c in by else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"__g_{k}"]) for k in by]
    return left.join(renamed, cond, how).drop(*[f"__g_{k}" for k in by])


def exact_percentiles(df: DataFrame, value: str | Column, probs: dict[str, float],
                      by: Sequence[str] = (), bounded: bool = False) -> DataFrame:
    """One row per group of ``by`` (null keys form groups) with one column per entry of
    ``probs``: the exact linearly interpolated percentile of the non-null values.
    Groups without a non-null value are absent.

    ``bounded=True`` declares that the number of distinct values does not grow with
    the row count (prices, quantities, ages, stock levels). Spark's ``percentile``
    aggregate then does the job in one partial/final aggregation: its buffer is a map
    from distinct value to count, so its size is set by the value domain, not the data
    volume. Otherwise (values per customer or per product, which grow with the data)
    the running counts are used.
    """
    by = list(by)
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    if bounded:
        names = list(probs)
        arr = F.percentile(v, F.array(*[F.lit(float(probs[k])) for k in names])).alias("_qs")
        q = df.where(v.isNotNull()).groupBy(*by).agg(arr)
        return q.select(*by, *[F.col("_qs")[i].alias(k) for i, k in enumerate(names)])
    vals = df.select(*by, v.alias("_v")).where(F.col("_v").isNotNull())
    counts = vals.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_c"))
    run = with_running_sums(counts, [*(F.col(k).asc_nulls_first() for k in by), F.col("_v").asc()], {"_end": "_c"})
    groups = run.groupBy(*by).agg(F.min(F.col("_end") - F.col("_c")).alias("_before"), F.sum("_c").alias("_n"))
    placed = _join_groups(run, groups if by else F.broadcast(groups), by)
    end = F.col("_end") - F.col("_before")

    def ranked(rank: Column) -> Column:
        """The value at this place, counted from 0, in its group."""
        return F.max(F.when((rank >= end - F.col("_c")) & (rank < end), F.col("_v")))

    wanted = {k: (F.col("_n") - 1) * F.lit(float(p)) for k, p in probs.items()}
    found = placed.groupBy(*by, "_n").agg(*[ranked(side(h)).alias(f"_{name}_{k}") for k, h in wanted.items()
                                            for name, side in (("low", F.floor), ("high", F.ceil))])
    return found.select(*by, *[(F.col(f"_low_{k}") + (h - F.floor(h)) * (F.col(f"_high_{k}") - F.col(f"_low_{k}"))).alias(k)
                               for k, h in wanted.items()])


def box_stats(df: DataFrame, value: str, by: Sequence[str], bounded: bool = False) -> DataFrame:
    """Per group: q1, median, q3 (interpolated), whiskers at the furthest values inside the
    1.5 x IQR fences, and the number of values outside them."""
    by = list(by)
    q = exact_percentiles(df, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}, by, bounded=bounded)
    q = q.withColumn("_iqr", F.col("q3") - F.col("q1"))
    q = q.withColumn("_lf", F.col("q1") - 1.5 * F.col("_iqr")).withColumn("_uf", F.col("q3") + 1.5 * F.col("_iqr"))
    v = F.col(value).cast("double")
    vals = df.select(*by, v.alias("_v")).where(F.col("_v").isNotNull())
    j = _join_groups(vals, q, by)
    agg = j.groupBy(*by).agg(
        F.min(F.when(F.col("_v") >= F.col("_lf"), F.col("_v"))).alias("whisker_low"),
        F.max(F.when(F.col("_v") <= F.col("_uf"), F.col("_v"))).alias("whisker_high"),
        F.count_if((F.col("_v") < F.col("_lf")) | (F.col("_v") > F.col("_uf"))).cast("bigint").alias("outliers"),
    )
    out = _join_groups(q, agg, by)
    return out.select(*by, "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


def equal_width_histogram(values: DataFrame, value: str, bins: int) -> DataFrame:
    """``bins`` equal-width bins from the minimum to the maximum of ``value`` (widened by
    0.5 each way when they are equal). A value equal to the maximum falls in the last bin;
    empty bins appear with count 0. No values gives no rows."""
    v = F.col(value).cast("double")
    vals = values.select(v.alias("_v")).where(F.col("_v").isNotNull())
    rng = vals.agg(F.min("_v").alias("_lo0"), F.max("_v").alias("_hi0"), F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") > 0)
    rng = (rng.withColumn("_lo", F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")))
              .withColumn("_hi", F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")))
              .withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins))
    binned = vals.crossJoin(F.broadcast(rng.select("_lo", "_w"))).withColumn(
        "_g", F.least(F.greatest(F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")) + 1, F.lit(1)), F.lit(bins)))
    # The division can land one bin off at an edge; settle it with the same bounds the rows report.
    lower_of = F.col("_lo") + (F.col("_g") - 1) * F.col("_w")
    upper_of = F.col("_lo") + F.col("_g") * F.col("_w")
    binned = binned.withColumn(
        "bin",
        F.when((F.col("_v") < lower_of) & (F.col("_g") > 1), F.col("_g") - 1)
        .when((F.col("_v") >= upper_of) & (F.col("_g") < bins), F.col("_g") + 1)
        .otherwise(F.col("_g")).cast("bigint"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    grid = values.sparkSession.range(1, bins + 1).select(F.col("id").cast("bigint").alias("bin"))
    frame = grid.crossJoin(F.broadcast(rng.select("_lo", "_w")))
    out = frame.join(counts, "bin", "left").select(
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )
    return out


#: Bandwidths beyond which a value adds nothing to a density: less than 1e-31 of its peak.
KERNEL_REACH = 12


def kernel_density(df: DataFrame, value: str, points: int) -> DataFrame:
    """Gaussian kernel density of the non-null values on ``points`` grid points from minimum to maximum,
    with the bandwidth sample SD x n^(-1/5): point (from 1), x, density, and n, low and high of all values.

    Each distinct value meets only the grid points within reach of its kernel. No rows with fewer than two
    values or if all are equal."""
    values = df.select(F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    counts = materialize(values.groupBy("_v").agg(F.count(F.lit(1)).alias("_w")))
    whole = values.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("_v").alias("_sd"), F.min("_v").alias("low"), F.max("_v").alias("high"))
    whole = materialize(whole.withColumn("_h", F.col("_sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
                        .where((F.col("n") >= 2) & (F.col("_h") > 0) & (F.col("high") > F.col("low"))))
    step = (F.col("high") - F.col("low")) / (points - 1)

    def x(point: Column) -> Column:
        return F.col("low") + (point - 1) * (F.col("high") - F.col("low")) / (points - 1)

    def nearest(v: Column) -> Column:
        return F.least(F.greatest(F.round((v - F.col("low")) / step), F.lit(0.0)), F.lit(points - 1.0)).cast("long") + 1

    reach = KERNEL_REACH * F.col("_h")
    near = counts.crossJoin(F.broadcast(whole)).withColumn(
        "point", F.explode(F.sequence(nearest(F.col("_v") - reach), nearest(F.col("_v") + reach))))
    mass = near.groupBy("point").agg(
        F.sum(F.col("_w") * F.exp(-F.pow((x(F.col("point")) - F.col("_v")) / F.col("_h"), F.lit(2)) / 2)).alias("_mass"))
    grid = whole.withColumn("point", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(points).cast("long"))))
    density = F.coalesce("_mass", F.lit(0.0)) / (F.col("n") * F.col("_h") * (2 * math.pi) ** 0.5)
    return grid.join(mass, "point", "left").select("point", x(F.col("point")).alias("x"), density.alias("density"), "n", "low", "high")


def central_moments(df: DataFrame, value: str) -> DataFrame:
    """Population skewness ``m3 / m2^1.5`` and excess kurtosis ``m4 / m2^2 - 3``; null when m2 = 0.

    Two passes (mean, then central sums) keep the sums well conditioned.
    """
    v = F.col(value).cast("double")
    vals = df.select(v.alias("_x")).where(F.col("_x").isNotNull())
    mean = vals.agg(F.avg("_x").alias("_m"), F.count(F.lit(1)).alias("_n"))
    d = vals.crossJoin(F.broadcast(mean)).withColumn("_d", F.col("_x") - F.col("_m"))
    m = d.agg(
        (F.sum(F.pow("_d", 2)) / F.first("_n")).alias("m2"),
        (F.sum(F.pow("_d", 3)) / F.first("_n")).alias("m3"),
        (F.sum(F.pow("_d", 4)) / F.first("_n")).alias("m4"),
    )
    ok = F.col("m2") > 0
    return m.select(
        F.when(ok, F.col("m3") / F.pow("m2", 1.5)).alias("skewness"),
        F.when(ok, F.col("m4") / F.pow("m2", 2) - 3).alias("kurtosis"),
    )


def correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols``: col_a, col_b, corr.

    A pair counts the rows where both columns are non-null. Its correlation is null (never an error)
    with fewer than two such rows or when either column is constant over them; otherwise a column's
    correlation with itself is 1.

    The columns are stored once and read twice: for the means, then for sums of products of the values
    less their means, which stay well conditioned. The second pass keeps the sums apart by which columns
    are null, so each pair can then add up those rows that it counts."""
    cols = list(cols)
    values = materialize(df.select(*[F.col(c).cast("double").alias(f"_{i}") for i, c in enumerate(cols)]))
    at = range(len(cols))
    means = values.agg(*[F.avg(f"_{i}").alias(f"_m{i}") for i in at])
    centred = values.crossJoin(F.broadcast(means)).select(*[(F.col(f"_{i}") - F.col(f"_m{i}")).alias(f"_{i}") for i in at])
    present = sum((F.col(f"_{i}").isNotNull().cast("long") * 2 ** i for i in at), F.lit(0).cast("long"))
    sums = centred.groupBy(present.alias("_present")).agg(
        F.count(F.lit(1)).alias("_n"),
        *[f(f"_{i}").alias(f"_{name}{i}") for i in at for name, f in (("sum", F.sum), ("min", F.min), ("max", F.max))],
        *[F.sum(F.col(f"_{i}") * F.col(f"_{j}")).alias(f"_{i}x{j}") for i in at for j in at if i <= j])

    def pair(i: int, j: int) -> Column:
        part = {"n": "_n", "ab": f"_{i}x{j}", "aa": f"_{i}x{i}", "bb": f"_{j}x{j}", "a": f"_sum{i}", "b": f"_sum{j}",
                "a_min": f"_min{i}", "a_max": f"_max{i}", "b_min": f"_min{j}", "b_max": f"_max{j}"}
        both = F.col("_present").bitwiseAND(2 ** i | 2 ** j) == 2 ** i | 2 ** j
        return F.when(both, F.struct(*[F.col(c).alias(k) for k, c in part.items()]))

    # One entry for each unordered pair, empty where these rows lack a column of it.
    pairs = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), pair(i, j).alias("s")) for i in at for j in at if i <= j])
    whole = sums.select(F.explode(pairs).alias("p")).groupBy("p.i", "p.j").agg(
        *[F.sum(f"p.s.{c}").alias(c) for c in ("n", "ab", "aa", "bb", "a", "b")],
        *[f(f"p.s.{c}").alias(c) for c, f in (("a_min", F.min), ("a_max", F.max), ("b_min", F.min), ("b_max", F.max))])
    frame = means.select(F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in at for j in at if i <= j]))
                         .alias("p")).select("p.i", "p.j")
    whole = frame.join(whole, ["i", "j"], "left")  # pairs of an empty table are listed too
    n = F.col("n")
    spread = F.sqrt((n * F.col("aa") - F.col("a") * F.col("a")) * (n * F.col("bb") - F.col("b") * F.col("b")))
    corr = F.when(F.col("i") == F.col("j"), F.lit(1.0)).otherwise(F.try_divide(n * F.col("ab") - F.col("a") * F.col("b"), spread))
    varies = (n >= 2) & (F.col("a_max") > F.col("a_min")) & (F.col("b_max") > F.col("b_min"))
    names = F.array(*map(F.lit, cols))
    sides = F.when(F.col("i") == F.col("j"), F.array(F.struct("i", "j"))).otherwise(
        F.array(F.struct("i", "j"), F.struct(F.col("j").alias("i"), F.col("i").alias("j"))))
    return (whole.select(F.explode(sides).alias("p"), F.when(varies, corr).alias("corr"))
            .select(names[F.col("p.i")].alias("col_a"), names[F.col("p.j")].alias("col_b"), "corr"))
