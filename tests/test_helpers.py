"""The distributed helpers against plain numpy and pandas on generated data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillroll.functions import ordering
from tillroll.functions.ordering import forward_fill, rank_desc, with_position, with_running_sums
from tillroll.functions.stats import box_stats, correlations, exact_percentiles, kernel_density


@pytest.fixture(autouse=True)
def several_slices(monkeypatch):
    """Ordered scans of these small tables still use several tasks."""
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 300)


def _values(seed: int, n: int = 3000):
    rng = np.random.default_rng(seed)
    v = np.round(rng.lognormal(2.0, 1.5, n), 2)
    v[: n // 3] = 7.5          # one value held by a third of the rows
    v[n // 3: n // 3 + 5] = -3.0
    g = rng.choice(["a", "b", "c"], n)
    return pd.DataFrame({"g": g, "v": v})


@pytest.mark.parametrize("seed", [1, 2])
def test_exact_percentiles_match_numpy(spark, seed):
    pdf = _values(seed)
    df = spark.createDataFrame(pdf).union(spark.createDataFrame([("a", None)], "g string, v double"))
    probs = {"p01": 0.01, "p10": 0.1, "p50": 0.5, "p90": 0.9, "p100": 1.0}
    got = exact_percentiles(df, "v", probs).collect()[0]
    for k, p in probs.items():
        assert got[k] == pytest.approx(np.percentile(pdf.v, p * 100), rel=1e-12, abs=1e-12)
    bounded = exact_percentiles(df, "v", probs, bounded=True).collect()[0]
    assert all(bounded[k] == pytest.approx(got[k]) for k in probs)
    grouped = {r.g: r for r in exact_percentiles(df, "v", {"m": 0.5}, by=["g"]).collect()}
    for g, sub in pdf.groupby("g"):
        assert grouped[g].m == pytest.approx(np.percentile(sub.v, 50))


def test_box_stats_whiskers(spark):
    pdf = _values(3, 500)
    got = {r.g: r for r in box_stats(spark.createDataFrame(pdf), "v", ["g"]).collect()}
    for g, sub in pdf.groupby("g"):
        q1, q3 = np.percentile(sub.v, [25, 75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert got[g].whisker_low == sub.v[sub.v >= lo].min()
        assert got[g].whisker_high == sub.v[sub.v <= hi].max()
        assert got[g].outliers == int(((sub.v < lo) | (sub.v > hi)).sum())


@pytest.mark.parametrize("parts", [1, 7])
def test_positions_and_running_sums_match_pandas(spark, parts):
    pdf = _values(4, 2000).reset_index().rename(columns={"index": "id"})
    df = spark.createDataFrame(pdf).repartition(parts)
    order = [F.col("v").desc(), F.col("id").asc()]
    pos = with_position(df, order, "pos", total="n").toPandas().set_index("id")
    run = with_running_sums(df, order, {"cum": "v"}, position="p2").toPandas().set_index("id")
    exp = pdf.sort_values(["v", "id"], ascending=[False, True]).reset_index(drop=True)
    exp["pos"] = np.arange(1, len(exp) + 1)
    exp["cum"] = exp.v.cumsum()
    exp = exp.set_index("id")
    assert (pos.pos == exp.pos.loc[pos.index]).all() and (pos.n == len(pdf)).all()
    assert np.allclose(run.cum, exp.cum.loc[run.index]) and (run.p2 == exp.pos.loc[run.index]).all()


def test_forward_fill_matches_pandas(spark):
    rng = np.random.default_rng(5)
    n = 1500
    pdf = pd.DataFrame({"k": np.arange(n), "x": np.where(rng.random(n) < 0.6, np.nan, rng.integers(0, 100, n))})
    pdf.loc[:3, "x"] = np.nan
    rows = [(int(k), None if np.isnan(x) else float(x)) for k, x in zip(pdf.k, pdf.x)]
    df = spark.createDataFrame(rows, "k bigint, x double").repartition(5)
    got = forward_fill(df, [F.col("k")], "x", "f").toPandas().sort_values("k")
    assert np.allclose(got.f.to_numpy(dtype=float), pdf.x.ffill().to_numpy(), equal_nan=True)


def test_rank_desc_matches_min_rank(spark):
    pdf = pd.DataFrame({"id": range(400), "m": np.random.default_rng(6).integers(0, 20, 400)})
    got = rank_desc(spark.createDataFrame(pdf), "m", "r").toPandas().set_index("id").sort_index()
    exp = pdf.m.rank(method="min", ascending=False).astype(int)
    assert (got.r.to_numpy() == exp.to_numpy()).all()


def test_percentiles_match_numpy(spark):
    pdf = _values(7, 2500)
    got = {r.g: r for r in exact_percentiles(spark.createDataFrame(pdf), "v", {"p10": 0.1, "p50": 0.5, "p90": 0.9},
                                             by=["g"]).collect()}
    for g, sub in pdf.groupby("g"):
        assert [got[g].p10, got[g].p50, got[g].p90] == pytest.approx(np.percentile(sub.v, [10, 50, 90]).tolist(), rel=1e-12)


def test_percentiles_of_clustered_values_use_even_slices(spark):
    # Ever closer to zero: no equal ranges would part these values.
    v = np.concatenate([2.0 ** -np.arange(1000), [1e300]])
    df = spark.createDataFrame(pd.DataFrame({"v": v}))
    got = exact_percentiles(df, "v", {"q": 0.3, "top": 1.0}).first()
    assert got.q == pytest.approx(np.percentile(v, 30), rel=1e-12) and got.top == 1e300
    slices = ordering.ordered_slices(df, [F.col("v").asc()]).groupBy(ordering.PART).count().toPandas()
    assert len(slices) == 4 and slices["count"].max() < 400


def test_correlations_match_numpy_on_complete_pairs(spark):
    rng = np.random.default_rng(8)
    pdf = pd.DataFrame({"a": rng.normal(1e6, 1, 400), "k": 3.3})
    pdf["b"] = pdf.a * 2 + rng.normal(0, 1, 400)
    pdf["c"] = rng.exponential(1, 400)
    pdf.loc[::3, "b"] = None
    pdf.loc[1::5, "c"] = None
    pdf["once"] = [1.0] + [None] * 399
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "a double, k double, b double, c double, once double")
    got = {(r.col_a, r.col_b): r["corr"] for r in correlations(df, list(pdf.columns)).collect()}
    assert len(got) == 25
    for (x, y), corr in got.items():
        both = pdf[[x, y]].dropna() if x != y else pdf[[x]].dropna()
        if "k" in (x, y) or "once" in (x, y):
            assert corr is None
        else:
            assert corr == pytest.approx(np.corrcoef(both[x], both[y])[0, 1] if x != y else 1.0, abs=1e-9)
    assert {r["corr"] for r in correlations(df.where("false"), ["a", "b"]).collect()} == {None}


def test_density_matches_a_full_kernel_sum(spark):
    rng = np.random.default_rng(9)
    v = np.concatenate([rng.normal(0, 0.01, 500), np.full(300, 0.02), [-40.0, 7.0]])
    got = kernel_density(spark.createDataFrame(pd.DataFrame({"v": v})), "v", 200).orderBy("point").toPandas()
    h, x = v.std(ddof=1) * len(v) ** -0.2, np.linspace(v.min(), v.max(), 200)
    full = np.exp(-(x[:, None] - v) ** 2 / (2 * h * h)).sum(axis=1) / (len(v) * h * np.sqrt(2 * np.pi))
    assert np.allclose(got.x, x) and np.allclose(got.density, full, rtol=1e-9, atol=1e-12)
    assert kernel_density(spark.createDataFrame([(1.0,), (1.0,), (None,)], "v double"), "v", 200).isEmpty()
