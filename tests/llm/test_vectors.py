"""Searches over embeddings and their whitening, against plain numpy on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import hard_negatives, top_search, vectors, whitening

#: Extra columns have names that the operators use inside.
SCHEMA = "vec_id long, embedding array<float>, label int, vector string, score int, rank int, by int, block int, n long, least int"


@pytest.fixture(scope="module")
def rows():
    """Vectors around three centres, with copies, zeros, shorter ones, and ones that take no part."""
    draw = np.random.default_rng(5)
    out = [(i, (np.eye(3, 9)[i % 3] + draw.normal(0, 0.4, 9)).tolist(), i % 4) for i in range(400)]
    out += [(400 + i, out[7][1], i % 2) for i in range(60)]
    out += [(460, [0.0] * 9, 1), (461, [1.0, 0.5], 2), (462, [], 3), (470, None, 1), (480, [1.0, None], 1),
            (490, [math.nan] * 9, 1), (500, [math.inf] * 9, 1), (510, out[3][1], None), (None, out[3][1], 1)]
    return out


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, 1, 1, 1, 1, 1) for r in rows], SCHEMA).repartition(3)


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 9 * 100)
    monkeypatch.setattr(top_search, "LEAF", 8)
    monkeypatch.setattr(hard_negatives, "SMALLEST", 2)


def whole(rows, scale, labelled=False):
    out = {}
    for i, v, label in rows:
        if i is not None and v is not None and (label is not None or not labelled) and all(c is not None and math.isfinite(c) for c in v):
            out[i] = (np.array([math.floor(float(np.float32(c)) * scale) for c in v] + [0] * (9 - len(v))), label)
    return out


def test_strassen_equals_plain_products():
    draw = np.random.default_rng(1)
    for n, m, k in (1, 1, 1), (17, 33, 65), (40, 64, 100), (0, 5, 3):
        a, b = draw.integers(-10 ** 6, 10 ** 6, (n, m)), draw.integers(-10 ** 6, 10 ** 6, (m, k))
        assert (hard_negatives.strassen(a, b) == a @ b).all()


def test_hard_negatives_equal_a_full_scan(table, rows, small_blocks):
    got = {tuple(r) for r in hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()}
    part, expected = whole(rows, 256, labelled=True), set()
    for a, (v, label) in part.items():
        if a % 10:
            continue
        scored = sorted((-int(v @ w), i, other) for i, (w, other) in part.items() if i != a)
        for s, p, _ in [x for x in scored if x[2] == label][:5]:
            window = [(t, i) for t, i, other in scored if other != label and 80 * -s <= 100 * -t <= 100 * -s][:5]
            expected |= {(a, p, k, i, -s, -t) for k, (t, i) in enumerate(window, 1)}
    assert got == expected and len(got) > 500


def test_top_products_equal_a_full_scan(table, rows, small_blocks):
    got = {tuple(r) for r in top_search.top_products(table, F.col("vec_id") % 10 == 0).collect()}
    part = whole(rows, 1024)
    expected = {(q, k, i, -s) for q, (v, _) in part.items() if q % 10 == 0
                for k, (s, i) in enumerate(sorted((-int(v @ w), i) for i, (w, _) in part.items() if i != q)[:10], 1)}
    assert got == expected


def test_fewer_rows_than_asked_for_are_all_returned(table):
    found = top_search.top_products(table.where("vec_id < 4"), F.col("vec_id") >= 0)
    assert sorted(map(tuple, found.groupBy("query_id").count().collect())) == [(i, 3) for i in range(4)]


def test_whitening_equals_numpy(table, rows):
    got = whitening.whiten(table, most=16).toPandas()
    usable = [(i, v) for i, v, _ in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    x = np.array([[math.floor(float(np.float32(c)) * 64) for c in v] + [0] * (9 - len(v)) for _, v in usable])
    fit = np.unique(x, axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 9 * len(usable) and (got["n"] == len(fit)).all() and got["identity_error"].max() < 1e-9
    deviation = ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1)
    for k in range(9):
        expected = (x - fit.mean(axis=0)) @ directions[:, 8 - k] / math.sqrt(values[8 - k])
        part = got[got["component"] == k + 1]
        assert np.allclose(part["explained"], values[8 - k] / values.sum())
        assert sorted(part["deviation"].astype(int)) == sorted(deviation)
        # The sign of a component is free.
        assert any(np.allclose(np.sort(part["whitened"]), np.sort(sign * expected), atol=1e-9) for sign in (1, -1))


def test_equal_variances_give_orthogonal_components(spark):
    corners = [(i, [float(i & 1), float(i >> 1 & 1), float(i >> 2 & 1)], 0) for i in range(8)]
    got = whitening.whiten(spark.createDataFrame(corners, "vec_id long, embedding array<double>, label int"))
    assert got.count() == 24 and got.first().identity_error < 1e-12


def test_tables_without_usable_vectors_give_no_rows(table):
    for part in table.where("false"), table.where("vec_id IN (470, 480)"), table.where("vec_id = 462"):
        assert hard_negatives.hard_negatives(part, F.col("vec_id") >= 0).isEmpty()
        assert top_search.top_products(part, F.col("vec_id") >= 0).isEmpty()
        assert whitening.whiten(part).isEmpty()
    assert whitening.whiten(table.where("vec_id BETWEEN 400 AND 410")).isEmpty()
