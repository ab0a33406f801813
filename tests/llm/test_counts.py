"""Counts, capitals and shard sizes against plain Python, on texts made up for the test."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import language_model, near_dedup, quality, sharding

from .conftest import words

SCHEMA = "doc_id long, text string, lang string, source string"


def test_quality_counts(spark):
    texts = ["# one\none\n\n one\n# one\n \t\n$50 & <b>|</b>\n", "é ü\x0bx*%", "a\r\na\r\na", "\n\n", "", None, "\U0001F600 & \U0001F600", "x\n" * 500]
    rows = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.word_chars, r.n_symbols, r.n_dup_lines) for r in quality.judge_quality(rows).collect()}
    for i, text in enumerate(t or "" for t in texts):
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert got[i] == (sum(map(len, re.findall(r"[^\x20\x09-\x0D]+", text))), len(re.findall(r"[#*$%&|<>]", text)),
                          len(lines) - len(set(lines))), text


def test_only_ascii_capitals_are_lowered(spark):
    plain = words(1, 60)
    texts = [plain, plain.upper(), "É " + " É".join(plain.split()), "é " + " é".join(plain.split()), *(words(i, 60) for i in range(2, 9))]
    rows = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id: r.component_id for r in near_dedup.near_copies(rows, 3, 85).collect()} == {
        i: 0 if i == 1 else i for i in range(len(texts))}

    def lowered(text):
        return re.sub("[A-Z]+", lambda m: m[0].lower(), text).split(" ") + ["\n"]

    seen = Counter(w for i, t in enumerate(texts) if zlib.crc32(str(i).encode()) % 7 != 2 for w in lowered(t))
    total = sum(seen.values())
    for r in language_model.score_texts(rows).collect():
        assert r.n_known == sum(w in seen for w in lowered(texts[r.doc_id]))
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in lowered(texts[r.doc_id])))


def test_shards_have_equal_bytes_and_keep_small_groups_together(spark):
    texts = [words(i, 5 + i * 37 % 90) for i in range(3000)]
    texts[100:110] = [texts[100]] * 10
    texts[1000:2000] = [texts[1000]] * 1000  # a third of all rows, far beyond a shard
    rows = spark.createDataFrame([(i, t, "en", f"s{i % 3}") for i, t in enumerate(texts)], SCHEMA)
    got = sharding.metadata_shards(rows, shards=8).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() < 1.03 * sizes.mean() and sizes.min() > 0.97 * sizes.mean()
    assert got[got.doc_id.between(100, 109)].shard.nunique() == 1 < got[got.doc_id.between(1000, 1999)].shard.nunique()


def test_small_groups_are_judged_by_themselves_as_far_as_they_go(spark):
    def text(i, mark):
        return words(i, 60).replace(" ", f"{mark} ")
    # Made up: a large plain source, a large and a small one in which every word has a mark, and a few texts of others.
    rows = [(10_000 + i, text(i, ""), "en", "plain") for i in range(3000)]
    rows += [(1000 + i, text(i, "%"), "en", "marked") for i in range(600)]
    rows += [(2000 + i, text(i, "%%%%"), "en", "few") for i in range(12)]
    rows += [(3000 + i, text(i, ""), None, f"tiny{i % 4}") for i in range(8)]
    kept = {r.doc_id for r in quality.judge_quality(spark.createDataFrame(rows, SCHEMA)).where("kept").collect()}
    assert kept == {r[0] for r in rows if not 2000 <= r[0] < 3000}


def test_estimates_match_a_plain_one(spark):
    draw = np.random.default_rng(3)
    spreads = {"a": 0.1, "b": 0.2}
    points = {g: draw.normal(size=(n, 2)) @ [[1, 0.5], [0, 1]] + m for g, n, m in (("x", 301, 0), ("y", 9, 1))}
    table = spark.createDataFrame([(i, g, *map(float, v)) for g, p in points.items() for i, v in enumerate(p)],
                                  "doc_id long, g string, a double, b double")

    def plain(p, prior=None):
        center, cov = np.sort(p, axis=0)[(len(p) - 1) // 2], np.diag([0.01, 0.04])
        for _ in range(3):
            d = np.einsum("ij,jk,ik->i", p - center, np.linalg.inv(cov), p - center)
            near = p[d <= np.sort(d)[math.ceil(0.75 * len(p)) - 1]]
            center, cov = near.mean(0), np.cov(near.T, bias=True) + np.diag([0.01, 0.04])
            if prior:
                own = len(near) / (len(near) + 50)
                center, cov = own * center + (1 - own) * prior[0], own * cov + (1 - own) * prior[1]
        return center, cov

    first = quality.minimum_covariance(table.withColumn("g", F.lit("")), "g", spreads).first()
    prior = plain(np.concatenate(list(points.values())))
    for r in [first, *quality.minimum_covariance(table, "g", spreads, first, 50).collect()]:
        center, cov = plain(points[r.g], prior) if r.g else prior
        factor = np.array([[r.f_0_0, 0], [r.f_1_0, r.f_1_1]])
        assert np.allclose([r.u_0, r.u_1], center) and np.allclose(factor @ factor.T, cov)
