"""Made-up documents with the rows that real corpora surprise with."""

from __future__ import annotations

import random

import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "kept boolean, size string, digest int, key string, meeting int, part double")


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(1, 8))) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Plain, copied, nearly copied, empty, null, blank, repetitive, very long and non-ASCII texts."""
    plain = [words(i, 80 + 10 * i) for i in range(12)]
    near = [p.replace(" ", " x ", 1) for p in plain[:4]]
    return [*plain, *plain[:3], *near, plain[5].replace(" ", "\n\t"), None, "", " \n ", "one two", "one  two", "a",
            "same words " * 200, "é" * 5000, "\U0001F600 " * 70, words(99, 20_000), plain[7] + " " + plain[8]]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as a table whose extra columns have names that operators use inside."""
    rows = [(i, t, [None, "en", "fr"][i % 3], [None, "s1", "s10", "s2"][i % 4], None, None, "7", i, None, 1, None)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
