"""Whitening of embeddings by principal components that come from an exact characteristic polynomial."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator
from decimal import Decimal, localcontext

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.vectors import matrices, scaled, usable

#: Correct bits of an eigenvalue, and digits of the arithmetic for its eigenvector.
BITS, DIGITS = 100, 80


def summed(rows: DataFrame, products: Callable[[pd.DataFrame], np.ndarray], kind: str) -> np.ndarray:
    """The sum of a square matrix that each batch of rows has; each task sends one matrix."""
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(map(products, batches))
        if np.ndim(total):
            yield pd.DataFrame({"place": np.arange(total.size), "value": total.ravel()})

    sums = rows.mapInPandas(each, f"place int, value {kind}").groupBy("place").agg(F.sum("value")).collect()
    width = round(len(sums) ** 0.5)
    return np.array([value for _, value in sorted(sums)]).reshape(width, width)


def hessenberg_polynomial(matrix: np.ndarray, p: int) -> list[int]:
    """The characteristic polynomial modulo a prime below 2^31, highest power first.

    The matrix is brought to Hessenberg form by similar row and column steps, whose leading blocks give the polynomial one by one."""
    h, n = (matrix % p).astype(np.int64), len(matrix)
    for k in range(1, n - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        swap = k + below[0]
        h[[k, swap]] = h[[swap, k]]
        h[:, [k, swap]] = h[:, [swap, k]]
        times = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1:] = (h[k + 1:] - times[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1:] * times % p).sum(axis=1)) % p
    blocks = np.zeros((n + 1, n + 1), np.int64)  # lowest power first
    blocks[0, 0] = 1
    for k in range(n):
        path, weights = 1, np.zeros(k + 1, np.int64)
        for i in range(k, -1, -1):
            weights[i] = int(h[i, k]) * path % p
            path = path * int(h[i, i - 1]) % p if i else 0
        blocks[k + 1] = (np.roll(blocks[k], 1) - (weights[:, None] * blocks[:k + 1] % p).sum(axis=0)) % p
    return blocks[n, ::-1].tolist()


def primes_below(top: int, bits: int) -> list[int]:
    """The largest primes below ``top`` whose product has more than so many bits."""
    small = np.arange(3, int(top ** 0.5) + 1, 2)
    found, at = [], top - 1 - top % 2
    while bits >= 0:
        if (at % small).all():
            found.append(at)
            bits -= at.bit_length() - 1
        at -= 2
    return found


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """The exact polynomial of a matrix of whole numbers without negative eigenvalues, highest power first.

    Tasks find it modulo many primes; Chinese remainders give the whole coefficients, which the trace bounds."""
    n = len(matrix)
    primes = primes_below(2 ** 31, n * (1 + int(np.trace(matrix)) // n).bit_length() + n + 2)

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(rest=[hessenberg_polynomial(matrix, p) for p in batch["p"].tolist()])

    whole, product = [0] * (n + 1), 1
    for p, rest in spark.createDataFrame([(p,) for p in primes], "p long").mapInPandas(each, "p long, rest array<long>").collect():
        inverse = pow(product, -1, p)
        whole = [c + product * ((r - c) * inverse % p) for c, r in zip(whole, rest)]
        product *= p
    return [c - product if 2 * c > product else c for c in whole]


def roots_above(polynomial: list[int], at: int, shift: int) -> int:
    """How many roots exceed at / 2^shift, repeated ones counted each time, if all roots are real.

    These are the sign changes of the polynomial moved there, by Descartes' rule, which is exact for real roots."""
    moved = [c << shift * i for i, c in enumerate(polynomial)]
    for end in range(len(moved), 1, -1):
        for i in range(1, end):
            moved[i] += at * moved[i - 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], most: int) -> list[Decimal]:
    """The largest positive roots in falling order, each halved in until BITS bits are right."""
    found, top = [], 1 + max(0, -polynomial[1])  # no root exceeds their sum
    for k in range(1, min(most, roots_above(polynomial, 0, 0)) + 1):
        low, high, shift = 0, top, 0
        while high - low > 1 or low.bit_length() <= BITS:
            if high - low == 1:
                low, high, shift = 2 * low, 2 * high, shift + 1
            middle = (low + high) // 2
            low, high = (middle, high) if roots_above(polynomial, middle, shift) >= k else (low, middle)
        # The middle of the last two is no whole number, so it is never an eigenvalue itself.
        found.append(Decimal(2 * low + 1) / 2 ** (shift + 1))
    return found


def solved(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve linear equations by elimination with the largest pivots, in the numbers' own arithmetic."""
    rows = np.column_stack([matrix, right])
    n = len(rows)
    for k in range(n):
        pivot = k + int(np.abs(rows[k:, k]).argmax())
        rows[[k, pivot]] = rows[[pivot, k]]
        rows[k + 1:, k:] -= np.outer(rows[k + 1:, k] / rows[k, k], rows[k, k:])
    out = rows[:, n].copy()
    for k in range(n - 1, -1, -1):
        out[k] = (out[k] - rows[k, k + 1:n] @ out[k + 1:]) / rows[k, k] if k < n - 1 else out[k] / rows[k, k]
    return out


def unit_vectors(matrix: np.ndarray, roots: list[Decimal]) -> np.ndarray:
    """An eigenvector of length 1 for each root, as columns, by inverse iteration; those of equal roots are orthogonal."""
    exact, found = np.array([[Decimal(int(c)) for c in row] for row in matrix]), []
    for k, root in enumerate(roots):
        draw = random.Random(k)
        vector = np.array([Decimal(draw.randint(1, 1000)) for _ in matrix])
        for _ in range(2):
            vector = solved(exact - root * np.identity(len(matrix), int), vector)
            for _ in range(2):
                vector = vector / (vector @ vector).sqrt()
                for other in found:
                    vector = vector - (vector @ other) * other
        found.append(vector / (vector @ vector).sqrt())
    return np.array(found, float).T


def whiten(vectors: DataFrame, scale: float = 64, most: int = 16) -> DataFrame:
    """Project embeddings on their first ``most`` principal components, scaled to variance 1.

    ``vectors`` has vec_id and embedding, whose components are taken times ``scale``, rounded down. The fit counts each
    distinct vector once. Its scatter matrix is summed in whole numbers, so a constant added to all components would
    change nothing. The eigenvalues are roots of its exact characteristic polynomial.

    Returns for each row and component: vec_id, component (from 1, by falling variance), n (distinct vectors), deviation
    (exact sum of squares of n times the vector minus the sum of all, as decimal), whitened, explained (share of the
    variance) and identity_error (largest difference between the covariance of the whitened fit and the identity).

    Rows whose vector is null or has null or non-finite components are left out; those with a null or repeated vec_id
    stay. Shorter vectors are filled up with zeros. Only directions in which the vectors differ are components: there are
    fewer than ``most`` if the vectors are few or narrow, and no rows for an empty table or equal vectors. Other columns
    are ignored. The driver holds sums for each pair of dimensions; its work grows with the cube of the width.
    """
    spark, key = vectors.sparkSession, dict(vectors.dtypes)["vec_id"]
    schema = (f"vec_id {key}, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    rows = vectors.where(usable()).select("vec_id", scaled(scale).alias("vector"))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))))
    fit = rows.select("vector").distinct().checkpoint()

    def products(batch: pd.DataFrame) -> np.ndarray:
        m = np.column_stack([np.ones(len(batch), np.int64), matrices(batch["vector"], batch["vector"])[0]])
        # Doubles are exact, and much faster, as long as no sum reaches 2^53.
        m = m.astype(float if len(m) * int(np.abs(m).max()) ** 2 < 2 ** 53 else object)
        return np.array([[int(c) for c in row] for row in m.T @ m], object)

    sums = summed(fit, products, "decimal(28,0)")
    if not sums.size:
        return spark.createDataFrame([], schema)
    sums = np.array([[int(c) for c in row] for row in sums], object)
    n, total = sums[0, 0], sums[0, 1:]
    scatter = n * sums[1:, 1:] - np.outer(total, total)
    if not width or not np.trace(scatter):
        return spark.createDataFrame([], schema)
    with localcontext(prec=DIGITS):
        roots = largest_roots(characteristic_polynomial(spark, scatter), most)
        # The covariance is the scatter over n squared.
        project = unit_vectors(scatter, roots) * [float(n / root.sqrt()) for root in roots]
        explained = [float(root / int(np.trace(scatter))) for root in roots]
    mean = (total / n).astype(float)

    def whitened(batch: pd.DataFrame) -> np.ndarray:
        return (matrices(batch["vector"], batch["vector"])[0] - mean) @ project

    covariance = summed(fit, lambda batch: whitened(batch).T @ whitened(batch), "double") / n
    error = float(np.abs(covariance - np.identity(len(roots))).max())

    def projected(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own, sums = matrices(batch["vector"], pd.Series([total.astype(np.int64)]))
            yield pd.DataFrame({"vec_id": batch["vec_id"], "squares": (own ** 2).sum(axis=1), "products": own @ sums[0],
                                "whitened": list(whitened(batch))})

    times = F.lit(n).cast("decimal(20,0)")
    deviation = (times * times * F.col("squares") - 2 * times * F.col("products") + F.lit(Decimal(int(total @ total)))).cast("decimal(38,0)")
    return (rows.mapInPandas(projected, f"vec_id {key}, squares long, products long, whitened array<double>")
            .select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.element_at(F.array(*map(F.lit, explained)), F.col("at") + 1).alias("explained"),
                    F.lit(error).alias("identity_error")))
