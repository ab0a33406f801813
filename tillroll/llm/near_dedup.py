"""Near-duplicate documents by MinHash, confirmed on their full sets of shingles."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import bucket_of, in_blocks, join_hot
from tillroll.llm.components import connected_components, spanning_forest

#: Signatures: so many hash functions, in bands of so many.
HASHES, BAND = 128, 4
#: Distinct words whose hashes a task keeps; beyond that it starts anew.
REMEMBERED_WORDS = 1_000_000

_draw = np.random.default_rng(20_240_601)
FACTORS = _draw.integers(0, 1 << 63, (HASHES, 1), "u8") * np.uint64(2) + np.uint64(1)
SHIFTS = _draw.integers(0, 1 << 63, (HASHES, 1), "u8")
MIX = np.uint64(0x9E3779B97F4A7C15)


class Shingler:
    """Turns texts into sorted sets of 64-bit hashes of their runs of ``size`` words.

    Words are lower-cased from A to Z and end at ASCII white space. A text of fewer words is one run."""

    def __init__(self, size: int) -> None:
        self.size, self.known = size, {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        if not words:
            return np.empty(0, "u8")
        known = self.known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        for w in set(words).difference(known):
            known[w] = xxhash.xxh64_intdigest(w)
        hashes = np.fromiter(map(known.__getitem__, words), "u8", len(words))
        size = min(self.size, len(words))
        runs = hashes[:len(words) - size + 1].copy()
        for i in range(1, size):
            runs = (runs ^ (runs >> np.uint64(31))) * MIX + hashes[i:len(words) - size + 1 + i]
        return np.unique((runs ^ (runs >> np.uint64(29))) * MIX)


def min_hashes(shingles: np.ndarray) -> bytes:
    """16 bits of the least value of each universal hash function over a set that isn't empty."""
    least = np.full(HASHES, np.iinfo("u8").max, "u8")
    for at in range(0, len(shingles), 512):
        np.minimum(least, (shingles[at:at + 512] * FACTORS + SHIFTS).min(axis=1), out=least)
    return ((least ^ (least >> np.uint64(32))) & np.uint64(0xFFFF)).astype("<u2").tobytes()


def sketch(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, a digest of the whole set and its MinHash signature (null for an empty set)."""
    def sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(words)
        for batch in batches:
            sets = [shingler(t) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets],
                "digest": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                "signature": [min_hashes(s) if len(s) else None for s in sets]})

    return docs.select("doc_id", "text").mapInPandas(
        sketches, "doc_id long, n_shingles long, digest binary, signature binary")


def link_in_groups(met: DataFrame, data: DataFrame, link: Callable[[pd.DataFrame], list[tuple[int, int]]],
                   rows_a_task: int) -> DataFrame:
    """Links (a, b) between ids that share a ``meeting``, judged by their data; many small meetings to a task."""
    def find(batch: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, group in batch.groupby("meeting", sort=False):
            if len(group) > 1:
                ids = group["id"].to_numpy()
                found += [(ids[i], ids[j]) for i, j in link(group)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64").drop_duplicates()

    met = met.select("id", "meeting").checkpoint()
    tasks = max(1, -(-met.count() // rows_a_task))
    return (met.join(data, "id").withColumn("task", bucket_of(tasks, "meeting")).groupBy("task")
            .applyInPandas(find, "a long, b long"))


def similar_signatures(least: float) -> Callable[[pd.DataFrame], list[tuple[int, int]]]:
    """Joins rows whose signatures agree in a share of ``least`` or more."""
    def link(group: pd.DataFrame) -> list[tuple[int, int]]:
        signs = np.frombuffer(b"".join(group["signature"]), "<u2").reshape(-1, HASHES)
        rest = [signs]

        def near(i: int) -> np.ndarray:
            return (rest[0] == signs[i]).sum(axis=1) >= least * HASHES

        def keep(mask: np.ndarray) -> None:
            rest[0] = rest[0][mask]

        return spanning_forest(len(signs), near, keep)
    return link


def similar_sets(words: int, percent: int) -> Callable[[pd.DataFrame], list[tuple[int, int]]]:
    """Joins rows whose full sets of shingles have 100 * intersection >= percent * union."""
    def link(group: pd.DataFrame) -> list[tuple[int, int]]:
        shingler = Shingler(words)
        sets = [shingler(t) for t in group["text"]]
        sizes = np.array([len(s) for s in sets])
        names, flat = np.unique(np.concatenate(sets), return_inverse=True)
        ends = np.cumsum(sizes)
        own = [flat[e - n:e] for e, n in zip(ends, sizes)]
        rest = [flat, sizes]
        marked = np.zeros(len(names), bool)

        def near(i: int) -> np.ndarray:
            flat, sizes_left = rest
            marked[own[i]] = True
            shared = np.add.reduceat(marked[flat], np.cumsum(sizes_left) - sizes_left, dtype="int64")
            marked[own[i]] = False
            return 100 * shared >= percent * (sizes_left + sizes[i] - shared)

        def keep(mask: np.ndarray) -> None:
            rest[0], rest[1] = rest[0][np.repeat(mask, rest[1])], rest[1][mask]

        return spanning_forest(len(sets), near, keep)
    return link


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80, largest_block: int = 20_000) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of ``percent`` / 100 or more.

    1. Each document gets a MinHash signature; documents with equal sets go on as one.
    2. Documents that agree in a whole band of the signature meet. Among those that meet, signatures
       that agree nearly as often as linked documents would (five standard deviations below the
       limit) put documents into one cluster.
    3. Within each cluster, full sets decide on the links.
    Both steps only keep links that join parts not yet joined, so a group of copies gives as many
    links as it has members, not as many as it has pairs. Linked documents miss each other in step 2
    with a chance of about one in ten million. Blocks of ``largest_block`` rows bound what a task holds.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reached, its own included) and kept.
    Documents without words, empty or null, are linked with nothing. Rows that repeat a doc_id share
    its component and are all kept or all dropped. Other columns are ignored.
    """
    sketches = sketch(docs, words).checkpoint()
    sets = (sketches.where("n_shingles > 0").groupBy("digest")
            .agg(F.min("doc_id").alias("id"), F.min("signature").alias("signature")))
    bands = F.transform(F.sequence(F.lit(0), F.lit(HASHES // BAND - 1)), lambda i: F.xxhash64(
        i, F.substring(F.col("signature"), i * (2 * BAND) + 1, F.lit(2 * BAND))))
    keys = sets.select("id", F.explode(bands).alias("band"))
    shared = keys.groupBy("band").count().where("count > 1").select("band")
    met = in_blocks(keys.join(shared, "band"), "band", "id", largest_block)
    limit = percent / 100
    least = limit - 5 * (limit * (1 - limit) / HASHES) ** 0.5
    likely = link_in_groups(met, sets.select("id", "signature"), similar_signatures(least), 20_000)
    clusters = connected_components(likely)
    clusters = clusters.unionByName(clusters.select(F.col("component").alias("id"), "component").distinct())
    links = link_in_groups(in_blocks(clusters, "component", "id", largest_block),
                           docs.select(F.col("doc_id").alias("id"), "text"), similar_sets(words, percent), 2_000)
    found = connected_components(links)
    named = (sets.select("digest", "id").join(found, "id", "left")
             .select("digest", F.coalesce("component", "id").alias("component_id")))
    own = F.coalesce("component_id", "doc_id")
    return join_hot(sketches.drop("signature"), named, "digest", "doc_id", "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), F.col("doc_id").eqNullSafe(own).alias("kept"))
