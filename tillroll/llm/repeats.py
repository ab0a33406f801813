"""Remove passages that occur earlier in the corpus, by suffix arrays over pieces that can match."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.suffixes import repeated_starts

#: Bytes of the short strings whose least hash in a window decides where the window is compared.
GRAM = 32
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of pieces that share one suffix array.
ARRAY_BYTES = 1_500_000


def utf8(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def grams(text: bytes) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position of a text that has as many."""
    h, size = np.frombuffer(text, "u1").astype("u8") + np.uint64(1), 1
    while size < GRAM:
        h = (h[:-size] * MIX) ^ (h[size:] + (h[:-size] >> np.uint64(29)))
        size *= 2
    return (h ^ (h >> np.uint64(32))) * MIX


def window_runs(h: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut the windows of ``length`` bytes into runs with one key: where each run starts, and its key.

    The key of a window is the least hash of the strings in it, so equal windows have equal keys
    wherever they stand."""
    want, size = length - GRAM + 1, 1
    while 2 * size <= want:
        h = np.minimum(h[:-size], h[size:])
        size *= 2
    if size < want:
        h = np.minimum(h[:size - want], h[want - size:])
    starts = np.append(0, np.flatnonzero(h[1:] != h[:-1]) + 1)
    return starts, h[starts]


def key_rows(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """The keys of each text, twice if their string occurs more than once in it."""
    for batch in batches:
        found, sizes = [np.empty(0, "u8")], []
        for text in map(utf8, batch["text"]):
            places = np.empty(0, "u8")
            if len(text) >= length:
                h = grams(text)
                keys = np.unique(window_runs(h, length)[1])
                places = h[keys[np.minimum(np.searchsorted(keys, h), len(keys) - 1)] == h]
                if len(places) > len(keys):
                    keys, counts = np.unique(places, return_counts=True)
                    places = np.repeat(keys, np.minimum(counts, 2))
            found.append(places)
            sizes.append(len(places))
        yield pd.DataFrame({"doc_id": np.repeat(batch["doc_id"].to_numpy(), sizes), "key": np.concatenate(found).view("i8")})


def shared_keys(batches: Iterator[pd.DataFrame], largest_block: int) -> Iterator[pd.DataFrame]:
    """Of one task's keys, those with more than one row, and the blocks that each is dealt to."""
    part = pd.concat([pd.DataFrame({"doc_id": [], "key": []}, dtype="int64"), *batches])
    part = part.sort_values(["key", "doc_id"], kind="stable")
    keys = part["key"].to_numpy()
    edges = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1)) if len(keys) else np.empty(0, "i8")
    sizes = np.diff(np.append(edges, len(keys)))
    part["blocks"] = np.repeat(-(-sizes // largest_block), sizes)
    yield part[np.repeat(sizes > 1, sizes)].drop_duplicates(["key", "doc_id"])


def shared_pieces(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """The runs of windows whose keys are shared, with their bytes, for each meeting of blocks."""
    for batch in batches:
        rows = []
        batch = batch[batch["keys"].notna()]
        for doc_id, text, keys, blocks in zip(*(batch[c] for c in ("doc_id", "text", "keys", "blocks"))):
            data = utf8(text)
            starts, own = window_runs(grams(data), length)
            order = np.argsort(keys)
            keys, blocks = keys[order], blocks[order]
            own = own.view("i8")
            at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
            ends = np.append(starts[1:], len(data) - length + 1) + length - 1
            for i in np.flatnonzero(keys[at] == own).tolist():
                n, key = int(blocks[at[i]]), int(own[i])
                mine = doc_id % n
                for other in range(n):
                    meeting = hash((key, min(mine, other), max(mine, other))) if n > 1 else key
                    rows.append((meeting, doc_id, int(starts[i]), data[starts[i]:ends[i]]))
            if len(rows) > 20_000:
                yield pd.DataFrame(rows, columns=["meeting", "doc_id", "start", "piece"])
                rows = []
        yield pd.DataFrame(rows, columns=["meeting", "doc_id", "start", "piece"])


def repeated_pieces(rows: list[tuple[int, int, bytes]], length: int) -> list[tuple[int, int, int]]:
    """Spans (doc_id, start, end) of the pieces' bytes that lie in a string with an earlier start."""
    # A piece dealt to several meetings may come more than once.
    rows = sorted(set(rows))
    first: dict[bytes, tuple[int, int]] = {}
    spans = []
    for doc_id, start, piece in rows:
        if piece in first:
            spans.append((doc_id, start, start + len(piece)))
        else:
            first[piece] = (doc_id, start)
    if not first:
        return spans
    found = repeated_starts(list(first), length)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], found.view("i1"), [0]])))
    at = np.cumsum([0, *(len(p) + 1 for p in first)])
    places = list(first.values())
    for low, high, own in zip(edges[::2].tolist(), edges[1::2].tolist(),
                              (np.searchsorted(at, edges[::2], "right") - 1).tolist()):
        doc_id, start = places[own]
        spans.append((doc_id, start + low - int(at[own]), start + high - int(at[own]) - 1 + length))
    return spans


def find_spans(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Repeats among pieces that come sorted by meeting, about ``ARRAY_BYTES`` of them at a time."""
    rows, size, last = [], 0, None
    for batch in batches:
        for meeting, doc_id, start, piece in zip(*(batch[c] for c in ("meeting", "doc_id", "start", "piece"))):
            if size > ARRAY_BYTES and meeting != last:
                yield pd.DataFrame(repeated_pieces(rows, length), columns=["doc_id", "low", "high"])
                rows, size = [], 0
            rows.append((doc_id, start, bytes(piece)))
            size, last = size + len(piece), meeting
    yield pd.DataFrame(repeated_pieces(rows, length), columns=["doc_id", "low", "high"])


def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Remove the spans from each text."""
    for batch in batches:
        rows = []
        for doc_id, text, low, high in zip(*(batch[c] for c in ("doc_id", "text", "low", "high"))):
            data, kept, at, spans = utf8(text), [], 0, 0
            if low is not None:
                order = np.argsort(low)
                until = -1
                for a, b in zip(low[order].tolist(), high[order].tolist()):
                    if a > until:
                        kept.append(data[at:a])
                        spans += 1
                    at = until = max(until, b)
            kept.append(data[at:])
            left = b"".join(kept)
            rows.append((doc_id, left, len(data), len(data) - len(left), spans))
        yield pd.DataFrame(rows, columns=["doc_id", "text", "n_bytes", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame, length: int = 100, largest_block: int = 200_000) -> DataFrame:
    """Remove each byte in a string of ``length`` bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller doc_id, or before in the same one. Strings are judged on
    the input and never run over documents. Equal strings meet without comparing everything: windows
    are dealt out by a key that depends on their bytes alone, runs of windows with one key travel as one
    piece, and pieces whose key occurs once stay at home. Each task sorts its pieces' suffixes and
    compares neighbours. Keys with over ``largest_block`` documents are dealt to pairs of blocks.

    Returns doc_id, text (what is left, as bytes), n_bytes, n_removed, n_spans (runs of removed bytes).
    Null texts count as empty; texts shorter than ``length`` stay whole. doc_id must be unique: rows that
    repeat one are cut alike. Other columns are ignored. ``length`` must be at least 32.
    """
    texts = docs.select("doc_id", "text").repartition("doc_id")
    keys = (docs.select("doc_id", "text").mapInPandas(lambda b: key_rows(b, length), "doc_id long, key long")
            .repartition("key").mapInPandas(lambda b: shared_keys(b, largest_block), "doc_id long, key long, blocks long"))
    lists = keys.groupBy("doc_id").agg(F.collect_list("key").alias("keys"), F.collect_list("blocks").alias("blocks"))
    # Both joins keep every document, so that Spark deals the texts out once for the two.
    pieces = texts.join(lists, "doc_id", "left").mapInPandas(
        lambda b: shared_pieces(b, length), "meeting long, doc_id long, start long, piece binary")
    spans = (pieces.repartition("meeting").sortWithinPartitions("meeting")
             .mapInPandas(lambda b: find_spans(b, length), "doc_id long, low long, high long")
             .groupBy("doc_id").agg(F.collect_list("low").alias("low"), F.collect_list("high").alias("high")))
    return texts.join(spans, "doc_id", "left").mapInPandas(
        cut, "doc_id long, text binary, n_bytes long, n_removed long, n_spans long")
