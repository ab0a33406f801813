"""Score texts by a hierarchical Pitman-Yor language model of the corpus."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tokens before the first word and after the last one; no word holds white space.
START, END = b"\n\n", b"\n"
#: Distinct words whose numbers a task keeps; beyond that it starts anew with the next block.
REMEMBERED_WORDS = 1_000_000
#: Stands for a null doc_id inside arrays.
NO_ID = np.iinfo("i8").min
#: What the rows hold, as arrays. Documents are numbered within their block.
DOCUMENTS = ("<i8", "u1", "<u4")  # doc_id, held out, tokens
PAIRS = ("<u8", "<u4", "<u8", "<u4", "<u4")  # contexts, their pairs; words; word and training tokens of each pair
TOKENS = ("<u4", "<u2")  # tokens of each pair; document of each token
SEATED = ("<u8", "<i8", "<i8")  # contexts or words; their pairs met once in training, and customers
REPEATED = ("<u4", "<u4", "<u4")  # context, word and training tokens of each pair met more than once
PART = ("<u8", "<i8", "<i8")  # contexts or words, or their places in their class; tables and customers in one bucket
WHOLE = ("<u8", "<i8", "<i8", "<i8")  # places in the class; tables and customers in all buckets; tables in the shared restaurant
SUMS = ("<u2", "<u4", "<f4", "<f4")  # document, known tokens, base score, score


@dataclass
class Shared:
    """The restaurant above all others, summed over the corpus, and the discounts."""

    tables: float
    customers: float
    words: float  # distinct in training
    discount: float
    root_discount: float


@dataclass
class Totals:
    """What the seats of a bucket depend on, summed over the corpus after a sweep."""

    contexts: np.ndarray  # places in their class
    tables: np.ndarray  # of each context
    customers: np.ndarray  # of each context
    words: np.ndarray  # places in their class
    served: np.ndarray  # customers of each word in the shared restaurant: one for each table below it
    seen: np.ndarray  # training tokens of each word
    root_tables: np.ndarray  # of each word in the shared restaurant
    shared: Shared

    def root_chance(self) -> np.ndarray:
        """The chance of each word in the shared restaurant."""
        s = self.shared
        return (np.maximum(self.served - s.root_discount * self.root_tables, 0) + new_word(s)) / (1 + s.customers)


def new_word(s: Shared) -> float:
    """The pull of a new table with one given word in the shared restaurant."""
    return (1 + s.root_discount * s.tables) / (s.words + 1)


def freeze(*arrays: np.ndarray) -> bytes:
    """Arrays as one compressed value, with bytes of equal rank side by side."""
    sizes = np.array([len(a) for a in arrays], "<u4").tobytes()
    return zstandard.compress(sizes + b"".join(a.view("u1").reshape(len(a), a.itemsize).T.tobytes() for a in arrays), 1)


def thaw(value: bytes, kinds: tuple[str, ...]) -> list[np.ndarray]:
    data, at, arrays = zstandard.decompress(value), 4 * len(kinds), []
    for n, kind in zip(np.frombuffer(data, "<u4", len(kinds)).tolist(), map(np.dtype, kinds)):
        size = n * kind.itemsize
        arrays.append(np.frombuffer(data, "u1", size, at).reshape(kind.itemsize, n).T.copy().reshape(size).view(kind))
        at += size
    return arrays


class Numbers(dict):
    """Numbers words in the order in which they are looked up, and keeps their hashes."""

    def __init__(self) -> None:
        self.hashes: list[int] = []

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self.hashes)
        self.hashes.append(xxhash.xxh64_intdigest(word))
        return number


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; sorting is faster than the hash table of ``np.unique`` here."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]


def pack_block(part: pd.DataFrame, known: Numbers, block: int, side: int, folds: int, fold: int) -> pd.DataFrame:
    """Deal the tokens of a block of documents out by preceding word and word, into ``side`` classes each.

    A row for each bucket holds its ``PAIRS`` and their ``TOKENS``. One more row holds the block's
    ``DOCUMENTS``, so that the others need not repeat them. Those held out come last in their block."""
    numbers = []
    ids = part["doc_id"].to_numpy("i8", na_value=NO_ID)
    held = np.array([zlib.crc32(str(i).encode()) % folds == fold for i in ids], "u1")
    order = np.argsort(held, kind="stable")
    for text in part["text"].iloc[order]:
        words = [START, *(text or "").encode("utf-8", "surrogatepass").lower().split(), END]
        numbers.append(np.fromiter(map(known.__getitem__, words), "u4", len(words)))
    lengths = np.array([len(n) - 1 for n in numbers], "<u4")
    rows = [(block % side ** 2, block, None, None, freeze(ids[order], held[order], lengths))]
    context, word = np.concatenate([n[:-1] for n in numbers]), np.concatenate([n[1:] for n in numbers])
    doc, learnt = np.repeat(np.arange(len(part), dtype="<u2"), lengths), len(held) - held.sum(dtype="i8")
    codes = np.array(known.hashes, "<u8")
    order = np.argsort(codes)
    codes, rank = codes[order], np.empty(len(codes), "u4")
    rank[order] = np.arange(len(codes))
    context, word = rank[context], rank[word]
    kind = (codes % np.uint64(side)).astype(np.min_scalar_type(side ** 2))
    bucket = kind[context] * kind.dtype.type(side) + kind[word]
    order = np.argsort(bucket, kind="stable")
    pair = (context.astype("u8") << np.uint64(32) | word)[order]
    doc, ends = doc[order], np.cumsum(np.bincount(bucket, minlength=side ** 2))
    for b, (start, end) in enumerate(zip([0, *ends[:-1]], ends)):
        if start == end:
            continue
        order = np.argsort(pair[start:end], kind="stable")
        docs = doc[start:end][order]
        pairs, first, counts = np.unique(pair[start:end][order], return_index=True, return_counts=True)
        contexts, followers = np.unique(pairs >> np.uint64(32), return_counts=True)
        words, at_word = np.unique(pairs & np.uint64(0xFFFFFFFF), return_inverse=True)
        training = np.add.reduceat(docs < learnt, first, dtype="<u4")
        rows.append((b, block, freeze(codes[contexts], followers.astype("<u4"), codes[words], at_word.astype("<u4"), training),
                     freeze(counts.astype("<u4"), docs), None))
    return pd.DataFrame(rows, columns=["bucket", "block", "pairs", "tokens", "documents"])


def pack(batches: Iterator[pd.DataFrame], side: int, folds: int, fold: int) -> Iterator[pd.DataFrame]:
    """Deal out all tokens, block by block."""
    known, block = Numbers(), TaskContext.get().partitionId() << 32
    for batch in batches:
        for at in range(0, len(batch), 8192):
            if len(known) > REMEMBERED_WORDS:
                known = Numbers()
            yield pack_block(batch.iloc[at:at + 8192], known, block, side, folds, fold)
            block += 1


def seat(customers: np.ndarray, weight: np.ndarray, discount: float, draw: np.random.Generator) -> np.ndarray:
    """Tables at which each dish's customers sit, by the Chinese restaurant process.

    ``weight`` is the pull of a new table: (strength + discount * tables) * parent probability.
    Customers enter one by one up to eight and then in groups of an eighth of those present."""
    tables = np.minimum(customers, 1).astype("f8")
    live, seated = np.flatnonzero(customers > 1), 1
    while len(live):
        enter = np.minimum(max(1, seated // 8), customers[live] - seated)
        new = weight[live] / (weight[live] + seated - discount * tables[live])
        tables[live] += draw.binomial(enter, np.clip(new, 0, 1))
        seated += max(1, seated // 8)
        live = live[customers[live] > seated]
    return tables


class Dishes:
    """The pairs of preceding word and word in one bucket, with their training counts and seats.

    Each preceding word has a restaurant of its own, whose dishes are the words that follow it."""

    def __init__(self, chunks: list[list[np.ndarray]]) -> None:
        self.contexts = distinct(np.concatenate([c[0] for c in chunks]))
        self.words = distinct(np.concatenate([c[2] for c in chunks]))
        keys = [np.repeat(np.searchsorted(self.contexts, contexts), followers) * len(self.words)
                + np.searchsorted(self.words, words)[word] for contexts, followers, words, word, _ in chunks]
        pairs, at = np.unique(np.concatenate(keys), return_inverse=True)
        #: Where the pairs of each chunk are found.
        self.places = np.split(at, np.cumsum([len(k) for k in keys[:-1]]))
        self.count = np.bincount(at, np.concatenate([c[4] for c in chunks]), len(pairs)).astype("i8")
        self.context, self.word = np.divmod(pairs, len(self.words))
        self.tables = np.minimum(self.count, 1)

    def sweep(self, t: Totals, draw: np.random.Generator) -> None:
        """Seat all customers anew, given the totals that the last sweep left."""
        pull = (1 + t.shared.discount * t.tables[self.context]) * t.root_chance()[self.word]
        self.tables = seat(self.count, pull, t.shared.discount, draw)

    def chance(self, t: Totals) -> np.ndarray:
        """The predictive probability of each pair's word after its preceding word."""
        own = np.maximum(self.count - t.shared.discount * self.tables, 0)
        shared = (1 + t.shared.discount * t.tables[self.context]) * t.root_chance()[self.word]
        return (own + shared) / (1 + t.customers[self.context])

    def summary(self) -> list[bytes]:
        """All that a sweep needs: ``SEATED`` for contexts and for words, and the ``REPEATED`` pairs, whose tables are drawn."""
        once, more = self.count == 1, self.count > 1
        return [*(freeze(n, np.bincount(at[once], minlength=len(n)).astype("<i8"), np.bincount(at, self.count, len(n)).astype("<i8"))
                  for n, at in ((self.contexts, self.context), (self.words, self.word))),
                freeze(*(x[more].astype("<u4") for x in (self.context, self.word, self.count)))]


class Repeated(Dishes):
    """The pairs of a bucket that were met more than once. The others have one table each, whatever is drawn."""

    def __init__(self, summary: list[bytes]) -> None:
        self.names = [thaw(s, SEATED) for s in summary[:2]]
        self.context, self.word, self.count = (x.astype("i8") for x in thaw(summary[2], REPEATED))
        self.tables = np.minimum(self.count, 1)

    def parts(self, t: Totals | None) -> list[bytes]:
        """This bucket's share in the totals of its contexts and of its words, by place once places are known."""
        places = (t.contexts, t.words) if t else (self.names[0][0], self.names[1][0])
        return [freeze(np.diff(p, prepend=p.dtype.type(0)), once + np.bincount(at, self.tables, len(p)).astype("<i8"), customers)
                for p, at, (_, once, customers) in zip(places, (self.context, self.word), self.names)]


def itself(key: int) -> int:
    """Sends each key to the task of that number."""
    return key


def sort_out(rows: Iterator[tuple]) -> tuple[int, list[tuple], list[tuple], list[tuple]]:
    """A bucket's number, its pairs in order of their blocks, its totals, and the documents of blocks sent along."""
    rows = list(rows)
    packed = [v for _, v in rows if v[0] is None]
    return (rows[0][0] if rows else 0, sorted((v for v in packed if v[2] is not None), key=lambda v: v[1]),
            [v for _, v in rows if v[0] is not None], [v for v in packed if v[4] is not None])


def totals_of(values: list[tuple], number: int, shared: Shared) -> Totals:
    """The totals that a sweep left for a bucket's contexts (side 0) and words (side 1)."""
    contexts, words = (thaw(next(v[2] for v in values if v[:2] == (number, s)), WHOLE) for s in (0, 1))
    return Totals(np.cumsum(contexts[0]), *contexts[1:3], np.cumsum(words[0]), *words[1:], shared)


def add_parts(rows: Iterator[tuple], number: int, shared: Shared | None, seed: int) -> Iterator[tuple]:
    """Add up what the buckets have of one class of contexts or words, and tell each bucket the totals of its own.

    Words are also seated in the shared restaurant, each at one table as long as its totals are unknown."""
    found = sorted((bucket, side, part, figures, group) for group, (bucket, side, part, figures) in rows)
    if not found:
        return
    parts = [thaw(f[2], PART) for f in found]
    names, at = np.unique(np.concatenate([np.cumsum(p[0]) for p in parts]), return_inverse=True)
    tables, customers = (np.bincount(at, np.concatenate([p[i] for p in parts]), len(names)).astype("<i8") for i in (1, 2))
    root, own = np.zeros(len(names), "<i8"), None
    if found[0][1] == 1:
        root = np.minimum(tables, 1)
        if shared:
            draw = np.random.default_rng([seed, number, 1, found[0][4]])
            root = seat(tables, np.full(len(names), new_word(shared)), shared.root_discount, draw).astype("<i8")
        own = [int(n) for n in ((tables == 1).sum(), (tables == 2).sum(), tables.sum(), root.sum(), (customers > 0).sum())]
    for (bucket, side, _, figures, _), p in zip(found, np.split(at, np.cumsum([len(p[0]) for p in parts[:-1]]))):
        places = np.diff(p.astype("<u8"), prepend=np.uint64(0))
        yield bucket, (number, side, freeze(places, tables[p], customers[p], root[p]), own or figures)
        own = own and [0] * 5


def add_up(block: pd.DataFrame) -> pd.DataFrame:
    """The scores of a block's documents from the sums that each bucket has for them."""
    ids, held, lengths = thaw(block["documents"].dropna().iloc[0], DOCUMENTS)
    totals = np.zeros((3, len(ids)))
    for value in block["sums"].dropna():
        doc, *sums = thaw(value, SUMS)
        for total, part in zip(totals, sums):
            total[doc] += part
    return pd.DataFrame({
        "doc_id": pd.Series(ids, dtype="Int64").mask(ids == NO_ID), "held_out": held == 1, "n_tokens": lengths.astype("i8"),
        "n_known": totals[0].astype("i8"), "base_score": totals[1], "score": totals[2]})


def score_texts(docs: DataFrame, folds: int = 7, held_out: int = 2, sweeps: int = 4, samples: int = 2,
                bucket_chars: int = 16_000_000, seed: int = 0) -> DataFrame:
    """Log probabilities of whole texts under a model learnt from the documents outside one fold.

    The model is a hierarchy of restaurants: one for each preceding word, all with one parent, which
    falls back on equal chances for every word. A Gibbs sweep seats all training tokens anew. Pairs of
    preceding word and word are dealt into a square of buckets, by classes of either, so that neither a frequent
    word nor a frequent context meets in one task. Buckets are seated side by side given the totals of the last sweep.
    After a sweep, the buckets of one class add up the totals of its words or contexts; only sums over
    the whole corpus pass through the driver. The chances of the last ``samples`` sweeps are averaged. Seats
    depend on totals and seed alone, so they are drawn again when needed and never stored.

    Words are lower-cased from A to Z and end at ASCII white space; each text ends with one more token.
    A document is held out if crc32 of its id as text, modulo ``folds``, is ``held_out``.

    Returns doc_id, held_out, n_tokens, n_known (seen in training), train_tokens, base_score (add-one
    unigrams), score and perplexity; scores are log10. Empty and null texts have the end token alone. Rows
    that repeat a doc_id, or have none, are scored apart. With no training tokens, all words are equally likely.
    """
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    side = max(1, math.ceil(math.sqrt(size / bucket_chars)))
    schema = "bucket long, block long, pairs binary, tokens binary, documents binary"
    # Each bucket has a task of its own. Its tokens stay where this one shuffle leaves them; only totals follow.
    dealt = (docs.select("doc_id", "text").mapInPandas(lambda b: pack(b, side, folds, held_out), schema)
             .rdd.map(lambda r: (r[0], (None, *r[1:]))).partitionBy(side ** 2, itself))

    def summarise(rows: Iterator[tuple]) -> Iterator[tuple]:
        bucket, chunks, _, _ = sort_out(rows)
        if chunks:
            yield bucket, (None, 0, Dishes([thaw(c[2], PAIRS) for c in chunks]).summary(), None, None)

    summaries = dealt.mapPartitions(summarise).partitionBy(side ** 2, itself)  # stored, so that sweeps need not read tokens

    def sweep(number: int, last: RDD | None, shared: Shared | None) -> RDD:
        def seat_bucket(rows: Iterator[tuple]) -> Iterator[tuple]:
            bucket, summary, totals, _ = sort_out(rows)
            if not summary:
                return
            dishes, t = Repeated(summary[0][2]), None
            if shared:
                t = totals_of(totals, number - 1, shared)
                dishes.sweep(t, np.random.default_rng([seed, number, 0, bucket]))
            _, once, customers = dishes.names[0]
            figures = [int(n) for n in (once.sum(), (dishes.count == 2).sum(), customers.sum(), 0, 0)]
            for s, part in enumerate(dishes.parts(t)):
                yield s * side + (bucket % side if s else bucket // side), (bucket, s, part, figures if s == 0 else None)

        return ((summaries.union(last) if last else summaries).mapPartitions(seat_bucket).partitionBy(2 * side, itself)
                .mapPartitions(lambda rows: add_parts(rows, number, shared, seed)).partitionBy(side ** 2, itself))

    history: list[tuple[RDD, Shared]] = []
    last, shared = None, None
    for number in range(sweeps + 1):
        last = sweep(number, last, shared)
        pairs, root = last.map(lambda r: np.outer([r[1][1] == 0, r[1][1] == 1], r[1][3])).fold(np.zeros((2, 5), "i8"), np.add).tolist()
        # The usual estimate of the discount, from how many counts are one and two.
        discounts = (shared.discount, shared.root_discount) if shared else (
            (one + 0.5) / (one + 2 * two + 1) for one, two, *_ in (pairs, root))
        shared = Shared(root[3], root[2], root[4], *discounts)
        history.append((last, shared))
    train_tokens = pairs[2]
    base_total = train_tokens + shared.words + 1
    used = range(sweeps - samples, sweeps + 1)
    known = {i: history[i][1] for i in used}

    def score(rows: Iterator[tuple]) -> Iterator[tuple]:
        bucket, chunks, totals, documents = sort_out(rows)
        yield from ((d[1], None, d[4]) for d in documents)
        if not chunks:
            return
        dishes = Dishes([thaw(c[2], PAIRS) for c in chunks])
        after = {i: totals_of(totals, i, known[i]) for i in used}
        chance = np.zeros(len(dishes.count))
        for i in used[1:]:
            dishes.sweep(after[i - 1], np.random.default_rng([seed, i, 0, bucket]))
            chance += dishes.chance(after[i]) / samples
        seen = after[sweeps].seen[dishes.word]
        scores = (seen > 0, np.log10((seen + 1) / base_total), np.log10(chance))
        for (_, block, _, tokens, _), places in zip(chunks, dishes.places):
            counts, doc = thaw(tokens, TOKENS)
            here = np.flatnonzero(np.bincount(doc))
            sums = (np.bincount(doc, np.repeat(s[places], counts))[here] for s in scores)
            yield block, freeze(here.astype("<u2"), *(s.astype(kind) for s, kind in zip(sums, SUMS[1:]))), None

    sums = reduce(RDD.union, (history[i][0] for i in used), dealt).mapPartitions(score)
    return (docs.sparkSession.createDataFrame(sums, "block long, sums binary, documents binary").groupBy("block")
            .applyInPandas(add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
            .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"),
                    "base_score", "score", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity")))
