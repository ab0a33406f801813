"""Pack tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.common import bucket_of

#: Distinct words whose ids a Python process keeps; beyond that it starts anew.
REMEMBERED_WORDS = 600_000

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


#: Marks that may end a word and are tokens of their own there.
END_MARKS = b".,;:!?%&$#*-)"


class WordEncoder:
    """Encodes texts word by word and remembers the ids of each word.

    Right for tokenizers that lower-case, drop white space, and never join letters with the marks after them."""

    def __init__(self, path: str) -> None:
        # Each task has one core; threads of its own would only contend with other tasks.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}

    def learn(self, words: set[bytes]) -> None:
        """Remember the ids of new words.

        Plain letters go straight to the vocabulary's merges; all else takes the tokenizer's full way."""
        merge, known, whole = self.tokenizer.model.tokenize, self.known, []
        for w in words:
            stem = w.rstrip(END_MARKS)
            if not stem.isalpha():  # of bytes: ASCII letters alone
                whole.append(w)
                continue
            ids = known.get(low := stem.lower())
            if ids is None:
                ids = known[low] = array("I", [t.id for t in merge(low.decode())]).tobytes()
            if marks := w[len(stem):]:
                if marks not in known:
                    known[marks] = self.whole_way([marks])[0]
                ids += known[marks]
            known[w] = ids
        known.update(zip(whole, self.whole_way(whole)))

    def whole_way(self, words: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def __call__(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text, as little-endian unsigned 32-bit numbers."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        # Splitting bytes, unlike strings, leaves white space beyond ASCII in the words.
        split = [t.encode().split() for t in texts]
        self.learn(set().union(*split).difference(self.known))
        for words in split:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4")


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python process, which serves one task after the other."""
    return WordEncoder(path)


def cut_documents(docs: DataFrame, tokenizer_file: str, length: int, end_id: int) -> DataFrame:
    """Cut each document's ids, with ``end_id`` after them, into full sequences and one remainder."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = word_encoder(tokenizer_file)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part, out = batch.iloc[at:at + 256], []
                for doc_id, ids in zip(part["doc_id"], encode(part["text"].fillna("").tolist())):
                    ids = np.append(ids, np.array([end_id], "<u4"))
                    out += [(doc_id, i, len(p), zlib.crc32(p.tobytes()), len(ids))
                            for i in range(0, len(ids), length) for p in [ids[i:i + length]]]
                yield pd.DataFrame(out, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES)


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and offset of each item: longest items first, each in the first bin with room.

    The bins are the leaves of a tournament tree whose nodes hold the largest room below them, so
    the first bin with room is found on one way down from the root."""
    n = len(lengths)
    leaves = 1 << max(0, n - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(n, "int64"), np.zeros(n, "int64")
    for i in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[i]), 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 4096, end_id: int = 2,
                   group_rows: int = 20_000, seed: int = 0) -> DataFrame:
    """Pack whole documents into sequences of at most ``length`` tokens with little padding.

    A document's ids are followed by ``end_id``. Longer documents are cut into full sequences and a
    remainder. Pieces are dealt at random into groups of about ``group_rows``, and each group is
    packed apart by first-fit decreasing.

    Returns a row for each piece: doc_id, start and length (its range of the document's ids),
    ids_crc32 (of the ids as little-endian 32-bit numbers), doc_tokens, sequence_id and offset in
    the sequence. Empty and null texts give one piece holding ``end_id``. Rows that repeat a doc_id
    are packed apart. An empty table gives no rows; other columns are ignored.
    """
    pieces = cut_documents(docs, tokenizer_file, length, end_id).checkpoint()
    groups = max(1, -(-pieces.count() // group_rows))

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "start"], kind="stable")
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), length)
        # Groups take turns, so that ids stay small and never meet.
        return group.drop(columns="part").assign(sequence_id=bins * groups + int(key[0]), offset=offsets)

    return (pieces.withColumn("part", bucket_of(groups, F.lit(seed), "doc_id", "start")).groupBy("part")
            .applyInPandas(pack, PIECES + ", sequence_id long, offset long"))
