"""Count the tokens of texts under a unigram vocabulary, sharing work between words with equal beginnings."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

#: The mark that stands before each word in the vocabulary's pieces.
WORD_START = "▁"
#: Trie nodes that a task keeps; beyond that it starts anew.
NODES = 800_000


def ranked_pieces(model_file: str) -> dict[str, float]:
    """The vocabulary of a SentencePiece model with log probabilities that fall with the rank by Zipf's law."""
    model = SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    whole = math.log(sum(1 / (i + 1) for i in range(len(pieces))))
    return {p: -math.log(i + 1) - whole for i, p in enumerate(pieces)}


class PrefixTrie:
    """Best segmentations of all prefixes of the words seen so far.

    A node stands for a prefix and stores the log probability and the number of tokens of its best
    segmentation, so words with equal beginnings share that work. Of equally likely segmentations
    the one with fewer tokens counts. A character outside the vocabulary costs its UTF-8 bytes."""

    def __init__(self, pieces: dict[str, float]) -> None:
        # Every ending of a piece, with the piece's score if it is one: reading a word backwards stops
        # at the first ending that no piece has.
        self.endings: dict[str, float | None] = {p[i:]: None for p in pieces for i in range(1, len(p))} | pieces
        self.byte_score = min(pieces.values(), default=0.0) - 1
        self.clear()

    def clear(self) -> None:
        self.next: dict[int, int] = {}
        self.score, self.tokens = [0.0], [0]

    def count(self, word: str) -> int:
        """The number of tokens of a word."""
        path, node, following, endings, scores, tokens = [0], 0, self.next, self.endings, self.score, self.tokens
        for end, letter in enumerate(word, 1):
            step = node << 21 | ord(letter)
            child = following.get(step)
            if child is None:
                n = len(letter.encode("utf-8", "surrogatepass"))
                best, fewest = scores[node] + n * self.byte_score, tokens[node] + n
                for start in range(end - 1, -1, -1):
                    piece = word[start:end]
                    if piece not in endings:
                        break
                    s = endings[piece]
                    if s is not None:
                        s += scores[path[start]]
                        if s > best or s == best and tokens[path[start]] + 1 < fewest:
                            best, fewest = s, tokens[path[start]] + 1
                child = following[step] = len(scores)
                scores.append(best)
                tokens.append(fewest)
            node = child
            path.append(node)
        return tokens[node]


def count_tokens(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """The number of words and of unigram tokens of each whole text.

    Each task puts its distinct words into a trie and keeps the count at the end of each, so a word is
    segmented once and a text costs one look-up a word.

    Returns doc_id, n_words, n_tokens. Empty and null texts have none. Rows that repeat a doc_id are
    counted apart. Any string is a word, however long; other columns are ignored.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie, known = PrefixTrie(pieces), {}
        for batch in batches:
            out = []
            for text in batch["text"].fillna(""):
                # Splitting bytes, unlike strings, leaves white space beyond ASCII in the words.
                words = text.encode("utf-8", "surrogatepass").split()
                for w in set(words).difference(known):
                    known[w] = trie.count(WORD_START + w.decode("utf-8", "surrogatepass"))
                out.append((len(words), sum(map(known.__getitem__, words))))
                if len(trie.score) > NODES:
                    trie.clear()
                    known.clear()
            yield pd.DataFrame(out, columns=["n_words", "n_tokens"]).assign(doc_id=batch["doc_id"].to_numpy())[
                ["doc_id", "n_words", "n_tokens"]]

    return docs.select("doc_id", "text").mapInPandas(count, f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, n_tokens long")
