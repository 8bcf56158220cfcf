"""Count word pieces without building them: a linear longest-match automaton.

The vocabulary is a trie over bytes.  Where a word leaves the trie, a failure link leads on
to the node for the text that is still unmatched, and a number stored with the link says how
many pieces were completed on the way.  Each byte of a word is thus read once, and the count
equals that of greedy longest-match segmentation.

Words are separated by white space; a word is matched with the vocabulary's word-start mark
before it.  Defined cases: a null or empty text has no words and no pieces.  Each row gets its
own count, repeated rows too; other columns are passed through.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from florum.llm.tokens import byte_alphabet, tokenizer_file
from florum.llm.workers import kept_in_worker
from florum.sources.tables import read_table

CACHE_SIZE = 500_000


def read_vocabulary(path: str) -> list[bytes]:
    """The tokens of a byte-level tokenizer file as bytes."""
    alphabet = byte_alphabet()
    with open(path, encoding="utf-8") as file:
        tokens = json.load(file)["model"]["vocab"]
    return [bytes(alphabet[c] for c in t) for t in tokens if all(c in alphabet for c in t)]


class LongestMatch(dict):
    """Pieces per word; calling it with an unseen word runs the automaton and caches the count."""

    def __init__(self, vocabulary: list[bytes], word_start: bytes = b" "):
        super().__init__()
        self.word_start = word_start
        self.next: list[dict[int, int]] = [{}]
        is_token = [False]
        for token in {*vocabulary, *(bytes([b]) for b in range(256))}:  # every byte can stand alone
            node = 0
            for b in token:
                if b not in self.next[node]:
                    self.next[node][b] = len(self.next)
                    self.next.append({})
                    is_token.append(False)
                node = self.next[node][b]
            is_token[node] = True
        self._link(is_token)

    def _link(self, is_token: list[bool]) -> None:
        """Breadth first: ``fail`` and ``popped`` of a node follow from those of its parent."""
        self.fail, self.popped = [-1] * len(self.next), [0] * len(self.next)
        level = [0]
        while level:
            below = []
            for parent in level:
                for b, node in self.next[parent].items():
                    below.append(node)
                    if is_token[node]:
                        self.fail[node], self.popped[node] = 0, 1
                        continue
                    to, count = self.fail[parent], self.popped[parent]
                    while b not in self.next[to]:
                        count += self.popped[to]
                        to = self.fail[to]
                    self.fail[node], self.popped[node] = self.next[to][b], count
            level = below

    def count(self, word: bytes) -> int:
        """Pieces of the greedy longest-match segmentation of ``word``."""
        node = pieces = 0
        for b in word:
            while b not in self.next[node]:
                pieces += self.popped[node]
                node = self.fail[node]
            node = self.next[node][b]
        while node:
            pieces += self.popped[node]
            node = self.fail[node]
        return pieces

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHE_SIZE:
            self.clear()
        n = self[word] = self.count(self.word_start + word.encode("utf-8", "surrogatepass"))
        return n


def count_pieces(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and ``n_pieces`` of ``text_col`` under a vocabulary file."""
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pieces = kept_in_worker("longest match", vocabulary, lambda: LongestMatch(read_vocabulary(vocabulary)))
        for batch in texts:
            words = [(t or "").split() for t in batch]
            yield pd.DataFrame({"n_words": [len(w) for w in words],
                                "n_pieces": [sum(map(pieces.__getitem__, w)) for w in words]})

    counted = F.pandas_udf(run, "n_words bigint, n_pieces bigint")
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("n_words", "n_pieces")]
    result = docs.select(*others, counted(F.col(text_col)).alias("_counts"))
    return result.select(*others, "_counts.n_words", "_counts.n_pieces")


def token_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and word pieces of every document, to size a training run before tokenizing."""
    docs = count_pieces(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                        tokenizer_file("byte_bpe_50k.json"))
    return docs.select("doc_id", "n_words", "n_pieces")
