"""Token ids of whole texts as packed integers, for the tokenizer files that jobs use."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable

import numpy as np

CACHE_SIZE = 600_000  # words in each of two generations
MAX_CACHED_CHARS = 64
MARKS = frozenset(".,;:!?|*$%&#")
# Control characters that str.split takes for white space and tokenizers don't.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_SPACES = re.compile("[\t-\r \x85\xa0  -     　]+")
# How byte-level BPE splits a text into words before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_alphabet() -> dict[str, int]:
    """Characters that stand for bytes in byte-level vocabularies: printable Latin-1
    characters for themselves, the other bytes in order for the characters from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteTokenizer:
    """Byte-level BPE from a file of ranks; white space counts."""

    def __init__(self, path: str, dtype: str = "<u4"):
        import tiktoken

        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.dtype = dtype

    def encode(self, texts: Iterable[str | None], end_id: int) -> Iterable[bytes]:
        """For each text (null: empty) the bytes of its ids, followed by ``end_id``."""
        for text in texts:
            ids = self.encoding.encode_ordinary(text or "")
            ids.append(end_id)
            yield np.array(ids, self.dtype).tobytes()


class WordTokenizer:
    """A tokenizer file that drops white space, applied word by word with a bounded cache.

    Such a tokenizer never joins characters across white space, nor a letter with the mark
    after it, so the ids of a text are those of its words in order.
    """

    def __init__(self, path: str, dtype: str = "<u4"):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # such strings in a text are ordinary text
        self.dtype = dtype
        self.cache: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        # Plain Latin words skip the tokenizer's own splitting; their bytes as it names them:
        names = {b: c for c, b in byte_alphabet().items()}
        self.names = {c: "".join(names[b] for b in chr(c).lower().encode()) for c in range(0x100) if chr(c).isalpha()}

    def encode(self, texts: Iterable[str | None], end_id: int) -> Iterable[bytes]:
        """For each text (null: empty) the bytes of its ids, followed by ``end_id``."""
        end = np.array([end_id], self.dtype).tobytes()
        for text in texts:
            text = text or ""
            words = _SPACES.split(text) if _SEPARATORS.search(text) else text.split()
            found = list(map(self.cache.get, words))
            if None in found:
                found = [self._learn(w) if ids is None else ids for w, ids in zip(words, found)]
            found.append(end)
            yield b"".join(found)

    def _learn(self, word: str) -> bytes:
        ids = self.cache.get(word)
        if ids is None:
            ids = self.older.get(word)
        if ids is None:
            if word[-1:] in MARKS and word[-2:-1].isalnum():
                ids = self._learn(word[:-1]) + self._learn(word[-1])
            elif word.isalpha() and max(word) < "Ā":
                ids = np.array([t.id for t in self.tokenizer.model.tokenize(word.translate(self.names))],
                               self.dtype).tobytes()
            else:
                ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, self.dtype).tobytes()
        if len(word) <= MAX_CACHED_CHARS:
            if len(self.cache) >= CACHE_SIZE:
                self.cache, self.older = {}, self.cache
            self.cache[word] = ids
        return ids
