"""Hashed word shingles of many texts at once, on arrays of bytes."""

from __future__ import annotations

import numpy as np

SPACES = b" \t\n\x0b\f\r"
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
IS_SPACE = bytes(int(b in SPACES) for b in range(256))
_random = np.random.default_rng(20240607)
BYTE_VALUES = _random.integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
FACTORS = _random.integers(1, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(texts: list[str | None]) -> list[np.ndarray]:
    """A 64-bit hash for each word of each text; A-Z are lower-cased, white space is ASCII's."""
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    joined = b"\n".join([b"", *encoded, b""]).translate(LOWER)
    space = np.frombuffer(joined.translate(IS_SPACE), np.int8)
    change = np.flatnonzero(np.diff(space)) + 1
    starts, ends = change[::2], change[1::2]
    if not len(starts):
        return [np.empty(0, np.uint64) for _ in texts]
    lengths = ends - starts
    letters = np.flatnonzero(space == 0)
    first = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), STEP | np.uint64(1)), dtype=np.uint64)
    values = BYTE_VALUES[np.frombuffer(joined, np.uint8)[letters]] * powers[place]
    words = mix(np.add.reduceat(values, first) + lengths.astype(np.uint64))
    offsets = np.cumsum([1, *(len(e) + 1 for e in encoded)])
    return np.split(words, np.searchsorted(starts, offsets[1:-1]))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, in order; fewer words form one run; none, no run."""
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        runs = runs + words[k:len(words) - size + 1 + k] * FACTORS[k]
    return mix(runs)


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text."""
    return [np.unique(shingles(w, size)) for w in word_hashes(texts)]
