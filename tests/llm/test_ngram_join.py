"""The join on overlapping n-grams against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from florum.llm import ngram_join, set_links

SCHEMA = "doc_id bigint, text string, component_id string, key int"


def ngrams(text: str | None, words: int) -> set[tuple[str, ...]]:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(words, len(found))
    return {tuple(found[i:i + size]) for i in range(len(found) - size + 1)} if found else set()


def plain_join(rows: list[tuple[int, str | None]], words: int, percent: int) -> dict[int, tuple[int, int]]:
    sets, component = {i: ngrams(t, words) for i, t in rows}, {i: i for i, _ in rows}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and component[a] != component[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {i: new if c == old else c for i, c in component.items()}
    return {i: (len(sets[i]), component[i]) for i in sets}


def edited_copies(count: int, seed: int) -> list[tuple[int, str]]:
    """Invented texts of 3 to 400 words; most are earlier ones with some words changed, added or cut."""
    draw, texts = random.Random(seed), []
    for _ in range(count):
        if texts and draw.random() < 0.8:
            words = draw.choice(texts[-40:]).split()
            for _ in range(draw.randrange(1 + len(words) // 25) if draw.random() < 0.9 else 0):
                words[draw.randrange(len(words))] = f"new{draw.randrange(50)}"
            words = words[draw.randrange(2):] + ["tail"] * draw.randrange(2)
        else:
            words = [f"w{draw.randrange(3000)}" for _ in range(draw.choice([3, 9, 12, 30, 100, 400]))]
        texts.append(" ".join(words) or "one")
    return list(enumerate(texts))


@pytest.mark.parametrize("words,percent,block", [(3, 90, 2000), (1, 80, 30), (2, 50, 2000)])
def test_matches_all_pairs(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(set_links, "BLOCK", block)
    rows = edited_copies(500, percent)
    found = ngram_join.ngram_join(spark.createDataFrame(rows, "doc_id bigint, text string"), words=words, percent=percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == plain_join(rows, words, percent)


def test_similar_sets_share_a_cell():
    """Sets that differ as much as linked ones may, at all sizes."""
    draw = np.random.default_rng(5)
    for percent in (50, 80, 90):
        for _ in range(3000):
            n = int(draw.integers(1, 60))
            common = draw.integers(0, 2**63, n, np.uint64)
            most = n * (100 - percent) // percent
            extra = draw.integers(0, 2**63, most, np.uint64)
            cut = int(draw.integers(0, most + 1))
            one, other = np.sort(np.concatenate([common, extra[:cut]])), np.sort(np.concatenate([common, extra[cut:]]))
            if most:
                assert np.intersect1d(ngram_join.cells(one, percent), ngram_join.cells(other, percent)).size


def test_odd_rows(spark):
    """Missing and large ids, texts without words, copies, and one very long text; other columns are ignored."""
    long = " ".join(f"w{i * i % 9973}" for i in range(50_000))
    rows = [(2**60 + 1, "a b c d e f", "", 0), (None, "A b  c d e f", "", 0), (None, "nobody else", "", 0), (3, None, "", 0), (4, "", "", 0),
            (5, " \n", "", 0), (6, "one", "", 0), (7, "One", "", 0), (8, long, "", 0), (9, long + " end", "", 0), (6, "one", "", 0)]
    found = ngram_join.ngram_join(spark.createDataFrame(rows, SCHEMA).coalesce(1)).select("doc_id", "component_id").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [
        (2**60 + 1, 2**60 + 1), (None, 2**60 + 1), (None, None), (3, 3), (4, 4), (5, 5), (6, 6), (6, 6), (7, 6), (8, 8), (9, 8)]))
    assert ngram_join.ngram_join(spark.createDataFrame([], SCHEMA)).count() == 0
