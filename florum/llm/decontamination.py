"""Find benchmark passages in documents by greedy string tiling, also where they are reordered.

Runs of five words are the seeds.  A bit filter of fixed size tells each task which seeds of a
document may occur in a benchmark; the few left are joined with the benchmark's seeds, so the
benchmark can have any size.  Each pair of a document and an item that share a seed is
tiled: the longest match of unmarked words is marked in both, again and again, with runs found
through their rolling hashes.  An item leaks if the tiles cover at least half of its words.

Defined cases: null and empty texts hold no seed and never match.  Items of fewer than five words
match as a whole.  Documents with equal texts are tiled once and all reported.  Items with equal texts are
reported under their smallest id.  An empty table on either side gives no leak.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from florum.llm.shingles import shingles, word_hashes
from florum.llm.storage import stored
from florum.sources.tables import read_table

SEED_WORDS = 5
COVERAGE = 0.5
FILTER_BITS = 23      # the filter has 2^23 bits (1 MB) whatever the benchmark's size
FILTER_SHIFTS = (41, 18)  # each seed sets two bits, from these parts of its hash
TEXTS_AT_ONCE = 500
MATCHES_AT_ONCE = 1 << 20  # of seeds in a text and an item


def text_key(text_col: str) -> Column:
    return F.xxhash64(F.coalesce(text_col, F.lit("")))


def _seeded(texts: DataFrame, allowed: np.ndarray | None, short: list[int] = ()) -> DataFrame:
    """``key``, ``words`` (hashes) and ``seeds`` of texts that hold an allowed seed.

    Runs as long as the ``short`` items are seeds too; a text shorter than a seed is one as a whole.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                part, rows = batch.iloc[i:i + TEXTS_AT_ONCE], []
                for key, words in zip(part["key"], word_hashes(part["text"].tolist())):
                    if len(words):
                        seeds = np.concatenate([shingles(words, n) for n in (SEED_WORDS, *short) if n == SEED_WORDS or n < len(words)])
                        if allowed is not None:
                            for shift in FILTER_SHIFTS:
                                at = ((seeds >> np.uint64(shift)) & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
                                seeds = seeds[(allowed[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1]
                        if len(seeds):
                            rows.append((key, words.tobytes(), np.unique(seeds).view(np.int64)))
                yield pd.DataFrame(rows, columns=["key", "words", "seeds"])

    return texts.mapInPandas(run, "key bigint, words binary, seeds array<bigint>")


def _seed_filter(items: DataFrame) -> np.ndarray:
    """The bits that the benchmark's seeds set; at most 2^17 rows are collected."""
    seeds = items.select(F.explode("seeds").alias("seed"))
    places = seeds.select(F.explode(F.array(*(
        F.shiftrightunsigned("seed", s).bitwiseAND(F.lit((1 << FILTER_BITS) - 1)) for s in FILTER_SHIFTS))).alias("at"))
    words = places.groupBy(F.shiftright("at", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))"))).collect()
    bits = np.zeros(1 << (FILTER_BITS - 6), "<i8")
    for word, value in words:
        bits[word] = value
    return bits.view(np.uint8)


def _joined(i: np.ndarray, j: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of ``n`` seeds from ``i`` in the text and ``j`` in the item, each joined with those that continue it."""
    by = np.lexsort((i, i - j))  # by diagonal
    i, j, n = i[by], j[by], n[by]
    new = np.flatnonzero(np.concatenate([[True], (i[1:] != (i + n)[:-1]) | (j[1:] != (j + n)[:-1])]))
    return i[new], j[new], np.add.reduceat(n, new)


def _common_runs(text: np.ndarray, item: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The longest runs of seeds in common: start in the text, start in the item, number of seeds.

    A part of the text is matched at a time, so that two texts that repeat one word don't fill the memory.
    """
    order = np.argsort(item, kind="stable")
    low, high = np.searchsorted(item[order], text, "left"), np.searchsorted(item[order], text, "right")
    at = np.flatnonzero(high > low)
    low, count = low[at], (high - low)[at]
    ends = np.cumsum(count)
    if not len(at):
        return at, at, at
    cuts = np.unique(np.searchsorted(ends, np.arange(0, ends[-1], MATCHES_AT_ONCE), "right")).tolist()
    found = []
    for first, last in zip(cuts, [*cuts[1:], len(at)]):
        n = count[first:last]
        i = np.repeat(at[first:last], n)
        j = order[np.arange(len(i)) + np.repeat(low[first:last] - np.cumsum(n) + n, n)]
        found.append(_joined(i, j, np.ones(len(i), np.int64)))
    return found[0] if len(found) == 1 else _joined(*map(np.concatenate, zip(*found)))


def tile(text: np.ndarray, item: np.ndarray, least: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two word sequences: tiles (start in text, start in item, length).

    The longest common run of unmarked words is marked first; of equally long ones
    the first in the text; runs under ``least`` words don't count, unless they are all of the item.
    """
    least = min(least, len(item))
    if len(text) < least or not least:
        return []
    heap = [(1 - least - n, a, b) for a, b, n in zip(*(c.tolist() for c in _common_runs(shingles(text, least), shingles(item, least))))]
    heapq.heapify(heap)
    marked_text, marked_item, tiles = np.zeros(len(text), bool), np.zeros(len(item), bool), []
    left = min(len(text), len(item))
    while heap and left >= least:  # no tile fits into fewer words
        n, a, b = heapq.heappop(heap)
        taken = marked_text[a:a - n] | marked_item[b:b - n]
        if not taken.any():
            tiles.append((a, b, -n))
            marked_text[a:a - n] = marked_item[b:b - n] = True
            left += n
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[True], taken, [True]]).astype(np.int8)))
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):  # what is left of the run
            if end - start >= least:
                heapq.heappush(heap, (start - end, a + start, b + start))
    return tiles


def find_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
               coverage: float = COVERAGE) -> DataFrame:
    """``key`` (see :func:`text_key`), the item, ``coverage`` and ``n_tiles`` of every leak."""
    texts = benchmark.groupBy(text_key("text").alias("key")).agg(F.min(item_col).alias(item_col), F.first("text").alias("text"))
    items = stored(_seeded(texts.select("key", "text"), None), "benchmark-seeds")
    n_words = F.octet_length("words") / 8
    short = [int(r[0]) for r in items.select(n_words.alias("n")).filter(F.col("n") < SEED_WORDS).distinct().collect()]
    hits = stored(_seeded(docs.select(text_key(text_col).alias("key"), F.col(text_col).alias("text")), _seed_filter(items), short),
                  "seeded-documents")
    # Tiles that cover enough of an item hold at least a fifth as many of its seeds as words, so it needn't be
    # sought by as many of its most frequent seeds, less one.  Items that repeat a seed are sought by all.
    spare = F.when(F.size("seeds") == n_words - SEED_WORDS + 1, F.ceil(n_words * coverage / SEED_WORDS) - 1).otherwise(0)
    seeds = items.select(F.col("key").alias("item"), spare.alias("spare"), F.explode("seeds").alias("seed"))
    frequency = hits.select(F.explode("seeds").alias("seed")).groupBy("seed").agg(F.count("*").alias("texts"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("texts"), "seed"))
    own = seeds.join(frequency, "seed").withColumn("rank", rank).filter("rank > spare").select("item", "seed")
    pairs = hits.select("key", F.explode("seeds").alias("seed")).join(own, "seed").select("key", "item").distinct()
    both = (pairs.join(hits.select("key", "words").dropDuplicates(["key"]), "key")
            .join(items.select(F.col("key").alias("item"), F.col("words").alias("item_words")), "item"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, item, words, item_words in zip(*(batch[c] for c in ("key", "item", "words", "item_words"))):
                own = np.frombuffer(item_words, np.uint64)
                tiles = tile(np.frombuffer(words, np.uint64), own)
                rows.append((key, item, sum(t[2] for t in tiles) / len(own), len(tiles)))
            yield pd.DataFrame(rows, columns=["key", "item", "coverage", "n_tiles"])

    tiled = both.mapInPandas(run, "key bigint, item bigint, coverage double, n_tiles int").filter(F.col("coverage") >= coverage)
    return tiled.join(texts.select(F.col("key").alias("item"), item_col), "item").select("key", item_col, "coverage", "n_tiles")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they cover."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return docs.select("doc_id", text_key("text").alias("key")).join(leaks, "key").drop("key")
