"""Join documents whose sets of word n-grams overlap, by an index over their count vectors.

1. N-grams are hashed into groups; the numbers of a document's n-grams in each group are a point.
2. The index is a tree.  Its upper levels split points by size, and then by parts of their coordinates:
   two sets that differ in d n-grams agree in all coordinates of at least one of d + 1 parts, so a
   point is filed once for each part under its exact coordinates there.  (Rectangles over all coordinates
   would overlap nearly everywhere, since unrelated texts lie equally close in all of them.)
3. The points of a cell are packed into an R-tree.  The overlap of two sets can't exceed the sum of
   their coordinate minima; the same sum with a rectangle's upper corner rules out whole leaves.
4. Pairs that pass are verified on full sets.  Equal sets are one point from the start, and sets
   already connected are not compared again, so copies are never expanded into pairs.

No link is lost, except by collisions of 64-bit hashes.

Defined cases: texts that are null, empty or without words have no n-gram and no link.  Texts with
fewer words are one n-gram.  Ids are integers; rows with a null id get the component of their text, or
null if no row with an id has the same n-grams.  Repeated rows are linked.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from florum.llm.components import connected_components
from florum.llm.set_links import group_links, least_linked, link_sets, meeting_keys, with_shingles
from florum.llm.shingles import mix, shingle_sets
from florum.llm.storage import stored
from florum.sources.tables import read_table

GROUPS = 64        # groups of a point that is compared, and of each part of a point that is filed
LEAF = 32          # points in a leaf of the R-tree
GROWTH = 1.5       # ratio of the set sizes at which the number of parts changes
TEXTS_AT_ONCE = 500
DEPTHS = 3


def size_levels(n: int, percent: int) -> list[tuple[int, int]]:
    """(level, parts) under which a set of ``n`` n-grams is filed: its own size and those of larger partners."""
    level, low, found = 0, 1, []
    while low * percent <= n * 100:
        high = max(low + 1, int(low * GROWTH))
        if n < high:
            parts = (high - 1) * (100 - percent) // percent + 1
            found.append((level, parts))
        level, low = level + 1, high
    return found


def cells(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the cells that a set, given as sorted hashes, is filed under; none if only equal sets are linked to it."""
    found = [np.empty(0, np.uint64)]
    for level, parts in size_levels(len(hashes), percent):
        if parts == 1:
            continue
        own = hashes
        for depth in range(DEPTHS):
            salt = mix(np.array([DEPTHS * level + depth + 1], np.uint64))
            group = (own >> np.uint64(32)) * np.uint64(parts * GROUPS) >> np.uint64(32)
            part = (group // np.uint64(GROUPS)).astype(np.int64)
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            found.append(mix(np.add.reduceat(mix(group + salt), starts) + salt))
            if len(starts) == parts:
                break
            # Two sets may agree in empty parts only; both are filed again then, under other groups.
            own = np.sort(mix(own + salt))
        else:
            empty = np.setdiff1d(np.arange(parts), part[starts]).astype(np.uint64)
            found.append(mix(empty + np.uint64(1) + salt * np.uint64(3)))
    return np.concatenate(found)


def counts(hashes: np.ndarray) -> np.ndarray:
    return np.bincount((hashes & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS).astype(np.int32)


class CountTree:
    """A packed R-tree of count vectors, searched for points that may overlap enough."""

    def __init__(self, points: np.ndarray, percent: int):
        self.points, self.sizes, self.percent = points, points.sum(axis=1), percent
        spread = np.argsort(-points.var(axis=0))[:2]
        self.order = np.lexsort((points[:, spread[1]], points[:, spread[0]], self.sizes))
        starts = np.arange(0, len(points), LEAF)
        self.upper = np.maximum.reduceat(points[self.order], starts)
        self.least = np.minimum.reduceat(self.sizes[self.order], starts)

    def _enough(self, point: np.ndarray, corners: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
        return np.minimum(corners, point).sum(axis=1) * (100 + self.percent) >= self.percent * (sizes + size)

    def search(self, i: int, among: np.ndarray) -> np.ndarray:
        """Numbers of the points marked in ``among`` that may be linked to point ``i``."""
        rows = np.flatnonzero(among)
        if len(self.upper) > 1:
            leaves = self._enough(self.points[i], self.upper, self.sizes[i], self.least)
            rows = self.order.reshape(-1)[np.repeat(leaves, LEAF)[:len(self.order)]]
            rows = rows[among[rows]]
        return rows[self._enough(self.points[i], self.points[rows], self.sizes[i], self.sizes[rows])]


def link_points(percent: int):
    """Links count vectors that may belong to linked sets."""
    def link(ids: np.ndarray, points: list[bytes]) -> np.ndarray:
        tree = CountTree(np.frombuffer(b"".join(points), np.int32).reshape(len(ids), GROUPS), percent)
        return least_linked(ids, tree.search)
    return link


def _points(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(i, TEXTS_AT_ONCE)
                sets = shingle_sets(part["text"].to_pylist(), words)
                sums = np.array([(np.add.reduce(s), np.add.reduce(mix(s))) for s in sets], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    part["id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(sums[:, 0]), pa.array(sums[:, 1]),
                    pa.array([counts(s).tobytes() for s in sets], pa.binary()),
                    pa.array([cells(s, percent).view(np.int64) for s in sets], pa.list_(pa.int64()))],
                    ["id", "n", "h1", "h2", "point", "cells"])

    return docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, "id bigint, n bigint, h1 bigint, h2 bigint, point binary, cells array<bigint>")


def ngram_join(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs`` its id, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Documents are linked if their sets of ``words``-word n-grams have a Jaccard similarity of
    ``percent`` or more.
    """
    rows = stored(_points(docs, id_col, text_col, words, percent), "count-vectors")
    points = stored(rows.filter("n > 0 and id is not null").groupBy("h1", "h2").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), F.first("point").alias("point"), F.first("cells").alias("cells")), "points")
    filed = stored(meeting_keys(points.select(F.explode("cells").alias("key"), "id")), "cells")
    near = group_links(filed.withColumn("weight", F.lit(1)),
                       lambda found: found.join(points.select("id", F.col("point").alias("payload")), "id"), link_points(percent))
    clusters = connected_components(near)
    clusters = clusters.union(clusters.select("component", "component").distinct()).select(
        F.col("component").alias("key"), F.col("node").alias("id"))
    links = connected_components(group_links(stored(clusters.join(points.select("id", F.col("n").alias("weight")), "id"), "clusters"),
                                             with_shingles(docs, id_col, text_col, words), link_sets(
                                                 percent, lambda sets: CountTree(np.array([counts(s) for s in sets]), percent).search)))
    named = points.select("h1", "h2", "id").join(links.withColumnRenamed("node", "id"), "id", "left").select(
        "h1", "h2", F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id"))
    return rows.select("id", "n", "h1", "h2").join(named, ["h1", "h2"], "left").select(
        F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"))


def ngram_join_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are 90 % alike in their three-word n-grams."""
    return ngram_join(read_table(spark, data_dir, "documents"), words=3, percent=90)
