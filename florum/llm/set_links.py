"""Links between similar sets that meet in groups, found without comparing all pairs of a large group."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from florum.llm.shingles import shingle_sets
from florum.llm.storage import stored

BLOCK = 2000              # members of a group, and the sum of their weights, that meet in one task
BLOCK_WEIGHT = 4_000_000
TEXTS_AT_ONCE = 500
SENT_IDS = 5_000_000      # ids that each executor can hold, to leave out the texts of other documents
Link = Callable[[np.ndarray, list[bytes]], np.ndarray]
TASK = ["key", "chunk", "block"]


def least_linked(ids: np.ndarray, partners: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """The smallest id of each member's component.

    ``partners(i, apart)`` gives the numbers of the members similar to member ``i``, out of those that the
    mask ``apart`` marks as not yet connected with it.
    """
    component = np.arange(len(ids))
    for i in range(len(ids)):
        apart = component != component[i]
        if not apart.any():
            break
        found = partners(i, apart)
        if len(found):
            component[np.isin(component, component[found])] = component[i]
    least = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, component, ids)
    return least[component]


def link_sets(percent: int, candidates: Callable[[list[np.ndarray]], Callable[[int, np.ndarray], np.ndarray]] | None = None) -> Link:
    """Links sets with the given similarity or more; exact.

    ``candidates`` makes a search that rules out members before their sets are compared.
    """
    def link(ids: np.ndarray, payloads: list[bytes]) -> np.ndarray:
        sets = [np.frombuffer(p, np.uint64) for p in payloads]
        sizes = np.array([len(s) for s in sets])
        search = candidates(sets) if candidates else None
        rows = np.repeat(np.arange(len(ids)), sizes)
        values, columns = np.unique(np.concatenate(sets), return_inverse=True)
        order = np.argsort(columns, kind="stable")  # inverted lists of all values
        bounds = np.searchsorted(columns[order], np.arange(len(values) + 1))
        rows, columns = rows[order], np.split(columns, np.cumsum(sizes)[:-1])

        def partners(i: int, apart: np.ndarray) -> np.ndarray:
            if search and not len(search(i, apart)):
                return np.empty(0, np.int64)
            starts, lengths = bounds[columns[i]], np.diff(bounds)[columns[i]]
            at = np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
            common = np.bincount(rows[at], minlength=len(ids))
            return np.flatnonzero(apart & (100 * common >= percent * (sizes + sizes[i] - common)))

        return least_linked(ids, partners)
    return link


def meeting_keys(postings: DataFrame) -> DataFrame:
    """``postings`` (key, id) of keys with two members or more; of keys with the same members one is enough."""
    postings = postings.repartition("key")  # shuffled once, for the aggregate and for the join
    groups = postings.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("a"),
                                         F.bit_xor(F.xxhash64("id", F.lit(1))).alias("b")).filter("n > 1")
    return postings.join(groups.groupBy("a", "b", "n").agg(F.min("key").alias("key")), "key", "left_semi")


def _links(rows: DataFrame, link: Link) -> DataFrame:
    """``rows`` (key, chunk, block, id, payload): the smallest id linked to each within its task."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, ids, payloads = None, [], []

        def done() -> pd.DataFrame:
            numbers = np.array(ids, np.int64)
            return pd.DataFrame({"key": task[0], "id": numbers, "least": link(numbers, payloads)})

        for batch in batches:
            found = []
            for *where, id_, payload in zip(*(batch[c] for c in (*TASK, "id", "payload"))):
                if where != task:
                    if ids:
                        found.append(done())
                    task, ids, payloads = where, [], []
                ids.append(id_)
                payloads.append(payload)
            if found:
                yield pd.concat(found)
        if ids:
            yield done()

    # A fixed number of tasks, since their time doesn't follow from their bytes.
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = rows.select(*TASK, "id", "payload").repartition(parts, *TASK).sortWithinPartitions(*TASK, "id")
    return tasks.mapInPandas(run, "key bigint, id bigint, least bigint")


def group_links(members: DataFrame, load: Callable[[DataFrame], DataFrame], link: Link) -> DataFrame:
    """Edges (a, b) that connect similar members of each group as if all its pairs were compared.

    ``members`` has key, id and weight; ``load`` adds ``payload``, and ``link`` returns the smallest id of
    each member's component.  Large groups are cut into blocks, and each block also gets the group's first
    member.  Members of one component with it are connected with each other by that; only the others are
    compared with all blocks.  A group of any number of near copies thus takes about one comparison each.
    """
    sizes = stored(members.groupBy("key").agg(F.min("id").alias("first"), F.greatest(
        F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("weight") / BLOCK_WEIGHT)).cast("int").alias("blocks")), "group-sizes")
    placed = members.join(sizes, "key").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    blocks = F.when(F.col("id") == F.col("first"), everywhere).otherwise(F.array("own"))
    found = stored(_links(load(placed.withColumn("to", blocks)).withColumn("chunk", F.lit(0)).withColumn("block", F.explode("to")), link),
                   "group-links")
    edges = found.filter("id <> least").select(F.col("id").alias("a"), F.col("least").alias("b"))
    large = sizes.filter("blocks > 1")
    if large.isEmpty():
        return edges
    apart = found.join(large, "key").groupBy("key", "id").agg(F.min("least").alias("least"), F.first("first").alias("first")).filter(
        "least <> first").select("key", "id", F.lit(True).alias("apart"))
    chunks = apart.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("chunks"))
    rest = placed.filter("blocks > 1").join(chunks, "key").join(apart, ["key", "id"], "left")
    own_chunk = F.pmod(F.xxhash64("id", F.lit(1)), F.col("chunks")).cast("int")
    met = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda c: F.struct(c.alias("chunk"), F.col("own").alias("block")))
    to_all = F.transform(everywhere, lambda b: F.struct(own_chunk.alias("chunk"), b.alias("block")))
    both = F.when(F.col("apart"), F.array_union(met, to_all)).otherwise(met)
    more = _links(load(rest.withColumn("to", both)).select("*", F.inline("to")), link)
    return edges.union(more.filter("id <> least").select("id", "least"))


def with_shingles(docs: DataFrame, id_col: str, text_col: str, words: int) -> Callable[[DataFrame], DataFrame]:
    """Adds ``payload``, the sorted 64-bit hashes of a document's word shingles, to rows with its ``id``."""
    def load(rows: DataFrame) -> DataFrame:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for i in range(0, len(batch), TEXTS_AT_ONCE):
                    part = batch.iloc[i:i + TEXTS_AT_ONCE]
                    yield part.drop(columns="text").assign(
                        payload=[s.tobytes() for s in shingle_sets(part["text"].tolist(), words)])

        kept = stored(rows.select("key", "id", "to"), "compared")
        texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
        members = kept.select("id").distinct()
        if members.count() <= SENT_IDS:  # then only the texts to compare are shuffled
            texts = texts.join(F.broadcast(members), "id", "left_semi")
        return kept.join(texts, "id").select(*kept.columns, "text").mapInPandas(
            run, kept.withColumn("payload", F.lit(b"")).schema)
    return load
