"""Near-duplicate documents: bottom-k sketches find them, full shingle sets confirm them.

1. Each document becomes a set of word shingles under one hash function; its sketch is the k
   smallest hashes.  Documents with equal sets are one class from here on.
2. Inverted lists of the retained values generate overlaps.  Linked sets share most of their
   sketches, so each class needs to be listed under its rarest values only.  Values that very many
   classes retain are listed in pairs of neighbours, of which linked sets have some in common.
3. Within a list, the sketch of each union estimates the similarity and rules out most pairs.
4. What is left forms small clusters, which are compared on full sets.  Classes already connected are
   not compared again, so a group of near copies takes about one comparison for each member.

A link is missed only if two linked sets share unusually few retained values, with odds of about one
in 10^8; there is no other loss and no cap.

Defined cases: texts that are null, empty or blank have no shingle and no link.  Rows with equal
texts are linked.  Ids must be integers; rows with a null id belong to the component of their
text, or to none (null) if no row with an id has the same shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from florum.llm.components import connected_components
from florum.llm.set_links import group_links, least_linked, link_sets, meeting_keys, with_shingles
from florum.llm.shingles import mix, shingle_sets
from florum.llm.storage import stored
from florum.sources.tables import read_table

SKETCH = 48                       # retained values per document
COMMON = 1000                     # classes in a list from which its value counts as common
DEVIATIONS = 6                    # standard deviations by which an estimate may fall short
END = np.uint64(2**64 - 1)
TEXTS_AT_ONCE = 500


def listed_values(percent: int, size: int = SKETCH) -> int:
    """How many of its rarest retained values a set must be listed under.

    Of ``size`` retained values of a set, those missing in a set of the given similarity are at
    most binomial with this share; more than the returned number miss with odds below 10^-8.
    """
    share, tail = 1 - percent / 100, 0.0
    for missing in range(size, -1, -1):
        tail += math.comb(size, missing) * share ** missing * (1 - share) ** (size - missing)
        if tail > 1e-8:
            return min(size, missing + 2)
    return 1


def neighbouring_values(percent: int, size: int = SKETCH) -> int:
    """From how many of the smallest retained values pairs of neighbours are needed; 0 if no number is enough.

    The odds that linked sets have no two neighbours in common fall by the factor below with each value.
    """
    share = percent / 100
    factor = (1 - share + math.sqrt((1 - share) ** 2 + 4 * share * (1 - share))) / 2
    needed = math.ceil(math.log(1e-8) / math.log(factor)) + 1 if 0 < factor < 1 else 2
    return needed if needed <= size else 0


def _sketches(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(i, TEXTS_AT_ONCE)
                sets = shingle_sets(part["text"].to_pylist(), words)
                sums = np.array([(np.add.reduce(s), np.add.reduce(mix(s))) for s in sets], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    part["id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(sums[:, 0]), pa.array(sums[:, 1]),
                    pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64()))], ["id", "n", "h1", "h2", "sketch"])

    return docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, "id bigint, n bigint, h1 bigint, h2 bigint, sketch array<bigint>")


def _lists(classes: DataFrame, percent: int) -> DataFrame:
    """Inverted lists (key, id): classes under their rarest retained values.

    Where these are common, two neighbouring values make a key."""
    # Counted where they meet, so that this largest table is shuffled by value only once.
    postings = classes.select("id", "n", F.posexplode("sketch").alias("place", "value"))
    shared = postings.withColumn("df", F.count("*").over(Window.partitionBy("value"))).filter("df > 1")
    listed, small = listed_values(percent), math.floor(SKETCH * percent / 100)
    # Sets smaller than `small` and all that could be linked to them are retained whole, so
    # the number of values that may be missing is exact there.
    most = F.when(F.col("n") <= small, F.col("n") - F.ceil(F.col("n") * percent / 100) + 1).otherwise(listed)
    kept = F.least("n", F.lit(SKETCH))
    found = F.sort_array(F.collect_list(F.struct("df", "value", "place")))
    known = shared.groupBy("id", "n").agg(found.alias("found")).withColumn(
        "take", (most - (kept - F.size("found"))).cast("int")).filter("take > 0")
    rare = F.slice("found", 1, F.col("take"))
    neighbours = neighbouring_values(percent)
    if not neighbours:
        return known.select("id", F.explode(rare["value"]).alias("key"))
    single = F.filter(rare, lambda v: v["df"] <= COMMON)["value"]
    common = F.array_sort(F.transform(F.filter("found", lambda v: (v["df"] > COMMON) & (v["place"] < neighbours)),
                                      lambda v: F.struct(v["place"], v["value"])))
    following = F.transform("common", lambda v, i: F.when(
        F.get("common", i + 1)["place"] == v["place"] + 1, F.xxhash64(v["value"], F.get("common", i + 1)["value"])))
    return known.select("id", single.alias("single"), common.alias("common")).select(
        "id", F.explode(F.concat("single", F.array_compact(following))).alias("key"))


def link_sketches(percent: int):
    """Links sketches whose union's sketch holds enough values of both."""
    share = percent / 100

    def link(ids: np.ndarray, payloads: list[bytes]) -> np.ndarray:
        sketches = np.full((len(ids), SKETCH), END)
        for row, payload in zip(sketches, payloads):
            values = np.frombuffer(payload, ">u8")
            row[:len(values)] = values
        last = np.where(sketches[:, -1] < END, sketches[:, -1], END - np.uint64(1))

        def partners(i: int, apart: np.ndarray) -> np.ndarray:
            rows = np.flatnonzero(apart)
            # Up to the lower of both last values, the union of the sketches is that of the sets.
            end = np.minimum(last[rows], last[i])[:, None]
            others = sketches[rows]
            within = others <= end
            common = (np.isin(others, sketches[i]) & within).sum(axis=1)
            union = within.sum(axis=1) + (sketches[i] <= end).sum(axis=1) - common
            slack = DEVIATIONS * np.sqrt(share * (1 - share) * union) + 1
            return rows[common >= share * union - slack]

        return least_linked(ids, partners)
    return link


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Per row of ``docs``: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets of ``words``-word shingles have a Jaccard similarity of
    ``percent`` or more; a component is named after its smallest id, the one that is kept.
    """
    rows = stored(_sketches(docs, id_col, text_col, words), "sketches")
    classes = stored(rows.filter("n > 0 and id is not null").groupBy("h1", "h2").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), F.first("sketch").alias("sketch")), "classes")
    lists = stored(meeting_keys(_lists(classes, percent)), "inverted-lists")
    # Big-endian bytes, as the JVM writes them.
    sketches = classes.select("id", F.unhex(F.array_join(F.transform("sketch", lambda v: F.lpad(F.hex(v), 16, "0")), "")).alias("payload"))
    near = connected_components(group_links(
        lists.withColumn("weight", F.lit(1)), lambda rows: rows.join(sketches, "id"), link_sketches(percent)))
    clusters = near.union(near.select("component", "component").distinct()).select(
        F.col("component").alias("key"), F.col("node").alias("id"))
    clusters = stored(clusters.join(classes.select("id", F.col("n").alias("weight")), "id"), "clusters")
    links = connected_components(group_links(clusters, with_shingles(docs, id_col, text_col, words), link_sets(percent)))
    named = classes.select("h1", "h2", "id").join(links.withColumnRenamed("node", "id"), "id", "left").select(
        "h1", "h2", F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id"))
    return rows.select("id", "n", "h1", "h2").join(named, ["h1", "h2"], "left").select(
        F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), F.col("n").alias("n_shingles"),
        component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are 85 % alike in their three-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=3, percent=85)
