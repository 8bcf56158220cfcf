"""Trie of conversation prefixes, built by van Emde Boas recursion.

Turns that many conversations begin with are computed once when training or serving shares
prefixes; the trie says where they branch and how much sharing saves.

1. A node is named by a 128-bit hash of all turns from the root to it, so equal prefixes have
   equal names wherever they are found.
2. All sequences are cut at half depth.  The cut prefixes, merged by name, make up the upper trie;
   what follows hangs from a prefix's name and makes up the lower forests.  Both are cut again in
   the same round, so a trie of depth d takes log2(d) rounds, and copies travel as one row with a
   count from the first round on.
3. Totals are grafted upward in the opposite order: each lower forest adds its sums to the nodes
   above its root within the block that was cut, log2(d) rounds again.

Conversations longer than ``SEGMENT`` turns are held in several rows, whose roots are named
prefixes too, so no row or task holds more than a segment of turns or a block of ids.

Defined cases: a missing role or text counts as empty.  Turns are taken in their order, null first;
turns equal in it are ordered by a hash of role and text, repeated rows are turns of their own.
Turns without conversation id belong to no conversation and are left out.  Conversations named in
``ids`` may have no turn; they are members of the root only.  Without conversations there is no
node.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from florum.llm.storage import stored

SEGMENT = 1024      # turns in a row; a power of two
ID_BLOCK_BITS = 14  # conversation ids that differ only in their lowest bits are joined first
NAME = ["a", "b"]
PARENT = ["pa", "pb"]


def _positions(turns: DataFrame) -> DataFrame:
    """Per turn its conversation, position, the name of its node (a, b) and of the one above (pa, pb)."""
    order = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "x", "y")
    so_far = Window.partitionBy("conv").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    placed = turns.withColumn("pos", F.row_number().over(order) - 1).select(
        "conv", "pos", "size", F.xxhash64("x", "pos").alias("x"), F.xxhash64("y", "pos").alias("y"))
    named = placed.select("*", F.bit_xor("x").over(so_far).alias("a"), F.bit_xor("y").over(so_far).alias("b"))
    return named.select("conv", "pos", "size", *NAME, F.col("a").bitwiseXOR(F.col("x")).alias("pa"),
                        F.col("b").bitwiseXOR(F.col("y")).alias("pb"))


def _merged(pieces: DataFrame) -> DataFrame:
    """One row per distinct piece; a piece is known by the name of its last node."""
    return (pieces.withColumns({c: F.element_at("nodes", -1)[c] for c in NAME}).groupBy(*NAME).agg(
        F.sum("n").alias("n"), F.min("conv").alias("conv"), F.first("pa").alias("pa"), F.first("pb").alias("pb"),
        F.first("nodes").alias("nodes"), F.max("cut").alias("cut")))


def _halves(pieces: DataFrame, half: int) -> DataFrame:
    """Upper pieces of up to ``half`` turns, and what follows them, rooted at their last node."""
    nodes, root = F.col("nodes"), F.get("nodes", F.lit(half - 1))
    longer = F.size(nodes) > half
    upper = F.struct(F.slice(nodes, 1, half).alias("nodes"), "pa", "pb", longer.alias("cut"))
    lower = F.struct(F.slice(nodes, half + 1, half).alias("nodes"), root["a"].alias("pa"), root["b"].alias("pb"),
                     F.lit(False).alias("cut"))
    return _merged(pieces.select("n", "conv", F.inline(F.when(longer, F.array(upper, lower)).otherwise(F.array(upper)))))


def _grafted(totals: DataFrame, paths: DataFrame) -> DataFrame:
    """``totals`` plus, for each node of a path, the totals of the forest below the path's end (a, b)."""
    forests = totals.groupBy(*PARENT).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    added = paths.join(forests.withColumnsRenamed(dict(zip(PARENT, NAME))), NAME).select(
        "leaves", "saved", F.explode("nodes").alias("node")).select(
        "node.a", "node.b", *(F.lit(None).cast("bigint").alias(c) for c in PARENT), "leaves", "saved")
    return stored(totals.union(added).groupBy(*NAME).agg(
        *(F.max(c).alias(c) for c in PARENT), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")), "trie-totals")


def _ids_digest(ends: DataFrame) -> DataFrame:
    """Per node (a, b) the SHA-256 of the ids that end there, ascending and joined by commas.

    Ids are joined in blocks first, so a node at which most conversations end is hashed from few rows.
    """
    blocks = ends.groupBy(*NAME, F.shiftright("conv", ID_BLOCK_BITS).alias("block")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv")), lambda c: c.cast("string")), ",").alias("ids"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, sha = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(batch["a"], batch["b"], batch["ids"]):
                if (a, b) == node:
                    sha.update(b",")
                else:
                    if node:
                        done.append((*node, sha.hexdigest()))
                    node, sha = (a, b), hashlib.sha256()
                sha.update(ids.encode())
            yield pd.DataFrame(done, columns=["a", "b", "digest"])
        if node:
            yield pd.DataFrame([(*node, sha.hexdigest())], columns=["a", "b", "digest"])

    ordered = blocks.repartition(*NAME).sortWithinPartitions(*NAME, "block")
    return ordered.mapInPandas(digest, "a bigint, b bigint, digest string")


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per distinct prefix of the conversations in ``turns``, the empty one included.

    ``conv_id`` (the smallest member) and ``depth`` identify a node, ``parent_conv_id`` with the depth
    above its parent.  ``n_convs`` conversations begin with the prefix; it has ``n_children`` and, in its
    subtree, ``n_leaves`` nodes without children.  ``saved_tokens`` counts the bytes of text in its
    subtree that needn't be processed again.  ``ends_sha256`` identifies the conversations that end there.
    Ids are integers; ``ids`` may name conversations without turns in its first column.
    """
    def filled(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(""))

    known = turns.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("conv"), F.col(turn_col).alias("turn"), F.octet_length(filled(text_col)).alias("size"),
        F.xxhash64(filled(role_col), filled(text_col)).alias("x"), F.xxhash64(F.lit(1), filled(role_col), filled(text_col)).alias("y"))
    segments = stored(_positions(known).groupBy("conv", F.expr(f"pos div {SEGMENT}").cast("int").alias("segment")).agg(
        F.array_sort(F.collect_list(F.struct("pos", *NAME, "size"))).alias("nodes"),
        F.min_by(F.struct(*PARENT), "pos").alias("root")), "trie-segments")
    members = segments.select("conv")
    if ids is not None:
        members = members.union(ids.select(F.col(ids.columns[0]).cast("bigint")).filter(F.col(ids.columns[0]).isNotNull()))
    last = segments.groupBy("conv").agg(F.max_by(F.element_at("nodes", -1), "segment").alias("last"))
    ends = members.distinct().join(last, "conv", "left").select("conv", *(F.coalesce(F.col("last")[c], F.lit(0)).alias(c) for c in NAME))
    ends = stored(ends, "trie-ends")
    least, total = ends.agg(F.min("conv"), F.count("*")).first()
    longest, deepest = segments.agg(F.max(F.size("nodes")), F.max("segment")).first()

    # Build: cut all pieces in half until each is a node.
    pieces = stored(_merged(segments.select("conv", F.lit(1).cast("bigint").alias("n"), "root.*", "nodes", F.lit(False).alias("cut"))),
                    "trie-pieces")
    half, cuts = 1 << max((longest or 1) - 1, 0).bit_length(), []
    while half > 1:
        half //= 2
        pieces = stored(_halves(pieces, half), "trie-pieces")
        cuts.append(pieces.filter("cut").select(*NAME, "nodes"))
    node = F.col("nodes")[0]
    nodes = pieces.select(*NAME, *PARENT, "conv", "n", (node["pos"] + 1).cast("bigint").alias("depth"), node["size"].alias("size"))
    nodes = nodes.union(ends.sparkSession.range(1 if total else 0).select(
        F.lit(0), F.lit(0), F.lit(None), F.lit(None), F.lit(least), F.lit(total), F.lit(0), F.lit(0)))
    children = nodes.filter("depth > 0").groupBy(*PARENT).agg(F.count("*").alias("n_children")).withColumnsRenamed(dict(zip(PARENT, NAME)))
    nodes = stored(nodes.join(children, NAME, "left").fillna(0, ["n_children"]), "trie-nodes")

    # Graft: add the totals of lower forests to the nodes above, in blocks of growing depth.
    totals = nodes.select(*NAME, *PARENT, (F.col("n_children") == 0).cast("bigint").alias("leaves"),
                          ((F.col("n") - 1) * F.col("size")).alias("saved"))
    for paths in reversed(cuts):
        totals = _grafted(totals, paths)
    span = 1
    while span <= (deepest or 0):  # blocks of more than one segment
        at = F.col("segment") % (2 * span)
        block = F.expr(f"segment div {2 * span}").alias("block")
        tops = segments.filter((at == span - 1) & (F.size("nodes") == SEGMENT)).select("conv", block, *(F.element_at("nodes", -1)[c].alias(c) for c in NAME))
        paths = segments.filter(at < span).select("conv", block, "segment", "nodes").join(tops, ["conv", "block"])
        totals = _grafted(totals, paths.dropDuplicates([*NAME, "segment"]).select(*NAME, "nodes"))
        span *= 2
    root = ends.sparkSession.createDataFrame([(0, 0)], "a bigint, b bigint")
    totals = _grafted(totals, root.withColumn("nodes", F.array(F.struct(*NAME))))

    above = nodes.select(F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv").alias("parent_conv_id"))
    return (nodes.join(totals.select(*NAME, "leaves", "saved"), NAME).join(_ids_digest(ends), NAME, "left")
            .join(above, PARENT, "left").select(
        F.col("conv").alias("conv_id"), "depth", "parent_conv_id", F.col("n").alias("n_convs"), "n_children",
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("digest", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
