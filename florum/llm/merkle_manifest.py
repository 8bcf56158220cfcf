"""Merkle manifest of a dataset: one root digest, and for every row a proof that it belongs to it.

Rows are leaves in the order of their ids, in one tree per group (such as a language); the groups'
roots are the leaves of a tree of their own.  Each run of ``FANOUT`` nodes becomes one parent.

1. Rows are numbered within their group: ranges are sorted once, and only one number per range and
   group is summed up across ranges.
2. Blocks of ``BLOCK`` consecutive leaves are hashed to one subtree root each.
3. Blocks exchange subtree roots as in a butterfly: in each round, blocks at the same place in
   ``FANOUT`` neighbouring subtrees swap theirs, and each hashes the common parent itself.  After the
   last round every block knows its proof up to the root; nothing is passed down again.
4. Each block is hashed once more to give its rows their lower proofs.  A proof holds fewer than
   ``FANOUT`` digests a level, however large the dataset.

Defined cases: rows with null ids come first, rows with equal ids are ordered by digest, and repeated
rows are leaves of their own.  Null is a group of its own, before all others.  A single row is its own
root, with an empty proof.  An empty table has an empty manifest.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from florum.llm.storage import stored

FANOUT = 8
BLOCK_LEVELS = 4
BLOCK = FANOUT ** BLOCK_LEVELS
PROOF = "array<struct<left:string,right:string>>"
BLOCK_KEY = ["tree", "block"]


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values, each preceded by its length in bytes so that none can run into the next."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)).cast("binary"), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and a proof; it is the manifest's root only if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(
        F.concat(level["left"], node, level["right"]).cast("binary"), 256))


def proof_digest(proof: Column) -> Column:
    """One digest of all siblings in a proof, from leaf to root."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), "").cast("binary"), 256)


def _parents(nodes: list[str]) -> list[str]:
    return [sha256("".join(nodes[i:i + FANOUT]).encode()).hexdigest() for i in range(0, len(nodes), FANOUT)]


def _levels(leaves: list[str], whole_tree: bool) -> list[list[str]]:
    """The nodes of a block, level by level; a block of a larger tree always has ``BLOCK_LEVELS`` above its leaves."""
    levels = [leaves]
    while len(levels[-1]) > 1 if whole_tree else len(levels) <= BLOCK_LEVELS:
        levels.append(_parents(levels[-1]))
    return levels


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` (tree, id, leaf, row) with block, place in it and the tree's number of leaves."""
    ordered = stored(rows.repartitionByRange("tree", "id", "leaf").sortWithinPartitions("tree", "id", "leaf").withColumn(
        "at", F.monotonically_increasing_id()), "merkle-leaves")
    part = F.shiftright("at", 33).alias("part")  # the range that a row was sorted in
    parts = ordered.groupBy("tree", part).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("leaves"))
    number = F.col("at") + F.col("shift")
    return ordered.withColumn("part", part).join(parts, ["tree", "part"]).select(
        "tree", F.floor(number / BLOCK).alias("block"), (number % BLOCK).alias("place"), "leaves", "leaf", "row")


def _block_roots(leaves: DataFrame) -> DataFrame:
    def root(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        whole = block["leaves"][0].as_py() <= BLOCK
        return pa.table({"tree": block["tree"][:1], "block": block["block"][:1], "leaves": block["leaves"][:1],
                         "node": [_levels(block["leaf"].to_pylist(), whole)[-1][0]]})

    roots = leaves.select(*BLOCK_KEY, "place", "leaves", "leaf").groupBy(*BLOCK_KEY).applyInArrow(
        root, "tree string, block bigint, leaves bigint, node string")
    return roots.select(*BLOCK_KEY, F.ceil(F.col("leaves") / BLOCK).alias("blocks"), "node", F.array().cast(PROOF).alias("above"))


def _exchanged(blocks: DataFrame, width: int) -> DataFrame:
    """One round: subtrees of ``width`` blocks are joined by ``FANOUT``; each block adds a level to its proof."""
    child, place = F.expr(f"block div {width}"), F.col("block") % width
    # The last subtree may lack blocks; those it has answer for the missing ones.
    present = F.least(F.lit(width), F.col("blocks") - child * width)
    sent = blocks.filter(F.col("blocks") > width).select(
        "*", child.alias("child"), place.alias("place"), F.explode(F.sequence(place, F.lit(width - 1).cast("bigint"), present)).alias("to"))
    own = F.when(F.col("to") == F.col("place"), F.struct("block", "blocks", "child", "above"))
    met = sent.groupBy("tree", F.expr(f"child div {FANOUT}").alias("parent"), "to").agg(
        F.array_sort(F.collect_list(F.struct("child", "node"))).alias("nodes"), F.collect_list(own).alias("own"))

    def joined(keep) -> Column:
        return F.array_join(F.transform(F.filter("nodes", keep), lambda n: n["node"]), "")

    member = F.col("member")
    level = F.struct(joined(lambda n: n["child"] < member["child"]).alias("left"),
                     joined(lambda n: n["child"] > member["child"]).alias("right"))
    after = met.select("tree", "nodes", F.explode("own").alias("member")).select(
        "tree", member["block"].alias("block"), member["blocks"].alias("blocks"),
        F.sha2(joined(lambda n: F.lit(True)).cast("binary"), 256).alias("node"),
        F.concat(member["above"], F.array(level)).alias("above"))
    return blocks.filter(F.col("blocks") <= width).union(after)


def _proven(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` (tree, id, leaf, row) as (tree, row, leaf, root, proof), and (tree, root) of each tree."""
    leaves = _numbered(rows)
    blocks = stored(_block_roots(leaves), "merkle-blocks")
    most, width = blocks.agg(F.max("blocks")).first()[0] or 0, 1
    while width < most:
        blocks = stored(_exchanged(blocks, width), "merkle-blocks")
        width *= FANOUT

    def prove(block: pa.Table, known: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        nodes, n = block["leaf"].to_pylist(), len(block)
        above = known["above"][0].as_py()
        levels = [[(level["left"], level["right"])] * n for level in above]
        inner = []
        for depth, level in enumerate(_levels(nodes, block["leaves"][0].as_py() <= BLOCK)[:-1]):
            sides = []
            for i in range(len(level)):
                start = i - i % FANOUT
                sides.append(("".join(level[start:i]), "".join(level[i + 1:start + FANOUT])))
            inner.append([sides[i // FANOUT ** depth] for i in range(n)])
        flat = [side for row in zip(*inner, *levels) for side in row]
        depth = len(inner) + len(levels)
        sides = pa.StructArray.from_arrays([pa.array([s[k] for s in flat], pa.string()) for k in (0, 1)], ["left", "right"])
        proofs = pa.ListArray.from_arrays(pa.array(range(0, n * depth + 1, depth) if depth else [0] * (n + 1), pa.int32()), sides)
        return pa.table({"tree": block["tree"], "row": block["row"], "leaf": block["leaf"],
                         "root": pa.array([known["node"][0].as_py()] * n, pa.string()), "proof": proofs})

    schema = rows.select("tree", "row", "leaf", F.lit("").alias("root"), F.array().cast(PROOF).alias("proof")).schema
    proven = leaves.groupBy(*BLOCK_KEY).cogroup(blocks.groupBy(*BLOCK_KEY)).applyInArrow(prove, schema)
    return proven, blocks.filter("block = 0").select("tree", F.col("node").alias("root"))


def merkle_manifest(rows: DataFrame, leaf: Column, id_col: str, group_col: str, keep: list[Column | str] = ()) -> DataFrame:
    """Per row its id, the columns in ``keep``, ``leaf``, ``subroot`` (of its group), ``root`` and ``proof``.

    ``leaf`` is the row's digest (see :func:`row_digest`).  ``proof`` lists, from leaf to root, the digests
    left and right of the row's ancestor; :func:`folded_root` checks a row against it without the other rows.
    """
    group = F.col(group_col).cast("string")
    trees, roots = _proven(rows.select(F.coalesce(F.concat(F.lit("+"), group), F.lit("")).alias("tree"), F.col(id_col).alias("id"),
                                       leaf.alias("leaf"), F.struct(F.col(id_col), *keep).alias("row")))
    top, _ = _proven(roots.select(F.lit("").alias("tree"), F.col("tree").alias("id"), F.col("root").alias("leaf"),
                                  F.struct("tree").alias("row")))
    top = top.select("row.tree", F.col("root").alias("top"), F.col("proof").alias("upper"))
    return trees.join(top, "tree").select(
        "row.*", "leaf", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("proof", "upper").alias("proof"))
