"""The Merkle manifest against a plain version of the tree."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from florum.llm import merkle_manifest as mm

SCHEMA = "id bigint, kind string, text string, root string"


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_proofs(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    nodes, below, proofs = leaves, [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        for k, members in enumerate(below):
            start = k - k % mm.FANOUT
            for i in members:
                proofs[i].append(("".join(nodes[start:k]), "".join(nodes[k + 1:start + mm.FANOUT])))
        below = [sum(below[i:i + mm.FANOUT], []) for i in range(0, len(nodes), mm.FANOUT)]
        nodes = [digest(*nodes[i:i + mm.FANOUT]) for i in range(0, len(nodes), mm.FANOUT)]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [1, 4])
def test_matches_plain_tree(spark, monkeypatch, levels):
    """Groups of 1 to 700 rows, odd ones included, in blocks of 8 and of 4096 leaves."""
    monkeypatch.setattr(mm, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(mm, "BLOCK", mm.FANOUT ** levels)
    rows = [(i, "many", f"text {i}", "") for i in range(700)] + [(i, None, None, "") for i in range(9)]
    rows += [(None, "é", "", ""), (2**60 + 1, "é", "long " * 20_000, ""), (5, "é", "same", ""), (5, "é", "same", ""), (1, "one", "x", "")]
    data = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = mm.merkle_manifest(data, mm.row_digest(F.col("id"), F.col("text")), "id", "kind", keep=[F.col("kind")])
    found = found.withColumn("folded", mm.folded_root(F.col("leaf"), F.col("proof"))).withColumn("siblings", mm.proof_digest(F.col("proof")))

    groups = {}
    for i, kind, text, _ in rows:
        groups.setdefault(kind, []).append((i is not None, i or 0, digest(field(i), field(text)), i))
    kinds = sorted(groups, key=lambda k: (k is not None, (k or "").encode()))
    trees = {k: plain_proofs([leaf for _, _, leaf, _ in sorted(groups[k])]) for k in kinds}
    root, upper = plain_proofs([trees[k][0] for k in kinds])
    expected = [(i, kind, leaf, trees[kind][0], root, proof + above) for kind, above in zip(kinds, upper)
                for (_, _, leaf, i), proof in zip(sorted(groups[kind]), trees[kind][1])]
    got = found.collect()
    assert sorted(map(repr, expected)) == sorted(
        repr((r.id, r.kind, r.leaf, r.subroot, r.root, [tuple(level) for level in r.proof])) for r in got)
    assert all(r.folded == root and r.siblings == digest(*(side for level in r.proof for side in level)) for r in got)


def test_changed_rows_and_empty_table(spark):
    data = spark.createDataFrame([(i, "a", f"text {i}", "") for i in range(20)], SCHEMA)
    other = mm.row_digest(F.col("id"), F.concat("text", F.when(F.col("id") == 3, "!").otherwise("")))
    found = mm.merkle_manifest(data, mm.row_digest(F.col("id"), F.col("text")), "id", "kind", keep=[other.alias("received")])
    assert [r.id for r in found.filter(mm.folded_root(F.col("received"), F.col("proof")) != F.col("root")).collect()] == [3]
    assert mm.merkle_manifest(data.limit(0), mm.row_digest(F.col("id")), "id", "kind").count() == 0
