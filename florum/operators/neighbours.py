"""The most similar labelled specimens of each sample: an exact nearest-neighbour join.

Space is cut into leaves of similar numbers of rows.  Each sample is first compared with the specimens
in its own leaf; the distance of the last one found then tells which other leaves can hold a nearer
one, and only those are searched.  Samples with equal measurements are searched for once, and of
specimens with equal measurements only the first few ids can be among the results.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from florum.operators.lookup import cogroup_in_parts
from florum.operators.specimens import FEATURES
from florum.session import checkpoint_root

LEAF_ROWS = 5_000
SAMPLED_PER_LEAF = 100   # rows that decide where to cut; the cuts affect speed only
ROUNDED = 6              # decimals of a distance
FOUND = "array<struct<distance:double,specimen_id:bigint,class:string>>"


@dataclass
class Leaves:
    """Cuts of a balanced binary tree: node i has the children 2i and 2i + 1."""

    dims: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, depth: int) -> Leaves:
        dims, cuts, parts = np.zeros(2 ** depth, int), np.zeros(2 ** depth), {1: rows}
        for node in range(1, 2 ** depth):
            own = parts.pop(node)
            if len(own):
                dims[node] = np.argmax(own.std(axis=0))
                cuts[node] = np.median(own[:, dims[node]])
            above = own[:, dims[node]] > cuts[node]
            parts[2 * node], parts[2 * node + 1] = own[~above], own[above]
        return cls(dims, cuts)

    def of(self, rows: np.ndarray) -> np.ndarray:
        node = np.ones(len(rows), int)
        while len(node) and node[0] < len(self.cuts):  # all leaves are equally deep
            node = 2 * node + (rows[np.arange(len(rows)), self.dims[node]] > self.cuts[node])
        return node


def _closest(at: np.ndarray, known: np.ndarray, ids: np.ndarray, classes: np.ndarray, k: int) -> list[list[tuple]]:
    """Per row of ``at`` its ``k`` nearest different ids as (distance, id, class), nearest first."""
    found: list[list[tuple]] = [[] for _ in at]
    block = max(1, 2_000_000 // max(1, len(known)))
    for start in range(0, len(at) if len(known) else 0, block):
        own = at[start:start + block]
        distance = np.round(np.sqrt(sum((own[:, j, None] - known[None, :, j]) ** 2 for j in range(at.shape[1]))), ROUNDED)
        left, take = np.arange(len(own)), 2 * k
        while len(left):
            every = take >= len(known)
            limit = np.inf if every else np.partition(distance[left], take, axis=1)[:, take, None]
            q, e = np.nonzero(distance[left] <= limit)
            near = pd.DataFrame({"q": left[q], "distance": distance[left[q], e], "id": ids[e], "class": classes[e]})
            near = near.sort_values(["q", "distance", "id", "class"]).drop_duplicates(["q", "id"])
            near = near[near.groupby("q").cumcount() < k]
            full = np.bincount(near["q"], minlength=len(own)) == k
            for q, *one in near[full[near["q"]] | every].itertuples(index=False):
                found[start + q].append(tuple(one))
            left, take = left[~full[left]] if not every else left[:0], take * 4  # ids that repeat need a wider look
    return found


def similar_specimens(samples: DataFrame, labelled: DataFrame, k: int = 5, features: list[str] = FEATURES,
                      leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """Per distinct sample its ``k`` nearest specimens: ``(sample_id, rank, specimen_id, class, distance)``.

    Differences are measured in standard deviations of the labelled rows; a constant measurement is
    left out.  A specimen counts once, with its nearest row.  Samples without all measurements have no rows.
    """
    checkpoint_root(samples.sparkSession)
    spread = labelled.agg(*(F.stddev_samp(f) for f in features)).first()
    used = [(f, s) for f, s in zip(features, spread) if s] or [(features[0], np.inf)]  # without any spread all are equally near
    names = [f for f, _ in used]
    scaled = lambda rows: rows[names].to_numpy(float) / [s for _, s in used]
    first = F.row_number().over(Window.partitionBy(*names).orderBy("specimen_id"))
    known = labelled.groupBy(*names, "specimen_id").agg(F.min("class").alias("class")).withColumn("_n", first).filter(F.col("_n") <= k).drop("_n")
    complete = samples.dropna(subset=features).dropDuplicates(["sample_id"]).select("sample_id", *names)
    wanted = complete.select(*names).distinct()
    known, wanted = known.checkpoint(), wanted.checkpoint()
    both = known.select(*names).unionByName(wanted)
    rows = both.count()
    depth = int(np.ceil(np.log2(max(1, rows / leaf_rows))))
    drawn = both.sample(min(1.0, SAMPLED_PER_LEAF * 2 ** depth / max(1, rows)), seed=1).toPandas()
    leaves = Leaves.fit(scaled(drawn), depth)

    @F.pandas_udf("bigint")
    def leaf_of(row: pd.DataFrame) -> pd.Series:
        return pd.Series(leaves.of(scaled(row)))

    known = known.withColumn("leaf", leaf_of(F.struct(*names))).checkpoint()
    box = known.groupBy("leaf").agg(F.count_distinct("specimen_id").alias("ids"), *(F.min(n).alias(f"low_{n}") for n in names),
                                    *(F.max(n).alias(f"high_{n}") for n in names)).toPandas()  # a row per leaf
    low, high = (box[[f"{end}_{n}" for n in names]].to_numpy(float) / [s for _, s in used] for end in ("low", "high"))
    numbers, enough = box["leaf"].to_numpy(), (box["ids"] >= k).to_numpy()

    def search(own: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        found = _closest(scaled(own), scaled(there), there["specimen_id"].to_numpy(), there["class"].to_numpy(), k)
        return own[[*names, "leaf"]].assign(found=[[dict(zip(("distance", "specimen_id", "class"), f)) for f in one] for one in found])

    @F.pandas_udf("array<bigint>")
    def other_leaves(row: pd.DataFrame, leaf: pd.Series, reach: pd.Series) -> pd.Series:
        at, result = scaled(row), []
        for one, home, far in zip(at, leaf, reach.fillna(np.inf)):
            # A leaf with enough specimens bounds the distance by its farthest corner.
            corner = np.sqrt((np.maximum(abs(one - low), abs(one - high)) ** 2).sum(1))
            far = min(far, corner[enough].min(initial=np.inf)) + 2 * 10.0 ** -ROUNDED
            near = np.sqrt((np.maximum(0, np.maximum(low - one, one - high)) ** 2).sum(1)) <= far
            result.append(numbers[near & (numbers != home)])
        return pd.Series(result, dtype=object)

    schema = ", ".join([*(f"`{n}` double" for n in names), "leaf bigint", f"found {FOUND}"])
    by_hash = F.pmod(F.xxhash64(*names), F.lit(2 ** 31))
    home = cogroup_in_parts(wanted.withColumn("leaf", leaf_of(F.struct(*names))), known, ["leaf"], by_hash, leaf_rows, search, schema).checkpoint()
    reach = F.when(F.size("found") == k, F.element_at("found", -1)["distance"])
    visits = home.select(*names, F.explode(other_leaves(F.struct(*names), "leaf", reach)).alias("leaf")).checkpoint()
    away = cogroup_in_parts(visits, known, ["leaf"], by_hash, leaf_rows, search, schema)
    merged = home.unionByName(away).select(*names, F.explode("found").alias("f")).groupBy(*names, "f.specimen_id").agg(
        F.min(F.struct("f.distance", "f.class")).alias("best"))
    nearest = merged.groupBy(*names).agg(F.slice(F.array_sort(F.collect_list(  # at most k from each leaf searched
        F.struct("best.distance", "specimen_id", "best.class"))), 1, k).alias("found"))
    return complete.join(nearest, names).select("sample_id", F.posexplode("found").alias("at", "f")).select(
        "sample_id", (F.col("at") + 1).alias("rank"), "f.specimen_id", "f.class", "f.distance")
