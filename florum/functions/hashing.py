"""Reproducible, layout-independent row assignment by hashing a key.

``h(salt) = int(first 8 hex digits of md5('<salt>:<seed>:<key>'))``.  Because it
depends only on the key, a split or fold assignment does not change with row
order, partitioning or the number of executors, and every row of one key lands
on the same side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_hash(salt: str, key: Column | str, seed: int = 42) -> Column:
    """32-bit hash of ``key`` for ``salt`` as a bigint in [0, 2**32)."""
    key = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{salt}:{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def split_assignment(key: Column | str, seed: int = 42, train_per_10000: int = 7000,
                     num_folds: int = 3) -> tuple[Column, Column]:
    """``(dataset_type, fold)`` columns: TRAIN iff h('split') % 10000 < train share,
    and fold = h('fold') % num_folds for TRAIN rows (null for TEST)."""
    is_train = (key_hash("split", key, seed) % 10000) < train_per_10000
    dataset_type = F.when(is_train, F.lit("TRAIN")).otherwise(F.lit("TEST"))
    fold = F.when(is_train, (key_hash("fold", key, seed) % num_folds).cast("int"))
    return dataset_type, fold
