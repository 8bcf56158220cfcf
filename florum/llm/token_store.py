"""Token ids of a corpus in binary shards, with keyed access through a minimal perfect hash.

A store is a folder:

- ``shard-<n>.ids``: raw little-endian unsigned integers, document after document in
  ascending order of key; shards are numbered in the same order;
- ``index-<n>.npz``: for the keys of one hash bucket, a minimal perfect hash (bit arrays with
  ranks) and, at each key's slot, a fingerprint of the key and the place of its ids.

Looking a key up hashes it a few times, whatever the size of the store, and the fingerprint
rejects keys that are not there.  Tasks write under a temporary name and then rename, so a
task that runs again leaves the same files.

Defined cases: a null or empty text holds the end id alone.  A null key is a key like any
other and comes first.  If a key repeats, all its rows are stored and the index leads to the
first of them, by text.  An empty table gives a store without shards in which no key is found.
"""

from __future__ import annotations

import io
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from florum.llm.storage import stored
from florum.llm.tokens import WordTokenizer, tokenizer_file
from florum.llm.workers import kept_in_worker
from florum.session import work_path
from florum.sources.tables import read_table

SHARD_BYTES = 256 << 20
KEYS_PER_BUCKET = 500_000
SPREAD = 2  # bits per key in each level of the hash
PLACE = ("shard", "at", "n_tokens", "start")


def _filesystem(uri: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri)


def _write(uri: str, payload: bytes) -> None:
    system, path = _filesystem(uri)
    system.create_dir(os.path.dirname(path), recursive=True)
    draft = f"{path}.{uuid.uuid4().hex}"
    with system.open_output_stream(draft) as out:
        out.write(payload)
    system.move(draft, path)


def _mix(a: np.ndarray, b: np.ndarray, level: int) -> np.ndarray:
    """A new 64-bit hash for each level from the two hashes of a key."""
    x = a + b * np.uint64(2 * level + 1)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class PerfectHash:
    """Minimal perfect hash over distinct pairs of 64-bit hashes.

    Each level hashes the keys left over into a bit array.  Keys alone at their bit are
    placed there; the rest go on.  A key's slot is the number of set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = [np.unpackbits(bits) for bits in levels]
        self.packed = levels
        counts = [int(bits.sum(dtype=np.int64)) for bits in self.levels]
        self.before = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
        self.ranks = [np.cumsum(bits, dtype=np.int64) for bits in self.levels]

    @classmethod
    def build(cls, a: np.ndarray, b: np.ndarray) -> PerfectHash:
        levels = []
        while len(a):
            size = -(-SPREAD * len(a) // 8) * 8
            at = _mix(a, b, len(levels)) % np.uint64(size)
            alone = np.bincount(at.astype(np.int64), minlength=size) == 1
            levels.append(np.packbits(alone))
            rest = ~alone[at]
            a, b = a[rest], b[rest]
        return cls(levels)

    def slots(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The slot of each key; -1, or any slot, for keys that were not built in."""
        slots = np.full(len(a), -1, np.int64)
        left = np.arange(len(a))
        for k, bits in enumerate(self.levels):
            at = (_mix(a[left], b[left], k) % np.uint64(len(bits))).astype(np.int64)
            hit = bits[at] == 1
            slots[left[hit]] = self.before[k] + self.ranks[k][at[hit]] - 1
            left = left[~hit]
        return slots


@dataclass(frozen=True)
class TokenStore:
    """A written store: its folder, number of index buckets and bytes per id."""

    path: str
    buckets: int
    dtype: str


def _hashes(key: Column, buckets: int) -> list[Column]:
    a, b = F.xxhash64(key.isNull(), key), F.xxhash64(key, key.isNull(), F.lit(1))
    return [a.alias("a"), b.alias("b"), F.pmod(F.hash(key), F.lit(buckets)).alias("bucket")]


def write_store(docs: DataFrame, path: str, tokenizer: str, end_id: int, key_col: str = "doc_id",
                text_col: str = "text", dtype: str = "<u2") -> TokenStore:
    """Tokenize ``text_col`` and write a store to the new folder ``path``.

    ``dtype`` must be wide enough for the vocabulary.  The number of tasks, and with it the
    least number of shards, follows ``spark.sql.shuffle.partitions``.
    """
    width = np.dtype(dtype).itemsize

    def write_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = kept_in_worker("words", (tokenizer, dtype), lambda: WordTokenizer(tokenizer, dtype))
        shard = TaskContext.get().partitionId() << 20
        parts, size = [], 0
        for batch in batches:
            rows = []
            for a, b, bucket, ids in zip(batch.a, batch.b, batch.bucket, encoder.encode(batch.text, end_id)):
                if size and size + len(ids) > SHARD_BYTES:
                    _write(f"{path}/shard-{shard}.ids", b"".join(parts))
                    shard, parts, size = shard + 1, [], 0
                rows.append((a, b, bucket, shard, size // width, len(ids) // width))
                parts.append(ids)
                size += len(ids)
            yield pd.DataFrame(rows, columns=["a", "b", "bucket", "shard", "at", "n_tokens"])
        if parts:
            _write(f"{path}/shard-{shard}.ids", b"".join(parts))

    n_keys = docs.count()
    buckets = max(1, -(-n_keys // KEYS_PER_BUCKET))
    ordered = (docs.select(F.col(key_col).alias("key"), F.col(text_col).alias("text"))
               .repartitionByRange("key", F.xxhash64("text")).sortWithinPartitions("key", "text")
               .select(*_hashes(F.col("key"), buckets), "text"))
    places = stored(ordered.mapInPandas(
        write_shards, "a bigint, b bigint, bucket int, shard bigint, at bigint, n_tokens bigint"), "token-places")

    sizes = places.groupBy("shard").agg(F.sum("n_tokens").alias("n"))  # one row per shard
    bases = sizes.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("base"))
    keyed = (places.join(bases, "shard").withColumn("start", F.col("base") + F.col("at"))
             .groupBy("a", "b", "bucket").agg(F.min_by(F.struct(*PLACE), "start").alias("place"))
             .select("a", "b", "bucket", "place.*"))

    def write_index(keys: pd.DataFrame) -> pd.DataFrame:
        a, b = (keys[c].to_numpy(np.int64).view(np.uint64) for c in ("a", "b"))
        perfect = PerfectHash.build(a, b)
        order = np.empty(len(a), np.int64)
        order[perfect.slots(a, b)] = np.arange(len(a))
        out = io.BytesIO()
        np.savez(out, fingerprint=(b[order] >> np.uint64(32)).astype(np.uint32),
                 **{c: keys[c].to_numpy(np.int64)[order] for c in PLACE},
                 **{f"level{k}": bits for k, bits in enumerate(perfect.packed)})
        _write(f"{path}/index-{keys['bucket'].iloc[0]}.npz", out.getvalue())
        return pd.DataFrame({"n_keys": [len(a)]})

    keyed.groupBy("bucket").applyInPandas(write_index, "n_keys bigint").agg(F.sum("n_keys")).collect()
    return TokenStore(path, buckets, dtype)


def look_up(store: TokenStore, keys: DataFrame, key_col: str = "doc_id") -> DataFrame:
    """The rows of ``keys`` found in the store, with ``start``, ``n_tokens`` and the place of their ids.

    ``start`` counts the ids of all documents before.  Keys that are not in the store are left out.
    """
    # Keys travel as text, since pandas would turn integers next to a null into floats.
    schema = keys.select(F.col(key_col).cast("string")).withColumns({c: F.lit(0).cast("bigint") for c in PLACE}).schema

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, perfect, index = None, None, None
        for batch in batches:
            for bucket, rows in batch.groupby("bucket", sort=False):
                if bucket != current:
                    system, path = _filesystem(f"{store.path}/index-{bucket}.npz")
                    if system.get_file_info(path).type.name == "NotFound":
                        continue
                    with system.open_input_file(path) as file:
                        index = dict(np.load(io.BytesIO(file.read())))
                    perfect = PerfectHash([index[f"level{k}"] for k in range(len(index) - 1 - len(PLACE))])
                    current = bucket
                a, b = (rows[c].to_numpy(np.int64).view(np.uint64) for c in ("a", "b"))
                slots = perfect.slots(a, b)
                found = (slots >= 0) & (index["fingerprint"][slots] == (b >> np.uint64(32)).astype(np.uint32))
                yield pd.DataFrame({key_col: rows["key"].to_numpy()[found],
                                    **{c: index[c][slots[found]] for c in PLACE}})

    hashed = keys.select(F.col(key_col).cast("string").alias("key"), *_hashes(F.col(key_col), store.buckets))
    return (hashed.repartition("bucket", F.pmod("a", F.lit(64))).sortWithinPartitions("bucket")
            .mapInPandas(find, schema).withColumn(key_col, F.col(key_col).cast(keys.schema[key_col].dataType)))


def read_ids(store: TokenStore, places: DataFrame) -> DataFrame:
    """``places`` (rows from :func:`look_up`) with ``ids``: little-endian unsigned 32-bit integers."""
    others = [c for c in places.columns if c not in PLACE]
    texts = places.withColumns({c: F.col(c).cast("string") for c in others})
    schema = texts.withColumn("ids", F.lit(b"")).schema

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        width = np.dtype(store.dtype).itemsize
        for batch in batches:
            for shard, rows in batch.groupby("shard", sort=False):
                system, path = _filesystem(f"{store.path}/shard-{shard}.ids")
                with system.open_input_file(path) as file:
                    for i in range(0, len(rows), 1000):
                        some, ids = rows.iloc[i:i + 1000], []
                        for at, n in zip(some["at"], some["n_tokens"]):
                            file.seek(at * width)
                            ids.append(np.frombuffer(file.read(n * width), store.dtype).astype("<u4").tobytes())
                        yield some.assign(ids=ids)

    # Ranges of one shard are read in order, by several tasks where the shard is large.
    return (texts.repartition("shard", F.expr("at div 16000000")).sortWithinPartitions("shard", "at")
            .mapInPandas(read, schema).withColumns({c: F.col(c).cast(places.schema[c].dataType) for c in others}))


def token_store_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then find each by its key and check its ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    store = write_store(docs, work_path(spark, "token-store"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_ids(store, look_up(store, docs.select("doc_id"))).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
