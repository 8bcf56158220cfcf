"""Pack tokenized documents into training sequences with best-fit decreasing.

A document longer than a sequence is first cut into full windows.  The remaining pieces
are sorted by falling length and each goes into the open sequence with the least room that
still holds it, found in a segment tree indexed by remaining capacity.  Every task packs
its own documents in blocks of bounded size, so nothing is shuffled and a source or group of
copies of any size needs no special treatment.

A sequence is padded to the window length unless its length is a power of two.  When a block
ends, sequences that are less than full are refilled: see :func:`refill`.

Defined cases: a null or empty text is a document of the end token alone.  Repeated rows are
packed each; other columns are ignored.  An empty table gives no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from florum.llm.tokens import ByteTokenizer, tokenizer_file
from florum.llm.workers import kept_in_worker
from florum.sources.tables import read_table

WINDOW = 1024
BLOCK_TOKENS = 8_000_000  # ids held by a task before it packs them (32 MB)


class OpenSequences:
    """Open sequences by remaining capacity, under a segment tree over the capacities."""

    def __init__(self, window: int):
        self.size = 1 << window.bit_length()
        self.tree = [0] * (2 * self.size)  # number of open sequences below each node
        self.at: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, capacity: int, sequence: int) -> None:
        self.at[capacity].append(sequence)
        self._count(capacity, 1)

    def _count(self, capacity: int, by: int) -> None:
        node = capacity + self.size
        while node:
            self.tree[node] += by
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (capacity, sequence) with the least capacity >= length."""
        node = length + self.size
        if not self.tree[node]:
            while node > 1 and (node & 1 or not self.tree[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.tree[2 * node] else 2 * node + 1
        capacity = node - self.size
        self._count(capacity, -1)
        return capacity, self.at[capacity].pop()


def best_fit_decreasing(lengths: list[int], window: int) -> list[list[int]]:
    """Indexes of the pieces in each sequence; no sequence exceeds ``window``."""
    sequences: list[list[int]] = []
    free = OpenSequences(window)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = free.take(lengths[i])
        if found is None:
            sequences.append([])
            found = window, len(sequences) - 1
        capacity, k = found
        sequences[k].append(i)
        if capacity > lengths[i]:
            free.add(capacity - lengths[i], k)
    return sequences


def refill(pieces: list[tuple], sequences: list[list[int]], window: int) -> list[list[tuple]]:
    """Replace the loosest sequences by full ones, cutting pieces where a sequence is full.

    The sequences with most room are emptied and their pieces laid end to end; what is left
    at the end is cut into lengths that are powers of two, which need no padding.  Pieces are
    (document, start, ids) with ids of 4 bytes each.
    """
    size = {k: sum(len(pieces[i][2]) // 4 for i in s) for k, s in enumerate(sequences)}
    loose = [k for k in size if size[k] < window and size[k] & (size[k] - 1)]
    kept = [[pieces[i] for i in s] for k, s in enumerate(sequences) if k not in set(loose)]
    left = sum(size[k] for k in loose)
    room, current = 0, []
    for document, start, ids in (pieces[i] for k in loose for i in sequences[k]):
        while ids:
            if not room:
                room = window if left >= window else 1 << (left.bit_length() - 1)
                current = []
                kept.append(current)
            part, ids = ids[:4 * room], ids[4 * room:]
            current.append((document, start, part))
            n = len(part) // 4
            start, room, left = start + n, room - n, left - n
    return kept


PIECES = T.StructType([
    T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
    T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
    T.StructField("offset", T.LongType()), T.StructField("ids", T.BinaryType()),
])


def pack(docs: DataFrame, tokenizer: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text",
         window: int = WINDOW) -> DataFrame:
    """One row per piece of a document, with its sequence, its offset there and its ids.

    ``ids`` holds little-endian unsigned 32-bit integers.  ``sequence_id`` is unique in the
    result; offsets within a sequence have no gaps.
    """
    # Ids travel as text, since pandas would turn integers next to a null into floats.
    schema = T.StructType([T.StructField(id_col, T.StringType()), *PIECES.fields])

    def pack_block(block: list[tuple], number: int) -> tuple[pd.DataFrame, int]:
        rest = [p for p in block if len(p[2]) < 4 * window]
        packed = [[p] for p in block if len(p[2]) == 4 * window]
        packed += refill(rest, best_fit_decreasing([len(p[2]) // 4 for p in rest], window), window)
        rows = []
        for sequence in packed:
            offset = 0
            for (key, total), start, ids in sequence:
                n = len(ids) // 4
                rows.append((key, start, n, total, number, offset, ids))
                offset += n
            number += 1
        return pd.DataFrame(rows, columns=schema.names), number

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = kept_in_worker("ranks", tokenizer, lambda: ByteTokenizer(tokenizer))
        number = TaskContext.get().partitionId() << 40
        block, held = [], 0
        for batch in batches:
            for key, ids in zip(batch[id_col], encoder.encode(batch[text_col], end_id)):
                document = key, len(ids) // 4
                block += [(document, i // 4, ids[i:i + 4 * window]) for i in range(0, len(ids), 4 * window)]
                held += document[1]
                if held >= BLOCK_TOKENS:
                    rows, number = pack_block(block, number)
                    yield from np.array_split(rows, 4) if len(rows) > 4 else [rows]
                    block, held = [], 0
        if block:
            yield pack_block(block, number)[0]

    pieces = docs.select(F.col(id_col).cast("string"), text_col).mapInPandas(run, schema)
    return pieces.withColumn(id_col, F.col(id_col).cast(docs.schema[id_col].dataType))


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document, its place in a training sequence and a checksum of its ids."""
    pieces = pack(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
