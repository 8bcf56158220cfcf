"""Remove lines that repeat across documents.

Only hashes of lines are shuffled.  They are range-partitioned and sorted by
(hash, block of ids, id, text) so that one streaming pass marks the first line of each
document; a line that a third of all documents hold is spread over many blocks.  The
result is a bitmap per document that says which lines to drop, not a copy of the text.

Defined cases: a null or empty text is one empty line.  Rows equal in id and text count
as one document and get the same bitmap.  A null id ranks below every other id.  Other
columns are passed through untouched by :func:`drop_repeated_lines`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from florum.llm.storage import stored
from florum.sources.tables import read_table

BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Ids per block: bounds how many documents of one line meet in a sorted group.
BLOCK_BITS = 10


def line_key(line: Column) -> Column:
    """The form in which lines are compared: outer blanks stripped, A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _row_key(id_col: str, text_col: str) -> Column:
    """Identifies a row by id and text, also where the id is null or repeated."""
    return F.xxhash64(F.col(id_col).isNull(), id_col, F.coalesce(text_col, F.lit("")))


def repeated_line_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Bitmaps of the lines to drop: ``row_key``, ``n_dropped``, ``dropped``.

    A line whose key has ``min_chars`` characters or more and lies in ``min_docs``
    documents or more is kept only in the document with the largest id.  ``dropped``
    lists (word, bits) pairs: bit ``i`` of word ``w`` stands for line ``64 * w + i``;
    words without a dropped line are left out, and so are documents without any.
    """
    key = F.col("key")
    hashed = (
        docs.select(F.col(id_col).alias("id"), _row_key(id_col, text_col).alias("row_key"),
                    F.posexplode(_lines(F.col(text_col))).alias("pos", "line"))
        .select("id", "row_key", "pos", line_key(F.col("line")).alias("key"))
        .filter(F.length(key) >= min_chars)
        .select("id", "row_key", "pos", F.xxhash64(key).alias("h1"), F.xxhash64(key, F.lit(1)).alias("h2"),
                F.shiftright(F.xxhash64("id") if dict(docs.dtypes)[id_col] == "string"
                             else F.coalesce(F.col("id").cast("bigint"), F.lit(0)), BLOCK_BITS).alias("block"))
    )
    hashed = stored(hashed, "line-hashes")  # read three times: sampled, sorted and joined
    ordered = (hashed.repartitionByRange("h1", "h2", "block")
               .sortWithinPartitions("h1", "h2", "block", F.desc("id"), "row_key"))
    stream = Window.partitionBy("h1", "h2", "block").orderBy(F.desc("id"), "row_key")
    first = ordered.withColumn("first", ~F.lag("row_key").over(stream).eqNullSafe(F.col("row_key")))
    shared = (first.filter("first").groupBy("h1", "h2")
              .agg(F.count("*").alias("n_docs"), F.max("id").alias("winner"))
              .filter(F.col("n_docs") >= min_docs).select("h1", "h2", "winner"))
    dropped = (hashed.join(shared, ["h1", "h2"]).filter(~F.col("id").eqNullSafe(F.col("winner")))
               .select("row_key", F.expr("pos div 64").cast("int").alias("word"),
                       F.expr("shiftleft(1L, cast(pos % 64 as int))").alias("bit")))
    return (dropped.groupBy("row_key", "word").agg(F.bit_or("bit").alias("bits"))
            .groupBy("row_key")
            .agg(F.sum(F.bit_count("bits").cast("bigint")).alias("n_dropped"),
                 F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped")))


def kept_lines(text: Column, dropped: Column) -> Column:
    """The lines of ``text`` that the bitmap keeps; all of them where it is null.

    The bitmap is laid out once beside the lines, so the work grows with the text, not with its square.
    """
    words = F.array_sort(F.map_entries(dropped))
    before = F.concat(F.array(F.struct(F.lit(-1).alias("key"), F.lit(0).cast("bigint").alias("value"))), words)
    dense = F.flatten(F.zip_with(before, words, lambda b, w: F.when(w["key"].isNull(), F.array().cast("array<bigint>")).otherwise(
        F.concat(F.array_repeat(F.lit(0).cast("bigint"), w["key"] - b["key"] - 1), F.array(w["value"])))))
    bits = F.flatten(F.transform(dense, lambda w: F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.getbit(w, i))))
    marked = F.zip_with(_lines(text), bits, lambda line, bit: F.struct(line.alias("line"), bit.alias("bit")))
    kept = F.filter(marked, lambda m: m["line"].isNotNull() & (F.coalesce(m["bit"], F.lit(0)) == 0))
    return F.when(dropped.isNull(), _lines(text)).otherwise(F.transform(kept, lambda m: m["line"]))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` without repeated lines, plus ``n_lines`` (before) and ``n_dropped``."""
    bitmaps = repeated_line_bitmaps(docs, id_col, text_col, min_chars, min_docs)
    key = "_row_key"
    joined = docs.withColumn(key, _row_key(id_col, text_col)).join(
        bitmaps.select(F.col("row_key").alias(key), F.col("n_dropped").alias("_n"), F.col("dropped").alias("_map")),
        key, "left")
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text_col, "n_lines", "n_dropped")]
    return joined.select(
        *others,
        F.when(F.col("_map").isNull(), F.col(text_col))
        .otherwise(F.array_join(kept_lines(F.col(text_col), F.col("_map")), "\n")).alias(text_col),
        F.size(_lines(F.col(text_col))).cast("bigint").alias("n_lines"),
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_dropped"))


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many repeat elsewhere and a digest of what stays."""
    docs = drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
