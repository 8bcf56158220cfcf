"""Prepare a corpus for training: filter, de-duplicate, decontaminate and pack documents.

Each stage takes the documents that the stage before it kept and returns the documents it keeps,
with the same columns; the last returns pieces of training sequences.  Every stage is written as
Parquet and read again, so a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from florum.llm import decontamination, line_dedup, near_duplicates, packing, toxicity
from florum.llm.storage import stored
from florum.llm.tokens import tokenizer_file
from florum.sources.tables import read_table


def _set_aside(docs: DataFrame, names: tuple[str, ...]) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with its own columns of the given names renamed, and how to name them back."""
    renamed = {f"_own_{name}": name for name in names if name in docs.columns}
    return docs.withColumnsRenamed({name: own for own, name in renamed.items()}), renamed


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a toxicity score under 0.5."""
    rows, own = _set_aside(docs, ("score",))
    scored = toxicity.score_toxicity(rows, toxicity.toxicity_model(spark, data_dir))
    return scored.filter("score < 0.5").drop("score").withColumnsRenamed(own).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that three or more of them share; ``n_chars`` follows the text."""
    rows, own = _set_aside(docs, ("n_lines", "n_dropped"))
    cleaned = line_dedup.drop_repeated_lines(rows).drop("n_lines", "n_dropped").withColumnsRenamed(own)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    # Ids can be missing or repeated, so rows are told apart by numbers that are stored with them.
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates.near_duplicates(rows, id_col="_row").select("_row", "component_id")
    kept = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))["_row"].alias("kept"))
    dropped = groups.join(kept, "component_id").filter("_row <> kept").select("_row")
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark")).select("key").distinct()
    return docs.withColumn("_key", decontamination.text_key("text")).join(
        leaks.withColumnRenamed("key", "_key"), "_key", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents with their ids and places in sequences of 1024 tokens."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
