"""Table readers and the Parquet sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Schema of a scored-rows folder as the tuned jobs write it and earlier runs saved it.
RESULTS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("specimen_id", T.LongType()),
    T.StructField("species", T.StringType()),
    T.StructField("sepal_length", T.DoubleType()),
    T.StructField("sepal_width", T.DoubleType()),
    T.StructField("petal_length", T.DoubleType()),
    T.StructField("petal_width", T.DoubleType()),
    T.StructField("label", T.DoubleType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("probability", T.ArrayType(T.DoubleType())),
    T.StructField("dataset_type", T.StringType()),
    T.StructField("scored_at", T.TimestampNTZType()),
])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def table_files(data_dir: str, name: str) -> str:
    """A path pattern matching exactly the file(s) of table ``name``.

    Streaming file sources watch a folder or a pattern, not a single file; the
    one-character class turns the table's path into a pattern without widening it.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


# CSV dialect used for reading and writing: RFC 4180 quoting (a quote inside a
# quoted field is doubled), fields may span lines, surrounding blanks are kept
# (raw labels carry them), and timestamps keep microseconds.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             header: bool = True, line_breaks: bool = True) -> DataFrame:
    """Read a headed CSV file or folder.

    Fields may hold line breaks.  A file then takes one task, since its rows can only be told apart
    from the start; with ``line_breaks=False`` a large file is split and read by many tasks.
    A field that does not fit its type stops the read with an error; it never becomes null.
    With a schema the file is parsed in one pass and types are fixed; without one
    Spark infers types, which costs an extra pass over the data.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("header", header).option("mode", "FAILFAST").option("multiLine", line_breaks)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def has_line_breaks(df: DataFrame) -> bool:
    """Whether any text in ``df`` holds a line break; stops at the first one found."""
    texts = [F.col(f"`{f.name}`") for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return bool(texts) and not df.filter(F.greatest(*(F.coalesce(t.rlike("[\\r\\n]"), F.lit(False)) for t in texts), F.lit(False))).isEmpty()


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as a headed CSV folder, replacing earlier output there."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("header", True).csv(path)
    return path


def read_results(spark: SparkSession, path: str, dataset_type: str | None = "TEST",
                 schema: T.StructType | None = None) -> DataFrame:
    """Load a saved scored-rows folder, optionally keeping only one split.

    The filter on ``dataset_type`` is an exact, case-sensitive match and is pushed
    into the Parquet scan; with a folder partitioned by ``dataset_type`` it prunes
    whole partitions.  Repeated rows are kept.  The saved schema is used as it is
    unless ``schema`` (for example :data:`RESULTS_SCHEMA`) is given.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if dataset_type is not None:
        df = df.filter(F.col("dataset_type") == F.lit(dataset_type))
    return df


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` to a Parquet folder, replacing earlier output there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
