"""Parsing raw CSV upload lines (one row per text line) into typed specimen rows.

Rules:

- lines empty after trimming white space are skipped, and so are header lines
  (the fixed header, ignoring a leading U+FEFF and surrounding white space)
- every other line is split on commas and must have exactly 8 fields, each
  trimmed of white space (carriage returns included)
- ids must be integers and measurements decimal numbers (an empty measurement
  becomes null); species is trimmed text (empty becomes null); measured_at must
  be 'yyyy-MM-dd HH:mm:ss' and is kept as a UTC wall-clock time
  (``timestamp_ntz``, like every timestamp in the tables)
- anything else goes to quarantine with the line and the first failing reason
- a (file_name, line_no) delivered twice is parsed once

The schema is fixed; nothing is inferred.  Parsing is one narrow projection of
built-in expressions (no Python), after one de-duplicating aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The header line every upload file starts with.
HEADER = "specimen_id,site_id,sepal_length,sepal_width,petal_length,petal_width,species,measured_at"
FIELDS = HEADER.split(",")
MEASUREMENTS = ["sepal_length", "sepal_width", "petal_length", "petal_width"]

INTEGER = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
TIMESTAMP = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])$"

PARSED, QUARANTINED, SKIPPED = "parsed", "quarantined", "skipped"

PARSED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("specimen_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("sepal_length", T.DoubleType()),
    T.StructField("sepal_width", T.DoubleType()),
    T.StructField("petal_length", T.DoubleType()),
    T.StructField("petal_width", T.DoubleType()),
    T.StructField("species", T.StringType()),
    T.StructField("measured_at", T.TimestampNTZType()),
])
PARSED_COLUMNS = [f.name for f in PARSED_SCHEMA.fields]
QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]


def _trim_space(col: Column) -> Column:
    """Strip white space (space, tab, CR, LF, VT, FF) from both ends."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def _utc_timestamp(text: Column) -> Column:
    """UTC wall-clock time without a zone (as every timestamp in the tables); null if invalid."""
    parts = [F.regexp_extract(text, TIMESTAMP, i).cast("int") for i in range(1, 7)]
    return F.try_make_timestamp_ntz(*parts)


def classify_lines(lines: DataFrame, keep_skipped: bool = True) -> DataFrame:
    """Every line with its ``outcome`` (parsed, quarantined, skipped), ``reason`` and typed fields.

    Works on a batch or a streaming DataFrame of ``(file_name, line_no, line)``;
    it does not de-duplicate (see :func:`distinct_lines`).  Built as staged
    projections so each field is trimmed, checked and converted exactly once.
    """
    stripped = _trim_space(F.regexp_replace(F.col("line"), "^\ufeff", ""))
    skip = (stripped == "") | (stripped == HEADER)
    staged = lines.select("file_name", "line_no", "line", skip.alias("_skip"))
    if not keep_skipped:
        staged = staged.filter(~F.col("_skip"))
    fields = F.split(F.col("line"), ",", -1)
    staged = staged.select("*", F.size(fields).alias("_n"),
                           *[_trim_space(F.get(fields, i)).alias(f"_{name}")
                             for i, name in enumerate(FIELDS)])

    def raw(name: str) -> F.Column:
        return F.col(f"_{name}")

    typed = staged.select(
        "file_name", "line_no", "line", "_skip", "_n",
        *[raw(name).try_cast("bigint").alias(name) for name in ["specimen_id", "site_id"]],
        *[(raw(name).rlike(INTEGER)).alias(f"_{name}_int") for name in ["specimen_id", "site_id"]],
        *[F.when(raw(name) != "", raw(name).try_cast("double")).alias(name)
          for name in MEASUREMENTS],
        *[((raw(name) == "") | raw(name).rlike(DECIMAL)).alias(f"_{name}_ok")
          for name in MEASUREMENTS],
        F.when(raw("species") != "", raw("species")).alias("species"),
        F.when(raw("measured_at").rlike(TIMESTAMP), _utc_timestamp(raw("measured_at")))
        .alias("measured_at"))

    measure_ok = F.lit(True)
    for name in MEASUREMENTS:
        measure_ok = measure_ok & F.col(f"_{name}_ok")
    reason = (F.when(F.col("_n") != len(FIELDS), F.lit("field_count"))
              .when(~F.col("_specimen_id_int") | F.col("specimen_id").isNull(),
                    F.lit("bad_specimen_id"))
              .when(~F.col("_site_id_int") | F.col("site_id").isNull(), F.lit("bad_site_id"))
              .when(~measure_ok, F.lit("bad_measurement"))
              .when(F.col("measured_at").isNull(), F.lit("bad_measured_at")))
    checked = typed.select(
        "file_name", "line_no", "line", "specimen_id", "site_id", *MEASUREMENTS, "species",
        "measured_at", "_skip", F.when(~F.col("_skip"), reason).alias("reason"))
    outcome = (F.when(F.col("_skip"), F.lit(SKIPPED))
               .when(F.col("reason").isNull(), F.lit(PARSED))
               .otherwise(F.lit(QUARANTINED)))
    return checked.withColumn("outcome", outcome).drop("_skip")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no).

    Rows equal in (file_name, line_no) are whole copies of one line, so removing
    repeated rows is the same as keeping one row per key; grouping on every column
    keeps the aggregate a plain hash aggregate with map-side combining.
    """
    return lines.select("file_name", "line_no", "line").dropDuplicates()


def parse_upload_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(parsed, quarantine)`` DataFrames for a batch of upload lines."""
    checked = classify_lines(distinct_lines(lines))
    parsed = checked.filter(F.col("outcome") == PARSED).select(*PARSED_COLUMNS)
    quarantine = checked.filter(F.col("outcome") == QUARANTINED).select(*QUARANTINE_COLUMNS)
    return parsed, quarantine


def write_parsed_uploads(lines: DataFrame, path: str) -> tuple[str, str]:
    """Parse ``lines`` and write parsed and quarantined rows in a single pass.

    One job writes both outputs as partitions ``outcome=parsed`` and
    ``outcome=quarantined`` of ``path`` (replacing earlier output); skipped lines
    are not written.  Returns the two folder paths.
    """
    checked = classify_lines(distinct_lines(lines), keep_skipped=False)
    (checked.select(*PARSED_COLUMNS, "line", "reason", "outcome")
     .write.mode("overwrite").partitionBy("outcome").parquet(path))
    return f"{path}/outcome={PARSED}", f"{path}/outcome={QUARANTINED}"


def read_parsed_uploads(spark: SparkSession, path: str) -> DataFrame:
    """The typed rows written under ``path``; an empty table where no line was good."""
    schema = T.StructType([*PARSED_SCHEMA.fields, T.StructField("outcome", T.StringType())])
    return spark.read.schema(schema).parquet(path).filter(F.col("outcome") == PARSED).select(*PARSED_COLUMNS)
