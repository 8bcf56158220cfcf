"""Resolving raw species labels and selecting the usable labelled rows.

A specimen row is usable for training when its raw ``species`` label, stripped of
surrounding blanks and lower-cased, equals the accepted name or an alias of one
taxon (treated the same way), and all four measurements are present.  Values
typed in millimetres or zero placeholders are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from florum.functions.text import label_key, strip_blanks
from florum.operators.lookup import join_lookup

# The four measurements, in the order every model sees them.
FEATURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]

# Rejection reasons, in the order they are tested.
NO_SPECIES = "no_species"
UNKNOWN_SPECIES = "unknown_species"
MISSING_MEASUREMENT = "missing_measurement"


def taxon_names(taxa: DataFrame) -> DataFrame:
    """One row per matching key: ``(name_key, class)`` from accepted names and aliases.

    Should two taxa share a spelling, the alphabetically first accepted name wins,
    so a specimen never matches twice.
    """
    names = taxa.select(
        F.col("accepted_name").alias("class"),
        F.explode(F.array_union(F.array(F.col("accepted_name")),
                                F.coalesce(F.col("aliases"), F.array().cast("array<string>"))))
        .alias("name"))
    return (names.select(label_key("name").alias("name_key"), "class")
            .filter(F.col("name_key") != "")
            .groupBy("name_key").agg(F.min("class").alias("class")))


def validate_specimens(specimens: DataFrame, taxa: DataFrame,
                       features: list[str] = FEATURES) -> DataFrame:
    """Every specimen row with its resolved ``class`` and a rejection ``reason``.

    ``reason`` is the first that applies of 'no_species', 'unknown_species',
    'missing_measurement'; null marks a usable training row.  Repeated rows stay.
    The taxon lookup is tiny and is broadcast after a size check.
    """
    keyed = specimens.withColumn("_name_key", label_key("species"))
    matched = join_lookup(keyed, taxon_names(taxa).withColumnRenamed("name_key", "_name_key"),
                          on="_name_key", how="left")
    stripped = strip_blanks("species")
    any_missing = F.lit(False)
    for name in features:
        any_missing = any_missing | F.col(name).isNull()
    reason = (F.when(F.col("species").isNull() | (stripped == ""), F.lit(NO_SPECIES))
              .when(F.col("class").isNull(), F.lit(UNKNOWN_SPECIES))
              .when(any_missing, F.lit(MISSING_MEASUREMENT)))
    return matched.drop("_name_key").withColumn("reason", reason)


def labelled_rows(specimens: DataFrame, taxa: DataFrame,
                  features: list[str] = FEATURES, keep: list[str] | None = None) -> DataFrame:
    """Usable training rows: ``specimen_id``, raw ``species``, resolved ``class``, features
    (and any ``keep`` columns).

    Written as plain predicates plus an inner join (rather than filtering on
    ``reason``) so the null checks reach the Parquet scan as pushed filters.
    """
    present = F.col("species").isNotNull()
    for name in features:
        present = present & F.col(name).isNotNull()
    extra = list(keep or [])
    keyed = (specimens.select("specimen_id", "species", *features, *extra).filter(present)
             .withColumn("_name_key", label_key("species")))
    names = taxon_names(taxa).withColumnRenamed("name_key", "_name_key")
    return join_lookup(keyed, names, on="_name_key", how="inner").select(
        "specimen_id", "species", "class", *features, *extra)
