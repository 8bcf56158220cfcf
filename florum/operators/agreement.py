"""How often saved runs classify the same specimens alike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from florum.operators.lookup import join_lookup
from florum.operators.predictions import run_label_names


def model_agreement(saved: DataFrame, dataset_type: str = "TEST") -> DataFrame:
    """One row per pair of runs with common specimens: agreement and who fails.

    A run's answer for a specimen is the set of species it predicts over the specimen's rows,
    so repeated rows change nothing; it fails if any of them is wrong.  Specimens with the same
    answers from the same runs are counted first, and only those counts are paired.
    """
    names = run_label_names(saved).withColumnsRenamed({"label": "prediction", "label_species": "named"})
    rows = saved.filter(F.col("dataset_type") == dataset_type).select("run_id", "specimen_id", "label", "prediction")
    answers = (join_lookup(rows, names, ["run_id", "prediction"])
               .groupBy("specimen_id", "run_id")
               .agg(F.sort_array(F.collect_set(F.coalesce(F.concat(F.lit("="), "named"), F.lit("none")))).alias("answer"),
                    F.max(F.col("prediction") != F.col("label")).alias("fails")))
    patterns = (answers.groupBy("specimen_id")
                .agg(F.sort_array(F.collect_list(F.struct("run_id", "answer", "fails"))).alias("runs"))
                .groupBy("runs").agg(F.count("*").alias("n")))
    pairs = (patterns.select("runs", "n", F.posexplode("runs").alias("at", "a"))
             .select("n", "a", F.explode(F.expr("slice(runs, at + 2, size(runs))")).alias("b")))
    fails_a, fails_b = F.col("a.fails"), F.col("b.fails")

    def counted(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    counts = (pairs.groupBy(F.col("a.run_id").alias("run_a"), F.col("b.run_id").alias("run_b"))
              .agg(F.sum("n").alias("common"), (counted(F.col("a.answer") == F.col("b.answer")) / F.sum("n")).alias("agreement"),
                   counted(fails_a & fails_b).alias("both_fail"), counted(fails_a & ~fails_b).alias("only_a_fails"),
                   counted(fails_b & ~fails_a).alias("only_b_fails")))
    models = saved.groupBy("run_id").agg(F.min("model").alias("model"))
    for side in "ab":
        counts = join_lookup(counts, models.withColumnsRenamed({"run_id": f"run_{side}", "model": f"model_{side}"}), f"run_{side}")
    return counts.select("run_a", "run_b", "model_a", "model_b", "common", "agreement", "both_fail", "only_a_fails", "only_b_fails")
