"""Successive halving: all candidates on few rows, then ever fewer candidates on more rows."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from florum.functions.hashing import key_hash
from florum.operators.metrics import classification_report
from florum.operators.split import TEST
from florum.plans.grids import Grid, candidates, typed
from florum.plans.models import effective_params, estimator_for, scored_columns
from florum.plans.prepare import SCALING, LabelledData, featurize, train_rows
from florum.sources.tables import write_parquet

KEEP_ONE_IN = 3
FITS_AT_ONCE = 8


@dataclass
class HalvingResult:
    rounds: DataFrame        # (round, position, params, fitting_rows, weighted_f1, kept)
    best_params: dict[str, str]
    test_metrics: DataFrame  # of the winner, refitted on all TRAIN rows
    scored: DataFrame        # all rows scored by it, read back


def halving_search(data: LabelledData, output_path: str, model: str = "random_forest", key: str = "specimen_id",
                   grid: Grid | None = None, seed: int = 42) -> HalvingResult:
    """Find a classifier's best parameters at a fraction of the cost of trying all of them on all rows.

    One fold of the TRAIN rows scores every candidate.  The last round fits on all other TRAIN rows, the
    one before on a third of them, and so on; the best third of the candidates enters the next round, the
    earlier one on ties.  A part's rows are chosen by hashing ``key`` and are also in all larger parts.
    The winner's scored rows replace those in ``output_path``, its TEST metrics those in
    ``<output_path>_metrics``.
    """
    spark = data.rows.sparkSession
    grid = candidates(model, data.num_classes, grid)
    rounds = 1
    while KEEP_ONE_IN ** rounds < len(grid):
        rounds += 1
    parts = KEEP_ONE_IN ** (rounds - 1)
    prepared, _ = featurize(data, SCALING[model])
    train = train_rows(prepared)
    estimator = estimator_for(model, len(data.features), data.num_classes)
    settings = [{estimator.getParam(name): value for name, value in effective_params(model, typed(params)).items()} for params in grid]
    evaluator = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName="f1")
    rows = train.select("features", "label", "fold", (key_hash("halving", key, seed) % parts).alias("part")).persist(StorageLevel.MEMORY_AND_DISK)
    held, fitting = rows.filter("fold = 0"), rows.filter("fold <> 0")
    racing, report = list(range(len(grid))), []
    try:
        with ThreadPoolExecutor(max_workers=FITS_AT_ONCE) as pool:
            for number in range(1, rounds + 1):
                chosen = fitting.filter(F.col("part") < KEEP_ONE_IN ** (number - 1))
                size = chosen.count()

                def score(position: int) -> float:
                    return float(evaluator.evaluate(estimator.fit(chosen, settings[position]).transform(held)))

                scores = dict(zip(racing, pool.map(inheritable_thread_target(spark)(score), racing)))
                kept = sorted(racing, key=lambda p: (-scores[p], p))[:max(1, len(racing) // KEEP_ONE_IN)]
                report += [(number, p, grid[p], size, scores[p], p in kept) for p in racing]
                racing = sorted(kept)
    finally:
        rows.unpersist()
    best = min(racing, key=lambda p: (-scores[p], p))
    scored = scored_columns(estimator.fit(train, settings[best]).transform(prepared), [*data.columns, "dataset_type"])
    scored = spark.read.parquet(write_parquet(scored, output_path))
    metrics = classification_report(scored.filter(F.col("dataset_type") == TEST))
    return HalvingResult(
        spark.createDataFrame(report, "round int, position int, params map<string,string>, fitting_rows bigint, weighted_f1 double, kept boolean"),
        grid[best], spark.read.parquet(write_parquet(metrics, f"{output_path}_metrics")), scored)
