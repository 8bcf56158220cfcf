"""Multinomial naive Bayes in closed form, fitted from one grouped aggregate.

With smoothing s, K classes, D features, n_k rows of class k among N fitting rows
and S_kj the sum of (non-negative) feature j over class k:

    log prior    pi_k  = ln((n_k + s) / (N + K s))
    log weight   th_kj = ln((S_kj + s) / (sum_j S_kj + D s))
    score        sc_k  = pi_k + sum_j x_j th_kj
    prediction   the top score, lowest index on ties; probability = softmax(score)

The sufficient statistics (n_k, S_kj) are additive, so one aggregate grouped by
(fold, class) serves every cross-validation fold and every smoothing candidate:
the fitting statistics of fold f are the totals minus fold f.  Models are tiny
(K x D numbers) and become literal column expressions, so scoring is a narrow,
code-generated projection with no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from florum.functions.arrays import argmax_index, softmax
from florum.operators.metrics import class_counts, confusion_counts, weighted_metrics


@dataclass(frozen=True)
class ClassStats:
    """Sufficient statistics of one class: row count and per-feature sums."""
    count: float
    sums: tuple[float, ...]


@dataclass(frozen=True)
class MultinomialNB:
    """A fitted model: log priors and log weights indexed by class position."""
    log_prior: tuple[float, ...]
    log_weights: tuple[tuple[float, ...], ...]

    def scores(self, features: list[Column]) -> Column:
        """array<double> of class scores for the given feature columns, as plain sums of products."""
        return F.array(*[F.lit(float(prior)) + sum((x * F.lit(float(w)) for x, w in zip(features, weights)), F.lit(0.0))
                         for prior, weights in zip(self.log_prior, self.log_weights)])


def _literal_matrix(rows: list[tuple[float, ...]]) -> Column:
    return F.array(*[F.array(*[F.lit(float(v)) for v in row]) for row in rows])


def _literal_cube(blocks: list[tuple[tuple[float, ...], ...]]) -> Column:
    return F.array(*[_literal_matrix(list(block)) for block in blocks])


def linear_scores(x: Column, priors: Column, weights: Column, model_index: Column) -> Column:
    """Scores ``prior[m][k] + sum_j x_j weight[m][k][j]`` of model ``m = model_index``.

    ``priors`` (models x K) and ``weights`` (models x K x D) are literal arrays, so
    any number of models is scored by one small piece of generated code.
    """
    prior = F.element_at(priors, model_index + 1)
    weight = F.element_at(weights, model_index + 1)
    return F.zip_with(prior, weight, lambda p, w: p + F.aggregate(
        F.zip_with(x, w, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v))


def fit_from_stats(stats: list[ClassStats], smoothing: float) -> MultinomialNB:
    """Closed-form fit from per-class statistics listed in class-index order."""
    k = len(stats)
    total = sum(s.count for s in stats)
    dims = len(stats[0].sums)
    priors, weights = [], []
    for s in stats:
        priors.append(math.log((s.count + smoothing) / (total + k * smoothing)))
        denom = sum(s.sums) + dims * smoothing
        weights.append(tuple(math.log((v + smoothing) / denom) for v in s.sums))
    return MultinomialNB(tuple(priors), tuple(weights))


def class_sums(rows: DataFrame, features: list[Column | str], label: str = "label",
               group_cols: list[str] | None = None) -> DataFrame:
    """``(*group_cols, label, n, s0, s1, ...)``: the sufficient statistics, one aggregate."""
    cols = [F.col(f) if isinstance(f, str) else f for f in features]
    return (rows.groupBy(*(group_cols or []), F.col(label).cast("int").alias("label"))
            .agg(F.count(F.lit(1)).alias("n"),
                 *[F.sum(c).alias(f"s{j}") for j, c in enumerate(cols)]))


def model_table(rows: DataFrame, features: list[Column | str], smoothing: float,
                label: str = "label") -> DataFrame:
    """The fitted model as a DataFrame: ``label, log_prior, w0..w{D-1}`` per class.

    Computed entirely by Spark: one aggregate, then a window over one row per class.
    """
    dims = len(features)
    stats = class_sums(rows, features, label)
    everything = Window.partitionBy()
    total_n = F.sum("n").over(everything)
    num_classes = F.count(F.lit(1)).over(everything)
    row_total = sum((F.col(f"s{j}") for j in range(dims)), F.lit(0.0))
    s = F.lit(float(smoothing))
    return stats.select(
        F.col("label").cast("double").alias("label"),
        F.log((F.col("n") + s) / (total_n + num_classes * s)).alias("log_prior"),
        *[F.log((F.col(f"s{j}") + s) / (row_total + dims * s)).alias(f"w{j}")
          for j in range(dims)])


def collect_fold_stats(rows: DataFrame, features: list[Column | str], num_classes: int,
                       fold_col: str = "fold", label: str = "label"
                       ) -> dict[int, list[ClassStats]]:
    """Per-fold statistics ``{fold: [ClassStats for class 0..K-1]}``, from one aggregate."""
    dims = len(features)
    out: dict[int, list[ClassStats]] = {}
    for r in class_sums(rows, features, label, [fold_col]).collect():
        fold_stats = out.setdefault(int(r[fold_col]),
                                    [ClassStats(0, (0.0,) * dims) for _ in range(num_classes)])
        fold_stats[int(r["label"])] = ClassStats(
            int(r["n"]), tuple(float(r[f"s{j}"]) for j in range(dims)))
    return out


def weighted(stats: list[ClassStats], weights: list[float]) -> list[ClassStats]:
    """Statistics as if each row of class k counted as ``weights[k]`` rows."""
    return [ClassStats(s.count * w, tuple(v * w for v in s.sums)) for s, w in zip(stats, weights)]


def combine(parts: list[list[ClassStats]]) -> list[ClassStats]:
    """Add per-class statistics of several row sets."""
    out = []
    for per_class in zip(*parts):
        out.append(ClassStats(sum(s.count for s in per_class),
                              tuple(map(sum, zip(*[s.sums for s in per_class])))))
    return out


def predict(df: DataFrame, model: MultinomialNB, features: list[Column]) -> DataFrame:
    """Add ``probability`` (softmax of scores) and ``prediction`` (top score, lowest index).

    The features get a column of their own, so that they are computed once a row and not once for each class.
    """
    x = [F.get("_nb_x", F.lit(j)) for j in range(len(features))]
    scored = df.withColumn("_nb_x", F.array(*features)).withColumn("_nb_scores", model.scores(x)).drop("_nb_x")
    return (scored.withColumn("probability", softmax("_nb_scores"))
            .withColumn("prediction", argmax_index("_nb_scores").cast("double"))
            .drop("_nb_scores"))


def cross_validated_scores(train: DataFrame, features: list[Column], num_classes: int,
                           smoothings: list[float], num_folds: int = 3,
                           fold_col: str = "fold", label: str = "label"
                           ) -> tuple[list[list[float]], dict[int, list[ClassStats]]]:
    """Weighted F1 of every smoothing candidate on every fold.

    Two passes over the training rows in total, whatever the number of candidates
    and folds: one aggregate for the statistics, one scoring pass where each row
    is predicted by every candidate's model for its fold, feeding one confusion
    aggregate keyed by (candidate, fold).
    """
    fold_stats = collect_fold_stats(train, features, num_classes, fold_col, label)
    empty = [ClassStats(0, (0.0,) * len(features)) for _ in range(num_classes)]
    priors, weights = [], []
    for s in smoothings:
        for f in range(num_folds):
            fitting = combine([fold_stats.get(g, empty) for g in range(num_folds) if g != f])
            model = fit_from_stats(fitting, s)
            priors.append(model.log_prior)
            weights.append(model.log_weights)
    candidate = F.explode(F.sequence(F.lit(0), F.lit(len(smoothings) - 1))).alias("candidate")
    per_candidate = train.select(F.col(fold_col), F.col(label), F.array(*features).alias("_x"),
                                 candidate)
    model_index = F.col("candidate") * num_folds + F.col(fold_col)
    scores = linear_scores(F.col("_x"), _literal_matrix(priors), _literal_cube(weights),
                           model_index)
    flat = per_candidate.select(fold_col, label, "candidate",
                                argmax_index(scores).alias("prediction"))
    groups = ["candidate", fold_col]
    metrics = weighted_metrics(class_counts(confusion_counts(flat, groups, label, "prediction"),
                                            groups), groups).collect()
    scores = [[0.0] * num_folds for _ in smoothings]
    for r in metrics:
        scores[int(r["candidate"])][int(r[fold_col])] = float(r["weighted_f1"])
    return scores, fold_stats
