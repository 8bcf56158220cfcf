"""One function per report, each taking ``(spark, data_dir)`` and returning a DataFrame.

``data_dir`` holds the tables as ``<name>.parquet``.  Jobs that write output (scored
rows, models, quarantine tables, stream sinks) write under the session's shared
checkpoint folder (``spark.checkpoint.dir``) and return what they wrote, read back.  The output
of a tuned job has one place per data folder, where each complete run replaces the one before
(see ``florum.session.latest_version``).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from florum.operators import agreement, calibrate, drift, intervals, metrics, neighbours, predictions, profile, quality, roc, split
from florum.operators.labels import label_index as label_index_table
from florum.operators.scaling import MINMAX, STANDARD, scaled_columns
from florum.operators.specimens import FEATURES, labelled_rows, validate_specimens
from florum.plans import deploy, experiments, halving, importance, rules, single, sweeps, tuned
from florum.plans import prediction_sets as sets
from florum.plans.grids import MODELS, REPORTED, candidates
from florum.plans.prepare import LabelledData, featurize, prepare_labelled, prepare_rows
from florum.session import mark_complete, next_version, work_path
from florum.sources.tables import has_line_breaks, read_csv, read_results, read_table, write_csv, write_parquet
from florum.sources.uploads import classify_lines, distinct_lines, read_parsed_uploads, write_parsed_uploads


def _saved(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_predictions")


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_rows(read_table(spark, data_dir, "specimens"), read_table(spark, data_dir, "taxa"))


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.assign_split(_labelled(spark, data_dir))


def _prepared(spark: SparkSession, data_dir: str) -> LabelledData:
    return prepare_labelled(read_table(spark, data_dir, "specimens"),
                            read_table(spark, data_dir, "taxa"))


# --- reports over saved predictions -------------------------------------------

def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted precision, recall and F1 of every saved run and split."""
    return metrics.run_metrics(_saved(spark, data_dir))


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of every saved run on TEST rows."""
    return metrics.per_class_metrics(_saved(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """TEST rows per run, true and predicted class, zero cells included."""
    return metrics.confusion_matrix(_saved(spark, data_dir))


def misclassified_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """TEST rows each run got wrong, with the probability it gave its wrong answer."""
    return metrics.misclassified_rows(_saved(spark, data_dir))


def decode_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted species names, decoded with each run's own label mapping."""
    return predictions.decode_predictions(_saved(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved runs ranked by TEST accuracy, then weighted F1."""
    return metrics.compare_runs(_saved(spark, data_dir))


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair of saved runs, how many common TEST specimens both classify alike."""
    return agreement.model_agreement(_saved(spark, data_dir))


def metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """TEST accuracy and weighted F1 of every saved run with 95 % confidence intervals."""
    return intervals.metric_intervals(_saved(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest ROC points per run and class on TEST rows."""
    return roc.roc_curve(_saved(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact one-vs-rest ROC area per run and class on TEST rows."""
    return roc.roc_auc(_saved(spark, data_dir))


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binned one-vs-rest ROC area per run and class: one bounded aggregate."""
    return roc.roc_auc_binned(_saved(spark, data_dir))


def calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, TEST rows binned by the predicted class's probability, with accuracy per bin."""
    return metrics.calibration(_saved(spark, data_dir))


def calibrated_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved TEST rows with class probabilities corrected by how often they were right."""
    return calibrate.calibrated_probabilities(_saved(spark, data_dir))


def train_test_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """TRAIN accuracy minus TEST accuracy per run."""
    return metrics.train_test_gap(_saved(spark, data_dir))


def read_results_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved scored rows of the TEST split, with the saved schema."""
    return read_results(spark, f"{data_dir.rstrip('/')}/saved_predictions.parquet", "TEST")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specimens written as a headed CSV folder and read back with their fixed schema."""
    specimens = read_table(spark, data_dir, "specimens")
    path = write_csv(specimens, work_path(spark, "specimens_csv"))
    return read_csv(spark, path, schema=specimens.schema, line_breaks=has_line_breaks(specimens))


def preview_scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 saved scored rows in a repeatable order."""
    return predictions.preview_scored_rows(_saved(spark, data_dir))


# --- specimens: validation, labels, split, profiles ----------------------------

def validate_specimen_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every specimen row with its resolved class and rejection reason.

    The rejected rows are written whole, with their reason, to a quarantine table.
    """
    checked = validate_specimens(read_table(spark, data_dir, "specimens"),
                                 read_table(spark, data_dir, "taxa"))
    write_parquet(checked.filter("reason is not null"), next_version(spark, "rejected_specimens", data_dir))
    return checked.select("specimen_id", "species", "class", "reason")


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class to numeric label by falling frequency, with row counts."""
    return label_index_table(_labelled(spark, data_dir)).select("class", "n", "label")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """TRAIN/TEST side and fold of every usable labelled row."""
    return _split(spark, data_dir).select("specimen_id", "class", "dataset_type", "fold")


def fold_class_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each class in each fold's fitting rows and in TRAIN."""
    return split.fold_class_coverage(_split(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per class and split with their share of the split."""
    return split.class_balance(_split(spark, data_dir))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements standardised over all usable labelled rows."""
    return scaled_columns(_labelled(spark, data_dir), scaling=STANDARD, prefix="z_",
                          keep=["specimen_id", "class"])


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements min-max scaled over all usable labelled rows."""
    return scaled_columns(_labelled(spark, data_dir), scaling=MINMAX, prefix="m_",
                          keep=["specimen_id", "class"])


def measurement_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload batch: usable rows, rows with a value likely typed in mm, rows with a zero."""
    specimens = read_table(spark, data_dir, "specimens")
    rows = labelled_rows(specimens.select("specimen_id", "species", "source_file",
                                          "sepal_length", "sepal_width", "petal_length",
                                          "petal_width"),
                         read_table(spark, data_dir, "taxa"), keep=["source_file"])
    return quality.measurement_anomalies(rows, "source_file")


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class count, mean, sample deviation, minimum and maximum of each measurement."""
    return profile.feature_profile(_labelled(spark, data_dir))


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every measurement pair, overall and per class."""
    return profile.feature_correlation(_labelled(spark, data_dir))


# --- fits and tuned jobs -------------------------------------------------------

def _fit(model: str, spark: SparkSession, data_dir: str) -> DataFrame:
    with _prepared(spark, data_dir) as data:
        path = write_parquet(single.fit_and_score(model, data), work_path(spark, f"fit_{model}"))
    return spark.read.parquet(path)


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Softmax logistic regression with fixed parameters; TEST rows scored."""
    return _fit("logistic_regression", spark, data_dir)


def fit_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision tree with fixed parameters; TEST rows scored."""
    return _fit("decision_tree", spark, data_dir)


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest with fixed parameters; TEST rows scored."""
    return _fit("random_forest", spark, data_dir)


def fit_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed-forward network with fixed parameters; TEST rows scored."""
    return _fit("mlp", spark, data_dir)


def fit_gaussian_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes on standardised measurements; TEST rows scored."""
    return _fit("gaussian_naive_bayes", spark, data_dir)


def fit_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes on min-max TRAIN rows: log prior and log weights per class."""
    with _prepared(spark, data_dir) as data:
        table = single.naive_bayes_weights(data)
        rows = table.collect()
    return spark.createDataFrame(rows, table.schema)


def compare_naive_bayes_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial and Gaussian naive Bayes on the same split by TEST accuracy and F1."""
    with _prepared(spark, data_dir) as data:
        rows = single.compare_naive_bayes_variants(data).collect()
    return spark.createDataFrame(rows, "variant string, accuracy double, weighted_f1 double")


def _tuned(model: str, spark: SparkSession, data_dir: str) -> tuned.TunedJob:
    """Run one tuned job; its scored rows and its reports (winning parameters, TEST
    metrics, candidate scores, importances) are written to their own folders."""
    job = tuned.run_tuned(model, read_table(spark, data_dir, "specimens"),
                          read_table(spark, data_dir, "taxa"),
                          next_version(spark, f"tuned_{model}", data_dir))
    job.write_reports(f"{job.output_path}_reports", FEATURES)
    return job


def tuned_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated logistic regression; every labelled row scored and saved."""
    return _tuned("logistic_regression", spark, data_dir).scored


def tuned_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated decision tree; every labelled row scored and saved."""
    return _tuned("decision_tree", spark, data_dir).scored


def tuned_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated random forest; every labelled row scored and saved."""
    return _tuned("random_forest", spark, data_dir).scored


def tuned_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated multinomial naive Bayes; every labelled row scored and saved."""
    return _tuned("naive_bayes", spark, data_dir).scored


def tuned_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated feed-forward network; every labelled row scored and saved."""
    return _tuned("mlp", spark, data_dir).scored


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance and rank of each measurement in the tuned random forest."""
    job = _tuned("random_forest", spark, data_dir)
    return spark.read.parquet(f"{job.output_path}_reports/importances")


def grid_search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated F1 of every naive Bayes smoothing candidate, winner marked."""
    with _prepared(spark, data_dir) as data:
        t = tuned.naive_bayes_grid(data)
    rows = [(i, float(c["smoothing"]), *[float(v) for v in folds], float(mean),
             i == t.best_index)
            for i, (c, folds, mean) in enumerate(zip(t.candidates, t.fold_scores, t.mean_scores))]
    return spark.createDataFrame(
        rows, "position int, smoothing double, f1_fold0 double, f1_fold1 double, "
              "f1_fold2 double, mean_f1 double, best boolean")


def grid_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuning candidates of the five tuned jobs, in evaluation order."""
    num_classes = label_index_table(_labelled(spark, data_dir)).count()
    rows = [(model, i, params) for model in MODELS
            for i, params in enumerate(candidates(model, int(num_classes)))]
    return spark.createDataFrame(rows, "model string, position int, params map<string,string>")


def run_all_tuned(spark: SparkSession, data_dir: str, out_root: str | None = None
                  ) -> list[tuned.TunedJob]:
    """The five tuned jobs on one prepared, cached set of labelled rows.

    Each model's scored rows go to their own folder (``<out_root>/<model>``) and are
    replaced on every run, so a rerun after a stop completes every output.
    """
    out_root = out_root or next_version(spark, "tuned_models", data_dir)
    specimens = read_table(spark, data_dir, "specimens")
    taxa = read_table(spark, data_dir, "taxa")
    with prepare_labelled(specimens, taxa) as data:
        jobs = tuned.run_many(MODELS, specimens, taxa, out_root, data)
    for job in jobs:
        job.write_reports(f"{out_root}/{job.model}_reports", FEATURES)
    mark_complete(spark, out_root)
    return jobs


def train_and_rank_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five tuned jobs on one split, ranked by TEST accuracy then weighted F1."""
    jobs = run_all_tuned(spark, data_dir)
    table = jobs[0].test_metrics()
    for job in jobs[1:]:
        table = table.unionByName(job.test_metrics())
    return metrics.rank_models(table, ["model"]).select("rank", "model", "accuracy",
                                                        "weighted_f1")


def best_params_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning parameter values of the five tuned jobs, as rows."""
    rows = [(job.model, name, job.tuning.best_params[name])
            for job in run_all_tuned(spark, data_dir) for name in REPORTED[job.model]]
    return spark.createDataFrame(rows, "model string, param string, value string")


def halving_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest candidates of each halving round with their scores; the winner is refitted and saved."""
    with _prepared(spark, data_dir) as data:
        return halving.halving_search(data, next_version(spark, "halving_search", data_dir)).rounds


# --- sweeps ---------------------------------------------------------------------

def _sweeper(spark: SparkSession, data_dir: str) -> sweeps.LogisticSweeper:
    """Standardised TRAIN and TEST rows cached for the sweep's many fits.

    The sweeper keeps its own cached copies, so the prepared rows are released.
    """
    with _prepared(spark, data_dir) as data:
        prepared, _ = featurize(data, STANDARD)
        sweeper = sweeps.LogisticSweeper(prepared)
        sweeper.train.count()
        sweeper.test.count()
    return sweeper


def sweep_reg_param(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy downward regParam sweep with the full trace."""
    sweeper = _sweeper(spark, data_dir)
    result = sweeps.sweep_reg_param(sweeper)
    sweeper.release()
    return sweeps.trace_frame(spark, result, "reg_param")


def sweep_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy upward elasticNetParam sweep at regParam 0.001 with the full trace."""
    sweeper = _sweeper(spark, data_dir)
    result = sweeps.sweep_elastic_net(sweeper, reg_param=0.001, start_accuracy=0.0)
    sweeper.release()
    return sweeps.trace_frame(spark, result, "elastic_net")


def greedy_logistic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """regParam sweep, then elasticNetParam sweep from its winner; the chosen pair."""
    sweeper = _sweeper(spark, data_dir)
    phase1 = sweeps.sweep_reg_param(sweeper)
    phase2 = sweeps.sweep_elastic_net(sweeper, reg_param=phase1.best_value,
                                      start_accuracy=phase1.best_accuracy)
    sweeper.release()
    best_acc = max([s.accuracy for s in phase1.steps + phase2.steps])
    row = (float(phase1.best_value), float(phase2.best_value if phase2.best_value is not None
                                           else 0.0),
           float(best_acc), len(phase1.steps) + len(phase2.steps), phase2.stop_reason)
    return spark.createDataFrame(
        [row], "best_reg_param double, best_elastic_net double, best_accuracy double, "
               "fits int, stop_reason string")


# --- deployment ---------------------------------------------------------------

def refit_and_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit tuned logistic regression on all labelled rows, save, reload, classify samples."""
    with _prepared(spark, data_dir) as data:
        model_path = deploy.save_model(deploy.fit_species_model(data), work_path(spark, "species_model"))
    model = PipelineModel.load(model_path)
    classified = deploy.classify(model, read_table(spark, data_dir, "field_samples"))
    return spark.read.parquet(write_parquet(classified, next_version(spark, "classified_samples", data_dir)))


def export_model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The species classifier as a table of weights per centimetre, written as one headed CSV file.

    Each complete run replaces the file of the one before (see ``florum.session.latest_version``).
    """
    with _prepared(spark, data_dir) as data:
        table = deploy.weight_table(deploy.fit_species_model(data))
    path = write_csv(table.coalesce(1), next_version(spark, "model_weights", data_dir))
    return read_csv(spark, path, schema=table.schema)


def identification_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tuned decision tree as measurement rules that lead to a species, each with its reliability."""
    with _prepared(spark, data_dir) as data:
        job = tuned.tune("decision_tree", data, next_version(spark, "identification_key", data_dir))
        return rules.identification_key(job.tuning.best_model, data, job.feature_model.transform(data.rows))


def decision_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted species over meshes of the sepal pair and the petal pair."""
    with _prepared(spark, data_dir) as data:
        path = write_parquet(deploy.decision_grid(data), work_path(spark, "decision_grid"))
    return spark.read.parquet(path)


def prediction_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per field sample the species it may be, holding the true one in 95 % of cases."""
    with _prepared(spark, data_dir) as data:
        found = sets.prediction_sets(data, read_table(spark, data_dir, "field_samples"))
        path = write_parquet(found, next_version(spark, "prediction_sets", data_dir))
    return spark.read.parquet(path)


# --- experiments on the training data ---------------------------------------------

def clean_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """TEST figures per classifier, trained with and without rows typed in mm or left at zero."""
    with _prepared(spark, data_dir) as data:
        return experiments.clean_training(data, next_version(spark, "faulty_training_rows", data_dir))


def balanced_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """TEST precision and recall per classifier and species, trained with and without rare species weighted up."""
    with _prepared(spark, data_dir) as data:
        return experiments.balanced_training(data)


def unseen_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per collection site, judged by models that know the site and by models that don't."""
    rows = labelled_rows(read_table(spark, data_dir, "specimens"), read_table(spark, data_dir, "taxa"), keep=["site_id"])
    with prepare_rows(rows, FEATURES, "specimen_id") as data:
        path = write_parquet(experiments.unseen_sites(data), next_version(spark, "unseen_sites", data_dir))
    return spark.read.parquet(path)


def scaling_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the TEST figures owe to scaling that has seen the TEST rows."""
    with _prepared(spark, data_dir) as data:
        return experiments.scaling_leak(data, work_path(spark, "scaling_leak"))


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much TEST accuracy each of the five classifiers loses when one measurement is shuffled."""
    with _prepared(spark, data_dir) as data:
        return importance.permutation_importance(data)


def doubtful_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled row with the probability that a model not fitted on it gives its own class."""
    with _prepared(spark, data_dir) as data:
        path = write_parquet(experiments.doubtful_labels(data), next_version(spark, "doubtful_labels", data_dir))
    return spark.read.parquet(path)


def retrain_with_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current classifier against one that also learns from uploads; the better one is saved.

    Upload lines that can't be used are written to a quarantine table with the reason.
    """
    taxa = read_table(spark, data_dir, "taxa")
    lines = classify_lines(distinct_lines(read_table(spark, data_dir, "upload_lines")), keep_skipped=False)
    checked = validate_specimens(lines.withColumnRenamed("reason", "line_reason"), taxa).withColumn(
        "reason", F.coalesce("line_reason", "reason"))
    path = write_parquet(checked.select("file_name", "line_no", "line", "specimen_id", "species", "class", *FEATURES, "reason"),
                         work_path(spark, "checked_uploads"))
    uploads = spark.read.parquet(path)
    write_parquet(uploads.filter("reason is not null").select("file_name", "line_no", "line", "reason"),
                  next_version(spark, "rejected_uploads", data_dir))
    columns = ["specimen_id", "species", "class", *FEATURES]
    new = uploads.filter("reason is null").select(*columns, F.lit(True).alias("is_new"))
    rows = _labelled(spark, data_dir).select(*columns, F.lit(False).alias("is_new")).unionByName(new)
    with prepare_rows(rows, FEATURES, "specimen_id") as data:
        model_path = next_version(spark, "retrained_model", data_dir)
        report = experiments.retrain(data, "is_new", model_path)
    mark_complete(spark, model_path)
    return report


def sample_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each device's field samples are from the labelled specimens, per measurement."""
    return drift.sample_drift(read_table(spark, data_dir, "field_samples"), _labelled(spark, data_dir))


def similar_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most similar labelled specimens of each field sample."""
    return neighbours.similar_specimens(read_table(spark, data_dir, "field_samples"), _labelled(spark, data_dir))


# --- uploads ---------------------------------------------------------------------

def parse_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the raw upload lines; bad lines written to quarantine with a reason."""
    path = work_path(spark, "upload_lines")
    write_parsed_uploads(read_table(spark, data_dir, "upload_lines"), path)
    return read_parsed_uploads(spark, path)
