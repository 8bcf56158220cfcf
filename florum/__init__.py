"""florum: species classification and model analysis on Spark.

The package turns labelled measurement tables into trained, tuned and
evaluated classifiers, and turns saved predictions into evaluation reports.
Every step is a Spark DataFrame or Spark MLlib job, so the same code runs on a
laptop and on a cluster; only small summaries (fitted models, per-class
statistics) ever reach the Spark driver.

Layout:

- ``sources``   reading tables, raw upload lines and saved results; writing outputs
- ``functions`` column expressions shared by the jobs (label cleaning, key hashing, arrays)
- ``operators`` DataFrame operators: label resolution, splits, scaling, profiles,
  metrics, ROC analysis, naive Bayes in closed form
- ``plans``     model plans: estimators, parameter grids, cross-validation, tuned jobs,
  greedy sweeps, refit-and-predict and decision grids
- ``streaming`` Structured Streaming versions of the upload parser and the field scorer
- ``jobs``      one function per report, taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
