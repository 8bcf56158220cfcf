"""Feature assembly and scaling with MLlib transformers.

The scalers are fitted with one distributed summary pass (MLlib's Summarizer, a
tree aggregate); only per-feature statistics reach the driver.  Returned as
``PipelineModel`` objects so a fitted scaling can be saved with the model that
uses it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import MinMaxScaler, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from florum.operators.specimens import FEATURES

STANDARD, MINMAX, NONE = "standard", "minmax", "none"


def feature_stages(features: list[str] = FEATURES, scaling: str = STANDARD,
                   out: str = "features") -> list:
    """Assembler (and scaler) stages turning feature columns into the vector ``out``.

    standard: (x - mean) / sample standard deviation, 0 for a constant column.
    minmax:   (x - min) / (max - min), 0.5 for a constant column, no clipping.
    none:     the raw values.
    """
    if scaling == NONE:
        return [VectorAssembler(inputCols=list(features), outputCol=out)]
    assembler = VectorAssembler(inputCols=list(features), outputCol="raw_features")
    if scaling == STANDARD:
        scaler = StandardScaler(inputCol="raw_features", outputCol=out,
                                withMean=True, withStd=True)
    elif scaling == MINMAX:
        scaler = MinMaxScaler(inputCol="raw_features", outputCol=out)
    else:
        raise ValueError(f"unknown scaling {scaling!r}")
    return [assembler, scaler]


def fit_features(rows: DataFrame, features: list[str] = FEATURES, scaling: str = STANDARD,
                 out: str = "features") -> PipelineModel:
    """Fit the feature stages on ``rows`` (statistics over all of them)."""
    return Pipeline(stages=feature_stages(features, scaling, out)).fit(rows)


def scaled_columns(rows: DataFrame, features: list[str] = FEATURES, scaling: str = STANDARD,
                   prefix: str = "z_", keep: list[str] | None = None) -> DataFrame:
    """Scale ``features`` over all ``rows`` and return them as plain columns ``prefix + name``."""
    model = fit_features(rows, features, scaling, out="_scaled")
    keep = list(keep) if keep is not None else [c for c in rows.columns if c not in features]
    arr = vector_to_array(F.col("_scaled"))
    return model.transform(rows).select(
        *keep, *[arr[i].alias(prefix + name) for i, name in enumerate(features)])


def clipped_features(features: list[str]) -> list[F.Column]:
    """The entries of a min-max scaled ``features`` vector, held within 0 and 1.

    Rows that the scaling was not fitted on can lie outside its range.
    """
    x = vector_to_array(F.col("features"))
    return [F.greatest(F.lit(0.0), F.least(F.lit(1.0), x[j])) for j in range(len(features))]
