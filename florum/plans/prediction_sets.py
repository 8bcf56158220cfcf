"""Sets of possible classes that hold the true one with a stated probability."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from florum.functions.arrays import array_at
from florum.operators.scaling import STANDARD
from florum.operators.selection import kth_smallest
from florum.operators.split import TEST
from florum.plans import deploy, models
from florum.plans.prepare import LabelledData, featurize, train_rows


def prediction_sets(data: LabelledData, samples: DataFrame, miss_one_in: int = 20) -> DataFrame:
    """Per distinct sample every species that is likely enough, most probable first, and the ``threshold``.

    The threshold is a low quantile of the probability that the model gives to the true class of rows it
    hasn't learned from.  New samples of the same kind then miss their class once in ``miss_one_in``.
    """
    prepared, scaling = featurize(data, STANDARD)
    fitted = models.logistic(reg_param=0.001, elastic_net=0.0001, max_iter=20).fit(train_rows(prepared))
    held = fitted.transform(prepared.filter(F.col("dataset_type") == TEST)).select(
        array_at(vector_to_array(F.col("probability")), F.col("label")).alias("own"))
    k = (held.count() + 1) // miss_one_in
    threshold = float(kth_smallest(held, "own", k)) if k else 0.0
    decode = IndexToString(inputCol="prediction", outputCol="predicted_class", labels=list(data.classes))
    model = PipelineModel([*scaling.stages, fitted, decode])
    classified = deploy.classify(model, samples.dropDuplicates(["sample_id"]))
    # Ordered by falling probability; of equal ones the lower class index comes first, as in the prediction.
    ranked = F.array_sort(F.transform("probability", lambda p, i: F.struct((-p).alias("p"), i.alias("i"))))
    likely = F.filter(ranked, lambda c: (-c["p"] >= threshold) | (c["i"] == ranked[0]["i"]))
    names = F.array(*map(F.lit, data.classes))
    return classified.select("sample_id", "site_id", F.transform(likely, lambda c: F.get(names, c["i"])).alias("species"),
                             F.lit(threshold).alias("threshold"))
