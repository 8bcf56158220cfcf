"""Class labels: numbering classes by falling frequency, encoding and decoding them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def label_index(rows: DataFrame, class_col: str = "class") -> DataFrame:
    """``(class, n, label)``: label 0 for the most frequent class, then 1, 2, ...;
    equal counts are ordered by class name.

    The aggregate has one partial (map-side) stage, so a hot class costs no skew;
    the numbering window then runs over one row per class.
    """
    counts = rows.groupBy(class_col).agg(F.count(F.lit(1)).alias("n"))
    order = Window.orderBy(F.desc("n"), F.asc(class_col))
    return counts.withColumn("label", (F.row_number().over(order) - 1).cast("double"))


def class_names(rows: DataFrame, class_col: str = "class") -> list[str]:
    """Class names in label order (index i names label i), collected to the driver."""
    ranked = label_index(rows, class_col).orderBy("label").collect()
    return [row[class_col] for row in ranked]


def label_metadata(classes: list[str], name: str = "label") -> dict:
    """MLlib nominal-attribute metadata, which fixes the number of classes for every learner."""
    return {"ml_attr": {"type": "nominal", "name": name, "vals": list(classes)}}


def with_label(rows: DataFrame, classes: list[str], class_col: str = "class",
               out: str = "label") -> DataFrame:
    """Add ``out`` = index of ``class_col`` in ``classes`` as a double (null when unknown).

    The mapping is a literal map expression, so no join or shuffle is needed.
    """
    pairs = []
    for index, name in enumerate(classes):
        pairs += [F.lit(name), F.lit(float(index))]
    mapping = F.create_map(*pairs)
    return (rows.withColumn(out, F.element_at(mapping, F.col(class_col)))
            .withMetadata(out, label_metadata(classes, out)))


def class_of(index_col: str, classes: list[str]) -> F.Column:
    """Class name for a label index column (null when out of range)."""
    names = F.array(*[F.lit(c) for c in classes])
    return F.try_element_at(names, F.col(index_col).cast("int") + 1)
