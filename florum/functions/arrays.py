"""Array helpers for score and probability vectors stored as array<double>."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def argmax_index(scores: Column | str) -> Column:
    """0-based index of the largest entry; the lowest index wins ties."""
    scores = _col(scores)
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def softmax(scores: Column | str) -> Column:
    """exp(s_k - max) / sum exp(s_j - max): probabilities that sum to 1."""
    scores = _col(scores)
    top = F.array_max(scores)
    shifted = F.transform(scores, lambda s: F.exp(s - top))
    total = F.aggregate(shifted, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(shifted, lambda e: e / total)


def array_at(values: Column | str, index: Column | str) -> Column:
    """Entry at a 0-based index given as a double or int column (null when out of range)."""
    return F.try_element_at(_col(values), _col(index).cast("int") + 1)
