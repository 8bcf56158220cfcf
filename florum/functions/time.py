"""Time helpers: the tables store UTC wall-clock times without a zone (timestamp_ntz)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_instant(col: Column | str) -> Column:
    """The instant (``timestamp``) of a UTC wall-clock ``timestamp_ntz``, whatever the session zone."""
    col = F.col(col) if isinstance(col, str) else col
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), col).cast("timestamp")
