"""Tables written once to the cluster's shared folder and read back.

A written table is computed once, cuts the lineage and survives the loss of executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from florum.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the shared working folder, and reread."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
