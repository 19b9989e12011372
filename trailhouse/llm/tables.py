"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trailhouse.sources.tables import new_run_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the session's shared checkpoint folder and read it back.

    Later steps then start from the written files, also after an executor is
    lost, and Spark knows the table's real size when it plans joins with it.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
