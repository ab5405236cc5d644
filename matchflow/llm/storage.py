"""Intermediate results as tables in the folder that the driver and all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchflow.session import new_work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of df, written once and read back: later steps neither compute them again nor lose them."""
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
