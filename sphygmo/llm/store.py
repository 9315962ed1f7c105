"""Intermediate tables of the corpus operators."""

from pyspark.sql import DataFrame

from sphygmo.session import fresh_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet to the shared work folder and read back, so that later plans know its size."""
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
