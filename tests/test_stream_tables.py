"""Streams and queries over tables that are stored as folders and grow."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from sphygmo.plans import messages
from sphygmo.sources.tables import read_table


@pytest.fixture(scope="module")
def folder_tables(spark, sf001, tmp_path_factory):
    """The message table as part files, cut so that one broker partition lags behind the others."""
    base = str(tmp_path_factory.mktemp("landed"))
    rows = read_table(spark, sf001, "bp_messages")
    path = os.path.join(base, "bp_messages.parquet")
    lagging = F.col("partition") == 0
    rows.where(~lagging).coalesce(1).write.parquet(path)
    rows.where(lagging).coalesce(1).write.mode("append").parquet(path)
    return base


def test_new_files_are_seen(spark, sf001, tmp_path):
    path = str(tmp_path / "bp_messages.parquet")
    rows = read_table(spark, sf001, "bp_messages").orderBy("partition", "offset").limit(100).cache()
    rows.where("offset % 2 = 0").write.parquet(path)
    before = messages.outcomes(spark, str(tmp_path)).count()
    rows.where("offset % 2 = 1").write.mode("append").parquet(path)
    assert messages.outcomes(spark, str(tmp_path)).count() == rows.select("topic", "partition", "offset").distinct().count() > before
