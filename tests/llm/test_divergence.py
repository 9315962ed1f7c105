import os

import duckdb
import pyarrow.parquet as pq
import pytest

from sphygmo.llm import divergence, reference_sql
from sphygmo.llm.queries import source_divergence


def expected(documents):
    con = duckdb.connect()
    con.register("documents", documents)
    return con.execute(reference_sql.SOURCE_DIVERGENCE).fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_table(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    documents = pq.read_table(os.path.join(base, "documents.parquet"))
    found = source_divergence(spark, base)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == sorted(expected(documents))


def test_odd_rows(spark):
    rows = [("red hen red", "en", "a", 1), ("red hen", "en", "b", 1), ("RED fox É", "en", None, 1), ("é É É", "en", "b", 1)]
    rows += [("7 - !", "en", "silent", 1), (None, None, "a", 1), ("red", None, None, 1), ("red", "", "c", 1), ("red " * 5000, None, "d", 1), ("É", "en", "a", 1)]
    documents = spark.createDataFrame(rows, "text string, lang string, source string, value int")
    want = expected(documents.toArrow())
    assert {"pair", "term"} == {r[2] for r in want}
    assert sorted(map(tuple, divergence.audit_sources(documents).collect())) == sorted(want)


def test_nothing_kept(spark):
    documents = spark.createDataFrame([("red", "en", "a"), ("hen", "en", "b")], "text string, lang string, source string")
    found = divergence.audit_sources(documents).collect()
    assert sorted(map(tuple, found)) == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]
    assert divergence.audit_sources(documents.limit(0)).count() == 0
