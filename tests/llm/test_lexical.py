import os

import duckdb
import pyarrow.parquet as pq
import pytest

from sphygmo.llm import lexical, reference_sql
from sphygmo.llm.queries import ranked_documents


def expected(documents, benchmark):
    con = duckdb.connect()
    con.register("documents", documents)
    con.register("benchmark", benchmark)
    return con.execute(reference_sql.RANKED_DOCUMENTS).fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_tables(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    documents, benchmark = (pq.read_table(os.path.join(base, f"{t}.parquet")) for t in ("documents", "benchmark"))
    found = ranked_documents(spark, base)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(expected(documents, benchmark))


def test_copies_share_a_class(spark):
    # Eight copies, two of which differ only in words that no item asks for.
    texts = ["Red fox, red hen"] * 6 + ["red fox RED owl", "red fox red cow", "hen", "", None, "Éclair 7", "éclair 7", "fox " * 3000]
    documents = spark.createDataFrame([(10 - i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, rank string")
    items = spark.createDataFrame([(1, "a red fox"), (2, "7 Éclairs"), (3, None), (4, "")], "item_id long, text string")
    want = expected(documents.toArrow(), items.toArrow())
    assert len(want) > 10
    assert sorted(map(tuple, lexical.rank_documents(documents, items).collect())) == sorted(want)
    first = lexical.rank_documents(documents, items, k=3).where("item_id = 1")
    assert [r.doc_id for r in first.orderBy("rank").collect()] == [r[2] for r in sorted(want) if r[0] == 1][:3]


def test_shared_and_missing_ids(spark):
    big = 2**53 + 1
    documents = spark.createDataFrame([(None, "fox"), (big, "fox"), (big, "fox"), (big - 1, "fox")] + [(i, "hen") for i in range(9)], "doc_id long, text string")
    found = lexical.rank_documents(documents, spark.createDataFrame([(None, "fox")], "item_id long, text string"))
    assert [r.doc_id for r in found.orderBy("rank").collect()] == [big - 1, big, big, None]


def test_no_rows(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "fox")], "item_id long, text string")
    assert lexical.rank_documents(documents, items).count() == 0
    assert lexical.rank_documents(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0
