"""Corpus jobs over empty tables, and over documents whose extra columns are named like results."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stockflow.llm import mixing, quality, urls
from stockflow.llm.common import table


def test_without_labels_nothing_is_rejected(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    rated = quality.grade_documents(docs, None).select("doc_id", "rating.*")
    assert sorted(map(tuple, rated.collect())) == [(1, None, None, True), (2, None, None, True)]
    pages = spark.createDataFrame([(1, "http://a.net/"), (2, "http://b.org/x"), (3, None)], "page_id long, url string")
    judged = urls.judge_urls(pages, {"net/": "block"}, None).select("page_id", "rule", "verdict", "block_probability")
    assert sorted(map(tuple, judged.collect())) == [(1, "net/", "block", None), (2, None, "allow", None), (3, None, "allow", None)]


@pytest.mark.parametrize("rows", [0, 150])
def test_all_stages_take_empty_tables_and_clashing_columns(spark, sf001, tmp_path, rows):
    docs = table(spark, sf001, "documents").where(F.col("doc_id") < rows)
    clashing = {c: F.lit(7) for c in ("rating", "file", "index", "position", "row", "doc", "masked", "place", "rows")}
    docs.withColumns(clashing).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, sf001, "labels").where(F.lit(rows > 0)).write.parquet(f"{tmp_path}/labels.parquet")
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens.columns == ["position", "doc_id", "lang", "source", "n_tokens", "ids"]
    found = [r["doc_id"] for r in tokens.select("doc_id").collect()]
    assert len(found) == len(set(found)) and (len(found) > 0) == (rows > 0)
    assert quality.document_quality(spark, str(tmp_path)).count() == docs.count()


def test_blocks_grow_with_the_table(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2]) for i in range(4000)], "doc_id long, source string")
    placed = mixing.mix_sources(docs, {"a": 1.0, "b": 1.0}, block_rows=10, most_blocks=40)
    order = [r["row"]["source"] for r in placed.orderBy("place").collect()]
    assert [len(set(order[i: i + 100])) for i in range(0, 4000, 100)] == [1] * 40
    assert sorted(order[:200]) == ["a"] * 100 + ["b"] * 100 and len(order) == 4000
