from __future__ import annotations

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from kestrel.llm import decontaminate
from kestrel.sources.tables import read_table, save_table


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_stages_keep_columns_and_most_documents(spark, request, which):
    tables = request.getfixturevalue(which)
    docs = read_table(spark, tables, "documents").withColumn("node", F.lit("x"))
    kept, n = {}, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        after = save_table(stage(spark, docs, tables), "stage")
        if name != "packing":
            assert after.columns == docs.columns
            kept[name] = after.count()
            docs = after
    assert list(kept.values()) == sorted(kept.values(), reverse=True)
    assert kept["toxicity"] > 0.8 * n and kept["language"] > 0.9 * kept["toxicity"]
    packed = {r[0] for r in after.select("doc_id").distinct().collect()}
    assert packed == {r[0] for r in docs.select("doc_id").distinct().collect()}


def test_no_documents(spark, sf):
    docs = read_table(spark, sf, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = save_table(stage(spark, docs, sf), "stage")
        assert docs.count() == 0


def test_unlabelled_documents_stay(spark, sf):
    docs = read_table(spark, sf, "documents").withColumn("lang", F.lit(None).cast("string"))
    empty = docs.limit(2).withColumn("text", F.when(F.col("doc_id") % 2 == 0, "12 34 !"))
    kept = corpus_pipeline.keep_identified_languages(spark, docs.unionByName(empty), sf)
    assert kept.count() == docs.where(F.col("text").rlike(r"\p{L}")).count() > 0


def test_rows_that_share_an_id(spark, sf):
    # Made-up texts: id 2 has a copy of another text and one of its own, and one row is there twice.
    a, other, last = (" ".join(f"{w}{i}" for i in range(60)) for w in ("red", "blue", "green"))
    rows = [(1, a), (2, a), (2, other), (3, last), (3, last), (None, other), (None, "short")]
    kept = corpus_pipeline.keep_one_of_similar(spark, spark.createDataFrame(rows, "doc_id long, text string"), sf).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(1, a), (2, other), (3, last), (None, "short")]))


def test_leaked_texts_go_whatever_their_ids(spark, sf):
    leaked = read_table(spark, sf, "benchmark").where("size(split(text, ' ')) > 12").first()["text"]
    # Made-up rows: ids are missing or shared with a clean text.
    rows = [(1, "clean text"), (1, leaked), (None, f"before {leaked}"), (None, "clean as well"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_contaminated(spark, docs, sf).collect()
    assert sorted(str(r["text"]) for r in kept) == ["None", "clean as well", "clean text"]
    report = {(r["doc_id"], r["n_words"]): r["contaminated"]
              for r in decontaminate.contamination_report(docs, read_table(spark, sf, "benchmark")).collect()}
    assert len(report) == 5 and sum(report.values()) == 2 and not report[1, 2] and not report[None, 0]
