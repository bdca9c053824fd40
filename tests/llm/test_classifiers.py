from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import language, quality, toxicity
from tests.llm.tables import ODD_TEXTS, documents


def _auc(score: np.ndarray, label: np.ndarray) -> float:
    rank = np.searchsorted(np.sort(score), score, side="left") + np.searchsorted(np.sort(score), score, side="right")
    good = label == 1
    n = good.sum() * (~good).sum()
    return float((rank[good].sum() / 2 - good.sum() ** 2 / 2) / n)


@pytest.fixture(scope="module")
def large(data_root) -> str:
    return f"{data_root}/sf0.1"


def test_languages_of_held_out_documents(spark, large):
    truth = spark.read.parquet(f"{large}/documents.parquet").select("doc_id", "lang").where("lang is not null")
    rows = language.document_languages(spark, large).where("held_out and lang_pred != 'und'").join(truth, "doc_id").toPandas()
    assert len(rows) > 1000
    assert (rows["lang"] == rows["lang_pred"]).mean() > 0.97
    assert rows["score"].between(0, 1).all()


@pytest.mark.parametrize("scores, label, least", [
    (quality.document_quality, "quality", 0.9), (toxicity.document_toxicity, "toxic", 0.95)])
def test_scores_of_held_out_labels(spark, large, scores, label, least):
    truth = spark.read.parquet(f"{large}/labels.parquet").select("doc_id", F.col(label).alias("truth")).where("truth is not null")
    rows = scores(spark, large).where("held_out").join(truth, "doc_id").toPandas()
    assert len(rows) > 100
    assert _auc(rows["score"].to_numpy(), rows["truth"].to_numpy()) > least


def test_odd_texts_and_nothing_to_learn_from(spark):
    docs = documents(spark, ODD_TEXTS * 3)
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"), (F.col("doc_id") % 2).alias("toxic"))
    for learn, score in ((quality.learn_quality, quality.quality), (toxicity.learn_toxicity, toxicity.toxicity)):
        for known in (labels, labels.limit(0)):
            found = [r[0] for r in docs.select(score(F.col("text"), learn(docs, known))).collect()]
            assert len(found) == 3 * len(ODD_TEXTS) and all(0 <= s <= 1 for s in found)
    tagged = docs.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "aa").otherwise("bb"))
    for known in (tagged, tagged.withColumn("lang", F.lit(None).cast("string"))):
        rows = docs.select("text", language.language(F.col("text"), language.learn_languages(known)).alias("m")).collect()
        for r in rows:
            assert 0 <= r["m"]["score"] <= 1
            if not any(c.isalpha() for c in r["text"] or ""):
                assert r["m"]["lang"] == "und"


def test_pairs_of_terms_count_beyond_their_sum(spark):
    # Made-up words: "blarg" and "zorp" are harmless alone and toxic together, which no additive weights can tell.
    import pandas as pd
    rng = np.random.default_rng(0)
    fill = [" ".join(f"word{k}" for k in rng.integers(0, 50, 12)) for _ in range(800)]
    marks = [("", " blarg", " zorp", " blarg zorp")[i % 4] for i in range(800)]
    sample = pd.DataFrame({"text": [f + m for f, m in zip(fill, marks)], "label": [int(i % 4 == 3) for i in range(800)], "weight": 1.0})
    model = toxicity.train(sample)
    df = spark.createDataFrame([("word1 word2" + m,) for m in marks[:4]], "text string")
    assert [r[0] >= 0.5 for r in df.coalesce(1).select(toxicity.toxicity(F.col("text"), model)).collect()] == [False, False, False, True]


def test_codewords_differ_in_several_bits():
    for n in (3, 5, 12):
        codes = language.codewords(n)
        assert min((codes[a] != codes[b]).sum() for a in range(n) for b in range(a)) >= 2
