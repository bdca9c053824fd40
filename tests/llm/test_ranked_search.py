from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from kestrel.llm import ranked_search
from tests.llm.tables import documents

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text: str | None) -> list[str]:
    return TERMS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(docs: list[tuple], items: list[tuple], k: int = 50) -> set[tuple]:
    """Scores every document for every item."""
    counts = [(d, Counter(_terms(t))) for d, t in docs]
    counts = [(d, c) for d, c in counts if c]
    n_docs, total = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = set()
    for item, text in items:
        scored = []
        for doc_id, c in counts:
            m = 50 + 50 * sum(c.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(_terms(text)) if t in c)
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        out |= {(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)}
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_scoring_every_document(spark, data_root, folder, monkeypatch):
    monkeypatch.setattr(ranked_search, "DOCS_PER_BLOCK", 300)
    monkeypatch.setattr(ranked_search, "ITEMS_PER_BUNDLE", 15)
    tables = f"{data_root}/{folder}"
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{tables}/{name}.parquet").select(key, "text").collect()]
                   for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert {tuple(r) for r in ranked_search.benchmark_matches(spark, tables).collect()} == _plain(docs, items)


def test_ties_odd_texts_and_empty_tables(spark):
    texts = [None, "", "?!", *["Same words here"] * 70, "same", "other WORDS", "naïve café", "x" * 5000, "words " * 3000]
    items = [(1, "same words"), (2, None), (3, "absent"), (4, "NAÏVE naïve Café"), (5, "words words")]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = {tuple(r) for r in ranked_search.search_documents(documents(spark, texts), table).collect()}
    assert found == _plain(list(enumerate(texts)), items)
    assert ranked_search.search_documents(documents(spark, []), table).count() == 0
    assert ranked_search.search_documents(documents(spark, texts), table.limit(0)).count() == 0


def test_repeated_and_missing_ids_are_rows_of_their_own(spark):
    docs = spark.createDataFrame([(7, "a b"), (7, "a"), (None, "a c"), (8, "c")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "a c")], "item_id string, text string")
    found = sorted(tuple(r) for r in ranked_search.search_documents(docs, items).collect())
    assert found == sorted(_plain([(7, "a b"), (7, "a"), (None, "a c"), (8, "c")], [("q", "a c")]))
