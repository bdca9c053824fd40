from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from kestrel.llm import repeats
from tests.llm.tables import ODD_TEXTS, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _plain(docs: list[tuple], size: int = 13) -> list[tuple]:
    """Looks up every window of every document in all the others."""
    rank = lambda d: float("inf") if d is None else d
    runs = lambda words: [tuple(words[i: i + size]) for i in range(len(words) - size + 1)]
    first: dict[tuple, float] = {}
    for doc_id, text in docs:
        for run in runs(WORD.findall(text or "")):
            first[run] = min(rank(doc_id), first.get(run, rank(doc_id)))
    out = []
    for doc_id, text in docs:
        words = WORD.findall(text or "")
        gone = {k for i, run in enumerate(runs(words)) if first[run] < rank(doc_id) for k in range(i, i + size)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        out.append((doc_id, len(words), len(gone), kept))
    return sorted(out, key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_looking_up_every_window(spark, data_root, folder, monkeypatch):
    monkeypatch.setattr(repeats, "WINDOWS_AT_ONCE", 20_000)
    tables = f"{data_root}/{folder}"
    docs = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
    expected = [(*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in _plain(docs)]
    found = sorted((tuple(r) for r in repeats.documents_without_repeats(spark, tables).collect()), key=str)
    assert found == sorted(expected, key=str)
    assert any(row[2] for row in found)


def test_a_full_sketch_changes_nothing(spark):
    words = np.random.default_rng(1).integers(0, 50, 3000).astype(str)
    texts = [" ".join(words[a: a + 60]) for a in range(0, 2900, 25)]
    found = sorted((tuple(r) for r in repeats.remove_repeats(documents(spark, texts), row_bits=6).collect()), key=str)
    assert found == _plain(list(enumerate(texts)))


def test_odd_texts_repeated_ids_and_empty_tables(spark):
    run = " ".join(map(str, range(13)))
    docs = [*enumerate(ODD_TEXTS), (20, run), (20, f"new {run}"), (21, f"{run} {run} end"), (22, run.replace("12", "13")),
            (23, f"a\x1fb　c {run}\n\n{run.upper()}"), (None, run), (None, f"last {run} words"), (24, "ab " * 5000),
            (25, "ab " * 40 + "z")]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, windows string").repartition(4)
    assert sorted((tuple(r) for r in repeats.remove_repeats(table).collect()), key=str) == _plain(docs)
    assert repeats.remove_repeats(documents(spark, [])).count() == 0
