from __future__ import annotations

import random
import re

import numpy as np

from kestrel.llm import shingle_join
from tests.llm.tables import documents, similar_pairs, smallest_reachable


def _shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i: i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _check(df, texts: dict[int, str | None], size: int, percent: int) -> None:
    sets = {i: _shingles(t, size) for i, t in texts.items()}
    top = smallest_reachable(list(sets), similar_pairs(sets, percent))
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in df.collect()} == {
        i: (len(s), top[i]) for i, s in sets.items()}


def test_table_equals_comparing_every_two(spark, sf):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "text").collect()}
    _check(shingle_join.document_components(spark, sf), texts, 3, 90)


def test_edited_copies_around_the_threshold(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK", 16)  # several prefix trees for a group
    draw = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)]
    texts: list[str | None] = [None, "", "  ", "one two", "One  two", "one"]
    for _ in range(8):
        base = [draw.choice(vocabulary) for _ in range(draw.randint(8, 150))]
        for _ in range(40):  # up to six words changed: similarities on both sides of the threshold
            copy = list(base)
            for _ in range(draw.randint(0, 6)):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            texts.append(" ".join(copy[draw.randint(0, 3):]))
    for size, percent in ((5, 80), (3, 90)):
        _check(shingle_join.similar_documents(documents(spark, texts), size, percent), dict(enumerate(texts)), size, percent)
    assert shingle_join.similar_documents(documents(spark, [])).count() == 0
    assert shingle_join.similar_documents(documents(spark, [None, ""])).count() == 2


def test_prefix_tree_finds_what_comparing_finds():
    rng = np.random.default_rng(3)
    base = rng.permutation(200)[:60]
    sets = [np.unique(np.where(rng.random(60) < rng.choice([0, 0.05, 0.15]), rng.integers(0, 200, 60), base)) for _ in range(150)]
    tree = shingle_join.PrefixTree(sets, 200, 80)
    for probe in sets:
        shared = np.array([len(np.intersect1d(probe, s)) for s in sets])
        sizes = np.array([len(probe) + len(s) for s in sets])
        assert sorted(tree.search(probe)) == np.flatnonzero(100 * shared >= 80 * (sizes - shared)).tolist()
