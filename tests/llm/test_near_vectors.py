from __future__ import annotations

from collections import Counter

import numpy as np

from kestrel.llm import near_vectors
from tests.llm.tables import smallest_reachable


def _expected(rows: list[tuple], threshold: float = 0.98) -> dict[int, tuple[int, int]]:
    """Links and component of every vector, by comparing every two."""
    def sound(vec, label) -> bool:
        return label is not None and bool(vec) and all(v is not None and np.isfinite(v) for v in vec) and any(vec)

    good = [(i, np.array(v, float), label) for i, v, label in rows if sound(v, label)]
    links = {(a, b) for k, (a, v, x) in enumerate(good) for b, w, y in good[k + 1:]
             if x == y and len(v) == len(w) and v @ w / (np.linalg.norm(v) * np.linalg.norm(w)) >= threshold}
    n = {i: 0 for i, _, _ in rows}
    for pair in links:
        for i in pair:
            n[i] += 1
    top = smallest_reachable(list(n), links)
    return {i: (n[i], top[i]) for i in n}


def _found(df) -> dict[int, tuple[int, int]]:
    rows = df.collect()
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in rows)
    return {r["vec_id"]: (r["n_links"], r["component_id"]) for r in rows}


def test_table_equals_comparing_every_two(spark, sf):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    assert _found(near_vectors.embedding_duplicates(spark, sf)) == _expected(rows)


def test_clusters_chains_and_unusable_vectors(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "TILE", 40)  # many tiles for a few rows
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 12))
    rows = [(i, (centres[i % 6] + rng.normal(scale=0.12, size=12)).tolist(), i % 2 if i % 11 else None) for i in range(600)]
    rows += [(600 + i, rows[1][1], rows[1][2]) for i in range(90)]  # many exact copies
    rows += [(700, None, 1), (701, [], 1), (702, [0.0] * 12, 1), (703, [float("nan")] * 12, 1),
             (704, [float("inf")] + [1.0] * 11, 1), (705, [None] + [1.0] * 11, 1), (706, [1.0], 1), (707, [2.0], 1), (708, [1.0, 2.0], 1)]
    df = spark.createDataFrame([(*r, "x", 0) for r in rows], "vec_id long, embedding array<double>, label int, id string, block int")
    assert _found(near_vectors.near_duplicate_vectors(df)) == _expected(rows)
    assert near_vectors.near_duplicate_vectors(df.limit(0)).count() == 0


def test_dropping_pairs_early_loses_none():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 40)) + 3 * rng.normal(size=40)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    i, j = near_vectors.near_pairs(x, x, 0.93)
    assert set(zip(i.tolist(), j.tolist())) >= set(zip(*(a.tolist() for a in np.nonzero(x @ x.T >= 0.93))))


def test_rows_without_an_id_link_with_nothing(spark):
    rows = [(1, [1.0, 0.0], 0), (None, [1.0, 0.0], 0), (None, [0.0, 1.0], 0), (2, [1.0, 0.01], 0)]
    found = near_vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    counted = Counter(tuple(r) for r in found.collect())
    assert counted == {(1, 1, 1, True): 1, (2, 1, 1, False): 1, (None, 0, None, True): 2}
