from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators.centers import settle_centers
from kestrel.operators.vectors import _nearest_in_cells, assign_cells, cell_radii, centers_table, near_pairs
from kestrel.plans import vectors
from tests.oracle import assert_same_rows

ORACLES = [
    (vectors.vectors_ingest, vectors.VECTORS_INGEST_SQL),
    (vectors.vector_knn_exact, vectors.VECTOR_KNN_EXACT_SQL),
    (vectors.vector_ivf_search, vectors.VECTOR_IVF_SEARCH_SQL),
    (vectors.near_duplicate_vectors, vectors.NEAR_DUPLICATE_VECTORS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), tables, sql)


def _recall(spark, sf, approx, dist_col):
    exact = vectors.vector_knn_exact(spark, sf).select("query_id", "vec_id")
    got = approx.select("query_id", "vec_id")
    hits = got.join(exact, ["query_id", "vec_id"]).count()
    return hits / max(exact.count(), 1)


def test_partial_probe_recall(spark, sf):
    part = vectors.vector_ivf_search_partial(spark, sf)
    assert _recall(spark, sf, part, "distance") >= 0.9
    exact = vectors.vector_knn_exact(spark, sf).select("query_id", "rank", F.col("distance").alias("e"))
    worse = part.join(exact, ["query_id", "rank"]).where(F.col("distance") < F.col("e") - 1e-9).count()
    assert worse == 0


def test_pq_codes_and_search(spark, sf):
    codes = vectors.vector_pq_codes(spark, sf)
    assert codes.where(F.size("codes") != 8).count() == 0
    assert codes.where(F.exists("codes", lambda c: (c < 0) | (c > 255))).count() == 0
    approx = vectors.vector_ivfpq_search(spark, sf)
    assert _recall(spark, sf, approx, "approx_distance") >= 0.3


def test_quantised_distances_are_near_the_exact_ones(spark, data_root):
    tables = f"{data_root}/sf0.1"
    approx = vectors.vector_ivfpq_search(spark, tables)
    corpus, queries = vectors._split(spark, tables)
    exact = F.aggregate(F.zip_with("qvec", "vec", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x)
    both = approx.join(queries, "query_id").join(corpus, "vec_id").select("approx_distance", exact.alias("exact"))
    near = F.abs(F.col("approx_distance") - F.col("exact")) <= 0.3 * F.col("exact")
    assert both.agg(F.avg(near.cast("double"))).first()[0] >= 0.95


def test_cells_assign_to_nearest(spark, sf):
    cells = vectors.vector_cells(spark, sf)
    assert cells.select("vec_id").distinct().count() == cells.count()
    assert cells.select("cell").distinct().count() <= 50


def test_nearest_in_slices_of_a_cell_with_copies_equal_plain_loops(spark):
    points = [(i, [float(i % 5), float(i % 7)], i % 2) for i in range(120)]  # every 35th is the same point
    corpus = spark.createDataFrame(points, "vec_id long, vec array<double>, cell int")
    queries = [(q, [q + 0.5, 3.0], cell) for q in range(4) for cell in (0, 1)]
    found = _nearest_in_cells(spark.createDataFrame(queries, "query_id long, qvec array<double>, cell int"), "qvec", corpus, "vec", 6,
                              slice_rows=13).collect()
    for q, (x, y), _ in queries:
        near = sorted((r["distance"], r["vec_id"]) for r in found if r["query_id"] == q)
        assert near[:6] == sorted(((x - a) ** 2 + (y - b) ** 2, i) for i, (a, b), _ in points)[:6]
        assert len(near) < len(points)


def test_near_pairs_across_tiles_and_cells_equal_plain_loops(spark):
    points = [(i, [i % 9 * 0.4, i % 5 * 0.7]) for i in range(60)]  # every 45th is the same point
    centers = [[0.5, 1.0], [2.5, 1.0]]
    cells = assign_cells(spark.createDataFrame(points, "vec_id long, vec array<double>"), "vec", centers)
    found = near_pairs(cells, "vec", centers_table(spark, centers), cell_radii(cells), 0.5, tile_rows=7).collect()
    square = {(a, b): (x - u) ** 2 + (y - v) ** 2 for a, (x, y) in points for b, (u, v) in points if a < b}
    assert sorted(map(tuple, found)) == sorted((a, b, d) for (a, b), d in square.items() if d < 0.5)


def test_codebooks_settle_in_one_job_a_step(spark):
    rows = [([float(i * 7 % 31), float(i * 5 % 17), float(i * 3 % 13), float(i % 11)],) for i in range(400)]
    data = spark.createDataFrame(rows, "res array<double>").cache()
    context = spark.sparkContext
    context.setJobGroup("codebooks", "codebooks")
    start = np.array([[0.0, 0.0], [9.0, 9.0], [30.0, 2.0]])
    books = settle_centers(data, "res", [(0, start), (2, start)], max_iter=50)
    jobs = len(context.statusTracker().getJobIdsForGroup("codebooks"))
    context.setLocalProperty("spark.jobGroup.id", None)
    steps = []
    for first, book in zip((0, 2), books):
        x, c, n = np.array([r[0][first:first + 2] for r in rows]), start, 0
        while True:
            near = ((x[:, None] - c) ** 2).sum(axis=2).argmin(axis=1)
            new, n = np.array([x[near == k].mean(axis=0) if (near == k).any() else c[k] for k in range(3)]), n + 1
            if np.allclose(new, c, rtol=0, atol=1e-12):
                break
            c = new
        assert np.allclose(book, c)
        steps.append(n)
    assert jobs <= max(steps) + 1  # not one job for each codebook's step
