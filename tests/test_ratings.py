from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kestrel.plans import ratings
from tests.oracle import assert_same_rows

ORACLES = [
    (ratings.ratings_ingest, ratings.RATINGS_INGEST_SQL),
    (ratings.ratings_quarantine, ratings.RATINGS_QUARANTINE_SQL),
    (ratings.ratings_upsert, ratings.RATINGS_UPSERT_SQL),
    (ratings.last_rating_wins, ratings.LAST_RATING_WINS_SQL),
    (ratings.rating_matrix_shape, ratings.RATING_MATRIX_SHAPE_SQL),
    (ratings.ratings_constraint_audit, ratings.RATINGS_CONSTRAINT_AUDIT_SQL),
    (ratings.rating_day_streaks, ratings.RATING_DAY_STREAKS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), tables, sql)


def test_long_rating_logs_are_cleaned_in_parts_of_bounded_size(spark, tmp_path):
    rows = [(u, m, 3.0 + v / 2, v) for u in range(100) for m in range(20) for v in range(2)]
    spark.createDataFrame(rows, ratings.RATINGS_SCHEMA).write.parquet(f"{tmp_path}/ratings.parquet")
    clean = ratings.clean_ratings(spark, str(tmp_path), part_rows=200)
    sizes = clean.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == 20 and max(r["count"] for r in sizes) < 200
    assert sorted(map(tuple, clean.collect())) == [(u, m, 3.5, 1) for u in range(100) for m in range(20)]


def test_long_csv_logs_are_cleaned_in_parts_of_bounded_size(spark, tmp_path):
    rows = [(u, m, 3.0 + v / 2, v) for u in range(100) for m in range(20) for v in range(2)]
    spark.createDataFrame(rows, ratings.RATINGS_SCHEMA).write.csv(f"{tmp_path}/log", header=True)
    clean = ratings.ingest_rating_csv(spark, f"{tmp_path}/log", part_rows=200)
    sizes = clean.groupBy(F.input_file_name()).count().collect()
    assert len(sizes) > 16 and max(r["count"] for r in sizes) < 200
    assert sorted(r[:3] for r in clean.collect()) == [(u, m, 3.5) for u in range(100) for m in range(20)]
