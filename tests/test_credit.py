from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kestrel.plans import credit
from tests.oracle import assert_same_rows

ORACLES = [
    (credit.borrowers_clean, credit.BORROWERS_CLEAN_SQL),
    (credit.credit_age_band_counts, credit.CREDIT_AGE_BAND_COUNTS_SQL),
    (credit.credit_default_report, credit.CREDIT_DEFAULT_REPORT_SQL),
    (credit.credit_age_grades, credit.CREDIT_AGE_GRADES_SQL),
    (credit.income_histogram, credit.INCOME_HISTOGRAM_SQL),
    (credit.utilization_auc, credit.UTILIZATION_AUC_SQL),
    (credit.past_due_rule_metrics, credit.PAST_DUE_RULE_METRICS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), tables, sql)


def test_segments_are_stable_assignments(spark, sf):
    seg = credit.borrower_segments(spark, sf)
    centers = seg.groupBy("segment").agg(F.avg("age").alias("ca"), F.avg("monthly_income").alias("ci")).collect()
    assert len(centers) == 5
    cs = sorted((r["segment"], r["ca"], r["ci"]) for r in centers)
    for r in seg.collect():
        d = [(r["age"] - a) ** 2 + (r["monthly_income"] - i) ** 2 for _, a, i in cs]
        assert d[r["segment"]] <= min(d) * (1 + 1e-9) + 1e-6


def test_elbow_decreases(spark, sf):
    rows = sorted(credit.segment_elbow_curve(spark, sf).collect())
    assert [r["k"] for r in rows] == list(range(2, 20))
    assert rows[-1]["wssse"] < rows[0]["wssse"]
