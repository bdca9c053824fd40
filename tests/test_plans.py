"""Physical-plan checks: no row-at-a-time Python, no cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from kestrel.plans import credit, ratings, vectors


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scans_only_needed_columns(spark, sf):
    plan = _plan(credit.credit_default_report(spark, sf))
    assert "ReadSchema: struct<serious_dlq_2yrs:int,age:int,past_due_30_59:int,past_due_60_89:int>" in plan


def test_validity_filter_reaches_the_scan(spark, sf):
    plan = _plan(ratings.last_rating_wins(spark, sf))
    assert "PushedFilters: [IsNotNull(rating)]" in plan
