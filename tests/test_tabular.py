from __future__ import annotations

import pytest

from kestrel.plans import churn, passengers
from tests.oracle import assert_same_rows

ORACLES = [
    (passengers.passenger_null_counts, passengers.PASSENGER_NULL_COUNTS_SQL),
    (passengers.passenger_profile, passengers.PASSENGER_PROFILE_SQL),
    (passengers.passenger_mean_fill, passengers.PASSENGER_MEAN_FILL_SQL),
    (passengers.passenger_features, passengers.PASSENGER_FEATURES_SQL),
    (passengers.passenger_stratified_sample, passengers.PASSENGER_STRATIFIED_SAMPLE_SQL),
    (passengers.passenger_train_test_split, passengers.PASSENGER_TRAIN_TEST_SPLIT_SQL),
    (passengers.survivors_by_port_sql, passengers.SURVIVORS_BY_PORT_SQL),
    (churn.subscribers_ingest, churn.SUBSCRIBERS_INGEST_SQL),
    (churn.usage_pair_density, churn.USAGE_PAIR_DENSITY_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), tables, sql)
