from __future__ import annotations

import random

import pytest
from kestrel.plans import hotels
from tests.oracle import assert_same_rows

ORACLES = [
    (hotels.hotels_ingest, hotels.HOTELS_INGEST_SQL),
    (hotels.description_word_count, hotels.DESCRIPTION_WORD_COUNT_SQL),
    (hotels.hotel_description_clean, hotels.HOTEL_DESCRIPTION_CLEAN_SQL),
    (hotels.hotel_top_trigrams, hotels.HOTEL_TOP_TRIGRAMS_SQL),
    (hotels.hotel_similarity_pairs, hotels.HOTEL_SIMILARITY_PAIRS_SQL),
    (hotels.hotel_recommendations, hotels.HOTEL_RECOMMENDATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), tables, sql)


def _random_weights(spark):
    draw = random.Random(3)
    docs = {i: {f"t{draw.randrange(12)}": draw.choice([0.5, 1.0]) for _ in range(4)} for i in range(60)}
    weights = spark.createDataFrame([(i, t, w) for i, d in docs.items() for t, w in d.items()], "id long, term string, weight double")
    return weights, {(a, b): sum(w * docs[b].get(t, 0) for t, w in docs[a].items()) for a in docs for b in docs}
