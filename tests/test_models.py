"""Properties of the model jobs: held-out quality, grid shape, importance names, consistent clusters."""

from __future__ import annotations

import threading
import time
from pyspark.sql import functions as F
from kestrel.plans import  passengers
from kestrel.plans.ratings import clean_ratings


def test_unlabelled_passengers_are_all_scored(spark, sf, odd):
    for tables in (sf, odd):
        raw = spark.read.parquet(f"{tables}/passengers.parquet")
        unlabelled = raw.where("Survived is null")
        scored = passengers.passenger_survival_scores(spark, tables).cache()
        assert scored.select("PassengerId").exceptAll(unlabelled.select("PassengerId")).count() == 0
        assert scored.count() == unlabelled.count()
        assert scored.where("probability between 0 and 1 and prediction = int(probability >= 0.5)").count() == scored.count()
    ids = raw.select("PassengerId", "Sex").distinct()
    means = {r["Sex"]: r["p"] for r in scored.join(ids, "PassengerId").groupBy("Sex").agg(F.avg("probability").alias("p")).collect()}
    assert means["female"] > means["male"]
