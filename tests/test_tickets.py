from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kestrel.plans import tickets
from tests.oracle import assert_same_rows

ORACLES = [
    (tickets.ticket_quota_batch, tickets.TICKET_QUOTA_BATCH_SQL),
    (tickets.late_request_report, tickets.LATE_REQUEST_REPORT_SQL),
    (tickets.request_volume_by_pool, tickets.REQUEST_VOLUME_BY_POOL_SQL),
    (tickets.pools_table_replace, tickets.POOLS_TABLE_REPLACE_SQL),
    (tickets.ticket_quota_stream, tickets.TICKET_QUOTA_STREAM_SQL),
    (tickets.pool_sellout_report, tickets.POOL_SELLOUT_REPORT_SQL),
    (tickets.pool_group_stats, tickets.POOL_GROUP_STATS_SQL),
    (tickets.request_rank_streaks, tickets.REQUEST_RANK_STREAKS_SQL),
    (tickets.live_sale_demand, tickets.LIVE_SALE_DEMAND_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), tables, sql)


def test_replace_twice_keeps_one_snapshot(spark, sf):
    first = tickets.pools_table_replace(spark, sf).count()
    again = tickets.pools_table_replace(spark, sf)
    assert again.count() == first
    assert again.select("pool_id").distinct().count() == first


def test_stream_survives_restart_between_batches(spark, sf, tmp_path):
    import duckdb

    from kestrel.streaming import quota
    from tests.oracle import assert_same_rows

    source = tmp_path / "requests"
    source.mkdir()
    ordered = duckdb.sql(f"SELECT * FROM '{sf}/requests.parquet' ORDER BY received_at, request_id").df()
    cut = [0, len(ordered) // 5, len(ordered) // 2, 3 * len(ordered) // 4, len(ordered)]
    parts = [ordered.iloc[a:b] for a, b in zip(cut[:-1], cut[1:])]
    assert sum(len(p) for p in parts) == len(ordered)
    pools = spark.read.parquet(f"{sf}/pools.parquet")
    root = str(tmp_path / "alloc")
    for i, part in enumerate(parts[:2]):
        part.to_parquet(source / f"part-{i}.parquet", index=False)
    quota.run_allocation(spark, str(source), pools, root, files_per_batch=1)
    first = quota.read_grants(spark, root).count()
    for i, part in enumerate(parts[2:], start=2):
        part.to_parquet(source / f"part-{i}.parquet", index=False)
    quota.run_allocation(spark, str(source), pools, root, files_per_batch=1)
    grants = quota.read_grants(spark, root)
    assert first < grants.count()
    assert_same_rows(grants.select("request_id", "pool_id", "received_at", "position", "remaining", "granted"),
                     sf, tickets.TICKET_QUOTA_STREAM_SQL)


def test_demand_is_the_same_for_any_cut_and_after_a_restart(spark, sf, tmp_path):
    from kestrel.streaming import demand

    source, root = str(tmp_path / "requests"), str(tmp_path / "demand")
    log = spark.read.parquet(f"{sf}/requests.parquet").withColumn("part", F.pmod(F.xxhash64("received_at", "request_id"), F.lit(4)))

    def deliver(part: str) -> None:
        log.where(part).drop("part").coalesce(1).write.mode("append").parquet(source)

    for i in range(3):
        deliver(f"part = {i}")
    demand.follow_demand(spark, source, root, files_per_batch=2)
    deliver("part = 3")
    deliver("user_id % 5 = 0")  # all of it was delivered before
    demand.follow_demand(spark, source, root, files_per_batch=1)
    found = demand.read_demand(spark, root)

    repeated = demand.first_appearances(spark.read.parquet(f"{sf}/requests.parquet"))
    demand.add_counts(repeated, 0, root)  # a batch that was committed before a stop
    spark.createDataFrame([(1, None, 5, 5, "cut off")], demand.COUNTS_SCHEMA).write.mode("append").parquet(f"{root}/counts")
    names = spark.read.parquet(f"{sf}/pools.parquet").selectExpr("pool_id", "name as pool_name")
    for rows in (found, demand.read_demand(spark, root)):
        assert_same_rows(rows.join(names, "pool_id", "left").select("pool_id", "hour_start", "pool_name", "n_requests", "n_buyers"),
                         sf, tickets.LIVE_SALE_DEMAND_SQL)
