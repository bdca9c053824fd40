"""Ticket-sale jobs: first-come quota allocation, request reports and the pools snapshot table.

One pool takes about a third of all requests, so positions within a pool are
numbered block-wise (see ``windows.ordered_position``): the hot pool is cut
into time ranges that are numbered in parallel and stitched together with
per-range offsets, instead of sorting the whole pool in one task.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import seconds_between
from kestrel.operators import windows
from kestrel.sources.tables import bounded_broadcast, read_table, run_folder, run_path
from kestrel.streaming import demand

POOL_ROW_LIMIT = 5_000_000
LATE_AFTER_SECONDS = 60


def first_arrivals(requests: DataFrame) -> DataFrame:
    """One row per request_id: its first delivery (smallest received_at); redeliveries are dropped."""
    return windows.earliest_per_key(requests, ["request_id"], ["received_at"])


def _micros(c: str):
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(c))


def quota_allocate(requests: DataFrame, pools: DataFrame, key: str = "pool_id",
                   order: tuple[str, str] = ("ts", "request_id")) -> DataFrame:
    """Grants each pool's first ``stock`` requests by ``order``; ``remaining = stock - position``.

    Requests for unknown pools, or pools with null stock, keep their position
    but get null remaining and are not granted.
    """
    numbered = windows.ordered_position(requests, [key], [F.col(order[0]), F.col(order[1])],
                                        split=_micros(order[0]), name="position")
    stock = bounded_broadcast(pools.select(F.col("pool_id").alias(key), "stock"), POOL_ROW_LIMIT)
    joined = numbered.join(stock, key, "left")
    remaining = (F.col("stock") - F.col("position")).cast("bigint")
    return joined.withColumn("remaining", remaining).withColumn(
        "granted", F.coalesce(F.col("remaining") >= 0, F.lit(False)))


def ticket_quota_batch(spark: SparkSession, tables: str) -> DataFrame:
    """First come, first served per pool by (ts, request_id), after dropping redeliveries."""
    raw = read_table(spark, tables, "requests").select("request_id", "received_at", "pool_id", "user_id", "ts")
    out = quota_allocate(first_arrivals(raw), read_table(spark, tables, "pools"))
    return out.select("request_id", "pool_id", "user_id", "ts", "position", "remaining", "granted")


TICKET_QUOTA_BATCH_SQL = """
WITH f AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn
                                        FROM requests) WHERE rn = 1),
p AS (SELECT f.*, row_number() OVER (PARTITION BY pool_id ORDER BY ts, request_id) AS position FROM f)
SELECT p.request_id, p.pool_id, p.user_id, p.ts, p.position, pools.stock - p.position AS remaining,
       coalesce(pools.stock - p.position >= 0, false) AS granted
FROM p LEFT JOIN pools USING (pool_id)
"""


def late_request_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per pool: requests, late ones (over 60 s), clock-skewed ones, redelivered ids and the largest delay."""
    raw = read_table(spark, tables, "requests").select("request_id", "received_at", "pool_id", "ts")
    deliveries = raw.groupBy("request_id").agg(F.count(F.lit(1)).alias("n_deliveries"))
    first = first_arrivals(raw).join(deliveries, "request_id")
    delay = seconds_between("ts", "received_at")
    return first.groupBy("pool_id").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(delay > LATE_AFTER_SECONDS).alias("n_late"),
        F.count_if(delay < 0).alias("n_skewed"),
        F.count_if(F.col("n_deliveries") > 1).alias("n_redelivered"),
        F.max(F.floor(delay)).cast("bigint").alias("max_delay_s"),
    )


LATE_REQUEST_REPORT_SQL = """
WITH f AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn
                                        FROM requests) WHERE rn = 1),
c AS (SELECT request_id, count(*) AS n FROM requests GROUP BY request_id),
d AS (SELECT f.*, c.n, epoch_us(received_at - ts) / 1e6 AS delay FROM f JOIN c USING (request_id))
SELECT pool_id, count(*) AS n_requests, count(*) FILTER (WHERE delay > 60) AS n_late,
       count(*) FILTER (WHERE delay < 0) AS n_skewed, count(*) FILTER (WHERE n > 1) AS n_redelivered,
       CAST(max(floor(delay)) AS BIGINT) AS max_delay_s
FROM d GROUP BY pool_id
"""


def request_volume_by_pool(spark: SparkSession, tables: str) -> DataFrame:
    """Requests, distinct buyers and first/last request time per (pool, channel), flagged when the pool is known."""
    req = first_arrivals(read_table(spark, tables, "requests"))
    agg = req.groupBy("pool_id", "channel").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_distinct("user_id").alias("n_users"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    )
    known = bounded_broadcast(read_table(spark, tables, "pools").select("pool_id", F.lit(True).alias("known")),
                              POOL_ROW_LIMIT)
    return agg.join(known, "pool_id", "left").select(
        "pool_id", "channel", "n_requests", "n_users", "first_ts", "last_ts",
        F.coalesce(F.col("known"), F.lit(False)).alias("known"))


REQUEST_VOLUME_BY_POOL_SQL = """
WITH f AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn
                                        FROM requests) WHERE rn = 1)
SELECT f.pool_id, f.channel, count(*) AS n_requests, count(DISTINCT f.user_id) AS n_users, min(f.ts) AS first_ts,
       max(f.ts) AS last_ts, bool_or(p.pool_id IS NOT NULL) AS known
FROM f LEFT JOIN pools p USING (pool_id) GROUP BY f.pool_id, f.channel
"""


def table_replace(df: DataFrame, path: str) -> DataFrame:
    """Replaces the table stored at ``path`` with ``df`` (drop, recreate, load) and reads it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def pools_table_replace(spark: SparkSession, tables: str) -> DataFrame:
    """Replaces the stored pools table with the current pools snapshot and returns what is stored."""
    path = f"{run_folder(spark)}/pools_table"
    return table_replace(read_table(spark, tables, "pools"), path)


POOLS_TABLE_REPLACE_SQL = "SELECT pool_id, name, stock, opens_at, price FROM pools"


def ticket_quota_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Allocates tickets on the request log read as a stream, with checkpointed per-pool counters."""
    from kestrel.streaming.quota import read_grants, run_allocation

    root = run_path(spark, "ticket_stream")
    pools = read_table(spark, tables, "pools")
    run_allocation(spark, tables.rstrip("/"), pools, root, file_glob="requests.parquet")
    return read_grants(spark, root).select(
        "request_id", "pool_id", "received_at", "position", "remaining", "granted")


TICKET_QUOTA_STREAM_SQL = """
WITH f AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn
                                        FROM requests) WHERE rn = 1),
p AS (SELECT f.*, row_number() OVER (PARTITION BY pool_id ORDER BY received_at, request_id) AS position FROM f)
SELECT p.request_id, p.pool_id, p.received_at, p.position, pools.stock - p.position AS remaining,
       coalesce(pools.stock - p.position >= 0, false) AS granted
FROM p LEFT JOIN pools USING (pool_id)
"""


def pool_sellout_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per pool: stock, requests, grants, whether and when it sold out, and demand left unmet.

    Built on the first-come allocation: the pool sells out at the ``ts`` of the
    request that took its last ticket (position equal to stock). Pools with
    null stock have no grants and an unknown sell-out.
    """
    raw = read_table(spark, tables, "requests").select("request_id", "received_at", "pool_id", "user_id", "ts")
    pools = read_table(spark, tables, "pools").select("pool_id", "name", "stock")
    alloc = quota_allocate(first_arrivals(raw), pools)
    per_pool = alloc.groupBy("pool_id").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_if("granted").alias("n_granted"),
        F.min(F.when(F.col("remaining") == 0, F.col("ts"))).alias("sold_out_at"))
    out = pools.join(per_pool, "pool_id", "left")
    n_req = F.coalesce(F.col("n_requests"), F.lit(0)).cast("bigint")
    return out.select(
        "pool_id", "name", "stock", n_req.alias("n_requests"),
        F.coalesce(F.col("n_granted"), F.lit(0)).cast("bigint").alias("n_granted"),
        F.when(F.col("stock").isNotNull(), n_req >= F.col("stock")).alias("sold_out"),
        "sold_out_at",
        F.when(F.col("stock").isNotNull(), F.greatest(n_req - F.col("stock"), F.lit(0))).cast("bigint").alias("unmet"))


POOL_SELLOUT_REPORT_SQL = """
WITH f AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn
                                        FROM requests) WHERE rn = 1),
p AS (SELECT f.*, row_number() OVER (PARTITION BY pool_id ORDER BY ts, request_id) AS position FROM f),
a AS (SELECT pool_id, count(*) AS n_requests, count(*) FILTER (WHERE position <= pools.stock) AS n_granted,
             min(ts) FILTER (WHERE position = pools.stock) AS sold_out_at
      FROM p JOIN pools USING (pool_id) GROUP BY pool_id)
SELECT pools.pool_id, pools.name, pools.stock, coalesce(a.n_requests, 0) AS n_requests,
       coalesce(a.n_granted, 0) AS n_granted,
       CASE WHEN pools.stock IS NOT NULL THEN coalesce(a.n_requests, 0) >= pools.stock END AS sold_out,
       a.sold_out_at,
       CASE WHEN pools.stock IS NOT NULL THEN greatest(coalesce(a.n_requests, 0) - pools.stock, 0) END AS unmet
FROM pools LEFT JOIN a USING (pool_id)
"""


def granted_requests(spark: SparkSession, tables: str) -> DataFrame:
    """The requests that ``ticket_quota_batch`` grants, with the channel of their first delivery."""
    raw = read_table(spark, tables, "requests").select("request_id", "received_at", "pool_id", "user_id", "channel", "ts")
    return quota_allocate(first_arrivals(raw), read_table(spark, tables, "pools")).where("granted")


def pool_group_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Count, sum, mean, minimum and maximum of the ticket prices paid, per pool and sales channel."""
    # Counted before the prices are joined: a pool has one price, so its requests needn't be shuffled for it.
    sold = granted_requests(spark, tables).groupBy("pool_id", "channel").agg(F.count("request_id").alias("n_tickets"))
    price = F.col("price")
    return sold.join(read_table(spark, tables, "pools").select("pool_id", "price"), "pool_id").select(
        "pool_id", "channel", "n_tickets", (F.col("n_tickets") * price).alias("total_paid"),
        price.alias("mean_price"), price.alias("min_price"), price.alias("max_price"))


_GRANTED_CTE = """
f AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn
                                  FROM requests) WHERE rn = 1),
p AS (SELECT f.*, row_number() OVER (PARTITION BY pool_id ORDER BY ts, request_id) AS position FROM f),
g AS (SELECT p.*, pools.price FROM p JOIN pools USING (pool_id) WHERE position <= pools.stock)
"""
POOL_GROUP_STATS_SQL = f"""
WITH {_GRANTED_CTE}
SELECT pool_id, channel, count(*) AS n_tickets, sum(price) AS total_paid, avg(price) AS mean_price,
       min(price) AS min_price, max(price) AS max_price
FROM g GROUP BY pool_id, channel
"""


def request_rank_streaks(spark: SparkSession, tables: str) -> DataFrame:
    """Per user, the runs of consecutive sale days with at least one granted ticket, the longest first."""
    sales = granted_requests(spark, tables).where("user_id is not null").select("user_id", F.to_date("ts").alias("day"))
    days = sales.groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("n"))
    by_day = Window.partitionBy("user_id").orderBy("day")  # a row for each day of the sale at most
    runs = days.withColumn("run", F.date_sub("day", F.row_number().over(by_day))).groupBy("user_id", "run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.sum("n").alias("n_tickets"))
    runs = runs.withColumn("n_days", F.datediff("last_day", "first_day") + 1)
    ranked = windows.rank_in_group(runs, ["user_id"], [F.desc("n_days"), F.asc("first_day")], name="streak_rank")
    return ranked.select("user_id", "first_day", "last_day", "n_days", "n_tickets", "streak_rank")


REQUEST_RANK_STREAKS_SQL = f"""
WITH {_GRANTED_CTE},
d AS (SELECT user_id, CAST(ts AS DATE) AS day, count(*) AS n FROM g WHERE user_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS run FROM d),
s AS (SELECT user_id, min(day) AS first_day, max(day) AS last_day, CAST(max(day) - min(day) + 1 AS INTEGER) AS n_days,
             sum(n)::BIGINT AS n_tickets FROM r GROUP BY user_id, run)
SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY n_days DESC, first_day) AS INTEGER) AS streak_rank FROM s
"""


def live_sale_demand(spark: SparkSession, tables: str) -> DataFrame:
    """Requests and buyers per pool and hour, kept up to date from the request log read as a stream."""
    root = run_path(spark, "sale_demand")
    demand.follow_demand(spark, tables.rstrip("/"), root, file_glob="requests.parquet")
    names = read_table(spark, tables, "pools").select("pool_id", F.col("name").alias("pool_name"))
    return demand.read_demand(spark, root).join(names, "pool_id", "left").select(
        "pool_id", "hour_start", "pool_name", "n_requests", "n_buyers")


LIVE_SALE_DEMAND_SQL = """
WITH d AS (SELECT pool_id, CAST(date_trunc('hour', ts) AS TIMESTAMP) AS hour_start,
                  count(DISTINCT request_id) AS n_requests, count(DISTINCT user_id) AS n_buyers FROM requests GROUP BY ALL)
SELECT pool_id, hour_start, pools.name AS pool_name, n_requests, n_buyers FROM d LEFT JOIN pools USING (pool_id)
"""
