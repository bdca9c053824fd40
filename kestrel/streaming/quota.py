"""Ticket allocation on a request stream with per-pool counters kept in checkpointed state.

Each micro-batch goes through two steps:

1. a streaming aggregation keyed by ``request_id`` (Spark's state store,
   saved with the query checkpoint): a request's first delivery passes — the
   earliest ``received_at`` when several copies share a batch — and later
   redeliveries are dropped, across batches and restarts;
2. a ``foreachBatch`` step that numbers each pool's new requests by
   ``(received_at, request_id)`` after the pool's served counter. Numbering is
   block-wise (no single task holds the hot pool), and the counters — one row
   per pool — are saved per batch next to the checkpoint.

Grant rows and the batch's counters are written first and a one-row commit
record last. A batch replayed after a stop finds its commit and is
skipped, and grants of an uncommitted attempt are never read, so nothing is
granted twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from kestrel.operators import windows
from kestrel.sources.tables import bounded_broadcast

REQUEST_SCHEMA = StructType([
    StructField("request_id", LongType()), StructField("pool_id", LongType()), StructField("user_id", LongType()),
    StructField("channel", StringType()), StructField("ts", TimestampNTZType()),
    StructField("received_at", TimestampNTZType()),
])
GRANT_SCHEMA = StructType([
    StructField("request_id", LongType()), StructField("pool_id", LongType()),
    StructField("received_at", TimestampNTZType()), StructField("position", LongType()),
    StructField("remaining", LongType()), StructField("granted", BooleanType()),
])


def first_deliveries(requests: DataFrame) -> DataFrame:
    """Streaming plan of step 1: per request id, its earliest delivery and the batches it was seen in.

    A native streaming aggregation (state in Spark's state store, no Python):
    ``min(struct(received_at, pool_id))`` keeps the earliest copy even when
    several copies share a batch, and ``first_seen``/``last_seen`` are batch
    timestamps. In update mode a row is emitted in every batch that touches its
    id; it is new exactly when ``first_seen == last_seen``.
    """
    stamped = requests.withColumn("seen_at", F.current_timestamp())
    return stamped.groupBy("request_id").agg(
        F.min(F.struct("received_at", "pool_id")).alias("first"),
        F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen"))


def _committed(spark: SparkSession, root: str) -> dict[int, str]:
    """Committed attempt id per batch id, from the small commit table under ``root``."""
    try:
        rows = spark.read.parquet(f"{root}/commits").select("batch", "attempt").collect()
    except AnalysisException:
        return {}
    return {int(r["batch"]): r["attempt"] for r in rows}


def _micros(c: str):
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(c))


def allocate_batch(batch: DataFrame, batch_id: int, pools: DataFrame, root: str) -> None:
    """Numbers one micro-batch of first deliveries per pool and appends its grants, once per batch id."""
    spark = batch.sparkSession
    batch = batch.where(F.col("first_seen") == F.col("last_seen")).select(
        "request_id", F.col("first.received_at").alias("received_at"), F.col("first.pool_id").alias("pool_id"))
    committed = _committed(spark, root)
    if batch_id in committed:
        return
    earlier = [b for b in committed if b < batch_id]
    if earlier:
        last = max(earlier)
        served = spark.read.parquet(f"{root}/counters/batch={last}/attempt={committed[last]}")
    else:
        served = spark.createDataFrame([], "pool_id bigint, served bigint")
    numbered = windows.ordered_position(batch, ["pool_id"], [F.col("received_at"), F.col("request_id")],
                                        split=_micros("received_at"), name="local_position")
    numbered = numbered.join(F.broadcast(served), "pool_id", "left")
    stock = bounded_broadcast(pools.select("pool_id", F.col("stock").cast("long").alias("stock")), 5_000_000)
    with_stock = numbered.join(stock, "pool_id", "left")
    position = F.coalesce(F.col("served"), F.lit(0)) + F.col("local_position")
    grants = with_stock.select(
        "request_id", "pool_id", "received_at", position.cast("long").alias("position"),
        (F.col("stock") - position).cast("long").alias("remaining"),
    ).withColumn("granted", F.coalesce(F.col("remaining") >= 0, F.lit(False)))
    attempt = uuid.uuid4().hex[:8]
    grants_path = f"{root}/grants/batch={batch_id}/attempt={attempt}"
    grants.write.parquet(grants_path)
    written = spark.read.parquet(grants_path)
    added = written.groupBy("pool_id").agg(F.count(F.lit(1)).alias("n"))
    counters = served.join(added, "pool_id", "full_outer").select(
        "pool_id", (F.coalesce(F.col("served"), F.lit(0)) + F.coalesce(F.col("n"), F.lit(0))).alias("served"))
    counters.write.parquet(f"{root}/counters/batch={batch_id}/attempt={attempt}")
    # The commit row comes last: grants and counters of an attempt count only once it is written.
    commit = spark.createDataFrame([(attempt,)], "attempt string").coalesce(1)
    commit.write.mode("append").parquet(f"{root}/commits/batch={batch_id}")


def run_allocation(spark: SparkSession, source_dir: str, pools: DataFrame, root: str,
                   file_glob: str = "*.parquet", files_per_batch: int | None = None) -> None:
    """Consumes every request file currently in ``source_dir``; grants and counters go under ``root``.

    Runs with an available-now trigger: it processes what is there in one or
    more micro-batches and stops; calling it again with the same ``root``
    continues from the checkpoint.
    """
    reader = spark.readStream.schema(REQUEST_SCHEMA).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    firsts = first_deliveries(reader.parquet(source_dir))
    query = (firsts.writeStream.foreachBatch(lambda df, bid: allocate_batch(df, bid, pools, root))
             .option("checkpointLocation", f"{root}/checkpoint").outputMode("update")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def read_grants(spark: SparkSession, root: str) -> DataFrame:
    """All committed grant rows under ``root``."""
    paths = [f"{root}/grants/batch={b}/attempt={a}" for b, a in sorted(_committed(spark, root).items())]
    if not paths:
        return spark.createDataFrame([], GRANT_SCHEMA)
    return spark.read.parquet(*paths)
