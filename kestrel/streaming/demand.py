"""Live demand of a ticket sale: distinct requests and buyers per pool and hour, from the request stream.

A streaming duplicate filter lets every request and every buyer of a pool and
hour pass once, however late and in whichever batch they arrive. Each
micro-batch then only adds the counts of what is new, so its work follows the
batch and not the sale so far. The filter's state holds one key per request and
buyer for as long as the sale is followed; on a large sale, keep it out of the
executors' heap with Spark's RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).

A batch's counts are read only once a commit row names them. A batch that Spark
repeats after a stop finds its commit and adds nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.streaming.quota import REQUEST_SCHEMA

COUNTS_SCHEMA = "pool_id long, hour_start timestamp_ntz, n_requests long, n_buyers long, written string"
COMMITS_SCHEMA = "batch long, written string"


def first_appearances(requests: DataFrame) -> DataFrame:
    """``pool_id, hour_start, kind, id``: each request and each known buyer once per pool and clock hour of ``ts``."""
    seen = F.array(F.struct(F.lit("request").alias("kind"), F.col("request_id").alias("id")),
                   F.struct(F.lit("buyer").alias("kind"), F.col("user_id").alias("id")))
    hourly = requests.select("pool_id", F.window("ts", "1 hour")["start"].alias("hour_start"), F.explode(seen).alias("seen"))
    return hourly.select("pool_id", "hour_start", "seen.*").where("id is not null").dropDuplicates()


def add_counts(new: DataFrame, batch: int, root: str) -> None:
    """Adds one micro-batch of first appearances to the counts under ``root``, once per batch number."""
    spark = new.sparkSession
    if spark.read.schema(COMMITS_SCHEMA).parquet(f"{root}/commits").where(F.col("batch") == batch).count():
        return
    written = uuid.uuid4().hex
    counts = new.groupBy("pool_id", "hour_start").agg(
        F.count_if(F.col("kind") == "request").alias("n_requests"), F.count_if(F.col("kind") == "buyer").alias("n_buyers"))
    counts.withColumn("written", F.lit(written)).write.mode("append").parquet(f"{root}/counts")
    commit = spark.createDataFrame([(batch, written)], COMMITS_SCHEMA).coalesce(1)
    commit.write.mode("append").parquet(f"{root}/commits")


def follow_demand(spark: SparkSession, source_dir: str, root: str, file_glob: str = "*.parquet",
                  files_per_batch: int | None = None) -> None:
    """Counts all request files in ``source_dir`` that ``root`` has not seen yet, then stops."""
    for name, schema in (("counts", COUNTS_SCHEMA), ("commits", COMMITS_SCHEMA)):  # so that both can be read from the start
        spark.createDataFrame([], schema).write.mode("append").parquet(f"{root}/{name}")
    reader = spark.readStream.schema(REQUEST_SCHEMA).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (first_appearances(reader.parquet(source_dir)).writeStream
             .foreachBatch(lambda new, batch: add_counts(new, batch, root))
             .option("checkpointLocation", f"{root}/checkpoint").outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()


def read_demand(spark: SparkSession, root: str) -> DataFrame:
    """``pool_id, hour_start, n_requests, n_buyers`` over all committed batches under ``root``."""
    commits = spark.read.schema(COMMITS_SCHEMA).parquet(f"{root}/commits")
    counts = spark.read.schema(COUNTS_SCHEMA).parquet(f"{root}/counts").join(commits, "written", "left_semi")
    return counts.groupBy("pool_id", "hour_start").agg(F.sum("n_requests").alias("n_requests"), F.sum("n_buyers").alias("n_buyers"))
