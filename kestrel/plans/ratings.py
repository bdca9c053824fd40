"""Rating-log jobs: validation, quarantine, latest-rating-wins, upserts, audits and activity reports.

The clean ratings (one latest valid rating per user and movie) feed every
recommender job; ``clean_ratings`` builds them as a lazy plan and
``ratings_ingest`` writes them out.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from kestrel.functions.columns import epoch_seconds_to_date, epoch_seconds_to_ntz, is_half_star
from kestrel.operators import quality, windows
from kestrel.sources.tables import read_table, save_table

RATINGS_SCHEMA = StructType([
    StructField("user_id", LongType()), StructField("movie_id", LongType()),
    StructField("rating", DoubleType()), StructField("ts", LongType()),
])

# Validation rules in the order they are checked; the first failing rule is the reason.
def rating_rules():
    key_missing = F.col("user_id").isNull() | F.col("movie_id").isNull() | F.col("ts").isNull()
    r = F.col("rating")
    return [
        ("missing_key", key_missing),
        ("missing_rating", r.isNull()),
        ("out_of_range", (r < 0.5) | (r > 5.0)),
        ("not_half_step", (r * 2) != F.floor(r * 2)),
    ]


def read_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """The raw rating log under the declared schema."""
    return spark.read.schema(RATINGS_SCHEMA).parquet(f"{tables.rstrip('/')}/ratings.parquet")


def valid_ratings(raw: DataFrame) -> DataFrame:
    """Rows with every column present and a rating on the half-star scale."""
    ok = (F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("ts").isNotNull()
          & is_half_star("rating"))
    return raw.where(ok)


def latest_ratings(valid: DataFrame, n_rows: int = 0, part_rows: int = 500_000) -> DataFrame:
    """One row per (user_id, movie_id): greatest ts, then greatest rating (exact repeats collapse).

    A log of ``n_rows``, when these are more than ``part_rows`` a core, is dealt
    out by key in parts of about that many rows, so a task's memory stays the
    same however long the log is.
    """
    parts = math.ceil(n_rows / part_rows)
    if parts > valid.sparkSession.sparkContext.defaultParallelism:
        valid = valid.repartition(parts, "user_id", "movie_id")
    return windows.latest_per_key(valid.select("user_id", "movie_id", "rating", "ts"),
                                  ["user_id", "movie_id"], ["ts", "rating"])


def clean_ratings(spark: SparkSession, tables: str, part_rows: int = 500_000) -> DataFrame:
    """Clean ratings ``user_id, movie_id, rating, ts`` as a lazy plan."""
    raw = read_ratings(spark, tables)
    return latest_ratings(valid_ratings(raw), raw.count(), part_rows)


def ratings_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Validates the rating log, quarantines bad rows, keeps the latest rating per user and movie and writes both tables."""
    raw = read_ratings(spark, tables)
    valid, bad = quality.split_by_rules(raw, rating_rules())
    save_table(bad, "ratings_quarantine")
    clean = latest_ratings(valid, raw.count()).select(
        "user_id", "movie_id", "rating", epoch_seconds_to_ntz("ts").alias("rated_at"))
    return save_table(clean, "ratings_clean")


def ingest_rating_csv(spark: SparkSession, path: str, part_rows: int = 500_000) -> DataFrame:
    """The clean ratings of ``ratings_ingest`` from a log exported as CSV text with a header line.

    The columns are ``user_id, movie_id, rating, ts`` in this order, whatever the
    header calls them. Lines that don't fit their types are quarantined as
    ``unreadable_line``, with their text.
    """
    schema = StructType([*RATINGS_SCHEMA, StructField("line", StringType())])
    raw = (spark.read.schema(schema).option("columnNameOfCorruptRecord", "line")
           .options(header=True, escape='"', nullValue="\0").csv(path))
    valid, bad = quality.split_by_rules(raw, [("unreadable_line", F.col("line").isNotNull()), *rating_rules()])
    save_table(bad, "ratings_csv_quarantine")
    return save_table(latest_ratings(valid, spark.read.text(path).count(), part_rows).select(
        "user_id", "movie_id", "rating", epoch_seconds_to_ntz("ts").alias("rated_at")), "ratings_csv_clean")


RATINGS_INGEST_SQL = """
WITH v AS (SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
           AND rating IS NOT NULL AND rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2))
SELECT user_id, movie_id, arg_max(rating, (ts, rating)) AS rating,
       make_timestamp(max(ts) * 1000000) AS rated_at
FROM v GROUP BY user_id, movie_id
"""


def ratings_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Every rating row that fails validation, with the first rule it breaks."""
    _, bad = quality.split_by_rules(read_ratings(spark, tables), rating_rules())
    return bad.select("user_id", "movie_id", "rating", "ts", "reason")


RATINGS_QUARANTINE_SQL = """
SELECT user_id, movie_id, rating, ts,
  CASE WHEN user_id IS NULL OR movie_id IS NULL OR ts IS NULL THEN 'missing_key'
       WHEN rating IS NULL THEN 'missing_rating'
       WHEN rating < 0.5 OR rating > 5.0 THEN 'out_of_range'
       WHEN rating * 2 <> floor(rating * 2) THEN 'not_half_step' END AS reason
FROM ratings
WHERE user_id IS NULL OR movie_id IS NULL OR ts IS NULL OR rating IS NULL OR rating < 0.5 OR rating > 5.0
   OR rating * 2 <> floor(rating * 2)
"""

UPSERT_CUTOFF = 1704067200  # 2024-01-01 00:00:00 UTC
UPSERT_BUCKETS = 16


def merge_latest(stored: DataFrame, batch: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Merges a batch into a stored table where a later ts wins; returns (merged, per-key change flags).

    The batch is first reduced to its latest row per key. Keys new to the table
    are inserts, keys with a strictly later batch ts are updates, all other
    stored rows stay. One full outer join on the key does all three.
    """
    b = latest_ratings(batch)
    s = stored.alias("s")
    j = s.join(b.alias("b"), keys, "full_outer")
    take_b = F.col("s.ts").isNull() | (F.col("b.ts").isNotNull() & (F.col("b.ts") > F.col("s.ts")))
    cols = [F.col(k) for k in keys] + [
        F.when(take_b, F.col(f"b.{c}")).otherwise(F.col(f"s.{c}")).alias(c)
        for c in stored.columns if c not in keys
    ]
    change = (F.when(F.col("s.ts").isNull(), F.lit("insert"))
              .when(F.col("b.ts").isNotNull() & (F.col("b.ts") > F.col("s.ts")), F.lit("update")))
    merged = j.select(*cols, change.alias("__change"))
    return merged, merged.where(F.col("__change").isNotNull())


def ratings_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Writes the pre-2024 clean ratings, then merges the later batch into that stored table in place.

    The stored table is partitioned by a hash bucket of the key; the merge
    result is staged, and only the buckets it touches are rewritten (dynamic
    partition overwrite). Inserted and updated key counts go to a metrics table.
    """
    valid = valid_ratings(read_ratings(spark, tables))
    base = latest_ratings(valid.where(F.col("ts") < UPSERT_CUTOFF))
    batch = valid.where(F.col("ts") >= UPSERT_CUTOFF)
    bucket = F.pmod(F.hash("user_id", "movie_id"), F.lit(UPSERT_BUCKETS)).alias("bucket")

    from kestrel.sources.tables import run_path
    path = run_path(spark, "ratings_store")
    base.select("*", bucket).write.partitionBy("bucket").parquet(path)
    stored = spark.read.parquet(path)

    merged, changes = merge_latest(stored.drop("bucket"), batch, ["user_id", "movie_id"])
    staged = save_table(merged.select("*", bucket), "ratings_merge_stage")
    counts = staged.where(F.col("__change").isNotNull()).groupBy("__change").count().collect()
    report = {r["__change"]: r["count"] for r in counts}
    spark.createDataFrame([(int(report.get("insert", 0)), int(report.get("update", 0)))],
                          "inserted bigint, updated bigint").write.parquet(run_path(spark, "ratings_upsert_report"))
    touched = [r["bucket"] for r in staged.where(F.col("__change").isNotNull()).select("bucket").distinct().collect()]
    if touched:
        prior = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            (staged.where(F.col("bucket").isin(touched)).drop("__change")
             .write.mode("overwrite").partitionBy("bucket").parquet(path))
        finally:
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", prior)
    return spark.read.parquet(path).select("user_id", "movie_id", "rating", "ts")


RATINGS_UPSERT_SQL = """
WITH v AS (SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
           AND rating IS NOT NULL AND rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2))
SELECT user_id, movie_id, arg_max(rating, (ts, rating)) AS rating, max(ts) AS ts
FROM v GROUP BY user_id, movie_id
"""


def last_rating_wins(spark: SparkSession, tables: str) -> DataFrame:
    """Latest row per (user, movie) among rows with a rating, with the number of versions seen."""
    raw = read_ratings(spark, tables).where(F.col("rating").isNotNull())
    out = windows.latest_per_key(raw, ["user_id", "movie_id"], ["ts", "rating"], count_as="n_versions")
    return out.select("user_id", "movie_id", "rating", "ts", "n_versions")


LAST_RATING_WINS_SQL = """
SELECT user_id, movie_id, arg_max(rating, (ts, rating)) AS rating, max(ts) AS ts, count(*) AS n_versions
FROM ratings WHERE rating IS NOT NULL GROUP BY user_id, movie_id
"""


def rating_matrix_shape(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct users, movies and (user, movie) cells of the valid ratings, with the matrix density."""
    v = read_ratings(spark, tables).where(is_half_star("rating"))
    cells = v.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("n"))
    shape = cells.agg(
        F.count_distinct("user_id").alias("n_users"), F.count_distinct("movie_id").alias("n_movies"),
        F.count(F.lit(1)).alias("n_cells"), F.sum("n").alias("n_rows"),
    )
    return shape.select(
        "n_users", "n_movies", "n_cells", F.col("n_rows").cast("bigint"),
        F.try_divide(F.col("n_cells").cast("double"), F.col("n_users").cast("double") * F.col("n_movies")).alias("density"),
    )


RATING_MATRIX_SHAPE_SQL = """
WITH v AS (SELECT * FROM ratings WHERE rating IS NOT NULL AND rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2))
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT (user_id, movie_id)) AS n_cells, count(*) AS n_rows,
       count(DISTINCT (user_id, movie_id))::DOUBLE / (count(DISTINCT user_id)::DOUBLE * count(DISTINCT movie_id)) AS density
FROM v
"""


def ratings_constraint_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Primary-key, not-null and foreign-key violations of the raw rating log, per key value."""
    raw = read_ratings(spark, tables)
    movies = read_table(spark, tables, "movies")
    return quality.constraint_audit(raw, ["user_id", "movie_id"], not_null=["rating"],
                                    foreign=("movie_id", movies, "movie_id"))


RATINGS_CONSTRAINT_AUDIT_SQL = """
SELECT 'primary_key' AS rule, user_id, movie_id, count(*) AS n_rows FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY user_id, movie_id HAVING count(*) > 1
UNION ALL
SELECT 'not_null', user_id, movie_id, count(*) FROM ratings WHERE rating IS NULL GROUP BY user_id, movie_id
UNION ALL
SELECT 'foreign_key', user_id, movie_id, count(*) FROM ratings r
WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id) GROUP BY user_id, movie_id
"""


def rating_day_streaks(spark: SparkSession, tables: str) -> DataFrame:
    """Runs of three or more consecutive UTC days on which a user rated anything."""
    raw = read_ratings(spark, tables).select("user_id", epoch_seconds_to_date("ts").alias("day"))
    return windows.consecutive_day_streaks(raw.where(F.col("day").isNotNull()), "user_id", "day", min_days=3)


RATING_DAY_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT user_id, (DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS day FROM ratings
           WHERE ts IS NOT NULL),
g AS (SELECT user_id, day, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS grp FROM d),
r AS (SELECT user_id, min(day) AS first_day, max(day) AS last_day FROM g GROUP BY user_id, grp)
SELECT user_id, first_day, last_day, CAST(last_day - first_day + 1 AS INTEGER) AS n_days FROM r
WHERE last_day - first_day + 1 >= 3
"""
